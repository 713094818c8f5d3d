import hashlib
import random
from collections import Counter

from arenaflow.llm import prefix_trie
from arenaflow.llm.prefix_trie import WIDTH, RadixTree, conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(turns, others=()):
    """Every beginning of every conversation in a dictionary."""
    conversations = {i: [] for i in others}
    for i, turn, role, text in turns:
        if i is not None:
            conversations.setdefault(i, []).append((turn is not None, turn, role or "", text or ""))
    members = {}
    for i in sorted(conversations):
        whole = tuple(t[2:] for t in sorted(conversations[i], key=lambda t: (t[0], t[1] or 0)))
        for depth in range(len(whole) + 1):
            members.setdefault(whole[:depth], []).append((i, len(whole)))
    below = {node: [0, 0, 0] for node in members}
    for node in sorted(members, key=len, reverse=True):
        children, leaves, saved = below[node]
        saved += (len(members[node]) - 1) * len(node[-1][1].encode().split()) if node else 0
        below[node] = [children, leaves or 1, saved]
        if node:
            up = below[node[:-1]]
            up[0], up[1], up[2] = up[0] + 1, up[1] + (leaves or 1), up[2] + saved
    return Counter(
        (found[0][0], len(node), members[node[:-1]][0][0] if node else None, len(found), *below[node],
         hashlib.sha256(",".join(str(i) for i, length in found if length == len(node)).encode()).hexdigest())
        for node, found in members.items())


def test_trie_of_made_up_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "TREE_TURNS", 20)
    rng = random.Random(5)  # few different turns, so that many conversations begin alike
    turns = [(i, t, rng.choice(["user", None]), rng.choice(["a b c", "a b", " ", None, "É  x\ty"])) for i in range(300) for t in range(rng.randint(0, 6))]
    turns += [(i, t, "user", "same all along") for i in range(1000, 1200) for t in range(3)] + [(None, 0, "user", "nobody's"), (7, None, "user", "first")]
    rng.shuffle(turns)
    found = conversation_trie(spark.createDataFrame(turns, TURNS).repartition(5), spark.createDataFrame([(i,) for i in range(310)], "conv_id long"))
    assert Counter(map(tuple, found.collect())) == plain_trie(turns, range(310))


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_tree_finds_every_beginning_with_many_branches():
    rng = random.Random(1)
    turns = [bytes([i % 256]) + rng.randbytes(WIDTH - 1) for i in range(400)] + [bytes(WIDTH - 1) + bytes([i]) for i in range(60)]
    keys = sorted({b"".join(rng.choices(turns, k=rng.randint(0, 3))) for _ in range(3000)} | set(turns))
    tree, before = RadixTree(), b"\xff"
    for i, key in enumerate(keys):
        shared = next((d for d in range(len(key) // WIDTH, 0, -1) if before[:d * WIDTH] == key[:d * WIDTH]), 0)
        tree.add(key, (1, i, shared, i + 1 == len(keys) or not keys[i + 1].startswith(key), [1] * (len(key) // WIDTH)))
        before = key
    found = {key[:depth * WIDTH]: count for key, depth, _, count, *_ in tree.turns()}
    assert found == Counter(key[:at] for key in keys for at in range(0, len(key) + 1, WIDTH))
