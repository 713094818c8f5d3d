"""The trie of conversations: which ones begin alike, and how many words sharing their beginnings would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from arenaflow.llm.tables import staged, text_of

#: Bytes of a turn id. Ids are digests of a turn's role and text, compared as big-endian numbers.
WIDTH = 16
#: Turns held in one tree before its nodes are handed on.
TREE_TURNS = 200_000

SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def shared_bytes(a: bytes, b: bytes, start: int, end: int) -> int:
    """Where ``a`` and ``b`` first differ between ``start`` and ``end``, or ``end``."""
    difference = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
    return end - (difference.bit_length() + 7) // 8


class Branches:
    """Nodes by the byte that leads to them, in a layout that grows with their number.

    Up to 16 stand beside their bytes, up to 48 behind an index of 256 places, and more in 256 places of their own.
    """

    __slots__ = ("at", "nodes")

    def __init__(self):
        self.at, self.nodes = bytearray(), []

    def place(self, byte: int) -> int:
        """The place of ``byte`` among the nodes, or -1."""
        if len(self.nodes) <= 16:
            return self.at.find(byte)
        if len(self.nodes) <= 48:
            return self.at[byte] - 1
        return byte if self.nodes[byte] else -1

    def put(self, byte: int, node: Node) -> None:
        place, count = self.place(byte), len(self.nodes)
        if place >= 0:
            self.nodes[place] = node
        elif count == 256:
            self.nodes[byte] = node
        elif count == 48:
            spread = [self.nodes[i - 1] if i else None for i in self.at]
            spread[byte] = node
            self.at, self.nodes = bytearray(), spread
        else:
            if count == 16:
                index = bytearray(256)
                for i, b in enumerate(self.at, 1):
                    index[b] = i
                self.at = index
            self.nodes.append(node)
            if count < 16:
                self.at.append(byte)
            else:
                self.at[byte] = count + 1


class Node:
    """A stretch of bytes without a branch, up to ``end`` of ``key``, and the sequence that ends there, if any."""

    __slots__ = ("branches", "end", "key", "sequence")

    def __init__(self, key: bytes, end: int, sequence: tuple | None = None):
        self.key, self.end, self.sequence, self.branches = key, end, sequence, None

    def branch(self, node: Node) -> None:
        self.branches = self.branches or Branches()
        self.branches.put(node.key[self.end], node)


class RadixTree:
    """An adaptive radix tree over sequences of turn ids; each key is added once."""

    def __init__(self):
        self.root = Node(b"", 0)

    def add(self, key: bytes, sequence: tuple) -> None:
        node = self.root
        while len(key) > node.end:
            place = node.branches.place(key[node.end]) if node.branches else -1
            if place < 0:
                return node.branch(Node(key, len(key), sequence))
            child = node.branches.nodes[place]
            parting = shared_bytes(key, child.key, node.end, min(len(key), child.end))
            if parting < child.end:
                fork = Node(key, parting)
                fork.branch(child)
                node.branch(fork)
                child = fork
            node = child
        node.sequence = sequence

    def turns(self) -> Iterator[tuple]:
        """Every beginning of whole turns, as its last key, depth and the sums over the sequences below it.

        A sequence is (conversations, least id, turns shared with the sequence before it, whether none continues it, words).
        The one that shares less than a beginning is the first to have it, and counts it for its parent.
        """
        stack, done = [(self.root, -1, False)], []
        while stack:
            node, start, ready = stack.pop()
            below = [child for child in node.branches.nodes if child] if node.branches else []
            if not ready:
                stack.append((node, start, True))
                stack.extend((child, node.end, False) for child in below)
                continue
            found = [done.pop() for _ in below]
            if node.sequence:
                count, least, shared, last, words = node.sequence
                found.append((count, least, shared, int(last), 0, 0, words))
            if not found:
                continue
            counts, ids, shares, leaves, saved, fresh, texts = zip(*found, strict=True)
            count, least, shared, leaf, saves, children, words = sum(counts), min(ids), min(shares), sum(leaves), sum(saved), sum(fresh), texts[0]
            for depth in range(node.end // WIDTH, start // WIDTH, -1):
                first = shared < depth
                saves += (count - first) * words[depth - 1] if depth else 0
                yield node.key, depth, least, count, children, leaf, saves
                children = int(first)
            done.append((count, least, shared, leaf, saves, children, words))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each key with the ones before and after it; the task's first and last have unknown neighbours."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        keys = rows.column("key").to_pylist()
        shared = [shared_bytes(a, b, 0, min(len(a), len(b))) for a, b in zip(keys, keys[1:])]
        known = None if held is None else before
        before, held = (shared[-1] // WIDTH if shared else known), rows.slice(len(keys) - 1)
        ends = [common < len(key) for common, key in zip(shared, keys)]
        if ends:
            yield _placed(rows.slice(0, len(ends)), [known, *[s // WIDTH for s in shared[:-1]]], ends)
    if held is not None:
        yield _placed(held, [before], [None])


def _placed(rows: pa.RecordBatch, shared: list, last: list) -> pa.RecordBatch:
    return rows.append_column("shared", pa.array(shared, pa.int64())).append_column("last", pa.array(last, pa.bool_()))


def with_neighbours(sequences: DataFrame) -> DataFrame:
    """``sequences`` in the order of their keys, with the turns ``shared`` with the one before and whether it is the ``last`` to begin so.

    Tasks hold ranges of keys. The two ends of each range meet their neighbours in a second pass over these ends alone.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sequences.schema)
    ranged = sequences.repartitionByRange("key").sortWithinPartitions("key")
    placed = staged(ranged.mapInArrow(_neighbours, f"{schema}, shared long, last boolean"), "trie-neighbours")
    edge = F.col("shared").isNull() | F.col("last").isNull()
    ends = placed.where(edge).withColumnsRenamed({"shared": "inner_shared", "last": "inner_last"})
    met = ends.repartition(1).sortWithinPartitions("key").mapInArrow(
        _neighbours, f"{schema}, inner_shared long, inner_last boolean, shared long, last boolean")
    met = met.withColumns({"shared": F.coalesce("inner_shared", "shared", F.lit(0)), "last": F.coalesce("inner_last", "last", F.lit(True))})
    return placed.where(~edge).unionByName(met.select(*placed.columns))


def beginnings(key: bytes) -> list[bytes | None]:
    """None, then a digest of each beginning of ``key`` in whole turns, from the empty one on."""
    digest = hashlib.md5(usedforsecurity=False)
    found = [None, digest.digest()]
    for at in range(0, len(key), WIDTH):
        digest.update(key[at:at + WIDTH])
        found.append(digest.digest())
    return found


def trie_nodes(sequences: DataFrame) -> DataFrame:
    """One row per beginning of whole turns: the sums over all sequences that begin so.

    Each task grows trees over the sequences it reads and hands on their nodes, already summed; nodes that
    several trees have are then added up.
    """
    conv_id = to_arrow_type(sequences.schema["conv_id"].dataType)
    nodes_type = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", conv_id),
                            *[(name, pa.int64()) for name in SUMS]])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, held = RadixTree(), 0
        for batch in batches:
            for row in batch.to_pylist():
                tree.add(row["key"], (row["n"], row["conv_id"], row["shared"], row["last"], row["words"]))
                held += 1 + len(row["words"])
                if held > TREE_TURNS:
                    yield from nodes(tree)
                    tree, held = RadixTree(), 0
        yield from nodes(tree)

    def nodes(tree: RadixTree) -> Iterator[pa.RecordBatch]:
        named: dict[bytes, list] = {}
        rows = []
        for key, depth, *sums in tree.turns():
            ids = named.get(key) or named.setdefault(key, beginnings(key))
            rows.append((ids[depth + 1], ids[depth], depth, *sums))
        if rows:
            columns = [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), nodes_type, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=nodes_type)

    found = sequences.mapInArrow(grow, from_arrow_schema(nodes_type))
    return found.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])


def joined_digests(rows: DataFrame, key: str, item: str) -> DataFrame:
    """For each ``key``, ``sha256`` of its items in ascending order, joined by commas.

    Tasks first join the items of a range of keys and items, so that even one key with most of the rows reaches
    the final task as a few texts, which are hashed one after another.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict = {}
            for k, i in zip(batch.column(key).to_pylist(), batch.column(item).to_pylist(), strict=True):
                found.setdefault(k, []).append(i)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), pa.array([items[0] for items in found.values()], batch.schema.field(item).type),
                 pa.array([",".join(map(str, items)) for items in found.values()], pa.string())], names=[key, "first", "items"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            out = []
            for k, items in zip(batch.column(key).to_pylist(), batch.column("items").to_pylist(), strict=True):
                if k == now:
                    digest.update(b",")
                else:
                    if digest:
                        out.append((now, digest.hexdigest()))
                    now, digest = k, hashlib.sha256()
                digest.update(items.encode())
            yield _digests(key, out)
        if digest:
            yield _digests(key, [(now, digest.hexdigest())])

    rows = rows.select(key, item)
    texts = rows.repartitionByRange(key, item).sortWithinPartitions(key, item).mapInArrow(
        joined, f"{key} binary, first {rows.schema[item].dataType.simpleString()}, items string")
    return texts.repartition(key).sortWithinPartitions(key, "first").mapInArrow(hashed, f"{key} binary, sha256 string")


def _digests(key: str, rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=[key, "sha256"])


def turn_id(role: Column, text: Column) -> Column:
    """A digest of a turn in hexadecimal, with the length of the role so that role and text can't run together."""
    return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, *, turn_col: str = "turn") -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, ``turn_col``, role, text), from the empty one on.

    Members of a node are the conversations that begin with it. A node has its least member as ``conv_id``, its
    ``depth`` in turns, its parent's ``conv_id``, and the numbers of its members, children and childless nodes at
    or below it. ``saved_tokens`` counts the words that need not be read again, at or below it, if each
    beginning is read once. ``ends_sha256`` is a digest of the ids of the members that end there.

    Turns are put in order by ``turn_col``, null first, and by their ids where it is equal. Null roles and texts count
    as empty; rows without a conv_id are left out. ``conversations`` names conversations that may have no turns.
    A conversation is held as 20 bytes a turn; nothing else is held whole.
    """
    role, text = text_of("role"), text_of("text")
    turn = F.struct(F.col(turn_col).alias("turn"), turn_id(role, text).alias("id"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    whole = staged(whole.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.words").alias("words")), "trie-conversations")
    sequences = whole.groupBy("key").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("words").alias("words"))
    nodes = staged(trie_nodes(with_neighbours(staged(sequences, "trie-sequences"))), "trie-nodes")
    ends = joined_digests(whole.select(F.unhex(F.md5("key")).alias("node"), "conv_id"), "node", "conv_id")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
