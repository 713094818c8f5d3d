import os
import random
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from arenaflow.llm.packing import OpenWindows, WordTokenizer, pack_documents, pack_ids, pack_lengths
from arenaflow.llm.pieces import PieceEncoder, encode_pieces
from arenaflow.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpora import no_documents, odd_documents

AWKWARD = ["", " ", "a  b", "\n\nb", " \n b", "b\n\n", "a \n", "a \n b", "a\x0b\x0c b", "it's, x", "a<|endoftext|>\n\nb <|ENDOFTEXT|> c", "a\t\tb",
           "\r\n\r\nX", "é́ x", "a\x1c b", "ΑΣ ΑΣ.", "naïve,,.", "1.,a", "²., x", "a▁b", "𝟘 é\x00", "x.\ny..."]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_tightest_window_is_taken():
    rng, tree, held = random.Random(1), OpenWindows(20), []
    for window in range(2000):
        size = rng.randint(1, 20)
        if rng.random() < 0.55:
            tree.put(size, window)
            held.append(size)
        else:
            best = min((h for h in held if h >= size), default=None)
            found = tree.take_tightest(size)
            assert (found and found[0]) == best
            if best:
                held.remove(best)


def test_every_token_is_packed_once():
    rng = random.Random(2)
    for _ in range(200):
        window, lengths = rng.choice([8, 16, 64]), [rng.randint(1, 150) for _ in range(rng.randint(0, 40))]
        covered = [[0] * n for n in lengths]
        for pieces in pack_lengths(lengths, window, 1):
            total = sum(n for _, _, n in pieces)
            assert total <= window and (total >= window - 1 or total & (total - 1) == 0)
            for doc, start, n in pieces:
                for i in range(start, start + n):
                    covered[doc][i] += 1
        assert all(c == 1 for doc in covered for c in doc)


def test_pieces_rebuild_each_document(spark, folder):
    docs, path = odd_documents(spark), f"{folder}/word_bpe_49k.json"
    rows = pack_documents(docs, path, window=64, block_tokens=500).collect()
    library = Tokenizer.from_file(path)
    whole = defaultdict(list)
    for row in docs.collect():
        whole[row.doc_id].append(pack_ids([*library.encode(row.text or "", add_special_tokens=False).ids, 2]))
    assert sum(r.length for r in rows) == sum(len(x) // 4 for v in whole.values() for x in v)
    single = {i: v[0] for i, v in whole.items() if len(v) == 1}
    for doc, ids in single.items():
        mine = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in mine) == ids
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for spans in places.values():
        assert [o for o, _ in sorted(spans)] == np.cumsum([0, *(n for _, n in sorted(spans))])[:-1].tolist()
    assert pack_documents(no_documents(spark), path).count() == 0


def test_counts_equal_the_library(spark, folder, scratch_dir):
    path = f"{folder}/byte_bpe_50k.json"
    library, counter = Tokenizer.from_file(path), TokenCounter(path)
    for text in AWKWARD:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)
    docs, cache = odd_documents(spark), f"{scratch_dir}/counts"
    expected = sorted((r.doc_id or -1, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    for _ in range(2):  # the second time every count comes from the cache
        assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in count_tokens(docs, path, cache).collect()) == expected
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count()
    assert count_tokens(no_documents(spark), path, f"{scratch_dir}/none").count() == 0


def test_sentence_pieces_equal_the_library(spark, folder):
    path = f"{folder}/piece_bpe_32k.model"
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=path), PieceEncoder(path)
    assert encoder.encode(AWKWARD) == [pack_ids(library.encode(t, add_bos=True, add_eos=True)) for t in AWKWARD]
    assert not encoder.corrected
    rows = encode_pieces(odd_documents(spark), path).collect()
    texts = {r.text or "" for r in odd_documents(spark).collect()}
    assert {r.decoded for r in rows} == {library.decode(library.encode(t)) for t in texts} and len(rows) == 13
    assert encode_pieces(no_documents(spark), path).count() == 0


def test_a_wrong_word_is_corrected_by_the_library(folder):
    encoder = PieceEncoder(f"{folder}/piece_bpe_32k.model")
    right, encoder.merger.merge = encoder.merger.merge, lambda word: [5]
    assert encoder.encode(["some words"]) == [encoder.begin + pack_ids(right("▁some") + right("▁words")) + encoder.end]


def test_letters_that_grow_in_lower_case_keep_their_ids(folder):
    path = f"{folder}/word_bpe_49k.json"
    ours, library = WordTokenizer(path), Tokenizer.from_file(path)
    for text in ["İ", "İ̇x", "aỊ̇ b", "plain İstanbuĺ text"]:
        assert ours.ids(text) == pack_ids(library.encode(text, add_special_tokens=False).ids)
