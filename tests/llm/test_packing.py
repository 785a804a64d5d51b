"""Packed sequences against the tokenizer itself, and plans against their lower bound."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fxledger.llm.packing import CAPACITY, VOCABULARY, packed, packed_documents, packing, places, sequences, tokenised_pieces, vocabulary_text
from fxledger.operators.sizing import materialize


@cache
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def ids(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1]


def texts():
    rng = random.Random(3)
    pieces = ["the", "It's", "We'LL", "ÉTÉ", "naïve", "12", "3.5", "...", "\n", "\t", "\x1c", "\xa0", "日本語", "İ", "ΟΔΟΣ", "é", "<|endoftext|>", "a<|endoftext|>b", "\U0001f600", "x" * 70, "×", "'s", ""]
    return [None, "", "   ", "one", "word " * 9000, *("".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randrange(60))) for _ in range(300))]


def test_pieces_fill_their_sequences(spark, corpus):
    rows = [*enumerate(texts()), (3, "one"), (None, "no id")]
    got = packed_documents(spark, corpus(rows)).collect()
    want = []
    for doc_id, text in rows:
        whole = np.array(ids(text), "<u4")
        want += [(str(doc_id), k // CAPACITY, k, len(p), zlib.crc32(p.tobytes())) for k in range(0, len(whole), CAPACITY) for p in [whole[k : k + CAPACITY]]]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    inside = defaultdict(list)
    for r in got:
        inside[r.sequence_id].append((r.offset, r.length))
    for parts in inside.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= CAPACITY
    assert len(inside) == -(-sum(w[3] for w in want) // CAPACITY)


def test_sequences_hold_the_ids_of_their_documents(spark, corpus):
    rows = list(enumerate(texts()))
    docs = spark.read.parquet(corpus(rows) + "/documents.parquet")
    pieces = materialize(tokenised_pieces(docs, vocabulary_text(), capacity=64, keep_ids=True))
    found = defaultdict(dict)
    for r in sequences(packed(pieces, capacity=64)).collect():
        assert len(r.ids) == sum(r.lengths) <= 64
        at = 0
        for doc_id, length in zip(r.doc_ids, r.lengths):
            found[doc_id][len(found[doc_id])] = r.ids[at : at + length]
            at += length
    assert {i: sorted(x for part in parts.values() for x in part) for i, parts in found.items()} == {i: sorted(ids(t)) for i, t in rows}


@pytest.mark.parametrize("scale", [1, 1000, 10**9])
def test_plan_is_close_to_the_lower_bound(scale):
    lengths = np.clip(np.random.default_rng(5).lognormal(6.2, 1.1, 4000).astype(int) + 1, 1, CAPACITY)
    histogram = np.bincount(lengths, minlength=CAPACITY + 1) * scale
    plan = packing(histogram)
    made = np.zeros_like(histogram)
    for count, content in plan:
        assert sum(length * each for length, each in content) <= CAPACITY
        for length, each in content:
            made[length] += count * each
    assert (made == histogram).all()
    assert sum(s.count for s in plan) <= 1.001 * (histogram @ np.arange(CAPACITY + 1)) / CAPACITY + 1
    assert len(places(plan)) < 20_000


def test_one_length_for_a_third_of_all_rows(spark, corpus):
    got = packed_documents(spark, corpus([(i, "same words" if i % 3 else f"text {i}") for i in range(3000)])).agg(F.count("*"), F.count_distinct("sequence_id", "offset")).first()
    assert got[0] == got[1] == 3000


def test_no_documents(spark, corpus):
    assert packed_documents(spark, corpus([])).count() == 0
