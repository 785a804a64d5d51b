"""Ranked documents against scores computed one by one."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fxledger.llm.ranking import DocumentTree, Queries, Search, best_documents, documents_for_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]


def expected(docs, items, best=10):
    counts = {i: Counter(terms(t)) for i, t in docs}
    n, total = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scored, asked = [], set(terms(text))
        for doc, c in counts.items():
            m = 10 + 90 * c.total() * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in asked if c[t])
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def corpus_rows(n=3000):
    rng = random.Random(13)
    words = [f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(4000)]
    text = lambda: " ".join(rng.choice(words) for _ in range(int(rng.lognormvariate(3, 1))))
    docs = [(i, rng.choice([None, "", "...", "Same WORDS here-É", "w1 w2 w3 w4"]) if i % 3 == 0 else text()) for i in range(n)]
    items = [*((i, text()) for i in range(40)), (100, None), (101, "unheard"), (102, "same words É é"), (103, "w1, W1; w2")]
    return docs, items


@pytest.mark.parametrize("block", [16_384, 60])
def test_best_documents(spark, corpus, block):
    docs, items = corpus_rows()
    folder = corpus(docs, benchmark=(items, "item_id long, text string"))
    got = best_documents(spark.read.parquet(folder + "/documents.parquet"), spark.read.parquet(folder + "/benchmark.parquet"), block=block)
    assert sorted(map(tuple, got.collect())) == expected(docs, items)


def test_subtrees_are_skipped():
    """Once a document has both rare words, leaves without them are not scored."""
    docs = [(i, [0, 1 + i % 7], [1, 1]) for i in range(500)] + [(500, [8, 9], [1, 1])]
    vectors = pa.RecordBatch.from_arrays([pa.array([d[k] for d in docs], t) for k, t in enumerate((pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())))], names=["doc_id", "terms", "counts"])
    tree = DocumentTree(vectors, np.full(501, 100), np.arange(10)[::-1].astype(np.int32))
    search = Search(Queries([1], {}, np.array([0, 8, 9]), np.array([0])), np.array([1] * 8 + [5, 5]), best=1)
    scored = []
    counts = tree.counts
    tree.counts = lambda low, high: scored.append(high - low) or counts(low, high)
    search.visit(tree, tree.root, np.array([0]))
    assert search.docs[0, 0] == 500 and sum(scored) < 100


def test_no_rows(spark, corpus):
    folder = corpus([], benchmark=([(1, "words")], "item_id long, text string"))
    assert documents_for_benchmark(spark, folder).count() == 0
