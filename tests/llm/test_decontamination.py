"""Benchmark passages found and cut, against a search window by window."""

import hashlib
import random
import re

import pytest

from fxledger.llm.decontamination import PassageIndex, contaminated_documents, without_benchmark_passages
from fxledger.llm.texts import bare_words


def words_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def search(text, items):
    """Hit words and items, by comparing every window with every position."""
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        n = min(10, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return words, hit, found


def random_case(seed):
    rng = random.Random(seed)
    text = lambda n, letters="abC": " ".join(rng.choice(letters) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 5, 9, 10, 11, 14, 30]), "abcé")) for i in range(rng.randint(1, 8))]
    doc = text(40)
    for _, t in rng.choices(items, k=3):
        doc += rng.choice([" ", ", ", " x "]) + t.upper().replace("É", "é") + "! " + text(5)
    return doc, items


def test_hits_agree_with_search():
    for seed in range(400):
        doc, items = random_case(seed)
        words, hit, found = search(doc, items)
        spans, got = PassageIndex([(i, bare_words(t.encode())) for i, t in items]).hits(bare_words(doc.encode()))
        assert got == found, seed
        assert {w for a, b in spans for w in range(a, b)} == hit, seed
        assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:])) or len(spans) < 2 or hit


@pytest.mark.parametrize("block_words", [1_000_000, 12])
def test_documents_agree_with_search(spark, corpus, block_words):
    doc, items = random_case(11)
    items += [(70, None), (71, ""), (72, "one two three four five six seven eight nine ten eleven"), (73, "Short item")]
    texts = [doc, None, "", "... !", "x ONE two, three four five six seven eight nine ten y", "a short-item", "one two three", "z " * 50000 + "short item"]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[5])]
    got = contaminated_documents(spark, corpus(rows, benchmark=(items, "item_id long, text string")), block_words).collect()
    want = []
    for i, text in rows:
        words, hit, found = search(text, items)
        joined = ",".join(sorted(map(str, found)))
        want.append((i, len(words), len(hit), len(found), hashlib.sha256(joined.encode()).hexdigest(), bool(hit)))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_passages_are_cut(spark, corpus):
    item = "one two three four five six seven eight nine ten"
    clean = " ".join(f"w{i}" for i in range(20))
    path = corpus([(1, f"É {clean} One, {item[4:]}! {clean}"), (2, item), (3, None), (4, ""), (5, clean)], benchmark=([(1, item)], "item_id long, text string"))
    docs = spark.read.parquet(path + "/documents.parquet")
    left = without_benchmark_passages(docs, spark.read.parquet(path + "/benchmark.parquet"))
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: f"É {clean} ! {clean}", 3: None, 4: "", 5: clean}


def test_passages_are_cut_alike_for_any_block_size(spark, corpus):
    w = [f"w{i}" for i in range(100)]
    text = lambda a, b: " ".join(w[a:b])
    items = [(1, text(10, 22)), (2, text(17, 29)), (3, text(40, 70)), (4, text(70, 95)), (5, "x y z")]
    rows = [(1, text(0, 40)), (2, text(30, 100) + " end" * 30), (3, text(30, 100)), (4, f"{text(0, 9)} X, y z; {text(10, 22)}. {text(0, 9)}"), (5, None), (6, "")]
    path = corpus(rows, benchmark=(items, "item_id long, text string"))
    docs, benchmark = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("documents", "benchmark"))
    want = {1: f"{text(0, 10)}  {text(29, 40)}", 4: f"{text(0, 9)} . {text(0, 9)}", 5: None, 6: ""}
    for block_words in (1_000_000, 12, 1):
        left = without_benchmark_passages(docs, benchmark.coalesce(1), block_words=block_words)
        assert {r.doc_id: r.text for r in left.collect()} == want, block_words


def test_empty_tables(spark, corpus):
    path = corpus([(1, "text")], benchmark=([], "item_id long, text string"))
    assert [r.n_hit for r in contaminated_documents(spark, path).collect()] == [0]
