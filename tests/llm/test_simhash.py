"""SimHash fingerprints, covering masks and groups against brute force."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from fxledger.llm.components import components
from fxledger.llm.simhash import close_links, covering_masks, documents_with_near_copies, without_near_copies


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    parts = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(nodes, linked):
    """Least node reached from each, by repeated relabelling."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_masks_cover_every_choice_of_bits(radius):
    masks = covering_masks(radius)
    for bits in combinations(range(64), radius):
        assert any(all(not m >> b & 1 for b in bits) for m in masks)


@pytest.mark.parametrize("radius", [1, 2])
def test_links_connect_what_is_within_the_radius(spark, radius):
    rng = random.Random(radius)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        for _ in range(8):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                p ^= 1 << bit
            prints.add(p)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    close = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= radius]
    want = {n: r for n, r in reachable(signed, close).items() if n != r}
    got = components(close_links(spark.createDataFrame([(p,) for p in signed], "fp long"), radius))
    assert {r.node: r.root for r in got.collect()} == want


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = components(edges).collect()
    assert len(got) == 300 and {r.root for r in got} == {0}


def texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgÉ") for _ in range(4))
    long = [word() for _ in range(3000)]
    edited = [" ".join([*long[:i], "Other", *long[i + 1 :]]) for i in range(0, 3000, 100)]
    return [None, "", "   ", "One", "one", "two words", " ".join(long), " ".join(long).upper().replace("É", "É"), *edited, *(" ".join(word() for _ in range(50)) for _ in range(20))]


def test_documents_are_grouped(spark, corpus):
    rows = [(i, t) for i, t in enumerate(texts())] + [(7, "one"), (None, "two words")]
    got = documents_with_near_copies(spark, corpus(rows)).collect()
    prints = {(i, t): plain_fingerprint(t) for i, t in rows}
    assert sorted((str(r.doc_id), r.fingerprint) for r in got) == sorted((str(i), f"{prints[i, t]:016x}") for i, t in rows)
    distinct = set(prints.values())
    root = reachable(distinct, [(a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= 2])
    first = {}
    for (i, _), p in prints.items():
        if i is not None:
            first[root[p]] = min(i, first.get(root[p], i))
    assert all(r.component_id == first[root[int(r.fingerprint, 16)]] for r in got)


def test_one_document_of_each_group_stays(spark, corpus):
    rows = [(5, "same text here now"), (3, "same text here now"), (3, "same text here now"), (None, "same text here now"), (None, "alone without an id"), (None, "alone without an id"), (9, None), (8, "")]
    docs = spark.read.parquet(corpus(rows) + "/documents.parquet")
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [("3", "same text here now"), ("8", ""), ("None", "alone without an id")]


def test_no_documents(spark, corpus):
    assert documents_with_near_copies(spark, corpus([])).count() == 0
