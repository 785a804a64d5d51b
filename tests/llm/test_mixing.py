"""Mixing rates on made-up documents: the classifier's shares and the token totals by domain."""

import random

import pytest

from fxledger.llm.mixing import document_rates, mixture, with_rates


def test_expected_tokens_match_the_targets(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(500):
        a, b = rng.random() ** 3, rng.random()
        rows.append((rng.randint(0, 900), [a, (1 - a) * b, (1 - a) * (1 - b)]))
    members = spark.createDataFrame(rows, "n_tokens long, shares array<double>")
    targets = {"x": 0.2, "y": 0.75, "z": 0.05}
    rated = with_rates(members, ["x", "y", "z"], targets).collect()
    total = sum(r.n_tokens for r in rated)
    assert all(r.rate >= 0 for r in rated) and any(r.rate == 0 for r in rated)
    for i, share in enumerate(targets.values()):
        assert sum(r.rate * r.n_tokens * r.shares[i] for r in rated) / total == pytest.approx(share, abs=2e-3)


def labelled_rows():
    rng = random.Random(3)
    kinds = {0: "alpha beta gamma delta", 1: "one two three four", 2: "rude crude nasty mean"}
    return [(i, " ".join(rng.choices(kinds[i % 3].split() + ["the", "of"], k=rng.randint(8, 60))), i % 3) for i in range(600)]


def test_unlabelled_documents_get_shares_and_rates(spark, corpus):
    rows = labelled_rows()
    labels = [(i, int(k != 0), int(k == 2)) for i, _, k in rows if i < 400] + [(None, 1, 0), (5, None, None)]
    texts = [r[:2] for r in rows] + [(900, None), (901, ""), (902, "one two " * 50000)]
    got = document_rates(spark, corpus(texts, labels=(labels, "doc_id long, quality int, toxic int"))).collect()
    assert len(got) == len(texts)
    names = ("poor", "good", "toxic")
    assert all(r.domains[names[r.doc_id % 3]] > 0.8 for r in got if r.doc_id < 900)
    assert {r.doc_id: r.n_tokens for r in got if r.doc_id >= 900} == {900: 0, 901: 0, 902: 100000}


def test_documents_that_the_mixture_does_not_use_stay(spark, corpus):
    rows = labelled_rows()
    docs = spark.read.parquet(corpus([r[:2] for r in rows]) + "/documents.parquet")
    labelled = spark.createDataFrame([(i, ("poor", "good", "toxic")[k]) for i, _, k in rows], "doc_id long, domain string")
    got = mixture(docs, labelled, {"good": 1.0}).collect()
    assert sorted(r.doc_id for r in got) == [i for i, *_ in rows]
    assert {r.mix_rate > 0 for r in got} == {True, False}


@pytest.mark.parametrize("domain", [[], [(1, "good")]])
def test_too_few_domains(spark, corpus, domain):
    docs = spark.read.parquet(corpus([(1, "a b"), (2, None)]) + "/documents.parquet")
    got = mixture(docs, spark.createDataFrame(domain, "doc_id long, domain string"), {"good": 1.0})
    assert got.columns == [*docs.columns, "mix_rate"]
    assert [r.mix_rate for r in got.collect()] == [1.0, 1.0]
