"""Toxicity scores on texts the models have not seen.  All texts and labels are made up for the test."""

import random

import pytest

from fxledger.llm.toxicity import fit, scored_documents, without_toxic

INSULTS = ["blockhead", "nitwit", "dunderhead"]


def made_up(n, seed):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(5, 120))
        if toxic := int(i % 5 == 1):
            for _ in range(1 + len(words) // 40):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_documents_are_told_apart(spark, corpus):
    rows = made_up(900, 1)
    odd = [(2000, None), (2001, ""), (2002, "?!"), (2003, "quiet words " * 30000 + "nitwit"), (2003, "Nitwit!"), (None, "nitwit")]
    labels = [(i, t) for i, _, t in rows] + [(1, 1), (2000, None), (None, 1), (2001, 0)]
    path = corpus([r[:2] for r in rows] + odd, labels=(labels, "doc_id long, toxic int"))
    got = scored_documents(spark, path).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)
    truth = {i: t for i, _, t in rows}
    unseen = [(r.predicted, truth[r.doc_id]) for r in got if r.held_out and r.doc_id in truth]
    assert len(unseen) > 100 and sum(a == b for a, b in unseen) >= 0.97 * len(unseen)
    assert all(r.predicted == 0 for r in got if r.doc_id in (2000, 2001, 2002))
    assert all(r.predicted == 1 for r in got if r.doc_id == 2003 or r.doc_id is None)


def test_toxic_documents_go(spark, corpus):
    rows = made_up(900, 2)
    model = fit(spark.createDataFrame([r[1:] for r in rows], "text string, toxic int"))
    docs = spark.read.parquet(corpus([(1, rows[0][1]), (2, f"{rows[2][1]} dunderhead"), (3, None)]) + "/documents.parquet")
    left = without_toxic(docs, model)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3]


def test_without_labels_nothing_is_decided(spark, corpus):
    path = corpus([(1, "text")], labels=([], "doc_id long, toxic int"))
    assert [r.score for r in scored_documents(spark, path).collect()] == [0.5]


@pytest.mark.parametrize("toxic", [None, 0, 1])
def test_without_both_classes_no_document_goes(spark, corpus, toxic):
    rows = [(i, f"{t} nitwit") for i, t, _ in made_up(60, 3)]
    labelled = [(t, toxic) for _, t in rows if toxic is not None]
    docs = spark.read.parquet(corpus([*rows, (100, None), (101, "")]) + "/documents.parquet")
    left = without_toxic(docs, fit(spark.createDataFrame(labelled, "text string, toxic int")))
    assert left.columns == docs.columns and left.count() == 62


def test_one_class_among_the_texts_for_the_weights_drops_nothing(spark, corpus):
    rows = made_up(300, 4)
    labelled = spark.createDataFrame([r[1:] for r in rows], "text string, toxic int").where("toxic = 1 or pmod(xxhash64(cast(text as binary)), 2) = 0")
    docs = spark.read.parquet(corpus([r[:2] for r in rows]) + "/documents.parquet")
    assert without_toxic(docs, fit(labelled)).count() == 300
