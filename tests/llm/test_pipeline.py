"""The stages together on made-up documents."""

import random

import corpus_pipeline


def test_stages_leave_clean_documents(spark, corpus):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    item = text(20)
    rows = [(i, text(60) + (" nitwit" if i % 5 == 0 else "")) for i in range(500)]
    labels = [(i, int(i % 7 != 0), int(i % 5 == 0)) for i in range(400)]
    rows += [(1000, rows[1][1]), (1001, f"{text(50)} {item} {text(50)}"), (1002, f"{text(40)} a.b@c.de {text(40)}"), (1003, "nitwit " + text(30))]
    path = corpus(rows, labels=(labels, "doc_id long, quality int, toxic int"), benchmark=([(1, item)], "item_id long, text string"))
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, path).collect()}
    assert set(left) == {i for i, _ in rows if i % 5 or i in (1000,)} - {1000, 1003}
    assert item not in left[1001].text and "[email]" in left[1002].text
    assert all(left[i].text == t for i, t in rows if i in left and i < 1000)
