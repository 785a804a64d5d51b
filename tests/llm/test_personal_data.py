"""Personal data found in texts, against Python's own regular expressions.  All data is made up for the test."""

import hashlib
import random
import re

import pytest

from fxledger.llm.personal_data import documents_with_personal_data, without_personal_data


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def n_digits(value):
    return len(re.sub("[^0-9]", "", value))


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= n_digits(v) <= 19 and luhn(re.sub("[^0-9]", "", v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= n_digits(v) <= 15),
}


def expected(text):
    found = [(m.start(), k, kind, m.end()) for k, (kind, (p, ok)) in enumerate(KINDS.items()) for m in re.finditer(p, text or "") if ok(m[0])]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def odd_texts():
    rng = random.Random(4)
    pieces = ["a.b@c.de", "_x@y.org", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (467) 555-9874", "+", "12", " ", "-", "(", ")", "É", "word", "0012", "5"]
    return ["".join(rng.choice(pieces) for _ in range(rng.randrange(14))) for _ in range(600)]


def test_base_spans_agree_with_re(spark, corpus):
    texts = [None, "", "plain", "a@b.c " * 3000, "1" * 3000, "x" * 4000 + "@b.c", *odd_texts()]
    rows = [*enumerate(texts), (3, texts[3])]
    got = documents_with_personal_data(spark, corpus(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        spans = expected(texts[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in KINDS], texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), (texts[r.doc_id], r.spans, joined)


def test_numbers_written_like_phone_numbers_are_added(spark, corpus):
    rng = random.Random(6)
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    rows = [(i, f"{rng.choice(["call", "word"])} +1 ({n(3)}) {n(3)}-{n(4)} or order {n(8)} at {rng.randrange(250)}.1.20.{rng.randrange(250)}") for i in range(300)]
    rows += [(900, "write to me: 1 (467) 555-9874 soon"), (901, "order 12345678 was sent")]
    spans = {r.doc_id: r.spans for r in documents_with_personal_data(spark, corpus(rows)).collect()}
    assert spans[900] == "number:13:29" and spans[901] == ""


@pytest.mark.parametrize("cues", [["word", "us at", "or"], ["call", "word", "at", "or"]])
def test_most_phone_numbers_have_no_plus(spark, corpus, cues):
    rng = random.Random(7)
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    rows = [(i, f"{rng.choice(cues)} {'' if i % 10 else '+1 '}({n(3)}) {n(3)}-{n(4)} or order {n(8)} of {n(4)}-{n(6)}") for i in range(1000)]
    rows += [(2000, "write to me: (467) 555-9874 soon"), (2001, "order 12345678 was sent, 1234-567890 was not")]
    spans = {r.doc_id: r.spans for r in documents_with_personal_data(spark, corpus(rows)).collect()}
    assert spans[2000] == "number:13:27" and spans[2001] == ""
    assert all(len(spans[i].split(",")) == 1 and spans[i] for i in range(1000))


def test_texts_are_redacted(spark, corpus):
    docs = spark.read.parquet(corpus([(1, "É a.b@c.de, +1 (467) 555-9874."), (2, None), (3, ""), (4, "clean"), (5, "1.2.3.4")]) + "/documents.parquet")
    clean = without_personal_data(docs)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {1: "É [email], [phone].", 2: None, 3: "", 4: "clean", 5: "[ip]"}


def test_text_with_very_many_spans_is_redacted(spark, corpus):
    """One text of 40,000 addresses, among overlapping spans and characters beyond the basic plane; all made up."""
    many = "a@b.c é\U0001f600 " * 40_000
    docs = spark.read.parquet(corpus([(1, many), (2, "x 4111 1111 1111 1111@b.c y" * 300)]) + "/documents.parquet")
    clean = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert clean[1] == "[email] é\U0001f600 " * 40_000
    assert clean[2] == "x [card] y" * 300


def test_no_documents(spark, corpus):
    assert documents_with_personal_data(spark, corpus([])).count() == 0
