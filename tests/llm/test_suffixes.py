"""Repeated strings removed across documents, against a plain search."""

import hashlib
import random

from fxledger.llm import suffixes
from fxledger.llm.suffixes import common_prefix, decoded, documents_without_repeats, front_coded, merged


def test_merged_runs_are_sorted():
    rng = random.Random(1)
    for _ in range(200):
        runs = [sorted((bytes(rng.choices(b"ab", k=rng.randint(0, 9))), b"x", 1, i) for i in range(rng.randint(0, 8))) for _ in range(rng.randint(0, 7))]
        got = list(merged(decoded(front_coded(r)) for r in runs))
        assert [g[1] for g in got] == sorted(s[0] for r in runs for s in r)
        assert all(b[0] == common_prefix(a[1], b[1], 0) for a, b in zip(got, got[1:]))


def expected(rows):
    first = {}
    for i, t in rows:
        for p in range(len(t) - 49):
            s = t[p : p + 50]
            first[s] = min(first.get(s, i), i)
    for i, t in rows:
        gone = bytearray(len(t))
        for p in range(len(t) - 49):
            if first[t[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield i, len(t), sum(gone), sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()


def test_documents_agree_with_search(spark, corpus, monkeypatch):
    monkeypatch.setattr(suffixes, "BYTES_PER_TASK", 9000)
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(n)) for n in (8, 10, 12, 15, 40, 200)]
    texts = ["", None, "a" * 49, "a" * 50, "a" * 300, "ab" * 90, "a" * 120]
    for _ in range(60):
        parts = [rng.choice(passages)[rng.randrange(9) :] if rng.random() < 0.5 else " ".join(word() for _ in range(9)) for _ in range(6)]
        texts.append(rng.choice([" ", ""]).join(parts))
    ids = rng.sample(range(1000), len(texts))
    rows = [*zip(ids, texts), (ids[9], texts[9]), (ids[9], texts[10])]
    got = documents_without_repeats(spark, corpus(rows)).collect()
    assert sorted(map(tuple, got)) == sorted(expected([(i, (t or "").encode()) for i, t in rows]))


def test_copies_in_a_run_are_settled_before_the_merge():
    run = [(b"suffix", b"left", 3, 10), (b"suffix", b"left", 3, 90), (b"suffix", b"left", 5, 0), (b"suffix", b"right", 5, 40), (b"suffixes", b"right", 6, 0)]
    removed = []
    assert suffixes.without_copies(run, removed) == [*run[:2], *run[3:]]
    assert removed == [(5, 0, 10)]


def test_anchors_in_pieces(monkeypatch):
    text = random.Random(3).randbytes(5000)
    covered = lambda: {p for _, _, a, b in zip(*(x.tolist() for x in suffixes.anchors(text))) for p in range(a, b + 1)}
    assert covered() == set(range(len(text) - 49))
    monkeypatch.setattr(suffixes, "_PIECE", 1024)
    assert covered() == set(range(len(text) - 49))


def test_no_documents(spark, corpus):
    assert documents_without_repeats(spark, corpus([])).count() == 0
