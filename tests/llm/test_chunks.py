"""Content-defined chunks against a byte-by-byte rolling hash and plain dictionaries."""

import random

import numpy as np

from fxledger.llm import chunks
from fxledger.llm.chunks import chunk_ends, documents_with_repeats, rolling_hash


def made_up(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéüñ") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_rolling_hash():
    data = made_up(300, 1).encode()
    h, want = 0, []
    for b in data:
        h = ((h << 1) + int(chunks._GEAR[b])) & 0xFFFFFFFF
        want.append(h)
    assert rolling_hash(np.frombuffer(data, np.uint8)).tolist() == want


def test_chunks_are_whole_and_resist_insertions(monkeypatch):
    text = made_up(3000, 2).encode()
    ends = chunk_ends(text)
    monkeypatch.setattr(chunks, "_PIECE", 1000)
    assert chunk_ends(text) == ends and ends[-1] == len(text)
    pieces = [text[a:b] for a, b in zip([0, *ends], ends)]
    assert b"".join(pieces) == text and all(p.decode() for p in pieces)
    moved = b"inserted words " + text
    new = chunk_ends(moved)
    assert len({moved[a:b] for a, b in zip([0, *new], new)} - set(pieces)) <= 3


def test_repeats_stay_in_the_first_document(spark, corpus):
    passage = made_up(60, 3)
    texts = {i: made_up(80, 10 + i) for i in range(30)}
    for i in range(5, 15):
        texts[i] = f"{made_up(20, 50 + i)} {passage} {made_up(20, 70 + i)}"
    texts |= {40: texts[2], 41: None, 42: "", 43: "x" * 50000, 44: "x" * 50000}
    rows = [*texts.items(), (2, texts[2]), (None, texts[3])]
    got = documents_with_repeats(spark, corpus(rows)).collect()
    assert len(got) == len(rows)
    first = {}
    pieces = lambda t: [(a, b, t[a:b]) for e in [chunk_ends(t)] for a, b in zip([0, *e], e)]
    for i, t in rows:
        for *_, p in pieces((t or "").encode()):
            first[p] = min(first.get(p, 1e20), 1e19 if i is None else i)
    for r in got:
        text = (texts[3] if r.doc_id is None else texts[r.doc_id] or "").encode()
        mine = 1e19 if r.doc_id is None else r.doc_id
        removed = {x for a, b, p in pieces(text) if first[p] < mine for x in range(a, b)}
        assert {x for s in r.spans for x in range(s.start, s.end)} == removed and r.n_removed == len(removed)
        assert r.n_bytes == len(text) and all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
        if r.doc_id in range(6, 15):
            assert r.n_removed > len(passage.encode()) / 2
    assert {r.doc_id for r in got if r.n_removed} == {*range(6, 15), 40, 44, None}


def test_no_documents(spark, corpus):
    assert documents_with_repeats(spark, corpus([])).count() == 0
