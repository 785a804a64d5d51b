"""Scores of made-up texts: exact counts, and a model that beats single words on texts it has not seen."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from fxledger.llm import language_model
from fxledger.llm.language_model import Vocabulary, scored_documents


def made_up():
    """Two made-up languages, whose words follow each other in part."""
    rng = random.Random(4)
    tongues = [["".join(rng.choice(letters) for _ in range(rng.randint(1, 4))) + end for _ in range(60)] for letters, end in (("abcde", "ly"), ("nopqr", "um"))]
    return [" ".join(rng.choices(tongues[i % 2], k=rng.randint(3, 90))) + (f" Rare{i} É\x0bx" if i % 3 else "") for i in range(800)]


@pytest.mark.parametrize("head", [1 << 16, 20])
def test_counts_are_exact_and_the_model_is_better(spark, corpus, monkeypatch, head):
    monkeypatch.setattr(language_model, "HEAD", head)
    rows = [*enumerate(made_up()), (900, None), (901, ""), (902, "ably " * 60000), (None, "ably")]
    tokens = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").replace("\x0b", " ").split() + [""]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in scored_documents(spark, corpus(rows)).collect()}
    assert len(got) == len(rows)
    for i, t in rows:
        r, words = got[i], tokens(t)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held(i), len(words), n)
        assert r.n_known == sum(w in counts for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r.score < 0
    unseen = [r for r in got.values() if r.held_out and r.doc_id < 800]
    assert sum(r.score for r in unseen) > 0.95 * sum(r.base_score for r in unseen)


def test_no_documents(spark, corpus):
    assert scored_documents(spark, corpus([])).count() == 0


def trained(lines, words):
    """A vocabulary of made-up words and weights learnt from sequences of them."""
    counts = Counter(w for line in lines for w in (*line, b""))
    known = Vocabulary({w: i for i, w in enumerate(words)}, np.array([counts[w] for w in words], float), 3)
    weights, seen = np.zeros((language_model.FEATURES, language_model.CLASSES), np.float32), np.zeros(language_model.FEATURES, np.float32)
    choices, chosen = np.zeros((2, 1 << 16), np.float32)
    for _ in range(20):
        for tokens, contexts in language_model._batches(known.tokens(lines), len(words)):
            language_model._learn(weights, seen, known.bias, known.classes[tokens], language_model._features(contexts))
            language_model._learn_within(known, choices, chosen, contexts, tokens)
    return known, weights, choices


def test_chances_sum_to_one_and_context_orders_words_of_one_class():
    common = [b"", *(b"c%d" % i for i in range(20))]
    pair = [b"north-xy", b"south-xy", b"east-xy", b"west-xy"]  # one ending, so one class
    rng = random.Random(1)
    lines = [[rng.choice(common[1:]) for _ in range(9)] + [b"cold", pair[rng.random() < 0.1], b"warm", pair[rng.random() < 0.9], *pair[2:]] for _ in range(300)]
    words = [*common, b"cold", b"warm", *pair]
    known, weights, choices = trained(lines, words)
    assert len({known.classes[words.index(w)] for w in pair}) == 1

    def chances(before):
        contexts = np.repeat(language_model._contexts(known.tokens([before])[-3:]), len(words), 1)
        every = np.arange(len(words))
        of_class = np.exp(language_model._log_classes(weights, known.bias, language_model._features(contexts)))
        found = of_class[every, known.classes[every]] * np.exp(language_model._log_within(known, choices, contexts, every))
        assert found.sum() + of_class[0, -1] == pytest.approx(1, abs=1e-4)
        return dict(zip(words, found))

    cold, warm = chances([b"c3", b"cold"]), chances([pair[0], b"warm"])
    assert cold[pair[0]] > 3 * cold[pair[1]] and warm[pair[1]] > 3 * warm[pair[0]]
    chances([b"never", b"seen"])


def test_runs_of_any_length_are_summed_whole():
    lengths = np.array([1, 2, 9, 10, 11, 1, 40])
    rows = np.random.default_rng(3).normal(size=(lengths.sum(), 5)).astype(np.float32)
    first = np.cumsum(lengths) - lengths
    assert np.allclose(language_model._sums(rows, first, lengths), np.add.reduceat(rows, first), atol=1e-5)


def test_extreme_weights_give_finite_chances():
    words = [b"", *(b"w%d" % i for i in range(40))]
    known = Vocabulary({w: i for i, w in enumerate(words)}, np.ones(len(words)), 1)
    tokens = np.arange(len(words))
    contexts = np.repeat(language_model._contexts(known.tokens([[b"w1"]])[-3:]), len(words), 1)
    for weight in (-1e4, 1e4):
        choices = np.full(1 << 16, weight, np.float32)
        weights = np.full((language_model.FEATURES, language_model.CLASSES), weight, np.float32)
        assert np.isfinite(language_model._log_within(known, choices, contexts, tokens)).all()
        assert np.isfinite(language_model._log_classes(weights, known.bias, language_model._features(contexts))).all()
