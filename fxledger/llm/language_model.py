"""Log-probabilities of texts under a maximum-entropy language model.

A token's probability is that of its class given the two tokens before it,
times that of the token within its class given the same.  Both factors use the
same hashed features: the token before, the pair before, and the one before
that alone (a skip).  Classes are predicted by a softmax.  A class is then
halved by frequency until one word is left, and each choice between two halves
is a softmax of its own, so a word costs a few weights and not one for every
word of its class.  Without evidence from its context a word has its relative
frequency.  Every task learns from its own texts by gradient steps, and the
weights are averaged by how often each task saw a feature.

Frequent words are few enough to be known to every task.  The counts of all
others, which grow with the corpus, stay in a table and are joined to the
texts' rare words.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fxledger.llm.texts import documents, lowered_words
from fxledger.operators.sizing import materialize

HEAD = 1 << 16
ALONE, BY_ENDING = 15, 16
CLASSES = ALONE + BY_ENDING + 1
FEATURES = 1 << 15
# Weights of choices within classes: one for every few training tokens, as many as a worker can hold at most.
FEWEST_CHOICES, MOST_CHOICES, TOKENS_PER_CHOICE = 1 << 16, 1 << 21, 8
RATE = 0.5
LARGEST = 80  # of a logit: e to this, times all classes, is still a float32
_TOGETHER = 1 << 14
_COUNTED = 5_000  # texts whose words are counted together
_PARTS = 32
END = b""
_WEIGHTS = "task long, part int, weights binary"
_SCORED = "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, counts double, model double, rare array<struct<word:binary,n:int>>"


class _Numbers(dict):
    """Ranks of frequent words; any other word has a number of its own beyond them and the two marks."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + 2 + zlib.crc32(word)


@dataclass
class Vocabulary:
    """Frequent words by rank, with their counts; rare ones share the last class."""

    ranks: dict[bytes, int]
    counts: np.ndarray
    rare_tokens: int

    def __post_init__(self) -> None:
        n = len(self.ranks)
        self.numbers = _Numbers(self.ranks)
        by_ending = [ALONE + zlib.crc32(w[-2:]) % BY_ENDING if i >= ALONE else i for w, i in self.ranks.items()]
        self.classes = np.array([*by_ending, CLASSES - 1, CLASSES - 1], np.int64)
        totals = np.bincount(self.classes[:n], self.counts, CLASSES)
        self._halve_classes(n)
        self.logs = np.append(np.log10(self.counts + 1.0), [0.0, 0.0])
        totals[-1] = self.rare_tokens
        totals = np.where((totals > 0) | (np.arange(CLASSES) == CLASSES - 1), totals + 1, 1e-30)  # no chance for classes without words
        self.bias = np.log(totals / totals.sum()).astype(np.float32)

    def _halve_classes(self, n: int) -> None:
        """Each word's choices on the way from its class to itself.

        A choice is named by the place where it splits the words, which are
        sorted by class and frequency.
        """
        order = np.argsort(self.classes[:n], kind="stable")
        ends = np.cumsum(np.bincount(self.classes[:n], minlength=CLASSES))
        place, total = np.arange(n), np.concatenate(([0.0], np.cumsum(self.counts[order])))
        high = ends[self.classes[order]]
        low = np.concatenate(([0], ends))[self.classes[order]]
        self.odds = np.zeros(n + 1, np.float32)
        words, choices, sides = [], [], []
        while len(place := place[high - low > 1]):
            low, high = (x[high - low > 1] for x in (low, high))
            split = np.clip(np.searchsorted(total, (total[low] + total[high]) / 2), low + 1, high - 1)
            self.odds[split] = np.log((total[high] - total[split]) / (total[split] - total[low]))
            right = place >= split
            words.append(order[place])
            choices.append(split)
            sides.append(right)
            low, high = np.where(right, split, low), np.where(right, high, split)
        of_word = np.concatenate([*words, np.zeros(0, np.int64)])
        by_word = np.argsort(of_word, kind="stable")
        self.choices = np.concatenate([*choices, np.zeros(0, np.int64)])[by_word].astype(np.uint64)
        self.sides = np.concatenate([*sides, np.zeros(0, bool)])[by_word].astype(np.float32)
        self.steps = np.bincount(of_word, minlength=n + 2)
        self.first = np.cumsum(self.steps) - self.steps

    def path(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All choices that lead to ``tokens``: index of the token, the choice, and its side (1 for the later half)."""
        steps = self.steps[tokens]
        token = np.repeat(np.arange(len(tokens)), steps)
        at = np.arange(len(token)) + np.repeat(self.first[tokens] - np.cumsum(steps) + steps, steps)
        return token, self.choices[at], self.sides[at]

    def tokens(self, texts: list[list[bytes]]) -> np.ndarray:
        """Ranks of all words and ends, two start marks before each text.

        Rare words have numbers of their own beyond those: they are predicted
        as one class, but tell contexts apart.
        """
        rare = len(self.ranks)
        number, end = self.numbers.__getitem__, self.ranks.get(END, rare)
        found: list[int] = []
        for words in texts:
            found += (rare + 1, rare + 1)
            found += map(number, words)
            found.append(end)
        return np.array(found, np.int64)


def _contexts(tokens: np.ndarray) -> np.ndarray:
    """Hashes of the three features of each token but the first two, a row each."""
    before, skipped = tokens[1:-1].astype(np.uint64), tokens[:-2].astype(np.uint64)
    one, two = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = np.stack([(before + np.uint64(1)) * one, (skipped + np.uint64(1)) * two, (before + np.uint64(1)) * two ^ (skipped + np.uint64(7)) * one])
    mixed ^= mixed >> np.uint64(29)
    return mixed * one


def _features(contexts: np.ndarray) -> np.ndarray:
    return (contexts >> np.uint64(64 - FEATURES.bit_length() + 1)).view(np.int64)


def _slots(contexts: np.ndarray, token: np.ndarray, choices: np.ndarray, size: int) -> np.ndarray:
    """Where the weights of each choice under each feature of its token are, a row a feature."""
    mixed = contexts.take(token, 1)
    mixed ^= (choices + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed >>= np.uint64(64 - size.bit_length() + 1)
    return mixed.view(np.int64)


def _leans(known: Vocabulary, weights: np.ndarray, slots: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """Log-odds of the later half at each choice, within what float32 can raise e to."""
    lean = known.odds.take(choice.view(np.int64))
    for own in slots:
        lean += weights.take(own)
    return np.clip(lean, -LARGEST, LARGEST, out=lean)


def _log_within(known: Vocabulary, choices: np.ndarray, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Natural log-probability of each token within its class."""
    token, choice, side = known.path(tokens)
    lean = _leans(known, choices, _slots(contexts, token, choice, len(choices)), choice)
    return -np.bincount(token, np.log1p(np.exp(lean * (1 - 2 * side))), len(tokens))


def _learn_within(known: Vocabulary, choices: np.ndarray, seen: np.ndarray, contexts: np.ndarray, tokens: np.ndarray) -> None:
    """One gradient step for the choices on the way to ``tokens``.

    A weight's steps shrink with how often it was seen, so that all of a call together never exceed two.
    """
    token, choice, side = known.path(tokens)
    slots = _slots(contexts, token, choice, len(choices))
    slope = 2 * (side - 1 / (1 + np.exp(-_leans(known, choices, slots, choice))))
    for own in slots:
        np.add.at(seen, own, np.float32(1))
        np.add.at(choices, own, slope / (seen.take(own) + 3))


def _logits(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> np.ndarray:
    """What speaks for each class at each token, within what float32 can raise e to."""
    logits = weights.take(features[0], 0)
    for f in features[1:]:
        logits += weights.take(f, 0)
    logits += bias
    return np.clip(logits, -LARGEST, LARGEST, out=logits)


def _log_classes(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural log-probabilities of all classes for each token."""
    logits = _logits(weights, bias, features)
    logits -= np.log(np.einsum("ij->i", np.exp(logits)))[:, None]
    return logits


def _sums(rows: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Sums of runs of ``rows``, of which each starts at ``first`` and has ``n`` rows: short runs row by row, all at once."""
    sums, longer = rows.take(first, 0), np.flatnonzero(n > 1)
    for k in range(1, 9):
        sums[longer] += rows.take(first[longer] + k, 0)
        longer = longer[n[longer] > k + 1]
    for i in longer:
        sums[i] += rows[first[i] + 9 : first[i] + n[i]].sum(0)
    return sums


def _batches(tokens: np.ndarray, rare: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens to predict, rare ones as ``rare``, and the hashes of their features, without start marks, in bounded pieces."""
    for i in range(2, len(tokens), _TOGETHER):
        piece = tokens[i - 2 : i + _TOGETHER]
        real = piece[2:] != rare + 1
        yield np.where(piece[2:] > rare, rare, piece[2:])[real], _contexts(piece)[:, real]


def _learn(weights: np.ndarray, seen: np.ndarray, bias: np.ndarray, classes: np.ndarray, features: np.ndarray) -> None:
    """One gradient step; a feature's steps shrink with the root of how often it was seen, and never exceed one."""
    slope = _logits(weights, bias, features)
    np.exp(slope, out=slope)
    slope *= (-1 / np.einsum("ij->i", slope))[:, None]
    slope[np.arange(len(classes)), classes] += 1
    for f in features:
        order = np.argsort(f.astype(np.uint16), kind="stable")  # sorted by radix, as FEATURES fit in 16 bits
        ordered = f[order]
        first = np.flatnonzero(np.diff(ordered, prepend=-1))
        own, n = ordered[first], np.diff(first, append=len(f))
        seen[own] += n
        weights[own] += np.clip(_sums(slope.take(order, 0), first, n) * (RATE / np.sqrt(seen[own]))[:, None], -1, 1)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) of all words and ends of ``texts(text)``; the end is the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (whole.slice(i, _COUNTED) for whole in batches for i in range(0, whole.num_rows, _COUNTED)):
            text = pc.ascii_lower(pc.fill_null(piece["text"], b"").view(pa.string()))
            found = pc.ascii_split_whitespace(text).flatten().view(pa.binary()).value_counts()
            words, n = found.field("values"), found.field("counts")
            real = pc.not_equal(words, END)  # what stands before leading and after trailing white space
            yield pa.RecordBatch.from_arrays([words.filter(real), n.filter(real)], names=["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([END], pa.binary()), pa.array([piece.num_rows], pa.int64())], names=["word", "n"])

    return texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame) -> list[Row]:
    """The ``HEAD`` most frequent words; only words in the same powers of two as those are sorted."""
    power, found, least = F.floor(F.log2("n")), 0, 0
    for size, words in counts.groupBy(power.alias("size")).count().orderBy(F.desc("size")).collect():
        found, least = found + words, size
        if found >= HEAD:
            break
    return counts.where(power >= least).orderBy(F.desc("n"), "word").limit(HEAD).collect()


def fit_weights(texts: DataFrame, vocabulary: Vocabulary, size: int = FEWEST_CHOICES) -> tuple[np.ndarray, np.ndarray]:
    """Weights of classes and of choices within them, ``size`` of the latter (a power of two).

    They are learnt from all of ``texts(text)`` and averaged over the tasks in groups of bounded size.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, task = shared.value, None
        weights, seen = np.zeros((FEATURES, CLASSES), np.float32), np.zeros(FEATURES, np.float32)
        choices, chosen = np.zeros((2, size), np.float32)
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                piece = batch.slice(i, 200)
                task = piece["task"][0].as_py()
                for tokens, contexts in _batches(known.tokens([lowered_words(t) for t in piece["text"].to_pylist()]), len(known.ranks)):
                    if len(tokens):
                        _learn(weights, seen, known.bias, known.classes[tokens], _features(contexts))
                        _learn_within(known, choices, chosen, contexts, tokens)
        if task is not None:
            table = np.concatenate([(weights * seen[:, None]).ravel(), seen, choices * chosen, chosen])
            parts = [p.tobytes() for p in np.split(table, _PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array([task] * _PARTS), pa.array(range(_PARTS), pa.int32()), pa.array(parts)], names=["task", "part", "weights"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(w.as_py(), np.float32) for w in rows["weights"])
        return pa.table({"task": rows["task"][:1], "part": rows["part"][:1], "weights": pa.array([total.tobytes()])})

    sums = texts.select(F.spark_partition_id().cast("long").alias("task"), F.col("text").cast("binary").alias("text")).mapInArrow(learn, _WEIGHTS)
    for _ in range(3):  # 64 tasks to a group, three times
        sums = sums.withColumn("task", F.floor(F.col("task") / 64)).groupBy("task", "part").applyInArrow(add, _WEIGHTS)
    table = np.zeros((_PARTS, (FEATURES * (CLASSES + 1) + 2 * size) // _PARTS), np.float32)
    for r in sums.collect():
        table[r.part] += np.frombuffer(r.weights, np.float32)
    weights, seen, choices, chosen = np.split(table.ravel(), np.cumsum([FEATURES * CLASSES, FEATURES, size]))
    return weights.reshape(FEATURES, CLASSES) / np.maximum(seen, 1)[:, None], choices / np.maximum(chosen, 1)


def _rare_words(known: Vocabulary, texts: list[list[bytes]], tokens: np.ndarray) -> pa.Array:
    """The words of each text that are not frequent, with how often it has them; ``tokens`` are those of ``texts``."""
    words, times, ends, start = [], [], [0], 2
    rare, end = tokens > len(known.ranks) + 1, [] if END in known.ranks else [END]
    for text in texts:
        found = Counter([*compress(text, rare[start : start + len(text)].tolist()), *end])
        start += len(text) + 3
        words += found
        times += found.values()
        ends.append(len(words))
    rare = pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(times, pa.int32())], names=["word", "n"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Each row of ``docs(doc_id, text)`` with its log10 probability under a model of the rows not held out.

    ``base_score`` is the same under single words with add-one smoothing.
    NULL and empty texts consist of their end only.  Words count as known if
    they occur in a text that is not held out.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learnt = docs.where("not held_out").select("text")
    counts = materialize(word_counts(learnt))
    n, v = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    head = most_frequent(counts)
    frequent = np.array([r.n for r in head], float)
    rare_tokens, rare_words = n - int(frequent.sum()), v - len(head)
    vocabulary = Vocabulary({bytes(r.word): i for i, r in enumerate(head)}, frequent, rare_tokens)
    size = min(max(1 << (n // TOKENS_PER_CHOICE).bit_length(), FEWEST_CHOICES), MOST_CHOICES)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, *fit_weights(learnt, vocabulary, size)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, choices = shared.value
        rare = len(known.ranks)
        for batch in (whole.slice(i, 200) for whole in batches for i in range(0, whole.num_rows, 200)):
            texts = [lowered_words(t) for t in batch["text"].to_pylist()]
            tokens = known.tokens(texts)
            chances = [np.zeros(0)]
            for predicted, contexts in _batches(tokens, rare):
                of_class = _log_classes(weights, known.bias, _features(contexts))[np.arange(len(predicted)), known.classes[predicted]]
                chances.append((of_class + _log_within(known, choices, contexts, predicted)) / math.log(10))
            real = tokens[tokens != rare + 1]
            real = np.where(real > rare, rare, real)
            sizes = np.array([len(t) + 1 for t in texts])
            first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            each = (np.add.reduceat(x, first) for x in ((real < rare).astype(np.int64), known.logs[real], np.concatenate(chances)))
            arrays = [batch["row"], batch["doc_id"], batch["held_out"], pa.array(sizes), *map(pa.array, each)]
            arrays.append(_rare_words(known, texts, tokens))
            yield pa.RecordBatch.from_arrays(arrays, names=["row", "doc_id", "held_out", "n_tokens", "n_frequent", "counts", "model", "rare"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "held_out", F.col("text").cast("binary").alias("text"))
    scored = materialize(rows.mapInArrow(score, _SCORED))
    words = scored.select("row", F.explode("rare").alias("r")).select("row", F.col("r.word").alias("word"), F.col("r.n").alias("k"))
    found = words.join(counts, "word").groupBy("row").agg(F.sum("k").alias("known"), F.sum(F.col("k") * F.log10(F.col("n") + 1)).alias("logs"))
    known, logs = F.coalesce("known", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + known).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("counts") + logs - F.col("n_tokens") * math.log10(n + v + 1)).alias("base_score"),
        (F.col("model") + logs - (F.col("n_tokens") - F.col("n_frequent")) * math.log10(rare_tokens + rare_words + 1)).alias("score"),
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a model of six in seven of them."""
    return score_texts(documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
