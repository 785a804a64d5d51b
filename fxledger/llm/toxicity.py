"""Toxicity scores from class-conditional Kneser-Ney models.

Toxic and ordinary texts each get a bigram model.  Counts up to the discount
are given to the backoff, and both models end in the same continuation counts,
so expressions that are rare in either class say nothing about it.  A text is
judged by its length-normalised difference of log-likelihoods: over the whole
text and over its most toxic word and passage, weighed by a logistic
regression on labelled texts that the counts have not seen.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm.texts import bare_words, documents, limit_batches, per_text
from fxledger.operators.sizing import materialize
from fxledger.sources.tables import read_table

# Labelled documents to fit on: half for the counts, half for the weights.
MAX_LABELLED = 20_000
DISCOUNT = 3
PASSAGE = 8
THRESHOLD = 0.5
# Texts counted together before their pairs leave the task; more would only take memory.
_TOGETHER = 500
_COUNTS = "before binary, word binary, toxic long, ordinary long"


@dataclass
class ToxicityModel:
    """Differences of log-likelihood, toxic less ordinary, of words, contexts and pairs; weights of the three features."""

    unseen: float = 0.0
    words: dict[bytes, float] = field(default_factory=dict)
    contexts: dict[bytes, float] = field(default_factory=dict)
    pairs: dict[tuple[bytes, bytes], float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(4))

    @property
    def fitted(self) -> bool:
        """Whether the labels gave any evidence; without it, every score is 0.5."""
        return bool(self.weights.any())

    def features(self, text: bytes | None) -> list[float]:
        """Mean difference over the text, its greatest value for a word, and for a passage; and one."""
        words = bare_words(text)
        if not words:
            return [0.0, 0.0, 0.0, 1.0]
        n = len(words)
        by_word = np.fromiter((self.words.get(w, self.unseen) for w in words), float, n)
        each = by_word.copy()
        if n > 1:
            before = np.fromiter((self.contexts.get(w, 0.0) for w in words[:-1]), float, n - 1)
            pairs = np.fromiter((self.pairs.get(p, math.nan) for p in zip(words, words[1:])), float, n - 1)
            each[1:] = np.where(np.isnan(pairs), each[1:] + before, pairs)
        sums = np.concatenate(([0.0], np.cumsum(each)))
        size = min(PASSAGE, n)
        return [float(sums[-1] / n), float(by_word.max()), float((sums[size:] - sums[:-size]).max() / size), 1.0]

    def score(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights @ self.features(text), -30, 30))))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class with each pair of neighbouring words; the first word follows an empty one."""
    for batch in (whole.slice(i, _TOGETHER) for whole in batches for i in range(0, whole.num_rows, _TOGETHER)):
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            words = bare_words(text)
            found[toxic].update(set(zip([b"", *words], words)))
        keys = list(found[0].keys() | found[1].keys())
        columns = [[k[0] for k in keys], [k[1] for k in keys], [found[1][k] for k in keys], [found[0][k] for k in keys]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.int64(), pa.int64()), strict=True)],
            names=["before", "word", "toxic", "ordinary"],
        )


def _count_models(texts: DataFrame) -> ToxicityModel:
    """The two models' differences, for what is above the discount in either class.

    A word counts once for each word it follows, so copies of one text do not
    make its words typical of a class.
    """
    classes = ("toxic", "ordinary")
    pairs = materialize(texts.mapInArrow(_counts, _COUNTS).groupBy("before", "word").agg(*(F.sum(c).alias(c) for c in classes)))
    words = materialize(pairs.groupBy("word").agg(*(F.count_if(F.col(c) > 0).alias(c) for c in classes), F.count("*").alias("both")))
    rest = [F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"rest_{c}") for c in classes]
    frequent = (F.col("toxic") > DISCOUNT) | (F.col("ordinary") > DISCOUNT)
    *whole, n_pairs = words.agg(F.sum("toxic"), F.sum("ordinary"), *rest, F.sum("both")).first()
    if not whole[0] or not whole[1]:
        return ToxicityModel()

    def likelihood(n: int, total: int, rest: int, backoff: float) -> float:
        return (max(n - DISCOUNT, 0) + rest * backoff) / total if total else backoff

    model = ToxicityModel(unseen=math.log(whole[2] / whole[0]) - math.log(whole[3] / whole[1]))
    chance: dict[bytes, tuple[float, float]] = {}
    for word, *n, both in words.where(frequent).toLocalIterator():
        key = bytes(word)
        chance[key] = tuple(likelihood(n[c], whole[c], whole[2 + c], both / n_pairs) for c in (0, 1))
        model.words[key] = math.log(chance[key][0] / chance[key][1])
    contexts = pairs.groupBy("before").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), *rest)
    seen: dict[bytes, tuple] = {}
    for before, *n in contexts.where(frequent).toLocalIterator():
        seen[bytes(before)] = tuple(n)
        shares = [n[2 + c] / n[c] if n[c] else 1.0 for c in (0, 1)]
        model.contexts[bytes(before)] = math.log(shares[0] / shares[1])
    for before, word, *n in pairs.where(frequent).toLocalIterator():
        context, key = seen[bytes(before)], bytes(word)
        below = chance.get(key, (whole[2] / whole[0] / n_pairs, whole[3] / whole[1] / n_pairs))
        p = [likelihood(n[c], context[c], context[2 + c], below[c]) for c in (0, 1)]
        model.pairs[bytes(before), key] = math.log(p[0] / p[1])
    return model


def _weigh(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, slightly regularised."""
    scale = np.abs(features).max(0) + 1e-9
    x, w = features / scale, np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (toxic - p) - 1e-2 * w)
    return w / scale


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``labelled(text, toxic)``, which the caller keeps to a bounded number of rows.

    Rows are split by a hash of the text, so copies are on the same side.
    Unless both sides have texts of both classes, every score is 0.5.
    """
    limit_batches(labelled.sparkSession)
    rows = materialize(labelled.select(F.col("text").cast("binary").alias("text"), F.col("toxic").cast("int").alias("toxic")))
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    model = _count_models(rows.where(half == 0))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.features(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch["toxic"]], names=["x", "toxic"])

    seen = rows.where(half == 1).mapInArrow(features, "x array<double>, toxic int").collect()
    if model.words and len({r.toxic for r in seen}) == 2:
        model.weights = _weigh(np.array([r.x for r in seen]), np.array([r.toxic for r in seen], float))
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; NULL and empty texts get that of a text without evidence."""
    shared = SparkSession.active().sparkContext.broadcast(model)
    return per_text(lambda texts: [shared.value.score(t) for t in texts], "double", pa.float64())(text)


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """(text, toxic) of at most ``most`` labelled documents, those with the smallest hashes of their ids."""
    ids = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def not_held_out(labels: DataFrame) -> DataFrame:
    """Labels of four in five documents; the rest measures the model."""
    return labels.where(~held_out(F.col("doc_id")))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score and the class it predicts."""
    docs = documents(spark, data_dir)
    model = fit(labelled_documents(docs, not_held_out(read_table(spark, data_dir, "labels"))))
    scored = docs.select("doc_id", toxicity(F.col("text"), model).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose texts score below the threshold, columns unchanged; all rows if the model was not fitted."""
    if not model.fitted:
        return docs
    scored = docs.select(F.struct(*docs.columns).alias("document"), toxicity(F.col("text"), model).alias("score"))
    return scored.where(F.col("score") < THRESHOLD).select("document.*")
