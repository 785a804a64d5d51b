"""Mixing documents so that domains get target shares of the tokens.

Most documents have no label, so a classifier fitted on those that have one
gives each document a share in every domain.  Each document then gets a
nonnegative rate, how often it is to be used, such that the expected tokens of
the domains match their targets in the least-squares sense.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm.texts import documents
from fxledger.operators.sizing import materialize
from fxledger.sources.tables import read_table

# Shares of the tokens of a training mixture.
TARGETS = {"good": 0.93, "poor": 0.05, "toxic": 0.02}
# Labelled documents to fit the classifier on.
MAX_LABELLED = 10_000
FEATURES = 1 << 14
ROUNDS = 50
TOLERANCE = 1e-6


def domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of labelled documents: toxic, or else good or poor quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain")).where("domain is not null and doc_id is not null")


def memberships(docs: DataFrame, labelled: DataFrame, most: int = MAX_LABELLED) -> tuple[DataFrame, list[str]]:
    """(document, n_tokens, shares) for every row of ``docs``, and the domains that the shares belong to.

    The classifier learns from at most ``most`` rows of ``labelled(doc_id,
    domain)``, those with the smallest hashes.  With fewer than two domains
    there is nothing to tell apart, and every document is wholly in the first.
    """
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), lambda w: w != "")
    rows = docs.select(F.struct(*docs.columns).alias("document"), words.alias("words"))
    chosen = labelled.groupBy("doc_id").agg(F.min("domain").alias("domain")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    examples = materialize(rows.join(F.broadcast(chosen), F.col("document.doc_id") == chosen.doc_id).select("words", "domain"))
    names = sorted(r.domain for r in examples.select("domain").distinct().collect())
    counted = F.size("words").cast("long").alias("n_tokens")
    if len(names) < 2:
        return rows.select("document", counted, F.array(F.lit(1.0)).alias("shares")), names or ["unlabelled"]
    count = HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES)
    scale = Normalizer(inputCol="counts", outputCol="features")
    label = (F.array_position(F.array(*map(F.lit, names)), F.col("domain")) - 1).cast("double").alias("label")
    model = LogisticRegression(maxIter=20, regParam=1e-3, family="multinomial").fit(scale.transform(count.transform(examples.select("words", label))))
    return model.transform(scale.transform(count.transform(rows))).select("document", counted, vector_to_array("probability").alias("shares")), names


def _rate(steps: list[np.ndarray]) -> Column:
    """The rate of a document after steps along its shares, never below zero."""
    rate = "1D"
    if steps:
        table = ", ".join(f"array({', '.join(f'{x!r}D' for x in map(float, s))})" for s in steps)
        along = "aggregate(zip_with(shares, s, (a, b) -> a * b), 0D, (a, b) -> a + b)"
        rate = f"aggregate(array({table}), 1D, (r, s) -> greatest(0D, r - {along}))"
    return F.expr(rate)


def with_rates(members: DataFrame, names: list[str], targets: Mapping[str, float]) -> DataFrame:
    """``members`` with a ``rate`` for each row; the mixture has as many tokens as all rows together.

    Projected gradient steps: each sums the expected tokens by domain over all
    rows, scaled by how the domains overlap in rows that are still used, and
    moves every rate along the row's own shares.  Only sums reach the driver.
    Domains without a target get none; targets of absent domains are dropped.
    """
    weights = np.array([max(0.0, targets.get(n, 0.0)) for n in names])
    k, steps, before = len(names), [], np.inf
    tokens = F.col("n_tokens").cast("double")
    while len(steps) < ROUNDS and weights.any():
        rated = members.select(tokens.alias("n"), "shares", _rate(steps).alias("rate"))
        used = F.when(F.col("rate") > 0, F.col("n")).otherwise(0.0)
        share = [F.col("shares")[i] for i in range(k)]
        sums = rated.agg(
            F.sum("n"),
            *(F.sum(F.col("rate") * F.col("n") * share[i]) for i in range(k)),
            *(F.sum(used * share[i] * share[j]) for i in range(k) for j in range(k)),
        ).first()
        if not sums[0]:
            break
        short = np.array(sums[1 : k + 1]) / sums[0] - weights / weights.sum()
        if (size := np.abs(short).max()) < TOLERANCE or size > before * (1 - 1e-4) and len(steps) > k:
            break
        before = size
        overlap = np.array(sums[k + 1 :]).reshape(k, k) / sums[0]
        steps.append(np.linalg.solve(overlap + 1e-9 * np.eye(k), short))
    return members.withColumn("rate", _rate(steps))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its tokens, its share in each domain, and the rate at which the mixture uses it.

    NULL and empty texts have no tokens and the rate that their shares give.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    members, names = memberships(docs, domains(read_table(spark, data_dir, "labels")))
    rated = with_rates(materialize(members.select("document.doc_id", "n_tokens", "shares")), names, TARGETS)
    return rated.select("doc_id", "n_tokens", F.map_from_arrays(F.array(*map(F.lit, names)), "shares").alias("domains"), "rate")


def mixture(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """Every row of ``docs`` with its ``mix_rate``, which is 0 where the mixture does not use the document."""
    members, names = memberships(docs, labelled)
    rated = with_rates(materialize(members), names, targets)
    return rated.select("document.*", F.col("rate").alias("mix_rate"))
