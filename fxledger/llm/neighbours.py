"""Nearest vectors by several shifted Hilbert curves.

Each curve orders all vectors by a Hilbert index of a random projection.
Vectors close to each other are mostly close on some curve, so a query meets
only the vectors in a window around it on each, and exact distances rank what
the windows hold.  The width of the windows comes from the data: it is measured
on exact neighbours of a bounded number of queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.operators.ordering import global_row_number
from fxledger.operators.sizing import materialize
from fxledger.sources.tables import read_table

CURVES = 8
DIMENSIONS, BITS = 8, 7
BLOCK = 2048
# Queries that measure the windows, and the share of their true neighbours that the windows must hold.
MEASURED = 200
RECALL = 0.97
_HITS = "query_id long, vec_id long, score double"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points with whole coordinates (a row each) below 2 ** bits.

    The bits of the coordinates are rotated and reflected from the highest
    down, Gray-coded, and interleaved.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for row in x:
            turned = row >> bit & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(turned, low, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            index = index << 1 | row >> bit & 1
    return index


def _vectors(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float)


def _nearest(vec_ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int) -> list[tuple[float, int]]:
    """The ``k`` nearest as (distance, vec_id), ties to the smaller id, without the query itself."""
    distance = np.sqrt(((vectors - query) ** 2).sum(1))
    distance[vec_ids == query_id] = np.inf
    near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1]) if len(distance) > k else range(len(distance))
    return heapq.nsmallest(k, ((float(distance[i]), int(vec_ids[i])) for i in near if np.isfinite(distance[i])))


def _hits(found: list[tuple[int, int, float]]) -> pa.Table:
    ids, others, scores = zip(*found) if found else ((), (), ())
    return pa.table({"query_id": pa.array(ids, pa.int64()), "vec_id": pa.array(others, pa.int64()), "score": pa.array(scores, pa.float64())})


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return hits.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) in double precision, without vectors that are NULL, empty, zero or hold NULL or non-finite components."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select("vec_id", v.alias("v")).where(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each of ``queries(vec_id, v)`` its ``k`` nearest of ``vectors(vec_id, v)``: (query_id, rank, vec_id, score).

    Scores are exact distances.  All vectors have the same length.  Of equal
    vectors only the ``k + 1`` with the smallest ids can be among the nearest,
    so only those go onto the curves.  Rows that repeat a vec_id and vector
    count once.
    """
    copies = Window.partitionBy("v").orderBy("vec_id")
    distinct = materialize(vectors.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))
    asked = materialize(queries.distinct())
    each = distinct.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.avg("x"), F.var_pop("x")).orderBy("i").collect()
    if not each:
        return distinct.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    mean, spread = np.array([r[1] for r in each]), np.sqrt(np.mean([r[2] for r in each])) or 1.0
    rng = np.random.default_rng(5)
    axes = rng.standard_normal((CURVES, len(mean), DIMENSIONS)) / np.sqrt(len(mean))
    shifts = rng.random((CURVES, DIMENSIONS))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = (_vectors(batch["v"]) - mean) / spread
            for c in range(CURVES):
                # Three deviations to either side fill half of the range, and the shift moves them within it.
                places = np.clip(x @ axes[c] / 6 + 0.5, 0, 1) + shifts[c]
                key = hilbert_index(np.minimum(places * (1 << BITS - 1), (1 << BITS) - 1), BITS)
                columns = [pa.array(np.full(len(x), c)), pa.array(key), batch["vec_id"], batch["v"], batch["asked"]]
                yield pa.RecordBatch.from_arrays(columns, names=["curve", "key", "vec_id", "v", "asked"])

    both = distinct.select("vec_id", "v", F.lit(False).alias("asked")).union(asked.select("vec_id", "v", F.lit(True)))
    placed = both.mapInArrow(keys, "curve long, key long, vec_id long, v array<double>, asked boolean")
    ordered = materialize(global_row_number(placed, [F.col("curve"), F.col("key"), F.col("vec_id")], "at"))
    width = _window(distinct, asked, ordered, k)

    shares = 1 + 2 * width // (100 * BLOCK)  # queries of one block are dealt to so many tasks
    block = lambda at: F.floor(at / BLOCK)
    rows = ordered.where("not asked").select(block(F.col("at")).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "vec_id", "v")
    around = F.sequence(block(F.greatest(F.col("at") - width, F.lit(0))), block(F.col("at") + width))
    sent = ordered.where("asked").select(F.explode(around).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(shares)).cast("int").alias("share"), "vec_id", "v")

    def search(some: pa.Table, wanted: pa.Table) -> pa.Table:
        if not some.num_rows or not wanted.num_rows:
            return _hits([])
        ids, first = np.unique(some["vec_id"].to_numpy(), return_index=True)  # a block can hold parts of several curves
        block_vectors = _vectors(some["v"].take(first))
        found = zip(wanted["vec_id"].to_pylist(), _vectors(wanted["v"]))
        return _hits([(q, i, d) for q, v in found for d, i in _nearest(ids, block_vectors, q, v, k)])

    hits = rows.groupBy("block", "share").cogroup(sent.distinct().groupBy("block", "share")).applyInArrow(search, _HITS)
    return _best(hits, k).select("query_id", "rank", "vec_id", "score")


def exact_neighbours(vectors: DataFrame, queries: list[tuple[int, list[float]]], k: int) -> DataFrame:
    """The ``k`` nearest vectors of a bounded list of queries, by comparing each with every vector."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, all_vectors = batch["vec_id"].to_numpy(), _vectors(batch["v"])
            found = [(q, i, d) for q, v in queries for d, i in _nearest(ids, all_vectors, q, np.array(v), k)] if len(ids) else []
            yield from _hits(found).to_batches()

    return _best(vectors.select("vec_id", "v").mapInArrow(compare, _HITS), k)


def _window(vectors: DataFrame, queries: DataFrame, ordered: DataFrame, k: int) -> int:
    """How far to look to either side so that some curve shows the wanted share of true neighbours."""
    some = [(r.vec_id, r.v) for r in queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED).collect()]
    pairs = F.broadcast(exact_neighbours(vectors, some, k).select("query_id", "vec_id"))
    at = ordered.where("asked").select("curve", F.col("vec_id").alias("query_id"), F.col("at").alias("here"))
    gaps = ordered.where("not asked").join(pairs, "vec_id").join(at, ["curve", "query_id"])
    least = gaps.groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("at") - F.col("here"))).alias("gap"))
    return int(least.agg(F.percentile("gap", F.lit(RECALL))).first()[0] or 0) + 1


def neighbours_of_every_hundredth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of those whose vec_id is divisible by 100, among all others."""
    vectors = usable(read_table(spark, data_dir, "embeddings"))
    found = nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
