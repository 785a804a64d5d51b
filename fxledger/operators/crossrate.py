"""Cross rates: a USD rate for every currency-day by chaining same-day rates.

Each current rate is a step from ``currency_code`` to ``currency_code_with``
on its day.  The shortest chain to USD is found by a breadth-first search run
for all (currency, day) starts at once: each level is one join of the
frontier with the day's steps.  Per (start, day, node) only the first level
that reaches the node is kept, and at that level only the path with the
smallest list of visited codes -- on a shortest chain no later node can
revisit an earlier one, so this keeps every chain that can still win.  The
number of levels is bounded by the number of currencies, and each level's
relations are bounded by starts times currencies, independent of how many
operations or versions the tables hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.operators.sizing import materialize
from fxledger.schemas import USD


def usd_cross_rates(rates: DataFrame, target: int = USD) -> DataFrame:
    """One row per (currency_code, date_update) of ``rates``: ``usd_rate``
    (product of the chain's rates, DOUBLE) and ``steps`` (INT), both NULL
    when no chain reaches ``target``."""
    steps = materialize(
        rates.where(F.col("currency_with_div").isNotNull()).select(
            F.col("date_update").alias("day"),
            F.col("currency_code").alias("src"),
            F.col("currency_code_with").alias("dst"),
            F.col("currency_with_div").cast("double").alias("rate"),
        )
    )
    starts = materialize(
        rates.select(F.col("currency_code").alias("start"), F.col("date_update").alias("day")).distinct()
    )
    path_type = "array<int>"
    found = starts.where(F.col("start") == target).select(
        "start", "day", F.lit(1.0).alias("usd_rate"), F.lit(0).alias("steps")
    )
    frontier = starts.where(F.col("start") != target).select(
        "start", "day", F.col("start").alias("node"),
        F.array().cast(path_type).alias("path"), F.lit(1.0).alias("product"),
    )
    seen = frontier.select("start", "day", "node")
    found, frontier, seen = materialize(found), materialize(frontier), materialize(seen)
    level = 0
    while frontier.take(1):
        level += 1
        nxt = (
            frontier.join(steps, (frontier.day == steps.day) & (frontier.node == steps.src))
            .where(~F.array_contains(F.col("path"), F.col("dst")) & (F.col("dst") != F.col("start")))
            .select(
                "start", frontier.day, F.col("dst").alias("node"),
                F.concat(F.col("path"), F.array(F.col("dst"))).alias("path"),
                (F.col("product") * F.col("rate")).alias("product"),
            )
            .join(seen, ["start", "day", "node"], "left_anti")
            .groupBy("start", "day", "node")
            .agg(F.min(F.struct("path", "product")).alias("best"))
            .select("start", "day", "node", "best.path", "best.product")
        )
        nxt = materialize(nxt)
        arrived = nxt.where(F.col("node") == target).select(
            "start", "day", F.col("product").alias("usd_rate"), F.lit(level).alias("steps")
        )
        found = materialize(found.unionByName(arrived))
        solved = arrived.select("start", "day")
        frontier = materialize(
            nxt.where(F.col("node") != target).join(solved, ["start", "day"], "left_anti")
        )
        seen = materialize(seen.unionByName(nxt.select("start", "day", "node")))
    return starts.join(found, ["start", "day"], "left").select(
        F.col("start").alias("currency_code"),
        F.col("day").alias("date_update"),
        "usd_rate",
        F.col("steps").cast("int").alias("steps"),
    )
