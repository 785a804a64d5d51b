"""As-of join: each event with the latest version issued at or before it.

Spark has no as-of join, and an equi-join on the group key followed by a
time filter would emit every (event, version) pair of a group.  Instead the
events and the versions of a group are interleaved in time order and each
event takes the last version seen before it (``last(..., ignorenulls)`` over
a running window).

A group (here a currency-day) can hold a large share of all events, so the
window is partitioned by (group, time bucket) rather than by group alone.
Each bucket starts from a *seed*: the best version of all earlier buckets.
Seeds come from the versions aggregated per (group, bucket) -- a relation
bounded by groups times buckets -- and a running maximum over buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SEED, _VERSION, _EVENT = 0, 1, 2


def seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def _bucket_seeds(event_buckets: DataFrame, per_bucket: DataFrame, group: Sequence[str]) -> DataFrame:
    """For each (group, event bucket), the best version of all earlier buckets.

    Both inputs are small.  Version buckets and event buckets are merged in
    bucket order; an event bucket sorts before the version bucket of the
    same number, so a running maximum over the rows before it covers exactly
    the earlier version buckets.
    """
    cand_type = per_bucket.schema["_best"].dataType
    ev = event_buckets.select(*group, "_bucket", F.lit(1).alias("_k"), F.lit(None).cast(cand_type).alias("_best"))
    vb = per_bucket.select(*group, "_bucket", F.lit(2).alias("_k"), "_best")
    before = Window.partitionBy(*group).orderBy("_bucket", "_k").rowsBetween(Window.unboundedPreceding, -1)
    merged = ev.unionByName(vb).withColumn("_seed", F.max("_best").over(before))
    return merged.where(F.col("_k") == 1).select(*group, "_bucket", "_seed")


def asof_latest(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    day: str,
    event_time: str,
    version_time: str,
    rank: Sequence[str],
    payload: Sequence[str],
    bucket_seconds: int = 60,
    bucket_source: DataFrame | None = None,
) -> DataFrame:
    """Attach to each event the best version of its group issued not after it.

    ``keys`` plus ``day`` (a date column present on both sides) name the
    group; events happen on ``day``.  A version qualifies when its
    ``version_time`` is not NULL and not after the event's ``event_time``;
    among those the winner has the greatest ``version_time``, then the
    greatest ``rank`` columns in order (NULL lowest).  Returns the event
    columns plus ``payload`` columns of the winner, prefixed ``asof_`` (NULL
    when none qualifies).  Versions issued before the day count for all of
    its events; versions issued after the day can never qualify.

    ``bucket_source`` (optional, with the group columns and ``event_time``)
    names the buckets that need a seed; any superset of the events' buckets
    works, so a caller can pass a cheap projection of the raw input instead
    of having ``events`` computed a second time.
    """
    group = [*keys, day]
    order_fields = list(dict.fromkeys([version_time, *rank]))
    extra = [c for c in payload if c not in order_fields]
    best = F.struct(*[F.col(c) for c in order_fields + extra])

    day_start = F.col(day).cast("timestamp_ntz")
    issued_before = F.col(version_time) < day_start
    issued_within = (F.col(version_time) >= day_start) & (F.to_date(F.col(version_time)) == F.col(day))
    v = (
        versions.where(F.col(version_time).isNotNull() & (issued_before | issued_within))
        .withColumn(
            "_bucket",
            F.when(issued_before, F.lit(-1)).otherwise(
                F.floor(seconds_of_day(F.col(version_time)) / bucket_seconds).cast("int")
            ),
        )
        .withColumn("_cand", best)
    )
    cand_type = v.schema["_cand"].dataType

    per_bucket = v.groupBy(*group, "_bucket").agg(F.max("_cand").alias("_best"))
    e = events.withColumn(
        "_bucket", F.floor(seconds_of_day(F.col(event_time)) / bucket_seconds).cast("int")
    )
    source = e if bucket_source is None else bucket_source.withColumn(
        "_bucket", F.floor(seconds_of_day(F.col(event_time)) / bucket_seconds).cast("int")
    )
    seeds = _bucket_seeds(source.select(*group, "_bucket").distinct(), per_bucket, group)

    event_cols = [c for c in events.columns if c not in group]
    nulls = {c: F.lit(None).cast(events.schema[c].dataType) for c in event_cols}

    def rows(df: DataFrame, kind: int, t: Column, cand: Column, carry_events: bool) -> DataFrame:
        cols = [F.col(c) if carry_events else nulls[c].alias(c) for c in event_cols]
        return df.select(
            *group, "_bucket", *cols,
            t.alias("_t"), F.lit(kind).alias("_kind"), cand.alias("_cand"),
        )

    stream = (
        rows(e, _EVENT, F.col(event_time), F.lit(None).cast(cand_type), True)
        .unionByName(rows(v.where(F.col("_bucket") >= 0), _VERSION, F.col(version_time), F.col("_cand"), False))
        .unionByName(rows(seeds, _SEED, F.lit(None).cast("timestamp_ntz"), F.col("_seed"), False))
    )
    # Seed first; then by time, versions before events at equal time, and
    # versions at equal time in rank order, so the last candidate seen is the best.
    running = (
        Window.partitionBy(*group, "_bucket")
        .orderBy(F.col("_kind") != _SEED, F.col("_t"), F.col("_kind"), F.col("_cand"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = stream.withColumn("_win", F.last("_cand", ignorenulls=True).over(running)).where(
        F.col("_kind") == _EVENT
    )
    return matched.select(
        *events.columns, *[F.col(f"_win.{c}").alias(f"asof_{c}") for c in payload]
    )
