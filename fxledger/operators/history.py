"""Versions of operations over time, from their deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.columns import is_blank
from fxledger.operators.versions import DELIVERY_ORDER

VERSION_VALUES = [c for c in DELIVERY_ORDER if c not in ("loaded_at", "batch_id")]


def operation_versions(deliveries: DataFrame) -> DataFrame:
    """Every version of each operation with an id, valid from its delivery until the next version's.

    A delivery that repeats the values before it continues their version; a
    return to older values is a new one.  Deliveries of one id and time are
    first reduced to the row that the staging merge prefers, so a window
    holds at most one row per load batch, however often an id is repeated.
    """
    named = deliveries.where(~is_blank("operation_id"))
    tied = F.max(F.struct(*DELIVERY_ORDER[1:])).alias("row")
    delivered = named.groupBy("operation_id", "loaded_at").agg(tied)
    values = F.struct(*(F.col(f"row.{c}").alias(c) for c in VERSION_VALUES))
    by_time = Window.partitionBy("operation_id").orderBy("loaded_at")
    changes = delivered.select("operation_id", "loaded_at", values.alias("values")).withColumn(
        "same", F.col("values").eqNullSafe(F.lag("values").over(by_time))
    )
    return changes.where("not same").select(
        "operation_id",
        F.row_number().over(by_time).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(by_time).alias("valid_to"),
        "values.*",
    )


def all_versions(deliveries: DataFrame) -> DataFrame:
    """As :func:`operation_versions`, with each row without an id as an operation that never changes."""
    loose = deliveries.where(is_blank("operation_id")).select(
        "operation_id",
        F.lit(1).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        *VERSION_VALUES,
    )
    return operation_versions(deliveries).unionByName(loose)
