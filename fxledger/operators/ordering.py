"""Order statistics without single-partition windows.

``row_number()`` over a window with no partition key moves every row into
one task.  Here a global numbering is a distributed sort followed by
per-partition offsets, and an exact per-group median reads two positions of
that global order, so a group holding a large share of the rows is split
over many sort partitions instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.operators.sizing import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Number all rows 1..n in the given order.

    The sort range-partitions the rows; within a sorted partition
    ``monotonically_increasing_id`` follows the sort order, and its high bits
    name the partition.  The sorted, numbered rows are checkpointed so that
    the per-partition counts and the final numbers see the same partitioning,
    then each row gets its partition's offset (a running sum over one row per
    partition) plus its index within the partition.
    """
    ids = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    numbered = ids.join(offsets, part == F.col("_part"))
    index = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return numbered.withColumn(name, F.col("_offset") + index + 1).drop("_mid", "_part", "_offset")


def group_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of the non-NULL ``value`` per group (mean of the two
    middle values for an even count), one row per group with a value.

    Values are numbered in (keys, value) order; each group's first position
    and count give the one or two middle positions, and only those rows are
    read back.
    """
    vals = df.where(F.col(value).isNotNull()).select(*keys, value)
    numbered = global_row_number(vals, [F.col(k) for k in keys] + [F.col(value)], "_idx")
    bounds = numbered.groupBy(*keys).agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    picks = bounds.select(
        *keys,
        F.explode(
            F.array_distinct(
                F.array(
                    F.col("_first") + F.floor((F.col("_n") - 1) / 2),
                    F.col("_first") + F.floor(F.col("_n") / 2),
                )
            )
        ).alias("_idx"),
    ).select("_idx")
    middle = numbered.join(picks, "_idx", "left_semi")
    return middle.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias(name))
