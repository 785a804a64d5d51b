"""Latest-version selection: current rates and current operations.

Both are "keep one row per key, the greatest by some ordering".  They are
written as aggregations (``max`` of a struct, ``max_by``) rather than a
``row_number`` window: an aggregation combines map-side before the shuffle,
so a grain that holds millions of versions reaches the reducer as one row per
map task instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions.columns import is_blank
from fxledger.schemas import RATE_COLUMNS, RATE_GRAIN


def latest_rates(rate_versions: DataFrame) -> DataFrame:
    """Current rate per (currency_code, currency_code_with, date_update).

    The winner has the greatest ``rate_updated_at``, then the greatest
    ``source_row_number``, then the greatest rate; a NULL loses to any value
    at each step.  Spark orders structs field by field with NULL lowest, so
    the maximum of ``struct(rate_updated_at, source_row_number, rate)`` is
    exactly that winner, and those three fields are all the non-key output
    columns.  NULL rates are kept.
    """
    best = F.max(
        F.struct(
            F.col("rate_updated_at"),
            F.col("source_row_number"),
            F.col("currency_with_div"),
        )
    ).alias("best")
    return (
        rate_versions.groupBy(*RATE_GRAIN)
        .agg(best)
        .select(
            F.col("best.source_row_number").alias("source_row_number"),
            *RATE_GRAIN,
            F.col("best.currency_with_div").alias("currency_with_div"),
            F.col("best.rate_updated_at").alias("rate_updated_at"),
        )
        .select(*RATE_COLUMNS)
    )


# Tie-breakers after loaded_at, so that two differing rows of one id
# delivered at the same time still merge to the same row in every query.
DELIVERY_ORDER = [
    "loaded_at",
    "batch_id",
    "account_number_from",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "transaction_dt",
]


def current_operations(deliveries: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Merge delivered batches: one row per operation id, latest delivery wins.

    Rows sharing a non-blank ``operation_id`` collapse to the one with the
    greatest ``loaded_at``; ties go to the greatest ``batch_id``, then to the
    greatest row in column order (NULL lowest), so the winner never depends
    on which columns a caller asks for.  Ids compare exactly.  Rows whose id
    is NULL or blank are each their own operation and are all kept; they
    bypass the shuffle so they can never form one hot key.

    The greatest row is found as one struct that also holds the output, so
    each column goes through the shuffle once.

    ``columns`` limits the output to the columns a caller needs.
    """
    out = list(columns) if columns is not None else list(deliveries.columns)
    order = [c for c in DELIVERY_ORDER if c in deliveries.columns]
    payload = [c for c in out if c != "operation_id"]
    carried = list(dict.fromkeys([*order, *payload]))
    rows = deliveries.select("operation_id", *carried)
    blank = is_blank("operation_id")
    latest = F.max(F.struct(*carried))
    keyed = (
        rows.where(~blank)
        .groupBy("operation_id")
        .agg(latest.alias("latest"))
        .select("operation_id", *[F.col(f"latest.{c}").alias(c) for c in payload])
    )
    loose = rows.where(blank).select("operation_id", *payload)
    return keyed.unionByName(loose).select(*out)
