"""Joining operations to the day's current rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions.columns import calendar_day, usd_amount
from fxledger.operators.sizing import materialize
from fxledger.operators.versions import latest_rates


def prepared_rates(rate_versions: DataFrame) -> DataFrame:
    """Current rates, materialised once, so that Spark knows their size when it joins them.

    The current-rates table has one row per currency, quote currency and day,
    so its size follows the calendar and the currency list, not the volume of
    operations.
    """
    return materialize(latest_rates(rate_versions))


def join_day_rates(ops: DataFrame, rates: DataFrame, quote: int | None = None) -> DataFrame:
    """Left-join each operation to every current rate of its currency and day.

    ``day`` is the calendar date of ``transaction_dt``.  With ``quote=None``
    the quote currency is neither joined nor filtered, as the mart does, so a
    currency-day quoted in several currencies repeats the operation.  With
    ``quote=840`` only USD quotes match, giving at most one rate per
    operation.  Adds ``day``, ``currency_code_with``, ``currency_with_div``
    and ``amount_usd``.
    """
    r = rates
    if quote is not None:
        r = r.where(F.col("currency_code_with") == F.lit(quote))
    r = r.select(
        F.col("currency_code").alias("_rate_currency"),
        F.col("date_update").alias("_rate_day"),
        "currency_code_with",
        "currency_with_div",
    )
    with_day = ops.withColumn("day", calendar_day("transaction_dt"))
    joined = with_day.join(
        r,
        (F.col("currency_code") == F.col("_rate_currency")) & (F.col("day") == F.col("_rate_day")),
        "left",
    ).drop("_rate_currency", "_rate_day")
    return joined.withColumn("amount_usd", usd_amount("amount", "currency_with_div"))
