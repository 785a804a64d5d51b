"""The daily currency mart and its roll-ups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.columns import calendar_day, round_money
from fxledger.schemas import MART_COLUMNS, MART_GRAIN, USD


def mart_measures() -> list[Column]:
    """Native total, USD total (rounded once, after summing) and joined rows."""
    return [
        round_money(F.sum("amount")).alias("amount_total"),
        round_money(F.sum("amount_usd")).alias("amount_usd_total"),
        F.count(F.lit(1)).alias("transaction_count"),
    ]


def daily_mart(
    ops: DataFrame,
    rates: DataFrame,
    start: date | None = None,
    end: date | None = None,
    extra_keys: Sequence[Column] = (),
) -> DataFrame:
    """Per day and currency: sum(amount), sum(amount * rate), count(*).

    Operations without a time are left out; each one joins every current rate
    of its currency and day (a missing rate keeps it once with NULL); status
    is not filtered; a NULL currency is its own group.  ``start``/``end``
    restrict to an inclusive window of calendar days.

    The rate is the same for every operation of a currency-day, so the
    operations are first summed per (day, currency) -- a partial + final
    aggregation that combines map-side -- and only those sums meet the
    rates: ``sum(amount * rate) = sum(amount) * rate`` exactly in decimals,
    and a currency-day quoted k times counts its operations k times, as the
    row-level join would.  Each group sum is cast to decimal(19,4) so that its
    product with a decimal(18,8) rate keeps all 12 decimals; any sum that
    does not fit would overflow the mart's decimal(18,4) total as well.
    """
    return mart_from_sums(day_currency_sums(ops, start, end, extra_keys), rates)


def day_currency_sums(
    ops: DataFrame, start: date | None = None, end: date | None = None, extra_keys: Sequence[Column] = ()
) -> DataFrame:
    """Timed operations summed per (date_update, currency_from[, extra keys]):
    ``_amount`` (sum of amounts) and ``_rows``."""
    timed = ops.where(F.col("transaction_dt").isNotNull()).withColumn(
        "date_update", calendar_day("transaction_dt")
    )
    if start is not None:
        timed = timed.where(F.col("date_update") >= F.lit(start))
    if end is not None:
        timed = timed.where(F.col("date_update") <= F.lit(end))
    keys = [F.col("date_update"), F.col("currency_code").alias("currency_from"), *extra_keys]
    return timed.groupBy(*keys).agg(F.sum("amount").alias("_amount"), F.count(F.lit(1)).alias("_rows"))


def mart_from_sums(sums: DataFrame, rates: DataFrame) -> DataFrame:
    """Mart rows from per-group sums: each group meets every current rate of
    its currency and day, and the totals are rounded once."""
    extra = [c for c in sums.columns if c not in ("date_update", "currency_from", "_amount", "_rows")]
    day_rates = rates.select(
        F.col("currency_code").alias("_rate_currency"),
        F.col("date_update").alias("_rate_day"),
        "currency_with_div",
    )
    joined = sums.join(
        day_rates,
        (F.col("currency_from") == F.col("_rate_currency")) & (F.col("date_update") == F.col("_rate_day")),
        "left",
    )
    usd = F.col("_amount").cast("decimal(19,4)") * F.col("currency_with_div")
    out = joined.groupBy("date_update", "currency_from", *extra).agg(
        round_money(F.sum("_amount")).alias("amount_total"),
        round_money(F.sum(usd)).alias("amount_usd_total"),
        F.sum("_rows").alias("transaction_count"),
    )
    return out.select(*MART_COLUMNS[:2], *extra, *MART_COLUMNS[2:])


def mart_at_last_rates(sums: DataFrame, rates: DataFrame) -> DataFrame:
    """Mart rows that take the dollar rate of their day or, without one, of the last day before.

    Sums and rates both have one row per currency and day, so a window over
    one currency is bounded by the calendar.  Group sums are converted as in
    :func:`daily_mart`, and a group takes one rate, so nothing counts twice.
    """
    quoted = rates.where(
        (F.col("currency_code_with") == USD) & F.col("currency_with_div").isNotNull() & F.col("currency_code").isNotNull()
    ).select(
        "date_update", F.col("currency_code").alias("currency_from"), F.struct("date_update", "currency_with_div").alias("rate")
    )
    until_day = Window.partitionBy("currency_from").orderBy("date_update").rangeBetween(Window.unboundedPreceding, 0)
    priced = sums.unionByName(quoted, allowMissingColumns=True).withColumn("rate", F.max("rate").over(until_day))
    return priced.where("_rows is not null").select(
        "date_update",
        "currency_from",
        round_money("_amount", 28).alias("amount_total"),
        round_money(F.col("_amount").cast("decimal(19,4)") * F.col("rate.currency_with_div"), 38).alias("amount_usd_total"),
        F.col("_rows").alias("transaction_count"),
        F.col("rate.date_update").alias("rate_date"),
    )


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Grains whose row differs between two states of the mart, with the values of both.

    Both sides are added up by grain, so NULL currencies meet without a
    NULL-safe join.  A row that only one side repeats counts as changed.
    """
    measures = MART_COLUMNS[2:]
    sides = before.select(*MART_COLUMNS, F.lit(True).alias("old")).union(after.select(*MART_COLUMNS, F.lit(False)))
    row = F.struct(*measures)
    met = sides.groupBy(*MART_GRAIN).agg(
        F.max(F.when(F.col("old"), row)).alias("was"),
        F.max(F.when(~F.col("old"), row)).alias("now"),
        (F.count_if("old") == F.count_if(~F.col("old"))).alias("as_often"),
    )
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return met.where(~(F.col("was").eqNullSafe(F.col("now")) & F.col("as_often"))).select(
        *MART_GRAIN,
        change.alias("change"),
        *(F.col(f"was.{c}").alias(f"{c}_before") for c in measures),
        *(F.col(f"now.{c}").alias(c) for c in measures),
    )


def monthly_rollup(mart: DataFrame) -> DataFrame:
    """Month x currency rows, month subtotals and a grand total.

    ``rollup`` produces all three levels in one aggregation; ``grouping_id``
    tells a subtotal from a NULL currency.
    """
    month = F.trunc("date_update", "month").alias("month")
    rolled = mart.rollup(month, F.col("currency_from")).agg(
        F.grouping_id().alias("_gid"),
        F.sum("amount_usd_total").cast("decimal(38,4)").alias("amount_usd_total"),
        F.sum("transaction_count").alias("transaction_count"),
        F.count_distinct("date_update").alias("days"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("currency"))
        .when(F.col("_gid") == 1, F.lit("month"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(
        level.alias("level"),
        "month",
        "currency_from",
        "amount_usd_total",
        "transaction_count",
        "days",
    )


def trailing_days(mart: DataFrame, days: int = 7) -> DataFrame:
    """Per currency and day, sums over the trailing ``days`` calendar days.

    The mart is already aggregated to one row per currency and day, so each
    window partition holds at most one row per calendar day of one currency.
    """
    ordered = Window.partitionBy("currency_from").orderBy(F.unix_date("date_update")).rangeBetween(
        -(days - 1), 0
    )
    rows = mart.where(F.col("currency_from").isNotNull())
    return rows.select(
        "currency_from",
        "date_update",
        F.sum("amount_usd_total").over(ordered).cast("decimal(38,4)").alias("usd_7d"),
        F.sum("transaction_count").over(ordered).alias("count_7d"),
        F.count(F.lit(1)).over(ordered).cast("int").alias("days_present"),
    )
