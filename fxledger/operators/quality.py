"""Data-quality checks and profiles.

Checks read whole tables.  Each table is scanned once: every check on a table
is one conditional count in a single aggregation, and the one-row results are
combined with a cross join of one-row relations and unpivoted into
``(check_name, failure_count)`` rows.  Zero passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.functions.columns import calendar_day, is_blank
from fxledger.schemas import MART_GRAIN, RATE_JOIN_KEY


class QualityGateError(RuntimeError):
    """Raised when any quality check is non-zero."""


class FanoutError(RuntimeError):
    """Raised when the rate join would change the number of operation rows."""


def named_rows(one_row: DataFrame, pairs: Sequence[tuple[str, Column]], label: str,
               value: str) -> DataFrame:
    """Turn a one-row relation into one (name, value) row per pair."""
    items = [F.struct(F.lit(n).alias(label), c.alias(value)) for n, c in pairs]
    return one_row.select(F.inline(F.array(*items)))


def unpivot_counts(one_row: DataFrame, names: Sequence[str], label: str = "check_name",
                   value: str = "failure_count") -> DataFrame:
    """Turn a one-row relation of named counts into (name, count) rows."""
    return named_rows(one_row, [(n, F.col(n).cast("bigint")) for n in names], label, value)


def repeated_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur on more than one row, with ``rows_at_grain``."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows_at_grain"))
        .where(F.col("rows_at_grain") > 1)
    )


def count_repeated_groups(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One-row relation: how many key groups are repeated (not surplus rows)."""
    return repeated_groups(df, keys).agg(F.count(F.lit(1)).alias(name))


def rate_counts(rates: DataFrame) -> DataFrame:
    """Current rates per join key (currency_code, date_update)."""
    return rates.groupBy(*RATE_JOIN_KEY).agg(F.count(F.lit(1)).alias("_rates"))


def operation_key_stats(ops: DataFrame) -> DataFrame:
    """Operation counts per rate join key (currency, day) and blank-id text.

    One partial+final aggregation over the operations; its output has one row
    per currency-day (and per distinct blank id text), so every check below
    works on this small relation instead of joining or re-reading operations.
    """
    blank_text = F.when(is_blank("operation_id") & F.col("operation_id").isNotNull(), F.col("operation_id"))
    return ops.groupBy(
        F.col("currency_code"),
        calendar_day("transaction_dt").alias("day"),
        blank_text.alias("blank_id"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").alias("amount"),
        F.count_if(is_blank("operation_id")).alias("missing_ids"),
        F.count_if(~is_blank("operation_id")).alias("keyed_ids"),
        F.count_if(F.col("amount") < 0).alias("negative"),
    )


def with_join_multiplicity(stats: DataFrame, rates: DataFrame) -> DataFrame:
    """Key statistics with how many rows the rate join gives each operation.

    Joining per-key rate counts to per-key operation counts measures the
    fan-out of the mart's join without producing it.
    """
    counts = rate_counts(rates).select(
        F.col("currency_code").alias("_c"), F.col("date_update").alias("_d"), "_rates"
    )
    joined = stats.join(
        counts, (F.col("currency_code") == F.col("_c")) & (F.col("day") == F.col("_d")), "left"
    )
    return joined.withColumn("joined_rows", F.col("rows") * F.coalesce(F.col("_rates"), F.lit(1)))


def distinct_current_ids(ops: DataFrame) -> Column:
    """Distinct non-NULL ids of *current* operations, the empty id counting as one.

    After the merge every non-blank id is unique, so only blank-but-non-NULL
    ids ('' or spaces, compared exactly) need a distinct count; that keeps the
    exact distinct count from shuffling every id.
    """
    blank_text = F.when(is_blank("operation_id") & F.col("operation_id").isNotNull(), F.col("operation_id"))
    return F.count_if(~is_blank("operation_id")) + F.count_distinct(blank_text)


def operation_checks(ops: DataFrame, rates: DataFrame) -> DataFrame:
    """One row: missing ids, negative amounts, join fan-out rows and fan-out ids.

    ``ops`` must be current operations (non-blank ids unique).
    """
    return checks_from_stats(operation_key_stats(ops), rates)


def stats_sums(stats: DataFrame) -> DataFrame:
    """Per (date_update, currency_from) sums of timed operations, from key statistics."""
    return (
        stats.where(F.col("day").isNotNull())
        .groupBy(F.col("day").alias("date_update"), F.col("currency_code").alias("currency_from"))
        .agg(F.sum("amount").alias("_amount"), F.sum("rows").alias("_rows"))
    )


def checks_from_stats(stats: DataFrame, rates: DataFrame) -> DataFrame:
    """The operation checks of :func:`operation_checks` from key statistics."""
    m = with_join_multiplicity(stats, rates)
    joined_rows = F.coalesce(F.sum("joined_rows"), F.lit(0))
    operation_rows = F.coalesce(F.sum("rows"), F.lit(0))
    distinct_ids = F.coalesce(F.sum("keyed_ids"), F.lit(0)) + F.count_distinct("blank_id")
    return m.agg(
        F.coalesce(F.sum("missing_ids"), F.lit(0)).alias("missing_operation_ids"),
        F.coalesce(F.sum("negative"), F.lit(0)).alias("negative_amounts"),
        F.greatest(joined_rows - operation_rows, F.lit(0)).alias("join_fanout_rows"),
        (joined_rows - distinct_ids).alias("join_fanout_ids"),
        joined_rows.alias("joined_rows"),
        operation_rows.alias("operation_rows"),
    )


def mart_checks(mart: DataFrame) -> DataFrame:
    """One row: repeated mart grains and rows with a NULL USD total."""
    dup = count_repeated_groups(mart, MART_GRAIN, "duplicate_mart_grain")
    missing = mart.agg(F.count_if(F.col("amount_usd_total").isNull()).alias("missing_exchange_rates"))
    return dup.crossJoin(missing)


def rate_checks(rates: DataFrame) -> DataFrame:
    """One row: currency-days with more than one current rate on the join key."""
    return count_repeated_groups(rates, RATE_JOIN_KEY, "duplicate_current_currency_rates")


SUITE = (
    "duplicate_current_currency_rates",
    "duplicate_mart_grain",
    "join_fanout_rows",
    "missing_exchange_rates",
    "missing_operation_ids",
    "negative_amounts",
)


def quality_suite(ops: DataFrame, rates: DataFrame, mart: DataFrame) -> DataFrame:
    """The six warehouse checks as (check_name, failure_count), ordered by name."""
    return suite_from_stats(operation_key_stats(ops), rates, mart)


def suite_from_stats(stats: DataFrame, rates: DataFrame, mart: DataFrame) -> DataFrame:
    """The six checks from operation key statistics, current rates and the mart."""
    row = rate_checks(rates).crossJoin(mart_checks(mart)).crossJoin(checks_from_stats(stats, rates))
    return unpivot_counts(row.select(*SUITE), SUITE).orderBy("check_name")


def failing(checks: DataFrame) -> DataFrame:
    return checks.where(F.col("failure_count") != 0).orderBy("check_name")


def assert_no_fanout(checks_row: DataFrame) -> None:
    """Fail before aggregating when the rate join changes the row count."""
    row = checks_row.select("operation_rows", "joined_rows").first()
    if row["operation_rows"] != row["joined_rows"]:
        raise FanoutError(
            f"Rate join changed row count: {row['operation_rows']} operation rows, "
            f"{row['joined_rows']} joined rows"
        )


class UnexpectedMartRowsError(RuntimeError):
    """Raised when the built mart does not have the expected number of rows."""


def assert_mart_rows(mart: DataFrame, expected: int) -> int:
    """Fail when the mart's row count differs from ``expected``; returns the count."""
    actual = mart.count()
    if actual != expected:
        raise UnexpectedMartRowsError(f"unexpected_mart_rows: {actual} mart rows, expected {expected}")
    return actual


def assert_checks(checks: DataFrame) -> None:
    """Raise one error naming every non-zero check (the suite has six rows)."""
    bad = [(r["check_name"], r["failure_count"]) for r in failing(checks).collect()]
    if bad:
        listing = ", ".join(f"{name}={count}" for name, count in bad)
        raise QualityGateError(f"Quality checks failed: {listing}")


def transaction_profile(ops: DataFrame) -> DataFrame:
    """Row count, distinct ids, first and last day of current operations, as text."""
    day = calendar_day("transaction_dt")
    return _transaction_metrics(
        ops.agg(
            F.count(F.lit(1)).alias("n"),
            distinct_current_ids(ops).alias("ids"),
            F.min(day).alias("lo"),
            F.max(day).alias("hi"),
        )
    )


def transaction_profile_from_stats(stats: DataFrame) -> DataFrame:
    """The same metrics from key statistics (see :func:`operation_key_stats`)."""
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    return _transaction_metrics(
        stats.agg(
            total("rows").alias("n"),
            (total("keyed_ids") + F.count_distinct("blank_id")).alias("ids"),
            F.min("day").alias("lo"),
            F.max("day").alias("hi"),
        )
    )


def _transaction_metrics(row: DataFrame) -> DataFrame:
    return named_rows(
        row,
        [
            ("transactions.row_count", F.col("n").cast("string")),
            ("transactions.distinct_operation_ids", F.col("ids").cast("string")),
            ("transactions.min_date", F.date_format("lo", "yyyy-MM-dd")),
            ("transactions.max_date", F.date_format("hi", "yyyy-MM-dd")),
        ],
        "metric_name",
        "metric_value",
    )


def rate_version_profile(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Raw versions, current rows and superseded versions, as text."""
    raw_n = raw.agg(F.count(F.lit(1)).alias("raw"))
    cur_n = rates.agg(F.count(F.lit(1)).alias("cur"))
    return named_rows(
        raw_n.crossJoin(cur_n),
        [
            ("currencies.raw_row_count", F.col("raw").cast("string")),
            ("currencies.current_row_count", F.col("cur").cast("string")),
            ("currencies.superseded_versions", (F.col("raw") - F.col("cur")).cast("string")),
        ],
        "metric_name",
        "metric_value",
    )


def profile_report(ops: DataFrame, raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Transaction and rate-version metrics together, ordered by name."""
    return transaction_profile(ops).unionByName(rate_version_profile(raw, rates)).orderBy("metric_name")


def profile_from_stats(stats: DataFrame, raw: DataFrame, rates: DataFrame) -> DataFrame:
    """The same report from key statistics."""
    return transaction_profile_from_stats(stats).unionByName(rate_version_profile(raw, rates)).orderBy("metric_name")
