"""Mart queries: the daily currency mart and the analyses built on it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.functions.columns import calendar_day, normalise_key, round_money
from fxledger.operators import mart as mart_ops
from fxledger.operators.rates import join_day_rates
from fxledger.plans.common import (
    CURRENT_OPERATIONS_SQL,
    CURRENT_RATES_SQL,
    DAILY_MART_SQL_BODY,
    MART_INPUT,
    current_rates,
    join_rates,
    operations,
    with_clause,
)
from fxledger.schemas import USD
from fxledger.sources import tables

MART_WINDOW = (date(2024, 2, 10), date(2024, 2, 20))
EXPECTED_MART_ROWS = 2184  # 91 days times 24 active currencies
TOP_ACCOUNTS = 100

_BASE = with_clause(CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL, DAILY_MART_SQL_BODY)


def build_daily_mart(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The daily mart from the input tables.  Operations are summed per
    currency-day before they meet the rates, so the current rates are left
    as a lazy aggregate and AQE picks the join of the two small sides."""
    ops = operations(spark, data_dir, MART_INPUT)
    return mart_ops.daily_mart(ops, current_rates(spark, data_dir), start, end)


def daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and currency: native total, USD total and transaction count."""
    return build_daily_mart(spark, data_dir)


DAILY_MART_SQL = _BASE + " select * from daily"


def daily_mart_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart for the inclusive window 2024-02-10 .. 2024-02-20."""
    return build_daily_mart(spark, data_dir, *MART_WINDOW)


DAILY_MART_WINDOW_SQL = (
    _BASE + " select * from daily where date_update between date '2024-02-10' and date '2024-02-20'"
)


def converted_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current operation with its day, matching current rate(s) and USD amount."""
    ops = operations(spark, data_dir, MART_INPUT)
    joined = join_day_rates(ops, join_rates(spark, data_dir))
    return joined.select(
        "operation_id",
        "day",
        "currency_code",
        "amount",
        "currency_code_with",
        "currency_with_div",
        "amount_usd",
    )


CONVERTED_OPERATIONS_SQL = with_clause(CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL) + """
select o.operation_id, cast(o.transaction_dt as date) as day, o.currency_code, o.amount,
       r.currency_code_with, r.currency_with_div,
       cast(cast(o.amount as decimal(28,4)) * r.currency_with_div as decimal(37,12)) as amount_usd
from current_ops o
left join current_rates r
  on o.currency_code = r.currency_code and cast(o.transaction_dt as date) = r.date_update
"""


def daily_mart_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart split by normalised status (trimmed, lower-cased)."""
    ops = operations(spark, data_dir, MART_INPUT + ["status"])
    status = F.lower(F.trim(F.col("status"))).alias("status")
    return mart_ops.daily_mart(ops, current_rates(spark, data_dir), extra_keys=[status])


DAILY_MART_BY_STATUS_SQL = with_clause(CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL) + """
select cast(o.transaction_dt as date) as date_update, o.currency_code as currency_from,
       lower(trim(o.status, ' ')) as status,
       cast(sum(o.amount) as decimal(18,4)) as amount_total,
       cast(sum(cast(o.amount as decimal(28,4)) * r.currency_with_div) as decimal(18,4)) as amount_usd_total,
       cast(count(*) as bigint) as transaction_count
from current_ops o
left join current_rates r
  on o.currency_code = r.currency_code and cast(o.transaction_dt as date) = r.date_update
where o.transaction_dt is not null
group by 1, 2, 3
"""


def monthly_currency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mart rolled up to month x currency, month subtotals and a grand total."""
    return mart_ops.monthly_rollup(build_daily_mart(spark, data_dir))


MONTHLY_CURRENCY_ROLLUP_SQL = _BASE + """
select case grouping(month, currency_from) when 0 then 'currency' when 1 then 'month' else 'all' end
           as level,
       month, currency_from,
       cast(sum(amount_usd_total) as decimal(38,4)) as amount_usd_total,
       cast(sum(transaction_count) as bigint) as transaction_count,
       cast(count(distinct date_update) as bigint) as days
from (select *, cast(date_trunc('month', date_update) as date) as month from daily)
group by rollup (month, currency_from)
"""


def rolling_7day_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency and day, USD value and count over the trailing seven days."""
    return mart_ops.trailing_days(build_daily_mart(spark, data_dir), 7)


ROLLING_7DAY_USD_SQL = _BASE + """
select a.currency_from, a.date_update,
       cast(sum(b.amount_usd_total) as decimal(38,4)) as usd_7d,
       cast(sum(b.transaction_count) as bigint) as count_7d,
       cast(count(*) as integer) as days_present
from daily a join daily b
  on a.currency_from = b.currency_from
 and b.date_update between a.date_update - interval 6 day and a.date_update
where a.currency_from is not null
group by 1, 2
"""


def _usd_valued(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Current operations with their USD value from the 840-quoted current rate."""
    ops = operations(spark, data_dir, ["currency_code", "amount", "transaction_dt", *columns])
    return join_day_rates(ops, join_rates(spark, data_dir), quote=USD)


_USD_VALUED_SQL = with_clause(CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL) + """,
valued as (
    select o.*, cast(o.transaction_dt as date) as day,
           cast(o.amount as decimal(28,4)) * r.currency_with_div as amount_usd
    from current_ops o
    left join current_rates r
      on o.currency_code = r.currency_code and r.currency_code_with = 840
     and cast(o.transaction_dt as date) = r.date_update
)"""


def country_currency_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume per normalised country and currency, native and USD."""
    valued = _usd_valued(spark, data_dir, ["country"])
    return valued.groupBy(
        normalise_key("country", case="upper").alias("country"), "currency_code"
    ).agg(
        F.count(F.lit(1)).alias("operations"),
        F.sum("amount").alias("amount_total"),
        round_money(F.sum("amount_usd"), 38).alias("amount_usd_total"),
    )


COUNTRY_CURRENCY_VOLUME_SQL = _USD_VALUED_SQL + """
select case when trim(country, ' ') = '' then null else upper(trim(country, ' ')) end as country,
       currency_code,
       cast(count(*) as bigint) as operations,
       cast(sum(amount) as decimal(28,4)) as amount_total,
       cast(sum(amount_usd) as decimal(38,4)) as amount_usd_total
from valued group by 1, 2
"""


def account_daily_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised paying account and day: operations, currencies, USD value.

    The clearing account is one hot key; every measure here is partially
    aggregated map-side, and the distinct-currency count first groups by
    (account, day, currency), which collapses the hot key to a handful of
    rows per task before the shuffle.
    """
    valued = _usd_valued(spark, data_dir, ["account_number_from"]).where(
        F.col("transaction_dt").isNotNull()
    )
    return valued.groupBy(
        normalise_key("account_number_from").alias("account"), F.col("day")
    ).agg(
        F.count(F.lit(1)).alias("operations"),
        F.count_distinct("currency_code").alias("currencies"),
        round_money(F.sum("amount_usd"), 38).alias("amount_usd_total"),
        F.count_if(F.col("amount_usd").isNull()).alias("unconverted"),
    )


ACCOUNT_DAILY_USD_SQL = _USD_VALUED_SQL + """
select case when trim(account_number_from, ' ') = '' then null
            else lower(trim(account_number_from, ' ')) end as account,
       day,
       cast(count(*) as bigint) as operations,
       cast(count(distinct currency_code) as bigint) as currencies,
       cast(sum(amount_usd) as decimal(38,4)) as amount_usd_total,
       cast(count(*) filter (where amount_usd is null) as bigint) as unconverted
from valued where transaction_dt is not null group by 1, 2
"""


def top_accounts_by_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 accounts with the largest USD total over the whole period.

    Per-account totals are a partial+final aggregation; the top 100 is taken
    with an ordered limit (a per-partition top-k, then a merge), and only
    those 100 rows are ranked.
    """
    valued = _usd_valued(spark, data_dir, ["account_number_from"])
    per_account = (
        valued.withColumn("account", normalise_key("account_number_from"))
        .where(F.col("account").isNotNull())
        .groupBy("account")
        .agg(
            round_money(F.sum("amount_usd"), 38).alias("usd_total"),
            F.count(F.lit(1)).alias("operations"),
        )
        .where(F.col("usd_total").isNotNull())
    )
    top = per_account.orderBy(F.col("usd_total").desc(), F.col("account").asc()).limit(TOP_ACCOUNTS)
    ranked = Window.orderBy(F.col("usd_total").desc(), F.col("account").asc())
    return top.select(
        F.row_number().over(ranked).cast("int").alias("rank"), "account", "usd_total", "operations"
    )


TOP_ACCOUNTS_BY_USD_SQL = _USD_VALUED_SQL + """,
per_account as (
    select lower(trim(account_number_from, ' ')) as account,
           cast(sum(amount_usd) as decimal(38,4)) as usd_total,
           cast(count(*) as bigint) as operations
    from valued
    where account_number_from is not null and trim(account_number_from, ' ') <> ''
    group by 1
)
select cast(row_number() over (order by usd_total desc, account asc) as integer) as rank,
       account, usd_total, operations
from per_account where usd_total is not null
order by usd_total desc, account asc limit 100
"""


def missing_rate_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency-days with operations but no current rate in any quote currency.

    Operations are aggregated per currency-day first, so the anti-join
    compares two relations of one row per currency-day.
    """
    ops = operations(spark, data_dir, ["currency_code", "amount", "transaction_dt"])
    days = ops.select("currency_code", "amount", calendar_day("transaction_dt").alias("day")).where(
        F.col("currency_code").isNotNull() & F.col("day").isNotNull()
    )
    rated = join_rates(spark, data_dir).select(
        "currency_code", F.col("date_update").alias("day")
    ).distinct()
    per_grain = days.groupBy("currency_code", "day").agg(
        F.count(F.lit(1)).alias("operations"), F.sum("amount").alias("amount_total")
    )
    return per_grain.join(rated, ["currency_code", "day"], "left_anti")


MISSING_RATE_GRAINS_SQL = with_clause(CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL) + """
select o.currency_code, cast(o.transaction_dt as date) as day,
       cast(count(*) as bigint) as operations, cast(sum(o.amount) as decimal(28,4)) as amount_total
from current_ops o
where o.currency_code is not null and o.transaction_dt is not null
  and not exists (select 1 from current_rates r
                  where r.currency_code = o.currency_code
                    and r.date_update = cast(o.transaction_dt as date))
group by 1, 2
"""


def mart_missing_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-currency grains with staged operations that the stored mart lacks."""
    ops = operations(spark, data_dir, ["currency_code", "transaction_dt"])
    grains = ops.select(calendar_day("transaction_dt").alias("day"), "currency_code").where(
        F.col("day").isNotNull() & F.col("currency_code").isNotNull()
    )
    stored = tables.mart_prior(spark, data_dir).select(
        F.col("date_update").alias("day"), F.col("currency_from").alias("currency_code")
    )
    per_grain = grains.groupBy("day", "currency_code").agg(F.count(F.lit(1)).alias("operations"))
    return per_grain.join(stored.distinct(), ["day", "currency_code"], "left_anti")


MART_MISSING_GRAINS_SQL = with_clause(CURRENT_OPERATIONS_SQL) + """
select cast(transaction_dt as date) as day, currency_code, cast(count(*) as bigint) as operations
from current_ops o
where transaction_dt is not null and currency_code is not null
  and not exists (select 1 from mart_prior m
                  where m.date_update = cast(o.transaction_dt as date)
                    and m.currency_from = o.currency_code)
group by 1, 2
"""


def check_unexpected_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built daily mart must have exactly the expected number of rows.

    The row is the check's report; :func:`fxledger.operators.quality.assert_mart_rows`
    is the job step that fails when the count is off.
    """
    actual = build_daily_mart(spark, data_dir).agg(F.count(F.lit(1)).alias("actual_rows"))
    expected = F.lit(EXPECTED_MART_ROWS).cast("bigint")
    return actual.select(
        F.lit("unexpected_mart_rows").alias("check_name"),
        "actual_rows",
        expected.alias("expected_rows"),
        (F.col("actual_rows") != expected).cast("bigint").alias("failure_count"),
    )


CHECK_UNEXPECTED_MART_ROWS_SQL = _BASE + """
select 'unexpected_mart_rows' as check_name, cast(count(*) as bigint) as actual_rows,
       cast(2184 as bigint) as expected_rows,
       cast(case when count(*) <> 2184 then 1 else 0 end as bigint) as failure_count
from daily
"""


def gap_filled_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart without rate gaps: a day without a dollar rate takes the last earlier one, named in ``rate_date``."""
    sums = mart_ops.day_currency_sums(operations(spark, data_dir, MART_INPUT))
    return mart_ops.mart_at_last_rates(sums, current_rates(spark, data_dir))


GAP_FILLED_MART_SQL = with_clause(CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL) + """,
dollar as (select * from current_rates where currency_code_with = 840 and currency_with_div is not null),
dated as (
    select o.*, cast(o.transaction_dt as date) as day,
           (select max(r.date_update) from dollar r
            where r.currency_code = o.currency_code and r.date_update <= cast(o.transaction_dt as date)) as rate_date
    from current_ops o where o.transaction_dt is not null
)
select d.day as date_update, d.currency_code as currency_from, cast(sum(d.amount) as decimal(28,4)) as amount_total,
       cast(sum(cast(d.amount as decimal(28,4)) * r.currency_with_div) as decimal(38,4)) as amount_usd_total,
       cast(count(*) as bigint) as transaction_count, any_value(d.rate_date) as rate_date
from dated d left join dollar r on r.currency_code = d.currency_code and r.date_update = d.rate_date
group by 1, 2
"""
