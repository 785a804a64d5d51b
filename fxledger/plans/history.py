"""What was known when: operation versions, published figures and month-end closings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.functions.columns import calendar_day, round_money
from fxledger.operators.history import all_versions, operation_versions
from fxledger.operators.versions import latest_rates
from fxledger.plans.common import CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL, with_clause
from fxledger.plans.schedule import BUILD_TASK, DAILY_DAG
from fxledger.plans.warehouse_queries import fresh_warehouse
from fxledger.schemas import USD
from fxledger.sources import tables
from fxledger.sources.warehouse import Warehouse

CLOSING_DELAY_DAYS = 3  # a month closes when the first three days of the next one are over


def operation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each operation with the times between which it held, for audits and restatements."""
    return operation_versions(tables.payment_ops(spark, data_dir))


OPERATION_HISTORY_SQL = """
with named as (
    select *, row_number() over (partition by operation_id, loaded_at
        order by batch_id desc, account_number_from desc nulls last, currency_code desc nulls last,
                 country desc nulls last, status desc nulls last, transaction_type desc nulls last,
                 amount desc nulls last, transaction_dt desc nulls last) as rn
    from payment_ops where trim(operation_id, ' ') <> ''
), delivered as (
    select operation_id, loaded_at, account_number_from, currency_code, country, status, transaction_type,
           amount, transaction_dt,
           row(account_number_from, currency_code, country, status, transaction_type, amount, transaction_dt) as vals
    from named where rn = 1
), marked as (
    select *, lag(vals) over w as before, row_number() over w as place
    from delivered window w as (partition by operation_id order by loaded_at)
)
select operation_id, cast(row_number() over w as integer) as version, loaded_at as valid_from,
       lead(loaded_at) over w as valid_to, account_number_from, currency_code, country, status,
       transaction_type, amount, transaction_dt
from marked where place = 1 or vals is distinct from before
window w as (partition by operation_id order by loaded_at)
"""


def _usd_total(amount: str, rate: str) -> Column:
    """A currency-day's summed amount at its rate: decimal(19,4) times decimal(18,8) keeps all decimals."""
    return F.col(amount).cast("decimal(19,4)") * F.col(rate)


def published_and_final(versions: DataFrame, rate_versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Figures of each day as its run saw them, at today's rates, and as they are today.

    ``runs`` has one row per ``day`` with its ``started_at``.  Each version
    meets only the run of its own day, so rows never multiply by runs.
    """
    seen = (F.col("valid_from") < F.col("started_at")) & F.coalesce(F.col("valid_to") >= F.col("started_at"), F.lit(True))
    final = F.col("valid_to").isNull()
    counts = (
        versions.withColumn("day", calendar_day("transaction_dt"))
        .join(runs, "day")
        .select("day", "currency_code", "amount", seen.alias("seen"), final.alias("final"))
        .where("seen or final")
        .groupBy("day", "currency_code")
        .agg(
            F.count_if("seen").alias("published_operations"),
            F.count_if("final").alias("final_operations"),
            F.sum(F.when(F.col("seen"), F.col("amount"))).alias("published"),
            F.sum(F.when(F.col("final"), F.col("amount"))).alias("current"),
        )
    )
    quoted = rate_versions.where(F.col("currency_code_with") == USD)
    known = F.coalesce(F.col("rate_updated_at") < F.col("started_at"), F.lit(True))
    known_rates = quoted.join(runs.withColumnRenamed("day", "date_update"), "date_update").where(known)

    def day_rates(rates: DataFrame, name: str) -> DataFrame:
        return latest_rates(rates).select(F.col("date_update").alias("day"), "currency_code", F.col("currency_with_div").alias(name))

    priced = counts.join(day_rates(known_rates, "rate_then"), ["day", "currency_code"], "left").join(
        day_rates(quoted, "rate_now"), ["day", "currency_code"], "left"
    )
    return priced.select(
        "day",
        "currency_code",
        "published_operations",
        "final_operations",
        round_money(_usd_total("published", "rate_then"), 38).alias("published_usd"),
        round_money(_usd_total("published", "rate_now"), 38).alias("repriced_usd"),
        round_money(_usd_total("current", "rate_now"), 38).alias("final_usd"),
    )


def published_vs_final_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each day's scheduled run published beside today's figures: shows how far rates and late rows moved them."""
    runs = (
        tables.build_runs(spark, data_dir)
        .where((F.col("dag_id") == DAILY_DAG) & (F.col("task_id") == BUILD_TASK) & (F.col("state") == "success"))
        .groupBy(F.col("logical_date").alias("day"))
        .agg(F.max("started_at").alias("started_at"))
    )
    return published_and_final(
        all_versions(tables.payment_ops(spark, data_dir)), tables.rate_versions(spark, data_dir), runs
    )


# Each run merges the deliveries it had seen anew.
PUBLISHED_VS_FINAL_MART_SQL = with_clause(CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL) + """,
runs as (
    select logical_date as day, max(started_at) as started_at from build_runs
    where dag_id = 'daily_currency_mart' and task_id = 'build_global_metrics_mart' and state = 'success'
    group by 1
), seen_ops as (
    select r.day, o.currency_code, o.amount, o.transaction_dt, o.operation_id, row_number() over (
        partition by r.day, case when trim(o.operation_id, ' ') <> '' then o.operation_id end,
                     case when coalesce(trim(o.operation_id, ' '), '') = '' then o.place end
        order by o.loaded_at desc, batch_id desc, account_number_from desc nulls last,
                 currency_code desc nulls last, country desc nulls last, status desc nulls last,
                 transaction_type desc nulls last, amount desc nulls last, transaction_dt desc nulls last) as rn
    from (select *, row_number() over () as place from payment_ops) o join runs r on o.loaded_at < r.started_at
), seen_rates as (
    select r.day, v.currency_code, v.currency_with_div as rate, row_number() over (
        partition by r.day, v.currency_code
        order by rate_updated_at desc nulls last, source_row_number desc nulls last, currency_with_div desc nulls last) as rn
    from rate_versions v join runs r
      on v.date_update = r.day and (v.rate_updated_at is null or v.rate_updated_at < r.started_at)
    where v.currency_code_with = 840
), both_ops as (
    select day, currency_code, amount, true as seen from seen_ops where rn = 1 and cast(transaction_dt as date) = day
    union all
    select r.day, o.currency_code, o.amount, false from current_ops o join runs r on cast(o.transaction_dt as date) = r.day
)
select o.day, o.currency_code,
       count(*) filter (seen) as published_operations, count(*) filter (not seen) as final_operations,
       cast(sum(cast(o.amount as decimal(28,4)) * s.rate) filter (seen) as decimal(38,4)) as published_usd,
       cast(sum(cast(o.amount as decimal(28,4)) * c.currency_with_div) filter (seen) as decimal(38,4)) as repriced_usd,
       cast(sum(cast(o.amount as decimal(28,4)) * c.currency_with_div) filter (not seen) as decimal(38,4)) as final_usd
from both_ops o
left join (select * from seen_rates where rn = 1) s on s.day = o.day and s.currency_code = o.currency_code
left join current_rates c on c.date_update = o.day and c.currency_code = o.currency_code and c.currency_code_with = 840
group by 1, 2
"""


def _posting_month(time: str) -> Column:
    """The month whose closing is the first to know what arrived at ``time``."""
    return F.trunc(F.to_date(F.col(time) - F.expr(f"interval {CLOSING_DELAY_DAYS} days")), "month")


def closing_adjustments(deliveries: DataFrame, rate_versions: DataFrame) -> DataFrame:
    """What each closing adds to the figures of the closing before, per operation month and currency.

    A version of an operation enters at the first closing that knows it and
    leaves at the first that knows its successor.  These entries are summed
    by day and currency before they meet the rates, so all later steps work
    on rows bounded by the calendar and the currency list.
    """
    month = F.trunc(calendar_day("transaction_dt"), "month")
    versions = all_versions(deliveries).where("transaction_dt is not null").select(
        "currency_code",
        "amount",
        calendar_day("transaction_dt").alias("day"),
        F.greatest(_posting_month("valid_from"), month).alias("entered"),
        F.when(F.col("valid_to").isNotNull(), F.greatest(_posting_month("valid_to"), month)).alias("left"),
    )
    moves = F.array(
        *(F.struct(F.col(c).alias("posting_month"), F.lit(sign).alias("sign")) for c, sign in (("entered", 1), ("left", -1)))
    )
    entries = (
        versions.where(~F.col("entered").eqNullSafe(F.col("left")))
        .select("currency_code", "day", "amount", F.inline(moves))
        .where("posting_month is not null")
        .groupBy("currency_code", "day", "posting_month")
        .agg(F.sum("sign").alias("operations"), F.sum(F.col("amount") * F.col("sign")).alias("amount"))
    )
    rates = (
        rate_versions.where((F.col("currency_code_with") == USD) & F.col("currency_code").isNotNull())
        .withColumn("posting_month", F.coalesce(_posting_month("rate_updated_at"), F.lit("0001-01-01").cast("date")))
        .groupBy("currency_code", F.col("date_update").alias("day"), "posting_month")
        .agg(F.max(F.struct("rate_updated_at", "source_row_number", "currency_with_div")).alias("rate"))
    )
    by_closing = Window.partitionBy("currency_code", "day").orderBy("posting_month")
    valued = (
        entries.unionByName(rates, allowMissingColumns=True)
        .groupBy("currency_code", "day", "posting_month")
        .agg(F.sum("operations").alias("operations"), F.sum("amount").alias("amount"), F.max("rate").alias("rate"))
        .withColumn("so_far", F.sum("amount").over(by_closing))
        .withColumn("known_rate", F.max("rate").over(by_closing)["currency_with_div"])
        .withColumn("usd", F.coalesce(_usd_total("so_far", "known_rate"), F.lit(0)).cast("decimal(38,12)"))
        .withColumn("usd_change", F.col("usd") - F.coalesce(F.lag("usd").over(by_closing), F.lit(0)))
    )
    by_month = Window.partitionBy("operation_month", "currency_code").orderBy("posting_month")
    zero = F.lit(0).cast("decimal(38,4)")
    figures = (
        valued.groupBy("posting_month", F.trunc("day", "month").alias("operation_month"), "currency_code")
        .agg(
            F.coalesce(F.sum("operations"), F.lit(0)).alias("operations"),
            F.coalesce(F.sum("amount").cast("decimal(38,4)"), zero).alias("amount_total"),
            F.sum("usd_change").alias("usd_change"),
        )
        .withColumn("usd_total", round_money(F.sum("usd_change").over(by_month), 38))
        .withColumn(
            "amount_usd_total",
            (F.col("usd_total") - F.coalesce(F.lag("usd_total").over(by_month), zero)).cast("decimal(38,4)"),
        )
    )
    return figures.where("operations <> 0 or amount_total <> 0 or amount_usd_total <> 0").select(
        "posting_month", "operation_month", "currency_code", "operations", "amount_total", "amount_usd_total"
    )


def close_months(wh: Warehouse, deliveries: DataFrame, rate_versions: DataFrame) -> DataFrame:
    """Add the closings after the last one in the ledger; rows of earlier closings stay as they were booked."""
    ledger = wh.table("closing_ledger")
    last = ledger.agg(F.max("posting_month")).first()[0]
    due = closing_adjustments(deliveries, rate_versions)
    if last is not None:
        due = due.where(F.col("posting_month") > F.lit(last))
    wh.replace("closing_ledger", ledger.unionByName(due))
    return wh.table("closing_ledger")


def month_end_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all month-end closings: later corrections are booked in the month then open."""
    wh = fresh_warehouse(spark, "month_end_closing")
    return close_months(wh, tables.payment_ops(spark, data_dir), tables.rate_versions(spark, data_dir))


# Every closing is worked out anew from the rows known by then, and compared with the one before.
MONTH_END_CLOSING_SQL = """
with closings as (
    select cast(m as date) as month, m + interval 1 month + interval 3 day as closed_at
    from generate_series(timestamp '2023-01-01', timestamp '2025-12-01', interval 1 month) t(m)
), ops as (
    select c.month as closing, o.*, row_number() over (
        partition by c.month, case when trim(operation_id, ' ') <> '' then operation_id end,
                     case when coalesce(trim(operation_id, ' '), '') = '' then place end
        order by loaded_at desc, batch_id desc, account_number_from desc nulls last,
                 currency_code desc nulls last, country desc nulls last, status desc nulls last,
                 transaction_type desc nulls last, amount desc nulls last, transaction_dt desc nulls last) as rn
    from (select *, row_number() over () as place from payment_ops) o join closings c on o.loaded_at < c.closed_at
), rates as (
    select c.month as closing, v.*, row_number() over (
        partition by c.month, currency_code, date_update
        order by rate_updated_at desc nulls last, source_row_number desc nulls last, currency_with_div desc nulls last) as rn
    from rate_versions v join closings c on v.rate_updated_at is null or v.rate_updated_at < c.closed_at
    where currency_code_with = 840
), figures as (
    select o.closing, cast(date_trunc('month', o.transaction_dt) as date) as operation_month, o.currency_code,
           count(*) as operations, coalesce(sum(o.amount), 0) as amount_total,
           coalesce(cast(sum(cast(o.amount as decimal(28,4)) * r.currency_with_div) as decimal(38,4)), 0) as usd
    from ops o left join rates r
      on r.rn = 1 and r.closing = o.closing and r.currency_code = o.currency_code
     and r.date_update = cast(o.transaction_dt as date)
    where o.rn = 1 and date_trunc('month', o.transaction_dt) <= o.closing
    group by 1, 2, 3
), booked as (
    select closing as posting_month, operation_month, currency_code, operations, amount_total, usd from figures
    union all
    select cast(closing + interval 1 month as date), operation_month, currency_code, -operations, -amount_total, -usd
    from figures where closing < date '2025-12-01'
)
select posting_month, operation_month, currency_code, cast(sum(operations) as bigint) as operations,
       cast(sum(amount_total) as decimal(38,4)) as amount_total, cast(sum(usd) as decimal(38,4)) as amount_usd_total
from booked group by 1, 2, 3
having sum(operations) <> 0 or sum(amount_total) <> 0 or sum(usd) <> 0
"""
