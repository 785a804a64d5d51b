"""Rate analyses: versions, outliers, day-over-day moves, cross rates,
point-in-time conversion, and approximate account and amount statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.functions.columns import calendar_day, normalise_key, round_money
from fxledger.operators.asof import asof_latest
from fxledger.operators.crossrate import usd_cross_rates
from fxledger.operators.ordering import global_row_number, group_median
from fxledger.operators.sizing import materialize
from fxledger.plans.common import (
    CURRENT_OPERATIONS_SQL,
    CURRENT_RATES_SQL,
    current_rates,
    join_rates,
    operations,
    with_clause,
)
from fxledger.schemas import RATE_GRAIN, USD
from fxledger.sources import tables


def rate_day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency and day, the current USD rate against the previous day that has one.

    The current-rates table has one row per currency and day, so the window
    per currency holds one row per calendar day.
    """
    usd = current_rates(spark, data_dir).where(F.col("currency_code_with") == F.lit(USD))
    by_day = Window.partitionBy("currency_code").orderBy("date_update")
    prev = usd.select(
        "currency_code",
        "date_update",
        F.col("currency_with_div").alias("rate"),
        F.lag("date_update").over(by_day).alias("prev_date_update"),
        F.lag("currency_with_div").over(by_day).alias("prev_rate"),
    )
    change = (F.try_divide(F.col("rate"), F.col("prev_rate")) - 1) * 100
    return prev.withColumn(
        "change_pct", F.when(F.col("prev_rate") != 0, change.cast("double"))
    )


RATE_DAY_OVER_DAY_CHANGE_SQL = with_clause(CURRENT_RATES_SQL) + """
select currency_code, date_update, currency_with_div as rate,
       lag(date_update) over w as prev_date_update,
       lag(currency_with_div) over w as prev_rate,
       case when lag(currency_with_div) over w <> 0
            then (cast(currency_with_div as double) / cast(lag(currency_with_div) over w as double) - 1) * 100
       end as change_pct
from current_rates where currency_code_with = 840
window w as (partition by currency_code order by date_update)
"""


def rate_outlier_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate grains with versions more than 20% away from the grain's exact median."""
    raw = tables.rate_versions(spark, data_dir).select(*RATE_GRAIN, "currency_with_div")
    medians = group_median(raw, RATE_GRAIN, "currency_with_div", "median_rate")
    medians = materialize(medians)
    m = F.col("median_rate")
    r = F.col("currency_with_div")
    outlier = r.isNotNull() & (F.abs(r - m) > m * F.lit(0.2).cast("decimal(2,1)"))
    return (
        raw.join(medians, RATE_GRAIN, "left")
        .groupBy(*RATE_GRAIN)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.coalesce(outlier, F.lit(False))).alias("outliers"),
            F.first("median_rate").cast("double").alias("median_rate"),
        )
        .where(F.col("outliers") > 0)
    )


RATE_OUTLIER_GRAINS_SQL = """
with med as (
    select currency_code, currency_code_with, date_update,
           median(currency_with_div) as median_rate
    from rate_versions where currency_with_div is not null
    group by 1, 2, 3
)
select r.currency_code, r.currency_code_with, r.date_update,
       cast(count(*) as bigint) as versions,
       cast(count(*) filter (where r.currency_with_div is not null
            and abs(r.currency_with_div - m.median_rate) > 0.2 * m.median_rate) as bigint) as outliers,
       cast(any_value(m.median_rate) as double) as median_rate
from rate_versions r join med m using (currency_code, currency_code_with, date_update)
group by 1, 2, 3
having count(*) filter (where r.currency_with_div is not null
       and abs(r.currency_with_div - m.median_rate) > 0.2 * m.median_rate) > 0
"""


def rate_versions_per_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rate grains with more than one version and the spread of their issue times."""
    raw = tables.rate_versions(spark, data_dir)
    return (
        raw.groupBy(*RATE_GRAIN)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("currency_with_div").alias("distinct_rates"),
            F.min("rate_updated_at").alias("first_updated_at"),
            F.max("rate_updated_at").alias("last_updated_at"),
            F.count_if(F.col("rate_updated_at").isNull()).alias("untimed"),
        )
        .where(F.col("versions") > 1)
    )


RATE_VERSIONS_PER_GRAIN_SQL = """
select currency_code, currency_code_with, date_update, cast(count(*) as bigint) as versions,
       cast(count(distinct currency_with_div) as bigint) as distinct_rates,
       min(rate_updated_at) as first_updated_at, max(rate_updated_at) as last_updated_at,
       cast(count(*) filter (where rate_updated_at is null) as bigint) as untimed
from rate_versions group by 1, 2, 3 having count(*) > 1
"""


def superseded_versions_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency pair: raw versions, current versions, superseded versions, days."""
    raw = tables.rate_versions(spark, data_dir)
    pair = ["currency_code", "currency_code_with"]
    raw_counts = raw.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("date_update").alias("days")
    )
    current = current_rates(spark, data_dir).groupBy(*pair).agg(F.count(F.lit(1)).alias("current_rows"))
    return raw_counts.join(current, pair, "left").select(
        *pair,
        "raw_rows",
        F.coalesce("current_rows", F.lit(0)).alias("current_rows"),
        (F.col("raw_rows") - F.coalesce("current_rows", F.lit(0))).alias("superseded"),
        "days",
    )


SUPERSEDED_VERSIONS_BY_CURRENCY_SQL = with_clause(CURRENT_RATES_SQL) + """
select r.currency_code, r.currency_code_with, cast(count(*) as bigint) as raw_rows,
       cast(any_value(c.n) as bigint) as current_rows,
       cast(count(*) - any_value(c.n) as bigint) as superseded,
       cast(count(distinct r.date_update) as bigint) as days
from rate_versions r
join (select currency_code, currency_code_with, count(*) as n from current_rates group by 1, 2) c
  using (currency_code, currency_code_with)
group by 1, 2
"""


def cross_rate_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """A USD rate for every currency-day by chaining same-day current rates."""
    return usd_cross_rates(materialize(current_rates(spark, data_dir)))


def sorted_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw rate row numbered 1..n in grain, time, rate and file-row order.

    Rows equal in all of those are ordered by file name, so the numbering is
    the same on every run.
    """
    raw = tables.rate_versions(spark, data_dir)
    order = [
        F.col(c).asc_nulls_last()
        for c in (
            "currency_code",
            "currency_code_with",
            "date_update",
            "rate_updated_at",
            "currency_with_div",
            "source_row_number",
            "source_file",
        )
    ]
    numbered = global_row_number(raw, order, "sorted_row_number")
    return numbered.select(
        "sorted_row_number",
        "source_row_number",
        "source_file",
        "currency_code",
        "currency_code_with",
        "date_update",
        "currency_with_div",
        "rate_updated_at",
    )


SORTED_ROW_NUMBER_SQL = """
select row_number() over (order by currency_code nulls last, currency_code_with nulls last,
                                   date_update nulls last, rate_updated_at nulls last,
                                   currency_with_div nulls last, source_row_number nulls last,
                                   source_file nulls last)
           as sorted_row_number,
       source_row_number, source_file, currency_code, currency_code_with, date_update,
       currency_with_div, rate_updated_at
from rate_versions
"""


def point_in_time_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and currency, USD totals at the rate version already issued when
    each operation happened (an as-of join on issue time).

    ``without_rate`` counts operations before any version was issued; one
    whose version has no value adds nothing to the total but is not counted.
    """
    ops = operations(spark, data_dir, ["currency_code", "amount", "transaction_dt"]).where(
        F.col("transaction_dt").isNotNull()
    )
    events = ops.select(
        "currency_code", calendar_day("transaction_dt").alias("day"), "amount", "transaction_dt"
    )
    versions = (
        tables.rate_versions(spark, data_dir)
        .where(F.col("currency_code_with") == F.lit(USD))
        .select(
            "currency_code",
            F.col("date_update").alias("day"),
            "rate_updated_at",
            "source_row_number",
            "currency_with_div",
        )
    )
    # Every current operation is one of the delivered rows, so the delivered
    # rows' buckets cover the events' buckets without merging twice.
    delivered = tables.payment_ops(spark, data_dir).where(F.col("transaction_dt").isNotNull()).select(
        "currency_code", calendar_day("transaction_dt").alias("day"), "transaction_dt"
    )
    matched = asof_latest(
        events,
        versions,
        keys=["currency_code"],
        day="day",
        event_time="transaction_dt",
        version_time="rate_updated_at",
        rank=["source_row_number", "currency_with_div"],
        payload=["currency_with_div", "rate_updated_at"],
        bucket_source=delivered,
    )
    usd = F.col("amount") * F.col("asof_currency_with_div")
    return matched.groupBy("day", "currency_code").agg(
        F.count(F.lit(1)).alias("operations"),
        round_money(F.sum(usd), 38).alias("amount_usd_total"),
        F.count_if(F.col("asof_rate_updated_at").isNull()).alias("without_rate"),
    )


POINT_IN_TIME_MART_SQL = with_clause(CURRENT_OPERATIONS_SQL) + """,
ops as (select row_number() over () as rid, currency_code, amount, transaction_dt,
               cast(transaction_dt as date) as day
        from current_ops where transaction_dt is not null),
cand as (
    select o.rid, v.currency_with_div, v.rate_updated_at,
           row_number() over (partition by o.rid order by v.rate_updated_at desc,
                              v.source_row_number desc nulls last,
                              v.currency_with_div desc nulls last) as rn
    from ops o join rate_versions v
      on v.currency_code = o.currency_code and v.currency_code_with = 840
     and v.date_update = o.day and v.rate_updated_at is not null
     and v.rate_updated_at <= o.transaction_dt
),
won as (select o.*, c.currency_with_div as rate, c.rate_updated_at as issued
        from ops o left join (select * from cand where rn = 1) c using (rid))
select day, currency_code, cast(count(*) as bigint) as operations,
       cast(sum(cast(amount as decimal(28,4)) * rate) as decimal(38,4)) as amount_usd_total,
       cast(count(*) filter (where issued is null) as bigint) as without_rate
from won group by 1, 2
"""


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct paying accounts per day and currency.

    Uses Apache DataSketches HLL sketches (``hll_sketch_agg``, 2^14 buckets,
    about 0.8% relative standard error).  They are mergeable, so each task
    builds partial sketches before the shuffle, and they count exactly while
    a group is small (list and set modes), where a dense HyperLogLog would
    let two of three accounts collide.
    """
    ops = operations(spark, data_dir, ["account_number_from", "currency_code", "transaction_dt"])
    return (
        ops.where(F.col("transaction_dt").isNotNull())
        .groupBy(calendar_day("transaction_dt").alias("day"), "currency_code")
        .agg(F.hll_sketch_agg(normalise_key("account_number_from"), 14).alias("_sketch"))
        .select("day", "currency_code", F.hll_sketch_estimate("_sketch").cast("double").alias("accounts_approx"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of amounts per currency (Greenwald-Khanna
    sketches merged across partitions, rank error 1/10000); each result is one
    of the group's amounts."""
    ops = operations(spark, data_dir, ["currency_code", "amount"])
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    return (
        ops.where(F.col("amount").isNotNull() & F.col("currency_code").isNotNull())
        .groupBy("currency_code")
        .agg(q.alias("q"))
        .select(
            "currency_code",
            F.col("q")[0].cast("decimal(18,4)").alias("p50"),
            F.col("q")[1].cast("decimal(18,4)").alias("p90"),
            F.col("q")[2].cast("decimal(18,4)").alias("p99"),
        )
    )


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency: days with operations, how many of them have a current
    rate (any quote) and a USD-quoted one, and the first and last day
    without any -- where a rate backfill is needed before a refresh.

    Operations are reduced to distinct (currency, day) pairs by aggregation
    and compared with the current-rate keys; both sides have one row per
    currency-day.
    """
    ops = operations(spark, data_dir, ["currency_code", "transaction_dt"])
    op_days = (
        ops.where(F.col("transaction_dt").isNotNull() & F.col("currency_code").isNotNull())
        .groupBy("currency_code", calendar_day("transaction_dt").alias("day"))
        .agg(F.count(F.lit(1)).alias("_ops"))
    )
    rates = join_rates(spark, data_dir)
    rated = rates.groupBy("currency_code", F.col("date_update").alias("day")).agg(
        F.lit(True).alias("_any"), F.max(F.col("currency_code_with") == F.lit(USD)).alias("_usd")
    )
    joined = op_days.join(rated, ["currency_code", "day"], "left")
    missing = F.col("_any").isNull()
    return joined.groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("operation_days"),
        F.count_if(~missing).alias("rated_days"),
        F.count_if(F.coalesce(F.col("_usd"), F.lit(False))).alias("usd_rated_days"),
        F.count_if(missing).alias("missing_days"),
        F.min(F.when(missing, F.col("day"))).alias("first_missing_day"),
        F.max(F.when(missing, F.col("day"))).alias("last_missing_day"),
    )


RATE_COVERAGE_SQL = with_clause(CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL) + """,
op_days as (select distinct currency_code, cast(transaction_dt as date) as day from current_ops
            where transaction_dt is not null and currency_code is not null),
rated as (select currency_code, date_update as day, bool_or(currency_code_with = 840) as usd
          from current_rates group by 1, 2)
select o.currency_code, cast(count(*) as bigint) as operation_days,
       cast(count(r.day) as bigint) as rated_days,
       cast(count(*) filter (where r.usd) as bigint) as usd_rated_days,
       cast(count(*) filter (where r.day is null) as bigint) as missing_days,
       min(o.day) filter (where r.day is null) as first_missing_day,
       max(o.day) filter (where r.day is null) as last_missing_day
from op_days o left join rated r on o.currency_code = r.currency_code and o.day = r.day
group by 1
"""


CROSS_RATE_TO_USD_SQL = with_clause(CURRENT_RATES_SQL).replace("with ", "with recursive ", 1) + """,
steps as (select date_update as day, currency_code as src, currency_code_with as dst,
                 cast(currency_with_div as double) as rate
          from current_rates where currency_with_div is not null),
starts as (select distinct currency_code as start, date_update as day from current_rates),
walk(start, day, node, path, product) as (
    select start, day, start, cast([] as integer[]), cast(1.0 as double) from starts where start <> 840
    union all
    select w.start, w.day, s.dst, list_append(w.path, s.dst), w.product * s.rate
    from walk w join steps s on s.day = w.day and s.src = w.node
    where w.node <> 840 and s.dst <> w.start and not list_contains(w.path, s.dst)
),
arrived as (
    select start, day, path, product, len(path) as steps,
           row_number() over (partition by start, day order by len(path), path) as rn
    from walk where node = 840
)
select s.start as currency_code, s.day as date_update,
       case when s.start = 840 then 1.0 else a.product end as usd_rate,
       cast(case when s.start = 840 then 0 else a.steps end as integer) as steps
from starts s left join (select * from arrived where rn = 1) a using (start, day)
"""
