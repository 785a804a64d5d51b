"""Watching the transaction feed: its volume and age, and payments that look booked twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.functions.columns import calendar_day, normalise_key
from fxledger.plans.common import CURRENT_OPERATIONS_SQL, operations, with_clause
from fxledger.sources import tables

USUAL_DAYS = 7
REPEAT_WITHIN = "10 minutes"


def feed_health(deliveries: DataFrame) -> DataFrame:
    """Per delivery day and currency, the rows delivered against the days before, and the newest operation so far.

    Deliveries are summed by day and currency first.  Days on which a
    currency is missing are filled in from the lists of both, which are
    bounded by the calendar and the currency list.
    """
    timely = F.when(F.col("transaction_dt") <= F.col("loaded_at"), F.col("transaction_dt"))
    counts = deliveries.groupBy(calendar_day("loaded_at").alias("delivery_day"), "currency_code").agg(
        F.count(F.lit(1)).alias("delivered"), F.max(timely).alias("newest_dt")
    )
    lists = counts.agg(
        F.collect_set("delivery_day").alias("days"), F.collect_set(F.struct("currency_code")).alias("currencies")
    )
    every = lists.select(F.explode("days").alias("delivery_day"), "currencies").select("delivery_day", F.inline("currencies"))
    filled = (
        counts.unionByName(every.withColumn("delivered", F.lit(0)), allowMissingColumns=True)
        .groupBy("delivery_day", "currency_code")
        .agg(F.sum("delivered").alias("delivered"), F.max("newest_dt").alias("newest_dt"))
    )
    by_day = Window.partitionBy("currency_code").orderBy("delivery_day")
    before = by_day.rowsBetween(-USUAL_DAYS, -1)
    usual = F.when(F.count(F.lit(1)).over(before) == USUAL_DAYS, F.avg("delivered").over(before))
    return (
        filled.withColumn("usual", usual)
        .withColumn("newest_dt", F.max("newest_dt").over(by_day))
        .select(
            "delivery_day",
            "currency_code",
            "delivered",
            "usual",
            ((F.col("delivered") * 2 < F.col("usual")) | (F.col("delivered") > F.col("usual") * 2)).alias("volume_alert"),
            "newest_dt",
            F.coalesce(F.col("newest_dt") < F.col("delivery_day").cast("timestamp_ntz"), F.lit(True)).alias("stale_alert"),
        )
    )


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and staleness alerts of the transaction feed, per delivery day and currency."""
    return feed_health(tables.payment_ops(spark, data_dir))


DELIVERY_HEALTH_SQL = """
with days as (select distinct cast(loaded_at as date) as delivery_day from payment_ops),
numbered as (select delivery_day, row_number() over (order by delivery_day) as n from days),
grid as (select * from numbered, (select distinct currency_code from payment_ops)),
counted as (
    select g.delivery_day, g.n, g.currency_code,
           (select count(*) from payment_ops p where cast(p.loaded_at as date) = g.delivery_day
               and p.currency_code is not distinct from g.currency_code) as delivered,
           (select max(p.transaction_dt) from payment_ops p where cast(p.loaded_at as date) <= g.delivery_day
               and p.currency_code is not distinct from g.currency_code and p.transaction_dt <= p.loaded_at) as newest_dt
    from grid g
), compared as (
    select c.*, case when n > 7 then (select avg(b.delivered) from counted b
        where b.currency_code is not distinct from c.currency_code and b.n between c.n - 7 and c.n - 1) end as usual
    from counted c
)
select delivery_day, currency_code, delivered, usual, delivered < usual / 2 or delivered > usual * 2 as volume_alert,
       newest_dt, newest_dt is null or newest_dt < delivery_day + interval 1 day - interval 24 hour as stale_alert
from compared
"""


def repeated_payments(ops: DataFrame) -> DataFrame:
    """Runs of like payments, each at most ten minutes after the one before.

    Session windows merge neighbouring payments as they are sorted, so no
    group is ever collected.
    """
    done = ops.where((F.lower(F.trim("status")) == "done") & (F.col("amount") > 0)).select(
        normalise_key("account_number_from").alias("account"),
        "currency_code",
        F.lower(F.trim("transaction_type")).alias("transaction_type"),
        "amount",
        "transaction_dt",
    )
    return (
        done.dropna(subset=["account", "currency_code", "transaction_dt"])
        .groupBy("account", "currency_code", "transaction_type", "amount", F.session_window("transaction_dt", REPEAT_WITHIN))
        .agg(
            F.min("transaction_dt").alias("first_dt"),
            F.max("transaction_dt").alias("last_dt"),
            F.count(F.lit(1)).alias("operations"),
        )
        .where("operations > 1")
        .drop("session_window")
        .withColumn("excess_amount", (F.col("amount") * (F.col("operations") - 1)).cast("decimal(38,4)"))
    )


def suspected_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments probably booked twice under different or missing ids, with the amount at stake."""
    columns = ["account_number_from", "currency_code", "status", "transaction_type", "amount", "transaction_dt"]
    return repeated_payments(operations(spark, data_dir, columns))


SUSPECTED_DOUBLE_PAYMENTS_SQL = with_clause(CURRENT_OPERATIONS_SQL) + """,
done as (
    select lower(trim(account_number_from, ' ')) as account, currency_code,
           lower(trim(transaction_type, ' ')) as transaction_type, amount, transaction_dt
    from current_ops
    where lower(trim(status, ' ')) = 'done' and amount > 0 and currency_code is not null
      and transaction_dt is not null and trim(account_number_from, ' ') <> ''
), marked as (
    select *, coalesce(transaction_dt - lag(transaction_dt) over w > interval 10 minute, true) as starts
    from done window w as (partition by account, currency_code, transaction_type, amount order by transaction_dt)
), numbered as (
    select *, sum(starts::int) over (partition by account, currency_code, transaction_type, amount
                                     order by transaction_dt rows unbounded preceding) as n
    from marked
)
select account, currency_code, transaction_type, amount, min(transaction_dt) as first_dt, max(transaction_dt) as last_dt,
       count(*) as operations, cast(amount * (count(*) - 1) as decimal(38,4)) as excess_amount
from numbered group by account, currency_code, transaction_type, amount, n having count(*) > 1
"""
