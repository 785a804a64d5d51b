"""Inputs shared by the queries: current operations and current rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fxledger.operators.rates import prepared_rates
from fxledger.operators.versions import current_operations, latest_rates
from fxledger.sources import tables

MART_INPUT = ["operation_id", "currency_code", "amount", "transaction_dt"]


def operations(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current operations (all batches merged by id), limited to ``columns``."""
    return current_operations(tables.payment_ops(spark, data_dir), columns)


def current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rates, not materialised (for queries that only aggregate them)."""
    return latest_rates(tables.rate_versions(spark, data_dir))


def join_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rates prepared as the small side of the operation join."""
    return prepared_rates(tables.rate_versions(spark, data_dir))


# SQL that defines current operations and current rates for DuckDB, used by
# the queries' reference SQL below.  ``trim(x, ' ')`` trims spaces only, as
# Spark's ``trim`` does.
CURRENT_OPERATIONS_SQL = """
current_ops as (
    select * exclude (rn) from (
        select *, row_number() over (
            partition by operation_id
            order by loaded_at desc, batch_id desc, account_number_from desc nulls last,
                     currency_code desc nulls last, country desc nulls last,
                     status desc nulls last, transaction_type desc nulls last,
                     amount desc nulls last, transaction_dt desc nulls last) as rn
        from payment_ops
        where operation_id is not null and trim(operation_id, ' ') <> ''
    ) where rn = 1
    union all
    select * from payment_ops
    where operation_id is null or trim(operation_id, ' ') = ''
)"""

CURRENT_RATES_SQL = """
current_rates as (
    select source_row_number, currency_code, currency_code_with, date_update,
           currency_with_div, rate_updated_at
    from (
        select *, row_number() over (
            partition by currency_code, currency_code_with, date_update
            order by rate_updated_at desc nulls last,
                     source_row_number desc nulls last,
                     currency_with_div desc nulls last) as rn
        from rate_versions
    ) where rn = 1
)"""

DAILY_MART_SQL_BODY = """
daily as (
    select cast(o.transaction_dt as date) as date_update,
           o.currency_code as currency_from,
           cast(sum(o.amount) as decimal(18,4)) as amount_total,
           cast(sum(cast(o.amount as decimal(28,4)) * r.currency_with_div) as decimal(18,4))
               as amount_usd_total,
           cast(count(*) as bigint) as transaction_count
    from current_ops o
    left join current_rates r
      on o.currency_code = r.currency_code
     and cast(o.transaction_dt as date) = r.date_update
    where o.transaction_dt is not null
    group by 1, 2
)"""


def with_clause(*parts: str) -> str:
    return "with " + ",".join(parts)
