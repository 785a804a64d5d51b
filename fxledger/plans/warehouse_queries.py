"""Queries that run the warehouse jobs and return the tables they write.

Each call builds a fresh warehouse in a new folder under the session's shared
folder, runs the job on the input tables of ``data_dir`` and returns what the
job wrote, read back from storage.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxledger.config import new_run_dir
from fxledger.plans import jobs
from fxledger.plans.checks import FULL_BUILD_SQL_BODY, SUITE_SQL_BODY
from fxledger.plans.common import (
    CURRENT_OPERATIONS_SQL,
    CURRENT_RATES_SQL,
    DAILY_MART_SQL_BODY,
    with_clause,
)
from fxledger.plans.schedule import CATCHUP_RESUME_DAYS_SQL, catchup_resume_days
from fxledger.schemas import DELIVERY_COLUMNS
from fxledger.sources import tables
from fxledger.sources.load_files import write_load_files
from fxledger.sources.warehouse import TABLE_NAMES, Warehouse

REFRESH_WINDOW = (date(2024, 3, 25), date(2024, 4, 5))
BACKFILL_WINDOW = (date(2024, 2, 1), date(2024, 2, 14))
INCREMENTAL_CUTOFF = datetime(2024, 3, 1)


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, name))


def staged_warehouse(spark: SparkSession, data_dir: str, name: str, with_prior: bool = True) -> Warehouse:
    """A warehouse with both sources staged and, optionally, mart_prior stored."""
    wh = fresh_warehouse(spark, name)
    jobs.merge_pending(wh, tables.payment_ops(spark, data_dir))
    jobs.stage_rates(wh, tables.rate_versions(spark, data_dir))
    if with_prior:
        jobs.seed_mart(wh, tables.mart_prior(spark, data_dir))
    return wh


def staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivered batch into staged transactions, latest delivery winning."""
    wh = fresh_warehouse(spark, "staging_upsert")
    jobs.merge_pending(wh, tables.payment_ops(spark, data_dir))
    return wh.staged_operations().select(*DELIVERY_COLUMNS)


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the current-rates table from the raw versions and return it."""
    wh = fresh_warehouse(spark, "latest_rates")
    jobs.stage_rates(wh, tables.rate_versions(spark, data_dir))
    jobs.rebuild_current_rates(wh)
    return wh.table("staging_currency_rates_current")


def mart_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staged range of the stored mart; other days stay as stored."""
    wh = staged_warehouse(spark, data_dir, "mart_full_build")
    jobs.build_mart(wh)
    return wh.mart()


def _range_refreshed(spark: SparkSession, data_dir: str, name: str):
    wh = staged_warehouse(spark, data_dir, name)
    summary = jobs.refresh_mart(wh, *REFRESH_WINDOW)
    return wh, summary


def mart_range_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace 2024-03-25 .. 2024-04-05 of the stored mart."""
    wh, _ = _range_refreshed(spark, data_dir, "mart_range_refresh")
    return wh.mart()


REFRESH_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("refresh_start", T.DateType()),
        T.StructField("refresh_end", T.DateType()),
        T.StructField("refreshed_rows", T.LongType()),
        T.StructField("mart_rows", T.LongType()),
    ]
)


def refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window and row counts reported by the range refresh."""
    _, s = _range_refreshed(spark, data_dir, "refresh_summary")
    row = (s["refresh_start"], s["refresh_end"], s["refreshed_rows"], s["mart_rows"])
    return spark.createDataFrame([row], REFRESH_SUMMARY_SCHEMA)


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring 2024-02-01 .. 2024-02-14 up to date in one run."""
    wh = staged_warehouse(spark, data_dir, "backfill_range")
    jobs.backfill(wh, *BACKFILL_WINDOW)
    return wh.mart()


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the mart days that newly arrived batches touch.

    Batches loaded before 2024-03-01 are merged and the mart is built from
    them; the later batches are then merged, and exactly the days of their
    rows and of the rows they replace are refreshed.
    """
    deliveries = tables.payment_ops(spark, data_dir)
    wh = fresh_warehouse(spark, "incremental_mart_refresh")
    jobs.stage_rates(wh, tables.rate_versions(spark, data_dir))
    jobs.merge_pending(wh, deliveries.where(F.col("loaded_at") < F.lit(INCREMENTAL_CUTOFF)))
    jobs.build_mart(wh)
    touched = jobs.merge_pending(wh, deliveries)
    jobs.refresh_days(wh, touched)
    return wh.mart()


def gated_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, then report the quality suite on it.

    The job form, :func:`fxledger.plans.jobs.gated_build`, raises listing
    every non-zero check after the mart is written; this query returns the
    suite it gates on.
    """
    wh = staged_warehouse(spark, data_dir, "gated_mart_build")
    jobs.build_mart(wh)
    return jobs.quality_suite(wh)


DAILY_RUN_SCHEMA = T.StructType(
    [
        T.StructField("transactions_rows", T.LongType()),
        T.StructField("currencies_rows", T.LongType()),
        T.StructField("refresh_start", T.DateType()),
        T.StructField("refresh_end", T.DateType()),
        T.StructField("refreshed_rows", T.LongType()),
        T.StructField("mart_rows", T.LongType()),
        T.StructField("failed_checks", T.LongType()),
    ]
)


def daily_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole daily job on stored mart_prior and return its summary row.

    The job itself (:func:`fxledger.plans.jobs.run_daily`) fails after
    writing the mart when a check is non-zero; here the failure is reported
    as ``failed_checks``.
    """
    wh = fresh_warehouse(spark, "daily_run_summary")
    jobs.seed_mart(wh, tables.mart_prior(spark, data_dir))
    r = jobs.run_daily(
        wh, tables.payment_ops(spark, data_dir), tables.rate_versions(spark, data_dir),
        raise_on_gate=False,
    )
    row = tuple(r[f.name] for f in DAILY_RUN_SCHEMA.fields)
    return spark.createDataFrame([row], DAILY_RUN_SCHEMA)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four warehouse tables after a full build."""
    wh = staged_warehouse(spark, data_dir, "table_row_counts")
    jobs.build_mart(wh)
    rows = [(name, wh.row_count(name)) for name in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# Reference SQL (DuckDB) for the tables the jobs leave behind.

FULL_SQL = with_clause(CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL, DAILY_MART_SQL_BODY, FULL_BUILD_SQL_BODY)

STAGING_UPSERT_SQL = with_clause(CURRENT_OPERATIONS_SQL) + " select * from current_ops"
LATEST_RATES_SQL = with_clause(CURRENT_RATES_SQL) + " select * from current_rates"
MART_FULL_BUILD_SQL = FULL_SQL + " select * from mart"


def _window_sql(first: date, last: date) -> str:
    return with_clause(CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL, DAILY_MART_SQL_BODY) + f"""
select date_update, currency_from, amount_total, amount_usd_total,
       cast(transaction_count as bigint) as transaction_count
from mart_prior where date_update < date '{first}' or date_update > date '{last}'
union all
select * from daily where date_update between date '{first}' and date '{last}'
"""


MART_RANGE_REFRESH_SQL = _window_sql(*REFRESH_WINDOW)
BACKFILL_RANGE_SQL = _window_sql(*BACKFILL_WINDOW)
REFRESH_SUMMARY_SQL = f"""
with m as ({MART_RANGE_REFRESH_SQL})
select date '{REFRESH_WINDOW[0]}' as refresh_start, date '{REFRESH_WINDOW[1]}' as refresh_end,
       cast(count(*) filter (where date_update between date '{REFRESH_WINDOW[0]}'
                                               and date '{REFRESH_WINDOW[1]}') as bigint) as refreshed_rows,
       cast(count(*) as bigint) as mart_rows
from m
"""
INCREMENTAL_MART_REFRESH_SQL = (
    with_clause(CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL, DAILY_MART_SQL_BODY) + " select * from daily"
)
GATED_MART_BUILD_SQL = FULL_SQL + "," + SUITE_SQL_BODY + " select * from suite order by check_name"
TABLE_ROW_COUNTS_SQL = FULL_SQL + """
select 'staging_transactions' as table_name, cast(count(*) as bigint) as row_count from current_ops
union all select 'staging_currencies', cast(count(*) as bigint) from rate_versions
union all select 'staging_currency_rates_current', cast(count(*) as bigint) from current_rates
union all select 'dwh_global_metrics', cast(count(*) as bigint) from mart
"""
DAILY_RUN_SUMMARY_SQL = FULL_SQL + "," + SUITE_SQL_BODY + """
select (select cast(count(*) as bigint) from current_ops) as transactions_rows,
       (select cast(count(*) as bigint) from rate_versions) as currencies_rows,
       (select lo from span) as refresh_start, (select hi from span) as refresh_end,
       (select cast(count(*) as bigint) from mart, span m2
         where mart.date_update between m2.lo and m2.hi) as refreshed_rows,
       (select cast(count(*) as bigint) from mart) as mart_rows,
       (select cast(count(*) as bigint) from suite where failure_count <> 0) as failed_checks
"""


def mart_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mart row that the rates and batches arriving from 2024-03-01 on change."""
    wh = fresh_warehouse(spark, "mart_change_feed")
    ops, rates = tables.payment_ops(spark, data_dir), tables.rate_versions(spark, data_dir)
    early = F.col("loaded_at") < F.lit(INCREMENTAL_CUTOFF)
    jobs.merge_batches(wh, ops.where(early))
    jobs.stage_rates(wh, rates.where(F.coalesce(F.col("rate_updated_at") < F.lit(INCREMENTAL_CUTOFF), F.lit(True))))
    jobs.refresh_touched(wh)
    jobs.merge_batches(wh, ops.where(~early))
    jobs.stage_rates(wh, rates)
    return jobs.refresh_and_list_changes(wh)


def _mart_from_sql(prefix: str, ops: str, rates: str) -> str:
    """The mart's SQL over other inputs, its parts named with a prefix."""
    body = ",".join([CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL, DAILY_MART_SQL_BODY])
    for old, new in (("payment_ops", ops), ("rate_versions", rates), ("current_ops", f"{prefix}_ops"), ("current_rates", f"{prefix}_rates"), ("daily as", f"{prefix}_mart as")):
        body = body.replace(old, new)
    return body


MART_CHANGE_FEED_SQL = f"""
with seen_ops as (select * from payment_ops where loaded_at < timestamp '{INCREMENTAL_CUTOFF}'),
seen_rates as (select * from rate_versions where coalesce(rate_updated_at < timestamp '{INCREMENTAL_CUTOFF}', true)),
{_mart_from_sql("early", "seen_ops", "seen_rates")},
{_mart_from_sql("whole", "payment_ops", "rate_versions")}
select coalesce(a.date_update, b.date_update) as date_update, coalesce(a.currency_from, b.currency_from) as currency_from,
       case when b.date_update is null then 'added' when a.date_update is null then 'removed' else 'changed' end as change,
       b.amount_total, b.amount_usd_total, b.transaction_count, a.amount_total, a.amount_usd_total, a.transaction_count
from whole_mart a full join early_mart b
  on a.date_update = b.date_update and a.currency_from is not distinct from b.currency_from
where a.date_update is null or b.date_update is null
   or (a.amount_total, a.amount_usd_total, a.transaction_count) is distinct from (b.amount_total, b.amount_usd_total, b.transaction_count)
"""


def scheduled_catchup_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for each day that the stopped schedule still owes, and return every run's check results."""
    wh = staged_warehouse(spark, data_dir, "scheduled_catchup_run")
    owed = [r.logical_date for r in catchup_resume_days(spark, data_dir).select("logical_date").collect()]
    return jobs.run_owed_days(wh, owed).drop("run_failed")


SCHEDULED_CATCHUP_RUN_SQL = with_clause(CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL, DAILY_MART_SQL_BODY) + f""",
owed as (select logical_date from ({CATCHUP_RESUME_DAYS_SQL})),
mart as (select null as date_update, null as currency_from, null as amount_usd_total where false),
{SUITE_SQL_BODY},
marts as (
    select o.logical_date, m.date_update, m.currency_from, m.amount_usd_total from owed o, mart_prior m
    where not exists (select 1 from owed e where e.logical_date = m.date_update and e.logical_date <= o.logical_date)
    union all
    select o.logical_date, d.date_update, d.currency_from, d.amount_usd_total
    from owed o join owed e on e.logical_date <= o.logical_date join daily d on d.date_update = e.logical_date
),
sizes as (
    select logical_date, count(*) as mart_rows, count(*) filter (date_update = logical_date) as refreshed_rows,
           count(*) filter (amount_usd_total is null) as missing
    from marts group by 1
),
repeated as (
    select logical_date, count(*) as repeats
    from (select logical_date from marts group by logical_date, date_update, currency_from having count(*) > 1) group by 1
)
select s.logical_date, c.check_name,
       cast(case c.check_name when 'missing_exchange_rates' then s.missing
                              when 'duplicate_mart_grain' then coalesce(r.repeats, 0)
                              else c.failure_count end as bigint) as failure_count,
       s.refreshed_rows, s.mart_rows
from sizes s left join repeated r using (logical_date), suite c
"""


def warehouse_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging and mart as CSV files for another warehouse's bulk load, and return their records."""
    wh = staged_warehouse(spark, data_dir, "warehouse_load_files")
    jobs.build_mart(wh)
    return write_load_files(wh)


def _record_sql(table: str, columns: str, source: str) -> str:
    """Select ``columns``, written as name:kind, of ``source`` as CSV records."""
    fields = []
    for name, kind in (column.split(":") for column in columns.split()):
        text = {
            "text": f"case when {name} = '' or regexp_matches({name}, '[,\"\\r\\n]') "
                    f"then '\"' || replace({name}, '\"', '\"\"') || '\"' else {name} end",
            "time": f"strftime({name}, '%Y-%m-%d %H:%M:%S.%f')",
            "plain": f"cast({name} as varchar)",
        }[kind]
        fields.append(f"coalesce({text}, '')")
    return f"select '{table}' as table_name, {" || ',' || ".join(fields)} as record from {source}"


_RATE_FIELDS = "source_row_number:plain currency_code:plain currency_code_with:plain date_update:plain currency_with_div:plain rate_updated_at:time"
WAREHOUSE_LOAD_FILES_SQL = FULL_SQL + " " + " union all ".join([
    _record_sql(
        "staging.transactions",
        "operation_id:text account_number_from:text currency_code:plain country:text status:text "
        "transaction_type:text amount:plain transaction_dt:time",
        """current_ops where trim(operation_id, ' ') <> '' and length(operation_id) <= 64
           and coalesce(length(account_number_from), 0) <= 64 and coalesce(length(country), 0) <= 64
           and coalesce(length(status), 0) <= 32 and coalesce(length(transaction_type), 0) <= 64""",
    ),
    _record_sql("staging.currencies", _RATE_FIELDS, "rate_versions"),
    _record_sql("staging.currency_rates_current", _RATE_FIELDS, "current_rates"),
    _record_sql(
        "dwh.global_metrics",
        "date_update:plain currency_from:plain amount_total:plain amount_usd_total:plain transaction_count:plain",
        "mart",
    ),
])
