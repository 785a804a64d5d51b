"""Queries over the landed CSV feed and the all-or-nothing staging load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.operators import quality
from fxledger.operators.sizing import materialize
from fxledger.plans import jobs
from fxledger.plans.checks import FULL_BUILD_SQL_BODY
from fxledger.plans.common import CURRENT_RATES_SQL, DAILY_MART_SQL_BODY
from fxledger.plans.warehouse_queries import fresh_warehouse
from fxledger.sources import csv_feed, tables
from fxledger.sources.warehouse import Warehouse


class StagingLoadError(RuntimeError):
    """Raised after reporting when any landed line is invalid."""


def csv_extract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of the landed files: feed, header, header width, data lines."""
    return csv_feed.extract_counts(tables.feed_lines(spark, data_dir))


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types of every landed file, inferred from its values: shows layout changes and dirty columns before a load."""
    return csv_feed.inferred_columns(tables.feed_lines(spark, data_dir))


def csv_load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed data line the staging load must reject, with its first broken rule."""
    return csv_feed.load_violations(tables.feed_lines(spark, data_dir))


def csv_transactions_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transaction lines as typed staging rows, bound by header name."""
    lines = tables.feed_lines(spark, data_dir)
    return csv_feed.typed_transactions(csv_feed.classified_lines(lines))


def csv_rates_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rate lines as typed raw rates, numbered in file order."""
    lines = tables.feed_lines(spark, data_dir)
    return csv_feed.typed_rates(lines, csv_feed.classified_lines(lines))


def _stage_valid_lines(wh: Warehouse, feed_lines: DataFrame, classified: DataFrame) -> None:
    ops = csv_feed.typed_transactions(classified).drop("file_name", "line_no")
    ops = ops.withColumn("batch_id", F.lit(None).cast("bigint")).withColumn(
        "loaded_at", F.lit(None).cast("timestamp_ntz")
    )
    rates = csv_feed.typed_rates(feed_lines, classified).withColumn("source_file", F.lit(None).cast("string"))
    jobs.stage_feeds(wh, ops, rates)


def load_files_to_mart(wh: Warehouse, feed_lines: DataFrame, start=None, end=None, raise_on_gate: bool = True) -> DataFrame:
    """From landed lines to the checked mart in one run; returns the check results.

    Lines that break a rule are set aside in ``rejected_lines``; the others
    replace staging.  The mart days from ``start`` to ``end`` (the whole
    staged range without them) are then replaced.  Check and profile results
    are stored before the gate, which raises listing every non-zero check.
    """
    classified = materialize(csv_feed.classified_lines(feed_lines))
    wh.replace("rejected_lines", csv_feed.rejected(classified))
    _stage_valid_lines(wh, feed_lines, classified)
    jobs.refresh_mart(wh, start, end)
    checks = jobs.stored_checks(wh)
    jobs.profile(wh)
    if raise_on_gate:
        quality.assert_checks(checks)
    return checks


def landed_files_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored mart after one run from the landed files, whatever the checks found."""
    wh = fresh_warehouse(spark, "landed_files_to_mart")
    jobs.seed_mart(wh, tables.mart_prior(spark, data_dir))
    load_files_to_mart(wh, tables.feed_lines(spark, data_dir), raise_on_gate=False)
    return wh.mart()


def load_staging_from_feed(wh: Warehouse, feed_lines: DataFrame, fail: bool = True) -> DataFrame:
    """Reload staging from the landed files of both feeds, all or nothing.

    Every line of both feeds is validated before any write.  When all are
    valid, staged transactions and raw rates are replaced in one step (rates
    numbered in file order); otherwise staging is left untouched and, with
    ``fail``, the job raises after producing its report.
    """
    classified = materialize(csv_feed.classified_lines(feed_lines))
    report = csv_feed.load_report(classified).orderBy("feed")
    rows = report.collect()
    if all(r["loaded"] for r in rows):
        _stage_valid_lines(wh, feed_lines, classified)
    elif fail:
        detail = ", ".join(f"{r['feed']}: {r['rejected_lines']} rejected" for r in rows)
        raise StagingLoadError(f"Staging load refused ({detail}); staging left unchanged")
    return wh.spark.createDataFrame(rows, report.schema)


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feed line counts of the all-or-nothing staging load.

    Reports without raising; :func:`load_staging_from_feed` is the job that
    fails after reporting when any line is rejected.
    """
    wh = fresh_warehouse(spark, "staging_load")
    return load_staging_from_feed(wh, tables.feed_lines(spark, data_dir), fail=False)


# Reference SQL (DuckDB) for the feed queries: the same field split, header
# binding and rule order, written as one chain of views.
_TS = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2})?$"

_CLASSIFIED_SQL = f"""
with lines as (
    select feed, file_name, line_no, line,
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: case when len(f) >= 2 and f[1] = '"' and f[-1] = '"'
                              then replace(f[2:-2], '""', '"') else f end) as fields
    from feed_lines
),
heads as (select file_name, fields as names from lines where line_no = 1),
bound as (
    select l.feed, l.file_name, l.line_no, l.fields, h.names,
           l.fields[list_position(h.names, 'operation_id')] as f_id,
           l.fields[list_position(h.names, 'account_number_from')] as f_acc,
           l.fields[list_position(h.names, 'currency_code')] as f_cc,
           l.fields[list_position(h.names, 'country')] as f_country,
           l.fields[list_position(h.names, 'status')] as f_status,
           l.fields[list_position(h.names, 'transaction_type')] as f_type,
           l.fields[list_position(h.names, 'amount')] as f_amount,
           l.fields[list_position(h.names, 'transaction_dt')] as f_dt,
           l.fields[list_position(h.names, 'currency_code_with')] as f_ccw,
           l.fields[list_position(h.names, 'date_update')] as f_du,
           l.fields[list_position(h.names, 'currency_with_div')] as f_rate,
           l.fields[list_position(h.names, 'rate_updated_at')] as f_upd
    from lines l left join heads h using (file_name)
    where l.line_no > 1
),
parsed as (
    select *,
        case when regexp_matches(f_dt, '{_TS}')
             then try_cast(regexp_extract(f_dt, '{_TS}', 1) || ' ' || regexp_extract(f_dt, '{_TS}', 2)
                           || regexp_extract(f_dt, '{_TS}', 3) as timestamp) end as dt,
        case when regexp_matches(f_upd, '{_TS}')
             then try_cast(regexp_extract(f_upd, '{_TS}', 1) || ' ' || regexp_extract(f_upd, '{_TS}', 2)
                           || regexp_extract(f_upd, '{_TS}', 3) as timestamp) end as upd,
        case when regexp_full_match(f_du, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') then try_cast(f_du as date) end as du
    from bound
),
ruled as (
    select *,
        case
          when len(fields) <> len(names) then 'field_count'
          when feed = 'transactions' and (coalesce(f_cc, '') = '' or coalesce(f_amount, '') = ''
                                          or coalesce(f_dt, '') = '') then 'missing'
          when feed = 'currencies' and (coalesce(f_cc, '') = '' or coalesce(f_ccw, '') = ''
                                        or coalesce(f_du, '') = '' or coalesce(f_rate, '') = '') then 'missing'
          when feed = 'transactions' and not (regexp_full_match(f_cc, '-?[0-9]+') and try_cast(f_cc as integer) is not null
               and regexp_full_match(f_amount, '-?[0-9]+(\\.[0-9]{{1,4}})?')
               and try_cast(f_amount as decimal(18,4)) is not null) then 'bad_number'
          when feed = 'currencies' and not (regexp_full_match(f_cc, '-?[0-9]+') and try_cast(f_cc as integer) is not null
               and regexp_full_match(f_ccw, '-?[0-9]+') and try_cast(f_ccw as integer) is not null
               and regexp_full_match(f_rate, '-?[0-9]+(\\.[0-9]{{1,8}})?')
               and try_cast(f_rate as decimal(18,8)) is not null) then 'bad_number'
          when feed = 'transactions' and dt is null then 'bad_time'
          when feed = 'currencies' and (du is null or (coalesce(f_upd, '') <> '' and upd is null)) then 'bad_time'
          when feed = 'transactions' and (coalesce(length(f_status), 0) > 32 or coalesce(length(f_id), 0) > 64
               or coalesce(length(f_acc), 0) > 64 or coalesce(length(f_country), 0) > 64
               or coalesce(length(f_type), 0) > 64) then 'too_long'
        end as rule
    from parsed
),
repeated as (
    select f_id from ruled
    where feed = 'transactions' and rule is null and f_id <> ''
    group by f_id having count(*) > 1
),
classified as (
    select r.*, coalesce(r.rule, case when r.feed = 'transactions' and r.rule is null
                                       and r.f_id in (select f_id from repeated) then 'duplicate_id' end) as reason
    from ruled r
)"""

CSV_LOAD_VIOLATIONS_SQL = _CLASSIFIED_SQL + """
select feed, file_name, line_no, reason from classified where reason is not null
"""

CSV_TRANSACTIONS_TYPED_SQL = _CLASSIFIED_SQL + """
select file_name, line_no, case when f_id <> '' then f_id end as operation_id,
       f_acc as account_number_from, cast(f_cc as integer) as currency_code, f_country as country,
       f_status as status, f_type as transaction_type, cast(f_amount as decimal(18,4)) as amount,
       dt as transaction_dt
from classified where feed = 'transactions' and reason is null
"""

CSV_RATES_TYPED_SQL = _CLASSIFIED_SQL + """,
numbered as (
    select *, row_number() over (order by file_name, line_no) as source_row_number
    from classified where feed = 'currencies'
)
select source_row_number, cast(f_cc as integer) as currency_code, cast(f_ccw as integer) as currency_code_with,
       du as date_update, cast(f_rate as decimal(18,8)) as currency_with_div,
       case when coalesce(f_upd, '') <> '' then upd end as rate_updated_at
from numbered where reason is null
"""

STAGING_LOAD_SQL = _CLASSIFIED_SQL + """,
per_feed as (
    select f.feed, cast(count(c.line_no) as bigint) as data_lines,
           cast(count(c.reason) as bigint) as rejected_lines
    from (values ('transactions'), ('currencies')) f(feed) left join classified c using (feed)
    group by 1
)
select feed, data_lines, rejected_lines, sum(rejected_lines) over () = 0 as loaded from per_feed
"""

LANDED_FILES_TO_MART_SQL = (
    f"with current_ops as ({CSV_TRANSACTIONS_TYPED_SQL}), rate_versions as ({CSV_RATES_TYPED_SQL}),"
    + ",".join([CURRENT_RATES_SQL, DAILY_MART_SQL_BODY, FULL_BUILD_SQL_BODY])
    + " select * from mart"
)

CSV_EXTRACT_COUNTS_SQL = """
select file_name, max(feed) as feed, max(line) filter (where line_no = 1) as header,
       cast(max(len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)))
            filter (where line_no = 1) as integer) as columns,
       cast(count(*) filter (where line_no > 1) as bigint) as data_lines
from feed_lines group by 1
"""

CSV_INFERRED_SCHEMA_SQL = _CLASSIFIED_SQL + f""",
cells as (
    select l.file_name, unnest(range(1, len(h.names) + 1)) as position, unnest(l.fields) as v
    from lines l join heads h using (file_name) where l.line_no > 1 and len(l.fields) = len(h.names)
),
known as (
    select file_name, position, regexp_full_match(v, '-?[0-9]+') as i, regexp_full_match(v, '-?[0-9]+(\\.[0-9]+)?') as n,
           regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') and try_cast(v as date) is not null as d,
           regexp_matches(v, '{_TS}') and try_cast(regexp_extract(v, '{_TS}', 1) || ' ' || regexp_extract(v, '{_TS}', 2) as timestamp) is not null as t
    from cells where v <> ''
),
found as (
    select file_name, position, count(*) as filled, count(*) filter (where not n and not d and not t) as text_values,
           case when bool_and(i) then 'integer' when bool_and(n) then 'decimal' when bool_and(d) then 'date'
                when bool_and(d or t) then 'timestamp' else 'text' end as inferred_type
    from known group by 1, 2
),
titles as (select file_name, unnest(range(1, len(names) + 1)) as position, unnest(names) as column_name from heads)
select file_name, position, column_name, coalesce(inferred_type, 'empty') as inferred_type,
       coalesce(filled, 0) as filled, coalesce(text_values, 0) as text_values
from titles left join found using (file_name, position)
"""
