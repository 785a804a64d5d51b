"""Quality checks, gates and profiles over the sources and the built mart.

Checks read whole tables.  "The mart after a full build" is computed here
without writing it: stored rows of ``mart_prior`` outside the staged range
plus the freshly computed daily mart, which is exactly the table
:func:`fxledger.plans.jobs.build_mart` leaves behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.functions.columns import calendar_day, is_blank
from fxledger.operators import quality
from fxledger.operators.history import VERSION_VALUES
from fxledger.operators.mart import daily_mart, mart_from_sums
from fxledger.operators.sizing import materialize
from fxledger.plans.common import (
    CURRENT_OPERATIONS_SQL,
    CURRENT_RATES_SQL,
    DAILY_MART_SQL_BODY,
    MART_INPUT,
    join_rates,
    operations,
    with_clause,
)
from fxledger.schemas import MART_COLUMNS, MART_GRAIN, RATE_GRAIN, RATE_JOIN_KEY, TEXT_WIDTHS
from fxledger.sources import tables


def full_build_mart(
    spark: SparkSession, data_dir: str, rates: DataFrame | None = None, fresh: DataFrame | None = None
) -> DataFrame:
    """The stored mart after a full build over the staged range.

    ``fresh`` is the newly computed daily mart when the caller has it.
    """
    rates = rates if rates is not None else join_rates(spark, data_dir)
    if fresh is None:
        fresh = materialize(daily_mart(operations(spark, data_dir, MART_INPUT), rates))
    span = fresh.agg(F.min("date_update").alias("_lo"), F.max("date_update").alias("_hi"))
    kept = (
        tables.mart_prior(spark, data_dir)
        .crossJoin(F.broadcast(span))
        .where(F.coalesce(~F.col("date_update").between(F.col("_lo"), F.col("_hi")), F.lit(True)))
        .select(*MART_COLUMNS)
    )
    return kept.unionByName(fresh)


FULL_BUILD_SQL_BODY = """
span as (select min(date_update) as lo, max(date_update) as hi from daily),
mart as (
    select m.date_update, m.currency_from, m.amount_total, m.amount_usd_total,
           cast(m.transaction_count as bigint) as transaction_count
    from mart_prior m, span
    where m.date_update < span.lo or m.date_update > span.hi
    union all select * from daily
)"""

FULL_SQL = with_clause(CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL, DAILY_MART_SQL_BODY, FULL_BUILD_SQL_BODY)

SUITE_SQL_BODY = """
suite as (
    select 'duplicate_current_currency_rates' as check_name, cast(count(*) as bigint) as failure_count
    from (select 1 from current_rates group by currency_code, date_update having count(*) > 1)
    union all
    select 'duplicate_mart_grain', cast(count(*) as bigint)
    from (select 1 from mart group by date_update, currency_from having count(*) > 1)
    union all
    select 'join_fanout_rows', cast(greatest(
        (select count(*) from current_ops o left join current_rates r
           on o.currency_code = r.currency_code and cast(o.transaction_dt as date) = r.date_update)
        - (select count(*) from current_ops), 0) as bigint)
    union all
    select 'missing_exchange_rates', cast(count(*) as bigint) from mart where amount_usd_total is null
    union all
    select 'missing_operation_ids', cast(count(*) as bigint) from current_ops
    where operation_id is null or trim(operation_id, ' ') = ''
    union all
    select 'negative_amounts', cast(count(*) as bigint) from current_ops where amount < 0
)"""

_SUITE = FULL_SQL + "," + SUITE_SQL_BODY


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six warehouse checks, ordered by name; zero passes.

    Operations are merged and aggregated once, per currency-day and blank
    id; the operation checks and the fresh daily mart both come from that
    small aggregate.
    """
    rates = join_rates(spark, data_dir)
    stats = materialize(quality.operation_key_stats(operations(spark, data_dir, MART_INPUT)))
    fresh = materialize(mart_from_sums(quality.stats_sums(stats), rates))
    mart = full_build_mart(spark, data_dir, rates, fresh)
    return quality.suite_from_stats(stats, rates, mart)


QUALITY_SUITE_SQL = _SUITE + " select * from suite order by check_name"


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The non-zero checks the gate fails on, ordered by name.

    The gate step is :func:`fxledger.operators.quality.assert_checks`, which
    raises one error listing every such check; this query returns the rows
    it lists.
    """
    return quality.failing(quality_suite(spark, data_dir))


QUALITY_GATE_SQL = _SUITE + " select * from suite where failure_count <> 0 order by check_name"


def _one_check(df: DataFrame, name: str) -> DataFrame:
    return quality.unpivot_counts(df.select(name), [name])


def _operation_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.operation_checks(operations(spark, data_dir, MART_INPUT), join_rates(spark, data_dir))


def check_missing_operation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current operations whose id is NULL or blank (one check row).

    Merging deliveries keeps all of these, so they are counted as delivered.
    """
    row = tables.payment_ops(spark, data_dir).agg(F.count_if(is_blank("operation_id")).alias("missing_operation_ids"))
    return _one_check(row, "missing_operation_ids")


CHECK_MISSING_OPERATION_IDS_SQL = _SUITE + " select * from suite where check_name = 'missing_operation_ids'"


def check_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current operations with a negative amount; zero and NULL pass (one check row)."""
    ops = operations(spark, data_dir, ["amount"])
    return _one_check(ops.agg(F.count_if(F.col("amount") < 0).alias("negative_amounts")), "negative_amounts")


CHECK_NEGATIVE_AMOUNTS_SQL = _SUITE + " select * from suite where check_name = 'negative_amounts'"


def check_missing_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the fully built mart whose USD total is NULL (one check row)."""
    mart = full_build_mart(spark, data_dir)
    return _one_check(quality.mart_checks(mart), "missing_exchange_rates")


CHECK_MISSING_EXCHANGE_RATES_SQL = _SUITE + " select * from suite where check_name = 'missing_exchange_rates'"


def check_duplicate_mart_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-currency grains stored more than once in the built mart (one check row)."""
    mart = full_build_mart(spark, data_dir)
    return _one_check(quality.count_repeated_groups(mart, MART_GRAIN, "duplicate_mart_grain"), "duplicate_mart_grain")


CHECK_DUPLICATE_MART_GRAIN_SQL = _SUITE + " select * from suite where check_name = 'duplicate_mart_grain'"


def check_duplicate_current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency-days with more than one current rate on the join key (one check row)."""
    rates = join_rates(spark, data_dir)
    return _one_check(quality.rate_checks(rates), "duplicate_current_currency_rates")


CHECK_DUPLICATE_CURRENT_RATES_SQL = (
    _SUITE + " select * from suite where check_name = 'duplicate_current_currency_rates'"
)


def check_duplicate_current_rates_with_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse form: repeats on the full dedup key; a correct dedup gives 0."""
    name = "duplicate_current_currency_rates_with_quote"
    rates = join_rates(spark, data_dir)
    return _one_check(quality.count_repeated_groups(rates, RATE_GRAIN, name), name)


CHECK_DUPLICATE_CURRENT_RATES_WITH_QUOTE_SQL = with_clause(CURRENT_RATES_SQL) + """
select 'duplicate_current_currency_rates_with_quote' as check_name, cast(count(*) as bigint) as failure_count
from (select 1 from current_rates group by currency_code, currency_code_with, date_update having count(*) > 1)
"""


def check_join_fanout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the rate join adds beyond one per operation, floored at 0 (one check row)."""
    return _one_check(_operation_checks(spark, data_dir), "join_fanout_rows")


CHECK_JOIN_FANOUT_ROWS_SQL = _SUITE + " select * from suite where check_name = 'join_fanout_rows'"


def check_join_fanout_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse form: joined rows minus distinct non-NULL ids among them."""
    return _one_check(_operation_checks(spark, data_dir), "join_fanout_ids")


CHECK_JOIN_FANOUT_IDS_SQL = with_clause(CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL) + """
select 'join_fanout_ids' as check_name, cast(count(*) - count(distinct o.operation_id) as bigint) as failure_count
from current_ops o left join current_rates r
  on o.currency_code = r.currency_code and cast(o.transaction_dt as date) = r.date_update
"""


def fanout_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation rows and rows after the rate join.

    The guard step, :func:`fxledger.operators.quality.assert_no_fanout`,
    fails a build before aggregation when the two differ.
    """
    row = _operation_checks(spark, data_dir)
    return row.select("operation_rows", "joined_rows")


FANOUT_GUARD_SQL = with_clause(CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL) + """
select (select count(*) from current_ops) as operation_rows,
       (select count(*) from current_ops o left join current_rates r
          on o.currency_code = r.currency_code and cast(o.transaction_dt as date) = r.date_update)
       as joined_rows
"""


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanity checks on the raw sources, every delivered row counted."""
    ops = tables.payment_ops(spark, data_dir).agg(
        F.count_if(is_blank("operation_id")).alias("operations.missing_operation_id"),
        F.count_if(F.col("amount").isNull()).alias("operations.missing_amount"),
        F.count_if(F.col("amount") < 0).alias("operations.negative_amount"),
    )
    rates = tables.rate_versions(spark, data_dir).agg(
        F.count_if(F.col("currency_with_div").isNull()).alias("rates.missing_rate")
    )
    names = [
        "operations.missing_operation_id",
        "operations.missing_amount",
        "operations.negative_amount",
        "rates.missing_rate",
    ]
    row = ops.crossJoin(rates)
    return quality.named_rows(
        row, [(n, F.col(f"`{n}`").cast("bigint")) for n in names], "check_name", "failure_count"
    )


SOURCE_CHECKS_SQL = """
select 'operations.missing_operation_id' as check_name, cast(count(*) as bigint) as failure_count
from payment_ops where operation_id is null or trim(operation_id, ' ') = ''
union all select 'operations.missing_amount', cast(count(*) as bigint) from payment_ops where amount is null
union all select 'operations.negative_amount', cast(count(*) as bigint) from payment_ops where amount < 0
union all select 'rates.missing_rate', cast(count(*) as bigint) from rate_versions where currency_with_div is null
"""


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged text values longer than the warehouse column widths."""
    ops = operations(spark, data_dir, list(TEXT_WIDTHS))
    row = ops.agg(
        *[F.count_if(F.length(c) > F.lit(w)).alias(c) for c, w in TEXT_WIDTHS.items()]
    )
    items = [
        F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("max_chars"), F.col(c).alias("violations"))
        for c, w in TEXT_WIDTHS.items()
    ]
    return row.select(F.inline(F.array(*items)))


WIDTH_VIOLATIONS_SQL = with_clause(CURRENT_OPERATIONS_SQL) + " " + " union all ".join(
    f"select '{c}' as column_name, cast({w} as integer) as max_chars, "
    f"cast(count(*) filter (where length({c}) > {w}) as bigint) as violations from current_ops"
    for c, w in TEXT_WIDTHS.items()
)


def duplicate_mart_grain_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart grains stored more than once after a full build, with their rows."""
    return quality.repeated_groups(full_build_mart(spark, data_dir), MART_GRAIN)


DUPLICATE_MART_GRAIN_LISTING_SQL = FULL_SQL + """
select date_update, currency_from, cast(count(*) as bigint) as rows_at_grain
from mart group by 1, 2 having count(*) > 1
"""


def duplicate_rate_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency-days with more than one current rate, and their quote currencies."""
    rates = join_rates(spark, data_dir)
    return (
        rates.groupBy(*RATE_JOIN_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows_at_grain"),
            F.count_distinct("currency_code_with").alias("quotes"),
        )
        .where(F.col("rows_at_grain") > 1)
    )


DUPLICATE_RATE_GRAIN_SQL = with_clause(CURRENT_RATES_SQL) + """
select currency_code, date_update, cast(count(*) as bigint) as rows_at_grain,
       cast(count(distinct currency_code_with) as bigint) as quotes
from current_rates group by 1, 2 having count(*) > 1
"""


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct ids, first and last day of current operations, as text metrics."""
    return quality.transaction_profile(operations(spark, data_dir, ["operation_id", "transaction_dt"]))


_TX_PROFILE_SQL_BODY = """
tx_profile as (
    select 'transactions.row_count' as metric_name, cast(count(*) as varchar) as metric_value from current_ops
    union all select 'transactions.distinct_operation_ids', cast(count(distinct operation_id) as varchar)
    from current_ops
    union all select 'transactions.min_date', strftime(min(cast(transaction_dt as date)), '%Y-%m-%d')
    from current_ops
    union all select 'transactions.max_date', strftime(max(cast(transaction_dt as date)), '%Y-%m-%d')
    from current_ops
)"""

_RATE_PROFILE_SQL_BODY = """
rate_profile as (
    select 'currencies.raw_row_count' as metric_name, cast(count(*) as varchar) as metric_value
    from rate_versions
    union all select 'currencies.current_row_count', cast(count(*) as varchar) from current_rates
    union all select 'currencies.superseded_versions',
        cast((select count(*) from rate_versions) - (select count(*) from current_rates) as varchar)
)"""

TRANSACTION_PROFILE_SQL = with_clause(CURRENT_OPERATIONS_SQL, _TX_PROFILE_SQL_BODY) + " select * from tx_profile"


def rate_version_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, current and superseded rate versions, as text metrics."""
    raw = tables.rate_versions(spark, data_dir)
    return quality.rate_version_profile(raw, join_rates(spark, data_dir))


RATE_VERSION_PROFILE_SQL = with_clause(CURRENT_RATES_SQL, _RATE_PROFILE_SQL_BODY) + " select * from rate_profile"


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction and rate-version metrics together, ordered by name."""
    ops = operations(spark, data_dir, ["operation_id", "transaction_dt"])
    raw = tables.rate_versions(spark, data_dir)
    return quality.profile_report(ops, raw, join_rates(spark, data_dir))


PROFILE_REPORT_SQL = with_clause(
    CURRENT_OPERATIONS_SQL, CURRENT_RATES_SQL, _TX_PROFILE_SQL_BODY, _RATE_PROFILE_SQL_BODY
) + " select * from tx_profile union all select * from rate_profile order by metric_name"


def source_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last staged day; evaluating it fails when nothing is staged."""
    ops = operations(spark, data_dir, ["transaction_dt"])
    span = ops.agg(
        F.min(calendar_day("transaction_dt")).alias("start_date"),
        F.max(calendar_day("transaction_dt")).alias("end_date"),
    )
    guard = F.when(
        F.col("start_date").isNull(),
        F.raise_error(F.lit("No transactions are staged, so there is no date range")),
    )
    return span.select(
        F.coalesce(guard.cast("date"), F.col("start_date")).alias("start_date"), "end_date"
    )


SOURCE_DATE_RANGE_SQL = with_clause(CURRENT_OPERATIONS_SQL) + """
select min(cast(transaction_dt as date)) as start_date, max(cast(transaction_dt as date)) as end_date
from current_ops
"""


def distinct_operation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows, non-NULL ids and distinct ids over every delivery."""
    ops = tables.payment_ops(spark, data_dir)
    return ops.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("operation_id").alias("non_null_ids"),
        F.count_distinct("operation_id").alias("distinct_ids"),
    )


DISTINCT_OPERATION_IDS_SQL = """
select cast(count(*) as bigint) as rows, cast(count(operation_id) as bigint) as non_null_ids,
       cast(count(distinct operation_id) as bigint) as distinct_ids
from payment_ops
"""


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once: rows, distinct deliveries, distinct versions.

    Rows are first grouped by id and version, with the set of their load
    times, and then by id.  Two distinct counts in one step would shuffle
    every row three times.
    """
    ops = tables.payment_ops(spark, data_dir).where(~is_blank("operation_id"))
    versions = ops.groupBy("operation_id", *VERSION_VALUES).agg(
        F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("loaded_at")).alias("times")
    )
    return (
        versions.groupBy("operation_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.size(F.array_distinct(F.flatten(F.collect_set("times")))).cast("bigint").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
        )
        .where(F.col("rows") > 1)
    )


REPEATED_DELIVERIES_SQL = """
select operation_id, cast(count(*) as bigint) as rows,
       cast(count(distinct loaded_at) as bigint) as deliveries,
       cast(count(distinct (account_number_from, currency_code, country, status,
                             transaction_type, amount, transaction_dt)) as bigint) as versions
from payment_ops
where operation_id is not null and trim(operation_id, ' ') <> ''
group by 1 having count(*) > 1
"""


def unknown_currency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes in operations or rates that are not active listed currencies."""
    known = (
        tables.currency_ref(spark, data_dir)
        .where(F.col("is_active"))
        .select(F.col("currency_code").alias("code"))
    )
    ops = operations(spark, data_dir, ["currency_code"]).select(
        F.lit("operations").alias("source"), F.col("currency_code").alias("code")
    )
    raw = tables.rate_versions(spark, data_dir)
    rate_codes = raw.select(
        F.lit("rates").alias("source"),
        F.explode(F.array("currency_code", "currency_code_with")).alias("code"),
    )
    per_code = (
        ops.unionByName(rate_codes)
        .where(F.col("code").isNotNull())
        .groupBy("source", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_code.join(known, "code", "left_anti").select(
        "source", F.col("code").alias("currency_code"), "rows"
    )


UNKNOWN_CURRENCY_CODES_SQL = with_clause(CURRENT_OPERATIONS_SQL) + """,
codes as (
    select 'operations' as source, currency_code as code from current_ops
    union all select 'rates', currency_code from rate_versions
    union all select 'rates', currency_code_with from rate_versions
)
select source, code as currency_code, cast(count(*) as bigint) as rows
from codes
where code is not null and code not in (select currency_code from currency_ref where is_active)
group by 1, 2
"""


def batch_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch: rows, late rows and the operation days it touches."""
    ops = tables.payment_ops(spark, data_dir)
    day = calendar_day("transaction_dt")
    late = F.datediff(F.to_date("loaded_at"), day) > 1
    return ops.groupBy("batch_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count_distinct(day).alias("distinct_days"),
    )


BATCH_LOAD_PROFILE_SQL = """
select batch_id, max(loaded_at) as loaded_at, cast(count(*) as bigint) as rows,
       cast(count(*) filter (where cast(transaction_dt as date) < cast(loaded_at as date) - interval 1 day)
            as bigint) as late_rows,
       min(cast(transaction_dt as date)) as first_day, max(cast(transaction_dt as date)) as last_day,
       cast(count(distinct cast(transaction_dt as date)) as bigint) as distinct_days
from payment_ops group by 1
"""


def status_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How delivered versions of an operation change its status from one
    delivery to the next (e.g. pending -> done, done -> reversed), counted per
    (from_status, to_status) over every redelivered id; statuses trimmed and
    lower-cased.  Shows what the merge's latest-delivery rule overrides.

    Each id's deliveries are ordered in one window per id (ids repeat a few
    times; rows without an id are left out, so no key is hot).
    """
    ops = tables.payment_ops(spark, data_dir).where(~is_blank("operation_id"))
    status = F.lower(F.trim(F.col("status")))
    order = Window.partitionBy("operation_id").orderBy("loaded_at", "batch_id", "status")
    steps = ops.select(
        F.lag(status).over(order).alias("from_status"),
        status.alias("to_status"),
        F.lag("loaded_at").over(order).alias("_prev_loaded"),
        "loaded_at",
    ).where(F.col("_prev_loaded").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("_prev_loaded") < F.col("loaded_at")).alias("in_later_batches"),
    )


STATUS_CORRECTIONS_SQL = """
with steps as (
    select lag(lower(trim(status, ' '))) over w as from_status, lower(trim(status, ' ')) as to_status,
           lag(loaded_at) over w as prev_loaded, loaded_at
    from payment_ops
    where operation_id is not null and trim(operation_id, ' ') <> ''
    window w as (partition by operation_id order by loaded_at, batch_id, status nulls first)
)
select from_status, to_status, cast(count(*) as bigint) as deliveries,
       cast(count(*) filter (where prev_loaded < loaded_at) as bigint) as in_later_batches
from steps where prev_loaded is not null and from_status is distinct from to_status group by 1, 2
"""
