"""Warehouse jobs: stage, merge batches, refresh and backfill the mart, gate.

Every job works on a :class:`~fxledger.sources.warehouse.Warehouse`, so jobs
may run in separate sessions and share state only through storage.  Each
write is idempotent: a job stopped part way is repaired by running it again.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.columns import calendar_day, is_blank
from fxledger.operators import quality
from fxledger.operators.mart import daily_mart, mart_changes
from fxledger.operators.sizing import materialize
from fxledger.operators.versions import current_operations, latest_rates
from fxledger.plans.schedule import resolve_windows
from fxledger.schemas import DELIVERY_COLUMNS, RATE_GRAIN
from fxledger.sources.warehouse import Warehouse


# Memory that the ids of a merge may take on every executor, each counted with the bytes of a hashed number and its row.
MOST_SENT_BYTES = 200_000_000
_SENT_BYTES = 60


# -- days whose mart rows are out of date ------------------------------------
def on_days(column: str, days: Iterable[date | None]) -> Column:
    """Whether a date column has one of the given days; ``None`` stands for no date."""
    days = set(days)
    found, undated = F.col(column).isin([d for d in days if d is not None]), F.col(column).isNull()
    return undated | found if None in days else ~undated & found


def days_to_refresh(wh: Warehouse) -> set[date | None]:
    """Days changed by merges since their mart rows were computed (bounded by the calendar)."""
    return {r.day for r in wh.table("days_to_refresh").distinct().collect()}


def _note_days(wh: Warehouse, days: Iterable[date | None]) -> None:
    wh.append("days_to_refresh", wh.spark.createDataFrame([(d,) for d in days], "day date"))


def _settle_days(wh: Warehouse, settled: Column) -> None:
    wh.replace("days_to_refresh", wh.table("days_to_refresh").where(~F.coalesce(settled, F.lit(False))).distinct())


# -- staging -----------------------------------------------------------------
def _with_partition(ops: DataFrame) -> DataFrame:
    return ops.withColumn("transaction_date", calendar_day("transaction_dt"))


def _merged_deliveries(deliveries: DataFrame) -> dict[str, DataFrame]:
    """Contents of the tables that a full reload of the transactions replaces."""
    return {
        "staging_transactions": _with_partition(current_operations(deliveries.select(*DELIVERY_COLUMNS))),
        "processed_batches": deliveries.select("batch_id", "loaded_at").distinct(),
    }


def stage_operations(wh: Warehouse, deliveries: DataFrame) -> int:
    """Replace staged transactions with the merge of all given deliveries."""
    wh.replace_together(_merged_deliveries(deliveries))
    return wh.staged_operations().count()


def stage_rates(wh: Warehouse, raw_rates: DataFrame) -> int:
    """Replace the raw rate versions."""
    wh.replace("staging_currencies", raw_rates)
    return wh.table("staging_currencies").count()


def stage_feeds(wh: Warehouse, deliveries: DataFrame, raw_rates: DataFrame) -> None:
    """Replace staged transactions and raw rates in one step: readers see both old or both new."""
    wh.replace_together({**_merged_deliveries(deliveries), "staging_currencies": raw_rates})


def rebuild_current_rates(wh: Warehouse) -> int:
    """Replace the whole current-rates table from the raw versions.

    Staged days whose rates change are noted for the mart's next refresh
    before the table is replaced.
    """
    rates = materialize(latest_rates(wh.table("staging_currencies")))
    days = changed_rate_days(wh.table("staging_currency_rates_current"), rates) & set(wh.partition_days("staging_transactions"))
    if days:
        _note_days(wh, days)
    wh.replace("staging_currency_rates_current", rates)
    return wh.table("staging_currency_rates_current").count()


def changed_rate_days(stored: DataFrame, rates: DataFrame) -> set[date]:
    """Days on which any current rate is new, gone or has another value (bounded by the calendar).

    A newer version with the same rate is no change.
    """
    sides = stored.select(*RATE_GRAIN, F.col("currency_with_div").alias("rate"), F.lit(-1).alias("side")).union(
        rates.select(*RATE_GRAIN, "currency_with_div", F.lit(1))
    )
    by_side = [F.max(F.when(F.col("side") == side, F.col("rate"))) for side in (-1, 1)]
    same = (F.sum("side") == 0) & by_side[0].eqNullSafe(by_side[1])
    changed = sides.groupBy(*RATE_GRAIN).agg(same.alias("same")).where("not same")
    return {r.date_update for r in changed.select("date_update").distinct().collect()}


def touched_days(wh: Warehouse, batch_rows: DataFrame) -> tuple[list[date | None], DataFrame]:
    """Days a set of new rows affects, and the hashed ids that more than one row has.

    The days are those of the new rows and of the staged rows they replace
    (same non-blank operation id).  They are bounded by the calendar, and
    collected to drive the partition replacement.  An id is listed when it was
    delivered twice or is staged already.
    """
    own = batch_rows.select(calendar_day("transaction_dt").alias("d"))
    delivered = batch_rows.where(~is_blank("operation_id")).groupBy("operation_id")
    ids = materialize(delivered.agg((F.count(F.lit(1)) > 1).alias("twice")))
    staged = materialize(days_of_ids(wh, ids))
    shared = staged.select("id").union(ids.where("twice").select(F.xxhash64("operation_id"))).distinct()
    return [r[0] for r in own.union(staged.select("d")).distinct().collect()], materialize(shared)


def days_of_ids(wh: Warehouse, ids: DataFrame) -> DataFrame:
    """Hashed id and day, ``(id, d)``, of the staged rows that have one of the distinct ``ids(operation_id)``.

    Ids of up to ``MOST_SENT_BYTES`` go to the staged rows, which are then
    read in place: two columns, no shuffle.  More ids than that are joined by
    a shuffle of hashed ids.  Two ids with one hash only add a row.
    """
    hashed_id = F.xxhash64("operation_id").alias("id")
    hashed = ids.select(hashed_id)
    if ids.count() * _SENT_BYTES <= MOST_SENT_BYTES:
        hashed = F.broadcast(hashed)
    staged = wh.table("staging_transactions").where(~is_blank("operation_id")).select(hashed_id, F.col("transaction_date").alias("d"))
    return staged.join(hashed, "id", "left_semi")


def merge_batches(wh: Warehouse, batch_rows: DataFrame) -> list[date | None]:
    """Upsert delivered rows into staged transactions; returns the touched days.

    Later ``loaded_at`` replaces earlier for the same non-blank id; rows
    without an id are inserted as new rows.  Only the touched day partitions
    are rewritten (copy-on-write at day granularity), and merging the same
    batch again changes nothing.  Only rows that share their id with another
    are brought together by it; other staged rows of those days are copied
    without a shuffle.

    The touched days are noted for the mart's next refresh before anything
    changes, and the batches are recorded as processed last, so a merge that
    stops anywhere is completed by merging the same rows again.
    """
    batch_rows = batch_rows.select(*DELIVERY_COLUMNS)
    if not wh.spark.sql(f"SHOW PARTITIONS {wh.name('staging_transactions')}").take(1):
        # First load: nothing staged to replace, so every batch row's day is
        # written directly.
        merged = current_operations(batch_rows)
        wh.replace_days("staging_transactions", _with_partition(merged), [], check=False)
        days = sorted(wh.stored_partitions("staging_transactions"), key=lambda d: (d is None, d or date.min))
        _note_days(wh, days)
        wh.append("processed_batches", batch_rows.select("batch_id", "loaded_at").distinct())
        return days
    days, shared = touched_days(wh, batch_rows)
    _note_days(wh, days)
    affected = wh.table("staging_transactions").where(on_days("transaction_date", days)).select(*DELIVERY_COLUMNS)
    blank = is_blank("operation_id")
    # Rows without an id that an interrupted merge of these batches has staged already are not added again.
    nameless = affected.where(blank).exceptAll(batch_rows.where(blank)).unionByName(batch_rows.where(blank))
    if shared.count() * _SENT_BYTES <= MOST_SENT_BYTES:
        shared = F.broadcast(shared)

    def named(rows: DataFrame, how: str) -> DataFrame:
        return rows.where(~blank).join(shared, F.xxhash64("operation_id") == shared["id"], how)

    merged = current_operations(named(affected, "left_semi").unionByName(named(batch_rows, "left_semi")))
    changed = merged.unionByName(named(batch_rows, "left_anti")).unionByName(nameless)
    wh.replace_days("staging_transactions", _with_partition(changed), days, kept=_with_partition(named(affected, "left_anti")))
    wh.append("processed_batches", batch_rows.select("batch_id", "loaded_at").distinct())
    return days


def pending_batches(wh: Warehouse, deliveries: DataFrame) -> list[tuple[int, object]]:
    """Batches of ``deliveries`` not yet merged, in ``loaded_at`` order.

    One row per load batch, so the list is small; it is collected to drive
    the batch loop.
    """
    done = wh.table("processed_batches").select("batch_id")
    todo = (
        deliveries.select("batch_id", "loaded_at")
        .distinct()
        .join(done, "batch_id", "left_anti")
        .orderBy("loaded_at", "batch_id")
    )
    return [(r["batch_id"], r["loaded_at"]) for r in todo.collect()]


def merge_pending(wh: Warehouse, deliveries: DataFrame, batches_per_step: int | None = None) -> set:
    """Merge every batch not yet processed, oldest first; resumable.

    Returns the days whose mart rows are out of date, also through merges of
    earlier runs that stopped before their refresh.

    With ``batches_per_step`` the batches are merged in groups, each group
    recorded when done, so a stopped run resumes at the first batch not yet
    merged.  Merging in one step or batch by batch gives the same table.
    """
    pending = pending_batches(wh, deliveries)
    step = batches_per_step or max(len(pending), 1)
    for i in range(0, len(pending), step):
        ids = [b for b, _ in pending[i : i + step]]
        merge_batches(wh, deliveries.where(F.col("batch_id").isin(ids)))
    return days_to_refresh(wh)


# -- refresh window ----------------------------------------------------------
def staged_range(wh: Warehouse) -> tuple[date, date]:
    """First and last staged day, from the partition column alone; fails when nothing is staged."""
    day = F.col("transaction_date")
    lo, hi = wh.table("staging_transactions").agg(F.min(day), F.max(day)).first()
    if lo is None:
        raise RuntimeError("No transactions are staged, so there is no date range")
    return lo, hi


def refresh_window(wh: Warehouse, start: str | date | None = None, end: str | date | None = None) -> tuple[date, date]:
    """The days a refresh covers, by the rules that recorded build attempts are resolved with."""
    asked = wh.spark.createDataFrame(
        [(0, *(None if bound is None else str(bound) for bound in (start, end)))], "attempt_id int, start_arg string, end_arg string"
    )
    window = resolve_windows(asked, wh.spark.createDataFrame([staged_range(wh)], "_lo date, _hi date")).first()
    if window.error:
        raise ValueError(f"Refresh window {start!r} to {end!r}: {window.error}")
    return window.refresh_start, window.refresh_end


def days_between(start: date, end: date) -> list[date]:
    return [start + timedelta(days=i) for i in range((end - start).days + 1)]


# -- mart --------------------------------------------------------------------
def _rates_for_join(wh: Warehouse) -> DataFrame:
    return wh.table("staging_currency_rates_current")


def mart_rows_for(wh: Warehouse, days_filter: Column) -> DataFrame:
    """Daily-mart rows computed from staged operations on the selected days.

    ``days_filter`` is a predicate on ``transaction_date``, the partition
    column, so only those partitions are read.
    """
    ops = wh.table("staging_transactions").where(days_filter)
    return daily_mart(ops, _rates_for_join(wh))


def refresh_days(wh: Warehouse, days: Iterable[date | None]) -> None:
    """Replace the given mart days with freshly computed rows; days without
    operations are emptied, and none of the days is due any more."""
    days = set(days)
    known = sorted(d for d in days if d is not None)
    if known:
        wh.replace_days("dwh_global_metrics", mart_rows_for(wh, F.col("transaction_date").isin(known)), known)
    if days:
        _settle_days(wh, on_days("day", days))


def refresh_touched(wh: Warehouse) -> dict:
    """Refresh only the days that merges or new rates have changed; reports as :func:`refresh_mart` does."""
    rebuild_current_rates(wh)
    days = days_to_refresh(wh)
    refresh_days(wh, days)
    known = sorted(d for d in days if d is not None) or [None]
    return refresh_summary(wh, known[0], known[-1])


def refresh_and_list_changes(wh: Warehouse) -> DataFrame:
    """Refresh as :func:`refresh_touched` does, and list every mart row that this adds, removes or changes."""
    rebuild_current_rates(wh)
    days = days_to_refresh(wh)
    before = materialize(wh.mart().where(on_days("date_update", days)))
    refresh_days(wh, days)
    return mart_changes(before, wh.mart().where(on_days("date_update", days)))


def refresh_mart(wh: Warehouse, start=None, end=None, rebuild_rates: bool = True) -> dict:
    """Idempotent refresh of an inclusive window of the mart.

    Rebuilds current rates, resolves the window against the staged range,
    replaces every mart day in the window, and reports the window and counts.
    """
    if rebuild_rates:
        rebuild_current_rates(wh)
    first, last = refresh_window(wh, start, end)
    rows = mart_rows_for(wh, F.col("transaction_date").between(F.lit(first), F.lit(last)))
    wh.replace_days("dwh_global_metrics", rows, days_between(first, last))
    _settle_days(wh, F.col("day").between(F.lit(first), F.lit(last)))
    return refresh_summary(wh, first, last)


def refresh_summary(wh: Warehouse, first: date | None, last: date | None) -> dict:
    mart = wh.mart()
    counts = mart.agg(
        F.count_if(F.col("date_update").between(F.lit(first), F.lit(last))).alias("in_window"),
        F.count(F.lit(1)).alias("all"),
    ).first()
    return {
        "refresh_start": first,
        "refresh_end": last,
        "refreshed_rows": counts["in_window"],
        "mart_rows": counts["all"],
    }


def build_mart(wh: Warehouse) -> dict:
    """Full build over the staged range; mart days outside it survive."""
    return refresh_mart(wh)


def backfill(wh: Warehouse, start, end) -> dict:
    """Bring every day of a range up to date, one month after the other.

    The result equals refreshing the days one by one, in any order.  Each
    finished month is recorded, so after a stop the same backfill goes on at
    the first open month.  A recorded month is open again when merges or new
    rates have changed one of its days since.
    """
    rebuild_current_rates(wh)
    first, last = refresh_window(wh, start, end)
    this_range = (F.col("first_day") == F.lit(first)) & (F.col("last_day") == F.lit(last))
    recorded = {r.month for r in wh.table("backfilled_months").where(this_range).collect()}
    changed = {day.replace(day=1) for day in days_to_refresh(wh) if day and first <= day <= last}
    days = days_between(first, last)
    for month in sorted({day.replace(day=1) for day in days} - (recorded - changed)):
        of_month = [day for day in days if day.replace(day=1) == month]
        refresh_mart(wh, of_month[0], of_month[-1], rebuild_rates=False)
        wh.append("backfilled_months", wh.spark.createDataFrame([(first, last, month)], "first_day date, last_day date, month date"))
    wh.replace("backfilled_months", wh.table("backfilled_months").where(~this_range))
    return refresh_summary(wh, first, last)


def seed_mart(wh: Warehouse, prior: DataFrame) -> None:
    """Store a given mart as the warehouse's mart (all its days)."""
    wh.replace("dwh_global_metrics", prior)


# -- checks ------------------------------------------------------------------
def operation_stats(wh: Warehouse) -> DataFrame:
    """Key statistics of all staged operations, of which only days written since the last call are read.

    The stored statistics name the version of the day they were taken from,
    so they follow every job that writes staged days, stopped ones included.
    """
    versions = wh.partition_versions("staging_transactions")
    taken = {r.day: r.version for r in wh.table("operation_stats").select("day", "version").distinct().collect()}
    changed = {day for day in versions.keys() | taken.keys() if versions.get(day) != taken.get(day)}
    if changed:
        fresh = quality.operation_key_stats(wh.table("staging_transactions").where(on_days("transaction_date", changed)))
        # An emptied day keeps one row without operations, which records its version.
        of_day = wh.spark.createDataFrame([(d, v) for d, v in versions.items() if d in changed], "of_day date, version string")
        fresh = of_day.join(fresh, F.col("day").eqNullSafe(F.col("of_day")), "left").withColumn("day", F.col("of_day")).drop("of_day")
        kept = wh.table("operation_stats").where(~on_days("day", changed))
        wh.replace("operation_stats", kept.unionByName(fresh).hint("rebalance"))
    return wh.table("operation_stats").where("rows > 0").drop("version")


def quality_suite(wh: Warehouse) -> DataFrame:
    """The six checks over the stored tables."""
    return quality.suite_from_stats(operation_stats(wh), wh.table("staging_currency_rates_current"), wh.mart())


def stored_checks(wh: Warehouse) -> DataFrame:
    """Run the checks and store their results, which stay readable when a gate fails on them."""
    wh.replace("quality_checks", quality_suite(wh))
    return wh.table("quality_checks").orderBy("check_name")


def run_day(wh: Warehouse, day: date, operation_stats: DataFrame) -> None:
    """One scheduled run: refresh its own day, then store the checks of the whole mart as it stands.

    ``operation_stats`` are the staged operations' key statistics.  A run
    with a non-zero check is stored as failed, and its mart day stays
    written.  Running a day again replaces its results.
    """
    summary = refresh_mart(wh, day, day, rebuild_rates=False)
    suite = quality.suite_from_stats(operation_stats, wh.table("staging_currency_rates_current"), wh.mart())
    results = suite.select(
        F.lit(day).alias("logical_date"),
        "check_name",
        "failure_count",
        F.lit(summary["refreshed_rows"]).cast("bigint").alias("refreshed_rows"),
        F.lit(summary["mart_rows"]).cast("bigint").alias("mart_rows"),
        (F.max("failure_count").over(Window.partitionBy()) > 0).alias("run_failed"),
    )
    wh.replace("run_checks", wh.table("run_checks").where(F.col("logical_date") != F.lit(day)).unionByName(results))


def run_owed_days(wh: Warehouse, days: Iterable[date]) -> DataFrame:
    """Run the daily job for each day without stored results, in date order, and return all results.

    A failed run doesn't hold up the next day, and after a stop the first
    day not yet run comes next.  Staging is the same for all runs, so its
    statistics are taken once and each run reads only its own day.
    """
    rebuild_current_rates(wh)
    stats = operation_stats(wh)
    done = {r.logical_date for r in wh.table("run_checks").select("logical_date").distinct().collect()}
    for day in sorted(set(days) - done):
        run_day(wh, day, stats)
    return wh.table("run_checks")


def gated_build(wh: Warehouse, start=None, end=None) -> DataFrame:
    """Build the mart, or an inclusive window of it, then check it; fail listing every non-zero check.

    The mart and the results stay written when the gate fails (the gate
    follows the writes).
    """
    refresh_mart(wh, start, end)
    checks = stored_checks(wh)
    quality.assert_checks(checks)
    return checks


def profile(wh: Warehouse) -> DataFrame:
    """Profile the staged tables and store the metrics."""
    report = quality.profile_from_stats(
        operation_stats(wh),
        wh.table("staging_currencies"),
        wh.table("staging_currency_rates_current"),
    )
    wh.replace("data_profile", report)
    return wh.table("data_profile").orderBy("metric_name")


def run_daily(wh: Warehouse, deliveries: DataFrame, raw_rates: DataFrame, start=None, end=None,
              touched_only: bool = False, raise_on_gate: bool = True) -> dict:
    """The whole daily job: stage, refresh, check, gate, profile.

    The refresh covers the inclusive window of ``start`` and ``end``, the
    whole staged range without them, or with ``touched_only`` just the days
    that merged batches or new rates changed.  Returns the load and refresh counts, the number of failed checks, the
    checks and (only when the gate passes) the profile.  With
    ``raise_on_gate`` a failing gate raises after the mart is written.
    """
    merge_pending(wh, deliveries)
    transactions_rows = wh.staged_operations().count()
    currencies_rows = stage_rates(wh, raw_rates)
    summary = refresh_touched(wh) if touched_only else refresh_mart(wh, start, end)
    checks = stored_checks(wh)
    failed = checks.where(F.col("failure_count") != 0).count()
    result = {
        "transactions_rows": transactions_rows,
        "currencies_rows": currencies_rows,
        **summary,
        "failed_checks": failed,
        "quality_checks": checks,
        "profile": None,
    }
    if failed and raise_on_gate:
        quality.assert_checks(checks)
    if not failed:
        result["profile"] = profile(wh)
    return result
