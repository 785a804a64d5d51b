"""Warehouse jobs on the small fixture: refresh windows, idempotence,
backfill, emptied days, batch merging and schema migration."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from fixtures import GOLDEN_OPS, op, ops_df, rate, rates_df
from pyspark.sql import functions as F

from fxledger.config import shared_dir
from fxledger.operators import quality
from fxledger.operators.quality import QualityGateError
from fxledger.operators.versions import current_operations
from fxledger.plans import jobs
from fxledger.sources import warehouse
from fxledger.sources.table_versions import TableVersions
from fxledger.sources.warehouse import RATE_VERSION_COLUMNS, Warehouse, add_missing_columns

D1, D2 = date(2024, 3, 31), date(2024, 4, 1)


def new_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=shared_dir(spark)))


def staged(spark, ops=None, rates=None):
    wh = new_warehouse(spark)
    jobs.merge_pending(wh, ops_df(spark, ops))
    jobs.stage_rates(wh, rates_df(spark, rates))
    return wh


def mart_set(wh):
    return sorted(tuple(r) for r in wh.mart().collect())


def weeks_of_operations():
    """Twenty days with two currencies each; every fifth day has none, and one operation has no time."""
    ops = [
        op(f"id{day}-{n}", f"acc{n}", (978, 826)[n % 2], "FR", "done", "payment", f"{day}.{n}5", datetime(2024, 2, day, 3 * n))
        for day in range(1, 21)
        if day % 5
        for n in range(1, 6)
    ]
    rates = [
        rate(day * 10 + c, code, 840, date(2024, 2, day), f"1.{day}", datetime(2024, 2, day, 1))
        for day in range(1, 21)
        for c, code in enumerate((978, 826))
    ]
    return [*ops, op("undated", "acc9", 978, "FR", "done", "payment", "7", None)], rates


def correction(op_id, amount, when, batch=2):
    return op(op_id, "acc1", 978, "FR", "done", "payment", amount, when, batch=batch, loaded=datetime(2024, 5, 1))


def test_refreshing_part_of_the_mart_leaves_the_rest(spark):
    wh = staged(spark, *weeks_of_operations())
    jobs.build_mart(wh)
    whole = mart_set(wh)
    assert len(whole) == 32
    jobs.merge_batches(wh, ops_df(spark, [correction("id7-1", "9.5", datetime(2024, 2, 9, 1))]))
    jobs.refresh_mart(wh, "2024-02-08", "2024-02-10")
    again = mart_set(wh)
    assert {r[0] for r in set(whole) ^ set(again)} == {date(2024, 2, 9)}
    jobs.refresh_mart(wh, "2024-02-08", "2024-02-10")
    assert mart_set(wh) == again


def test_merging_a_batch_again_adds_no_rows_without_id(spark):
    wh = staged(spark, *weeks_of_operations())
    nameless = [correction(None, amount, datetime(2024, 2, 3, 1), batch=5) for amount in ("1", "1", "2")]
    for _ in range(2):
        jobs.merge_batches(wh, ops_df(spark, nameless))
        assert wh.staged_operations().where("operation_id is null").count() == 3


@pytest.mark.parametrize("sent, files", [(10**6, 20), (0, 2)])
def test_random_merges_copy_undisputed_rows_without_a_shuffle(spark, monkeypatch, sent, files):
    """Merges equal one selection over all deliveries, with ids sent or shuffled, and days stay in few files."""
    monkeypatch.setattr(jobs, "MOST_SENT_BYTES", sent)
    monkeypatch.setattr(warehouse, "MOST_KEPT_FILES", files)
    rng = random.Random(5)
    ops = weeks_of_operations()[0][:10]
    wh, copied, replace_days = new_warehouse(spark), [], Warehouse.replace_days
    jobs.merge_batches(wh, ops_df(spark, ops))

    def noted(self, table, rows, days, **how):
        copied.append((how["kept"].count(), how["kept"]._jdf.queryExecution().toString()))
        replace_days(self, table, rows, days, **how)

    monkeypatch.setattr(Warehouse, "replace_days", noted)
    for batch in range(2, 5):
        new = [
            op(rng.choice(["id1-1", "id2-2", f"new{batch}", None, " "]), "acc1", 978, "FR", "done", "payment",
               str(rng.randint(-3, 9)), rng.choice([None, datetime(2024, 2, 1), datetime(2024, 2, 2)]), batch=batch, loaded=datetime(2024, 5, batch))
            for _ in range(4)
        ]
        ops = ops + new
        jobs.merge_batches(wh, ops_df(spark, new))
        expected = current_operations(ops_df(spark, ops)).select(*wh.staged_operations().columns)
        assert Counter(wh.staged_operations().collect()) == Counter(expected.collect())
    assert sum(n for n, _ in copied) > 0
    assert not sent or not any("hashpartitioning" in text for _, text in copied)
    assert max(map(len, wh._partition_files("staging_transactions").values())) <= files + 1


def test_merging_only_undated_rows_keeps_the_staged_ones(spark):
    wh = staged(spark, *weeks_of_operations())
    assert jobs.merge_batches(wh, ops_df(spark, [correction("late", "1", None)])) == [None]
    assert {r.operation_id for r in wh.staged_operations().where("transaction_dt is null").collect()} == {"undated", "late"}


def test_a_run_stopped_after_any_write_is_completed_by_the_next(spark, monkeypatch):
    ops, rates = weeks_of_operations()
    ops = ops[:4]
    later = [correction("id1-1", "9.5", datetime(2024, 2, 9, 1)), correction(None, "1", datetime(2024, 2, 1, 1))]
    everything = ops_df(spark, ops + later)

    def run(wh):
        jobs.merge_pending(wh, everything)
        jobs.refresh_days(wh, jobs.days_to_refresh(wh))
        return sorted(map(repr, wh.staged_operations().collect())), mart_set(wh), jobs.days_to_refresh(wh)

    def started():
        wh = staged(spark, ops, rates)
        jobs.build_mart(wh)
        return wh

    whole = run(started())
    assert len(whole[0]) == 5 and whole[2] == set()
    stops = 0
    while True:
        wh, writes = started(), []

        def stopping(write):
            def stop_after(*args, **kwargs):
                write(*args, **kwargs)
                writes.append(write)
                if len(writes) > stops:
                    raise InterruptedError
            return stop_after

        with monkeypatch.context() as patch:
            for name in ("append", "replace", "replace_days"):
                patch.setattr(Warehouse, name, stopping(getattr(Warehouse, name)))
            try:
                run(wh)
                break
            except InterruptedError:
                stops += 1
        assert run(wh) == whole
    assert stops == 5


def test_daily_job_within_bounds_or_touched_days(spark):
    ops, rates = weeks_of_operations()
    ops = ops[:15]
    wh = new_warehouse(spark)
    daily = lambda rows, **how: jobs.run_daily(wh, ops_df(spark, rows), rates_df(spark, rates), raise_on_gate=False, **how)
    daily(ops, start="2024-02-02", end="2024-02-03")
    assert {r[0].day for r in mart_set(wh)} == {2, 3}
    daily([*ops, correction("id3-1", "9.5", datetime(2024, 2, 4, 1))], start="2024-02-03")
    assert {r[0].day for r in mart_set(wh)} == {2, 3}
    summary = daily(ops, touched_only=True)
    assert summary["refresh_end"] == date(2024, 2, 4)
    assert {r[0].day for r in mart_set(wh)} == {1, 2, 3, 4}


def test_late_rates_refresh_their_days(spark):
    """A late rate changes an old day without new operations; the same rate issued again and one for a day without operations do not."""
    ops, rates = weeks_of_operations()
    late = [
        rate(900, 978, 840, date(2024, 2, 3), "2.5", datetime(2024, 3, 9)),
        rate(901, 978, 840, date(2024, 2, 4), "1.4", datetime(2024, 3, 9)),
        rate(902, 978, 840, date(2024, 2, 5), "2.5", datetime(2024, 3, 9)),
        rate(903, 978, 826, date(2024, 2, 6), None, datetime(2024, 3, 9)),
    ]
    wh = new_warehouse(spark)
    jobs.run_daily(wh, ops_df(spark, ops), rates_df(spark, rates), raise_on_gate=False)
    jobs.stage_rates(wh, rates_df(spark, rates + late))
    changes = jobs.refresh_and_list_changes(wh).collect()
    assert sorted((r.date_update.day, r.currency_from, r.change) for r in changes) == [(3, 978, "changed"), (6, 978, "changed")]
    assert {r.date_update.day: r.transaction_count / r.transaction_count_before for r in changes} == {3: 1, 6: 2}
    whole = staged(spark, ops, rates + late)
    jobs.build_mart(whole)
    assert mart_set(wh) == mart_set(whole)
    assert jobs.refresh_and_list_changes(wh).count() == 0 and jobs.days_to_refresh(wh) == set()


def test_check_results_outlive_a_failed_gate(spark):
    ops, rates = weeks_of_operations()
    wh = staged(spark, ops[:5], rates[2:])
    with pytest.raises(QualityGateError, match="missing_exchange_rates"):
        jobs.gated_build(wh)
    stored = {r.check_name: r.failure_count for r in wh.table("quality_checks").collect()}
    assert len(stored) == 6 and stored["missing_exchange_rates"] > 0


def test_a_correction_gives_an_undated_operation_its_day(spark):
    ops, rates = weeks_of_operations()
    wh = staged(spark, ops, rates)
    jobs.merge_batches(wh, ops_df(spark, [correction("undated", "7", datetime(2024, 2, 4))]))
    assert [r.transaction_dt for r in wh.staged_operations().where("operation_id = 'undated'").collect()] == [datetime(2024, 2, 4)]
    jobs.stage_operations(wh, ops_df(spark, ops[-1:]))
    jobs.stage_operations(wh, ops_df(spark, ops[:3]))
    assert wh.staged_operations().count() == 3


def test_a_failing_row_leaves_the_table_as_it_was(spark):
    wh = staged(spark)
    before = wh.table("staging_currencies").count()
    rows = wh.table("staging_currencies").withColumn("source_file", F.raise_error(F.lit("bad row")).cast("string"))
    with pytest.raises(Exception, match="bad row"):
        wh.replace("staging_currencies", rows)
    assert wh.table("staging_currencies").count() == before > 0


def test_range_equals_days_in_any_order(spark):
    ops = GOLDEN_OPS + [op("op_9", "a", 978, "DE", "done", "p", "3", datetime(2024, 4, 1, 3))]
    one = staged(spark, ops)
    jobs.backfill(one, D1, D2)
    other = staged(spark, ops)
    for day in (D2, D1):
        jobs.refresh_mart(other, day, day)
    assert mart_set(one) == mart_set(other)


def test_inverted_range_and_bad_dates(spark):
    wh = staged(spark)
    with pytest.raises(ValueError):
        jobs.refresh_mart(wh, "2024-04-01", "2024-03-31")
    with pytest.raises(ValueError):
        jobs.refresh_mart(wh, "2024-13-01")


@pytest.mark.parametrize(
    "bounds,days",
    [((None, None), (1, 19)), (("2024-02-03",), (3, 3)), (("", date(2024, 2, 6)), (1, 6)), (("2024-02-25", "2024-02-27"), (25, 27))],
)
def test_refresh_window(spark, bounds, days):
    wh = staged(spark, *weeks_of_operations())
    assert jobs.refresh_window(wh, *bounds) == tuple(date(2024, 2, d) for d in days)


def test_nothing_staged_fails_even_with_bounds(spark):
    wh = new_warehouse(spark)
    jobs.stage_rates(wh, rates_df(spark))
    with pytest.raises(RuntimeError, match="No transactions are staged"):
        jobs.refresh_mart(wh, "2024-03-31", "2024-04-01")


def test_removed_operation_empties_its_day(spark):
    wh = staged(spark)
    jobs.build_mart(wh)
    jobs.stage_operations(wh, ops_df(spark, GOLDEN_OPS[:2]))
    jobs.refresh_mart(wh, "2024-03-31", "2024-04-01")
    assert {r.date_update for r in wh.mart().collect()} == {D1}


def test_unbounded_refresh_keeps_days_outside_staged_range(spark):
    wh = staged(spark)
    jobs.build_mart(wh)
    jobs.stage_operations(wh, ops_df(spark, GOLDEN_OPS[:2]))
    summary = jobs.build_mart(wh)
    assert (summary["refresh_start"], summary["refresh_end"]) == (D1, D1)
    assert summary["mart_rows"] == 3


def test_gate_fails_after_writing(spark):
    ops = GOLDEN_OPS + [op("op_4", "a", 978, "DE", "done", "p", "1", datetime(2024, 4, 1, 1))]
    wh = staged(spark, ops)
    with pytest.raises(QualityGateError, match="missing_exchange_rates=1"):
        jobs.gated_build(wh)
    assert wh.mart().count() == 4


def test_unknown_table_name_is_refused(spark):
    wh = staged(spark)
    assert wh.row_count("staging_currencies") == 5
    with pytest.raises(ValueError):
        wh.row_count("sqlite_master")


def test_merging_batch_by_batch_equals_all_at_once(spark):
    later = datetime(2024, 4, 6)
    deliveries = GOLDEN_OPS + [
        # a correction of pay-17 that moves it to another day, in a later batch
        op("pay-17", "clearing", 840, "US", "done", "transfer", "121.00", datetime(2024, 4, 1, 7), 2, later),
        op(None, "acc_5", 840, "DE", "done", "p", "4", datetime(2024, 4, 1, 8), 2, later),
    ]
    at_once = new_warehouse(spark)
    jobs.merge_pending(at_once, ops_df(spark, deliveries))
    stepwise = new_warehouse(spark)
    jobs.merge_pending(stepwise, ops_df(spark, deliveries), batches_per_step=1)
    jobs.merge_pending(stepwise, ops_df(spark, deliveries), batches_per_step=1)

    def rows(wh):
        return sorted(map(repr, wh.staged_operations().collect()))

    assert rows(at_once) == rows(stepwise)
    assert len(rows(at_once)) == 6
    assert jobs.pending_batches(stepwise, ops_df(spark, deliveries)) == []


def test_incremental_refresh_matches_full_rebuild(spark):
    later = datetime(2024, 4, 6)
    first = ops_df(spark)
    update = ops_df(
        spark,
        [op("pay-18", "clearing", 826, "GB", "done", "payment", "10.00", datetime(2024, 4, 1, 11), 2, later)],
    )
    wh = staged(spark)
    jobs.build_mart(wh)
    touched = jobs.merge_pending(wh, first.unionByName(update))
    assert touched == {D1, D2}
    jobs.refresh_days(wh, touched)
    full = staged(spark, GOLDEN_OPS[:1] + GOLDEN_OPS[2:] + update.collect())
    jobs.build_mart(full)
    assert mart_set(wh) == mart_set(full)


def test_schema_migration_is_additive_and_idempotent(spark):
    root = tempfile.mkdtemp(prefix="older-", dir=shared_dir(spark))
    spark.sql("CREATE DATABASE IF NOT EXISTS migr")
    spark.sql(
        "CREATE TABLE migr.rates (currency_code INT, currency_code_with INT, date_update DATE, "
        f"currency_with_div DECIMAL(18,8)) USING parquet LOCATION '{os.path.join(root, 't')}'"
    )
    rates_df(spark).select("currency_code", "currency_code_with", "date_update", "currency_with_div") \
        .write.insertInto("migr.rates")
    assert add_missing_columns(spark, "migr.rates", RATE_VERSION_COLUMNS) == list(RATE_VERSION_COLUMNS)
    assert add_missing_columns(spark, "migr.rates", RATE_VERSION_COLUMNS) == []
    rows = spark.table("migr.rates").collect()
    assert len(rows) == 5
    assert all(r.source_row_number is None and r.rate_updated_at is None for r in rows)
    assert spark.table("migr.rates").columns[-2:] == ["source_row_number", "rate_updated_at"]


def test_daily_job_fails_after_writing_and_skips_the_profile(spark):
    ops = GOLDEN_OPS + [op("op_4", "a", 978, "DE", "done", "p", "1", datetime(2024, 4, 1, 1))]
    wh = new_warehouse(spark)
    with pytest.raises(QualityGateError, match="missing_exchange_rates=1"):
        jobs.run_daily(wh, ops_df(spark, ops), rates_df(spark))
    assert wh.mart().count() == 4
    again = new_warehouse(spark)
    result = jobs.run_daily(again, ops_df(spark, ops), rates_df(spark), raise_on_gate=False)
    assert result["failed_checks"] == 1 and result["profile"] is None


def test_merge_resumes_after_a_stop(spark):
    later = datetime(2024, 4, 6)
    deliveries = ops_df(spark, GOLDEN_OPS + [
        op("pay-18", "clearing", 826, "GB", "done", "payment", "90.00", datetime(2024, 3, 31, 11, 45), 2, later),
        op("op_005", "acc_5", 840, "DE", "done", "p", "4", datetime(2024, 4, 1, 8), 3, later + timedelta(days=1)),
    ])
    stopped = new_warehouse(spark)
    first = jobs.pending_batches(stopped, deliveries)[0][0]
    jobs.merge_batches(stopped, deliveries.where(deliveries.batch_id == first))
    assert [b for b, _ in jobs.pending_batches(stopped, deliveries)] == [2, 3]
    jobs.merge_pending(stopped, deliveries)
    whole = new_warehouse(spark)
    jobs.merge_pending(whole, deliveries)
    assert sorted(map(repr, stopped.staged_operations().collect())) == sorted(
        map(repr, whole.staged_operations().collect())
    )


def test_a_reload_stopped_anywhere_leaves_both_old_or_both_new_tables(spark, monkeypatch):
    def contents(wh):
        return [sorted(map(repr, wh.table(t).collect())) for t in ("staging_transactions", "staging_currencies")]

    new = ops_df(spark, [correction("id9-9", "3", datetime(2024, 2, 9)), correction(None, "4", None)]), rates_df(spark).limit(2)
    finished = new_warehouse(spark)
    jobs.stage_feeds(finished, *new)
    seen = []
    for name in ("new_folder", "switch"):
        for stop_at in range(1, 4 if name == "new_folder" else 2):
            for after in (False, True):
                wh = staged(spark)
                old, calls, whole = contents(wh), [], getattr(TableVersions, name)

                def stopping(*args):
                    calls.append(name)
                    if len(calls) == stop_at and not after:
                        raise InterruptedError
                    result = whole(*args)
                    if len(calls) == stop_at:
                        raise InterruptedError
                    return result

                with monkeypatch.context() as patch:
                    patch.setattr(TableVersions, name, stopping)
                    with pytest.raises(InterruptedError):
                        jobs.stage_feeds(wh, *new)
                switched = name == "switch" and after
                seen.append(switched)
                assert contents(Warehouse(spark, wh.root)) == (contents(finished) if switched else old)
    assert seen.count(True) == 1


def test_an_incomplete_record_is_passed_over(spark):
    wh = staged(spark)
    number, folders = wh.versions.current()
    with open(os.path.join(wh.root, "versions", "records", f"{number + 1:012d}.json"), "w") as record:
        record.write('{"staging_curr')
    assert wh.versions.current() == (number, folders)
    jobs.stage_rates(wh, rates_df(spark).limit(1))
    assert Warehouse(spark, wh.root).table("staging_currencies").count() == 1


def test_appended_tables_keep_few_files(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "MOST_APPENDED_FILES", 4)
    wh = new_warehouse(spark)
    for day in range(1, 13):
        wh.append("days_to_refresh", spark.createDataFrame([(date(2024, 3, day),)], "day date").coalesce(1))
        assert len(wh.table("days_to_refresh").inputFiles()) <= 4
    assert len(jobs.days_to_refresh(wh)) == 12


def test_a_session_follows_tables_that_another_replaced(spark):
    first = staged(spark, *weeks_of_operations())
    second = Warehouse(spark, first.root)
    jobs.stage_operations(second, ops_df(spark))
    jobs.merge_batches(first, ops_df(spark, [correction("id7-1", "9.5", datetime(2024, 2, 9, 1))]))
    assert Warehouse(spark, first.root).staged_operations().count() == len(GOLDEN_OPS) + 1


def test_owed_days_run_one_by_one_and_resume_after_a_stop(spark, monkeypatch):
    ops, rates = weeks_of_operations()
    days = [date(2024, 2, day) for day in (3, 1, 2)]
    wh, run_day, run = staged(spark, ops[:15], rates[:4]), jobs.run_day, []

    def stopping(warehouse, day, stats):
        if len(run) == 2:
            raise InterruptedError
        run.append(day)
        run_day(warehouse, day, stats)

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "run_day", stopping)
        with pytest.raises(InterruptedError):
            jobs.run_owed_days(wh, days)
    assert run == sorted(days)[:2]
    rows = jobs.run_owed_days(wh, days).where("check_name = 'missing_exchange_rates'").orderBy("logical_date").collect()
    assert [(r.logical_date.day, r.failure_count, r.mart_rows, r.run_failed) for r in rows] == [
        (1, 0, 2, False), (2, 0, 4, False), (3, 2, 6, True)
    ]


def test_a_stopped_backfill_goes_on_at_the_first_open_month(spark, monkeypatch):
    times = [datetime(2024, month, 15) for month in (1, 2, 3)]
    ops = [op(f"id{t.month}", "acc1", 978, "FR", "done", "payment", t.month, t) for t in times]
    wh, refresh, months = staged(spark, ops), jobs.refresh_mart, []

    def counted(warehouse, start, end, **how):
        if len(months) == 2:
            raise InterruptedError
        months.append(start.month)
        return refresh(warehouse, start, end, **how)

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "refresh_mart", counted)
        with pytest.raises(InterruptedError):
            jobs.backfill(wh, "2024-01-10", "2024-03-20")
        jobs.merge_batches(wh, ops_df(spark, [correction("id1", "9", times[0])]))
        done, months = months, []
        jobs.backfill(wh, "2024-01-10", "2024-03-20")
    assert (done, months) == ([1, 2], [1, 3])
    assert [r[2] for r in mart_set(wh)] == [9, 2, 3]
    assert wh.table("backfilled_months").count() == 0


def test_stored_statistics_follow_random_merges(spark, monkeypatch):
    """Checks and profile from stored days equal those of a full run, and only written days are read again."""
    rng = random.Random(3)
    wh = staged(spark, *weeks_of_operations())
    jobs.build_mart(wh)
    read = []
    taken = quality.operation_key_stats
    for batch in range(2, 7):
        rows = [
            correction(rng.choice(["id7-1", "id8-2", "new", None, "", "  "]), str(rng.randint(-3, 9)), rng.choice([None, datetime(2024, 2, rng.randint(1, 25))]), batch)
            for _ in range(rng.randint(1, 4))
        ]
        jobs.operation_stats(wh)
        days = set(jobs.merge_batches(wh, ops_df(spark, rows)))
        with monkeypatch.context() as patch:
            patch.setattr(quality, "operation_key_stats", lambda ops: read.append({r[0] for r in ops.select("transaction_date").distinct().collect()}) or taken(ops))
            checks, profile = jobs.quality_suite(wh).collect(), jobs.profile(wh).collect()
        assert len(read) == batch - 1 and read[-1] <= days
        ops, rates = wh.staged_operations(), wh.table("staging_currency_rates_current")
        assert checks == quality.quality_suite(ops, rates, wh.mart()).collect()
        assert profile == quality.profile_report(ops, wh.table("staging_currencies"), rates).collect()
    jobs.stage_operations(wh, ops_df(spark, []))
    assert dict(map(tuple, jobs.profile(wh).collect()))["transactions.row_count"] == "0"
