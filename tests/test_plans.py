"""Physical plans: pruned scans, pushed filters, map-side aggregation and a
size-checked broadcast of the current rates."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import pytest
from data_folders import data_dir
from pyspark.sql import functions as F
from fixtures import op, ops_df, rates_df

from fxledger.config import shared_dir
from fxledger.operators import sizing
from fxledger.operators.versions import current_operations, latest_rates
from fxledger.plans import checks, jobs, marts
from fxledger.sources import tables
from fxledger.sources.warehouse import Warehouse


def plan(df) -> str:
    """The physical plan; after execution, only AQE's final plan."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_daily_mart_sums_before_joining_rates(spark):
    df = marts.daily_mart(spark, data_dir())
    df.collect()
    text = plan(df)
    # One merge of deliveries by id, then partial sums per currency-day; the
    # join with the rates happens on those sums, after AQE has seen their size.
    assert text.count("hashpartitioning(operation_id") == 1
    assert "partial_sum" in text
    assert "BroadcastHashJoin" in text


def test_row_level_rate_join_is_a_checked_broadcast(spark):
    text = plan(marts.converted_operations(spark, data_dir()))
    assert "BroadcastHashJoin" in text


def test_latest_rates_combines_map_side(spark):
    text = plan(latest_rates(rates_df(spark)))
    assert "partial_max" in text


def test_window_refresh_reads_only_its_partitions(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="plan-", dir=shared_dir(spark)))
    jobs.merge_pending(wh, ops_df(spark))
    jobs.stage_rates(wh, rates_df(spark))
    jobs.rebuild_current_rates(wh)
    rows = jobs.mart_rows_for(wh, F.col("transaction_date").between(F.lit(date(2024, 4, 1)), F.lit(date(2024, 4, 1))))
    text = plan(rows)
    assert "PartitionFilters: [isnotnull(transaction_date" in text
    scan = next(line for line in text.splitlines() if "staging_transactions" in line)
    read = scan[scan.index("ReadSchema: struct<"):].split(">")[0]
    assert read == "ReadSchema: struct<currency_code:int,amount:decimal(18,4),transaction_dt:timestamp_ntz"
    assert "2024-04-01" in text or "19814" in text


def test_merges_find_replaced_rows_without_shuffling_staged_ids(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="plan-", dir=shared_dir(spark)))
    jobs.merge_pending(wh, ops_df(spark))
    ids = wh.staged_operations().where("transaction_dt < '2024-04-01'").select("operation_id").distinct()
    found = jobs.days_of_ids(wh, jobs.materialize(ids))
    text = plan(found)
    assert "hashpartitioning" not in text and "BroadcastHashJoin" in text
    assert "ReadSchema: struct<operation_id:string>" in text
    days = {r.d for r in found.collect()}
    assert days == {date(2024, 3, 31)}
    monkeypatch.setattr(jobs, "MOST_SENT_BYTES", 0)
    assert {r.d for r in jobs.days_of_ids(wh, ids).collect()} == days


def test_merging_deliveries_shuffles_each_column_once(spark):
    text = plan(current_operations(ops_df(spark)))
    assert "partial_max(struct" in text and "max_by" not in text


def test_repeated_deliveries_are_counted_without_repeating_rows(spark, tmp_path):
    noon, later = datetime(2024, 3, 31, 12), datetime(2024, 4, 9)
    row = ("a", None, 840, "DE", "done", "fee")
    ops = [
        op(*row, "1", noon), op(*row, "1", noon), op(*row, "2", noon), op(*row, "1", noon, 2, later),
        op("once", *row[1:], "1", noon), op(" ", *row[1:], "1", noon), op(" ", *row[1:], "1", noon),
    ]
    ops_df(spark, ops).write.parquet(tables.table_path(str(tmp_path), "payment_ops"))
    found = checks.repeated_deliveries(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [("a", 4, 2, 2)]
    assert "Expand" not in plan(found)


def test_replaced_days_are_written_once(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="plan-", dir=shared_dir(spark)))
    jobs.merge_pending(wh, ops_df(spark))
    copies, new_run_dir = [], sizing.new_run_dir
    monkeypatch.setattr(sizing, "new_run_dir", lambda *of: copies.append(of) or new_run_dir(*of))
    day = date(2024, 3, 31)
    kept = wh.table("staging_transactions").where(F.col("transaction_date") == day)
    wh.replace_days("staging_transactions", kept.where("currency_code = 826"), [day, date(2024, 4, 1)])
    assert {r.operation_id for r in wh.staged_operations().collect()} == {"pay-18", "pay-19"}
    with pytest.raises(Exception, match="rows fall outside the replaced days: 2024-03-31"):
        wh.replace_days("staging_transactions", kept, [date(2024, 4, 1), None, day.replace(day=1)])
    assert wh.staged_operations().count() == 2 and not copies
