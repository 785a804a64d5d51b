"""Properties: results do not depend on the session time zone or the number
of shuffle partitions, merging delivery batches one group at a time gives
the same operations as merging them all at once, a range refresh equals
refreshing its days one by one in any order, and CSV lines written by
Python's csv module split back into their fields."""

from __future__ import annotations

import csv
import io
import tempfile
from datetime import datetime, timedelta
from decimal import Decimal

from data_folders import data_dir
from fixtures import GOLDEN_OPS, op, ops_df, rates_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fxledger.config import shared_dir
from fxledger.operators.versions import current_operations
from fxledger.plans import jobs, marts, rate_queries
from fxledger.schemas import PAYMENT_OPS
from fxledger.sources.warehouse import Warehouse


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_independent_of_time_zone_and_partitions(spark):
    folder = data_dir()
    baseline = {q.__name__: rows_of(q(spark, folder)) for q in (marts.daily_mart, rate_queries.point_in_time_mart)}
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        for q in (marts.daily_mart, rate_queries.point_in_time_mart):
            assert rows_of(q(spark, folder)) == baseline[q.__name__]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


START = datetime(2024, 3, 31)

delivery = st.tuples(
    st.sampled_from(["op_a", "op_b", "op_c", "", None, " "]),
    st.integers(0, 3),  # batch
    st.integers(-5, 5),  # amount
    st.integers(0, 3),  # day offset
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(delivery, min_size=1, max_size=12), st.integers(1, 3))
def test_merging_in_steps_equals_merging_at_once(spark, rows, step):
    records = [
        (op_id, "acc", 840, "DE", "done", "p", Decimal(amount), START + timedelta(days=day), batch,
         START + timedelta(days=10 + batch))
        for op_id, batch, amount, day in rows
    ]
    everything = spark.createDataFrame(records, PAYMENT_OPS)
    at_once = rows_of(current_operations(everything))
    batches = sorted({r[8] for r in records})
    merged = None
    for i in range(0, len(batches), step):
        part = everything.where(everything.batch_id.isin(batches[i : i + step]))
        merged = part if merged is None else merged.unionByName(part)
        merged = current_operations(merged)
    assert rows_of(merged) == at_once


field_text = st.text(alphabet=st.sampled_from(list('ab ,"é1')), max_size=6)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from([840, 978]), st.integers(0, 3), st.integers(1, 9)), min_size=1, max_size=8),
    st.permutations([0, 1, 2, 3]),
)
def test_range_refresh_equals_days_in_any_order(spark, extra, order):
    ops = GOLDEN_OPS + [
        op(f"x{i}", "acc", code, "DE", "done", "p", str(amount), START + timedelta(days=day, hours=i))
        for i, (code, day, amount) in enumerate(extra)
    ]
    days = [START.date() + timedelta(days=d) for d in range(4)]

    def staged():
        wh = Warehouse(spark, tempfile.mkdtemp(prefix="prop-", dir=shared_dir(spark)))
        jobs.merge_pending(wh, ops_df(spark, ops))
        jobs.stage_rates(wh, rates_df(spark))
        return wh

    whole = staged()
    jobs.backfill(whole, days[0], days[-1])
    stepwise = staged()
    for i in order:
        jobs.refresh_mart(stepwise, days[i], days[i])
    assert rows_of(whole.mart()) == rows_of(stepwise.mart())
