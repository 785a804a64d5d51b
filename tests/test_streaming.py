"""Streams over made-up landing folders: results equal the batch jobs, also
across a stop and a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

from fixtures import GOLDEN_OPS, GOLDEN_RATES, op, ops_df, rate, rates_df

from fxledger.config import shared_dir
from fxledger.operators.mart import daily_mart
from fxledger.operators.versions import current_operations, latest_rates
from fxledger.plans import jobs
from fxledger.sources.warehouse import Warehouse
from fxledger.streaming.deliveries import run_delivery_stream, running_checks
from fxledger.streaming.rates import run_current_rates_stream

LATER = datetime(2024, 4, 9)
SECOND_WAVE = [
    # a correction of pay-18, a late row for day 1 and a row without an id
    op("pay-18", "clearing", 826, "GB", "done", "payment", "-5.00", datetime(2024, 3, 31, 11, 45), 2, LATER),
    op("op_010", "acc_7", 840, "DE", "done", "payment", "7.00", datetime(2024, 3, 31, 20), 2, LATER),
    op(None, "acc_8", 840, "DE", "done", "payment", "1.00", datetime(2024, 4, 1, 1), 2, LATER),
]


def scratch(spark):
    return tempfile.mkdtemp(prefix="stream-", dir=shared_dir(spark))


def test_delivery_stream_resumes_and_matches_batch(spark):
    root = scratch(spark)
    wh = Warehouse(spark, os.path.join(root, "wh"))
    jobs.stage_rates(wh, rates_df(spark))
    jobs.rebuild_current_rates(wh)
    landing, ckpt = os.path.join(root, "landing"), os.path.join(root, "ckpt")
    ops_df(spark).coalesce(1).write.mode("append").parquet(landing)
    run_delivery_stream(spark, landing, wh, ckpt)
    assert wh.mart().count() == 3
    ops_df(spark, SECOND_WAVE).coalesce(1).write.mode("append").parquet(landing)
    run_delivery_stream(spark, landing, wh, ckpt)
    run_delivery_stream(spark, landing, wh, ckpt)

    everything = ops_df(spark, GOLDEN_OPS + SECOND_WAVE)
    expected = daily_mart(current_operations(everything), latest_rates(rates_df(spark)))
    assert sorted(map(tuple, wh.mart().collect())) == sorted(map(tuple, expected.collect()))
    checks = {r.check_name: r.failure_count for r in running_checks(wh).collect()}
    assert checks == {"missing_operation_ids": 1, "negative_amounts": 1}


def test_rate_stream_keeps_the_best_version(spark):
    root = scratch(spark)
    wh = Warehouse(spark, os.path.join(root, "wh"))
    landing, ckpt = os.path.join(root, "landing"), os.path.join(root, "ckpt")
    late = [
        rate(9, 826, 840, date(2024, 3, 31), "2.00", datetime(2024, 3, 31, 0, 1)),
        GOLDEN_RATES[2],
    ]
    rates_df(spark, GOLDEN_RATES[2:]).coalesce(1).write.mode("append").parquet(landing)
    run_current_rates_stream(spark, landing, wh, ckpt)
    rates_df(spark, GOLDEN_RATES[:2] + late).coalesce(1).write.mode("append").parquet(landing)
    run_current_rates_stream(spark, landing, wh, ckpt)
    got = sorted(map(tuple, wh.table("staging_currency_rates_current").collect()))
    want = sorted(map(tuple, latest_rates(rates_df(spark, GOLDEN_RATES + late)).collect()))
    assert got == want
