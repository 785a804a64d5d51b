"""Five operations around the end of a month: mart, checks, profile, report figures and
the edge cases around rates, rounding and day boundaries."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from fixtures import GOLDEN_OPS, GOLDEN_RATES, op, ops_df, rate, rates_df

from fxledger.operators import quality
from fxledger.operators.mart import daily_mart
from fxledger.operators.versions import current_operations, latest_rates

D1, D2 = date(2024, 3, 31), date(2024, 4, 1)


def mart_rows(spark, ops=None, rates=None):
    cur = current_operations(ops_df(spark, ops))
    mart = daily_mart(cur, latest_rates(rates_df(spark, rates)))
    return {(r[0], r[1]): tuple(r[2:]) for r in mart.collect()}


def suite(spark, ops=None, rates=None):
    cur = current_operations(ops_df(spark, ops))
    cr = latest_rates(rates_df(spark, rates))
    mart = daily_mart(cur, cr)
    return {r[0]: r[1] for r in quality.quality_suite(cur, cr, mart).collect()}


def test_golden_mart(spark):
    assert mart_rows(spark) == {
        (D1, 840): (Decimal("40.2500"), Decimal("40.2500"), 1),
        (D1, 826): (Decimal("20.0000"), Decimal("25.0000"), 2),
        (D2, 840): (Decimal("10.0000"), Decimal("10.0000"), 2),
    }


def test_golden_checks_all_zero(spark):
    checks = suite(spark)
    assert list(checks) == sorted(checks)
    assert len(checks) == 6 and set(checks.values()) == {0}


def test_golden_profile(spark):
    cur = current_operations(ops_df(spark))
    raw = rates_df(spark)
    prof = dict(r for r in quality.profile_report(cur, raw, latest_rates(raw)).collect())
    assert prof == {
        "currencies.current_row_count": "3",
        "currencies.raw_row_count": "5",
        "currencies.superseded_versions": "2",
        "transactions.distinct_operation_ids": "5",
        "transactions.max_date": "2024-04-01",
        "transactions.min_date": "2024-03-31",
        "transactions.row_count": "5",
    }


def test_failed_status_still_counts(spark):
    ops = GOLDEN_OPS + [op("pay-22", "shop-4", 826, "GB", "failed", "payment", "4.00", datetime(2024, 3, 31, 12))]
    assert mart_rows(spark, ops)[(D1, 826)] == (Decimal("24.0000"), Decimal("30.0000"), 3)


def test_rate_tie_on_time_later_row_wins(spark):
    rates = GOLDEN_RATES + [rate(6, 826, 840, D1, "1.35", datetime(2024, 3, 31, 6))]
    assert mart_rows(spark, rates=rates)[(D1, 826)][1] == Decimal("27.0000")


@pytest.mark.parametrize("updated", [datetime(2024, 3, 31, 0, 1), None])
def test_older_or_untimed_rate_loses(spark, updated):
    rates = GOLDEN_RATES + [rate(6, 826, 840, D1, "1.20", updated)]
    assert mart_rows(spark, rates=rates)[(D1, 826)][1] == Decimal("25.0000")


def test_second_quote_currency_fans_out(spark):
    rates = GOLDEN_RATES + [rate(6, 826, 978, D1, "1.17", datetime(2024, 3, 31, 7))]
    assert mart_rows(spark, rates=rates)[(D1, 826)] == (Decimal("40.0000"), Decimal("48.4000"), 4)
    checks = suite(spark, rates=rates)
    assert checks["duplicate_current_currency_rates"] == 1
    assert checks["join_fanout_rows"] == 2
    cur = current_operations(ops_df(spark))
    row = quality.operation_checks(cur, latest_rates(rates_df(spark, rates))).first()
    assert row.join_fanout_ids == 2
    with pytest.raises(quality.FanoutError, match="5 operation rows, 7 joined rows"):
        quality.assert_no_fanout(quality.operation_checks(cur, latest_rates(rates_df(spark, rates))))


def test_missing_rate_gives_null_usd_without_carry_forward(spark):
    ops = GOLDEN_OPS + [op("pay-22", "shop-4", 826, "GB", "done", "payment", "10.00", datetime(2024, 4, 1, 8))]
    assert mart_rows(spark, ops)[(D2, 826)] == (Decimal("10.0000"), None, 1)
    checks = suite(spark, ops)
    assert checks["missing_exchange_rates"] == 1
    with pytest.raises(quality.QualityGateError, match="missing_exchange_rates=1"):
        cur = current_operations(ops_df(spark, ops))
        cr = latest_rates(rates_df(spark))
        quality.assert_checks(quality.quality_suite(cur, cr, daily_mart(cur, cr)))


def test_day_boundary(spark):
    ops = GOLDEN_OPS + [
        op("op_late", "acc_1", 840, "DE", "done", "payment", "1.00", datetime(2024, 3, 31, 23, 59, 59, 999999)),
        op("op_mid", "acc_1", 840, "DE", "done", "payment", "2.00", datetime(2024, 4, 1, 0, 0)),
    ]
    cur = current_operations(ops_df(spark, ops))
    window = daily_mart(cur, latest_rates(rates_df(spark)), D1, D1).collect()
    by_currency = {r.currency_from: r for r in window}
    assert by_currency[840].amount_total == Decimal("41.2500")
    assert {r.date_update for r in window} == {D1}


def test_round_once_after_summing(spark):
    ops = [
        op("a", "x", 978, "DE", "done", "p", "0.0001", datetime(2024, 3, 31, 1)),
        op("b", "x", 978, "DE", "done", "p", "0.0001", datetime(2024, 3, 31, 2)),
    ]
    rates = [rate(1, 978, 840, D1, "0.5", datetime(2024, 3, 31))]
    assert mart_rows(spark, ops, rates)[(D1, 978)][1] == Decimal("0.0001")


def test_blank_ids_and_negative_amounts(spark):
    ops = GOLDEN_OPS + [
        op("", "acc_9", 840, "DE", "done", "p", "-1", datetime(2024, 3, 31, 3)),
        op(None, "acc_9", 840, "DE", "done", "p", "0", datetime(2024, 3, 31, 4)),
        op("  ", "acc_9", 840, "DE", "done", "p", None, datetime(2024, 3, 31, 5)),
    ]
    checks = suite(spark, ops)
    assert checks["missing_operation_ids"] == 3
    assert checks["negative_amounts"] == 1


def test_latest_delivery_wins_and_blank_ids_are_kept(spark):
    later = datetime(2024, 4, 5)
    ops = GOLDEN_OPS + [
        # pay-18 corrected in a later batch, and pay-20 redelivered unchanged
        op("pay-18", "clearing", 826, "GB", "done", "payment", "90.00", datetime(2024, 3, 31, 9, 30), 2, later),
        op("pay-20", "shop-3", 840, "PL", "done", "transfer", "9.75", datetime(2024, 4, 1), 2, later),
        op(None, "acc_9", 840, "DE", "done", "p", "5", datetime(2024, 3, 31, 6), 2, later),
        op(None, "acc_9", 840, "DE", "done", "p", "5", datetime(2024, 3, 31, 6), 2, later),
    ]
    cur = current_operations(ops_df(spark, ops)).collect()
    assert len(cur) == 7
    assert {r.amount for r in cur if r.operation_id == "pay-18"} == {Decimal("90.0000")}
    assert sum(r.operation_id is None for r in cur) == 2


def test_repeated_mart_grain_counts_once(spark):
    cur = current_operations(ops_df(spark))
    mart = daily_mart(cur, latest_rates(rates_df(spark)))
    first = mart.limit(1)
    tripled = mart.unionByName(first).unionByName(first)
    listing = quality.repeated_groups(tripled, ["date_update", "currency_from"]).collect()
    assert len(listing) == 1 and listing[0].rows_at_grain == 3
    row = quality.mart_checks(tripled).first()
    assert row.duplicate_mart_grain == 1


def test_expected_mart_row_count_gate(spark):
    cur = current_operations(ops_df(spark))
    mart = daily_mart(cur, latest_rates(rates_df(spark)))
    assert quality.assert_mart_rows(mart, 3) == 3
    with pytest.raises(quality.UnexpectedMartRowsError, match="3 mart rows, expected 4"):
        quality.assert_mart_rows(mart, 4)
