"""Operation versions, month-end closings, repeated payments and feed alerts on small rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from fixtures import op, ops_df, rate, rates_df

from fxledger.operators.history import operation_versions
from fxledger.plans import history
from fxledger.plans.monitoring import feed_health, repeated_payments
from fxledger.plans.warehouse_queries import fresh_warehouse

PAID = datetime(2024, 1, 20, 9)


def payment(op_id, amount, loaded, when=PAID, currency=978, account="shop-3"):
    return op(op_id, account, currency, "FR", "done", "payment", amount, when, batch=loaded.toordinal(), loaded=loaded)


def test_a_return_to_older_values_is_a_new_version(spark):
    days = [datetime(2024, 2, d) for d in range(1, 6)]
    ops = [payment("a", amount, day) for amount, day in zip(("5", "5", "6", "6", "5"), days)]
    ops += [payment("a", "5", days[0]), payment(None, "5", days[0]), payment("  ", "5", days[0])]
    rows = operation_versions(ops_df(spark, ops)).orderBy("version").collect()
    assert [(r.version, r.amount, r.valid_from, r.valid_to) for r in rows] == [
        (1, Decimal(5), days[0], days[2]), (2, Decimal(6), days[2], days[4]), (3, Decimal(5), days[4], None)
    ]


def test_closings_book_late_changes_in_the_open_month(spark):
    rates = rates_df(spark, [
        rate(1, 978, 840, PAID.date(), "1.1", datetime(2024, 1, 20)),
        rate(2, 978, 840, PAID.date(), "1.2", datetime(2024, 2, 10)),
    ])
    first = [payment("a", "10", datetime(2024, 2, 3, 23, 59)), payment("b", "5", datetime(2024, 2, 4))]
    late = payment("a", "20", datetime(2024, 3, 20))
    wh = fresh_warehouse(spark, "closings")

    def booked(ops):
        rows = history.close_months(wh, ops_df(spark, ops), rates).orderBy("posting_month").collect()
        return [(r.posting_month.month, r.operations, float(r.amount_total), float(r.amount_usd_total)) for r in rows]

    until_february = [(1, 1, 10.0, 11.0), (2, 1, 5.0, 7.0)]
    assert booked(first) == until_february
    assert booked(first) == until_february
    assert booked([*first, late]) == [*until_february, (3, 0, 10.0, 12.0)]


def test_payments_ten_minutes_apart_belong_together(spark):
    step = timedelta(minutes=10)
    times = [PAID, PAID + step, PAID + 2 * step + timedelta(microseconds=1), PAID + 3 * step + timedelta(microseconds=1)]
    ops = [payment(f"id{n}", "7", PAID, when, account=name) for n, (when, name) in enumerate(zip(times, ("Shop", "shop ", "shop", "SHOP")))]
    rows = repeated_payments(ops_df(spark, [*ops, payment("x", "8", PAID)])).orderBy("first_dt").collect()
    assert [(r.account, r.operations, r.first_dt, r.excess_amount) for r in rows] == [
        ("shop", 2, times[0], Decimal(7)), ("shop", 2, times[2], Decimal(7))
    ]


def test_feed_alerts(spark):
    start = datetime(2024, 2, 1, 6)
    loads = [start + timedelta(days=n) for n in range(9)]
    ops = [payment(f"{n}-{k}", "1", t, t - timedelta(hours=1)) for n, t in enumerate(loads[:8]) for k in range(5 if n == 7 else 2)]
    ops += [payment("late", "1", loads[8], loads[0], currency=826)]
    rows = {(r.delivery_day, r.currency_code): r for r in feed_health(ops_df(spark, ops)).collect()}
    assert len(rows) == 18
    assert rows[loads[6].date(), 978].volume_alert is None
    assert rows[loads[7].date(), 978].usual == 2.0 and rows[loads[7].date(), 978].volume_alert
    missing = rows[loads[8].date(), 978]
    assert (missing.delivered, missing.volume_alert, missing.stale_alert) == (0, True, True)
    assert not rows[date(2024, 2, 8), 978].stale_alert and rows[loads[8].date(), 826].stale_alert
