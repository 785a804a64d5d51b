"""Small inputs made up for the tests: five operations around the end of a
month and five rate versions.  Scenarios add rows to them."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from fxledger.schemas import PAYMENT_OPS, RATE_VERSIONS

LOADED = datetime(2024, 4, 2, 6)


def op(op_id, account, currency, country, status, kind, amount, ts, batch=1, loaded=LOADED):
    amt = None if amount is None else Decimal(str(amount))
    return (op_id, account, currency, country, status, kind, amt, ts, batch, loaded)


def rate(row, currency, quote, day, value, updated, source="rates.csv"):
    val = None if value is None else Decimal(str(value))
    return (row, source, currency, quote, day, val, updated)


# Pounds have two payments on the last day of March, one of them failed; dollars
# have one before midnight and two from midnight on, in the next month.
GOLDEN_OPS = [
    op("pay-17", "clearing", 840, "US", "done", "transfer", "40.25", datetime(2024, 3, 31, 8)),
    op("pay-18", "clearing", 826, "GB", "done", "payment", "12.50", datetime(2024, 3, 31, 9, 30)),
    op("pay-19", "shop-3", 826, "GB", "failed", "payment", "7.50", datetime(2024, 3, 31, 23, 59, 59)),
    op("pay-20", "shop-3", 840, "PL", "done", "transfer", "9.75", datetime(2024, 4, 1)),
    op("pay-21", None, 840, None, "done", "fee", "0.25", datetime(2024, 4, 1, 12)),
]

# The pound's second version replaces the first; the one without an issue time never counts.
GOLDEN_RATES = [
    rate(1, 840, 840, date(2024, 3, 31), "1", datetime(2024, 3, 31)),
    rate(2, 826, 840, date(2024, 3, 31), "1.30", datetime(2024, 3, 31, 0, 30)),
    rate(3, 826, 840, date(2024, 3, 31), "1.25", datetime(2024, 3, 31, 6)),
    rate(4, 840, 840, date(2024, 4, 1), "1", datetime(2024, 4, 1)),
    rate(5, 826, 840, date(2024, 3, 31), "9.99", None, "untimed.csv"),
]


def ops_df(spark, rows=None):
    return spark.createDataFrame(GOLDEN_OPS if rows is None else rows, PAYMENT_OPS)


def rates_df(spark, rows=None):
    return spark.createDataFrame(GOLDEN_RATES if rows is None else rows, RATE_VERSIONS)
