"""The landed CSV feed against an independent line-by-line reading with
Python's csv module, on hand-made lines and on the odd-row landing table."""

from __future__ import annotations

import csv
import os
import re
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

import pytest
from data_folders import data_dir, data_root

from fxledger.config import new_run_dir
from fxledger.plans import feed_queries
from fxledger.sources.csv_files import landed_lines
from fxledger.sources.warehouse import Warehouse

TX_HEADER = "operation_id,account_number_from,currency_code,country,status,transaction_type,amount,transaction_dt"
RATE_HEADER = "currency_code,currency_code_with,date_update,currency_with_div,rate_updated_at"

# Made-up landed lines: a clean file, a file with reordered columns and an
# extra column, and a rate file, with one line per rejection rule.
LINES = [
    ("transactions", "tx_a.csv", 1, TX_HEADER),
    ("transactions", "tx_a.csv", 2, "op_1,acc_1,840,DE,done,transfer,120.50,2024-01-01 10:15:00"),
    ("transactions", "tx_a.csv", 3, 'op_2,acc_2,978,DE,done,"fee, waived",85.00,2024-01-01T11:45:00'),
    ("transactions", "tx_a.csv", 4, "op_3,acc_1,840,FR,done,transfer,abc,2024-01-02 09:20:00"),
    ("transactions", "tx_a.csv", 5, "op_4,acc_1,840,FR,done,transfer,1.5"),
    ("transactions", "tx_a.csv", 6, "op_5,acc_1,,FR,done,transfer,1.5,2024-01-02 09:20:00"),
    ("transactions", "tx_a.csv", 7, "op_6,acc_1,840,FR,done,transfer,1.5,2024-02-31 09:20:00"),
    ("transactions", "tx_a.csv", 8, "op_7,acc_1,840,FR," + "x" * 33 + ",transfer,1.5,2024-01-02 09:20:00"),
    ("transactions", "tx_a.csv", 9, "op_1,acc_1,840,DE,done,transfer,3.00,2024-01-03 10:15:00"),
    ("transactions", "tx_a.csv", 10, ',acc_9,840,DE,done,"note ""b""",-2.0000,2024-01-03 10:15:00.250+02:00'),
    ("transactions", "tx_b.csv", 1, "amount,channel,transaction_dt,operation_id,account_number_from,"
     "currency_code,country,status,transaction_type"),
    ("transactions", "tx_b.csv", 2, "7.25,app,2024-01-04 00:00:00,op_8,acc_3,826,GB,done,payment"),
    ("transactions", "tx_b.csv", 3, "1,234.50,app,2024-01-04 00:00:00,op_9,acc_3,826,GB,done,payment"),
    ("currencies", "rates_b.csv", 1, RATE_HEADER),
    ("currencies", "rates_b.csv", 2, "978,840,2024-01-01,1.09,2024-01-01 00:06:00"),
    ("currencies", "rates_b.csv", 3, '978,840,2024-01-01,"1,09",2024-01-01 00:07:00'),
    ("currencies", "rates_b.csv", 4, "978,840,2024-01-01,1.10,"),
    ("currencies", "rates_a.csv", 1, RATE_HEADER),
    ("currencies", "rates_a.csv", 2, "EUR,840,2024-01-01,1.09,2024-01-01 00:06:00"),
    ("currencies", "rates_a.csv", 3, "840,840,2024-01-02,1,2024-01-02 00:05:00"),
]


def feed(spark, rows=LINES):
    return spark.createDataFrame(rows, "feed string, file_name string, line_no bigint, line string")


# -- an independent reading of the same rules ----------------------------
TS = re.compile(r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?([+-]\d{2}:\d{2})?$")


def py_timestamp(text):
    m = TS.match(text or "")
    if not m:
        return None
    frac = (m.group(3) or "")[1:7].ljust(6, "0") if m.group(3) else "000000"
    try:
        return datetime.strptime(f"{m.group(1)} {m.group(2)}.{frac}", "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None


def py_date(text):
    if not re.match(r"^\d{4}-\d{2}-\d{2}$", text or ""):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def py_decimal(text, places, digits):
    if not re.match(rf"^-?\d+(\.\d{{1,{places}}})?$", text or ""):
        return None
    try:
        value = Decimal(text)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** (digits - places) else None


def py_int(text):
    if not re.match(r"^-?\d+$", text or ""):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def py_reasons(rows):
    files = {}
    for feed_name, name, no, line in rows:
        files.setdefault(name, (feed_name, {}))[1][no] = line
    reasons, passing_ids = {}, {}
    for name, (feed_name, lines) in files.items():
        header = next(csv.reader([lines[1]]))
        for no in sorted(n for n in lines if n > 1):
            fields = next(csv.reader([lines[no]])) if lines[no] else [""]
            get = {h: (fields[i] if i < len(fields) else None) for i, h in enumerate(header)}
            reason = None
            if len(fields) != len(header):
                reason = "field_count"
            elif feed_name == "transactions":
                if any(not get.get(c) for c in ("currency_code", "amount", "transaction_dt")):
                    reason = "missing"
                elif py_int(get["currency_code"]) is None or py_decimal(get["amount"], 4, 18) is None:
                    reason = "bad_number"
                elif py_timestamp(get["transaction_dt"]) is None:
                    reason = "bad_time"
                elif len(get.get("status") or "") > 32 or any(
                    len(get.get(c) or "") > 64
                    for c in ("operation_id", "account_number_from", "country", "transaction_type")
                ):
                    reason = "too_long"
            else:
                if any(not get.get(c) for c in ("currency_code", "currency_code_with", "date_update", "currency_with_div")):
                    reason = "missing"
                elif (py_int(get["currency_code"]) is None or py_int(get["currency_code_with"]) is None
                      or py_decimal(get["currency_with_div"], 8, 18) is None):
                    reason = "bad_number"
                elif py_date(get["date_update"]) is None or (
                    get.get("rate_updated_at") and py_timestamp(get["rate_updated_at"]) is None
                ):
                    reason = "bad_time"
            reasons[(name, no)] = reason
            if feed_name == "transactions" and reason is None and get.get("operation_id"):
                passing_ids.setdefault(get["operation_id"], []).append((name, no))
    for keys in passing_ids.values():
        if len(keys) > 1:
            for key in keys:
                reasons[key] = "duplicate_id"
    return {k: v for k, v in reasons.items() if v}


def odd_lines(spark):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables")
    return folder, spark.read.parquet(os.path.join(folder, "feed_lines.parquet"))


def test_odd_landing_table_matches_line_by_line_reading(spark):
    folder, lines = odd_lines(spark)
    rows = [tuple(r) for r in lines.select("feed", "file_name", "line_no", "line").collect()]
    got = {(r.file_name, r.line_no): r.reason for r in feed_queries.csv_load_violations(spark, folder).collect()}
    assert got == py_reasons(rows)


def test_staging_load_refuses_and_leaves_staging_untouched(spark):
    wh = Warehouse(spark, new_run_dir(spark, "load-test"))
    with pytest.raises(feed_queries.StagingLoadError):
        feed_queries.load_staging_from_feed(wh, spark.read.parquet(os.path.join(data_dir(), "feed_lines.parquet")))
    assert wh.staged_operations().count() == 0


def test_staging_load_replaces_both_tables_when_valid(spark):
    clean = [r for r in LINES if r[1] in ("rates_b.csv",) and r[2] in (1, 2, 4)] + [
        r for r in LINES if r[1] == "tx_b.csv" and r[2] in (1, 2)
    ]
    wh = Warehouse(spark, new_run_dir(spark, "load-test"))
    report = feed_queries.load_staging_from_feed(wh, feed(spark, clean))
    assert {r.feed: r.loaded for r in report.collect()} == {"transactions": True, "currencies": True}
    assert wh.staged_operations().count() == 1
    assert sorted(r.source_row_number for r in wh.table("staging_currencies").collect()) == [1, 3]


def test_files_on_storage_read_as_landing_rows(spark):
    root = new_run_dir(spark, "landed-files")
    os.makedirs(os.path.join(root, "tx"))
    os.makedirs(os.path.join(root, "fx"))
    written = {}
    for feed_name, name, no, line in LINES:
        folder = "tx" if feed_name == "transactions" else "fx"
        written.setdefault((folder, name), []).append((no, line))
    for (folder, name), rows in written.items():
        with open(os.path.join(root, folder, name), "w", encoding="utf-8") as handle:
            handle.write("\n".join(line for _, line in sorted(rows)) + "\n")
    # Long files split across several tasks keep their line numbers.
    long_lines = [RATE_HEADER] + [f"978,840,2024-01-01,1.{i:04d},2024-01-01 00:06:00" for i in range(20000)]
    with open(os.path.join(root, "fx", "rates_long.csv"), "w", encoding="utf-8") as handle:
        handle.write("\n".join(long_lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = landed_lines(spark, {"transactions": os.path.join(root, "tx"), "currencies": os.path.join(root, "fx")})
        rows = {(os.path.basename(r.file_name), r.line_no): (r.feed, r.line) for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {(name, no): (feed_name, line) for feed_name, name, no, line in LINES}
    expected.update({("rates_long.csv", i + 1): ("currencies", line) for i, line in enumerate(long_lines)})
    assert rows == expected
