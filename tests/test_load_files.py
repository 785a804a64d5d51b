"""The load files read back with Python's csv module; all values are made up for the test."""

from __future__ import annotations

import csv
import glob
from datetime import datetime

from fixtures import op, ops_df, rates_df

from fxledger.plans import jobs
from fxledger.plans.warehouse_queries import fresh_warehouse
from fxledger.sources.load_files import PUBLISHED, SET_ASIDE, load_folders, write_load_files

NOON = datetime(2024, 3, 31, 12, 0, 0, 5)


def read(folder):
    found = []
    for path in glob.glob(f"{folder}/part-*"):
        with open(path, encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        found.append(header)
        found.extend(rows)
    return found


def test_files_hold_headers_and_exact_fields(spark):
    wh = fresh_warehouse(spark, "load_files")
    odd = ['a,"b"', "two\nlines", " padded ", "", "żółć"]
    ops = [op(f"id{n}", account, 978, None, "done", "fee", "1.5", NOON) for n, account in enumerate(odd)]
    refused = [op("  ", "a", 978, "FR", "done", "fee", "1", NOON), op("long", "a", 978, "FR", "s" * 33, "fee", "1", NOON)]
    jobs.stage_feeds(wh, ops_df(spark, ops + refused), rates_df(spark))
    records = write_load_files(wh)
    assert not any("materialized" in path for path in records.inputFiles())
    assert records.count() == len(odd) + 5 + records.where("table_name = 'staging.currency_rates_current'").count()
    folders = load_folders(wh)
    assert set(folders) == {*PUBLISHED, SET_ASIDE}
    rows = read(folders["staging.transactions"])
    header = PUBLISHED["staging.transactions"][1]
    assert sorted(r for r in rows if r != header) == [
        [f"id{n}", account, "978", "", "done", "fee", "1.5000", "2024-03-31 12:00:00.000005"] for n, account in enumerate(odd)
    ]
    assert header in rows and len([r for r in read(folders[SET_ASIDE]) if r != header]) == 2
    assert read(folders["dwh.global_metrics"]) == [PUBLISHED["dwh.global_metrics"][1]]

    write_load_files(wh)
    assert not set(load_folders(wh).values()) & set(folders.values())
