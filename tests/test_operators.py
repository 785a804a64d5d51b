"""Operators without a SQL reference, checked against brute force in Python."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict, deque
from datetime import date, datetime, timedelta
from decimal import Decimal

from data_folders import data_dir
from pyspark.sql import functions as F

from fxledger.functions.columns import normalise_key
from fxledger.operators.asof import asof_latest
from fxledger.operators.crossrate import usd_cross_rates
from fxledger.operators.ordering import global_row_number, group_median
from fxledger.plans import marts, rate_queries
from fxledger.plans.common import current_rates, operations


def test_global_row_number_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 5), rng.choice([None, 1, 2, 3]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, i int").repartition(7)
    numbered = global_row_number(df, [F.col("a"), F.col("b").asc_nulls_last(), F.col("i")], "n").collect()
    expected = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2]))
    assert [(r.a, r.b, r.i) for r in sorted(numbered, key=lambda r: r.n)] == expected
    assert sorted(r.n for r in numbered) == list(range(1, 501))


def test_group_median_exact(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", "z", None]), Decimal(rng.randint(1, 50)) / 4) for _ in range(400)]
    rows += [("w", None), ("w", None)]
    df = spark.createDataFrame(rows, "k string, v decimal(10,2)").repartition(5)
    got = {r.k: r.m for r in group_median(df, ["k"], "v", "m").collect()}
    groups = defaultdict(list)
    for k, v in rows:
        if v is not None:
            groups[k].append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert Decimal(got[k]) == Decimal(statistics.median(values)), k


def test_asof_against_brute_force(spark):
    rng = random.Random(11)
    day = date(2024, 1, 1)
    start = datetime(2024, 1, 1)
    versions = []
    for i in range(60):
        t = start + timedelta(minutes=rng.randint(-120, 1500)) if rng.random() > 0.1 else None
        versions.append((rng.choice([1, 2]), day, t, rng.choice([None, i]), Decimal(rng.randint(1, 9))))
    events = [(rng.choice([1, 2, 3]), day, start + timedelta(seconds=rng.randint(0, 86399)), j) for j in range(300)]
    vdf = spark.createDataFrame(versions, "k int, day date, t timestamp_ntz, rank bigint, val decimal(10,2)")
    edf = spark.createDataFrame(events, "k int, day date, et timestamp_ntz, eid int")
    got = {
        r.eid: r.asof_val
        for r in asof_latest(edf, vdf, ["k"], "day", "et", "t", ["rank", "val"], ["val"], bucket_seconds=600).collect()
    }

    def best(k, et):
        ok = [v for v in versions if v[0] == k and v[2] is not None and v[2] <= et]
        if not ok:
            return None
        return max(ok, key=lambda v: (v[2], v[3] is not None, v[3] or 0, v[4]))[4]

    assert got == {eid: best(k, et) for k, _, et, eid in events}


def test_cross_rates_against_breadth_first_search(spark):
    rates = current_rates(spark, data_dir()).where(F.col("currency_with_div").isNotNull()).collect()
    got = {(r.currency_code, r.date_update): (r.usd_rate, r.steps) for r in
           usd_cross_rates(current_rates(spark, data_dir())).collect()}
    edges = defaultdict(list)
    for r in rates:
        edges[(r.date_update, r.currency_code)].append((r.currency_code_with, float(r.currency_with_div)))

    def search(start, day):
        if start == 840:
            return (1.0, 0)
        best = None
        queue = deque([(start, [], 1.0)])
        found_level = None
        while queue:
            node, path, product = queue.popleft()
            if found_level is not None and len(path) >= found_level:
                break
            for dst, rate in edges.get((day, node), []):
                if dst == start or dst in path:
                    continue
                step = (path + [dst], product * rate)
                if dst == 840:
                    found_level = len(step[0])
                    if best is None or step[0] < best[0]:
                        best = step
                else:
                    queue.append((dst, step[0], step[1]))
        return None if best is None else (best[1], len(best[0]))

    assert len(got) > 0
    for (currency, day), (usd_rate, steps) in got.items():
        want = search(currency, day)
        if want is None:
            assert usd_rate is None and steps is None
        else:
            assert steps == want[1] and abs(usd_rate - want[0]) <= 1e-12 * max(1.0, abs(want[0]))


def test_approx_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r.currency_code: r for r in rate_queries.approx_amount_quantiles(spark, folder).collect()}
    ops = operations(spark, folder, ["currency_code", "amount"]).where(
        F.col("amount").isNotNull() & F.col("currency_code").isNotNull()
    )
    values = defaultdict(list)
    for r in ops.collect():
        values[r.currency_code].append(r.amount)
    for code, amounts in values.items():
        amounts.sort()
        n = len(amounts)
        for f, q in ((0.5, got[code].p50), (0.9, got[code].p90), (0.99, got[code].p99)):
            assert q in amounts
            below = sum(a < q for a in amounts) / n
            at_or_below = sum(a <= q for a in amounts) / n
            assert below <= f + 0.01 and at_or_below >= f - 0.01, (code, f)


def test_approx_distinct_accounts_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r.day, r.currency_code): r.accounts_approx
           for r in rate_queries.approx_distinct_accounts(spark, folder).collect()}
    exact = (
        operations(spark, folder, ["account_number_from", "currency_code", "transaction_dt"])
        .where(F.col("transaction_dt").isNotNull())
        .groupBy(F.to_date("transaction_dt").alias("day"), "currency_code")
        .agg(F.count_distinct(normalise_key("account_number_from")).alias("n"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        assert abs(got[(r.day, r.currency_code)] - r.n) <= 0.05 * r.n


def test_top_accounts_has_at_most_100_ranked_rows(spark):
    rows = marts.top_accounts_by_usd(spark, data_dir()).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 100
    assert all(a.usd_total >= b.usd_total for a, b in zip(rows, rows[1:]))
