"""Transactions side by side, against plain counts and nested loops over rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import assert_same_rows, duck

from edrlens import jobs
from edrlens import schemas as S
from edrlens.operators.asof import join_latest_before
from edrlens.operators.sweep import peak_open_per_day
from edrlens.plans import transactions

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
CASES = {
    "peak": (jobs.gateway_peak_concurrency, transactions.GATEWAY_PEAK_CONCURRENCY_SQL),
    "failures": (jobs.failure_after_success, transactions.FAILURE_AFTER_SUCCESS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_reports_match_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), duck(path).sql(sql))


def test_peaks_match_a_count_of_every_second(spark):
    numbers = random.Random(5)
    day = 86_400
    spans = [(numbers.choice("ab"), s := numbers.randrange(3 * day), s + numbers.choice([0, 1, 60, 4_000])) for _ in range(400)]
    spans += [("c", 100, 5 * day + 7), ("c", 5 * day, 5 * day), ("d", day - 1, day - 1), ("d", day - 5, day), ("e", 2 * day, 2 * day)]
    level = {}
    for key, a, b in spans:
        for second in range(a, b + 1):
            level[key, second] = level.get((key, second), 0) + 1
    want = {}
    for (key, second), n in level.items():
        best = want.get((key, second // day))
        if best is None or (-n, second) < (-best[0], best[1]):
            want[key, second // day] = (n, second)
    changes = [(k, a, 1) for k, a, _ in spans] + [(k, b + 1, -1) for k, _, b in spans]
    found = peak_open_per_day(spark.createDataFrame(changes, "key string, second long, change int"), ["key"]).collect()
    assert {(r.key, (r.event_date - dt.date(1970, 1, 1)).days): (r.peak, r.peak_second) for r in found} == want


def test_latest_earlier_row_matches_a_nested_loop(spark):
    numbers = random.Random(6)

    def some(count):
        return [(numbers.choice(["x", "y", None]), numbers.randrange(200), numbers.choice([1, 2, None])) for _ in range(count)]

    rows, earlier = some(150), some(150)
    tables = [
        spark.createDataFrame([(k, None if t == 0 else EPOCH + dt.timedelta(seconds=t), v) for k, t, v in part], "who string, time timestamp, v int")
        for part in (rows, earlier)
    ]
    got = join_latest_before(*tables, "who", "time", 10, ["v"]).select("who", "time", "v", "latest.time", "latest.v").collect()

    def order(row):
        return row[1], row[2] is not None, row[2] or 0

    want = []
    for key, time, value in rows:
        near = [e for e in earlier if key and time and e[1] and e[0] == key and 0 < time - e[1] <= 10]
        best = max(near, key=order, default=(None, None, None))
        want.append((key, time or None, value, best[1], best[2]))

    def seconds(value):
        return value and int(value.replace(tzinfo=dt.timezone.utc).timestamp())

    assert sorted(((r[0], seconds(r[1]), r[2], seconds(r[3]), r[4]) for r in got), key=str) == sorted(want, key=str)


def test_long_days_and_busy_subscribers_are_spread(spark, sf0001):
    edr = jobs.load_edr(spark, sf0001)
    plan = transactions.failure_after_success(edr)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and S.URL not in plan.split("Exchange hashpartitioning(_by")[0]
    assert transactions.failure_after_success(edr.limit(0)).count() == 0
    assert transactions.gateway_peak_concurrency(edr.limit(0), jobs.load_gateway_map(spark, sf0001)).count() == 0
