"""Returning subscribers, subtotals, baskets and moves between domains, against plain counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from compare import assert_same_rows, duck

from edrlens import jobs, workspace
from edrlens import schemas as S
from edrlens.plans import cube, domains, retention

CASES = {"retention": (jobs.subscriber_retention, retention.SUBSCRIBER_RETENTION_SQL), "cube": (jobs.traffic_cube, cube.TRAFFIC_CUBE_SQL)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_reports_match_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    assert_same_rows(job(spark, path), duck(path).sql(sql))


def test_dates_are_added_once_and_in_order(spark, sf0001):
    edr, db = jobs.load_edr(spark, sf0001), workspace.run_database(spark, "activity")
    dates = [dt.date(2026, 11, d) for d in (2, 3, 4)]
    for date in (dates[0], dates[2], dates[2]):
        retention.add_date(edr, date, db)
    with pytest.raises(ValueError, match="2026-11-03"):
        retention.add_date(edr, dates[1], db)
    seen = [set(r[0] for r in edr.where(f"to_date(event_time) = '{d}'").select(S.SUBSCRIBER).dropna().collect()) for d in dates]
    assert retention.distinct_subscribers(spark, db, dates[0], dates[0]) == len(seen[0])
    assert retention.distinct_subscribers(spark, db, dates[0], dates[2]) == len(seen[0] | seen[2])
    assert retention.distinct_subscribers(spark, db, dt.date(2020, 1, 1), dt.date(2020, 1, 2)) == 0


def visits(spark, path):
    """Subscriber, hour, time and domain of each record that has them all."""
    out = []
    for r in jobs.load_edr(spark, path).selectExpr(S.SUBSCRIBER, "unix_micros(event_time) as t", S.URL).collect():
        pieces = (r.http_url or "").split("/")
        if r.radius_user_name is not None and len(pieces) > 2 and pieces[2]:
            out.append((r.radius_user_name, r.t // 3_600_000_000, r.t, pieces[2]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_baskets_match_a_plain_count(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    baskets = defaultdict(set)
    for subscriber, hour, _, domain in visits(spark, path):
        baskets[subscriber, hour].add(domain)
    least = len(baskets) / 200
    level = {(d,) for b in baskets.values() for d in b}
    want = {}
    while level:
        counts = Counter(s for b in baskets.values() for s in level if b.issuperset(s))
        often = {s: n for s, n in counts.items() if n >= least}
        want |= {s: n for s, n in often.items() if len(s) > 1}
        level = {(*a, b[-1]) for a in often for b in often if a[:-1] == b[:-1] and a[-1] < b[-1]}
    found = jobs.domain_baskets(spark, path).collect()
    assert {tuple(r.domains): r.baskets for r in found} == want
    assert len(found) == len(want) and all(r.percent == 100 * r.baskets / len(baskets) for r in found)


def test_importance_matches_a_matrix_solution(spark, sf0001):
    steps, names = Counter(), set()
    ordered = sorted(visits(spark, sf0001))
    for a, b in zip(ordered, ordered[1:]):
        if a[:2] == b[:2] and a[3] != b[3]:
            steps[a[3], b[3]] += 1
    names = sorted({v[3] for v in ordered})
    place, n = {d: i for i, d in enumerate(names)}, len(names)
    matrix = np.zeros((n, n))
    for (a, b), count in steps.items():
        matrix[place[b], place[a]] = count
    sums = matrix.sum(axis=0)
    matrix = np.where(sums > 0, matrix / np.maximum(sums, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    found = {r.domain_name: r.importance for r in domains.domain_importance(jobs.load_edr(spark, sf0001)).collect()}
    assert sorted(found) == names
    assert np.abs(np.array([found[d] for d in names]) - want).sum() < 1e-5


def test_no_records(spark, sf0001):
    none = jobs.load_edr(spark, sf0001).limit(0)
    assert domains.domain_baskets(none).count() == 0
    assert domains.domain_importance(none).count() == 0
    assert cube.traffic_cube(none, jobs.load_lookup(spark, sf0001), jobs.load_gateway_map(spark, sf0001)).count() == 0
