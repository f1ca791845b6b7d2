"""Published figures, anonymous exports and forecasts."""

from __future__ import annotations

import datetime as dt
import hmac
import random
from collections import defaultdict

import pytest
from compare import assert_same_rows, duck

from edrlens import jobs, workspace
from edrlens import schemas as S
from edrlens.plans import releases, usage


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restated_loads_match_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(jobs.daily_load_restatement(spark, path), duck(path).sql(releases.DAILY_LOAD_RESTATEMENT_SQL))


def test_a_repeated_load_changes_nothing(spark, sf0001):
    edr, gateways, db = jobs.load_edr(spark, sf0001), jobs.load_gateway_map(spark, sf0001), workspace.run_database(spark, "loads")

    def state():
        return [sorted(map(repr, spark.table(f"{db}.{t}").collect())) for t in (releases.LOADED, releases.CHANGES)]

    for day in (2, 3):
        releases.restate_daily_load(edr, gateways, dt.date(2026, 11, day), db)
    once = state()
    for day in (3, 2):
        releases.restate_daily_load(edr, gateways, dt.date(2026, 11, day), db)
    assert state() == once
    published = {(r.event_date, r.ggsn_name): r.tonnage for r in releases.published_load(spark.table(f"{db}.{releases.CHANGES}")).collect()}
    assert published and all(t is not None for t in published.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exports_hold_no_names_or_rare_domains(spark, data_root, folder):
    path, secret = f"{data_root}/{folder}", "made up for the test"
    records, users = [], defaultdict(set)
    for r in jobs.load_edr(spark, path).selectExpr(S.SUBSCRIBER, "unix_micros(event_time) as t", S.URL, S.DOWNLINK, S.UPLINK).collect():
        pieces = (r.http_url or "").split("/")
        host = pieces[2].split("?")[0].split("@")[-1] if len(pieces) > 2 else ""
        key = r[0] if r[0] is None else hmac.new(secret.encode(), r[0].encode(), "sha256").hexdigest()
        records.append((key, r.t // 3_600_000_000, host, r[3], r[4]))
        if key:
            users[host].add(key)
    want = [(key, hour, host if host and len(users[host]) >= 5 else None, *sizes) for key, hour, host, *sizes in records]
    found = jobs.anonymized_traffic_export(spark, path, secret)
    assert found.columns == ["subscriber_key", "event_hour", "domain_name", S.DOWNLINK, S.UPLINK]
    got = found.selectExpr("subscriber_key", "unix_micros(event_hour) div 3600000000", "domain_name", S.DOWNLINK, S.UPLINK).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    plan = releases.anonymous_records(jobs.load_edr(spark, path), secret)._jdf.queryExecution().toString()
    assert secret not in plan


def test_forecasts_beat_the_day_before(spark):
    """Traffic made up for the test: a daily rhythm with noise; the last day is held out."""
    numbers = random.Random(4)
    start, rows, held_out = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), [], {}
    for day in range(15):
        for hour in range(24):
            size = int(1_000 * (1 + hour) * numbers.uniform(0.5, 1.5)) if hour else 0
            if day == 14:
                held_out[hour] = size
            elif size:
                time = start + dt.timedelta(days=day, hours=hour)
                rows.append((day, time, time, hour, 0, None, None, "a", "10.0.0.1", None, None, None, size, 0))
    edr = spark.createDataFrame(rows, S.EDR_SCHEMA)
    gateways = spark.createDataFrame([("g", "10.0.0.1")], "ggsn_name string, ggsn_ip string")
    found = {r.event_hour: r for r in usage.gateway_load_forecast(edr, gateways).collect()}
    assert sorted(found) == list(range(24)) and found[0].expected_tonnage == 0
    assert {r.event_date for r in found.values()} == {dt.date(2026, 3, 15)}
    yesterday = {r[3]: r[12] for r in rows if r[0] == 13}
    error = sum(abs(found[h].expected_tonnage - size) for h, size in held_out.items())
    assert error < sum(abs(yesterday.get(h, 0) - size) for h, size in held_out.items())
    assert usage.gateway_load_forecast(edr.limit(0), gateways).count() == 0
