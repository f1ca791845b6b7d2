"""Summaries and audits on made-up records, with answers worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from edrlens import schemas as S
from edrlens.operators import gateway_map
from edrlens.plans import audits, reports, usage

START = datetime.datetime(2026, 11, 2, 10, 0, tzinfo=datetime.timezone.utc)


def record(edr_id, delay=0, hour=10, minute=0, started="11/02/2026 10:00:00", subscriber="s1", ip="10.0.0.1",
           url="http://a/x", kind="text/html", code="200", down=1, up=1):
    return (edr_id, START, START + datetime.timedelta(seconds=delay), hour, minute, started, None,
            subscriber, ip, url, kind, code, down, up)


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), S.EDR_SCHEMA)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(
        [("text/html", "text"), ("text/html", "page"), ("text/html", "text"), ("image/png", "image"), ("image/png", None)],
        S.LOOKUP_SCHEMA,
    )


@pytest.fixture(scope="module")
def gateways(spark):
    rules = [("A", None, [([("10.0.0.1",), ("10.0.0.2",)],)]), ("B", None, [([("10.0.0.2",), ("10.0.0.3",), (None,)],)])]
    return gateway_map(spark.createDataFrame(rules, S.GATEWAY_SCHEMA))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_each_validation_reason(spark):
    edr = frame(
        spark, record(1), record(2, code=" 200"), record(3, started="11/31/2026 10:00:00"), record(4, up=None),
        record(5, subscriber=" "), record(6, hour=24), record(7, down=-1), record(8, code=None, minute=None, up=None, down=-1),
    )
    got = {r.edr_id: r.reasons for r in audits.edr_validation(edr).collect()}
    assert got == {
        1: [], 2: ["bad_reply_code"], 3: ["bad_start_time"], 4: ["missing_bytes"], 5: ["missing_subscriber"],
        6: ["missing_time"], 7: ["negative_bytes"],
        8: ["bad_reply_code", "missing_bytes", "missing_time", "negative_bytes"],
    }


def test_late_records(spark):
    edr = frame(spark, record(1, delay=600), record(2, delay=601), record(3, delay=7200.9), record(4, delay=-5))
    assert rows(usage.late_edr_report(edr), "event_date", "event_hour", "records", "late_records", "max_delay_seconds") == [
        (START.date(), 10, 4, 2, 7200)
    ]


def test_hourly_summary(spark):
    edr = frame(
        spark, record(1), record(1), record(2, subscriber="S1", url="http://b/"), record(3, subscriber=None, url=None),
        record(4, url="b", up=None), record(5, hour=None, up=None),
    )
    got = rows(usage.hourly_traffic_summary(edr), "hour", "records", "subscribers", "domains", "tonnage")
    assert got == [(10, 5, 2, 3, 8), (None, 1, 1, 1, None)]


def test_types_and_addresses_that_match_nothing(spark, lookup, gateways):
    edr = frame(
        spark, record(1), record(2, kind='"Text/CSS";q=1', ip="10.0.0.9"), record(3, kind="text/css", ip=" 10.0.0.1", up=None),
        record(4, kind=None, ip=None),
    )
    assert rows(audits.unknown_mime_types(edr, lookup), "mime_type", "records", "tonnage") == [("text/css", 2, 2)]
    assert rows(audits.unmapped_gateway_ips(edr, gateways), "ggsn_ip", "records", "tonnage") == [
        (" 10.0.0.1", 1, None), ("10.0.0.9", 1, 2)
    ]


def test_conflicts_within_the_small_tables(lookup, gateways):
    assert rows(audits.mime_lookup_conflicts(lookup), "mime", "categories") == [("text/html", ["page", "text"])]
    assert rows(audits.duplicate_ip_gateways(gateways), "ggsn_ip", "listings", "ggsn_names") == [("10.0.0.2", 2, ["A", "B"])]


def test_shares_of_a_minute(spark, lookup, gateways):
    edr = frame(spark, record(1, kind="image/png", down=5), record(2, ip="10.0.0.2", up=None), record(3, ip="10.0.0.3", down=17))
    assert rows(reports.gateway_share_of_minute(edr, gateways), "ggsn_name", "tonnage", "percent_tonnage") == [
        ("A", 6, 25.0), ("B", 18, 75.0)
    ]
    got = rows(reports.content_type_overall_share(edr, lookup), "http_content_type", "tonnage", "percent_tonnage")
    assert got == [("image", 6, 12.5), ("page", 18, 37.5), ("text", 18, 37.5), (None, 6, 12.5)]


def test_reconciliation(spark, lookup, gateways):
    # Record 2 repeats record 1 and counts once in the content report, there under two categories.
    edr = frame(spark, record(1, ip="10.0.0.2"), record(2), record(3, code="404", kind=None, down=9), record(4, hour=None, up=None))
    got = rows(audits.report_reconciliation(edr, lookup, gateways), "hour", "tonnage", "domain_tonnage", "gateway_tonnage", "content_tonnage")
    assert got == [(10, 14, 4, 16, 4), (None, 0, 0, 0, 0)]
