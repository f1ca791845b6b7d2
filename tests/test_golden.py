"""The five reports on hand-written records with known answers.

The lookup, gateway file and records below are made up for the test.
"""

from __future__ import annotations

import pytest

from edrlens import schemas as S
from edrlens.operators import DEDUPE_LOOKUP, gateway_map, top_n_members, top_n_members_fused
from edrlens.plans import reports

LOOKUP = [
    ("text/html", "text"), ("text/html", "text"), ("text/plain", "text"), ("video/mp4", "video"),
    ("image/png", "image"), ("image/gif", "image"), ("image/g", "Image"), ("audio/mpeg", "audio"),
    ("application/json", "json"), ("application/x-javascript", "javascript"),
    ("application/x-javascript", "application"), ("application/pdf", "application"),
    ("font/woff2", "font"), ("multipart/mixed", "multipart"), (None, "none"),
]

RULES = [
    ("GW_A", None, [([("10.0.0.1",)],), ([("10.0.0.2",)],)]),
    ("GW_B", None, [([("10.0.0.2",)],), ([("10.0.0.3",)],)]),
    ("GW_C", None, None),
]

EDR = [
    (10, 0, "u1", 100, 10, "200", "http://a.com/x", "text/html; charset=UTF-8", "10.0.0.1"),
    (10, 0, "u1", 100, 10, "200", "http://a.com/y", "TEXT/HTML", "10.0.0.1"),
    (10, 0, "u2", 300, 30, "206", "https://a.com/v", '"video/mp4"', "10.0.0.2"),
    (10, 0, "u2", 50, 5, "404", "http://a.com/z", "application/x-javascript", "10.0.0.3"),
    (10, 0, "u3", 20, 2, "200", "b.com/p", "image/png", "10.9.9.9"),
    (10, 0, "u3", None, 7, "200", "http://c.com:8080/", "image/png", "10.0.0.3"),
    (10, 1, "u1", 0, 0, "204", "http://d.com", "text/plain", "10.0.0.1"),
    (10, 1, "u2", 40, 4, None, None, "image/gif", None),
    (10, 1, None, 60, 6, "200", "http://a.com/", "image/gif", "10.0.0.2"),
    (10, 1, "u3", 70, 7, "2000", "http://a.com/q", "foo/bar", "10.0.0.3"),
    (11, 0, "u1", 10, 1, "200", "http://A.com/", None, "10.0.0.1"),
]


@pytest.fixture(scope="module")
def edr(spark):
    cols = ", ".join(f"{c} {t}" for c, t in [
        (S.HOUR, "int"), (S.MINUTE, "int"), (S.SUBSCRIBER, "string"), (S.DOWNLINK, "bigint"),
        (S.UPLINK, "bigint"), (S.REPLY_CODE, "string"), (S.URL, "string"),
        (S.CONTENT_TYPE, "string"), (S.GGSN_IP, "string")])
    return spark.createDataFrame(EDR, cols)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(LOOKUP, S.LOOKUP_SCHEMA)


@pytest.fixture(scope="module")
def gateways(spark):
    return gateway_map(spark.createDataFrame(RULES, S.GATEWAY_SCHEMA))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_tonnage_per_domain(edr):
    assert rows(reports.tonnage_per_domain(edr)) == sorted([
        (10, 0, "", 22, 1), (10, 0, "a.com", 550, 3), (10, 0, "c.com:8080", None, 1),
        (10, 1, "a.com", 66, 1), (10, 1, "d.com", 0, 1), (11, 0, "A.com", 11, 1),
    ], key=repr)


def test_tonnage_per_gateway(edr, gateways):
    assert rows(reports.tonnage_per_gateway(edr, gateways)) == sorted([
        (10, 0, "GW_A", 550), (10, 0, "GW_B", 385), (10, 1, "GW_A", 66), (10, 1, "GW_B", 143),
        (11, 0, "GW_A", 11),
    ], key=repr)


def test_content_type_share(edr, lookup):
    assert rows(reports.content_type_share(edr, lookup)) == sorted([
        (10, 0, "", "image", 22, 100.0), (10, 0, "a.com", "application", 55, 10.0),
        (10, 0, "a.com", "javascript", 55, 10.0), (10, 0, "a.com", "text", 110, 20.0),
        (10, 0, "a.com", "video", 330, 60.0), (10, 0, "c.com:8080", "image", None, None),
        (10, 1, "a.com", "image", 66, 100.0), (10, 1, "d.com", "text", 0, None),
    ], key=repr)


def test_content_type_share_lookup_dedupe_keeps_equal_records(edr, lookup):
    got = {(r[2], r[3]): r[4] for r in reports.content_type_share(edr, lookup, DEDUPE_LOOKUP).collect()
           if r[0] == 10 and r[1] == 0}
    assert got[("a.com", "text")] == 220


def test_top_subscribers(edr):
    got = {r[0]: tuple(r[1:]) for r in reports.top_subscribers(edr).collect()}
    assert got == {10: (["u1", "u2", "u3"],) * 3, 11: (["u1"],) * 3}


def test_top_content_types(edr, lookup):
    got = {tuple(r[:3]): tuple(r[3:]) for r in reports.top_content_types(edr, lookup).collect()}
    assert got == {
        (10, 0, "u1"): (["text"],) * 3,
        (10, 0, "u2"): (["application", "javascript", "video"],) * 3,
        (10, 0, "u3"): (["image"],) * 3,
        (10, 1, "u1"): (["text"],) * 3,
        (10, 1, "u2"): (["image"],) * 3,
    }


def test_top_n_keeps_ties_and_null_measures(spark):
    df = spark.createDataFrame(
        [("h", "a", 30), ("h", "b", 30), ("h", "c", 20), ("h", "d", 10), ("h", "e", None)],
        "k string, m string, v bigint",
    )
    assert top_n_members(df, ["k"], "m", "v", 2).first()[1] == ["a", "b", "c"]
    assert top_n_members(df, ["k"], "m", "v", 4).first()[1] == ["a", "b", "c", "d", "e"]
    with_null = df.union(spark.createDataFrame([("h", None, 40)], df.schema))
    assert top_n_members(with_null, ["k"], "m", "v", 2).first()[1] == ["a", "b"]


def test_fused_ranking_equals_branched(spark, sf0001):
    from edrlens import jobs

    usage = reports.subscriber_usage(jobs.load_edr(spark, sf0001).where("hour IS NOT NULL"))
    fused = top_n_members_fused(usage, [S.HOUR], S.SUBSCRIBER, reports.SUM_MEASURES, 10)
    assert rows(fused.select(S.HOUR, *reports.SET_COLUMNS)) == rows(
        reports.top_subscribers(jobs.load_edr(spark, sf0001))
    )


def test_percents_of_a_domain_minute_add_to_100(spark, sf001):
    from edrlens import jobs

    share = reports.content_type_share(jobs.load_edr(spark, sf001), jobs.load_lookup(spark, sf001))
    totals = share.where("percent_tonnage IS NOT NULL").groupBy("hour", "minute", "domain_name").agg(
        {"percent_tonnage": "sum"}
    )
    assert all(abs(r[3] - 100.0) < 1e-6 for r in totals.collect())


def test_reports_ignore_extra_columns_and_partitioning(spark, edr, lookup):
    base = rows(reports.content_type_share(edr, lookup))
    wider = edr.withColumn("extra", edr[S.SUBSCRIBER]).repartition(3)
    assert rows(reports.content_type_share(wider, lookup)) == base


def test_bucketed_dense_rank_equals_a_plain_window(spark):
    from edrlens.operators.window import dense_rank_by, dense_rank_in_large_groups

    # Made-up values: many ties, NULL measures and a NULL group key.
    rows = [(h, f"m{i}", (i * 7919) % 37 if i % 11 else None) for h in (0, 1, None) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, m string, v bigint")
    plain = df.withColumn("rank", dense_rank_by(["k"], "v"))
    bucketed = dense_rank_in_large_groups(df, ["k"], "v", "rank", buckets=8)
    assert rows_of(plain) == rows_of(bucketed.select("k", "m", "v", "rank"))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
