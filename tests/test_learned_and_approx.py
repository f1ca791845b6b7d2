"""Queries without a SQL statement: checked against brute force, error bounds or held-out accuracy."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from edrlens import jobs, schemas as S
from edrlens.functions import total_bytes, url_domain
from edrlens.operators import gateway_map
from edrlens.plans import approx, graph, learn, usage


def test_gateway_components_match_a_direct_search(spark):
    # Made-up rule file: A-B share 10.0.0.2, B-C share 10.0.0.3, D alone, E without rules.
    rules = spark.createDataFrame(
        [
            ("A", None, [([("10.0.0.1",)],), ([("10.0.0.2",)],)]),
            ("B", None, [([("10.0.0.2",), ("10.0.0.3",)],)]),
            ("C", None, [([("10.0.0.3",)],), ([("10.0.0.3",)],)]),
            ("D", None, [([("10.0.0.9",)],)]),
            ("E", None, None),
            ("F", None, [([(None,)],)]),
        ],
        S.GATEWAY_SCHEMA,
    )
    got = {r[0]: (r[1], r[2]) for r in graph.gateway_overlap_components(rules, gateway_map(rules)).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 1), "F": ("F", 1)}


def test_gateway_components_on_the_rule_file(spark, odd_dir):
    got = jobs.gateway_overlap_components(spark, odd_dir).collect()
    listings = jobs.load_gateway_map(spark, odd_dir).where("ggsn_ip IS NOT NULL").collect()
    by_ip = defaultdict(set)
    for r in listings:
        by_ip[r.ggsn_ip].add(r.ggsn_name)
    parent = {r.ggsn_name: r.ggsn_name for r in got}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for names in by_ip.values():
        names = sorted(names)
        for other in names[1:]:
            a, b = find(names[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for name in parent:
        members[find(name)].append(name)
    for r in got:
        comp = members[find(r.ggsn_name)]
        assert r.component == min(comp) and r.size == len(comp)


def test_sessions_match_a_direct_scan_on_built_rows(spark):
    # Made-up records: gaps of exactly 30 minutes continue a session, longer ones split.
    rows = [
        ("s1", "2026-11-02 00:00:00", 1, 1), ("s1", "2026-11-02 00:30:00", 1, 1),
        ("s1", "2026-11-02 01:00:00.000001", 1, 1), ("s1", "2026-11-02 01:00:00.000001", None, 1),
        ("s2", "2026-11-02 00:10:00", 5, 5), (None, "2026-11-02 00:00:00", 1, 1),
        ("s2", "2026-11-02 05:00:00", None, 3),
    ]
    df = spark.createDataFrame(rows, "radius_user_name string, t string, d bigint, u bigint").select(
        "radius_user_name", F.to_timestamp("t").alias("event_time"),
        F.col("d").alias(S.DOWNLINK), F.col("u").alias(S.UPLINK),
    )
    got = sorted((r[0], str(r[1]), str(r[2]), r[3], r[4]) for r in usage.subscriber_sessions(df).collect())
    assert got == [
        ("s1", "2026-11-02 00:00:00", "2026-11-02 00:30:00", 2, 4),
        ("s1", "2026-11-02 01:00:00.000001", "2026-11-02 01:00:00.000001", 2, 2),
        ("s2", "2026-11-02 00:10:00", "2026-11-02 00:10:00", 1, 10),
        ("s2", "2026-11-02 05:00:00", "2026-11-02 05:00:00", 1, None),
    ]


def test_approx_distinct_within_bounds(spark, sf001):
    est = jobs.approx_distinct_subscribers_per_domain(spark, sf001)
    edr = jobs.load_edr(spark, sf001).where("http_url IS NOT NULL")
    exact = edr.groupBy("hour", url_domain(S.URL).alias("domain_name")).agg(
        F.count_distinct(S.SUBSCRIBER).alias("exact")
    )
    # NULL hours form a group of their own; give them a key that joins.
    est = est.fillna(-1, ["hour"])
    exact = exact.fillna(-1, ["hour"])
    joined = est.join(exact, ["hour", "domain_name"], "full_outer").collect()
    assert all(r.subscribers is not None and r.exact is not None for r in joined)
    errs = [(r.subscribers - r.exact) / r.exact for r in joined if r.exact > 0]
    assert math.sqrt(sum(e * e for e in errs) / len(errs)) <= 0.05
    assert all(abs(e) <= 0.25 for e in errs)
    assert all((r.subscribers == 0) == (r.exact == 0) for r in joined)


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    got = {(r.hour, r.ggsn_name): (r.p50, r.p95) for r in jobs.approx_bytes_quantiles_per_gateway(spark, sf001).collect()}
    rows = jobs.load_edr(spark, sf001).select("hour", S.GGSN_IP, total_bytes().alias("v"))
    from edrlens.operators import join_gateway

    values = defaultdict(list)
    for r in join_gateway(rows, jobs.load_gateway_map(spark, sf001)).where("v IS NOT NULL").collect():
        values[(r.hour, r.ggsn_name)].append(r.v)
    assert set(got) == set(values)
    for key, vs in values.items():
        n = len(vs)
        for q, x in zip((0.5, 0.95), got[key]):
            assert x in vs
            assert sum(v < x for v in vs) < q * n + 0.01 * n
            assert sum(v <= x for v in vs) >= q * n - 0.01 * n


def test_heavy_subscribers_within_bounds(spark, sf001):
    got = {(r.hour, r.radius_user_name): r.estimated_tonnage for r in jobs.approx_heavy_subscribers(spark, sf001).collect()}
    edr = jobs.load_edr(spark, sf001).where("hour IS NOT NULL").select("hour", S.SUBSCRIBER, total_bytes().alias("v"))
    per_sub = {(r[0], r[1]): r[2] for r in edr.where(f"{S.SUBSCRIBER} IS NOT NULL").groupBy("hour", S.SUBSCRIBER).agg(F.sum("v")).collect()}
    per_hour = {r[0]: r[1] for r in edr.groupBy("hour").agg(F.sum("v")).collect()}
    for (h, s), b in per_sub.items():
        total = per_hour[h]
        if not total or b is None:
            continue
        if b / total >= 0.01:
            assert (h, s) in got
        if b / total < 0.005:
            assert (h, s) not in got
        if (h, s) in got:
            assert abs(got[(h, s)] - b) <= 0.005 * total


def test_classifier_held_out_accuracy(spark, sf001):
    lookup = jobs.load_lookup(spark, sf001).where("mime IS NOT NULL AND category IS NOT NULL")
    keys = lookup.select("mime").distinct()
    train_keys, test_keys = keys.randomSplit([0.8, 0.2], seed=7)
    model = learn.fit_mime_classifier(lookup.join(train_keys, "mime"))
    held = test_keys.withColumnRenamed("mime", "mime_type")
    pred = learn.predict_categories(model, held).select("mime_type", "predicted_category")
    answers = lookup.groupBy("mime").agg(F.collect_set("category").alias("cats"))
    scored = pred.join(answers, pred.mime_type == answers.mime).collect()
    right = sum(r.predicted_category in r.cats for r in scored)
    assert len(scored) > 0 and right / len(scored) >= 0.75


def test_classifier_predicts_known_categories_for_unknown_types(spark, sf0001):
    got = jobs.mime_category_classifier(spark, sf0001)
    cats = {r[0] for r in jobs.load_lookup(spark, sf0001).select("category").distinct().collect()}
    known = {r[0] for r in jobs.load_lookup(spark, sf0001).select("mime").distinct().collect()}
    rows = got.collect()
    assert rows and all(r.predicted_category in cats and r.mime_type not in known for r in rows)


def test_clusters_cover_every_subscriber(spark, sf0001):
    got = jobs.subscriber_usage_clusters(spark, sf0001)
    subs = jobs.load_edr(spark, sf0001).where("radius_user_name IS NOT NULL").select(S.SUBSCRIBER).distinct()
    assert got.count() == subs.count()
    assert got.select("cluster").distinct().count() > 1


def test_anomalies_flag_an_injected_spike(spark, sf0001):
    edr = jobs.load_edr(spark, sf0001)
    gateways = jobs.load_gateway_map(spark, sf0001)
    ip = gateways.where("ggsn_ip IS NOT NULL").first().ggsn_ip
    # A made-up burst of traffic on one gateway, far above its usual level.
    spike = edr.where(F.col(S.GGSN_IP) == ip).limit(1).withColumn(S.DOWNLINK, F.lit(10**12))
    flagged = learn.gateway_traffic_anomalies(edr.unionByName(spike), gateways).where("is_anomaly")
    assert flagged.where(f"tonnage >= {10**12}").count() >= 1


def test_an_outage_is_flagged_and_usual_silence_is_not(spark):
    import datetime

    # Made-up traffic: gateway A carries about 1,000 bytes in every minute but for five in which it
    # is down; gateway B sends only every tenth minute.
    start = datetime.datetime(2026, 11, 2, 10, 0, tzinfo=datetime.timezone.utc)
    rows = [(start + datetime.timedelta(minutes=m), "a", 1000 + m % 7, 0) for m in range(120) if not 80 <= m < 85]
    rows += [(start + datetime.timedelta(minutes=m), "b", 500 + m % 3, 0) for m in range(0, 120, 10)]
    edr = spark.createDataFrame(
        rows, "event_time timestamp, ggsn_ip string, transaction_downlink_bytes long, transaction_uplink_bytes long"
    )
    gateways = spark.createDataFrame([("A", "a"), ("B", "b")], "ggsn_name string, ggsn_ip string")
    found = learn.gateway_traffic_anomalies(edr, gateways)
    flagged = found.where("is_anomaly").select("ggsn_name", "tonnage", F.unix_timestamp("minute_start").alias("t")).collect()
    down = [int(start.timestamp()) + 60 * m for m in range(80, 85)]
    assert sorted((r.ggsn_name, r.tonnage, r.t) for r in flagged) == [("A", 0, t) for t in down]


@pytest.mark.parametrize("plan", ["heavy subscribers", "clusters"])
def test_the_records_are_read_once(spark, sf0001, plan):
    edr, reads = jobs.load_edr(spark, sf0001), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    counted = edr.mapInArrow(count, edr.schema)
    if plan == "clusters":
        learn.subscriber_usage_clusters(counted, jobs.load_lookup(spark, sf0001)).collect()
    else:
        approx.approx_heavy_subscribers(counted).collect()
    assert reads.value == edr.count()
