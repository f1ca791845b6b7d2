"""Physical plans: dimensions are broadcast, rankings are cut per task, nothing runs in Python."""

from __future__ import annotations

from edrlens import jobs
from edrlens.plans import reports, usage


def plan_of(df) -> str:
    df.collect()  # let adaptive execution settle the final plan
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_and_gateway_joins_are_broadcast(spark, sf0001):
    edr = jobs.load_edr(spark, sf0001)
    share = plan_of(reports.content_type_share(edr, jobs.load_lookup(spark, sf0001)))
    gateway = plan_of(reports.tonnage_per_gateway(edr, jobs.load_gateway_map(spark, sf0001)))
    assert "BroadcastHashJoin" in share and "SortMergeJoin" not in share
    assert "BroadcastHashJoin" in gateway and "SortMergeJoin" not in gateway


def test_top_subscribers_cuts_each_task_to_its_top_rows(spark, sf0001):
    df = reports.top_subscribers(jobs.load_edr(spark, sf0001))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_aggregations_combine_before_the_shuffle(spark, sf0001):
    plan = plan_of(reports.tonnage_per_domain(jobs.load_edr(spark, sf0001)))
    assert "partial_sum" in plan and "partial_count" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = usage.tonnage_per_minute(jobs.load_edr(spark, sf0001))
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "http_url" not in scan and "radius_user_name" not in scan


def test_no_report_evaluates_python(spark, sf0001):
    edr = jobs.load_edr(spark, sf0001)
    lookup = jobs.load_lookup(spark, sf0001)
    gateways = jobs.load_gateway_map(spark, sf0001)
    for df in (
        reports.tonnage_per_domain(edr),
        reports.tonnage_per_gateway(edr, gateways),
        reports.content_type_share(edr, lookup),
        reports.top_subscribers(edr),
        reports.top_content_types(edr, lookup),
        usage.subscriber_sessions(edr),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_subscribers_aggregates_the_records_once(spark, sf0001):
    df = reports.top_subscribers(jobs.load_edr(spark, sf0001))
    final = plan_of(df).split("Initial Plan")[0]
    scans = final.count("FileScan parquet")
    assert scans == 1
    assert "BroadcastHashJoin" not in final and "SortMergeJoin" not in final
