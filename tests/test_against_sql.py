"""Every query with a SQL statement gives the same rows as DuckDB running that statement."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from edrlens import jobs
from edrlens.plans import audits, records, reports, usage

# (job, SQL) pairs; the jobs read the same tables DuckDB reads.
CASES = {
    "tonnage_per_domain": (jobs.tonnage_per_domain, reports.TONNAGE_PER_DOMAIN_SQL),
    "tonnage_per_gateway": (jobs.tonnage_per_gateway, reports.TONNAGE_PER_GATEWAY_SQL),
    "content_type_share": (jobs.content_type_share, reports.CONTENT_TYPE_SHARE_SQL),
    "content_type_share_lookup_dedupe": (
        jobs.content_type_share_lookup_dedupe,
        reports.CONTENT_TYPE_SHARE_LOOKUP_DEDUPE_SQL,
    ),
    "top_subscribers": (jobs.top_subscribers, reports.TOP_SUBSCRIBERS_SQL),
    "top_content_types": (jobs.top_content_types, reports.TOP_CONTENT_TYPES_SQL),
    "top_content_types_lookup_dedupe": (
        jobs.top_content_types_lookup_dedupe,
        reports.TOP_CONTENT_TYPES_LOOKUP_DEDUPE_SQL,
    ),
    "scan_edr": (jobs.scan_edr, records.SCAN_EDR_SQL),
    "scan_csv_lookup": (jobs.scan_csv_lookup, jobs.SCAN_CSV_LOOKUP_SQL),
    "edr_partitioned_append": (jobs.edr_partitioned_append, jobs.EDR_PARTITIONED_APPEND_SQL),
    "edr_year_partitioned_store": (
        jobs.edr_year_partitioned_store,
        jobs.EDR_YEAR_PARTITIONED_STORE_SQL,
    ),
    "tonnage_per_domain_rerun": (jobs.tonnage_per_domain_rerun, jobs.TONNAGE_PER_DOMAIN_RERUN_SQL),
    "gateway_map": (jobs.gateway_map, reports.GATEWAY_MAP_SQL),
    "classify_content": (jobs.classify_content, records.CLASSIFY_CONTENT_SQL),
    "edr_mime_join": (jobs.edr_mime_join, records.EDR_MIME_JOIN_SQL),
    "edr_gateway_join": (jobs.edr_gateway_join, records.EDR_GATEWAY_JOIN_SQL),
    "successful_hits": (jobs.successful_hits, records.SUCCESSFUL_HITS_SQL),
    "edr_total_bytes": (jobs.edr_total_bytes, records.EDR_TOTAL_BYTES_SQL),
    "edr_url_domain": (jobs.edr_url_domain, records.EDR_URL_DOMAIN_SQL),
    "edr_mime_normalized": (jobs.edr_mime_normalized, records.EDR_MIME_NORMALIZED_SQL),
    "reply_code_flags": (jobs.reply_code_flags, records.REPLY_CODE_FLAGS_SQL),
    "edr_parse_timestamps": (jobs.edr_parse_timestamps, records.EDR_PARSE_TIMESTAMPS_SQL),
    "subscriber_hourly_usage": (jobs.subscriber_hourly_usage, reports.SUBSCRIBER_HOURLY_USAGE_SQL),
    "subscriber_category_usage": (
        jobs.subscriber_category_usage,
        reports.SUBSCRIBER_CATEGORY_USAGE_SQL,
    ),
    "tonnage_per_minute": (jobs.tonnage_per_minute, usage.TONNAGE_PER_MINUTE_SQL),
    "subscriber_download_rank": (jobs.subscriber_download_rank, usage.SUBSCRIBER_DOWNLOAD_RANK_SQL),
    "subscriber_download_rank_by_date": (
        jobs.subscriber_download_rank_by_date,
        usage.SUBSCRIBER_DOWNLOAD_RANK_BY_DATE_SQL,
    ),
    "gateway_share_of_minute": (jobs.gateway_share_of_minute, reports.GATEWAY_SHARE_OF_MINUTE_SQL),
    "top_domains_per_hour": (jobs.top_domains_per_hour, usage.TOP_DOMAINS_PER_HOUR_SQL),
    "top_content_types_by_hits": (
        jobs.top_content_types_by_hits,
        reports.TOP_CONTENT_TYPES_BY_HITS_SQL,
    ),
    "subscriber_domain_usage": (jobs.subscriber_domain_usage, usage.SUBSCRIBER_DOMAIN_USAGE_SQL),
    "tonnage_per_gateway_by_date": (
        jobs.tonnage_per_gateway_by_date,
        reports.TONNAGE_PER_GATEWAY_BY_DATE_SQL,
    ),
    "tonnage_per_domain_by_date": (
        jobs.tonnage_per_domain_by_date,
        reports.TONNAGE_PER_DOMAIN_BY_DATE_SQL,
    ),
    "top_subscribers_by_date": (jobs.top_subscribers_by_date, reports.TOP_SUBSCRIBERS_BY_DATE_SQL),
    "categories_per_subscriber_hour": (
        jobs.categories_per_subscriber_hour,
        usage.CATEGORIES_PER_SUBSCRIBER_HOUR_SQL,
    ),
    "content_type_overall_share": (
        jobs.content_type_overall_share,
        reports.CONTENT_TYPE_OVERALL_SHARE_SQL,
    ),
    "hourly_traffic_summary": (jobs.hourly_traffic_summary, usage.HOURLY_TRAFFIC_SUMMARY_SQL),
    "late_edr_report": (jobs.late_edr_report, usage.LATE_EDR_REPORT_SQL),
    "reply_classes_per_minute": (jobs.reply_classes_per_minute, usage.REPLY_CLASSES_PER_MINUTE_SQL),
    "top_domains_per_gateway": (jobs.top_domains_per_gateway, usage.TOP_DOMAINS_PER_GATEWAY_SQL),
    "subscriber_sessions": (jobs.subscriber_sessions, usage.SUBSCRIBER_SESSIONS_SQL),
    "unknown_mime_types": (jobs.unknown_mime_types, audits.UNKNOWN_MIME_TYPES_SQL),
    "unmapped_gateway_ips": (jobs.unmapped_gateway_ips, audits.UNMAPPED_GATEWAY_IPS_SQL),
    "mime_lookup_conflicts": (jobs.mime_lookup_conflicts, audits.MIME_LOOKUP_CONFLICTS_SQL),
    "duplicate_ip_gateways": (jobs.duplicate_ip_gateways, audits.DUPLICATE_IP_GATEWAYS_SQL),
    "edr_enriched_store": (jobs.edr_enriched_store, records.ENRICHED_TRANSACTIONS_SQL),
    "report_reconciliation": (jobs.report_reconciliation, audits.REPORT_RECONCILIATION_SQL),
    "edr_validation_quarantine": (
        jobs.edr_validation_quarantine,
        audits.EDR_VALIDATION_QUARANTINE_SQL,
    ),
    "streaming_edr_ingest": (jobs.streaming_edr_ingest, jobs.STREAMING_EDR_INGEST_SQL),
    "streaming_tonnage_per_domain": (
        jobs.streaming_tonnage_per_domain,
        jobs.STREAMING_TONNAGE_PER_DOMAIN_SQL,
    ),
    "streaming_tonnage_per_gateway": (
        jobs.streaming_tonnage_per_gateway,
        jobs.STREAMING_TONNAGE_PER_GATEWAY_SQL,
    ),
    "streaming_top_subscribers": (
        jobs.streaming_top_subscribers,
        jobs.STREAMING_TOP_SUBSCRIBERS_SQL,
    ),
    "streaming_content_type_share": (
        jobs.streaming_content_type_share,
        jobs.STREAMING_CONTENT_TYPE_SHARE_SQL,
    ),
    "streaming_top_content_types": (
        jobs.streaming_top_content_types,
        jobs.STREAMING_TOP_CONTENT_TYPES_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf0001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf0001), duck(sf0001).execute(sql).df())


@pytest.mark.parametrize(
    "name",
    [
        "content_type_share", "top_content_types", "subscriber_sessions", "top_subscribers",
        "classify_content", "edr_mime_join", "edr_gateway_join", "reply_code_flags",
        "edr_parse_timestamps", "subscriber_download_rank", "top_domains_per_hour",
        "top_content_types_by_hits", "categories_per_subscriber_hour", "unknown_mime_types",
        "unmapped_gateway_ips", "mime_lookup_conflicts", "duplicate_ip_gateways",
        "edr_validation_quarantine", "scan_csv_lookup", "hourly_traffic_summary",
        "late_edr_report", "reply_classes_per_minute", "top_domains_per_gateway",
        "content_type_overall_share", "gateway_share_of_minute", "edr_enriched_store",
        "report_reconciliation",
    ],
)
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    """The odd tables hold nulls, repeated rows and repeated keys."""
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck(odd_dir).execute(sql).df())
