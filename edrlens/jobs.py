"""Runnable jobs: one function per report, each taking ``(spark, data_dir)``.

``data_dir`` is a folder of Parquet tables named after their contents:

* ``edr.parquet``            per-transaction EDRs (see :data:`edrlens.schemas.EDR_SCHEMA`)
* ``mime_lookup.parquet``    the MIME lookup as ``(mime, category)``
* ``mime_csv_lines.parquet`` the lookup file's raw lines ``(line_no, line)``
* ``ggsn_rules.parquet``     the gateway rule file, one row per ``<ggsn>`` element
* ``ggsn_xml.parquet``       the same rule file as raw XML elements ``(seq, xml)``

Every input is read with its declared schema. Jobs whose result is a report table
write it into a fresh database under the cluster's shared folder (see
:mod:`edrlens.workspace`) and return the table as read back; the others return the
result DataFrame unevaluated.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens import sinks
from edrlens import workspace
from edrlens.functions import utc_date
from edrlens.operators import DEDUPE_LOOKUP, DEDUPE_RECORDS, enrich
from edrlens.plans import approx, audits, cube, domains, graph, learn, records, releases, reports, retention, transactions, usage
from edrlens.streaming import queries as streaming
from edrlens.streaming import timelines
from edrlens.sources import (
    parse_gateway_elements,
    parse_lookup_lines,
    read_edr,
    select_report_columns,
)


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load_edr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The EDR table with the declared EDR schema."""
    return read_edr(spark, _path(data_dir, "edr"))


def load_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The MIME lookup as ``(mime, category)`` strings."""
    return spark.read.schema(S.LOOKUP_SCHEMA).parquet(_path(data_dir, "mime_lookup"))


def load_gateway_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed gateway rules, with ``rule`` and ``condition`` declared as lists."""
    return spark.read.schema(S.GATEWAY_SCHEMA).parquet(_path(data_dir, "ggsn_rules"))


def load_gateway_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gateway rules flattened to ``(ggsn_name, ggsn_ip)``."""
    return enrich.gateway_map(load_gateway_rules(spark, data_dir))


def _write_and_read_back(
    report: DataFrame,
    job: str,
    table: str,
    partition_cols: list[str],
    database: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    spark = report.sparkSession
    name = f"{workspace.run_database(spark, job, database)}.{table}"
    sinks.append_partitioned(report, name, partition_cols, fmt)
    return spark.table(name).select(*report.columns)


# ------------------------------------------------------------------ the five reports

def tonnage_per_domain(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Bytes and successful hits per hour, minute and URL domain, appended to a report table."""
    report = reports.tonnage_per_domain(load_edr(spark, data_dir))
    return _write_and_read_back(
        report, "tonnage_per_domain", "edr_tonnage_per_domain_table", [S.HOUR, S.MINUTE], database
    )


def tonnage_per_gateway(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Bytes per hour, minute and gateway name, appended to a report table."""
    report = reports.tonnage_per_gateway(
        load_edr(spark, data_dir), load_gateway_map(spark, data_dir)
    )
    return _write_and_read_back(
        report, "tonnage_per_gateway", "edr_tonnage_per_ggsn_table", [S.HOUR, S.MINUTE], database
    )


def content_type_share(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Bytes and percent share per content category within a domain-minute (records deduplicated)."""
    report = reports.content_type_share(
        load_edr(spark, data_dir), load_lookup(spark, data_dir), DEDUPE_RECORDS
    )
    return _write_and_read_back(
        report, "content_type_share", "edr_tonnage_per_content_table", [S.HOUR, S.MINUTE], database
    )


def content_type_share_lookup_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The content-category share report, deduplicating only the lookup."""
    return reports.content_type_share(
        load_edr(spark, data_dir), load_lookup(spark, data_dir), DEDUPE_LOOKUP
    )


def top_subscribers(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Top-10 subscriber sets per hour by downloaded, uploaded and total bytes."""
    report = reports.top_subscribers(load_edr(spark, data_dir))
    return _write_and_read_back(report, "top_subscribers", "edr_top_subs_table", [S.HOUR], database)


def top_content_types(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Top-5 content category sets per hour, minute and subscriber (records deduplicated)."""
    report = reports.top_content_types(
        load_edr(spark, data_dir), load_lookup(spark, data_dir), dedupe=DEDUPE_RECORDS
    )
    return _write_and_read_back(
        report, "top_content_types", "edr_top_content_type_table", [S.HOUR, S.MINUTE], database
    )


def top_content_types_lookup_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-5 content categories report, deduplicating only the lookup."""
    return reports.top_content_types(
        load_edr(spark, data_dir), load_lookup(spark, data_dir), dedupe=DEDUPE_LOOKUP
    )


# ---------------------------------------------------------- scans, sources and sinks

def scan_edr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The EDRs with only the nine report columns, in their fixed order."""
    return select_report_columns(load_edr(spark, data_dir))


def scan_csv_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The MIME lookup parsed from its raw CSV lines (headerless, two string fields)."""
    lines = spark.read.parquet(_path(data_dir, "mime_csv_lines"))
    return parse_lookup_lines(lines, "line")


SCAN_CSV_LOOKUP_SQL = r"""
WITH l AS (
  SELECT regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS s
  FROM mime_csv_lines),
p AS (
  SELECT CASE WHEN s LIKE '"%'
              THEN replace(regexp_extract(s, '^"((?:[^"]|"")*)"', 1), '""', '"')
              ELSE regexp_extract(s, '^([^,]*)', 1) END AS f1,
         CASE WHEN s LIKE '"%'
              THEN regexp_extract(s, '^"(?:[^"]|"")*",(.*)$', 1)
              ELSE regexp_extract(s, '^[^,]*,(.*)$', 1) END AS rest
  FROM l)
SELECT NULLIF(f1, '') AS mime,
       NULLIF(CASE WHEN rest LIKE '"%'
                   THEN replace(regexp_extract(rest, '^"((?:[^"]|"")*)"', 1), '""', '"')
                   ELSE rest END, '') AS category
FROM p
"""


def scan_xml_gateways(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gateway rule file parsed from its raw ``<ggsn>`` elements."""
    elements = spark.read.parquet(_path(data_dir, "ggsn_xml"))
    return parse_gateway_elements(elements, "xml")


def edr_partitioned_append(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Append the report columns to a table partitioned by hour and minute; read it back."""
    rows = load_edr(spark, data_dir).select(
        S.SUBSCRIBER, S.DOWNLINK, S.UPLINK, S.REPLY_CODE, S.URL, S.CONTENT_TYPE, S.GGSN_IP,
        S.HOUR, S.MINUTE,
    )
    return _write_and_read_back(rows, "edr_partitioned_append", "edr_report_columns", [S.HOUR, S.MINUTE], database)


EDR_PARTITIONED_APPEND_SQL = """
SELECT radius_user_name, transaction_downlink_bytes, transaction_uplink_bytes, http_reply_code,
       http_url, http_content_type, ggsn_ip, hour, minute
FROM edr
"""


def edr_year_partitioned_store(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Insert the EDRs plus their UTC event year into a year-partitioned table; read it back."""
    edr = load_edr(spark, data_dir)
    table = f"{workspace.run_database(spark, 'edr_year_partitioned_store', database)}.edr_by_year"
    written = sinks.insert_year_partitioned(edr, table, S.EVENT_TIME)
    return spark.table(table).select(*written.columns)


EDR_YEAR_PARTITIONED_STORE_SQL = """
SELECT *, CAST(year(timezone('UTC', event_time)) AS INTEGER) AS year FROM edr
"""


def tonnage_per_domain_rerun(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Run the per-domain report twice into one table, replacing the partitions it writes.

    The second run stands for a restart after a stop or a repeated run: because only
    the hour-minute partitions the report yields are replaced, the table ends with
    exactly one copy.
    """
    table = f"{workspace.run_database(spark, 'tonnage_per_domain_rerun', database)}.edr_tonnage_per_domain_table"
    for _ in range(2):
        report = reports.tonnage_per_domain(load_edr(spark, data_dir))
        sinks.overwrite_partitions(report, table, [S.HOUR, S.MINUTE])
    return spark.table(table).select(S.HOUR, S.MINUTE, S.DOMAIN, S.TONNAGE, S.HITS)


TONNAGE_PER_DOMAIN_RERUN_SQL = reports.TONNAGE_PER_DOMAIN_SQL


# ------------------------------------------------------------- per-record views

def gateway_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(ggsn_name, ggsn_ip)`` row per condition of every gateway rule."""
    return load_gateway_map(spark, data_dir)


def classify_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """EDRs with their content type replaced by its category, equal records collapsed."""
    return enrich.classify_content(load_edr(spark, data_dir), load_lookup(spark, data_dir))


def edr_mime_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matching lookup category of each EDR's normalised content type."""
    return records.edr_mime_join(load_edr(spark, data_dir), load_lookup(spark, data_dir))


def edr_gateway_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """EDRs with the name of every gateway that lists their IP."""
    return records.edr_gateway_join(load_edr(spark, data_dir), load_gateway_map(spark, data_dir))


def successful_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """EDRs whose reply code is a three-character 2xx status."""
    return records.successful_hits(load_edr(spark, data_dir))


def edr_total_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per EDR, downlink plus uplink bytes as a 64-bit total."""
    return records.edr_total_bytes(load_edr(spark, data_dir))


def edr_url_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per EDR, the domain part of the URL."""
    return records.edr_url_domain(load_edr(spark, data_dir))


def edr_mime_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per EDR, the content type cut at ``;``, lower-cased and stripped of outer quotes."""
    return records.edr_mime_normalized(load_edr(spark, data_dir))


def reply_code_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per EDR, whether the reply code is a 32-bit integer and whether it is a 2xx success."""
    return records.reply_code_flags(load_edr(spark, data_dir))


def edr_parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per EDR, the start and end text times parsed as UTC timestamps."""
    return records.edr_parse_timestamps(load_edr(spark, data_dir))


# ------------------------------------------------------------------ more reports

def subscriber_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and subscriber: summed downlink, uplink and per-row total bytes."""
    return reports.subscriber_usage(load_edr(spark, data_dir))


def subscriber_category_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, minute, subscriber and category: summed bytes after classification."""
    return reports.subscriber_category_usage(load_edr(spark, data_dir), load_lookup(spark, data_dir))


def tonnage_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and minute: records and bytes over all traffic."""
    return usage.tonnage_per_minute(load_edr(spark, data_dir))


def subscriber_download_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, every subscriber's dense rank by downloaded bytes."""
    return usage.subscriber_download_rank(load_edr(spark, data_dir))


def subscriber_download_rank_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event date and hour, every subscriber's dense rank by downloaded bytes."""
    return usage.subscriber_download_rank_by_date(load_edr(spark, data_dir))


def gateway_share_of_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, minute and gateway: bytes and percent of the minute's gateway-matched bytes."""
    return reports.gateway_share_of_minute(load_edr(spark, data_dir), load_gateway_map(spark, data_dir))


def top_domains_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the top-10 URL domains by bytes of successful transactions."""
    return usage.top_domains_per_hour(load_edr(spark, data_dir))


def top_content_types_by_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, minute and subscriber, the top-5 categories by number of transactions."""
    return reports.top_content_types_by_hits(load_edr(spark, data_dir), load_lookup(spark, data_dir))


def subscriber_domain_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, subscriber and URL domain: transactions and bytes."""
    return usage.subscriber_domain_usage(load_edr(spark, data_dir))


def tonnage_per_gateway_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-gateway report keyed also by UTC event date."""
    return reports.tonnage_per_gateway_by_date(
        load_edr(spark, data_dir), load_gateway_map(spark, data_dir)
    )


def gateway_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date and gateway, the 60 minutes that carried the most bytes."""
    return usage.gateway_busy_hour(load_edr(spark, data_dir), load_gateway_map(spark, data_dir))


def tonnage_per_domain_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-domain report keyed also by UTC event date."""
    return reports.tonnage_per_domain_by_date(load_edr(spark, data_dir))


def top_subscribers_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event date and hour, the top-10 subscriber sets."""
    return reports.top_subscribers_by_date(load_edr(spark, data_dir))


def categories_per_subscriber_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and subscriber, the set of content categories used."""
    return usage.categories_per_subscriber_hour(load_edr(spark, data_dir), load_lookup(spark, data_dir))


def content_type_overall_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, minute and category: bytes and percent of the minute's categorised bytes."""
    return reports.content_type_overall_share(load_edr(spark, data_dir), load_lookup(spark, data_dir))


def hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: records, distinct subscribers, distinct domains and bytes."""
    return usage.hourly_traffic_summary(load_edr(spark, data_dir))


def late_edr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event date and hour: late records and the largest delay."""
    return usage.late_edr_report(load_edr(spark, data_dir))


def subscriber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's traffic split into sessions at 30 minutes of silence."""
    return usage.subscriber_sessions(load_edr(spark, data_dir))


def reply_classes_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, minute and reply-code class: records and bytes."""
    return usage.reply_classes_per_minute(load_edr(spark, data_dir))


def top_domains_per_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gateway and hour, the top-10 URL domains by bytes of successful transactions."""
    return usage.top_domains_per_gateway(load_edr(spark, data_dir), load_gateway_map(spark, data_dir))


# ------------------------------------------------------------------------ audits

def unknown_mime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised content types that match no lookup key, with their traffic."""
    return audits.unknown_mime_types(load_edr(spark, data_dir), load_lookup(spark, data_dir))


def unmapped_gateway_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway IPs seen in traffic that the rule file does not list, with their traffic."""
    return audits.unmapped_gateway_ips(load_edr(spark, data_dir), load_gateway_map(spark, data_dir))


def mime_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys that map to more than one category."""
    return audits.mime_lookup_conflicts(load_lookup(spark, data_dir))


def duplicate_ip_gateways(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPs listed more than once in the gateway rule file."""
    return audits.duplicate_ip_gateways(load_gateway_map(spark, data_dir))


def edr_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every EDR; write clean rows and quarantined rows (with reasons) to two tables.

    Returns the per-record verdicts as read back from both tables.
    """
    checked = audits.validation_reasons(load_edr(spark, data_dir))
    db = workspace.run_database(spark, "edr_validation_quarantine")
    sinks.write_table(checked.where("valid").drop("reasons", "valid"), f"{db}.edr_clean")
    sinks.write_table(checked.where("NOT valid").drop("valid"), f"{db}.edr_quarantine")
    clean = spark.table(f"{db}.edr_clean").select(
        S.EDR_ID, S.INGEST_TIME, F.array().cast("array<string>").alias("reasons"), F.lit(True).alias("valid")
    )
    held = spark.table(f"{db}.edr_quarantine").select(
        S.EDR_ID, S.INGEST_TIME, "reasons", F.lit(False).alias("valid")
    )
    return clean.unionByName(held)


def edr_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each EDR's first delivery by arrival time, written to a table and read back."""
    first = audits.earliest_delivery(load_edr(spark, data_dir))
    table = f"{workspace.run_database(spark, 'edr_redelivery_dedup')}.edr_deduplicated"
    sinks.write_table(first, table)
    return spark.table(table)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the bytes of all traffic and those that three of the reports account for."""
    return audits.report_reconciliation(
        load_edr(spark, data_dir), load_lookup(spark, data_dir), load_gateway_map(spark, data_dir)
    )


def edr_enriched_store(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Store each transaction once with its domain, categories and gateways, by event date.

    Deliveries of an id that contradict each other go to ``edr_contradictory``. Running the job
    again over the same input leaves one copy in both tables.
    """
    clean, contradictory = records.enriched_transactions(
        load_edr(spark, data_dir), load_lookup(spark, data_dir), load_gateway_map(spark, data_dir)
    )
    db = workspace.run_database(spark, "edr_enriched_store", database)
    sinks.overwrite_partitions(contradictory, f"{db}.edr_contradictory", ["event_date"])
    sinks.overwrite_partitions(clean, f"{db}.edr_enriched", ["event_date"])
    return spark.table(f"{db}.edr_enriched").select(*clean.columns)


# ---------------------------------------------------------- approximate summaries

def approx_distinct_subscribers_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and URL domain, an approximate count of distinct subscribers."""
    return approx.approx_distinct_subscribers_per_domain(load_edr(spark, data_dir))


def approx_bytes_quantiles_per_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and gateway, approximate median and 95th percentile of per-record bytes."""
    return approx.approx_bytes_quantiles_per_gateway(
        load_edr(spark, data_dir), load_gateway_map(spark, data_dir)
    )


def approx_heavy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the subscribers carrying at least one percent of the hour's bytes."""
    return approx.approx_heavy_subscribers(load_edr(spark, data_dir))


# --------------------------------------------------------- graphs and learning

def gateway_overlap_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of gateways linked by shared listed IPs."""
    return graph.gateway_overlap_components(
        load_gateway_rules(spark, data_dir), load_gateway_map(spark, data_dir)
    )


def mime_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted categories for the content types in traffic that the lookup lacks."""
    return learn.mime_category_classifier(load_edr(spark, data_dir), load_lookup(spark, data_dir))


def subscriber_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers clustered by content-category mix and traffic volume."""
    return learn.subscriber_usage_clusters(load_edr(spark, data_dir), load_lookup(spark, data_dir))


def gateway_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway-minutes whose bytes depart from the gateway's usual level at that hour."""
    return learn.gateway_traffic_anomalies(load_edr(spark, data_dir), load_gateway_map(spark, data_dir))


# ------------------------------------------------------- transactions side by side

def gateway_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date and gateway, the most transactions open at once, for capacity planning."""
    return transactions.gateway_peak_concurrency(load_edr(spark, data_dir), load_gateway_map(spark, data_dir))


def failure_after_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed transaction beside the subscriber's last successful one in the ten minutes before."""
    return transactions.failure_after_success(load_edr(spark, data_dir))


# ---------------------------------------------------- published and released figures

def daily_load_restatement(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """How each day's arrivals changed the published daily bytes per gateway, load by load."""
    edr, gateways = load_edr(spark, data_dir), load_gateway_map(spark, data_dir)
    db = workspace.run_database(spark, "daily_load_restatement", database)
    loads = [r.date for r in edr.select(utc_date(S.INGEST_TIME).alias("date")).dropna().distinct().orderBy("date").collect()]
    for date in loads:
        releases.restate_daily_load(edr, gateways, date, db)
    columns = "load_date date, event_date date, ggsn_name string, records bigint, tonnage_before bigint, tonnage_after bigint"
    found = spark.table(f"{db}.{releases.CHANGES}") if loads else spark.createDataFrame([], columns)
    return found.select("load_date", "event_date", S.GGSN_NAME, "records", "tonnage_before", "tonnage_after")


def anonymized_traffic_export(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Traffic records for outside analysts, without subscriber names, credentials or rarely used domains.

    Without a ``secret`` a new one is made and forgotten, so keys of two exports don't match.
    """
    released = releases.anonymous_records(load_edr(spark, data_dir), secret or token_hex(32))
    return _write_and_read_back(released, "anonymized_traffic_export", "traffic_export", [])


def gateway_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bytes that each gateway is expected to carry in every hour of the next day."""
    return usage.gateway_load_forecast(load_edr(spark, data_dir), load_gateway_map(spark, data_dir))


# ------------------------------------------- returning subscribers, subtotals, domains

def subscriber_retention(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Per date on which subscribers were first seen, how many return after n days, from stored daily activity."""
    edr, db = load_edr(spark, data_dir), workspace.run_database(spark, "subscriber_retention", database)
    for row in edr.select(utc_date(S.EVENT_TIME).alias("date")).dropna().distinct().orderBy("date").collect():
        retention.add_date(edr, row.date, db)
    return retention.subscriber_retention(spark.table(f"{db}.{retention.ACTIVITY}"))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bytes by every combination of date, hour, gateway and content category, with all subtotals."""
    return cube.traffic_cube(load_edr(spark, data_dir), load_lookup(spark, data_dir), load_gateway_map(spark, data_dir))


def domain_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of domains that subscribers often use within the same hour."""
    return domains.domain_baskets(load_edr(spark, data_dir))


def domain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains by how often subscribers' ways lead to them."""
    return domains.domain_importance(load_edr(spark, data_dir))


# --------------------------------------------------------------------- streaming

def _stream_run(spark: SparkSession, job: str) -> tuple[str, str]:
    """A fresh database and checkpoint folder for one streaming run."""
    return workspace.run_database(spark, job), workspace.new_run_dir(spark, f"{job}-checkpoint")


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_edr_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the EDR files of ``data_dir`` into a raw table partitioned by event date."""
    db, ck = _stream_run(spark, "streaming_edr_ingest")
    table = f"{db}.edr_raw"
    _await(streaming.ingest_edr(streaming.edr_stream(spark, data_dir), table, ck))
    return spark.table(table).select(*S.EDR_COLUMNS, "event_date")


STREAMING_EDR_INGEST_SQL = """
SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM edr
"""


def streaming_edr_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the EDR files of ``data_dir``, writing each id once to a clean table."""
    db, ck = _stream_run(spark, "streaming_edr_dedup")
    table = f"{db}.edr_clean"
    _await(streaming.dedup_edr(streaming.edr_stream(spark, data_dir), table, ck))
    return spark.table(table).select(*S.EDR_COLUMNS)


def streaming_tonnage_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-domain report kept current from a stream of the EDR files of ``data_dir``."""
    db, ck = _stream_run(spark, "streaming_tonnage_per_domain")
    table = f"{db}.edr_tonnage_per_domain_table"
    _await(streaming.tonnage_per_domain(streaming.edr_stream(spark, data_dir), table, ck))
    return streaming.current_tonnage_per_domain(spark.table(table)).select(S.HOUR, S.MINUTE, S.DOMAIN, S.TONNAGE, S.HITS)


STREAMING_TONNAGE_PER_DOMAIN_SQL = reports.TONNAGE_PER_DOMAIN_SQL


def streaming_tonnage_per_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-gateway report kept current from a stream of the EDR files of ``data_dir``."""
    db, ck = _stream_run(spark, "streaming_tonnage_per_gateway")
    table = f"{db}.edr_tonnage_per_ggsn_table"
    stream = streaming.edr_stream(spark, data_dir)
    _await(streaming.tonnage_per_gateway(stream, load_gateway_map(spark, data_dir), table, ck))
    return streaming.current_tonnage_per_gateway(spark.table(table)).select(S.HOUR, S.MINUTE, S.GGSN_NAME, S.TONNAGE)


STREAMING_TONNAGE_PER_GATEWAY_SQL = reports.TONNAGE_PER_GATEWAY_SQL


def streaming_content_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The content-category share report kept current from a stream (every record counts)."""
    db, ck = _stream_run(spark, "streaming_content_type_share")
    table = f"{db}.edr_tonnage_per_content_table"
    stream = streaming.edr_stream(spark, data_dir)
    _await(streaming.content_type_share(stream, load_lookup(spark, data_dir), table, ck))
    return streaming.current_content_type_share(spark.table(table)).select(
        S.HOUR, S.MINUTE, S.DOMAIN, S.CONTENT_TYPE, S.TONNAGE, S.PERCENT
    )


STREAMING_CONTENT_TYPE_SHARE_SQL = reports.CONTENT_TYPE_SHARE_LOOKUP_DEDUPE_SQL


def streaming_top_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-hour top-10 subscriber sets kept current from a stream."""
    db, ck = _stream_run(spark, "streaming_top_subscribers")
    table = f"{db}.edr_top_subs_table"
    stream = streaming.edr_stream(spark, data_dir)
    _await(streaming.top_subscribers(stream, table, ck))
    return streaming.current_top_subscribers(spark.table(table)).select(S.HOUR, *reports.SET_COLUMNS)


STREAMING_TOP_SUBSCRIBERS_SQL = reports.TOP_SUBSCRIBERS_SQL


def streaming_top_content_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-5 content categories per hour, minute and subscriber, kept current from a stream."""
    db, ck = _stream_run(spark, "streaming_top_content_types")
    table = f"{db}.edr_top_content_type_table"
    stream = streaming.edr_stream(spark, data_dir)
    _await(
        streaming.top_content_types(
            stream, load_lookup(spark, data_dir), table, ck
        )
    )
    return streaming.current_top_content_types(spark.table(table)).select(S.HOUR, S.MINUTE, S.SUBSCRIBER, *reports.SET_COLUMNS)


STREAMING_TOP_CONTENT_TYPES_SQL = reports.TOP_CONTENT_TYPES_LOOKUP_DEDUPE_SQL


def streaming_windowed_gateway_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per one-minute event-time window and gateway, behind a ten-minute watermark."""
    db, ck = _stream_run(spark, "streaming_windowed_gateway_tonnage")
    table = f"{db}.gateway_window_tonnage"
    stream = streaming.edr_stream(spark, data_dir)
    _await(
        streaming.windowed_gateway_tonnage(stream, load_gateway_map(spark, data_dir), table, ck)
    )
    return spark.table(table)


def streaming_subscriber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's sessions, written from a stream as they close; those still open are not in it."""
    db, ck = _stream_run(spark, "streaming_subscriber_sessions")
    _await(timelines.subscriber_sessions(streaming.edr_stream(spark, data_dir), f"{db}.subscriber_sessions", ck))
    return spark.table(f"{db}.subscriber_sessions").drop("event_date")


def streaming_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed records that a success for the same subscriber and URL followed within five minutes, from a stream."""
    db, ck = _stream_run(spark, "streaming_retries")
    _await(timelines.mended_failures(streaming.edr_stream(spark, data_dir), f"{db}.mended_failures", ck))
    return spark.table(f"{db}.mended_failures").drop("event_date")


STREAMING_RETRIES_SQL = timelines.MENDED_FAILURES_SQL
