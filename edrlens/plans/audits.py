"""Data-quality audits of the EDRs, the MIME lookup and the gateway rule file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens.functions import is_successful_reply, is_valid_int, parse_text_time, total_bytes
from edrlens.operators import (
    broadcast_if_bounded,
    collect_members,
    records_and_tonnage_by,
    with_mime_type,
)
from edrlens.plans.reports import (
    CONTENT_TYPE_SHARE_SQL,
    GATEWAY_MAP_SQL,
    TONNAGE_PER_DOMAIN_SQL,
    classified_domain_rows,
)

# Names of the validation checks, in the order they are reported.
CHECKS = (
    "bad_reply_code",
    "bad_start_time",
    "missing_bytes",
    "missing_subscriber",
    "missing_time",
    "negative_bytes",
)


def unknown_mime_types(edr: DataFrame, lookup: DataFrame) -> DataFrame:
    """Normalised content types that match no lookup key, with ``records`` and ``tonnage``."""
    typed = with_mime_type(edr).select("mime_type", total_bytes().alias(S.TOTAL))
    keys = broadcast_if_bounded(
        lookup.where(F.col("mime").isNotNull()).select(F.col("mime").alias("_mime")).distinct()
    )
    unknown = typed.join(keys, F.col("mime_type") == F.col("_mime"), "left_anti")
    return records_and_tonnage_by(unknown, ["mime_type"])


def unmapped_gateway_ips(edr: DataFrame, gateways: DataFrame) -> DataFrame:
    """Gateway IPs seen in traffic that no rule lists (exact text), with their traffic."""
    listed = broadcast_if_bounded(
        gateways.where(F.col(S.GGSN_IP).isNotNull())
        .select(F.col(S.GGSN_IP).alias("_ip"))
        .distinct()
    )
    rows = edr.where(F.col(S.GGSN_IP).isNotNull()).select(S.GGSN_IP, total_bytes().alias(S.TOTAL))
    unmapped = rows.join(listed, F.col(S.GGSN_IP) == F.col("_ip"), "left_anti")
    return records_and_tonnage_by(unmapped, [S.GGSN_IP])


def mime_lookup_conflicts(lookup: DataFrame) -> DataFrame:
    """Lookup keys mapped to two or more distinct categories, with those categories."""
    per_key = lookup.where(F.col("mime").isNotNull()).groupBy("mime").agg(
        collect_members("category").alias("categories")
    )
    return per_key.where(F.size("categories") >= 2)


def duplicate_ip_gateways(gateways: DataFrame) -> DataFrame:
    """IPs listed more than once in the rule file, with the listing count and gateway names."""
    listings = gateways.where(F.col(S.GGSN_IP).isNotNull())
    per_ip = listings.groupBy(S.GGSN_IP).agg(
        F.count(F.lit(1)).alias("listings"),
        collect_members(S.GGSN_NAME).alias("ggsn_names"),
    )
    return per_ip.where(F.col("listings") > 1)


def validation_reasons(edr: DataFrame) -> DataFrame:
    """All EDR columns plus ``reasons`` (sorted failed checks) and ``valid``."""
    hour, minute = F.col(S.HOUR), F.col(S.MINUTE)
    down, up = F.col(S.DOWNLINK), F.col(S.UPLINK)
    failures = {
        "missing_time": hour.isNull()
        | minute.isNull()
        | ~hour.between(0, 23)
        | ~minute.between(0, 59),
        "missing_subscriber": F.col(S.SUBSCRIBER).isNull()
        | F.col(S.SUBSCRIBER).rlike(r"\A\s*\z"),
        "missing_bytes": down.isNull() | up.isNull(),
        "negative_bytes": F.coalesce(down < 0, F.lit(False)) | F.coalesce(up < 0, F.lit(False)),
        "bad_reply_code": ~is_valid_int(S.REPLY_CODE),
        "bad_start_time": parse_text_time(S.START_TEXT).isNull(),
    }
    flags = [F.when(failures[name], F.lit(name)) for name in CHECKS]
    reasons = F.array_sort(F.array_compact(F.array(*flags)))
    return edr.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def edr_validation(edr: DataFrame) -> DataFrame:
    """Per record: ``edr_id``, ``ingest_time``, the sorted failed checks and ``valid``."""
    return validation_reasons(edr).select(S.EDR_ID, S.INGEST_TIME, "reasons", "valid")


def earliest_delivery(edr: DataFrame) -> DataFrame:
    """One row per ``edr_id``: a delivery with the earliest ``ingest_time``.

    ``min_by`` is an ordinary aggregate, so Spark keeps one candidate per id in every
    task before the shuffle: an id redelivered many times, or a hot id, never gathers
    its copies in one place.
    """
    others = [c for c in edr.columns if c != S.EDR_ID]
    first = F.min_by(F.struct(*others), F.col(S.INGEST_TIME))
    return edr.groupBy(S.EDR_ID).agg(first.alias("_first")).select(
        S.EDR_ID, *[F.col(f"_first.{c}").alias(c) for c in others]
    )


def report_reconciliation(edr: DataFrame, lookup: DataFrame, gateways: DataFrame) -> DataFrame:
    """Per hour: ``tonnage`` of all traffic beside the bytes in the domain, gateway and content reports.

    A report that shows less than all traffic misses records (failed replies, no URL, unlisted
    gateways or types); one that shows more counts some twice (an IP listed twice, a type with two
    categories). An hour without bytes has 0.
    """
    listings = broadcast_if_bounded(
        gateways.where(F.col(S.GGSN_IP).isNotNull())
        .groupBy(F.col(S.GGSN_IP).alias("_ip"))
        .agg(F.count(F.lit(1)).alias("_listings"))
    )
    in_domains = is_successful_reply(S.REPLY_CODE) & F.col(S.URL).isNotNull()
    traffic = (
        edr.select(S.HOUR, S.GGSN_IP, total_bytes().alias(S.TOTAL), in_domains.alias("_in_domains"))
        .join(listings, F.col(S.GGSN_IP) == F.col("_ip"), "left")
        .select(
            S.HOUR,
            F.col(S.TOTAL).alias("tonnage"),
            F.when(F.col("_in_domains"), F.col(S.TOTAL)).alias("domain_tonnage"),
            (F.col(S.TOTAL) * F.col("_listings")).alias("gateway_tonnage"),
            F.lit(None).cast("long").alias("content_tonnage"),
        )
    )
    content = classified_domain_rows(edr, lookup).select(S.HOUR, F.col(S.TOTAL).alias("content_tonnage"))
    names = traffic.columns[1:]
    return (
        traffic.unionByName(content, allowMissingColumns=True)
        .groupBy(S.HOUR)
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    )


REPORT_RECONCILIATION_SQL = f"""
WITH listed AS ({GATEWAY_MAP_SQL}),
hours AS (SELECT DISTINCT hour FROM edr),
a AS (SELECT hour, SUM(transaction_downlink_bytes + transaction_uplink_bytes) AS t FROM edr GROUP BY 1),
d AS (SELECT hour, SUM(tonnage) AS t FROM ({TONNAGE_PER_DOMAIN_SQL}) GROUP BY 1),
g AS (SELECT hour, SUM(transaction_downlink_bytes + transaction_uplink_bytes) AS t
      FROM edr JOIN listed USING (ggsn_ip) GROUP BY 1),
c AS (SELECT hour, SUM(tonnage) AS t FROM ({CONTENT_TYPE_SHARE_SQL}) GROUP BY 1)
SELECT h.hour, CAST(COALESCE(a.t, 0) AS BIGINT) AS tonnage, CAST(COALESCE(d.t, 0) AS BIGINT) AS domain_tonnage,
       CAST(COALESCE(g.t, 0) AS BIGINT) AS gateway_tonnage, CAST(COALESCE(c.t, 0) AS BIGINT) AS content_tonnage
FROM hours h
LEFT JOIN a ON h.hour IS NOT DISTINCT FROM a.hour LEFT JOIN d ON h.hour IS NOT DISTINCT FROM d.hour
LEFT JOIN g ON h.hour IS NOT DISTINCT FROM g.hour LEFT JOIN c ON h.hour IS NOT DISTINCT FROM c.hour
"""

UNKNOWN_MIME_TYPES_SQL = """
WITH t AS (SELECT regexp_replace(regexp_replace(split_part(lower(http_content_type), ';', 1),
                                                '^"', ''), '"$', '') AS mime_type,
                  transaction_downlink_bytes + transaction_uplink_bytes AS total
           FROM edr WHERE http_content_type IS NOT NULL)
SELECT mime_type, COUNT(*) AS records, CAST(SUM(total) AS BIGINT) AS tonnage
FROM t WHERE mime_type NOT IN (SELECT mime FROM mime_lookup WHERE mime IS NOT NULL)
GROUP BY 1
"""

UNMAPPED_GATEWAY_IPS_SQL = """
WITH listed AS (
  SELECT cond.prefix_value AS ip
  FROM (SELECT unnest(r.condition) AS cond FROM (SELECT unnest(rule) AS r FROM ggsn_rules))
  WHERE cond.prefix_value IS NOT NULL)
SELECT ggsn_ip, COUNT(*) AS records,
       CAST(SUM(transaction_downlink_bytes + transaction_uplink_bytes) AS BIGINT) AS tonnage
FROM edr WHERE ggsn_ip IS NOT NULL AND ggsn_ip NOT IN (SELECT ip FROM listed)
GROUP BY 1
"""

MIME_LOOKUP_CONFLICTS_SQL = """
SELECT mime, list_sort(list_distinct(list(category))) AS categories
FROM mime_lookup WHERE mime IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT category) >= 2
"""

DUPLICATE_IP_GATEWAYS_SQL = """
WITH l AS (
  SELECT prefix_name, cond.prefix_value AS ggsn_ip
  FROM (SELECT prefix_name, unnest(r.condition) AS cond
        FROM (SELECT prefix_name, unnest(rule) AS r FROM ggsn_rules))
  WHERE cond.prefix_value IS NOT NULL)
SELECT ggsn_ip, COUNT(*) AS listings, list_sort(list_distinct(list(prefix_name))) AS ggsn_names
FROM l GROUP BY 1 HAVING COUNT(*) > 1
"""

EDR_VALIDATION_QUARANTINE_SQL = """
SELECT *, len(reasons) = 0 AS valid FROM (
SELECT edr_id, ingest_time,
  list_sort(list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(http_reply_code, '[+-]?[0-9]+')
                           AND TRY_CAST(http_reply_code AS INTEGER) IS NOT NULL, false)
         THEN 'bad_reply_code' END,
    CASE WHEN try_strptime(transaction_start_time, '%m/%d/%Y %H:%M:%S') IS NULL
              OR NOT regexp_full_match(transaction_start_time,
                                       '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN 'bad_start_time' END,
    CASE WHEN transaction_downlink_bytes IS NULL OR transaction_uplink_bytes IS NULL
         THEN 'missing_bytes' END,
    CASE WHEN radius_user_name IS NULL OR regexp_full_match(radius_user_name, '\\s*')
         THEN 'missing_subscriber' END,
    CASE WHEN hour IS NULL OR minute IS NULL OR hour NOT BETWEEN 0 AND 23
              OR minute NOT BETWEEN 0 AND 59 THEN 'missing_time' END,
    CASE WHEN coalesce(transaction_downlink_bytes < 0, false)
              OR coalesce(transaction_uplink_bytes < 0, false) THEN 'negative_bytes' END
  ], lambda x: x IS NOT NULL)) AS reasons
FROM edr)
"""
