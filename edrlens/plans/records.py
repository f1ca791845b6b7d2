"""Per-record views of the EDRs: derived columns, selections and dimension joins.

These are the building blocks of the reports exposed one by one, so each rule (what a
domain is, how a content type is normalised, which reply codes succeed) can be run and
checked over a whole table. Each keeps one output row per input row unless it says
otherwise, and none shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens.functions import (
    is_success_code,
    is_successful_reply,
    is_valid_int,
    mime_base,
    parse_text_time,
    normalize_mime,
    strip_quotes,
    total_bytes,
    url_domain,
    utc_date,
)
from edrlens.operators import (
    broadcast_if_bounded,
    collect_members,
    join_gateway,
    join_mime_lookup,
    with_mime_type,
)
from edrlens.workspace import shared_dir


def edr_url_domain(edr: DataFrame) -> DataFrame:
    """``edr_id``, ``http_url`` and its ``domain_name`` (third ``/``-piece, else ``''``)."""
    return edr.select(S.EDR_ID, S.URL, url_domain(S.URL).alias(S.DOMAIN))


def edr_mime_normalized(edr: DataFrame) -> DataFrame:
    """``edr_id``, the raw content type, ``mime_base`` and the lookup key ``mime_type``."""
    base = mime_base(S.CONTENT_TYPE)
    return edr.select(
        S.EDR_ID, S.CONTENT_TYPE, base.alias("mime_base"), strip_quotes(base).alias("mime_type")
    )


def reply_code_flags(edr: DataFrame) -> DataFrame:
    """``edr_id``, the reply code, ``is_integer`` and ``is_success``; flags are never NULL."""
    return edr.select(
        S.EDR_ID,
        S.REPLY_CODE,
        is_valid_int(S.REPLY_CODE).alias("is_integer"),
        is_success_code(S.REPLY_CODE).alias("is_success"),
    )


def edr_parse_timestamps(edr: DataFrame) -> DataFrame:
    """``edr_id`` and both text times parsed as UTC timestamps under their own names."""
    return edr.select(
        S.EDR_ID,
        parse_text_time(S.START_TEXT).alias(S.START_TEXT),
        parse_text_time(S.END_TEXT).alias(S.END_TEXT),
    )


def edr_total_bytes(edr: DataFrame) -> DataFrame:
    """``edr_id``, both byte counts and their 64-bit sum ``transaction_total_bytes``."""
    return edr.select(S.EDR_ID, S.DOWNLINK, S.UPLINK, total_bytes().alias(S.TOTAL))


def successful_hits(edr: DataFrame) -> DataFrame:
    """The records, unchanged, whose reply code is exactly ``2`` plus two ASCII digits."""
    return edr.where(is_successful_reply(S.REPLY_CODE))


def edr_mime_join(edr: DataFrame, lookup: DataFrame) -> DataFrame:
    """``(edr_id, mime_type, category)`` for every record and every lookup row of its type."""
    typed = with_mime_type(edr).select(S.EDR_ID, "mime_type")
    return join_mime_lookup(typed, lookup).select(S.EDR_ID, "mime_type", "category")


def one_delivery_of_each(edr: DataFrame) -> DataFrame:
    """The earliest delivery of every ``edr_id``, and whether it is ``contradictory``.

    It is when several rows share the earliest ``ingest_time`` but differ in any column. Of those
    rows each task keeps the smallest and the largest, so an id with very many copies gathers
    nowhere; the two are equal if all are.
    """
    others = F.struct(*[c for c in edr.columns if c not in (S.EDR_ID, S.INGEST_TIME)])
    found = edr.groupBy(S.EDR_ID).agg(
        F.min(F.struct(F.col(S.INGEST_TIME), others.alias("row"))).alias("_low"),
        F.max(F.struct(-F.unix_micros(S.INGEST_TIME), others.alias("row"))).alias("_high"),
    )
    return found.select(
        S.EDR_ID,
        F.col(f"_low.{S.INGEST_TIME}").alias(S.INGEST_TIME),
        "_low.row.*",
        (~F.col("_low.row").eqNullSafe(F.col("_high.row"))).alias("contradictory"),
    )


def enriched_transactions(
    edr: DataFrame, lookup: DataFrame, gateways: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Each transaction once, with its domain, content categories and gateways; and the rest.

    The first result has a row for every ``edr_id`` whose earliest delivery is unambiguous. A
    transaction without a matching category or gateway has an empty list. The second one holds all
    deliveries of the other ids. Both carry ``event_date`` (UTC).
    """
    shared_dir(edr.sparkSession)
    first = one_delivery_of_each(edr).checkpoint()  # both results start from it
    categories = broadcast_if_bounded(
        lookup.where(F.col("mime").isNotNull()).groupBy(F.col("mime").alias("_mime"))
        .agg(collect_members("category").alias("_categories"))
    )
    names = broadcast_if_bounded(
        gateways.where(F.col(S.GGSN_IP).isNotNull()).groupBy(F.col(S.GGSN_IP).alias("_ip"))
        .agg(collect_members(S.GGSN_NAME).alias("_names"))
    )
    none = F.array().cast("array<string>")
    clean = (
        first.where(~F.col("contradictory"))
        .join(categories, normalize_mime(S.CONTENT_TYPE) == F.col("_mime"), "left")
        .join(names, F.col(S.GGSN_IP) == F.col("_ip"), "left")
        .select(
            S.EDR_ID, S.EVENT_TIME, S.HOUR, S.MINUTE, S.SUBSCRIBER,
            url_domain(S.URL).alias(S.DOMAIN),
            F.coalesce(is_successful_reply(S.REPLY_CODE), F.lit(False)).alias("successful"),
            F.coalesce("_categories", none).alias("categories"),
            F.coalesce("_names", none).alias("ggsn_names"),
            S.DOWNLINK, S.UPLINK,
            utc_date(S.EVENT_TIME).alias("event_date"),
        )
    )
    ids = broadcast_if_bounded(first.where("contradictory").select(F.col(S.EDR_ID).alias("_id")))
    contradictory = edr.join(ids, F.col(S.EDR_ID) == F.col("_id"), "left_semi")
    return clean, contradictory.withColumn("event_date", utc_date(S.EVENT_TIME))


ENRICHED_TRANSACTIONS_SQL = r"""
WITH e AS (SELECT *, RANK() OVER (PARTITION BY edr_id ORDER BY ingest_time) AS delivery FROM edr),
f AS (SELECT DISTINCT * FROM e WHERE delivery = 1),
u AS (SELECT *, COUNT(*) OVER (PARTITION BY edr_id) AS versions,
             regexp_replace(regexp_replace(split_part(lower(http_content_type), ';', 1), '^"', ''), '"$', '') AS mime
      FROM f),
l AS (SELECT mime, list_sort(list_distinct(list(category) FILTER (category IS NOT NULL))) AS categories
      FROM mime_lookup WHERE mime IS NOT NULL GROUP BY 1),
c AS (SELECT prefix_name, unnest(r.condition) AS cond
      FROM (SELECT prefix_name, unnest(rule) AS r FROM ggsn_rules)),
g AS (SELECT cond.prefix_value AS ggsn_ip,
             list_sort(list_distinct(list(prefix_name) FILTER (prefix_name IS NOT NULL))) AS ggsn_names
      FROM c WHERE cond.prefix_value IS NOT NULL GROUP BY 1)
SELECT edr_id, event_time, hour, minute, radius_user_name, split_part(http_url, '/', 3) AS domain_name,
       COALESCE(regexp_full_match(http_reply_code, '2[0-9][0-9]'), FALSE) AS successful,
       COALESCE(categories, []) AS categories, COALESCE(ggsn_names, []) AS ggsn_names,
       transaction_downlink_bytes, transaction_uplink_bytes,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM u LEFT JOIN l USING (mime) LEFT JOIN g USING (ggsn_ip)
WHERE versions = 1
"""


def edr_gateway_join(edr: DataFrame, gateways: DataFrame) -> DataFrame:
    """Records with the name of every gateway listing their IP (exact match)."""
    rows = edr.select(S.EDR_ID, S.HOUR, S.MINUTE, S.GGSN_IP, S.DOWNLINK, S.UPLINK)
    return join_gateway(rows, gateways).select(
        S.EDR_ID, S.HOUR, S.MINUTE, S.GGSN_NAME, S.DOWNLINK, S.UPLINK
    )


_MIME_TYPE_SQL = (
    "regexp_replace(regexp_replace(split_part(lower(http_content_type), ';', 1), '^\"', ''), "
    "'\"$', '')"
)

EDR_URL_DOMAIN_SQL = """
SELECT edr_id, http_url, split_part(http_url, '/', 3) AS domain_name FROM edr
"""

EDR_MIME_NORMALIZED_SQL = f"""
SELECT edr_id, http_content_type, split_part(lower(http_content_type), ';', 1) AS mime_base,
       {_MIME_TYPE_SQL} AS mime_type
FROM edr
"""

REPLY_CODE_FLAGS_SQL = """
SELECT edr_id, http_reply_code,
       coalesce(regexp_full_match(http_reply_code, '[+-]?[0-9]+')
                AND TRY_CAST(http_reply_code AS INTEGER) IS NOT NULL, false) AS is_integer,
       coalesce(regexp_full_match(http_reply_code, '[+-]?[0-9]+')
                AND TRY_CAST(http_reply_code AS INTEGER) BETWEEN 200 AND 299, false) AS is_success
FROM edr
"""

EDR_TOTAL_BYTES_SQL = """
SELECT edr_id, transaction_downlink_bytes, transaction_uplink_bytes,
       transaction_downlink_bytes + transaction_uplink_bytes AS transaction_total_bytes
FROM edr
"""

SUCCESSFUL_HITS_SQL = """
SELECT * FROM edr WHERE regexp_full_match(http_reply_code, '2[0-9][0-9]')
"""

EDR_MIME_JOIN_SQL = f"""
SELECT t.edr_id, t.mime_type, l.category
FROM (SELECT edr_id, {_MIME_TYPE_SQL} AS mime_type FROM edr
      WHERE http_content_type IS NOT NULL) t
JOIN mime_lookup l ON t.mime_type = l.mime
"""

EDR_GATEWAY_JOIN_SQL = """
WITH gw AS (
  SELECT prefix_name AS ggsn_name, cond.prefix_value AS ip
  FROM (SELECT prefix_name, unnest(r.condition) AS cond
        FROM (SELECT prefix_name, unnest(rule) AS r FROM ggsn_rules)))
SELECT e.edr_id, e.hour, e.minute, gw.ggsn_name, e.transaction_downlink_bytes,
       e.transaction_uplink_bytes
FROM edr e JOIN gw ON e.ggsn_ip = gw.ip
"""

SCAN_EDR_SQL = """
SELECT hour, minute, radius_user_name, transaction_downlink_bytes, transaction_uplink_bytes,
       http_reply_code, http_url, http_content_type, ggsn_ip
FROM edr
"""


CLASSIFY_CONTENT_SQL = f"""
SELECT hour, minute, radius_user_name, transaction_downlink_bytes,
       transaction_uplink_bytes, http_content_type
FROM (SELECT DISTINCT t.hour, t.minute, t.radius_user_name, t.transaction_downlink_bytes,
             t.transaction_uplink_bytes, t.mime_type, l.category AS http_content_type
      FROM (SELECT *, {_MIME_TYPE_SQL} AS mime_type FROM edr
            WHERE http_content_type IS NOT NULL) t
      JOIN mime_lookup l ON t.mime_type = l.mime)
"""

_TEXT_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN timezone('UTC', try_strptime({c}, '%m/%d/%Y %H:%M:%S')) END"
)

EDR_PARSE_TIMESTAMPS_SQL = f"""
SELECT edr_id,
       {_TEXT_TIME_SQL.format(c="transaction_start_time")} AS transaction_start_time,
       {_TEXT_TIME_SQL.format(c="transaction_end_time")} AS transaction_end_time
FROM edr
"""
