"""The traffic reports, as pure DataFrame -> DataFrame functions.

Inputs are the EDR facts, the MIME lookup ``(mime, category)`` and the flattened gateway
map ``(ggsn_name, ggsn_ip)``. Reports read no files and write no tables; the job layer
(:mod:`edrlens.jobs`) does the I/O. Time keys default to the delivered ``hour`` and
``minute`` columns and can be extended with a date (see the ``*_by_date`` reports),
since hour-of-day alone merges days.

Each report has a ``*_SQL`` constant beside it: the same result stated in plain SQL over
tables named ``edr``, ``mime_lookup`` and ``ggsn_rules`` (DuckDB dialect). The tests run
both and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens.functions import is_successful_reply, total_bytes, url_domain, utc_date
from edrlens.operators import (
    DEDUPE_LOOKUP,
    DEDUPE_RECORDS,
    classify_content,
    join_gateway,
    sum_by,
    tonnage_and_hits_by,
    tonnage_by,
    top_n_members,
    top_n_members_fused,
    top_n_members_stacked,
    with_percent_of_group,
)

TIME_KEYS = (S.HOUR, S.MINUTE)
EVENT_DATE = "event_date"
MEASURES = (S.DOWNLINK, S.UPLINK, S.TOTAL)
SUM_MEASURES = tuple(f"sum_{m}" for m in MEASURES)
SET_COLUMNS = tuple(f"max_{m}" for m in SUM_MEASURES)


def with_event_date(edr: DataFrame, name: str = EVENT_DATE) -> DataFrame:
    """Add the UTC calendar date of ``event_time``, to keep days apart in hour keys."""
    return edr.withColumn(name, utc_date(S.EVENT_TIME))


# ---------------------------------------------------------------- per-domain report

def tonnage_per_domain(edr: DataFrame, keys: Sequence[str] = TIME_KEYS) -> DataFrame:
    """Bytes and successful hits per time key and URL domain.

    Keeps rows whose reply code is exactly ``2`` plus two ASCII digits and whose URL is
    present; ``url_hits_count`` is the number of such rows, ``tonnage`` the sum of their
    per-row totals. NULL time keys form their own groups.
    """
    kept = edr.where(is_successful_reply(S.REPLY_CODE) & F.col(S.URL).isNotNull())
    rows = kept.select(*keys, url_domain(S.URL).alias(S.DOMAIN), total_bytes().alias(S.TOTAL))
    return tonnage_and_hits_by(rows, [*keys, S.DOMAIN])


def tonnage_per_domain_by_date(edr: DataFrame) -> DataFrame:
    """:func:`tonnage_per_domain` keyed also by the UTC event date."""
    return tonnage_per_domain(with_event_date(edr), (EVENT_DATE, *TIME_KEYS))


TONNAGE_PER_DOMAIN_SQL = """
SELECT hour, minute, split_part(http_url, '/', 3) AS domain_name,
       CAST(SUM(transaction_downlink_bytes + transaction_uplink_bytes) AS BIGINT) AS tonnage,
       COUNT(*) AS url_hits_count
FROM edr
WHERE regexp_full_match(http_reply_code, '2[0-9][0-9]') AND http_url IS NOT NULL
GROUP BY 1, 2, 3
"""

TONNAGE_PER_DOMAIN_BY_DATE_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, hour, minute,
       split_part(http_url, '/', 3) AS domain_name,
       CAST(SUM(transaction_downlink_bytes + transaction_uplink_bytes) AS BIGINT) AS tonnage,
       COUNT(*) AS url_hits_count
FROM edr
WHERE regexp_full_match(http_reply_code, '2[0-9][0-9]') AND http_url IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


# --------------------------------------------------------------- per-gateway report

def tonnage_per_gateway(
    edr: DataFrame, gateways: DataFrame, keys: Sequence[str] = TIME_KEYS
) -> DataFrame:
    """Bytes per time key and gateway name, over records whose gateway IP is listed.

    Any reply code counts. An IP under two gateways counts for both and an IP listed
    twice under one gateway counts twice.
    """
    rows = edr.select(*keys, S.GGSN_IP, total_bytes().alias(S.TOTAL))
    return tonnage_by(join_gateway(rows, gateways), [*keys, S.GGSN_NAME])


def tonnage_per_gateway_by_date(edr: DataFrame, gateways: DataFrame) -> DataFrame:
    """:func:`tonnage_per_gateway` keyed also by the UTC event date."""
    return tonnage_per_gateway(with_event_date(edr), gateways, (EVENT_DATE, *TIME_KEYS))


def gateway_share_of_minute(edr: DataFrame, gateways: DataFrame) -> DataFrame:
    """:func:`tonnage_per_gateway` plus each gateway's percent of the minute's matched bytes."""
    per_gateway = tonnage_per_gateway(edr, gateways)
    return with_percent_of_group(per_gateway, S.TONNAGE, list(TIME_KEYS), S.PERCENT)


GATEWAY_MAP_SQL = """
SELECT prefix_name AS ggsn_name, cond.prefix_value AS ggsn_ip
FROM (SELECT prefix_name, unnest(r.condition) AS cond
      FROM (SELECT prefix_name, unnest(rule) AS r FROM ggsn_rules))
"""

TONNAGE_PER_GATEWAY_SQL = f"""
WITH gw AS ({GATEWAY_MAP_SQL})
SELECT e.hour, e.minute, gw.ggsn_name,
       CAST(SUM(e.transaction_downlink_bytes + e.transaction_uplink_bytes) AS BIGINT) AS tonnage
FROM edr e JOIN gw ON e.ggsn_ip = gw.ggsn_ip
GROUP BY 1, 2, 3
"""

TONNAGE_PER_GATEWAY_BY_DATE_SQL = f"""
WITH gw AS ({GATEWAY_MAP_SQL})
SELECT CAST(timezone('UTC', e.event_time) AS DATE) AS event_date, e.hour, e.minute, gw.ggsn_name,
       CAST(SUM(e.transaction_downlink_bytes + e.transaction_uplink_bytes) AS BIGINT) AS tonnage
FROM edr e JOIN gw ON e.ggsn_ip = gw.ggsn_ip
GROUP BY 1, 2, 3, 4
"""

GATEWAY_SHARE_OF_MINUTE_SQL = f"""
WITH t AS ({TONNAGE_PER_GATEWAY_SQL})
SELECT hour, minute, ggsn_name, tonnage,
       tonnage / NULLIF(SUM(tonnage) OVER (PARTITION BY hour, minute), 0) * 100 AS percent_tonnage
FROM t
"""


# ------------------------------------------------------- content-category share

def classified_domain_rows(
    edr: DataFrame, lookup: DataFrame, dedupe: str = DEDUPE_RECORDS
) -> DataFrame:
    """Records with a URL and a classified content type, as (time keys, domain, category, total).

    With ``dedupe="records"`` equal classified records (time keys, byte counts, domain,
    normalised type, category) count once; with ``dedupe="lookup"`` only repeated lookup
    rows collapse.
    """
    base = edr.where(F.col(S.URL).isNotNull()).select(
        *TIME_KEYS,
        S.DOWNLINK,
        S.UPLINK,
        S.CONTENT_TYPE,
        url_domain(S.URL).alias(S.DOMAIN),
    )
    classified = classify_content(base, lookup, keep=(*TIME_KEYS, S.DOMAIN), dedupe=dedupe)
    return classified.select(*TIME_KEYS, S.DOMAIN, S.CONTENT_TYPE, total_bytes().alias(S.TOTAL))


def content_type_share(
    edr: DataFrame, lookup: DataFrame, dedupe: str = DEDUPE_RECORDS
) -> DataFrame:
    """Bytes per time key, domain and content category, and the percent of the domain-minute.

    Rows need a URL and a content type that the lookup classifies (see
    :func:`classified_domain_rows` for ``dedupe``). ``percent_tonnage`` is NULL when the
    domain-minute's bytes are NULL or 0. The percent is taken after aggregation, where a
    domain-minute holds one row per category.
    """
    rows = classified_domain_rows(edr, lookup, dedupe)
    per_category = tonnage_by(rows, [*TIME_KEYS, S.DOMAIN, S.CONTENT_TYPE])
    return with_percent_of_group(per_category, S.TONNAGE, [*TIME_KEYS, S.DOMAIN], S.PERCENT)


def content_type_overall_share(edr: DataFrame, lookup: DataFrame) -> DataFrame:
    """Bytes per time key and category across domains, and the percent of the minute."""
    rows = classified_domain_rows(edr, lookup, DEDUPE_RECORDS)
    per_category = tonnage_by(rows, [*TIME_KEYS, S.CONTENT_TYPE])
    return with_percent_of_group(per_category, S.TONNAGE, list(TIME_KEYS), S.PERCENT)


def _classified_sql(keep: str, lookup_dedupe: bool, need_url: bool) -> str:
    lookup = "(SELECT DISTINCT mime, category FROM mime_lookup)" if lookup_dedupe else "mime_lookup"
    url_filter = "AND http_url IS NOT NULL" if need_url else ""
    return f"""
    SELECT {keep}, transaction_downlink_bytes AS d, transaction_uplink_bytes AS u,
           t.mime_type, l.category
    FROM (SELECT *, split_part(http_url, '/', 3) AS domain_name,
                 regexp_replace(regexp_replace(split_part(lower(http_content_type), ';', 1),
                                               '^"', ''), '"$', '') AS mime_type
          FROM edr WHERE http_content_type IS NOT NULL {url_filter}) t
    JOIN {lookup} l ON t.mime_type = l.mime
    """


def _content_share_sql(lookup_dedupe: bool) -> str:
    rows = _classified_sql("hour, minute, domain_name", lookup_dedupe, True)
    if not lookup_dedupe:
        rows = f"SELECT DISTINCT * FROM ({rows})"
    return f"""
WITH c AS ({rows}),
t AS (SELECT hour, minute, domain_name, category AS http_content_type,
             CAST(SUM(d + u) AS BIGINT) AS tonnage
      FROM c GROUP BY 1, 2, 3, 4)
SELECT *, tonnage / NULLIF(SUM(tonnage) OVER (PARTITION BY hour, minute, domain_name), 0) * 100
          AS percent_tonnage
FROM t
"""


CONTENT_TYPE_SHARE_SQL = _content_share_sql(lookup_dedupe=False)
CONTENT_TYPE_SHARE_LOOKUP_DEDUPE_SQL = _content_share_sql(lookup_dedupe=True)

CONTENT_TYPE_OVERALL_SHARE_SQL = f"""
WITH s AS ({CONTENT_TYPE_SHARE_SQL}),
t AS (SELECT hour, minute, http_content_type, CAST(SUM(tonnage) AS BIGINT) AS tonnage
      FROM s GROUP BY 1, 2, 3)
SELECT *, tonnage / NULLIF(SUM(tonnage) OVER (PARTITION BY hour, minute), 0) * 100
          AS percent_tonnage
FROM t
"""


# ------------------------------------------------------------------ top subscribers

def subscriber_usage(edr: DataFrame, keys: Sequence[str] = (S.HOUR,)) -> DataFrame:
    """Per ``keys`` and subscriber: summed downlink, uplink and per-row total bytes."""
    rows = edr.select(*keys, S.SUBSCRIBER, S.DOWNLINK, S.UPLINK, total_bytes().alias(S.TOTAL))
    return sum_by(rows, [*keys, S.SUBSCRIBER], list(MEASURES))


def top_subscribers(
    edr: DataFrame, n: int = 10, keys: Sequence[str] = (S.HOUR,)
) -> DataFrame:
    """Per ``keys``, the top-``n`` subscriber sets by downloaded, uploaded and total bytes.

    Ties are included, so a set can exceed ``n``; a NULL subscriber takes a rank but is
    left out. Groups with a NULL key are dropped. The EDRs are aggregated once per
    subscriber; the three measures are then ranked in one window that lets every task
    cut its rows to its own top ``n`` per hour and measure before the shuffle.
    """
    kept = edr
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    usage = subscriber_usage(kept, keys)
    sets = top_n_members_stacked(usage, list(keys), S.SUBSCRIBER, SUM_MEASURES, n)
    return sets.select(*keys, *SET_COLUMNS)


def top_subscribers_by_date(edr: DataFrame, n: int = 10) -> DataFrame:
    """:func:`top_subscribers` per UTC event date and hour."""
    return top_subscribers(with_event_date(edr), n, (EVENT_DATE, S.HOUR))


def _top_sets_sql(usage: str, keys: str, member: str, n: int) -> str:
    sets = []
    for m in SUM_MEASURES:
        sets.append(
            f"coalesce(list_sort(list_distinct(list({member}) FILTER "
            f"(WHERE rk_{m} <= {n} AND {member} IS NOT NULL))), []::VARCHAR[]) AS max_{m}"
        )
    ranks = ", ".join(
        f"DENSE_RANK() OVER (PARTITION BY {keys} ORDER BY {m} DESC NULLS LAST) AS rk_{m}"
        for m in SUM_MEASURES
    )
    return f"""
WITH u AS ({usage}),
r AS (SELECT *, {ranks} FROM u)
SELECT {keys}, {', '.join(sets)}
FROM r GROUP BY {keys}
"""


def _usage_sql(keys: str, source: str = "edr", where: str = "TRUE") -> str:
    return f"""
SELECT {keys}, radius_user_name,
       CAST(SUM(transaction_downlink_bytes) AS BIGINT) AS sum_transaction_downlink_bytes,
       CAST(SUM(transaction_uplink_bytes) AS BIGINT) AS sum_transaction_uplink_bytes,
       CAST(SUM(transaction_downlink_bytes + transaction_uplink_bytes) AS BIGINT)
           AS sum_transaction_total_bytes
FROM {source} WHERE {where}
GROUP BY ALL
"""


SUBSCRIBER_HOURLY_USAGE_SQL = _usage_sql("hour")

TOP_SUBSCRIBERS_SQL = _top_sets_sql(
    _usage_sql("hour", where="hour IS NOT NULL"), "hour", "radius_user_name", 10
)

TOP_SUBSCRIBERS_BY_DATE_SQL = _top_sets_sql(
    _usage_sql(
        "event_date, hour",
        "(SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM edr)",
        "hour IS NOT NULL",
    ),
    "event_date, hour",
    "radius_user_name",
    10,
)


# ------------------------------------------------------------- top content types

def subscriber_category_usage(
    edr: DataFrame, lookup: DataFrame, dedupe: str = DEDUPE_RECORDS
) -> DataFrame:
    """Per hour, minute, subscriber and content category: summed bytes after classification."""
    classified = classify_content(edr, lookup, keep=(*TIME_KEYS, S.SUBSCRIBER), dedupe=dedupe)
    rows = classified.withColumn(S.TOTAL, total_bytes())
    return sum_by(rows, [*TIME_KEYS, S.SUBSCRIBER, S.CONTENT_TYPE], list(MEASURES))


def top_content_types(
    edr: DataFrame, lookup: DataFrame, n: int = 5, dedupe: str = DEDUPE_RECORDS
) -> DataFrame:
    """Per hour, minute and subscriber, the top-``n`` category sets for the three measures.

    Only groups with all three keys present are reported. A group holds one row per
    category, so all three rankings are computed in one pass and one aggregation.
    """
    keys = [*TIME_KEYS, S.SUBSCRIBER]
    kept = edr
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    usage = subscriber_category_usage(kept, lookup, dedupe)
    return top_n_members_fused(usage, keys, S.CONTENT_TYPE, SUM_MEASURES, n)


def top_content_types_by_hits(edr: DataFrame, lookup: DataFrame, n: int = 5) -> DataFrame:
    """Per hour, minute and subscriber, the top-``n`` categories by number of transactions."""
    keys = [*TIME_KEYS, S.SUBSCRIBER]
    kept = edr
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    classified = classify_content(kept, lookup, keep=keys, dedupe=DEDUPE_LOOKUP)
    hits = classified.groupBy(*keys, S.CONTENT_TYPE).agg(F.count(F.lit(1)).alias("hits"))
    return top_n_members(hits, keys, S.CONTENT_TYPE, "hits", n, "max_hits")


def _category_usage_sql(lookup_dedupe: bool, where: str = "TRUE") -> str:
    rows = _classified_sql("hour, minute, radius_user_name", lookup_dedupe, False)
    if not lookup_dedupe:
        rows = f"SELECT DISTINCT * FROM ({rows})"
    return f"""
SELECT hour, minute, radius_user_name, category AS http_content_type,
       CAST(SUM(d) AS BIGINT) AS sum_transaction_downlink_bytes,
       CAST(SUM(u) AS BIGINT) AS sum_transaction_uplink_bytes,
       CAST(SUM(d + u) AS BIGINT) AS sum_transaction_total_bytes
FROM ({rows}) WHERE {where}
GROUP BY 1, 2, 3, 4
"""


SUBSCRIBER_CATEGORY_USAGE_SQL = _category_usage_sql(lookup_dedupe=False)

_KEYS_PRESENT = "hour IS NOT NULL AND minute IS NOT NULL AND radius_user_name IS NOT NULL"

TOP_CONTENT_TYPES_SQL = _top_sets_sql(
    _category_usage_sql(False, _KEYS_PRESENT),
    "hour, minute, radius_user_name",
    "http_content_type",
    5,
)

TOP_CONTENT_TYPES_LOOKUP_DEDUPE_SQL = _top_sets_sql(
    _category_usage_sql(True, _KEYS_PRESENT),
    "hour, minute, radius_user_name",
    "http_content_type",
    5,
)

TOP_CONTENT_TYPES_BY_HITS_SQL = f"""
WITH c AS ({_classified_sql("hour, minute, radius_user_name", True, False)}),
h AS (SELECT hour, minute, radius_user_name, category, COUNT(*) AS hits
      FROM c WHERE {_KEYS_PRESENT} GROUP BY 1, 2, 3, 4),
r AS (SELECT *, DENSE_RANK() OVER (PARTITION BY hour, minute, radius_user_name
                                   ORDER BY hits DESC) AS rk FROM h)
SELECT hour, minute, radius_user_name,
       coalesce(list_sort(list_distinct(list(category) FILTER
           (WHERE rk <= 5 AND category IS NOT NULL))), []::VARCHAR[]) AS max_hits
FROM r GROUP BY 1, 2, 3
"""
