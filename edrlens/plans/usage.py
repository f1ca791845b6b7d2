"""Traffic summaries per time, subscriber, domain and content category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens.functions import (
    is_successful_reply,
    total_bytes,
    url_domain,
    utc_date,
    utc_hour,
)
from edrlens.operators import (
    collect_members,
    join_gateway,
    join_mime_lookup,
    records_and_tonnage_by,
    sum_by,
    top_n_members,
    with_mime_type,
)
from edrlens.operators.aggregate import tonnage_by
from edrlens.operators.window import dense_rank_in_large_groups

TIME_KEYS = (S.HOUR, S.MINUTE)


def tonnage_per_minute(edr: DataFrame) -> DataFrame:
    """Per hour and minute: ``records`` and ``tonnage`` over all traffic."""
    rows = edr.select(*TIME_KEYS, total_bytes().alias(S.TOTAL))
    return records_and_tonnage_by(rows, list(TIME_KEYS))


def gateway_busy_hour(edr: DataFrame, gateways: DataFrame) -> DataFrame:
    """Per UTC date and gateway, the 60 minutes that carried the most bytes.

    A period may start at any minute with traffic and ends at midnight at the latest; of equally
    busy ones the earliest counts. Bytes are summed per minute first, so a gateway's day is
    at most 1,440 rows, however much traffic it has. Records without an event time are left out.
    """
    minute = F.floor(F.unix_micros(S.EVENT_TIME) / F.lit(60_000_000))
    rows = edr.where(F.col(S.EVENT_TIME).isNotNull()).select(
        S.GGSN_IP, utc_date().alias("event_date"), minute.alias("_minute"), F.coalesce(total_bytes(), F.lit(0)).alias(S.TOTAL)
    )
    keys = ["event_date", S.GGSN_NAME]
    per_minute = join_gateway(rows, gateways).groupBy(*keys, "_minute").agg(F.sum(S.TOTAL).alias(S.TONNAGE))
    next_hour = Window.partitionBy(*keys).orderBy("_minute").rangeBetween(0, 59)
    periods = per_minute.withColumn("_period", F.sum(S.TONNAGE).over(next_hour))
    busiest = F.min_by("_minute", F.struct(-F.col("_period"), "_minute"))
    return periods.groupBy(*keys).agg(
        F.timestamp_seconds(busiest * 60).alias("busy_start"),
        F.max("_period").alias("busy_tonnage"),
        F.sum(S.TONNAGE).alias("day_tonnage"),
    )


def gateway_load_forecast(edr: DataFrame, gateways: DataFrame, weight: float = 0.3) -> DataFrame:
    """The bytes that each gateway is expected to carry in every hour of the day after the last one.

    Each hour of the day is a series of its own over the dates, smoothed exponentially: ``weight``
    is that of the newest date. Hours without traffic count as 0. The last date should be complete.
    Sums come first, so a series has one value for each date, however much traffic there is.
    """
    rows = edr.where(F.col(S.EVENT_TIME).isNotNull()).groupBy(S.GGSN_IP, utc_date().alias("_date"), utc_hour().alias("event_hour")).agg(
        F.sum(F.coalesce(total_bytes(), F.lit(0))).alias(S.TOTAL)
    )
    hourly = join_gateway(rows, gateways).groupBy(S.GGSN_NAME, "_date", "event_hour").agg(F.sum(S.TOTAL).alias(S.TONNAGE))
    first, last = hourly.agg(F.min("_date"), F.max("_date")).first()
    dates = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    names = hourly.select(S.GGSN_NAME).distinct().select(S.GGSN_NAME, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("event_hour"))
    known = hourly.groupBy(S.GGSN_NAME, "event_hour").agg(F.map_from_entries(F.collect_list(F.struct("_date", S.TONNAGE))).alias("_by_date"))
    series = F.transform(dates, lambda d: F.coalesce(F.try_element_at("_by_date", d), F.lit(0)).cast("double"))
    smoothed = F.aggregate(series, F.element_at(series, 1), lambda level, x: level + weight * (x - level))
    return names.join(known, [S.GGSN_NAME, "event_hour"], "left").select(
        F.date_add(F.lit(last).cast("date"), 1).alias("event_date"), "event_hour", S.GGSN_NAME, F.round(smoothed).cast("long").alias("expected_tonnage")
    )


def subscriber_download_rank(edr: DataFrame, keys: tuple[str, ...] = (S.HOUR,)) -> DataFrame:
    """Every subscriber's dense rank per hour by downloaded bytes, largest first, NULL last.

    An hour holds every active subscriber, so the rank is computed by value ranges
    (:func:`dense_rank_in_large_groups`) rather than by sorting a whole hour in one task.
    """
    usage = sum_by(edr, [*keys, S.SUBSCRIBER], [S.DOWNLINK])
    return dense_rank_in_large_groups(usage, list(keys), f"sum_{S.DOWNLINK}", "rank")


def subscriber_download_rank_by_date(edr: DataFrame) -> DataFrame:
    """:func:`subscriber_download_rank` per UTC event date and hour, so days stay apart."""
    dated = edr.withColumn("event_date", utc_date(S.EVENT_TIME))
    return subscriber_download_rank(dated, ("event_date", S.HOUR))


def top_domains_per_hour(edr: DataFrame, n: int = 10) -> DataFrame:
    """Per hour, the top-``n`` URL domains by bytes of successful transactions, ties included."""
    kept = edr.where(
        is_successful_reply(S.REPLY_CODE)
        & F.col(S.URL).isNotNull()
        & F.col(S.HOUR).isNotNull()
    )
    rows = kept.select(S.HOUR, url_domain(S.URL).alias(S.DOMAIN), total_bytes().alias(S.TOTAL))
    per_domain = tonnage_by(rows, [S.HOUR, S.DOMAIN])
    return top_n_members(per_domain, [S.HOUR], S.DOMAIN, S.TONNAGE, n, "top_domains")


def subscriber_domain_usage(edr: DataFrame) -> DataFrame:
    """Per hour, subscriber and URL domain: ``records`` and ``tonnage``."""
    rows = edr.where(F.col(S.URL).isNotNull()).select(
        S.HOUR, S.SUBSCRIBER, url_domain(S.URL).alias(S.DOMAIN), total_bytes().alias(S.TOTAL)
    )
    return records_and_tonnage_by(rows, [S.HOUR, S.SUBSCRIBER, S.DOMAIN])


def categories_per_subscriber_hour(edr: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per hour and subscriber, the ascending set of content categories used."""
    kept = edr.where(F.col(S.HOUR).isNotNull() & F.col(S.SUBSCRIBER).isNotNull())
    typed = with_mime_type(kept).select(S.HOUR, S.SUBSCRIBER, "mime_type")
    dim = lookup.select("mime", "category").distinct()
    joined = join_mime_lookup(typed, dim)
    return joined.groupBy(S.HOUR, S.SUBSCRIBER).agg(collect_members("category").alias("categories"))


def hourly_traffic_summary(edr: DataFrame) -> DataFrame:
    """Per hour: records, exact distinct subscribers, exact distinct domains and bytes.

    The distinct counts are planned as a two-level aggregation (first per hour and
    value, then per hour), so no single task holds an hour's set of values.
    """
    domain = F.when(F.col(S.URL).isNotNull(), url_domain(S.URL))
    return edr.groupBy(S.HOUR).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(S.SUBSCRIBER).alias("subscribers"),
        F.count_distinct(domain).alias("domains"),
        F.sum(total_bytes()).alias(S.TONNAGE),
    )


def late_edr_report(edr: DataFrame, allowed_delay_seconds: int = 600) -> DataFrame:
    """Per UTC event date and hour: records, records later than the allowed delay, and the
    largest delay in whole seconds (rounded down). Delay is ingest minus event time."""
    delay_us = F.unix_micros(S.INGEST_TIME) - F.unix_micros(S.EVENT_TIME)
    rows = edr.select(
        utc_date(S.EVENT_TIME).alias("event_date"),
        utc_hour(S.EVENT_TIME).alias("event_hour"),
        delay_us.alias("_delay_us"),
    )
    return rows.groupBy("event_date", "event_hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_delay_us") > allowed_delay_seconds * 1_000_000, 1)).alias(
            "late_records"
        ),
        F.floor(F.max("_delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def subscriber_sessions(edr: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each subscriber's traffic into sessions separated by more than ``gap_minutes``.

    Rows are first summarised per subscriber and ``gap_minutes``-wide time bucket: inside
    a bucket no two consecutive rows can be further apart than the gap, so each bucket
    lies within one session. That summary is a plain aggregation, combined in every task
    before the shuffle, so a subscriber holding a large share of all rows costs no more
    than any other. Only the bucket summaries (at most one per bucket of time the
    subscriber was active) are then ordered per subscriber to chain buckets into
    sessions wherever the silence between them exceeds the gap.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    rows = edr.where(F.col(S.SUBSCRIBER).isNotNull()).select(
        S.SUBSCRIBER,
        F.unix_micros(S.EVENT_TIME).alias("_t"),
        total_bytes().alias(S.TOTAL),
    )
    buckets = rows.groupBy(S.SUBSCRIBER, F.floor(F.col("_t") / F.lit(gap_us)).alias("_b")).agg(
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.count(F.lit(1)).alias("records"),
        F.sum(S.TOTAL).alias(S.TONNAGE),
    )
    order = Window.partitionBy(S.SUBSCRIBER).orderBy("_first")
    starts = F.lag("_last").over(order)
    flagged = buckets.withColumn(
        "_new", F.when(starts.isNull() | (F.col("_first") - starts > gap_us), 1).otherwise(0)
    )
    numbered = flagged.withColumn(
        "_session",
        F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    sessions = numbered.groupBy(S.SUBSCRIBER, "_session").agg(
        F.min("_first").alias("_start"),
        F.max("_last").alias("_end"),
        F.sum("records").alias("records"),
        F.sum(S.TONNAGE).alias(S.TONNAGE),
    )
    return sessions.select(
        S.SUBSCRIBER,
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        F.col("records").cast("long").alias("records"),
        S.TONNAGE,
    )


TONNAGE_PER_MINUTE_SQL = """
SELECT hour, minute, COUNT(*) AS records,
       CAST(SUM(transaction_downlink_bytes + transaction_uplink_bytes) AS BIGINT) AS tonnage
FROM edr GROUP BY 1, 2
"""

SUBSCRIBER_DOWNLOAD_RANK_SQL = """
WITH u AS (SELECT hour, radius_user_name,
                  CAST(SUM(transaction_downlink_bytes) AS BIGINT) AS sum_transaction_downlink_bytes
           FROM edr GROUP BY 1, 2)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY hour ORDER BY sum_transaction_downlink_bytes
                                  DESC NULLS LAST) AS INTEGER) AS rank
FROM u
"""

SUBSCRIBER_DOWNLOAD_RANK_BY_DATE_SQL = """
WITH u AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, hour, radius_user_name,
                  CAST(SUM(transaction_downlink_bytes) AS BIGINT) AS sum_transaction_downlink_bytes
           FROM edr GROUP BY 1, 2, 3)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY event_date, hour
                                  ORDER BY sum_transaction_downlink_bytes DESC NULLS LAST)
               AS INTEGER) AS rank
FROM u
"""

TOP_DOMAINS_PER_HOUR_SQL = """
WITH t AS (SELECT hour, split_part(http_url, '/', 3) AS domain_name,
                  SUM(transaction_downlink_bytes + transaction_uplink_bytes) AS tonnage
           FROM edr
           WHERE regexp_full_match(http_reply_code, '2[0-9][0-9]') AND http_url IS NOT NULL
                 AND hour IS NOT NULL
           GROUP BY 1, 2),
r AS (SELECT *, DENSE_RANK() OVER (PARTITION BY hour ORDER BY tonnage DESC NULLS LAST) AS rk
      FROM t)
SELECT hour, list_sort(list_distinct(list(domain_name) FILTER (WHERE rk <= 10))) AS top_domains
FROM r GROUP BY 1
"""

SUBSCRIBER_DOMAIN_USAGE_SQL = """
SELECT hour, radius_user_name, split_part(http_url, '/', 3) AS domain_name, COUNT(*) AS records,
       CAST(SUM(transaction_downlink_bytes + transaction_uplink_bytes) AS BIGINT) AS tonnage
FROM edr WHERE http_url IS NOT NULL GROUP BY 1, 2, 3
"""

CATEGORIES_PER_SUBSCRIBER_HOUR_SQL = """
SELECT hour, radius_user_name,
       coalesce(list_sort(list_distinct(list(l.category))), []::VARCHAR[]) AS categories
FROM (SELECT hour, radius_user_name,
             regexp_replace(regexp_replace(split_part(lower(http_content_type), ';', 1), '^"', ''),
                            '"$', '') AS mime_type
      FROM edr WHERE http_content_type IS NOT NULL AND hour IS NOT NULL
                     AND radius_user_name IS NOT NULL) t
JOIN mime_lookup l ON t.mime_type = l.mime
GROUP BY 1, 2
"""

HOURLY_TRAFFIC_SUMMARY_SQL = """
SELECT hour, COUNT(*) AS records, COUNT(DISTINCT radius_user_name) AS subscribers,
       COUNT(DISTINCT CASE WHEN http_url IS NOT NULL THEN split_part(http_url, '/', 3) END) AS domains,
       CAST(SUM(transaction_downlink_bytes + transaction_uplink_bytes) AS BIGINT) AS tonnage
FROM edr GROUP BY 1
"""

LATE_EDR_REPORT_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
                  CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS event_hour,
                  epoch_us(ingest_time) - epoch_us(event_time) AS delay_us
           FROM edr)
SELECT event_date, event_hour, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE delay_us > 600000000) AS late_records,
       CAST(floor(MAX(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1, 2
"""

SUBSCRIBER_SESSIONS_SQL = """
WITH r AS (SELECT radius_user_name, event_time,
                  transaction_downlink_bytes + transaction_uplink_bytes AS total
           FROM edr WHERE radius_user_name IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session
      FROM r WINDOW w AS (PARTITION BY radius_user_name ORDER BY event_time)),
s AS (SELECT *, SUM(new_session) OVER (PARTITION BY radius_user_name ORDER BY event_time
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g)
SELECT radius_user_name, MIN(event_time) AS session_start, MAX(event_time) AS session_end,
       COUNT(*) AS records, CAST(SUM(total) AS BIGINT) AS tonnage
FROM s GROUP BY radius_user_name, sid
"""


def reply_code_class(code: str = S.REPLY_CODE):
    """The class of a reply code: ``1xx`` to ``5xx`` for three-digit codes 100-599,
    ``invalid`` for any other text and ``missing`` for NULL."""
    c = F.col(code)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(c.rlike(r"\A[1-5][0-9][0-9]\z"), F.concat(F.substring(c, 1, 1), F.lit("xx")))
        .otherwise(F.lit("invalid"))
    )


def reply_classes_per_minute(edr: DataFrame) -> DataFrame:
    """Per hour, minute and reply-code class: ``records`` and ``tonnage``.

    A health view of the traffic: how much of each minute failed (4xx/5xx) or carried a
    code the reports cannot read (``invalid``, ``missing``).
    """
    rows = edr.select(
        *TIME_KEYS, reply_code_class().alias("reply_class"), total_bytes().alias(S.TOTAL)
    )
    return records_and_tonnage_by(rows, [*TIME_KEYS, "reply_class"])


def top_domains_per_gateway(edr: DataFrame, gateways: DataFrame, n: int = 10) -> DataFrame:
    """Per gateway and hour, the top-``n`` URL domains by bytes of successful transactions.

    Records join every gateway listing their IP; ties are included and the domains are
    sorted. Rows with a NULL hour are left out.
    """
    kept = edr.where(
        is_successful_reply(S.REPLY_CODE) & F.col(S.URL).isNotNull() & F.col(S.HOUR).isNotNull()
    ).select(S.HOUR, S.GGSN_IP, url_domain(S.URL).alias(S.DOMAIN), total_bytes().alias(S.TOTAL))
    per_domain = tonnage_by(join_gateway(kept, gateways), [S.GGSN_NAME, S.HOUR, S.DOMAIN])
    return top_n_members(per_domain, [S.GGSN_NAME, S.HOUR], S.DOMAIN, S.TONNAGE, n, "top_domains")


REPLY_CLASSES_PER_MINUTE_SQL = """
SELECT hour, minute,
       CASE WHEN http_reply_code IS NULL THEN 'missing'
            WHEN regexp_full_match(http_reply_code, '[1-5][0-9][0-9]')
                 THEN substr(http_reply_code, 1, 1) || 'xx'
            ELSE 'invalid' END AS reply_class,
       COUNT(*) AS records,
       CAST(SUM(transaction_downlink_bytes + transaction_uplink_bytes) AS BIGINT) AS tonnage
FROM edr GROUP BY 1, 2, 3
"""

TOP_DOMAINS_PER_GATEWAY_SQL = """
WITH gw AS (
  SELECT prefix_name AS ggsn_name, cond.prefix_value AS ip
  FROM (SELECT prefix_name, unnest(r.condition) AS cond
        FROM (SELECT prefix_name, unnest(rule) AS r FROM ggsn_rules))),
t AS (SELECT gw.ggsn_name, e.hour, split_part(e.http_url, '/', 3) AS domain_name,
             SUM(e.transaction_downlink_bytes + e.transaction_uplink_bytes) AS tonnage
      FROM edr e JOIN gw ON e.ggsn_ip = gw.ip
      WHERE regexp_full_match(e.http_reply_code, '2[0-9][0-9]') AND e.http_url IS NOT NULL
            AND e.hour IS NOT NULL
      GROUP BY 1, 2, 3),
r AS (SELECT *, DENSE_RANK() OVER (PARTITION BY ggsn_name, hour ORDER BY tonnage DESC NULLS LAST)
                AS rk FROM t)
SELECT ggsn_name, hour, list_sort(list_distinct(list(domain_name) FILTER (WHERE rk <= 10)))
       AS top_domains
FROM r GROUP BY 1, 2
"""
