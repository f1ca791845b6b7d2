"""Reports that look at transactions side by side: how many run at once, and what came before a failure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens.functions import is_successful_reply, parse_text_time
from edrlens.operators import join_gateway
from edrlens.operators.asof import join_latest_before
from edrlens.operators.rows import distinct_transactions
from edrlens.operators.sweep import peak_open_per_day
from edrlens.plans.reports import GATEWAY_MAP_SQL


def gateway_peak_concurrency(edr: DataFrame, gateways: DataFrame) -> DataFrame:
    """Per UTC date and gateway, the most transactions open in one second, and the first such second.

    A transaction is open from the second of its event time to its end time, both included; without a usable
    end time it is open for one second. It counts once for each gateway that lists its IP, and
    on both dates if it runs across midnight. Redelivered records count once.
    """
    start = F.floor(F.unix_micros(S.EVENT_TIME) / F.lit(1_000_000))
    end = F.unix_seconds(parse_text_time(S.END_TEXT))
    open_ = distinct_transactions(edr, [S.EVENT_TIME, S.END_TEXT, S.GGSN_IP]).where(F.col(S.EVENT_TIME).isNotNull()).select(
        S.GGSN_IP, F.explode(F.array(
            F.struct(start.alias("second"), F.lit(1).alias("change")),
            F.struct((F.greatest(start, F.coalesce(end, start)) + 1).alias("second"), F.lit(-1).alias("change")),
        )).alias("event"),
    )
    per_ip = open_.groupBy(S.GGSN_IP, "event.second").agg(F.sum("event.change").alias("change"))
    changes = join_gateway(per_ip, gateways.distinct())
    return peak_open_per_day(changes, [S.GGSN_NAME]).select(
        "event_date", S.GGSN_NAME, F.col("peak").alias("peak_transactions"), F.timestamp_seconds("peak_second").alias("peak_time")
    )


def failure_after_success(edr: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Every failed transaction beside the subscriber's last successful one before it.

    It shows whether a failure came with a change of gateway. Failed are replies 400 to 599,
    successful ones 200 to 299. The successful transaction lies at most ``within_seconds`` before; without one, or without a
    subscriber, its columns are NULL. Redelivered records count once.
    """
    columns = [S.EDR_ID, S.EVENT_TIME, S.SUBSCRIBER, S.GGSN_IP, S.REPLY_CODE]
    failed = distinct_transactions(edr.where(F.col(S.REPLY_CODE).rlike(r"\A[45][0-9][0-9]\z")), columns)
    successful = edr.where(is_successful_reply()).select(*columns)
    joined = join_latest_before(failed, successful, S.SUBSCRIBER, S.EVENT_TIME, within_seconds, [S.EDR_ID, S.GGSN_IP], "_success")
    return joined.select(
        *columns, F.col(f"_success.{S.EDR_ID}").alias("success_edr_id"),
        F.col(f"_success.{S.EVENT_TIME}").alias("success_time"), F.col(f"_success.{S.GGSN_IP}").alias("success_ggsn_ip"),
    )


GATEWAY_PEAK_CONCURRENCY_SQL = rf"""
WITH gw AS (SELECT DISTINCT * FROM ({GATEWAY_MAP_SQL})),
t AS (SELECT DISTINCT * EXCLUDE (ingest_time) FROM edr),
s AS (SELECT ggsn_ip, CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT) AS a,
             epoch(CASE WHEN regexp_full_match(transaction_end_time, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                        THEN try_strptime(transaction_end_time, '%m/%d/%Y %H:%M:%S') END) AS b
      FROM t),
o AS (SELECT ggsn_name, a, CAST(greatest(a, coalesce(b, a)) AS BIGINT) AS b FROM s JOIN gw USING (ggsn_ip)),
-- A level is first reached where a transaction starts, or at midnight.
d AS (SELECT DISTINCT ggsn_name, unnest(range(a // 86400 + 1, b // 86400 + 1)) * 86400 AS c FROM o
      UNION SELECT ggsn_name, a FROM o),
n AS (SELECT d.ggsn_name, c, COUNT(*) AS level FROM d JOIN o ON d.ggsn_name = o.ggsn_name AND c BETWEEN a AND b GROUP BY ALL)
SELECT CAST(to_timestamp(c) AT TIME ZONE 'UTC' AS DATE) AS event_date, ggsn_name, level AS peak_transactions, to_timestamp(c) AS peak_time
FROM n QUALIFY row_number() OVER (PARTITION BY ggsn_name, c // 86400 ORDER BY level DESC, c) = 1
"""

FAILURE_AFTER_SUCCESS_SQL = r"""
WITH t AS (SELECT DISTINCT * EXCLUDE (ingest_time) FROM edr),
f AS (SELECT row_number() OVER () AS n, * FROM t WHERE regexp_full_match(http_reply_code, '[45][0-9][0-9]')),
s AS (SELECT * FROM t WHERE regexp_full_match(http_reply_code, '2[0-9][0-9]')),
j AS (SELECT f.n, s.edr_id AS success_edr_id, s.event_time AS success_time, s.ggsn_ip AS success_ggsn_ip
      FROM f JOIN s ON f.radius_user_name = s.radius_user_name AND s.event_time < f.event_time
                   AND s.event_time >= f.event_time - INTERVAL 10 MINUTE
      QUALIFY row_number() OVER (PARTITION BY f.n ORDER BY s.event_time DESC, s.edr_id DESC, s.ggsn_ip DESC NULLS LAST) = 1)
SELECT edr_id, event_time, radius_user_name, ggsn_ip, http_reply_code, success_edr_id, success_time, success_ggsn_ip
FROM f LEFT JOIN j USING (n)
"""
