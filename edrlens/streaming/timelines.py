"""Streams that follow what each subscriber does over time: sessions, and failures that a retry mended.

Both write a row once it is final. That needs a watermark: ``lateness`` says how long after its
event time a record may still arrive. Later ones are dropped, and state is kept for no longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edrlens import schemas as S
from edrlens.functions import is_successful_reply, total_bytes, utc_date


def _append(rows: DataFrame, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append final rows to ``table``; the file sink's log makes each micro-batch count once."""
    writer = rows.writeStream.format("parquet").partitionBy("event_date").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"})).toTable(table)


def subscriber_sessions(
    stream: DataFrame, table: str, checkpoint: str, lateness: str = "12 hours", silence_minutes: int = 30, available_now: bool = True
) -> StreamingQuery:
    """Append each subscriber's sessions to ``table`` as they close: time span, records and bytes.

    A session closes once no record can arrive any more that would extend it. Records more than
    ``silence_minutes`` apart are in different sessions. Records without a subscriber are left out. State is one row
    for each open session, however many records it has. The table is partitioned by the UTC date of the session's start.
    """
    rows = stream.where(F.col(S.SUBSCRIBER).isNotNull()).select(S.SUBSCRIBER, S.EVENT_TIME, total_bytes().alias(S.TOTAL))
    session = F.session_window(S.EVENT_TIME, f"{silence_minutes} minutes")
    closed = rows.withWatermark(S.EVENT_TIME, lateness).groupBy(S.SUBSCRIBER, session).agg(
        F.min(S.EVENT_TIME).alias("session_start"), F.max(S.EVENT_TIME).alias("session_end"),
        F.count(F.lit(1)).alias("records"), F.sum(S.TOTAL).alias(S.TONNAGE),
    ).drop("session_window")
    return _append(closed.withColumn("event_date", utc_date("session_start")), table, checkpoint, available_now)


def mended_failures(
    stream: DataFrame, table: str, checkpoint: str, lateness: str = "12 hours", within: str = "5 minutes", available_now: bool = True
) -> StreamingQuery:
    """Append each failed record that the same subscriber's success for the same URL followed ``within`` that time.

    Failed are replies 400 to 599, successful ones 200 to 299. Each failed record is written
    once, however many successes follow. Records without a subscriber or URL never match. State
    holds failures and the digests of successes that can still meet. The table is partitioned by
    the UTC date of the failure.
    """
    timed = stream.where(F.col(S.SUBSCRIBER).isNotNull() & F.col(S.URL).isNotNull()).withWatermark(S.EVENT_TIME, lateness)
    failed = timed.where(F.col(S.REPLY_CODE).rlike(r"\A[45][0-9][0-9]\z")).select(
        S.EDR_ID, S.EVENT_TIME, S.SUBSCRIBER, S.URL, S.REPLY_CODE, F.md5(S.URL).alias("_url")
    )
    successful = timed.where(is_successful_reply()).select(
        F.col(S.EVENT_TIME).alias("_time"), F.col(S.SUBSCRIBER).alias("_by"), F.md5(S.URL).alias("_same_url")
    )
    followed = F.expr(f"_time > {S.EVENT_TIME} AND _time <= {S.EVENT_TIME} + INTERVAL {within}")
    mended = failed.join(successful, (F.col(S.SUBSCRIBER) == F.col("_by")) & (F.col("_url") == F.col("_same_url")) & followed, "left_semi")
    return _append(mended.drop("_url").withColumn("event_date", utc_date(S.EVENT_TIME)), table, checkpoint, available_now)


MENDED_FAILURES_SQL = r"""
SELECT edr_id, event_time, radius_user_name, http_url, http_reply_code
FROM edr f WHERE regexp_full_match(http_reply_code, '[45][0-9][0-9]')
  AND EXISTS (SELECT 1 FROM edr s WHERE s.radius_user_name = f.radius_user_name AND s.http_url = f.http_url
              AND regexp_full_match(s.http_reply_code, '2[0-9][0-9]')
              AND s.event_time > f.event_time AND s.event_time <= f.event_time + INTERVAL 5 MINUTE)
"""
