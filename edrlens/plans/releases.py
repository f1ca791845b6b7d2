"""Figures and records that leave the house: published daily bytes brought up to date, and anonymous exports."""

from __future__ import annotations

import datetime as dt
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens import sinks
from edrlens.functions import total_bytes, url_domain, utc_date
from edrlens.operators import broadcast_if_bounded, join_gateway
from edrlens.plans.reports import GATEWAY_MAP_SQL

LOADED, CHANGES = "loaded_transactions", "published_changes"


def restate_daily_load(edr: DataFrame, gateways: DataFrame, load_date: dt.date, database: str) -> None:
    """Add the records that arrived on ``load_date`` (UTC) to the published bytes per gateway and event date.

    Two tables of ``database`` hold the state. ``loaded_transactions`` has a digest of each
    transaction by event date, so that a copy delivered again adds nothing; only the event dates
    that a load touches are looked up. ``published_changes`` logs each figure that a load changed,
    before and after; the latest entry is the published figure (:func:`published_load`).

    Loads run in the order of their dates. Each one replaces its own partitions, so running it
    again, also after a stop, changes nothing.
    """
    spark, loaded, changes = edr.sparkSession, f"{database}.{LOADED}", f"{database}.{CHANGES}"
    start = int(dt.datetime(load_date.year, load_date.month, load_date.day, tzinfo=dt.timezone.utc).timestamp())
    since, until = (F.timestamp_seconds(F.lit(second)) for second in (start, start + 86_400))
    columns = [c for c in edr.columns if c != S.INGEST_TIME]
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    arrived = edr.where((F.col(S.INGEST_TIME) >= since) & (F.col(S.INGEST_TIME) < until)).select(
        F.md5(text).alias("digest"), S.GGSN_IP, F.coalesce(total_bytes(), F.lit(0)).alias(S.TOTAL), utc_date().alias("event_date")
    ).distinct()
    listed = arrived.select("digest", S.GGSN_IP, S.TOTAL, "event_date").withColumn("load_date", F.lit(load_date))
    sinks.create_table(listed, loaded, ["load_date", "event_date"])
    dates = [r.event_date for r in arrived.select("event_date").distinct().collect()]
    before = spark.table(loaded).where((F.col("load_date") < F.lit(load_date)) & F.col("event_date").isin(dates))
    sinks.overwrite_partitions(listed.join(before.select("digest"), "digest", "left_anti"), loaded, ["load_date", "event_date"])

    new = spark.table(loaded).where(F.col("load_date") == F.lit(load_date))
    added = join_gateway(new, gateways).groupBy("event_date", S.GGSN_NAME).agg(F.count(F.lit(1)).alias("records"), F.sum(S.TOTAL).alias("_added"))
    empty = added.select("event_date", S.GGSN_NAME, "records", F.col("_added").alias("tonnage_before"), F.col("_added").alias("tonnage_after"), F.lit(load_date).alias("load_date"))
    sinks.create_table(empty, changes, ["load_date"])
    published = spark.table(changes).where(F.col("load_date") < F.lit(load_date)).groupBy("event_date", S.GGSN_NAME).agg(
        F.max_by("tonnage_after", "load_date").alias("tonnage_before")
    )
    figures = added.join(published, ["event_date", S.GGSN_NAME], "left").select(
        "event_date", S.GGSN_NAME, "records", "tonnage_before", (F.coalesce("tonnage_before", F.lit(0)) + F.col("_added")).alias("tonnage_after"), F.lit(load_date).alias("load_date"),
    )
    sinks.overwrite_partitions(figures, changes, ["load_date"])


def published_load(changes: DataFrame) -> DataFrame:
    """The published bytes per event date and gateway, from the log of changes."""
    return changes.groupBy("event_date", S.GGSN_NAME).agg(F.max_by("tonnage_after", "load_date").alias(S.TONNAGE))


def anonymous_records(edr: DataFrame, secret: str, fewest: int = 5) -> DataFrame:
    """Every record without subscriber names, credentials or domains that fewer than ``fewest`` subscribers use.

    ``subscriber_key`` is a keyed hash (HMAC-SHA-256): equal names share a key, and without the
    ``secret`` nobody can work one out from a name. The secret only travels within the function
    that tasks run, so that it shows in no query plan or event log.
    """
    if not secret:
        raise ValueError("the secret must not be empty")

    @F.pandas_udf("string")
    def key(names: pd.Series) -> pd.Series:
        return names.map({n: hmac.new(secret.encode(), n.encode(), "sha256").hexdigest() for n in names.dropna().unique()})

    host = F.substring_index(F.substring_index(url_domain(), "?", 1), "@", -1)
    hour = F.timestamp_seconds(F.floor(F.unix_micros(S.EVENT_TIME) / F.lit(3_600_000_000)) * 3_600)
    rows = edr.select(S.SUBSCRIBER, hour.alias("event_hour"), F.nullif(host, F.lit("")).alias("_host"), S.DOWNLINK, S.UPLINK)
    # Distinct pairs first: a popular domain then has one row for each subscriber, and no task holds a set of them.
    users = rows.where(F.col("_host").isNotNull() & F.col(S.SUBSCRIBER).isNotNull()).select("_host", S.SUBSCRIBER).distinct()
    common = users.groupBy(F.col("_host").alias("_common")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= fewest).select("_common")
    return rows.join(broadcast_if_bounded(common), F.col("_host") == F.col("_common"), "left").select(
        key(S.SUBSCRIBER).alias("subscriber_key"), "event_hour", F.col("_common").alias(S.DOMAIN), S.DOWNLINK, S.UPLINK
    )


DAILY_LOAD_RESTATEMENT_SQL = f"""
WITH gw AS ({GATEWAY_MAP_SQL}),
t AS (SELECT * EXCLUDE (ingest_time), CAST(timezone('UTC', MIN(ingest_time)) AS DATE) AS load_date FROM edr GROUP BY ALL),
n AS (SELECT load_date, CAST(timezone('UTC', event_time) AS DATE) AS event_date, ggsn_name, COUNT(*) AS records,
             SUM(coalesce(transaction_downlink_bytes + transaction_uplink_bytes, 0)) AS added
      FROM t JOIN gw USING (ggsn_ip) GROUP BY ALL),
s AS (SELECT *, SUM(added) OVER (PARTITION BY event_date, ggsn_name ORDER BY load_date) AS after,
             row_number() OVER (PARTITION BY event_date, ggsn_name ORDER BY load_date) AS nth FROM n)
SELECT load_date, event_date, ggsn_name, records, CASE WHEN nth > 1 THEN CAST(after - added AS BIGINT) END AS tonnage_before,
       CAST(after AS BIGINT) AS tonnage_after
FROM s
"""
