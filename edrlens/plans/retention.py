"""How many subscribers come back, from stored daily activity.

Each date is added once, from its own records only. Subscribers get a number when first seen, and
a date's activity is stored as bitmaps over these numbers, apart for each date of first use (the
cohort). Bitmaps add up exactly: any range of dates gives a distinct count without any record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens import sinks
from edrlens.functions import utc_date

SUBSCRIBERS, ACTIVITY = "subscribers", "subscriber_activity"


def add_date(edr: DataFrame, date: dt.date, database: str) -> None:
    """Store which subscribers were active on a UTC date, in two tables of ``database``.

    Dates are added in order; one before the last stored date is an error, since it could change
    when subscribers were first seen. A date stored already changes nothing, and one whose
    storing was stopped can be added again.
    """
    spark, subscribers, activity = edr.sparkSession, f"{database}.{SUBSCRIBERS}", f"{database}.{ACTIVITY}"
    start = int(dt.datetime(date.year, date.month, date.day, tzinfo=dt.timezone.utc).timestamp())
    of_date = (F.col(S.EVENT_TIME) >= F.timestamp_seconds(F.lit(start))) & (F.col(S.EVENT_TIME) < F.timestamp_seconds(F.lit(start + 86_400)))
    active = edr.where(of_date & F.col(S.SUBSCRIBER).isNotNull()).select(S.SUBSCRIBER).distinct()

    # Numbers have gaps between tasks but are dense within one, as bitmaps need them.
    first_seen = active.withColumns({"number": F.monotonically_increasing_id(), "cohort_date": F.lit(date)})
    sinks.create_table(first_seen, subscribers, ["cohort_date"])
    sinks.create_table(_bitmaps(first_seen, date), activity, ["event_date"])
    last = spark.table(activity).agg(F.max("event_date")).first()[0]
    if last is not None and last >= date:
        if spark.table(activity).where(F.col("event_date") == F.lit(date)).isEmpty():
            raise ValueError(f"{date} lies before {last}, which is stored already")
        return
    known = spark.table(subscribers).where(F.col("cohort_date") < F.lit(date))
    new = active.join(known, S.SUBSCRIBER, "left_anti").withColumns({"number": F.monotonically_increasing_id(), "cohort_date": F.lit(date)})
    sinks.overwrite_partitions(new, subscribers, ["cohort_date"], rebalance=False)
    numbered = active.join(spark.table(subscribers).where(F.col("cohort_date") <= F.lit(date)), S.SUBSCRIBER)
    sinks.overwrite_partitions(_bitmaps(numbered, date), activity, ["event_date"])


def _bitmaps(numbered: DataFrame, date: dt.date) -> DataFrame:
    return numbered.groupBy("cohort_date", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")
    ).withColumn("event_date", F.lit(date))


def distinct_subscribers(spark: SparkSession, database: str, first: dt.date, last: dt.date) -> int:
    """How many different subscribers were active from ``first`` to ``last``."""
    stored = spark.table(f"{database}.{ACTIVITY}").where(F.col("event_date").between(F.lit(first), F.lit(last)))
    merged = stored.groupBy("cohort_date", "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    return merged.agg(F.sum(F.bitmap_count("bitmap"))).first()[0] or 0


def subscriber_retention(activity: DataFrame) -> DataFrame:
    """Per cohort and days since its date: active subscribers, and their percentage of the cohort."""
    counts = activity.groupBy("cohort_date", F.date_diff("event_date", "cohort_date").alias("days_after")).agg(
        F.sum(F.bitmap_count("bitmap")).alias("subscribers")
    )
    sizes = counts.where("days_after = 0").select("cohort_date", F.col("subscribers").alias("_size"))
    return counts.join(sizes, "cohort_date").select("cohort_date", "days_after", "subscribers", (F.lit(100.0) * F.col("subscribers") / F.col("_size")).alias("percent"))


SUBSCRIBER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT radius_user_name, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM edr WHERE radius_user_name IS NOT NULL),
c AS (SELECT *, MIN(event_date) OVER (PARTITION BY radius_user_name) AS cohort_date FROM a),
n AS (SELECT cohort_date, CAST(event_date - cohort_date AS INTEGER) AS days_after, COUNT(*) AS subscribers FROM c GROUP BY ALL)
SELECT *, 100.0::DOUBLE * subscribers / MAX(subscribers) FILTER (days_after = 0) OVER (PARTITION BY cohort_date) AS percent FROM n
"""
