"""Count what is open at the same time, by a sweep over starts and ends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR, _DAY = 3_600, 86_400


def peak_open_per_day(changes: DataFrame, keys: Sequence[str], second: str = "second", change: str = "change") -> DataFrame:
    """Per key and UTC date, the highest level (``peak``) and the first second that has it (``peak_second``).

    ``changes`` says by how much the number of open things changes at the start of a second (of
    Unix time): +1 where one opens, -1 behind the last second of one. Dates on which nothing is
    open have no row; those without any change keep the level of the date before.

    Changes are summed per second first. A task sums up one hour of one key, and what is open at
    its start comes from the totals of the hours before, so no task sorts the whole history of a key.
    """
    keys = list(keys)
    # The level at midnight counts for the new date, so each date starts with a change, if only by 0.
    midnight = F.col(second) - F.pmod(F.col(second), F.lit(_DAY))
    dated = changes.select(*keys, F.explode(F.array(F.struct(F.col(second).alias("_at"), F.col(change).cast("long").alias("_by")),
                                                    F.struct(midnight.alias("_at"), F.lit(0).cast("long").alias("_by")))).alias("_c"))
    seconds = dated.groupBy(*keys, F.col("_c._at").alias("_at")).agg(F.sum("_c._by").alias("_by"))
    hour = F.floor(F.col("_at") / _HOUR).alias("_hour")
    so_far = Window.partitionBy(*keys, "_hour").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    within = seconds.select(*keys, hour, "_at", "_by").withColumn("_level", F.sum("_by").over(so_far))
    # Of equally high levels the earliest counts, whatever the hour began with.
    hours = within.groupBy(*keys, "_hour").agg(F.sum("_by").alias("_by"), F.max(F.struct("_level", (-F.col("_at")).alias("_before"))).alias("_top"))
    in_order = Window.partitionBy(*keys).orderBy("_hour")
    hours = hours.select(
        *keys, "_hour", "_top", F.sum("_by").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("_after"), "_by", F.lead("_hour").over(in_order).alias("_next"),
    )
    day = F.floor(F.col("_hour") / 24).alias("_day")
    busy = hours.select(*keys, day, (F.col("_top._level") + F.col("_after") - F.col("_by")).alias("_level"), F.col("_top._before").alias("_before"))
    quiet_days = F.sequence(day + 1, F.floor(F.col("_next") / 24) - 1)
    quiet = hours.where((F.col("_after") > 0) & (F.floor(F.col("_next") / 24) > day + 1)).select(*keys, F.explode(quiet_days).alias("_day"), F.col("_after").alias("_level"))
    levels = busy.unionByName(quiet.withColumn("_before", -F.col("_day") * _DAY)).where("_level > 0")
    return levels.groupBy(*keys, "_day").agg(F.max(F.struct("_level", "_before")).alias("_top")).select(
        F.date_from_unix_date(F.col("_day").cast("int")).alias("event_date"), *keys,
        F.col("_top._level").alias("peak"), (-F.col("_top._before")).alias("peak_second"),
    )
