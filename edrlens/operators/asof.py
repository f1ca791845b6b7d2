"""Join each row with the latest earlier one, within a time limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest_before(
    rows: DataFrame, earlier: DataFrame, by: str, time: str, within_seconds: int, values: Sequence[str], name: str = "latest"
) -> DataFrame:
    """``rows`` with ``name``: the values of the latest row of ``earlier`` that has the same ``by``.

    It lies before the row's own ``time``, by more than 0 and at most ``within_seconds``. Of
    several at that time the one with the largest ``values`` counts, NULL lowest. ``name`` is a
    struct of ``time`` and ``values``; it is NULL where there is no such row, or where ``by`` is.
    Every row of ``rows`` stays, once.

    Time is cut into buckets as long as the limit, and rows look no further than their own and
    the one before. So even a key with very many rows is spread over tasks by time.
    """
    micros, length = F.unix_micros(time), within_seconds * 1_000_000
    bucket = F.floor(micros / F.lit(length))
    known = F.struct(F.col(time), *(F.col(v) for v in values))
    # Of rows at the same time only one can win, so the others go before the shuffle.
    best = earlier.where(F.col(by).isNotNull() & F.col(time).isNotNull()).groupBy(F.col(by).alias("_by"), micros.alias("_at")).agg(F.max(known).alias("_known"))
    own = F.floor(F.col("_at") / F.lit(length))
    offered = best.select("_by", "_at", F.explode(F.array(own, own + 1)).alias("_bucket"), "_known", F.lit(None).cast(rows.schema).alias("_row"))
    usable = F.col(by).isNotNull() & F.col(time).isNotNull()
    whole = F.struct(*(F.col(c) for c in rows.columns)).alias("_row")
    asked = rows.where(usable).select(F.col(by).alias("_by"), micros.alias("_at"), bucket.alias("_bucket"), F.lit(None).cast(best.schema["_known"].dataType).alias("_known"), whole)
    before = Window.partitionBy("_by", "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.col("_known").isNotNull(), F.struct("_at", "_known"))).over(before)
    found = offered.union(asked).withColumn("_latest", latest).where("_row is not null")
    recent = F.when(F.col("_latest._at") >= F.col("_at") - length, F.col("_latest._known"))
    others = rows.where(~usable).select("*", F.lit(None).cast(best.schema["_known"].dataType).alias(name))
    return found.select("_row.*", recent.alias(name)).union(others)
