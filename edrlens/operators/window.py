"""Ranking and share-of-group window functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_by(keys: Sequence[str], measure: str) -> Column:
    """Dense rank by ``measure`` within ``keys``, largest first, NULL measures last.

    Equal measures share a rank and the next distinct value takes the next integer.
    """
    return F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.desc_nulls_last(measure)))


def percent_of_group(value: str, keys: Sequence[str]) -> Column:
    """``value`` over the sum of ``value`` in its ``keys`` partition, times 100, unrounded.

    NULL when the partition's sum is NULL or zero. Use it after aggregation, where a
    partition holds one row per member (a few categories or gateways), never raw rows.
    """
    group_sum = F.sum(value).over(Window.partitionBy(*keys))
    return F.try_divide(F.col(value), group_sum) * F.lit(100)


def with_percent_of_group(
    df: DataFrame, value: str, keys: Sequence[str], name: str = "percent_tonnage"
) -> DataFrame:
    """Add :func:`percent_of_group` as column ``name``."""
    return df.withColumn(name, percent_of_group(value, keys))


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal (a NULL hour is a group of its own)."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def dense_rank_in_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    name: str = "rank",
    buckets: int = 256,
) -> DataFrame:
    """Add the dense rank of ``measure`` within ``keys`` (largest first, NULL last) to ``df``.

    Gives the same ranks as :func:`dense_rank_by` without putting a whole group in one
    task, for groups that are few and huge (every subscriber of an hour). The distinct
    values of each group (equal values collapse first, so a value shared by many rows is
    one row) are cut into about ``buckets`` value ranges at approximate quantiles, NULL
    forming the lowest range. Each range is ranked on its own; its largest local rank is
    its number of distinct values, and the counts of the ranges above it are added.
    Only those per-range counts (``buckets`` rows per group) are ordered as a whole.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(measure).alias("_v")).distinct()
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = (
        values.where(F.col("_v").isNotNull())
        .groupBy(*keys)
        .agg(F.percentile_approx("_v", cuts, 10_000).alias("_cuts"))
    )
    bucket = F.when(F.col("_v").isNull(), F.lit(-1)).otherwise(
        F.size(F.filter(F.coalesce("_cuts", F.array()), lambda c: c < F.col("_v")))
    )
    bucketed = _join_on_keys(values, bounds, keys, "left").select(*keys, "_v", bucket.alias("_b"))
    local = bucketed.withColumn(
        "_local", F.dense_rank().over(Window.partitionBy(*keys, "_b").orderBy(F.desc("_v")))
    )
    per_bucket = local.groupBy(*keys, "_b").agg(F.max("_local").alias("_n"))
    above = Window.partitionBy(*keys).orderBy(F.desc("_b")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(
        *keys, "_b", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_offset")
    )
    ranked = _join_on_keys(local, offsets, [*keys, "_b"]).select(
        *keys, F.col("_v").alias(measure), (F.col("_offset") + F.col("_local")).alias("_rank")
    )
    with_rank = _join_on_keys(df, ranked, [*keys, measure], "left")
    return with_rank.withColumn(name, F.col("_rank").cast("int")).drop("_rank")
