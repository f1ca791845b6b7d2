"""Grouped aggregations and record deduplication.

All of them are plain ``groupBy().agg()`` calls, so Spark plans a partial (map-side)
aggregation before the shuffle: a subscriber or domain that holds a large share of
the rows is combined inside each task and crosses the network as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edrlens import schemas as S


def sum_by(df: DataFrame, keys: Sequence[str | Column], columns: Sequence[str]) -> DataFrame:
    """Sum each of ``columns`` per group, naming the results ``sum_<column>``.

    A sum ignores NULLs and is NULL when every value of the group is NULL.
    """
    if not columns:
        raise ValueError("sum_by needs at least one column to sum")
    return df.groupBy(*keys).agg(*[F.sum(c).alias(f"sum_{c}") for c in columns])


def tonnage_by(df: DataFrame, keys: Sequence[str | Column], total: str = S.TOTAL) -> DataFrame:
    """Per group, the sum of the per-row total bytes as ``tonnage`` (NULL if all are NULL)."""
    return df.groupBy(*keys).agg(F.sum(total).alias(S.TONNAGE))


def tonnage_and_hits_by(
    df: DataFrame, keys: Sequence[str | Column], total: str = S.TOTAL
) -> DataFrame:
    """Per group, ``tonnage`` plus ``url_hits_count``, the number of rows in the group."""
    return df.groupBy(*keys).agg(
        F.sum(total).alias(S.TONNAGE), F.count(F.lit(1)).alias(S.HITS)
    )


def records_and_tonnage_by(
    df: DataFrame, keys: Sequence[str | Column], total: str = S.TOTAL
) -> DataFrame:
    """Per group, ``records`` (row count) and ``tonnage``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"), F.sum(total).alias(S.TONNAGE)
    )


def collect_members(member: str | Column) -> Column:
    """Aggregate: the group's distinct non-NULL members as an ascending array."""
    return F.sort_array(F.collect_set(member))


def distinct_records(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Keep the identity columns only, and one row for each distinct tuple of them.

    The identity is explicit on purpose: carrying one more column into the
    deduplication would change which rows count as equal.
    """
    return df.select(*identity).distinct()
