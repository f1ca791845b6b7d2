"""Joins of the EDR facts with the two small dimensions.

The MIME lookup and the gateway map are dimension files of a few hundred rows that do
not grow with traffic. They are broadcast so the fact table is never shuffled for
the join, but only after their size has been checked: a dimension over the bound is
joined unhinted, and Spark's adaptive execution then picks a shuffle join (splitting
skewed keys) or a runtime broadcast on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens.functions import normalize_mime

# Largest dimension, in rows, that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The count runs over ``df.limit(max_rows + 1)``, so proving the bound never reads
    more than ``max_rows + 1`` rows, however large the input turns out to be.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when its row count is proven to be at most ``max_rows``."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def join_mime_lookup(
    edr: DataFrame,
    lookup: DataFrame,
    type_col: str = "mime_type",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join on ``edr[type_col] == lookup.mime``, adding ``category``.

    Every matching lookup row yields a row, so a key listed under two categories
    doubles the record and a repeated lookup row repeats it. NULL keys never match.
    """
    dim = lookup.select(F.col("mime").alias("_mime"), F.col("category"))
    dim = broadcast_if_bounded(dim, max_broadcast_rows)
    return edr.join(dim, F.col(type_col) == F.col("_mime"), "inner").drop("_mime")


def with_mime_type(edr: DataFrame, name: str = "mime_type") -> DataFrame:
    """Keep rows with a content type and add its normalised lookup key as ``name``."""
    return edr.where(F.col(S.CONTENT_TYPE).isNotNull()).withColumn(
        name, normalize_mime(S.CONTENT_TYPE)
    )


def join_gateway(
    edr: DataFrame,
    gateways: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join on exact ``ggsn_ip`` equality with the gateway map, adding ``ggsn_name``.

    ``ggsn_ip`` itself is dropped. An IP under two gateways yields a row for each, and
    an IP listed twice under one gateway yields two; NULL, padded or unlisted IPs drop.
    """
    dim = gateways.select(F.col(S.GGSN_NAME), F.col(S.GGSN_IP).alias("_ggsn_ip"))
    dim = broadcast_if_bounded(dim.where(F.col("_ggsn_ip").isNotNull()), max_broadcast_rows)
    return edr.join(dim, F.col(S.GGSN_IP) == F.col("_ggsn_ip"), "inner").drop(
        "_ggsn_ip", S.GGSN_IP
    )
