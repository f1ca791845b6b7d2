"""Approximate summaries: distinct counts, quantiles and heavy hitters.

Each keeps a bounded-size sketch per group (HyperLogLog++ registers, a quantile
summary, a capped candidate list), merged across tasks, so a group with billions of
rows costs the same memory as a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens.functions import total_bytes, url_domain
from edrlens.operators import join_gateway, tonnage_by
from edrlens.workspace import shared_dir

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.02
# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_subscribers_per_domain(edr: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per hour and URL domain, an estimate of the distinct non-NULL subscribers."""
    rows = edr.where(F.col(S.URL).isNotNull()).select(
        S.HOUR, url_domain(S.URL).alias(S.DOMAIN), S.SUBSCRIBER
    )
    return rows.groupBy(S.HOUR, S.DOMAIN).agg(
        F.approx_count_distinct(S.SUBSCRIBER, rsd).alias("subscribers")
    )


def approx_bytes_quantiles_per_gateway(
    edr: DataFrame, gateways: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per hour and gateway, approximate median and 95th percentile of per-record bytes.

    Both are values present in the group; records with a NULL direction are left out.
    """
    rows = edr.select(S.HOUR, S.GGSN_IP, total_bytes().alias(S.TOTAL)).where(
        F.col(S.TOTAL).isNotNull()
    )
    joined = join_gateway(rows, gateways)
    q = F.percentile_approx(S.TOTAL, [0.5, 0.95], accuracy)
    return (
        joined.groupBy(S.HOUR, S.GGSN_NAME)
        .agg(q.alias("_q"))
        .select(
            S.HOUR,
            S.GGSN_NAME,
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p95"),
        )
    )


def approx_heavy_subscribers(edr: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Per hour, the subscribers carrying at least ``threshold`` of the hour's bytes.

    Per-subscriber bytes are summed with partial aggregation (each task combines its
    rows of a hot subscriber before the shuffle), so the estimate is the exact sum at
    the cost of one aggregation. The sums are stored once, and the hour totals are taken from
    them. Hours whose bytes are NULL or zero give no rows.
    """
    rows = edr.where(F.col(S.HOUR).isNotNull()).select(S.HOUR, S.SUBSCRIBER, total_bytes().alias(S.TOTAL))
    shared_dir(edr.sparkSession)
    per_sub = tonnage_by(rows, [S.HOUR, S.SUBSCRIBER]).checkpoint()
    per_hour = per_sub.groupBy(S.HOUR).agg(F.sum(S.TONNAGE).alias("_hour_bytes"))
    joined = per_sub.join(per_hour.where(F.col("_hour_bytes") > 0), S.HOUR)
    heavy = joined.where(
        F.col(S.SUBSCRIBER).isNotNull() & (F.col(S.TONNAGE) >= F.col("_hour_bytes") * F.lit(threshold))
    )
    return heavy.select(S.HOUR, S.SUBSCRIBER, F.col(S.TONNAGE).alias("estimated_tonnage"))
