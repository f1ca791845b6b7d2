"""Connected components of gateways that share listed IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens.operators.components import connected_components


def gateway_overlap_components(rules: DataFrame, gateways: DataFrame) -> DataFrame:
    """Group gateways linked, directly or through others, by a shared listed IP.

    ``rules`` gives the nodes (every gateway, with or without rules) and ``gateways``
    the flattened ``(ggsn_name, ggsn_ip)`` listings. A gateway's component is named after
    its smallest member.
    """
    nodes = rules.where(F.col("prefix_name").isNotNull()).select(F.col("prefix_name").alias(S.GGSN_NAME)).distinct()
    linked = connected_components(gateways, S.GGSN_NAME, S.GGSN_IP)
    labels = nodes.join(linked, S.GGSN_NAME, "left").withColumn("component", F.coalesce("component", S.GGSN_NAME))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(S.GGSN_NAME, "component", "size")
