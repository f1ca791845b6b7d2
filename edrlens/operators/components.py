"""Connected components of nodes that share groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edrlens import workspace


def connected_components(memberships: DataFrame, node: str, group: str, component: str = "component") -> DataFrame:
    """Label every node with the smallest node that it reaches through shared groups.

    ``memberships`` has a row for each node of each group; nodes and groups may repeat, rows
    with a NULL in either take no part. No pairs of nodes are formed, so a group costs one row
    per member. In each round all nodes get a new random order, and each is merged into the first
    one among those that it shares a group with. Groups whose nodes are all merged drop out, so
    each round has fewer rows than the one before, and most components are done after the first.
    The number of rounds grows with the logarithm of the longest chain. Each is checkpointed.
    """
    workspace.shared_dir(memberships.sparkSession)
    left = memberships.select(F.col(node).alias("_node"), F.col(group).alias("_group")).dropna().distinct().checkpoint()
    labels = left.select("_node").distinct()
    if isinstance(left.schema["_node"].dataType, T.IntegralType):
        labels = labels.withColumn("_label", F.col("_node").cast("long"))
        left = left.select(F.col("_node").cast("long").alias("_label"), "_group")
    else:
        labels = labels.withColumn("_label", F.monotonically_increasing_id()).checkpoint()
        left = left.join(labels, "_node").select("_label", "_group").checkpoint()
    turn = 0
    while True:
        # With a fixed seed, the hash of one 64-bit number is a permutation, so new labels never clash.
        place = F.xxhash64(F.lit(turn), "_label")
        first = left.groupBy("_group").agg(F.min(place).alias("_first"), F.max(place).alias("_last")).where("_first < _last")
        merged = left.join(first, "_group").groupBy("_label").agg(F.min("_first").alias("_into"))
        joined = left.join(merged, "_label").select("_label", "_group", "_into").checkpoint()
        if joined.isEmpty():
            break
        left = joined.select(F.col("_into").alias("_label"), "_group").distinct()
        labels = labels.join(joined.select("_label", "_into").distinct(), "_label", "left").select(
            "_node", F.coalesce("_into", place).alias("_label")
        )
        turn += 1
        if turn % 2 == 0:
            labels = labels.checkpoint()  # keeps the plan short
    names = labels.groupBy("_label").agg(F.min("_node").alias("_least"))
    return labels.join(names, "_label").select(F.col("_node").alias(node), F.col("_least").alias(component)).checkpoint()
