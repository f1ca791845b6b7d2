"""What domains have to do with each other: those used together, and those that many ways lead to."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens.functions import url_domain
from edrlens.operators import broadcast_if_bounded
from edrlens.workspace import new_run_dir, shared_dir


def _visits(edr: DataFrame) -> DataFrame:
    """Subscriber, hour, time and domain of all records that have them."""
    known = edr.where(F.col(S.SUBSCRIBER).isNotNull() & F.col(S.EVENT_TIME).isNotNull())
    hour = F.floor(F.unix_micros(S.EVENT_TIME) / F.lit(3_600_000_000)).alias("_hour")
    return known.select(S.SUBSCRIBER, hour, S.EVENT_TIME, url_domain().alias(S.DOMAIN)).where(F.col(S.DOMAIN) != "")


def domain_baskets(edr: DataFrame, one_in: int = 200) -> DataFrame:
    """Sets of two or more domains that subscribers often use within the same hour.

    A basket holds the domains that one subscriber used in one UTC clock hour. A set is listed if at least one
    in ``one_in`` baskets contains it, with their number and percentage.
    """
    path = new_run_dir(edr.sparkSession, "domain-baskets")
    _visits(edr).groupBy(S.SUBSCRIBER, "_hour").agg(F.collect_set(S.DOMAIN).alias("items")).select("items").write.parquet(path)
    baskets = edr.sparkSession.read.parquet(path)
    total = baskets.count()
    # Half a basket less than the least number, so that rounding can't lose a set.
    support = max(math.ceil(total / one_in) - 0.5, 0.5) / max(total, 1)
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
    return found.where(F.size("items") > 1).select(
        F.sort_array("items").alias("domains"), F.col("freq").alias("baskets"), (F.lit(100.0) * F.col("freq") / F.lit(float(max(total, 1)))).alias("percent")
    )


def domain_moves(edr: DataFrame) -> DataFrame:
    """How often subscribers went from one domain to another: ``source``, ``target`` and ``moves``.

    A move is a subscriber's next record within the same UTC clock hour, if its domain differs. Hours
    are looked at by themselves, so a very busy subscriber is spread over tasks.
    """
    following = Window.partitionBy(S.SUBSCRIBER, "_hour").orderBy(S.EVENT_TIME, S.DOMAIN)
    steps = _visits(edr).select(F.col(S.DOMAIN).alias("source"), F.lead(S.DOMAIN).over(following).alias("target"))
    return steps.where(F.col("source") != F.col("target")).groupBy("source", "target").agg(F.count(F.lit(1)).alias("moves"))


def domain_importance(edr: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Domains by how likely subscribers arrive there: PageRank over their moves, weighted by number.

    Importances add up to 1. With the chance ``1 - damping``, and wherever no move leads on, a
    subscriber goes to any domain. Rounds end when the importances change by less than ``tolerance`` in all;
    each shrinks that change by ``damping`` at least, so they do end.
    """
    shared_dir(edr.sparkSession)
    moves = domain_moves(edr).checkpoint()
    leaving = moves.groupBy("source").agg(F.sum("moves").alias("_all"))
    links = moves.join(leaving, "source").select("source", "target", (F.col("moves") / F.col("_all")).alias("share")).checkpoint()
    domains = _visits(edr).select(S.DOMAIN).distinct().join(leaving.withColumnRenamed("source", S.DOMAIN), S.DOMAIN, "left")
    domains = domains.select(S.DOMAIN, F.col("_all").isNull().alias("_last")).checkpoint()
    count = domains.count()
    ranks = domains.withColumn("importance", F.lit(1.0 / max(count, 1)))
    change = 1.0
    while count and change >= tolerance:
        stranded = ranks.where("_last").agg(F.sum("importance")).first()[0] or 0.0
        known = broadcast_if_bounded(ranks.select(F.col(S.DOMAIN).alias("source"), "importance"))
        arriving = links.join(known, "source").groupBy(F.col("target").alias(S.DOMAIN)).agg(F.sum(F.col("share") * F.col("importance")).alias("_in"))
        base = (1 - damping + damping * stranded) / count
        updated = ranks.withColumnRenamed("importance", "_before").join(arriving, S.DOMAIN, "left").select(
            S.DOMAIN, "_last", "_before", (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("importance")
        ).checkpoint()
        change = updated.agg(F.sum(F.abs(F.col("importance") - F.col("_before")))).first()[0]
        ranks = updated.drop("_before")
    return ranks.select(S.DOMAIN, "importance")
