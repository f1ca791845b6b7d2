"""Top-N member sets per group, ties included.

A member qualifies when its dense rank by a measure is at most N, so ties can make a
set larger than N; a NULL measure ranks last but can still qualify. A NULL member
takes a rank but is left out of the set, which is sorted ascending.

Three plans are offered for ranking by several measures:

* :func:`top_n_members` ranks one measure. The filter sits directly on the rank, so
  Spark inserts a ``WindowGroupLimit`` on both sides of the shuffle: each task keeps
  only its own top N per group before anything moves. Use it where groups are few and
  huge (all subscribers of an hour), then combine the measures with
  :func:`join_rankings`.
* :func:`top_n_members_stacked` ranks several measures of few, huge groups at once:
  the measures are stacked into rows, so one window (with its per-task
  ``WindowGroupLimit``) ranks them all and one aggregation gathers the sets. The input
  is aggregated and shuffled once, with no join between rankings.
* :func:`top_n_members_fused` ranks every measure in one pass over one shuffle and
  gathers all sets in one aggregation, with no join. Use it where groups are many and
  small (the categories of one subscriber-minute).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrlens.operators.aggregate import collect_members
from edrlens.operators.window import dense_rank_by


def top_n_members(
    df: DataFrame,
    keys: Sequence[str],
    member: str,
    measure: str,
    n: int,
    name: str | None = None,
) -> DataFrame:
    """Per ``keys``, the set of ``member`` values whose dense rank by ``measure`` is <= ``n``.

    The result has the key columns and one array column, ``max_<measure>`` by default.
    """
    name = name or f"max_{measure}"
    ranked = df.select(*keys, member, dense_rank_by(keys, measure).alias("_rank")).where(
        F.col("_rank") <= n
    )
    return ranked.groupBy(*keys).agg(collect_members(member).alias(name))


def join_rankings(rankings: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Put rankings of the same groups side by side with inner joins on ``keys``.

    Every ranking comes out of a ``groupBy(keys)``, so all inputs are already
    partitioned on the keys and the joins add no shuffle. NULL keys never match and
    are dropped.
    """
    return reduce(lambda left, right: left.join(right, list(keys), "inner"), rankings)


def top_n_members_stacked(
    df: DataFrame,
    keys: Sequence[str],
    member: str,
    measures: Sequence[str],
    n: int,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Per ``keys``, one top-``n`` member set for each measure, ranked in one window.

    Each input row becomes one row per measure, tagged with the measure's position; the
    dense rank runs per key and measure with the filter directly on it, so every task
    keeps only its own top rows per group before the shuffle. Groups with a NULL key are
    kept; filter them beforehand if they are not wanted.
    """
    names = list(names or [f"max_{m}" for m in measures])
    tagged = F.explode(
        F.array(*[F.struct(F.lit(i).alias("_m"), F.col(m).alias("_v")) for i, m in enumerate(measures)])
    )
    stacked = df.select(*keys, member, tagged.alias("_s")).select(
        *keys, member, F.col("_s._m").alias("_m"), F.col("_s._v").alias("_v")
    )
    ranked = stacked.select(
        *keys, member, "_m", dense_rank_by([*keys, "_m"], "_v").alias("_rank")
    ).where(F.col("_rank") <= n)
    sets = [
        collect_members(F.when(F.col("_m") == i, F.col(member))).alias(name)
        for i, name in enumerate(names)
    ]
    return ranked.groupBy(*keys).agg(*sets)


def top_n_members_fused(
    df: DataFrame,
    keys: Sequence[str],
    member: str,
    measures: Sequence[str],
    n: int,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Per ``keys``, one top-``n`` member set for each measure, in a single aggregation.

    Gives the same sets as :func:`top_n_members` per measure followed by
    :func:`join_rankings`, except that groups with a NULL key are kept; filter them
    beforehand when the joined form's behaviour is wanted.
    """
    names = list(names or [f"max_{m}" for m in measures])
    ranks = [dense_rank_by(keys, m).alias(f"_rank_{i}") for i, m in enumerate(measures)]
    ranked = df.select(*keys, member, *ranks)
    sets = [
        collect_members(F.when(F.col(f"_rank_{i}") <= n, F.col(member))).alias(name)
        for i, name in enumerate(names)
    ]
    return ranked.groupBy(*keys).agg(*sets)
