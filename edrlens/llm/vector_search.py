"""Exact top-k search by inner product with a pivot-distance index.

Inner products become distances when every vector gets one more component that makes all of
them equally long: the nearest vector is then the one with the largest product. Each vector is
keyed by its nearest pivot and its distance from it. Sorted by that key, the vectors around a
pivot form rings. For a query at distance d from the pivot, no vector of a ring from r1 to r2
can be nearer than d - r2 or r1 - d (triangle inequality). Rings are visited in the order of that
bound, and the search stops when no other ring can hold a better vector than those found.

Queries and rings meet in blocks. Equal vectors have equal scores, so of each only the ids that
can reach a result are kept, however often it repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrlens.workspace import new_run_dir


def whole_vectors(embeddings: DataFrame, scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``, whose components are floor(scale * x).

    Vectors that are NULL or have a NULL or non-finite component are left out.
    """
    values = F.transform(F.col(f"`{embedding}`"), lambda x: x.cast("double"))
    usable = F.forall("values", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    found = embeddings.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), values.alias("values")).where(usable)
    return found.select("vec_id", F.transform("values", lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def _matrix(vectors, width: int) -> np.ndarray:
    """Rows of the vectors; missing components of shorter ones count as 0."""
    lengths = np.asarray(vectors.value_lengths(), np.int64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width)[None, :] < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    square = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)[None, :] - 2 * left @ right.T
    return np.sqrt(np.maximum(square, 0))


def _level(matrix: np.ndarray, radius: float) -> np.ndarray:
    """The vectors with a component added that gives each the length ``radius``."""
    return np.c_[matrix, np.sqrt(np.maximum(radius**2 - (matrix**2).sum(axis=1), 0))]


def _search(queries: dict, rings: list[dict], pivots: np.ndarray, radius: float, k: int) -> tuple:
    """The best ``k`` vectors of some rings for each query of a block, as (query, vec_id, score)."""
    ids, points, least = queries["ids"], queries["points"], queries["least"].copy()
    # Queries end in 0, so their inner products with levelled vectors stay the same.
    away = _distances(np.c_[points, np.zeros(len(points))], pivots)
    length = np.sqrt((points**2).sum(axis=1))
    at = np.array([r["pivot"] for r in rings])
    inner, outer = np.array([r["inner"] for r in rings]), np.array([r["outer"] for r in rings])
    bound = np.maximum(np.maximum(away[:, at] - outer, inner - away[:, at]), 0)
    highest = (length[:, None] ** 2 + radius**2 - bound**2) / 2
    highest += 1e-6 * (1 + radius**2 + length[:, None] ** 2)  # rounding must not hide a tie
    order = np.argsort(-highest, axis=1)
    tops = np.full((len(ids), k), -np.inf)
    found = []
    for step in range(len(rings)):
        chosen = order[:, step]
        open_ = highest[np.arange(len(ids)), chosen] >= least
        if not open_.any():
            break
        for ring in np.unique(chosen[open_]).tolist():
            rows = np.flatnonzero(open_ & (chosen == ring))
            scores = points[rows] @ rings[ring]["matrix"].T
            scores[ids[rows][:, None] == rings[ring]["ids"][None, :]] = -np.inf
            row, column = np.nonzero((scores >= least[rows][:, None]) & (scores > -np.inf))
            found.append((ids[rows][row], rings[ring]["ids"][column], scores[row, column]))
            joined = np.c_[tops[rows], scores]
            tops[rows] = np.partition(joined, joined.shape[1] - k, axis=1)[:, -k:]
            least[rows] = np.maximum(least[rows], tops[rows].min(axis=1))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    query, vec, score = (np.concatenate(x) for x in zip(*found, strict=True))
    best = np.lexsort((vec, -score, query))
    query, vec, score = query[best], vec[best], score[best]
    first = np.flatnonzero(np.r_[True, query[1:] != query[:-1]])[: len(query)]
    rank = np.arange(len(query)) - np.repeat(first, np.diff(np.r_[first, len(query)]))
    return query[rank < k], vec[rank < k], score[rank < k]


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 64, ring: int = 512, shard_rings: int = 32, query_block: int = 2048,
    queries_at_once: int = 1 << 16,
) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``vector`` (doubles that hold whole numbers, so scores are
    exact up to 2**53). A query does not find its own id. Ties go to the smaller ``vec_id``. A
    query with fewer than ``k`` others gets all of them. Rows with a NULL ``vec_id`` or vector
    take no part, and a query row that comes twice counts once. Empty tables give no rows.
    """
    spark, result = vectors.sparkSession, "query_id long, vec_id long, score double"
    vectors = vectors.dropna(subset=["vec_id", "vector"])
    queries = queries.dropna(subset=["vec_id", "vector"]).dropDuplicates(["vec_id", "vector"])
    # Of equal vectors a result can hold the k + 1 smallest ids, one of them the query's own, and k rows of each.
    same, again = Window.partitionBy("vector").orderBy("vec_id"), Window.partitionBy("vector", "vec_id").orderBy("vec_id")
    kept_path, index_path = new_run_dir(spark, "vectors"), new_run_dir(spark, "vector-index")
    first_ids = vectors.withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1)
    first_ids.withColumn("copy", F.row_number().over(again)).where(F.col("copy") <= k).drop("copy").write.parquet(kept_path)
    kept = spark.read.parquet(kept_path)
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    facts = kept.agg(F.max(square).alias("square"), F.max(F.size("vector")).alias("width")).first()
    width = max(facts.width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    radius = float(np.sqrt(facts.square or 0.0))
    chosen = kept.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    pivot_ids = np.array([r.vec_id for r in chosen], np.int64)
    centres = np.zeros((len(chosen), width))
    for row, values in zip(centres, chosen, strict=True):
        row[: len(values.vector)] = values.vector
    levelled = _level(centres, radius)

    def key(batches):
        for batch in batches:
            away = _distances(_level(_matrix(batch.column(1), width), radius), levelled)
            nearest = away.argmin(axis=1)
            made = [pa.array(nearest), pa.array(away[np.arange(len(nearest)), nearest])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=["vec_id", "vector", "pivot", "distance"])

    def cut(batches):
        """Rings of up to ``ring`` vectors of one pivot, in order; some of them make a shard."""
        task, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            pivot, distance = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            edges = np.r_[0, np.flatnonzero(pivot[1:] != pivot[:-1]) + 1, len(pivot)]
            for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                for a in range(low, high, ring):
                    b = min(a + ring, high)
                    yield pa.RecordBatch.from_pylist([{
                        "shard": (task << 32) + made // shard_rings, "pivot": int(pivot[a]), "inner": float(distance[a]), "outer": float(distance[b - 1]),
                        "ids": batch.column(0)[a:b].to_numpy().tobytes(), "matrix": _matrix(batch.column(1)[a:b], width).tobytes(),
                    }], _RING)
                    made += 1

    keyed = kept.select("vec_id", "vector").mapInArrow(key, "vec_id long, vector array<double>, pivot long, distance double")
    ordered = keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    ordered.mapInArrow(cut, "shard long, pivot long, inner double, outer double, ids binary, matrix binary").write.parquet(index_path)
    index = spark.read.parquet(index_path)

    def pack(batches):
        """Blocks of queries, each with the score that its result must reach.

        Pivots are vectors of the table, so the k-th best of them is such a score.
        """
        for batch in batches:
            for a in range(0, batch.num_rows, query_block):
                part = batch.slice(a, query_block)
                ids, points = part.column(0).to_numpy(), _matrix(part.column(1), width)
                scores = np.where(ids[:, None] == pivot_ids[None, :], -np.inf, points @ centres.T)
                least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)
                yield pa.RecordBatch.from_pylist([{"block": int(ids[0]), "query_ids": ids.tobytes(), "points": points.tobytes(), "least": least.tobytes()}], _QUERIES)

    blocks = queries.select("vec_id", "vector").mapInArrow(pack, "block long, query_ids binary, points binary, least binary")
    # The query set against all rows: each part of the queries meets each shard of the index once.
    parts = -(-queries.count() // queries_at_once)
    meetings = blocks.withColumn("part", F.pmod(F.hash("block"), F.lit(max(parts, 1)))).crossJoin(index.select(F.col("shard").alias("meets")).distinct())
    shards = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        rings = [r | {"ids": np.frombuffer(r["ids"], np.int64), "matrix": np.frombuffer(r["matrix"]).reshape(-1, width)} for r in right.to_pylist()]
        out = [[], [], []]
        for row in left.to_pylist() if rings else ():
            ids = np.frombuffer(row["query_ids"], np.int64)
            block = {"ids": ids, "points": np.frombuffer(row["points"]).reshape(len(ids), width), "least": np.frombuffer(row["least"])}
            for column, values in zip(out, _search(block, rings, levelled, radius, k), strict=True):
                column.append(values)
        columns = [np.concatenate(c) if c else np.zeros(0, t) for c, t in zip(out, (np.int64, np.int64, float), strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = meetings.groupBy("part", "meets").cogroup(shards.groupBy("part", "shard")).applyInArrow(meet, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")
    )


_RING = pa.schema([
    ("shard", pa.int64()), ("pivot", pa.int64()), ("inner", pa.float64()), ("outer", pa.float64()), ("ids", pa.binary()), ("matrix", pa.binary())
])
_QUERIES = pa.schema([("block", pa.int64()), ("query_ids", pa.binary()), ("points", pa.binary()), ("least", pa.binary())])
