"""Rank documents for many queries at once, with an index stratified by document length.

How much a term adds to a document's score depends on how often it occurs there and on how long
the document is. The index groups documents by the length normaliser m into strata, so within
one stratum the occurrences tf alone decide: the impact of a term is computed once for each tf,
not once for each document. A large stratum is cut into parts of bounded size.

The largest tf of each term bounds what any document of a part can score. Each query first
visits the parts with the highest bounds. The scores found there are a threshold: only parts
whose bound reaches it are visited after that. All other documents can't be among the best.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edrlens.llm import text_arrays
from edrlens.llm.columns import map_texts
from edrlens.workspace import new_run_dir

_LAST = (1 << 63) - 1


class Queries(NamedTuple):
    """Queries by term: those that hold term t are ``query[starts[t]:starts[t + 1]]``, ``repeats`` times each."""

    terms: np.ndarray
    starts: np.ndarray
    query: np.ndarray
    repeats: np.ndarray
    count: int


def _by_term(texts: list[str]) -> Queries:
    words = text_arrays.find_words(*text_arrays.utf8_column(pa.array(texts, pa.large_string())))
    terms, number = np.unique(words.hash, return_inverse=True)
    pairs, repeats = np.unique(number.astype(np.int64) * len(texts) + words.row, return_counts=True)
    starts = np.searchsorted(pairs, np.arange(len(terms) + 1) * len(texts))
    return Queries(terms, starts, pairs % max(len(texts), 1), repeats, len(texts))


def _groups(rows: Iterable[tuple[object, str]], most_rows: int, most_bytes: int) -> Iterator[list[tuple[object, str]]]:
    group, size = [], 0
    for item, text in rows:
        if group and (len(group) == most_rows or size + len(text) > most_bytes):
            yield group
            group, size = [], 0
        group.append((item, text))
        size += len(text)
    if group:
        yield group


def _count_terms(terms: np.ndarray):
    """For each text, its number of terms and how often it holds each of ``terms``, by their place."""

    def count(texts: pa.Array) -> dict:
        words = text_arrays.find_words(*text_arrays.utf8_column(texts))
        at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
        wanted = terms[at] == words.hash
        found, tf = np.unique(words.row[wanted] * len(terms) + at[wanted], return_counts=True)
        ends = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * len(terms)).astype(np.int32))
        return {
            "n": np.bincount(words.row, minlength=len(texts)),
            "terms": pa.ListArray.from_arrays(ends, pa.array((found % len(terms)).astype(np.int32))),
            "tfs": pa.ListArray.from_arrays(ends, pa.array(tf.astype(np.int32))),
        }

    return count


_POSTINGS = "m long, part long, docs array<long>, terms array<int>, tfs array<int>, impacts array<long>, ends array<int>, places array<int>"


def _post(table: pa.Table) -> pa.Table:
    """The postings of one part: for each term and tf its impact, and the places of documents in ``docs``."""
    order = np.argsort(table.column("doc").to_numpy(), kind="stable")
    table = table.take(pa.array(order)).combine_chunks()
    terms, tfs = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("terms", "tfs"))
    place = np.repeat(np.arange(len(table)), table.column("terms").combine_chunks().value_lengths().to_numpy())
    order = np.lexsort((place, tfs, terms))
    terms, tfs, place = terms[order], tfs[order].astype(np.int64), place[order].astype(np.int32)
    first = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (tfs[1:] != tfs[:-1])])[: len(terms)]
    m = table.column("m")[0].as_py()
    row = {
        "m": m, "part": table.column("part")[0].as_py(), "docs": table.column("doc").to_numpy(), "terms": terms[first], "tfs": tfs[first].astype(np.int32),
        "impacts": 10**9 * tfs[first] // (1000 * tfs[first] + 12 * m), "ends": np.r_[first[1:], len(terms)][: len(first)].astype(np.int32), "places": place,
    }
    return pa.table({name: pa.array([value]) for name, value in row.items()})


def _bounds(terms: np.ndarray, impacts: np.ndarray, queries: Queries, weights: np.ndarray) -> np.ndarray:
    """The most that each query can score in a part."""
    last = np.flatnonzero(np.r_[terms[1:] != terms[:-1], True])[: len(terms)]
    top, most = terms[last], weights[terms[last]] * impacts[last]
    counts = queries.starts[top + 1] - queries.starts[top]
    at = np.repeat(queries.starts[top] - np.r_[0, np.cumsum(counts)[:-1]][: len(top)], counts) + np.arange(counts.sum())
    bounds = np.zeros(queries.count, np.int64)
    np.add.at(bounds, queries.query[at], queries.repeats[at] * np.repeat(most, counts))
    return bounds


def _visit(part: dict, wanted: np.ndarray, least: np.ndarray, queries: Queries, weights: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The best documents of a part for the ``wanted`` queries, as queries, documents and scores."""
    column = np.full(queries.count, -1)
    column[wanted] = np.arange(len(wanted))
    scores = np.zeros((len(part["docs"]), len(wanted)), np.int64)
    terms, ends = part["terms"], part["ends"]
    lengths = np.diff(np.r_[0, ends])
    impacts = np.repeat(part["impacts"], lengths)
    last = np.flatnonzero(np.r_[terms[1:] != terms[:-1], True])[: len(terms)]
    begin = 0
    for term, end in zip(terms[last].tolist(), ends[last].tolist(), strict=True):
        of = slice(queries.starts[term], queries.starts[term + 1])
        columns = column[queries.query[of]]
        chosen = columns >= 0
        if chosen.any():
            worth = queries.repeats[of][chosen] * weights[term]
            # A document and a query meet at most once for each term.
            scores[part["places"][begin:end, None], columns[chosen]] += impacts[begin:end, None] * worth
        begin = end
    floor = np.maximum(least[wanted], 1)
    if len(scores) > k:
        floor = np.maximum(floor, np.partition(scores, len(scores) - k, axis=0)[len(scores) - k])
    place, at = np.nonzero(scores >= floor)
    score, doc = scores[place, at], part["docs"][place]
    order = np.lexsort((doc, -score, at))
    place, at, score, doc = place[order], at[order], score[order], doc[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    return wanted[at][rank < k], doc[rank < k], score[rank < k]


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(i)[at] for i, name in enumerate(batch.schema.names)}
            yield {name: v.values.to_numpy() if pa.types.is_list(v.type) else v.as_py() for name, v in row.items()}


def build_index(documents: DataFrame, terms: np.ndarray, part_rows: int = 2048, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, np.ndarray]:
    """Index all documents by the given terms (sorted hashes); also returns the terms' weights.

    The index has one row for each part of a stratum: its documents and their postings by tf.
    Documents without any of the terms can't score and have no postings, but count in the weights.
    """
    spark, path = documents.sparkSession, new_run_dir(documents.sparkSession, "ranked-search")
    shared = spark.sparkContext.broadcast(terms)
    added = {"n": T.LongType(), "terms": T.ArrayType(T.IntegerType()), "tfs": T.ArrayType(T.IntegerType())}
    named = documents.select(F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(_LAST)).alias("doc"), F.col(f"`{text}`").alias("text"))
    map_texts(named, lambda: _count_terms(shared.value), added, ["doc"]).where("n > 0").write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    n_docs, n_terms = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))).alias("weight")
    weighed = holding.select("term", weight).toArrow()
    weights = np.zeros(len(terms), np.int64)
    weights[weighed["term"].to_numpy()] = weighed["weight"].to_numpy()

    m = F.expr(f"75 + (25 * n * {n_docs}L) div {max(n_terms, 1)}L").alias("m")
    placed = counts.where(F.size("terms") > 0).select("doc", m, "terms", "tfs")
    placed.groupBy("m").agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("parts")).write.parquet(f"{path}/strata")
    part = F.pmod(F.xxhash64("doc", "terms"), F.col("parts")).alias("part")
    dealt = placed.join(spark.read.parquet(f"{path}/strata"), "m").select("m", part, "doc", "terms", "tfs")
    dealt.groupBy("m", "part").applyInArrow(_post, _POSTINGS).write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index"), weights


def _search(index: DataFrame, queries: Queries, weights: np.ndarray, k: int, first_parts: int) -> DataFrame:
    """The best ``k`` documents for each query, as ``query``, ``doc`` and ``score``, with some that are not."""
    spark, path = index.sparkSession, new_run_dir(index.sparkSession, "ranked-search")
    shared = spark.sparkContext.broadcast((queries, weights))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            most = _bounds(part["terms"], part["impacts"], *shared.value)
            at = np.flatnonzero(most)
            columns = [pa.array(np.full(len(at), part["m"])), pa.array(np.full(len(at), part["part"])), pa.array(at), pa.array(most[at])]
            yield pa.RecordBatch.from_arrays(columns, ["m", "part", "query", "bound"])

    bounds = index.select("m", "part", "terms", "impacts").mapInArrow(bound, "m long, part long, query long, bound long")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound"), "m", "part"))
    first: dict[tuple[int, int], list[int]] = {}
    for row in bounds.withColumn("at", best).where(F.col("at") <= first_parts).collect():
        first.setdefault((row.m, row.part), []).append(row.query)
    chosen = spark.sparkContext.broadcast(first)

    def visit(least: np.ndarray, again: bool):
        threshold = spark.sparkContext.broadcast(least)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in _parts(batches):
                early = np.array(chosen.value.get((part["m"], part["part"]), []), np.int64)
                wanted = early
                if again:
                    most = _bounds(part["terms"], part["impacts"], *shared.value)
                    wanted = np.setdiff1d(np.flatnonzero(most >= np.maximum(threshold.value, 1)), early)
                if len(wanted):
                    found = _visit(part, wanted, threshold.value, *shared.value, k)
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query", "doc", "score"])

        return run

    schema, least = "query long, doc long, score long", np.zeros(queries.count, np.int64)
    early = index.where(F.col("m").isin(sorted({m for m, _ in first})))
    early.mapInArrow(visit(least, False), schema).write.parquet(f"{path}/first")
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    for row in spark.read.parquet(f"{path}/first").withColumn("at", nth).where(F.col("at") <= k).where(F.col("at") == k).collect():
        least[row.query] = row.score
    index.mapInArrow(visit(least, True), schema).write.parquet(f"{path}/others")
    return spark.read.parquet(f"{path}/first", f"{path}/others")


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 20,
    part_rows: int = 2048,
    first_parts: int = 2,
    pass_rows: int = 2000,
    pass_bytes: int = 4 << 20,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Only documents with a score above 0 are listed; equal scores go by ascending id, NULL last.
    Items without words, or with a NULL text, have no rows. Every row counts as an item or a
    document of its own, though ids repeat. Items are taken in passes of at most ``pass_rows`` rows and about
    ``pass_bytes`` characters, each of which reads the documents once.
    """
    spark, kind = documents.sparkSession, items.schema[item_id].dataType
    texts = items.select(F.col(f"`{item_id}`").alias("item"), F.col(f"`{item_text}`").cast("string").alias("text")).dropna(subset=["text"])
    found = []
    for group in _groups(((r.item, r.text) for r in texts.toLocalIterator()), pass_rows, pass_bytes):
        queries = _by_term([t for _, t in group])
        if not len(queries.terms):
            continue
        index, weights = build_index(documents, queries.terms, part_rows, doc_id, text)
        names = T.StructType([T.StructField("query", T.LongType()), T.StructField("item_id", kind)])
        named = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(group)], names)
        best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc")).alias("rank")
        ranked = _search(index, queries, weights, k, first_parts).select("query", best, F.expr(f"nullif(doc, {_LAST}L)").alias("doc_id"), "score").where(F.col("rank") <= k)
        found.append(ranked.join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return spark.createDataFrame([], T.StructType([T.StructField("item_id", kind)])).selectExpr("item_id", "1 as rank", "0L as doc_id", "0L as score")
    whole = found[0]
    for part in found[1:]:
        whole = whole.union(part)
    return whole
