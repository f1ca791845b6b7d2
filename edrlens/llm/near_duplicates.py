"""Join texts whose word n-grams overlap: near duplicates by Jaccard similarity.

Candidates come from an LSH forest. MinHash values of a text's n-grams form one label per tree.
A tree is its sorted labels: neighbours share the longest prefixes, and every prefix is a run of
neighbours, as in a trie. Texts whose labels begin with the same prefix in any tree are candidates.
The search begins with whole labels, which only very similar texts share. The links found show how
weak links are here. While links that weak would be missed more often than the target recall
allows, prefixes are shortened, and only the sets of candidates that thereby grew are verified again.

Texts under a common prefix are linked through the prefix, never pair by pair. What hangs
together is cut into blocks of similar texts. Two blocks are compared only if some of their texts
share a prefix; a task then intersects their n-grams as a matrix product. A large group of copies
thus spreads over many tasks, and a long chain of weakly similar texts costs no more than its links.
Equal texts are one text from the start and cost nothing more.

What a step finds is written before several others read it. This keeps every plan small: Spark's
driver plans the rest of a query anew after each of its stages, so long plans take much of its memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edrlens.llm import text_arrays
from edrlens.llm.columns import map_texts
from edrlens.llm.key_filter import split_by_key
from edrlens.operators.components import connected_components
from edrlens.workspace import new_run_dir


def prefix_length(threshold: float, recall: float, trees: int, longest: int = 16) -> int:
    """The longest prefix at which ``trees`` trees find texts of similarity ``threshold`` with ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _labels(texts: pa.Array, words: int, trees: int, length: int) -> pa.Array:
    """For each text, its label in each tree: ``length`` values of 4 bytes; none for a text without words."""
    data, offsets = text_arrays.utf8_column(texts)
    grams, rows = text_arrays.shingles(text_arrays.find_words(data, offsets), words)
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])[: len(rows)]
    odd = np.random.default_rng(20).integers(0, 1 << 63, trees * length, np.uint64) * np.uint64(2) + np.uint64(1)
    found = np.zeros((len(first), trees * length), np.uint32)
    for k, factor in enumerate(odd):
        if len(first):
            least = np.minimum.reduceat((grams * factor) >> np.uint64(16), first)
            found[:, k] = text_arrays.mix(least) >> np.uint64(32)
    counts = np.zeros(len(texts) + 1, np.int32)
    counts[rows[first] + 1] = trees
    ends = np.arange(len(first) * trees + 1, dtype=np.int32) * np.int32(4 * length)
    labels = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(found)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), labels)


def _mark_shared(length: int):
    """Add to sorted leaves how many values of their label they share with a neighbour in their tree.

    The neighbour of a batch's first or last leaf may be out of sight, so these two count as sharing all.
    """

    def mark(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            tree = batch.column("tree").to_numpy()
            labels = np.frombuffer(b"".join(batch.column("label").to_pylist()), np.uint32).reshape(-1, length)
            same = (labels[1:] == labels[:-1]) & (tree[1:] == tree[:-1])[:, None]
            common = np.logical_and.accumulate(same, axis=1).sum(axis=1)
            shared = np.maximum(np.r_[length, common], np.r_[common, length]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared)], names=["tree", "label", "node", "shared"])

    return mark


def _text_key(text: str) -> Column:
    """A 64-bit digest of the text; NULL for NULL."""
    value = F.col(f"`{text}`").cast("string")
    return F.when(value.isNotNull(), F.xxhash64(value))


def _grams(texts: pa.Array, words: int) -> list[bytes]:
    """The distinct n-gram hashes of each text, sorted, as 64-bit numbers."""
    data, offsets = text_arrays.utf8_column(texts)
    grams, rows = text_arrays.shingles(text_arrays.find_words(data, offsets), words)
    ends = np.searchsorted(rows, np.arange(len(texts) + 1))
    return [np.unique(grams[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _similarity(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of each set of ``left`` to each of ``right``; none is empty."""
    sizes = [np.array([len(x) for x in side]) for side in (left, right)]
    common, a_at, b_at = [], np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(a_at, b_at)
    common = np.zeros((len(left), len(right)), np.float32)
    a_row, b_row = (np.repeat(np.arange(len(s)), s) for s in sizes)
    a_col, b_col = np.searchsorted(shared, a_at), np.searchsorted(shared, b_at)
    for start in range(0, len(shared), 4096):  # bounded memory for very long texts
        wide = min(4096, len(shared) - start)
        dense = []
        for row, col, at, side in ((a_row, a_col, a_at, left), (b_row, b_col, b_at, right)):
            here = (col >= start) & (col < start + wide)
            here[here] = shared[col[here]] == at[here]
            matrix = np.zeros((len(side), wide), np.float32)
            matrix[row[here], col[here] - start] = 1
            dense.append(matrix)
        common += dense[0] @ dense[1].T
    union = sizes[0][:, None] + sizes[1][None, :] - common
    return common / union


def _verify_block(threshold: float):
    """Links among the texts of one block, or between those of two blocks."""

    def verify(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        grams = [np.frombuffer(g.as_py(), np.uint64) for g in table.column("grams")]
        second = table.column("second").to_numpy(zero_copy_only=False)
        rows, columns = np.flatnonzero(~second), np.flatnonzero(second)
        n = len(nodes)
        similar = np.zeros((n, n))
        if len(columns) and len(rows):
            similar[np.ix_(rows, columns)] = _similarity([grams[i] for i in rows], [grams[i] for i in columns])
            similar = np.maximum(similar, similar.T)
        elif table.column("left")[0].as_py() == table.column("right")[0].as_py():
            similar = _similarity(grams, grams)
        np.fill_diagonal(similar, 0)
        linked = similar >= threshold - 1e-9
        group = nodes.copy()
        while n:
            least = np.minimum(group, np.where(linked, group[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (least == group).all():
                break
            group = least
        links = linked.sum(axis=1)
        any_link = links > 0
        weakest = np.where(linked, similar, 1).min(axis=1, initial=1)
        return pa.table({
            "node": nodes[any_link], "group": group[any_link], "links": links[any_link].astype(np.int64), "weakest": weakest[any_link],
        })

    return verify


def _count_before(batches):
    """Add to each row its partition, and how many rows and bytes of text come before it there."""
    part, count, filled = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes, rows = batch.column("size").to_numpy().astype(np.int64), batch.num_rows
        added = [np.full(rows, part, np.int64), count + np.arange(rows), filled + np.cumsum(sizes) - sizes]
        count, filled = count + rows, filled + int(sizes.sum())
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, added)], names=[*batch.schema.names, "part", "count", "filled"])


def _cut_in_order(rows: DataFrame, order: list[str], most: int, most_bytes: int) -> DataFrame:
    """Add ``at``, the number of a block: a run of ``rows`` in ``order``, up to ``most``, that begin within ``most_bytes``.

    However many partitions there are, blocks are full: rows are counted across them.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    added = [T.StructField(c, T.LongType()) for c in ("part", "count", "filled")]
    counted = _written(ordered.mapInArrow(_count_before, T.StructType([*ordered.schema, *added])))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    totals = counted.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"))
    offsets = totals.select("part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("rows", "bytes")))
    # Both quotients only grow, so their sum is a new number whenever either limit is reached.
    at = F.floor((F.col("count") + F.col("rows_before")) / most) + F.floor((F.col("filled") + F.col("bytes_before")) / most_bytes)
    return counted.join(offsets, "part").select(*rows.columns, at.alias("at"))


def place_in_blocks(candidates: DataFrame, shared: DataFrame, block: int, block_bytes: int = 8 << 20) -> DataFrame:
    """Cut sets of candidates into blocks, and name the blocks that each has to meet.

    ``candidates`` has a ``node``, its ``component``, the ``size`` of its text and a ``label`` that similar nodes have in
    common; ``shared`` has a row for each ``node`` and ``prefix`` of its labels. Nodes alone in their set are left out.
    Adds ``n``, the number of nodes in the set, ``at``, the node's block, and ``others``, the blocks of its set with which
    its block shares a prefix, itself included. Each text travels once for each of these, so blocks are as large as a
    task can hold: up to ``block`` texts that begin within ``block_bytes``. A set within both limits is ``single``.
    """
    sizes = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes")).where("n > 1")
    sets = _written(candidates.join(sizes, "component").withColumn("single", (F.col("n") <= block) & (F.col("bytes") <= block_bytes)))
    whole = sets.where("single").withColumn("at", F.lit(0).cast("long")).withColumn("others", F.array("at"))
    if sets.where("not single").isEmpty():
        return whole.drop("label", "size", "bytes")
    cut = _written(_cut_in_order(sets.where("not single"), ["component", "label", "node"], block, block_bytes))
    members = shared.join(cut.select("node", "component", "at"), "node").select("component", "prefix", "at").distinct()
    meetings = members.join(members.withColumnRenamed("at", "other"), ["component", "prefix"])
    others = meetings.groupBy("component", "at").agg(F.collect_set("other").alias("others"))
    return whole.unionByName(cut.join(others, ["component", "at"])).drop("label", "size", "bytes")


def _verify(source: DataFrame, placed: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links among the texts of each set in ``placed``, within blocks and between those that meet."""
    # Of each text, only the rows with its first id are read again; most texts have no candidate and stay where they are.
    possible, _ = split_by_key(source, F.col("node"), placed.select("own"))
    chosen = possible.join(placed, (F.col("node") == F.col("own")) & F.col("id").eqNullSafe(F.col("first_id")))
    whole = map_texts(
        chosen, lambda: lambda t: {"grams": _grams(t, words)}, {"grams": T.BinaryType()}, ["node", "component", "at", "others"]
    ).dropDuplicates(["node"])
    paired = whole.select("node", "component", "at", "grams", F.explode("others").alias("other")).select(
        "node", "component", "grams", F.least("at", "other").alias("left"), F.greatest("at", "other").alias("right"), (F.col("at") > F.col("other")).alias("second")
    )
    return paired.groupBy("component", "left", "right").applyInArrow(
        _verify_block(threshold), "node long, `group` long, links long, weakest double"
    )


def _written(rows: DataFrame) -> DataFrame:
    """``rows`` as a table in the shared folder, so that they are computed once."""
    path = new_run_dir(rows.sparkSession, "near-duplicates")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def sign_texts(
    documents: DataFrame, words: int, trees: int, levels: int, doc_id: str, text: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All rows as ``id, node, text, size``; their signatures; and one row for each different text, with its labels."""
    source = documents.select(F.col(f"`{doc_id}`").alias("id"), _text_key(text).alias("node"), F.col(f"`{text}`").alias("text"))
    source = source.withColumn("size", F.octet_length(F.col("text").cast("string")))

    def start():
        return lambda texts: {"labels": _labels(texts, words, trees, levels)}

    signed = _written(map_texts(source, start, {"labels": T.ArrayType(T.BinaryType())}, ["id", "node", "size"]))
    texts = signed.where("node is not null").groupBy("node").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n_copies"), F.first("labels").alias("labels"), F.first("size").alias("size"),
    )
    return source, signed, _written(texts)


def find_links(
    source: DataFrame, texts: DataFrame, words: int, threshold: float, recall: float, trees: int, levels: int, block: int
) -> tuple[DataFrame, int]:
    """Verified links between ``texts``, and the length of the prefixes that found them.

    ``source`` and ``texts`` come from :func:`sign_texts`. The links of a text may come in several rows: ``node``, the
    ``group`` it belongs to, the number of ``links`` and the similarity of the ``weakest``.
    """
    shortest = prefix_length(threshold, recall, trees, levels)
    leaves = texts.select("node", F.posexplode("labels").alias("tree", "label")).select("tree", "label", "node")
    trie = leaves.repartitionByRange("tree", "label", "node").sortWithinPartitions("tree", "label", "node")
    marked = trie.mapInArrow(_mark_shared(levels), "tree int, label binary, node long, shared int")
    forest = _written(marked.where(F.col("shared") >= shortest))

    length, weakest, placed, verified = levels, 1.0, None, None
    while True:
        prefix = F.xxhash64("tree", F.substring("label", 1, 4 * length)).alias("prefix")
        shared = forest.where(F.col("shared") >= length).select("node", prefix)
        candidates = connected_components(shared, "node", "prefix")
        named = candidates.join(texts.select("node", "first_id", "size", F.get("labels", F.lit(0)).alias("label")), "node")
        sets = place_in_blocks(named, shared, block).withColumnRenamed("node", "own")
        if placed is None:
            placed = _written(sets)
            verified = _written(_verify(source, placed, words, threshold))
            found = verified
        else:
            # Shorter prefixes only add to sets, so one with as many texts as before is the same. If it is a single
            # block, all its texts have met.
            before = placed.where("single").select("component", "n").distinct()
            placed = _written(sets)
            grown = _written(placed.join(before, ["component", "n"], "left_anti"))
            found = verified.limit(0)
            if not grown.isEmpty():
                found = _written(_verify(source, grown, words, threshold))
                verified = _written(verified.join(grown.select(F.col("own").alias("node")), "node", "left_anti").unionByName(found))
        # Without any link nothing shows how weak links are, so they may be as weak as the threshold.
        least = found.agg(F.min("weakest")).first()[0]
        if least is not None:
            weakest = min(weakest, least)
        elif length == levels:
            weakest = threshold
        needed = prefix_length(max(weakest, threshold), recall, trees, length)
        if needed == length:
            return verified, length
        length = needed


def _classify(
    documents: DataFrame, words: int, threshold: float, recall: float, trees: int, levels: int, block: int, doc_id: str, text: str
) -> DataFrame:
    """Per row: its ``id`` and text key ``node``, its class and counts, and whether it stands for its class.

    Rows that repeat both id and text stand for it together. NULL ids come last.
    """
    source, signed, texts = sign_texts(documents, words, trees, levels, doc_id, text)
    verified, _ = find_links(source, texts, words, threshold, recall, trees, levels, block)

    links = verified.groupBy("node").agg(F.sum("links").alias("n_links"))
    joined = connected_components(
        verified.select("node", "group").union(verified.select("group", "group")), "node", "group", "class"
    )
    named = _written(
        texts.select("node", "first_id", "n_copies").join(joined, "node", "left").join(links, "node", "left")
        .withColumn("class", F.coalesce("class", "node"))
    )
    order = F.struct(F.col("first_id").isNull(), F.col("first_id").alias("id"), F.col("node").alias("node"))
    heads = named.groupBy("class").agg(F.min(order).alias("head"))
    classes = named.join(heads, "class").select("node", "first_id", "head", "n_links", "n_copies")
    stands = (F.col("node") == F.col("head.node")) & F.col("id").eqNullSafe(F.col("first_id"))
    return signed.select("id", "node").join(classes, "node", "left").select(
        "id", "node", F.coalesce("head.id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(0)).alias("n_copies"), stands.alias("stands"),
    )


def join_similar_texts(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    trees: int = 14,
    levels: int = 6,
    block: int = 512,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: ``class_id``, ``n_links`` and ``n_copies``.

    Two different texts are linked if the Jaccard similarity of their sets of ``words``-word
    runs is at least ``threshold``; a text with fewer words counts as one run. ``n_links`` is
    the number of different texts linked to the document's text, ``n_copies`` the number of
    rows with exactly its text. Links join texts into classes, named after their smallest
    ``doc_id``, NULL if all are. Texts without words link to nothing, but equal ones share a class. A NULL text
    is a class of its own with no links and no copies.

    ``trees`` labels of ``levels`` values find candidates; a pair as similar as the weakest link
    found is among them with a chance of at least ``recall``, if ``trees`` are enough for that.
    """
    found = _classify(documents, words, threshold, recall, trees, levels, block, doc_id, text)
    return found.select(F.col("id").alias(doc_id), "class_id", "n_links", "n_copies")


def keep_one_per_class(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    trees: int = 14,
    levels: int = 6,
    block: int = 512,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``documents`` with one row for each class of near duplicates: the one with the smallest id.

    Rows that repeat an id with another text are documents of their own. Of rows that repeat
    both, one stays. A row with a NULL id stays only if its class has no other. Rows with a
    NULL text all stay. Columns stay as they are. See :func:`join_similar_texts` for the options.
    """
    spark, path = documents.sparkSession, new_run_dir(documents.sparkSession, "near-duplicates")
    found = _classify(documents, words, threshold, recall, trees, levels, block, doc_id, text).where("node is not null")
    rows = found.groupBy("id", "node").agg(F.first("stands").alias("__stands"), F.count(F.lit(1)).alias("n"))
    surplus = rows.where("n > 1 or not __stands").select(F.col("id").alias("__id"), F.col("node").alias("__node"), "__stands")
    surplus.write.parquet(path)
    surplus = spark.read.parquet(path)
    same = F.col(f"`{doc_id}`").eqNullSafe(F.col("__id")) & (_text_key(text) == F.col("__node"))
    possible, others = split_by_key(documents, _text_key(text), surplus.select("__node"))
    kept = others.union(possible.join(surplus, same, "left_anti"))
    repeated = surplus.where("__stands")
    if repeated.isEmpty():
        return kept
    return kept.union(possible.join(repeated, same, "left_semi").dropDuplicates([doc_id, text]))
