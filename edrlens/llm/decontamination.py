"""Benchmark decontamination: find and remove passages of test items in training texts.

Test items are normalised to lower-case words and put into one generalised suffix
automaton. Training words are streamed through it, tracking the length of the longest
passage of any item that ends at each word. A passage of ``window`` words, or a whole
shorter item, marks its words as hit.

Streaming every word through the automaton in Python would cost far more than reading the
text, so pairs of neighbouring words are first looked up in a table of the items' pairs.
A passage of n words needs n - 1 such pairs in a row; only those runs are streamed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edrlens.llm import text_arrays
from edrlens.llm.columns import map_texts
from edrlens.workspace import new_run_dir

_TABLE_BITS = 24
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def _pair_slots(hashes: np.ndarray) -> np.ndarray:
    """Table slot of each word and its successor."""
    return ((hashes[:-1] * _PAIR + hashes[1:]) * _PAIR) >> np.uint64(64 - _TABLE_BITS)


def _item_words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    data, offsets = text_arrays.utf8_column(pa.array([text], pa.string()))
    words = text_arrays.find_words(data, offsets)
    raw = data.tobytes().lower()
    return [raw[a:b] for a, b in zip(words.start.tolist(), words.end.tolist(), strict=True)], words.hash


class Passage(NamedTuple):
    """Words [start, end) of a text that are part of ``items``."""

    start: int
    end: int
    items: frozenset


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items.

    Each state stands for the passages that end at the same places of the same items;
    ``length`` is the longest of them and ``link`` the state of the next shorter ones.
    """

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        self.words: dict[bytes, int] = {}
        self.pairs = np.zeros(1 << _TABLE_BITS, bool)
        self.singles = np.zeros(1 << _TABLE_BITS, bool)
        self.shortest = window
        streams = []
        for item, text in items:
            words, hashes = _item_words(text)
            if words:
                ids = [self.words.setdefault(w, len(self.words)) for w in words]
                self.pairs[_pair_slots(hashes)] = True
                self.singles[hashes >> np.uint64(64 - _TABLE_BITS)] = True
                self.shortest = min(self.shortest, len(ids))
                self._add(ids)
                streams.append((item, ids))
        # Items of a state's window-long passage, and of shorter items that are whole windows.
        self.full: dict[int, set] = {}
        self.short: dict[int, list[tuple[int, object]]] = {}
        for item, ids in streams:
            size = min(window, len(ids))
            for at, (state, matched) in enumerate(self._stream(ids)):
                if matched >= size and (size == window or at == len(ids) - 1):
                    place = self._suffix(state, size)
                    if size == window:
                        self.full.setdefault(place, set()).add(item)
                    else:
                        self.short.setdefault(place, []).append((size, item))

    def _add(self, ids: Sequence[int]) -> None:
        last = 0
        for word in ids:
            last = self._extend(last, word)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            exact = self.length[target] == self.length[at] + 1
            self.link[new] = target if exact else self._split(at, word, target)
        return new

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the passages of ``target`` that are reached from ``at`` a state of their own."""
        copy = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _stream(self, ids: Iterable[int | None]):
        """After each word: the state and length of the longest passage that ends there."""
        state = matched = 0
        for word in ids:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            else:
                state = matched = 0
            yield state, matched

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a passage of ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def passages(self, words: Sequence[bytes]) -> list[Passage]:
        """Every occurrence of a window among ``words``, by where it ends."""
        found = []
        for at, (state, matched) in enumerate(self._stream(map(self.words.get, words))):
            if matched >= self.window:
                items = self.full.get(self._suffix(state, self.window))
                if items:
                    found.append(Passage(at + 1 - self.window, at + 1, frozenset(items)))
            if self.short and matched:
                while state > 0:
                    for size, item in self.short.get(state, ()):
                        if size <= matched:
                            found.append(Passage(at + 1 - size, at + 1, frozenset([item])))
                    state = self.link[state]
        return found

    def candidates(self, words: text_arrays.Words) -> tuple[np.ndarray, np.ndarray]:
        """Word ranges [first, last) within a row that may hold a window."""
        n = len(words.hash)
        if not n or not self.words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        if self.shortest == 1:
            known = self.singles[words.hash >> np.uint64(64 - _TABLE_BITS)]
            joined = known[1:] & known[:-1] & (words.row[1:] == words.row[:-1])
        else:
            joined = self.pairs[_pair_slots(words.hash)] & (words.row[1:] == words.row[:-1])
            known = np.zeros(n, bool)
            known[1:] |= joined
            known[:-1] |= joined
        begins = np.flatnonzero(known & ~np.r_[False, joined])
        ends = np.flatnonzero(known & ~np.r_[joined, False]) + 1
        long = ends - begins >= self.shortest
        return begins[long], ends[long]


class Found(NamedTuple):
    """What one text shares with the test items: hit word ranges and the items."""

    n_words: int
    ranges: list[tuple[int, int]]
    items: set
    bytes: list[tuple[int, int]]


def find_passages(texts: pa.Array, automaton: ItemAutomaton) -> list[Found]:
    """For each text, the merged ranges of hit words, also as byte ranges, and the items."""
    data, offsets = text_arrays.utf8_column(texts)
    words = text_arrays.find_words(data, offsets)
    counts = np.bincount(words.row, minlength=len(texts))
    firsts = np.cumsum(counts) - counts
    found = [Found(n, [], set(), []) for n in counts.tolist()]
    for first, last in zip(*(x.tolist() for x in automaton.candidates(words)), strict=True):
        row = int(words.row[first])
        raw = [data[words.start[i] : words.end[i]].tobytes().lower() for i in range(first, last)]
        hits = automaton.passages(raw)
        for start, end, items in sorted(hits, key=lambda p: p.start):
            start, end = start + first - int(firsts[row]), end + first - int(firsts[row])
            found[row].items.update(items)
            ranges = found[row].ranges
            if ranges and start <= ranges[-1][1]:
                ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
            else:
                ranges.append((start, end))
    for row, one in enumerate(found):
        at = int(firsts[row])
        one.bytes.extend(
            (int(words.start[at + a] - offsets[row]), int(words.end[at + b - 1] - offsets[row])) for a, b in one.ranges
        )
    return found


def _item_groups(benchmark: DataFrame, item_id: str, text: str, pass_bytes: int, max_bytes: int | None) -> list | Iterator[list]:
    """The items in groups of up to ``pass_bytes``, one group at a time; a longer item has its own."""
    items = benchmark.select(F.col(item_id).alias("item"), F.col(text).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + F.lit(8))).first()[0] or 0
    if max_bytes is not None and size > max_bytes:
        raise ValueError(f"the test items hold {size} bytes, more than {max_bytes}; without this limit they take several passes")
    rows = ((r.item, r.text) for r in items.dropna(subset=["text"]).toLocalIterator())
    return [list(rows)] if size <= pass_bytes else _grouped(rows, pass_bytes)


def _grouped(rows: Iterable[tuple[object, str]], pass_bytes: int) -> Iterator[list[tuple[object, str]]]:
    group, size = [], 0
    for item, text in rows:
        own = len(text.encode()) + 8
        if group and size + own > pass_bytes:
            yield group
            group, size = [], 0
        group.append((item, text))
        size += own
    yield group


_HIT = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "end", "first_byte", "last_byte")])


@F.udf(T.ArrayType(_HIT))
def _merge(hits):
    """Hit ranges of several passes in order, with those that touch or overlap made one."""
    merged = []
    for start, end, first, last in sorted(map(tuple, hits or ())):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]), merged[-1][2], max(last, merged[-1][3]))
        else:
            merged.append((start, end, first, last))
    return merged


def _scan_in_passes(documents: DataFrame, groups: Iterable[list], window: int, text: str, item_type: T.DataType) -> DataFrame:
    """``documents`` with ``__n_words``, ``__hits`` and ``__items`` of all groups of test items.

    Each pass is written before the next begins, so tasks hold the automaton of one group only.
    """
    spark = documents.sparkSession
    context, path, paths = spark.sparkContext, new_run_dir(spark, "documents"), []
    documents.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    added = {"__n_words": T.LongType(), "__hits": T.ArrayType(_HIT), "__items": T.ArrayType(item_type)}

    def scan(shared):
        def compute(texts):
            found = find_passages(texts, shared.value)
            hits = [[dict(zip(_HIT.names, r + b, strict=True)) for r, b in zip(f.ranges, f.bytes, strict=True)] for f in found]
            return {"__n_words": [f.n_words for f in found], "__hits": hits, "__items": [list(f.items) for f in found]}

        return compute

    for number, group in enumerate(groups):
        shared = context.broadcast(ItemAutomaton(group, window))
        found = map_texts(numbered, lambda shared=shared: scan(shared), added, ["__row"], text)
        paths.append(new_run_dir(spark, "benchmark-hits"))
        # The first pass also counts the words of documents without a hit.
        (found if number == 0 else found.where(F.size("__hits") > 0)).write.parquet(paths[-1])
        shared.destroy()
    hits = spark.read.parquet(*paths).groupBy("__row").agg(
        F.max("__n_words").alias("__n_words"), _merge(F.flatten(F.collect_list("__hits"))).alias("__hits"),
        F.array_distinct(F.flatten(F.collect_list("__items"))).alias("__items"),
    )
    return numbered.join(hits, "__row").drop("__row")


def _cut(value: str, spans: Iterable[tuple[int, int]]) -> str:
    """The text without these ranges of its bytes."""
    raw, at, parts = value.encode(), 0, []
    for a, b in spans:
        parts.append(raw[at:a])
        at = b
    return b"".join([*parts, raw[at:]]).decode()


def scan_for_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    max_benchmark_bytes: int | None = None,
    pass_bytes: int = 4 << 20,
) -> DataFrame:
    """Per document: ``n_words``, the hit word ``ranges`` and the ``items`` they come from.

    NULL and empty texts have no words. NULL, empty and repeated items are fine; an item
    without words never hits, and repeated items each count. Without items nothing is hit.
    A benchmark of more than ``pass_bytes`` takes several passes over the documents; one over
    ``max_benchmark_bytes``, if given, is an error.
    """
    groups = _item_groups(benchmark, item_id, item_text, pass_bytes, max_benchmark_bytes)
    item_type = benchmark.schema[item_id].dataType
    if not isinstance(groups, list):
        found = _scan_in_passes(documents.select(f"`{doc_id}`", f"`{text}`"), groups, window, text, item_type)
        ranges = F.transform("__hits", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end")))
        return found.select(f"`{doc_id}`", F.col("__n_words").alias("n_words"), ranges.alias("ranges"), F.col("__items").alias("items"))
    shared = documents.sparkSession.sparkContext.broadcast(ItemAutomaton(groups[0], window))
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])

    def start():
        def compute(texts):
            found = find_passages(texts, shared.value)
            return {
                "n_words": [f.n_words for f in found],
                "ranges": [[{"start": a, "end": b} for a, b in f.ranges] for f in found],
                "items": [list(f.items) for f in found],
            }

        return compute

    added = {"n_words": T.LongType(), "ranges": T.ArrayType(span), "items": T.ArrayType(item_type)}
    return map_texts(documents, start, added, [doc_id], text)


def remove_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    max_benchmark_bytes: int | None = None,
    pass_bytes: int = 4 << 20,
) -> DataFrame:
    """``documents`` without passages of test items; columns stay as they are.

    Hit passages are cut out of the text. A document of which more than ``max_coverage`` of
    the words are hit goes altogether. Documents without a hit stay unchanged, also those
    whose text is NULL or empty. The size of the benchmark counts as in :func:`scan_for_benchmark`.
    """
    groups = _item_groups(benchmark, item_id, item_text, pass_bytes, max_benchmark_bytes)
    if not isinstance(groups, list):
        found = _scan_in_passes(documents, groups, window, text, benchmark.schema[item_id].dataType)
        hit = F.aggregate("__hits", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
        cut = F.udf(lambda value, hits: _cut(value, [(h.first_byte, h.last_byte) for h in hits]) if hits else value, T.StringType())
        kept = found.where(hit <= max_coverage * F.col("__n_words"))
        return kept.withColumn(text, cut(F.col(f"`{text}`").cast("string"), "__hits")).select(*(f"`{c}`" for c in documents.columns))
    shared = documents.sparkSession.sparkContext.broadcast(ItemAutomaton(groups[0], window))
    dropped = "__mostly_benchmark"

    def start():
        def compute(texts):
            out, gone = [], []
            for value, found in zip(texts.to_pylist(), find_passages(texts, shared.value), strict=True):
                hit = sum(b - a for a, b in found.ranges)
                gone.append(hit > max_coverage * found.n_words)
                out.append(_cut(value, found.bytes) if hit else value)
            return {text: out, dropped: gone}

        return compute

    added = {text: T.StringType(), dropped: T.BooleanType()}
    cleaned = map_texts(documents, start, added, documents.columns, text)
    return cleaned.where(~F.col(dropped)).select(*(F.col(f"`{c}`") for c in documents.columns))
