"""Write token ids compressed by context mixing, and read them back.

An id is predicted in three ways: as the id that last followed the two before it (order 2),
the one before it (order 1), or by how often each id comes in the page (order 0). The share of
the code space that the first two get follows how often they have been right. A range coder
spends few bits on ids to which the mixed prediction gives much space.

A page holds some whole documents. Its first block is the table of how often ids come. The ids
follow in blocks that start with fresh models. Every block has its own checksum, so a damaged
one is noticed, and one with ids spoils no other. As these do not depend on each other, all of
a page are coded side by side, each numpy operation handling one id of every block.

A token table is a Parquet table with one row per page, in the order of the documents.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edrlens.llm import text_arrays
from edrlens.llm.byte_bpe import read_tokenizer, shared_encoder

#: Ids per block.
BLOCK = 2048
_SLOTS = 2048  # a power of two
_U = np.uint64
_WORD, _BOTTOM = _U(32), _U(1 << 32)
#: The code space has 2**12 parts for the orders, and order 0 cuts each of its parts into 2**16.
_CUTS = 16
_SPACE = _U(12 + _CUTS)
#: So many of a page's ids have a place of their own at order 0; rarer ones share one and are written out.
#: Models hold places, not ids, so that they take half the memory.
_PLACES = (1 << 15) - 1
_ALL = slice(None)


class _Frequencies:
    """Order 0: the code space of each id by how often it comes in a page."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        self.ids, self.sizes = ids, sizes.astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        #: The place that stands for all ids without one, or -1.
        self.rare = len(ids) - 1 if len(ids) and ids[-1] < 0 else -1

    @classmethod
    def count(cls, ids: np.ndarray) -> tuple[_Frequencies, np.ndarray]:
        """The frequencies of some ids, and the place of each of them."""
        if ids.max() < 1 << 20:
            known, codes = np.arange(ids.max() + 1, dtype=np.int32), ids
        else:
            found = pa.array(ids).dictionary_encode()
            known, codes = found.dictionary.to_numpy(), found.indices.to_numpy()
        counts = np.bincount(codes, minlength=len(known))
        order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        kept = np.sort(order[:_PLACES])
        kept = kept[np.argsort(known[kept])]
        places = np.full(len(known), len(kept), np.int16)
        places[kept] = np.arange(len(kept))
        known, counts = known[kept], counts[kept]
        if len(kept) < len(order):
            known, counts = np.r_[known, np.int32(-1)], np.r_[counts, len(ids) - counts.sum()]
        sizes = 1 + counts * ((1 << _CUTS) - len(counts)) // len(ids)
        sizes[np.argmax(sizes)] += (1 << _CUTS) - sizes.sum()
        return cls(known, sizes), places[codes]

    def to_bytes(self) -> bytes:
        return zlib.compress(np.concatenate([np.diff(self.ids, prepend=0), self.sizes]).astype("<i4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> _Frequencies:
        steps, sizes = np.frombuffer(zlib.decompress(data), "<i4").reshape(2, -1)
        return cls(np.cumsum(steps, dtype=np.int32), sizes)


class _Models:
    """What each of the blocks has learned so far."""

    def __init__(self, blocks: int):
        self.lane = np.arange(blocks) * _SLOTS
        self.after_two = np.full(blocks * _SLOTS, -1, np.int16)
        self.after_one = np.full(blocks * _SLOTS, -1, np.int16)
        self.trust_two = np.full(blocks, 1024, np.int64)  # of 4096
        self.trust_one = np.full(blocks, 1024, np.int64)
        self.one = self.two = np.zeros(blocks, np.int64)

    def predict(self):
        """Predicted places of order 2 and 1, and how many of the 4096 parts order 2, 1 and 0 get."""
        mixed = self.one * 40503
        self.slot_one = self.lane + ((mixed >> 4) & (_SLOTS - 1))
        self.slot_two = self.lane + (((mixed + self.two * 30011) >> 3) & (_SLOTS - 1))
        two, one = self.after_two.take(self.slot_two), self.after_one.take(self.slot_one)
        self.known_two, self.known_one = two >= 0, one >= 0
        space_two = self.trust_two * self.known_two
        left = 4096 - space_two
        space_one = ((left * self.trust_one) >> 12) * (self.known_one & (one != two))
        return two, one, space_two, space_one, left - space_one

    def learn(self, places, hit_two, hit_one) -> None:
        """Take in the place of the id that came in each block, and whether order 2 and 1 had predicted it."""
        self.trust_two += ((hit_two * 3904 + 64 - self.trust_two) >> 4) * self.known_two
        self.trust_one += ((hit_one * 3904 + 64 - self.trust_one) >> 4) * (self.known_one & ~hit_two)
        self.after_two[self.slot_two] = places
        self.after_one[self.slot_one] = places
        self.two, self.one = self.one, places.astype(np.int64)


def _share(hit_two, hit_one, space_two, space_one, space_zero, start, size):
    """Begin and size of the ids' code space, given their place at order 0."""
    begin = np.where(hit_one, space_two << _CUTS, ((space_two + space_one) << _CUTS) + space_zero * start)
    size = np.where(hit_one, space_one << _CUTS, space_zero * size)
    return np.where(hit_two, 0, begin).view(_U), np.where(hit_two, space_two << _CUTS, size).view(_U)


class _Writer:
    """A range coder for each block, which writes 32-bit words."""

    def __init__(self, blocks: int, most_words: int):
        self.low, self.width = np.zeros(blocks, _U), np.full(blocks, (1 << 64) - 1, _U)
        self.words, self.used = np.zeros((most_words, blocks), np.uint32), np.zeros(blocks, np.int64)
        self.blocks = np.arange(blocks)

    def put(self, begin, size, bits, blocks=_ALL) -> None:
        """Narrow the code of some blocks to a part of their space, which counts as 2**bits."""
        part = self.width[blocks] >> bits
        begin = part * begin
        low = self.low[blocks] + begin
        self.low[blocks], self.width[blocks] = low, part * size
        if len(over := (low < begin).nonzero()[0]):
            # The sum went beyond 64 bits, so one is carried to the words before.
            over = self.blocks[blocks][over]
            at = self.used[over] - 1
            while len(over):
                self.words[at, over] += np.uint32(1)
                more = self.words[at, over] == 0
                over, at = over[more], at[more] - 1
        if len(ready := (self.width < _BOTTOM).nonzero()[0]):
            self._move_on(ready)
            self.width[ready] <<= _WORD

    def _move_on(self, ready) -> None:
        low = self.low[ready]
        self.words[self.used[ready], ready] = low >> _WORD
        self.used[ready] += 1
        self.low[ready] = low << _WORD

    def finish(self) -> tuple[bytes, np.ndarray]:
        """All blocks one after another, and the size of each in bytes."""
        for _ in range(2):
            self._move_on(self.blocks)
        words = self.words[: self.used.max()].T
        return words[np.arange(words.shape[1]) < self.used[:, None]].astype("<u4").tobytes(), self.used * 4


class _Reader:
    """Reads what :class:`_Writer` wrote."""

    def __init__(self, data: bytes, sizes: np.ndarray):
        self.words = np.frombuffer(data, "<u4")
        self.place = (np.cumsum(sizes) - sizes) // 4
        self.width = np.full(len(sizes), (1 << 64) - 1, _U)
        self.code = (self.words[self.place].astype(_U) << _WORD) | self.words[self.place + 1]
        self.place += 2

    def find(self, bits, blocks=_ALL) -> np.ndarray:
        """Where in their space, which counts as 2**bits, the codes of some blocks are."""
        self.part = self.width[blocks] >> bits
        return (self.code[blocks] // self.part).view(np.int64)

    def take(self, begin, size, blocks=_ALL) -> None:
        """Narrow the space just looked at to the part that was found."""
        self.code[blocks] -= self.part * begin
        self.width[blocks] = self.part * size
        if len(ready := (self.width < _BOTTOM).nonzero()[0]):
            place = self.place[ready]
            self.code[ready] = (self.code[ready] << _WORD) | self.words[place]
            self.width[ready] <<= _WORD
            self.place[ready] = place + 1


def compress(ids: np.ndarray, block: int = BLOCK) -> tuple[bytes, np.ndarray]:
    """The coded blocks one after another and the size of each in bytes. Ids are below 2**31."""
    blocks = -(-len(ids) // block)
    if not blocks:
        return b"", np.zeros(0, np.int64)
    ids = np.asarray(ids, np.int32)
    frequencies, places = _Frequencies.count(ids)
    # The last block is filled up with its last id. All blocks lie side by side.
    steps = min(block, len(ids))
    grid, id_grid = (np.pad(a, (0, blocks * steps - len(a)), "edge").reshape(blocks, steps).T for a in (places, ids))
    models, coder = _Models(blocks), _Writer(blocks, 2 * steps + 2)
    for at, now in enumerate(np.ascontiguousarray(grid)):
        two, one, *spaces = models.predict()
        hit_two, hit_one, wide = now == two, now == one, now.astype(np.int64)
        coder.put(*_share(hit_two, hit_one, *spaces, frequencies.starts[wide], frequencies.sizes[wide]), _SPACE)
        if frequencies.rare >= 0 and len(rare := (now == frequencies.rare).nonzero()[0]):
            written = id_grid[at, rare]
            for half in (written >> 16, written & 0xFFFF):
                coder.put(half.astype(_U), _U(1), _U(16), rare)
        models.learn(now, hit_two, hit_one)
    table = frequencies.to_bytes()
    data, sizes = coder.finish()
    return table + data, np.r_[len(table), sizes]


def decompress(data: bytes, sizes: np.ndarray, count: int, block: int = BLOCK) -> np.ndarray:
    """The ``count`` ids of blocks made by :func:`compress`."""
    if not len(sizes):
        return np.zeros(0, np.int32)
    frequencies = _Frequencies.from_bytes(data[: sizes[0]])
    place_at = np.repeat(np.arange(len(frequencies.ids), dtype=np.int16), frequencies.sizes)
    blocks, steps = len(sizes) - 1, min(block, count)
    models, coder = _Models(blocks), _Reader(data[sizes[0] :], sizes[1:])
    grid, written = np.zeros((steps, blocks), np.int16), []
    for at in range(steps):
        two, one, space_two, space_one, space_zero = models.predict()
        spot = coder.find(_SPACE)
        hit_two = spot < space_two << _CUTS
        begin_zero = (space_two + space_one) << _CUTS
        hit_one = (spot < begin_zero) & ~hit_two
        # Whole numbers this small are divided exactly as floating-point numbers.
        now = place_at[(np.maximum(spot - begin_zero, 0) / space_zero).astype(np.int64)]
        now = np.where(hit_two, two, np.where(hit_one, one, now))
        wide = now.astype(np.int64)
        coder.take(*_share(hit_two, hit_one, space_two, space_one, space_zero, frequencies.starts[wide], frequencies.sizes[wide]))
        if frequencies.rare >= 0 and len(rare := (now == frequencies.rare).nonzero()[0]):
            found = np.zeros(len(rare), np.int64)
            for _ in range(2):
                half = coder.find(_U(16), rare)
                coder.take(half.view(_U), _U(1), rare)
                found = (found << 16) | half
            written.append((at, rare, found))
        models.learn(now, hit_two, hit_one)
        grid[at] = now
    ids = frequencies.ids.take(grid.T)
    for at, rare, found in written:
        ids[rare, at] = found
    return ids.ravel()[:count]


class _Page(NamedTuple):
    """Documents that are waiting to be written together."""

    ids: list
    counts: list
    doc_ids: list


_FIELDS = (
    "task int, page int, n_tokens long, doc_ids array<long>, counts array<long>, "
    "block_bytes array<int>, checksums array<long>, blocks binary"
)


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    page_tokens: int = 1 << 22,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Encode every text with the tokenizer file and write the ids to ``path`` by ascending id.

    ``end_id`` ends each document. NULL and empty texts have only that. Rows that repeat an id
    are all written. A page has up to ``page_tokens`` ids, or one longer document.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches):
        encoder, task = shared_encoder(definition.value), TaskContext.get().partitionId()
        waiting, page, held = _Page([], [], []), 0, 0
        for batch in batches:
            texts = batch.column(1)
            for first, last in text_arrays.slices(text_arrays.utf8_column(texts)[1]):
                ids, counts = encoder(texts.slice(first, last - first))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                if held and held + len(ids) > page_tokens:
                    yield _write_page(task, page, waiting)
                    waiting, page, held = _Page([], [], []), page + 1, 0
                waiting.ids.append(ids)
                waiting.counts.append(counts + 1)
                waiting.doc_ids.append(batch.column(0).slice(first, last - first))
                held += len(ids)
        if held:
            yield _write_page(task, page, waiting)

    ordered = documents.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(run, _FIELDS).write.option("compression", "none").parquet(path)


def _write_page(task: int, page: int, waiting: _Page) -> pa.RecordBatch:
    ids = np.concatenate(waiting.ids)
    data, sizes = compress(ids)
    ends = np.cumsum(sizes)
    view = memoryview(data)
    sums = [crc32(view[b - s : b]) for b, s in zip(ends.tolist(), sizes.tolist(), strict=True)]
    row = {
        "task": [task], "page": [page], "n_tokens": [len(ids)], "doc_ids": [[i for a in waiting.doc_ids for i in a.to_pylist()]],
        "counts": [np.concatenate(waiting.counts)], "block_bytes": [sizes.astype(np.int32)], "checksums": [sums], "blocks": [data],
    }
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row.values(), kinds, strict=True)], names=list(row))


def read_page(blocks: bytes, sizes: np.ndarray, checksums: np.ndarray, count: int) -> np.ndarray:
    """The ids of a page. A block that does not match its checksum is an error that names it."""
    at, view = 0, memoryview(blocks)
    for block, (size, checksum) in enumerate(zip(sizes.tolist(), checksums.tolist(), strict=True)):
        if crc32(view[at : at + size]) != checksum:
            raise ValueError(f"block {block} is damaged")
        at += size
    return decompress(blocks, sizes, count)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Per document of a token table: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and its ``ids``.

    ``start`` counts the ids of all documents before it, and the checksum is that of its ids as
    little-endian unsigned 32-bit numbers.
    """
    pages = spark.read.parquet(path)
    # One small row per page goes through this window.
    before = Window.orderBy("task", "page").rowsBetween(Window.unboundedPreceding, -1)
    starts = pages.select("task", "page", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("page_start"))
    fields = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(i)[row] for i, name in enumerate(batch.schema.names)}
                sizes, sums, counts = (value[c].values.to_numpy() for c in ("block_bytes", "checksums", "counts"))
                ids = read_page(value["blocks"].as_py(), sizes, sums, value["n_tokens"].as_py())
                ends = np.cumsum(counts)
                view = memoryview(ids.astype("<u4").tobytes())
                sums = [crc32(view[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                columns = [value["doc_ids"].values, pa.array(ends - counts + value["page_start"].as_py()), pa.array(counts), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(ids)))
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in fields.split(", ")])

    return pages.join(starts, ["task", "page"]).mapInArrow(run, fields)
