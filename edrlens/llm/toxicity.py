"""Toxicity scores that see through disguised spelling.

Insults are often written so that word lists miss them: ``1d10t``, ``i.d.i.o.t``, ``stuuupid``.
The writer's text is taken as sent through a noisy channel that may have swapped letters for
symbols that look like them, put separators between letters, or repeated letters. Every
doubtful piece becomes a lattice of possible readings, and the Viterbi algorithm picks the one
that is likeliest under a letter model of the whole corpus. Pieces that can only be read in one
way are left alone.

The restored texts are then scored by their words and how these begin, since insults inflect.
A word speaks for toxicity if labelled texts show it beyond chance; innocent words weigh nothing,
so that more of them can't hide an insult.
Near copies count once, or else a text copied often would make all its words suspect.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edrlens.llm import text_arrays
from edrlens.llm.columns import map_texts
from edrlens.workspace import new_run_dir

#: Letters that a symbol may stand for.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
SEPARATORS = " .,-_*/"

#: What each kind of noise costs, in the letter model's unit (natural logarithms of chances).
_AS_LETTER, _MARK_AROUND, _DIGIT_AROUND, _NOISE_WITHIN, _TWICE, _MORE_OFTEN, _SPACED = 1.0, 1.5, 5.0, 8.0, 5.0, 1.0, 0.5

#: Kinds of letters: 1 to 26 for a to z, 27 for all others (by byte), 0 for the edge of a word.
_KINDS = 28
_KIND = np.zeros(256, np.int64)
_KIND[ord("a") : ord("z") + 1] = _KIND[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_KIND[128:] = 27
_KIND_OF = _KIND.tolist()
_IS_LETTER = _KIND > 0
_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in READINGS])
_IS_SEPARATOR = np.isin(np.arange(256), [ord(c) for c in SEPARATORS])

#: Words and their first 4, 5 and 6 bytes are hashed into 2**18 slots.
_SLOT_BITS = 18
_STEMS = (4, 5, 6)


def _count_letters(texts: pa.Array) -> np.ndarray:
    """How often each kind of letter follows each two others within words, edges included."""
    data, offsets = text_arrays.utf8_column(texts)
    kinds = np.r_[0, 0, np.insert(_KIND[data], offsets[1:-1], 0), 0]
    first, second, third = kinds[:-2], kinds[1:-1], kinds[2:]
    first = np.where(second == 0, 0, first)
    return np.bincount((first * _KINDS + second) * _KINDS + third, minlength=_KINDS**3)


class LetterModel:
    """Restores disguised pieces of text; ``counts`` are those of :func:`count_letters`."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(_KINDS, _KINDS, _KINDS).astype(float)
        pairs = counts.sum(axis=0) + 0.5
        pairs /= pairs.sum(axis=1, keepdims=True)
        chance = (counts + 20 * pairs) / (counts.sum(axis=2, keepdims=True) + 20)
        self.costs = -np.log(chance)
        self.costs[0, 0, 0] = 0
        #: A letter written twice is ordinary spelling unless the corpus hardly has it there.
        self.odd = chance < 0.002
        self._cost = self.costs.tolist()
        self._known: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    def read(self, piece: str) -> str:
        """The likeliest reading of a piece, in lower case."""
        # Of all readings that end in the same two letters, only the cheapest can win.
        best = {(0, 0): (0.0, None)}
        runs = [(symbol, len(list(run))) for symbol, run in groupby(piece.lower())]
        for at, (symbol, length) in enumerate(runs):
            options, reached = _options(symbol, length, 0 < at < len(runs) - 1), {}
            for state, (cost, path) in best.items():
                for reading, letters, penalty in options:
                    (a, b), total = state, cost + penalty
                    for kind in letters:
                        total += self._cost[a][b][kind]
                        a, b = (b, kind) if kind else (0, 0)
                    if (a, b) not in reached or total < reached[a, b][0]:
                        reached[a, b] = (total, (path, reading))
            best = reached
        _, path = min(((cost + self._cost[a][b][0], path) for (a, b), (cost, path) in best.items()), key=lambda x: x[0])
        readings = []
        while path:
            path, reading = path
            readings.append(reading)
        return "".join(reversed(readings))

    def restore(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts, given as in :func:`text_arrays.utf8_column`, with all doubtful pieces restored."""
        start, end = self._doubtful(data, offsets)
        if not len(start):
            return data, offsets
        if len(self._known) > 500_000:
            self._known.clear()
        raw, pieces, grown, at = data.tobytes(), [], [], 0
        for a, b in zip(start.tolist(), end.tolist(), strict=True):
            piece = raw[a:b]
            restored = self._known.get(piece)
            if restored is None:
                restored = self._known[piece] = self.read(piece.decode()).encode()
            pieces += (raw[at:a], restored)
            grown.append(len(restored) - (b - a))
            at = b
        pieces.append(raw[at:])
        moved = np.r_[0, np.cumsum(grown)][np.searchsorted(start, offsets)]
        return np.frombuffer(b"".join(pieces), np.uint8), offsets + moved

    def _doubtful(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the pieces that can be read in several ways."""
        start, end = text_arrays.find_runs(data, offsets, _IS_LETTER | _IS_SYMBOL)
        if not len(start):
            return start, end
        marks = np.zeros(len(data) + 1, np.int32)
        kinds = _KIND[data].astype(np.int8)
        twice = np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] > 0) & (kinds[1:] < 27)) + 1
        before = np.where(twice > 1, kinds[twice - 2], 0)
        marks[twice[self.odd[before, kinds[twice], kinds[twice]]] + 1] = 1
        marks = np.cumsum(marks)
        letters, symbols = (np.r_[0, np.cumsum(table[data], dtype=np.int32)] for table in (_IS_LETTER, _IS_SYMBOL))
        has_letter = letters[end] > letters[start]
        doubtful = has_letter & ((symbols[end] > symbols[start]) | (marks[end] > marks[start]))
        # Three or more single characters with one separator between each are one piece.
        joined = (end[:-1] - start[:-1] == 1) & (end[1:] - start[1:] == 1) & (start[1:] - end[:-1] == 1)
        joined &= _IS_SEPARATOR[data[np.minimum(end[:-1], len(data) - 1)]]
        joined &= np.searchsorted(offsets, start[1:], "right") == np.searchsorted(offsets, start[:-1], "right")
        first = np.flatnonzero(np.r_[True, ~joined])
        last = np.r_[first[1:], len(start)] - 1
        spaced = (last - first >= 2) & (letters[end[last]] > letters[start[first]])
        chosen = spaced | ((first == last) & doubtful[first])
        # Two single characters side by side stay apart.
        apart = np.flatnonzero((last - first == 1))
        alone = np.r_[first[apart], last[apart]]
        alone = alone[doubtful[alone]]
        begins, ends = np.r_[start[first[chosen]], start[alone]], np.r_[end[last[chosen]], end[alone]]
        order = np.argsort(begins)
        return begins[order], ends[order]


def _options(symbol: str, length: int, within: bool) -> list[tuple[str, list[int], float]]:
    """Readings of a run of one symbol within or at the edge of a piece: text, kinds of its letters, and cost."""
    if symbol in READINGS:
        found = [("", _NOISE_WITHIN if within else _DIGIT_AROUND if symbol.isdigit() else _MARK_AROUND)]
        for letter in READINGS[symbol]:
            found.append((letter, _AS_LETTER + _TWICE * (length > 1)))
            if length > 1:
                found.append((2 * letter, 2 * _AS_LETTER + _MORE_OFTEN * (length > 2)))
    elif symbol in SEPARATORS:
        found = [("", _SPACED), (" ", 0.0)]
    elif length > 1:
        found = [(symbol, _MORE_OFTEN if length > 2 else _TWICE), (2 * symbol, _MORE_OFTEN * (length > 2))]
    else:
        found = [(symbol, 0.0)]
    return [(text, [_KIND_OF[byte] for byte in text.encode()], cost) for text, cost in found]


def fit_letters(documents: DataFrame, text: str = "text") -> LetterModel:
    """A letter model of all texts. NULL texts count as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_KINDS**3, np.int64)
        for batch in batches:
            texts = batch.column(0)
            for first, last in text_arrays.slices(text_arrays.utf8_column(texts)[1], 1 << 20):
                total += _count_letters(texts.slice(first, last - first))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["at", "n"])

    texts = documents.select(F.col(f"`{text}`").cast("string"))
    found = texts.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_KINDS**3, np.int64)
    counts[found["at"].to_numpy()] = found["n"].to_numpy()
    return LetterModel(counts)


class ToxicityModel(NamedTuple):
    """A letter model, the weight of every word slot, and the level and slope of the score."""

    letters: LetterModel
    weights: np.ndarray
    level: float
    slope: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance from 0 to 1 that each text is toxic."""
        data, offsets = self.letters.restore(*text_arrays.utf8_column(texts))
        row, slots = _slots(data, offsets)
        telling = np.flatnonzero(self.weights[slots])
        row, slots = _distinct(row[telling], slots[telling])
        evidence = np.bincount(row, self.weights[slots], len(texts))
        return _chance(self.level + self.slope * evidence)


def _slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and slot of every word and of its beginnings."""
    start, end = text_arrays.find_runs(data, offsets, _IS_LETTER)
    row = np.searchsorted(offsets, start, "right") - 1
    hashes = text_arrays.hash_ranges(data, start, end, *(np.minimum(start + n, end) for n in _STEMS))
    # A beginning is not the same as a whole word of the same letters.
    slots = np.concatenate([text_arrays.mix(h + np.uint64(i > 0)) >> np.uint64(64 - _SLOT_BITS) for i, h in enumerate(hashes)])
    return np.tile(row, len(hashes)), slots.astype(np.int64)


def _distinct(row: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = np.unique((row << _SLOT_BITS) | slots)
    return found >> _SLOT_BITS, found & ((1 << _SLOT_BITS) - 1)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _telling_weights(toxic: np.ndarray, all_: np.ndarray, n_toxic: int, n_all: int) -> np.ndarray:
    """The weight of each slot by how many toxic texts, and texts in all, have it.

    It is the logarithm of how much commoner the slot is in toxic texts, and 0 unless a
    likelihood-ratio test finds that beyond chance, given how many slots are tested.
    """
    clean, base = all_ - toxic, n_toxic / max(n_all, 1)
    share = toxic / np.maximum(all_, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        strength = 2 * (np.nan_to_num(toxic * np.log(share / base)) + np.nan_to_num(clean * np.log((1 - share) / (1 - base))))
    weights = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_all - n_toxic + 1))
    return np.where((share > base) & (strength > 2 * np.log(100 * max((all_ > 0).sum(), 1))), weights, 0.0)


def _fit_chance(evidence: np.ndarray, toxic: np.ndarray, all_: np.ndarray) -> tuple[float, float]:
    """Level and slope of a logistic curve through counts of toxic texts by evidence."""
    design, beta = np.c_[np.ones(len(evidence)), evidence], np.zeros(2)
    keep = np.array([1e-3, 1e-1])  # a weak pull to 0, for evidence that tells the texts apart completely
    for _ in range(50):
        p = _chance(design @ beta)
        slope = design.T @ (toxic - all_ * p) - keep * beta
        curve = (design * (all_ * p * (1 - p))[:, None]).T @ design + np.diag(keep)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(max(beta[1], 0))


def fit_toxicity(
    labelled: DataFrame, labels: DataFrame, letters: LetterModel, most_labels: int = 200_000, doc_id: str = "doc_id", text: str = "text"
) -> ToxicityModel:
    """Learn word weights from the texts of ``labelled`` and the column ``toxic`` (0 or 1) of ``labels``.

    About ``most_labels`` labels are used at most, picked by a hash of their id. Rows without a
    text, a word or a label are left out. Without any, every text later scores 0.
    """
    spark = labelled.sparkSession
    known = labels.select(F.col(f"`{doc_id}`").alias("id"), F.col("toxic").cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    share = min(1.0, most_labels / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))).groupBy("id").agg(F.max("toxic").alias("toxic"))
    chosen = labelled.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text")).join(F.broadcast(known), "id")

    shared = spark.sparkContext.broadcast(letters)

    def start():
        def describe(texts: pa.Array) -> dict:
            data, offsets = shared.value.restore(*text_arrays.utf8_column(texts))
            row, slots = _distinct(*_slots(data, offsets))
            ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
            slots = pa.ListArray.from_arrays(pa.array(ends), pa.array(slots.astype(np.int32)))
            # Near copies share most of their runs of five words, so most likely also the least one.
            runs, rows = text_arrays.shingles(text_arrays.find_words(data, offsets, _IS_LETTER), 5)
            first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])[: len(rows)]
            copy = np.zeros(len(texts), np.int64)
            if len(first):
                copy[rows[first]] = np.minimum.reduceat(runs, first).view(np.int64)
            return {"slots": slots, "copy": copy}

        return describe

    path = new_run_dir(spark, "toxicity")
    described = map_texts(chosen, start, {"slots": T.ArrayType(T.IntegerType()), "copy": T.LongType()}, ["toxic"], slice_bytes=1 << 20)
    described.where(F.size("slots") > 0).groupBy("copy", "toxic").agg(F.first("slots").alias("slots")).write.parquet(path)
    learned = spark.read.parquet(path)
    n_all, n_toxic = learned.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    weights = np.zeros(1 << _SLOT_BITS)
    if not n_all:
        return ToxicityModel(letters, weights, -30.0, 0.0)
    counts = learned.select("toxic", F.explode("slots").alias("slot")).groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).toArrow()
    weights[counts["slot"].to_numpy()] = _telling_weights(counts["toxic"].to_numpy(), counts["n"].to_numpy(), n_toxic, n_all)

    weight_of = spark.sparkContext.broadcast(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(1)
            total = np.r_[0, np.cumsum(weight_of.value[slots.flatten().to_numpy()])]
            ends = np.r_[0, np.cumsum(slots.value_lengths().to_numpy())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.round(np.diff(total[ends]), 1))], ["toxic", "evidence"])

    levels = learned.select("toxic", "slots").mapInArrow(weigh, "toxic int, evidence double").groupBy("evidence").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")
    ).toArrow()
    return ToxicityModel(letters, weights, *_fit_chance(*(levels[c].to_numpy().astype(float) for c in ("evidence", "toxic", "n"))))


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The columns ``keep`` (default: all) with ``score``, the chance from 0 to 1 that the text is toxic.

    Texts that are NULL or have no word get the score of a text without any telling word.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda texts: {"score": shared.value.score(texts)}

    return map_texts(documents, start, {"score": T.DoubleType()}, documents.columns if keep is None else keep, text, 1 << 20)


def restore_texts(documents: DataFrame, letters: LetterModel, text: str = "text") -> DataFrame:
    """``documents`` with disguised spelling undone in the column ``text``; NULL becomes empty."""
    shared = documents.sparkSession.sparkContext.broadcast(letters)

    def restore(texts: pa.Array) -> dict:
        data, offsets = shared.value.restore(*text_arrays.utf8_column(texts))
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data.tobytes())]
        return {text: pa.LargeStringArray.from_buffers(len(texts), buffers[1], buffers[2]).cast(pa.string())}

    return map_texts(documents, lambda: restore, {text: T.StringType()}, documents.columns, text, 1 << 20).select(
        *(F.col(f"`{c}`") for c in documents.columns)
    )
