"""Encode texts into SentencePiece ids and decode them again.

A text is cut into pieces of a given vocabulary so that the sum of the pieces' scores is the
highest possible. An Aho-Corasick automaton over all pieces reads the text once; at each
character its output links give every piece that ends there, and each of them may improve
the best score known for that position (Viterbi). Characters without a piece are spelled
as UTF-8 bytes where the vocabulary has byte pieces.

No piece reaches over the start of a word, so words are cut one at a time and each distinct
word only once per task.

The ids are those of the SentencePiece library for a unigram model with these pieces and
scores. A model trained by merging pairs has the same pieces, but its own library picks
among them by merge order and so may cut some words otherwise; both decode to the same text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edrlens.llm.columns import map_texts
from edrlens.llm.unit_cache import UnitEncoder, gather

_BLANK = "▁"
#: What an unknown character costs beyond the lowest score of any piece.
_UNKNOWN_PENALTY = 10.0
#: Words begin at a blank that does not follow another.
_WORD = re.compile(r"(?<=[^ ]) ")


class Vocabulary(NamedTuple):
    """Pieces with scores, and what stands for characters outside them."""

    pieces: list[str]
    scores: list[float]
    plain: list[bool]
    bytes: list[int]
    unknown: int

    @classmethod
    def parse(cls, model: bytes) -> Vocabulary:
        """The vocabulary of a model file. Models that rewrite texts before cutting them are not supported."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        if processor.normalize("ﬁ  Á ") != _BLANK + "ﬁ  Á ".replace(" ", _BLANK):
            raise ValueError("this model changes texts before cutting them into pieces")
        ids = range(processor.get_piece_size())
        pieces = [processor.id_to_piece(i) for i in ids]
        special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) or processor.is_byte(i) for i in ids]
        if any(_BLANK in p.lstrip(_BLANK) for p in pieces):
            raise ValueError("this model has pieces of more than one word")
        spelled = {pieces[i]: i for i in ids if processor.is_byte(i)}
        return cls(
            pieces, [processor.get_score(i) for i in ids], [not s for s in special],
            [spelled[f"<0x{b:02X}>"] for b in range(256)] if len(spelled) == 256 else [], processor.unk_id(),
        )


class PieceEncoder:
    """Cuts texts into the pieces with the highest total score."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(vocabulary.pieces):
            if vocabulary.plain[i]:
                self.automaton.add_word(piece, (len(piece), vocabulary.scores[i], i))
        self.automaton.make_automaton()
        plain = [i for i, is_plain in enumerate(vocabulary.plain) if is_plain]
        self.characters = {vocabulary.pieces[i] for i in plain if len(vocabulary.pieces[i]) == 1}
        self.unknown_score = min(vocabulary.scores[i] for i in plain) - _UNKNOWN_PENALTY
        self.units = UnitEncoder(self._encode, limit=400_000)

    def cut(self, text: str) -> list[int]:
        """Ids of a text whose blanks are already written as visible characters."""
        size = len(text)
        best, begin, chosen = [float("-inf")] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
        best[0], read = 0.0, 0
        for at, (length, score, piece) in self.automaton.iter(text):
            while read < at:
                self._allow_unknown(text, read, best, begin, chosen)
                read += 1
            start = at + 1 - length
            if best[start] + score > best[at + 1]:
                best[at + 1], begin[at + 1], chosen[at + 1] = best[start] + score, start, piece
        for at in range(read, size):
            self._allow_unknown(text, at, best, begin, chosen)
        ids, end = [], size
        while end:
            start, piece = begin[end], chosen[end]
            if piece >= 0:
                ids.append(piece)
            elif self.vocabulary.bytes:
                ids += [self.vocabulary.bytes[b] for b in reversed(text[start:end].encode())]
            else:
                ids.append(self.vocabulary.unknown)
            end = start
        return ids[::-1]

    def _allow_unknown(self, text, at, best, begin, chosen) -> None:
        """Let the character at ``at`` stand for itself if no piece does."""
        if text[at] not in self.characters and best[at] + self.unknown_score > best[at + 1]:
            best[at + 1], begin[at + 1], chosen[at + 1] = best[at] + self.unknown_score, at, -1

    def _encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.cut(_BLANK + unit.replace(" ", _BLANK)) for unit in units]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum())), lengths

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each has; NULL and empty have none."""
        return self.units([self._words(text) for text in texts])

    @staticmethod
    def _words(text: str | None) -> list[str]:
        if not text:
            return []
        return _WORD.split(text) if "  " in text or text[0] == " " else text.split(" ")


class PieceDecoder:
    """Turns ids back into texts."""

    def __init__(self, vocabulary: Vocabulary):
        spelled = {piece: byte for byte, piece in enumerate(vocabulary.bytes)}
        parts = []
        for i, piece in enumerate(vocabulary.pieces):
            if i in spelled:
                parts.append(bytes([spelled[i]]))
            elif i == vocabulary.unknown:
                parts.append(" \u2047 ".encode())
            else:
                parts.append(piece.replace(_BLANK, " ").encode() if vocabulary.plain[i] else b"")
        self.pool = np.frombuffer(b"".join(parts), np.uint8)
        self.lengths = np.array([len(p) for p in parts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def __call__(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """One text for each run of ``counts`` ids. Bytes that are not UTF-8 become U+FFFD."""
        lengths = self.lengths[ids]
        data = gather(self.pool, self.starts[ids], lengths)
        ends = np.r_[0, np.cumsum(lengths)][np.cumsum(counts)]
        starts = np.r_[0, ends[:-1]] if len(ends) else ends
        # Encoding puts a blank before each text; it is taken off again.
        blank = (ends > starts) & (np.r_[data, 0][starts] == ord(" "))
        keep = np.ones(len(data), bool)
        keep[starts[blank]] = False
        offsets = np.r_[0, np.cumsum(ends - starts - blank)].astype(np.int64)
        data = data[keep]
        made = pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        try:
            made.validate(full=True)
        except pa.ArrowInvalid:
            raw = data.tobytes()
            made = pa.array([raw[a:b].decode(errors="replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
        return made.cast(pa.string())


def read_model(path: str) -> bytes:
    """A model file's content, to be sent to tasks that may not see the file."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _shared_encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process, so that later tasks know the words of earlier ones."""
    return PieceEncoder(Vocabulary.parse(model))


def encode_texts(documents: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its piece ids as ``ids``. NULL and empty texts have none."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        encoder = _shared_encoder(shared.value)

        def compute(texts):
            ids, counts = encoder(texts.to_pylist())
            return {"ids": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(ids.astype(np.int32)))}

        return compute

    return map_texts(documents, start, {"ids": T.ArrayType(T.IntegerType())}, [doc_id], text)


def decode_texts(encoded: DataFrame, model: bytes, keep: list[str], ids: str = "ids", text: str = "text") -> DataFrame:
    """The columns ``keep`` and the decoded ``text``. NULL ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*(encoded.schema[c] for c in keep), T.StructField(text, T.StringType())])

    def run(batches):
        decoder = PieceDecoder(Vocabulary.parse(shared.value))
        for batch in batches:
            lists = batch.column(len(keep))
            counts = np.array(lists.value_lengths().fill_null(0), np.int64)
            texts = decoder(np.asarray(lists.flatten(), np.int64), counts)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], texts], names=[*keep, text])

    return encoded.select(*(f"`{c}`" for c in keep), F.col(f"`{ids}`").alias("__ids")).mapInArrow(run, schema)


def encode_and_check(documents: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its ``ids``, their number ``n_ids`` and whether they decode to the text.

    A text that holds the vocabulary's own sign for a blank comes back with a plain blank. NULL
    counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        encoder = _shared_encoder(shared.value)
        decoder = PieceDecoder(encoder.vocabulary)

        def compute(texts):
            ids, counts = encoder(texts.to_pylist())
            same = pa.compute.equal(decoder(ids, counts), texts.fill_null(""))
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(ids.astype(np.int32)))
            return {"ids": lists, "n_ids": pa.array(counts), "round_trip": same}

        return compute

    added = {"ids": T.ArrayType(T.IntegerType()), "n_ids": T.LongType(), "round_trip": T.BooleanType()}
    return map_texts(documents, start, added, [doc_id], text)
