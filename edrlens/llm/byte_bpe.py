"""Encode texts with a byte-level BPE tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from edrlens.llm import text_arrays
from edrlens.llm.unit_cache import UnitEncoder

#: Whether white space begins with these two bytes of UTF-8, for some characters of a wider range too.
_WHITE = np.zeros((256, 256), bool)
_WHITE[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True
_WHITE[[0xC2, 0xC2, 0xE1, 0xE2, 0xE2, 0xE3], [0x85, 0xA0, 0x9A, 0x80, 0x81, 0x80]] = True
#: A letter never shares a token with one of these behind it, so a text may be cut between them.
_MARKS = ",.\n"
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: New words that the library encodes as one text, as each text costs as much as several words.
_JOINED = 64


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, to be sent to tasks that may not see the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class ByteBpeEncoder:
    """Encodes whole texts without special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.units = UnitEncoder(self._encode)
        # A character of a token stands for a byte, but added tokens are plain text.
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab().items()}
        added = {i: token.content for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        sizes |= {i: len(text.encode()) for i, text in added.items()}
        self.sizes = np.zeros(max(sizes, default=-1) + 1, np.int64)
        self.sizes[list(sizes)] = list(sizes.values())
        # Added tokens must stay whole.
        self.is_mark = np.zeros(256, bool)
        self.is_mark[[ord(mark) for mark in _MARKS if not any(mark in text for text in added.values())]] = True

    def _encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_arrays.utf8_column(pa.array(units, pa.large_string()))
        heads = ~_before_word(data, offsets[:-1])
        heads[::_JOINED] = True
        ids, _ = self._encode_each(_cut(data, offsets[:-1][heads]).to_pylist())
        # The bytes that ids stand for tell where each unit ends.
        ends, wanted = np.cumsum(self.sizes[ids]), offsets[1:]
        last = np.searchsorted(ends, wanted)
        if len(ends) and ends[-1] == wanted[-1] and (ends[last] == wanted).all():
            return ids, np.diff(last, prepend=-1)
        # This tokenizer changes texts before it encodes them.
        return self._encode_each(units)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each has; NULL has none."""
        data, offsets = text_arrays.utf8_column(texts)
        starts = _unit_starts(data, offsets, self.is_mark)
        return self.units.encode_column(_cut(data, starts), np.diff(np.searchsorted(starts, offsets)))


def _cut(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The texts that begin at ``starts`` and end where the next one begins."""
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))


def _before_word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a blank with something other than white space behind it is at these places.

    A word takes the one blank before it, so texts may be cut there, or joined. The last two bytes do not count.
    """
    if len(data) < 3:
        return np.zeros(len(at), bool)
    near = np.minimum(at, len(data) - 3)
    return (near == at) & (data[near] == ord(" ")) & ~_WHITE[data[near + 1], data[near + 2]]


def _unit_starts(data: np.ndarray, offsets: np.ndarray, is_mark: np.ndarray) -> np.ndarray:
    """Where the texts may be cut without a change to their ids, their own starts included."""
    blanks = np.flatnonzero(data == ord(" "))
    cut = np.zeros(len(data) + 1, bool)
    cut[blanks[_before_word(data, blanks)]] = True
    # What follows a text's last blank is another text.
    cut[offsets[1:] - 1] = False
    cut[1 : len(data)] |= _IS_LETTER[data[:-1]] & is_mark[data[1:]]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> ByteBpeEncoder:
    """One encoder per worker process, so that later tasks know the words of earlier ones."""
    # Spark has a task for each core already, so threads of the library would only wait for each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteBpeEncoder(definition)
