"""Encode texts by their distinct parts.

Tokenizers cut a text into units, such as a word with the blank before it, and encode each
by itself. Words repeat, so encoding every distinct unit once and gathering the results with
numpy costs a fraction of encoding whole texts, and gives the same ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``pool[start : start + length]`` one after another."""
    ends = np.cumsum(lengths)
    return pool[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class UnitEncoder:
    """Remembers the ids of up to about ``limit`` units, then starts afresh."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self._reset()

    def _reset(self) -> None:
        self.numbers = _Numbers()
        self.pool = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def __call__(self, texts: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each given as its units, and how many each text has."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        return self._gather(self._number(chain.from_iterable(texts), int(sizes.sum())), sizes)

    def encode_column(self, units: pa.Array, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for units in a string column, of which each text has as many as ``sizes`` says."""
        found = units.dictionary_encode()
        numbers = self._number(found.dictionary.to_numpy(zero_copy_only=False), len(found.dictionary))
        return self._gather(numbers[found.indices.to_numpy()], sizes)

    def _number(self, units: Iterable[str], count: int) -> np.ndarray:
        """The numbers of ``count`` units, whose ids are known from then on."""
        if len(self.numbers) > self.limit:
            self._reset()
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, units), np.int64, count)
        if len(self.numbers) > known:
            new = _newest(self.numbers, len(self.numbers) - known)
            ids, lengths = self.encode(new)
            self.pool = np.concatenate([self.pool, ids.astype(np.int32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        return numbers

    def _gather(self, units: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.starts[units + 1] - self.starts[units]
        ids = gather(self.pool, self.starts[units], lengths)
        before = np.r_[0, np.cumsum(lengths)]
        return ids, np.diff(before[np.r_[0, np.cumsum(sizes)]])


def _newest(numbers: dict, count: int) -> list[str]:
    """The ``count`` newest keys, oldest first."""
    return list(islice(reversed(numbers), count))[::-1]
