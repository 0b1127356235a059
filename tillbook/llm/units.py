"""Represent texts as byte or word units so that the same suffix sort finds repeats of either."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import expand_ranges, flatten_to_bytes

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))


class ByteUnits:
    """Treats each byte of `data` as a unit. `offsets` marks the text boundaries, in units."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten_to_bytes(texts)

    def sketch(self) -> np.ndarray:
        """Return a one-byte hash per unit. Equal units hash equally in any position or batch."""
        return self.data

    def symbols(self) -> np.ndarray:
        """Return an integer id per unit. Within this batch, ids match exactly when units do."""
        return self.data

    def byte_range(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the unit ranges [`start`, `end`) to byte ranges in `data`."""
        return start, end


class WordUnits:
    """Treats a word, its surrounding whitespace and one byte of each adjacent word as a unit.

    A run of n units is therefore a minimal substring with n + 2 words, and every string with that
    many words contains one. Extracting such a run from its text preserves its units.
    """

    def __init__(self, texts: pa.Array):
        self.data, offsets = flatten_to_bytes(texts)
        in_word = np.frombuffer(self.data.tobytes().translate(_IS_WORD_BYTE), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        first_bytes, last_bytes = (
            np.flatnonzero(in_word & ~mask)
            for mask in (continues_word[:-1], continues_word[1:])
        )
        word_offsets = np.searchsorted(first_bytes, offsets)
        unit_counts = np.maximum(np.diff(word_offsets) - 2, 0)
        self.offsets = np.append(0, np.cumsum(unit_counts))
        self._firsts = first_bytes
        self._words = expand_ranges(word_offsets[:-1] + 1, unit_counts)[1]
        self._starts, self._ends = (
            last_bytes[self._words - 1],
            first_bytes[self._words + 1] + 1,
        )

    def sketch(self) -> np.ndarray:
        bigram_hashes = self.data * np.uint8(167) ^ np.roll(self.data, -1) * np.uint8(
            59
        )
        return np.add.reduceat(bigram_hashes, self._firsts, dtype=np.uint8)[self._words]

    def symbols(self) -> np.ndarray:
        sizes = self._ends - self._starts
        offsets_and_data = (
            np.append(0, np.cumsum(sizes)),
            self.data[expand_ranges(self._starts, sizes)[1]],
        )
        buffers = [None, *map(pa.py_buffer, offsets_and_data)]
        units = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
        return units.dictionary_encode().indices.to_numpy()

    def byte_range(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._starts[start], self._ends[end - 1]


class MatchLength(NamedTuple):
    """The minimum `length` of a repeated substring, measured in `units`."""

    units: type[ByteUnits] | type[WordUnits]
    length: int


def length_in_bytes(num_bytes: int) -> MatchLength:
    if num_bytes < 1:
        raise ValueError("A repeat must have at least 1 byte")
    return MatchLength(ByteUnits, num_bytes)


def length_in_words(num_words: int) -> MatchLength:
    if num_words < 3:
        raise ValueError("A repeat must have at least 3 words")
    return MatchLength(WordUnits, num_words - 2)
