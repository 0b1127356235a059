"""NumPy and Arrow helpers for executor-side code, each with bounded working memory."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SPAN_BYTES = 2**16

_WHITE_SPACE = re.compile(rb"\s")
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def spans(data: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (offset, chunk) pairs, overlapping so each `width`-byte window lies in one chunk."""
    for start in range(0, len(data) - width + 1, SPAN_BYTES):
        yield start, data[start : start + SPAN_BYTES + width - 1]


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Yield the ASCII-lowercased words of `text` in batches of a few thousand."""
    start = 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + SPAN_BYTES)
        end = separator.start() if separator else len(text)
        if words := text[start:end].lower().split():
            yield words
        start = end


def split_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Split each text into words, defined as runs of bytes where `word_mask` is true.

    Returns each word's text index, start offset and dictionary-encoded bytes.
    """
    is_start = word_mask.copy()
    is_start[1:] &= ~word_mask[:-1]
    text_starts = offsets[offsets < len(data)]
    is_start[text_starts] = word_mask[text_starts]
    starts = np.flatnonzero(is_start)
    word_bytes = data[word_mask]
    word_offsets = np.append(np.flatnonzero(is_start[word_mask]), len(word_bytes))
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    text_ids = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    return text_ids, starts, words.dictionary_encode()


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices whose `sizes` sum to at most `budget`. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        limit = int(np.searchsorted(ends, ends[start] - sizes[start] + budget, "right"))
        yield slice(start, stop := max(limit, start + 1))
        start = stop


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges [start, start + count) into flat arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + counts - np.cumsum(counts))[range_ids],
    )


def iter_matching_pairs(
    keys: np.ndarray, sorted_keys: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Equi-join the two key arrays, yielding their indices about `batch_size` pairs at a time."""
    starts = np.searchsorted(sorted_keys, keys)
    counts = np.searchsorted(sorted_keys, keys, "right") - starts
    for batch in slice_by_budget(counts, batch_size):
        left_idx, right_idx = expand_ranges(starts[batch], counts[batch])
        yield left_idx + batch.start, right_idx


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by `key` to about `target_rows` rows without splitting a group."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        bounds = np.append(
            np.flatnonzero(run_start_mask(batch[key].to_numpy())), len(batch)
        )
        *complete, last = (
            batch[bounds[groups.start] : bounds[groups.stop]]
            for groups in slice_by_budget(np.diff(bounds), target_rows)
        )
        yield from complete
        pending = [last]
    yield from pending


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed


def pack_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Pack each n-gram of up to eight bytes into an integer, preserving lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(max(len(data) - width + 1, 0), ">u8", padded, strides=(1,))
    return words >> np.uint64(64 - 8 * width)


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every `width`-byte window by combining sub-window hashes in pairs."""
    hashed_width = min(width, 8)
    hashes = pack_ngrams(data, hashed_width)
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        hashed_width += step
    return mix64(hashes)


class HashIndex:
    """Hash index for vectorized lookup of distinct, non-zero 64-bit keys.

    `order` is the permutation that sorts the keys by hash slot. Keys within a slot are probed in
    input order, so earlier keys are faster to find.
    """

    def __init__(self, keys: np.ndarray):
        self._bits = len(keys).bit_length() + 1
        slots = self._slots(keys)
        self.order = np.argsort(slots, kind="stable")
        self._keys = np.append(keys[self.order], 0)
        self._starts = np.bincount(slots + 1, minlength=2**self._bits + 1).cumsum(
            dtype=np.int32
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in `order`, or -1 if it is missing."""
        slots = self._slots(keys)
        positions = self._starts.take(slots)
        pending = np.flatnonzero(self._keys.take(positions) != keys)
        while len(pending):
            positions[pending] += 1
            missing = positions[pending] >= self._starts[slots[pending] + 1]
            positions[pending[missing]] = -1
            pending = pending[~missing]
            pending = pending[self._keys[positions[pending]] != keys[pending]]
        return positions
