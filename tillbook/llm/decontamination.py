"""Benchmark contamination detection using approximate substring matching.

An item allowed k errors is split into k + 1 pieces, so any match must contain at least one piece
exactly (pigeonhole principle). Each exact hit is verified in two stages with Myers' bit-parallel
edit distance (1999): first the small group of pieces around it, vectorized over thousands of hits
in 64-bit words, then the whole item. The first stage has no false negatives, since some group of n
pieces must match with fewer than n errors.

Texts are compared as lowercase UTF-8 bytes, with each run of ASCII punctuation and whitespace
collapsed to a single space.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
)

from tillbook.llm.arrays import (
    slice_by_budget,
    iter_matching_pairs,
    expand_ranges,
    flatten_to_bytes,
    spans,
    hash_windows,
)
from tillbook.llm.files import resolve_filesystem
from tillbook.llm.tables import unique_column_name, settle

_MATCHES_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))
_SPACE = ord(" ")
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256))
_SHORT_ITEM_BYTES = 16
_GROUP_PIECES = 3
_GROUP_BYTES = 64
_FILTER_SHIFT = np.uint64(64 - 20)
_TEXT_BYTES_AT_ONCE, _HITS_AT_ONCE = 2**21, 2**13


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_item_bytes: int = 1,
    block_bytes: int = 2**22,
    column: str = "matches",
) -> DataFrame:
    """Set `column` to the `benchmark` items (item_id, text) found in each row's `text`.

    Each match is a struct of item_id and distance, the minimum edit distance between the item and
    any substring of the text. An item matches if that distance is at most `error_rate` times its
    length. Matches are sorted and deduplicated. Items under 16 bytes would produce false positives,
    so they must match exactly and on word boundaries. Items with no words, or shorter than
    `min_item_bytes`, never match, and duplicate items count once. Null and empty texts have no
    matches, and long texts are searched in full. All rows and other columns are preserved, and
    empty input produces empty output.

    The documents are scanned once and never shuffled. A benchmark of up to `block_bytes` is shipped
    in the task closure. A larger one is staged in blocks of that size, which each task reads
    sequentially.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    text = make_valid_utf8(col("text").cast("string"))
    items = benchmark.select(col("item_id").cast("bigint"), text.alias("text"))
    items = items.filter("text != ''").distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    build_index = partial(
        _PieceIndex, error_rate=error_rate, min_bytes=max(min_item_bytes, 1)
    )
    if total_bytes <= block_bytes:
        indexes, block_uris = [build_index(items.toArrow())], []
    else:
        indexes, block_uris = (
            [],
            settle(items.repartition(-(-total_bytes // block_bytes))).inputFiles(),
        )

    @arrow_udf("array<struct<item_id: bigint, distance: int>>")
    def find_items(texts: pa.Array) -> pa.Array:
        results = [[] for _ in range(len(texts))]
        for index in chain(
            indexes, map(build_index, filter(len, map(_read_block, block_uris)))
        ):
            for batch in slice_by_budget(
                np.diff(flatten_to_bytes(texts)[1]), _TEXT_BYTES_AT_ONCE
            ):
                for matches, new_matches in zip(
                    results[batch], index.search(texts[batch])
                ):
                    matches += new_matches
        return pa.array(results, _MATCHES_TYPE)

    return documents.withColumn(column, sort_array(array_distinct(find_items(text))))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop rows in which `with_benchmark_matches` finds an item, leaving the rest unchanged."""
    matches_col = unique_column_name(documents, "matches")
    annotated = with_benchmark_matches(
        documents, benchmark, column=matches_col, **options
    )
    return annotated.filter(size(matches_col) == 0).drop(matches_col)


def _read_block(uri: str) -> pa.Table:
    file_system, path = resolve_filesystem(unquote(uri))
    with file_system.open_input_file(path) as file:
        return pq.ParquetFile(file).read(use_threads=False)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased words of all texts, each followed by a space, and the text offsets."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    terminated = np.insert(data, offsets[1:], _SPACE).tobytes()
    data = np.frombuffer(terminated.translate(_WORD_BYTES), np.uint8)
    mask = data != _SPACE
    mask[1:] |= data[:-1] != _SPACE
    bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
    return data[mask], np.cumsum([0, *(np.count_nonzero(mask[a:b]) for a, b in bounds)])


def _iter_edit_distances(match_masks: Iterable, length, all_ones) -> Iterator:
    """Yield the minimum edit distance of a substring ending at each text byte (Myers' algorithm).

    `match_masks` provides, for each text byte, a bitmask of the pattern positions equal to it. This
    works on one pattern as arbitrary-precision Python integers, or on many as uint64 arrays.
    """
    # vp/vn and hp/hn mark the positive/negative vertical and horizontal deltas of the DP matrix,
    # and d0 marks the zero diagonal deltas.
    vp = all_ones
    vn = all_ones ^ all_ones
    distance = length
    last_bit = length - 1
    for eq in match_masks:
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance = distance + (hp >> last_bit & 1) - (hn >> last_bit & 1)
        hp <<= 1
        vp = (hn << 1 | ~(d0 | hp)) & all_ones
        vn = hp & d0 & all_ones
        yield distance


def _min_edit_distance(
    item: bytes, text: np.ndarray, starts: Iterable[int], errors: int
) -> int:
    """Return the item's minimum edit distance to a substring within `errors` bytes of a start."""
    masks = [0] * 256
    for position, byte in enumerate(item):
        masks[byte] |= 1 << position
    intervals = []
    for start in sorted(starts):
        if not intervals or start - errors > intervals[-1][1]:
            intervals.append([max(start - errors, 0), 0])
        intervals[-1][1] = start + len(item) + errors
    min_distance = len(item)
    for begin, end in intervals:
        match_masks = map(masks.__getitem__, text[begin:end].tobytes())
        for distance in _iter_edit_distances(
            match_masks, len(item), (1 << len(item)) - 1
        ):
            if (min_distance := min(min_distance, distance)) == 0:
                return 0
    return min_distance


def _is_whole_word_match(item: bytes, text: np.ndarray, start: int) -> bool:
    """Check whether the item occurs at `start`, on word boundaries."""
    is_match = text[start : start + len(item) + 1].tobytes() == item + b" "
    return is_match and (start == 0 or text[start - 1] == _SPACE)


class _PieceIndex:
    """Hash index of the pieces of a block of items, with piece groups for prefiltering hits."""

    def __init__(self, items: pa.Table, error_rate: float, min_bytes: int):
        self.ids = items["item_id"].to_pylist()
        self.data, self.offsets = _normalize_texts(items["text"].combine_chunks())
        self.lengths = np.maximum(np.diff(self.offsets) - 1, 0)
        self.errors = (self.lengths * error_rate).astype(np.int64)
        self.errors[self.lengths < _SHORT_ITEM_BYTES] = 0
        num_pieces = np.where(self.lengths >= min_bytes, self.errors + 1, 0)

        def get_piece_start(item: np.ndarray, piece_idx: np.ndarray) -> np.ndarray:
            return (
                self.offsets[item] + piece_idx * self.lengths[item] // num_pieces[item]
            )

        num_groups = -(-num_pieces // _GROUP_PIECES)
        item, group_idx = expand_ranges(0, num_groups)
        first, end = (
            (group_idx + step) * num_pieces[item] // num_groups[item] for step in (0, 1)
        )
        self.group_item = item
        self.group_errors = end - first - 1
        self.group_start = get_piece_start(item, first)
        self.group_length = np.minimum(
            get_piece_start(item, end) - self.group_start, _GROUP_BYTES
        )
        self.masks = self._nibble_masks()

        group, piece_idx = expand_ranges(first, end - first)
        starts = get_piece_start(item[group], piece_idx)
        widths = get_piece_start(item[group], piece_idx + 1) - starts
        self.filter = np.zeros(1 << (64 - int(_FILTER_SHIFT)), bool)
        self.pieces = {}
        for width in np.unique(widths).tolist():
            selected = np.flatnonzero(widths == width)
            hashes = hash_windows(self.data, width)[starts[selected]]
            order = np.argsort(hashes)
            self.pieces[width] = (
                hashes[order],
                group[selected[order]],
                starts[selected[order]],
            )
            self.filter[hashes >> _FILTER_SHIFT] = True

    def _nibble_masks(self) -> np.ndarray:
        """Build each group's match masks per nibble, using 1/8 the memory of per-byte masks."""
        group, pos = expand_ranges(0, self.group_length)
        byte = self.data[self.group_start[group] + pos]
        bit = 1 << pos.astype(np.uint64)
        masks = np.zeros((len(self.group_start), 32), np.uint64)
        np.bitwise_or.at(masks, (group, byte & 15), bit)
        np.bitwise_or.at(masks, (group, 16 + (byte >> 4)), bit)
        return masks.ravel()

    def search(self, texts: pa.Array) -> list[list[tuple[int | None, int]]]:
        """Return the (item_id, distance) matches for each text."""
        data, offsets = _normalize_texts(texts)
        candidates = defaultdict(set)
        for positions, groups, piece_starts in self._piece_hits(data):
            shifts = positions - piece_starts
            passed = self._groups_match(data, shifts + self.group_start[groups], groups)
            rows = np.searchsorted(offsets, positions[passed], "right") - 1
            items = self.group_item[groups[passed]]
            starts = shifts[passed] + self.offsets[items] - offsets[rows]
            for row, item, start in zip(rows.tolist(), items.tolist(), starts.tolist()):
                candidates[row, item].add(start)

        matches = [[] for _ in range(len(texts))]
        for (row, item), starts in candidates.items():
            pattern = self.data[self.offsets[item] :][: self.lengths[item]].tobytes()
            errors = int(self.errors[item])
            text = data[offsets[row] : offsets[row + 1]]
            if len(pattern) < _SHORT_ITEM_BYTES:
                if any(_is_whole_word_match(pattern, text, start) for start in starts):
                    matches[row].append((self.ids[item], 0))
            elif (
                distance := _min_edit_distance(pattern, text, starts, errors)
            ) <= errors:
                matches[row].append((self.ids[item], distance))
        return matches

    def _piece_hits(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of exact hits as (positions in `data`, piece groups, piece starts)."""
        for width, (hashes, groups, starts) in self.pieces.items():
            positions = [np.empty(0, np.int64)]
            probe_hashes = [np.empty(0, np.uint64)]
            for offset, span in spans(data, width):
                window_hashes = hash_windows(span, width)
                passed = np.flatnonzero(
                    self.filter.take((window_hashes >> _FILTER_SHIFT).view(np.int64))
                )
                positions.append(passed + offset)
                probe_hashes.append(window_hashes[passed])
            positions = np.concatenate(positions)
            for hit, piece in iter_matching_pairs(
                np.concatenate(probe_hashes), hashes, _HITS_AT_ONCE
            ):
                if len(hit):
                    yield positions[hit], groups[piece], starts[piece]

    def _groups_match(
        self, data: np.ndarray, starts: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Check whether each group matches `data` near its start, within its error budget."""
        lengths = self.group_length[groups]
        errors = self.group_errors[groups]
        base = groups * 32
        scan_starts = starts - errors
        steps = range((lengths + 2 * errors).max())
        text = (data.take(scan_starts + step, mode="clip") for step in steps)
        match_masks = (
            self.masks[base + (b & 15)] & self.masks[base + (16 + (b >> 4))]
            for b in text
        )
        distances = _iter_edit_distances(
            match_masks, lengths.astype(np.uint64), ~np.uint64(0)
        )
        return reduce(np.minimum, distances).astype(np.int64) <= errors
