"""Count adjacent pairs in sequences of frequency ranks, partitioned into tiles.

Ranks are split into bands of roughly equal total frequency, and a tile covers one band of left
items by one band of right items. This balances the load across tiles and gives a very frequent item
its own band. Tiles of frequent items are small and dense, and are counted by direct addressing.
Tiles of rare items are large and sparse, and are counted as sorted coordinate lists.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import run_start_mask

FRAGMENTS_SCHEMA = "tile bigint, cells array<bigint>, counts array<int>"
PAIR_COUNTS_SCHEMA = "left bigint, right bigint, count bigint"
MAX_DENSE_CELLS = 2**21

_CellCounts = tuple[np.ndarray, np.ndarray]


class RankSequence(NamedTuple):
    """A dictionary-encoded sequence: `codes` are 1-based indexes into sorted `ranks`, or 0 for a gap."""

    ranks: np.ndarray
    codes: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the left rank, right rank and count of each distinct adjacent pair."""
        keys, counts = np.unique(self._pair_keys()[1], return_counts=True)
        return *self._pair_ranks(keys), counts

    def as_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct pairs and the 1-based index of the pair starting at each position."""
        positions, keys = self._pair_keys()
        keys, pair_indexes = np.unique(keys, return_inverse=True)
        entries = np.zeros(len(self.codes), np.int32)
        entries[positions] = pair_indexes + 1
        return *self._pair_ranks(keys), entries

    def _pair_keys(self) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero((self.codes[:-1] > 0) & (self.codes[1:] > 0))
        return (
            positions,
            self.codes[positions].astype(np.int64) << 32 | self.codes[positions + 1],
        )

    def _pair_ranks(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.ranks[(keys >> 32) - 1], self.ranks[(keys & 0xFFFFFFFF) - 1]


def encode_by_rank(
    entries: np.ndarray, matched_entries: np.ndarray, ranks: np.ndarray
) -> RankSequence:
    """Re-encode `entries` using the `ranks` of `matched_entries`; unmatched entries become gaps.

    Items between two gaps are dropped because they form no pair, and consecutive gaps are collapsed.
    """
    order = np.argsort(ranks)
    lookup = np.zeros(entries.max(initial=0) + 1, np.int32)
    lookup[matched_entries[order]] = np.arange(1, len(matched_entries) + 1)
    codes = lookup[entries]
    is_present = np.pad(codes > 0, 1)
    is_paired = is_present[1:-1] & (is_present[:-2] | is_present[2:])
    return RankSequence(
        ranks[order], codes[is_paired | np.append(False, is_paired)[:-1]]
    )


def packed(values: np.ndarray) -> bytes:
    """Serialise integers by byte plane (byte shuffle), so that zero high bytes compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack_integers(packed_bytes: pa.Scalar, dtype: type) -> np.ndarray:
    """Deserialise the output of `packed` into an integer array of type `dtype`."""
    byte_planes = np.frombuffer(packed_bytes.as_buffer(), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.flatten().view(dtype)


def build_tile_fragments(sequence: RankSequence, edges: np.ndarray) -> pa.RecordBatch:
    """Return one sequence's partial pair counts for each tile.

    `edges` holds the first rank of each band, followed by the exclusive end of the last band.
    """
    left, right, counts = sequence.pairs()
    row, column = (
        np.searchsorted(edges, ranks, "right") - 1 for ranks in (left, right)
    )
    tiles = row * len(edges) + column
    cells = (left - edges[row]) * np.diff(edges)[column] + right - edges[column]
    order = np.argsort(tiles, kind="stable")
    offsets = np.append(
        np.flatnonzero(run_start_mask(tiles[order])), len(order)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "tile": tiles[order[offsets[:-1]]],
            "cells": pa.ListArray.from_arrays(offsets, cells[order]),
            "counts": pa.ListArray.from_arrays(offsets, counts[order].astype(np.int32)),
        }
    )


def frequent_pairs(
    batches: Iterable[pa.RecordBatch],
    edges: np.ndarray,
    min_count: int,
    dense_cells: int,
) -> Iterator[pa.RecordBatch]:
    """Sum the output of `build_tile_fragments` and yield pairs that occur at least `min_count` times.

    `batches` must be sorted by tile.
    """
    widths = np.diff(edges).tolist()
    for tile, group in groupby(_iter_tile_fragments(batches), itemgetter(0)):
        row, column = divmod(tile, len(edges))
        fragments = map(itemgetter(1), group)
        num_cells = widths[row] * widths[column]
        cells, counts = (
            _dense_sum(fragments, num_cells)
            if num_cells <= dense_cells
            else _sparse_sum(fragments)
        )
        is_frequent = counts >= min_count
        left, right = np.divmod(cells[is_frequent], widths[column])
        yield pa.record_batch(
            {
                "left": left + edges[row],
                "right": right + edges[column],
                "count": counts[is_frequent],
            }
        )


def _iter_tile_fragments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, _CellCounts]]:
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(tiles)), len(tiles)]
        ):
            cells, counts = (
                batch[name][start:end].flatten() for name in ("cells", "counts")
            )
            yield int(tiles[start]), (cells.to_numpy(), counts.to_numpy())


def _dense_sum(fragments: Iterable[_CellCounts], num_cells: int) -> _CellCounts:
    totals = np.zeros(num_cells, np.int64)
    for cells, counts in fragments:
        totals += np.bincount(cells, counts, num_cells).astype(np.int64)
    return np.flatnonzero(totals), totals[totals > 0]


def _sparse_sum(fragments: Iterable[_CellCounts]) -> _CellCounts:
    """Sum counts by cell, merging after each fragment so that only distinct cells stay in memory."""
    cells = totals = np.empty(0, np.int64)
    for fragment_cells, counts in fragments:
        cells = np.concatenate([cells, fragment_cells])
        totals = np.concatenate([totals, counts])
        order = np.argsort(cells, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(cells[order]))
        cells = cells[order[run_starts]]
        totals = np.add.reduceat(totals[order], run_starts)
    return cells, totals
