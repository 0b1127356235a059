"""Hamming similarity search over 64-bit fingerprints, using the generalised pigeonhole principle.

The bits are split into partitions. If the per-partition thresholds t, each at least -1, satisfy
sum(t + 1) > d, then two fingerprints within distance d are within the threshold in some partition.
Each fingerprint uses the thresholds that minimise its estimated candidate count, so it skips
partitions where its value is common and searches a larger radius where it is rare. Correlated bits
are grouped together, which confines the resulting bucket skew to their partition (Qin et al.,
"GPH: Similarity Search in Hamming Space", 2018).
"""

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    slice_by_budget,
    columns,
    iter_matching_pairs,
    expand_ranges,
    mix64,
    rebatch_by_group,
)
from tillbook.llm.tables import settle

# Approximate cost of shuffling one probe, measured in candidate verifications.
_PROBE_COST = 50
_HISTOGRAM_BITS = 16
_ROWS_PER_BATCH = 2**18


def find_hamming_groups(
    fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    tile_rows: int = 512,
) -> DataFrame:
    """Return overlapping groups of distinct fingerprints as (`fingerprint`, `group`) rows.

    Any two fingerprints within `max_distance` bits share a group, and each group is connected by
    such pairs, so the groups yield the same connected components as the much larger full edge list.
    `num_partitions` is the number of bit partitions and defaults to the cheapest for the input size.
    Buckets with more than `tile_rows` index entries or probes are split into tiles for
    verification. Neither parameter affects the components.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    fingerprints = fingerprints.select("fingerprint")
    count = fingerprints.count()
    num_partitions = num_partitions or _choose_partition_count(count, max_distance)
    cooccurrences = _aggregate_counts(
        fingerprints, _count_bit_cooccurrences, 64 * 64
    ).reshape(64, 64)
    layout = _PartitionLayout(
        partition_bits_by_correlation(cooccurrences, count, num_partitions),
        max_distance,
    )
    layout.estimate(
        _aggregate_counts(fingerprints, layout.histograms, layout.histogram_slots),
        count,
    )

    def generate_entries_and_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from layout.rows(_fingerprints_as_uint64(batch))

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile", _ROWS_PER_BATCH):
            yield _verify_and_group(batch, max_distance)

    schema = "bucket bigint, fingerprint bigint, is_probe boolean"
    return (
        _tile_skewed_buckets(
            fingerprints.mapInArrow(generate_entries_and_probes, schema), tile_rows
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_tiles, "fingerprint bigint, group bigint")
    )


def partition_bits_by_correlation(
    cooccurrences: np.ndarray, count: int, num_partitions: int
) -> list[np.ndarray]:
    """Split the bits into evenly sized partitions, greedily adding the most correlated bit to each.

    `cooccurrences[i, j]` is how many of the `count` fingerprints have both bits i and j set.
    """
    bit_means = np.diag(cooccurrences) / max(count, 1)
    std_products = np.sqrt(
        np.outer(bit_means * (1 - bit_means), bit_means * (1 - bit_means))
    )
    covariance = np.abs(cooccurrences / max(count, 1) - np.outer(bit_means, bit_means))
    is_constant = np.diag(std_products) == 0
    correlation = np.divide(
        covariance,
        std_products,
        np.outer(is_constant, is_constant * 1.0),
        where=std_products > 0,
    )
    np.fill_diagonal(correlation, 0)

    unassigned, partitions = list(range(64)), []
    for size in map(len, np.array_split(unassigned, num_partitions)):
        bits = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=0).argmax()
            )
        ]
        while len(bits) < size:
            bits.append(
                unassigned.pop(
                    correlation[np.ix_(bits, unassigned)].sum(axis=0).argmax()
                )
            )
        partitions.append(np.array(bits))
    return partitions


def optimize_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds with full recall, indexed by partition and fingerprint.

    `costs[partition, threshold + 1, fingerprint]` covers thresholds from -1 to the maximum distance.
    """
    _, num_choices, num_rows = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: total + 1] + min_costs[total::-1]
            for total in range(num_choices)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
    remaining = np.full(num_rows, num_choices - 1)
    allocations = []
    for best_choices in reversed(backpointers):
        allocations.append(best_choices[remaining, np.arange(num_rows)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(math.comb(num_bits, distance) for distance in range(radius + 1))


def _choose_partition_count(count: int, max_distance: int) -> int:
    """Return the cheapest partition count: wide partitions add probes, narrow ones add candidates."""

    def estimate_cost(num_partitions: int) -> float:
        num_bits = 64 // num_partitions
        allocations = np.array_split(range(max_distance + 1), num_partitions)
        num_probes = sum(
            _hamming_ball_size(num_bits, len(allocation) - 1)
            for allocation in allocations
        )
        return num_probes * (_PROBE_COST + count / 2**num_bits)

    return min(range(1, max_distance + 2), key=estimate_cost)


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        prints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def _count_bit_cooccurrences(prints: np.ndarray) -> np.ndarray:
    bits = _bits(prints).astype(np.float64)
    return (bits.T @ bits).ravel().astype(np.int64)


def _aggregate_counts(
    fingerprints: DataFrame, count_fn: Callable, num_slots: int
) -> np.ndarray:
    """Sum the fixed-size count arrays that `count_fn` returns over all batches of fingerprints."""

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (count_fn(_fingerprints_as_uint64(batch)) for batch in batches),
            np.zeros(num_slots, np.int64),
        )
        nonzero_slots = np.flatnonzero(totals)
        yield pa.record_batch({"slot": nonzero_slots, "count": totals[nonzero_slots]})

    partial_counts_df = fingerprints.mapInArrow(
        count_slots, "slot bigint, count bigint"
    )
    total_counts = (
        partial_counts_df.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(*columns(total_counts, "slot", "count"), minlength=num_slots)


class _PartitionLayout:
    """Bit partitions, with histogram-based estimates of how many fingerprints are near any value.

    A partition too wide for one histogram is split into blocks, which are assumed independent.
    """

    def __init__(self, partitions: list[np.ndarray], max_distance: int):
        self.partitions = partitions
        self.max_distance = max_distance
        self.blocks = [
            (partition_id, block)
            for partition_id, bits in enumerate(partitions)
            for block in np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))
        ]
        self.histogram_slots = len(self.blocks) << _HISTOGRAM_BITS
        self.count = 0
        self.shares = np.zeros((max_distance + 1, 0), np.float32)

    def _slots(self, prints: np.ndarray) -> list[np.ndarray]:
        bits = _bits(prints)
        return [
            (block_id << _HISTOGRAM_BITS)
            + bits[:, block] @ (1 << np.arange(len(block)))
            for block_id, (_, block) in enumerate(self.blocks)
        ]

    def histograms(self, prints: np.ndarray) -> np.ndarray:
        """Return the concatenated per-block value histograms of `prints`."""
        return np.bincount(
            np.concatenate(self._slots(prints)), minlength=self.histogram_slots
        )

    def estimate(self, histograms: np.ndarray, count: int) -> None:
        """Compute the fraction of all fingerprints at each distance from each block value."""
        self.count = count
        self.shares = np.zeros(
            (self.max_distance + 1, self.histogram_slots), np.float32
        )
        self.shares[0] = histograms / max(count, 1)
        for bit in range(_HISTOGRAM_BITS):
            self.shares[1:] += self.shares[
                :-1, np.arange(self.histogram_slots) ^ (1 << bit)
            ]

    def thresholds(self, prints: np.ndarray) -> np.ndarray:
        """Return the search radius of each fingerprint in each partition."""
        distances = range(self.max_distance + 1)
        candidate_counts = np.zeros((len(self.partitions), len(distances), len(prints)))
        candidate_counts[:, 0] = self.count
        for (partition_id, _), slots in zip(self.blocks, self._slots(prints)):
            block_shares, acc = self.shares[:, slots], candidate_counts[partition_id]
            candidate_counts[partition_id] = [
                (block_shares[: d + 1] * acc[d::-1]).sum(axis=0) for d in distances
            ]
        probe_counts = np.array(
            [
                [_hamming_ball_size(len(bits), d) for d in distances]
                for bits in self.partitions
            ],
            float,
        )
        costs = candidate_counts.cumsum(axis=1) + _PROBE_COST * probe_counts[:, :, None]
        return optimize_thresholds(np.pad(costs, ((0, 0), (1, 0), (0, 0))))

    def rows(self, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry per partition and probe per bucket within its threshold."""
        for partition_id, (bits, thresholds) in enumerate(
            zip(self.partitions, self.thresholds(prints))
        ):
            bit_masks, radii = [1 << bit for bit in bits.tolist()], range(
                thresholds.max(initial=0) + 1
            )
            flip_masks = [
                sum(subset)
                for radius in radii
                for subset in combinations(bit_masks, radius)
            ]
            flip_masks = np.array(flip_masks, np.uint64)
            keys = prints & np.uint64(sum(bit_masks))
            probe_counts = np.array(
                [0, *(_hamming_ball_size(len(bits), radius) for radius in radii)]
            )[thresholds + 1]
            yield _build_bucket_rows(partition_id, keys, prints, is_probe=False)
            for chunk in slice_by_budget(probe_counts, _ROWS_PER_BATCH):
                row_idx, flip_idx = expand_ranges(0, probe_counts[chunk])
                yield _build_bucket_rows(
                    partition_id,
                    keys[chunk][row_idx] ^ flip_masks[flip_idx],
                    prints[chunk][row_idx],
                    True,
                )


def _build_bucket_rows(
    partition_id: int, keys: np.ndarray, prints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": (mix64(keys) + np.uint64(partition_id)).view(np.int64),
            "fingerprint": prints.view(np.int64),
            "is_probe": np.full(len(keys), is_probe),
        }
    )


def _tile_skewed_buckets(df: DataFrame, tile_rows: int) -> DataFrame:
    """Salt the entries and probes of skewed buckets, with one tile per (probe, entry) salt pair."""
    is_probe = col("is_probe")
    salt_counts_df = df.groupBy("bucket").agg(
        ceil(count_if(is_probe) / tile_rows).alias("probe_lanes"),
        ceil(count_if(~is_probe) / tile_rows).alias("entry_lanes"),
    )
    df = df.join(
        settle(salt_counts_df.filter("probe_lanes > 1 OR entry_lanes > 1")),
        "bucket",
        "left",
    )
    for side, is_on_side in (("probe", is_probe), ("entry", ~is_probe)):
        num_salts = greatest(f"{side}_lanes", lit(1))
        salt = pmod(xxhash64("fingerprint"), num_salts)
        all_salts = sequence(lit(0), num_salts - 1)
        df = df.withColumn(
            side, explode(when(is_on_side, array(salt)).otherwise(all_salts))
        )
    tile = xxhash64("bucket", "probe", "entry").alias("tile")
    return df.select(tile, "fingerprint", "is_probe")


def _verify_and_group(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each tile's probes with its entries, merging matches into groups incrementally."""
    tiles, is_probe = columns(batch, "tile", "is_probe")
    fingerprints, nodes = np.unique(_fingerprints_as_uint64(batch), return_inverse=True)
    probes = nodes[is_probe]
    entries = nodes[~is_probe]
    roots = np.arange(len(fingerprints))
    for probe_idx, entry_idx in iter_matching_pairs(
        tiles[is_probe], tiles[~is_probe], _ROWS_PER_BATCH
    ):
        left = probes[probe_idx]
        right = entries[entry_idx]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = _union_roots(roots, left[is_match], right[is_match])
    is_grouped = np.bincount(roots)[roots] > 1
    fingerprints = fingerprints.view(np.int64)
    return pa.record_batch(
        {
            "fingerprint": fingerprints[is_grouped],
            "group": fingerprints[roots[is_grouped]],
        }
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find, attaching higher roots to lower ones until each edge has one root."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
