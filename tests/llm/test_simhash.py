"""Tests for SimHash clustering and Hamming search, checked against all-pairs comparison."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
    tokenize,
)
from tests.support.comparing import bag
from tillbook.llm import hamming, queries
from tillbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_near_duplicates,
)


def plain_simhash(text: str | None) -> int:
    words = tokenize(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    pairs = product(fingerprints, repeat=2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_query_matches_brute_force(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    documents = read_sample_rows(data_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in documents}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )

    result = queries.near_duplicates(spark, str(data_dir)).collect()

    assert sorted(result) == [
        (n, f"{fingerprints[n]:016x}", components[n]) for n in sorted(fingerprints)
    ]


def test_fingerprint_handles_edge_cases_and_very_long_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "Two  WÖRDS",
        "a\x0bb\x1cc\u00a0d e",
        "a b c d",
        "x " * 9,
    ]
    texts += [generate_text(1, 25_000), "a" + " " * 200_000 + "b", "y" * 200_000]

    result = table(spark, enumerate(texts)).select("doc_id", fingerprint()).collect()

    assert [fp % 2**64 for _, fp in sorted(result)] == list(map(plain_simhash, texts))


@pytest.mark.parametrize(
    ("distance", "partitions"), [(3, None), (3, 2), (3, 6), (5, 3), (0, None)]
)
def test_skewed_buckets_and_uneven_thresholds_preserve_components(
    spark, distance, partitions
):
    rng = np.random.default_rng(distance)
    fingerprints = (
        rng.integers(-(2**63), 2**63, 40).tolist()
        + rng.integers(0, 2**20, 150).tolist()
    )
    for _ in range(400):
        flipped_bits = rng.choice(63, rng.integers(1, 7), replace=False).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = {fp: fp for fp in fingerprints}
    fingerprints_df = table(spark, zip(fingerprints), "fingerprint bigint")

    groups = hamming.find_hamming_groups(
        fingerprints_df, distance, partitions, tile_rows=30
    ).collect()

    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert find_connected_components(fingerprints, groups) == expected


def test_thresholds_minimize_cost_with_full_recall():
    costs = np.random.default_rng(0).random((3, 5, 50))
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]

    thresholds = hamming.optimize_thresholds(costs)

    for row, row_thresholds in enumerate(thresholds.T):
        assert tuple(row_thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, row].sum(),
        )


def test_correlated_bits_share_a_partition_skipped_by_search():
    bits = np.random.default_rng(0).integers(0, 2, (8000, 64), np.uint8)
    bits[:, ::4] = bits[:, :1]
    fingerprints = np.packbits(bits, bitorder="little").view("<u8")

    partitions = hamming.partition_bits_by_correlation(
        bits.T.astype(int) @ bits, len(bits), 4
    )
    layout = hamming._PartitionLayout(partitions, max_distance=3)
    layout.estimate(layout.histograms(fingerprints), len(fingerprints))

    assert sorted(partitions[0]) == list(range(0, 64, 4))
    assert (layout.thresholds(fingerprints)[0] == -1).all()


def test_clusters_null_and_duplicate_ids_and_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    rows = [
        (5, text),
        (4, f"{text} end"),
        (None, text),
        (6, other_text),
        (6, other_text),
        (6, f" {other_text}"),
    ]
    rows += [(7, None), (8, ""), (None, null_id_text), (None, null_id_text)]
    documents_df = with_clashing_columns(table(spark, rows))

    clusters_df = cluster_near_duplicates(documents_df)
    deduplicated_df = drop_near_duplicates(documents_df)

    expected = Counter([(5, 4), (4, 4), (None, 4), (7, 7), (8, 7)]) + Counter(
        [(6, 6)] * 3
    )
    expected[None, None] = 2
    assert bag(clusters_df, "doc_id", "component_id") == expected
    assert deduplicated_df.columns == documents_df.columns
    assert bag(deduplicated_df, "doc_id", "key") == {
        (doc_id, "own"): 1 for doc_id in (4, 6, 7, None)
    }


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(table(spark, [])).isEmpty()
