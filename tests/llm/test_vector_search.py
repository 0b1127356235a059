"""Tests for exact top-k search, checked against scoring every query-candidate pair."""

from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import table, with_clashing_columns
from tillbook.llm import queries, vector_search
from tillbook.llm.vector_search import top_inner_products

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def clamp_to_long(score: int) -> int:
    return max(-(2**63), min(score, 2**63 - 1))


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        candidates = (row for row in candidate_rows if row[0] != query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in candidates
        )
        for rank, (score, vec_id) in enumerate(scored[:k], 1):
            results.append((query_id, rank, vec_id, clamp_to_long(-score)))
    return sorted(results)


@pytest.mark.parametrize(
    ("largest", "dimensions"),
    [(100, 70), (1, 17), (2**27, 40), (2**30, 40), (2**45, 40)],
    ids=["plain", "ties", "huge", "near the largest long", "beyond it"],
)
def test_tiled_search_with_pruning_matches_brute_force(spark, largest, dimensions):
    vectors = np.random.default_rng(1).integers(
        -largest, largest + 1, (300, dimensions)
    )
    vectors[::3] = vectors[0]
    candidate_rows = list(enumerate(vectors.tolist()))
    query_rows = candidate_rows[::7]

    input_dfs = table(spark, query_rows, VECTOR_SCHEMA), table(
        spark, candidate_rows, VECTOR_SCHEMA
    )
    result_df = top_inner_products(
        *input_dfs, 5, query_block_rows=20, candidate_block_rows=110
    )

    assert sorted(result_df.collect()) == brute_force_top_k(
        query_rows, candidate_rows, 5
    )


def test_bounds_prune_most_candidates():
    candidates = np.random.default_rng(2).integers(-50, 51, (64, 5000))
    norms = vector_search._suffix_norms(candidates)

    remaining, _ = vector_search._prune_candidates(
        candidates[:, 0], norms[:, 0], candidates, norms, np.arange(5000) > 0, k=5
    )

    assert len(remaining) < 1000


def test_handles_null_duplicate_and_variable_length_vectors(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, []), (4, [-1, -1, -1]), (7, [2**40])]
    invalid_rows = [(None, [9, 9, 9]), (5, None), (6, [1, None])]
    vectors_df = with_clashing_columns(
        table(spark, [*valid_rows, *valid_rows, *invalid_rows], VECTOR_SCHEMA)
    )

    assert sorted(
        top_inner_products(vectors_df, vectors_df, 5).collect()
    ) == brute_force_top_k(valid_rows, valid_rows, 5)


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1])], VECTOR_SCHEMA)

    assert top_inner_products(empty_df, single_row_df, 5).isEmpty()
    assert top_inner_products(single_row_df, empty_df, 5).isEmpty()


def test_query_rounds_down_and_skips_non_finite_vectors(spark, tmp_path):
    invalid_rows = [
        (50, [float("nan"), 1.0]),
        (2, [float("-inf"), 1.0]),
        (3, [None, 1.0]),
        (100, None),
    ]
    rows = [(0, [1.0, -0.001]), (1, [0.5, 0.5]), *invalid_rows]
    embeddings_df = table(spark, rows, "vec_id bigint, embedding array<float>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))

    assert queries.nearest_embeddings(spark, str(tmp_path)).collect() == [
        (0, 1, 1, 255 * 128)
    ]


@pytest.mark.parametrize("huge", [1e17, 1e307])
def test_ranks_vectors_with_huge_finite_components_exactly(spark, huge):
    rows = list(
        enumerate([[1.0, 0], [0.25, 1], [0.5, huge], [-huge, 0], [-huge / 2, 0]])
    )
    vectors_df = table(spark, rows, "vec_id bigint, vector array<double>")

    result_df = top_inner_products(vectors_df, vectors_df, 5, scale=256)

    quantized_rows = [
        (vec_id, [int(Fraction(x) * 256) for x in vector]) for vec_id, vector in rows
    ]
    assert sorted(result_df.collect()) == brute_force_top_k(
        quantized_rows, quantized_rows, 5
    )
