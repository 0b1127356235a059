"""Exact top-k inner product search, using branch and bound over vertically decomposed vectors.

Queries and candidates are partitioned into blocks, and each task searches one pair of blocks (a
tile), accumulating scores a few dimensions at a time. The contribution of the remaining dimensions
is bounded by the product of the two suffix norms, so most candidates are pruned before they are
read in full (de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data", 2002).
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, forall, lit, pmod, sequence

from tillbook.llm.arrays import expand_ranges
from tillbook.llm.tables import settle
from tillbook.operators.ordering import top_k

_FEWEST_DIMENSIONS, _MOST_DIMENSIONS = 8, 32
_SEED_CANDIDATES_PER_RESULT = 8
_MAX_TASKS = 2**16
_EXACT_IN_DOUBLES = 2.0**52
_EXACT_IN_LONGS = 2.0**62
_BOUNDED_IN_DOUBLES = 2.0**480
_LOWEST_SCORE = -(2**63)
_HIGHEST_SCORE = 2**63 - 1
_ROUNDING_MARGIN = 1e-9
# Wide enough for the product of two scaled doubles, summed over any number of dimensions.
_EXCESS_BYTES = 288


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_rows: int = 4096,
    candidate_block_rows: int = 8192,
    scale: int | None = None,
) -> DataFrame:
    """Return the top `k` candidates per query as query_id, rank (1-based), vec_id and score.

    Both inputs have `vec_id` and `vector`, an array of integers; other columns are ignored. If
    `scale` is set, vectors hold real numbers instead, quantized as floor(scale * x). A query never
    matches its own id, and ties go to the smaller id. Identical rows are deduplicated, queries with
    the same id share one result list, and shorter vectors are zero-padded. Rows with a null id or
    vector, or a null or non-finite component, are dropped. If either input is empty, so is the
    result. Ranks are exact for components of any magnitude; scores are clamped to the long range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries, scale)
    candidates = _filter_valid_vectors(candidates, scale)
    block_counts = {
        "query_block": math.ceil(queries.count() / query_block_rows) or 1,
        "candidate_block": math.ceil(candidates.count() / candidate_block_rows) or 1,
    }

    def group_by_tile(df: DataFrame, block_col: str, other_block_col: str):
        return (
            df.withColumn(
                block_col,
                pmod(F.hash("vec_id", "vector"), lit(block_counts[block_col])),
            )
            .withColumn(
                other_block_col,
                explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))),
            )
            # An explicit partition count stops AQE from coalescing tiles, which are small but slow.
            .repartition(
                min(2 * math.prod(block_counts.values()), _MAX_TASKS), *block_counts
            )
            .groupBy(*block_counts)
        )

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search(tile_queries, tile_candidates, k, scale)

    tile_results = (
        group_by_tile(queries, "query_block", "candidate_block")
        .cogroup(group_by_tile(candidates, "candidate_block", "query_block"))
        .applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, score bigint, excess binary"
        )
    )
    top_results = top_k(
        tile_results, ["query_id"], [desc("score"), desc("excess"), "vec_id"], k
    )
    return top_results.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame, scale: int | None) -> DataFrame:
    vector_type = "array<bigint>" if scale is None else "array<double>"
    df = df.select(col("vec_id").cast("bigint"), col("vector").cast(vector_type))
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return settle(df.filter(col("vec_id").isNotNull() & is_finite).distinct())


def _to_vertical_layout(table: pa.Table, scale: int | None) -> np.ndarray:
    """Convert the vectors to a matrix with one row per dimension and one column per vector."""
    vectors = table["vector"].combine_chunks()
    lengths, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    if scale is not None:
        may_overflow = np.abs(values) >= _EXACT_IN_LONGS / scale
        big_ints = [
            math.floor(Fraction(value) * scale)
            for value in values[may_overflow].tolist()
        ]
        values = np.floor(np.where(may_overflow, 0, values) * scale).astype(np.int64)
        if big_ints:
            values = values.astype(object)
            values[may_overflow] = np.array(big_ints, object)
    matrix = np.zeros((lengths.max(initial=0), len(lengths)), values.dtype)
    vector_indices, dim_indices = expand_ranges(0, lengths)
    matrix[dim_indices, vector_indices] = values
    return matrix


def _block_starts(num_dims: int) -> np.ndarray:
    """Return dimension block offsets. Blocks shrink towards the end, where pruning is strongest."""
    starts, offset = [], 0
    while offset < num_dims:
        starts.append(offset)
        offset += min(
            max((num_dims - offset) // 2, _FEWEST_DIMENSIONS), _MOST_DIMENSIONS
        )
    return np.array(starts, int)


def _suffix_norms(matrix: np.ndarray) -> np.ndarray:
    """For each dimension block, compute every vector's L2 norm over that block and all later ones."""
    squares = np.square(matrix.astype(np.float64))
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1][_block_starts(len(matrix))])


def _search(
    queries: pa.Table, candidates: pa.Table, k: int, scale: int | None
) -> pa.Table:
    candidate_ids = candidates["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_pylist()
    query_matrix = _to_vertical_layout(queries, scale)
    candidate_matrix = _to_vertical_layout(candidates, scale)
    masks = (candidate_ids != query_id for query_id in query_ids)
    results = _search_with_pruning(
        query_matrix[: len(candidate_matrix)],
        candidate_matrix[: len(query_matrix)],
        masks,
        k,
    )
    rows = []
    for query_id, (indices, scores) in zip(query_ids, results):
        # Bitwise NOT gives descending order and, unlike negation, cannot overflow.
        top = np.lexsort((candidate_ids[indices], ~scores))[:k]
        for vec_id, score in zip(
            candidate_ids[indices[top]].tolist(), scores[top].tolist()
        ):
            clamped = max(_LOWEST_SCORE, min(score, _HIGHEST_SCORE))
            rows.append((query_id, vec_id, clamped, _encode_sortable(score - clamped)))
    int_fields = [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
    return pa.Table.from_struct_array(
        pa.array(rows, pa.struct([*int_fields, ("excess", "binary")]))
    )


def _encode_sortable(excess: int) -> bytes:
    """Encode an integer as order-preserving bytes. Zero, the common case, takes a single byte."""
    bias = 1 << 8 * _EXCESS_BYTES - 1
    return (bias + excess).to_bytes(_EXCESS_BYTES, "big") if excess else b"\x80"


def _search_with_pruning(
    queries: np.ndarray, candidates: np.ndarray, masks: Iterator[np.ndarray], k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield the indices and exact scores of candidates that may be in its top `k`."""
    extremes = (
        reducer(initial=0)
        for matrix in (queries, candidates)
        for reducer in (matrix.min, matrix.max)
    )
    if max(abs(int(value)) for value in extremes) >= _BOUNDED_IN_DOUBLES:
        # The norms could overflow a double, so fall back to brute force.
        yield from (
            (np.flatnonzero(mask), q @ candidates[:, mask])
            for q, mask in zip(queries.T, masks)
        )
        return
    # Sort dimensions by descending weight so that the bounds tighten early.
    weights = np.abs(queries.astype(float)).sum(axis=1) * np.abs(
        candidates.astype(float)
    ).sum(axis=1)
    queries, candidates = (
        queries[np.argsort(-weights)],
        candidates[np.argsort(-weights)],
    )
    query_norms = _suffix_norms(queries)
    candidate_norms = _suffix_norms(candidates)
    score_bound = max(query_norms.max(initial=0), 1) * max(
        candidate_norms.max(initial=0), 1
    )
    if score_bound < _EXACT_IN_DOUBLES:
        queries, candidates = queries.astype(np.float64), candidates.astype(np.float64)
    elif score_bound >= _EXACT_IN_LONGS:
        queries, candidates = queries.astype(object), candidates.astype(object)
    for query, norms, mask in zip(queries.T.copy(), query_norms.T, masks):
        yield _prune_candidates(query, norms, candidates, candidate_norms, mask, k)


def _prune_candidates(
    query: np.ndarray,
    query_norms: np.ndarray,
    candidates: np.ndarray,
    candidate_norms: np.ndarray,
    mask: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and exact scores of the `candidates` that survive top-k pruning."""
    indices = np.arange(len(mask))
    scores = np.zeros(len(mask), candidates.dtype)
    margin = (
        _ROUNDING_MARGIN
        * query_norms.max(initial=0)
        * candidate_norms[:1].max(initial=0)
    )
    for step, remaining_norm in zip(
        np.diff(_block_starts(len(query))), query_norms[1:]
    ):
        scores += query[:step] @ candidates[:step]
        query = query[step:]
        candidates = candidates[step:]
        candidate_norms = candidate_norms[1:]
        if (
            num_seeds := min(np.count_nonzero(mask), _SEED_CANDIDATES_PER_RESULT * k)
        ) > k:
            # Fully score the best candidates so far; their k-th best score is the pruning threshold.
            seeds = np.argpartition(np.where(mask, scores, -np.inf), -num_seeds)[
                -num_seeds:
            ]
            threshold = np.sort(scores[seeds] + query @ candidates[:, seeds])[-k]
            mask = mask & (
                scores + remaining_norm * candidate_norms[0] >= threshold - margin
            )
        # Compacting the arrays is only worth the copy once most candidates are pruned.
        if 4 * np.count_nonzero(mask) < len(mask):
            survivors = np.flatnonzero(mask)
            indices = indices[survivors]
            scores = scores[survivors]
            mask = mask[survivors]
            candidates = candidates.take(survivors, axis=1)
            candidate_norms = candidate_norms.take(survivors, axis=1)
    scores = (scores + query @ candidates)[mask]
    return indices[mask], scores if scores.dtype == object else scores.astype(np.int64)
