"""Tests for weighted source mixing."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import read_sample_rows, table, with_clashing_columns, tokenize
from tests.support.comparing import bag
from tillbook.llm import mixing, queries
from tillbook.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    build_mixed_blocks,
    permute_indexes,
    count_sampled_words,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def make_numbered_words(doc_id: int, num_words: int) -> str:
    return " \n".join(f"{doc_id}:{position}" for position in range(num_words))


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_indexes_are_permuted(size):
    def permute(seed: int) -> list[int]:
        return permute_indexes(
            *np.broadcast_arrays(np.arange(size + 1), size, seed)
        ).tolist()

    assert sorted(permute(-5)) == list(range(size + 1)) and permute(-5)[-1] == size
    assert size < 16 or sorted(permute(1)) != permute(1) != permute(2)


def test_shard_counts_are_balanced_random_and_sum_to_totals():
    source_totals = np.array([5000, 2000, 1000, 3, 0])

    counts = mixing.sample_shard_counts(source_totals, 40, np.random.default_rng(0))

    assert (counts.sum(axis=0) == source_totals).all() and set(counts.sum(axis=1)) == {
        200,
        201,
    }
    assert counts[:, 0].std() == pytest.approx((200 * 5 / 8 * 3 / 8) ** 0.5, rel=0.4)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    documents_df = table(
        spark,
        [(1, "", source) for source in (None, "é", "b", "", "B", "b")],
        DOCUMENT_SCHEMA,
    )

    weights = dict(assign_cyclic_weights(documents_df, (5, 2, 1)).collect())

    assert weights == {"": 5, "B": 2, "b": 1, "é": 5, None: 2}


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"tiny": 10, "small": 100, "large": 790, None: 100, "wordless": 0}
    rows = [
        (n, make_numbered_words(n, size), source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    weights = [
        ("tiny", 5.0),
        ("small", 2.0),
        ("large", 1.0),
        (None, 0.25),
        ("wordless", 9.0),
    ]

    result = count_sampled_words(
        table(spark, rows, DOCUMENT_SCHEMA), table(spark, weights, WEIGHT_SCHEMA)
    ).collect()

    expected = {"tiny": 30, "small": 300, "large": 536, None: 134, "wordless": 0}
    assert {row.source: row.target for row in result} == pytest.approx(expected)
    assert {row.source: row.taken for row in result} == expected


def test_block_contents_match_reported_word_counts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_SHARDS_PER_LANE", 2)
    rows = [(n, make_numbered_words(n, n * 7 % 45), "abcc"[n % 4]) for n in range(120)]
    documents_df = table(
        spark, [*rows, (200, make_numbered_words(200, 3000), "c")], DOCUMENT_SCHEMA
    )
    weights_df = table(spark, [("a", 5.0), ("b", 1.0), ("c", 2.0)], WEIGHT_SCHEMA)
    config = MixConfig(block_words=16, shard_blocks=100)

    blocks = build_mixed_blocks(
        with_clashing_columns(documents_df), weights_df, config
    ).collect()
    report = count_sampled_words(
        documents_df.repartition(5), weights_df, config
    ).collect()

    word_counts = Counter(word for block in blocks for word in block.text.split())
    counts_by_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert counts_by_doc == {row.doc_id: row.taken for row in report if row.taken}
    assert max(word_counts.values()) == 3
    assert sum(block.n_words != 16 for block in blocks) <= 3 * 3
    for block in blocks:
        word_doc_ids = [int(word.split(":")[0]) for word in block.text.split()]
        assert (
            len(word_doc_ids) == block.n_words
            and list(dict.fromkeys(word_doc_ids)) == block.doc_ids
        )
    for shard in range(4):
        shard_blocks = [block for block in blocks if block.shard == shard]
        assert sorted(block.position for block in shard_blocks) == list(
            range(1, len(shard_blocks) + 1)
        )
        assert {block.source for block in shard_blocks} == {"a", "b", "c"}


def test_reports_one_row_per_edge_case_input_row(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c\x0bd\u00a0e", "x"),
        (2, None, "x"),
    ]
    rows += [(3, " ", None), (4, "w " * 200_000, "unweighted")]
    documents_df = with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA))

    result_df = count_sampled_words(
        documents_df, table(spark, [("x", 1.0), (None, None)], WEIGHT_SCHEMA)
    )

    expected = {
        (1, 2, 6): 2,
        (None, 2, 6): 1,
        (2, 0, 0): 1,
        (3, 0, 0): 1,
        (4, 200_000, 0): 1,
    }
    assert bag(result_df, "doc_id", "size", "taken") == expected


def test_blocks_include_duplicate_rows(spark):
    rows = [
        *[(1, "a b", "x")] * 2,
        (1, "c", "x"),
        *[(None, "d", "x")] * 3,
        (2, None, "x"),
    ]

    blocks_df = build_mixed_blocks(
        table(spark, rows, DOCUMENT_SCHEMA), table(spark, [("x", 1.0)], WEIGHT_SCHEMA)
    )

    words = " ".join(block.text for block in blocks_df.collect()).split()
    assert Counter(words) == Counter("aabbcddd")


def test_empty_input_returns_empty_mix(spark):
    empty_df = table(spark, [], DOCUMENT_SCHEMA)

    assert count_sampled_words(
        empty_df, assign_cyclic_weights(empty_df, (1,))
    ).isEmpty()


def test_query_meets_all_source_targets(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    texts = read_sample_rows(data_dir, "documents", "doc_id", "text")

    result = queries.source_mix(spark, str(data_dir)).toPandas()

    assert dict(zip(result["doc_id"], result["size"])) == {
        doc_id: len(tokenize(text)) for doc_id, text in texts
    }
    assert (result["taken"] <= 3 * result["size"]).all()
    source_stats = result.groupby("source").agg({"taken": "sum", "target": "max"})
    assert (abs(source_stats["taken"] - source_stats["target"]) <= 0.5).all()
    assert source_stats["target"].sum() == pytest.approx(result["size"].sum())
    sizes = result.groupby("source")["size"].sum().to_numpy()
    weights = np.resize([5, 2, 1], len(sizes))
    targets = np.zeros(len(sizes))
    for _ in sizes:
        active_weights = weights * (targets < 3 * sizes)
        allocation = (
            (sizes.sum() - targets.sum()) * active_weights / active_weights.sum()
        )
        targets = np.minimum(targets + allocation, 3 * sizes)
    assert source_stats["target"].to_numpy() == pytest.approx(targets)
