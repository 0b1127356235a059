"""Tests for benchmark matching against a reference edit distance. Items and edits are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tillbook.llm import decontamination, queries
from tillbook.llm.arrays import SPAN_BYTES
from tillbook.llm.decontamination import drop_contaminated, with_benchmark_matches
from tillbook.llm.tables import settle

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of the seven lamps on the pier was lit last, and by whom?"


def normalize_text(text: str) -> bytes:
    return re.sub(rb"[^a-z0-9\x80-\xff]+", b" ", text.lower().encode()).strip()


def substring_distance(pattern: bytes, text: bytes) -> int:
    text_bytes = np.frombuffer(text, np.uint8)
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for byte in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_bytes != byte))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", f"y{text[pos]}"]) + text[pos + 1 :]
    return text


def matches(spark, texts, items, **kwargs) -> list[list[tuple]]:
    documents_df = table(spark, enumerate(texts))
    benchmark_df = table(spark, items, ITEM_SCHEMA)
    result_df = with_benchmark_matches(documents_df, benchmark_df, **kwargs).orderBy(
        "doc_id"
    )
    return [
        list(map(tuple, row.matches)) for row in result_df.select("matches").collect()
    ]


@pytest.mark.parametrize(
    ("rate", "block_bytes"), [(0.0, 2**22), (0.1, 600), (0.3, 2**22)]
)
def test_matches_and_distances_equal_brute_force(spark, rate, block_bytes):
    rng = random.Random(3)
    items = [(item_id, generate_text(item_id, 5 + 7 * item_id)) for item_id in range(7)]
    texts = [
        generate_text(100 + num_edits, num_edits % 3 * 9)
        + apply_random_edits(item, num_edits, rng)
        + generate_text(num_edits, num_edits % 2 * 3)
        for _, item in items
        for num_edits in range(0, len(item) // 3, 1 + len(item) // 60)
    ]

    def get_expected_matches(text: str) -> list[tuple]:
        patterns = ((item_id, normalize_text(item)) for item_id, item in items)
        distances = (
            (n, substring_distance(pattern, normalize_text(text) + b" "), pattern)
            for n, pattern in patterns
        )
        return [
            (item_id, distance)
            for item_id, distance, pattern in distances
            if distance <= rate * len(pattern)
        ]

    actual = matches(spark, texts, items, error_rate=rate, block_bytes=block_bytes)

    assert actual == list(map(get_expected_matches, texts))
    assert any(actual)


def test_matches_anywhere_in_long_text_but_not_across_documents(spark):
    noisy_question = QUESTION.upper().replace(" ", "!!\n")
    texts = [
        "z" * (SPAN_BYTES - 30) + QUESTION,
        f"{generate_text(1, 400_000)} {noisy_question}",
    ]
    halves = [QUESTION[:30], QUESTION[30:]]

    assert matches(spark, [*texts, *halves], [(7, QUESTION)]) == [
        [(7, 0)],
        [(7, 0)],
        [],
        [],
    ]


def test_handles_edge_case_items_and_texts(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "the"),
        (None, QUESTION),
        *[(5, QUESTION)] * 2,
    ]

    actual = matches(spark, [None, "", " ", QUESTION], items)

    assert actual == [[], [], [], [(None, 0), (4, 0), (5, 0)]]
    assert matches(spark, [QUESTION], []) == [[]]
    assert matches(spark, [], items) == []


def test_short_items_require_exact_whole_word_match(spark):
    texts = [
        "Who wrote Emma?",
        "Say: who wrote EMMA",
        "Who wrote Emmanuel?",
        "Who wrote Gemma?",
    ]
    items = [(1, "Who wrote Emma?"), (2, "ho wrote")]

    assert matches(spark, texts, items) == [[(1, 0)], [(1, 0)], [], []]
    assert matches(spark, texts[:1], items, min_item_bytes=16) == [[]]


def test_multi_block_benchmark_uses_single_pass_without_shuffle(
    spark, monkeypatch, capsys
):
    items = [(item_id, generate_text(item_id, 30)) for item_id in range(6)]
    contaminated_text = " ".join(text for _, text in items)
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (1, generate_text(9, 30)),
        (None, contaminated_text),
        (None, None),
    ]
    documents_df = with_clashing_columns(table(spark, rows))
    staged_dfs = []
    monkeypatch.setattr(
        decontamination, "settle", lambda df: staged_dfs.append(df) or settle(df)
    )

    result_df = with_benchmark_matches(
        documents_df, table(spark, items, ITEM_SCHEMA), block_bytes=400
    )

    assert result_df.columns == documents_df.columns
    assert Counter(
        (row.doc_id, len(row.matches)) for row in result_df.collect()
    ) == Counter([(1, 6), (1, 6), (1, 0), (None, 6), (None, 0)])
    assert [df.columns for df in staged_dfs] == [["item_id", "text"]]
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_preserves_clean_rows_and_all_columns(spark):
    clean_rows = [(None, generate_text(1, 40)), (2, None), (2, None)]
    documents_df = with_clashing_columns(
        table(spark, [*clean_rows, (2, f"Quiz: {QUESTION}")])
    )

    result_df = drop_contaminated(
        documents_df, with_clashing_columns(table(spark, [(1, QUESTION)], ITEM_SCHEMA))
    )

    assert (
        result_df.collect() == with_clashing_columns(table(spark, clean_rows)).collect()
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    items = [
        normalize_text(text)
        for (text,) in read_sample_rows(data_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text")
    }

    result_df = queries.benchmark_leaks(spark, str(data_dir)).select(
        "doc_id", "contaminated"
    )

    assert dict(result_df.collect()) == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
