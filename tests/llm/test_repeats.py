"""Tests for repeated-passage removal, checked against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support.comparing import bag
from tillbook.llm import queries
from tillbook.llm.repeats import (
    drop_repeated_passages,
    find_shared_suffixes,
    with_repeats_removed,
)


def brute_force_dedup(texts: list[str | None], length: int) -> list[tuple[list, bytes]]:
    """Return the maximal removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    results = []
    window_counts = Counter(
        doc[i : i + length] for doc in encoded for i in range(len(doc) - length + 1)
    )
    for doc in encoded:
        removed_mask = bytearray(len(doc))
        for i in range(len(doc) - length + 1):
            if window_counts[doc[i : i + length]] > 1:
                removed_mask[i : i + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(doc, removed_mask) if not is_removed
        )
        results.append(
            ([run.span() for run in re.finditer(b"\1+", removed_mask)], remaining)
        )
    return results


def find_repeated_passages(
    texts: list[str | None], num_words: int
) -> list[list[tuple]]:
    """Return each text's maximal spans covered by repeated substrings of `num_words` words.

    Only minimal substrings are compared: the first and last word contribute one byte each.
    """
    encoded = [(text or "").encode() for text in texts]
    results = []
    pattern = re.compile(rb"(?=(\S(?:\s+\S+){%d}\s+\S))" % (num_words - 2))
    passage_counts = Counter(
        match[1] for doc in encoded for match in pattern.finditer(doc)
    )
    for doc in encoded:
        covered_mask = bytearray(len(doc))
        for match in pattern.finditer(doc):
            if passage_counts[match[1]] > 1:
                covered_mask[slice(*match.span(1))] = b"\1" * len(match[1])
        results.append([run.span() for run in re.finditer(b"\1+", covered_mask)])
    return results


def cut(spark, texts: list[str | None], *args) -> list[tuple[list, bytes]]:
    result_df = with_repeats_removed(table(spark, enumerate(texts)), *args).select(
        "doc_id", "cut.*"
    )
    return [
        (list(map(tuple, spans)), bytes(remaining))
        for _, spans, remaining in sorted(result_df.collect())
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=60), min_size=1, max_size=5), st.integers(1, 30))
def test_finds_shared_suffixes_in_sorted_order(texts, length):
    texts = [*texts, texts[0][3:]]
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *map(len, texts)])
    starts = [
        i
        for start, stop in zip(offsets, offsets[1:])
        for i in range(start, stop - length + 1)
    ]
    window_counts = Counter(data[i : i + length] for i in starts)

    positions = find_shared_suffixes(np.frombuffer(data, np.uint8), offsets, length)

    assert sorted(positions) == [
        i for i in starts if window_counts[data[i : i + length]] > 1
    ]
    windows = [data[i : i + length] for i in positions]
    assert windows == sorted(windows)


def test_query_matches_brute_force(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    ids, texts = zip(*sorted(read_sample_rows(data_dir, "documents", "doc_id", "text")))

    result = queries.repeated_passages(spark, str(data_dir)).collect()

    sizes = [len(text.encode()) for text in texts]
    covered_bytes = [
        sum(stop - start for start, stop in spans)
        for spans in find_repeated_passages(texts, 51)
    ]
    assert [row[5:] for row in sorted(result)] == [
        (size, size > 0) for size in covered_bytes
    ]
    assert [row[:5] for row in sorted(result)] == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, (spans, remaining) in zip(
            ids, sizes, brute_force_dedup(texts, 400)
        )
    ]


@pytest.mark.parametrize(("length", "max_pieces"), [(1, 9), (13, 2), (60, 2)])
def test_handles_skewed_buckets_periodic_text_and_boundaries(spark, length, max_pieces):
    rng = random.Random(length)
    passage = generate_text(0, 25)
    source = generate_text(1, 80).replace("ü", "u")
    texts = [
        generate_text(10 + n, n % 9)
        + passage[rng.randrange(20) :]
        + generate_text(n, 4)
        for n in range(90)
    ]
    texts += [None, "", "q" * length, "r" * (length + 1), "xyz" * 300, "é" * 200 + "è"]
    texts += [
        source[:length],
        f"<{source[:length]}>",
        source[200:][: length - 1],
        source[200:],
    ]
    texts += [source[100:130], source[130:170], source[100:170]]

    assert cut(spark, texts, length, max_pieces) == brute_force_dedup(texts, length)


def test_word_passages_handle_skewed_buckets_and_boundaries(spark):
    rng = random.Random(1)
    passage = generate_text(0, 25)
    texts = [
        generate_text(10 + n, n % 9)
        + passage[rng.randrange(60) :]
        + generate_text(n, 4)
        for n in range(60)
    ]
    texts += [None, "", " ", "x " * 7, "y " * 8]
    texts += ["a b c d e f g", "za b c d e f gz", "b\tc d e f g h"]

    result_df = with_repeats_removed(
        table(spark, enumerate(texts)), max_pieces=2, passage_words=7
    )

    passages = sorted(result_df.select("doc_id", "cut.passages").collect())
    assert [list(map(tuple, spans)) for _, spans in passages] == find_repeated_passages(
        texts, 7
    )


def test_removes_repeats_within_a_very_long_text(spark):
    text = generate_text(1, 40_000)
    texts = [text + text[:70_000], "a" * 300_000]

    assert cut(spark, texts, 400) == brute_force_dedup(texts, 400)


def test_removal_preserves_valid_utf8_and_input_columns(spark):
    passage = generate_text(1, 100)
    duplicate = generate_text(2, 100)
    # The characters adjacent to the passage differ, but share one of their two UTF-8 bytes.
    rows = [
        (1, f"one é{passage}à."),
        (None, f"two ©{passage}è!"),
        (3, duplicate),
        (3, duplicate),
    ]
    documents_df = with_clashing_columns(
        table(spark, [*rows, (1, "short"), (None, None), (5, "")])
    )

    deduplicated_df = drop_repeated_passages(documents_df)

    expected = [(1, "one ."), (None, "two !"), (1, "short"), (None, None), (5, "")]
    assert deduplicated_df.columns == documents_df.columns
    assert bag(deduplicated_df) == bag(with_clashing_columns(table(spark, expected)))


def test_removes_short_passages_only_above_fifty_words(spark):
    at_limit = " ".join(f"a{i:03d}" for i in range(50))
    over_limit = " ".join(f"b{i:03d}" for i in range(51))
    short_words = " ".join(f"{i:02d}" for i in range(60))
    texts = [
        f"{delimiter}{passage}{delimiter}"
        for passage in (at_limit, over_limit, short_words)
        for delimiter in "<>"
    ]

    deduplicated_df = drop_repeated_passages(table(spark, enumerate(texts)))

    assert sorted(deduplicated_df.collect()) == list(
        enumerate([*texts[:2], "<<", ">>", "<<", ">>"])
    )


def test_empty_input_returns_no_rows(spark):
    assert cut(spark, []) == []
