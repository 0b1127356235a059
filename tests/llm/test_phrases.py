"""Tests for phrase mining. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import table, with_clashing_columns
from tillbook.llm import pair_tiles
from tillbook.llm.phrases import PartitionSizes, mine_phrases

DOCUMENT_SCHEMA = "text string, lang string"


def make_edge_case_documents() -> list[tuple]:
    rng = random.Random(5)
    terms = [
        *"a b c d e f É é z".split(),
        "New York",
        "on the other hand",
        "x y",
        "long" * 30,
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\v", "?!", ";", ":"]

    def make_text(num_terms: int) -> str:
        return "".join(
            rng.choice(separators) + rng.choice(terms) for _ in range(num_terms)
        )

    rows = [
        (make_text(rng.randrange(40)), rng.choice(["en", "fr", "und", None]))
        for _ in range(150)
    ]
    edge_cases = [
        (None, "en"),
        ("", None),
        (" .", "de"),
        ("alone", "de"),
        ("la " * 3000, ""),
    ]
    return (
        rows
        + rows[:20]
        + edge_cases
        + [(make_text(4000), "en")]
        + [("to", "it"), ("be", "it")] * 9
    )


def find_reference_phrases(
    rows: list[tuple], min_count: int, limit: int
) -> list[tuple]:
    counts_by_lang = {}
    for text, lang in rows:
        ngram_counts = counts_by_lang.setdefault(
            "und" if lang is None else lang, Counter()
        )
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^\x20\x09]+", segment)
            for size in range(1, 5):
                ngram_counts.update(
                    tuple(words[i : i + size]) for i in range(len(words) - size + 1)
                )
    results = []
    for lang, freq in counts_by_lang.items():
        candidates, scored = [
            p for p in freq if len(p) > 1 and freq[p] >= min_count
        ], []
        subsumed = {
            subphrase
            for p in candidates
            for subphrase in (
                p[start:end] for end in range(len(p) + 1) for start in range(end)
            )
            if subphrase != p and 100 * freq[p] >= 80 * freq[subphrase]
        }
        for p in set(candidates) - subsumed:
            score, k = min(
                (2000000 * freq[p] // (freq[p[:k]] + freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append(
                (-score, -freq[p], " ".join(p).encode(), freq[p[:k]], freq[p[k:]])
            )
        total_words = sum(count for p, count in freq.items() if len(p) == 1)
        for rank, (score, neg_count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[:limit], 1
        ):
            results.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    left_count,
                    right_count,
                    total_words,
                    -score,
                )
            )
    return sorted(results)


@pytest.mark.parametrize(
    ("sizes", "limit"),
    [
        (PartitionSizes(), 40),
        (
            PartitionSizes(
                chunk_bytes=900, tile_pairs=200, dense_cells=30, shared_ranks=9
            ),
            2000,
        ),
    ],
    ids=["one tile", "many tiles and joined ranks"],
)
def test_phrases_match_brute_force_ngram_counts(spark, sizes, limit):
    rows = make_edge_case_documents()
    documents_df = with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA))

    phrases_df = mine_phrases(documents_df, min_count=4, limit=limit, sizes=sizes)

    assert sorted(map(tuple, phrases_df.collect())) == find_reference_phrases(
        rows, 4, limit
    )
    assert phrases_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


@pytest.mark.parametrize("dense_cells", [0, 10**6], ids=["sparse", "dense"])
def test_tiles_count_pairs_with_ranks_exceeding_32_bits(dense_cells):
    ranks = 2**40 + np.arange(30)
    rng = np.random.default_rng(1)
    sequences = [
        pair_tiles.RankSequence(ranks, rng.integers(31, size=2000)) for _ in range(3)
    ]
    boundaries = 2**40 + np.array([0, 1, 7, 30])

    fragments = pa.Table.from_batches(
        pair_tiles.build_tile_fragments(seq, boundaries) for seq in sequences
    )
    batches = fragments.sort_by("tile").to_batches(max_chunksize=2)
    actual = pa.Table.from_batches(
        pair_tiles.frequent_pairs(batches, boundaries, 6, dense_cells)
    )

    pair_counts = Counter(
        pair for seq in sequences for pair in zip(seq.codes, seq.codes[1:])
    )
    assert set(zip(*actual.to_pydict().values())) == {
        (ranks[a - 1], ranks[b - 1], n)
        for (a, b), n in pair_counts.items()
        if a and b and n >= 6
    }


def test_empty_input_returns_no_rows(spark):
    assert mine_phrases(table(spark, [], DOCUMENT_SCHEMA), max_words=3).isEmpty()
