"""Tests for PPM scoring against a byte-level reference with explicit escapes and exclusions."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
    tokenize,
)
from tillbook.llm import queries
from tillbook.llm.ppm import score_texts, train_model


def get_context_symbol_pairs(text: str | None, order: int) -> list[tuple[bytes, int]]:
    stream = b"\t" * order + " ".join([*tokenize(text), "\n"]).encode()
    return [(stream[i - order : i], stream[i]) for i in range(order, len(stream))]


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.trie = defaultdict(Counter)
        self.words = Counter(word for text in texts for word in [*tokenize(text), None])
        for (context, byte), count in Counter(
            pair for t in texts for pair in get_context_symbol_pairs(t, order)
        ).items():
            for start in range(order + 1):
                self.trie[context[start:]][byte] += count

    def probability(self, context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (self.trie.get(context[n:]) for n in range(self.order + 1))
        ):
            total = counts.total() - sum(counts[symbol] - 0.5 for symbol in excluded)
            if byte in counts:
                return escape_prob * (counts[byte] - 0.5) / total
            escape_prob, excluded = escape_prob * 0.5 * len(counts) / total, set(counts)
        return escape_prob / (256 - len(excluded))

    def scores(self, text: str | None) -> tuple:
        counts = [self.words[word] for word in [*tokenize(text), None]]
        smoothed_total = self.words.total() + 0.5 * (len(self.words) + 1)
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        score = sum(
            math.log10(self.probability(*pair))
            for pair in get_context_symbol_pairs(text, self.order)
        )
        return len(counts), sum(map(bool, counts)), base_score, score


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(1, 200)], order=3)

    for context in (b"\t\t\t", b" ba", b"xxa", b"xxx"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "broadcast_entries"), [(0, 0), (3, 40), (6, 2**20)])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, order, broadcast_entries
):
    train_texts = [
        generate_text(1, 12_000),
        generate_text(2, 30),
        generate_text(2, 30),
        None,
        "",
        "Ünï CÖDE\x00\x0b\ttab",
    ]
    eval_texts = [
        *train_texts,
        generate_text(3, 300),
        "never seen: 42 ✓",
        " \n ",
        "z" * 70_000,
    ]
    reference = ReferenceModel(train_texts, order)

    model = train_model(
        with_clashing_columns(table(spark, enumerate(train_texts))), order
    )
    documents_df = with_clashing_columns(
        table(spark, ((None, text) for text in eval_texts))
    )
    actual = (
        score_texts(documents_df, model, broadcast_entries).drop("doc_id").collect()
    )

    assert model.train_tokens == reference.words.total()
    for row, expected in zip(
        sorted(actual), sorted(map(reference.scores, eval_texts)), strict=True
    ):
        assert tuple(row) == pytest.approx(expected, rel=1e-9)


def test_empty_corpus_produces_uniform_model(spark):
    model = train_model(table(spark, []))

    (row,) = score_texts(table(spark, [(1, "ab")]), model).collect()

    assert tuple(row) == pytest.approx((1, 2, 0, 0.0, 4 * math.log10(1 / 256)))
    assert score_texts(table(spark, []), model).isEmpty()


def test_query_excludes_held_out_fold_from_training(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    texts = dict(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in texts}
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], order=4
    )

    result = queries.language_scores(spark, str(data_dir)).collect()

    assert {row.doc_id: row.held_out for row in result} == held_out
    assert {row.train_tokens for row in result} == {reference.words.total()}
    for row in result:
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(reference.scores(texts[row.doc_id]), rel=1e-9)
