"""Tests for toxicity scoring. All texts, including the insults, are synthetic test data."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support.comparing import index_by_key
from tillbook.llm import boosting, queries, toxicity
from tillbook.llm.toxic_features import (
    FEATURES,
    INSULTS,
    Lexicon,
    extract_dense_features,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_features_match_hand_computed_values():
    terms = pa.array(["grobnik", "snarf "], pa.large_string())
    lexicon = Lexicon(INSULTS, terms, np.array([[0.9, 0.0], [0.5, 0.5], [0, 0]]))
    texts = [
        "YOU are an 1d!ot!!",
        "grobnik, snarfing liaaar",
        None,
        "you",
        "s.c.u.m grobnik 1337",
    ]

    features = extract_dense_features(
        pa.array(texts), lexicon, np.array([0, 0, 0, 0, 1])
    )

    nonzero_features = [
        {name: value for name, value in zip(FEATURES, row) if value} for row in features
    ]
    insult_features = ("insult_density", "obfuscation_rate", "obfuscated_term_density")
    targeting_features = (
        "second_person_density",
        "second_person_nearness",
        "aimed_density",
        "shouting_rate",
    )
    char_rates = {
        "capital_rate": 3 / 15,
        "punctuation_rate": 3 / 15,
        "exclamation_rate": 3 / 15,
    }
    assert nonzero_features[0] == pytest.approx(
        {
            **dict.fromkeys(insult_features + targeting_features, 1 / 4),
            **char_rates,
            "log_words": math.log(5),
        }
    )
    tier_features = (
        "word_0.2",
        "word_0.4",
        "word_0.6",
        "word_0.8",
        "stem_0.2",
        "stem_0.4",
    )
    lexicon_scores = {
        "word_peak": 0.9,
        "word_density": 0.3,
        "stem_peak": 0.5,
        "stem_density": 0.5 / 3,
    }
    text_stats = {"punctuation_rate": 1 / 22, "log_words": math.log(4)}
    assert nonzero_features[1] == pytest.approx(
        dict.fromkeys(insult_features + tier_features, 1 / 3)
        | lexicon_scores
        | text_stats
    )
    assert nonzero_features[2] == {}
    assert nonzero_features[4].keys() == {*insult_features, *text_stats}


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    rng = np.random.default_rng(2)
    features = rng.random((3000, 4))
    labels = ((features[:, 0] > 0.3) != (features[:, 2] > 0.6)).astype(float)

    forest = boosting.fit_forest(features[:2000], labels[:2000], trees=30, depth=3)

    def traverse_tree(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return forest.leaves[tree, node - 7]
        is_above = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse_tree(row, tree, 2 * node + 1 + is_above)

    margins = forest.margins(features[2000:])
    assert np.mean((margins > 0) == labels[2000:]) > 0.97
    expected = [
        forest.base + sum(traverse_tree(row, tree) for tree in range(30))
        for row in features[2000:2050]
    ]
    assert margins[:50] == pytest.approx(expected)


def test_isotonic_calibration_matches_minimax_formula():
    rng = np.random.default_rng(3)
    margins = np.sort(rng.normal(size=60))
    labels = (rng.random(60) < 0.5 + margins / 4).astype(float)

    breakpoints, rates = boosting.fit_isotonic(margins, labels)

    expected_rates = {
        max(min(labels[a : b + 1].mean() for b in range(i, 60)) for a in range(i + 1))
        for i in range(60)
    }
    assert (
        rates == pytest.approx(sorted(expected_rates))
        and (np.diff(breakpoints) > 0).all()
    )


def test_model_learns_unlisted_terms_and_scores_edge_case_rows(spark):
    def make_text(seed: int) -> str:
        return f"{generate_text(seed, 20)} {'grobnik' * (seed % 5 == 0)} {generate_text(seed + 500, 20)}"

    rows = [(n, make_text(n)) for n in range(300)] + [
        (300, None),
        (301, ""),
        (None, "x"),
        (1, make_text(1)),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (300, 0),
        (301, None),
        (None, 1),
        (5, 1),
    ]
    documents_df = with_clashing_columns(table(spark, rows))

    model = toxicity.train_model(
        documents_df, with_clashing_columns(table(spark, labels, LABEL_SCHEMA))
    )

    texts = [
        make_text(1000),
        make_text(1000).replace("grobnik", "GR0BN1K!"),
        f"{generate_text(7, 200_000)} grobnik",
    ]
    texts += [make_text(1001), make_text(1001), None, "", "ba be " * 100_000]
    unseen_df = with_clashing_columns(table(spark, enumerate(texts)))
    filtered_df = toxicity.drop_toxic_documents(unseen_df, model)
    assert sorted(row.doc_id for row in filtered_df.select("doc_id").collect()) == [
        3,
        4,
        5,
        6,
        7,
    ]
    assert filtered_df.columns == unseen_df.columns
    assert toxicity.drop_toxic_documents(table(spark, []), model).isEmpty()


def test_model_trained_without_labels_scores_zero(spark):
    documents_df = table(spark, [(1, "you idiot"), (2, None)])

    model = toxicity.train_model(documents_df, table(spark, [], LABEL_SCHEMA))

    assert [
        row[0] for row in documents_df.select(toxicity.toxicity_score(model)).collect()
    ] == [0, 0]


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_data):
    data_dir = sample_data / "sf0.1"

    scored_df = queries.toxicity_scores(spark, str(data_dir))

    results_by_id = index_by_key(scored_df, "doc_id", "held_out", "score", "predicted")
    assert results_by_id.keys() == {
        doc_id for (doc_id,) in read_sample_rows(data_dir, "documents", "doc_id")
    }
    for doc_id, (held_out, score, predicted) in results_by_id.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    labels = read_sample_rows(data_dir, "labels", "doc_id", "toxic")
    y_true, scores, predicted = np.array(
        [(t, *results_by_id[d][1:]) for d, t in labels if results_by_id[d][0]]
    ).T
    assert predicted[y_true == 1].mean() > 0.9 and predicted[y_true == 0].mean() < 0.02
    assert abs(scores.mean() - y_true.mean()) < 0.02
