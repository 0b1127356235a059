"""Toxicity scoring with boosted trees over dense features, calibrated to a probability.

A predefined list of insults covers one language at best, so a lexicon is also learned from the
labels: the words and stems that are significantly more common in toxic documents. A lexicon
overfits the documents it was learned from. To avoid target leakage, each training document's
features use the out-of-fold lexicon, so the trees learn how reliable it is on unseen texts.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.arrays import run_start_mask, columns
from tillbook.llm.boosting import CalibratedForest, fit_calibrated
from tillbook.llm.tables import settle
from tillbook.llm.toxic_features import (
    FEATURES,
    INSULTS,
    WEIGHT_TIERS,
    Lexicon,
    extract_dense_features,
    tokenize_in_batches,
)
from tillbook.operators.frames import semi_join
from tillbook.session import temporary_stages

TOXICITY_THRESHOLD = 0.3

# Lexicon view f holds out fold f; the last view uses all folds.
_FOLDS = _FULL_VIEW = 8
_CALIBRATION_FOLDS = 4
_STANDARD_ERRORS = 2.0
_MIN_TOXIC_TEXTS = 2
_MAX_TERM_BYTES = 64


class ToxicityModel(NamedTuple):
    """The lexicon and trees needed to score texts. `max_terms` and `num_trees` bound its size."""

    lexicon: Lexicon
    trees: CalibratedForest


def train_model(
    documents: DataFrame,
    labels: DataFrame,
    insults: Sequence[str] = INSULTS,
    max_rows: int = 30_000,
    max_terms: int = 10_000,
    num_trees: int = 40,
    depth: int = 3,
) -> ToxicityModel:
    """Train a model on `documents` (doc_id, text) and their `labels` (doc_id, toxic 0 or 1).

    Uses the full text of at most `max_rows` labelled documents, sampled by a hash of the id, and
    keeps the `max_terms` highest-weighted terms. Null ids and null labels are ignored, multiple
    labels for one id are averaged, and duplicate texts count once, with their mean label. With no
    toxic examples, or with empty input, every text scores 0. Other columns are ignored. Training
    is deterministic regardless of how the input is partitioned.
    """
    mean_labels = labels.groupBy("doc_id").agg(avg("toxic").alias("label")).dropna()
    sampled_labels = (
        semi_join(mean_labels, documents, ["doc_id"])
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    with temporary_stages(documents.sparkSession):
        examples = settle(
            documents.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy(_to_valid_utf8("text").alias("text"))
            .agg(F.round(avg("label"), 6).alias("label"))
            .withColumn("lot", xxhash64("text"))
            .withColumn("fold", pmod("lot", lit(_FOLDS)))
        )
        lexicon = _learn_lexicon(examples, insults, max_terms)

        @arrow_udf("array<float>")
        def extract_features_udf(texts: pa.Array, folds: pa.Array) -> pa.Array:
            features = extract_dense_features(texts, lexicon, folds.to_numpy())
            return pa.array(list(features), pa.list_(pa.float32()))

        features_df = examples.withColumn(
            "values", extract_features_udf("text", "fold")
        ).drop("text")
        table = settle(features_df).orderBy("lot").limit(max_rows).toArrow()
    targets, folds = (table[name].to_numpy() for name in ("label", "fold"))
    features = _to_matrix(table["values"], len(FEATURES))
    forest = fit_calibrated(
        features, targets, folds % _CALIBRATION_FOLDS, num_trees, depth
    )
    return ToxicityModel(
        lexicon._replace(weights=lexicon.weights[:, [_FULL_VIEW]]), forest
    )


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """Return the probability that a text is toxic, computed on the full text without truncation.

    Null is scored as the empty text, whose features are all 0. Equal texts get equal scores.
    """

    @arrow_udf("double")
    def score_texts_udf(texts: pa.Array) -> pa.Array:
        features = extract_dense_features(
            texts, model.lexicon, np.zeros(len(texts), np.intp)
        )
        return pa.array(model.trees.probabilities(features))

    return score_texts_udf(_to_valid_utf8(text_col))


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving duplicates and all columns."""
    return documents.filter(toxicity_score(model) < threshold)


def _to_valid_utf8(column: str) -> Column:
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def _to_matrix(lists: pa.ChunkedArray, num_columns: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, num_columns)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies and label sums for each term and fold."""
    for batch in batches:
        for rows, tokens in tokenize_in_batches(batch["text"]):
            folds, labels = columns(batch[rows], "fold", "label")
            for terms in (
                term_array.dictionary_encode() for term_array in tokens.terms()
            ):
                term_ids = terms.indices.to_numpy().astype(np.int64)[tokens.numbers]
                term_text_keys = np.sort(term_ids * len(folds) + tokens.texts)
                term_ids, text_indices = np.divmod(
                    term_text_keys[run_start_mask(term_text_keys)], len(folds)
                )
                term_fold_keys = term_ids * _FOLDS + folds[text_indices]
                observed_keys = np.flatnonzero(counts := np.bincount(term_fold_keys))
                yield pa.record_batch(
                    {
                        "term": terms.dictionary.take(observed_keys // _FOLDS).cast(
                            pa.string()
                        ),
                        "fold": observed_keys % _FOLDS,
                        "texts": counts[observed_keys],
                        "toxic": np.bincount(term_fold_keys, labels[text_indices])[
                            observed_keys
                        ].astype(float),
                    }
                )


def _learn_lexicon(
    examples: DataFrame, insults: Sequence[str], max_terms: int
) -> Lexicon:
    """Learn a weight for each term, from 0 (base toxicity rate) to 1 (always toxic).

    Weights use the lower bound of the Wilson score interval for the toxic rate of the texts that
    contain the term.
    """
    base_rate = min(examples.agg(F.round(avg("label"), 6)).first()[0] or 0.0, 0.99)
    z_squared = _STANDARD_ERRORS**2

    def term_weight(num_toxic: Column, num_texts: Column) -> Column:
        margin = sqrt(
            z_squared * num_toxic * (num_texts - num_toxic) / num_texts
            + z_squared**2 / 4
        )
        lower_bound = (num_toxic + z_squared / 2 - margin) / (num_texts + z_squared)
        excess_rate = when(
            num_toxic >= _MIN_TOXIC_TEXTS, (lower_bound - base_rate) / (1 - base_rate)
        )
        return when(excess_rate >= WEIGHT_TIERS[0], F.round(excess_rate, 6)).otherwise(
            0.0
        )

    def sum_by_view(count_col: str) -> Column:
        out_of_fold = (
            when(col("fold") != view, col(count_col)) for view in range(_FOLDS + 1)
        )
        return array(*map(F.sum, out_of_fold)).alias(count_col)

    counts = examples.mapInArrow(
        _count_terms, "term string, fold long, texts long, toxic double"
    )
    terms = (
        counts.filter(octet_length("term") <= _MAX_TERM_BYTES)
        .groupBy("term")
        .agg(sum_by_view("toxic"), sum_by_view("texts"))
        .filter(col("toxic")[_FULL_VIEW] >= _MIN_TOXIC_TEXTS)
        .select("term", zip_with("toxic", "texts", term_weight).alias("weights"))
        .filter(array_max("weights") > 0)
        .orderBy(array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weights = np.pad(_to_matrix(terms["weights"], _FOLDS + 1), ((0, 1), (0, 0)))
    return Lexicon(
        tuple(insults), terms["term"].combine_chunks().cast(pa.large_string()), weights
    )
