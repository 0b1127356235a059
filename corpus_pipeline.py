"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
but the last preserve the columns of `docs`, including extra ones. Any column may be null, rows
may be duplicated, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook.llm import decontamination, mixing, quality, repeats, simhash
from tillbook.llm.queries import SOURCE_WEIGHTS, train_quality_classifier, read_table
from tillbook.llm.tables import settle
from tillbook.session import temporary_stages, apply_default_conf


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on `labels`. Null text is treated as empty."""
    classifier = train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, classifier)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, with the smallest ID. Texts with no words form one group."""
    apply_default_conf(spark)
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages over 50 words or 400 bytes, and drop rows left empty.

    `n_chars` is recomputed, and is null when the text is null.
    """
    apply_default_conf(spark)
    deduped_df = repeats.drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a `benchmark` item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack words into blocks and assign them to shards, cycling source weights through 5, 2, 1.

    Each block lists its `doc_ids`. Null counts as a separate source, and null text has no words.
    """
    apply_default_conf(spark)
    return mixing.build_mixed_blocks(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        with temporary_stages(spark, keep_last=True):
            docs = settle(stage_fn(spark, docs, sf_dir))
    return docs
