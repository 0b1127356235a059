"""Predefined corpus queries. Each applies one operator to the full tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha2,
    size,
)

from tillbook.llm import (
    conversations,
    decontamination,
    html_text,
    mixing,
    phrases,
    ppm,
    quality,
    repeats,
    simhash,
    toxicity,
    url_filter,
    vector_search,
    warc,
)
from tillbook.llm.tables import to_utf8_bytes
from tillbook.operators.frames import join_summary
from tillbook.session import new_scratch_path, apply_default_conf

SOURCE_WEIGHTS = (5, 2, 1)

# Explicit URL rules, as (verdict, host, path).
_URL_RULES = """
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
    AS rules (verdict, host, path)
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table `table_name` from `data_dir`."""
    return apply_default_conf(spark).read.parquet(
        f"{data_dir.rstrip('/')}/{table_name}.parquet"
    )


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> quality.ByteNetwork:
    """Train the quality classifier on the labels that are not held out."""
    return quality.train_network(
        documents, labels.filter(~_is_held_out(folds=4, fold=2))
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a quarter from training."""
    documents = read_table(spark, sf_dir, "documents")
    network = train_quality_classifier(documents, read_table(spark, sf_dir, "labels"))
    scored = documents.select(
        "doc_id",
        _is_held_out(folds=4, fold=2),
        quality.quality_score(network).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 50th id, find the top five other vectors by inner product, quantized at scale 256."""
    vectors = read_table(spark, sf_dir, "embeddings").selectExpr(
        "vec_id", "embedding AS vector"
    )
    return vector_search.top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, 5, scale=256
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to at most 10% of an item."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.with_benchmark_matches(documents, benchmark).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").alias("n_items"),
        array_min("matches.distance").alias("least_distance"),
        col("matches.item_id").alias("item_ids"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, then read back and index them."""
    chunks = warc.build_page_chunks(read_table(spark, sf_dir, "pages"))
    archives = warc.write_archives(chunks, new_scratch_path(spark, "archives"))
    return warc.build_record_index(warc.read_chunks(archives, keep_data=False))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    text = html_text.extract_main_text(
        html_text.train_tree(html_text.build_labelled_blocks())
    )
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("bigint"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 5, 2 and 1."""
    documents = read_table(spark, sf_dir, "documents")
    return mixing.count_sampled_words(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using five explicit rules, falling back to mined rules.

    The first number in a URL path is the page's doc_id. For rule mining, a URL counts as unwanted
    if that document is labelled toxic or low quality.
    """
    pages = read_table(spark, sf_dir, "pages")
    doc_id = regexp_extract(url_filter.url_path(col("url")), "/([0-9]+)", 1)
    url_doc_ids = pages.select("url", doc_id.try_cast("bigint").alias("doc_id"))
    is_unwanted = bool_or(expr("toxic = 1 OR quality = 0")).alias("unwanted")
    labels = read_table(spark, sf_dir, "labels").groupBy("doc_id").agg(is_unwanted)
    mined_rules = url_filter.mine_rules(join_summary(url_doc_ids, labels, ["doc_id"]))
    return url_filter.classify_urls(pages, spark.sql(_URL_RULES), mined_rules)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and summarize what each document loses and retains.

    Most passages of just over 50 words are shorter than 400 bytes, so `n_passage_bytes` also reports
    the bytes covered by any repeated substring of more than 50 words.
    """
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    text_bytes = octet_length(to_utf8_bytes("text")).cast("bigint")
    passage_bytes = expr(
        "aggregate(cut.passages, 0L, (sum, run) -> sum + run.stop - run.start)"
    )
    return repeats.with_repeats_removed(
        documents, passage_words=repeats.MIN_PASSAGE_WORDS
    ).select(
        "doc_id",
        text_bytes.alias("n_bytes"),
        (text_bytes - octet_length("cut.kept")).alias("n_removed"),
        size("cut.spans").cast("bigint").alias("n_spans"),
        sha2("cut.kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
        (passage_bytes > 0).alias("has_repeated_passage"),
    )


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's PPM and unigram log10 probabilities, holding out a fifth from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(folds=5, fold=1)
    model = ppm.train_model(documents.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return ppm.score_texts(documents, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def repaired_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each conversation's errors, the minimum-cost edits to fix them and the repaired rows."""
    return conversations.repair_conversations(
        read_table(spark, sf_dir, "conversations")
    )


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    return phrases.mine_phrases(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a quarter from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(folds=4, fold=2)
    model = toxicity.train_model(
        documents, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out, toxicity.toxicity_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Flag rows assigned to `fold` by the CRC32 of `doc_id` as a string. Null ids are never held out."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold).alias("held_out")
