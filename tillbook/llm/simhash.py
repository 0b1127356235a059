"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get similar hashes."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct, when

from tillbook.llm.arrays import iter_word_batches
from tillbook.llm.hamming import find_hamming_groups
from tillbook.llm.tables import (
    unique_column_name,
    deduplicate_by_key,
    settle,
    document_key,
    to_utf8_bytes,
)
from tillbook.operators.components import find_connected_components
from tillbook.operators.frames import join_summary, with_group_aggregates

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42


def fingerprint(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are word
    n-grams, split on ASCII whitespace with A-Z lowercased, and duplicates are counted. A text with
    fewer than `shingle_words` words is a single shingle. Null texts and texts without words have
    fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(to_utf8_bytes(text_col))


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row of `documents` (doc_id, text).

    Fingerprints within Hamming distance `max_distance` are linked, and component_id is the
    smallest doc_id in the connected component. Texts without words share the fingerprint zero,
    which is linked like any other. Duplicate rows are preserved. component_id is null only if
    every id in the cluster is null. Other columns are ignored, and empty input gives empty output.
    """
    clusters = _assign_clusters(documents, shingle_words, max_distance)
    component_id = when(~col("first.lacks_id"), col("first.key.id"))
    return clusters.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest doc_id, with all its columns.

    Null ids sort last. Ties and duplicate rows are resolved deterministically.
    """
    key_col = unique_column_name(documents, "key")
    clusters = _assign_clusters(documents, shingle_words, max_distance)
    duplicate_keys = settle(
        clusters.filter("key != first.key").select(col("key").alias(key_col)).distinct()
    )
    keyed_df = deduplicate_by_key(
        documents.withColumn(key_col, document_key()), key_col
    )
    return keyed_df.join(duplicate_keys, key_col, "left_anti").drop(key_col)


def _assign_clusters(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's doc_id, key and fingerprint, with its cluster representative as `first`."""
    fingerprint_expr = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = settle(
        documents.select("doc_id", document_key().alias("key"), fingerprint_expr)
    )
    # Exact duplicates share a fingerprint, so index and search each fingerprint only once.
    rank = struct(isnull("doc_id").alias("lacks_id"), "key")
    distinct_df = settle(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    )
    roots = find_connected_components(
        settle(find_hamming_groups(distinct_df, max_distance)), "fingerprint", "group"
    )
    components = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = with_group_aggregates(
        components, ["root"], F.min("rank").alias("first")
    )
    return join_summary(
        fingerprints, representatives.select("fingerprint", "first"), ["fingerprint"]
    )


def _count_set_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Count, for each bit position, how many shingle hashes of `words` have that bit set."""
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    return bits.sum(axis=0, dtype=np.uint32)


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    words = []
    for batch in iter_word_batches(text):
        words += batch
        if (num_complete := len(words) - shingle_words + 1) > 0:
            bit_counts += _count_set_bits(words, shingle_words)
            num_shingles = num_shingles + num_complete
            words = words[num_complete:]
    if not num_shingles:
        bit_counts = _count_set_bits(words, len(words))
        num_shingles = 1
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )
