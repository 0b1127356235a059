"""Text scoring with prediction by partial matching (PPM) and a unigram baseline.

The model is a trie of byte contexts, stored as a table. A byte is coded in the longest context that
has seen it, after an escape from each longer one. Escapes are estimated by method D (Howard, 1993),
and the bytes of a context that was escaped from are excluded from the shorter ones.

Texts are normalized to ASCII-lowercased words, each followed by a space, plus one end-of-text token.
Every table entry has a 64-bit key. A trie edge's key packs its length (in the top byte), its context
and its byte. A word's key is its XXH64 hash with the sign bit set.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillbook.llm.arrays import (
    HashIndex,
    run_start_mask,
    columns,
    pack_ngrams,
    iter_word_batches,
)
from tillbook.llm.tables import settle, to_utf8_bytes
from tillbook.operators.frames import join_summary, union_all

ALPHABET_SIZE = 256

# Whitespace other than the space never reaches the model, so these bytes are safe as sentinels.
_START, _END, _ESCAPE = b"\t", b"\n", ord("\r")
_LENGTH_SHIFT = 56
_WORD_BIT = np.uint64(1 << 63)
_KEYS_PER_BATCH = 2**21


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `entries` has key, count and cost (a log10 probability or escape weight)."""

    entries: DataFrame
    order: int
    train_tokens: int
    unknown_word_cost: float


def train_model(documents: DataFrame, order: int = 4) -> LanguageModel:
    """Train on `text` by counting every word, and every byte after contexts of up to `order` bytes.

    Nothing is pruned or sampled. Null text is treated as empty and contributes only the end-of-text
    token. Duplicate rows are each counted. Empty input gives a uniform distribution over bytes.
    """
    if not 0 <= order < _LENGTH_SHIFT // 8:
        raise ValueError("order must be from 0 to 6")

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_counts = np.empty(0, np.int64), np.empty(0, np.int64)
        buffered_counts = empty_counts
        for batch in batches:
            for _, _, keys in _iter_key_batches(batch["text"], order):
                buffered_counts = _merge_counts(
                    buffered_counts, np.unique(keys, return_counts=True)
                )
                if len(buffered_counts[0]) > _KEYS_PER_BATCH:
                    yield pa.record_batch(list(buffered_counts), names=["key", "count"])
                    buffered_counts = empty_counts
        yield pa.record_batch(list(buffered_counts), names=["key", "count"])

    texts = documents.select(to_utf8_bytes("text").alias("text"))
    counts = settle(
        _sum_counts_by_key(texts.mapInArrow(count_keys, "key bigint, count bigint"))
    )
    words = counts.filter("key < 0")
    num_tokens, vocab_size = words.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    smoothed_total = num_tokens + 0.5 * (vocab_size + 1)
    words = words.withColumn("cost", log10((col("count") + 0.5) / smoothed_total))
    entries = settle(words.unionByName(_build_trie(counts.filter("key >= 0"), order)))
    return LanguageModel(entries, order, num_tokens, math.log10(0.5 / smoothed_total))


def score_texts(
    documents: DataFrame, model: LanguageModel, broadcast_entries: int = 2**20
) -> DataFrame:
    """Score `documents` (doc_id, text), returning doc_id, n_tokens, n_known, base_score and score.

    Tokens are the words plus the end-of-text token; known tokens occur in the training data.
    `base_score` is their unigram log10 probability with add-0.5 smoothing. `score` is the log10
    probability of the whole text under PPM. Null text is treated as empty, rows with null or
    duplicate ids are scored independently, and other columns are ignored.

    At most `broadcast_entries` of the most frequent entries are sent to every task. The rest are
    looked up by a join, so the model can be any size and the scores do not depend on this limit.
    """
    order, (frequent_keys, frequent_costs) = model.order, _collect_most_frequent(
        model, broadcast_entries
    )

    @arrow_udf(
        "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double,"
        " rare: array<bigint>>"
    )
    def score_frequent(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = HashIndex(frequent_keys)
        costs = np.append(frequent_costs[index.order], 0.0)
        for texts in batches:
            yield _compute_partial_scores(texts, order, index, costs)

    # Materialize so that the generated row ids are stable enough to use as a join key.
    partial_scores = settle(
        documents.select(
            "doc_id", score_frequent(to_utf8_bytes("text")).alias("own")
        ).select(monotonically_increasing_id().alias("row"), "doc_id", "own.*")
    )
    rare_keys = partial_scores.select("row", explode("rare").alias("key"))
    entries = model.entries.select("key", "cost")
    is_word = col("key") < 0
    unseen_edges = (
        rare_keys.filter(~is_word)
        .select("key")
        .distinct()
        .join(entries, "key", "left_anti")
    )
    costs = entries.unionByName(
        settle(_compute_backoff_costs(unseen_edges, entries, order))
    )
    word_cost = coalesce("cost", lit(model.unknown_word_cost))
    rare_aggs = {
        "n_known": count_if(is_word & col("cost").isNotNull()),
        "base_score": F.sum(when(is_word, word_cost)),
        "score": F.sum(when(~is_word, col("cost"))),
    }
    rare_scores = (
        rare_keys.join(costs, "key", "left")
        .groupBy("row")
        .agg(*(agg_expr.alias(f"rare_{name}") for name, agg_expr in rare_aggs.items()))
    )
    totals = (
        (col(name) + zeroifnull(f"rare_{name}")).alias(name) for name in rare_aggs
    )
    return join_summary(partial_scores, rare_scores, ["row"], "left").select(
        "doc_id", "n_tokens", *totals
    )


def _sum_counts_by_key(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(F.sum("count").alias("count"))


def _suffix_key(length: Column) -> Column:
    """Return the edge key for the last `length` bytes of the edge in column `key`."""
    mask = (
        call_function("shiftleft", lit(1).cast("bigint"), (length * 8).cast("int")) - 1
    )
    return col("key").bitwiseAND(mask) + shiftleft(length.cast("bigint"), _LENGTH_SHIFT)


def _escape_key(key: Column) -> Column:
    return key.bitwiseAND(-ALPHABET_SIZE) + _ESCAPE


def _build_trie(longest_edges: DataFrame, order: int) -> DataFrame:
    """Compute the cost of every edge and every context's escape from the highest-order counts.

    Excluding a context's bytes from the next shorter context scales all remaining probabilities
    there, including the next escape, by the same factor. That factor is folded into the escape cost.
    """
    suffixes = array(*(_suffix_key(lit(length + 1)) for length in range(order + 1)))
    edges = _sum_counts_by_key(longest_edges.withColumn("key", explode(suffixes)))
    context = _escape_key(col("key"))
    # A context has at most one row per byte value, which bounds this window and the join.
    context_total = F.sum("count").over(Window.partitionBy(context))
    edges = settle(edges.withColumn("share", (col("count") - 0.5) / context_total))

    parents = edges.select(
        col("key").alias("parent"), col("share").alias("parent_share")
    )
    excluded_mass = F.sum(coalesce("parent_share", lit(1 / ALPHABET_SIZE)))
    escapes = (
        edges.withColumn("parent", _suffix_key(shiftright("key", _LENGTH_SHIFT) - 1))
        .join(parents, "parent", "left")
        .groupBy(context.alias("key"))
        .agg(
            log10(0.5 * count("*") / F.sum("count") / (1 - excluded_mass)).alias("cost")
        )
    )
    return union_all(
        [edges.select("key", "count", log10("share").alias("cost")), escapes]
    )


def _compute_backoff_costs(
    unseen_edges: DataFrame, entries: DataFrame, order: int
) -> DataFrame:
    """Compute each unseen edge's cost by backing off to the longest context that has seen its byte."""
    backoff_steps = (
        unseen_edges.withColumn("length", explode(sequence(lit(1), lit(order + 1))))
        .select(
            col("key").alias("edge"), "length", _suffix_key(col("length")).alias("own")
        )
        .withColumn("key", explode(array("own", _escape_key(col("own")))))
        .join(entries, "key", "left")
    )
    step = struct("length", "cost")
    is_byte = col("key") == col("own")
    in_trie = col("cost").isNotNull()
    paths = backoff_steps.groupBy(col("edge").alias("key")).agg(
        F.max(when(in_trie & is_byte, step)).alias("found"),
        sort_array(collect_list(when(in_trie & ~is_byte, step))).alias("escapes"),
    )
    applied_escapes = F.filter(
        "escapes", lambda escape: escape["length"] > zeroifnull("found.length")
    )
    byte_cost = coalesce("found.cost", lit(-math.log10(ALPHABET_SIZE)))
    cost = aggregate(
        applied_escapes, byte_cost, lambda acc, escape: acc + escape["cost"]
    )
    return paths.select("key", cost.alias("cost"))


def _collect_most_frequent(model: LanguageModel, max_entries: int) -> list[np.ndarray]:
    """Collect keys and costs of up to `max_entries` words and longest edges, most frequent first."""
    is_lookup_key = (col("key") < 0) | (
        col("key") >= (model.order + 1) << _LENGTH_SHIFT
    )
    entries = model.entries.filter(is_lookup_key & col("count").isNotNull())
    entries = entries.withColumn("band", (4 * log2("count")).cast("short"))
    lowest_band = math.inf
    for band, size in sorted(entries.groupBy("band").count().collect(), reverse=True):
        if (max_entries := max_entries - size) < 0:
            break
        lowest_band = band
    selected = (
        entries.filter(col("band") >= lowest_band)
        .select("key", "cost", "band")
        .toArrow()
    )
    return columns(selected.sort_by([("band", "descending")]), "key", "cost")


def _keys(text: bytes, order: int) -> Iterator[np.ndarray]:
    """Yield two arrays per word batch: each byte's longest-edge key, then each token's key."""
    context = _START * order
    word_batches = iter_word_batches(text)
    words = next(word_batches, [])
    while words is not None:
        next_words = next(word_batches, None)
        tokens = words if next_words else [*words, _END]
        stream = context + b" ".join(tokens) + (b" " if next_words else b"")
        edges = pack_ngrams(np.frombuffer(stream, np.uint8), order + 1)
        yield edges | np.uint64((order + 1) << _LENGTH_SHIFT)
        yield np.fromiter(
            map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens)
        ) | _WORD_BIT
        context = stream[len(stream) - order :]
        words = next_words


def _iter_key_batches(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Batch key arrays across texts, yielding each array's row and offset, plus all their keys."""
    rows, key_arrays, starts = [], [], [0]
    for row, text in enumerate(texts):
        for keys in _keys(text.as_py(), order):
            if starts[-1] >= _KEYS_PER_BATCH:
                yield np.array(rows), np.array(starts[:-1]), np.concatenate(
                    key_arrays
                ).view(np.int64)
                rows, key_arrays, starts = [], [], [0]
            rows.append(row)
            key_arrays.append(keys)
            starts.append(starts[-1] + len(keys))
    if key_arrays:
        yield np.array(rows), np.array(starts[:-1]), np.concatenate(key_arrays).view(
            np.int64
        )


def _merge_counts(
    *tables: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted (keys, counts) tables, summing the counts of equal keys."""
    keys, counts = map(np.concatenate, zip(*tables))
    sort_order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(keys := keys[sort_order]))
    return keys[run_starts], np.add.reduceat(counts[sort_order], run_starts)


def _compute_partial_scores(
    texts: pa.Array, order: int, index: HashIndex, costs: np.ndarray
) -> pa.Array:
    """Score each text on the keys found in `index`, and list its remaining keys in `rare`."""
    key_counts, miss_counts = np.zeros((2, 2, len(texts)), np.int64)
    cost_sums = np.zeros((2, len(texts)))
    rare_keys = [np.empty(0, np.int64)]
    for rows, starts, keys in _iter_key_batches(texts, order):
        positions = index.find(keys)
        target_indices = (keys[starts] < 0).astype(int), rows
        np.add.at(key_counts, target_indices, np.diff(starts, append=len(keys)))
        np.add.at(
            miss_counts,
            target_indices,
            np.add.reduceat(positions < 0, starts, dtype=np.int64),
        )
        np.add.at(cost_sums, target_indices, np.add.reduceat(costs[positions], starts))
        rare_keys.append(keys[positions < 0])
    offsets = np.append(0, np.cumsum(miss_counts.sum(axis=0))).astype(np.int32)
    fields = {
        "n_tokens": key_counts[1],
        "n_known": key_counts[1] - miss_counts[1],
        "base_score": cost_sums[1],
        "score": cost_sums[0],
        "rare": pa.ListArray.from_arrays(offsets, np.concatenate(rare_keys)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
