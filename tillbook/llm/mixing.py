"""Mix sources according to target weights, producing shards of fixed-length word blocks.

Each source's documents are concatenated and split into blocks. Each shard samples its per-source
block counts from a multinomial distribution, a pseudorandom permutation maps each of a source's
slots to a block index, and a join on that index fetches the block. Every pass over a source uses
each block once, so no document is repeated more often than its source. Only the last step shuffles
text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.arrays import slice_by_budget, columns, flatten_to_bytes, mix64
from tillbook.llm.tables import WORD_PATTERN, settle, to_utf8_bytes
from tillbook.operators.frames import join_summary
from tillbook.operators.ordering import with_ordered_columns, row_number, running_sum

_FEISTEL_ROUNDS = 6
_SHARDS_PER_LANE = 64
_TEXT_BYTES_PER_BATCH = 2**19


@dataclass(frozen=True)
class MixConfig:
    """Sampling and packing settings for a mix.

    `share` is the size of the mix as a fraction of the input's total word count. Each source is
    capped at `max_repeats` times its own size, and any shortfall is redistributed among the other
    sources by weight. A block has `block_words` words, and a shard about `shard_blocks` blocks.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 512
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        if (
            self.share < 0
            or min(self.max_repeats, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "A recipe needs a share of 0 or more, and counts of 1 or more"
            )


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order, nulls last."""
    sources_df = settle(documents.select(col("source").cast("string")).distinct())
    numbered_df = with_ordered_columns(
        sources_df, [], [asc_nulls_last("source")], number=row_number()
    )
    cycle_index = ((col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered_df.select(
        "source", lit([float(w) for w in weight_cycle])[cycle_index].alias("weight")
    )


def count_sampled_words(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Count the words that `build_mixed_blocks` samples from each row, without shuffling any text.

    Returns doc_id, size (the row's word count), source_size, target (the source's target word
    count), taken (words sampled, including repeats) and source. Per source, taken sums to the
    target rounded to a whole word. Long texts are counted in full, and empty input returns no rows.
    """
    layout_df, slots_df = _plan_mix(_with_sizes_and_row_ids(documents), weights, config)
    block_start = col("block") * config.block_words
    overlap_end = least(col("offset") + col("size"), block_start + col("n_words"))
    overlap_words = greatest(overlap_end - greatest("offset", block_start), lit(0))
    sampled_counts_df = (
        layout_df.withColumn("block", explode(_blocks(config)))
        .join(slots_df, ["source_key", "block"])
        .groupBy("row")
        .agg(F.sum(overlap_words).alias("taken"))
    )
    return (
        layout_df.join(sampled_counts_df, "row", "left")
        .withColumn("taken", zeroifnull("taken"))
        .select("doc_id", "size", "source_size", "target", "taken", _source_from_key())
    )


def build_mixed_blocks(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Mix `documents` (doc_id, text, source) according to `weights` (source, weight).

    Returns one row per block: shard, position (1-based), source, doc_ids, n_words and text (the
    words joined by spaces). Only a source's last block and the block that completes its target can
    be short. Null and empty texts contribute no words. Null is treated as a regular source, sources
    without a positive weight are excluded, and multiple weights for a source are summed. Rows with
    null or duplicate IDs each count, and other columns are ignored. The output is deterministic.
    Long texts span as many blocks as needed, and empty input returns no rows.
    """
    sized_df = _with_sizes_and_row_ids(documents, col("text").cast("string"))
    layout_df, slots_df = _plan_mix(sized_df, weights, config)

    def slice_for_block(block: Column) -> Column:
        start = block * config.block_words - col("offset")
        length = config.block_words + least(start, lit(0))
        words = F.slice(
            "words", (greatest(start, lit(0)) + 1).cast("int"), length.cast("int")
        )
        return struct(block.alias("block"), array_join(words, " ").alias("text"))

    blocks_df = (
        layout_df.join(sized_df.select("row", "text"), "row")
        .withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        # A second reference to `words` stops Spark from re-tokenising the text for every block.
        .withColumn("size", size("words"))
        .select(
            "source_key",
            "offset",
            "doc_id",
            inline(transform(_blocks(config), slice_for_block)),
        )
        .repartition("source_key", "block")
        .groupBy("source_key", "block")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "text"))).alias("parts")
        )
    )
    block_end = col("block") * config.block_words + col("n_words")
    return slots_df.join(blocks_df, ["source_key", "block"]).select(
        "shard",
        "position",
        _source_from_key(),
        F.filter("parts", lambda part: part["offset"] < block_end)["doc_id"].alias(
            "doc_ids"
        ),
        "n_words",
        expr("substring_index(array_join(parts.text, ' '), ' ', n_words)").alias(
            "text"
        ),
    )


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of range(size) determined by its seed.

    A Feistel network permutes the range up to the next power of four and is reapplied to results
    that are out of range (cycle walking). Indexes are mapped independently, so no task has to hold
    a source's full permutation.
    """
    values, sizes, seeds = (
        array.astype(np.uint64) for array in (indexes, sizes, seeds)
    )
    half_widths = ((np.frexp(sizes.astype(np.float64))[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(values < sizes)
    while len(pending):
        half_width = half_widths[pending]
        key = seeds[pending]
        mask = (1 << half_width) - 1
        left = values[pending] >> half_width
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + 1)
            left, right = right, left ^ (mix64(mix64(right ^ key)) & mask)
        values[pending] = left << half_width | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def sample_shard_counts(
    quotas: np.ndarray, num_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample block counts by shard and source, with evenly sized shards and source totals of `quotas`.

    Each shard samples from a multinomial weighted by the remaining quotas, so the totals are exact
    after the last shard. Draws that exceed a source's remaining quota are resampled.
    """
    counts = np.zeros((num_shards, len(quotas)), np.int64)
    quotas = quotas.copy()
    for shard, shard_counts in enumerate(counts):
        shard_size = quotas.sum() // (num_shards - shard)
        while shortfall := shard_size - shard_counts.sum():
            sampled = np.minimum(
                rng.multinomial(shortfall, quotas / quotas.sum()), quotas
            )
            shard_counts += sampled
            quotas -= sampled
    return counts


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    prefixed = concat(lit("="), col("source").cast("string"))
    return coalesce(prefixed, lit("")).alias("source_key")


def _source_from_key() -> Column:
    return expr("substring(nullif(source_key, ''), 2)").alias("source")


def _blocks(config: MixConfig) -> Column:
    """Return the indexes of the blocks that a document spans, or null if it has no words."""
    block_words = config.block_words
    block_indexes = expr(
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    return when(col("size") > 0, block_indexes)


def _count_words(texts: pa.Array) -> pa.Array:
    counts = [np.empty(0, np.int64)]
    for chunk in slice_by_budget(
        np.diff(flatten_to_bytes(texts)[1]), _TEXT_BYTES_PER_BATCH
    ):
        data, offsets = flatten_to_bytes(texts[chunk])
        is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
        follows_boundary = np.append(True, is_space)
        follows_boundary[offsets] = True
        word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_space)
        counts.append(np.diff(np.searchsorted(word_starts, offsets)))
    return pa.array(np.concatenate(counts))


def _with_sizes_and_row_ids(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Add word counts and row IDs, materialising the result so that the IDs stay stable."""
    return settle(
        documents.select(
            monotonically_increasing_id().alias("row"),
            xxhash64("doc_id", "text").alias("lot"),
            "doc_id",
            _source_key(),
            arrow_udf(_count_words, "bigint")(to_utf8_bytes("text")).alias("size"),
            *extra_cols,
        )
    )


def _plan_mix(
    sized_df: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their word `offset` within their source, and the slots of the mix."""
    metadata_df = sized_df.select("row", "lot", "doc_id", "source_key", "size")
    # A single running sum over all sources is computed in balanced ranges, regardless of source skew.
    cumulative_df = settle(
        with_ordered_columns(
            metadata_df, [], ["source_key", "lot", "row"], end=running_sum("size")
        )
    )
    start = col("end") - col("size")
    sources_df = cumulative_df.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.min(start).alias("source_start")
    )
    sources_df = settle(_with_targets(sources_df, weights, config))
    layout_df = join_summary(cumulative_df, sources_df, ["source_key"])
    return layout_df.withColumn("offset", start - col("source_start")), _slots(
        sources_df, config
    )


def _with_targets(
    sources_df: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each source's `target` word count, redistributing capped sources' excess by water-filling."""
    weight = col("weight")
    cap = (col("source_size") * config.max_repeats).cast("double")
    source_weights_df = (
        weights.filter(weight > 0)
        .groupBy(_source_key())
        .agg(F.sum(weight).alias("weight"))
    )
    sources_df = settle(sources_df.join(source_weights_df, "source_key", "left"))
    words_per_weight = 0.0
    while True:
        is_capped = when(weight.isNotNull(), cap <= weight * words_per_weight)
        remaining_words = config.share * F.sum("source_size") - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        next_words_per_weight = sources_df.agg(
            remaining_words / F.sum(when(~is_capped, weight))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(zeroifnull(weight * words_per_weight), cap)
            )
        words_per_weight = next_words_per_weight


def _slots(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per output block: shard, position, source_key, block and n_words."""
    block_words = config.block_words
    quotas_df = sources_df.filter("round(target) > 0").selectExpr(
        "source_key",
        "source_size",
        f"xxhash64(source_key, {config.seed}) AS seed",
        "bigint(round(target)) AS quota",
        f"(source_size + {block_words - 1}) DIV {block_words} AS blocks",
        f"(quota % source_size + {block_words - 1}) DIV {block_words} AS last_pass_blocks",
        "quota DIV source_size * blocks + last_pass_blocks AS slots",
    )

    @arrow_udf("bigint")
    def permute(indexes: pa.Array, sizes: pa.Array, seeds: pa.Array) -> pa.Array:
        return pa.array(
            permute_indexes(indexes.to_numpy(), sizes.to_numpy(), seeds.to_numpy())
        )

    # A source's trailing partial block is excluded from the permutation, so it comes last in each pass.
    block = permute.asNondeterministic()(
        "index", expr(f"source_size DIV {block_words}"), xxhash64("seed", "pass")
    )
    remaining_words = expr(
        f"least(source_size, quota - pass * source_size) - index * {block_words}"
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("seed", "slot"), "source_key", "slot"
    )
    return (
        _allocate_to_shards(quotas_df, config)
        # An explicit partition count stops Spark from coalescing these few rows before the explode.
        .repartition(
            int(sources_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "shard",
        )
        .withColumn("slot", explode(sequence("first", "last")))
        .selectExpr("*", "slot DIV blocks AS pass", "slot % blocks AS index")
        .select(
            "shard",
            F.row_number().over(shard_window).alias("position"),
            "source_key",
            block.alias("block"),
            least(remaining_words, lit(block_words)).cast("int").alias("n_words"),
        )
        # Force a sort-merge join: Spark estimates size from the few source rows and would broadcast this.
        .hint("merge")
    )


def _allocate_to_shards(quotas_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each quota row once per `shard` that samples from it, with the `first` and `last` slot.

    A shard's sample depends on the previous shards, so shards are sampled in independent groups
    (lanes), each with an even split of every source's slots. A lane never has more rows than slots.
    """
    num_shards = math.ceil(
        (quotas_df.agg(F.sum("slots")).first()[0] or 1) / config.shard_blocks
    )
    num_lanes = math.ceil(num_shards / _SHARDS_PER_LANE)
    shards_per_lane = math.ceil(num_shards / num_lanes)
    seed = config.seed % 2**64

    def allocate_lane(slot_ranges: pa.Table) -> pa.Table:
        slot_ranges = slot_ranges.sort_by("source_key")
        lane, (starts, ends) = slot_ranges["lane"][0].as_py(), columns(
            slot_ranges, "start", "end"
        )
        counts = sample_shard_counts(
            ends - starts, shards_per_lane, np.random.default_rng([seed, lane])
        )
        shard, source = np.nonzero(counts)
        last_slot = starts[source] + counts.cumsum(axis=0)[shard, source] - 1
        allocation = {
            "shard": lane * shards_per_lane + shard,
            "first": last_slot - counts[shard, source] + 1,
        }
        return pa.table(
            {
                "source_key": slot_ranges["source_key"].take(source),
                **allocation,
                "last": last_slot,
            }
        )

    return (
        quotas_df.withColumn("parts", least("slots", lit(num_lanes)))
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .selectExpr(
            "source_key",
            f"(pmod(seed, {num_lanes}) + part) % {num_lanes} AS lane",
            "part * slots DIV parts AS start",
            "(part + 1) * slots DIV parts AS end",
        )
        .groupBy("lane")
        .applyInArrow(
            allocate_lane, "source_key string, shard bigint, first bigint, last bigint"
        )
        .join(quotas_df, "source_key")
    )
