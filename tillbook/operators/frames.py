"""Union helpers and skew-tolerant joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, spark_partition_id

# Spark does not split a scan into partitions smaller than this.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 256 * 2**10

MAX_SIEVE_WORDS = 2**21
# At this load factor, the Bloom filter's false positive rate is about 5%.
_KEYS_PER_WORD = 8


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return True if the estimated size of `rows` is within the auto-broadcast join threshold."""
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a small scan that would leave most cores idle during expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(df)
    num_partitions = min(parallelism, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, always: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches, without a shuffle.

    Only the possible matches then need an exact join. The Bloom filter is stored as a table of
    64-bit words with a capped size; exceeding its capacity only raises the false positive rate.
    Unless `always` is set, the filter is skipped when `keys` is small enough to broadcast, and all
    rows are returned as possible matches. `keys` is read several times, so it should come from a
    staged table.
    """
    can_broadcast = not always and is_broadcastable(keys)
    # The key types must match, because equal values of different types hash differently.
    if can_broadcast or not set(keys.dtypes) <= set(rows.dtypes):
        return rows, rows.limit(0)
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
    hash_sql = f"xxhash64({', '.join(keys.columns)})"
    word_index = expr(f"pmod({hash_sql} >> 12, {num_words})")
    bit_mask = expr(
        f"(1L << int({hash_sql} & 63)) | (1L << int(({hash_sql} >> 6) & 63))"
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    # Always true. Stops Spark from pushing a later semi or anti join below the Bloom filter.
    pushdown_barrier = spark_partition_id() >= 0
    return tuple(
        probed.filter(condition & pushdown_barrier).drop(*bloom_filter.columns)
        for condition in (might_match, ~might_match)
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `summary` that was aggregated by the same `keys`.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. The join would otherwise reuse the aggregate's partitioning, sending all rows of
    a hot key to one task. Rebalancing the summary prevents that.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def semi_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose `keys` occur in `other_df`. Tolerates skew on either side."""
    return join_summary(rows, other_df.select(*keys).distinct(), keys, "left_semi")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows, avoiding a window's single task per group.

    Rows with a null key are dropped.
    """
    return join_summary(rows, rows.groupBy(*keys).agg(*aggregates), keys)
