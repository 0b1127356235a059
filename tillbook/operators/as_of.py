"""An as-of join that avoids a row-by-version cross product and tolerates key skew on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit

from tillbook.operators.frames import semi_join, split_by_bloom_filter, union_all
from tillbook.operators.ordering import with_ordered_columns, running_max
from tillbook.session import stage


def as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each row the maximum `value_col` among its key's `versions` as of its `time_col`.

    `value_col` should be a struct whose first field orders the versions. This can be the timestamp
    itself or a sequence number with a different order. A version is effective from its timestamp,
    inclusive. The value is null before the first version, or if the row's key or timestamp is null.

    `df` is reduced to its distinct (key, timestamp) lookups. These are scanned in order together
    with the versions, and the results are attached with an equi-join. Keys without versions and
    timestamps before all versions are filtered out early, and almost all unmatched rows skip the
    shuffle. `df` is read several times, so stage it if it is expensive to compute.
    """
    join_keys = [*keys, time_col]
    versions = stage(
        versions.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max(value_col).alias(value_col))
    )
    is_in_range = col(time_col) >= versions.agg(F.min(time_col)).scalar()
    candidates, _ = split_by_bloom_filter(
        df.select(*join_keys).dropna().filter(is_in_range), versions.select(*keys)
    )
    lookups = semi_join(candidates, versions, keys).withColumn("_asked", lit(True))
    timeline = stage(
        union_all([versions, lookups])
        .groupBy(*join_keys)
        .agg(F.max(value_col).alias("_version"), bool_or("_asked").alias("_asked"))
    )
    filled = with_ordered_columns(
        timeline, keys, [time_col], **{value_col: running_max("_version")}
    )
    resolved = stage(
        filled.filter(col("_asked") & isnotnull(value_col)).select(
            *join_keys, value_col
        )
    )
    maybe_matched, unmatched = split_by_bloom_filter(df, resolved.select(*join_keys))
    return union_all([maybe_matched.join(resolved, join_keys, "left"), unmatched])
