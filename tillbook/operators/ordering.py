"""Skew-tolerant window functions: row numbers, running aggregates and previous/next values.

A window sorts each group in a single task, which fails when one store or key holds much of a
table. `with_ordered_columns` counts the rows per group first. It range-partitions the large groups,
evaluates each partition locally, and combines the results using one summary row per group and
partition.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.functions.measures import zero_if_null
from tillbook.session import checkpoint_reliably, stage

MAX_WINDOW_ROWS = 50_000

_RANGE_COL = "_range"
_POSITION_COL = "_place"
# For limits below this threshold, Spark applies the per-group limit before the window's shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class WindowExpression:
    """A window function that can be evaluated across range partitions.

    `local` computes the value within one window partition. When a group spans several range
    partitions, `summary` aggregates each of them, `carry` derives from those summaries the value
    contributed by the other partitions, and `combine` merges the local and carried values.
    """

    local: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(
    window: WindowSpec, order: ColumnOrName = _RANGE_COL
) -> WindowSpec:
    return window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.orderBy(_POSITION_COL).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def row_number() -> WindowExpression:
    """Return the 1-based row number within the group."""
    return WindowExpression(
        lambda _: col(_POSITION_COL) + 1,
        struct(count("*").alias("size"), F.min(_POSITION_COL).alias("first")),
        lambda stats, window: zero_if_null(
            F.sum(stats["size"]).over(_preceding_frame(window))
        )
        - stats["first"],
        operator.add,
    )


def running_sum(column: ColumnOrName) -> WindowExpression:
    """Return the sum up to and including the current row."""
    return WindowExpression(
        lambda rows: zero_if_null(F.sum(column).over(_cumulative_frame(rows))),
        F.sum(column),
        lambda sums, window: zero_if_null(F.sum(sums).over(_preceding_frame(window))),
        operator.add,
    )


def running_min(column: ColumnOrName) -> WindowExpression:
    """Return the minimum up to and including the current row."""
    return WindowExpression(
        lambda rows: F.min(column).over(_cumulative_frame(rows)),
        F.min(column),
        lambda minima, window: F.min(minima).over(_preceding_frame(window)),
        least,
    )


def running_max(column: ColumnOrName) -> WindowExpression:
    """Return the maximum up to and including the current row."""
    return WindowExpression(
        lambda rows: F.max(column).over(_cumulative_frame(rows)),
        F.max(column),
        lambda maxima, window: F.max(maxima).over(_preceding_frame(window)),
        greatest,
    )


def group_aggregate(
    agg_func: Callable[[ColumnOrName], Column], column: ColumnOrName
) -> WindowExpression:
    """Apply `F.sum`, `F.min` or `F.max` over the entire group."""
    return WindowExpression(
        agg_func(column).over,
        agg_func(column),
        lambda partials, window: agg_func(partials).over(window),
        lambda _, group_value: group_value,
    )


def previous_non_null(column: ColumnOrName) -> WindowExpression:
    """Return the nearest preceding non-null value. Wrap the column in a struct to keep nulls."""
    return _nearest_non_null(as_column(column), direction=1)


def next_non_null(column: ColumnOrName) -> WindowExpression:
    """Return the nearest following non-null value."""
    return _nearest_non_null(as_column(column), direction=-1)


def _nearest_non_null(column: Column, direction: int) -> WindowExpression:
    def last_non_null(values: Column, window: WindowSpec, order: str) -> Column:
        return last(values, ignorenulls=True).over(
            _preceding_frame(window, col(order) * direction)
        )

    return WindowExpression(
        lambda rows: last_non_null(column, rows, _POSITION_COL),
        max_by(column, when(column.isNotNull(), col(_POSITION_COL) * direction)),
        lambda boundary_values, window: last_non_null(
            boundary_values, window, _RANGE_COL
        ),
        coalesce,
    )


def with_ordered_columns(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    **exprs: WindowExpression,
) -> DataFrame:
    """Add `exprs` as columns, each partitioned by `group` and ordered by `order`.

    Group columns must not be null; an empty `group` treats the whole table as one group. Rows that
    tie in `order` land in the same range partition, so `order` should end with a unique tiebreaker.
    `rows` is read more than once, so checkpoint it if it is expensive to compute.
    """
    if not group:
        return _compute_with_range_partitions(
            rows.withColumn("_all", lit(0)), ["_all"], order, exprs
        ).drop("_all")
    skewed_keys = rows.groupBy(*group).count().filter(col("count") > MAX_WINDOW_ROWS)
    if skewed_keys.isEmpty():
        return _compute_with_window(rows, group, order, exprs)
    skewed_keys = stage(skewed_keys)
    small_groups, large_groups = (
        rows.join(skewed_keys, list(group), how) for how in ("anti", "semi")
    )
    return _compute_with_window(small_groups, group, order, exprs).unionByName(
        _compute_with_range_partitions(large_groups, group, order, exprs)
    )


def _compute_with_window(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    exprs: Mapping[str, WindowExpression],
) -> DataFrame:
    window = Window.partitionBy(*group)
    return (
        rows.withColumn(
            _POSITION_COL,
            F.row_number().over(window.orderBy(*order)).cast("bigint") - 1,
        )
        .withColumns({name: expr.local(window) for name, expr in exprs.items()})
        .drop(_POSITION_COL)
    )


def _compute_with_range_partitions(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    exprs: Mapping[str, WindowExpression],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint them before deriving anything from them.
    partitioned = checkpoint_reliably(
        rows.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumns(
            {
                _RANGE_COL: spark_partition_id(),
                _POSITION_COL: monotonically_increasing_id(),
            }
        )
    )
    # A group has at most one summary row per partition, which bounds the size of `summary_window`.
    summary_window = Window.partitionBy(*group)
    local_window = Window.partitionBy(*group, _RANGE_COL)
    carry_values = (
        partitioned.groupBy(*group, _RANGE_COL)
        .agg(*(expr.summary.alias(name) for name, expr in exprs.items()))
        .withColumns(
            {
                name: expr.carry(col(name), summary_window)
                for name, expr in exprs.items()
            }
        )
    )
    result_cols = {
        name: expr.combine(expr.local(local_window), col(name))
        for name, expr in exprs.items()
    }
    return (
        partitioned.join(carry_values, [*group, _RANGE_COL])
        .withColumns(result_cols)
        .drop(_RANGE_COL, _POSITION_COL)
    )


def top_k(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int | None,
) -> DataFrame:
    """Return the first `limit` rows of each group (all if None), with a 1-based `position`."""
    if limit is not None and limit < int(
        rows.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)
    ):
        window = Window.partitionBy(*group).orderBy(*order)
        ranked = rows.withColumn("position", F.row_number().over(window))
    else:
        ranked = with_ordered_columns(rows, group, order, position=row_number())
    if limit is not None:
        ranked = ranked.filter(col("position") <= limit)
    return ranked.withColumn("position", col("position").cast("int"))
