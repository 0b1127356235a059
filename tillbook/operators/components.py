"""Connected components by alternating large-star and small-star passes.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A pass never
increases the edge count, and the number of passes grows only logarithmically with path length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, least, when

from tillbook.operators.frames import with_group_aggregates
from tillbook.session import stage


def find_connected_components(
    df: DataFrame, node_col: str, link_col: str, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Group nodes that share a `link_col` value, directly or transitively, within `scope_cols`.

    Returns `scope_cols`, `node_col` and `root` (the component's minimum node) for every non-root
    node. Nodes that share a link value are connected only to their minimum, never pairwise.
    """
    with_min_node = with_group_aggregates(
        df, [*scope_cols, link_col], F.min(node_col).alias("low")
    )
    edges = stage(_build_edges(with_min_node, scope_cols, node_col, "low"))
    while not _has_converged(edges, scope_cols):
        edges = stage(_small_star(_large_star(edges, scope_cols), scope_cols))
    return edges.withColumnsRenamed({"high": node_col, "low": "root"})


def _build_edges(
    df: DataFrame, scope_cols: Sequence[str], high_col: str, low_col: str
) -> DataFrame:
    edges = df.select(
        *scope_cols, col(high_col).alias("high"), col(low_col).alias("low")
    )
    return edges.filter(col("high") != col("low")).distinct()


def _symmetrize_edges(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    return edges.selectExpr(
        *scope_cols, "stack(2, high, low, low, high) AS (node, neighbour)"
    )


def _large_star(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node = F.min(least("node", "neighbour")).alias("lowest")
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges, scope_cols), [*scope_cols, "node"], min_node
    )
    return _build_edges(
        neighbours.filter(col("neighbour") > col("node")),
        scope_cols,
        "neighbour",
        "lowest",
    )


def _small_star(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    smaller_neighbours = with_group_aggregates(
        edges, [*scope_cols, "high"], F.min("low").alias("lowest")
    )
    relinked_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _build_edges(
        smaller_neighbours.withColumn("moved", relinked_node),
        scope_cols,
        "moved",
        "lowest",
    )


def _has_converged(edges: DataFrame, scope_cols: Sequence[str]) -> bool:
    """Return True if all components are stars: every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges, scope_cols)
        .groupBy(*scope_cols, "node")
        .agg(
            count("*").alias("degree"),
            bool_or(expr("neighbour < node")).alias("is_leaf"),
        )
        .filter("is_leaf AND degree > 1")
        .isEmpty()
    )
