"""Record linkage: group stores by owner and identify duplicate customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lower,
    to_json,
    when,
)

from tillbook.functions.dates import Period
from tillbook.functions.measures import sum_or_zero
from tillbook.functions.text import digits, collapse_spaces
from tillbook.model import Model
from tillbook.operators.components import find_connected_components
from tillbook.operators.frames import join_summary, with_group_aggregates
from tillbook.operators.names import with_dimension_names
from tillbook.operators.ordering import top_k
from tillbook.operators.sales import filter_sales, in_rankings
from tillbook.reports.kpis import aggregate_sales
from tillbook.reports.rankings import DEFAULT_LIMIT
from tillbook.schema import SALES

# Tax IDs have 11 digits for individuals and 14 for companies. All-same-digit IDs are placeholders.
_VALID_TAX_ID_PATTERN = r"\A(?!(.)\1*\z)(?:.{11}|.{14})\z"


def _with_component_root(
    nodes: DataFrame,
    edges: DataFrame,
    node_col: str,
    link_col: str,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    roots = find_connected_components(edges, node_col, link_col, scope_cols)
    return nodes.join(roots, [*scope_cols, node_col], "left").withColumn(
        "root", coalesce("root", node_col)
    )


def resolve_store_owners(model: Model) -> DataFrame:
    """Assign each store an `owner_id`: the lowest store ID connected to it through shared users."""
    stores = model["stores"].select("store_id", "tenant_id")
    edges = model["user_stores"].join(stores, "store_id", "left_semi")
    return _with_component_root(stores, edges, "store_id", "user_id").withColumnRenamed(
        "root", "owner_id"
    )


def owner_groups(model: Model) -> DataFrame:
    """Return every store, active or not, with its business group's ID, store count and user count."""
    owners = resolve_store_owners(model).withColumnRenamed("owner_id", "group_id")
    group_counts = (
        owners.join(model["user_stores"], "store_id", "left")
        .groupBy("group_id")
        .agg(
            count_distinct("store_id").alias("store_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    with_counts = join_summary(owners, group_counts, ["group_id"])
    return with_counts.select(*owners.columns, "store_count", "user_count")


def duplicate_parties(model: Model) -> DataFrame:
    """Return each party of an active store with the lowest ID and size of its duplicate cluster.

    Two parties in a store are duplicates if they share a valid tax ID, or both name and city
    ignoring case and spacing.
    """
    tax_id = digits("tax_id")
    name, city = (collapse_spaces(lower(col_name)) for col_name in ("name", "city"))
    match_keys = array(
        when(tax_id.rlike(_VALID_TAX_ID_PATTERN), tax_id),
        when((name != "") & (city != ""), to_json(array(name, city))),
    )
    parties = model.only_active(model["parties"]).withColumnRenamed("id", "party_id")
    edges = parties.select(
        "tenant_id", "party_id", explode(array_compact(match_keys)).alias("mark")
    )
    clustered = _with_component_root(parties, edges, "party_id", "mark", ["tenant_id"])
    with_counts = with_group_aggregates(
        clustered, ["tenant_id", "root"], count("*").alias("group_size")
    )
    return with_counts.select(
        "tenant_id", "party_id", col("root").alias("master_id"), "group_size"
    )


def merged_customer_ranking(
    model: Model, duplicates: DataFrame, period: Period, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank each store's top identified customers, merging each cluster in `duplicates` into one.

    `label` is the master record's name, and `registrations` counts the customer's IDs with sales.
    """
    totals = (
        aggregate_sales(filter_sales(model[SALES], in_rankings(), period), ["party_id"])
        .join(duplicates, ["tenant_id", "party_id"])
        .groupBy("tenant_id", col("master_id").alias("party_id"))
        .agg(
            sum_or_zero("revenue").alias("total"),
            F.sum("sale_count").alias("qty"),
            count("*").alias("registrations"),
        )
    )
    ranked = top_k(totals, ["tenant_id"], [desc("total"), "party_id"], limit)
    return with_dimension_names(ranked, model, "party").selectExpr(
        "tenant_id",
        "party_id AS master_id",
        "party_name AS label",
        "position",
        "total",
        "qty",
        "registrations",
    )
