"""Point-in-time costing of sold items, using the product cost as of the sale date.

The KPIs value every item at its current cost, so a cost change retroactively alters the profit of
all past days. These functions recover historical costs from the request log and report the
difference.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    map_contains_key,
    struct,
    when,
)

from tillbook.functions.measures import measure, sum_or_zero
from tillbook.ingest.merge import apply_changes
from tillbook.ingest.requests import is_upsert_to
from tillbook.model import Model
from tillbook.operators.as_of import as_of
from tillbook.operators.frames import join_summary, union_all
from tillbook.operators.sales import filter_sales, in_kpis, get_sale_lines
from tillbook.reports.daily import DAY_KEY
from tillbook.schema import FIELDS, ITEMS, PRODUCT_KEY, PRODUCTS, ROW_KEY, SALES
from tillbook.session import run_concurrently, stage


def build_cost_versions(changes: DataFrame) -> DataFrame:
    """Return a `version`, effective from `day`, for each upsert that sets a cost, even to null.

    A version is a struct that sorts in the order in which records are applied.
    """
    cost_updates = changes.filter(
        is_upsert_to(PRODUCTS) & map_contains_key("fields", "cost")
    )
    return cost_updates.select(
        "tenant_id",
        col("id").alias("product_id"),
        col("received_at").cast("date").alias("day"),
        struct("batch_no", "position", measure("fields.cost").alias("cost")).alias(
            "version"
        ),
    )


def get_items_with_costs(model: Model, changes: DataFrame) -> DataFrame:
    """Return KPI-eligible items after applying `changes`, with `current_cost` and `historic_cost`.

    The historic cost is the stored cost as updated by requests received on or before the sale
    date. It falls back to the current cost if it is unknown, missing or malformed.
    """
    tables = (SALES, ITEMS)
    merge_tasks = (
        partial(apply_changes, model[table], changes, table) for table in tables
    )
    merged_model = model.with_tables(
        dict(zip(tables, run_concurrently(model.spark, merge_tasks)))
    )
    sales = model.only_active(
        filter_sales(merged_model[SALES], in_kpis() & isnotnull("sale_ts"))
    )
    items = get_sale_lines(merged_model, ITEMS, sales, "sale_date", all_dates=True)
    items = stage(items.select(*ROW_KEY, *FIELDS[ITEMS], "sale_date"))

    versions = build_cost_versions(changes).withColumnRenamed("day", "sale_date")
    stored_costs = (
        model[PRODUCTS].select(*ROW_KEY, measure("cost")).toDF(*PRODUCT_KEY, "stored")
    )
    costs = (
        union_all([stored_costs, versions])
        .groupBy(*PRODUCT_KEY)
        .agg(F.max("stored").alias("stored"), F.max("version").alias("latest"))
    )
    items_with_version = as_of(items, versions, PRODUCT_KEY, "sale_date", "version")
    return join_summary(items_with_version, costs, PRODUCT_KEY, "left").select(
        *items.columns,
        _resolve_cost("latest").alias("current_cost"),
        coalesce(_resolve_cost("version"), _resolve_cost("latest")).alias(
            "historic_cost"
        ),
    )


def daily_cost_errors(items: DataFrame) -> DataFrame:
    """Aggregate `get_items_with_costs` into daily revenue and current and historic COGS per store.

    `profit_error` is the amount by which using current costs overstates the day's profit.
    """

    def sum_cogs(cost_col: str) -> Column:
        # One digit below the maximum precision, so that the difference keeps a scale of 8.
        return sum_or_zero(col("quantity") * col(cost_col)).cast("decimal(37,8)")

    current_cogs = sum_cogs("current_cost")
    historic_cogs = sum_cogs("historic_cost")
    metrics = {
        "revenue": sum_or_zero("total"),
        "cogs_current": current_cogs,
        "cogs_historic": historic_cogs,
        "profit_error": historic_cogs - current_cogs,
    }
    return items.groupBy(*DAY_KEY).agg(
        *(expr.cast("double").alias(name) for name, expr in metrics.items())
    )


def _resolve_cost(version_col: str) -> Column:
    return when(isnull(version_col), col("stored")).otherwise(col(version_col)["cost"])
