"""Profitability reports: category margins, seller commissions and ABC classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, grouping, trunc, when

from tillbook.functions.dates import Period
from tillbook.functions.measures import (
    gross_profit,
    measure,
    percent,
    sum_or_zero,
    multiply_decimals,
)
from tillbook.model import Model
from tillbook.operators.names import get_products_with_names
from tillbook.operators.ordering import (
    with_ordered_columns,
    group_aggregate,
    row_number,
    running_sum,
)
from tillbook.operators.sales import filter_sales, in_rankings, get_sale_lines
from tillbook.reports.rankings import MISSING_LABEL
from tillbook.schema import ITEMS, PRODUCT_KEY, SALES
from tillbook.session import checkpoint_reliably

# A product qualifies for a class if higher-ranked products total less than this share of revenue.
CLASS_A_PCT = 80
CLASS_B_PCT = 95


def aggregate_product_sales(model: Model, period: Period) -> DataFrame:
    """Return `revenue` and `units` per active store and `product_id`, including null ids."""
    items = get_sale_lines(
        model, ITEMS, filter_sales(model[SALES], in_rankings(), period)
    )
    totals = items.groupBy(*PRODUCT_KEY).agg(
        F.sum("total").alias("revenue"), F.sum("quantity").alias("units")
    )
    return model.only_active(totals)


def category_margins(model: Model, period: Period) -> DataFrame:
    """Return revenue, COGS and margin by product group, with section and store subtotals."""
    category_cols = ["section_name", "group_name"]
    revenue = sum_or_zero("revenue")
    cogs = sum_or_zero("cogs")
    level = when(grouping(category_cols[0]) == 1, "store").when(
        grouping(category_cols[1]) == 1, "section"
    )
    return (
        aggregate_product_sales(model, period)
        .join(get_products_with_names(model, ["group", "section"]), PRODUCT_KEY, "left")
        .fillna(MISSING_LABEL, category_cols)
        .withColumn("cogs", multiply_decimals("units", measure("cost")))
        .groupingSets(
            [["tenant_id", *category_cols[:depth]] for depth in (0, 1, 2)],
            "tenant_id",
            *category_cols,
        )
        .agg(
            level.otherwise("group").alias("level"),
            revenue.cast("double").alias("revenue"),
            cogs.cast("double").alias("cogs"),
            percent(gross_profit(revenue, cogs), revenue).alias("margin_pct"),
        )
        .fillna("ALL", category_cols)
        .select("tenant_id", "level", *category_cols, "revenue", "cogs", "margin_pct")
    )


def compute_commissions(model: Model) -> DataFrame:
    """Return monthly sales and commission per known seller.

    The commission is null if the seller's rate is missing or malformed.
    """
    sellers = model.only_active(model["sellers"]).select(
        "tenant_id",
        col("id").alias("seller_id"),
        col("name").alias("seller_name"),
        measure("commission").alias("rate"),
    )
    sales = filter_sales(model[SALES], in_rankings() & col("sale_ts").isNotNull())
    return (
        get_sale_lines(model, ITEMS, sales, "sale_date", all_dates=True)
        .groupBy("tenant_id", "seller_id", trunc("sale_date", "month").alias("month"))
        .agg(
            count_distinct("sale_id").alias("sale_count"),
            sum_or_zero("total").alias("amount"),
        )
        .join(sellers, ["tenant_id", "seller_id"])
        .select(
            "tenant_id",
            "seller_id",
            "month",
            "seller_name",
            "sale_count",
            col("amount").cast("double").alias("sold"),
            (multiply_decimals("amount", "rate").cast("double") / 100).alias(
                "commission_due"
            ),
        )
    )


def abc_classes(model: Model, period: Period) -> DataFrame:
    """Rank products with positive revenue per store and classify them by cumulative share."""
    product_sales = aggregate_product_sales(model, period).filter(
        "product_id IS NOT NULL AND revenue > 0"
    )
    ranked = with_ordered_columns(
        checkpoint_reliably(product_sales.drop("units")),
        ["tenant_id"],
        [desc("revenue"), "product_id"],
        position=row_number(),
        so_far=running_sum("revenue"),
        whole=group_aggregate(F.sum, "revenue"),
    )
    prior_revenue_x100 = (col("so_far") - col("revenue")) * 100
    total_revenue = col("whole")
    abc_class = when(prior_revenue_x100 < total_revenue * CLASS_A_PCT, "A").when(
        prior_revenue_x100 < total_revenue * CLASS_B_PCT, "B"
    )
    return ranked.select(
        *PRODUCT_KEY,
        col("position").cast("int"),
        col("revenue").cast("double"),
        percent("so_far", total_revenue).alias("cumulative_pct"),
        abc_class.otherwise("C").alias("abc_class"),
    )
