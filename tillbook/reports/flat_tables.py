"""Typed, denormalized tables of the active stores, for analysts to query directly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tillbook.functions.dates import Period, clock_hour
from tillbook.functions.measures import is_malformed, measure, zero_if_null
from tillbook.model import Model
from tillbook.operators.names import (
    PRODUCT_ROLES,
    get_products_with_names,
    with_dimension_names,
)
from tillbook.operators.sales import (
    CHANGE_METHOD,
    filter_sales,
    in_kpis,
    in_rankings,
    is_live,
    get_sale_lines,
)
from tillbook.schema import ITEMS, PAYMENTS, PRODUCT_KEY, ROW_KEY, SALES


def _get_ranking_sales(model: Model, period: Period) -> DataFrame:
    return model.only_active(filter_sales(model[SALES], in_rankings(), period))


def typed_sales(model: Model) -> DataFrame:
    """Return sales with typed values, customer and cashier names, and report eligibility flags."""
    return with_dimension_names(
        model.only_active(model[SALES]), model, "party", "operator"
    ).select(
        *ROW_KEY,
        col("sale_ts").cast("date").alias("sale_date"),
        clock_hour("sale_time").alias("sale_hour"),
        measure("total").alias("total"),
        is_malformed("total").alias("parse_error"),
        col("party_name").alias("customer"),
        col("operator_name").alias("operator"),
        is_live().alias("is_live"),
        in_kpis().alias("in_kpis"),
        in_rankings().alias("in_rankings"),
    )


def sold_items(model: Model, period: Period) -> DataFrame:
    """Return ranking-eligible items with date, product, seller and cost. Unknown costs are 0."""
    items = get_sale_lines(model, ITEMS, _get_ranking_sales(model, period), "sale_date")
    items_with_products = items.join(
        get_products_with_names(model, []), PRODUCT_KEY, "left"
    )
    return with_dimension_names(items_with_products, model, "seller").select(
        "tenant_id",
        col("id").alias("item_id"),
        "sale_id",
        "sale_date",
        "product_id",
        "product_name",
        "seller_name",
        "quantity",
        "total",
        (col("quantity") * zero_if_null(measure("cost")))
        .cast("double")
        .alias("line_cost"),
    )


def tenders(model: Model, period: Period) -> DataFrame:
    """Return payments of ranking-eligible sales with date, terminal, method and `is_change`."""
    payments = get_sale_lines(
        model, PAYMENTS, _get_ranking_sales(model, period), "sale_date", "terminal"
    )
    return with_dimension_names(payments, model, "method").select(
        "tenant_id",
        col("id").alias("payment_id"),
        "sale_id",
        "sale_date",
        "terminal",
        "method_id",
        "method_name",
        "amount",
        coalesce("method_name", "method_id")
        .eqNullSafe(CHANGE_METHOD)
        .alias("is_change"),
    )


def product_hierarchy(model: Model) -> DataFrame:
    """Return products with their group, section, manufacturer, supplier and family names."""
    name_cols = (f"{role}_name" for role in ("product", *PRODUCT_ROLES))
    return model.only_active(get_products_with_names(model)).select(
        *PRODUCT_KEY, *name_cols
    )
