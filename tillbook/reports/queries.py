"""Predefined report queries over a directory of tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.defaults import REPORT_PERIOD, TODAY
from tillbook.operators.sales import in_rankings, is_live
from tillbook.reports import flat_tables, kpis, margins, rankings
from tillbook.running import run_in_scratch_warehouse
from tillbook.sources.catalog import open_model


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten dashboard KPIs for each active store."""
    return kpis.store_kpis(open_model(spark, folder), REPORT_PERIOD).drop("item_count")


def sales_kpis_by_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return the legacy KPIs, which count units per sale and include all live sales."""
    return kpis.store_kpis_by_units(open_model(spark, folder), REPORT_PERIOD)


def user_portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's sales KPIs aggregated across their active stores."""
    return kpis.portfolio_kpis(open_model(spark, folder), REPORT_PERIOD)


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's product and daily chart series as parallel arrays."""
    model = open_model(spark, folder)
    report_types = ["product", "day"]
    return rankings.build_chart_series(
        rankings.store_rankings(model, REPORT_PERIOD, report_types)
    )


def _ranking(
    spark: SparkSession,
    folder: str,
    report_type: str,
    predicate: Callable[[], Column] = in_rankings,
) -> DataFrame:
    model = open_model(spark, folder)
    rankings_df = rankings.store_rankings(
        model, REPORT_PERIOD, [report_type], counted=predicate
    )
    return rankings.round_for_display(rankings_df).drop("report_type")


def rank_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's top products by revenue, with units sold."""
    return _ranking(spark, folder, "product")


def rank_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's top sections by revenue, with units sold."""
    return _ranking(spark, folder, "section")


def rank_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's top product groups by revenue, with units sold."""
    return _ranking(spark, folder, "group")


def rank_manufacturers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's top manufacturers by revenue, with units sold."""
    return _ranking(spark, folder, "manufacturer")


def rank_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's top suppliers by product revenue, with units sold."""
    return _ranking(spark, folder, "supplier")


def rank_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's top customers by revenue, grouping walk-in sales under one label."""
    return _ranking(spark, folder, "customer")


def rank_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's top cashiers by revenue, with sale counts."""
    return _ranking(spark, folder, "operator")


def rank_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's top POS terminals by revenue, with sale counts."""
    return _ranking(spark, folder, "terminal")


def rank_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's top sellers by line item revenue, with distinct sale counts."""
    return _ranking(spark, folder, "seller")


def rank_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's top payment methods by amount received, excluding change given."""
    return _ranking(spark, folder, "payment")


def sales_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's sales by hour of day, ordered lexicographically by label."""
    return _ranking(spark, folder, "hour")


def sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's daily sales, omitting days with no sales."""
    return _ranking(spark, folder, "day")


def sales_by_clock_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the legacy hourly report over all live sales, in chronological order."""
    return _ranking(spark, folder, "clock_hour", is_live)


def rank_sellers_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Return the legacy seller ranking, attributing each live sale to the seller on its header."""
    return _ranking(spark, folder, "header_seller", is_live)


def category_margin_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue, cost and margin by group, section and store."""
    return margins.category_margins(open_model(spark, folder), REPORT_PERIOD)


def seller_commissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's monthly sales and commission."""
    return margins.compute_commissions(open_model(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products in each store and assign ABC classes."""
    return margins.abc_classes(open_model(spark, folder), REPORT_PERIOD)


def sale_tenders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment with its sale date, terminal and payment method."""
    return flat_tables.tenders(open_model(spark, folder), REPORT_PERIOD)


def product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product with its group, section, manufacturer, supplier and family."""
    return flat_tables.product_hierarchy(open_model(spark, folder))
