"""Predefined approximate, record linkage and ML queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import FORECAST_HISTORY, REPORT_PERIOD, RISK_SCORED_FROM, TODAY
from tillbook.insights import (
    anomalies,
    assortment,
    baskets,
    cancellations,
    estimates,
    forecast,
    linkage,
    matching,
    retention,
    segments,
)
from tillbook.reports.rankings import round_for_display
from tillbook.sources.catalog import open_model


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each store's distinct customer count, per month and overall."""
    return estimates.distinct_customers(open_model(spark, folder))


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each store's p50, p90 and p99 sale totals."""
    return estimates.ticket_quantiles(open_model(spark, folder))


def approx_sync_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate sale-to-server lag percentiles for each arrival date."""
    return estimates.sync_lag(open_model(spark, folder))


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product names that appear on the most sale lines across all stores."""
    return estimates.best_sellers(open_model(spark, folder))


def group_stores_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Assign stores to business groups based on shared user access."""
    return linkage.owner_groups(open_model(spark, folder))


def find_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Map each customer or supplier to the master record of its duplicate cluster."""
    return linkage.duplicate_parties(open_model(spark, folder))


def rank_merged_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each store's top customers after merging duplicate records."""
    model = open_model(spark, folder)
    duplicates = linkage.duplicate_parties(model)
    return round_for_display(
        linkage.merged_customer_ranking(model, duplicates, REPORT_PERIOD)
    )


def match_products_across_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Map each product to its canonical name across its owner's stores."""
    return matching.match_products(open_model(spark, folder))


def rank_products_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each business group's top products across all its stores."""
    model = open_model(spark, folder)
    matches = matching.match_products(model)
    return round_for_display(matching.owner_ranking(model, matches, REPORT_PERIOD))


def find_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of two to four products frequently bought together in each store."""
    return baskets.frequent_sets(open_model(spark, folder))


def forecast_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's forecast and actual daily revenue over a two-week horizon."""
    return forecast.forecast_revenue(open_model(spark, folder), FORECAST_HISTORY)


def estimate_missing_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each priced product's cost with a model trained on other products."""
    return assortment.estimate_costs(open_model(spark, folder))


def margins_with_estimated_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's margin, both as reported and with missing costs imputed."""
    model = open_model(spark, folder)
    return assortment.corrected_margins(
        model, assortment.estimate_costs(model), REPORT_PERIOD
    )


def classify_ungrouped_products(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each named product's group with a model trained on other products."""
    return assortment.suggest_groups(open_model(spark, folder))


def cancellation_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the cancellation probability of each recent sale."""
    return cancellations.cancellation_risk(open_model(spark, folder), RISK_SCORED_FROM)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each identified customer's recency, frequency, monetary value (RFM) and segment."""
    return segments.segment_customers(open_model(spark, folder), TODAY)


def detect_store_day_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days on which a store's revenue, cancellations, payment mix or date is anomalous."""
    return anomalies.unusual_days(open_model(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count active, reactivated and lapsed customers per store, monthly cohort and month."""
    return retention.build_monthly_cohorts(open_model(spark, folder), TODAY)
