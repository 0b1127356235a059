"""Jobs that write approximate aggregates, record linkage results and model predictions."""

from datetime import date, timedelta

from tillbook.functions.dates import Period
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
from tillbook.model import Model
from tillbook.reports.rankings import DEFAULT_LIMIT, round_for_display
from tillbook.session import removes_its_stages
from tillbook.sources.warehouse import Warehouse


@removes_its_stages
def publish_estimates(model: Model, output: Warehouse) -> None:
    """Write distinct customer counts, ticket quantiles, sync lag and cross-store best sellers."""
    output.write_all(
        {
            "distinct_customers": estimates.distinct_customers(model),
            "ticket_quantiles": estimates.ticket_quantiles(model),
            "sync_lag": estimates.sync_lag(model),
            "best_sellers": estimates.best_sellers(model),
        }
    )


@removes_its_stages
def profile_customers(model: Model, output: Warehouse, today: date) -> None:
    """Write customer segments and frequent itemsets."""
    output.write("customer_segments", segments.segment_customers(model, today))
    output.write("frequent_sets", baskets.frequent_sets(model))


@removes_its_stages
def merge_customers(
    model: Model, output: Warehouse, period: Period, limit: int = DEFAULT_LIMIT
) -> None:
    """Write the duplicate-to-master party mapping and a deduplicated customer ranking."""
    duplicates = output.publish("duplicate_parties", linkage.duplicate_parties(model))
    ranking = linkage.merged_customer_ranking(model, duplicates, period, limit)
    output.write("merged_customer_ranking", round_for_display(ranking))


@removes_its_stages
def complete_catalogue(model: Model, output: Warehouse, period: Period) -> None:
    """Write predicted product groups, estimated costs, and margins recomputed with those costs."""
    output.write("suggested_groups", assortment.suggest_groups(model))
    costs = output.publish("estimated_costs", assortment.estimate_costs(model))
    output.write(
        "corrected_margins", assortment.corrected_margins(model, costs, period)
    )


@removes_its_stages
def combine_owners(
    model: Model, output: Warehouse, period: Period, limit: int = DEFAULT_LIMIT
) -> None:
    """Write business groups, cross-store product matches and a product ranking per group."""
    output.write("owner_groups", linkage.owner_groups(model))
    matches = output.publish("product_matches", matching.match_products(model))
    ranking = matching.owner_ranking(model, matches, period, limit)
    output.write("owner_ranking", round_for_display(ranking))


@removes_its_stages
def publish_outlook(model: Model, output: Warehouse, period: Period) -> None:
    """Write anomalies within `period`, and revenue forecasts and cancellation risk after it."""
    output.write("unusual_days", anomalies.unusual_days(model, period))
    output.write("revenue_forecast", forecast.forecast_revenue(model, period))
    next_day = period.end + timedelta(days=1)
    output.write("cancellation_risk", cancellations.cancellation_risk(model, next_day))


@removes_its_stages
def publish_retention(model: Model, output: Warehouse, today: date) -> None:
    """Write `customer_retention`: each store's monthly cohort metrics through `today`."""
    output.write("customer_retention", retention.build_monthly_cohorts(model, today))
