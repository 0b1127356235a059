"""The ten dashboard KPIs, per store, per period and per user.

Sales and items are aggregated separately, since joining them first would duplicate sale totals.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, min_by, struct

from tillbook.functions.dates import Period, get_named_periods
from tillbook.functions.measures import (
    gross_profit,
    measure,
    zero_if_null,
    percent,
    safe_divide,
    sum_or_zero,
    multiply_decimals,
)
from tillbook.model import Model
from tillbook.operators.frames import join_summary, union_all
from tillbook.operators.periods import PERIOD_COLUMNS, TiledPeriods, span_of
from tillbook.operators.sales import filter_sales, in_kpis, is_live, get_sale_lines
from tillbook.schema import ITEMS, PRODUCT_KEY, PRODUCTS, SALES


def aggregate_sales(sales: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the count, sum, maximum and minimum of sales per store and `group_cols`."""
    return sales.groupBy("tenant_id", *group_cols).agg(
        count("*").alias("sale_count"),
        F.sum("total").alias("revenue"),
        F.max("total").alias("max_sale"),
        F.min("total").alias("min_sale"),
    )


def aggregate_cogs(
    model: Model, sales: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return item `lines`, `units` and `cogs` at current costs per store and `group_cols`."""
    costs = model[PRODUCTS].select(
        "tenant_id", col("id").alias("product_id"), measure("cost").alias("cost")
    )
    return (
        get_sale_lines(model, ITEMS, sales, *group_cols)
        .groupBy(*PRODUCT_KEY, *group_cols)
        .agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
        .join(costs, PRODUCT_KEY, "left")
        .groupBy("tenant_id", *group_cols)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.sum(multiply_decimals("units", "cost")).alias("cogs"),
        )
    )


def _build_partial_totals(
    model: Model, sales: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    return union_all(
        [aggregate_sales(sales, group_cols), aggregate_cogs(model, sales, group_cols)]
    )


def _total_agg_exprs() -> list[Column]:
    sums = (
        F.sum(name).alias(name)
        for name in ("sale_count", "revenue", "lines", "units", "cogs")
    )
    return [
        *sums,
        F.max("max_sale").alias("max_sale"),
        F.min("min_sale").alias("min_sale"),
    ]


def build_kpi_columns(items: str = "lines") -> dict[str, Column]:
    """Build the ten KPI expressions from totals. Null totals (a store with no sales) give zeros."""
    sale_count = zero_if_null("sale_count")
    revenue = zero_if_null("revenue")
    cogs = zero_if_null("cogs")
    profit = gross_profit(revenue, cogs)
    return {
        "sale_count": sale_count,
        "revenue": revenue.cast("double"),
        "avg_ticket": safe_divide(revenue, sale_count),
        "items_per_sale": safe_divide(zero_if_null(items), sale_count),
        "cogs": cogs.cast("double"),
        "gross_profit": profit.cast("double"),
        "markup_pct": percent(profit, cogs),
        "margin_pct": percent(profit, revenue),
        "max_sale": zero_if_null("max_sale").cast("double"),
        "min_sale": zero_if_null("min_sale").cast("double"),
    }


def _select_kpis(
    totals: DataFrame, passthrough_cols: Sequence[str], items: str = "lines"
) -> DataFrame:
    return totals.select(
        *passthrough_cols,
        *(expr.alias(name) for name, expr in build_kpi_columns(items).items())
    )


def _aggregate_store_totals(
    model: Model, condition: Column, period: Period
) -> DataFrame:
    partial_totals = _build_partial_totals(
        model, filter_sales(model[SALES], condition, period)
    )
    totals = partial_totals.groupBy("tenant_id").agg(*_total_agg_exprs())
    return model.active_stores().join(totals, "tenant_id", "left")


def store_kpis(model: Model, period: Period) -> DataFrame:
    """Return KPIs and the item line count for every active store, including those with no sales."""
    totals = _aggregate_store_totals(model, in_kpis(), period).withColumn(
        "item_count", zero_if_null("lines")
    )
    return _select_kpis(totals, ["tenant_id", "item_count"])


def store_kpis_by_units(model: Model, period: Period) -> DataFrame:
    """Return the legacy KPIs, which count units instead of lines and ignore the `normal` flag."""
    return _select_kpis(
        _aggregate_store_totals(model, is_live(), period), ["tenant_id"], items="units"
    )


def _build_daily_partial_totals(model: Model, period: Period) -> DataFrame:
    return _build_partial_totals(
        model, filter_sales(model[SALES], in_kpis(), period), ["sale_date"]
    )


def period_kpis(model: Model, periods: DataFrame) -> DataFrame:
    """Add KPIs to each row of `periods`, based on its `tenant_id`, `start_date` and `end_date`.

    Sales and items are pre-aggregated by day once, regardless of how many periods overlap.
    """
    tiled_periods = TiledPeriods(periods, ["tenant_id"])
    totals = tiled_periods.combine(
        _build_daily_partial_totals(model, tiled_periods.span), _total_agg_exprs()
    )
    return _select_kpis(
        join_summary(periods, totals, tiled_periods.key, "left"), periods.columns
    )


def named_period_kpis(model: Model, today: date) -> DataFrame:
    """Return KPIs per active store and named period, rolled up from daily totals."""
    bounds_by_name = get_named_periods(lit(today))
    key_cols = ["tenant_id", "period", *PERIOD_COLUMNS]
    exploded_periods = inline(
        array(
            *(
                bounds.withField("period", lit(name))
                for name, bounds in bounds_by_name.items()
            )
        )
    )
    daily_partials = _build_daily_partial_totals(
        model, span_of(model.spark.sql("SELECT 1").select(exploded_periods))
    )
    days_in_period = daily_partials.select("*", exploded_periods).filter(
        "sale_date BETWEEN start_date AND end_date"
    )
    totals = days_in_period.groupBy(*key_cols).agg(*_total_agg_exprs())
    return _select_kpis(
        model.active_stores()
        .select("*", exploded_periods)
        .join(totals, key_cols, "left"),
        key_cols,
    )


def portfolio_kpis(model: Model, period: Period) -> DataFrame:
    """Return each user's KPIs over the active stores they can access, and the top one by revenue."""
    store_totals = (
        model["stores"]
        .filter("active")
        .join(
            aggregate_sales(filter_sales(model[SALES], in_kpis(), period)),
            "tenant_id",
            "left",
        )
    )
    sale_count = sum_or_zero("sale_count")
    revenue = sum_or_zero("revenue")
    return (
        model["user_stores"]
        .join(store_totals, "store_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("store_count"),
            sale_count.alias("sale_count"),
            revenue.cast("double").alias("revenue"),
            safe_divide(revenue, sale_count).alias("avg_ticket"),
            min_by("store_id", struct(-zero_if_null("revenue"), "store_id")).alias(
                "best_store_id"
            ),
        )
    )
