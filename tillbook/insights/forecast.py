"""Forecast each store's daily revenue from its recent level and weekly seasonality."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    dayofweek,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    when,
)

from tillbook.functions.dates import Period
from tillbook.functions.measures import zero_if_null, safe_divide, deterministic_sum
from tillbook.model import Model
from tillbook.reports.daily import DAY_KEY, daily_totals
from tillbook.schema import SALES
from tillbook.session import checkpoint_reliably

HORIZON_DAYS = 14
_HALF_LIFE_DAYS = 21


def sqrt_revenue() -> Column:
    """Return the square root of daily revenue, or 0 for days with no sales or net refunds.

    The transform dampens outliers such as wholesale orders, so the mean is close to a typical day.
    """
    return sqrt(greatest("revenue", lit(0)))


def forecast_revenue(
    model: Model, history: Period, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return a daily `forecast` for the horizon after `history`, with `actual` revenue so far.

    Covers active stores with sales during `history`; later sales are never used for fitting. Days
    before a store's first sale are excluded, and subsequent days without sales count as 0. The
    forecast estimates a typical day rather than the mean, so summed forecasts underestimate revenue
    for stores with many zero-sales days.
    """
    horizon_end = history.end + timedelta(horizon_days)
    sale_date = col("sale_date")
    in_history = sale_date <= history.end
    sales = model[SALES].filter(Period(history.start, horizon_end).holds("sale_ts"))
    daily = checkpoint_reliably(daily_totals(model, sales))
    date_spine = (
        daily.filter(in_history)
        .groupBy("tenant_id")
        .agg(sequence(F.min(sale_date), lit(horizon_end)).alias("days"))
        .select("tenant_id", explode("days").alias("sale_date"))
    )

    # There is one row per store and day, so the date range bounds the window partition size.
    store_window = Window.partitionBy("tenant_id")
    weekday_window = Window.partitionBy("tenant_id", dayofweek(sale_date))
    age_days = datediff(lit(history.end), sale_date)
    sqrt_rev, weight = col("root"), col("weight")
    store_mean = deterministic_sum(sqrt_rev, store_window) / count(sqrt_rev).over(
        store_window
    )
    # Smooth each weekday with one pseudo-day at the store mean, to stabilise new stores' seasonality.
    weekday_mean = (
        zero_if_null(deterministic_sum(sqrt_rev, weekday_window)) + store_mean
    ) / (count(sqrt_rev).over(weekday_window) + 1)
    level = safe_divide(
        deterministic_sum(weight * sqrt_rev, store_window),
        deterministic_sum(weight * col("rhythm"), store_window),
    )
    return (
        date_spine.join(daily, DAY_KEY, "left")
        .withColumn("root", when(in_history, sqrt_revenue()))
        .withColumn("weight", when(in_history, F.pow(0.5, age_days / _HALF_LIFE_DAYS)))
        .withColumn("rhythm", safe_divide(weekday_mean, store_mean))
        .withColumn("forecast", F.round(F.pow(level * col("rhythm"), 2), 2))
        .filter(~in_history)
        .select(
            *DAY_KEY, "forecast", zero_if_null("revenue").cast("double").alias("actual")
        )
    )
