"""Distinct counts, quantiles and heavy hitters, computed with mergeable sketches and aggregates."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    minute,
    percentile_approx,
    second,
    trunc,
    xxhash64,
)

from tillbook.functions.dates import seconds_since_midnight
from tillbook.model import Model
from tillbook.operators.names import with_dimension_names
from tillbook.operators.sales import filter_sales, in_kpis, get_sale_lines
from tillbook.schema import ITEMS, PRODUCT_KEY, SALES
from tillbook.session import checkpoint_reliably

# 2^14 HyperLogLog registers give a standard error of 0.8 percent; small counts are nearly exact.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_SECONDS_PER_DAY = 86_400

HEAVY_HITTER_SHARE = Decimal("0.002")


def distinct_customers(model: Model) -> DataFrame:
    """Count sales to identified customers and estimate distinct customers per active store.

    Returns one row per store and `month`, plus an `all` row that merges the monthly sketches.
    """
    month = trunc("sale_date", "month").alias("month")
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("party_id"), _SKETCH_BITS).alias("sketch")
    return model.only_active(
        filter_sales(model[SALES], in_kpis())
        .filter("sale_ts IS NOT NULL AND party_id IS NOT NULL")
        .groupBy("tenant_id", month)
        .agg(count("*").alias("sale_count"), sketch)
        .withColumn(
            "month", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("tenant_id", "month")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def _approx_quantile_columns(value: Column, percentiles: Sequence[int]) -> list[Column]:
    """Build columns `p50`, `p90`, etc. from one shared sketch, which keeps them monotonic."""
    quantiles = percentile_approx(
        value, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)]


def ticket_quantiles(model: Model) -> DataFrame:
    """Estimate the p50, p90 and p99 sale totals for each active store, over all dates."""
    return model.only_active(
        filter_sales(model[SALES], in_kpis())
        .groupBy("tenant_id")
        .agg(
            count("total").alias("sale_count"),
            *_approx_quantile_columns(col("total").cast("double"), (50, 90, 99)),
        )
        .filter("sale_count > 0")
    )


def sync_lag(model: Model) -> DataFrame:
    """Estimate sale-to-server lag percentiles in seconds, per arrival date across all stores.

    `late_count` is the exact number of sales that arrived more than a day late.
    """
    arrival_ts = col("created_at")
    lag_days = datediff(arrival_ts.cast("date"), col("sale_ts").cast("date")).cast(
        "bigint"
    )
    arrival_seconds = (
        hour(arrival_ts) * 3600 + minute(arrival_ts) * 60 + second(arrival_ts)
    )
    return (
        model[SALES]
        .withColumn(
            "lag",
            lag_days * _SECONDS_PER_DAY
            + arrival_seconds
            - seconds_since_midnight("sale_time"),
        )
        .filter("lag IS NOT NULL")
        .groupBy(arrival_ts.cast("date").alias("arrival_date"))
        .agg(
            count("*").alias("sale_count"),
            count_if(col("lag") > _SECONDS_PER_DAY).alias("late_count"),
            *_approx_quantile_columns(col("lag"), (50, 95, 99)),
        )
    )


def best_sellers(model: Model, share: Decimal = HEAVY_HITTER_SHARE) -> DataFrame:
    """Return product names found on at least `share` of all named sale lines in active stores.

    The name lookup already requires aggregating lines by product. That result is too small to
    benefit from a sketch, so `line_count` is exact.
    """
    items = get_sale_lines(
        model, ITEMS, filter_sales(model[SALES], in_kpis()), all_dates=True
    )
    name_counts = checkpoint_reliably(
        with_dimension_names(
            model.only_active(items.groupBy(*PRODUCT_KEY).count()), model, "product"
        )
        .filter(col("product_name") != "")
        .groupBy(col("product_name").alias("name"))
        .agg(F.sum("count").alias("line_count"))
    )
    total_lines = name_counts.agg(F.sum("line_count")).first()[0] or 0
    return name_counts.filter(col("line_count") >= math.ceil(total_lines * share))
