"""Cohort retention analysis, with customers grouped by the month of their first purchase."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    floor,
    format_string,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    year,
)

from tillbook.functions.measures import zero_if_null
from tillbook.model import Model
from tillbook.operators.sales import filter_sales, in_kpis
from tillbook.schema import SALES

_COHORT_KEYS = ["tenant_id", "cohort"]


def build_monthly_cohorts(model: Model, today: date) -> DataFrame:
    """Return one row per active store, cohort and month through `today`, even months without sales.

    Of the `cohort_size` customers, `buyers` purchased in the month, `returned` are reactivated
    buyers with no purchase in the previous month, and `lapsed` purchased in the previous month but
    not this one. Anonymous sales are excluded. Sales are pre-aggregated by customer and month, so
    window partition size is bounded by the number of months rather than by purchase volume.
    """
    is_eligible = (
        in_kpis() & isnotnull("party_id") & (col("sale_ts").cast("date") <= today)
    )
    customer_months = model.only_active(
        filter_sales(model[SALES], is_eligible)
        .groupBy(
            "tenant_id", "party_id", _to_month_index(col("sale_date")).alias("month")
        )
        .agg(F.sum("total").alias("spent"))
    )
    month = col("month")
    buyers = col("buyers")
    retained = col("stayed")
    customer_window = Window.partitionBy("tenant_id", "party_id").orderBy(month)
    cohort_window = Window.partitionBy(*_COHORT_KEYS).orderBy(month)
    active_months = (
        customer_months.withColumn("cohort", first(month).over(customer_window))
        .withColumn("has_stayed", lag(month).over(customer_window) == month - 1)
        .groupBy(*_COHORT_KEYS, month)
        .agg(
            count("*").alias("buyers"),
            count_if("has_stayed").alias("stayed"),
            F.sum("spent").alias("spent"),
        )
    )

    # Fill gaps by expanding each active month into zero-valued rows up to the next active month.
    next_active_month = coalesce(
        lead(month).over(cohort_window), _to_month_index(lit(today)) + 1
    )
    exploded_months = posexplode(sequence(month, col("next_busy") - 1)).alias(
        "idle_for", "month"
    )
    metric_cols = ("buyers", "stayed", "spent")
    all_months = (
        active_months.withColumn("next_busy", next_active_month)
        .select(*_COHORT_KEYS, *metric_cols, exploded_months)
        .withColumns(
            {c: zero_if_null(when(col("idle_for") == 0, col(c))) for c in metric_cols}
        )
    )
    cohort_size = first(buyers).over(cohort_window)
    return all_months.select(
        "tenant_id",
        _format_month_index(col("cohort")).alias("cohort_text"),
        _format_month_index(month).alias("month_text"),
        cohort_size.alias("cohort_size"),
        buyers,
        when(month > col("cohort"), buyers - retained).otherwise(0).alias("returned"),
        (lag(buyers, default=0).over(cohort_window) - retained).alias("lapsed"),
        (100 * buyers / cohort_size).alias("retention_pct"),
        col("spent").cast("double").alias("revenue"),
    ).withColumnsRenamed({"cohort_text": "cohort", "month_text": "month"})


def _to_month_index(date_col: Column) -> Column:
    return year(date_col) * 12 + F.month(date_col) - 1


def _format_month_index(month_index: Column) -> Column:
    return format_string(
        "%04d-%02d", floor(month_index / 12), pmod(month_index, lit(12)) + 1
    )
