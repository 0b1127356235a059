"""Daily sales totals per store, with incremental updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.functions.measures import sum_or_zero
from tillbook.model import Model
from tillbook.operators.frames import union_all
from tillbook.operators.sales import filter_sales, in_kpis

DAILY_TOTALS = "daily_totals"
DAY_KEY = ["tenant_id", "sale_date"]
# The fields, besides the date, that determine a sale's contribution to the totals.
COUNTED_FIELDS = ("total", "deleted", "normal")


def daily_totals(
    model: Model, sales: DataFrame, onto: DataFrame | None = None
) -> DataFrame:
    """Return `sale_count` and exact `revenue` of KPI-eligible `sales` per active store and day.

    Pass existing totals as `onto` to update them incrementally; sales with a `sign` of -1 are
    subtracted. Days with no remaining sales are omitted.
    """
    sign = "sign" if "sign" in sales.columns else "1"
    eligible_sales = filter_sales(sales, in_kpis() & col("sale_ts").isNotNull())
    deltas = eligible_sales.selectExpr(
        *DAY_KEY, f"{sign} AS sale_count", f"{sign} * total AS revenue"
    )
    revenue = sum_or_zero("revenue").cast("decimal(28,4)")
    return model.only_active(
        (deltas if onto is None else union_all([onto, deltas]))
        .groupBy(*DAY_KEY)
        .agg(F.sum("sale_count").alias("sale_count"), revenue.alias("revenue"))
        .filter("sale_count > 0")
    )


def diff_daily_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the days whose totals differ between `before` and `after`, with both values."""
    suffixed_totals = (
        totals.selectExpr(
            *DAY_KEY, f"sale_count AS count_{suffix}", f"revenue AS revenue_{suffix}"
        )
        for suffix, totals in (("before", before), ("after", after))
    )
    metric_cols = ("count_before", "count_after", "revenue_before", "revenue_after")
    return (
        union_all(suffixed_totals)
        .groupBy(*DAY_KEY)
        .agg(*(sum_or_zero(name).alias(name) for name in metric_cols))
        .filter("count_before != count_after OR revenue_before != revenue_after")
    )
