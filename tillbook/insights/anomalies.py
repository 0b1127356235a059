"""Detect days on which a store deviates from its baseline, which may indicate data loss or misuse.

Each signal is scored in standard deviations, so one threshold applies to all of them. Window
partitions hold one row per store and day, so their size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    cbrt,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    dayofweek,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    least,
    lit,
    log,
    log2,
    percentile,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    upper,
    when,
)

from tillbook.functions.dates import Period
from tillbook.functions.measures import zero_if_null, safe_divide, deterministic_sum
from tillbook.insights.forecast import sqrt_revenue
from tillbook.model import Model
from tillbook.operators.frames import join_summary, union_all
from tillbook.operators.names import with_dimension_names
from tillbook.operators.sales import (
    CHANGE_METHOD,
    filter_sales,
    in_kpis,
    is_cancelled,
    get_sale_lines,
)
from tillbook.reports.daily import DAY_KEY
from tillbook.schema import PAYMENTS, SALES
from tillbook.session import stage

ANOMALY_THRESHOLD = 3.0

# A day's revenue is compared with the same weekday up to this many weeks before and after.
_WINDOW_RADIUS_WEEKS = 6
_MIN_WEEKS = 4
_SEASON_GAP_DAYS = 60
_MIN_SEASON_DAYS = 14
# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826


def unusual_days(
    model: Model, period: Period | None = None, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return one row per active store, day and `signal` whose `score` is at least `threshold`.

    - `revenue`: far above or below the store's weekday baseline, including days without sales.
    - `cancellations`: a significantly higher cancellation rate than on other days.
    - `payment_mix`: the distribution of payment methods differs from other days. `detail` is the
      most overrepresented method, and `observed` and `expected` are its shares.
    - `stray_date`: a few sales dated months away from the store's trading periods, e.g. due to an
      incorrect clock. `observed` is the sale count, and the score grows with the distance.

    If `period` is omitted, all dates are read.
    """
    sales = model.only_active(
        filter_sales(model[SALES], col("sale_ts").isNotNull(), period)
    )
    daily_stats = sales.groupBy(*DAY_KEY).agg(
        F.count("*").alias("sales"),
        count_if(is_cancelled()).alias("cancelled"),
        F.sum(when(in_kpis(), col("total"))).alias("revenue"),
    )
    daily_stats = stage(_assign_seasons(daily_stats))
    signals = {
        "revenue": _score_revenue(daily_stats.filter("NOT is_stray")),
        "stray_date": _score_isolated_days(daily_stats),
        "cancellations": _score_cancellations(daily_stats),
        "payment_mix": _score_payment_mix(model, sales.filter(in_kpis())),
    }
    metrics = [
        F.round(col(name).cast("double"), 4).alias(name)
        for name in ("observed", "expected", "score")
    ]
    scored = union_all(
        df.select(*DAY_KEY, lit(signal).alias("signal"), "detail", *metrics)
        for signal, df in signals.items()
    )
    return scored.filter(col("score") >= threshold)


def _assign_seasons(daily_stats: DataFrame) -> DataFrame:
    """Sessionize each store's days into `season`s separated by long gaps.

    A short season is flagged `is_stray` if the store also has a full-length one.
    """
    store_window = Window.partitionBy("tenant_id")
    date_window = store_window.orderBy("sale_date")
    gap_days = datediff("sale_date", lag("sale_date").over(date_window))
    is_full_season = col("season_days") >= _MIN_SEASON_DAYS
    return (
        daily_stats.withColumn(
            "season", count_if(gap_days > _SEASON_GAP_DAYS).over(date_window)
        )
        .withColumn(
            "season_days", F.count("*").over(Window.partitionBy("tenant_id", "season"))
        )
        .withColumn(
            "is_stray", ~is_full_season & bool_or(is_full_season).over(store_window)
        )
    )


def _score_isolated_days(daily_stats: DataFrame) -> DataFrame:
    store_window = Window.partitionBy("tenant_id")
    trading_date = when(~col("is_stray"), col("sale_date"))
    days_since = datediff(
        "sale_date", F.max(trading_date).over(store_window.orderBy("sale_date"))
    )
    days_until = datediff(
        F.min(trading_date).over(store_window.orderBy(desc("sale_date"))), "sale_date"
    )
    metrics = {
        "detail": when(days_since.isNull(), "early")
        .when(days_until.isNull(), "late")
        .otherwise("between"),
        "observed": col("sales"),
        "expected": lit(0),
        "score": ANOMALY_THRESHOLD
        + log2(least(days_since, days_until) / _SEASON_GAP_DAYS),
    }
    return daily_stats.withColumns(metrics).filter("is_stray")


def _score_revenue(daily_stats: DataFrame) -> DataFrame:
    """Score daily revenue against the rolling median for the same weekday.

    Scoring continues past a season's last sale, at most to the median last sale date of all stores.
    """
    last_dates = daily_stats.groupBy("tenant_id").agg(F.max("sale_date").alias("day"))
    as_of_date = lit(last_dates.agg(percentile_approx("day", 0.5)).first()[0]).cast(
        "date"
    )
    last_sale_date = F.max("sale_date")
    end_date = greatest(
        last_sale_date, least(last_sale_date + _SEASON_GAP_DAYS, as_of_date)
    )
    store_window = Window.partitionBy("tenant_id")
    weekday_window = (
        Window.partitionBy("tenant_id", "season", dayofweek("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(-_WINDOW_RADIUS_WEEKS, _WINDOW_RADIUS_WEEKS)
    )
    date_spine = (
        daily_stats.groupBy("tenant_id", "season")
        .agg(
            sequence(F.min("sale_date"), end_date).alias("days"),
            safe_divide(F.sum(F.abs("revenue")), F.sum("sales")).alias("ticket"),
        )
        .select("tenant_id", "season", "ticket", explode("days").alias("sale_date"))
    )
    residual = sqrt_revenue() - col("usual")
    # A low-volume store's median residual is near zero, so floor sigma at the effect of one sale.
    sigma = greatest(
        _MAD_TO_SIGMA * percentile(F.abs(residual), 0.5).over(store_window),
        sqrt("ticket"),
    )
    detail = when(residual > 0, "high").when(isnull("sales"), "silent").otherwise("low")
    return (
        date_spine.join(daily_stats.drop("season"), DAY_KEY, "left")
        .withColumn("usual", percentile(sqrt_revenue(), 0.5).over(weekday_window))
        .withColumn("weeks", F.count("*").over(weekday_window))
        .filter(col("weeks") >= _MIN_WEEKS)
        .select(
            *DAY_KEY,
            detail.alias("detail"),
            zero_if_null("revenue").alias("observed"),
            F.pow("usual", 2).alias("expected"),
            safe_divide(F.abs(residual), sigma).alias("score"),
        )
    )


def _deviance(observed: Column, expected: Column) -> Column:
    """Return one count's term of the likelihood-ratio statistic, which is robust to small counts."""
    return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0.0)


def _score_cancellations(daily_stats: DataFrame) -> DataFrame:
    sales = col("sales")
    cancelled = col("cancelled")
    expected_rate = col("expected")

    def leave_one_out_sum(count: Column) -> Column:
        return F.sum(count).over(Window.partitionBy("tenant_id")) - count

    cancelled_deviance = _deviance(cancelled, sales * expected_rate)
    uncancelled_deviance = _deviance(sales - cancelled, sales * (1 - expected_rate))
    return (
        daily_stats.withColumn("observed", cancelled / sales)
        .withColumn(
            "expected",
            (leave_one_out_sum(cancelled) + 0.5) / (leave_one_out_sum(sales) + 1),
        )
        .filter("observed > expected")
        .withColumn("detail", lit("high"))
        .withColumn(
            "score", sqrt(greatest(cancelled_deviance + uncancelled_deviance, lit(0.0)))
        )
    )


def _score_payment_mix(model: Model, sales: DataFrame) -> DataFrame:
    payments = with_dimension_names(
        get_sale_lines(model, PAYMENTS, sales, "sale_date"), model, "method"
    )
    counts = stage(
        payments.groupBy(
            *DAY_KEY, upper(coalesce("method_name", "method_id")).alias("method")
        )
        .agg(F.count("*").alias("paid"))
        .filter(col("method") != CHANGE_METHOD)
    )
    payment_count, with_totals = col("paid"), counts
    method_count = count_distinct("method").alias("methods")
    for key, *totals in (
        (DAY_KEY, F.sum(payment_count).alias("on_day")),
        (["tenant_id", "method"], F.sum(payment_count).alias("by_method")),
        (["tenant_id"], F.sum(payment_count).alias("in_store"), method_count),
    ):
        with_totals = join_summary(with_totals, counts.groupBy(*key).agg(*totals), key)

    expected_share = expr(
        "(by_method - paid + 0.5D) / (in_store - on_day + methods / 2)"
    )
    deviance = _deviance(payment_count, col("on_day") * expected_share)
    method_stats = struct(
        deviance.alias("term"),
        col("method").alias("detail"),
        (payment_count / col("on_day")).alias("observed"),
        expected_share.alias("expected"),
    )
    # The Wilson-Hilferty transform converts a chi-squared statistic to a z-score.
    degrees_of_freedom = col("methods") - 1
    variance = 2 / (9 * degrees_of_freedom)
    score = (cbrt(col("surprise") / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    return (
        with_totals.filter("methods > 1 AND in_store >= 2 * on_day")
        .groupBy(*DAY_KEY, "methods")
        .agg(
            deterministic_sum(deviance).alias("surprise"),
            F.max(method_stats).alias("largest"),
        )
        .select(*DAY_KEY, "largest.*", score.alias("score"))
    )
