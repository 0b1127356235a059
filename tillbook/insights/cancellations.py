"""Predict sale cancellation probability with logistic regression trained on historical sales."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    when,
)

from tillbook.functions.dates import clock_hour
from tillbook.functions.measures import zero_if_null
from tillbook.model import Model
from tillbook.operators.sales import filter_sales, is_cancelled
from tillbook.schema import SALE_KEY, SALES
from tillbook.session import stage

# Each entry defines one feature: the cancellation log-odds of historical sales with the same key.
_TARGET_ENCODING_KEYS = {
    "hour_odds": ["hour"],
    "terminal_odds": ["tenant_id", "terminal"],
    "cashier_odds": ["tenant_id", "operator_id"],
}
_FEATURES = ["log_total", "lacks_total", "has_customer", *_TARGET_ENCODING_KEYS]
# Smoothing prior: this many pseudo-sales at the base rate, so an unseen cashier scores as average.
_PRIOR_SALES = 50


def cancellation_risk(model: Model, scored_from: date) -> DataFrame:
    """Predict `risk` for active stores' sales from `scored_from` on, training on earlier sales."""
    sales = stage(
        model.only_active(
            filter_sales(model[SALES], col("sale_ts").isNotNull())
        ).select(
            *SALE_KEY,
            "terminal",
            "operator_id",
            clock_hour("sale_time").alias("hour"),
            log1p(greatest("total", lit(0))).alias("log_total"),
            col("total").isNull().cast("double").alias("lacks_total"),
            col("party_id").isNotNull().cast("double").alias("has_customer"),
            is_cancelled().alias("cancelled"),
            (col("sale_date") < scored_from).alias("is_past"),
        )
    )
    num_train, num_cancelled = (
        sales.filter("is_past").agg(count("*"), count_if("cancelled")).first()
    )
    base_rate = (num_cancelled + 0.5) / (num_train + 1)
    log_odds = lit(_logit(base_rate))
    if 0 < num_cancelled < num_train:
        sales = _with_target_encodings(sales, base_rate)
        intercept, weights = _fit_logistic_regression(sales.filter("is_past"))
        log_odds = sum(
            (weight * col(name) for name, weight in weights.items()), lit(intercept)
        )
    risk = 1 / (1 + exp(-log_odds))
    return sales.filter("NOT is_past").select(
        *SALE_KEY, "cancelled", risk.alias("risk")
    )


def _logit(rate: float) -> float:
    return math.log(rate / (1 - rate))


def _with_target_encodings(sales: DataFrame, base_rate: float) -> DataFrame:
    """Add leave-one-out target encodings, so training rows, like scored rows, omit their own label."""
    train_df = sales.filter("is_past")
    is_past = col("is_past")
    positives = (
        zero_if_null("hits")
        - (is_past & col("cancelled")).cast("int")
        + _PRIOR_SALES * base_rate
    )
    trials = zero_if_null("tries") - is_past.cast("int") + _PRIOR_SALES
    log_odds_ratio = log(positives / (trials - positives)) - _logit(base_rate)
    encoding = when(isnull("tries"), 0.0).otherwise(log_odds_ratio)
    count_aggs = [count_if("cancelled").alias("hits"), count("*").alias("tries")]
    for name, keys in _TARGET_ENCODING_KEYS.items():
        key_counts = stage(train_df.groupBy(*keys).agg(*count_aggs))
        sales = (
            sales.join(key_counts, keys, "left")
            .withColumn(name, encoding)
            .drop("hits", "tries")
        )
    return sales


def _fit_logistic_regression(train_df: DataFrame) -> tuple[float, dict[str, float]]:
    """Fit the model and return its intercept and feature weights, rounded for reproducibility.

    Features are finely binned first, so each solver iteration reads one weighted row per bin and
    label.
    """
    binned_features = array(*(F.round(name, 1) for name in _FEATURES)).alias("cell")
    examples = (
        train_df.groupBy(
            binned_features, col("cancelled").cast("double").alias("label")
        )
        .count()
        .withColumn("features", array_to_vector(col("cell")))
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-4, standardization=False
    )
    lr_model = estimator.fit(examples)
    weights = (round(float(weight), 4) for weight in lr_model.coefficients.toArray())
    return round(lr_model.intercept, 4), dict(zip(_FEATURES, weights))
