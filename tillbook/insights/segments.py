"""RFM (recency, frequency, monetary) customer segmentation with k-means over all active stores."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillbook.functions.measures import sum_or_zero
from tillbook.model import Model
from tillbook.operators.sales import filter_sales, in_kpis
from tillbook.schema import SALES
from tillbook.session import run_concurrently, checkpoint_reliably

NUM_SEGMENTS = 5

_CUSTOMER_KEYS = ["tenant_id", "party_id"]
_RFM_FEATURES = ["recency_days", "sale_count", "spent"]
# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
_SEEDS = (1, 2, 3, 4)
# Features are binned at this resolution, so training time is nearly independent of customer count.
_CELLS_PER_STDDEV = 25
_FIT_TASKS = 8


def compute_rfm_features(model: Model, today: date) -> DataFrame:
    """Compute days since last sale, sale count and total spend for each identified customer."""
    return model.only_active(
        filter_sales(model[SALES], in_kpis())
        .filter(F.col("party_id").isNotNull() & (F.col("sale_date") <= today))
        .groupBy(*_CUSTOMER_KEYS)
        .agg(
            datediff(lit(today), F.max("sale_date")).alias("recency_days"),
            count("*").alias("sale_count"),
            sum_or_zero("total").cast("double").alias("spent"),
        )
    )


def segment_customers(
    model: Model, today: date, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each customer's RFM features and `segment`. Segment 0 has the highest spend.

    Features are log-transformed and standardised, so none dominates through scale or outliers.
    """
    customers = checkpoint_reliably(compute_rfm_features(model, today))
    log_features = [log1p(greatest(feature, lit(0))) for feature in _RFM_FEATURES]
    stat_aggs = (
        struct(F.round(avg(col), 9), F.round(stddev_pop(col), 9))
        for col in log_features
    )
    stats = customers.agg(*stat_aggs).first()
    scaled_features = [
        (col - (mean or 0)) / (stddev or 1)
        for col, (mean, stddev) in zip(log_features, stats)
    ]

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (feature - coord) ** 2 for feature, coord in zip(scaled_features, centroid)
        )

    distances = array(
        *map(squared_distance, _fit_centroids(customers, scaled_features, num_segments))
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return customers.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(
    customers: DataFrame, features: list[Column], num_segments: int
) -> list[list[float]]:
    """Fit k-means and return the centroids in descending order of spend."""
    binned_features = array(
        *(
            F.round(feature * _CELLS_PER_STDDEV) / _CELLS_PER_STDDEV
            for feature in features
        )
    )
    # Seeded initialisation samples by position, so partitioning and row order must be deterministic.
    bin_counts = checkpoint_reliably(
        customers.groupBy(binned_features.alias("cell"))
        .count()
        .repartition(_FIT_TASKS, "cell")
        .sortWithinPartitions("cell")
        .withColumn("features", array_to_vector(F.col("cell")))
    )
    num_segments = min(num_segments, bin_counts.count())
    if num_segments < 2:
        return [[0.0] * len(features)]
    make_kmeans = partial(
        KMeans,
        k=num_segments,
        weightCol="count",
        initMode="random",
        maxIter=50,
        tol=0.01,
    )
    fitted_models = run_concurrently(
        bin_counts.sparkSession,
        [partial(make_kmeans(seed=seed).fit, bin_counts) for seed in _SEEDS],
    )
    best_model = min(
        fitted_models, key=lambda fitted: round(fitted.summary.trainingCost, 3)
    )
    centroids = (centroid.round(6).tolist() for centroid in best_model.clusterCenters())
    return sorted(
        centroids, key=lambda centroid: -centroid[_RFM_FEATURES.index("spent")]
    )
