"""Monitoring metrics for sync agents, derived from their requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    greatest,
    isnull,
    least,
    lit,
    when,
    window,
)

from tillbook.ingest import requests as sync
from tillbook.operators.frames import union_all
from tillbook.schema import ITEMS, PAYMENTS, SALE_KEY, SALE_TABLES, SALES
from tillbook.session import stage

SESSION_GAP = timedelta(minutes=30)
SLOW_SALE_THRESHOLD = timedelta(minutes=10)

HOUR_KEY = ["sender", "hour_start"]

_ARRIVAL_COLUMNS = {SALES: "header_at", ITEMS: "items_at", PAYMENTS: "payments_at"}


def aggregate_hourly_activity(requests: DataFrame) -> DataFrame:
    """Count requests, rejections, deletes and records per sender and clock hour.

    `requests` is the output of `count_request_records`.
    """
    status = col("status")
    sender = coalesce("tenant_id", lit("unknown")).alias("sender")
    return (
        requests.groupBy(sender, window("received_at", "1 hour"))
        .agg(
            count("*").alias("request_count"),
            count_if(status.isin(sync.STATUS_DENIED, sync.STATUS_MALFORMED)).alias(
                "refused_count"
            ),
            count_if(status == sync.STATUS_DELETED).alias("delete_count"),
            F.sum("record_count").alias("record_count"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "hour_start")
    )


def merge_hourly_activity(hourly_activity: DataFrame) -> DataFrame:
    """Sum `aggregate_hourly_activity` results for disjoint sets of requests, by sender and hour."""
    sum_exprs = (
        F.sum(name).alias(name) for name in hourly_activity.drop(*HOUR_KEY).columns
    )
    return hourly_activity.groupBy(*HOUR_KEY).agg(*sum_exprs)


def get_first_arrivals(batches: DataFrame) -> DataFrame:
    """Return the first arrival time of the header, items and payments of each referenced sale.

    `batches` may be a stream, since a minimum is unaffected by arrival order or duplicates. All
    senders are included, because a streaming join to the stores could not split skewed partitions.
    """
    upserts = sync.parse_requests(batches.filter(sync.is_upsert_to(*SALE_TABLES)))
    table_col = col("table_name")
    received_at = col("received_at")
    sale_id = when(table_col == SALES, col("id")).otherwise(col("fields")["sale_id"])
    min_exprs = (
        F.min(when(table_col == table, received_at)).alias(name)
        for table, name in _ARRIVAL_COLUMNS.items()
    )
    return (
        sync.explode_records(upserts)
        .withColumn("sale_id", sale_id)
        .dropna(subset=["id", *SALE_KEY])
        .groupBy(*SALE_KEY)
        .agg(*min_exprs)
    )


def merge_first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Merge partial results of `get_first_arrivals`, keeping the earliest timestamps per sale."""
    min_exprs = (F.min(name).alias(name) for name in _ARRIVAL_COLUMNS.values())
    return arrivals.groupBy(*SALE_KEY).agg(*min_exprs)


def find_incomplete_or_slow_sales(
    arrivals: DataFrame,
    stored_sales: DataFrame,
    slow_threshold: timedelta = SLOW_SALE_THRESHOLD,
) -> DataFrame:
    """Return new sales that are `incomplete`, or `slow` (arrivals over `slow_threshold` apart)."""
    arrival_columns = list(_ARRIVAL_COLUMNS.values())
    is_incomplete = exists(array(*arrival_columns), isnull)
    is_slow = greatest(*arrival_columns) > least(*arrival_columns) + lit(slow_threshold)
    status = when(is_incomplete, "incomplete").when(is_slow, "slow")
    return (
        arrivals.select(*SALE_KEY, status.alias("status"), *arrival_columns)
        .filter(col("status").isNotNull())
        .join(
            stored_sales.select("tenant_id", col("id").alias("sale_id")),
            SALE_KEY,
            "left_anti",
        )
    )


def aggregate_bursts(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate each store's requests in tumbling windows of `gap`, which never span sessions."""
    return (
        requests.groupBy(
            "tenant_id", window("received_at", f"{gap.total_seconds()} seconds")
        )
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("request_count"),
        )
        .drop("window")
    )


def merge_sessions(intervals: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge bursts and existing sessions that are at most `gap` apart.

    A store has at most two intervals per tumbling window, so window partition size is bounded by
    elapsed time rather than request volume.
    """
    store_window = Window.partitionBy("tenant_id").orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        store_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    silent_since = when(col("first_at") > previous_end + lit(gap), previous_end)
    return (
        intervals.withColumn("silent_since", silent_since)
        # Forward-fill the start of the preceding inactivity gap to use as the session key.
        .withColumn("silent_since", F.max("silent_since").over(store_window))
        .groupBy("tenant_id", "silent_since")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("request_count").alias("request_count"),
        )
        .select("tenant_id", "first_at", "last_at", "request_count", "silent_since")
    )


def compute_session_updates(
    sessions: DataFrame, new_bursts: DataFrame, gap: timedelta = SESSION_GAP
) -> tuple[DataFrame, DataFrame]:
    """Return the `sessions` that the staged `new_bursts` may change, and their replacements.

    Sessions that ended more than `gap` before their store's first new burst are closed. Only their
    latest end time is needed, which avoids shuffling and sorting the store's history again.
    """
    earliest_starts = stage(
        new_bursts.groupBy("tenant_id").agg(F.min("first_at").alias("_since"))
    )
    store_sessions = sessions.join(earliest_starts, "tenant_id")
    is_closed = col("_since") > col("last_at") + lit(gap)
    open_sessions = store_sessions.filter(~is_closed).drop("_since")
    last_closed_ends = (
        store_sessions.filter(is_closed)
        .groupBy("tenant_id")
        .agg(F.max("last_at").alias("last_at"))
    )
    # A zero-request sentinel interval supplies `silent_since` for the store's next session.
    sentinels = last_closed_ends.selectExpr(
        "*", "last_at AS first_at", "0L AS request_count"
    )
    merged_sessions = merge_sessions(
        union_all([new_bursts, open_sessions, sentinels]), gap
    )
    return open_sessions, merged_sessions.filter("request_count > 0")
