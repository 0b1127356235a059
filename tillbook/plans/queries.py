"""Predefined queries that run multi-stage pipelines over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.defaults import CURRENT_MONTH, SYNC_CUTOFF, TODAY
from tillbook.plans import jobs
from tillbook.running import run_in_scratch_warehouse


def source_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return current-month KPIs per active store, after syncing its pending source rows."""
    output = run_in_scratch_warehouse(
        jobs.sync_and_report, spark, folder, SYNC_CUTOFF, CURRENT_MONTH
    )
    kpi_cols = ["sale_count", "revenue", "item_count", "cogs", "gross_profit"]
    return output.read("kpis").select("tenant_id", *kpi_cols)


def restated_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reported days changed by pending requests, with their totals before and after."""
    restated = run_in_scratch_warehouse(jobs.restate_days, spark, folder, TODAY).read(
        "restated_days"
    )
    revenue_cols = ("revenue_before", "revenue_after")
    return restated.withColumns(
        {name: col(name).cast("double") for name in revenue_cols}
    )


def audit_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return audit findings that pending requests would fix or introduce, per store and check."""
    return run_in_scratch_warehouse(jobs.preview_load, spark, folder).read(
        "load_preview"
    )


def server_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and loaded and refused request counts per store and table.

    Requests are loaded or refused based on the store's status at the time of the request.
    """
    return run_in_scratch_warehouse(jobs.replay_server, spark, folder).read("inventory")
