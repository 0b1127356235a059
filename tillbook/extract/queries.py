"""Predefined queries over the source rows in a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, map_contains_key, when

from tillbook.defaults import SOURCE_PERIOD, SYNC_CUTOFF
from tillbook.extract import backlog, jobs
from tillbook.extract.cleaning import clean_rows
from tillbook.functions.text import hex_text
from tillbook.ingest.requests import parse_requests, explode_records
from tillbook.running import run_in_scratch_warehouse
from tillbook.schema import SOURCE_ROW_KEY
from tillbook.sources.catalog import open_model


def _readable_key_columns() -> list[Column]:
    return [col("tenant_id"), col("table_name"), hex_text("row_key").alias("row_key")]


def store_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Run the extract job and return every record it sent, parsed from the JSON batches."""
    outbox = jobs.get_outbox(
        run_in_scratch_warehouse(jobs.extract, spark, folder, SYNC_CUTOFF)
    )
    fields = col("fields")
    # Only items have a quantity field, and it is used as their measure even when null.
    fallback_measure = coalesce(
        *(fields[name] for name in ("total", "amount", "price", "commission"))
    )
    measure = when(map_contains_key(fields, "quantity"), fields["quantity"]).otherwise(
        fallback_measure
    )
    return explode_records(parse_requests(outbox.delivered())).select(
        "tenant_id",
        "table_name",
        *(fields[name].alias(name) for name in ("id_original", "name", "sale_id")),
        measure.alias("measure"),
    )


def backlog_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source row's pending flag before and after startup maintenance."""
    output = run_in_scratch_warehouse(jobs.maintain_backlog, spark, folder, SYNC_CUTOFF)
    original_rows = open_model(spark, folder)[jobs.SOURCE_ROWS].filter(
        backlog.is_store_table()
    )
    return (
        original_rows.selectExpr(*SOURCE_ROW_KEY, "pending AS pending_before")
        .join(output.read(jobs.SOURCE_ROWS), SOURCE_ROW_KEY)
        .select(*_readable_key_columns(), "pending_before", "pending")
    )


def clean_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source row's key and main fields, normalized to the server's string format."""
    source = open_model(spark, folder)[jobs.SOURCE_ROWS].filter(
        backlog.is_store_table()
    )
    output_columns = [
        "name",
        "terminal",
        "deleted",
        "quantity",
        "sale_id",
        "total",
        "cost",
        "sale_ts",
    ]
    return clean_rows(source).select(*SOURCE_ROW_KEY, "id_original", *output_columns)


def pending_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize unsent rows per store and table."""
    return backlog.summarize_backlog(
        open_model(spark, folder)[jobs.SOURCE_ROWS], SYNC_CUTOFF
    )


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return source sales that are new to the server or whose normalized values changed."""
    changed = run_in_scratch_warehouse(jobs.flag_changed_sales, spark, folder).read(
        "changed_sales"
    )
    return changed.withColumn("row_key", hex_text("row_key")).drop("table_name")


def acknowledge_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending source row's new flag and the batch that delivered it."""
    deliveries = run_in_scratch_warehouse(jobs.acknowledge, spark, folder).read(
        "deliveries"
    )
    return deliveries.select(*_readable_key_columns(), "pending", "batch_no")


def propagate_source_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales, items and payments removed because of deletes at the source."""
    output = run_in_scratch_warehouse(
        jobs.propagate_deletes, spark, folder, SOURCE_PERIOD
    )
    return output.read("source_deletes")
