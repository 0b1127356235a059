"""Predefined ingestion queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillbook.ingest import requests as sync
from tillbook.ingest.change_feed import get_main_measure
from tillbook.operators.frames import union_all
from tillbook.running import run_in_scratch_warehouse
from tillbook.schema import (
    FIELDS,
    ITEMS,
    MEASURES,
    PRODUCTS,
    ROW_KEY,
    SALE_TABLES,
    SALES,
)
from tillbook.sources.catalog import open_model


def json_batch_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per field value in each well-formed upsert."""
    return sync.explode_field_values(open_model(spark, folder)["sync_batches"])
