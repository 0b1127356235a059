"""Resolve the model's tables from data directories."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.model import Model
from tillbook.schema import FIELDS, LOOKUP_TABLES, get_table_ddl
from tillbook.session import apply_default_conf
from tillbook.sources.folders import exists
from tillbook.sources.warehouse import Warehouse


def extract_lookup_table(lookups: DataFrame, table: str) -> DataFrame:
    """Extract one of the eight tables in `lookups`, dropping fields used only by the others."""
    unused_fields = {field for other in LOOKUP_TABLES for field in FIELDS[other]} - set(
        FIELDS[table]
    )
    return lookups.filter(col("table_name") == table).drop("table_name", *unused_fields)


def open_model(spark: SparkSession, *folders: str) -> Model:
    """Return a model that loads each table from the first of `folders` that contains it.

    A table is either a warehouse table written by a job or plain Parquet at `<table>.parquet`.
    The eight lookup tables may also be combined in `lookups.parquet`. The model exposes `lookups`
    only if all eight come from that file. List a job's output directory before its input
    directory to get the state after that job ran.
    """
    apply_default_conf(spark)
    for folder in folders:
        if not exists(spark, folder):
            raise FileNotFoundError(f"The folder {folder} does not exist")

    @cache
    def read_parquet(folder: str, table: str, infer_schema: bool) -> DataFrame | None:
        path = f"{folder}/{table}.parquet"
        reader = spark.read if infer_schema else spark.read.schema(get_table_ddl(table))
        return reader.parquet(path) if exists(spark, path) else None

    def has_standalone_table(folder: str, table: str) -> bool:
        return exists(spark, f"{folder}/{table}") or exists(
            spark, f"{folder}/{table}.parquet"
        )

    def load_table(table: str, infer_schema: bool) -> DataFrame | None:
        for folder in folders:
            warehouse = Warehouse(spark, folder)
            if table == "lookups" and any(
                has_standalone_table(folder, name) for name in LOOKUP_TABLES
            ):
                return None
            if table in warehouse:
                return warehouse.read(table)
            if (df := read_parquet(folder, table, infer_schema)) is not None:
                return df
            if (
                table in LOOKUP_TABLES
                and (df := read_parquet(folder, "lookups", infer_schema)) is not None
            ):
                return extract_lookup_table(df, table)
        return None

    return Model(spark, load_table)
