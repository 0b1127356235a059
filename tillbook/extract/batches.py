"""Serialize source rows into JSON batches for the server to ingest."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    array_position,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tillbook.extract.backlog import BATCH_SIZE
from tillbook.extract.cleaning import clean_rows
from tillbook.functions.columns import case_lookup
from tillbook.ingest.requests import KEY_FIELD, UPSERT
from tillbook.schema import FIELDS, STORE_TABLES
from tillbook.session import stage
from tillbook.sources.outbox import NUMBERS_PER_DELIVERY

# Target rows per hash bucket (`lane`) of a store's table. Each bucket is batched by a single task.
LANE_ROWS = 100_000

_BATCH_NUMBERS_PER_TABLE = NUMBERS_PER_DELIVERY // len(STORE_TABLES)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_STORE_TABLE_KEY = ["tenant_id", "table_name"]


def build_batches(
    source: DataFrame, stores: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Group active stores' rows into single-table upsert batches of at most `batch_size` records.

    Within a store, `batch_no` orders lookups and products first, then sales, then items and
    payments. Among duplicate keys, the row with the highest `row_key` is loaded last. `row_keys`
    lists the source rows in each batch. Records are shuffled once, with no global sort.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    active_stores = stores.filter("active").selectExpr(
        "tenant_id", "tax_id AS store_tax_id"
    )
    bucket_counts = source.groupBy(*_STORE_TABLE_KEY).agg(
        ceil(count("*") / LANE_ROWS).alias("lanes")
    )
    bucket_key = [*_STORE_TABLE_KEY, "lane"]
    row_index = (
        row_number().over(Window.partitionBy(*bucket_key).orderBy("row_key")) - 1
    )
    return (
        clean_rows(source)
        .join(stage(bucket_counts.join(active_stores, "tenant_id")), _STORE_TABLE_KEY)
        .withColumn("lane", pmod(xxhash64(KEY_FIELD), "lanes"))
        .select(*bucket_key, "row_key", _to_json_record().alias("record"))
        .withColumn("batch", floor(row_index / batch_size))
        .groupBy(*bucket_key, "batch")
        .agg(sort_array(collect_list(struct("row_key", "record"))).alias("rows"))
        .sortWithinPartitions("batch")
        .select(
            _batch_number(source.sparkSession).alias("batch_no"),
            *_STORE_TABLE_KEY,
            lit(UPSERT).alias("op"),
            concat(lit("["), array_join("rows.record", ","), lit("]")).alias("body"),
            col("rows.row_key").alias("row_keys"),
        )
    )


def _batch_number(spark: SparkSession) -> Column:
    """Assign batch numbers from a per-table range, interleaved across shuffle partitions."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        num_partitions, int(spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or 0)
    )
    table_index = array_position(lit(list(STORE_TABLES)), col("table_name")) - 1
    row_in_partition = monotonically_increasing_id() % 2**33
    return (
        table_index * _BATCH_NUMBERS_PER_TABLE
        + row_in_partition * num_partitions
        + spark_partition_id()
        + 1
    )


def _to_json_record() -> Column:
    """Serialize a row to JSON, keeping nulls because the server treats absent fields as unchanged."""
    json_options = {"ignoreNullFields": "false"}
    json_by_table = {
        table: to_json(struct(KEY_FIELD, *fields, "store_tax_id"), json_options)
        for table, fields in FIELDS.items()
    }
    return case_lookup("table_name", json_by_table)


def get_batched_row_keys(batches: DataFrame) -> DataFrame:
    """Return the key of each source row in `batches`."""
    keys = batches.select(
        "tenant_id", "table_name", explode("row_keys").alias("row_key")
    )
    return keys.withColumn("row_key", unhex("row_key"))
