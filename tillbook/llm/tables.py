"""Column and DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, xxhash64

from tillbook.session import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_READER_BATCH_SIZE_CONF = "spark.sql.parquet.columnarReaderBatchSize"
_PAGE_SIZE_CHECK_CONF = "parquet.page.size.row.check.min"
_ROW_GROUP_BYTES_CONF = "parquet.block.size"


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def document_key() -> Column:
    """Build a non-null key that two documents share only if their id and text both match."""
    doc_id = col("doc_id").cast("bigint")
    return struct(
        coalesce(doc_id, lit(0)).alias("id"),
        xxhash64(doc_id.isNull(), col("text").cast("string")).alias("digest"),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`, chosen deterministically. Tasks deduplicate before the shuffle."""
    row_num_col = unique_column_name(df, "place")
    window = Window.partitionBy(key).orderBy(xxhash64(struct("*").cast("string")))
    return (
        df.withColumn(row_num_col, row_number().over(window))
        .filter(col(row_num_col) == 1)
        .drop(row_num_col)
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared staging directory and clean up its shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so a multi-step job would need
    disk space for all of its shuffles instead of only the largest.
    """
    with _override_conf(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return stage(df)


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int = 2**22
) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python to about `max_bytes` within the context.

    Each batch is held off-heap in the JVM and again in the Python worker, so with Spark's default
    limit wide rows use hundreds of megabytes per core.
    """
    return _override_conf(spark, {_ARROW_BATCH_BYTES_CONF: max_bytes})


def materialize_wide_rows(df: DataFrame) -> DataFrame:
    """Run `settle` with Parquet settings suited to reading or writing rows of about a megabyte.

    Parquet batches by row count: by default it buffers 100 rows before the first page size check,
    and Spark reads thousands at once. A task would then hold several copies of all its rows.
    """
    wide_row_conf = {
        _READER_BATCH_SIZE_CONF: 8,
        _PAGE_SIZE_CHECK_CONF: 1,
        _ROW_GROUP_BYTES_CONF: 2**24,
    }
    with _override_conf(df.sparkSession, wide_row_conf):
        return settle(df)


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
