"""Tests for materializing wide rows."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tillbook.llm.tables import materialize_wide_rows

RANDOM_MEGABYTE_SQL = (
    "array_join(transform(sequence(1, 16384), n -> sha2(concat(id, n), 256)), '')"
)


def test_task_flushes_wide_rows_in_multiple_row_groups(spark):
    materialized_df = materialize_wide_rows(
        spark.range(100, 140, numPartitions=1).selectExpr(RANDOM_MEGABYTE_SQL)
    )

    (file_uri,) = materialized_df.inputFiles()
    metadata = pq.read_metadata(urlparse(file_uri).path)
    assert metadata.num_rows == 40 and metadata.num_row_groups > 1


def test_restores_spark_conf_after_failure(spark, settings):
    settings({"spark.sql.parquet.columnarReaderBatchSize": "77"})
    original_conf = spark.conf.getAll

    with pytest.raises(PySparkException):
        materialize_wide_rows(spark.range(1).selectExpr("1 DIV id"))

    assert spark.conf.getAll == original_conf
