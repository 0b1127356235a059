"""Parse money and quantity strings into numbers, and report values that fail to parse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tillbook.functions.measures import is_malformed, sum_or_zero
from tillbook.model import Model
from tillbook.operators.frames import union_all
from tillbook.operators.sales import typed
from tillbook.schema import MEASURES, ROW_KEY


def _flag(column: str) -> str:
    return f"{column}_parse_error"


def parse_measure_columns(model: Model) -> dict[str, DataFrame]:
    """Return the tables that have measures, parsed and with `<measure>_parse_error` flags."""
    tables = {}
    for table, columns in MEASURES.items():
        error_flags = {_flag(column): is_malformed(column) for column in columns}
        tables[table] = typed(model.whole(table).withColumns(error_flags), table)
    return tables


def malformed_values(model: Model) -> DataFrame:
    """Return measure values that are present but not numeric, with their table, row and column."""
    values = union_all(
        model[table]
        .withColumn("table_name", lit(table))
        .unpivot([*ROW_KEY, "table_name"], list(columns), "column_name", "text")
        for table, columns in MEASURES.items()
    )
    return values.filter(is_malformed("text"))


def measure_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count valid, missing and malformed values per store and measure, and sum the valid ones.

    `tables` is the output of `parse_measure_columns`.
    """
    values = union_all(
        df.select(
            "tenant_id",
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("value"),
            col(_flag(column)).alias("malformed"),
        )
        for table, df in tables.items()
        for column in MEASURES[table]
    )
    return values.groupBy("tenant_id", "table_name", "column_name").agg(
        count("value").alias("valid_count"),
        count_if(col("value").isNull() & ~col("malformed")).alias("missing_count"),
        count_if("malformed").alias("malformed_count"),
        sum_or_zero("value").alias("valid_sum"),
    )
