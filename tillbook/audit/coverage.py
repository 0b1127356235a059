"""Ingestion completeness per store: high-water marks and gaps in the sale id sequence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, shiftright

from tillbook.functions.columns import explode_literals
from tillbook.functions.text import parse_numeric_id
from tillbook.model import Model
from tillbook.operators.ordering import with_ordered_columns, previous_non_null
from tillbook.schema import SALES, STORE_TABLES
from tillbook.session import checkpoint_reliably

# Sale ids are first compared within blocks of 65,536 to bound the size of each window partition.
_BLOCK_BITS = 16


def high_water_marks(model: Model) -> DataFrame:
    """Return the maximum id (as text and as a number) and row count per active store and table."""
    key_columns = ["tenant_id", "table_name"]
    row_keys_df = model.row_keys()
    marks_df = row_keys_df.groupBy(*key_columns).agg(
        F.max("id").alias("max_id"),
        F.max(parse_numeric_id("id")).alias("max_numeric_id"),
        count("*").alias("row_count"),
    )
    return (
        model.active_stores()
        .withColumn("table_name", explode_literals(STORE_TABLES))
        .join(marks_df, key_columns, "left")
        .fillna({"max_id": "0", "max_numeric_id": 0, "row_count": 0})
    )


def sale_id_gaps(model: Model) -> DataFrame:
    """Return each range of missing sale ids between two existing ids of an active store.

    Only the boundaries of each island of consecutive ids are sorted across the whole store.
    """
    number = col("number")
    block_window = Window.partitionBy(
        "tenant_id", shiftright(number, _BLOCK_BITS)
    ).orderBy(number)
    has_predecessor = (number - lag(number).over(block_window) <= 1).eqNullSafe(True)
    has_successor = (lead(number).over(block_window) - number <= 1).eqNullSafe(True)
    boundaries_df = (
        model[SALES]
        .select("tenant_id", parse_numeric_id("id").alias("number"))
        .dropna()
        .withColumns({"follows_on": has_predecessor, "is_followed": has_successor})
        .filter("NOT (follows_on AND is_followed)")
    )
    boundaries_df = checkpoint_reliably(model.only_active(boundaries_df))
    return (
        with_ordered_columns(
            boundaries_df,
            ["tenant_id"],
            ["number", "follows_on"],
            before=previous_non_null(number),
        )
        .filter("NOT follows_on AND number - before > 1")
        .selectExpr(
            "tenant_id",
            "before + 1 AS first_missing",
            "number - 1 AS last_missing",
            "number - before - 1 AS missing_count",
        )
    )
