"""Rows that were deleted in a store's database, which leaves no pending flag behind.

The only evidence of such a delete is that the row is absent from the source. That counts only where
the source has other rows of the same store and table, so a database that could not be read, or a
table that it lacks, removes nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tillbook.extract.cleaning import source_key
from tillbook.functions.dates import Period
from tillbook.ingest.merge import filter_by_table
from tillbook.model import Model
from tillbook.operators.frames import join_summary, union_all
from tillbook.operators.sales import filter_sales, get_sale_lines
from tillbook.schema import MEASURES, ROW_KEY, SALE_CHILDREN, SALE_KEY, SALES
from tillbook.session import stage

MISSING_AT_SOURCE = "gone"
CASCADE = "cascade"


def find_source_deletes(model: Model, source: DataFrame, period: Period) -> DataFrame:
    """The sales of `period` in active stores, and their lines, that have to go, with the `reason`.

    A row is `gone` if the source lacks its id. The other lines of a gone sale go by `cascade`, so
    none is left an orphan. `period` must lie within the dates that the stores still keep.
    """
    sales = model.only_active(filter_sales(model[SALES], lit(True), period))
    # A store that was not read loses nothing, so none of its rows needs to be compared.
    read = stage(source.select("tenant_id").distinct())
    sales = sales.join(read, "tenant_id", "left_semi")
    lines = {
        table: model[table].join(read, "tenant_id", "left_semi")
        for table in SALE_CHILDREN
    }
    model = model.with_tables(lines)
    sales = sales.select(*SALE_KEY, col("sale_id").alias("id"), "sale_date", "total")
    sales = stage(
        _with_missing_flag(sales, source, SALES).withColumn(
            "sale_is_gone", col("is_gone")
        )
    )
    checked = {SALES: sales} | {
        table: _with_missing_flag(
            get_sale_lines(model, table, sales, "sale_date", "sale_is_gone"),
            source,
            table,
        )
        for table in SALE_CHILDREN
    }
    return union_all(
        rows.filter("is_gone OR sale_is_gone").select(
            "tenant_id",
            lit(table).alias("table_name"),
            "id",
            "sale_id",
            "sale_date",
            when(col("is_gone"), MISSING_AT_SOURCE).otherwise(CASCADE).alias("reason"),
            col(MEASURES[table][0]).alias("amount"),
        )
        for table, rows in checked.items()
    )


def _with_missing_flag(rows: DataFrame, source: DataFrame, table: str) -> DataFrame:
    """Add `is_gone`: the source has rows of this store and table, but none with the row's id."""
    own = filter_by_table(source, table)
    keys = own.select(
        "tenant_id", source_key().alias("id"), lit(True).alias("is_there")
    )
    # Staged, the stores show how few they are, and no row is shuffled by its store alone.
    stores = stage(own.select("tenant_id", lit(True).alias("was_read")).distinct())
    return (
        join_summary(rows, keys.distinct(), ROW_KEY, "left")
        .join(stores, "tenant_id", "left")
        .withColumn("is_gone", expr("was_read IS NOT NULL AND is_there IS NULL"))
        .drop("was_read", "is_there")
    )
