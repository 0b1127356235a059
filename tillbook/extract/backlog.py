"""Track which source rows are pending sync and which are excluded by the cutoff date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, count_if, lit, when

from tillbook.model import conform_to_schema
from tillbook.operators.frames import join_summary
from tillbook.schema import (
    NO,
    SALE_CHILDREN,
    SALE_KEY,
    SALES,
    SOURCE_ROW_KEY,
    STORE_TABLES,
    YES,
)

BATCH_SIZE = 50


def is_store_table() -> Column:
    return col("table_name").isin(*STORE_TABLES)


def is_pending() -> Column:
    return is_store_table() & (col("pending") == YES)


def with_cutoff_flag(source: DataFrame, cutoff: date) -> DataFrame:
    """Add `passes_cutoff`, which is null only for a sale without a date.

    A sale passes if it is dated on or after `cutoff`. An item or payment passes if its parent sale
    does, regardless of the sale's flags. Rows from other tables always pass.
    """
    table = col("table_name")
    is_recent = col("sale_ts").cast("date") >= cutoff
    recent_sales = (
        source.filter((table == SALES) & is_recent)
        .select("tenant_id", col("id").alias("sale_id"))
        .distinct()
        .withColumn("_recent_sale", lit(True))
    )
    passes_cutoff = (
        when(table == SALES, is_recent)
        .when(table.isin(*SALE_CHILDREN), col("_recent_sale").isNotNull())
        .otherwise(True)
    )
    joined = join_summary(source, recent_sales, SALE_KEY, "left")
    return joined.withColumn("passes_cutoff", passes_cutoff).drop("_recent_sale")


def sendable_rows(source: DataFrame, cutoff: date) -> DataFrame:
    """Return rows that pass the cutoff and are either pending or have a null flag."""
    is_unsent = is_store_table() & (col("pending").isNull() | (col("pending") == YES))
    return (
        with_cutoff_flag(source, cutoff)
        .filter(is_unsent & col("passes_cutoff"))
        .drop("passes_cutoff")
    )


def refresh_pending_flags(source: DataFrame, cutoff: date) -> DataFrame:
    """Expire pending rows that fail the cutoff, then mark rows with a null flag as pending.

    A missing flag column is treated as all nulls.
    """
    new_flag = (
        when(is_pending() & ~col("passes_cutoff"), NO)
        .when(is_store_table() & col("pending").isNull(), YES)
        .otherwise(col("pending"))
    )
    source = conform_to_schema(source, "source_rows")
    return (
        with_cutoff_flag(source, cutoff)
        .withColumn("pending", new_flag)
        .to(source.schema)
    )


def summarize_backlog(
    source: DataFrame, cutoff: date, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return pending, sendable and held counts and the oldest sendable change per store and table."""
    sendable_count = count_if("passes_cutoff")
    return (
        with_cutoff_flag(source, cutoff)
        .filter(is_pending())
        .groupBy("tenant_id", "table_name")
        .agg(
            count("*").alias("pending_rows"),
            sendable_count.alias("sendable_rows"),
            (count("*") - sendable_count).alias("held_rows"),
            ceil(sendable_count / batch_size).alias("batch_count"),
            F.min(when(col("passes_cutoff"), col("changed_at"))).alias("oldest_change"),
        )
    )


def apply_pending_flags(source: DataFrame, flags: DataFrame) -> DataFrame:
    """Update `pending` on rows that match `flags`, leaving everything else unchanged.

    If `flags` has `changed_at`, it is added to the join key so a flag applies only to that version
    of the row.
    """
    join_keys = SOURCE_ROW_KEY + [
        name for name in ["changed_at"] if name in flags.columns
    ]
    new_flags = flags.select(*join_keys, col("pending").alias("_flag"))
    joined = source.join(new_flags, join_keys, "left")
    return joined.withColumn("pending", coalesce("_flag", "pending")).to(source.schema)
