"""Reconcile store databases against the data the server received, without trusting pending flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, concat_ws, desc, struct, when

from tillbook.extract.backlog import is_pending
from tillbook.extract.cleaning import source_key
from tillbook.functions.text import strip_padding
from tillbook.ingest.requests import is_upsert
from tillbook.operators.frames import union_all
from tillbook.operators.ordering import with_ordered_columns, running_min
from tillbook.operators.sales import typed
from tillbook.schema import NO, ROW_KEY, SALES, SOURCE_ROW_KEY, YES
from tillbook.session import checkpoint_reliably


def changed_sales(source: DataFrame, server_sales: DataFrame) -> DataFrame:
    """Return source sales that are missing from the server (`insert`) or differ from it (`update`).

    Values are normalized before comparison, so differences in padding or number format are ignored.
    """
    compared_columns = {
        "sale_ts": col("sale_ts"),
        "total": col("total"),
        **{name: col(name).cast("string") for name in ("party_id", "operator_id")},
        **{name: strip_padding(name) for name in ("terminal", "deleted", "normal")},
    }
    stored = typed(server_sales, SALES).select(
        *ROW_KEY, struct(*compared_columns).alias("stored")
    )
    changed_fields = (
        when(~value.eqNullSafe(col("stored")[name]), name)
        for name, value in compared_columns.items()
    )
    is_new = col("stored").isNull()
    return (
        source.filter(col("table_name") == SALES)
        .withColumn("id", source_key())
        .join(stored, ROW_KEY, "left")
        .select(
            *SOURCE_ROW_KEY,
            "id",
            when(is_new, "insert").otherwise("update").alias("change"),
            when(~is_new, concat_ws(",", *changed_fields)).alias("changed_fields"),
            col("pending").eqNullSafe(YES).alias("was_pending"),
        )
        .filter(~col("changed_fields").eqNullSafe(""))
    )


def deliveries(source: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each pending row with the first `batch_no` that delivered it since its last edit.

    `pending` is cleared if such a batch exists. Edits and received records are unioned and scanned
    per key, newest first, to avoid a many-to-many join when a duplicate key is resent many times.
    """
    partition_keys = ["tenant_id", "table_name", "id"]
    edits = source.filter(is_pending()).select(
        *SOURCE_ROW_KEY, source_key().alias("id"), col("changed_at").alias("moment")
    )
    received = (
        changes.filter(is_upsert())
        .groupBy(*partition_keys, col("received_at").alias("moment"))
        .agg(F.min("batch_no").alias("carried_by"))
    )
    # Received records have a null row_key, so on a timestamp tie they sort before the edit and
    # count as delivering it.
    sort_order = [desc("moment"), asc_nulls_first("row_key")]
    pending = when(col("batch_no").isNull(), YES).otherwise(NO)
    return (
        with_ordered_columns(
            checkpoint_reliably(union_all([edits, received])),
            partition_keys,
            sort_order,
            batch_no=running_min("carried_by"),
        )
        .filter(col("row_key").isNotNull())
        .select(*SOURCE_ROW_KEY, pending.alias("pending"), "batch_no")
    )
