"""Product price history (SCD Type 2), which a last-write-wins merge overwrites."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, map_contains_key, struct

from tillbook.functions.measures import measure
from tillbook.ingest.requests import is_upsert_to
from tillbook.model import Model
from tillbook.operators.frames import union_all
from tillbook.operators.ordering import (
    next_non_null,
    with_ordered_columns,
    previous_non_null,
    row_number,
)
from tillbook.schema import PRODUCTS, ROW_KEY
from tillbook.session import checkpoint_reliably


def price_history(model: Model, changes: DataFrame) -> DataFrame:
    """Return numbered price versions and their validity intervals for products of active stores.

    The stored price comes first. A record that repeats the previous price creates no new version.
    """
    stored = model.only_active(model[PRODUCTS]).select(
        *ROW_KEY, "price", col("modified_at").alias("valid_from")
    )
    updates = changes.filter(
        is_upsert_to(PRODUCTS) & map_contains_key("fields", "price")
    ).select(
        *ROW_KEY,
        col("fields")["price"].alias("price"),
        col("received_at").alias("valid_from"),
        "batch_no",
        "position",
    )
    prices = checkpoint_reliably(
        union_all([stored, updates.distinct()]).withColumn("price", measure("price"))
    )

    order = [asc_nulls_first("batch_no"), "position"]
    versions = with_ordered_columns(
        prices, ROW_KEY, order, before=previous_non_null(struct("price"))
    ).filter(col("before").isNull() | ~col("before.price").eqNullSafe(col("price")))
    numbered = with_ordered_columns(
        checkpoint_reliably(versions),
        ROW_KEY,
        order,
        version=row_number(),
        valid_to=next_non_null("valid_from"),
    )
    return numbered.select(
        "tenant_id",
        col("id").alias("product_id"),
        col("version").cast("int"),
        "price",
        "valid_from",
        "valid_to",
    )
