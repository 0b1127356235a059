"""Reconciliation checks for mismatched sale totals and duplicate payments."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillbook.functions.measures import zero_if_null
from tillbook.model import Model
from tillbook.operators.frames import join_summary
from tillbook.operators.sales import CHANGE_METHOD, filter_sales, is_live, typed
from tillbook.schema import ITEMS, PAYMENTS, SALE_KEY, SALES

TOLERANCE = Decimal("0.01")
# Identical payments that arrive within this window are treated as legitimate, not as duplicates.
SAME_DELIVERY_WINDOW = timedelta(hours=1)


def unbalanced_sales(model: Model, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Return live sales whose total differs from their item total or payments net of change."""
    change_methods = (
        model["payment_methods"]
        .filter(col("name") == CHANGE_METHOD)
        .select("tenant_id", col("id").alias("method_id"), lit(True).alias("is_change"))
    )
    signed_amount = when(col("is_change"), -col("amount")).otherwise(col("amount"))
    payment_totals = (
        typed(model[PAYMENTS], PAYMENTS)
        .join(change_methods, ["tenant_id", "method_id"], "left")
        .groupBy(*SALE_KEY)
        .agg(F.sum(signed_amount).alias("net_paid"))
    )
    item_totals = (
        typed(model[ITEMS], ITEMS)
        .groupBy(*SALE_KEY)
        .agg(F.sum("total").alias("item_total"))
    )

    def differs_from_sale_total(column: str) -> Column:
        return F.abs(zero_if_null(column) - zero_if_null("sale_total")) > tolerance

    amount_columns = ("sale_total", "item_total", "net_paid")
    return model.only_active(
        filter_sales(model[SALES], is_live())
        .withColumnRenamed("total", "sale_total")
        .join(item_totals, SALE_KEY, "left")
        .join(payment_totals, SALE_KEY, "left")
        .select(
            *SALE_KEY,
            *(
                zero_if_null(column).cast("double").alias(column)
                for column in amount_columns
            ),
            differs_from_sale_total("item_total").alias("items_differ"),
            differs_from_sale_total("net_paid").alias("payments_differ"),
        )
        .filter("items_differ OR payments_differ")
    )


def resent_payments(
    model: Model, delivery_window: timedelta = SAME_DELIVERY_WINDOW
) -> DataFrame:
    """Return duplicate payments that arrived more than `delivery_window` after the first one.

    Duplicates share a sale, method and amount. Payments are keyed by physical row address, so a
    restored store database resends them under new keys.
    """
    duplicate_key = [*SALE_KEY, "method_id", "amount"]
    payments = typed(model[PAYMENTS], PAYMENTS).dropna(subset=duplicate_key)

    def is_late(timestamp_column: str) -> Column:
        return col(timestamp_column) > col("first.created_at") + lit(delivery_window)

    first_payment = F.min(struct("created_at", "id")).alias("first")
    groups = payments.groupBy(*duplicate_key).agg(
        first_payment, F.max("created_at").alias("last_at")
    )
    duplicate_groups = groups.filter(is_late("last_at"))
    duplicates = join_summary(payments, duplicate_groups, duplicate_key).filter(
        is_late("created_at")
    )
    return model.only_active(duplicates).select(
        "tenant_id",
        col("id").alias("payment_id"),
        "sale_id",
        "amount",
        col("first.id").alias("first_payment_id"),
        "created_at",
    )
