"""Select the source rows to resend for audit findings, and summarize purge results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, lit, when

from tillbook.audit import integrity
from tillbook.extract.cleaning import source_key
from tillbook.functions.columns import case_lookup, explode_literals
from tillbook.functions.measures import measure, zero_if_null
from tillbook.model import Model
from tillbook.operators.frames import join_summary, semi_join, union_all
from tillbook.schema import ITEMS, MEASURES, PAYMENTS, PRODUCTS, SALES, SOURCE_ROW_KEY

# Maps each check that a resend can repair to its source table and the column matching `target_id`.
_RESEND_TARGETS = {
    integrity.UNKNOWN_PRODUCTS: (PRODUCTS, "id"),
    integrity.UNKNOWN_METHODS: ("payment_methods", "id"),
    integrity.ORPHAN_ITEMS: (SALES, "id"),
    integrity.EMPTY_SALES: (ITEMS, "sale_id"),
    integrity.UNPAID_SALES: (PAYMENTS, "sale_id"),
}
RESENDABLE_CHECKS = tuple(_RESEND_TARGETS)

_REPAIR_KEY = ["tenant_id", "action", "target_id"]


def _get_resend_candidates(source: DataFrame) -> DataFrame:
    """Return resendable source row keys with the `action` and `target_id` to join findings on."""
    action_by_table = {
        table: lit(check.action) for check, (table, _) in _RESEND_TARGETS.items()
    }
    return source.filter(col("table_name").isin(*action_by_table)).select(
        *SOURCE_ROW_KEY,
        case_lookup("table_name", action_by_table).alias("action"),
        case_lookup("table_name", dict(_RESEND_TARGETS.values()))
        .cast("string")
        .alias("target_id"),
        col("pending").alias("pending_before"),
    )


def build_resend_plan(source: DataFrame, findings: DataFrame) -> DataFrame:
    """Return one row for each source row that would repair at least one of `findings`."""
    rows_to_resend = semi_join(_get_resend_candidates(source), findings, _REPAIR_KEY)
    return rows_to_resend.select(*SOURCE_ROW_KEY, "action", "pending_before")


def find_repair_rows(source: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the full source rows needed to repair `findings`.

    Items and payments are matched on `sale_id`, and all other rows on their own key.
    """
    action_by_table = {
        table: lit(check.action) for check, (table, _) in _RESEND_TARGETS.items()
    }
    is_sale_line = col("table_name").isin(ITEMS, PAYMENTS)
    target_id = when(is_sale_line, col("sale_id").cast("string")).otherwise(
        source_key()
    )
    candidates = source.filter(col("table_name").isin(*action_by_table)).withColumns(
        {"action": case_lookup("table_name", action_by_table), "target_id": target_id}
    )
    return semi_join(candidates, findings, _REPAIR_KEY).select(*source.columns)


def get_repair_lookup_keys(findings: DataFrame) -> DataFrame:
    """Return the keys to fetch from the store databases as input for `find_repair_rows`.

    Rows with a null id are keyed by physical row address, so those few rows are always requested.
    """
    table_by_action = {
        check.action: lit(table) for check, (table, _) in _RESEND_TARGETS.items()
    }
    keys = array(col("target_id").try_cast("bigint"), lit(None))
    return (
        findings.filter(col("action").isin(*table_by_action) & isnotnull("target_id"))
        .withColumn("table_name", case_lookup("action", table_by_action))
        .select("tenant_id", "table_name", explode(keys).alias("key"))
        .filter(isnotnull("key") | ~col("table_name").isin(ITEMS, PAYMENTS))
    )


def beyond_repair(source: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the findings that cannot be repaired because the source has no matching row."""
    candidate_keys = _get_resend_candidates(source).select(*_REPAIR_KEY).distinct()
    return integrity.with_finding_messages(
        join_summary(findings, candidate_keys, _REPAIR_KEY, "left_anti")
    )


def summarize_removals(before: Model, after: Mapping[str, DataFrame]) -> DataFrame:
    """Count removed and kept rows and sum kept amounts, per active store and table in `after`."""
    join_key = ["tenant_id", "table_name"]

    def summarize_table(table: str) -> DataFrame:
        total_amount = F.sum(measure(MEASURES[table][0])).alias("money")
        after_stats = (
            after[table]
            .groupBy("tenant_id")
            .agg(count("*").alias("kept"), total_amount)
        )
        before_stats = before[table].groupBy("tenant_id").agg(count("*").alias("found"))
        return before_stats.join(after_stats, "tenant_id", "left").withColumn(
            "table_name", lit(table)
        )

    return (
        before.active_stores()
        .withColumn("table_name", explode_literals(after))
        .join(union_all(map(summarize_table, after)), join_key, "left")
        .select(
            *join_key,
            (zero_if_null("found") - zero_if_null("kept")).alias("removed_rows"),
            zero_if_null("kept").alias("kept_rows"),
            zero_if_null("money").cast("double").alias("kept_sum"),
        )
    )
