"""Six referential integrity checks on a store's tables, each with a repair action.

Checks cover all dates and ignore the `normal` flag. A null foreign key never matches a row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    bool_or,
    col,
    count_if,
    format_string,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from tillbook.functions.columns import case_lookup, explode_literals
from tillbook.model import Model
from tillbook.operators.frames import semi_join, union_all
from tillbook.operators.ordering import top_k
from tillbook.operators.sales import is_cancelled, is_live
from tillbook.schema import ITEMS, PAYMENTS, PRODUCTS, SALES

DEFAULT_CAP = 50

# Status codes that the agents expect.
STATUS_OK = "ok"
STATUS_INTEGRITY_ERROR = "erro_integridade"

_TARGET_KEY = ["tenant_id", "target_id"]


@dataclass(frozen=True)
class Check:
    """An integrity check, with its finding kind, repair action and message template."""

    name: str
    kind: str
    action: str
    message: str


@dataclass(frozen=True)
class ForeignKeyCheck(Check):
    """Finds rows of `table` whose foreign key `column` has no match in `parent`."""

    table: str
    column: str
    parent: str


@dataclass(frozen=True)
class SaleCheck(Check):
    """Finds sales that match `rule` and have or lack rows in `table`, according to `has_lines`."""

    rule: Callable[[], Column]
    table: str
    has_lines: bool


# Kinds and actions are codes that the agents expect. In message templates, %1$s is `subject_id`
# and %2$s is `target_id`.
UNKNOWN_PRODUCTS = ForeignKeyCheck(
    "unknown_products",
    "PRODUTO_INEXISTENTE",
    "REENVIAR_PRODUTO",
    "Item %1$s sells product %2$s, which the server does not have",
    ITEMS,
    "product_id",
    parent=PRODUCTS,
)
UNKNOWN_METHODS = ForeignKeyCheck(
    "unknown_methods",
    "PAGAMENTO_INVALIDO",
    "REENVIAR_FORMAPAG",
    "Payment %1$s uses method %2$s, which the server does not have",
    PAYMENTS,
    "method_id",
    parent="payment_methods",
)
ORPHAN_ITEMS = ForeignKeyCheck(
    "orphan_items",
    "ITEM_SEM_VENDA",
    "CHECK_VENDA_ELIMINADA",
    "Item %1$s belongs to sale %2$s, which the server does not have",
    ITEMS,
    "sale_id",
    parent=SALES,
)
EMPTY_SALES = SaleCheck(
    "empty_sales",
    "VENDA_SEM_ITENS",
    "REENVIAR_ITENS_VENDA",
    "Sale %1$s has no items",
    is_live,
    ITEMS,
    has_lines=False,
)
UNPAID_SALES = SaleCheck(
    "unpaid_sales",
    "VENDA_SEM_PAGAMENTO",
    "REENVIAR_PAGTOS_VENDA",
    "Sale %1$s has no payments",
    is_live,
    PAYMENTS,
    has_lines=False,
)
DELETED_RESIDUE = SaleCheck(
    "deleted_residue",
    "LIXO_VENDA_ELIMINADA",
    "FORCAR_DELECAO",
    "Sale %1$s is cancelled but still has items",
    is_cancelled,
    ITEMS,
    has_lines=True,
)

SALE_CHECKS = (ORPHAN_ITEMS, EMPTY_SALES, UNPAID_SALES, DELETED_RESIDUE)
CHECKS = (UNKNOWN_PRODUCTS, UNKNOWN_METHODS, *SALE_CHECKS)
AUDITED_TABLES = (SALES, ITEMS, PAYMENTS, PRODUCTS, "payment_methods")


def _select_references(df: DataFrame, column: str, *extra_columns: str) -> DataFrame:
    return df.selectExpr(
        "tenant_id", "id AS subject_id", f"{column} AS target_id", *extra_columns
    )


def _check_code_columns(check: Check) -> list[Column]:
    return [lit(check.kind).alias("kind"), lit(check.action).alias("action")]


def _find_orphan_rows(
    model: Model, check: ForeignKeyCheck, among: Model | None
) -> DataFrame:
    child_rows = _select_references((among or model)[check.table], check.column)
    parent_keys = _select_references(model[check.parent], "id").select(*_TARGET_KEY)
    if among:
        parent_keys = semi_join(parent_keys, child_rows, _TARGET_KEY)
    return child_rows.join(parent_keys, _TARGET_KEY, "left_anti").select(
        "*", *_check_code_columns(check)
    )


def _find_invalid_sales(
    model: Model, checks: Sequence[SaleCheck], among: Model | None
) -> DataFrame:
    """Run all `checks` in a single pass over the sales and each child table."""
    sales = audited_sales = _select_references((among or model)[SALES], "id", "deleted")
    for table in dict.fromkeys(check.table for check in checks):
        lines = _select_references(model[table], "sale_id").select(*_TARGET_KEY)
        # Deduplicate to one row per sale first: Spark cannot split a skewed key on this join side.
        sale_keys = (
            semi_join(lines, audited_sales, _TARGET_KEY) if among else lines
        ).distinct()
        sales = sales.join(sale_keys.withColumn(table, lit(True)), _TARGET_KEY, "left")

    def build_finding(check: SaleCheck) -> Column:
        is_invalid = check.rule() & (isnotnull(check.table) == check.has_lines)
        return when(is_invalid, struct(*_check_code_columns(check)))

    finding_columns = inline(array_compact(array(*map(build_finding, checks))))
    return sales.select(*_TARGET_KEY, "subject_id", finding_columns)


def run_checks(
    model: Model, checks: Sequence[Check] = CHECKS, among: Model | None = None
) -> DataFrame:
    """Run `checks` on active stores and return one row per finding.

    `subject_id` identifies the invalid row, and `target_id` the target of the repair action.

    Pass a small subset of the model's rows as `among` to audit only those. Related tables are then
    filtered to the matching rows before any shuffle.
    """
    results = [
        _find_orphan_rows(model, check, among)
        for check in checks
        if isinstance(check, ForeignKeyCheck)
    ]
    if sale_checks := [check for check in checks if isinstance(check, SaleCheck)]:
        results.append(_find_invalid_sales(model, sale_checks, among))
    return model.only_active(union_all(results))


def with_finding_messages(findings_df: DataFrame) -> DataFrame:
    """Add a human-readable `message` column to the output of `run_checks`."""
    messages = {
        check.kind: format_string(check.message, "subject_id", "target_id")
        for check in CHECKS
    }
    message = case_lookup("kind", messages).alias("message")
    return findings_df.select(
        "tenant_id", "subject_id", "kind", "action", "target_id", message
    )


def findings(
    model: Model, checks: Sequence[Check] = CHECKS, cap: int | None = None
) -> DataFrame:
    """Return findings with messages, optionally limited to the first `cap` per store and check."""
    findings_df = run_checks(model, checks)
    if cap is not None:
        order_by = [asc_nulls_last("target_id"), "subject_id"]
        findings_df = top_k(findings_df, ["tenant_id", "kind"], order_by, cap)
    return with_finding_messages(findings_df)


def summarize_findings(
    model: Model, findings_df: DataFrame, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Return each active store's status and its per-check, total and capped finding counts."""
    check_names = [check.name for check in CHECKS]
    counts = findings_df.groupBy("tenant_id").agg(
        *(count_if(col("kind") == check.kind).alias(check.name) for check in CHECKS)
    )
    total = sum(col(name) for name in check_names)
    return (
        model.active_stores()
        .join(counts, "tenant_id", "left")
        .fillna(0, check_names)
        .select(
            "tenant_id",
            when(total == 0, STATUS_OK)
            .otherwise(STATUS_INTEGRITY_ERROR)
            .alias("status"),
            *check_names,
            total.alias("total_findings"),
            sum(least(name, lit(cap)) for name in check_names).alias(
                "reported_findings"
            ),
        )
    )


def compare_findings(
    before: Model, after: Model, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Count the `healed`, `introduced` and `remaining` findings per active store and kind."""
    return count_outcomes(
        before, run_checks(before, checks), run_checks(after, checks), checks
    )


def count_outcomes(
    model: Model, before: DataFrame, after: DataFrame, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return the same counts as `compare_findings`, from two precomputed sets of findings."""
    group_key = ["tenant_id", "kind"]
    outcome_columns = ["healed", "introduced", "remaining"]
    tagged_findings = union_all(
        findings_df.withColumn("is_after", lit(is_after))
        for findings_df, is_after in ((before, False), (after, True))
    )
    in_before = col("was")
    in_after = col("still_is")
    counts = (
        tagged_findings.groupBy(*group_key, "subject_id")
        .agg(
            bool_or(~col("is_after")).alias("was"),
            bool_or("is_after").alias("still_is"),
        )
        .groupBy(*group_key)
        .agg(count_if(~in_after), count_if(~in_before), count_if(in_before & in_after))
        .toDF(*group_key, *outcome_columns)
    )
    all_groups = model.active_stores().withColumn(
        "kind", explode_literals(check.kind for check in checks)
    )
    return all_groups.join(counts, group_key, "left").fillna(0, outcome_columns)
