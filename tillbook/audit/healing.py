"""Repair the store tables iteratively until no repairable audit findings remain.

Repairs can cascade: an orphan item requires its sale, the sale its payments, and the payments
their payment method. Audit and repair passes therefore alternate. Only newly added rows can
introduce findings, and an unrepairable finding stays unrepairable, so every audit after the first
checks only the newly added rows. An id is added at most once and never after it has been removed,
so the loop terminates without an iteration limit.
"""

from collections.abc import Callable
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.audit import integrity
from tillbook.audit.repairs import find_repair_rows
from tillbook.extract.stored_form import to_stored_rows, upsert_rows
from tillbook.ingest.deletes import without_rows
from tillbook.model import Model
from tillbook.operators.frames import union_all
from tillbook.operators.sales import get_sale_row_keys
from tillbook.schema import REMOVED_ROWS, TABLE_ROW_KEY
from tillbook.session import run_concurrently, stage

ADDED = "added"
REMOVED = "removed"

# Takes audit findings and returns a superset of the source rows needed to repair them.
SourceFetcher = Callable[[DataFrame], DataFrame]


class Repairs(NamedTuple):
    """Rows to add (in `to_stored_rows` format) and keys to remove, each with its `pass_no`.

    A cancelled sale that is fetched and then removed appears in both.
    """

    added: DataFrame
    removed: DataFrame

    def applied_to(self, model: Model) -> Model:
        """Return `model` with these repairs applied, leaving other rows and columns unchanged."""

        def repair_table(table: str) -> DataFrame:
            stored_df = model.whole(table)
            # Only ids missing from the table are added, so the upsert can skip the stored rows.
            combined_df = stored_df.unionByName(
                upsert_rows(stored_df.limit(0), self.added, table)
            )
            return without_rows(combined_df, self.removed, table)

        return model.with_tables(
            {table: repair_table(table) for table in integrity.AUDITED_TABLES}
        )

    def listing(self) -> DataFrame:
        """Return the table, key, `pass_no` and `change` (added or removed) of every repair."""
        return union_all(
            df.select(*TABLE_ROW_KEY, "pass_no", lit(change).alias("change"))
            for change, df in ((ADDED, self.added), (REMOVED, self.removed))
        )


def find_repairs(
    model: Model, fetch_source: SourceFetcher, findings_df: DataFrame
) -> Repairs:
    """Return all repairs resulting from `findings_df`, the staged output of a full `model` audit.

    Cancelled sales that have items are removed, along with their items and payments. Other missing
    rows are backfilled from `fetch_source`, unless the id is already in its table or was there
    before, either in this run or according to the model's `removed_rows`. All repairs in a pass
    are computed before any is applied.
    """
    seen_key_dfs = [model.row_keys(), model[REMOVED_ROWS]]
    repairs_by_pass = []
    current_model = model
    for pass_no in count(1):
        change_dfs = (
            _find_missing_rows(fetch_source(findings_df), findings_df, seen_key_dfs),
            _find_cancelled_sale_rows(current_model, findings_df),
        )
        staging_tasks = (
            partial(stage, df.withColumn("pass_no", lit(pass_no))) for df in change_dfs
        )
        repairs_by_pass.append(
            pass_repairs := Repairs(*run_concurrently(model.spark, staging_tasks))
        )
        all_repairs = Repairs(*map(union_all, zip(*repairs_by_pass)))
        if pass_repairs.added.isEmpty():
            return all_repairs
        seen_key_dfs.append(pass_repairs.added)
        current_model = all_repairs.applied_to(model)
        new_rows_model = pass_repairs.applied_to(Model.of(model.spark, {}))
        findings_df = stage(integrity.run_checks(current_model, among=new_rows_model))
        if findings_df.isEmpty():
            return all_repairs


def _find_missing_rows(
    source_df: DataFrame, findings_df: DataFrame, seen_key_dfs: list[DataFrame]
) -> DataFrame:
    candidates_df = stage(to_stored_rows(find_repair_rows(source_df, findings_df)))
    seen_keys_df = union_all(df.select(*TABLE_ROW_KEY) for df in seen_key_dfs)
    # Semi-join against the candidate keys first to avoid shuffling the ids of the full tables.
    return candidates_df.join(
        seen_keys_df.join(candidates_df, TABLE_ROW_KEY, "left_semi"),
        TABLE_ROW_KEY,
        "left_anti",
    )


def _find_cancelled_sale_rows(model: Model, findings_df: DataFrame) -> DataFrame:
    cancelled_df = findings_df.filter(col("kind") == integrity.DELETED_RESIDUE.kind)
    return get_sale_row_keys(
        model, cancelled_df.selectExpr("tenant_id", "target_id AS sale_id")
    )
