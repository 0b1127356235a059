"""Jobs that audit the store tables and repair integrity errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillbook.audit import coverage, healing, integrity, measures, money, repairs
from tillbook.extract.jobs import (
    load_current_source,
    get_store_databases,
    report_failures,
    write_flag,
)
from tillbook.ingest.deletes import remembering
from tillbook.model import Model
from tillbook.operators.sales import get_sale_row_keys, exclude_sales
from tillbook.schema import REMOVED_ROWS, SOURCE_ROW_KEY, STORE_TABLES, YES
from tillbook.session import checkpoint_reliably, removes_its_stages, stage
from tillbook.sources import store_databases
from tillbook.sources.layouts import BY_STORE
from tillbook.sources.warehouse import Warehouse


@removes_its_stages
def audit(model: Model, output: Warehouse, cap: int = integrity.DEFAULT_CAP) -> None:
    """Write each active store's `audit_status` and its first `cap` `findings` per check."""
    findings = checkpoint_reliably(integrity.findings(model, cap=cap))
    output.write("findings", findings, BY_STORE)
    status = integrity.summarize_findings(model, findings, cap)
    output.write(
        "audit_status", status.select("tenant_id", "status", "reported_findings")
    )


@removes_its_stages
def plan_resends(model: Model, output: Warehouse) -> None:
    """Flag the source rows that would repair a finding, and write `resends` and `beyond_repair`."""
    source = load_current_source(model, output)
    findings = stage(integrity.run_checks(model, repairs.RESENDABLE_CHECKS))
    output.write_all(
        {
            "resends": repairs.build_resend_plan(source, findings),
            "beyond_repair": repairs.beyond_repair(source, findings),
        }
    )
    write_flag(output, source, output.read("resends"), YES)


@removes_its_stages
def request_resends(
    model: Model, output: Warehouse, ids_per_batch: int = store_databases.IDS_PER_BATCH
) -> None:
    """Flag the rows that would repair a finding directly in the store databases.

    The rows are written to `resends`, and the next sync extracts those that pass its cutoff.
    `resend_failures` lists the stores, tables and batches that could not be read or flagged.
    """
    databases = get_store_databases(model)
    findings = stage(integrity.run_checks(model, repairs.RESENDABLE_CHECKS))
    fetched = store_databases.fetch_rows_by_key(
        databases, repairs.get_repair_lookup_keys(findings), ids_per_batch
    )
    resends = output.publish(
        "resends", repairs.build_resend_plan(fetched.rows, findings)
    )
    rows_to_flag = fetched.rows.join(resends, SOURCE_ROW_KEY, "left_semi")
    flag_failures = store_databases.set_flags(databases, rows_to_flag, lit(YES))
    report_failures(output, "resend_failures", fetched.failures, flag_failures)


@removes_its_stages
def purge_cancelled_sales(model: Model, output: Warehouse) -> None:
    """Delete cancelled sales that still have items, plus their lines, and write `purged_sales`.

    The list is derived from the immutable input, so a rerun completes an interrupted purge.
    Tombstones are added to `removed_rows`, so loading an older request cannot restore the rows.
    """
    findings = integrity.run_checks(model, [integrity.DELETED_RESIDUE])
    purged_sales = output.publish(
        "purged_sales", findings.selectExpr("tenant_id", "target_id AS sale_id")
    )
    output.write(
        REMOVED_ROWS, remembering(model, stage(get_sale_row_keys(model, purged_sales)))
    )
    output.write_all(exclude_sales(model, purged_sales), BY_STORE)


@removes_its_stages
def repair(model: Model, output: Warehouse) -> None:
    """Backfill missing rows from the source and apply forced deletes until nothing changes.

    Writes the twelve repaired tables, `repairs` (the added and removed rows), `findings_left` (a
    full audit of the written tables) and `repair_outcomes` (counts per store and check). All
    outputs depend only on the input, so rerunning an interrupted job produces the same tables.
    """
    _run_repair(model, output, lambda _findings: model["source_rows"])


@removes_its_stages
def repair_from_databases(
    model: Model, output: Warehouse, ids_per_batch: int = store_databases.IDS_PER_BATCH
) -> None:
    """Repair the tables like `repair`, querying the store databases for each pass's missing rows.

    The databases are not modified. Any store, table or batch that cannot be read is listed in
    `repair_failures`, and its findings are left for a later run on the written tables.
    """
    databases = get_store_databases(model)
    failures = []

    def fetch_source_rows(findings: DataFrame) -> DataFrame:
        fetched = store_databases.fetch_rows_by_key(
            databases, repairs.get_repair_lookup_keys(findings), ids_per_batch
        )
        failures.append(fetched.failures)
        return fetched.rows

    _run_repair(model, output, fetch_source_rows)
    report_failures(output, "repair_failures", *failures)


def _run_repair(
    model: Model, output: Warehouse, fetch_source: healing.SourceFetcher
) -> None:
    findings = stage(integrity.run_checks(model))
    changes = healing.find_repairs(model, fetch_source, findings)
    repaired_model = changes.applied_to(model)
    output.write_all(
        {
            "repairs": changes.listing(),
            REMOVED_ROWS: remembering(model, changes.removed),
        }
    )
    output.write_all(
        {table: repaired_model.whole(table) for table in STORE_TABLES}, BY_STORE
    )
    written_model = model.with_tables(output.read_all(integrity.AUDITED_TABLES))
    remaining_findings = output.publish(
        "findings_left", integrity.findings(written_model)
    )
    output.write(
        "repair_outcomes", integrity.count_outcomes(model, findings, remaining_findings)
    )


@removes_its_stages
def type_measures(model: Model, output: Warehouse) -> None:
    """Parse measure columns, and write `typed/` tables, `malformed_values` and `measure_profile`."""
    tables = measures.parse_measure_columns(model)
    output_tables = {f"typed/{table}": df for table, df in tables.items()}
    output.write_all(
        {**output_tables, "malformed_values": measures.malformed_values(model)}
    )
    written_tables = {table: output.read(f"typed/{table}") for table in tables}
    output.write("measure_profile", measures.measure_profile(written_tables))


@removes_its_stages
def reconcile(model: Model, output: Warehouse) -> None:
    """Write unbalanced sales, resent payments, gaps in sale ids and high-water marks."""
    output.write_all(
        {
            "unbalanced_sales": money.unbalanced_sales(model),
            "resent_payments": money.resent_payments(model),
            "sale_id_gaps": coverage.sale_id_gaps(model),
            "high_water_marks": coverage.high_water_marks(model),
        }
    )
