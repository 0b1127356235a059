"""Predefined audit queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.audit import coverage, integrity, jobs, money, repairs
from tillbook.functions.text import hex_text
from tillbook.running import run_in_scratch_warehouse
from tillbook.schema import SALE_TABLES
from tillbook.sources.catalog import open_model


def audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 50 findings per active store and check."""
    findings = run_in_scratch_warehouse(jobs.audit, spark, folder).read("findings")
    return findings.select(
        "tenant_id", "kind", "subject_id", "action", "target_id", "message"
    )


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active store's integrity status and uncapped finding count per check."""
    model = open_model(spark, folder)
    return integrity.summarize_findings(model, integrity.run_checks(model))


def audit_unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find items whose product is missing from the server."""
    return integrity.findings(open_model(spark, folder), [integrity.UNKNOWN_PRODUCTS])


def audit_unknown_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments whose payment method is missing from the server."""
    return integrity.findings(open_model(spark, folder), [integrity.UNKNOWN_METHODS])


def audit_orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find items whose sale is missing from the server."""
    return integrity.findings(open_model(spark, folder), [integrity.ORPHAN_ITEMS])


def audit_empty_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find live sales that have no items."""
    return integrity.findings(open_model(spark, folder), [integrity.EMPTY_SALES])


def audit_unpaid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find live sales that have no payments."""
    return integrity.findings(open_model(spark, folder), [integrity.UNPAID_SALES])


def audit_deleted_residue(spark: SparkSession, folder: str) -> DataFrame:
    """Find cancelled sales that still have items."""
    return integrity.findings(open_model(spark, folder), [integrity.DELETED_RESIDUE])


def audit_resend_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source rows flagged for resending because they would repair a finding."""
    resends = run_in_scratch_warehouse(jobs.plan_resends, spark, folder).read("resends")
    return resends.withColumn("row_key", hex_text("row_key"))


def audit_and_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Run the repair job and count resolved, new and remaining findings per store and check."""
    return run_in_scratch_warehouse(jobs.repair, spark, folder).read("repair_outcomes")


def purge_cancelled_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Run the purge and summarize removed and kept sales, items and payments per active store."""
    purged_tables = run_in_scratch_warehouse(
        jobs.purge_cancelled_sales, spark, folder
    ).read_all(SALE_TABLES)
    return repairs.summarize_removals(open_model(spark, folder), purged_tables)


def parse_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid, missing and malformed values per store and measure."""
    return run_in_scratch_warehouse(jobs.type_measures, spark, folder).read(
        "measure_profile"
    )


def reconcile_sale_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Find live sales whose total does not match their items or payments."""
    return money.unbalanced_sales(open_model(spark, folder))


def resent_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate payments."""
    return money.resent_payments(open_model(spark, folder))


def high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum key on the server for each of the twelve tables, per active store."""
    return coverage.high_water_marks(open_model(spark, folder))


def sale_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of sale ids that are missing from the server."""
    return coverage.sale_id_gaps(open_model(spark, folder))
