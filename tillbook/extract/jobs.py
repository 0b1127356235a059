"""Jobs that extract and sync the stores' source rows.

Jobs that read `source_rows` write their flags to a copy of that table in `output` and resume from
the flags written by earlier jobs, so they can be chained and a rerun sends no duplicates. Jobs that
read `store_databases` operate directly on the store databases.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tillbook.extract import backlog, batches, comparison
from tillbook.extract.absences import find_source_deletes
from tillbook.extract.stored_form import to_stored_rows, upsert_rows, join_server_rows
from tillbook.functions.dates import Period
from tillbook.ingest.deletes import remembering, without_rows
from tillbook.ingest.jobs import waiting_changes
from tillbook.ingest.merge import filter_by_table
from tillbook.ingest.requests import is_upsert
from tillbook.model import Model
from tillbook.operators.frames import (
    split_by_bloom_filter,
    repartition_if_needed,
    union_all,
)
from tillbook.schema import (
    NO,
    REMOVED_ROWS,
    ROW_KEY,
    SALE_TABLES,
    SALES,
    SOURCE_ROW_KEY,
    STORE_TABLES,
    TABLE_ROW_KEY,
    YES,
)
from tillbook.session import removes_its_stages, stage
from tillbook.sources import store_databases
from tillbook.sources.database import Connection, scan_pending
from tillbook.sources.layouts import BY_STORE
from tillbook.sources.outbox import Outbox
from tillbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SOURCE_ROWS = "source_rows"


def load_current_source(model: Model, output: Warehouse) -> DataFrame:
    """Load source rows with previously saved flags applied. Rows edited since keep their own flag."""
    source = model.whole(SOURCE_ROWS)
    return (
        backlog.apply_pending_flags(source, output.read(SOURCE_ROWS))
        if SOURCE_ROWS in output
        else source
    )


def write_flag(
    output: Warehouse, source: DataFrame, rows: DataFrame, flag: str
) -> None:
    """Write all source rows to `output`, setting `pending` to `flag` on those that match `rows`."""
    flags = rows.select(*SOURCE_ROW_KEY, lit(flag).alias("pending"))
    output.write(SOURCE_ROWS, backlog.apply_pending_flags(source, flags))


def get_outbox(output: Warehouse) -> Outbox:
    return Outbox(output.spark, f"{output.folder}/outbox")


def deliver_pending(
    source: DataFrame, stores: DataFrame, outbox: Outbox, cutoff: date, batch_size: int
) -> DataFrame:
    """Write active stores' sendable rows as JSON batches and return the keys in the written files."""
    json_batches = batches.build_batches(
        backlog.sendable_rows(repartition_if_needed(source), cutoff), stores, batch_size
    )
    return batches.get_batched_row_keys(outbox.deliver(json_batches))


@removes_its_stages
def extract(
    model: Model, output: Warehouse, cutoff: date, batch_size: int = backlog.BATCH_SIZE
) -> None:
    """Write pending source rows as JSON batches to the `outbox` folder, then mark them as sent.

    Delivery is at least once: if the job fails between the two steps, the rows stay pending and
    are resent. The merge tolerates these duplicates.
    """
    source = load_current_source(model, output)
    sent_keys = deliver_pending(
        source, model["stores"], get_outbox(output), cutoff, batch_size
    )
    write_flag(output, source, sent_keys, NO)


@removes_its_stages
def maintain_backlog(model: Model, output: Warehouse, cutoff: date) -> None:
    """Expire pending rows dated before the cutoff, then mark rows with a null flag as pending."""
    output.write(
        SOURCE_ROWS,
        backlog.refresh_pending_flags(load_current_source(model, output), cutoff),
    )


@removes_its_stages
def report_backlog(
    model: Model, output: Warehouse, cutoff: date, batch_size: int = backlog.BATCH_SIZE
) -> None:
    """Write a summary of each store's unsent rows to `backlog`."""
    source = load_current_source(model, output)
    output.write("backlog", backlog.summarize_backlog(source, cutoff, batch_size))


@removes_its_stages
def flag_changed_sales(model: Model, output: Warehouse) -> None:
    """Write source sales that differ from the server's to `changed_sales` and mark them pending."""
    source = load_current_source(model, output)
    changed = output.publish(
        "changed_sales", comparison.changed_sales(source, model[SALES])
    )
    write_flag(output, source, changed, YES)


@removes_its_stages
def acknowledge(model: Model, output: Warehouse) -> None:
    """Write `deliveries` and clear the flag on rows whose latest version reached the server."""
    source = load_current_source(model, output)
    changes = waiting_changes(model, is_upsert())
    deliveries = output.publish("deliveries", comparison.deliveries(source, changes))
    write_flag(output, source, deliveries.filter(col("pending") == NO), NO)


def import_database(output: Warehouse, connection: Connection) -> None:
    """Copy pending rows from the source database and record failures in `unreadable_tables`."""
    scan = scan_pending(output.spark, connection)
    failures = output.spark.createDataFrame(
        sorted(scan.failures.items()), "table_name string, error string"
    )
    output.write_all({SOURCE_ROWS: scan.rows, "unreadable_tables": failures})


def _load_synced_model(model: Model, output: Warehouse) -> Model:
    """Return the model overlaid with the tables that earlier syncs wrote to `output`."""
    synced_tables = [
        table for table in (*STORE_TABLES, REMOVED_ROWS) if table in output
    ]
    return model.with_tables(output.read_all(synced_tables))


def get_store_databases(model: Model) -> DataFrame:
    return store_databases.validate_one_database_per_store(model["store_databases"])


def report_failures(output: Warehouse, table: str, *failures: DataFrame) -> None:
    """Write failed store database operations to `table` and log a warning if there are any."""
    if failure_count := output.publish(table, union_all(failures).distinct()).count():
        logger.warning(
            "%d stores, tables or batches failed; see %s", failure_count, table
        )


@removes_its_stages
def maintain_databases(
    model: Model,
    output: Warehouse,
    cutoff: date,
    ids_per_batch: int = store_databases.IDS_PER_BATCH,
) -> None:
    """In each store database, expire pending rows before the cutoff and set null flags to pending.

    Only the keys of those rows are read. New flags are computed once, before any update, so a
    retried task cannot expire a row it has just flagged. `flag_changes` lists the requested updates
    and `maintenance_failures` lists the stores, tables and batches that could not be updated.
    """
    databases = get_store_databases(model)
    fetched = store_databases.fetch_rows(
        databases, store_databases.build_stale_flag_queries(cutoff), ids_per_batch
    )
    stale_rows = fetched.rows.filter(isnull("pending") | backlog.is_pending())
    new_flag = when(isnull("pending"), YES).otherwise(NO)
    flag_columns = col("pending").alias("pending_before"), new_flag.alias("pending")
    output.write(
        "flag_changes", stale_rows.select(*SOURCE_ROW_KEY, "batch", *flag_columns)
    )
    update_failures = store_databases.set_flags(databases, stale_rows, new_flag)
    report_failures(output, "maintenance_failures", fetched.failures, update_failures)


@removes_its_stages
def sync_databases(
    model: Model,
    output: Warehouse,
    cutoff: date,
    ids_per_batch: int = store_databases.IDS_PER_BATCH,
) -> None:
    """Upsert pending rows from each active store's database, then clear their flags at the source.

    The `store_databases` table provides one connection per store. Sales before `cutoff` and their
    lines are not fetched. A failed store, table or batch is recorded in `sync_failures` and stays
    pending without blocking the others. Each run builds on the previous run's tables in `output`.
    After an interruption, unacknowledged rows are resent, which is safe as the upsert is idempotent.
    """
    databases = model.only_active(get_store_databases(model))
    synced_model = _load_synced_model(model, output)
    fetched = store_databases.fetch_rows(
        databases, store_databases.build_pending_queries(cutoff), ids_per_batch
    )
    # Recheck the flag because some databases ignore trailing spaces in string comparisons.
    pending_rows = fetched.rows.filter(backlog.is_pending())
    updates = stage(to_stored_rows(pending_rows))

    changed_tables = {
        row.table_name for row in updates.select("table_name").distinct().collect()
    }
    tables_to_write = (
        table
        for table in STORE_TABLES
        if table in changed_tables or table not in output
    )
    merged_tables = {
        table: upsert_rows(synced_model.whole(table), updates, table)
        for table in tables_to_write
    }
    output.write_all(merged_tables, BY_STORE)
    if changed_tables and REMOVED_ROWS in synced_model:
        output.write(
            REMOVED_ROWS,
            synced_model[REMOVED_ROWS].join(updates, TABLE_ROW_KEY, "left_anti"),
        )

    update_failures = store_databases.clear_flags(databases, pending_rows)
    report_failures(output, "sync_failures", fetched.failures, update_failures)


@removes_its_stages
def verify_sync(model: Model, output: Warehouse) -> None:
    """Write each row's flag in its store database and its state on the server to `sync_state`.

    Inactive stores are included. Read failures are recorded in `unverified`.
    """
    flags = store_databases.fetch_rows(
        get_store_databases(model), store_databases.build_all_flag_queries()
    )
    synced_model = _load_synced_model(model, output)
    sync_state = join_server_rows(
        flags.rows, {table: synced_model[table] for table in STORE_TABLES}
    )
    output.write_all({"sync_state": sync_state, "unverified": flags.failures})


@removes_its_stages
def propagate_deletes(model: Model, output: Warehouse, period: Period) -> None:
    """Delete the sales, items and payments in `period` that no longer exist at the source.

    `source_deletes` lists them with a reason, and the full rows are archived under `removed/`.
    Deletes are computed from the immutable input, so an interrupted job can safely be rerun.
    """
    detected_deletes = find_source_deletes(model, model[SOURCE_ROWS], period)
    deletes = output.publish("source_deletes", detected_deletes)
    archived_tables = {}
    for table in SALE_TABLES:
        reasons = filter_by_table(deletes, table).selectExpr(
            *ROW_KEY, "reason AS _reason"
        )
        candidates, _ = split_by_bloom_filter(
            model.whole(table), reasons.select(*ROW_KEY)
        )
        archived_tables[f"removed/{table}"] = candidates.join(reasons, ROW_KEY)
    output.write_all({**archived_tables, REMOVED_ROWS: remembering(model, deletes)})
    filtered_tables = {
        table: without_rows(model.whole(table), deletes, table) for table in SALE_TABLES
    }
    output.write_all(filtered_tables, BY_STORE)


@removes_its_stages
def follow_database_deletes(
    model: Model,
    output: Warehouse,
    period: Period,
    ids_per_batch: int = store_databases.IDS_PER_BATCH,
) -> None:
    """Run `propagate_deletes` against the keys currently in the store databases.

    A read failure must not be mistaken for a delete, so a table is skipped if any of its batches
    fails or the store's connection fails. These failures are recorded in `unchecked`.
    """
    databases = model.only_active(get_store_databases(model))
    keys = store_databases.fetch_rows(
        databases, store_databases.build_all_flag_queries(SALE_TABLES), ids_per_batch
    )
    propagate_deletes(
        model.with_tables({SOURCE_ROWS: keys.of_whole_tables()}), output, period
    )
    report_failures(output, "unchecked", keys.failures)
