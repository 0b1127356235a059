"""End-to-end jobs that chain several pipeline stages."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.audit import integrity
from tillbook.audit.jobs import audit
from tillbook.directory import changes as directory
from tillbook.directory import requests as admin
from tillbook.directory import timeline
from tillbook.extract.backlog import BATCH_SIZE
from tillbook.extract.jobs import (
    load_current_source,
    deliver_pending,
    get_outbox,
    write_flag,
)
from tillbook.functions.dates import Period
from tillbook.ingest.jobs import load, load_screened, waiting_changes
from tillbook.ingest.merge import apply_changes, get_sale_versions
from tillbook.ingest.requests import (
    affects_tables,
    parse_requests,
    with_validation_status,
    drop_accepted_bodies,
)
from tillbook.model import Model
from tillbook.operators.frames import semi_join, repartition_if_needed
from tillbook.plans.inventory import request_tally, table_inventory
from tillbook.reports.daily import (
    COUNTED_FIELDS,
    DAILY_TOTALS,
    diff_daily_totals,
    daily_totals,
)
from tillbook.reports.kpis import store_kpis
from tillbook.schema import NO, ROW_KEY, SALE_TABLES, SALES, STORE_TABLES
from tillbook.session import run_concurrently, removes_its_stages, stage
from tillbook.sources.warehouse import Warehouse


@removes_its_stages
def sync_and_report(
    model: Model,
    output: Warehouse,
    cutoff: date,
    period: Period,
    batch_size: int = BATCH_SIZE,
) -> None:
    """Extract pending source rows, load them, audit the merged tables and write their `kpis`.

    Flags are cleared only after the rows are merged. The load always applies the entire outbox to
    the input tables, so the job is idempotent regardless of where a previous run stopped.
    """
    source = load_current_source(model, output)
    outbox = get_outbox(output)
    delivered = deliver_pending(source, model["stores"], outbox, cutoff, batch_size)
    load(model.with_tables({"sync_batches": outbox.delivered()}), output)
    # Opening a table lists every store's folder, so read only the audited tables; they cover the KPIs.
    merged_model = model.with_tables(output.read_all(integrity.AUDITED_TABLES))
    run_concurrently(
        model.spark,
        [
            partial(write_flag, output, source, delivered, NO),
            partial(audit, merged_model, output),
            partial(output.write, "kpis", store_kpis(merged_model, period)),
        ],
    )


@removes_its_stages
def restate_days(model: Model, output: Warehouse, today: date) -> None:
    """Write `daily_totals`, apply pending requests incrementally, and write `restated_days`.

    A day is restated if its totals change and it was already reported (on or before `today`).
    """
    reported_totals = output.publish(DAILY_TOTALS, daily_totals(model, model[SALES]))
    changes = waiting_changes(model, affects_tables(SALES))
    affected_sales = semi_join(model[SALES], changes, ROW_KEY)
    versions = get_sale_versions(
        affected_sales, changes.limit(0), changes, COUNTED_FIELDS
    )
    revised_totals = output.publish(
        DAILY_TOTALS, daily_totals(model, versions, onto=reported_totals)
    )
    changed_days = diff_daily_totals(reported_totals, revised_totals)
    output.write("restated_days", changed_days.filter(col("sale_date") <= today))


def preview_load(model: Model, output: Warehouse) -> None:
    """Write `load_preview`: sale integrity issues that pending requests would fix or introduce."""
    changes = waiting_changes(model, affects_tables(*SALE_TABLES))

    def merge_and_stage(table: str) -> DataFrame:
        # The checks read each table several times, but need only the key and one other column.
        checked_col = "deleted" if table == SALES else "sale_id"
        return stage(
            apply_changes(model[table], changes, table).select(*ROW_KEY, checked_col)
        )

    merged_tables = run_concurrently(
        model.spark, (partial(merge_and_stage, table) for table in SALE_TABLES)
    )
    merged_model = model.with_tables(dict(zip(SALE_TABLES, merged_tables)))
    output.write(
        "load_preview",
        integrity.compare_findings(model, merged_model, integrity.SALE_CHECKS),
    )


@removes_its_stages
def replay_server(model: Model, output: Warehouse) -> None:
    """Replay both request logs, loading a sync request only if its store was active at the time.

    Writes all outputs of `load`, the final `stores` and their `status_changes`, the admin
    `invalid_requests`, and an `inventory` of the written tables. A rejected request stays rejected
    even if its store is activated later. The job is idempotent.
    """
    valid_admin_requests = stage(admin.valid_requests(model["admin_requests"]))

    def replay_directory() -> None:
        stores = directory.register_stores(
            model.whole("stores"), model["user_stores"], valid_admin_requests
        )
        stores = directory.switch_stores(
            stores, directory.status_switches(stores, valid_admin_requests)
        )
        output.write("stores", stores.select(*model.whole("stores").columns))
        output.write(
            "invalid_requests", admin.invalid_requests(model["admin_requests"])
        )

    def replay_loads() -> None:
        status_changes = output.publish(
            "status_changes",
            timeline.status_changes(model["stores"], valid_admin_requests),
        )
        batches_with_status = timeline.with_sender_status(
            repartition_if_needed(model["sync_batches"]),
            model["stores"],
            status_changes,
        )
        requests = stage(
            drop_accepted_bodies(
                with_validation_status(parse_requests(batches_with_status))
            ),
            "target",
        )
        load_screened(model, output, requests)
        output.write("request_tally", request_tally(requests))

    run_concurrently(model.spark, [replay_loads, replay_directory])
    stores, request_counts = output.read_all(["stores", "request_tally"]).values()
    output.write(
        "inventory",
        table_inventory(stores, output.read_all(STORE_TABLES), request_counts),
    )
