"""Run a job that reads tables from one or more folders and writes results to an output folder."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tillbook.audit import jobs as audit
from tillbook.directory import jobs as directory
from tillbook.extract import jobs as extract
from tillbook.functions.dates import Period
from tillbook.ingest import jobs as ingest
from tillbook.insights import jobs as insights
from tillbook.model import MissingTableError
from tillbook.plans import jobs as plans
from tillbook.reports import jobs as reports
from tillbook.reports.rankings import KNOWN_TYPES
from tillbook.running import discover_queries
from tillbook.schema import STORE_TABLES
from tillbook.session import build_session, removes_its_stages
from tillbook.sources.catalog import open_model
from tillbook.sources.database import Connection
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import jobs as streaming
from tillbook.streaming.feed import Feed


@removes_its_stages
def run_query(output: Warehouse, query: str, folder: str) -> None:
    """Run a predefined query and write the result to a table of the same name."""
    output.write(query, discover_queries()[query](output.spark, folder))


JOBS: dict[str, Callable[..., None]] = {
    "import-database": extract.import_database,
    "sync-databases": extract.sync_databases,
    "verify-sync": extract.verify_sync,
    "maintain-databases": extract.maintain_databases,
    "follow-database-deletes": extract.follow_database_deletes,
    "propagate-deletes": extract.propagate_deletes,
    "maintain-backlog": extract.maintain_backlog,
    "report-backlog": extract.report_backlog,
    "flag-changed-sales": extract.flag_changed_sales,
    "extract": extract.extract,
    "acknowledge": extract.acknowledge,
    "answer-requests": ingest.answer_requests,
    "load": ingest.load,
    "load-table": ingest.load_table,
    "widen-tables": ingest.widen_tables,
    "delete-sales": ingest.delete_sales,
    "price-history": ingest.record_price_history,
    "change-feed": ingest.publish_change_feed,
    "audit": audit.audit,
    "repair": audit.repair,
    "repair-from-databases": audit.repair_from_databases,
    "plan-resends": audit.plan_resends,
    "request-resends": audit.request_resends,
    "purge-cancelled-sales": audit.purge_cancelled_sales,
    "type-measures": audit.type_measures,
    "reconcile": audit.reconcile,
    "kpis": reports.publish_kpis,
    "period-kpis": reports.publish_period_kpis,
    "rankings": reports.publish_rankings,
    "answer-dashboard-calls": reports.answer_dashboard_calls,
    "answer-report-calls": reports.answer_report_calls,
    "typed-sales": reports.publish_typed_sales,
    "sold-items": reports.publish_sold_items,
    "analyst-tables": reports.publish_analyst_tables,
    "historic-costs": reports.publish_historic_costs,
    "replay-directory": directory.replay,
    "register-stores": directory.register_stores,
    "set-store-status": directory.set_store_status,
    "register-users": directory.register_users,
    "link-users": directory.link_users,
    "unlink-users": directory.unlink_users,
    "directory-listings": directory.publish_listings,
    "answer-logins": directory.answer_logins,
    "sync-and-report": plans.sync_and_report,
    "restate-days": plans.restate_days,
    "preview-load": plans.preview_load,
    "replay-server": plans.replay_server,
    "stream-load": streaming.load,
    "stream-daily-revenue": streaming.track_daily_revenue,
    "stream-top-products": streaming.track_top_products,
    "stream-incomplete-sales": streaming.watch_incomplete_sales,
    "stream-sync-activity": streaming.watch_sync_activity,
    "stream-agent-sessions": streaming.watch_agent_sessions,
    "compact-logs": streaming.compact_logs,
    "estimates": insights.publish_estimates,
    "profile-customers": insights.profile_customers,
    "retention": insights.publish_retention,
    "merge-customers": insights.merge_customers,
    "complete-catalogue": insights.complete_catalogue,
    "combine-owners": insights.combine_owners,
    "outlook": insights.publish_outlook,
    "query": run_query,
}


def positive_number(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "required": True}
_FOLDER_OPTION = {"metavar": "FOLDER", "required": True}

# Maps each job parameter name to the command-line options that supply its value.
_OPTIONS = {
    "model": {
        "--tables": {
            **_FOLDER_OPTION,
            "nargs": "+",
            "help": "the first folder that has a table wins",
        },
        "--requests": {
            "metavar": "FOLDER",
            "help": "request logs, if not among the tables",
        },
    },
    "output": {
        "--output": {**_FOLDER_OPTION, "help": "where the job writes its tables"}
    },
    "period": {
        "--start": {**_DATE_OPTION, "help": "first day of the period"},
        "--end": {**_DATE_OPTION, "help": "last day of the period"},
    },
    "feed": {
        "--inbox": {
            **_FOLDER_OPTION,
            "help": "where Parquet files of sync requests arrive",
        },
        "--progress": {
            **_FOLDER_OPTION,
            "help": "where this job remembers how far it got",
        },
        "--files-per-increment": {
            "type": positive_number,
            "help": "default: all that have arrived",
        },
        "--interval": {"help": "such as '1 minute'; default: stop once caught up"},
    },
    "connection": {
        "--url": {"required": True, "help": "JDBC URL of the source database"},
        "--properties": {
            "type": Path,
            "help": "JSON file of JDBC properties, such as the login",
        },
    },
    "query": {"query": {"choices": list(discover_queries()), "metavar": "QUERY"}},
    "folder": {
        "folder": {"metavar": "FOLDER", "help": "the folder of tables to run it on"}
    },
    "cutoff": {
        "--cutoff": {**_DATE_OPTION, "help": "sales before this day are not sent"}
    },
    "today": {"--today": {**_DATE_OPTION, "help": "the day that counts as today"}},
    "table": {"--table": {"required": True, "choices": STORE_TABLES}},
    "whole_rows": {
        "--whole-rows": {"action": "store_true", "help": "absent fields become null"}
    },
    "batch_size": {
        "--batch-size": {"type": positive_number, "help": "records per batch"}
    },
    "ids_per_batch": {
        "--ids-per-batch": {
            "type": positive_number,
            "help": "ids read and acknowledged together",
        }
    },
    "cap": {"--cap": {"type": positive_number, "help": "findings per store and check"}},
    "limit": {"--limit": {"type": positive_number, "help": "rows per ranking"}},
    "types": {"--types": {"nargs": "+", "choices": KNOWN_TYPES}},
    "stores": {
        "--stores": {"nargs": "+", "metavar": "TENANT_ID", "help": "rewrite only these"}
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in inspect.signature(job).parameters.values():
            default = (
                None if parameter.default is parameter.empty else parameter.default
            )
            for flag, settings in _OPTIONS[parameter.name].items():
                subparser.add_argument(flag, default=default, **settings)
    return parser


def _resolve_argument(
    name: str, args: argparse.Namespace, spark: SparkSession
) -> object:
    match name:
        case "model":
            return open_model(spark, *filter(None, [args.requests, *args.tables]))
        case "output":
            return Warehouse(spark, args.output)
        case "period":
            return Period(args.start, args.end)
        case "feed":
            return Feed(
                spark,
                args.inbox,
                args.progress,
                args.files_per_increment,
                args.interval,
            )
        case "connection":
            properties = (
                json.loads(args.properties.read_text()) if args.properties else {}
            )
            return Connection(args.url, properties)
        case _:
            return getattr(args, name)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.output.rstrip("/") in (
        folder.rstrip("/") for folder in getattr(args, "tables", [])
    ):
        parser.error(
            "--output must not be among --tables, or a rerun would read its own results"
        )
    if "start" in args and args.start > args.end:
        parser.error("--start must not be after --end")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(f"tillbook {args.job}")
    job = JOBS[args.job]
    try:
        job(
            *(
                _resolve_argument(name, args, spark)
                for name in inspect.signature(job).parameters
            )
        )
    except (FileNotFoundError, MissingTableError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
