"""Read per-store databases and update their pending flags from Spark tasks.

Spark's JDBC source takes one connection per scan and cannot update rows. Instead, connection
details live in the `store_databases` table, and tasks connect through any DB-API driver. A hundred
thousand stores therefore take the same three passes as one: plan, read and acknowledge the batches.

A batch holds the matching rows of one store and table within one id range. A large store's batches
are distributed across tasks, and each succeeds or fails atomically without blocking the others.
Databases should index ID and SALE_ID to avoid a full table scan per batch. A single-writer database
needs a `timeout` option long enough for concurrent tasks to acquire the write lock.
"""

import importlib
import sys
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import closing, suppress
from datetime import date
from functools import partial
from itertools import dropwhile, groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.functions.columns import explode_literals
from tillbook.operators.frames import union_all
from tillbook.schema import (
    COLUMNS,
    NO,
    PAYMENTS,
    SALE_CHILDREN,
    SALES,
    STORE_TABLES,
    YES,
)
from tillbook.session import small_tasks, stage
from tillbook.sources.database import source_columns

# Pickle this module by value so executors need only the database driver, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IDS_PER_BATCH = 50_000
BATCH_KEY = ["tenant_id", "table_name", "batch"]

_FETCH_SIZE = 5_000
_ROWS_PER_TASK = 200_000
# Some databases reject IN lists longer than this.
_KEYS_PER_QUERY = 1_000
_OUTCOME_COLUMNS = {
    "tenant_id": "string",
    "table_name": "string",
    "batch": "int",
    "failed_to": "string",
    "error": "string",
}
# Placeholders for three positional parameters in each DB-API paramstyle.
_PLACEHOLDERS = {
    "qmark": ("?", "?", "?"),
    "numeric": (":1", ":2", ":3"),
    "named": (":1", ":2", ":3"),
    "format": ("%s", "%s", "%s"),
    "pyformat": ("%s", "%s", "%s"),
}


class TableQuery(NamedTuple):
    """A query on one table: `columns` maps output to source names, and `condition` filters rows."""

    columns: Mapping[str, str]
    condition: str


class FetchResult(NamedTuple):
    """Rows from all fully read batches, and failures for the remaining batches.

    Rows have the `source_rows` schema plus `batch` and `version`, the last-modified time reported
    by the database. A failure has the store, table, batch, operation (`failed_to`) and `error`.
    A null table or batch means the failure applies to all of them.
    """

    rows: DataFrame
    failures: DataFrame

    def of_whole_tables(self) -> DataFrame:
        """Return rows of fully read tables. Only for these is a missing row known to be absent."""
        failed = self.failures.selectExpr(
            "tenant_id AS _store", "table_name AS _table"
        ).distinct()
        join_condition = expr(
            "tenant_id = _store AND (_table IS NULL OR table_name = _table)"
        )
        return self.rows.join(failed, join_condition, "left_anti")


class _DatabaseConnection(NamedTuple):
    connection: Any
    placeholders: tuple[str, str, str]


_BatchHandler = Callable[
    [_DatabaseConnection, str, Iterator[dict]], Iterator[Mapping[str, list]]
]


def validate_one_database_per_store(databases: DataFrame) -> DataFrame:
    """Return `databases` unchanged, or raise ValueError if a store has more than one."""
    if duplicate := databases.groupBy("tenant_id").count().where("count > 1").first():
        raise ValueError(f"The store {duplicate.tenant_id} has more than one database")
    return databases


def build_pending_queries(cutoff: date) -> dict[str, TableQuery]:
    """Build queries for pending rows, limiting sales and their child rows to `cutoff` onward."""
    is_pending = f"PENDING = '{YES}'"
    is_recent = f"SALE_TS >= '{cutoff.isoformat()}'"
    conditions = {SALES: f"{is_pending} AND {is_recent}"}
    conditions |= {
        child: f"{is_pending} AND {_sale_exists_since_sql(child, cutoff)}"
        for child in SALE_CHILDREN
    }
    return {
        name: TableQuery(_get_column_mapping(name), conditions.get(name, is_pending))
        for name in STORE_TABLES
    }


def build_stale_flag_queries(cutoff: date) -> dict[str, TableQuery]:
    """Build queries for the keys of rows with a null flag and pending rows excluded by `cutoff`.

    The cutoff excludes earlier sales, and items and payments with no parent sale on or after it.
    """
    excluded = {SALES: f"SALE_TS < '{cutoff.isoformat()}'"}
    excluded |= {
        child: f"NOT {_sale_exists_since_sql(child, cutoff)}" for child in SALE_CHILDREN
    }
    columns = {"row_key": "ROW_KEY", "pending": "PENDING", "version": "CHANGED_AT"}

    def build_stale_condition(table: str) -> str:
        return f"(PENDING IS NULL OR PENDING = '{YES}' AND ({excluded.get(table, '1 = 0')}))"

    return {
        table: TableQuery(columns, build_stale_condition(table))
        for table in STORE_TABLES
    }


def build_all_flag_queries(
    tables: Collection[str] = STORE_TABLES,
) -> dict[str, TableQuery]:
    """Build queries for the keys and pending flag of every row in `tables`."""
    columns = {name: name.upper() for name in ("row_key", "id", "pending")}
    return dict.fromkeys(tables, TableQuery(columns, "1 = 1"))


def fetch_rows(
    databases: DataFrame,
    wanted: Mapping[str, TableQuery],
    ids_per_batch: int = IDS_PER_BATCH,
) -> FetchResult:
    """Eagerly run the per-table queries in `wanted` on all `databases`, pushing down filters."""
    tables = databases.select(
        "tenant_id",
        explode_literals(wanted).alias("table_name"),
        lit(None).cast("int").alias("batch"),
    )
    plan_columns = {"low": "bigint", "high": "bigint", "size": "bigint"}
    plan_results = _run_batches(
        databases,
        tables,
        "list",
        partial(_plan_batches, wanted, ids_per_batch),
        plan_columns,
    )
    batches = _filter_successes(plan_results)
    row_count = batches.agg(F.sum("size")).first()[0] or 0
    return _fetch_batches(
        databases,
        batches,
        row_count,
        partial(_read_id_range, wanted),
        _filter_failures(plan_results),
    )


def fetch_rows_by_key(
    databases: DataFrame, keys: DataFrame, ids_per_batch: int = IDS_PER_BATCH
) -> FetchResult:
    """Eagerly fetch the rows matching `keys` (tenant_id, table_name, key), regardless of flag.

    The key is the sale id for items and payments, and the row id otherwise. A null key matches rows
    without one. Keys are pushed down to the databases, so only matching rows are transferred. A
    sale's lines share a batch, so they are fetched together or not at all.
    """
    batch_expr = f"coalesce(int(pmod(key DIV {ids_per_batch:d}, {2**31})), -1) AS batch"
    batched_keys = keys.selectExpr(
        "tenant_id", "table_name", batch_expr, "key"
    ).distinct()
    return _fetch_batches(databases, batched_keys, batched_keys.count(), _read_by_key)


def set_flags(
    databases: DataFrame, rows: DataFrame, flag: Column, purpose: str = "flag"
) -> DataFrame:
    """Set `flag` on the fetched `rows`, in one transaction per batch, and return the failures.

    Rows modified since they were read keep their flag. The update is idempotent,
    so Spark can safely retry any task.
    """
    updates = rows.select(*BATCH_KEY, flag.alias("flag"), "row_key", "version")
    return _filter_failures(
        _run_batches(databases, updates, purpose, _update_flags, {}, updates.count())
    ).distinct()


def clear_flags(databases: DataFrame, rows: DataFrame) -> DataFrame:
    """Mark the fetched `rows` as sent using `set_flags`, and return the failures."""
    return set_flags(databases, rows, lit(NO), "acknowledge")


def _sale_exists_since_sql(table: str, cutoff: date) -> str:
    """Build a correlated EXISTS on the parent sale, to avoid listing all recent sales per batch."""
    condition = (
        f"SALE.ID = {table.upper()}.SALE_ID AND SALE.SALE_TS >= '{cutoff.isoformat()}'"
    )
    return f"EXISTS (SELECT 1 FROM {SALES.upper()} SALE WHERE {condition})"


def _get_column_mapping(table: str) -> dict[str, str]:
    columns = source_columns(table) | {"version": "CHANGED_AT"}
    return {
        target: source for target, source in columns.items() if target != "tenant_id"
    }


def _fetch_batches(
    databases: DataFrame,
    work: DataFrame,
    row_count: int,
    step: _BatchHandler,
    *prior_failures: DataFrame,
) -> FetchResult:
    columns = COLUMNS["source_rows"] | {"version": "string"}
    results = _run_batches(databases, work, "read", step, columns, row_count)
    failures = stage(union_all([*prior_failures, _filter_failures(results)]).distinct())
    return FetchResult(
        _filter_successes(results).join(failures, BATCH_KEY, "left_anti"), failures
    )


def _filter_successes(results: DataFrame) -> DataFrame:
    return results.where("error IS NULL").drop("failed_to", "error")


def _filter_failures(results: DataFrame) -> DataFrame:
    return results.where("error IS NOT NULL").select(*_OUTCOME_COLUMNS)


def _run_batches(
    databases: DataFrame,
    work: DataFrame,
    purpose: str,
    step: _BatchHandler,
    columns: Mapping[str, str],
    row_count: int = 0,
) -> DataFrame:
    """Run `step` on each batch of `work` against its store's database, and stage the results.

    The task count scales with `row_count`, the number of rows read or written. A store's address
    and credentials are sent as separate rows sorted before its work, since joining them to `work`
    would put a whole store in one task. They are never staged. `work` is evaluated twice.
    """
    ddl_fields = (
        f"{name} {data_type}"
        for name, data_type in {**_OUTCOME_COLUMNS, **columns}.items()
    )
    schema = StructType.fromDDL(", ".join(ddl_fields))
    spark = work.sparkSession
    # An explicit count stops Spark from coalescing partitions that are small but network-bound.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // _ROWS_PER_TASK + 1,
    )
    db_configs = databases.selectExpr(
        "tenant_id", "struct(driver, address, options) AS database"
    )
    connections = (
        work.select("tenant_id", "batch").distinct().join(db_configs, "tenant_id")
    )
    with small_tasks(spark):
        return stage(
            union_all([work, connections])
            .repartition(num_partitions, "tenant_id", "batch")
            .sortWithinPartitions(
                "tenant_id", isnull("database"), "table_name", "batch"
            )
            .mapInArrow(
                partial(_process_partition, purpose, step, to_arrow_schema(schema)),
                schema,
            )
        )


def _process_partition(
    purpose: str, step: _BatchHandler, schema: pa.Schema, work: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run batches on one connection per store. A missing driver is a setup error, so it raises."""
    rows = (row for record_batch in work for row in record_batch.to_pylist())
    for tenant_id, store_rows in groupby(rows, itemgetter("tenant_id")):
        if (db_config := next(store_rows)["database"]) is None:
            continue
        work_rows = dropwhile(itemgetter("database"), store_rows)
        driver = importlib.import_module(db_config["driver"])
        try:
            connection = driver.connect(
                db_config["address"], **_to_connect_kwargs(db_config["options"])
            )
        except (driver.Error, OSError) as error:
            yield _build_failure_batch(
                schema, {"tenant_id": tenant_id}, "connect", error
            )
            continue
        database = _DatabaseConnection(connection, _PLACEHOLDERS[driver.paramstyle])
        try:
            for key_values, batch in groupby(work_rows, itemgetter(*BATCH_KEY)):
                batch_key = dict(zip(BATCH_KEY, key_values))
                try:
                    for chunk in step(database, batch_key["table_name"], batch):
                        yield _to_record_batch(schema, batch_key, chunk)
                    connection.commit()
                except (
                    driver.Error,
                    OSError,
                    pa.ArrowInvalid,
                    pa.ArrowTypeError,
                ) as error:
                    with suppress(driver.Error):
                        connection.rollback()
                    yield _build_failure_batch(schema, batch_key, purpose, error)
        finally:
            with suppress(driver.Error):
                connection.close()


def _to_connect_kwargs(options: list[tuple[str, str]] | None) -> dict:
    """Convert string options to kwargs, casting `timeout` seconds to int as drivers require."""
    return {
        name: int(value) if name == "timeout" and str(value).isdecimal() else value
        for name, value in options or ()
    }


def _to_record_batch(
    schema: pa.Schema, batch_key: Mapping, chunk: Mapping[str, list]
) -> pa.RecordBatch:
    """Build an Arrow batch, casting via strings because drivers return different Python types."""
    row_count = len(next(iter(chunk.values())))

    def build_array(field: pa.Field) -> pa.Array:
        if field.name not in chunk:
            return pa.repeat(
                pa.scalar(batch_key.get(field.name), field.type), row_count
            )
        if field.type == pa.binary():
            return pa.array(chunk[field.name], field.type)
        strings = [
            v if v is None or isinstance(v, bytes) else str(v)
            for v in chunk[field.name]
        ]
        return pa.array(strings, pa.string()).cast(field.type)

    return pa.record_batch(list(map(build_array, schema)), schema=schema)


def _build_failure_batch(
    schema: pa.Schema, batch_key: Mapping, purpose: str, error: Exception
) -> pa.RecordBatch:
    message = f"{type(error).__name__}: {error}".partition("\n")[0]
    return _to_record_batch(
        schema, batch_key, {"failed_to": [purpose], "error": [message]}
    )


def _get_partition_column(table: str) -> str:
    return "SALE_ID" if table == PAYMENTS else "ID"


def _iter_query_chunks(
    database: _DatabaseConnection, statement: str
) -> Iterator[list[tuple]]:
    """Execute a query and yield its result in columnar chunks of at most `_FETCH_SIZE` rows."""
    with closing(database.connection.cursor()) as cursor:
        cursor.execute(statement)
        while rows := cursor.fetchmany(_FETCH_SIZE):
            yield list(zip(*rows))


def _plan_batches(
    wanted: Mapping[str, TableQuery],
    ids_per_batch: int,
    database: _DatabaseConnection,
    table: str,
    _,
) -> Iterator[dict]:
    """Yield the bounds and size of each id range with matching rows. Null ids get null bounds."""
    column = _get_partition_column(table)
    batch_count = 0
    for low, high, size in _iter_query_chunks(
        database,
        f"SELECT MIN({column}), MAX({column}), COUNT(*) FROM {table.upper()}"
        f" WHERE {wanted[table].condition} GROUP BY {column} / {ids_per_batch:d} ORDER BY 1",
    ):
        batch_ids = range(batch_count, batch_count := batch_count + len(low))
        yield {"batch": batch_ids, "low": low, "high": high, "size": size}


def _read_id_range(
    wanted: Mapping[str, TableQuery],
    database: _DatabaseConnection,
    table: str,
    plan: Iterator[dict],
) -> Iterator[dict]:
    (columns, condition), bounds = wanted[table], next(plan)
    range_filter = (
        "IS NULL"
        if bounds["low"] is None
        else "BETWEEN {low:d} AND {high:d}".format(**bounds)
    )
    for values in _iter_query_chunks(
        database,
        f"SELECT {', '.join(columns.values())} FROM {table.upper()}"
        f" WHERE {condition} AND {_get_partition_column(table)} {range_filter}",
    ):
        yield dict(zip(columns, values))


def _read_by_key(
    database: _DatabaseConnection, table: str, asked: Iterator[dict]
) -> Iterator[dict]:
    columns = _get_column_mapping(table)
    key_column = "SALE_ID" if table in SALE_CHILDREN else "ID"
    query_prefix = (
        f"SELECT {', '.join(columns.values())} FROM {table.upper()} WHERE {key_column}"
    )
    keys = map(itemgetter("key"), asked)
    while key_chunk := list(islice(keys, _KEYS_PER_QUERY)):
        key_filter = (
            "IS NULL"
            if key_chunk == [None]
            else f"IN ({', '.join(f'{key:d}' for key in key_chunk)})"
        )
        for values in _iter_query_chunks(database, f"{query_prefix} {key_filter}"):
            yield dict(zip(columns, values))


def _update_flags(
    database: _DatabaseConnection, table: str, rows: Iterator[dict]
) -> Iterator[dict]:
    clauses = "PENDING = {} WHERE ROW_KEY = {} AND CHANGED_AT = {}".format(
        *database.placeholders
    )
    statement = f"UPDATE {table.upper()} SET {clauses}"
    params = map(itemgetter("flag", "row_key", "version"), rows)
    with closing(database.connection.cursor()) as cursor:
        while param_chunk := list(islice(params, _FETCH_SIZE)):
            cursor.executemany(statement, param_chunk)
    return iter(())
