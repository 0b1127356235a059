"""Validate sync requests and parse them into change records.

The log may contain duplicate requests. Merging is idempotent, so bodies are never shuffled to
deduplicate them; functions that count or list requests deduplicate their own, much narrower rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, lit, size, when

from tillbook.functions.json_text import (
    has_string_field,
    parse_records_with_sentinel,
    extract_valid_records,
)
from tillbook.operators.frames import repartition_if_needed
from tillbook.schema import COLUMNS, SALES, STORE_TABLES
from tillbook.session import stage

UPSERT = "upsert"
DELETE = "delete"
KEY_FIELD = "id_original"

# Status values that the sync agents expect.
STATUS_DENIED = "denied"
STATUS_MALFORMED = "malformed"
STATUS_DELETED = "deletado"
STATUS_EMPTY = "vazio"
STATUS_LOADED = "sucesso"


def is_upsert() -> Column:
    return col("op") == UPSERT


def is_delete() -> Column:
    return col("op") == DELETE


def is_accepted() -> Column:
    return col("reason").isNull()


def is_upsert_to(*tables: str) -> Column:
    return is_upsert() & col("table_name").isin(*tables)


def affects_tables(*tables: str) -> Column:
    """Match requests that can change `tables`. Filter before parsing to skip other bodies."""
    return is_upsert_to(*tables) | is_delete()


def parse_requests(batches: DataFrame) -> DataFrame:
    """Add `records`, an array of maps, and their `target` table; both are null if malformed.

    An upsert requires a store table and an array of objects. A delete requires a single object with
    a string sale key; that object becomes its only record.
    """
    body = col("body")
    array_json = when(is_delete(), concat(lit("["), body, lit("]"))).otherwise(body)
    records = extract_valid_records(col("_sealed"), array_json)
    is_valid_delete = (
        is_delete() & has_string_field(body, KEY_FIELD) & (size(records) == 1)
    )
    target = when(is_delete(), SALES).otherwise(col("table_name"))
    return (
        batches.transform(
            _with_column_evaluated_once,
            "_sealed",
            parse_records_with_sentinel(array_json),
        )
        .transform(
            _with_column_evaluated_once,
            "records",
            when(is_upsert_to(*STORE_TABLES) | is_valid_delete, records),
        )
        .withColumn("target", when(col("records").isNotNull(), target))
        .drop("_sealed")
    )


def _with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator, so Spark cannot inline it into later filters."""
    return rows.withColumn(name, explode(array(value)))


def validate_requests(batches: DataFrame, stores: DataFrame) -> DataFrame:
    """Parse requests and add their `status`, plus a `reason` if they are rejected.

    `batches` may be a streaming DataFrame.
    """
    store_status = stores.select("tenant_id", lit(True).alias("is_known"), "active")
    return with_validation_status(
        parse_requests(batches).join(store_status, "tenant_id", "left")
    )


def with_validation_status(requests: DataFrame) -> DataFrame:
    """Validate parsed requests that already have their store's `is_known` and `active` flags."""
    is_active = col("active").eqNullSafe(True)
    reason = (
        when(~col("is_known").eqNullSafe(True), "unknown_store")
        .when(~is_active, "inactive_store")
        .when(~is_upsert() & ~is_delete(), "unknown_op")
        .when(~affects_tables(*STORE_TABLES), "unknown_table")
        .when(col("records").isNull(), "unreadable_body")
    )
    status = (
        when(~is_active, STATUS_DENIED)
        .when(col("records").isNull(), STATUS_MALFORMED)
        .when(is_delete(), STATUS_DELETED)
        .when(size("records") == 0, STATUS_EMPTY)
        .otherwise(STATUS_LOADED)
    )
    return requests.withColumns({"status": status, "reason": reason}).drop(
        "is_known", "active"
    )


def drop_accepted_bodies(requests: DataFrame) -> DataFrame:
    """Null out accepted bodies to halve the staged data; only the quarantine needs a raw body."""
    return requests.withColumn("body", when(~is_accepted(), col("body")))


def count_request_records(requests: DataFrame) -> DataFrame:
    """Return validated requests with total and keyless record counts in place of their bodies."""
    loaded_records = when(col("status") == STATUS_LOADED, col("records")).otherwise(
        array()
    )
    keyless_records = F.filter(
        loaded_records, lambda record: record[KEY_FIELD].isNull()
    )
    return requests.select(
        "batch_no",
        "received_at",
        "tenant_id",
        "table_name",
        "status",
        size(loaded_records).cast("bigint").alias("record_count"),
        size(keyless_records).cast("bigint").alias("keyless_count"),
    )


def build_receipts(requests: DataFrame) -> DataFrame:
    """Return one receipt per validated request."""
    return count_request_records(requests).drop("received_at").distinct()


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return denied and malformed requests as received, with their rejection reason."""
    return (
        requests.filter(~is_accepted())
        .select(*COLUMNS["sync_batches"], "reason")
        .distinct()
    )


def explode_records(requests: DataFrame) -> DataFrame:
    """Explode parsed requests into one row per record, with `id`, `fields` and 1-based `position`."""
    return requests.selectExpr(
        "*", "posexplode(records) AS (index, fields)"
    ).selectExpr(
        "tenant_id",
        "target AS table_name",
        "op",
        f"fields['{KEY_FIELD}'] AS id",
        "batch_no",
        "index + 1 AS position",
        "received_at",
        "fields",
    )


def get_accepted_changes(requests: DataFrame) -> DataFrame:
    """Return the changes to merge: the keyed records and sale deletes of accepted requests."""
    return explode_records(requests.filter(is_accepted())).filter(col("id").isNotNull())


def get_keyless_records(requests: DataFrame) -> DataFrame:
    """Return the records of accepted requests that have no key, as JSON strings."""
    return (
        explode_records(requests.filter(is_accepted()))
        .filter(col("id").isNull())
        .selectExpr(
            "batch_no",
            "position",
            "tenant_id",
            "table_name",
            "to_json(fields) AS record",
        )
        .distinct()
        .withColumn("reason", lit("no_key"))
    )


def explode_field_values(batches: DataFrame) -> DataFrame:
    """Return one row per field in each well-formed upsert, regardless of the sending store.

    An absent field produces no row; a null field produces a null `value`.
    """
    upserts = batches.filter(is_upsert_to(*STORE_TABLES))
    # Staging lets Spark see how few batch numbers are duplicated, so only their bodies are shuffled.
    duplicate_batch_nos = stage(upserts.groupBy("batch_no").count().filter("count > 1"))
    unique, duplicates = (
        repartition_if_needed(upserts).join(duplicate_batch_nos, "batch_no", how)
        for how in ("anti", "semi")
    )
    records = explode_records(parse_requests(unique.unionByName(duplicates.distinct())))
    return records.select("*", explode("fields").alias("field", "value")).select(
        "batch_no", "position", "field", "tenant_id", "table_name", "value"
    )
