"""Helpers for building small test tables from Python rows. All names and numbers are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook import Model
from tillbook.schema import COLUMNS, get_table_ddl

STORE = "tenant_1"
OTHER_STORE = "tenant_2"
INACTIVE_STORE = "tenant_3"
START = datetime(2026, 3, 16)

STORES = [
    {"store_id": 1, "tenant_id": STORE, "name": "One", "tax_id": "1", "active": True},
    {
        "store_id": 2,
        "tenant_id": OTHER_STORE,
        "name": "Two",
        "tax_id": "2",
        "active": True,
    },
    {
        "store_id": 3,
        "tenant_id": INACTIVE_STORE,
        "name": "Three",
        "tax_id": "3",
        "active": False,
    },
]

_DEFAULTS = {
    "tenant_id": STORE,
    **dict.fromkeys(
        ("created_at", "modified_at", "changed_at", "received_at", "requested_at"),
        START,
    ),
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "array<string>": pa.list_(pa.string()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples.

    `common_fields` are added to every row. Example: `rows("id total", ("1", "9.5"), ...)`.
    """
    return [
        {**common_fields, **dict(zip(columns.split(), row, strict=True))}
        for row in values
    ]


def make_arrow_table(table: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema for `table`.

    The tenant ID and audit timestamps have defaults; any other missing column is null.
    """
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in COLUMNS[table].items()}
    )
    return pa.Table.from_pylist([{**_DEFAULTS, **row} for row in records], schema)


def make_dataframe(
    spark: SparkSession, table: str, records: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, records), get_table_ddl(table))


def make_model(spark: SparkSession, **tables: Iterable[dict]) -> Model:
    """Build a model from the given tables, defaulting to two active stores and one inactive."""
    tables = {"stores": STORES, **tables}
    return Model.of(
        spark,
        {
            name: make_dataframe(spark, name, records)
            for name, records in tables.items()
        },
    )


def request(
    number: int, table: str, body: str | None, op: str = "upsert", **overrides
) -> dict:
    """Build a sync request received `number` minutes after `START`."""
    received_at = START + timedelta(minutes=number)
    return {
        "batch_no": number,
        "received_at": received_at,
        "tenant_id": STORE,
        "table_name": table,
        "op": op,
        "body": body,
        **overrides,
    }


def upsert(number: int, table: str, *records: dict, **overrides) -> dict:
    return request(number, table, json.dumps(records), **overrides)


def delete(number: int, sale_id: str, **overrides) -> dict:
    return request(
        number,
        "sale_headers",
        json.dumps({"id_original": sale_id}),
        "delete",
        **overrides
    )
