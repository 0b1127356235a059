"""Upsert source rows directly into the store tables, bypassing JSON requests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, max_by, struct

from tillbook.extract.cleaning import clean_values, source_key
from tillbook.functions.columns import quoted
from tillbook.functions.measures import measure
from tillbook.functions.text import hex_text
from tillbook.ingest.merge import filter_by_table, row_id_sql
from tillbook.operators.frames import split_by_bloom_filter, union_all
from tillbook.schema import FIELDS, ITEMS, MEASURES, ROW_KEY, TABLE_ROW_KEY

_ALL_FIELDS = tuple(
    dict.fromkeys(field for fields in FIELDS.values() for field in fields)
)


def to_stored_rows(source: DataFrame) -> DataFrame:
    """Deduplicate rows by table, store and source key, and clean their values.

    The source key becomes `id`. Among duplicates, the row with the greatest `row_key` in byte
    order is kept.
    """
    deduplicated = (
        source.withColumn("id", source_key())
        .groupBy(*TABLE_ROW_KEY)
        .agg(max_by(struct("changed_at", *_ALL_FIELDS), "row_key").alias("winner"))
        .select(*TABLE_ROW_KEY, "winner.*")
    )
    return clean_values(
        deduplicated, untouched=(*TABLE_ROW_KEY, "changed_at", "sale_ts")
    )


def upsert_rows(target: DataFrame, updates: DataFrame, table: str) -> DataFrame:
    """Upsert the `updates` for `table`, as returned by `to_stored_rows`, into `target`.

    All declared fields are overwritten and other columns are preserved. Timestamps come from the
    source's `changed_at` rather than the current time, so the upsert is idempotent.
    Callers should stage `updates`. Whatever its size, a Bloom filter keeps most unmatched target
    rows out of the shuffle.
    """
    table_updates = filter_by_table(updates, table).select(
        *ROW_KEY, struct("changed_at", *FIELDS[table])
    )
    table_updates = table_updates.toDF(*ROW_KEY, "_sent")
    candidates, non_candidates = split_by_bloom_filter(
        target, table_updates.select(*ROW_KEY)
    )
    unmatched, matched = (
        candidates.join(table_updates, ROW_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    update_exprs = {
        **{field: f"_sent.{field}" for field in FIELDS[table]},
        "created_at": "coalesce(created_at, _sent.changed_at)",
        "modified_at": "greatest(modified_at, _sent.changed_at)",
        "row_id": f"coalesce(row_id, {row_id_sql(table)})",
    }
    select_exprs = (
        f"{update_exprs.get(name, quoted(name))} AS {quoted(name)}"
        for name in target.columns
    )
    merged = table_updates.join(matched, ROW_KEY, "left").selectExpr(*select_exprs)
    return merged.unionByName(unmatched).unionByName(non_candidates)


def join_server_rows(source: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each source row's flag, whether it is on the server, and the server's name and measure.

    The measure is the quantity for items, and otherwise the total, amount, price or commission.
    """

    def select_server_columns(table: str) -> DataFrame:
        measure_fields = ["quantity"] if table == ITEMS else MEASURES.get(table, ())[:1]
        return tables[table].select(
            lit(table).alias("table_name"),
            *ROW_KEY,
            lit(True).alias("on_server"),
            *({"name"} & set(FIELDS[table])),
            *(measure(field).alias("measure") for field in measure_fields),
        )

    keyed = source.select(
        "tenant_id", "table_name", "row_key", "pending", source_key().alias("id")
    )
    return (
        keyed.join(union_all(map(select_server_columns, tables)), TABLE_ROW_KEY, "left")
        .withColumns(
            {"row_key": hex_text("row_key"), "on_server": isnotnull("on_server")}
        )
        .select(
            "tenant_id",
            "table_name",
            "row_key",
            "pending",
            "on_server",
            "name",
            "measure",
        )
    )
