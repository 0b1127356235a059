"""Merge changes into stored tables.

The result is equivalent to applying each change in order of `batch_no` and then `position`. It is
computed by aggregation, so it tolerates duplicates, out-of-order arrival and skewed keys with
millions of records. Each row tracks which batch set each field, so a late or replayed request in a
later run never overwrites a higher-numbered batch.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    map_from_arrays,
    map_keys,
)

from tillbook.functions.columns import quoted, sql_literal
from tillbook.functions.dates import iso_text, parse_iso_timestamp
from tillbook.ingest.deletes import last_removals
from tillbook.ingest.requests import DELETE, KEY_FIELD, UPSERT, is_upsert, is_upsert_to
from tillbook.ingest.widening import field_of
from tillbook.operators.frames import is_broadcastable, split_by_bloom_filter, union_all
from tillbook.schema import (
    COLUMNS,
    FIELDS,
    MERGE_COLUMNS,
    ROW_KEY,
    SALE_TABLES,
    TABLE_ROW_KEY,
)
from tillbook.session import stage


def with_merge_columns(df: DataFrame, table: str) -> DataFrame:
    """Add any merge metadata columns that are not already present."""
    null_defaults = {
        name: f"CAST(NULL AS {data_type})" for name, data_type in MERGE_COLUMNS.items()
    }
    defaults = (null_defaults | {"row_id": row_id_sql(table)}).items()
    return df.selectExpr(
        "*", *(f"{sql} AS {n}" for n, sql in defaults if n not in df.columns)
    )


def row_id_sql(table: str) -> str:
    """Return SQL for the surrogate key: a hash of store, table and key, stable across reruns."""
    return f"left(sha2(to_json(array(tenant_id, '{table}', id)), 256), 32)"


def filter_by_table(df: DataFrame, table: str) -> DataFrame:
    """Keep the rows whose `table_name` is `table`, and drop that column."""
    return df.filter(col("table_name") == table).drop("table_name")


def compact_upserts(changes: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """Compact the upserts after each key's last delete in `removed` into one row per key.

    `fields` maps each field, declared or not, to its latest value and that value's batch. `first`
    and `last` are the key's first and last record. A record supersedes all earlier ones with the
    same fields, so only one per field set is collected. Keys with a single record need no
    aggregation, so most of them skip the sort and shuffle. `changes` is read several times.
    """
    records, singletons = _split_by_key_conflict(changes.filter(is_upsert()), removed)
    if removed is not None:
        after_last_delete = "removed_in IS NULL OR batch_no > removed_in"
        records = records.join(removed, TABLE_ROW_KEY, "left").filter(after_last_delete)

    def field_map_sql(record: str) -> str:
        versioned_value = f"named_struct('value', v, 'batch_no', {record}.batch_no)"
        return f"map_from_arrays({record}.names, transform({record}.sent, v -> {versioned_value}))"

    merged_fields = f"map_zip_with(so_far, {field_map_sql('r')}, (name, old, new) -> coalesce(new, old))"
    order_columns = "batch_no, position, received_at"
    singleton_array = f"array(struct({order_columns}, map_values(fields) AS sent, map_keys(fields) AS names))"
    singletons = singletons.selectExpr(
        *TABLE_ROW_KEY,
        f"struct({order_columns}) AS first",
        f"{singleton_array} AS latest",
    )
    return (
        records.groupBy(*TABLE_ROW_KEY, map_keys("fields").alias("names"))
        .agg(
            expr(f"min(struct({order_columns})) AS first"),
            expr(f"max(struct({order_columns}, map_values(fields) AS sent)) AS last"),
        )
        .groupBy(*TABLE_ROW_KEY)
        .agg(
            expr("min(first) AS first"),
            expr("sort_array(collect_list(struct(last.*, names))) AS latest"),
        )
        .unionByName(singletons)
        .selectExpr(
            *TABLE_ROW_KEY,
            f"aggregate(slice(latest, 2, size(latest)), {field_map_sql('latest[0]')},"
            f" (so_far, r) -> {merged_fields}) AS fields",
            "first",
            "element_at(latest, -1) AS last",
        )
        .withColumn("last", col("last").dropFields("sent"))
    )


def _split_by_key_conflict(
    records: DataFrame, removed: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split `records` into those whose key may be duplicated or deleted, and the rest."""
    if is_broadcastable(records):
        return records, records.limit(0)
    duplicate_keys = records.groupBy(*TABLE_ROW_KEY).count().filter("count > 1")
    conflict_sources = (
        (duplicate_keys,) if removed is None else (duplicate_keys, removed)
    )
    keys = stage(union_all(df.select(*TABLE_ROW_KEY) for df in conflict_sources))
    return split_by_bloom_filter(records, keys, always=True)


def merge_records(
    stored: DataFrame,
    records: DataFrame,
    table: str,
    new_columns: Mapping[str, str] | None = None,
    removed: DataFrame | None = None,
    whole_rows: bool = False,
) -> DataFrame:
    """Delete the `removed` rows from the `stored` rows of `table`, then upsert `records`.

    `records` is the output of `compact_upserts`. A field present in a record overwrites the stored
    value, even with null. An absent field keeps its value, or becomes null with `whole_rows`.
    `new_columns` maps each undeclared field to its string column. Stage `records` and `removed`
    first. Regardless of their size, few unaffected stored rows are shuffled.
    """
    stored, new_columns = with_merge_columns(stored, table), new_columns or {}
    missing_columns = [
        name for name in new_columns.values() if name not in set(stored.columns)
    ]
    stored = stored.selectExpr(
        "*", *(f"string(NULL) AS {quoted(name)}" for name in missing_columns)
    )

    apply_deletes = removed is not None and table in SALE_TABLES
    key_sources = (records, removed) if apply_deletes else (records,)
    stored, unaffected = split_by_bloom_filter(
        stored,
        union_all(filter_by_table(df, table).select(*ROW_KEY) for df in key_sources),
    )
    if apply_deletes:
        tombstones = (
            filter_by_table(removed, table)
            .selectExpr(*ROW_KEY, "removed_in")
            .toDF("_at", "_id", "_in")
        )
        delete_condition = expr(
            "tenant_id = _at AND id = _id AND (batch_no IS NULL OR batch_no < _in)"
        )
        stored = stored.join(tombstones, delete_condition, "left_anti")

    upserts = filter_by_table(records, table).selectExpr(
        *ROW_KEY, "struct(fields, first, last) AS _sent"
    )
    unmatched, matched = (
        stored.join(upserts, ROW_KEY, how) for how in ("left_anti", "left_semi")
    )
    column_by_field = {field: field for field in FIELDS[table]} | dict(new_columns)
    merged = _apply_field_updates(
        upserts.join(matched, ROW_KEY, "left"), table, column_by_field, whole_rows
    )
    return unmatched.unionByName(merged).unionByName(unaffected)


def _apply_field_updates(
    df: DataFrame, table: str, column_by_field: Mapping[str, str], whole_rows: bool
) -> DataFrame:
    """Update each row with the entries of `_sent` that are newer than its stored values."""
    last_batch = "_sent.last.batch_no"
    replaced_in = (
        f"greatest(replaced_in, {last_batch})" if whole_rows else "replaced_in"
    )
    is_newer = "(e.batch_no <= greatest(field_batches[f], replaced_in)) IS NOT TRUE"
    if whole_rows:
        is_newer += " AND array_contains(_sent.last.names, f)"
    field_literals = {
        column: sql_literal(field) for field, column in column_by_field.items()
    }

    def merged_value_sql(column: str) -> str:
        field = field_literals.get(column)
        existing = quoted(column)
        if whole_rows:
            is_up_to_date = (
                f"field_batches[{sql_literal(field_of(column))}] >= {last_batch}"
            )
            existing = (
                f"if(replaced_in >= {last_batch} OR {is_up_to_date}, {existing}, NULL)"
            )
        is_timestamp = COLUMNS[table].get(column) == "timestamp_ntz"
        incoming = "_moment" if is_timestamp else f"_fresh[{field}].value"
        return (
            f"if(_fresh[{field}] IS NULL, {existing}, {incoming})"
            if field
            else existing
        )

    metadata_exprs = {
        **{name: name for name in ROW_KEY},
        "created_at": "coalesce(created_at, _sent.first.received_at)",
        "modified_at": f"if({last_batch} <= batch_no, modified_at, _sent.last.received_at)",
        "row_id": f"coalesce(row_id, {row_id_sql(table)})",
        "batch_no": f"greatest(batch_no, {last_batch})",
        "field_batches": "map_zip_with(coalesce(field_batches, map()), _fresh,"
        " (f, before, e) -> coalesce(e.batch_no, before))",
        "replaced_in": replaced_in,
    }
    return (
        df.selectExpr("*", f"map_filter(_sent.fields, (f, e) -> {is_newer}) AS _fresh")
        .withColumn("_moment", parse_iso_timestamp(expr("_fresh['sale_ts'].value")))
        .selectExpr(
            *(
                f"{metadata_exprs.get(n) or merged_value_sql(n)} AS {quoted(n)}"
                for n in df.columns
                if n != "_sent"
            )
        )
    )


def apply_changes(stored: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Apply the upserts and cascading sale deletes in `changes` to one table's declared fields.

    `changes` is read several times, so it should come from a staged table.
    """
    removed = (
        stage(last_removals({table: stored}, changes)) if table in SALE_TABLES else None
    )
    records = stage(compact_upserts(changes.filter(is_upsert_to(table)), removed))
    return merge_records(stored, records, table, removed=removed)


def get_sale_versions(
    stored: DataFrame, history: DataFrame, changes: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the before (`sign` -1) and after (`sign` 1) images of each sale in `changes`.

    Each image holds the sale's timestamp and `fields`, and is omitted if the sale does not exist
    at that point. The before image is `stored` with `history` applied. One aggregation computes
    both, since a field only counts if it was last set after the last delete.
    """
    field_values = {
        KEY_FIELD: "id",
        "sale_ts": iso_text("sale_ts"),
        **{name: name for name in fields},
    }
    field_map = map_from_arrays(
        lit(list(field_values)), array(*field_values.values())
    ).alias("fields")
    # Treat each stored row as an upsert with a null batch_no, which sorts before all others.
    prior_changes = union_all(
        [stored.select(*ROW_KEY, lit(UPSERT).alias("op"), field_map), history]
    )
    change_log = union_all(
        [
            prior_changes.selectExpr("*", "false AS new"),
            changes.selectExpr("*", "true AS new"),
        ]
    )

    def row_image_sql(sign: int, condition: str) -> str:
        last_delete_batch = f"max(if({condition} AND op = '{DELETE}', batch_no, NULL))"

        def latest_value_sql(name: str) -> str:
            sets_field = f"{condition} AND op = '{UPSERT}' AND map_contains_key(fields, '{name}')"
            latest = f"max(if({sets_field}, struct(batch_no, position, fields['{name}'] AS sent), NULL))"
            return f"if({last_delete_batch} IS NULL OR {latest}.batch_no > {last_delete_batch}, {latest}.sent, NULL)"

        return f"struct({sign} AS sign, {', '.join(f'{latest_value_sql(name)} AS {name}' for name in field_values)})"

    images = expr(
        f"if(bool_or(new), array({row_image_sql(-1, 'NOT new')}, {row_image_sql(1, 'true')}), NULL)"
    )
    return (
        change_log.groupBy(*ROW_KEY)
        .agg(images.alias("sides"))
        .select(*ROW_KEY, inline("sides"))
        .dropna(subset=KEY_FIELD)
        .withColumn("sale_ts", parse_iso_timestamp("sale_ts"))
    )
