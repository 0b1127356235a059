"""Change data feed: the row-level effect of each request, which a last-write-wins merge discards.

A row's events are its stored state, its upserts and the deletes that apply to it. Each event sets
some fields; a delete sets all of them to null. The state before an event is therefore the most
recent earlier value of each field, which one ordered scan finds. Fields are mapped to numbered
slot columns so that all twelve tables share that scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_first,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    map_keys,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from tillbook.functions.columns import case_lookup
from tillbook.functions.dates import iso_text, parse_iso_timestamp
from tillbook.ingest.deletes import all_removals
from tillbook.ingest.merge import filter_by_table
from tillbook.ingest.requests import is_delete, is_upsert
from tillbook.model import Model
from tillbook.operators.frames import join_summary, split_by_bloom_filter, union_all
from tillbook.operators.ordering import with_ordered_columns, previous_non_null
from tillbook.schema import (
    COLUMNS,
    FIELDS,
    MEASURES,
    ROW_KEY,
    SALE_CHILDREN,
    TABLE_ROW_KEY,
)
from tillbook.session import stage

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_SLOT_COLUMNS = [f"slot_{index}" for index in range(max(map(len, FIELDS.values())))]
_EVENT_KEY = [*TABLE_ROW_KEY, "batch_no", "received_at"]


def build_change_feed(model: Model, changes: DataFrame) -> DataFrame:
    """Return one row per request and inserted, updated or deleted row, excluding no-op updates.

    `old_fields` and `new_fields` map every declared field to its string value before and after the
    whole request, and are null where the row did not exist. Timestamps are normalized to ISO 8601
    for comparison and output. `changed_fields` is the sorted list of fields whose values differ.
    `changes` is read several times, so it should come from a staged table.
    """
    request_events = stage(
        union_all([_build_upsert_events(changes), _build_delete_events(model, changes)])
    )
    affected_keys = stage(request_events.select(*TABLE_ROW_KEY).distinct())
    stored, _ = split_by_bloom_filter(
        union_all(_stored(model, table) for table in FIELDS), affected_keys
    )
    events = union_all(
        [request_events, stage(stored.join(affected_keys, TABLE_ROW_KEY, "left_semi"))]
    )
    previous_values = {
        f"old_{name}": previous_non_null(name) for name in ("exists", *_SLOT_COLUMNS)
    }
    # Stored rows have a null batch_no, so they sort first.
    with_previous = with_ordered_columns(
        events, TABLE_ROW_KEY, [asc_nulls_first("batch_no")], **previous_values
    )

    existed = col("old_exists").eqNullSafe(True)
    exists = col("exists")
    old_fields = _to_field_map([col(f"old_{slot}") for slot in _SLOT_COLUMNS])
    new_fields = _to_field_map(
        [coalesce(slot, f"old_{slot}") for slot in _SLOT_COLUMNS]
    )
    changed_fields = F.filter(
        sort_array(_field_names()),
        lambda name: ~col("old_fields")[name].eqNullSafe(col("new_fields")[name]),
    )
    return (
        with_previous.filter(isnotnull("batch_no") & (existed | exists))
        .select(
            *_EVENT_KEY,
            when(~existed, INSERT)
            .when(~exists, DELETE)
            .otherwise(UPDATE)
            .alias("change"),
            when(existed, old_fields).alias("old_fields"),
            when(exists, new_fields).alias("new_fields"),
        )
        .withColumn("changed_fields", changed_fields)
        .filter((col("change") != UPDATE) | (size("changed_fields") > 0))
    )


def apply_change_feed(stored: DataFrame, feed: DataFrame, table: str) -> DataFrame:
    """Apply `feed` to the `stored` rows of `table` and return their key and declared fields.

    `feed` is the output of `build_change_feed`. Pass only the feed up to a given batch to get the
    table as of that batch.
    """
    latest_fields = max_by("new_fields", "batch_no").alias("fields")
    latest = filter_by_table(feed, table).groupBy(*ROW_KEY).agg(latest_fields)
    fields = (col("fields")[name].cast(COLUMNS[table][name]) for name in FIELDS[table])
    unchanged = stored.select(*ROW_KEY, *FIELDS[table]).join(
        latest, ROW_KEY, "left_anti"
    )
    return unchanged.union(
        latest.filter("fields IS NOT NULL").select(*ROW_KEY, *fields)
    )


def get_main_measure(fields_column: str) -> Column:
    """Return the row's total, amount, price or commission from a field map, as a string."""
    return case_lookup(
        "table_name",
        {
            table: col(fields_column)[measures[0]]
            for table, measures in MEASURES.items()
        },
    )


def _field_names() -> Column:
    return case_lookup(
        "table_name", {table: lit(list(names)) for table, names in FIELDS.items()}
    )


def _to_field_map(slots: list[Column]) -> Column:
    names = _field_names()
    values = array(*(slot["value"] for slot in slots))
    return map_from_arrays(names, F.slice(values, 1, size(names)))


def _wrap_field_value(value: Column) -> Column:
    """Wrap a value in a struct to distinguish an explicit null from an unset field."""
    return struct(value.cast("string").alias("value"))


def _stored(model: Model, table: str) -> DataFrame:
    values = (
        iso_text(name) if name == "sale_ts" else col(name) for name in FIELDS[table]
    )
    return model[table].select(
        lit(table).alias("table_name"),
        *ROW_KEY,
        lit(True).alias("exists"),
        *(
            _wrap_field_value(value).alias(slot)
            for slot, value in zip(_SLOT_COLUMNS, values)
        ),
    )


def _build_upsert_events(changes: DataFrame) -> DataFrame:
    """Build one event per request and row, collapsing repeated keys and duplicate requests."""

    def extract_slot_value(index: int) -> Column:
        name = get("names", index)
        value = col("fields")[name]
        if any(
            table_fields[index:][:1] == ("sale_ts",) for table_fields in FIELDS.values()
        ):
            value = when(
                name == "sale_ts", iso_text(parse_iso_timestamp(value))
            ).otherwise(value)
        return when(array_contains(map_keys("fields"), name), _wrap_field_value(value))

    def latest_slot_value(slot: str) -> Column:
        return max_by(slot, when(isnotnull(slot), col("position"))).alias(slot)

    return (
        changes.filter(is_upsert())
        .withColumn("names", _field_names())
        # The aggregation sorts its input, so extract the values from their maps first.
        .withColumns(
            {
                slot: extract_slot_value(index)
                for index, slot in enumerate(_SLOT_COLUMNS)
            }
        )
        .groupBy(*_EVENT_KEY)
        .agg(*map(latest_slot_value, _SLOT_COLUMNS))
        .withColumn("exists", lit(True))
    )


def _build_delete_events(model: Model, changes: DataFrame) -> DataFrame:
    deleted = all_removals({table: model[table] for table in SALE_CHILDREN}, changes)
    received_times = (
        changes.filter(is_delete()).select("batch_no", "received_at").distinct()
    )
    deleted = deleted.select(
        *TABLE_ROW_KEY, col("removed_in").alias("batch_no")
    ).distinct()
    null_slots = dict.fromkeys(_SLOT_COLUMNS, _wrap_field_value(lit(None)))
    return join_summary(deleted, received_times, ["batch_no"]).withColumns(
        null_slots | {"exists": lit(False)}
    )
