"""Minimum-cost repair of conversation structure, with an audit trail of every edit.

Rows are grouped into parts of bounded size, and most conversations fit in one part. Only one small
symbol per row is sent to Python, where `edit_tables` computes the edits; texts stay in the JVM and
are shuffled once. Longer conversations are split into parts that are repaired by separate tasks.
Each part first computes a transfer table describing how it propagates costs and states. Chaining
these tables gives each part its entry state and exit cost vector, so the result is the same as
repairing the whole conversation at once.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_position,
    array_repeat,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    when,
    zip_with,
)

from tillbook.llm import edit_tables as edits
from tillbook.llm.arrays import flatten_to_bytes
from tillbook.llm.tables import settle
from tillbook.operators.frames import join_summary
from tillbook.operators.ordering import with_ordered_columns, row_number, running_sum

PART_BYTES = 2**21
REPAIR_METRICS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_BYTES_PER_ROW = 128
_WHITE_SPACE = " \t\n\v\f\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_ASSIGNABLE_ROLES = ["user", "assistant"]


def repair_conversations(
    turns: DataFrame,
    costs: edits.Costs = edits.Costs(),
    block_rows: int = 3,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Repair each conversation in `turns` (conv_id, turn, role, text) so that its roles alternate.

    Rows are ordered by turn (nulls first), then by role and text. Each row is flagged with the
    first fault that applies: `blank` (whitespace only), `duplicate` (same role and text as an
    earlier row, including exact duplicates) or `truncated` (does not end in `.`, `!` or `?`). Blank
    and duplicate rows are always deleted. Rows are kept (K), assigned a new role (R), deleted (D)
    or inserted with empty text (I) so that the role initials match `(s?(ua)+)?`. Ties between
    minimum-cost edit scripts are broken lexicographically.

    Returns one row per conversation. A conversation larger than `part_bytes` instead gets one row
    per `part` of about that size, with `is_whole` false; a single text is never split. Each row has
    the `repaired` rows (role, text), the edit codes as `audit`, and the `REPAIR_METRICS`, which are
    additive across parts: `gaps` counts missing turn numbers and `illegal` counts adjacent rows
    whose role initials are not su, ua or au.

    A null role or text is treated as empty, and rows with a null conv_id form one conversation.
    Other columns are ignored, and empty input produces no rows.
    """
    tables = edits.EditTables(costs, block_rows)
    string_cols = (
        coalesce(col(n).cast("string"), lit("")).alias(n) for n in ("role", "text")
    )
    rows = turns.select(_key(), col("turn").cast("bigint"), *string_cols)
    sizes = rows.groupBy("key").agg(F.sum(_estimate_row_bytes()).alias("size"))
    long_keys = settle(sizes.filter(col("size") > part_bytes).select("key"))
    if long_keys.isEmpty():
        return _repair_parts(_build_single_parts(rows), tables)
    short_rows, long_rows = (
        rows.join(long_keys, "key", how) for how in ("left_anti", "left_semi")
    )
    repaired_long = _repair_parts(
        _build_linked_parts(long_rows, tables, part_bytes), tables
    )
    return _repair_parts(_build_single_parts(short_rows), tables).unionByName(
        repaired_long
    )


def build_repair_report(parts: DataFrame, expected: DataFrame) -> DataFrame:
    """Report the `REPAIR_METRICS`, `audit` and `repaired_sha256` for each conv_id in `expected`.

    The hash covers the repaired rows, formatted as `role:text` and joined by newlines. A
    conversation with no rows gets zero metrics, an empty audit and the hash of the empty string.
    SHA-256 must be computed sequentially, so the `parts` of a long conversation are streamed
    through a single task, one at a time.
    """
    lines = transform("repaired", lambda row: concat_ws(":", row["role"], row["text"]))
    transcript = array_join(lines, "\n").cast("binary").alias("transcript")
    parts = parts.select(
        _key(), "part", "is_whole", "is_last", *REPAIR_METRICS, "audit", transcript
    )
    digest = sha2("transcript", 256).alias("repaired_sha256")
    single_part = parts.filter("is_whole").select(
        "key", *REPAIR_METRICS, "audit", digest
    )
    multi_part = (
        parts.filter("NOT is_whole")
        .repartition("key")
        .sortWithinPartitions("key", "part")
    )
    reports = single_part.unionByName(
        multi_part.mapInArrow(_merge_parts, single_part.schema.toNullable())
    )
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (
        expected.select(_key())
        .distinct()
        .join(reports, "key", "left")
        .fillna(dict.fromkeys(REPAIR_METRICS, 0) | defaults)
        .select("key.conv_id", *REPAIR_METRICS, *defaults)
    )


def _key() -> Column:
    """Wrap conv_id in a struct to make it a null-safe join key."""
    return struct("conv_id").alias("key")


def _estimate_row_bytes() -> Column:
    return octet_length("text").cast("bigint") + octet_length("role") + _BYTES_PER_ROW


def _collect_part_rows(rows: DataFrame) -> DataFrame:
    """Flag faults and collect each `part` into a sorted `rows` array.

    Expects a `copy` column that numbers the occurrences of each role and text from 1.
    """
    last_character = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    is_duplicate = (col("copy") > 1).alias("is_copy")
    fault = (
        when(last_character == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_character.isin(*".!?"), "truncated")
    )
    row = struct("turn", "role", "text", is_duplicate, fault.alias("fault"))
    return rows.groupBy("key", "part").agg(sort_array(collect_list(row)).alias("rows"))


def _build_single_parts(rows: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("key", "role", "text").orderBy("turn")
    )
    ranked = rows.repartition("key").withColumns(
        {"copy": rank, "part": lit(0).cast("bigint")}
    )
    return _collect_part_rows(ranked).withColumns(
        {
            "is_whole": lit(True),
            "is_last": lit(True),
            "row_before": lit(None).cast("struct<turn: bigint, role: string>"),
            "entry": lit(edits.START_STATE),
            "exit": lit(edits.FINAL_VECTOR),
        }
    )


def _build_linked_parts(
    rows: DataFrame, tables: edits.EditTables, part_bytes: int
) -> DataFrame:
    """Split long conversations into parts, each with its previous row, entry state and exit vector."""

    @arrow_udf("binary")
    def compute_transfers(parts: pa.Array) -> pa.Array:
        transfers = [
            tables.transfer(part.values.to_numpy()).tobytes() for part in parts
        ]
        return pa.array(transfers, pa.binary())

    def link_parts(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        transfers = flatten_to_bytes(parts["transfer"].combine_chunks())[0].view(
            np.int16
        )
        entries, exits = edits.chain_parts(
            transfers.reshape(len(parts), len(tables.vectors), -1)
        )
        return pa.table(
            {
                "key": parts["key"],
                "part": parts["part"],
                "is_last": np.arange(len(parts)) == len(parts) - 1,
                "row_before": parts["last"].take(
                    pa.array([None, *range(len(parts) - 1)], "int64")
                ),
                "entry": pa.array(entries, pa.int32()),
                "exit": pa.array(exits, pa.int32()),
            }
        )

    # The generated IDs break ties between duplicate rows. Materializing them keeps them stable.
    helper_cols = {"serial": monotonically_increasing_id(), "digest": sha2("text", 256)}
    rows = settle(rows.withColumns(helper_cols))
    rows = settle(
        with_ordered_columns(
            rows, ["key", "role", "digest"], ["turn", "serial"], copy=row_number()
        )
    )
    order_by = ["turn", "role", "text", "copy"]
    rows = with_ordered_columns(
        rows, ["key"], order_by, filled=running_sum(_estimate_row_bytes())
    )
    parts = settle(
        _collect_part_rows(rows.withColumn("part", expr(f"filled DIV {part_bytes}")))
    )

    last_row = (
        element_at("rows", -1).dropFields("text", "is_copy", "fault").alias("last")
    )
    summaries = parts.select(
        "key", "part", last_row, compute_transfers(_encode_symbols()).alias("transfer")
    )
    link_exprs = (
        "key",
        "part",
        "true AS is_last",
        "last AS row_before",
        "0 AS entry",
        "0 AS exit",
    )
    schema = summaries.selectExpr(*link_exprs).schema.toNullable()
    links = summaries.groupBy("key").applyInArrow(link_parts, schema)
    return join_summary(parts, links, ["key", "part"]).withColumn(
        "is_whole", lit(False)
    )


def _encode_symbols() -> Column:
    def encode_row(row: Column) -> Column:
        position = array_position(lit(list(edits.ROLE_INITIALS)), _role_initial(row))
        role = when(position > 0, position - 1).otherwise(edits.OTHER_ROLE)
        return (
            when(row["fault"].isNull(), role)
            .when(row["fault"] == "truncated", role + edits.TRUNCATED)
            .otherwise(edits.UNUSABLE)
            .cast("tinyint")
        )

    return transform("rows", encode_row)


def _role_initial(row: Column) -> Column:
    return substring(row["role"], 1, 1)


def _repair_parts(parts: DataFrame, tables: edits.EditTables) -> DataFrame:
    @arrow_udf(
        "struct<cost: bigint, audit: string, sources: array<int>, roles: array<int>>"
    )
    def find_edits(symbols: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        inputs = (symbols.flatten(), symbols.value_lengths(), entries, exits)
        return _group_edits_by_part(
            tables.trace(*(values.to_numpy() for values in inputs))
        )

    def is_illegal_transition(row: Column, index: Column) -> Column:
        prev_role = coalesce(
            _role_initial(get("rows", index - 1)), _role_initial(col("row_before"))
        )
        return ~concat(prev_role, _role_initial(row)).isin(*_VALID_ROLE_TRANSITIONS)

    def build_repaired_row(source: Column, new_role: Column) -> Column:
        role = coalesce(
            get(lit(_ASSIGNABLE_ROLES), new_role), get("rows", source)["role"]
        )
        text = coalesce(get("rows", source)["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    def count_faults(kind: str) -> Column:
        return size(F.filter("rows", lambda row: row["fault"] == kind))

    end_marker = array_repeat(
        lit(edits.END).cast("tinyint"), col("is_last").cast("int")
    )
    edited = parts.withColumn(
        "edits", find_edits(concat(_encode_symbols(), end_marker), "entry", "exit")
    )
    turns = array_compact(array_union(array("row_before.turn"), "rows.turn"))
    gaps = try_subtract(array_max(turns), array_min(turns)) - size(turns) + 1
    metrics = {
        "gaps": coalesce(gaps, lit(0)),
        **{kind: count_faults(kind) for kind in ("blank", "duplicate", "truncated")},
        "illegal": size(F.filter("rows", is_illegal_transition)),
        "cost": col("edits.cost"),
    }
    return edited.select(
        "key.conv_id",
        "part",
        "is_whole",
        "is_last",
        *(metrics[name].cast("bigint").alias(name) for name in REPAIR_METRICS),
        "edits.audit",
        zip_with("edits.sources", "edits.roles", build_repaired_row).alias("repaired"),
    )


def _group_edits_by_part(script: edits.EditScript) -> pa.Array:
    """Return each part's cost and edit codes, plus each repaired row's source index and new role.

    The source index is -1 for inserted rows, and the new role is -1 for kept rows.
    """

    def compute_offsets(part_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(part_ids, np.arange(len(script.costs) + 1)).astype(
            np.int32
        )

    buffers = map(pa.py_buffer, (compute_offsets(script.owners), script.letters))
    in_output = script.letters != ord("D")
    sources = np.where(script.letters == ord("I"), -1, script.rows)
    roles = np.where(script.letters == ord("K"), -1, script.assistant_is_due)
    lists = (
        pa.ListArray.from_arrays(
            compute_offsets(script.owners[in_output]),
            values[in_output].astype(np.int32),
        )
        for values in (sources, roles)
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(script.costs),
            pa.StringArray.from_buffers(len(script.costs), *buffers),
            *lists,
        ],
        ["cost", "audit", "sources", "roles"],
    )


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals, audits, digest, separator = Counter(), [], hashlib.sha256(), b""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        (part,) = row.to_pylist()
        totals.update({name: part[name] for name in REPAIR_METRICS})
        audits.append(part["audit"])
        if part["transcript"]:
            digest.update(separator + part["transcript"])
            separator = b"\n"
        if part["is_last"]:
            string_cols = {
                "audit": ["".join(audits)],
                "repaired_sha256": [digest.hexdigest()],
            }
            yield pa.record_batch(
                {
                    "key": row["key"],
                    **{n: [totals[n]] for n in REPAIR_METRICS},
                    **string_cols,
                }
            )
            totals, audits, digest, separator = Counter(), [], hashlib.sha256(), b""
