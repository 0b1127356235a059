"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import table, with_clashing_columns
from tests.llm.plain_repair import find_min_cost_edits, build_reference_report
from tests.support.comparing import index_by_key
from tillbook.llm import edit_tables
from tillbook.llm.conversations import (
    REPAIR_METRICS,
    PART_BYTES,
    repair_conversations,
    build_repair_report,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(3)
    roles = ["user", "assistant"] * 5 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    texts = ["Yes.", "No! \t\n", "Why?", "and so", "é. ", "", " \v", None]
    turns = [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * num_turns)]),
            rng.choice(roles),
            rng.choice([*texts, *[f"Line {i}."] * 12]),
        )
        for conv_id, num_turns in [
            (None, 9),
            (0, 400),
            *((n, n % 12 + 1) for n in range(1, 150)),
        ]
        for i in range(num_turns)
    ]
    long_text_turns = [
        (200, 1, "user", "word " * 100_000 + "end."),
        (200, 2, "assistant", "Done."),
    ]
    return turns + turns[::9] + long_text_turns + [(201, 1, "user", "Again.")] * 60


@pytest.mark.parametrize("block_rows", [1, 2, 3, 4])
def test_edit_tables_return_first_min_cost_script_for_all_short_sequences(block_rows):
    alphabet = range(edit_tables.UNUSABLE + 1)
    sequences = [seq for length in range(5) for seq in product(alphabet, repeat=length)]
    symbols = np.array(
        [symbol for seq in sequences for symbol in (*seq, edit_tables.END)]
    )
    lengths = np.array([len(seq) + 1 for seq in sequences])

    tables = edit_tables.EditTables(block_rows=block_rows)
    script = tables.trace(symbols, lengths, *np.zeros((2, len(sequences)), int))

    def make_row(position: int, symbol: int) -> tuple:
        ending = "." * (symbol < edit_tables.TRUNCATED)
        return (
            position,
            "suax"[symbol % 4],
            f"{position}{ending}" * (symbol != edit_tables.UNUSABLE),
        )

    for i, seq in enumerate(sequences):
        ops = script.letters[script.owners == i].tobytes().decode()
        rows = [make_row(*indexed_symbol) for indexed_symbol in enumerate(seq)]
        assert (script.costs[i], ops) == find_min_cost_edits(rows)[:2]


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 700], ids=["whole", "in parts"])
def test_edge_case_repairs_match_reference(spark, part_bytes):
    rows = make_edge_case_turns()
    turns_df = table(spark, rows, TURN_SCHEMA)
    expected_rows = [*rows, (999, None, None, None)]

    parts_df = repair_conversations(
        with_clashing_columns(turns_df), part_bytes=part_bytes
    )
    report_df = build_repair_report(parts_df, table(spark, expected_rows, TURN_SCHEMA))

    actual = index_by_key(
        report_df, "conv_id", *REPAIR_METRICS, "audit", "repaired_sha256"
    )
    assert actual == build_reference_report(
        rows, {conv_id for conv_id, *_ in expected_rows}
    )
    assert (parts_df.filter("conv_id = 0").count() > 50) == (part_bytes < PART_BYTES)


def test_repair_respects_edit_costs(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 2, "user", "Hello."),
    ]
    turns = table(spark, [*turns, (1, 5, "user", "More?")], TURN_SCHEMA)

    default = repair_conversations(turns).first()
    high_delete_cost = repair_conversations(turns, edit_tables.Costs(delete=6)).first()

    assert (default.audit, default.cost, default.gaps, default.illegal) == (
        "KDKR",
        3,
        2,
        2,
    )
    assert default.repaired == [
        ("system", "Be brief."),
        ("user", "Hello."),
        ("assistant", "More?"),
    ]
    assert (high_delete_cost.audit, high_delete_cost.cost) == ("RRKR", 3)


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], TURN_SCHEMA)

    assert build_repair_report(repair_conversations(empty_df), empty_df).isEmpty()
