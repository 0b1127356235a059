"""Test the shared operators against brute-force results, forcing the code paths for skewed keys."""

import random
from collections import Counter
from datetime import date
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tests.support.comparing import bag, index_by_key
from tillbook import open_model
from tillbook.defaults import REPORT_PERIOD
from tillbook.operators import frames, ordering, sales
from tillbook.operators.components import find_connected_components
from tillbook.schema import ITEMS, SALES


def compute_expected_window_values(group_rows: list[tuple]) -> list[tuple]:
    values = [value for _, _, value in group_rows]

    def drop_nulls(items: list) -> list:
        return [value for value in items if value is not None]

    return [
        (
            *row,
            index + 1,
            sum(drop_nulls(values[: index + 1])),
            min(drop_nulls(values[: index + 1]), default=None),
            max(drop_nulls(values), default=None),
            next(reversed(drop_nulls(values[:index])), None),
            next(iter(drop_nulls(values[index + 1 :])), None),
        )
        for index, row in enumerate(group_rows)
    ]


@pytest.mark.parametrize(
    "window_rows", [0, 50, 10_000], ids=["ranges", "both", "windows"]
)
def test_ordered_columns_are_independent_of_partitioning_strategy(
    spark, settings, monkeypatch, window_rows
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", window_rows)
    rng = random.Random(3)
    # The middle of the skewed group is all null, so values must propagate across whole ranges.
    input_rows = [
        (
            rng.choice("hhhhhhhhabc"),
            number,
            None if 60 < number < 240 else rng.choice([None, -2, 5, 9]),
        )
        for number in range(300)
    ]
    window_columns = {
        "position": ordering.row_number(),
        "so_far": ordering.running_sum("value"),
        "least": ordering.running_min("value"),
        "greatest": ordering.group_aggregate(F.max, "value"),
        "before": ordering.previous_non_null("value"),
        "after": ordering.next_non_null("value"),
    }
    df = spark.createDataFrame(input_rows, "kind string, number int, value int")

    result_df = ordering.with_ordered_columns(
        df, ["kind"], [desc("number")], **window_columns
    )

    groups = groupby(
        sorted(input_rows, key=lambda row: (row[0], -row[1])), key=lambda row: row[0]
    )
    expected = Counter(
        row
        for _, group_rows in groups
        for row in compute_expected_window_values(list(group_rows))
    )
    assert bag(result_df, *df.columns, *window_columns) == expected


@pytest.mark.parametrize("limit", [3, 1500, None])
def test_top_k_without_partition_keys(spark, settings, limit):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    result_df = ordering.top_k(spark.range(2000), [], [desc("id")], limit)

    assert index_by_key(result_df, "position", "id") == {
        n: 2000 - n for n in range(1, (limit or 2000) + 1)
    }


def test_connected_components_follow_long_chains_within_scope(spark):
    chain = random.Random(5).sample(range(100), 100)
    links = [
        ("a", node, link_id)
        for link_id, pair in enumerate(pairwise(chain))
        for node in pair
    ]
    links += [("b", node, 0) for node in range(50, 400)] + [
        ("b", 1, 1),
        ("b", 2, None),
        ("b", 3, None),
    ]
    links_df = spark.createDataFrame(links, "store string, node int, tie int")

    roots_df = find_connected_components(links_df, "node", "tie", ["store"])

    expected = [("a", node, 0) for node in range(1, 100)] + [
        ("b", n, 50) for n in range(51, 400)
    ]
    assert bag(roots_df) == Counter(expected)


@pytest.mark.parametrize(
    "most_stores", [2, 100], ids=["too many to broadcast", "broadcast"]
)
def test_prefiltering_sale_lines_loses_no_rows(
    spark, mixed_folder, monkeypatch, most_stores
):
    monkeypatch.setattr(sales, "MAX_BROADCAST_STORES", most_stores)
    model = open_model(spark, mixed_folder)
    sales_df = sales.filter_sales(model[SALES], sales.is_live(), REPORT_PERIOD)

    prefiltered_df = sales.get_sale_lines(model, ITEMS, sales_df)

    assert bag(prefiltered_df) == bag(
        sales.get_sale_lines(model, ITEMS, sales_df, all_dates=True)
    )


@pytest.mark.parametrize(
    ("words", "most"), [(frames.MAX_SIEVE_WORDS, 2_000), (20, 9_000)]
)
def test_bloom_filter_split_preserves_rows_without_false_negatives(
    spark, settings, monkeypatch, words, most
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_SIEVE_WORDS", words)
    df = spark.range(10_000).selectExpr("string(nullif(id, 1)) AS key")
    keys_df = df.filter("key LIKE '%0'")

    candidates, non_matches = map(bag, frames.split_by_bloom_filter(df, keys_df))

    assert candidates + non_matches == bag(df)
    assert bag(keys_df) <= candidates and candidates.total() < most
