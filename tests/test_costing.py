"""Tests for point-in-time cost lookups as of the sale date. All test data is synthetic."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.support.building import delete, rows, upsert
from tests.support.comparing import bag, index_by_key
from tillbook.operators import ordering
from tillbook.operators.as_of import as_of
from tillbook.schema import PRODUCTS
from tillbook.session import stage


def march_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 3, day, hour)


def make_cost_update(
    batch_no: int, product_id: str, cost: str | None, day: int
) -> dict:
    record = {"id_original": product_id, "cost": cost}
    return upsert(batch_no, PRODUCTS, record, received_at=march_datetime(day, 23))


@pytest.mark.parametrize(
    "window_rows", [ordering.MAX_WINDOW_ROWS, 5], ids=["whole", "in ranges"]
)
def test_as_of_join_matches_brute_force_lookup(spark, monkeypatch, window_rows):
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", window_rows)
    rng = random.Random(1)
    keys = [None, "a", "b", *["hot"] * 6]
    timestamps = [None, *range(40)]
    left_rows = [
        (n, rng.choice([*keys, "bare"]), rng.choice(timestamps)) for n in range(300)
    ]
    versions = [
        (rng.choice(keys), rng.choice(timestamps), rng.randrange(99)) for _ in range(40)
    ]

    joined_df = as_of(
        spark.createDataFrame(left_rows, "n int, key string, moment int"),
        spark.createDataFrame(versions, "key string, moment int, value int"),
        ["key"],
        "moment",
        "value",
    )

    def brute_force_lookup(key, ts):
        candidates = (version for version in versions if None not in (*version, ts))
        return max(
            (v for k, valid_from, v in candidates if k == key and valid_from <= ts),
            default=None,
        )

    assert index_by_key(joined_df, "n", "value") == {
        n: brute_force_lookup(key, ts) for n, key, ts in left_rows
    }


def test_as_of_join_plan_uses_equi_join_without_window(spark, capsys):
    df = spark.range(100).select(lit("hot").alias("key"), col("id").alias("moment"))

    as_of(
        df, df.withColumn("value", col("moment")), ["key"], "moment", "value"
    ).explain()

    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("NestedLoop", "Cartesian", "Window")
    )


def test_as_of_join_skips_lookups_before_earliest_version(spark, monkeypatch):
    left_df = spark.range(1000).select(
        lit("hot").alias("key"), col("id").alias("moment")
    )
    versions_df = left_df.filter("moment = 990").withColumn("value", lit(1))
    staged_counts = []
    monkeypatch.setattr(
        "tillbook.operators.as_of.stage",
        lambda df: staged_counts.append(df.count()) or stage(df),
    )

    joined_df = as_of(left_df, versions_df, ["key"], "moment", "value")

    assert max(staged_counts) == 10
    assert bag(joined_df, "value") == {(None,): 990, (1,): 10}
