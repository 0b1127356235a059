"""Test the change feed, replay of both logs, and cohorts. All requests are synthetic."""

import random
from datetime import date, datetime, timedelta

import pytest
from tests.support.building import START, delete, make_model, rows
from tests.support.comparing import bag
from tests.support.simulating import deduplicate_and_sort
from tillbook.directory.timeline import status_changes
from tillbook.insights.retention import build_monthly_cohorts
from tillbook.plans.jobs import replay_server


def at_minute(minutes: int) -> datetime:
    return START + timedelta(minutes=minutes)


def test_cohorts_include_inactive_months(spark):
    sales = rows(
        "party_id sale_ts total deleted",
        ("a", datetime(2025, 11, 30), "10", None),
        ("a", datetime(2025, 12, 1), "x", None),
        ("a", datetime(2026, 2, 1), "-3", None),
        ("b", datetime(2025, 11, 1), "5", "N"),
        ("b", datetime(2025, 10, 1), "5", "S"),
        ("b", datetime(2026, 3, 16), "5", None),
        ("b", None, "5", None),
        (None, datetime(2026, 1, 1), "5", None),
    )
    model = make_model(
        spark, sale_headers=[{"id": str(n), **sale} for n, sale in enumerate(sales)]
    )

    cohorts_df = build_monthly_cohorts(model, date(2026, 3, 15)).drop("tenant_id")

    assert sorted(bag(cohorts_df)) == [
        ("2025-11", "2025-11", 2, 2, 0, 0, 100, 15),
        ("2025-11", "2025-12", 2, 1, 0, 1, 50, 0),
        ("2025-11", "2026-01", 2, 0, 0, 1, 0, 0),
        ("2025-11", "2026-02", 2, 1, 1, 0, 50, -3),
        ("2025-11", "2026-03", 2, 0, 0, 1, 0, 0),
    ]
