"""Test reports against hand-calculated values."""

from collections import defaultdict
from datetime import date

import pytest

from tests.support.building import OTHER_STORE, STORE, make_model, rows
from tests.support.comparing import bag, index_by_key
from tests.support.worked_example import PERIOD, TABLES
from tillbook import open_model
from tillbook.defaults import REPORT_PERIOD
from tillbook.operators.sales import is_live
from tillbook.reports import kpis, rankings
from tillbook.schema import SALES


@pytest.fixture(scope="module")
def model(spark):
    return make_model(spark, **TABLES)


def collect_reports(reports_df) -> dict[str, list[tuple]]:
    rows_by_type = defaultdict(list)
    for row in sorted(reports_df.collect(), key=lambda row: row.position):
        rows_by_type[row.report_type].append((row.label, row.total, row.qty))
    return rows_by_type


def test_kpis(model):
    current = index_by_key(
        kpis.store_kpis(model, PERIOD), "tenant_id", *kpis.build_kpi_columns()
    )
    legacy = index_by_key(
        kpis.store_kpis_by_units(model, PERIOD), "tenant_id", *kpis.build_kpi_columns()
    )

    assert current[STORE] == pytest.approx(
        (4, 180, 45, 1, 30, 150, 500, 250 / 3, 100, 30)
    )
    assert legacy[STORE] == pytest.approx(
        (5, 250, 50, 1.8, 30, 220, 2200 / 3, 88, 100, 30)
    )
    assert current[OTHER_STORE] == (0,) * 10
    assert current.keys() == {STORE, OTHER_STORE}


def test_default_rankings(model):
    assert collect_reports(rankings.store_rankings(model, PERIOD)) == {
        "product": [("Coffee", 100, 3), ("N/D", 50, 5)],
        "group": [("N/D", 90, 6), ("Drinks", 60, 2)],
        "section": [("N/D", 90, 6), ("Grocery", 60, 2)],
        "manufacturer": [("N/D", 90, 6), ("Roaster", 60, 2)],
        "supplier": [("N/D", 90, 6), ("Wholesaler", 60, 2)],
        "seller": [("Bia", 100, 1), ("Vendedor v7", 50, 1)],
        "payment": [("CASH", 110, 1), ("f9", 50, 1)],
        "customer": [("Bakery", 100, 2), ("CONSUMIDOR", 50, 1)],
        "operator": [("Ana", 100, 2), ("u9", 50, 1)],
        "terminal": [("T1", 100, 2), ("N/D", 50, 1)],
        "hour": [("10h", 50, 1), ("9h", 100, 2)],
        "day": [("10/01/2026", 150, 2), ("11/01/2026", 0, 1)],
    }


def test_legacy_rankings(model):
    legacy_df = rankings.store_rankings(
        model, PERIOD, ["header_seller", "clock_hour"], counted=is_live
    )

    assert collect_reports(legacy_df) == {
        "header_seller": [("N/D", 250, 5)],
        "clock_hour": [("9h", 130, 3), ("10h", 50, 1), ("12h", 70, 1)],
    }


def test_sales_totals_reconcile_across_dimensions(spark, mixed_folder):
    dimensions = ["hour", "day", "terminal", "operator", "customer"]

    reports_df = rankings.store_rankings(
        open_model(spark, mixed_folder), REPORT_PERIOD, dimensions, None
    )

    totals_df = reports_df.groupBy("tenant_id", "report_type").sum("total", "qty")
    assert set(bag(totals_df.drop("report_type")).values()) == {len(dimensions)}


def test_model_without_sales_returns_zero_kpis_and_empty_rankings(spark):
    empty_model = make_model(spark)

    assert SALES in empty_model.gaps()
    assert set(kpis.store_kpis(empty_model, PERIOD).drop("tenant_id").first()) == {0}
    assert rankings.store_rankings(empty_model, PERIOD).isEmpty()


def test_missing_column_is_treated_as_null(model):
    partial_model = model.with_tables({SALES: model[SALES].drop("normal", "terminal")})

    assert partial_model.gaps() == [
        "families",
        "sale_headers.terminal",
        "sale_headers.normal",
    ]
    report_df = rankings.store_rankings(partial_model, PERIOD, ["terminal"])
    assert collect_reports(report_df) == {"terminal": [("N/D", 250, 5)]}
