"""Tests for query edge cases against hand-computed results.

All stores, people and tax ids are synthetic.
"""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support.building import (
    OTHER_STORE,
    START,
    STORE,
    STORES,
    make_arrow_table,
    delete,
    rows,
    upsert,
)
from tests.support.comparing import bag, index_by_key
from tillbook.audit import queries as audit
from tillbook.directory import queries as directory
from tillbook.extract import jobs as extract_jobs
from tillbook.extract import queries as extract
from tillbook.insights import queries as insights
from tillbook.plans import queries as plans
from tillbook.reports import queries as reports
from tillbook.running import run_in_scratch_warehouse
from tillbook.schema import ITEMS, PAYMENTS, PRODUCTS, SALES

JAN_1, FEB_28, MAR_8, MAR_15 = (
    date(2026, *day) for day in ((1, 1), (2, 28), (3, 8), (3, 15))
)
ONE_MICROSECOND = timedelta(microseconds=1)

STORE_FIXTURE = {
    SALES: rows(
        "id sale_ts total deleted terminal party_id",
        ("1", datetime(2025, 12, 31, 23, 59), "1000", None, "1", None),
        ("2", datetime(2026, 1, 1), "80", "N", "1", "ana"),
        ("3", datetime(2026, 2, 28, 23, 59), "20", None, "2", "anna"),
        ("4", datetime(2026, 2, 1), "500", "S", "1", "bia"),
        ("5", datetime(2026, 3, 8), "8", None, "1", None),
        ("6", datetime(2026, 3, 15), None, None, "1", None),
    ),
    ITEMS: rows(
        "id sale_id product_id seller_id quantity total",
        ("1", "2", "tea", "1", "4", "80"),
        ("2", "3", "soap", "1", "3", "15"),
        ("3", "3", "ghost", "2", "1,5", "5"),
        ("4", "4", "tea", "1", "25", "500"),
    ),
    PAYMENTS: rows(
        "id sale_id method_id amount",
        ("a", "2", "1", "100"),
        ("b", "2", "2", "20"),
        ("c", "3", "TROCO", ""),
        ("d", "4", "1", "500"),
    ),
    PRODUCTS: rows(
        "id name cost group_id manufacturer_id supplier_id",
        ("tea", "Tea", "10", "1", "1", "bia"),
        ("soap", "Soap", "1", "2", "9", None),
    ),
    "product_groups": rows(
        "id name section_id", ("1", "Hot drinks", "1"), ("2", None, "1")
    ),
    "sections": rows("id name", ("1", "Grocery")),
    "manufacturers": rows(
        "tenant_id id name", (STORE, "1", "Leaf"), (OTHER_STORE, "9", "Foam")
    ),
    "sellers": rows("id name commission", ("1", "Rui", "2.5"), ("2", "Eva", "2,5")),
    "payment_methods": rows("id name", ("1", "Cash"), ("2", "TROCO")),
    "parties": rows(
        "id name city tax_id",
        ("ana", "Ana Luz", "Rio", None),
        ("anna", " ana  LUZ", "rio ", "123.456.789-01"),
        ("luz", "A. Luz", None, "12345678901"),
        ("bia", "Bia", None, "00000000000"),
        ("bia2", "Bia", None, "00000000000"),
    ),
    "app_users": rows(
        "user_id name phone", (1, "Ivo", "11"), (2, None, "22"), (3, "Zé", "33")
    ),
    "user_stores": rows("user_id store_id", (2, 1), (1, 1), (1, 2), (3, 3)),
    "web_requests": rows(
        "request_id user_id period start_date end_date",
        (1, 1, "last_7_days", None, None),
        (2, 1, "custom", "2026-01-01", "2026-02-28"),
        (3, 1, "custom", "2026-02-28", "2026-01-01"),
        (4, 1, "custom", "2026-02-30", "2026-03-01"),
        (5, 3, "today", None, None),
        page="dashboard",
        store_id=1,
        requested_at=datetime(2026, 3, 15, 9),
    ),
}


@pytest.fixture(scope="module")
def folder_of(tmp_path_factory):
    def write_tables(**tables: list[dict]) -> str:
        folder = tmp_path_factory.mktemp("tables")
        for name, records in {"stores": STORES, **tables}.items():
            pq.write_table(make_arrow_table(name, records), folder / f"{name}.parquet")
        return str(folder)

    return write_tables


@pytest.fixture(scope="module")
def shop(folder_of) -> str:
    return folder_of(**STORE_FIXTURE)


def assert_rows(df, *expected: tuple) -> None:
    """Assert that `df` contains the expected rows, in any order.

    If `df` has a `tenant_id` column, filter to `STORE` and drop that column first.
    """
    if "tenant_id" in df.columns:
        df = df.filter(df["tenant_id"] == STORE).drop("tenant_id")
    actual = list(map(tuple, df.collect()))
    assert len(actual) == len(expected) and all(
        row in actual for row in expected
    ), actual


def test_user_portfolio_kpis(spark, shop):
    assert_rows(
        reports.user_portfolio_kpis(spark, shop),
        (1, 2, 2, 100, 50, 1),
        (2, 1, 2, 100, 50, 1),
    )


def test_chart_series(spark, shop):
    assert_rows(
        reports.chart_series(spark, shop),
        (
            "product",
            ["Tea", "Soap", "N/D"],
            [80, 15, 5],
            ["R$ 80,00", "R$ 15,00", "R$ 5,00"],
        ),
        ("day", ["01/01/2026", "28/02/2026"], [80, 20], ["R$ 80,00", "R$ 20,00"]),
    )


def test_category_margin_rollup(spark, shop):
    assert_rows(
        reports.category_margin_rollup(spark, shop),
        ("group", "Grocery", "Hot drinks", 80, 40, 50),
        ("group", "Grocery", "N/D", 15, 3, 80),
        ("group", "N/D", "N/D", 5, 0, 100),
        ("section", "Grocery", "ALL", 95, 43, pytest.approx(54.736842)),
        ("section", "N/D", "ALL", 5, 0, 100),
        ("store", "ALL", "ALL", 100, 43, pytest.approx(57)),
    )


def test_seller_commissions(spark, shop):
    assert_rows(
        reports.seller_commissions(spark, shop),
        ("1", JAN_1, "Rui", 1, 80, 2),
        ("1", date(2026, 2, 1), "Rui", 1, 15, 0.375),
        ("2", date(2026, 2, 1), "Eva", 1, 5, None),
    )


def test_next_abc_class_starts_at_exactly_80_and_95_percent(spark, shop):
    assert_rows(
        reports.product_abc_classes(spark, shop),
        ("tea", 1, 80, 80, "A"),
        ("soap", 2, 15, 95, "B"),
        ("ghost", 3, 5, 100, "C"),
    )


def test_reconciliation_tolerates_exactly_one_cent_difference(spark, folder_of):
    payments = [("1", "A", "1", "12.01"), ("2", "A", "2", "2"), ("3", "B", "1", "10")]
    folder = folder_of(
        sale_headers=rows("id", ("A",), ("B",), ("C",), total="10"),
        sale_items=rows("id sale_id total", ("1", "A", "9.99"), ("2", "B", "10.0101")),
        sale_payments=rows("id sale_id method_id amount", *payments),
        payment_methods=STORE_FIXTURE["payment_methods"],
    )

    assert_rows(
        audit.reconcile_sale_totals(spark, folder),
        ("B", 10, 10.0101, 10, True, False),
        ("C", 10, 0, 0, True, True),
    )


def test_payment_exactly_one_hour_later_is_not_a_duplicate(spark, folder_of):
    hour_later = START + timedelta(hours=1)
    same_amount_rows = [
        ("b", "5", START),
        ("a", "5.0", START),
        ("c", "5", hour_later),
        ("d", "5.00", hour_later + ONE_MICROSECOND),
    ]
    payments = rows(
        "id amount created_at", *same_amount_rows, sale_id="A", method_id="1"
    )
    folder = folder_of(sale_payments=payments)

    assert_rows(
        audit.resent_payments(spark, folder),
        ("d", "A", 5, "a", hour_later + ONE_MICROSECOND),
    )


def test_high_water_marks(spark, folder_of):
    folder = folder_of(
        sale_headers=rows("id", ("9",), ("10",), ("1" * 19,)),
        lookups=rows(
            "table_name id", ("sellers", "x"), ("sections", "4"), ("unheard_of", "5")
        ),
    )

    marks_df = audit.high_water_marks(spark, folder)

    assert_rows(
        marks_df.filter("row_count > 0"),
        (SALES, "9", 10, 3),
        ("sellers", "x", 0, 1),
        ("sections", "4", 4, 1),
    )
    assert bag(marks_df.filter("row_count = 0"), "max_id", "max_numeric_id") == {
        ("0", 0): 21
    }


def test_restated_days(spark, folder_of):
    redated_sale = {"id_original": "2", "sale_ts": "2026-02-28"}
    unchanged_sale = {"id_original": "1", "total": "1e3"}
    new_sale = {"id_original": "7", "sale_ts": "2026-03-16"}
    batches = [upsert(1, SALES, redated_sale, unchanged_sale, new_sale), delete(2, "6")]

    assert_rows(
        plans.restated_days(
            spark, folder_of(sale_headers=STORE_FIXTURE[SALES], sync_batches=batches)
        ),
        (JAN_1, 1, 0, 80, 0),
        (FEB_28, 1, 2, 20, 100),
        (MAR_15, 1, 0, 0, 0),
    )


def test_findings_before_and_after_ingest(spark, folder_of):
    items = {"id_original": "8", "sale_id": "5"}, {
        "id_original": "9",
        "sale_id": "unknown",
    }
    folder = folder_of(
        **STORE_FIXTURE, sync_batches=[upsert(1, ITEMS, *items), delete(2, "4")]
    )

    assert_rows(
        plans.audit_after_ingest(spark, folder),
        ("ITEM_SEM_VENDA", 0, 1, 0),
        ("VENDA_SEM_ITENS", 1, 0, 2),
        ("VENDA_SEM_PAGAMENTO", 0, 0, 3),
        ("LIXO_VENDA_ELIMINADA", 1, 0, 0),
    )


def source_rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    """Build source rows with sequential `row_key` values starting at 1."""
    records = rows(columns, *values, **common_fields)
    return [
        row | {"row_key": bytes([row_key])} for row_key, row in enumerate(records, 1)
    ]


def run_and_collect_flags(job, spark, folder: str) -> list[str | None]:
    written_df = run_in_scratch_warehouse(job, spark, folder).read("source_rows")
    return [row.pending for row in written_df.orderBy("row_key").collect()]


def test_change_detection_ignores_formatting_differences(spark, folder_of):
    sales = [
        (1, Decimal(5), " 1\0", "N"),
        (2, Decimal(6), None, None),
        (3, Decimal(5), "1", "S"),
    ]
    folder = folder_of(
        source_rows=source_rows("id total terminal pending", *sales, table_name=SALES),
        sale_headers=rows("id", ("1",), ("2",), total="5.00", terminal="1"),
    )

    assert_rows(
        extract.detect_changes(spark, folder),
        ("02", "2", "update", "total,terminal", False),
        ("03", "3", "insert", None, True),
    )
    assert run_and_collect_flags(extract_jobs.flag_changed_sales, spark, folder) == [
        "N",
        "S",
        "S",
    ]


def test_delivery_at_exact_edit_timestamp_clears_pending_flag(spark, folder_of):
    received_at = START + timedelta(minutes=1)
    edits = [
        (1, received_at, "S"),
        (2, received_at + ONE_MICROSECOND, "S"),
        (3, START, None),
    ]
    folder = folder_of(
        source_rows=source_rows("id changed_at pending", *edits, table_name=PRODUCTS),
        sync_batches=[upsert(1, PRODUCTS, *({"id_original": key} for key in "123"))],
    )

    assert_rows(
        extract.acknowledge_deliveries(spark, folder),
        (PRODUCTS, "01", "N", 1),
        (PRODUCTS, "02", "S", None),
    )
    assert run_and_collect_flags(extract_jobs.acknowledge, spark, folder) == [
        "N",
        "S",
        None,
    ]


def test_backlog_at_cutoff_boundary(spark, folder_of):
    cutoff = datetime(2026, 1, 1)
    records = source_rows(
        "table_name id sale_id sale_ts pending",
        (SALES, 1, None, cutoff, "S"),
        (SALES, 2, None, cutoff - ONE_MICROSECOND, "S"),
        (SALES, 3, None, None, "S"),
        (ITEMS, 1, 1, None, "S"),
        (PAYMENTS, None, 2, None, "S"),
        (PAYMENTS, None, 2, None, None),
    )
    folder = folder_of(source_rows=records)

    assert_rows(
        extract.pending_backlog(spark, folder),
        (SALES, 3, 1, 2, 1, START),
        (ITEMS, 1, 1, 0, 1, START),
        (PAYMENTS, 1, 0, 1, 0, None),
    )
    flags = index_by_key(
        extract.backlog_maintenance(spark, folder), "row_key", "pending"
    )
    assert flags == {"01": "S", "02": "N", "03": "S", "04": "S", "05": "N", "06": "S"}


def test_directory_listings_and_owner_groups(spark, shop):
    assert_rows(
        directory.users_by_store(spark, shop).drop("tenant_id", "tax_id"),
        (1, 1, "One", True, 2, [1, 2], ["Ivo", None], ["11", "22"]),
        (3, 2, "Three", False, 1, [3], ["Zé"], ["33"]),
        (2, 3, "Two", True, 1, [1], ["Ivo"], ["11"]),
    )
    assert_rows(
        directory.stores_by_user(spark, shop),
        (1, 1, "One", 1, True),
        (1, 2, "Two", 2, False),
        (2, 1, "One", 1, True),
    )
    owners_df = insights.group_stores_by_owner(spark, shop).drop("tenant_id")
    assert_rows(owners_df, (1, 1, 2, 2), (2, 1, 2, 2), (3, 3, 1, 1))


def test_finds_and_merges_duplicate_customers(spark, shop):
    assert_rows(
        insights.find_duplicate_customers(spark, shop),
        *((party, "ana", 3) for party in ("ana", "anna", "luz")),
        *((party, party, 1) for party in ("bia", "bia2")),
    )
    assert_rows(
        insights.rank_merged_customers(spark, shop), ("ana", "Ana Luz", 1, 100, 2, 2)
    )


def test_best_sellers(spark, shop):
    assert bag(insights.approx_best_sellers(spark, shop)) == Counter(
        [("Tea", 1), ("Soap", 1)]
    )


def test_frequent_itemset_lift(spark, folder_of):
    baskets = dict(enumerate(["aab"] * 5 + ["ac"] * 4 + ["d"] * 11))
    items = [
        (f"{n}-{pos}", str(n), product)
        for n in baskets
        for pos, product in enumerate(baskets[n])
    ]
    folder = folder_of(
        sale_headers=[{"id": str(sale_id)} for sale_id in baskets],
        sale_items=rows("id sale_id product_id", *items),
    )

    lift = (5 / 20) / (9 / 20 * 5 / 20)
    assert_rows(
        insights.find_frequent_itemsets(spark, folder),
        (["a", "b"], 5, pytest.approx(lift)),
    )
