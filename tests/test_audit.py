"""Tests for audits against hand-computed findings."""

from collections import Counter

import pytest

from tests.support.building import OTHER_STORE, STORE, make_model
from tests.support.comparing import bag, index_by_key
from tests.support.stopping import stop_before_finishing
from tests.support.worked_example import TABLES
from tillbook.audit import coverage, integrity, jobs
from tillbook.schema import ITEMS, SALE_TABLES


@pytest.fixture(scope="module")
def model(spark):
    return make_model(spark, **TABLES)


def test_integrity_checks_report_expected_target_ids(model):
    targets = {
        integrity.UNKNOWN_PRODUCTS: ["p9"],
        integrity.UNKNOWN_METHODS: ["f9"],
        integrity.ORPHAN_ITEMS: ["77"],
        integrity.EMPTY_SALES: ["5", "9", "10"],
        integrity.UNPAID_SALES: ["5", "9", "10"],
        integrity.DELETED_RESIDUE: ["4"],
    }

    expected = Counter(
        (check.kind, target) for check, ids in targets.items() for target in ids
    )
    assert bag(integrity.findings(model), "kind", "target_id") == expected


def test_findings_are_capped_per_check(model, output):
    jobs.audit(model, output, cap=2)

    empty_sales = output.read("findings").filter("kind = 'VENDA_SEM_ITENS'")
    assert {row.target_id for row in empty_sales.collect()} == {"10", "5"}
    assert index_by_key(
        output.read("audit_status"), "tenant_id", "status", "reported_findings"
    ) == {
        STORE: ("erro_integridade", 8),
        OTHER_STORE: ("ok", 0),
    }


def test_purge_recovers_from_failure_and_is_idempotent(model, output):
    with stop_before_finishing(ITEMS):
        jobs.purge_cancelled_sales(model, output)
    jobs.purge_cancelled_sales(model, output)

    purged_tables = output.read_all(SALE_TABLES)
    assert output.read("purged_sales").collect() == [(STORE, "4")]
    assert [df.count() for df in purged_tables.values()] == [6, 5, 5]

    jobs.purge_cancelled_sales(model.with_tables(purged_tables), output)
    assert output.read("purged_sales").isEmpty()


def test_malformed_values_are_flagged_and_quarantined(model, output):
    jobs.type_measures(model, output)

    typed_products = index_by_key(
        output.read("typed/products"),
        "id",
        "price",
        "price_parse_error",
        "cost_parse_error",
    )
    assert typed_products == {"p1": (30, False, False), "p2": (None, True, False)}
    assert output.read("malformed_values").collect() == [
        (STORE, "p2", "products", "price", "12,5")
    ]


def test_finds_sale_id_gaps_within_and_between_blocks(spark):
    ids = ["1", "2", "002", "3", "7", "007", "x", "65535", "65536", "65537", "9" * 18]

    gaps = coverage.sale_id_gaps(
        make_model(spark, sale_headers=[{"id": key} for key in ids])
    )

    assert index_by_key(gaps, "first_missing", "last_missing") == {
        4: 6,
        8: 65534,
        65538: 10**18 - 2,
    }
