"""Test table repair from source rows and propagation of source deletes. All rows are synthetic."""

from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from tests.support.building import (
    INACTIVE_STORE,
    OTHER_STORE,
    START,
    delete,
    make_model,
    rows,
)
from tests.support.comparing import bag, index_by_key
from tests.support.replaying import PAYMENT_METHODS, repair_by_full_audits
from tests.support.stopping import stop_before_finishing
from tillbook import Period, Warehouse
from tillbook.audit import healing, integrity
from tillbook.audit.jobs import purge_cancelled_sales, repair
from tillbook.audit.queries import audit_and_repair
from tillbook.extract.jobs import propagate_deletes
from tillbook.schema import ITEMS, LOOKUP_TABLES, PAYMENTS, PRODUCTS, SALE_TABLES, SALES
from tillbook.session import stage

MARCH = Period(date(2026, 3, 1), date(2026, 3, 31))
CHANGED_TABLES = [*SALE_TABLES, "removed_rows"]


def source(**tables: list[dict]) -> list[dict]:
    return [
        {"table_name": table, "row_key": bytes([0xA0 + index]), **row}
        for table, table_rows in tables.items()
        for index, row in enumerate(table_rows)
    ]


def collect_outcome_counts(counts_df) -> Counter:
    outcomes = ("healed", "introduced", "remaining")
    return +Counter(
        {
            (*row[:2], outcome): row[outcome]
            for row in counts_df.collect()
            for outcome in outcomes
        }
    )


def test_repaired_table_scans_stored_rows_once(spark, settings, tmp_path, capsys):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    items = rows("id product_id", ("1", "5"), ("2", "6"))
    path = str(tmp_path / "stored.parquet")
    source_rows = source(products=rows("id name", (5, "Milk"), (6, "Rice")))
    model = make_model(
        spark,
        sale_items=items,
        products=rows("id name", ("5", "Tea")),
        source_rows=source_rows,
    )
    model[PRODUCTS].write.parquet(path)
    model = model.with_tables({PRODUCTS: spark.read.parquet(path)})
    findings_df = stage(integrity.run_checks(model))

    repairs = healing.find_repairs(
        model, lambda _findings_df: model["source_rows"], findings_df
    )

    products_df = repairs.applied_to(model)[PRODUCTS]
    products_df.explain()
    assert capsys.readouterr().out.count("stored.parquet") == 1
    assert index_by_key(products_df, "id", "name") == {"5": "Tea", "6": "Rice"}


def test_sample_data_repair_matches_full_audit_reference(spark, sample_data):
    folder = sample_data / "sf0.01"
    table_names = ("stores", "source_rows", "lookups", PRODUCTS, *SALE_TABLES)
    tables = {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist()
        for name in table_names
    }
    for table in LOOKUP_TABLES:
        tables[table] = [row for row in tables["lookups"] if row["table_name"] == table]

    counts_df = audit_and_repair(spark, str(folder))

    assert collect_outcome_counts(counts_df) == repair_by_full_audits(tables)[1]
    assert counts_df.count() == 6 * sum(
        bool(store["active"]) for store in tables["stores"]
    )


def test_cascading_repairs_terminate_and_never_refetch_removed_sales(spark, output):
    model = make_model(
        spark,
        sale_items=rows("id sale_id product_id", ("1", "10", "5"), ("2", "20", "5")),
        source_rows=source(
            sale_headers=rows("id deleted", (10, "N"), (20, " S\0")),
            sale_payments=rows("sale_id method_id", (10, 3), (20, 3)),
            payment_methods=rows("id name", (3, "Older"), (3, " Cash ")),
            products=rows("id", (5,)),
        ),
    )

    repair(model, output)

    assert set(
        bag(output.read("repairs"), "pass_no", "change", "table_name", "id")
    ) == {
        (1, "added", SALES, "10"),
        (1, "added", SALES, "20"),
        (1, "added", PRODUCTS, "5"),
        (2, "added", PAYMENTS, "a0"),
        (2, "removed", SALES, "20"),
        (2, "removed", ITEMS, "2"),
        (3, "added", PAYMENT_METHODS, "3"),
    }
    assert index_by_key(output.read(PAYMENT_METHODS), "id", "name") == {"3": "Cash"}
    assert output.read("findings_left").isEmpty()

    late_item_df = make_model(
        spark, sale_items=rows("id sale_id product_id", ("3", "20", "5"))
    )[ITEMS]
    tables = output.read_all([*CHANGED_TABLES, PRODUCTS, PAYMENT_METHODS])
    repair(
        model.with_tables({**tables, ITEMS: tables[ITEMS].unionByName(late_item_df)}),
        output,
    )

    assert output.read("repairs").isEmpty()
    assert bag(output.read("findings_left"), "kind", "subject_id") == {
        ("ITEM_SEM_VENDA", "3"): 1
    }


def test_missing_rows_are_deleted_only_if_source_has_the_table(spark, output, tmp_path):
    def copy_to_all_stores(base_rows: list[dict]) -> list[dict]:
        return base_rows + [
            {**row, "tenant_id": s}
            for row in base_rows
            for s in (OTHER_STORE, INACTIVE_STORE)
        ]

    sales = rows("id sale_ts", ("1", START), ("2", START), ("3", datetime(2026, 2, 28)))
    sales += rows("id sale_ts", ("4", None))
    items = rows(
        "id sale_id", *((f"{n}", s) for n, s in enumerate("1 1 2 2 3 9".split(), 11))
    )
    source_rows = source(
        sale_headers=rows("id", (1,), (1,)), sale_items=rows("id", (11,), (13,))
    )
    model = make_model(
        spark,
        sale_headers=copy_to_all_stores(sales),
        sale_items=copy_to_all_stores(items),
        sale_payments=copy_to_all_stores(
            rows("id sale_id amount", ("aa", "1", "5"), ("bb", "2", "7.5"))
        ),
        source_rows=source_rows
        + [{**row, "tenant_id": INACTIVE_STORE} for row in source_rows],
    )

    with stop_before_finishing(PAYMENTS):
        propagate_deletes(model, output, MARCH)
    propagate_deletes(model, output, MARCH)

    assert index_by_key(output.read("source_deletes"), "id", "reason", "amount") == {
        "2": ("gone", None),
        "12": ("gone", None),
        "13": ("cascade", None),
        "14": ("gone", None),
        "bb": ("cascade", 7.5),
    }
    assert [output.read(table).count() for table in SALE_TABLES] == [11, 15, 5]
    assert bag(output.read(f"removed/{PAYMENTS}"), "amount", "_reason") == {
        ("7.5", "cascade"): 1
    }

    rerun_output = Warehouse(spark, str(tmp_path / "again"))
    propagate_deletes(
        model.with_tables(output.read_all(CHANGED_TABLES)), rerun_output, MARCH
    )
    assert rerun_output.read("source_deletes").isEmpty()
