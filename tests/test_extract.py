"""Tests for extraction and the end-to-end source-to-dashboard pipeline, using synthetic data."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.building import (
    INACTIVE_STORE,
    START,
    STORE,
    make_dataframe,
    make_model,
)
from tests.support.comparing import index_by_key
from tests.support.stopping import stop_before_finishing
from tillbook import Period
from tillbook.audit.jobs import plan_resends
from tillbook.extract import backlog, jobs
from tillbook.extract.cleaning import clean_values
from tillbook.plans.jobs import sync_and_report
from tillbook.schema import ITEMS, PAYMENTS, PRODUCTS, SALES

CUTOFF = date(2026, 1, 1)
MARCH = Period(date(2026, 3, 1), date(2026, 3, 31))


def make_source_row(row_key: int, table: str, **values) -> dict:
    return {"table_name": table, "row_key": bytes([row_key]), "pending": "S", **values}


SAMPLE_SOURCE_ROWS = [
    make_source_row(1, PAYMENTS, sale_id=1, amount=Decimal(10)),
    make_source_row(
        2, ITEMS, id=1, sale_id=1, product_id=1, quantity=" 2,0 ", pending=None
    ),
    make_source_row(3, SALES, id=1, sale_ts=START, total=Decimal(10)),
    *(
        make_source_row(10 + number, PRODUCTS, id=number % 4, cost=Decimal(number))
        for number in range(6)
    ),
    make_source_row(20, SALES, id=2, sale_ts=datetime(2025, 12, 31)),
    make_source_row(21, ITEMS, id=2, sale_id=2),
    make_source_row(22, PRODUCTS, id=1, tenant_id=INACTIVE_STORE),
]
HELD_BACK_KEYS = {20, 21, 22}


def pending(output) -> set[int]:
    return {
        row.row_key[0]
        for row in output.read("source_rows").collect()
        if row.pending == "S"
    }


def read_sent_batches(output) -> list[tuple[str, list[dict]]]:
    batches = jobs.get_outbox(output).delivered().orderBy("batch_no").collect()
    return [(batch.table_name, json.loads(batch.body)) for batch in batches]


def count_sent_records(output) -> int:
    return sum(len(records) for _, records in read_sent_batches(output))


def test_batches_are_size_limited_complete_and_in_load_order(spark, output):
    model = make_model(spark, source_rows=SAMPLE_SOURCE_ROWS)

    jobs.extract(model, output, CUTOFF, batch_size=4)

    batches = read_sent_batches(output)
    sizes = [(table, len(records)) for table, records in batches]
    assert sizes == [
        (PRODUCTS, 4),
        (PRODUCTS, 2),
        (SALES, 1),
        (ITEMS, 1),
        (PAYMENTS, 1),
    ]
    payment = {"sale_id": "1", "method_id": None, "amount": "10.0"}
    assert batches[-1][1] == [{"id_original": "01", **payment, "store_tax_id": "1"}]
    assert pending(output) == HELD_BACK_KEYS
    written_df = output.read("source_rows").drop("pending")
    assert sorted(written_df.collect()) == sorted(
        model["source_rows"].drop("pending").collect()
    )


def test_bucketed_batching_of_large_table_preserves_per_key_order(
    spark, output, monkeypatch
):
    monkeypatch.setattr("tillbook.extract.batches.LANE_ROWS", 10)
    products = [
        make_source_row(n, PRODUCTS, id=n % 30, cost=Decimal(n)) for n in range(90)
    ]
    model = make_model(
        spark, source_rows=[*products, make_source_row(99, SALES, id=1, sale_ts=START)]
    )

    jobs.extract(model, output, CUTOFF, batch_size=4)

    *product_batches, (last_table, _) = read_sent_batches(output)
    sent = [record for _, records in product_batches for record in records]
    assert last_table == SALES and len(sent) == 90
    assert {r["id_original"]: r["cost"] for r in sent} == {
        str(n): f"{n + 60}.0" for n in range(30)
    }
    assert (
        len(index_by_key(jobs.get_outbox(output).delivered(), "batch_no", "op"))
        == len(product_batches) + 1
    )


def test_reruns_send_only_unacknowledged_or_edited_rows(spark, output):
    model = make_model(spark, source_rows=SAMPLE_SOURCE_ROWS)
    eligible_count = len(SAMPLE_SOURCE_ROWS) - len(HELD_BACK_KEYS)

    with stop_before_finishing("outbox"):
        jobs.extract(model, output, CUTOFF)
    assert count_sent_records(output) == 0 and "source_rows" not in output

    jobs.extract(model, output, CUTOFF)
    jobs.extract(model, output, CUTOFF)
    assert count_sent_records(output) == eligible_count

    edited_rows = [
        {**SAMPLE_SOURCE_ROWS[0], "changed_at": START + timedelta(hours=1)},
        *SAMPLE_SOURCE_ROWS[1:],
    ]
    jobs.extract(make_model(spark, source_rows=edited_rows), output, CUTOFF)
    assert count_sent_records(output) == eligible_count + 1


def test_missing_pending_column_marks_all_rows_pending(spark):
    unflagged_df = make_dataframe(spark, "source_rows", SAMPLE_SOURCE_ROWS).drop(
        "pending"
    )

    refreshed_df = backlog.refresh_pending_flags(unflagged_df, CUTOFF)

    assert [row.pending for row in refreshed_df.collect()] == ["S"] * len(
        SAMPLE_SOURCE_ROWS
    )


def test_cleans_values_by_column_type_for_any_schema(spark):
    raw_df = spark.createDataFrame(
        [(b"\x0a\xff", " 1,5\0", " a,b ", date(2026, 1, 2), Decimal(100), 7)],
        "` PHOTO` binary, `COMMISSION ` string, `A.B` string, Born date, Code decimal(9), N int",
    )

    assert clean_values(raw_df).first().asDict() == {
        "photo": "0aff",
        "commission": "1.5",
        "a.b": "a,b",
        "born": "2026-01-02",
        "code": "100.0",
        "n": "7",
    }


def test_plan_resends_flags_source_rows_that_resolve_findings(spark, output):
    model = make_model(
        spark,
        source_rows=[{**row, "pending": "N"} for row in SAMPLE_SOURCE_ROWS],
        sale_items=[{"id": "5", "sale_id": "2", "product_id": "99"}],
    )

    plan_resends(model, output)

    assert pending(output) == {20}
    assert index_by_key(output.read("beyond_repair"), "kind", "target_id") == {
        "PRODUTO_INEXISTENTE": "99"
    }


def test_pipeline_clears_flags_only_after_merge_and_recovers_from_failures(
    spark, output
):
    model = make_model(spark, source_rows=SAMPLE_SOURCE_ROWS)

    with stop_before_finishing(ITEMS):
        sync_and_report(model, output, CUTOFF, MARCH)
    assert "source_rows" not in output
    with stop_before_finishing("kpis"):
        sync_and_report(model, output, CUTOFF, MARCH)
    assert pending(output) == HELD_BACK_KEYS
    sync_and_report(model, output, CUTOFF, MARCH)

    # Two source rows have product id 1; the one with the higher row_key (cost 5) takes precedence.
    kpis = index_by_key(
        output.read("kpis"), "tenant_id", "sale_count", "item_count", "revenue", "cogs"
    )
    assert kpis[STORE] == (1, 1, 10.0, 10.0)
    # The only payment has a null method_id.
    assert index_by_key(output.read("findings"), "kind", "subject_id") == {
        "PAGAMENTO_INVALIDO": "01"
    }
