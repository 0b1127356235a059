"""Row-by-row reference implementations of repairs, status changes and change data capture.

These are slow, but easy to verify.
"""

import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

from tests.support.simulating import (
    Directory,
    apply_request,
    deduplicate_and_sort,
    copy_stored_tables,
)
from tillbook.schema import FIELDS, ITEMS, PAYMENTS, PRODUCTS, SALE_CHILDREN, SALES

PAYMENT_METHODS = "payment_methods"


def source_key(row: dict) -> str:
    return row["row_key"].hex() if row.get("id") is None else str(row["id"])


def to_stored_row(row: dict) -> dict:
    """Convert a source row to the format stored on the server."""

    def clean_field(field: str):
        value = row.get(field)
        if isinstance(value, Decimal):
            return re.sub(r"(\.\d+?)0*$", r"\1", f"{value:.4f}")
        if isinstance(value, str):
            value = re.sub(
                r"^[^\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z", "", value.replace("\0", "")
            )
            return (
                value.replace(",", ".")
                if field in ("quantity", "commission")
                else value
            )
        return str(value) if isinstance(value, int) else value

    timestamps = dict.fromkeys(("created_at", "modified_at"), row["changed_at"])
    fields = {field: clean_field(field) for field in FIELDS[row["table_name"]]}
    return {
        "tenant_id": row["tenant_id"],
        "id": source_key(row),
        **fields,
        **timestamps,
    }


def audit(tables: dict, active_tenants: set[str]) -> set[tuple]:
    """Return the integrity findings for active tenants as `(tenant, kind, subject, target)`."""
    findings = set()
    for kind, table, foreign_key, parent_table in [
        ("PRODUTO_INEXISTENTE", ITEMS, "product_id", PRODUCTS),
        ("PAGAMENTO_INVALIDO", PAYMENTS, "method_id", PAYMENT_METHODS),
        ("ITEM_SEM_VENDA", ITEMS, "sale_id", SALES),
    ]:
        for (tenant, key), row in tables[table].items():
            if (tenant, row.get(foreign_key)) not in tables[parent_table]:
                findings.add((tenant, kind, key, row.get(foreign_key)))
    sales_with_items, sales_with_payments = (
        {(tenant, row.get("sale_id")) for (tenant, _), row in tables[table].items()}
        for table in SALE_CHILDREN
    )
    for (tenant, key), row in tables[SALES].items():
        is_live = row.get("deleted") in (None, "N")
        for kind, is_violation in {
            "VENDA_SEM_ITENS": is_live and (tenant, key) not in sales_with_items,
            "VENDA_SEM_PAGAMENTO": is_live and (tenant, key) not in sales_with_payments,
            "LIXO_VENDA_ELIMINADA": row.get("deleted") == "S"
            and (tenant, key) in sales_with_items,
        }.items():
            if is_violation:
                findings.add((tenant, kind, key, key))
    return {finding for finding in findings if finding[0] in active_tenants}


def repair_by_full_audits(inputs: dict) -> tuple[dict, Counter]:
    """Audit and repair the tables until they stop changing.

    Return the repaired tables and the finding counts by tenant, kind and outcome.
    """
    active_tenants = {
        store["tenant_id"] for store in inputs["stores"] if store["active"]
    }
    tables = copy_stored_tables(inputs)
    seen_keys = {(table, key) for table, rows in tables.items() for key in rows}
    kind_by_table = {
        PRODUCTS: "PRODUTO_INEXISTENTE",
        PAYMENT_METHODS: "PAGAMENTO_INVALIDO",
        SALES: "ITEM_SEM_VENDA",
        ITEMS: "VENDA_SEM_ITENS",
        PAYMENTS: "VENDA_SEM_PAGAMENTO",
    }
    candidate_rows = [
        row for row in inputs["source_rows"] if row["table_name"] in kind_by_table
    ]
    initial_findings = audit(tables, active_tenants)
    has_changed = True
    while has_changed:
        to_repair = {
            (tenant, kind, target)
            for tenant, kind, _, target in audit(tables, active_tenants)
        }
        inserts = {}
        for row in sorted(candidate_rows, key=lambda row: row["row_key"]):
            table, new_row = row["table_name"], to_stored_row(row)
            target = new_row["sale_id" if table in SALE_CHILDREN else "id"]
            full_key = table, (new_row["tenant_id"], new_row["id"])
            if (
                target
                and (new_row["tenant_id"], kind_by_table[table], target) in to_repair
                and full_key not in seen_keys
            ):
                inserts[full_key] = new_row
        deletes = [
            (table, key)
            for table in (SALES, *SALE_CHILDREN)
            for key, row in tables[table].items()
            if (
                key[0],
                "LIXO_VENDA_ELIMINADA",
                row["id" if table == SALES else "sale_id"],
            )
            in to_repair
        ]
        for table, key in deletes:
            del tables[table][key]
        for (table, key), row in inserts.items():
            tables[table][key] = row
        seen_keys = seen_keys | inserts.keys()
        has_changed = bool(inserts or deletes)

    before, after = (
        {finding[:3] for finding in findings}
        for findings in (initial_findings, audit(tables, active_tenants))
    )
    by_outcome = {
        "healed": before - after,
        "introduced": after - before,
        "remaining": before & after,
    }
    return tables, Counter(
        (*finding[:2], outcome)
        for outcome, findings in by_outcome.items()
        for finding in findings
    )


def get_stores_as_of(inputs: dict, timestamp: datetime) -> dict[str, dict]:
    """Return the stores after applying the admin requests received at or before `timestamp`."""
    received = [
        row for row in inputs["admin_requests"] if row["received_at"] <= timestamp
    ]
    return Directory({**inputs, "admin_requests": received}).stores


def compute_expected_changes(inputs: dict) -> dict[tuple, tuple]:
    """Map `(batch_no, table, id)` to each changed row's declared fields, before and after."""
    active_tenants = {
        store["tenant_id"] for store in inputs["stores"] if store["active"]
    }
    tables, changes = copy_stored_tables(inputs), {}
    for request in deduplicate_and_sort(inputs["sync_batches"], "batch_no"):
        if (tenant := request["tenant_id"]) not in active_tenants:
            continue

        def take_snapshot() -> dict:
            return {
                (table, key): {field: row.get(field) for field in FIELDS[table]}
                for table, rows in tables.items()
                for (row_tenant, key), row in rows.items()
                if row_tenant == tenant
            }

        before = take_snapshot()
        apply_request(tables, request)
        after = take_snapshot()
        for full_key in before.keys() | after.keys():
            if before.get(full_key) != after.get(full_key):
                changes[(request["batch_no"], *full_key)] = before.get(
                    full_key
                ), after.get(full_key)
    return changes
