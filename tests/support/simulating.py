"""Reference implementation that applies requests sequentially to Python dictionaries.

This is slow, but easy to verify.
"""

import json
import re
from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime

from tillbook.schema import SALE_CHILDREN, SALES, STORE_TABLES

_RESERVED_FIELDS = {
    "id_original",
    "id",
    "tenant_id",
    "table_name",
    "created_at",
    "modified_at",
}


def deduplicate_and_sort(log: Iterable[dict], sequence_field: str) -> list[dict]:
    return [
        entry
        for _, entry in sorted({entry[sequence_field]: entry for entry in log}.items())
    ]


def _parse_body(body: str | None):
    with suppress(TypeError, ValueError):
        return json.loads(body, parse_int=_RawNumber, parse_float=_RawNumber)


class _RawNumber(str):
    """A JSON number that preserves its original text."""


def _moment(text: str | None) -> datetime | None:
    with suppress(TypeError, ValueError):
        timestamp = datetime.fromisoformat(text)
        return None if timestamp.tzinfo else timestamp


def copy_stored_tables(inputs: dict[str, list[dict]]) -> dict[str, dict[tuple, dict]]:
    """Return a copy of the twelve store tables, each keyed by `(tenant_id, id)`."""
    return {
        table: {(row["tenant_id"], row["id"]): dict(row) for row in inputs[table]}
        for table in STORE_TABLES
    }


def replay_sync_requests(inputs: dict[str, list[dict]]) -> dict[str, dict[tuple, dict]]:
    """Return a copy of the store tables with all sync requests from active tenants applied."""
    active_tenants = {
        store["tenant_id"] for store in inputs["stores"] if store["active"]
    }
    tables = copy_stored_tables(inputs)
    for request in deduplicate_and_sort(inputs["sync_batches"], "batch_no"):
        if request["tenant_id"] in active_tenants:
            apply_request(tables, request)
    return tables


def apply_request(tables: dict, request: dict) -> str | None:
    """Apply a request to `tables` in place. Return its target table name, or None if malformed."""
    table = request["table_name"]
    payload = _parse_body(request["body"])
    if request["op"] == "delete" and isinstance(payload, dict):
        if type(payload.get("id_original")) is str:
            _delete_sale(tables, request["tenant_id"], payload["id_original"])
            return SALES
    elif request["op"] == "upsert" and table in tables and isinstance(payload, list):
        if all(isinstance(record, dict) for record in payload):
            for record in payload:
                _upsert(tables[table], request, record)
            return table
    return None


def _delete_sale(tables: dict, tenant: str, sale_id: str) -> None:
    tables[SALES].pop((tenant, sale_id), None)
    for table in SALE_CHILDREN:
        for key, row in list(tables[table].items()):
            if (row["tenant_id"], row.get("sale_id")) == (tenant, sale_id):
                del tables[table][key]


def _upsert(rows: dict, request: dict, record: dict) -> None:
    tenant = request["tenant_id"]
    key = record.get("id_original")
    now = request["received_at"]
    if key is None:
        return
    row = rows.setdefault(
        (tenant, key), {"tenant_id": tenant, "id": key, "created_at": now}
    )
    row["modified_at"] = now
    for field in record.keys() - _RESERVED_FIELDS:
        row[field] = _moment(record[field]) if field == "sale_ts" else record[field]


def _extract_digits(text: str | None) -> str:
    return re.sub("[^0-9]", "", text or "")


class Directory:
    """In-memory directory of stores by tenant, user names by phone and `(phone, tenant)` links."""

    def __init__(self, inputs: dict[str, list[dict]]):
        tenant_by_store = {
            store["store_id"]: store["tenant_id"] for store in inputs["stores"]
        }
        phone_by_user = {user["user_id"]: user["phone"] for user in inputs["app_users"]}
        pairs = (
            (phone_by_user.get(link["user_id"]), tenant_by_store.get(link["store_id"]))
            for link in inputs["user_stores"]
        )
        self.stores = {store["tenant_id"]: dict(store) for store in inputs["stores"]}
        self.users = {user["phone"]: user["name"] for user in inputs["app_users"]}
        self.links = {pair for pair in pairs if None not in pair}
        self.unmatched = set()
        for request in deduplicate_and_sort(inputs["admin_requests"], "request_id"):
            for tenant, outcome in self._apply(**request):
                self.unmatched.add((request["request_id"], tenant, outcome))

    def _apply(self, action, tax_id, name, phone, active, tax_ids, **_):
        tenant = f"tenant_{_extract_digits(tax_id)}"
        phone_digits = _extract_digits(phone)
        if action == "create_store" and _extract_digits(tax_id) and name is not None:
            self.stores.setdefault(tenant, {"active": True})["name"] = name
            if phone_digits:
                yield from self._sign_up(phone_digits, f"Admin {name}", [tenant])
        elif action == "set_status" and None not in (tax_id, active):
            if tenant in self.stores:
                self.stores[tenant]["active"] = active
            else:
                yield tenant, "unknown_store"
        elif action == "create_user" and None not in (
            name,
            phone,
            tax_ids,
            *(tax_ids or []),
        ):
            yield from self._sign_up(
                phone_digits,
                name,
                [f"tenant_{_extract_digits(raw_id)}" for raw_id in tax_ids],
            )
        elif action == "unlink_user" and None not in (tax_id, phone):
            if tenant not in self.stores:
                yield tenant, "unknown_store"
            elif phone_digits not in self.users:
                yield tenant, "unknown_user"
            elif (phone_digits, tenant) not in self.links:
                yield tenant, "not_linked"
            self.links.discard((phone_digits, tenant))

    def _sign_up(self, phone: str, name: str, tenants: list[str]):
        self.users[phone] = name
        for tenant in tenants:
            if tenant in self.stores:
                self.links.add((phone, tenant))
            else:
                yield tenant, "unknown_store"
