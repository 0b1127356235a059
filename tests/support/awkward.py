"""Edge-case data generators for stores. All data is synthetic, including the malformed text.

Values are sampled from small pools of edge cases, so that ties, duplicate keys, nulls, deletes of
updated sales and requests that revert each other occur frequently.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.building import START
from tillbook.reports.rankings import REPORT_TYPES
from tillbook.schema import (
    COLUMNS,
    FIELDS,
    LOOKUP_TABLES,
    PAYMENTS,
    SALE_TABLES,
    STORE_TABLES,
)

TENANTS = ["tenant_001", "tenant_01", "tenant_1", "tenant_2", "tenant_"]

_STORE_IDS = list(range(9001, 9001 + len(TENANTS)))
_USER_IDS = list(range(9001, 9007))
_PHONES = ["5511900001234", "1100001234", "00001234", "552100001234", "123", ""]
_IDS = [
    "1",
    "2",
    "3",
    "7",
    "007",
    "10",
    "",
    " 1",
    "x",
    "65535",
    "65536",
    "9" * 18,
    "9" * 19,
]
_NAMES = [
    None,
    "",
    "N/D",
    "ALL",
    "TROCO",
    "Troco",
    "1",
    "Vendedor 2",
    "Ana",
    " ANA ",
    "é",
    "\uffff",
    "🛒",
    'a"\\',
]
_NUMBERS = [
    None,
    "",
    " ",
    "1",
    "1.0",
    " 2.5 ",
    "-3",
    "1e2",
    "0",
    "0.00005",
    "0.005",
    "12,5",
    "1.2.3",
    "1e15",
    "NaN",
]
_FLAGS = ["S", "N", "N", None, None, "", "s"]
_TIMESTAMPS = [
    None,
    datetime(1999, 12, 31),
    datetime(2025, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 1, 1),
    datetime(2026, 2, 28, 23, 59, 59, 500000),
    datetime(2026, 3, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 15, 12),
    datetime(2026, 3, 16),
]
_TEXT_VALUES = {
    "sale_time": [
        None,
        "",
        "00:00:00",
        "09:15:00",
        "10:00:00.25",
        "23:59:59",
        "24:00:00",
        "9:15:00",
        "09:15:00\n",
    ],
    "sale_ts": [
        None,
        "2026-03-01",
        "2026-03-15T12:00:00.5",
        "2026-03-08T02:30",
        "2026-02-30",
        "2026-03-01T10:00:00Z",
    ],
    "tax_id": [
        None,
        "123.456.789-01",
        "12345678901",
        "000.000.000-00",
        "12345678000199",
        "123",
    ],
    **dict.fromkeys(("deleted", "normal", "active"), _FLAGS),
    **dict.fromkeys(
        ("total", "quantity", "amount", "price", "cost", "commission"), _NUMBERS
    ),
}
_PADDED_VALUES = [
    None,
    "\t N\0 \n",
    "\u00a0S\u3000",
    " 1,5 ",
    "1.234,56",
    "  ",
    "a  b",
    'é"\\',
]
_EXTRA_FIELDS = [
    "notes",
    "Notes",
    "NAME",
    "a.b`c d",
    "",
    "row_id",
    "batch_no",
    "id",
    "created_at",
    "cost",
    "position",
]
_MALFORMED_BODIES = [
    None,
    "",
    "[]",
    " [ ] ",
    "[{}]",
    "null",
    "{}",
    "[null]",
    "[[]]",
    '[{"id_original": "1"}, 7]',
    '[{"id_original": "1"}',
    '[{"id_original": "1"}] x',
    '[{"id_original": "1"},]',
    "[{'id_original': '1'}]",
    '{"id_original": 1}',
    '{"id_original": null}',
    '{"id_original": "1"}',
    '[{"id_original": "1"}]',
    '{"id_original": "1"}}',
    '{"id_original": true}',
    '[{"id_original": 2, "total": 1.50, "price": 1E2, "name": "x\\": 1.50,"}]',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table.

    The eight lookup tables are returned both individually and combined in `lookups`.
    """
    rng = random.Random(seed)
    tables = {table: _random_stored_rows(rng, table) for table in STORE_TABLES}
    lookups = [
        {**row, "table_name": table} for table in LOOKUP_TABLES for row in tables[table]
    ]
    return {
        **tables,
        "lookups": [
            *lookups,
            {"table_name": "stock_moves", "id": "1", "name": "TROCO"},
        ],
        **_random_directory_tables(rng),
        "sync_batches": _shuffle_with_duplicates(
            rng, [_random_sync_request(rng, batch_no) for batch_no in range(-20, 700)]
        ),
        "source_rows": _random_source_rows(rng),
        "admin_requests": _shuffle_with_duplicates(
            rng, [_random_admin_request(rng, i) for i in range(250)]
        ),
        "web_requests": _shuffle_with_duplicates(
            rng, [_random_web_request(rng, i) for i in range(600)]
        ),
    }


def _shuffle_with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    records = records + rng.sample(records, len(records) // 10)
    return rng.sample(records, len(records))


def _random_text(rng: random.Random, field: str) -> str | None:
    if field in _TEXT_VALUES:
        return rng.choice(_TEXT_VALUES[field])
    return rng.choice([None, *_IDS[:7]] if field.endswith("_id") else _NAMES)


def _random_stored_rows(rng: random.Random, table: str) -> list[dict]:
    ids = _IDS + [str(i) for i in range(20, 60)] * (table in SALE_TABLES[1:])
    return [
        {
            "tenant_id": tenant_id,
            "id": record_id,
            **{
                field: (
                    rng.choice(_TIMESTAMPS)
                    if field == "sale_ts"
                    else _random_text(rng, field)
                )
                for field in FIELDS[table]
            },
            "created_at": START - timedelta(minutes=rng.choice([200, 140, 139])),
            "modified_at": START - timedelta(minutes=100),
        }
        for tenant_id in [*TENANTS, "", "no/such=store"]
        for record_id in ids
        if rng.random() < 0.8
    ]


def _random_directory_tables(rng: random.Random) -> dict[str, list[dict]]:
    active_flags = [True, True, True, False, None]
    return {
        "stores": [
            {
                "store_id": store_id,
                "tenant_id": tenant_id,
                "name": rng.choice(_NAMES[:3]),
                "active": active,
            }
            for store_id, tenant_id, active in zip(_STORE_IDS, TENANTS, active_flags)
        ],
        "app_users": [
            {"user_id": user_id, "phone": phone, "name": rng.choice(_NAMES[:4])}
            for user_id, phone in zip(_USER_IDS, _PHONES)
        ],
        "user_stores": [
            {"user_id": user_id, "store_id": store_id}
            for user_id in [*_USER_IDS, _USER_IDS[-1] + 1]
            for store_id in [*_STORE_IDS, _STORE_IDS[-1] + 1]
            if rng.random() < 0.7
        ],
    }


def _random_sync_request(rng: random.Random, batch_no: int) -> dict:
    table = rng.choice(
        [*STORE_TABLES, *SALE_TABLES * 6, "products", "products", "stock_moves"]
    )
    op = rng.choice(["upsert"] * 16 + ["delete", "delete", "UPSERT"])

    def random_record() -> dict:
        fields = [field for field in FIELDS.get(table, ()) if rng.random() < 0.6]
        fields += rng.sample(_EXTRA_FIELDS, rng.choice([0, 0, 1]))
        return {
            **{field: _random_text(rng, field) for field in fields},
            "id_original": rng.choice([None, "4", *_IDS[:7]]),
        }

    payload = (
        {"id_original": rng.choice(_IDS[:4])}
        if op == "delete"
        else [random_record() for _ in range(rng.randint(1, 4))]
    )
    return {
        "batch_no": batch_no,
        "received_at": START
        + timedelta(minutes=10 * (batch_no // 2) + rng.choice([0, 0, -30])),
        "tenant_id": rng.choice([*TENANTS[:3] * 4, *TENANTS[3:], None, "unknown"]),
        "table_name": table,
        "op": op,
        "body": (
            rng.choice(_MALFORMED_BODIES) if rng.random() < 0.2 else json.dumps(payload)
        ),
    }


def _random_source_rows(rng: random.Random) -> list[dict]:
    values_by_type = {
        "bigint": [None, 1, 2, 3, 7, -1],
        "decimal(18,4)": [
            None,
            *map(Decimal, ("0", "1", "100", "-2.5", "0.0001", "12345678.12")),
        ],
        "timestamp_ntz": _TIMESTAMPS,
        "string": _PADDED_VALUES,
    }
    return [
        {
            "tenant_id": tenant_id,
            "table_name": table,
            "row_key": bytes([row_index * 11 % 256]) * (1 + row_index % 2),
            "pending": rng.choice(["S", "S", "S", "N", None, "S ", ""]),
            "changed_at": START + timedelta(minutes=10 * rng.randrange(350)),
            "id": None if table == PAYMENTS else rng.choice(values_by_type["bigint"]),
            **{
                field: rng.choice(values_by_type[COLUMNS["source_rows"][field]])
                for field in FIELDS.get(table, ())
            },
        }
        for tenant_id in TENANTS[1:]
        for table in (*STORE_TABLES, "stock_moves")
        for row_index in range(24 if table in SALE_TABLES else 5)
    ]


def _random_admin_request(rng: random.Random, request_id: int) -> dict:
    tax_ids = [
        "0.01",
        "01",
        " 1 ",
        "2",
        "--",
        *(f"4/{i}" for i in range(request_id // 25 + 1)),
    ]
    phones = [None, "+55 (11) 90000-1234", "1-2-3", "none", f"77 {request_id // 40}"]
    return {
        "request_id": request_id,
        "action": rng.choice(
            ["create_store", "set_status", *["create_user", "unlink_user"] * 2, "other"]
        ),
        "tax_id": rng.choice([None, *tax_ids]),
        "name": rng.choice(_NAMES),
        "phone": rng.choice(phones),
        "active": rng.choice([True, False, None]),
        "tax_ids": rng.choice(
            [None, [], ["1", None], *[rng.choices(tax_ids, k=3)] * 5]
        ),
    }


def _random_web_request(rng: random.Random, request_id: int) -> dict:
    dates = [
        None,
        "",
        "2026-02-30",
        "2026-1-1",
        "0001-01-01",
        "2026-01-01",
        "2026-03-08",
        "9999-12-31",
    ]
    periods = [
        None,
        "Today",
        "yesterday",
        "last_90_days",
        "last_month",
        "year_to_date",
        "last_year",
    ]
    return {
        "request_id": request_id,
        "requested_at": rng.choice(_TIMESTAMPS[3:]),
        "page": rng.choice(["login", "dashboard", "report", "report"]),
        "user_id": rng.choice([None, *_USER_IDS]),
        "store_id": rng.choice([None, *_STORE_IDS[:3], *_STORE_IDS]),
        "report_type": rng.choice([None, "family", "clock_hour", *REPORT_TYPES]),
        "period": rng.choice(periods + ["custom"] * 5),
        "start_date": rng.choice(dates),
        "end_date": rng.choice(dates),
        "phone": rng.choice(
            [
                None,
                "1234",
                "0000-1234",
                "90000-1234",
                "(11) 0000-1234",
                "19 00001234",
                "90 00001234",
            ]
        ),
    }
