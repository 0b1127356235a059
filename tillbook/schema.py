"""Names, fields and column types of every table that the library reads."""

SALES = "sale_headers"
ITEMS = "sale_items"
PAYMENTS = "sale_payments"
PRODUCTS = "products"
REMOVED_ROWS = "removed_rows"

# The twelve store tables and their fields, in foreign key dependency order (parents first).
FIELDS = {
    "sections": ("name",),
    "product_groups": ("name", "section_id"),
    "manufacturers": ("name",),
    "families": ("name",),
    "parties": ("name", "tax_id", "city", "active"),
    "sellers": ("name", "commission", "active"),
    "operators": ("name", "login"),
    "payment_methods": ("name", "kind"),
    PRODUCTS: (
        "name",
        "price",
        "cost",
        "group_id",
        "manufacturer_id",
        "supplier_id",
        "family_id",
        "active",
    ),
    SALES: (
        "sale_ts",
        "sale_time",
        "total",
        "party_id",
        "seller_id",
        "terminal",
        "operator_id",
        "deleted",
        "normal",
        "invoice_key",
    ),
    ITEMS: ("sale_id", "product_id", "seller_id", "quantity", "total"),
    PAYMENTS: ("sale_id", "method_id", "amount"),
}

STORE_TABLES = tuple(FIELDS)
SALE_CHILDREN = (ITEMS, PAYMENTS)
SALE_TABLES = (SALES, *SALE_CHILDREN)
LOOKUP_TABLES = tuple(
    table for table in STORE_TABLES if table not in (PRODUCTS, *SALE_TABLES)
)

# Monetary and quantity fields stored as strings. Each table's primary measure is listed first.
MEASURES = {
    SALES: ("total",),
    ITEMS: ("total", "quantity"),
    PAYMENTS: ("amount",),
    PRODUCTS: ("price", "cost"),
    "sellers": ("commission",),
}

# Ids are not unique across stores, so every key includes `tenant_id`.
ROW_KEY = ["tenant_id", "id"]
TABLE_ROW_KEY = ["table_name", *ROW_KEY]
SALE_KEY = ["tenant_id", "sale_id"]
PRODUCT_KEY = ["tenant_id", "product_id"]
SOURCE_ROW_KEY = ["tenant_id", "table_name", "row_key"]

# Metadata columns added by a merge: a surrogate key, the row's latest batch, the latest batch to
# set each field, and the latest batch to replace the entire row.
MERGE_COLUMNS = {
    "row_id": "string",
    "batch_no": "bigint",
    "field_batches": "map<string,bigint>",
    "replaced_in": "bigint",
}

YES = "S"
NO = "N"

MEASURE_TYPE = "decimal(18,4)"


def _get_stored_type(field: str) -> str:
    return "timestamp_ntz" if field == "sale_ts" else "string"


def _get_source_type(field: str) -> str:
    if field.endswith("_id") and field != "tax_id":
        return "bigint"
    return (
        MEASURE_TYPE
        if field in ("price", "cost", "total", "amount")
        else _get_stored_type(field)
    )


COLUMNS = {
    **{
        table: {
            "tenant_id": "string",
            "id": "string",
            **{field: _get_stored_type(field) for field in fields},
            "created_at": "timestamp_ntz",
            "modified_at": "timestamp_ntz",
        }
        for table, fields in FIELDS.items()
    },
    "lookups": {
        "tenant_id": "string",
        "table_name": "string",
        "id": "string",
        **{field: "string" for table in LOOKUP_TABLES for field in FIELDS[table]},
        "created_at": "timestamp_ntz",
        "modified_at": "timestamp_ntz",
    },
    "stores": {
        "store_id": "bigint",
        "tenant_id": "string",
        "name": "string",
        "tax_id": "string",
        "active": "boolean",
        "created_at": "timestamp_ntz",
    },
    "app_users": {
        "user_id": "bigint",
        "name": "string",
        "phone": "string",
        "created_at": "timestamp_ntz",
    },
    "user_stores": {"user_id": "bigint", "store_id": "bigint"},
    "source_rows": {
        "tenant_id": "string",
        "table_name": "string",
        "row_key": "binary",
        "pending": "string",
        "changed_at": "timestamp_ntz",
        "id": "bigint",
        **{
            field: _get_source_type(field)
            for fields in FIELDS.values()
            for field in fields
        },
    },
    # Connection settings for each store's database: the DB-API module and its `connect` arguments.
    "store_databases": {
        "tenant_id": "string",
        "driver": "string",
        "address": "string",
        "options": "map<string,string>",
    },
    "sync_batches": {
        "batch_no": "bigint",
        "received_at": "timestamp_ntz",
        "tenant_id": "string",
        "table_name": "string",
        "op": "string",
        "body": "string",
    },
    REMOVED_ROWS: {
        "table_name": "string",
        "tenant_id": "string",
        "id": "string",
        "removed_in": "bigint",
    },
    "admin_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "action": "string",
        "tax_id": "string",
        "name": "string",
        "phone": "string",
        "active": "boolean",
        "tax_ids": "array<string>",
    },
    "web_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "page": "string",
        "user_id": "bigint",
        "store_id": "bigint",
        "report_type": "string",
        "period": "string",
        "start_date": "string",
        "end_date": "string",
        "phone": "string",
    },
}


def get_table_ddl(table: str) -> str:
    """Return the declared schema of `table` as a Spark DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )
