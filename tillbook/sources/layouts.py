"""Table partitioning schemes, independent of table size.

A layout maps each partition column to the SQL expression that derives it.
"""

from collections.abc import Mapping

Layout = Mapping[str, str]

_NUM_STORE_BUCKETS = 16
_NUM_ID_RANGES = 64
_NUM_HASH_RANGES = 16


def _id_range_expr(id_column: str) -> str:
    """Return a SQL expression that maps an id to a range partition.

    Stores assign ids sequentially, so most changes fall in the latest range. Ranges wrap around
    to bound the partition count for sparse ids. Non-numeric ids, such as payment row addresses,
    are hashed to negative partition values.
    """
    numeric_id = f"if(length({id_column}) < 16, try_cast({id_column} AS BIGINT), NULL)"
    hash_bucket = f"-1 - pmod(xxhash64({id_column}), {_NUM_HASH_RANGES})"
    return f"coalesce(pmod({numeric_id} DIV 1000000, {_NUM_ID_RANGES}), {hash_bucket})"


UNPARTITIONED: Layout = {}
BY_STORE: Layout = {"tenant_id": "tenant_id"}
# A micro-batch touches most stores, and each file costs as much as thousands of rows. To avoid
# small files, tables used for streaming key lookups hash stores into a fixed number of buckets.
BY_STORE_BUCKET: Layout = {
    "store_bucket": f"pmod(xxhash64(tenant_id), {_NUM_STORE_BUCKETS})"
}
BY_STORE_AND_ID: Layout = {**BY_STORE_BUCKET, "id_range": _id_range_expr("id")}
# Payment ids are unordered row addresses, so partition by the sequential sale id instead.
BY_STORE_AND_SALE: Layout = {**BY_STORE_BUCKET, "id_range": _id_range_expr("sale_id")}


def by_store_and_range(id_column: str) -> Layout:
    """Return a layout that partitions by store, then by id range."""
    return {**BY_STORE, "id_range": _id_range_expr(id_column)}


def by_day(timestamp_column: str) -> Layout:
    return {"day": f"date({timestamp_column})"}


def by_month(timestamp_column: str) -> Layout:
    return {"month": f"trunc({timestamp_column}, 'month')"}
