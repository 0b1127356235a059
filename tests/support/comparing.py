"""Helpers for order-independent comparison of query results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def index_by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for several columns. Keys must be unique."""
    collected = rows.select(key, *columns).collect()
    indexed = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in collected
    }
    assert len(indexed) == len(collected), f"{key} is not unique"
    return indexed


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each Parquet table in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def _sort_key(value) -> str:
    if isinstance(value, (list, tuple)):
        return "|".join(map(_sort_key, value))
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _values_match(found, expected) -> bool:
    if type(found) is not type(expected):
        return False
    if isinstance(found, (list, tuple)):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float):
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-12)
    return found == expected


def assert_matches_sql(result: pa.Table, statement: str, folder: str) -> None:
    """Assert that columns, value types and rows match the SQL result, within float tolerance."""
    sql_result = run_sql(statement, folder)
    assert result.column_names == sql_result.column_names
    found, expected = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (result, sql_result)
    )
    if not _values_match(found, expected):
        found_counts = Counter(map(_sort_key, found))
        sql_counts = Counter(map(_sort_key, expected))
        first_diff = next(
            (pair for pair in zip(found, expected) if not _values_match(*pair)), None
        )
        raise AssertionError(
            f"{len(found)} rows against {len(expected)}; only here: {list(found_counts - sql_counts)[:3]}; "
            f"only in SQL: {list(sql_counts - found_counts)[:3]}; first difference: {first_diff}"
        )
