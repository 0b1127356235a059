"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def case_lookup(selector: ColumnOrName, cases: Mapping[str, ColumnOrName]) -> Column:
    """Build a CASE expression on `selector`, defaulting to null. Only the match is evaluated."""
    selector = as_column(selector)
    (first_key, first_value), *remaining_cases = cases.items()
    case_expr = when(selector == first_key, as_column(first_value))
    for key, value in remaining_cases:
        case_expr = case_expr.when(selector == key, as_column(value))
    return case_expr


def explode_literals(values: Iterable) -> Column:
    """Explode a small set of literals into one row per value."""
    return explode(array(*map(lit, values)))


def sql_literal(text: str) -> str:
    """Encode a string as a SQL literal, safe for any quotes, backslashes or parser settings."""
    return (
        f"'{text}'"
        if text.isidentifier()
        else f"CAST(X'{text.encode().hex()}' AS STRING)"
    )
