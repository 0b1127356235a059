"""Parsing, exact arithmetic and formatting for money and quantities, which stores send as text."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    regexp_replace,
    translate,
    when,
)

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.schema import MEASURE_TYPE

_MANTISSA_PATTERN = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
# Validate before casting: Spark's cast accepts control characters and non-ASCII digits, and takes
# minutes on an exponent in the millions.
_CASTABLE_PATTERN = rf"\A *[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})? *\z"
# Values that round to zero at scale 4 but whose exponent is too extreme to cast: `0e99`, `5e-99999`.
_ZERO_MANTISSA_PATTERN = rf"(?=[0.]++[eE]){_MANTISSA_PATTERN}[eE]\+?[0-9]+"
_UNDERFLOW_PATTERN = rf"{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{5,}}"
_EXTREME_ZERO_PATTERN = (
    rf"\A *[+-]?(?:{_ZERO_MANTISSA_PATTERN}|{_UNDERFLOW_PATTERN}) *\z"
)


def measure(text: ColumnOrName) -> Column:
    """Parse `text` as a decimal with scale 4; null if it is missing or malformed."""
    text = as_column(text)
    return coalesce(
        when(text.rlike(_CASTABLE_PATTERN), text.try_cast(MEASURE_TYPE)),
        when(text.rlike(_EXTREME_ZERO_PATTERN), lit(0).cast(MEASURE_TYPE)),
    )


def is_missing(text: ColumnOrName) -> Column:
    text = as_column(text)
    return text.isNull() | (text == "")


def is_malformed(text: ColumnOrName) -> Column:
    """Check whether `text` is non-empty but not a valid number, such as `12,5`."""
    return ~is_missing(text) & measure(text).isNull()


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    return zero_if_null(F.sum(value))


def deterministic_sum(value: Column, window: WindowSpec | None = None) -> Column:
    """Sum doubles as decimals with scale 12, so the result is independent of row order."""
    total = F.sum(value.cast("decimal(28,12)"))
    return (total if window is None else total.over(window)).cast("double")


def multiply_decimals(total: ColumnOrName, factor: ColumnOrName) -> Column:
    """Multiply a sum of measures by a single measure, returning a decimal with scale 8.

    Spark rounds such a high-precision product to scale 6, so the sum is first cast to a lower
    precision where it fits.
    """
    total = as_column(total)
    factor = as_column(factor)
    exact_product = total.try_cast("decimal(19,4)") * factor
    return coalesce(exact_product, (total * factor).cast("decimal(38,8)"))


def gross_profit(revenue: ColumnOrName, cost: ColumnOrName) -> Column:
    """Subtract cost from revenue, preserving the cost's eight decimal places."""
    return as_column(revenue).cast("decimal(37,8)") - as_column(cost).cast(
        "decimal(37,8)"
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or 0 unless `denominator` is positive."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    return when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    ).otherwise(0.0)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return 100 * safe_divide(numerator, denominator)


def decimal_text(value: ColumnOrName) -> Column:
    """Format a decimal without trailing zeros, keeping at least one decimal place: `12.5`, `100.0`."""
    text = as_column(value).cast("string")
    trimmed = regexp_replace(text, r"(?<!\.)0+\z", "")
    return when(text.contains("."), trimmed).otherwise(concat(text, lit(".0")))


def money_text(amount: ColumnOrName) -> Column:
    """Format an amount as Brazilian currency (`R$ 1.234,50`), rounding half away from zero."""
    formatted = format_number(F.round(amount, 2), 2)
    return concat(lit("R$ "), translate(formatted, ",.", ".,"))
