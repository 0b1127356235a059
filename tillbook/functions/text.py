"""Column expressions for normalizing strings and identifiers."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    translate,
    trim,
    upper,
    when,
)

from tillbook.functions.columns import ColumnOrName, as_column

# The lookbehind keeps matching linear when the string contains a long run of inner whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"

_ACCENTED = "".join(
    filter(unicodedata.decomposition, map(chr, range(ord("À"), ord("ß"))))
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def digits(text: ColumnOrName) -> Column:
    """Keep only the digits 0-9, to normalize phone numbers and tax ids for comparison."""
    return regexp_replace(text, "[^0-9]+", "")


def to_tenant_id(tax_id: ColumnOrName) -> Column:
    """Derive a store's `tenant_id` from its tax id, ignoring punctuation."""
    return concat(lit("tenant_"), digits(tax_id))


def strip_padding(text: ColumnOrName) -> Column:
    """Remove NUL characters, then trim Unicode whitespace. Blank strings become empty, not null."""
    return regexp_replace(replace(text, lit("\0")), _OUTER_WHITESPACE_PATTERN, "")


def collapse_spaces(text: ColumnOrName) -> Column:
    """Trim spaces and collapse consecutive inner spaces into one."""
    return regexp_replace(trim(text), " {2,}", " ")


def upper_unaccented(text: ColumnOrName) -> Column:
    """Convert to uppercase and strip Latin-1 accents, which covers Portuguese."""
    return translate(upper(text), _ACCENTED, _UNACCENTED)


def hex_text(value: ColumnOrName) -> Column:
    """Encode bytes as a lowercase hex string."""
    return lower(F.hex(value))


def parse_numeric_id(text: ColumnOrName) -> Column:
    """Parse an id of 1 to 18 digits as a bigint; null for any other id."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))
