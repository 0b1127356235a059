"""Strict parsing of schemaless JSON records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Each match is anchored to the end of the previous one and skips whole strings, so digits inside
# a string are never matched as a number.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])'
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_records_with_sentinel(body: Column) -> Column:
    """Parse a JSON array of objects into maps, appending a sentinel for `extract_valid_records`.

    This works around two `from_json` behaviors that would alter the payload. It normalizes numbers
    (`1.50` becomes `1.5`), so they are quoted first. It also ignores content after the first value,
    so the body is wrapped in an outer array that must end with a sentinel holding the body's hash.
    """
    quoted_numbers = regexp_replace(body, _NEXT_NUMBER_PATTERN, '$1"$2"')
    wrapped = concat(
        lit("["), quoted_numbers, lit(',[{"seal":"'), _sentinel_hash(body), lit('"}]]')
    )
    return from_json(wrapped, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS)


def extract_valid_records(parsed: Column, body: Column) -> Column:
    """Return the parsed records, or null unless `body` is exactly one array of objects.

    Records are maps, so an absent field can be distinguished from a null one.
    """
    records = get(parsed, 0)
    sentinel = get(get(parsed, 1), 0)["seal"]
    has_valid_sentinel = (size(parsed) == 2) & (sentinel == _sentinel_hash(body))
    return when(
        has_valid_sentinel & forall(records, lambda record: record.isNotNull()), records
    )


def has_string_field(body: Column, field: str) -> Column:
    """Check whether `body` is a JSON object whose `field` has a string value."""
    value = try_variant_get(try_parse_json(body), f"$.{field}", "variant")
    return schema_of_variant(value).eqNullSafe("STRING")


def _sentinel_hash(body: Column) -> Column:
    return xxhash64(body).cast("string")
