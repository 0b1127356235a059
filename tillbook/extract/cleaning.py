"""Normalize typed, padded source values to the strings stored on the server."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, translate
from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tillbook.functions.columns import quoted
from tillbook.functions.dates import iso_text
from tillbook.functions.measures import decimal_text
from tillbook.functions.text import hex_text, strip_padding
from tillbook.model import normalize_column_names
from tillbook.schema import MEASURES

_CLEANERS = {
    StringType: strip_padding,
    BinaryType: hex_text,
    DecimalType: decimal_text,
    TimestampNTZType: iso_text,
    TimestampType: iso_text,
}


def source_key() -> Column:
    """Return a raw source row's server id: its `id`, or else its physical address (`row_key`)."""
    return coalesce(col("id").cast("string"), hex_text("row_key"))


def clean_values(df: DataFrame, untouched: Collection[str] = ()) -> DataFrame:
    """Normalize column names and convert each column not in `untouched` to a string by data type.

    Decimal commas in measure columns become points. The results are not validated as numbers.
    """
    df = normalize_column_names(df)
    measure_columns = {name for names in MEASURES.values() for name in names}

    def clean_column(field: StructField) -> Column:
        cleaner = _CLEANERS.get(
            type(field.dataType), lambda value: value.cast("string")
        )
        text = cleaner(col(quoted(field.name)))
        return translate(text, ",", ".") if field.name in measure_columns else text

    return df.withColumns(
        {
            field.name: clean_column(field)
            for field in df.schema
            if field.name not in untouched
        }
    )


def clean_rows(source: DataFrame) -> DataFrame:
    """Convert source fields to clean strings, hex-encode `row_key` and add the key as `id_original`."""
    keyed = normalize_column_names(source).withColumn("id_original", source_key())
    return clean_values(
        keyed, ("tenant_id", "table_name", "pending", "changed_at", "id_original")
    )
