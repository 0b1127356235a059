"""Helpers for building small test corpora. All generated words and texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names the operators use for intermediate and output columns.
CLASHING_COLUMNS = (
    "key place row lot size count score cut cut_key cut_spans matches fingerprint rank first "
    "start anchor offset block weight words digest payload record_id host path rule verdict held"
).split()

_SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgklmnprst"
    for vowel in ("a", "e", "i", "o", "ü")
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no long passage with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def tokenize(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0d]+", lowered)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: lit("own") for name in CLASHING_COLUMNS if name not in rows.columns}
    )


def read_sample_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    sample = pq.read_table(data_dir / f"{table_name}.parquet").select(columns)
    return list(zip(*sample.to_pydict().values()))
