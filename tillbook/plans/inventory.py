"""Post-load request and row counts per store and table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillbook.functions.columns import explode_literals
from tillbook.functions.measures import measure
from tillbook.ingest.requests import is_accepted
from tillbook.operators.frames import union_all
from tillbook.schema import MEASURES

_KEY = ["tenant_id", "table_name"]


def request_tally(requests: DataFrame) -> DataFrame:
    """Count `loaded` and `refused` well-formed requests. Deletes count toward the sales table."""
    outcome_cols = (col("target").alias("table_name"), is_accepted().alias("is_loaded"))
    distinct_requests = (
        requests.dropna(subset="target")
        .select("batch_no", "tenant_id", *outcome_cols)
        .distinct()
    )
    return distinct_requests.groupBy(*_KEY).agg(
        count_if("is_loaded").alias("loaded"),
        count_if(~col("is_loaded")).alias("refused"),
    )


def table_inventory(
    stores: DataFrame, tables: Mapping[str, DataFrame], request_counts: DataFrame
) -> DataFrame:
    """Return `request_tally` counts, row count and primary measure sum per store and table."""

    def select_primary_measure(table: str) -> DataFrame:
        measure_cols = (
            measure(field).alias("measure") for field in MEASURES.get(table, ())[:1]
        )
        return tables[table].select(
            "tenant_id", lit(table).alias("table_name"), *measure_cols
        )

    table_stats = (
        union_all(map(select_primary_measure, tables))
        .groupBy(*_KEY)
        .agg(
            count("*").alias("row_count"),
            F.sum("measure").cast("double").alias("measure_sum"),
        )
    )
    return (
        stores.select(
            "tenant_id", explode_literals(tables).alias("table_name"), "active"
        )
        .join(request_counts, _KEY, "left")
        .join(table_stats, _KEY, "left")
        .fillna(0)
    )
