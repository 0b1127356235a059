"""Sale filters, and joins from sales to their items and payments.

Flags are compared exactly, so a sale with an empty `deleted` is neither live nor cancelled, and
one with an empty `normal` is included in KPIs but not in rankings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from tillbook.functions.dates import Period
from tillbook.functions.measures import measure
from tillbook.model import Model
from tillbook.operators.frames import union_all
from tillbook.schema import MEASURES, NO, ROW_KEY, SALE_KEY, SALE_TABLES, SALES, YES

# The payment method used to record change returned to the customer.
CHANGE_METHOD = "TROCO"

MAX_BROADCAST_STORES = 1_000_000


def is_cancelled() -> Column:
    return col("deleted").eqNullSafe(YES)


def is_live() -> Column:
    return col("deleted").isNull() | (col("deleted") == NO)


def in_kpis() -> Column:
    """Match live sales whose `normal` flag is null or anything other than `NO`."""
    return is_live() & (col("normal").isNull() | (col("normal") != NO))


def in_rankings() -> Column:
    """Match live sales whose `normal` flag is null or `YES`."""
    return is_live() & (col("normal").isNull() | (col("normal") == YES))


def typed(rows: DataFrame, table: str) -> DataFrame:
    """Cast the measure columns of a store table to numbers. Malformed values become null."""
    return rows.withColumns({name: measure(name) for name in MEASURES[table]})


def filter_sales(
    headers: DataFrame, condition: Column, period: Period | None = None
) -> DataFrame:
    """Return sales matching `condition`, with `sale_id`, `sale_date` and a numeric `total`."""
    if period is not None:
        condition = condition & period.holds("sale_ts")
    return (
        typed(headers.filter(condition), SALES)
        .withColumns({"sale_id": col("id"), "sale_date": col("sale_ts").cast("date")})
        .drop("id")
    )


def get_sale_lines(
    model: Model,
    table: str,
    sales: DataFrame,
    *sale_columns: str,
    all_dates: bool = False,
) -> DataFrame:
    """Return the typed items or payments of `sales`, joined with `sale_columns` from the sale.

    Set `all_dates` if `sales` spans the full history, to skip the extra pass for prefiltering.
    """
    lines = (
        model[table] if all_dates else _prefilter_by_sale_id_range(model[table], sales)
    )
    return typed(lines.join(sales.select(*SALE_KEY, *sale_columns), SALE_KEY), table)


def _prefilter_by_sale_id_range(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Drop lines outside their store's sale id range in `sales`, before any shuffle.

    Lines have no date, but stores assign sale ids sequentially, so this keeps little more than the
    period's lines and never drops one that would match. The limit caps the broadcast size; lines
    from stores beyond it pass through to the join unfiltered.
    """
    numeric_id = col("sale_id").try_cast("bigint")
    id_ranges = sales.groupBy("tenant_id").agg(
        F.min(numeric_id).alias("low"), F.max(numeric_id).alias("high")
    )
    broadcast_ranges = broadcast(id_ranges.limit(MAX_BROADCAST_STORES))
    might_match = coalesce(numeric_id.between(col("low"), col("high")), lit(True))
    return (
        lines.join(broadcast_ranges, "tenant_id", "left")
        .filter(might_match)
        .select(*lines.columns)
    )


def exclude_sales(model: Model, removed: DataFrame) -> dict[str, DataFrame]:
    """Return sales, items and payments excluding the sales in `removed`.

    Matching items and payments are excluded even if their sale header is not stored.
    """

    def exclude_from_table(table: str) -> DataFrame:
        rows = model.whole(table)
        join_key = ROW_KEY if table == SALES else SALE_KEY
        return rows.join(
            removed.select(*SALE_KEY).toDF(*join_key), join_key, "left_anti"
        ).to(rows.schema)

    return {table: exclude_from_table(table) for table in SALE_TABLES}


def get_sale_row_keys(model: Model, sales: DataFrame) -> DataFrame:
    """Return the table name and row key of each stored sale, item and payment matching `sales`."""

    def get_matching_keys(table: str) -> DataFrame:
        join_key = ROW_KEY if table == SALES else SALE_KEY
        rows = model[table].join(
            sales.select(*SALE_KEY).toDF(*join_key), join_key, "left_semi"
        )
        return rows.select(lit(table).alias("table_name"), *ROW_KEY)

    return union_all(map(get_matching_keys, SALE_TABLES))
