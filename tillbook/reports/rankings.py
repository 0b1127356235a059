"""Ranking and time series reports, as ordered rows of `label`, `total` and `qty`.

Rows are grouped by label rather than id, so products with the same name share a row. Facts are
pre-aggregated by id before the dimension joins, to avoid skew from best sellers and walk-in sales.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    date_format,
    desc,
    lit,
    lpad,
    reverse,
    row_number,
    sort_array,
    split,
    struct,
    transform,
)

from tillbook.functions.columns import case_lookup
from tillbook.functions.dates import Period, clock_hour
from tillbook.functions.measures import money_text, percent, sum_or_zero
from tillbook.model import Model
from tillbook.operators.frames import union_all
from tillbook.operators.names import get_products_with_names, with_dimension_names
from tillbook.operators.ordering import top_k
from tillbook.operators.periods import TiledPeriods
from tillbook.operators.sales import (
    CHANGE_METHOD,
    filter_sales,
    in_rankings,
    get_sale_lines,
)
from tillbook.schema import FIELDS, ITEMS, PAYMENTS, PRODUCT_KEY, SALE_KEY, SALES
from tillbook.session import checkpoint_reliably, stage

DEFAULT_LIMIT = 20
CHART_ROWS = 10

# Fallback labels for missing names: not available, walk-in customer, and seller with only an id.
MISSING_LABEL = "N/D"
WALK_IN_LABEL = "CONSUMIDOR"
UNNAMED_SELLER_PREFIX = "Vendedor "

_PRODUCT_TYPES = ("product", "group", "section", "manufacturer", "supplier")
_RANKED_TYPES = (
    *_PRODUCT_TYPES,
    "seller",
    "payment",
    "customer",
    "operator",
    "terminal",
)
_SERIES_TYPES = ("hour", "clock_hour", "day")

# The twelve report types on the report page, plus two legacy types.
REPORT_TYPES = (*_RANKED_TYPES, "hour", "day")
KNOWN_TYPES = (*REPORT_TYPES, "header_seller", "clock_hour")

_SALE_COLUMNS = (
    "sale_date",
    "sale_time",
    "party_id",
    "seller_id",
    "terminal",
    "operator_id",
)


@dataclass(frozen=True)
class _Facts:
    """Filtered sales and their line items, to be aggregated by `grain` and label."""

    model: Model
    sales: DataFrame
    items: DataFrame
    grain: list[str]

    def needed_by(self, *types: str) -> "_Facts":
        return replace(
            self,
            sales=_filter_by_report_mask(self.sales, types),
            items=_filter_by_report_mask(self.items, types),
        )


def _filter_by_report_mask(df: DataFrame, types: Sequence[str]) -> DataFrame:
    """Keep rows whose `asked_for` bitmask matches any of `types`, or all rows if it is absent."""
    if "asked_for" not in df.columns:
        return df
    return df.filter(col("asked_for").bitwiseAND(sum(map(_type_bit, types))) != 0)


def _type_bit(name: str) -> int:
    return 1 << KNOWN_TYPES.index(name)


def _prepare_facts(
    model: Model, sales: DataFrame, types: Sequence[str], group_cols: Sequence[str] = ()
) -> _Facts:
    """Build the facts for `types`, staging those shared by several reports to avoid recomputation."""
    sales = sales.select(
        *SALE_KEY, *dict.fromkeys([*_SALE_COLUMNS, *group_cols]), "total"
    )
    if len(set(types) - set(_PRODUCT_TYPES)) > 1:
        sales = stage(sales)
    items = get_sale_lines(
        model,
        ITEMS,
        _filter_by_report_mask(sales, [*_PRODUCT_TYPES, "seller"]),
        *group_cols,
    )
    if "seller" in types and set(types) & set(_PRODUCT_TYPES):
        items = stage(items.select("tenant_id", *group_cols, *FIELDS[ITEMS]))
    return _Facts(model, sales, items, ["tenant_id", *group_cols])


def _aggregate_by_product(
    model: Model, items: DataFrame, grain: list[str], types: Sequence[str]
) -> DataFrame:
    """Compute partial totals for the product dimension reports in a single pass over `items`."""
    product_totals = items.groupBy(*grain, "product_id").agg(
        F.sum("total").alias("total"), F.sum("quantity").alias("qty")
    )
    products = get_products_with_names(
        model, [name for name in types if name != "product"]
    )
    labels = (
        coalesce(f"{name}_name", lit(MISSING_LABEL)).alias(name) for name in types
    )
    return (
        product_totals.join(products, PRODUCT_KEY, "left")
        .select(*grain, "total", "qty", *labels)
        .unpivot([*grain, "total", "qty"], list(types), "report_type", "label")
    )


def _aggregate_sales_by(facts: _Facts, key: Column) -> DataFrame:
    return facts.sales.groupBy(*facts.grain, key).agg(
        F.sum("total").alias("total"), count("*").alias("qty")
    )


def _aggregate_by_role(facts: _Facts, role: str, *fallbacks: Column) -> DataFrame:
    enriched_df = with_dimension_names(
        _aggregate_sales_by(facts, col(f"{role}_id")), facts.model, role
    )
    return enriched_df.withColumn("label", coalesce(f"{role}_name", *fallbacks))


def _aggregate_by_customer(facts: _Facts) -> DataFrame:
    return _aggregate_by_role(facts, "party", lit(WALK_IN_LABEL))


def _aggregate_by_operator(facts: _Facts) -> DataFrame:
    return _aggregate_by_role(facts, "operator", col("operator_id"), lit(MISSING_LABEL))


def _aggregate_by_header_seller(facts: _Facts) -> DataFrame:
    return _aggregate_by_role(facts, "seller", lit(MISSING_LABEL))


def _aggregate_by_terminal(facts: _Facts) -> DataFrame:
    return _aggregate_sales_by(
        facts, coalesce("terminal", lit(MISSING_LABEL)).alias("label")
    )


def _aggregate_by_hour(facts: _Facts) -> DataFrame:
    label = coalesce(concat(col("hour").cast("string"), lit("h")), lit(MISSING_LABEL))
    return _aggregate_sales_by(facts, clock_hour("sale_time").alias("hour")).withColumn(
        "label", label
    )


def _aggregate_by_day(facts: _Facts) -> DataFrame:
    label = date_format("day", "dd/MM/yyyy")
    return _aggregate_sales_by(facts, col("sale_date").alias("day")).withColumn(
        "label", label
    )


def _aggregate_lines_by_label(
    facts: _Facts, lines: DataFrame, label: Column
) -> DataFrame:
    """Aggregate directly by label, so a sale counts once even if several ids share that label."""
    return lines.groupBy(*facts.grain, label.alias("label")).agg(
        F.sum("total").alias("total"), count_distinct("sale_id").alias("qty")
    )


def _aggregate_by_seller(facts: _Facts) -> DataFrame:
    label = coalesce(
        "seller_name",
        concat(lit(UNNAMED_SELLER_PREFIX), "seller_id"),
        lit(MISSING_LABEL),
    )
    return _aggregate_lines_by_label(
        facts, with_dimension_names(facts.items, facts.model, "seller"), label
    )


def _aggregate_by_payment(facts: _Facts) -> DataFrame:
    payments = get_sale_lines(facts.model, PAYMENTS, facts.sales, *facts.grain[1:])
    label = coalesce("method_name", "method_id")
    received_payments = with_dimension_names(payments, facts.model, "method").filter(
        label != CHANGE_METHOD
    )
    return _aggregate_lines_by_label(
        facts, received_payments.withColumnRenamed("amount", "total"), label
    )


_NON_PRODUCT_AGGREGATORS = {
    "seller": _aggregate_by_seller,
    "payment": _aggregate_by_payment,
    "customer": _aggregate_by_customer,
    "operator": _aggregate_by_operator,
    "terminal": _aggregate_by_terminal,
    "header_seller": _aggregate_by_header_seller,
    "hour": _aggregate_by_hour,
    "clock_hour": _aggregate_by_hour,
    "day": _aggregate_by_day,
}


def _validate_report_types(types: Sequence[str]) -> list[str]:
    if not types or not set(types) <= set(KNOWN_TYPES):
        raise ValueError(f"Report types must be among {KNOWN_TYPES}, not {list(types)}")
    return list(dict.fromkeys(types))


def _build_partial_totals(facts: _Facts, types: Sequence[str]) -> DataFrame:
    """Compute partial totals by `report_type` and `label`. A label may still have multiple rows."""
    partial_dfs = [
        aggregator(facts.needed_by(name)).withColumn("report_type", lit(name))
        for name, aggregator in _NON_PRODUCT_AGGREGATORS.items()
        if name in types
    ]
    if product_types := [name for name in types if name in _PRODUCT_TYPES]:
        items = facts.needed_by(*product_types).items
        partial_dfs.append(
            _aggregate_by_product(facts.model, items, facts.grain, product_types)
        )
    measures = [col(name).cast("decimal(28,4)") for name in ("total", "qty")]
    return union_all(
        df.select(*facts.grain, "report_type", "label", *measures) for df in partial_dfs
    )


def _sum_exprs() -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in ("total", "qty")]


def _rank_report_rows(
    get_totals: Callable[[list[str]], DataFrame],
    types: Sequence[str],
    report_key: list[str],
    limit: int | None,
) -> DataFrame:
    """Assign each row a `position` within its `report_key` partition.

    Rankings keep the top `limit` rows by total. Time series keep all rows, ordered by time
    (lexicographically for `hour`).
    """
    report_dfs = []
    if ranked_types := [name for name in types if name not in _SERIES_TYPES]:
        report_dfs.append(
            top_k(get_totals(ranked_types), report_key, [desc("total"), "label"], limit)
        )
    if series_types := [name for name in types if name in _SERIES_TYPES]:
        sort_keys = {
            "hour": col("label"),
            "clock_hour": lpad("label", 3, "0"),
            "day": array_join(reverse(split("label", "/")), ""),
        }
        # A time series has one row per hour or day, so the window partitions stay small.
        window = Window.partitionBy(*report_key).orderBy(
            case_lookup("report_type", sort_keys)
        )
        report_dfs.append(
            get_totals(series_types).withColumn("position", row_number().over(window))
        )
    return union_all(report_dfs).select(
        *report_key, "label", "position", "total", "qty"
    )


def store_rankings(
    model: Model,
    period: Period,
    types: Sequence[str] = REPORT_TYPES,
    limit: int | None = DEFAULT_LIMIT,
    counted: Callable[[], Column] = in_rankings,
) -> DataFrame:
    """Build the reports in `types` for each active store, with exact decimal measures."""
    types = _validate_report_types(types)
    report_key = ["tenant_id", "report_type"]
    facts = _prepare_facts(model, filter_sales(model[SALES], counted(), period), types)

    def get_totals(selected_types: list[str]) -> DataFrame:
        totals = (
            _build_partial_totals(facts, selected_types)
            .groupBy(*report_key, "label")
            .agg(*_sum_exprs())
        )
        return model.only_active(totals)

    return _rank_report_rows(get_totals, types, report_key, limit)


def period_rankings(model: Model, requests: DataFrame, limit: int) -> DataFrame:
    """Build a report for each distinct `tenant_id`, `report_type` and date range in `requests`.

    The result includes `share_pct`. Facts are scanned once, even when periods overlap.
    """
    periods = TiledPeriods(requests, ["tenant_id", "report_type"])
    report_bit = case_lookup(
        "report_type", {name: lit(_type_bit(name)) for name in REPORT_TYPES}
    )
    report_mask = bit_or(report_bit).alias("asked_for")
    sales = filter_sales(model[SALES], in_rankings(), periods.span)
    sales = sales.join(
        stage(periods.days_in_use(sales, report_mask)), ["tenant_id", "sale_date"]
    )
    facts = _prepare_facts(model, sales, REPORT_TYPES, ["sale_date", "asked_for"])
    daily_totals = _build_partial_totals(facts, REPORT_TYPES).filter(
        report_bit.bitwiseAND(col("asked_for")) != 0
    )
    # Each sale has a single date, so distinct sale counts are additive across days.
    totals = checkpoint_reliably(periods.combine(daily_totals, _sum_exprs(), ["label"]))

    def get_totals(selected_types: list[str]) -> DataFrame:
        return totals.filter(col("report_type").isin(selected_types))

    reports = _rank_report_rows(get_totals, REPORT_TYPES, periods.key, limit)
    return with_share_of_leader(reports, periods.key)


def top_products(
    model: Model, items: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank each store's products by revenue. `items` must already be cast and filtered."""
    product_totals = _aggregate_by_product(model, items, ["tenant_id"], ["product"])
    totals = product_totals.groupBy("tenant_id", "label").agg(*_sum_exprs())
    return _rank_report_rows(lambda _: totals, ["product"], ["tenant_id"], limit)


def with_share_of_leader(rankings: DataFrame, report_key: Sequence[str]) -> DataFrame:
    """Add `share_pct`, each total as a percentage of its report's maximum, to scale chart bars.

    Intended for small window partitions, such as top-N rankings or time series.
    """
    max_total = F.max("total").over(Window.partitionBy(*report_key))
    return rankings.withColumn("share_pct", percent("total", max_total))


def with_display_columns(rankings: DataFrame) -> DataFrame:
    """Add `share_pct` and a currency-formatted total to the output of `store_rankings`."""
    shares = with_share_of_leader(rankings, ["tenant_id", "report_type"])
    return shares.withColumn("total_text", money_text("total"))


def round_for_display(rankings: DataFrame) -> DataFrame:
    """Cast decimal measures to double for display. This loses precision, so apply it last."""
    return rankings.withColumns(
        {name: col(name).cast("double") for name in ("total", "qty")}
    )


def build_chart_series(rankings: DataFrame, limit: int = CHART_ROWS) -> DataFrame:
    """Collect the first `limit` rows of each store's reports into parallel arrays."""
    points = sort_array(collect_list(struct("position", "label", "total")))
    return (
        rankings.filter(col("position") <= limit)
        .groupBy("tenant_id", "report_type")
        .agg(points.alias("points"))
        .select(
            "tenant_id",
            "report_type",
            col("points.label").alias("labels"),
            col("points.total").cast("array<double>").alias("totals"),
            transform("points.total", money_text).alias("total_texts"),
        )
    )
