"""Frequent itemset mining: products that a store's customers often buy together.

Each store has its own support threshold and product ids, which MLlib's FP-growth cannot express.
Instead, itemsets are extended one product at a time, Apriori-style, for all stores at once and only
from frequent itemsets. Baskets stay distributed across the cluster; tasks shuffle partial counts.

Each candidate row holds a prefix (`stem`), a sorted set of products in some basket, and a suffix
(`rest`), that basket's later products that may still extend the prefix.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    size,
    sort_array,
)

from tillbook.model import Model
from tillbook.operators.frames import join_summary, union_all
from tillbook.operators.ordering import top_k
from tillbook.operators.sales import filter_sales, in_kpis, get_sale_lines
from tillbook.schema import ITEMS, PRODUCT_KEY, SALE_KEY, SALES
from tillbook.session import stage

MIN_BASKETS = 5
MIN_SUPPORT = Decimal("0.005")
MAX_ITEMSET_SIZE = 4
LONG_BASKET = 32

_PREFIX_KEY = ["tenant_id", "stem"]


def frequent_sets(
    model: Model,
    min_baskets: int = MIN_BASKETS,
    min_support: Decimal = MIN_SUPPORT,
    max_size: int = MAX_ITEMSET_SIZE,
) -> DataFrame:
    """Return each active store's frequent itemsets of 2 to `max_size` products.

    `lift` is the ratio of the itemset's support to that expected if its products were independent.
    """
    sales = model.only_active(filter_sales(model[SALES], in_kpis()))
    basket_items = stage(
        get_sale_lines(model, ITEMS, sales, all_dates=True)
        .filter("product_id IS NOT NULL")
        .select(*SALE_KEY, "product_id")
        .distinct()
    )
    stores = stage(
        basket_items.groupBy("tenant_id")
        .agg(count_distinct("sale_id").alias("baskets"))
        .withColumn(
            "needed", greatest(lit(min_baskets), ceil(col("baskets") * min_support))
        )
    )

    def filter_frequent(counts: DataFrame) -> DataFrame:
        return stage(counts.join(stores, "tenant_id").filter("basket_count >= needed"))

    frequent_items = filter_frequent(
        basket_items.groupBy(*PRODUCT_KEY).agg(count("*").alias("basket_count"))
    )
    # At most (mean basket size / min_support) products per store can be frequent. That bounds the
    # size of each collected basket, however many lines its sale has.
    baskets = stage(
        basket_items.join(frequent_items, PRODUCT_KEY, "left_semi")
        .groupBy(*SALE_KEY)
        .agg(sort_array(collect_list("product_id")).alias("rest"))
        .filter("size(rest) > 1")
        .withColumn("stem", array().cast("array<string>"))
    )
    candidates, pair_counts = _count_candidate_pairs(baskets, stores)
    levels = [filter_frequent(pair_counts)]
    for _ in range(2, max_size):
        candidates = _extend_prefixes(_prune_infrequent_items(candidates, levels[-1]))
        levels.append(filter_frequent(_count_itemsets(candidates)))
    return _with_lift(union_all(levels), frequent_items)


def _count_itemsets(candidates: DataFrame) -> DataFrame:
    """Count the baskets containing each `stem` plus one `product_id` from its `rest`."""
    itemsets = candidates.select(*_PREFIX_KEY, explode("rest").alias("product_id"))
    return itemsets.groupBy(*itemsets.columns).agg(count("*").alias("basket_count"))


def _count_candidate_pairs(
    baskets: DataFrame, stores: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the baskets expanded by one-product prefix, and the exact count of each candidate pair.

    Pairs within a store's longest baskets are never enumerated. Fewer baskets are deferred than the
    minimum support count, so the remaining baskets generate every frequent pair, and the deferred
    ones only add to those pairs' counts.
    """
    long_baskets = baskets.filter(size("rest") > LONG_BASKET)
    deferred_items = stage(
        top_k(long_baskets, ["tenant_id"], [size("rest").desc(), "sale_id"], limit=None)
        .join(stores, "tenant_id")
        .filter("position < needed")
        .select(*SALE_KEY, "position", explode("rest").alias("product_id"))
    )
    regular_prefixes = _extend_prefixes(
        baskets.join(deferred_items, SALE_KEY, "left_anti")
    )
    deferred_counts = deferred_items.groupBy("tenant_id").agg(
        F.max("position").alias("aside")
    )
    candidate_pairs = stage(
        _count_itemsets(regular_prefixes)
        .join(stage(stores.join(deferred_counts, "tenant_id", "left")), "tenant_id")
        .filter("basket_count + coalesce(aside, 0) >= needed")
        .select(*_PREFIX_KEY, "product_id", "basket_count")
    )
    deferred_prefixes = (
        candidate_pairs.join(
            deferred_items.selectExpr(*SALE_KEY, "array(product_id) AS stem"),
            _PREFIX_KEY,
        )
        .join(deferred_items, [*SALE_KEY, "product_id"], "left_semi")
        .groupBy(*_PREFIX_KEY, "sale_id")
        .agg(sort_array(collect_list("product_id")).alias("rest"))
        .drop("sale_id")
    )
    counts = (
        union_all([candidate_pairs, _count_itemsets(deferred_prefixes)])
        .groupBy(*_PREFIX_KEY, "product_id")
        .agg(F.sum("basket_count").alias("basket_count"))
    )
    return union_all([regular_prefixes, deferred_prefixes]), counts


def _extend_prefixes(candidates: DataFrame) -> DataFrame:
    """Extend `stem` with each product in `rest`; the products after it become the new `rest`."""
    return (
        candidates.selectExpr("*", "posexplode(rest) AS (index, product_id)")
        .filter("index + 1 < size(rest)")
        .selectExpr(
            "tenant_id",
            "array_append(stem, product_id) AS stem",
            "slice(rest, index + 2, size(rest)) AS rest",
        )
    )


def _prune_infrequent_items(
    candidates: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Keep only the products in each `rest` that form a frequent itemset with its `stem`."""
    extensions = frequent_itemsets.groupBy(*_PREFIX_KEY).agg(
        collect_list("product_id").alias("partners")
    )
    return join_summary(
        candidates.filter("size(rest) > 1"),
        extensions.filter("size(partners) > 1"),
        _PREFIX_KEY,
    ).select(
        *_PREFIX_KEY, sort_array(array_intersect("rest", "partners")).alias("rest")
    )


def _with_lift(itemsets: DataFrame, frequent_items: DataFrame) -> DataFrame:
    item_support = frequent_items.selectExpr(
        *PRODUCT_KEY, "basket_count / baskets AS share"
    )
    # Sort the few factors to fix the multiplication order, so floating-point results are reproducible.
    expected_support = aggregate(
        sort_array(collect_list("share")), lit(1.0), lambda acc, x: acc * x
    )
    return (
        itemsets.withColumn("product_ids", array_append("stem", col("product_id")))
        .withColumn("product_id", explode("product_ids"))
        .join(item_support, PRODUCT_KEY)
        .groupBy("tenant_id", "product_ids", "basket_count", "baskets")
        .agg((col("basket_count") / col("baskets") / expected_support).alias("lift"))
        .drop("baskets")
    )
