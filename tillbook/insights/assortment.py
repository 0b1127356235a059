"""Impute missing product costs and groups from the catalogues of all active stores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    exp,
    explode,
    expr,
    get,
    least,
    lit,
    log,
    median,
    min_by,
    nullif,
    pmod,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.columns import explode_literals
from tillbook.functions.dates import Period
from tillbook.functions.measures import measure, zero_if_null, deterministic_sum
from tillbook.functions.text import upper_unaccented
from tillbook.model import Model
from tillbook.operators.frames import repartition_if_needed
from tillbook.operators.names import get_products_with_names
from tillbook.operators.ordering import top_k
from tillbook.reports.kpis import store_kpis
from tillbook.schema import PRODUCT_KEY, PRODUCTS, ROW_KEY
from tillbook.session import stage

_NUM_FOLDS = 5
# Log ratios are quantized to thousandths, so an exact median needs only a small histogram.
_STEPS_PER_UNIT = 1000
# Shrink effects based on few products toward zero, as if this many more products had no effect.
_PRIOR_PRODUCTS = 2
# Match a number or the first five letters of a word, so common abbreviations share its stem.
_STEM_PATTERN = r"[0-9]+|(?<!\p{L})\p{L}{1,5}"
# A high exponent lets one discriminative word outweigh many weak ones, like brands and pack sizes.
_VOTE_SHARPNESS = 4


def _extract_name_stems() -> Column:
    return regexp_extract_all(upper_unaccented("product_name"), lit(_STEM_PATTERN), 0)


def estimate_costs(model: Model) -> DataFrame:
    """Return `estimated_cost`, and `known_cost` if any, for each product with a positive price.

    log(cost / price) is modelled as a sum of effects: global, group, store and the name's first
    word. Each is the median residual after the previous effects, which is robust to outliers such
    as costs entered per box. Estimates are out-of-fold: each fold's model is fitted on the other
    folds, so a product's own cost never leaks into its estimate.
    """
    price, cost = measure("price"), measure("cost")
    products = stage(
        model.only_active(get_products_with_names(model, ["group"]))
        .filter(price > 0)
        .select(
            *PRODUCT_KEY,
            price.alias("price"),
            when(cost > 0, cost).alias("known_cost"),
            "group_name",
            get(_extract_name_stems(), 0).alias("first_word"),
            pmod(xxhash64(*PRODUCT_KEY), _NUM_FOLDS).alias("own_fold"),
        )
    )
    log_ratio = (log("known_cost") - log("price")) * _STEPS_PER_UNIT
    residual = F.round(log_ratio - col("fitted")).cast("int")
    sample_count = count("*")
    product_folds = products.select(
        "*", explode_literals(range(_NUM_FOLDS)).alias("fold"), lit(0.0).alias("fitted")
    )
    for feature in ([], ["group_name"], ["tenant_id"], ["first_word"]):
        shrinkage_factor = (
            sample_count / (sample_count + _PRIOR_PRODUCTS) if feature else 1
        )
        effects = stage(
            product_folds.filter("fold != own_fold AND known_cost IS NOT NULL")
            .groupBy("fold", *feature)
            .agg((median(residual) * shrinkage_factor).alias("effect"))
        )
        product_folds = (
            product_folds.join(effects, ["fold", *feature], "left")
            .withColumn("fitted", col("fitted") + zero_if_null("effect"))
            .drop("effect")
        )
    estimate = col("price") * exp(col("fitted") / _STEPS_PER_UNIT)
    return product_folds.filter("fold = own_fold").select(
        *PRODUCT_KEY, "price", "known_cost", estimate.alias("estimated_cost")
    )


def corrected_margins(model: Model, estimates: DataFrame, period: Period) -> DataFrame:
    """Return each active store's cost and margin, both as reported and with missing costs imputed.

    The KPIs treat a missing cost as zero, which overstates the margin. Here, products without a
    positive cost take theirs from `estimates`, the output of `estimate_costs`.
    """
    imputed_costs = estimates.filter("known_cost IS NULL").selectExpr(
        "tenant_id", "product_id AS id", "string(estimated_cost) AS estimate"
    )
    products = model[PRODUCTS].join(imputed_costs, ROW_KEY, "left")
    imputed_model = model.with_tables(
        {PRODUCTS: products.withColumn("cost", coalesce("estimate", "cost"))}
    )
    corrected = store_kpis(imputed_model, period).selectExpr(
        "tenant_id", "cogs AS corrected_cogs", "margin_pct AS corrected_margin_pct"
    )
    reported = store_kpis(model, period).select(
        "tenant_id", "revenue", "cogs", "margin_pct"
    )
    return reported.join(corrected, "tenant_id")


def _extract_name_features() -> Column:
    """Return a name's stems, its one- and two-stem prefixes, and an empty bias feature."""
    prefixes = (concat_ws(" ", lit("^"), F.slice("stems", 1, size)) for size in (1, 2))
    return array_union("stems", array(lit(""), *prefixes))


def _aggregate_feature_stats(features: DataFrame) -> DataFrame:
    """Return each feature's count of labelled products and its top groups, `first` and `second`.

    Leaving one product out can at most swap those two, so no other group is needed.
    """
    counts = (
        features.filter("known_group IS NOT NULL")
        .groupBy("clue", "known_group")
        .count()
    )
    top_groups = (
        top_k(counts, ["clue"], [desc("count"), "known_group"], 2)
        .withColumn("leader", struct(col("known_group").alias("group"), "count"))
        .groupBy("clue")
        .agg(
            expr("max(leader) FILTER (WHERE position = 1) AS first"),
            expr("max(leader) FILTER (WHERE position = 2) AS second"),
        )
    )
    return top_groups.join(
        counts.groupBy("clue").agg(F.sum("count").alias("seen")), "clue"
    )


def suggest_groups(model: Model) -> DataFrame:
    """Return `predicted_group`, and `known_group` if any, for each named product.

    Each name feature votes for the most common group among other products with that feature,
    weighted by how many of them agree. Counts are leave-one-out: they exclude the product itself.
    """
    known_group = nullif("group_name", lit("")).alias("known_group")
    products = stage(
        model.only_active(get_products_with_names(model, ["group"]))
        .filter(col("product_name") != "")
        .select(*PRODUCT_KEY, known_group, _extract_name_stems().alias("stems"))
    )
    features = repartition_if_needed(products).select(
        *PRODUCT_KEY, "known_group", explode(_extract_name_features()).alias("clue")
    )

    def leave_one_out_vote(candidate: Column) -> Column:
        other_count = candidate["count"] - candidate["group"].eqNullSafe(
            col("known_group")
        ).cast("int")
        vote = struct((-other_count).alias("rank"), candidate["group"].alias("group"))
        return when(other_count > 0, vote)

    leave_one_out_total = col("seen") - col("known_group").isNotNull().cast("int")
    weight = F.pow(-col("vote.rank") / (leave_one_out_total + 1), _VOTE_SHARPNESS)
    predictions = (
        features.join(stage(_aggregate_feature_stats(features)), "clue")
        .withColumn(
            "vote",
            least(leave_one_out_vote(col("first")), leave_one_out_vote(col("second"))),
        )
        .filter("vote IS NOT NULL")
        .groupBy(*PRODUCT_KEY, "vote.group")
        .agg(deterministic_sum(weight).alias("score"))
        .groupBy(*PRODUCT_KEY)
        .agg(min_by("group", struct(-col("score"), "group")).alias("predicted_group"))
    )
    return products.drop("stems").join(predictions, PRODUCT_KEY, "left")
