"""Classify URLs with explicit rules, falling back to association rules mined from labelled URLs.

FP-growth generates candidate itemsets from the tokens of unwanted URLs. Candidates that meet the
confidence threshold over all labelled URLs become rules, which are matched through an inverted
index. Everything here is a DataFrame operation; no Python runs on the executors.

Tokens that occur in exactly the same labelled URLs form an equivalence class (the `twins` column).
The smallest token is the canonical representative of its class in mining, rules and the index.
"""

import math
from collections.abc import Callable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    element_at,
    explode,
    forall,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha1,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tillbook.llm.tables import settle
from tillbook.operators.frames import join_summary, semi_join, union_all

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# FP-growth enumerates every subset of a frequent basket, so longer URLs are mined level-wise.
_MAX_BASKET_TOKENS = 12


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?`, `#` or the end, lowercasing A-Z."""
    return translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?`, `#` or the end."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct host, path and query tokens, prefixed by URL part, e.g. `path:news`."""

    def tokenize(part: str, group_index: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group_index)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def mine_rules(
    examples: DataFrame,
    min_support: float = 0.005,
    min_urls: int = 8,
    min_confidence: float = 0.8,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine blocking rules of up to `max_tokens` tokens from `examples` (url, unwanted).

    Returns tokens, twins (each token's equivalence class), index_token (the rarest token), support
    and confidence. A rule must match at least `min_urls` unwanted URLs and a `min_support` fraction
    of all unwanted URLs, and at least `min_confidence` of the URLs it matches must be unwanted.
    Supersets of other rules are pruned. Duplicate URLs count once, as unwanted if a majority of
    their labels are. Null URLs and labels are ignored, and empty input yields no rules.
    Mining is exhaustive, regardless of URL length or token position.
    """
    labelled = settle(
        examples.select(col("url").cast("string"), col("unwanted").cast("int"))
        .dropna()
        .groupBy("url")
        .agg((avg("unwanted") > 0.5).alias("unwanted"))
        .select(
            xxhash64("url").alias("key"),
            url_tokens(col("url")).alias("held"),
            "unwanted",
        )
    )
    min_count = math.ceil(
        max(min_urls, min_support * labelled.filter("unwanted").count(), 1)
    )
    support = count_if("unwanted")
    metrics = support.alias("support"), (support / count("*")).alias("confidence")
    is_frequent = col("support") >= min_count
    is_confident = col("confidence") >= min_confidence

    postings = labelled.select("key", explode("held").alias("token"), "unwanted")
    vocabulary = settle(
        postings.groupBy("token")
        .agg(count("*").alias("uses"), bit_xor("key").alias("urls"), *metrics)
        .filter(is_frequent)
        .groupBy("uses", "urls", is_confident.alias("is_rule"))
        .agg(
            F.min("token").alias("token"),
            sort_array(collect_list("token")).alias("twins"),
        )
    )

    def select_rules(candidates: DataFrame) -> DataFrame:
        rarest_token = F.min(struct("uses", "token"))["token"].alias("index_token")
        indexed = settle(
            _explode_tokens(candidates, vocabulary).groupBy("tokens").agg(rarest_token)
        )
        scored = (
            _join_matching_rules(labelled, indexed)
            .groupBy("tokens", "index_token")
            .agg(*metrics)
        )
        return settle(scored.filter(is_frequent & is_confident))

    # Exclude tokens that are rules on their own, since any superset would be redundant.
    extensible = semi_join(
        postings.filter("unwanted"), vocabulary.filter("NOT is_rule"), ["token"]
    )
    baskets = settle(extensible.groupBy("key").agg(collect_set("token").alias("items")))
    singletons = vocabulary.filter("is_rule").select(array("token").alias("tokens"))
    itemset_dfs = _mine_candidate_itemsets(baskets, min_count, max_tokens, select_rules)
    rules = select_rules(union_all([singletons, *itemset_dfs]))

    subset_pairs = _join_matching_rules(
        rules.selectExpr("tokens AS longer", "tokens AS held"), rules
    )
    redundant = subset_pairs.filter("longer != tokens").selectExpr("longer AS tokens")
    token_classes = sort_array(collect_list(struct("token", "twins")))["twins"].alias(
        "twins"
    )
    minimal_rules = rules.join(redundant, "tokens", "left_anti")
    return settle(
        _explode_tokens(minimal_rules, vocabulary)
        .groupBy(*minimal_rules.columns)
        .agg(token_classes)
    )


def classify_urls(
    pages: DataFrame, explicit_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Classify each row of `pages` (page_id, url) as allowed or blocked.

    Returns page_id, host, path, rule, verdict and mined_rule. An explicit rule (host, path,
    verdict) matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match wins, with ties going to `block`. If none matches, the verdict is `block` when the
    URL contains every token of a mined rule (or an equivalent token), and `allow` otherwise.
    `mined_rule` holds the `tokens` of the highest-confidence matching mined rule. A URL that is
    null or lacks `://` has an empty host and path and is allowed. Every row is classified,
    regardless of id or length; other columns are ignored. Empty input yields no rows.
    """
    url = col("url")
    pages = pages.select("page_id", coalesce(url.cast("string"), lit("")).alias("url"))
    pages = pages.withColumn("key", unhex(sha1(url)))
    mined_matches = (
        _join_matching_rules(
            pages.select("key", url_tokens(url).alias("held")), mined_rules
        )
        .groupBy("key")
        .agg(
            F.max(struct("confidence", "support", "tokens"))["tokens"].alias(
                "mined_rule"
            )
        )
    )
    matches = _match_explicit_rules(pages, explicit_rules).join(
        mined_matches, "key", "full"
    )
    fallback_verdict = when(col("mined_rule").isNull(), "allow").otherwise("block")
    return join_summary(pages, matches, ["key"], "left").select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "rule",
        coalesce("verdict", fallback_verdict).alias("verdict"),
        "mined_rule",
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _explode_tokens(itemsets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode each itemset's `tokens` to one row per token and join the vocabulary."""
    return itemsets.withColumn("token", explode("tokens")).join(vocabulary, "token")


def _mine_candidate_itemsets(
    baskets: DataFrame,
    min_count: int,
    max_tokens: int,
    select_rules: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Return DataFrames of candidate `tokens`, a superset of all minimal multi-token rules.

    Each URL is one basket. The `min_count` support threshold is split between short and long
    baskets so that any frequent itemset meets at least one of the two thresholds. Long baskets are
    not mined at all when there are too few of them to meet theirs.
    """
    is_long = F.size("items") > _MAX_BASKET_TOKENS
    num_short, num_long = baskets.agg(count_if(~is_long), count_if(is_long)).first()
    short_min_count = max(min_count - num_long, math.ceil(min_count / 2))
    long_min_count = min_count - min(short_min_count - 1, num_short)
    candidate_dfs = []
    if num_short >= short_min_count:
        fp_growth = FPGrowth(
            minSupport=(short_min_count - 0.5) / num_short,
            numPartitions=baskets.sparkSession.sparkContext.defaultParallelism,
        )
        frequent = fp_growth.fit(baskets.filter(~is_long)).freqItemsets
        candidates = frequent.filter(F.size("items").between(2, max_tokens))
        candidate_dfs.append(candidates.select(sort_array("items").alias("tokens")))
    if num_long >= long_min_count:
        candidate_dfs += _mine_itemsets_levelwise(
            baskets.filter(is_long), long_min_count, max_tokens, select_rules
        )
    return candidate_dfs


def _mine_itemsets_levelwise(
    baskets: DataFrame,
    min_count: int,
    max_tokens: int,
    select_rules: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Mine itemsets in at least `min_count` baskets, returning one DataFrame per size from two.

    As in Apriori, each basket generates a candidate only from two of its frequent itemsets that
    differ in their last token, skipping those that are already rules. Beyond pairs, the cost
    therefore scales with the number of frequent itemsets rather than with basket length.
    """
    levels = []
    prefix_groups = baskets.select(
        "key", array().cast("array<string>").alias("stem"), "items"
    )
    for size in range(2, max_tokens + 1):
        candidates = (
            prefix_groups.withColumn("items", sort_array("items"))
            .select("*", posexplode("items").alias("place", "item"))
            .withColumn(
                "next", explode(F.slice("items", col("place") + 2, F.size("items")))
            )
            .select("key", concat("stem", array("item", "next")).alias("tokens"))
        )
        frequent = (
            candidates.groupBy("tokens").count().filter(col("count") >= min_count)
        )
        levels.append(level := settle(frequent.select("tokens")))
        if size == max_tokens or level.isEmpty():
            break
        extensible = level.join(select_rules(level), "tokens", "left_anti")
        prefix_groups = settle(
            semi_join(candidates, extensible, ["tokens"])
            .groupBy("key", F.slice("tokens", 1, size - 1).alias("stem"))
            .agg(collect_list(element_at("tokens", size)).alias("items"))
        )
    return levels


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to the rules whose tokens are all in `held`, using the rarest token as join key.

    If the rules have a `twins` column, equivalent tokens map to their canonical token. Rows that
    are equal in all other columns are merged. Each row is replicated once per lookup token, so
    tokens that appear in no rule are dropped first.
    """
    if "twins" in rules.columns:
        token_classes = rules.select(inline(arrays_zip("tokens", "twins"))).distinct()
        token_mapping = token_classes.select(
            explode("twins").alias("twin"), col("tokens").alias("token")
        )
    else:
        tokens = rules.select(explode("tokens").alias("token")).distinct()
        token_mapping = tokens.withColumn("twin", col("token"))
    group_cols = [name for name in df.columns if name != "held"]
    return (
        join_summary(
            df.select(*group_cols, explode("held").alias("twin")),
            token_mapping,
            ["twin"],
        )
        .groupBy(*group_cols)
        .agg(collect_set("token").alias("held"))
        .withColumn("index_token", explode("held"))
        .join(rules.drop("twins"), "index_token")
        .filter(forall("tokens", lambda token: array_contains("held", token)))
    )


def _match_explicit_rules(urls: DataFrame, explicit_rules: DataFrame) -> DataFrame:
    """Return the longest matching explicit rule, if any, per URL `key`, joining on parent domains."""
    rules = settle(
        explicit_rules.filter("host != '' AND verdict IS NOT NULL").select(
            translate("host", _UPPER, _UPPER.lower()).alias("domain"),
            coalesce("path", lit("")).alias("prefix"),
            "verdict",
        )
    )
    max_depth = rules.agg(F.max(F.size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    rule = concat("domain", "prefix").alias("rule")
    priority = struct(length(rule), col("verdict") == "block", rule, "verdict")
    return (
        urls.withColumn("host", url_host(col("url")))
        .withColumn("domain", explode(domains))
        .join(rules, "domain")
        .filter(url_path(col("url")).startswith(col("prefix")))
        .groupBy("key")
        .agg(F.max(priority).alias("best"))
        .select("key", "best.rule", "best.verdict")
    )
