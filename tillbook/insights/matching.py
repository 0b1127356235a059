"""Match products that have different IDs and names across stores with the same owner.

Matching avoids pairwise name comparison. Spelling, units and word order are normalised into one
match key, and abbreviations are resolved with an equi-join on term prefixes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    sort_array,
    split_part,
    struct,
    substr,
    transform,
    translate,
    when,
    zip_with,
)

from tillbook.functions.columns import case_lookup
from tillbook.functions.dates import Period
from tillbook.functions.measures import sum_or_zero
from tillbook.functions.text import upper_unaccented, collapse_spaces
from tillbook.insights.linkage import resolve_store_owners
from tillbook.model import Model
from tillbook.operators.frames import join_summary
from tillbook.operators.names import get_products_with_names
from tillbook.operators.ordering import top_k
from tillbook.reports.margins import aggregate_product_sales
from tillbook.reports.rankings import DEFAULT_LIMIT, MISSING_LABEL
from tillbook.schema import PRODUCT_KEY
from tillbook.session import stage

# Spelling variants of each unit, and the subunit that each larger unit converts to.
_UNIT_PATTERNS = {
    "L": "L|LTS?|LITROS?",
    "ML": "ML",
    "KG": "KGS?|KILOS?|QUILOS?",
    "G": "G|GRS?|GRAMAS?",
    "UN": "UN|UND|UNID|UNIDADES?",
}
_METRIC_SUBUNITS = {"L": "ML", "KG": "G"}
_STOP_WORDS = ("DE", "DA", "DO", "DAS", "DOS")
# C-cedilla is pronounced as S, so this placeholder preserves it through accent removal.
_SOFT_C_PLACEHOLDER = "\N{GREEK CAPITAL LETTER SIGMA}"
_CEDILLA_PATTERN = "[Çç]|[Cc]\N{COMBINING CEDILLA}"
# Phonetic substitutions within Portuguese words. Short words are too similar to encode safely.
_PHONETIC_RULES = (
    ("PH", "F"),
    ("CH", "X"),
    ("Y", "I"),
    ("W", "V"),
    ("G(?=[EI])", "J"),
    (f"C(?=[EI])|{_SOFT_C_PLACEHOLDER}|Z", "S"),
    ("QU(?=[EI])|[CQ]", "K"),
)
_MIN_PHONETIC_LENGTH = 6
_MIN_ABBREVIATION_LENGTH = 3

# A number with an optional unit, or a word with an optional trailing dot marking an abbreviation.
_TOKEN_PATTERN = (
    rf"[0-9]+(?:,[0-9]+)?(?: (?:{'|'.join(_UNIT_PATTERNS)})(?= ))?|\p{{L}}+\.?"
)
# Captures the prefix, a filler phrase repeated to pad the name field, and the suffix.
_REPEATED_FILLER_PATTERN = r"(?s)\A(.*? )(\p{L}.{11,79}?)\2++(.*)\z"
_NAME_KEY = ["owner_id", "sizes", "terms"]
_MATCH_ATTRIBUTES = ("group", "manufacturer")


def match_products(model: Model) -> DataFrame:
    """Assign each product of an active store a canonical `common_name` across its owner's stores.

    Matching ignores case, accents, spacing, punctuation, filler, word order, unit notation and
    phonetic spelling variants; pack sizes and all other words must match. An abbreviated name
    matches a full name only if the expansion is unambiguous. `store_count` is the number of the
    owner's stores that list the product. A product whose name has no tokens is left unmatched, with
    a null `common_name`.
    """
    products = stage(_parse_product_names(model))
    names = stage(
        products.filter("size(words) > 0")
        .groupBy(*_NAME_KEY)
        .agg(
            F.min(array_join("words", " ")).alias("written"),
            F.max("pointed").alias("pointed"),
            F.max("spoken").alias("spoken"),
            *(F.min(attr).alias(attr) for attr in _MATCH_ATTRIBUTES),
        )
        .withColumn("sound", _phonetic_key(coalesce("spoken", "terms")))
    )
    resolved = join_summary(
        names, _resolve_abbreviations(names), _NAME_KEY, "left"
    ).select(
        *_NAME_KEY,
        "written",
        col("full").isNotNull().alias("was_abbreviated"),
        coalesce("full", "sound").alias("sound"),
    )
    matched = stage(join_summary(products, resolved, _NAME_KEY, "left"))
    match_key = ["owner_id", "sizes", "sound"]
    canonical_products = matched.groupBy(*match_key).agg(
        F.min(when(~col("was_abbreviated"), col("written"))).alias("common_name"),
        count_distinct("tenant_id").alias("store_count"),
    )
    return (
        join_summary(matched, canonical_products, match_key, "left")
        .fillna({"was_abbreviated": False, "store_count": 1})
        .select(
            "owner_id",
            *PRODUCT_KEY,
            "name",
            "common_name",
            "was_abbreviated",
            "store_count",
        )
    )


def owner_ranking(
    model: Model, matches: DataFrame, period: Period, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """Rank products within each business group, using the canonical names from `match_products`.

    Unknown and unnamed products share one label, so the full ranking reconciles with total sales.
    """
    totals = (
        aggregate_product_sales(model, period)
        .join(matches.select(*PRODUCT_KEY, "common_name"), PRODUCT_KEY, "left")
        .join(resolve_store_owners(model), "tenant_id")
        .groupBy("owner_id", coalesce("common_name", lit(MISSING_LABEL)).alias("label"))
        .agg(
            sum_or_zero("revenue").alias("total"),
            sum_or_zero("units").alias("qty"),
            count_distinct("tenant_id").alias("selling_stores"),
        )
    )
    ranked = top_k(totals, ["owner_id"], [desc("total"), "label"], limit)
    return ranked.select(
        "owner_id", "label", "position", "total", "qty", "selling_stores"
    )


def _parse_product_names(model: Model) -> DataFrame:
    """Tokenise product names into `words`, then split those into `sizes` and `terms`.

    `pointed` holds the terms abbreviated with a trailing dot. For names with a cedilla, `spoken`
    holds the terms with a placeholder that distinguishes it from a hard C.
    """

    def is_size(word: Column) -> Column:
        return word.rlike("^[0-9]")

    def strip_dots_and_sort(words: Column) -> Column:
        return sort_array(transform(words, lambda word: rtrim(word, lit("."))))

    def extract_terms(words: Column) -> Column:
        return strip_dots_and_sort(
            F.filter(words, lambda word: ~is_size(word) & ~word.isin(*_STOP_WORDS))
        )

    soft_c_name = nullif(
        regexp_replace("product_name", _CEDILLA_PATTERN, _SOFT_C_PLACEHOLDER),
        col("product_name"),
    )
    normalized_attrs = {
        attr: nullif(upper_unaccented(collapse_spaces(f"{attr}_name")), lit(""))
        for attr in _MATCH_ATTRIBUTES
    }
    return (
        get_products_with_names(model, _MATCH_ATTRIBUTES)
        .join(model.only_active(resolve_store_owners(model)), "tenant_id")
        .withColumns({"words": _words("product_name"), "softened": soft_c_name})
        .select(
            "owner_id",
            *PRODUCT_KEY,
            col("product_name").alias("name"),
            "words",
            when(
                F.size("words") > 0,
                sort_array(transform(F.filter("words", is_size), _normalize_quantity)),
            ).alias("sizes"),
            extract_terms(col("words")).alias("terms"),
            extract_terms(_words("softened")).alias("spoken"),
            strip_dots_and_sort(
                F.filter("words", lambda word: word.endswith("."))
            ).alias("pointed"),
            *(value.alias(attr) for attr, value in normalized_attrs.items()),
        )
    )


def _strip_filler(name: Column) -> Column:
    """Remove a repeated filler phrase, keeping one copy if it contains a digit (a possible size).

    The suffix is dropped only if it is a truncated copy of the filler.
    """
    prefix, filler, suffix = (
        regexp_extract(name, _REPEATED_FILLER_PATTERN, group) for group in (1, 2, 3)
    )
    retained_filler = when(filler.rlike("[0-9]"), filler)
    retained_suffix = when(~filler.startswith(rtrim(suffix)), suffix)
    return when(
        name.rlike(_REPEATED_FILLER_PATTERN),
        concat_ws("", prefix, retained_filler, retained_suffix),
    ).otherwise(name)


def _words(col_name: str) -> Column:
    """Tokenise a name into uppercase, unaccented words and sizes. `1.5lt` becomes `1,5 L`."""
    text = _strip_filler(concat(upper_unaccented(col_name), lit(" ")))
    text = regexp_replace(text, r"(?<=[0-9])\.(?=[0-9])", ",")
    for unit, pattern in _UNIT_PATTERNS.items():
        text = regexp_replace(
            text, rf"(?<=[0-9])\s*(?:{pattern})(?!\p{{L}})", f" {unit} "
        )
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _normalize_quantity(size: Column) -> Column:
    """Convert a quantity to its smallest unit, so that `1,5 L` equals `1500 ML`."""
    number, unit = (split_part(size, lit(" "), lit(part)) for part in (1, 2))
    subunit = case_lookup(
        unit,
        {from_unit: lit(to_unit) for from_unit, to_unit in _METRIC_SUBUNITS.items()},
    )
    factor = when(subunit.isNull(), 1).otherwise(1000)
    amount = translate(number, ",", ".").try_cast("decimal(24,4)") * factor
    return coalesce(concat(amount.cast("string"), coalesce(subunit, unit)), size)


def _phonetic_key(terms: Column) -> Column:
    """Encode terms phonetically and sort them, so that MUÇARELA matches MUSSARELA."""

    def encode_term(term: Column) -> Column:
        suffix = substr(term, lit(2))
        for pattern, replacement in (*_PHONETIC_RULES, (r"(.)\1++", "$1")):
            suffix = regexp_replace(suffix, pattern, replacement)
        is_long = length(term) >= _MIN_PHONETIC_LENGTH
        encoded = lower(concat(left(term, lit(1)), suffix))
        return when(is_long, encoded).otherwise(
            translate(term, _SOFT_C_PLACEHOLDER, "C")
        )

    return sort_array(transform(terms, encode_term))


def _resolve_abbreviations(names: DataFrame) -> DataFrame:
    """Map each abbreviated name to the phonetic key (`full`) of its unique expansion per owner.

    Names are blocked by pack size and term prefixes. Each name is truncated to the few term-length
    patterns in its block, and the truncated terms serve as the join key for candidate expansions.
    """
    blocking_key = ["owner_id", "sizes", "stems"]
    term_lengths = transform("terms", length)
    min_dotted_length = array_min(transform("pointed", length))
    prefixes = transform("terms", lambda term: left(term, col("stem_length")))
    length_patterns = (
        names.withColumn(
            "stem_length", least(min_dotted_length, lit(_MIN_ABBREVIATION_LENGTH))
        )
        .withColumn("stems", prefixes)
        .select(*blocking_key, term_lengths.alias("lengths"))
        .distinct()
    )
    candidates = (
        names.withColumn(
            "stem_length", explode(sequence(lit(1), lit(_MIN_ABBREVIATION_LENGTH)))
        )
        .withColumn("stems", prefixes)
        .transform(join_summary, length_patterns, blocking_key)
        .select(
            "owner_id",
            "sizes",
            zip_with("terms", "lengths", left).alias("terms"),
            struct("terms", "sound", *_MATCH_ATTRIBUTES).alias("longer"),
        )
        .filter("terms != longer.terms")
    )
    # Without a trailing dot, SAL might not abbreviate SALSICHA, so require a matching group or
    # manufacturer. If neither can be compared, accept only names with more than one term.
    same_group, same_manufacturer = (
        col(attr) == col(f"longer.{attr}") for attr in _MATCH_ATTRIBUTES
    )
    is_likely_match = coalesce(
        greatest(same_group, same_manufacturer), F.size("terms") > 1
    )

    def can_expand_to(term: Column, full_term: Column) -> Column:
        # Complete words usually end in a vowel, so LIMA is not treated as an abbreviation of LIMAO.
        min_dropped_chars = when(term.rlike("[AEIOU]$"), 5).otherwise(2)
        looks_truncated = length(full_term) - length(term) >= min_dropped_chars
        return (
            (term == full_term)
            | array_contains("pointed", term)
            | (looks_truncated & is_likely_match)
        )

    expansions = stage(
        names.join(candidates, _NAME_KEY)
        .filter(array_min(zip_with("terms", "longer.terms", can_expand_to)))
        .select(*_NAME_KEY, col("longer.terms").alias("longer"), "longer.sound")
    )
    abbreviated = expansions.selectExpr(
        "owner_id", "sizes", "terms AS longer"
    ).distinct()
    return (
        expansions.join(abbreviated, abbreviated.columns, "left_anti")
        .groupBy(*_NAME_KEY)
        .agg(F.min("sound").alias("full"), F.max("sound").alias("rival"))
        .filter("full = rival")
    )
