"""Store access listings and user lookup by phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    struct,
    when,
)

from tillbook.functions.measures import zero_if_null
from tillbook.functions.text import digits
from tillbook.model import Model
from tillbook.operators.frames import join_summary
from tillbook.operators.ordering import (
    with_ordered_columns,
    group_aggregate,
    row_number,
    top_k,
)

# Number of trailing digits shared by every format of a Brazilian phone number.
_SUBSCRIBER_DIGITS = 8


def list_stores(model: Model) -> DataFrame:
    """Return all stores, including inactive ones, with their `position` when sorted by name."""
    ranked_stores = top_k(
        model["stores"], [], [asc_nulls_last("name"), "store_id"], limit=None
    )
    return ranked_stores.select(
        "store_id", "position", "tenant_id", "name", "tax_id", "active"
    )


def users_by_store(model: Model) -> DataFrame:
    """Return all stores, each with its users as parallel arrays sorted by user id."""
    users = (
        model["user_stores"]
        .join(model["app_users"], "user_id")
        .groupBy("store_id")
        .agg(
            sort_array(collect_list(struct("user_id", "name", "phone"))).alias("users")
        )
    )
    field_by_column = {
        "user_ids": "user_id",
        "user_names": "name",
        "user_phones": "phone",
    }
    users_or_empty = coalesce("users", array())
    return (
        list_stores(model)
        .join(users, "store_id", "left")
        .withColumn("user_count", size(users_or_empty).cast("bigint"))
        .withColumns(
            {column: users_or_empty[field] for column, field in field_by_column.items()}
        )
        .drop("users")
    )


def stores_by_user(model: Model) -> DataFrame:
    """Return each user's active stores ranked by name, with the oldest marked as the default."""
    stores = (
        model["stores"]
        .filter("active")
        .select("store_id", col("name").alias("store_name"))
    )
    ranked_stores = with_ordered_columns(
        model["user_stores"].join(stores, "store_id"),
        ["user_id"],
        [asc_nulls_last("store_name"), "store_id"],
        position=row_number(),
        oldest=group_aggregate(F.min, "store_id"),
    )
    return ranked_stores.select(
        "user_id",
        "store_id",
        "store_name",
        col("position").cast("int"),
        (col("store_id") == col("oldest")).alias("is_default"),
    )


def match_phones(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Match each `phone` in `logins` to users, with or without the country code and ninth digit.

    An input of eight or nine digits must be a suffix of the stored number. For longer inputs, the
    last eight digits must be a suffix, and the first two (the area code) must appear somewhere
    before it. Users are pre-aggregated by every variant that would match them, so each login joins
    to at most one row, however many users share the number.
    """
    leading_digits = expr(f"left(phone, length(phone) - {_SUBSCRIBER_DIGITS})")
    area_codes = regexp_extract_all(leading_digits, lit("(?=([0-9]{2}))"))
    prefixes = array_union(area_codes, array(lit(""), right(leading_digits, lit(1))))
    phone_variants = (
        users.filter(length("phone") >= _SUBSCRIBER_DIGITS)
        .withColumn("prefix", explode(prefixes))
        .groupBy(
            concat("prefix", right("phone", lit(_SUBSCRIBER_DIGITS))).alias("form")
        )
        .agg(count("*").alias("matches"), F.min("user_id").alias("user_id"))
    )

    number = col("digits")
    digit_count = length("digits")
    with_area_code = concat(
        left(number, lit(2)), right(number, lit(_SUBSCRIBER_DIGITS))
    )
    normalized_logins = logins.withColumn(
        "digits", coalesce(digits("phone"), lit(""))
    ).withColumn(
        "form",
        when(digit_count >= _SUBSCRIBER_DIGITS + 2, with_area_code).otherwise(number),
    )
    outcome = (
        when(digit_count < _SUBSCRIBER_DIGITS, "invalid")
        .when(col("matches").isNull(), "not_found")
        .otherwise("matched")
    )
    return join_summary(normalized_logins, phone_variants, ["form"], "left").select(
        *logins.drop("phone").columns,
        "digits",
        outcome.alias("outcome"),
        zero_if_null("matches").alias("match_count"),
        "user_id",
    )


def match_logins(model: Model) -> DataFrame:
    """Apply `match_phones` to the login requests in the web request log."""
    logins = (
        model["web_requests"]
        .filter(col("page") == "login")
        .select("request_id", "phone")
    )
    return match_phones(logins.distinct(), model["app_users"])
