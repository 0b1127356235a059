"""Predefined directory queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.directory import listings
from tillbook.running import run_in_scratch_warehouse
from tillbook.sources.catalog import open_model


def _with_is_new_flag(
    written_rows: DataFrame, existing_rows: DataFrame, join_key: list[str]
) -> DataFrame:
    existing_keys = existing_rows.select(*join_key, lit(False).alias("is_new"))
    return written_rows.join(existing_keys, join_key, "left").fillna({"is_new": True})


def users_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stores ranked by name, each with the users who can access it."""
    return listings.users_by_store(open_model(spark, folder))


def stores_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's active stores, with the default store flagged."""
    return listings.stores_by_user(open_model(spark, folder))


def match_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Match the phone number entered at each login to a user."""
    return listings.match_logins(open_model(spark, folder))
