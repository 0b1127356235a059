"""Tests for admin requests. All stores, people and phone numbers are synthetic."""

from tests.support.building import rows
from tests.support.comparing import index_by_key
from tillbook.directory.listings import match_phones

DIRECTORY_TABLES = ("stores", "app_users", "user_stores")


def test_phones_match_with_or_without_country_code_and_ninth_digit(spark):
    users_df = spark.createDataFrame(
        [(2, "5511900001234"), (1, "3100001234")], "user_id long, phone string"
    )
    expected = {
        "(11) 0000-1234": ("matched", 1, 2),
        "90000-1234": ("matched", 1, 2),
        "00001234": ("matched", 2, 1),
        "(21) 90000-1234": ("not_found", 0, None),
        "(90) 0000-1234": ("not_found", 0, None),
        "1234": ("invalid", 0, None),
    }
    input_df = spark.createDataFrame(
        [(phone, phone) for phone in expected], "typed string, phone string"
    )

    assert (
        index_by_key(
            match_phones(input_df, users_df),
            "typed",
            "outcome",
            "match_count",
            "user_id",
        )
        == expected
    )
