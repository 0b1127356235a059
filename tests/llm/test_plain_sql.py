"""Tests that corpus queries with a standalone SQL equivalent return the same rows as that SQL."""

import pytest

from tests.support.comparing import assert_matches_sql
from tillbook.llm import queries
from tillbook.plain_sql import get_standalone_sql


@pytest.mark.parametrize(
    ("query", "scale"),
    [
        (queries.nearest_embeddings, "sf0.1"),
        (queries.archived_pages, "sf0.1"),
        (queries.collocations, "sf0.01"),
    ],
)
def test_query_matches_standalone_sql(spark, sample_data, query, scale):
    data_dir = str(sample_data / scale)

    assert_matches_sql(
        query(spark, data_dir).toArrow(), get_standalone_sql(query), data_dir
    )
