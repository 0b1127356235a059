"""Tests for the corpus query CLI."""

from tests.llm.corpus import read_sample_rows
from tillbook.llm.__main__ import main


def test_writes_result_to_table_named_after_query(output, sample_data):
    data_dir = sample_data / "sf0.001"

    main(["extract", "--tables", str(data_dir), "--output", output.folder])

    written_rows = output.read("page_texts").select("page_id").collect()
    assert sorted(written_rows) == sorted(
        read_sample_rows(data_dir, "pages", "page_id")
    )
