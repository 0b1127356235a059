"""Tests for each corpus pipeline stage. All documents, even low-quality ones, are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, table, with_clashing_columns
from tillbook.session import stage

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = generate_text(900, 90)
QUESTION = generate_text(901, 25)
LONG = generate_text(902, 60_000)

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 120) for doc_id in range(40)}
LOW_QUALITY_TEXTS = {
    doc_id: generate_text(doc_id, 120).replace(" ", " ### ")
    for doc_id in range(100, 120)
}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[0],
    201: LONG,
    202: f"{LONG} postscript",
    203: f"{generate_text(203, 80)} {PASSAGE}",
    204: f"{PASSAGE}, {generate_text(204, 80)}",
    205: f"{generate_text(205, 80)} {QUESTION.replace('a', 'e', 2)}",
    206: None,
    207: "",
    None: generate_text(208, 80),
}


def write_tables(
    spark, data_dir, texts: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    sources = ["news", "books", None]
    rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 3], text and len(text) or None)
        for doc_id, text in texts
    ]
    tables = {
        "documents": with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA)),
        "labels": table(spark, labels, "doc_id bigint, quality int"),
        "benchmark": table(spark, items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> list:
    """Return the input DataFrame followed by the output of each stage."""
    texts = [
        *(CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS).items(),
        (1, CLEAN_TEXTS[1]),
    ]
    labels = [(doc_id, int(doc_id not in LOW_QUALITY_TEXTS)) for doc_id, _ in texts]
    data_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), texts, labels, [(1, QUESTION)]
    )
    dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage_fn in corpus_pipeline.STAGES:
        dfs.append(stage(stage_fn(spark, dfs[-1], data_dir)))
    return dfs


def test_each_stage_drops_only_expected_rows(results):
    id_counts = [Counter(row.doc_id for row in df.collect()) for df in results[:-1]]

    dropped = [before - after for before, after in zip(id_counts, id_counts[1:])]

    assert dropped == [
        Counter(list(LOW_QUALITY_TEXTS)),
        Counter([1, 200, 202, 207]),
        {},
        {205: 1},
    ]
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])


def test_removes_repeated_passages_and_preserves_other_texts(results):
    rows = {row.doc_id: row for row in results[3].collect()}

    assert (rows[203].text, rows[204].text) == (
        f"{generate_text(203, 80)} ",
        f", {generate_text(204, 80)}",
    )
    assert all(
        rows[doc_id].text == text
        for doc_id, text in (CLEAN_TEXTS | {201: LONG}).items()
    )
    assert all(row.n_chars == (row.text and len(row.text)) for row in rows.values())


def test_mix_is_built_from_retained_documents(results):
    retained_rows = results[-2].collect()
    blocks = results[-1].collect()

    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= {
        row.doc_id for row in retained_rows
    }
    assert {block.source for block in blocks} == {"news", "books", None}
    total_words = sum(len((row.text or "").split()) for row in retained_rows)
    assert sum(block.n_words for block in blocks) == pytest.approx(total_words, abs=2)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
