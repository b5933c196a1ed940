"""Test each corpus pipeline stage and the CLI."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from gondola.llm.__main__ import main
from gondola.llm.statements import NEAR_DUPLICATES_SQL
from gondola.llm.token_files import read_tokens
from gondola.session import small_frame
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_folder

QUESTION = random_text(20, 999)
CLEAN_DOCS = [(n, random_text(600, n), "en", "ab"[n % 2], None) for n in range(40)]
BAD_DOCS_BY_STAGE = {
    "language_id": [(100, None, None, None, None), (101, "12 34", "en", "a", 5)],
    "near_duplicates": [
        (102, CLEAN_DOCS[0][1], "en", "b", 0),
        (103, f"x {CLEAN_DOCS[1][1]}", "en", "a", 0),
    ],
    "decontamination": [(104, f"{random_text(50, 104)} {QUESTION}", "en", "a", 0)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = CLEAN_DOCS + [
        row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs
    ]
    small_frame(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{path}/documents.parquet")
    benchmark = small_frame(spark, [(0, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_its_bad_docs_and_mix_is_tokenized(spark, folder, tmp_path):
    report = (
        corpus_pipeline.run(spark, folder, str(tmp_path)).orderBy("start").collect()
    )
    expected = set(spark.read.parquet(f"{folder}/documents.parquet").collect())
    for name, bad_docs in BAD_DOCS_BY_STAGE.items():
        expected -= set(bad_docs)
        assert Counter(spark.read.parquet(f"{tmp_path}/{name}").collect()) == Counter(
            expected
        )
    mixed = spark.read.parquet(f"{tmp_path}/source_mix").collect()
    assert set(mixed) < set(CLEAN_DOCS)
    source_counts = Counter(row.source for row in mixed)
    assert (source_counts["a"], source_counts["b"]) == pytest.approx(
        (40 * 5 / 7, 40 * 2 / 7), abs=2.5
    )
    assert [row.doc_id for row in report] == sorted(row.doc_id for row in mixed)
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in zip(report, report[1:])
    )
    stored = read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [(row.doc_id, row.start, len(row.ids)) for row in stored] == [
        row[:3] for row in report
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, folder, name, stage
):
    rows = [
        (n, text, "en", None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None,) * 5]
    columns = (
        "score",
        "lang_pred",
        "component_id",
        "size",
        "copies",
        "row",
        "ids",
        "a.b",
    )
    docs = with_conflicting_columns(small_frame(spark, rows, DOCUMENT_SCHEMA), *columns)
    expected = {
        "language_id": 6,
        "near_duplicates": 9,
        "decontamination": 17,
        "token_files": 17,
    }
    result = stage(spark, docs, folder)
    assert result.count() == expected.get(name, 10)
    assert name == "token_files" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_cli_near_duplicates_match_reference_sql(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    main(["near_duplicates", f"--data={data_dir}", f"--out={tmp_path}"])
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(NEAR_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/near_duplicates"), expected)
