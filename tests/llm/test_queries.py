"""Test the queries against sample, edge-case and empty tables."""

import pytest

from tests.comparing import assert_same_result, run_sql
from tests.llm.building import EDGE_CASE_TEXTS, write_corpus
from tillstream.llm import queries
from tillstream.llm.__main__ import main

SQL_BY_QUERY = {
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.language_model_scores: queries.WORD_MODEL_SCORES_SQL,
    queries.quality_verdicts: queries.TEXT_MEASURES_SQL,
    queries.license_findings: queries.LICENSE_MENTIONS_SQL,
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "mit license cc by CC-BY\nMIT_License mİt license gnu general public",
        "one two",
    ]
    rows = list(enumerate(texts, -3))
    return write_corpus(
        tmp_path_factory.mktemp("awkward"),
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        items=[(10, "One"), (9, "one two"), (1, None), (2, "ha " * 12)],
        pages=[(doc_id, None, text) for doc_id, text in rows],
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, spark, query, tables):
    expected = run_sql(request.getfixturevalue(tables), SQL_BY_QUERY[query])
    assert_same_result(
        query(spark, request.getfixturevalue(tables)).select(*expected.column_names),
        expected,
    )


@pytest.mark.usefixtures("foreign_session")
@pytest.mark.parametrize("query", queries.QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_held_out_recall_and_false_positive_rate_meet_thresholds(
    spark, large_dir, query, label, least
):
    held_out_df = (
        query(spark, large_dir)
        .where("held_out")
        .join(spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id")
    )
    positive_rate_by_label = dict(held_out_df.groupBy(label).avg("predicted").collect())
    assert positive_rate_by_label[1] >= least and positive_rate_by_label[0] <= 0.02


def test_query_runs_from_cli(spark, awkward_dir, tmp_path):
    main(["token_counts", awkward_dir, str(tmp_path / "counts")])
    assert_same_result(
        spark.read.parquet(str(tmp_path / "counts")),
        queries.token_counts(spark, awkward_dir),
    )
