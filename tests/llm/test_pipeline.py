import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    with_conflicting_columns,
    write_corpus,
)
from tillstream.llm.queries import TOKENIZER
from tillstream.llm.tables import DOCUMENTS
from tillstream.llm.tokens import tokenizer_path
from tillstream.sources.scratch import materialize


def make_document_row(doc_id, text):
    return doc_id, text, "en", "web", len(text or "")


def test_each_stage_removes_expected_content_and_remaining_documents_are_packed(
    spark, tmp_path
):
    generator = TextGenerator()
    passage = TextGenerator("de").write(14)
    clean_texts = [generator.write(20 + 5 * i) for i in range(60)]
    injected_texts = {
        100: generator.junk(0),
        101: clean_texts[50],
        102: generator.edit(clean_texts[51], 1),
        103: f"{generator.write(200)} {passage} {generator.write(200)}",
    }
    texts = (
        dict(enumerate([*clean_texts, *(generator.junk(kind) for kind in range(30))]))
        | injected_texts
    )
    rows = [make_document_row(*row) for row in texts.items()]
    data_dir = write_corpus(
        tmp_path,
        rows,
        [(doc_id, int(doc_id < 60), 0) for doc_id in range(90)],
        [(1, passage)],
    )

    docs, dropped_ids_by_stage = make_df(spark, DOCUMENTS, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        dropped_ids_by_stage[name] = {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in docs.collect()
        }
    assert dropped_ids_by_stage == {
        "quality_classifier": {*range(60, 90), 100},
        "quality_rules": set(range(6)),
        "near_dedup": {101, 102},
        "decontamination": set(),
    }
    expected = {doc_id: texts[doc_id] for doc_id in range(6, 60)} | {
        103: texts[103].replace(passage[:-1], "\n")
    }
    assert_rows_equal(docs, [make_document_row(*row) for row in expected.items()])

    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    packed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in packed_rows
    } == expected


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_classifier", 13),
        ("quality_rules", 3),
        ("near_dedup", 8),
        ("decontamination", 13),
        ("packing", 13),
    ],
)
def test_stage_handles_nulls_duplicates_long_texts_conflicting_columns_and_empty_input(
    spark, tmp_path, name, n_rows
):
    generator = TextGenerator()
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        make_document_row(*row)
        for row in enumerate([*EDGE_CASE_TEXTS, generator.write(20_000)])
    ]
    rows += [(None,) * 5, *[(None, generator.write(), None, None, None)] * 2]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS, rows),
        "score kept class_id spans length _record _uncut_hash",
    )
    data_dir = write_corpus(tmp_path, [])
    result_df = materialize(stage(spark, docs, data_dir))
    if name == "packing":
        assert result_df.count() > result_df.where("piece = 0").count() == n_rows
    else:
        assert result_df.count() == n_rows and result_df.exceptAll(docs).isEmpty()
    assert stage(spark, docs.limit(0), data_dir).collect() == []
