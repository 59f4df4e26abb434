from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    collect_sorted,
    plain_words,
    with_conflicting_columns,
)
from tillstream.llm import decontamination
from tillstream.llm.decontamination import find_overlap, remove_overlap
from tillstream.llm.fm_index import FmIndex, build_suffix_array
from tillstream.llm.tables import BENCHMARK


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([1, 1, 2, 70_000]), max_size=60),
    st.lists(
        st.lists(st.sampled_from([1, 2, 70_000]), min_size=1, max_size=5),
        min_size=1,
        max_size=5,
    ),
)
def test_fm_index_matches_brute_force_search(symbols, phrases):
    text = symbols * 2
    terminated = [*text, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    lengths = np.array([len(phrase) for phrase in phrases])
    flat_phrases = np.array(
        [symbol if symbol in text else -1 for phrase in phrases for symbol in phrase]
    )
    matches = FmIndex(np.array(text)).find(
        flat_phrases, lengths.cumsum() - lengths, lengths
    )
    expected = [
        (i, pos)
        for i, p in enumerate(phrases)
        for pos in range(len(text))
        if text[pos : pos + len(p)] == p
    ]
    assert sorted(zip(*matches, strict=True)) == expected


def brute_force_overlap(text, items, window):
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = plain_words(item)
        size = min(window, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 20, 1 << 20), (200, 50)]
)
def test_overlap_matches_brute_force_across_shard_and_block_sizes(
    spark, monkeypatch, shard_bytes, block_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    rng = Random(1)

    def generate_text(n_words):
        return "".join(
            rng.choice("aBcdéÉ") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(2, 7))) for item_id in range(5, 13)]
    items += [
        (9, "ONE"),
        (20, "ha ha"),
        (20, "ha ha"),
        (None, "中文"),
        (21, None),
        (22, "?!"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng.randint(1, 60)) for _ in range(80))]
    overlap_rows = collect_sorted(
        find_overlap(
            make_documents_df(spark, texts),
            make_df(spark, BENCHMARK, items),
            4,
            block_bytes,
        )
    )
    for text, row in zip(texts, overlap_rows, strict=True):
        matched_positions = [
            pos for span in row.spans for pos in range(span.start_word, span.end_word)
        ]
        assert (
            row.n_words,
            matched_positions,
            row.n_hit,
            row.item_ids,
        ) == brute_force_overlap(text, items, 4)
        for span in row.spans:
            span_text = text.encode()[span.start_byte : span.end_byte].decode()
            assert (
                plain_words(span_text)
                == plain_words(text)[span.start_word : span.end_word]
            )


def test_matches_do_not_span_documents_and_duplicate_rows_are_preserved(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["a b", "c", "a b c", "a b c"], [1, 2, None, None]),
        "spans _overlap _record",
    )
    overlap_df = find_overlap(
        docs.coalesce(1), make_df(spark, BENCHMARK, [(1, "a b c")])
    )
    expected = [
        (doc_id, n_hit, "mine", "mine")
        for doc_id, n_hit in [(1, 0), (2, 0), (None, 3), (None, 3)]
    ]
    assert_rows_equal(
        overlap_df.select("doc_id", "n_hit", "_overlap", "_record"), expected
    )


def test_finds_passage_at_end_of_text_exceeding_shard_size(spark):
    passage = TextGenerator("de").write(15)
    docs = make_documents_df(spark, [f"{TextGenerator().write(700_000)} {passage}"])
    overlap_df = find_overlap(docs, make_df(spark, BENCHMARK, [(1, passage)]))
    assert_rows_equal(overlap_df.select("n_words", "n_hit"), [(700_015, 15)])


@pytest.mark.parametrize("block_bytes", [1 << 20, 1])
def test_removes_passages_and_drops_documents_that_cannot_be_cleaned(
    spark, block_bytes
):
    texts = [
        "é! Two times\ntwo, is four. End",
        "clean",
        None,
        "two times two.",
        "two two times two times two",
    ]
    texts += ["a a b b", "a two times two b", "two times a b two"]
    benchmark_df = make_df(spark, BENCHMARK, [(1, "two times two is four"), (2, "a b")])
    cleaned_df = remove_overlap(
        with_conflicting_columns(make_documents_df(spark, texts), "_overlap _cut"),
        benchmark_df,
        3,
        block_bytes,
    )
    assert cleaned_df.columns == ["doc_id", "text", "lang", "_overlap", "_cut"]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(0, "é! \n. End"), (1, "clean"), (2, None), (4, "two \n")],
    )


def test_remove_overlap_does_not_shuffle_documents(spark, capsys):
    remove_overlap(
        make_documents_df(spark, ["a"]), make_df(spark, BENCHMARK, [])
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
