"""Tests for toxicity scoring. All insults, whether real or invented words, are synthetic test data."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    collect_sorted,
    make_labels_df,
    with_conflicting_columns,
)
from tillstream.llm.lexicon_automaton import NO_TERM, LexiconAutomaton
from tillstream.llm.toxic_lexicon import SEED_TERMS, learn_lexicon
from tillstream.llm.toxicity import BACKGROUND_PROBABILITY, Lexicon, score_toxicity

LEXICON = Lexicon(
    {"idiot": 0.9, "worthless": 0.9, "scum": 0.9, "blödmann": 0.9},
    harmless=frozenset({"idiom"}),
)
WORDS = st.text("abé", min_size=1, max_size=7)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


@settings(database=None, deadline=None, max_examples=50)
@given(
    st.dictionaries(WORDS, st.integers(0, 2), max_size=6),
    st.lists(WORDS | st.text("abz", min_size=1), max_size=30),
)
def test_automaton_finds_nearest_term_within_max_edit_distance(max_edits, words):
    code_points = np.array(
        [ord(character) for character in ", ".join(words)], np.uint32
    )
    _, _, term_ids, edits = LexiconAutomaton(
        list(max_edits), list(max_edits.values())
    ).match(code_points)
    for word, actual in zip(words, zip(edits, term_ids, strict=True), strict=True):
        distances = [
            (edit_distance(word, term), term_id, limit)
            for term_id, (term, limit) in enumerate(max_edits.items())
        ]
        assert actual == min(
            (
                (distance, term_id)
                for distance, term_id, limit in distances
                if distance <= limit
            ),
            default=(0, NO_TERM),
        )


def get_toxicity_scores(spark, texts, lexicon=LEXICON):
    return [
        row.score
        for row in collect_sorted(
            score_toxicity(make_documents_df(spark, texts).coalesce(1), lexicon)
        )
    ]


def test_flags_misspellings_but_not_similar_benign_words(spark):
    toxic_texts = ["IDIOT!", "an id1ot", "idiiot", "so wrthles", "BLÖDMAN"]
    benign_texts = ["an idiom", "scam", "idiosyncratic", "worth less"]
    assert [
        score > 0.5 for score in get_toxicity_scores(spark, toxic_texts + benign_texts)
    ] == [True] * 5 + [False] * 4


def test_context_separates_quotation_from_abuse(spark):
    texts = [
        "you utter idiot",
        "what an idiot",
        "they called me an idiot",
        'a "you idiot" note',
        "the word “idiot”",
    ]
    targeted, plain, reported, quoted, reported_and_quoted = get_toxicity_scores(
        spark, texts
    )
    assert targeted > plain > 0.5 > reported > quoted > reported_and_quoted


def test_context_is_per_document_and_unmatched_quotes_do_not_lower_scores(spark):
    texts = [
        'they said "',
        'idiot "',
        'a 5" nail, idiot',
        f'" {"so " * 60} idiot "',
        '"idiot", and an idiot',
    ]
    assert get_toxicity_scores(spark, texts) == pytest.approx(
        [BACKGROUND_PROBABILITY, *[0.901] * 4]
    )


def test_ambiguous_fuzzy_match_scores_lower_in_long_text(spark):
    lexicon = Lexicon({"idiot": 0.9}, doubt={"idiot": 0.01})
    fuzzy_short, fuzzy_long, exact = get_toxicity_scores(
        spark, ["idiat", "so " * 999 + "idiat", "so " * 999 + "idiot"], lexicon
    )
    assert exact > fuzzy_short > 0.5 > fuzzy_long


def test_edge_case_rows_are_scored_independently_without_truncation(spark):
    texts = [*EDGE_CASE_TEXTS, *["so " * 300_000 + "scum"] * 2]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "score matches _record"
    )
    scored = score_toxicity(docs, LEXICON).drop("text").collect()
    assert sorted(row.score for row in scored) == pytest.approx(
        [BACKGROUND_PROBABILITY] * len(EDGE_CASE_TEXTS) + [0.901] * 2
    )
    assert [(match.word, match.term) for row in scored for match in row.matches] == [
        (300_000, "scum")
    ] * 2
    assert get_toxicity_scores(spark, ["idiot"], Lexicon({})) == pytest.approx(
        [BACKGROUND_PROBABILITY]
    )


def test_lexicon_learns_new_terms_and_generalizes_to_held_out_documents(spark):
    generator = TextGenerator()
    rng = Random(4)
    insults = ["grumbok", "zarfling", "plonkuä", "snirp"]
    labels = [int(i % 5 == 0) for i in range(400)]
    texts = [
        " ".join([generator.write(), "stupid", *rng.choices(insults, k=2 * is_toxic)])
        for is_toxic in labels
    ]
    lexicon = learn_lexicon(
        with_conflicting_columns(make_documents_df(spark, texts), "label word"),
        make_labels_df(spark, labels[:300]),
    )
    assert set(lexicon.weights) == (SEED_TERMS | set(insults)) - {"stupid"}
    assert [
        int(score >= 0.5)
        for score in get_toxicity_scores(spark, [*texts[300:], "zarffling"], lexicon)
    ] == [*labels[300:], 1]


def test_lexicon_falls_back_to_seed_terms_when_labels_are_unusable(spark):
    docs = make_documents_df(
        spark, ["zarf a", "zarf b", "zarf c", None], [None, 1, 2, 3]
    )
    labels = make_labels_df(spark, [1, 1, 0, None, 1], [None, 1, 1, 2, 3])
    assert set(learn_lexicon(docs, labels).weights) == SEED_TERMS
    assert learn_lexicon(docs, labels, seeds=()).weights == {}
