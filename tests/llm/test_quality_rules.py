import math
import string
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.building import columns
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    TextGenerator,
    make_documents_df,
    collect_sorted,
    with_conflicting_columns,
)
from tests.measuring import count_shuffled_rows
from tillstream.llm import quality_rules
from tillstream.llm.quality_rules import (
    apply_quality_rules,
    jensen_shannon_distance,
    learn_references,
)
from tillstream.sources import scratch

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
]


def make_numbered_words(start, end):
    return " ".join(f"w{i:02d}" for i in range(start, end))


def make_corpus_df(spark, rows):
    langs, texts = zip(*rows, strict=True)
    return columns(spark, lang=langs, text=texts)


def learn_common_words(docs):
    return {
        ref.lang: list(zip(ref.words, ref.word_shares, strict=True))
        for ref in learn_references(docs, min_words=1)
    }


def expected_common_words(rows):
    """Return the expected result of learn_common_words, assuming no text is highly repetitive or heavily duplicated."""
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        if lang is not None and (text or "").split():
            counts_by_lang[lang].update(text.split())

    def get_top_words(counts):
        words = sorted(
            filter(str.isalpha, counts), key=lambda word: (-counts[word], word)
        )
        return [
            (word, counts[word] / counts.total())
            for word in words[: quality_rules.N_COMMON_WORDS]
        ]

    return {lang: get_top_words(counts) for lang, counts in counts_by_lang.items()}


def test_text_metrics_and_base_rules_at_thresholds(spark):
    cases = {
        None: (0, 0, 0, 0, 0, True, False),
        " \n\n\v\n\v": (0, 0, 0, 0, 0, True, False),
        "é🙂 <#>\né🙂 <#>\né🙂 <#> \n": (6, 15, 9, 1, 6, True, False),
        "a a a": (3, 3, 0, 0, 0, True, False),
        "a b c x A b c a\tb  c": (10, 10, 0, 0, 6, True, False),
        make_numbered_words(0, 49): (49, 147, 0, 0, 0, True, False),
        make_numbered_words(0, 50): (50, 150, 0, 0, 0, False, True),
        f"{make_numbered_words(0, 45)} {make_numbered_words(0, 15)}": (
            60,
            180,
            0,
            0,
            30,
            False,
            True,
        ),
        f"{make_numbered_words(0, 44)} {make_numbered_words(0, 15)}": (
            59,
            177,
            0,
            0,
            30,
            True,
            False,
        ),
        "spam\n" * 300_000: (300_000, 1_200_000, 0, 299_999, 300_000, True, False),
    }
    result_df = apply_quality_rules(make_documents_df(spark, list(cases)), [])
    assert [
        row[1:] for row in collect_sorted(result_df.select("doc_id", *MEASURES))
    ] == list(cases.values())


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_distributions(
    spark,
):
    pairs = columns(
        spark,
        p=[[0.5, 0.5], [1.0, 0.0], [1.0, 0.0]],
        q=[[0.5, 0.5], [0.0, 1.0], [0.5, 0.5]],
    )
    distances = pairs.select(jensen_shannon_distance(col("p"), col("q")))
    assert_rows_equal(
        distances, [(0.0,), (1.0,), (math.sqrt(1.5 - 0.75 * math.log2(3)),)]
    )


def test_reference_uses_median_class_shares_and_pooled_word_frequencies(spark):
    texts = ["ab ab cd 1", "ab cd ef .", "ab", None, "q", "q"]
    docs = columns(spark, lang=["x", "x", "x", "x", None, "rare"], text=texts)
    (reference,) = learn_references(docs, min_words=2)
    assert (reference.lang, reference.words, reference.word_shares) == (
        "x",
        ["ab", "cd", "ef"],
        [4 / 9, 2 / 9, 1 / 9],
    )
    assert_rows_equal([reference.class_shares], [[2 / 3, 1 / 3, 0.0, 0.0, 0.0, 0.0]])


def test_rare_words_are_counted_without_being_shuffled(spark, monkeypatch):
    rng = Random(0)
    common_text = " ".join(string.ascii_lowercase) + " | | 1 a,"
    rare_words = [
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(100_000)
    ]
    rows = [
        ("en", " ".join([common_text, *rare_words[start : start + 5]]))
        for start in range(0, len(rare_words), 5)
    ]
    docs = make_corpus_df(spark, rows).coalesce(2)
    shuffled_row_counts = []
    original_collect = type(docs).collect
    original_write = scratch.write_parquet

    def collect_spy(df):
        result = original_collect(df)
        shuffled_row_counts.append(count_shuffled_rows(df))
        return result

    def write_spy(df, folder):
        collect_spy(df)
        original_write(df, folder)

    monkeypatch.setattr(type(docs), "collect", collect_spy)
    monkeypatch.setattr(scratch, "write_parquet", write_spy)
    assert learn_common_words(docs) == expected_common_words(rows)
    assert 0 < sum(shuffled_row_counts) < len(rare_words) / 3


@pytest.mark.parametrize(
    "likely", ["", "bcdefghijklmnopqr", "abcdefghijklmnoq", "abcdefghijklmnopq", "abc"]
)
def test_top_words_are_exact_regardless_of_sampled_candidates(
    spark, monkeypatch, likely
):
    candidates = quality_rules._likely_words(
        make_corpus_df(spark, [("en", " ".join(likely))])
    )
    monkeypatch.setattr(quality_rules, "_likely_words", lambda sample: candidates)
    # Fifteen words have the highest count; p and q tie for the last slot.
    rows = [("en", " ".join(string.ascii_lowercase[:end])) for end in (15, 17, 26)]
    assert learn_common_words(make_corpus_df(spark, rows)) == expected_common_words(
        rows
    )


def test_references_handle_nulls_duplicates_and_languages_with_few_words(spark):
    english = TextGenerator()
    german = TextGenerator("de")
    rows = [("en", english.write()) for _ in range(1500)] + [("de", german.write())]
    rows += [
        (None, english.write()),
        ("en", None),
        ("en", ""),
        ("blank", " \t\n"),
        ("none", None),
        (None, None),
    ]
    rows += [
        ("digits", "1 2 3 - 4"),
        ("", "Été À 中文 🙂 x x"),
        *[("twice", "b a c a")] * 2,
        *rows[:50],
    ]
    docs = make_corpus_df(spark, rows)
    assert learn_common_words(docs) == expected_common_words(rows)
    assert learn_references(docs.limit(0)) == []


def test_word_counts_exclude_heavily_duplicated_and_repetitive_texts(spark):
    rows = [("en", "a b c a"), *[("en", "d e")] * 100]
    docs = make_corpus_df(
        spark,
        [
            *rows,
            *[("en", "copied text")] * 101,
            ("en", "ha " * 50),
            ("spam", "buy " * 50),
        ],
    )
    assert learn_common_words(docs) == expected_common_words(rows)


def test_learns_words_when_language_name_is_invalid_utf8(spark):
    # The corrupted language name is synthetic test data.
    docs = columns(spark, lang=[b"e\xff"], text=["b a c a"]).withColumn(
        "lang", col("lang").cast("string")
    )
    assert list(learn_common_words(docs).values()) == [
        [("a", 0.5), ("b", 0.25), ("c", 0.25)]
    ]


def test_keeps_prose_with_any_lang_label_and_rejects_junk_despite_contaminated_corpus(
    spark,
):
    english = TextGenerator()
    german = TextGenerator("de")
    word_list = ". ".join(
        f"Ab{a}{b} cd{a}{b} ef{a}{b} gh{a}{b}"
        for a in "abcdefghij"
        for b in "abcdefghij"
    )
    corpus = [("en", english.write()) for _ in range(160)] + [
        ("de", german.write()) for _ in range(60)
    ]
    corpus += [("en", word_list)] * 110
    references = learn_references(
        columns(
            spark, **dict(zip(["lang", "text"], zip(*corpus, strict=True), strict=True))
        )
    )
    cases = [
        ("en", english.write(50), True),
        ("en", english.write(100_000), True),
        ("en", german.write(), True),
        (None, english.write(), True),
        ("unknown", word_list, True),
        ("en", word_list, False),
        ("en", english.junk(0), False),
        (None, english.junk(1), False),
        ("en", english.write().upper(), False),
    ]
    langs, texts, expected_kept = zip(*cases, strict=True)
    results = collect_sorted(
        apply_quality_rules(
            columns(spark, doc_id=range(len(cases)), lang=langs, text=texts), references
        )
    )
    assert [row.kept for row in results] == list(expected_kept) and not any(
        row.base_failed for row in results
    )
    assert [row.nearest_lang for row in results[:3]] == ["en", "en", "de"]


def test_quality_rules_run_without_python_udfs_or_shuffle(spark, capsys):
    docs = with_conflicting_columns(
        make_documents_df(spark, [TextGenerator().write(3000)] * 2, [None, None]),
        "kept n_words _record shares",
    )
    result_df = apply_quality_rules(docs, learn_references(docs)).where("kept")
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "_record", "shares"),
        [(None, 3000, "mine", "mine")] * 2,
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
