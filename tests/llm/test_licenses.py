"""Tests for license detection. The notices are synthetic test data and do not grant any license."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    plain_words,
    with_conflicting_columns,
)
from tillstream.llm.license_rules import RULES, LicenseRule
from tillstream.llm.licenses import scan_licenses

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "See the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "Photo: CC BY-NC-SA 4.0; map: CC BY": ["cc-by", "cc-by-nc-sa-4.0"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd-4.0"],
    "Permission is hereby granted, free of charge,\n * to any person obtaining a copy": [
        "mit"
    ],
    "Permission is hereby granted, free of charge, to any person or organization": [
        "bsl-1.0"
    ],
    "This is not released under the MIT License. Tous droits réservés.": [
        "all-rights-reserved"
    ],
    "We submit licenses to the Apache helicopter office at MIT.": [],
}


def test_assigns_most_specific_license_label(spark):
    assert [
        row.licenses
        for row in collect_sorted(
            scan_licenses(make_documents_df(spark, list(NOTICES)))
        )
    ] == list(NOTICES.values())


def brute_force_detections(text, rules):
    """Apply every rule without its keyword prefilter and resolve overlapping detections pairwise."""
    normalised = f" {' '.join(plain_words(text))} "
    detections = [
        (
            normalised.count(" ", 0, match.start()),
            normalised.count(" ", 0, match.end()) - 1,
            priority,
            rule.label,
        )
        for priority, rule in enumerate(rules)
        for match in re.finditer(f" ({rule.pattern})(?= )", normalised)
    ]
    outermost = [
        d
        for d in detections
        if not any(e[0] <= d[0] and d[1] <= e[1] and e[:2] != d[:2] for e in detections)
    ]
    return sorted(
        d
        for d in outermost
        if d[3]
        and not any(e[0] <= d[1] and d[0] <= e[1] and e[2] < d[2] for e in outermost)
    )


def generate_rule_examples(rule):
    examples = set()

    @settings(
        database=None,
        derandomize=True,
        deadline=None,
        max_examples=6,
        suppress_health_check=list(HealthCheck),
    )
    @given(st.from_regex(rule.pattern.replace("[^ ]", "[a-z]"), fullmatch=True))
    def collect_example(example):
        examples.add(example)

    collect_example()
    return sorted(examples)


def test_every_rule_can_match_and_keyword_prefilter_has_no_false_negatives(spark):
    examples_per_rule = [generate_rule_examples(rule) for rule in RULES]
    texts = [". ".join(examples) for examples in examples_per_rule]
    assert len(RULES) > 250
    scanned_rows = collect_sorted(scan_licenses(make_documents_df(spark, texts)))
    for rule, examples, text, row in zip(
        RULES, examples_per_rule, texts, scanned_rows, strict=True
    ):
        assert all(rule.keyword in example.split() for example in examples), rule
        assert [
            detection[:4] for detection in row.detections
        ] == brute_force_detections(text, RULES), rule
        assert rule.label is None or rule.label in row.licenses, rule


def test_resolves_overlaps_by_containment_then_priority(spark):
    patterns = {
        "inner": "b",
        "first": "c d",
        "outer": "a b",
        "tied": "c d",
        "later": "d e",
    }
    rules = [
        LicenseRule(label, pattern[-1], pattern, 0.5)
        for label, pattern in patterns.items()
    ]
    scanned_rows = collect_sorted(
        scan_licenses(make_documents_df(spark, ["a b", "b", "c d e", "c d d e"]), rules)
    )
    assert [row.licenses for row in scanned_rows] == [
        ["outer"],
        ["inner"],
        ["first"],
        ["first", "later"],
    ]


def test_scans_edge_cases_and_long_texts_without_shuffle_or_python_udf(spark, capsys):
    texts = [*EDGE_CASE_TEXTS, *["CC BY-SA 4.0. " * 20_000] * 2]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "score licenses _record"
    )
    scanned_df = scan_licenses(docs, phrases={"cc by": "cc"})
    expected = [(0, 0, [], 0.0, "mine")] * len(EDGE_CASE_TEXTS) + [
        (20_000, 20_000, ["cc-by-sa-4.0"], 0.85, "mine")
    ] * 2
    assert_rows_equal(
        scanned_df.selectExpr(
            "size(mentions)", "size(detections)", "licenses", "score", "_record"
        ),
        expected,
    )
    scanned_df.explain()
    assert not re.search("Exchange|EvalPython", capsys.readouterr().out)
