"""Detect licenses in text with prioritised regex rules, using only built-in Spark functions and no shuffle.

The rules are stored in a single array literal, so the query plan does not grow with the number of rules. One
hash-based pass over each text's words finds its keywords, and only the rules for those keywords are evaluated.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from tillstream.llm.batches import text_or_empty
from tillstream.llm.expressions import array_literal, let, with_struct_fields
from tillstream.llm.license_rules import RULES, LicenseRule

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_TYPE = "struct<label string, keyword string, pattern string, confidence double, priority int>"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    phrases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add `n_words`, the unsuppressed `detections`, their sorted `licenses`, and the highest confidence as `score`.

    Each detection has zero-based `first_word` and `last_word` positions and its rule's `priority` (0 is highest),
    `label` and `confidence`. Detections contained in a longer one are suppressed first. Of the rest, any that overlap a
    higher-priority detection are suppressed, which also breaks ties. Separately, `mentions` lists every occurrence of
    the literal `phrases`, a mapping from normalised phrase to label.

    Null and empty texts have no words, no matches and a score of 0. Each row is scanned in full and independently, so
    duplicate rows are preserved and empty input gives empty output.
    """
    phrases = phrases or {}
    keywords = sorted(
        {rule.keyword for rule in rules} | {phrase.split()[0] for phrase in phrases}
    )

    def build_result(words: Column, keyword_hits: Column, detections: Column) -> Column:
        fields = {
            "n_words": size(words).cast("long"),
            "mentions": _find_mentions(words, keyword_hits, phrases),
            "detections": detections,
            "licenses": sort_array(array_distinct(detections.label)),
            "score": coalesce(array_max(detections.confidence), lit(0.0)),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def scan(words: Column, keyword_hits: Column) -> Column:
        unsuppressed = _suppress_overlaps(
            _suppress_overlaps(_match_rules(words, keyword_hits, rules), _contains),
            _outranks,
        )
        return let(
            F.filter(unsuppressed, lambda found: found.label.isNotNull()),
            lambda detections: build_result(words, keyword_hits, detections),
        )

    def prefilter_and_scan(words: Column) -> Column:
        return let(
            array_intersect(words, array_literal(keywords, "string")),
            lambda keyword_hits: scan(words, keyword_hits),
        )

    return with_struct_fields(
        docs,
        let(
            array_remove(split(lower(text_or_empty()), SEPARATORS), ""),
            prefilter_and_scan,
        ),
    )


def _find_positions(
    words: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    positions = transform(words, lambda word, pos: when(predicate(word, pos), pos))
    return F.filter(positions, lambda pos: pos.isNotNull())


def _find_mentions(
    words: Column, keyword_hits: Column, phrases: Mapping[str, str]
) -> Column:
    def find_occurrences(phrase: Column) -> Column:
        def is_phrase_start(word: Column, pos: Column) -> Column:
            return (word == phrase.words[0]) & (
                F.slice(words, pos + 1, size(phrase.words)) == phrase.words
            )

        positions = _find_positions(words, is_phrase_start)
        return transform(
            positions,
            lambda pos: struct(pos.alias("first_word"), phrase.label.alias("label")),
        )

    phrase_records = [
        {"words": phrase.split(), "label": label} for phrase, label in phrases.items()
    ]
    phrase_array = array_literal(
        phrase_records, "struct<words array<string>, label string>"
    )
    candidate_phrases = F.filter(
        phrase_array, lambda phrase: array_contains(keyword_hits, phrase.words[0])
    )
    return sort_array(flatten(transform(candidate_phrases, find_occurrences)))


def _match_rules(
    words: Column, keyword_hits: Column, rules: Sequence[LicenseRule]
) -> Column:
    """Return all matches of the rules whose keyword occurs in the text, sorted by start position."""

    def find_matches(rule: Column, text: Column) -> Column:
        def build_detection(first_word: Column, last_word: Column) -> Column:
            rule_fields = (
                rule[name].alias(name) for name in ("priority", "label", "confidence")
            )
            return struct(
                first_word.alias("first_word"),
                last_word.alias("last_word"),
                *rule_fields,
            )

        # Angle brackets can't occur in words, so they can safely mark the first and last word of each match.
        return let(
            split(trim(regexp_replace(text, rule.pattern, lit(" <$1>"))), " "),
            lambda marked_words: zip_with(
                _find_positions(marked_words, lambda word, _: word.startswith("<")),
                _find_positions(marked_words, lambda word, _: word.endswith(">")),
                build_detection,
            ),
        )

    rule_records = [
        {**rule._asdict(), "pattern": f" ({rule.pattern})(?= )", "priority": priority}
        for priority, rule in enumerate(rules)
    ]
    candidate_rules = F.filter(
        array_literal(rule_records, _RULE_TYPE),
        lambda rule: array_contains(keyword_hits, rule.keyword),
    )
    normalised_text = when(
        size(keyword_hits) > 0, concat(lit(" "), array_join(words, " "), lit(" "))
    )
    return sort_array(
        flatten(
            let(
                normalised_text,
                lambda text: transform(
                    candidate_rules, lambda r: find_matches(r, text)
                ),
            )
        )
    )


def _contains(rival: Column, found: Column) -> Column:
    covers = (rival.first_word <= found.first_word) & (
        found.last_word <= rival.last_word
    )
    return covers & (
        rival.last_word - rival.first_word > found.last_word - found.first_word
    )


def _outranks(rival: Column, found: Column) -> Column:
    overlaps = (rival.first_word <= found.last_word) & (
        found.first_word <= rival.last_word
    )
    return overlaps & (rival.priority < found.priority)


def _suppress_overlaps(
    detections: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop the detections that are suppressed by an overlapping one. The input must be sorted by start position.

    Each detection is only compared within a sliding window wide enough to cover every overlap, so the cost stays
    linear for texts with many notices.
    """

    def filter_detections(candidates: Column) -> Column:
        def covers_all_overlaps(radius: Column) -> Column:
            overlapping = F.filter(
                candidates,
                lambda found, index: get(candidates, index + radius).first_word
                <= found.last_word,
            )
            return size(overlapping) == 0

        def is_unsuppressed(found: Column, index: Column, radius: Column) -> Column:
            neighbours = F.slice(
                candidates, greatest(index - radius, lit(0)) + 1, 2 * radius
            )
            return ~exists(neighbours, lambda rival: suppresses(rival, found))

        valid_radii = F.filter(
            array(*(lit(4**power) for power in range(1, 15))), covers_all_overlaps
        )
        return let(
            valid_radii[0],
            lambda radius: F.filter(
                candidates, lambda found, index: is_unsuppressed(found, index, radius)
            ),
        )

    return let(detections, filter_detections)
