"""Column expressions that count words, symbols and repetition within a text, without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.expressions import let

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def text_measures(text: Column, words: Column) -> Column:
    """Return a struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`."""
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    measures = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOLS)),
        "n_dup_lines": let(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": _words_in_repeated_windows(words),
    }
    return struct(*(value.cast("long").alias(name) for name, value in measures.items()))


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, so this scales to long texts.

    Integers sort much faster than strings, so each n-gram is first packed into a long, with a 32-bit hash in the high
    bits and its start index in the low bits. Only n-grams with a duplicate hash are then compared by their words.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("phrase"), start.alias("start")
        )

    starts = when(
        size(words) >= REPEAT_WINDOW, sequence(lit(0), size(words) - REPEAT_WINDOW)
    )
    packed_ngrams = transform(
        starts, lambda start: shiftleft(xxhash64(*ngram_at(start)), 32).bitwiseOR(start)
    )
    candidates = transform(
        _filter_duplicates_by_key(packed_ngrams, lambda packed: shiftright(packed, 32)),
        unpack_ngram,
    )
    repeated_ngrams = _filter_duplicates_by_key(candidates, lambda ngram: ngram.phrase)
    covered_indices = transform(
        repeated_ngrams,
        lambda ngram: array(*(ngram.start + offset for offset in range(REPEAT_WINDOW))),
    )
    return coalesce(array_size(array_distinct(flatten(covered_indices))), lit(0))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Their natural ordering must sort by key first."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def matches_neighbor(value: Column, i: Column) -> Column:
            return (key(value) == key(get(sorted_values, i - 1))) | (
                key(value) == key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, matches_neighbor)

    return let(sort_array(values), keep_duplicates)
