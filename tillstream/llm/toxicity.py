"""Lexicon-based toxicity scoring with fuzzy matching and context weighting."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillstream.llm.arrays import to_list_array, sizes_to_offsets, flatten_bytes
from tillstream.llm.batches import map_texts, text_or_empty
from tillstream.llm.expressions import with_struct_fields
from tillstream.llm.lexicon_automaton import NO_TERM, LexiconAutomaton

CONTEXT_WORDS = 4
LONGEST_QUOTATION_WORDS = 40
QUOTED_FACTOR, REPORTED_FACTOR = 0.25, 0.45
# Score of a text with no matches.
BACKGROUND_PROBABILITY = 0.01

QUOTATION_MARKS = '"“”„«»'
REPORTING_WORDS = frozenset(
    "said says called calls calling wrote quoted labelled labeled word term insult".split()
)
SECOND_PERSON_WORDS = frozenset("you your yours yourself youre".split())

MATCH_TYPE = "struct<word long, spelling string, term string, edits int, quoted boolean, strength double>"


@dataclass(frozen=True)
class Lexicon:
    """Lower-case terms, each weighted by the probability that it alone makes a text toxic.

    `harmless` is an allowlist of ordinary words that resemble misspelt terms. Other fuzzy matches can also be false
    positives, especially in long texts. The odds of that are the term's `doubt` (default 0) times the word count.
    """

    weights: Mapping[str, float]
    doubt: Mapping[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. Short terms must match exactly, as many harmless words resemble them."""
    return 0 if len(term) < 5 else 1 if len(term) < 8 else 2


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a document-level `score` from 0 to 1 and the contributing `matches` with their word positions.

    A match is down-weighted inside quotation marks or shortly after a reporting word. An unquoted match near a
    second-person word such as "you" is boosted instead. The score is the noisy-OR of each term's strongest match.

    The score depends only on the text, so identical texts score the same. Duplicate rows are preserved, and empty
    input gives empty output. Null and empty texts, and all texts if the lexicon is empty, have no matches and score
    BACKGROUND_PROBABILITY.
    """
    return with_struct_fields(docs, toxicity_column(text_or_empty(), lexicon))


def toxicity_column(text: Column, lexicon: Lexicon) -> Column:
    return map_texts(
        _Scorer(lexicon).score, f"score double, matches array<{MATCH_TYPE}>", text
    )


class _WordPositions(NamedTuple):
    """Word indices within a batch, each with the word range `[first, end)` of its text."""

    word: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def near(self, targets: np.ndarray, before: int, after: int) -> np.ndarray:
        """Return whether the window around each word, clipped to its text, contains any of the sorted `targets`."""
        low = np.maximum(self.word - before, self.first)
        high = np.minimum(self.word + after + 1, self.end)
        return np.searchsorted(targets, high) > np.searchsorted(targets, low)


class _Scorer:
    def __init__(self, lexicon: Lexicon):
        terms = sorted(lexicon.weights)
        neutral_words = sorted(
            (lexicon.harmless | REPORTING_WORDS | SECOND_PERSON_WORDS) - set(terms)
        )
        self._entries = terms + neutral_words
        self._n_terms = len(terms)
        self._allowed_edits = [*map(allowed_edits, terms), *[0] * len(neutral_words)]
        self._weights = np.array([lexicon.weights[term] for term in terms])
        self._doubt = np.array([lexicon.doubt.get(term, 0.0) for term in terms])
        self._reporting, self._addressing = (
            [self._entries.index(word) for word in cues]
            for cues in (REPORTING_WORDS, SECOND_PERSON_WORDS)
        )

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self._entries, self._allowed_edits)

    def score(self, texts: pa.Array) -> pa.Array:
        lowercased = pc.binary_join_element_wise(
            pc.utf8_lower(texts).cast(pa.string()), "", " "
        )
        batch_text = flatten_bytes(lowercased)[0].tobytes().decode()
        code_points = np.frombuffer(batch_text.encode("utf-32-le"), np.uint32)
        offsets = sizes_to_offsets(pc.utf8_length(lowercased).to_numpy())
        starts, ends, entries, edits = self._automaton.match(code_points)

        word_idx = np.flatnonzero((entries != NO_TERM) & (entries < self._n_terms))
        bounds = np.searchsorted(starts, offsets)
        text_idx = np.searchsorted(bounds, word_idx, "right") - 1
        term_idx = entries[word_idx]
        positions = _WordPositions(word_idx, bounds[text_idx], bounds[text_idx + 1])
        quoted = _is_quoted(
            code_points, starts, word_idx, offsets[text_idx], offsets[text_idx + 1]
        )
        base_strength = self._weights[term_idx] / (
            1
            + (edits[word_idx] > 0)
            * self._doubt[term_idx]
            * (positions.end - positions.first)
        )
        strength = self._in_context(base_strength, positions, entries, quoted)

        spellings = [
            batch_text[start:end]
            for start, end in zip(starts[word_idx], ends[word_idx], strict=True)
        ]
        matches = {
            "word": word_idx - positions.first,
            "spelling": pa.array(spellings, pa.string()),
            "term": pa.array([self._entries[i] for i in term_idx], pa.string()),
            "edits": edits[word_idx],
            "quoted": quoted,
            "strength": strength,
        }
        matches_by_text = to_list_array(
            pa.record_batch(matches).to_struct_array(),
            np.searchsorted(word_idx, bounds),
        )
        return pa.StructArray.from_arrays(
            [_noisy_or(text_idx, term_idx, strength, len(texts)), matches_by_text],
            ["score", "matches"],
        )

    def _in_context(
        self,
        base_strength: np.ndarray,
        positions: _WordPositions,
        entries: np.ndarray,
        quoted: np.ndarray,
    ) -> np.ndarray:
        reported = positions.near(
            np.flatnonzero(np.isin(entries, self._reporting)), CONTEXT_WORDS, 0
        )
        addressed = positions.near(
            np.flatnonzero(np.isin(entries, self._addressing)),
            CONTEXT_WORDS,
            CONTEXT_WORDS,
        )
        discounted = (
            base_strength
            * np.where(quoted, QUOTED_FACTOR, 1)
            * np.where(reported, REPORTED_FACTOR, 1)
        )
        return np.where(addressed & ~quoted, 1 - (1 - base_strength) ** 2, discounted)


def _is_quoted(
    code_points: np.ndarray,
    word_starts: np.ndarray,
    word_idx: np.ndarray,
    text_start: np.ndarray,
    text_end: np.ndarray,
) -> np.ndarray:
    """Return whether each word is inside a quotation of at most LONGEST_QUOTATION_WORDS words.

    The word must follow an odd number of quotation marks in its text, and the closing mark must be in the same text.
    """
    is_mark = np.logical_or.reduce(
        [code_points == ord(mark) for mark in QUOTATION_MARKS]
    )
    marks = np.append(np.flatnonzero(is_mark), len(code_points))
    closing_idx = np.searchsorted(marks, word_starts[word_idx])
    is_open = (closing_idx - np.searchsorted(marks, text_start)) % 2 == 1
    n_quoted_words = np.searchsorted(word_starts, marks[closing_idx]) - np.searchsorted(
        word_starts, marks[closing_idx - 1]
    )
    return (
        is_open
        & (marks[closing_idx] < text_end)
        & (n_quoted_words <= LONGEST_QUOTATION_WORDS)
    )


def _noisy_or(
    text_idx: np.ndarray, term_idx: np.ndarray, strength: np.ndarray, n_texts: int
) -> np.ndarray:
    pair_keys, pair_idx = np.unique((text_idx << 32) + term_idx, return_inverse=True)
    max_strength = np.zeros(len(pair_keys))
    p_clean = np.full(n_texts, 1 - BACKGROUND_PROBABILITY)
    np.maximum.at(max_strength, pair_idx, strength)
    np.multiply.at(p_clean, pair_keys >> 32, 1 - max_strength)
    return 1 - p_clean
