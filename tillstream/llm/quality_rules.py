"""Flag documents whose character or common-word distributions differ from those of every language in the corpus.

Uses only built-in Spark functions. Fitting takes a few small aggregations, and evaluation requires no shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    lit,
    log2,
    map_from_arrays,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillstream.llm.batches import text_or_empty
from tillstream.llm.expressions import (
    array_literal,
    let,
    with_computed_column,
    with_struct_fields,
)
from tillstream.llm.text_measures import (
    WHITESPACE_CHARS,
    text_measures,
    split_on_whitespace,
)
from tillstream.sources.scratch import materialize

# Lowercase or caseless letters, whitespace, uppercase letters, digits and prose punctuation. The rest is one extra class.
CHAR_CLASSES = [
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    WHITESPACE_CHARS,
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r".,;:!?'\x22()\-‐-‧«»¿¡、。，：！？،।",
]
N_CHAR_CLASSES = len(CHAR_CLASSES) + 1

N_COMMON_WORDS = 16
MAX_LANGUAGES = 256
MIN_REFERENCE_WORDS = 2_000
# A text duplicated in more than this share of the rows would skew its language's word frequencies.
MAX_DUPLICATE_SHARE = 0.001

# These only control which words are counted individually and which by hash bucket. They never affect results.
SAMPLE_TEXTS = 1_000
MAX_CANDIDATE_WORDS = MAX_LANGUAGES * N_COMMON_WORDS
WORD_BUCKETS = 1_024

_ALL_LETTERS_PATTERN = r"^[\p{L}\p{M}]+\z"
_REFERENCE_TYPE = "struct<lang string, class_shares array<double>, words array<string>, word_shares array<double>>"


@dataclass(frozen=True)
class LanguageReference:
    """The expected share of each character class and each of the most common words in one language."""

    lang: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. Distances range from 0 (identical) to 1 (disjoint) and apply to long texts.

    Shorter texts may diverge further, by `noise` times the divergence expected from sampling error at their size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.17
    max_word_distance: float = 0.18
    noise: float = 2.5


def learn_references(
    docs: DataFrame, min_words: int = MIN_REFERENCE_WORDS
) -> list[LanguageReference]:
    """Fit a reference on all documents for each `lang` with at least `min_words` words, up to the MAX_LANGUAGES largest.

    Class shares are medians across documents, so they are robust to outliers. Word shares are pooled over all texts
    except heavily duplicated or highly repetitive ones. Rows without a language or text are ignored, and empty input
    returns no references.
    """
    texts = docs.select("lang", text_or_empty().alias("text")).where(
        col("lang").isNotNull()
    )
    shares = with_computed_column(
        texts, "shares", _char_class_shares(col("text"))
    ).where(col("text") != "")
    # Rounding keeps the cardinality low, so the exact median needs little memory.
    medians = array(
        *(F.median(F.round(col("shares")[i], 3)) for i in range(N_CHAR_CLASSES))
    )
    languages = _find_common_words(texts, min_words)
    languages = languages.join(
        shares.groupBy("lang").agg(medians.alias("medians")), "lang"
    )
    return [
        LanguageReference(
            row.lang,
            [median / (sum(row.medians) or 1) for median in row.medians],
            [entry.word for entry in row.common],
            [entry.uses / row.total for entry in row.common],
        )
        for row in languages.orderBy(desc("total"), "lang")
        .limit(MAX_LANGUAGES)
        .collect()
    ]


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds | None = None,
) -> DataFrame:
    """Add the text measures, `base_failed`, `nearest_lang` with its two Jensen-Shannon distances, and `kept`.

    A text fails the base rules if it is too short for reliable histograms or is mostly repetition. Otherwise it is
    kept if both histograms are close to those of any one reference, so a mislabeled `lang` is harmless. If `lang` is
    null or has no reference, only the character histogram is checked. With no references, only the base rules apply.

    Null and empty texts fail, with all measures 0 and null distances. Each row is evaluated independently on its full
    text, so duplicates are preserved and empty input returns no rows. Ties between languages are broken by name.
    """
    return with_struct_fields(docs, evaluate_quality_rules(references, thresholds))


def evaluate_quality_rules(
    references: Sequence[LanguageReference], thresholds: QualityThresholds | None = None
) -> Column:
    """Return a struct of the fields that apply_quality_rules adds, computed from the `text` and `lang` columns."""
    thresholds = thresholds or QualityThresholds()

    def apply_rules(text: Column, words: Column, measures: Column) -> Column:
        too_repetitive = (
            100 * measures.n_repeat_words
            > thresholds.max_repeat_percent * measures.n_words
        )
        base_failed = (measures.n_words < thresholds.min_words) | too_repetitive
        return let(
            when(
                measures.n_words > 0,
                _nearest_reference(text, words, references, thresholds),
            ),
            lambda nearest: measures.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & coalesce(nearest.strain <= 1, lit(True)))
            .withField("nearest_lang", nearest.lang)
            .withField("class_distance", nearest.class_distance)
            .withField("word_distance", nearest.word_distance),
        )

    def evaluate_text(text: Column) -> Column:
        return let(
            split_on_whitespace(text),
            lambda words: let(
                text_measures(text, words),
                lambda measures: apply_rules(text, words, measures),
            ),
        )

    return let(text_or_empty(), evaluate_text)


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance, from 0 to 1, between two probability arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    divergence = (
        _array_sum(zip_with(first, second, lambda p, q: kl_term(p, q) + kl_term(q, p)))
        / 2
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _append_remainder(shares: Column) -> Column:
    return let(
        shares,
        lambda values: array_append(values, greatest(1 - _array_sum(values), lit(0.0))),
    )


def _find_common_words(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the `total` word count and the most frequent alphabetic words for each of the largest languages.

    Most distinct words are rare and not worth shuffling. Every text is counted, but only words that are frequent in a
    sample get individual counts. A language whose top words can't be verified this way falls back to an exact count.
    """
    n_texts = texts.count()
    text_counts = texts.groupBy(xxhash64("text").alias("text_hash")).count()
    # Collects at most 1 / MAX_DUPLICATE_SHARE rows.
    frequent_duplicates = text_counts.where(
        col("count") > max(n_texts * MAX_DUPLICATE_SHARE, 100)
    ).collect()
    filtered_texts = texts.where(
        ~xxhash64("text").isin(*(row.text_hash for row in frequent_duplicates))
    )

    candidates = _likely_words(
        filtered_texts.sample(
            fraction=SAMPLE_TEXTS / max(n_texts, SAMPLE_TEXTS), seed=1
        )
    )
    language_counts = _count_candidate_words(filtered_texts, candidates).where(
        col("total") >= min_words
    )
    languages = materialize(
        language_counts.orderBy(desc("total"), "lang").limit(MAX_LANGUAGES)
    )

    texts_to_recount = filtered_texts.join(
        broadcast(languages.where(~col("proven"))), "lang", "left_semi"
    )
    languages = languages.join(_count_words_exactly(texts_to_recount), "lang", "left")
    return languages.select(
        "lang", "total", coalesce("recounted", "common").alias("common")
    )


def _likely_words(sample: DataFrame) -> DataFrame:
    """Return the keys of the most frequent words. Non-alphabetic ones count too, or they would inflate their buckets."""
    word_counts = _words(sample).groupBy(_word_key().alias("key")).count()
    return (
        word_counts.orderBy(desc("count"), "key")
        .limit(MAX_CANDIDATE_WORDS)
        .select("key")
    )


def _count_candidate_words(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each `lang`, return the `total` word count, the most `common` candidates, and whether they are `proven`.

    All other words are counted by hash bucket. A bucket's count is an upper bound for each word in it, so candidates
    that outnumber the largest bucket are guaranteed to be the most frequent overall.
    """
    # A hash collision with a candidate is harmless: that word is counted individually too.
    words = _words(texts).join(broadcast(candidates), _word_key() == col("key"), "left")
    candidate_word = when(col("key").isNotNull(), col("word"))
    bucket = pmod(_word_key(), lit(WORD_BUCKETS))
    word_counts = words.groupBy("lang", candidate_word.alias("word"), bucket).agg(
        F.count("*").alias("uses")
    )
    languages = word_counts.groupBy("lang").agg(
        F.sum("uses").alias("total"),
        _top_words_agg().alias("common"),
        F.max(when(col("word").isNull(), col("uses"))).alias("fullest"),
    )
    min_top_count = coalesce(get("common", N_COMMON_WORDS - 1).uses, lit(0))
    return languages.withColumn(
        "proven", col("fullest").isNull() | (min_top_count > col("fullest"))
    )


def _count_words_exactly(texts: DataFrame) -> DataFrame:
    """Count every alphabetic word and return the most frequent for each `lang` as `recounted`."""
    words = _words(texts).where(col("word").rlike(_ALL_LETTERS_PATTERN))
    word_counts = words.groupBy("lang", "word").agg(F.count("*").alias("uses"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("uses"), "word"))
    top_words = word_counts.withColumn("rank", rank).where(
        col("rank") <= N_COMMON_WORDS
    )
    return top_words.groupBy("lang").agg(_top_words_agg().alias("recounted"))


def _words(texts: DataFrame) -> DataFrame:
    return texts.select(
        "lang",
        explode(let(split_on_whitespace(col("text")), _drop_repetitive_text)).alias(
            "word"
        ),
    )


def _word_key() -> Column:
    return xxhash64("lang", "word")


def _top_words_agg() -> Column:
    """Aggregate a small group of `word` and `uses` rows into the top alphabetic words, breaking ties by word."""
    entry = struct((-col("uses")).alias("order"), "word", "uses")
    return F.slice(
        sort_array(collect_list(when(col("word").rlike(_ALL_LETTERS_PATTERN), entry))),
        1,
        N_COMMON_WORDS,
    )


def _drop_repetitive_text(words: Column) -> Column:
    """Return null if fewer than sqrt(n) of n words are distinct. Prose has far more, so a prefix check usually suffices."""
    min_distinct = ceil(sqrt(F.size(words))).cast("int")
    prefix_passes, text_passes = (
        F.size(array_distinct(part)) >= min_distinct
        for part in (F.slice(words, 1, 2 * min_distinct), words)
    )
    return when(prefix_passes | text_passes, words)


def _char_class_shares(text: Column) -> Column:
    """Return each character class's share. Unicode matching is slow, so spaces and a-z are counted and removed first."""

    def count_classes(n_spaces: Column, remaining: Column) -> Column:
        lowercase, whitespace, *others = (
            F.length(regexp_replace(remaining, f"[^{char_class}]++", ""))
            for char_class in CHAR_CLASSES
        )
        return array(
            lowercase + octet_length(text) - octet_length(remaining) - n_spaces,
            whitespace + n_spaces,
            *others,
        )

    def compute_shares(remaining: Column) -> Column:
        class_counts = let(
            octet_length(text) - octet_length(replace(text, lit(" "))),
            lambda n: count_classes(n, remaining),
        )
        length = greatest(
            octet_length(text) - octet_length(remaining) + F.length(remaining), lit(1)
        )
        return _append_remainder(
            let(
                length, lambda size: transform(class_counts, lambda count: count / size)
            )
        )

    return let(
        regexp_replace(text, f"[ {string.ascii_lowercase}]++", ""), compute_shares
    )


def _word_counts(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return a map from each vocabulary word present in `words` to its count."""

    def run_lengths(sorted_words: Column) -> Column:
        ends = transform(
            sorted_words,
            lambda word, i: when(~word.eqNullSafe(get(sorted_words, i + 1)), i + 1),
        )
        return let(
            F.filter(ends, lambda end: end.isNotNull()),
            lambda ends: map_from_arrays(
                transform(ends, lambda end: sorted_words[end - 1]),
                transform(
                    ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0))
                ),
            ),
        )

    return let(
        sort_array(F.filter(words, lambda word: word.isin(*vocabulary))), run_lengths
    )


def _nearest_reference(
    text: Column,
    words: Column,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds,
) -> Column:
    """Find the reference with the lowest `strain`, the larger of its two distance-to-threshold ratios."""
    reference_array = array_literal(
        [asdict(reference) for reference in references], _REFERENCE_TYPE
    )
    has_reference = col("lang").isin(*(reference.lang for reference in references))

    def adjust_threshold(
        base_threshold: float, n_bins: int, sample_size: Column
    ) -> Column:
        sampling_divergence = (n_bins - 1) / (8 * math.log(2) * sample_size)
        return sqrt(base_threshold**2 + thresholds.noise * sampling_divergence)

    def compare(reference: Column, class_shares: Column, word_counts: Column) -> Column:
        word_shares = transform(
            reference.words,
            lambda word: coalesce(word_counts[word], lit(0)) / F.size(words),
        )
        class_distance = jensen_shannon_distance(class_shares, reference.class_shares)
        word_distance = jensen_shannon_distance(
            _append_remainder(word_shares), _append_remainder(reference.word_shares)
        )
        return let(
            array(class_distance, word_distance),
            lambda distances: score_distances(
                reference.lang, distances[0], distances[1]
            ),
        )

    def score_distances(
        lang: Column, class_distance: Column, word_distance: Column
    ) -> Column:
        # Characters within a word are correlated, so the word count is the sample size for both distances.
        max_ratio = greatest(
            class_distance
            / adjust_threshold(
                thresholds.max_class_distance, N_CHAR_CLASSES, F.size(words)
            ),
            when(
                has_reference,
                word_distance
                / adjust_threshold(
                    thresholds.max_word_distance, N_COMMON_WORDS + 1, F.size(words)
                ),
            ),
        )
        fields = {
            "strain": max_ratio,
            "lang": lang,
            "class_distance": class_distance,
            "word_distance": word_distance,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def find_nearest(class_shares: Column, word_counts: Column) -> Column:
        return array_min(
            transform(
                reference_array,
                lambda reference: compare(reference, class_shares, word_counts),
            )
        )

    vocabulary = sorted({word for reference in references for word in reference.words})
    return let(
        _char_class_shares(text),
        lambda shares: let(
            _word_counts(words, vocabulary), lambda counts: find_nearest(shares, counts)
        ),
    )
