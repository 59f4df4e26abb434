"""Learn a toxicity lexicon from labelled documents in any language."""

from collections.abc import Collection

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    avg,
    col,
    count_if,
    desc,
    explode,
    forall,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
)

from tillstream.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from tillstream.llm.expressions import with_computed_column
from tillstream.llm.toxicity import BACKGROUND_PROBABILITY, Lexicon, toxicity_column
from tillstream.sources.scratch import materialize

# Common English insults, treated as toxic unless the labels indicate otherwise.
SEED_TERMS = frozenset(
    """asshole bastard bitch bullshit cretin dickhead dimwit dipshit disgusting douchebag dumbass fuck fucker fucking
    halfwit idiot idiotic idiots imbecile jackass loser losers moron moronic morons motherfucker nitwit numbskull
    pathetic scum scumbag shithead stupid wanker worthless""".split()
)
# Pseudo-counts of toxic documents for seed terms and for the misspellings of any term.
SEED_PRIOR, MISSPELLING_PRIOR = 6, 0.5
MAX_CANDIDATES = 2_000
MAX_LOOK_ALIKES = 20_000
MIN_RESPONSIBILITY = 0.2
EM_STEPS = 200

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Collection[str] = SEED_TERMS,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Learn a lexicon from at most `max_examples` documents. `labels` has `doc_id` and `label` (1 for toxic).

    Candidates are words that occur mostly in toxic documents. A noisy-OR model then prunes those that merely co-occur
    with stronger predictors. Finally, fuzzy matches of the terms are used to identify harmless look-alikes and to
    estimate how reliable an unseen misspelling is.

    Duplicate texts count once. Null ids, null labels and ids with conflicting labels are excluded. With no examples,
    the lexicon contains only the seeds.
    """
    by_id = sample_labelled_examples(docs, labels, max_examples).groupBy(
        "doc_id", "label"
    )
    examples = materialize(
        by_id.agg(F.min("text").alias("text")).select("text", "label").distinct()
    )
    weights = _learn_term_weights(examples, seeds)
    return Lexicon(weights, *_learn_misspellings(examples, weights))


def _count_by_label(df: DataFrame, *keys: str) -> DataFrame:
    is_toxic = col("label") == 1
    return df.groupBy(*keys).agg(
        count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean")
    )


def _learn_term_weights(
    examples: DataFrame, seeds: Collection[str]
) -> dict[str, float]:
    words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    counts = _count_by_label(
        examples.select(explode(words).alias("word"), "label"), "word"
    )
    is_seed = col("word").isin(*seeds)
    is_candidate = (
        (col("toxic") > col("clean"))
        & (col("toxic") > 1)
        & length("word").between(2, 40)
    )
    smoothed_toxic_rate = col("toxic") / (col("toxic") + col("clean") + 5)
    ranked = counts.where(is_seed | is_candidate).orderBy(
        is_seed.desc(), smoothed_toxic_rate.desc(), "word"
    )
    top_words = (
        ranked.limit(MAX_CANDIDATES + len(seeds))
        .toArrow()
        .to_pandas()
        .set_index("word")
    )
    candidates = top_words.reindex(sorted({*top_words.index, *seeds}), fill_value=0)
    if candidates.empty:
        return {}

    prior = SEED_PRIOR * candidates.index.isin(seeds)
    # Discount one toxic document per word to offset selection bias: in a large vocabulary, some look toxic by chance.
    precision = (candidates.toxic + prior - 1) / (
        candidates.toxic + candidates.clean + prior + 0.5
    )
    matched_candidates = sort_array(
        array_intersect(words, split(lit(" ".join(candidates.index)), " "))
    )
    patterns = (
        examples.where(col("label") == 1)
        .groupBy(matched_candidates.alias("words"))
        .count()
    )
    is_predictive = _fit_noisy_or(candidates, patterns) >= MIN_RESPONSIBILITY
    return precision[is_predictive | ((prior > 0) & (precision >= 0.5))].to_dict()


def _fit_noisy_or(candidates: pd.DataFrame, patterns: DataFrame) -> np.ndarray:
    """Fit a noisy-OR model by expectation maximisation and return each candidate's activation probability.

    `patterns` has the `count` of toxic examples for each set of candidate `words`. Each candidate gets a pseudo-count
    of one clean document, so the probabilities of redundant candidates decay towards zero.
    """
    table = patterns.toArrow()
    words = table["words"].combine_chunks()
    pattern_idx = words.value_parent_indices().to_numpy()
    word_idx = candidates.index.get_indexer(words.flatten().to_pandas())
    doc_counts = (candidates.toxic + candidates.clean + 1).to_numpy()
    probs = np.full(len(candidates), 0.5)
    for _ in range(EM_STEPS):
        p_toxic = 1 - (1 - BACKGROUND_PROBABILITY) * np.exp(
            np.bincount(pattern_idx, np.log1p(-probs)[word_idx], len(words))
        )
        probs = (
            probs
            * np.bincount(
                word_idx, (table["count"].to_numpy() / p_toxic)[pattern_idx], len(probs)
            )
            / doc_counts
        )
    return probs


def _learn_misspellings(
    examples: DataFrame, weights: dict[str, float]
) -> tuple[dict[str, float], frozenset[str]]:
    """Return each term's per-word false-positive odds (`Lexicon.doubt`) and the harmless look-alikes.

    The odds are estimated from fuzzy matches seen only once. Toxic texts with an exact match are excluded, because
    that match already explains the label and leaves no evidence about the fuzzy matches.
    """
    matches = col("matches")
    matched = with_computed_column(
        examples, "matches", toxicity_column(col("text"), Lexicon(weights)).matches
    )
    informative = matched.where(
        (col("label") == 0) | forall(matches, lambda match: match.edits > 0)
    )
    fuzzy_matches = F.filter(matches, lambda match: match.edits > 0)
    variants = transform(
        fuzzy_matches,
        lambda match: struct(
            match.term.alias("term"), match.spelling.alias("spelling")
        ),
    )
    counts = _count_by_label(
        informative.select(inline(array_distinct(variants)), "label"),
        "term",
        "spelling",
    )
    counts_pdf = (
        counts.orderBy(desc("clean"), "spelling")
        .limit(MAX_LOOK_ALIKES)
        .toArrow()
        .to_pandas()
    )
    singletons = (
        counts_pdf[counts_pdf.toxic + counts_pdf.clean == 1]
        .groupby("term")[["toxic", "clean"]]
        .sum()
    )
    avg_word_count = (
        examples.agg(avg(regexp_count("text", lit(_WORD_PATTERN)))).first()[0] or 1
    )
    false_positive_odds = (
        singletons.clean / (singletons.toxic + MISSPELLING_PRIOR) / avg_word_count
    )
    return false_positive_odds.to_dict(), frozenset(
        counts_pdf.spelling[counts_pdf.clean >= counts_pdf.toxic]
    )
