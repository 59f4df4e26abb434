"""Benchmark decontamination: find and remove benchmark passages in training documents.

Each task builds an FM-index over one shard of its documents at a time, and searches it for every benchmark phrase.
The documents are never shuffled. The benchmark's size is computed first, and it is broadcast in bounded blocks.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillstream.llm.arrays import (
    to_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tillstream.llm.batches import byte_slices, text_or_empty
from tillstream.llm.expressions import (
    let,
    unused_column_name,
    with_computed_column,
    with_struct_fields,
)
from tillstream.llm.fm_index import FmIndex
from tillstream.llm.words import PUNCTUATION_TRANSLATION, Words
from tillstream.sources.scratch import IterationState, materialize

WINDOW_WORDS = 10
SHARD_BYTES = 3 << 20
BLOCK_BYTES = 16 << 20
TEXT_SEPARATOR, FIRST_WORD_SYMBOL = 1, 2

SPAN_FIELDS = ["start_word", "end_word", "start_byte", "end_byte"]
OVERLAP_TYPE = f"struct<n_words long, spans array<struct<{' long, '.join(SPAN_FIELDS)} long>>, item_ids array<string>>"


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, the `spans` to remove, their word count `n_hit`, and the matched `item_ids` as sorted strings.

    `benchmark` has `item_id` and `text`. Its phrases are all n-grams of `window` words; shorter items are used whole.
    Words are delimited by non-alphanumeric ASCII characters, and matching is case-insensitive for A-Z. Overlapping or
    adjacent matches are merged into one span, with zero-based, end-exclusive word and UTF-8 byte offsets.

    Rows are processed independently, regardless of id or length, and duplicate rows get the same result. Null and
    empty texts on either side have no words and produce no matches; an empty benchmark also matches nothing. Items
    that share an id are treated as one item. An item with a null id contributes to `spans` but not to `item_ids`.
    """
    name = unused_column_name(docs, "_overlap")
    overlap = col(name)
    n_hit = aggregate(
        overlap.spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.start_word,
    )
    overlap_df = _with_overlap(
        docs, text_or_empty(), name, _split_benchmark(benchmark, block_bytes), window
    )
    return with_struct_fields(overlap_df, overlap.withField("n_hit", n_hit)).drop(name)


def remove_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace each span reported by `find_overlap` with a newline.

    Texts without matches, including nulls, and all other columns are unchanged. Modified texts are searched again, and
    the document is dropped if no words remain or removing a span has created a new benchmark match.
    """
    # The last block does search, removal and recheck in one pass. Every other block needs one pass before and one after.
    *other_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    overlap_name = unused_column_name(docs, "_overlap")
    cleaned_name = unused_column_name(docs, "_cut")
    spans = col(overlap_name).spans
    cleaned = col(cleaned_name)
    docs = _with_overlap(docs, text_or_empty(), overlap_name, other_blocks, window)
    remove_udf = _make_shard_udf(
        _remove_shard_overlap, "text string, is_spoilt boolean", last_block, window
    )
    docs = with_computed_column(
        materialize(docs) if other_blocks else docs,
        cleaned_name,
        remove_udf(text_or_empty(), spans),
    )
    docs = _with_overlap(
        materialize(docs) if other_blocks else docs,
        text_or_empty(cleaned.text),
        overlap_name,
        other_blocks,
        window,
    )
    valid_docs = docs.where(~cleaned.is_spoilt & (size(spans) == 0))
    return valid_docs.withColumn("text", coalesce(cleaned.text, "text")).drop(
        overlap_name, cleaned_name
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into blocks, each exceeding `block_bytes` by at most its largest item."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    n_blocks = 1
    while True:
        block = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        block_sizes = dict(
            items.groupBy(block).agg(F.sum(item_bytes) - F.max(item_bytes)).collect()
        ) or {0: 0}
        if max(block_sizes.values()) <= block_bytes:
            return [
                items.where(block == block_idx) for block_idx in sorted(block_sizes)
            ]
        n_blocks = n_blocks * max(block_sizes.values()) // block_bytes + 1


def _with_overlap(
    docs: DataFrame, text: Column, name: str, blocks: list[DataFrame], window: int
) -> DataFrame:
    """Add a struct column `name` with the benchmark overlap of `text`, accumulated over one pass per block."""
    previous, state = col(name), IterationState()
    docs = docs.withColumn(name, struct(lit(0), array(), array()).cast(OVERLAP_TYPE))
    for block_idx, block in enumerate(blocks):
        overlap = let(
            _make_shard_udf(_find_shard_overlap, OVERLAP_TYPE, block, window)(
                text, previous.spans
            ),
            lambda new: new.withField(
                "item_ids", sort_array(array_union(new.item_ids, previous.item_ids))
            ),
        )
        docs = with_computed_column(
            state.advance(docs) if block_idx else docs, name, overlap
        )
    return docs


class _PhraseTable(NamedTuple):
    """Distinct phrases, stored as slices of `words` (indices into `vocabulary`), and the item ids for each phrase."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    item_bounds: np.ndarray


def _build_phrase_table(block: pa.Table, window: int) -> _PhraseTable:
    words = Words.split(block["text"].combine_chunks(), PUNCTUATION_TRANSLATION)
    encoded = words.spellings().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    starts, lengths, offsets = words.windows(window)
    sort_keys = [
        np.where(pos < lengths, word_ids.take(starts + pos, mode="clip"), -1)
        for pos in range(window)
    ]
    order = np.lexsort(sort_keys)
    group_offsets = run_offsets(*(key[order] for key in sort_keys))
    first_idx = order[group_offsets[:-1]]
    items = parent_indices(offsets)[order].astype(np.int32)
    item_ids = block["item_id"].combine_chunks()
    return _PhraseTable(
        encoded.dictionary,
        word_ids,
        starts[first_idx],
        lengths[first_idx],
        item_ids,
        items,
        group_offsets,
    )


def _make_shard_udf(
    shard_fn: Callable[[pa.Array, pa.ListArray, _PhraseTable], pa.Array],
    result_type: str,
    block: DataFrame,
    window: int,
) -> Callable[[Column, Column], Column]:
    """Broadcast the block's phrases and return a UDF that applies `shard_fn` to each shard of texts and earlier spans."""
    phrases_bc = block.sparkSession.sparkContext.broadcast(
        tuple(_build_phrase_table(block.toArrow(), window))
    )

    @arrow_udf(result_type)
    def process_shards(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for shard in byte_slices(texts, SHARD_BYTES):
                yield shard_fn(
                    texts[shard], spans[shard], _PhraseTable(*phrases_bc.value)
                )

    return process_shards


def _remove_shard_overlap(
    texts: pa.Array, earlier_spans: pa.ListArray, phrases: _PhraseTable
) -> pa.StructArray:
    """Return each text with its spans removed (null if it has none), flagged if it now has no words or a new match."""
    spans = _find_shard_overlap(texts, earlier_spans, phrases).field("spans")
    matched = np.flatnonzero(spans.value_lengths().to_numpy())
    cleaned = np.full(len(texts), None)
    should_drop = np.zeros(len(texts), bool)
    for row in matched.tolist():
        data, row_spans = texts[row].as_py().encode(), spans[row].values
        keep_ranges = zip(
            [0, *row_spans.field("end_byte").tolist()],
            [*row_spans.field("start_byte").tolist(), None],
            strict=True,
        )
        cleaned[row] = b"\n".join(
            data[start:end] for start, end in keep_ranges
        ).decode()
    if len(matched):
        recheck = _find_shard_overlap(
            pa.array(cleaned[matched], pa.string()),
            pa.array([[]] * len(matched), spans.type),
            phrases,
        )
        has_match = recheck.field("spans").value_lengths().to_numpy() > 0
        should_drop[matched] = has_match | (recheck.field("n_words").to_numpy() == 0)
    return pa.StructArray.from_arrays(
        [pa.array(cleaned, pa.string()), should_drop], ["text", "is_spoilt"]
    )


def _find_shard_overlap(
    texts: pa.Array, earlier_spans: pa.ListArray, phrases: _PhraseTable
) -> pa.StructArray:
    words = Words.split(texts, PUNCTUATION_TRANSLATION)
    encoded = words.spellings().dictionary_encode()
    index = FmIndex(
        np.insert(
            encoded.indices.to_numpy() + FIRST_WORD_SYMBOL,
            words.bounds[1:],
            TEXT_SEPARATOR,
        )
    )
    symbols = (
        pc.add(pc.index_in(phrases.vocabulary, encoded.dictionary), FIRST_WORD_SYMBOL)
        .fill_null(-1)
        .to_numpy()
    )
    phrase_idx, starts = index.find(
        symbols[phrases.words], phrases.starts, phrases.lengths
    )

    text_starts = words.bounds + np.arange(len(words.bounds))
    earlier_flat = earlier_spans.flatten()
    base_offsets = np.repeat(text_starts[:-1], earlier_spans.value_lengths().to_numpy())
    spans = _merge_spans(
        np.concatenate(
            [starts, earlier_flat.field("start_word").to_numpy() + base_offsets]
        ),
        np.concatenate(
            [
                starts + phrases.lengths[phrase_idx],
                earlier_flat.field("end_word").to_numpy() + base_offsets,
            ]
        ),
        text_starts,
        words,
    )
    item_ids = _items_by_text(
        np.searchsorted(text_starts, starts, "right") - 1,
        phrase_idx,
        phrases,
        len(texts),
    )
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), spans, item_ids], ["n_words", "spans", "item_ids"]
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_starts: np.ndarray, words: Words
) -> pa.ListArray:
    """Merge overlapping or adjacent intervals and group them by text. Separators prevent merging across texts."""
    starts, ends = np.sort(starts), np.sort(ends)
    merge_idx = np.flatnonzero(starts[1:] <= ends[:-1])
    starts = np.delete(starts, merge_idx + 1)
    ends = np.delete(ends, merge_idx)
    rows = np.searchsorted(text_starts, starts, "right") - 1
    word_spans = [starts - text_starts[rows], ends - text_starts[rows]]
    byte_spans = [
        words.starts[starts - rows] - words.origins[rows],
        words.ends[ends - rows - 1] - words.origins[rows],
    ]
    return to_list_array(
        pa.StructArray.from_arrays(word_spans + byte_spans, SPAN_FIELDS),
        np.searchsorted(starts, text_starts),
    )


def _items_by_text(
    text: np.ndarray, phrase_idx: np.ndarray, phrases: _PhraseTable, n_texts: int
) -> pa.ListArray:
    text, phrase_idx = np.divmod(np.unique((text << 32) + phrase_idx), 1 << 32)
    item_counts = phrases.item_bounds[phrase_idx + 1] - phrases.item_bounds[phrase_idx]
    item_idx = phrases.items[
        concat_ranges(phrases.item_bounds[phrase_idx], item_counts)
    ]
    has_id = phrases.item_ids.is_valid().to_numpy(zero_copy_only=False)[item_idx]
    text, item_idx = np.divmod(
        np.unique(((np.repeat(text, item_counts) << 32) + item_idx)[has_id]), 1 << 32
    )
    return to_list_array(
        phrases.item_ids.take(item_idx), np.searchsorted(text, np.arange(n_texts + 1))
    )
