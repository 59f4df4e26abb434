from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.building import columns
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)
from tillstream.llm.bin_packing import best_fit_decreasing, improve_packing, assign_bins
from tillstream.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tillstream.llm.tokens import tokenizer_path


def get_sequence_lengths(placements):
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_local_search_assigns_every_piece_and_is_no_worse_than_best_fit(lengths):
    bins, offsets = assign_bins(np.array(lengths), 30)
    loads = get_sequence_lengths(zip(bins, offsets, lengths, strict=True))
    baseline_loads = [sum(pieces) for pieces in best_fit_decreasing(lengths, 30)]
    assert max(loads, default=0) <= 30 and len(loads) <= len(baseline_loads)
    assert sum(load**2 for load in loads) >= sum(load**2 for load in baseline_loads)


@pytest.mark.parametrize(
    ("lengths", "capacity"), [([4, 4, 3, 3, 3, 3], 10), ([10, 7, 5, 5, 5, 4, 4], 20)]
)
def test_swaps_use_one_fewer_bin_than_best_fit(lengths, capacity):
    initial_bins = best_fit_decreasing(lengths, capacity)
    assert len(initial_bins) == 3 and len(improve_packing(initial_bins, capacity)) == 2


def test_swaps_reduce_wasted_capacity_for_hard_to_pack_lengths():
    lengths = np.random.default_rng(0).integers(400, 900, 3000).tolist()
    initial_bins = best_fit_decreasing(lengths, 2048)
    waste_before, waste_after = (
        len(bins) - sum(lengths) / 2048
        for bins in (list(initial_bins), improve_packing(initial_bins, 2048))
    )
    assert waste_after < 0.7 * waste_before


def test_documents_can_be_reconstructed_from_packed_sequences(spark):
    generator = TextGenerator()
    path = tokenizer_path("byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(generator.write(size) for size in range(1, 150)),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(make_documents_df(spark, texts), "length ids"),
        path,
        64,
        7,
    )
    packed_df = pack_pieces(pieces_df, 64, group_size=60)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(path)
    assert list(tokens_by_doc.values()) == [
        [*tokenizer.encode(text or "").ids, 7] for text in texts
    ]
    sequence_lengths = get_sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert (
        max(sequence_lengths) == 64
        and len(sequence_lengths) <= 1.03 * sum(sequence_lengths) / 64
    )


def test_packing_preserves_duplicate_rows_and_extra_columns(spark):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, ["a b"] * 4, [None] * 4),
        tokenizer_path("byte_bpe_50k.json"),
        6,
        0,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df, "_row group offset"), 6)
    assert get_sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect()
    ) == [6, 6]
    assert packed_df.select("_row", "group").distinct().collect() == [("mine", "mine")]


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(columns(spark, length=[1, length]), 8)
