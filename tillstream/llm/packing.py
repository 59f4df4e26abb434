"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that don't fit in one."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillstream.llm.arrays import to_binary_array, sizes_to_offsets, parent_indices
from tillstream.llm.batches import (
    SMALL_ARROW_BATCHES,
    group_round_robin,
    rebatch,
    text_or_empty,
)
from tillstream.llm.bin_packing import assign_bins
from tillstream.llm.expressions import unused_column_name
from tillstream.llm.tokens import ENCODER_BATCH_BYTES, Encoder
from tillstream.session import overridden
from tillstream.sources.scratch import materialize

PIECES_PER_GROUP = 10_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split the result into pieces of `capacity` tokens.

    Only a document's first piece may be shorter. Each piece has `doc_id`, a zero-based `piece` index, its `start` and
    `length` in tokens within the document, and the token `ids` as little-endian uint32 values. A null or empty text
    yields only the EOS token. Each row is split independently, regardless of its id or length, so duplicate rows
    produce duplicate pieces. Other columns are ignored.
    """
    encoder = Encoder(tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, ENCODER_BATCH_BYTES):
            encoded = encoder.encode(batch["text"])
            token_offsets = encoded.offsets.to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.values.to_numpy(), token_offsets[1:], eos_token_id
            ).astype("<u4", copy=False)
            doc_lengths = np.diff(token_offsets) + 1
            piece_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
            doc_indices = parent_indices(piece_offsets)
            piece_indices = np.arange(piece_offsets[-1])
            ends = doc_lengths[doc_indices] - capacity * (
                piece_offsets[doc_indices + 1] - 1 - piece_indices
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": (piece_indices - piece_offsets[doc_indices]).astype(
                        np.int32
                    ),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        token_ids, sizes_to_offsets(lengths) * token_ids.itemsize
                    ),
                }
            )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(tokenize_and_split, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, group_size: int = PIECES_PER_GROUP
) -> DataFrame:
    """Bin-pack pieces into sequences of up to `capacity` tokens, adding `sequence_id` and a contiguous `offset`.

    A full piece forms its own sequence. The rest are hashed evenly into groups of about `group_size`. Each group is a
    representative sample of the lengths and is packed independently, which wastes about half a sequence per group.

    Duplicate rows are treated as separate pieces, and empty input gives empty output. Raises ValueError if a `length`
    is null or not between 1 and `capacity`. All other columns are preserved, but only lengths go to the bin packer.
    """
    row_id_col = unused_column_name(pieces, "_row")
    # Materialize the row ids so they stay stable if a downstream task is retried.
    with overridden(pieces.sparkSession, SMALL_ARROW_BATCHES):
        indexed_pieces = materialize(
            pieces.drop("sequence_id", "offset").withColumn(
                row_id_col, monotonically_increasing_id()
            )
        )
    length = col("length")
    invalid_count_expr = count_if(~length.between(1, capacity).eqNullSafe(True))
    n_short, n_invalid = indexed_pieces.agg(
        count_if(length < capacity), invalid_count_expr
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}.")
    n_groups = n_short // group_size + 1

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(row_id_col)
        row_ids = group[row_id_col].to_numpy()
        bins, offsets = assign_bins(group["length"].to_numpy(), capacity)
        _, first_index_by_bin = np.unique(bins, return_index=True)
        return pa.table(
            {
                row_id_col: row_ids,
                "sequence_id": row_ids[first_index_by_bin[bins]],
                "offset": offsets,
            }
        )

    short_pieces = indexed_pieces.where(length < capacity)
    group_assignments = short_pieces.select(
        row_id_col,
        "length",
        pmod(xxhash64(row_id_col), lit(n_groups)).cast("int").alias("group"),
    )
    sequence_assignments = group_round_robin(group_assignments, n_groups).applyInArrow(
        pack_group, f"{row_id_col} long, sequence_id long, offset long"
    )
    full_pieces = indexed_pieces.where(length == capacity).withColumns(
        {"sequence_id": col(row_id_col), "offset": lit(0).cast("long")}
    )
    return (
        short_pieces.join(sequence_assignments, row_id_col)
        .unionByName(full_pieces)
        .drop(row_id_col)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_tokens: concat(acc, piece_tokens)
    )
    mask_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids.alias("ids"), *mask_cols)
    )
