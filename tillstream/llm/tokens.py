"""Token counts and token ids from a trained tokenizer.

Texts are split into *chunks* at boundaries that no token crosses. This keeps each tokenizer input short, and since
chunks are mostly single words, a task can cache their ids and encode each distinct chunk only once.
"""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillstream.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    sliding_uint64,
    flatten_bytes,
    list_sums,
)
from tillstream.llm.batches import map_texts, text_or_empty

ENCODER_BATCH_BYTES = 4 << 20
LIBRARY_CALL_BYTES = 16 << 10
CHUNKS_REMEMBERED = 400_000

# Non-ASCII characters that tokenizers treat as whitespace. The last is SentencePiece's whitespace marker.
UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
    0x2581,
]
# A chunk may start at a space or newline after non-whitespace, or at a period or comma after an ASCII letter.
BLANKS, STOPS = b" \n", b".,"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, batch_bytes: int = ENCODER_BATCH_BYTES
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full text, without BOS/EOS tokens, truncation or padding.

    The file is read on the driver and shipped with the tasks: `.model` for sentencepiece, otherwise JSON for tokenizers.
    Null and empty texts have zero bytes and tokens. Each row is counted independently, regardless of id or length, so
    duplicates are preserved and empty input returns no rows.
    """
    n_tokens = map_texts(
        Encoder(tokenizer_file).count, "long", text_or_empty(), batch_bytes
    )
    return docs.withColumns(
        {"n_bytes": octet_length(text_or_empty()).cast("long"), "n_tokens": n_tokens}
    )


def _to_id_lists(token_ids: list[list[int]]) -> pa.ListArray:
    offsets = sizes_to_offsets(
        np.fromiter(map(len, token_ids), np.int64, len(token_ids))
    )
    return to_list_array(
        np.fromiter(chain.from_iterable(token_ids), np.uint32, offsets[-1]), offsets
    )


class _TokenizersBackend:
    def __init__(self, model_bytes: bytes):
        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def openings(self, chunks: list[str]) -> pa.ListArray:
        return _to_id_lists(
            [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    chunks, add_special_tokens=False
                )
            ]
        )

    def continuations(self, chunks: list[str]) -> pa.ListArray:
        return self.openings(chunks)


class _SentencePieceBackend:
    # Serialized protobuf `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model overrides that setting.
    _NO_LEADING_SPACE = b"\x1a\x02\x18\x00"

    def __init__(self, model_bytes: bytes):
        self._opening = SentencePieceProcessor(model_proto=model_bytes)
        self._continuing = SentencePieceProcessor(
            model_proto=model_bytes + self._NO_LEADING_SPACE
        )

    def openings(self, chunks: list[str]) -> pa.ListArray:
        return _to_id_lists(self._opening.encode(chunks, num_threads=1))

    def continuations(self, chunks: list[str]) -> pa.ListArray:
        return _to_id_lists(self._continuing.encode(chunks, num_threads=1))


class Encoder:
    """Encodes batches of texts into the same ids that the tokenizer library produces for each unsplit text.

    A delimiter is used only if splitting on it leaves the ids of a set of edge-case texts unchanged, so texts are not
    split for a tokenizer whose tokens span words.
    """

    def __init__(self, tokenizer_file: str):
        self._kind = (
            _SentencePieceBackend
            if tokenizer_file.endswith(".model")
            else _TokenizersBackend
        )
        self._definition = Path(tokenizer_file).read_bytes()
        self._forget()

    def count(self, texts: pa.Array) -> pa.Array:
        id_table, indices, offsets = self._look_up(texts, self.safe_marks)
        return pa.array(
            list_sums(id_table.value_lengths().to_numpy()[indices], offsets), pa.int64()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encode(texts, self.safe_marks)

    @cached_property
    def safe_marks(self) -> bytes:
        """The delimiters before which a text can be split without changing its token ids."""
        fragments = [
            "",
            "of",
            "the",
            "e",
            "g",
            "'s",
            "12",
            "é",
            "中",
            ".",
            ")",
            " ",
            "\n",
        ]

        def is_safe(delimiter: int) -> bool:
            probes = [
                f"in {left}{chr(delimiter)}{right}"
                for left, right in product(fragments, repeat=2)
            ]
            return self._encode(
                pa.array(probes), bytes([delimiter])
            ) == self._library.openings(probes)

        return bytes(filter(is_safe, BLANKS + STOPS))

    @cached_property
    def _library(self) -> _TokenizersBackend | _SentencePieceBackend:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._kind(self._definition)

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.binary()), _to_id_lists([])

    def _encode(self, texts: pa.Array, delimiters: bytes) -> pa.ListArray:
        id_table, indices, offsets = self._look_up(texts, delimiters)
        ids_by_chunk = id_table.take(indices)
        return to_list_array(
            ids_by_chunk.values, ids_by_chunk.offsets.to_numpy()[offsets]
        )

    def _look_up(
        self, texts: pa.Array, delimiters: bytes
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return a lookup table of token id lists, each chunk's index into it, and each text's chunk offsets."""
        if (
            len(self._known) > CHUNKS_REMEMBERED
            or self._known.nbytes > 32 * CHUNKS_REMEMBERED
        ):
            self._forget()
        chunks, offsets = _cut(texts, delimiters)
        is_continuation = np.ones(len(chunks), bool)
        is_continuation[offsets[:-1]] = False
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays(
            [self._known, chunks.filter(is_continuation)]
        ).dictionary_encode()
        new_ids = map(
            self._library.continuations,
            _batch_chunks(dict_encoded.dictionary[n_cached:]),
        )
        self._known, self._known_ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._known_ids, *new_ids]
        )
        first_chunk_ids = map(
            self._library.openings, _batch_chunks(chunks.take(offsets[:-1]))
        )
        indices = np.empty(len(chunks), np.int32)
        indices[is_continuation] = dict_encoded.indices.to_numpy()[n_cached:]
        indices[offsets[:-1]] = len(self._known) + np.arange(len(texts))
        return pa.concat_arrays([self._known_ids, *first_chunk_ids]), indices, offsets


def _batch_chunks(chunks: pa.Array) -> Iterator[list[str]]:
    """Yield the chunks in batches of about LIBRARY_CALL_BYTES."""
    byte_offsets = flatten_bytes(chunks)[1][:-1]
    batch_starts = np.flatnonzero(
        np.diff(byte_offsets // LIBRARY_CALL_BYTES, prepend=-1)
    )
    strings = chunks.cast(pa.string())
    for start, end in pairwise([*batch_starts, len(chunks)]):
        yield strings[start:end].to_numpy(zero_copy_only=False).tolist()


def _cut(texts: pa.Array, delimiters: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts and return the chunks and each text's chunk offsets. Every text has at least one, possibly empty, chunk."""
    data, offsets = flatten_bytes(texts)
    previous, current = data[:-1], data[1:]
    after_visible = previous > 0x20
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    is_split = np.zeros(len(data) + 1, bool)
    for delimiter in delimiters:
        is_split[1:-1] |= (current == delimiter) & (
            after_visible if delimiter in BLANKS else after_letter
        )
    is_split[offsets] = is_split[_find_unicode_space_ends(data)] = False
    split_points = np.flatnonzero(is_split)
    insert_indices = np.searchsorted(split_points, offsets)
    return to_binary_array(
        data, np.insert(split_points, insert_indices, offsets)
    ), insert_indices + np.arange(len(offsets))


def _find_unicode_space_ends(data: np.ndarray) -> np.ndarray:
    char_starts = np.flatnonzero(data >= 0xC2)
    byte_lengths = np.where(data[char_starts] < 0xE0, 2, 3)
    encoded_chars = sliding_uint64(data)[char_starts].view(np.int64) & (
        (1 << 8 * byte_lengths) - 1
    )
    encoded_spaces = [
        int.from_bytes(chr(code_point).encode(), "little")
        for code_point in UNICODE_SPACES
    ]
    return (char_starts + byte_lengths)[np.isin(encoded_chars, encoded_spaces)]
