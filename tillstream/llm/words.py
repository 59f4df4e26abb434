"""Tokenize a batch of texts into words, lower-casing ASCII letters only."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    sliding_uint64,
    flatten_bytes,
    concat_ranges,
    mix64,
)

SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Split on ASCII whitespace, or on any non-alphanumeric ASCII character, respectively.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch. Word i is `data[starts[i]:ends[i]]`. Text t starts at word `bounds[t]`, byte `origins[t]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        padded, offsets = flatten_bytes(
            pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        )
        data = np.frombuffer(
            padded.tobytes().translate(translation_table) + b" ", np.uint8
        )
        in_word = data != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets), offsets + 1)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def spellings(self) -> pa.Array:
        return to_binary_array(
            np.compress(self.data != SPACE, self.data), sizes_to_offsets(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, computed by summing the hashes of its 8-byte blocks."""
        blocks = sliding_uint64(self.data)
        lengths = self.lengths

        def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.astype(np.uint64)
            word_bytes = blocks[positions] << (64 - 8 * np.minimum(remaining, 8))
            return mix64(word_bytes + remaining * np.uint64(0x9E3779B97F4A7C15))

        hashes = hash_block(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_word_idx), n_extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_block(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index and length of each sliding window of `size` words, and the per-text window offsets.

        A non-empty text with fewer than `size` words produces one shorter window.
        """
        window_counts = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        lengths = np.repeat(np.minimum(self.counts, size), window_counts)
        return (
            concat_ranges(self.bounds[:-1], window_counts),
            lengths,
            sizes_to_offsets(window_counts),
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return an unsigned 64-bit hash of each window, and the per-text window offsets."""
        window_starts, lengths, bounds = self.windows(size)
        hashes = np.concatenate([self.hashes(), np.zeros(size, np.uint64)])
        shingles = np.zeros(len(window_starts), np.uint64)
        for offset in range(size):
            shingles = shingles * np.uint64(0xD1342543DE82EF95) + hashes[offset:][
                window_starts
            ] * (lengths > offset)
        return mix64(shingles), bounds
