"""An FM-index over one shard of word ids (Ferragina and Manzini, 2000), with vectorized multi-phrase search."""

import numpy as np

from tillstream.llm.arrays import sizes_to_offsets, concat_ranges, run_starts

SUFFIX_SAMPLE_INTERVAL = 8


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be the only 0.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 1)
    prefix_len = 63 // bits
    padded = np.concatenate([symbols, np.zeros(prefix_len, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = (keys << bits) | padded[offset : offset + size]
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[order]
        is_run_start = run_starts(keys[order])
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree stored level by level (Claude and Navarro, "The Wavelet Matrix", 2012).

    Levels partition by the least significant bit first, so the symbols are sorted after the last level. Tracing a
    position down therefore gives the number of smaller symbols plus the symbol's rank: the FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [np.compress(~is_set, symbols), np.compress(is_set, symbols)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. `symbols` defaults to those at `positions`."""
        for bit, level in enumerate(self._levels):
            is_set = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ones_before = level.rank(positions)
            positions = np.where(
                is_set, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of positive symbols, with suffixes sampled every SUFFIX_SAMPLE_INTERVAL positions."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = np.compress(is_sampled, suffix_array)

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and position of every match. Phrase i is `lengths[i]` symbols from `starts[i]`.

        A negative symbol represents a word that is not in the shard's vocabulary.
        """
        rows = np.tile([[0], [self._size]], len(starts))
        active, matched_len = np.arange(len(starts)), 0
        while len(active):
            matched_len += 1
            symbol = symbols[starts[active] + lengths[active] - matched_len]
            rows[:, active[symbol < 0]] = 0
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            low, high = rows[:, active] = self._preceding.sorted_rank(
                rows[:, active], symbol
            )
            active = active[(low < high) & (lengths[active] > matched_len)]
        counts = rows[1] - rows[0]
        return np.repeat(np.arange(len(starts)), counts), self._locate(
            concat_ranges(rows[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve each row to its text position by applying the LF mapping until a sampled position is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
