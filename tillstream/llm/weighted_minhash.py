"""Weighted Jaccard similarity and its estimation by improved consistent weighted sampling (Ioffe, 2010)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillstream.llm.arrays import mix64

ELEMENTS_PER_BLOCK = 256


@dataclass(frozen=True)
class WeightedMinHashSampler:
    """Builds signatures of `bands * rows` samples, each colliding with probability equal to the vectors' similarity.

    With the defaults, a pair shares an LSH band with probability 0.9993 at similarity 0.8, and 0.02 at 0.3.
    """

    bands: int = 24
    rows: int = 6

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Multipliers for five multiply-shift hash functions per sample."""
        return (
            mix64(np.arange(1, 5 * self.bands * self.rows + 1, dtype=np.uint64)) | 1
        ).reshape(5, -1, 1)

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: for each sample, a hash of the selected element and its quantised log weight.

        `elements` must already be hashed, and `weights` must be positive.
        """
        sample_idx = np.arange(self.bands * self.rows)
        min_log_a = np.full(len(sample_idx), np.inf)
        signature = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(elements), ELEMENTS_PER_BLOCK):
            block = elements[start : start + ELEMENTS_PER_BLOCK].view(np.uint64)
            log_weights = np.log(
                weights[start : start + ELEMENTS_PER_BLOCK], dtype=np.float32
            )
            uniform = [
                ((multiplier * block >> 41).astype(np.float32) + 0.5) * 2.0**-23
                for multiplier in self._multipliers
            ]
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            t = np.floor(log_weights / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            min_idx = log_a.argmin(axis=1)
            block_signature = mix64(block[min_idx]) + t[sample_idx, min_idx].astype(
                np.int64
            ).view(np.uint64)
            signature = np.where(
                log_a[sample_idx, min_idx] < min_log_a, block_signature, signature
            )
            min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
        return signature

    def band_keys(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        salted_hashes = mix64(
            self.samples(elements, weights) ^ self._multipliers[0, :, 0]
        )
        return salted_hashes.reshape(self.bands, self.rows).sum(axis=1).view(np.int64)


def compute_weighted_intersection(
    elements: np.ndarray,
    weights: np.ndarray,
    other_elements: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the minimum weight of each element shared by two sorted, non-empty sparse vectors."""
    indices = np.searchsorted(other_elements, elements).clip(
        max=len(other_elements) - 1
    )
    return float(
        np.minimum(weights, other_weights[indices])
        @ (other_elements[indices] == elements)
    )
