"""Bin packing for one bounded group of lengths: best-fit decreasing, followed by a swap-based local search.

Items of equal length are interchangeable, so a bin is represented as a list of lengths until the final assignment.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import chain, combinations

import numpy as np

from tillstream.llm.arrays import sizes_to_offsets, parent_indices

Bin = list[int]
Bundle = tuple[int, ...]


def assign_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and its offset within that bin. Lengths must be from 1 to `capacity`."""
    bins = improve_packing(best_fit_decreasing(lengths.tolist(), capacity), capacity)
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_offsets = sizes_to_offsets(np.fromiter(map(len, bins), np.int64))
    slot_bins = parent_indices(bin_offsets)
    slot_starts = sizes_to_offsets(slot_lengths)
    item_slots = np.empty(len(lengths), np.int64)
    item_slots[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    return (
        slot_bins[item_slots],
        slot_starts[item_slots] - slot_starts[bin_offsets[slot_bins[item_slots]]],
    )


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the fullest bin that has room for it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(open_bins, (length, 0))
        free_space, bin_idx = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Run a local search over the underfull bins until no exchange helps or the bin count reaches its lower bound.

    In each pass, every bin, fullest first, takes items from the bins not yet visited. An exchange moves one item, or
    swaps one for one or two for one. It must increase the sum of squared bin loads, which concentrates free space in
    fewer bins until some are empty, and also guarantees termination.
    """
    min_bins = -(-sum(map(sum, bins)) // capacity)
    changed = True
    while changed and len(bins) > min_bins:
        changed = False
        donors = _DonorIndex(
            sorted((items for items in bins if sum(items) < capacity), key=sum)
        )
        while donors.bins:
            receiver = donors.bins.pop()
            while receiver and donors.exchange_with(receiver, capacity):
                changed = True
        bins = [items for items in bins if items]
    return bins


def _enumerate_bundles(items: Bin) -> list[Bundle]:
    """Return all distinct combinations of one or two items."""
    lengths = sorted(set(items))
    equal_pairs = [(length, length) for length in lengths if items.count(length) > 1]
    return [*zip(lengths), *combinations(lengths, 2), *equal_pairs]


class _DonorIndex:
    """The bins not yet visited in a pass, with their bundles indexed by item count and total length.

    Entries made stale by an exchange are removed lazily on lookup.
    """

    def __init__(self, bins: list[Bin]):
        self.bins = bins
        self._offers: dict[tuple[int, int], list[tuple[int, Bundle]]] = defaultdict(
            list
        )
        self._totals_on_offer = {1: 0, 2: 0}
        for bin_idx in reversed(range(len(bins))):
            self._offer(bin_idx)

    def exchange_with(self, receiver: Bin, capacity: int) -> bool:
        """Apply the exchange that increases the receiver's load the most. Return whether one was found."""
        load = sum(receiver)
        best_gain, best_exchange = 0, None
        for outgoing in [(), *_enumerate_bundles(receiver)] if load < capacity else []:
            size = sum(outgoing)
            for n_items in (1, 2) if len(outgoing) == 1 else (1,):
                if candidate := self._largest(
                    n_items, size + best_gain, size + capacity - load, load - size
                ):
                    best_gain = sum(candidate[1]) - size
                    best_exchange = (*candidate, outgoing)
        if best_exchange is None:
            return False
        idx, incoming, outgoing = best_exchange
        for source, target, bundle in (self.bins[idx], receiver, incoming), (
            receiver,
            self.bins[idx],
            outgoing,
        ):
            for length in bundle:
                source.remove(length)
                target.append(length)
        self._offer(idx)
        return True

    def _offer(self, bin_idx: int) -> None:
        for bundle in _enumerate_bundles(self.bins[bin_idx]):
            self._offers[len(bundle), sum(bundle)].append((bin_idx, bundle))
            self._totals_on_offer[len(bundle)] |= 1 << sum(bundle)

    def _largest(
        self, n_items: int, lower: int, upper: int, load: int
    ) -> tuple[int, Bundle] | None:
        """Find the largest bundle whose total is in (`lower`, `upper`] and, added to `load`, exceeds its donor's load."""
        while (
            total := (self._totals_on_offer[n_items] & ((2 << upper) - 1)).bit_length()
            - 1
        ) > lower:
            candidates = self._offers[n_items, total]
            while candidates:
                bin_idx, bundle = candidates[-1]
                donor = self.bins[bin_idx] if bin_idx < len(self.bins) else []
                if load + total > sum(donor) and all(
                    donor.count(length) >= bundle.count(length) for length in bundle
                ):
                    return bin_idx, bundle
                candidates.pop()
            self._totals_on_offer[n_items] ^= 1 << total
        return None
