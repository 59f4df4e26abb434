"""Fuzzy matching of words against a lexicon's terms within a bounded edit distance.

This is the product of a Levenshtein automaton and the lexicon's trie (after Schulz and Mihov, 2002): a state is the set
of trie nodes reachable from the input so far, each with its edit distance. Transitions are computed lazily and cached
in a transition table, which is used to advance all the words of a batch in one vectorized step.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

SEPARATOR, FOREIGN_LETTER = 0, 1
DEAD, START = 0, 1
UNKNOWN = NO_TERM = -1
MAX_TABLE_CELLS = 1 << 23


@dataclass(eq=False)
class _Node:
    """A trie node. `budget` is the maximum edit distance allowed by any term with this prefix."""

    children: dict[int, "_Node"] = field(default_factory=dict)
    term: int = NO_TERM
    budget: int = 0


class LexiconAutomaton:
    """Matches words (runs of letters and digits) against terms, each with its own maximum edit distance."""

    def __init__(self, terms: Sequence[str], allowed_edits: Sequence[int]):
        alphabet = sorted(set(map(ord, "".join(terms))))
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        self._letters = np.where(
            np.strings.isalnum(characters), FOREIGN_LETTER, SEPARATOR
        ).astype(np.int32)
        self._letters[alphabet] = FOREIGN_LETTER + 1 + np.arange(len(alphabet))
        self._width = FOREIGN_LETTER + 1 + len(alphabet)
        self._allowed_edits = allowed_edits
        self._root = _Node(budget=max(allowed_edits, default=0))
        for term_idx, term in enumerate(terms):
            node = self._root
            for character in term:
                node = node.children.setdefault(
                    int(self._letters[ord(character)]), _Node()
                )
                node.budget = max(node.budget, allowed_edits[term_idx])
            node.term = term_idx
        self._forget()

    def match(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's start, end, closest term index (or NO_TERM) and edit distance. Ties go to the first term."""
        if self._next.size > MAX_TABLE_CELLS:
            self._forget()
        letters = self._letters[code_points]
        boundaries = np.flatnonzero(
            np.diff(letters != SEPARATOR, prepend=False, append=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        states = np.full(len(starts), START)
        active, positions = np.arange(len(starts)), starts
        while len(active):
            next_states = states[active] = self._advance(
                states[active], letters[positions]
            )
            still_active = np.flatnonzero(
                (next_states != DEAD) & (positions + 1 < ends[active])
            )
            active = active[still_active]
            positions = positions[still_active] + 1
        return starts, ends, self._accepted[states, 1], self._accepted[states, 0]

    def _forget(self) -> None:
        self._numbers: dict[frozenset[tuple[_Node, int]], int] = {}
        self._states: list[frozenset[tuple[_Node, int]]] = []
        self._next = np.full((1024, self._width), UNKNOWN, np.int32)
        self._accepted = np.zeros((1024, 2), np.int32)
        self._number_of([])
        self._number_of([(self._root, 0)])

    def _advance(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        cells = states * self._width + letters
        for cell in np.unique(cells[self._next.take(cells) == UNKNOWN]).tolist():
            state, letter = divmod(cell, self._width)
            successors = []
            for node, edits in self._states[state]:
                if letter in node.children:
                    successors.append((node.children[letter], edits))
                if edits < node.budget:
                    # Treat the letter as an insertion or a substitution.
                    successors += [
                        (target, edits + 1)
                        for target in (node, *node.children.values())
                    ]
            next_state = self._number_of(successors)
            self._next[state, letter] = next_state
        return self._next.take(cells)

    def _number_of(self, frontier: list[tuple[_Node, int]]) -> int:
        """Get or create the state id for these nodes and all nodes reachable from them by deletions."""
        min_edits: dict[_Node, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                if edits < node.budget:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._next):
                self._next = np.pad(
                    self._next, ((0, state_id), (0, 0)), constant_values=UNKNOWN
                )
                self._accepted = np.pad(self._accepted, ((0, state_id), (0, 0)))
            candidates = [
                (edits, node.term) for node, edits in state if node.term != NO_TERM
            ]
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= self._allowed_edits[term]
            ]
            self._accepted[state_id] = min(matches, default=(0, NO_TERM))
        return self._numbers[state]
