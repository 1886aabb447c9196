"""Prefix-tree similarity join between two collections of sets that share a global token order.

One collection is indexed in a path-compressed trie. The sets of the other (the probes) traverse it in
batches, so the overlap with a shared prefix is computed once per subtree. A probe is pruned as soon as it
could not reach the threshold even if the shorter remaining suffix, its own or the subtree's, matched fully.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
)

# Memory limit for the bitsets of one batch of probes.
BIT_SET_BYTES = 32 * 2**20


class OrderedSet(NamedTuple):
    """Token ids in ascending order, and the full set size, which also counts tokens unique to this set."""

    tokens: np.ndarray
    size: int


@dataclass
class Node:
    """A trie node with its incoming edge's tokens and its subtree's pruning bounds. A leaf's set index is ``member``."""

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    member: int
    children: list["Node"] = field(default_factory=list)


def build_tree(sets: Sequence[OrderedSet]) -> Node:
    """Build a trie from one or more sets and return its root. Duplicate sets get separate leaves."""
    order = sorted(
        range(len(sets)),
        key=lambda set_idx: sets[set_idx].tokens.astype(">u4").tobytes(),
    )
    paths = [sets[set_idx].tokens for set_idx in order]
    lengths = np.array([len(path) for path in paths])
    sizes = np.array([sets[set_idx].size for set_idx in order])
    prefix_lengths = np.array(
        [_common_prefix_length(left, right) for left, right in pairwise(paths)],
        np.int64,
    )

    roots: list[Node] = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, low, high, depth = stack.pop()
        split_depth = prefix_lengths[low : high - 1].min(initial=lengths[low])
        node = Node(
            paths[low][depth:split_depth],
            lengths[low:high].max() - split_depth,
            sizes[low:high].min(),
            order[low],
        )
        siblings.append(node)
        if high - low > 1:
            boundaries = (
                low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == split_depth)
            )
            stack.extend(
                (node.children, start, end, split_depth)
                for start, end in pairwise([low, *boundaries, high])
            )
    return roots[0]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _token_bitmasks(tokens: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (tokens & 63).astype(np.uint64)


class ProbeBitsets:
    """A batch of probe sets that traverse a trie together, stored as one bitset column per probe."""

    def __init__(self, sets: Sequence[OrderedSet], first_token_mask: np.ndarray):
        self.sizes = np.array([probe.size for probe in sets])
        self._may_open = first_token_mask
        self._bounds = lengths_to_offsets([len(probe.tokens) for probe in sets])
        tokens = np.concatenate([probe.tokens for probe in sets])
        probe_ids = offsets_to_segment_ids(self._bounds)
        self._keys = probe_ids * len(first_token_mask) + tokens
        self._bit_sets = np.zeros(
            (len(first_token_mask) // 64 + 1, len(sets)), np.uint64
        )
        np.add.at(
            self._bit_sets.reshape(-1),
            (tokens >> 6) * len(sets) + probe_ids,
            _token_bitmasks(tokens),
        )

    def walk(self, root: Node, threshold: Fraction) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set_index, probe_ids)`` for each set in the trie with probes that meet the threshold."""
        numerator, denominator = threshold.as_integer_ratio()
        stack = [
            (
                root,
                np.arange(len(self.sizes)),
                np.zeros(len(self.sizes), np.int64),
                np.diff(self._bounds),
            )
        ]
        while stack:
            node, probe_ids, overlap, remaining = stack.pop()
            if len(node.edge):
                probe_ids, overlap, remaining = self._follow(
                    node.edge, probe_ids, overlap
                )
            max_overlap = overlap + np.minimum(remaining, node.longest_rest)
            can_match = max_overlap * (numerator + denominator) >= numerator * (
                self.sizes[probe_ids] + node.smallest_size
            )
            if not can_match.any():
                continue
            state = probe_ids[can_match], overlap[can_match], remaining[can_match]
            stack.extend((child, *state) for child in node.children)
            if not node.children:
                yield node.member, state[0]

    def _follow(
        self, edge: np.ndarray, probe_ids: np.ndarray, overlap: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the probes allowed to traverse an edge, with their updated overlaps and remaining token counts."""
        starts = np.flatnonzero(is_run_start(edge >> 6))
        rows = edge[starts] >> 6
        common_bits = (
            self._bit_sets[rows[:, None], probe_ids]
            & np.add.reduceat(_token_bitmasks(edge), starts)[:, None]
        )
        edge_overlap = np.bitwise_count(common_bits).sum(axis=0, dtype=np.int64)

        newly_matched = np.flatnonzero((overlap == 0) & (edge_overlap > 0))
        first_row = (common_bits[:, newly_matched] != 0).argmax(axis=0)
        first_bits = common_bits[first_row, newly_matched]
        allowed = np.ones(len(probe_ids), bool)
        allowed[newly_matched] = self._may_open[
            64 * rows[first_row] + np.bitwise_count(~first_bits & (first_bits - 1))
        ]

        probe_ids = probe_ids[allowed]
        suffix_starts = np.searchsorted(
            self._keys, probe_ids * len(self._may_open) + edge[-1], side="right"
        )
        return (
            probe_ids,
            (overlap + edge_overlap)[allowed],
            self._bounds[probe_ids + 1] - suffix_starts,
        )


def tree_join(
    indexed_sets: Sequence[OrderedSet],
    probes: Sequence[OrderedSet],
    first_token_mask: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(set_index, probe_ids)`` for indexed sets and probes whose Jaccard similarity meets the threshold.

    A pair is emitted only if ``first_token_mask`` is true for its first common token. This avoids
    duplicates when several joins see the same pair.
    """
    root = build_tree(indexed_sets)
    batch_size = max(1, 8 * BIT_SET_BYTES // len(first_token_mask))
    for start in range(0, len(probes), batch_size):
        for set_idx, probe_ids in ProbeBitsets(
            probes[start : start + batch_size], first_token_mask
        ).walk(root, threshold):
            yield set_idx, start + probe_ids
