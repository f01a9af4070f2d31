"""A compressed trie of sorted token sets for batched Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

_MAX_EDGE_LENGTH = 256


@dataclass
class _Node:
    edge: np.ndarray
    ending_here: list[int]
    most_tokens_below: int
    least_size: int
    children: list = field(default_factory=list)


class PrefixTree:
    """A trie of sets in ascending token order, with non-branching paths compressed into edges.

    A set's size may exceed its listed token count, since tokens unique to it can be omitted.
    """

    def __init__(self, token_sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._sizes = sizes
        self._tokens, codes = np.unique(np.concatenate(token_sets), return_inverse=True)
        paths = np.split(codes, np.cumsum([len(tokens) for tokens in token_sets])[:-1])
        self._roots: list[_Node] = []
        stack = [(self._roots, range(len(paths)), 0)]
        while stack:
            siblings, set_ids, depth = stack.pop()
            branches = {}
            for set_id in set_ids:
                branches.setdefault(paths[set_id][depth], []).append(set_id)
            for branch in branches.values():
                lengths = [len(paths[set_id]) for set_id in branch]
                end = min(*lengths, depth + _MAX_EDGE_LENGTH)
                segments = np.array([paths[set_id][depth:end] for set_id in branch])
                end = (
                    depth
                    + np.append((segments == segments[0]).all(axis=0), False).argmin()
                )
                terminal_ids = [
                    set_id for set_id in branch if len(paths[set_id]) == end
                ]
                descendant_ids = [
                    set_id for set_id in branch if len(paths[set_id]) > end
                ]
                edge = paths[branch[0]][depth:end]
                siblings.append(
                    _Node(edge, terminal_ids, max(lengths) - end, sizes[branch].min())
                )
                stack.append((siblings[-1].children, descendant_ids, end))

    def similar(
        self, probes: Sequence[np.ndarray], probe_sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, probe indices)`` for matches at or above the Jaccard ``threshold``.

        Overlap with an edge is computed once for all sets in its subtree. A probe is pruned when
        the maximum possible overlap, bounded by the tokens remaining in the probe and in the
        subtree, cannot meet the threshold even for the subtree's smallest set.
        """

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return threshold.denominator * overlap >= threshold.numerator * (
                size_sum - overlap
            )

        probe_table = _ProbeTable(probes, self._tokens)
        stack = [(root, np.arange(len(probes)), 0) for root in self._roots]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + probe_table.hits(node.edge)[active]
            for set_id in node.ending_here:
                matches = active[
                    meets_threshold(overlap, probe_sizes[active] + self._sizes[set_id])
                ]
                if len(matches):
                    yield set_id, matches
            if node.children:
                max_remaining = np.minimum(
                    node.most_tokens_below, probe_table.after(node.edge[-1], active)
                )
                can_match = meets_threshold(
                    overlap + max_remaining, probe_sizes[active] + node.least_size
                )
                if can_match.any():
                    stack += [
                        (child, active[can_match], overlap[can_match])
                        for child in node.children
                    ]


class _ProbeTable:
    """A bitmap index of the tree's tokens in each probe, with one bit per (token, probe) pair."""

    def __init__(self, probes: Sequence[np.ndarray], tokens: np.ndarray):
        self._stride = len(tokens)
        self._bits = np.zeros((len(tokens), (len(probes) + 7) // 8), np.uint8)
        flat_indices = []
        for probe_id, probe in enumerate(probes):
            codes = np.searchsorted(tokens, probe).clip(max=len(tokens) - 1)
            codes = codes[tokens[codes] == probe]
            self._bits[codes, probe_id // 8] |= 0x80 >> probe_id % 8
            flat_indices.append(codes + probe_id * self._stride)
        self._places = np.concatenate(flat_indices)
        self._ends = np.cumsum([len(codes) for codes in flat_indices])

    def hits(self, codes: np.ndarray) -> np.ndarray:
        """Count how many of the given token codes each probe contains."""
        return (
            np.unpackbits(self._bits[codes], axis=1)
            .sum(axis=0, dtype=np.int16)
            .astype(np.int64)
        )

    def after(self, code: int, probe_ids: np.ndarray) -> np.ndarray:
        """Count the token codes greater than ``code`` in each of the given probes."""
        offsets = np.searchsorted(
            self._places, probe_ids * self._stride + code, side="right"
        )
        return self._ends[probe_ids] - offsets
