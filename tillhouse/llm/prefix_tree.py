"""Batched set similarity search over a trie of sorted tokens.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed once for all of them. Probes
traverse the trie as a batch. A probe is pruned from a subtree as soon as either one has too few remaining tokens to
reach the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

# Maximum number of cells in the token-by-probe membership matrix.
_TABLE_CELLS = 1 << 22


@dataclass(frozen=True)
class TokenSet:
    """A set of ``size`` tokens. ``tokens`` holds their ranks in ascending order and may omit those in no other set."""

    size: int
    tokens: np.ndarray


@dataclass
class _Node:
    """A non-branching run of tokens, with pruning bounds for all sets in its subtree."""

    label: np.ndarray
    smallest_size: int
    longest_path: int
    last_set: int
    children: dict[int, _Node] = field(default_factory=dict)
    ending_here: list[int] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie of token sets, identified by index."""

    def __init__(self, sets: Sequence[TokenSet], numbers: Sequence[int]):
        """Insert the ``sets`` at the indices in ``numbers``. Any set, inserted or not, can later be used as a probe."""
        self._sets = sets
        self._root = _Node(np.empty(0, np.int64), 0, 0, 0)
        for set_index in sorted(numbers):
            self._insert(set_index)

    def _insert(self, set_index: int) -> None:
        size = self._sets[set_index].size
        tokens = self._sets[set_index].tokens
        node, suffix = self._root, tokens
        while len(suffix):
            parent = node
            node = node.children.setdefault(
                suffix[0], _Node(suffix, size, len(tokens), set_index)
            )
            prefix_length = _common_prefix_length(node.label, suffix)
            if prefix_length < len(node.label):
                split_node = _Node(
                    node.label[:prefix_length],
                    node.smallest_size,
                    node.longest_path,
                    set_index,
                )
                split_node.children[node.label[prefix_length]], node.label = (
                    node,
                    node.label[prefix_length:],
                )
                node = parent.children[suffix[0]] = split_node
            node.smallest_size, node.longest_path = min(node.smallest_size, size), max(
                node.longest_path, len(tokens)
            )
            node.last_set, suffix = set_index, suffix[prefix_length:]
        node.ending_here.append(set_index)

    def similar(
        self, probes: np.ndarray, threshold_pct: int, first_token_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set indices, each with the lower-indexed probes of Jaccard similarity >= ``threshold_pct``.

        ``first_token_mask`` has one flag per token. Pairs whose first common token isn't flagged are left to another
        search.
        """
        batch_size = max(_TABLE_CELLS // len(first_token_mask), 1)
        for start in range(0, len(probes), batch_size):
            yield from self._descend(
                probes[start : start + batch_size], threshold_pct, first_token_mask
            )

    def _descend(
        self, probes: np.ndarray, threshold_pct: int, first_token_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        probe_sizes = np.array([self._sets[probe].size for probe in probes])
        membership = np.zeros((len(first_token_mask), len(probes)), bool)
        for column, probe in enumerate(probes):
            membership[self._sets[probe].tokens, column] = True
        cumulative_counts = membership.cumsum(axis=0, dtype=np.int32)

        def meets_threshold(
            overlaps: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return (100 + threshold_pct) * overlaps >= threshold_pct * (
                probe_sizes[active] + size
            )

        initial_active = np.arange(len(probes))
        initial_overlaps = np.zeros(len(probes), np.int64)
        stack = [
            (child, 0, initial_active, initial_overlaps)
            for child in self._root.children.values()
        ]
        while stack:
            node, depth, active, overlaps = stack.pop()
            matches, depth = membership[node.label][:, active], depth + len(node.label)
            match_counts = matches.sum(axis=0)
            first_token_allowed = (
                (overlaps > 0)
                | (match_counts == 0)
                | first_token_mask[node.label[matches.argmax(axis=0)]]
            )
            overlaps = overlaps + match_counts
            remaining = np.minimum(
                cumulative_counts[-1, active]
                - cumulative_counts[node.label[-1], active],
                node.longest_path - depth,
            )
            can_meet_threshold = meets_threshold(
                overlaps + remaining, active, node.smallest_size
            )
            keep = (
                can_meet_threshold
                & first_token_allowed
                & (probes[active] < node.last_set)
            )
            active, overlaps = active[keep], overlaps[keep]
            if len(active):
                stack.extend(
                    (child, depth, active, overlaps) for child in node.children.values()
                )
                for set_index in node.ending_here:
                    similar_probes = probes[
                        active[
                            meets_threshold(
                                overlaps, active, self._sets[set_index].size
                            )
                        ]
                    ]
                    yield set_index, similar_probes[similar_probes < set_index]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
