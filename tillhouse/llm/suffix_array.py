"""Suffix array construction by grouping, based on Baier, "Linear-time Suffix Sorting: A New Approach" (2016).

The Lyndon prefix of a suffix extends to the next smaller suffix. The first phase sorts suffixes into groups with the
same Lyndon prefix, and the second sorts within each group. Neither phase recurses or renames symbols.

Both phases are sequential within a text, so the work is vectorized across many short texts: each step processes one
group, or one rank, of every text with the same few array operations.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
)


def build_suffix_arrays(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix arrays of concatenated texts, each made of positive symbols and terminated by a 0.

    The result has the same layout as ``symbols``: each text's range holds its positions, sorted by suffix.
    """
    ends = np.flatnonzero(symbols == 0) + 1
    starts = ends - np.diff(ends, prepend=0)
    group_ids, next_smaller = _group_by_lyndon_prefix(symbols, starts, ends)
    return _order_within_groups(symbols, starts, ends, group_ids, next_smaller)


class _SuffixGroups:
    """An ordered partition of the suffixes. Each group covers a range of ranks and uses the first as its id."""

    def __init__(self, first_symbols: np.ndarray):
        size = len(first_symbols)
        self.of, self._end, self.ending_at, self._listed_at, self._listed = np.zeros(
            (5, size + 1), np.int64
        )
        # Snapshot of each group's members at creation. There are at most as many moves as suffixes.
        self._lists = np.empty(2 * size, np.int64)
        self._used = 0
        order = np.argsort(first_symbols, kind="stable")
        run_offsets = run_starts(first_symbols[order])
        self._open(order, run_offsets, run_offsets)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffixes currently in the given groups, in text order within each group."""
        counts = self._listed[group_ids]
        initial_members = self._lists[concat_ranges(self._listed_at[group_ids], counts)]
        return initial_members[self.of[initial_members] == group_ids.repeat(counts)]

    def promote(self, suffixes: np.ndarray, weights: np.ndarray) -> None:
        """Move suffixes to new groups ranked directly above their old ones, one per weight in ascending order."""
        keys = self.of[suffixes] << 32 | weights
        order = keys.argsort(kind="stable")
        keys = keys[order]
        group_offsets = run_starts(keys >> 32)
        old_groups = keys[group_offsets] >> 32
        move_counts = run_lengths(group_offsets, len(keys))
        self._end[old_groups] = ends = self._end[old_groups] - move_counts
        non_empty = ends > old_groups
        self.ending_at[ends[non_empty]] = old_groups[non_empty]
        run_offsets = run_starts(keys)
        self._open(
            suffixes[order],
            run_offsets,
            (ends - group_offsets).repeat(move_counts)[run_offsets] + run_offsets,
        )

    def _open(
        self, suffixes: np.ndarray, run_offsets: np.ndarray, group_ids: np.ndarray
    ) -> None:
        counts = run_lengths(run_offsets, len(suffixes))
        self.of[suffixes] = group_ids.repeat(counts)
        self._end[group_ids] = ends = group_ids + counts
        self.ending_at[ends] = group_ids
        self._listed_at[group_ids], self._listed[group_ids] = (
            self._used + run_offsets,
            counts,
        )
        self._lists[self._used : self._used + len(suffixes)] = suffixes
        self._used += len(suffixes)


def _group_by_lyndon_prefix(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group id and the end position of its Lyndon prefix.

    Prefixes start as single symbols. Groups are processed in descending order from the greatest, whose prefixes are
    complete. Each member's prefix is appended to that of its previous smaller suffix, which is then promoted above
    the rest of its own group.
    """
    text_indices = np.arange(len(starts)).repeat(ends - starts)
    groups = _SuffixGroups(text_indices << 32 | symbols)
    prefix_end = np.arange(1, len(symbols) + 1)
    # Start of the longest prefix ending at each position. Once all greater groups are processed, this is the
    # position's previous smaller suffix, or else a member of the same group with the same previous smaller suffix.
    prefix_start = np.arange(-1, len(symbols))

    current_groups = groups.ending_at[ends]
    lowest_groups = starts
    while (active := current_groups > lowest_groups).any():
        current_groups = current_groups[active]
        lowest_groups = lowest_groups[active]
        members = groups.members(current_groups)
        predecessors = prefix_start[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = predecessors[1:] != members[:-1]
        run_offsets = is_run_start.nonzero()[0]
        repeat_counts = run_lengths(run_offsets, len(members))
        prev_smaller = predecessors[run_offsets]
        new_ends = prefix_end[members[run_offsets + repeat_counts - 1]]
        prefix_start[new_ends], prefix_end[prev_smaller] = prev_smaller, new_ends
        in_text = symbols[prev_smaller] != 0
        groups.promote(prev_smaller[in_text], repeat_counts[in_text])
        current_groups = groups.ending_at[current_groups]
    return groups.of, prefix_end


def _order_within_groups(
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    group_ids: np.ndarray,
    next_smaller: np.ndarray,
) -> np.ndarray:
    """Sort each group's members by the suffix that follows their common prefix, which always ranks lower."""
    pending = np.flatnonzero(symbols)
    pending = pending[np.argsort(next_smaller[pending], kind="stable")]
    counts = np.bincount(next_smaller[pending], minlength=len(symbols))
    offsets = lengths_to_offsets(counts)

    order = np.empty(len(symbols), np.int64)
    next_free_rank = np.arange(len(symbols))
    order[starts] = ends - 1
    rank = starts
    while len(rank):
        suffixes = order[rank]
        induced = pending[concat_ranges(offsets[suffixes], counts[suffixes])]
        # Prefixes that end at the same position differ in length, so the target groups are distinct.
        target_groups = group_ids[induced]
        target_ranks = next_free_rank[target_groups]
        order[target_ranks], next_free_rank[target_groups] = induced, target_ranks + 1
        active = rank + 1 < ends
        rank, ends = rank[active] + 1, ends[active]
    return order
