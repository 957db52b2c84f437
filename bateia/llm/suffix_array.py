"""Suffix array construction by grouping (GSACA), without recursion or alphabet renaming.

See Baier, "Linear-time suffix sorting: a new approach for suffix array construction" (2016). The first
phase groups suffixes by their longest Lyndon prefix, processing groups in descending order. The second
sorts within each group, starting from the smallest suffix. Both are sequential within one text, so the
work is vectorized across texts: each numpy call performs the same step for all of them.

Each text is prefixed with a root, a sentinel smaller than any byte, and is terminated by the next text's root.
"""

import numpy as np

from bateia.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    run_offsets,
)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts `data[offsets[i]:offsets[i + 1]]`."""
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[:-1], 0)
    roots = offsets + np.arange(len(offsets))
    groups = _LyndonGroups(symbols, roots)
    groups.refine()
    order = _order_groups(groups.group_of, groups.following, roots)
    return np.delete(order - offsets_to_row_ids(roots) - 1, roots[:-1])


class _LyndonGroups:
    """Suffixes grouped by a Lyndon prefix that grows as lexicographically larger groups are appended to it.

    A group's id is the start index of its range in the suffix array. Unprocessed positions form a
    linked list, in which `previous` points to the previous smaller suffix. Once a position is processed,
    `following` stays at the end of its Lyndon prefix. Member lists may hold stale entries for regrouped suffixes.
    """

    def __init__(self, symbols: np.ndarray, roots: np.ndarray):
        count = len(symbols)
        self.roots = roots
        self.previous = np.arange(-1, count)
        self.following = np.arange(1, count + 1)
        self.group_of, self.size, self.ending_at, self.list_start, self.list_length = (
            np.zeros((5, count), np.int64)
        )
        # Each move into a new group consumes a processed position, so this buffer never needs to grow.
        self.lists = np.empty(2 * count, np.int64)
        self.listed = 0
        keys = np.sort(
            (offsets_to_row_ids(roots) * 257 + symbols) * count + np.arange(count)
        )
        bounds = run_offsets(keys // count)
        self._create(bounds[:-1], np.diff(bounds), keys % count)

    def refine(self) -> None:
        """Process each text's groups in descending order."""
        upper_bounds = self.roots[1:] - 1
        lower_bounds = self.roots[:-1]
        while (active := upper_bounds > lower_bounds).any():
            groups = self.ending_at[upper_bounds[active]]
            lower_bounds = lower_bounds[active]
            self._regroup(*self._append_to_parents(groups))
            upper_bounds = groups - 1

    def _append_to_parents(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unlink the groups' members. Return their parents (previous smaller suffixes) and per-parent child counts."""
        lengths = self.list_length[groups]
        members = self.lists[concat_ranges(self.list_start[groups], lengths)]
        members = members[self.group_of[members] == groups.repeat(lengths)]
        predecessors = self.previous[members]
        is_boundary = np.ones(len(members) + 1, bool)
        np.not_equal(predecessors[1:], members[:-1], out=is_boundary[1:-1])
        run_bounds = is_boundary.nonzero()[0]
        parents = predecessors[run_bounds[:-1]]
        successors = self.following[members[run_bounds[1:] - 1]]
        self.following[parents], self.previous[successors] = successors, parents
        return parents, run_bounds[1:] - run_bounds[:-1]

    def _regroup(self, parents: np.ndarray, child_counts: np.ndarray) -> None:
        """Move parents to new groups at the end of their old group's range, ordered by ascending child count."""
        keys = self.group_of[parents] << 32 | child_counts
        order = keys.argsort(kind="stable")
        keys = keys[order]
        new_bounds = run_offsets(keys)
        old_groups = keys[new_bounds[:-1]] >> 32
        old_run_ends = keys.searchsorted(old_groups + 1 << 32)
        starts = old_groups + self.size[old_groups] - (old_run_ends - new_bounds[:-1])
        first_splits = run_offsets(old_groups)[:-1]
        old_groups, remaining = (
            old_groups[first_splits],
            starts[first_splits] - old_groups[first_splits],
        )
        self.size[old_groups] = remaining
        self.ending_at[old_groups + np.maximum(remaining - 1, 0)] = old_groups
        self._create(starts, new_bounds[1:] - new_bounds[:-1], parents[order])

    def _create(
        self, starts: np.ndarray, sizes: np.ndarray, members: np.ndarray
    ) -> None:
        self.group_of[members] = starts.repeat(sizes)
        self.size[starts] = self.list_length[starts] = sizes
        self.ending_at[starts + sizes - 1] = starts
        self.list_start[starts] = self.listed + sizes.cumsum() - sizes
        self.lists[self.listed : self.listed + len(members)] = members
        self.listed += len(members)


def _order_groups(
    group_of: np.ndarray, prefix_ends: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Induce the order within each group from the smaller suffixes that follow its shared Lyndon prefix."""
    count = len(group_of)
    positions = np.delete(np.arange(count), roots[:-1])
    ends = prefix_ends[positions]
    pending = np.sort(ends << 32 | positions) & 0xFFFFFFFF
    pending_counts = np.bincount(ends, minlength=count + 1)
    pending_offsets = lengths_to_offsets(pending_counts)
    pending_groups = group_of[pending]

    order = np.empty(count, np.int64)
    next_slot = np.arange(count)
    slots, limits = roots[:-1], roots[1:]
    order[slots] = limits
    while (active := slots < limits - 1).any():
        slots, limits = slots[active], limits[active]
        suffixes = order[slots]
        induced_indices = concat_ranges(
            pending_offsets[suffixes], pending_counts[suffixes]
        )
        groups = pending_groups[induced_indices]
        targets = next_slot[groups]
        order[targets], next_slot[groups] = pending[induced_indices], targets + 1
        slots = slots + 1
    return order
