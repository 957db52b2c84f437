"""Build a bin packing plan from a length histogram using linear grouping.

See Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear time"
(1981). Sequences with the same layout are handled as one run, so the plan's size and cost depend only
on the capacity, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_MAX_PRICING_ROUNDS = 200
_REMAINING_CAPACITY_KEY = attrgetter("room")

# A group's unassigned pieces as (length, count) pairs, longest first.
Group = deque[tuple[int, int]]


class Run(NamedTuple):
    """`count` sequences with the same `layout`, each holding `copies` pieces per `(length, copies)` entry."""

    count: int
    room: int
    layout: tuple[tuple[int, int], ...] = ()

    def adding(self, count: int, length: int, copies: int = 1) -> "Run":
        """Return a run of `count` sequences with `copies` pieces of `length` appended to this layout."""
        return Run(count, self.room - length * copies, (*self.layout, (length, copies)))


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Run]:
    """Return runs of sequences that together hold exactly `histogram[length]` pieces of each length."""
    large_pieces = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    unassigned = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_pieces
        }
    )
    runs = []
    if large_pieces:
        linear_groups = build_linear_groups(large_pieces, groups)
        sizes = np.array([group[0][0] for group in linear_groups])
        demand = np.array([sum(count for _, count in group) for group in linear_groups])
        for configuration, count in solve_configuration_lp(sizes, demand, capacity):
            runs += _fill_slots(
                Run(count, capacity),
                [linear_groups[group_idx] for group_idx in configuration],
            )
        for group in linear_groups:
            unassigned.update(dict(group))
    return pack_best_fit(runs, unassigned, capacity)


def build_linear_groups(histogram: Mapping[int, int], groups: int) -> list[Group]:
    """Split pieces, longest first, into groups of equal cardinality, merging groups that round up to the same size."""
    cardinality = -(-sum(histogram.values()) // groups)
    groups_by_size: dict[int, Counter] = {}
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                group, free_slots = (
                    groups_by_size.setdefault(length, Counter()),
                    cardinality,
                )
            num_assigned = min(count, free_slots)
            group[length] += num_assigned
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return [deque(group.items()) for group in groups_by_size.values()]


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each sequence configuration, as indexes into `sizes`, with its usage count rounded down.

    Solves the configuration LP by column generation. Every intermediate basis is feasible.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / basis.diagonal())
    solution = basis_inv @ (demand / demand.sum())
    for _ in range(_MAX_PRICING_ROUNDS):
        dual_prices = basis_inv.sum(axis=0)
        columns = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        column_values = columns @ dual_prices
        if column_values.max() <= 1 + 1e-6:
            break
        for entering in columns[np.argsort(-column_values, kind="stable")]:
            nonzero_idx = entering.nonzero()[0]
            direction = basis_inv[:, nonzero_idx] @ entering[nonzero_idx]
            if direction.sum() <= 1 + 1e-6:
                continue
            candidate_rows = np.flatnonzero(direction > 1e-6)
            leaving = candidate_rows[
                np.argmin(
                    (solution[candidate_rows] + _TOLERANCE**2)
                    / direction[candidate_rows]
                )
            ]
            step = solution[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            solution = np.maximum(solution - step * direction, 0)
            changed_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE)
            basis_inv[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
            basis[leaving], basis_inv[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )
    for column, count in zip(
        basis, (solution * demand.sum() + 1e-6).astype(np.int64).tolist()
    ):
        if count:
            yield np.arange(len(sizes)).repeat(column), count


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, using a single knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(dual_prices > _TOLERANCE):
        size = sizes[item]
        for _ in range(capacity // size):
            candidate_value = best_value[:-size] + dual_prices[item]
            is_better = candidate_value > best_value[size:] + _TOLERANCE
            best_value[size:][is_better], last_item[size:][is_better] = (
                candidate_value[is_better],
                item,
            )
    columns = np.eye(len(sizes), dtype=np.int64)
    remaining_capacity = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[remaining_capacity] >= 0)):
        added_items = last_item[remaining_capacity[unfilled]]
        columns[unfilled, added_items] += 1
        remaining_capacity[unfilled] -= sizes[added_items]
    return columns


def _fill_slots(run: Run, slot_groups: list[Group]) -> list[Run]:
    """Assign actual pieces to the rounded-up slots, splitting the run whenever a group moves to its next length."""
    runs = [run]
    for group in slot_groups:
        next_runs = []
        for run in runs:
            remaining = run.count
            while remaining and group:
                length, count = group.popleft()
                if count > remaining:
                    group.appendleft((length, count - remaining))
                next_runs.append(run.adding(min(count, remaining), length))
                remaining -= next_runs[-1].count
            if remaining:
                next_runs.append(run._replace(count=remaining))
        runs = next_runs
    return [run for run in runs if run.layout]


def pack_best_fit(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Pack by best-fit decreasing: put each piece, longest first, in the fullest sequence it fits, or in a new one."""
    runs = sorted(runs, key=_REMAINING_CAPACITY_KEY)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            run_idx = bisect_left(runs, length, key=_REMAINING_CAPACITY_KEY)
            run = runs.pop(run_idx) if run_idx < len(runs) else Run(count, capacity)
            copies = min(run.room // length, count)
            num_sequences = min(run.count, count // copies)
            insort(
                runs,
                run.adding(num_sequences, length, copies),
                key=_REMAINING_CAPACITY_KEY,
            )
            if run.layout and num_sequences < run.count:
                insort(
                    runs,
                    run._replace(count=run.count - num_sequences),
                    key=_REMAINING_CAPACITY_KEY,
                )
            count -= num_sequences * copies
    return runs
