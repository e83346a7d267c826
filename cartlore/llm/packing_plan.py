"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), computed on a length histogram.

The plan lists how many sequences hold each combination of chunk lengths. It operates on runs of sequences with
the same layout, so its size and cost depend on the sequence capacity rather than the number of chunks.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The LP solver stops once it is provably within the optimality gap, or when it reaches the round limit.
_OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ROUNDS = 400
_EPSILON = 1e-6


class SequenceRun(NamedTuple):
    """A run of sequences with the same chunk layout, given as ``(length, copies)`` pairs."""

    sequences: int
    contents: tuple[tuple[int, int], ...] = ()

    @property
    def used(self) -> int:
        return sum(length * copies for length, copies in self.contents)

    def extended(self, sequences: int, length: int, copies: int = 1) -> SequenceRun:
        """Return a run of the given size with ``copies`` chunks of ``length`` appended to this layout."""
        return SequenceRun(sequences, (*self.contents, (length, copies)))


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, groups: int, small_length: int
) -> list[SequenceRun]:
    """Build a packing plan from a histogram of chunk lengths, approximately minimising the sequence count.

    Chunks longer than ``small_length`` are sorted, split into equal-count groups, and rounded up to their
    group's maximum length. A linear programme (LP) chooses how often to use each configuration of these sizes.
    Actual lengths then replace the rounded sizes, and the remaining chunks are packed with best-fit decreasing.
    """
    large = {
        length: count
        for length, count in histogram.items()
        if small_length < length < capacity
    }
    queues = _build_linear_groups(large, groups)
    demand = {size: sum(count for _, count in queue) for size, queue in queues.items()}
    runs = [
        run
        for sizes, uses in _solve_configuration_lp(demand, capacity)
        for run in _assign_actual_lengths(sizes, uses, queues)
    ]
    remaining = Counter(
        {length: count for length, count in histogram.items() if length not in large}
    )
    for queue in queues.values():
        for length, count in queue:
            remaining[length] += count
    return _pack_best_fit_decreasing(runs, remaining, capacity)


def _build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to a queue of its chunks' ``(length, count)`` pairs, longest first."""
    per_group = -(-sum(histogram.values()) // groups)
    pending = deque(sorted(histogram.items(), reverse=True))
    queues = defaultdict(deque)
    while pending:
        queues[pending[0][0]].extend(_pop_chunks(pending, per_group))
    return queues


def _pop_chunks(queue: deque[tuple[int, int]], limit: int) -> Iterator[tuple[int, int]]:
    """Pop up to ``limit`` chunks from the front of the queue, yielding ``(length, count)`` pairs."""
    while limit and queue:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
            count = limit
        limit -= count
        yield length, count


def _solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return configurations (lists of sizes that fit in a sequence) and their usage counts, rounded down.

    Minimises the number of sequences using simplex with column generation (Gilmore and Gomory, 1961). A knapsack
    subproblem finds the best configurations at the current dual prices, which avoids enumerating them all.
    """
    if not demand:
        return []
    sizes = np.array(list(demand))
    counts = np.array(list(demand.values()), float)
    # Perturb the demand, since equal counts would make most pivots degenerate.
    perturbed = (
        counts
        / counts.max()
        * np.random.default_rng(0).uniform(1, 1 + 1e-6, len(counts))
    )
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    for _ in range(_MAX_PRICING_ROUNDS):
        prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        cost = prices @ perturbed
        if cost <= (1 + _OPTIMALITY_GAP) * max(
            cost / _single_threaded_matvec(candidates, prices).max(),
            sizes @ perturbed / capacity,
        ):
            break
        for _ in range(len(sizes)):
            values = _single_threaded_matvec(candidates, inverse.sum(axis=0))
            if values.max() <= 1 + _OPTIMALITY_GAP:
                break
            _pivot(basis, inverse, candidates[values.argmax()], perturbed)
    uses = np.floor(_single_threaded_matvec(inverse, counts) + _EPSILON)
    return [
        (np.repeat(sizes, copies).tolist(), int(count))
        for copies, count in zip(basis.T, uses)
        if count > 0
    ]


def _single_threaded_matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Multiply a matrix by a vector on one thread, since BLAS thread contention dominates on a busy machine."""
    return np.einsum("ij,j->i", matrix, vector)


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value configuration that contains it, as a row of counts per size."""
    value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for index in np.flatnonzero(prices > 0):
        size = sizes[index]
        for start in range(size, capacity + 1, size):
            block = slice(start, min(start + size, capacity + 1))
            candidate_value = (
                value[block.start - size : block.stop - size] + prices[index]
            )
            last_added[block][candidate_value > value[block]] = index
            np.maximum(value[block], candidate_value, out=value[block])
    copies = np.eye(len(sizes))
    free = capacity - sizes
    while len(active := np.flatnonzero(last_added[free] >= 0)):
        added = last_added[free[active]]
        copies[active, added] += 1
        free[active] -= sizes[added]
    return copies


def _pivot(
    basis: np.ndarray, inverse: np.ndarray, entering: np.ndarray, demand: np.ndarray
) -> None:
    """Pivot a configuration into the basis in place, choosing the leaving column by the minimum ratio test."""
    direction = _single_threaded_matvec(inverse, entering)
    uses = _single_threaded_matvec(inverse, demand)
    eligible = np.flatnonzero(direction > _EPSILON)
    leaving = eligible[(uses[eligible] / direction[eligible]).argmin()]
    row = inverse[leaving] / direction[leaving]
    inverse -= np.outer(direction, row)
    inverse[leaving] = row
    basis[:, leaving] = entering


def _assign_actual_lengths(
    sizes: list[int], uses: int, queues: Mapping[int, deque[tuple[int, int]]]
) -> list[SequenceRun]:
    """Fill each slot of a configuration with actual lengths, splitting a run whenever a length is exhausted."""
    runs = [SequenceRun(uses)]
    for size in sizes:
        next_runs = []
        for run in runs:
            parts = [
                run.extended(count, length)
                for length, count in _pop_chunks(queues[size], run.sequences)
            ]
            next_runs += [
                *parts,
                SequenceRun(
                    run.sequences - sum(part.sequences for part in parts), run.contents
                ),
            ]
        runs = [run for run in next_runs if run.sequences]
    return [run for run in runs if run.contents]


def _pack_best_fit_decreasing(
    runs: list[SequenceRun], histogram: Mapping[int, int], capacity: int
) -> list[SequenceRun]:
    """Pack each chunk, longest first, into the fullest sequence it fits in, opening a new sequence if needed."""
    runs_by_free_space: list[list[SequenceRun]] = [[] for _ in range(capacity + 1)]
    for run in runs:
        runs_by_free_space[capacity - run.used].append(run)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free = next(
                (free for free in range(length, capacity) if runs_by_free_space[free]),
                capacity,
            )
            run = (
                runs_by_free_space[free].pop()
                if free < capacity
                else SequenceRun(count)
            )
            copies = min(free // length, count)
            n_sequences = min(run.sequences, count // copies)
            runs_by_free_space[free - copies * length].append(
                run.extended(n_sequences, length, copies)
            )
            if run.contents and n_sequences < run.sequences:
                runs_by_free_space[free].append(
                    SequenceRun(run.sequences - n_sequences, run.contents)
                )
            count -= n_sequences * copies
    return [run for bucket in runs_by_free_space for run in bucket]
