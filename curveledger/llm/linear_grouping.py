"""Build a sequence packing plan from a length histogram using linear grouping.

Follows Fernandez de la Vega and Lueker, "Bin Packing Can Be Solved within 1 + e in Linear Time", 1981:

1. Sort the large pieces by length, split them into equal-sized groups and round each up to its group's maximum.
2. Solve the configuration LP for this small set of rounded sizes.
3. Replace the rounded sizes with the actual lengths, which frees some capacity.
4. Use best-fit decreasing to place the pieces left over from rounding the LP solution, followed by the small pieces.

Sequences with the same layout are run-length encoded, so a plan for a trillion pieces is no larger than one for a
million.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from curveledger.llm.configurations import solve_configuration_lp

DEFAULT_NUM_GROUPS = 512

# Pieces no longer than this fraction of the capacity are treated as small.
SMALL_PIECE_FRACTION = 1 / 3


class Placement(NamedTuple):
    """An assignment of same-length pieces, from ``first_rank`` on, to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    first_offset: int


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = DEFAULT_NUM_GROUPS,
    small_share: float = SMALL_PIECE_FRACTION,
) -> list[Placement]:
    """Assign every piece in ``histogram`` (length to count) to a sequence. Sequence IDs are contiguous from 0."""
    plan = _Plan(capacity)
    large_histogram = {
        length: count
        for length, count in histogram.items()
        if length > capacity * small_share
    }
    if large_histogram:
        queues_by_size = round_up_in_groups(large_histogram, groups)
        sizes = np.array(list(queues_by_size))
        demands = np.array(
            [sum(count for _, count in queue) for queue in queues_by_size.values()]
        )
        for configuration, num_sequences in zip(
            *solve_configuration_lp(sizes, demands, capacity)
        ):
            slots = [
                (queues_by_size[size], int(num_slots))
                for size, num_slots in zip(sizes, configuration)
                if num_slots
            ]
            _fill_configuration_slots(plan, slots, round(num_sequences))
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length, histogram[length] - plan.placed[length])
    return plan.placements


def round_up_in_groups(histogram: Mapping[int, int], groups: int) -> dict[int, deque]:
    """Map each rounded-up size to a queue of its original ``(length, count)`` pairs, longest first."""
    pieces_per_group = -(-sum(histogram.values()) // groups)
    queues_by_size = defaultdict(deque)
    rounded_size = 0
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size = length
                free_slots = pieces_per_group
            num_assigned = min(count, free_slots)
            queues_by_size[rounded_size].append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return dict(queues_by_size)


def _fill_configuration_slots(
    plan: "_Plan", slots: list[tuple[deque, int]], num_sequences: int
) -> None:
    """Fill one configuration's sequences with actual lengths. A run ends when one of its lengths is exhausted."""
    while num_sequences and any(queue for queue, _ in slots):
        run_length = max(
            min(
                num_sequences,
                *(queue[0][1] // num_slots for queue, num_slots in slots if queue)
            ),
            1,
        )
        piece_counts = Counter()
        for queue, num_slots in slots:
            while num_slots and queue:
                length, count = queue.popleft()
                num_assigned = min(num_slots, count)
                piece_counts[length] += num_assigned
                num_slots -= num_assigned
                if count > num_assigned * run_length:
                    queue.appendleft((length, count - num_assigned * run_length))
        plan.open(run_length, piece_counts)
        num_sequences -= run_length


class _Plan:
    """Packing state: the placements so far and a sorted list of ``(free_space, first_sequence, run_length)`` runs."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self.placed = Counter()
        self._capacity = capacity
        self._runs: list[tuple[int, int, int]] = []
        self._sequences = 0

    def open(self, run_length: int, piece_counts: Mapping[int, int]) -> None:
        """Open ``run_length`` new sequences, each holding the pieces in ``piece_counts`` (length to count)."""
        self._fill(self._capacity, self._sequences, run_length, piece_counts)
        self._sequences += run_length

    def best_fit(self, length: int, num_pieces: int) -> None:
        """Place each piece in the fullest sequence that can hold it, opening a new sequence if none can."""
        while num_pieces:
            best_fit_idx = bisect_left(self._runs, (length,))
            if best_fit_idx == len(self._runs):
                per_sequence = min(self._capacity // length, num_pieces)
                num_filled = num_pieces // per_sequence
                self.open(num_filled, {length: per_sequence})
            else:
                free_space, first_sequence, run_length = self._runs.pop(best_fit_idx)
                per_sequence = min(free_space // length, num_pieces)
                num_filled = min(num_pieces // per_sequence, run_length)
                self._fill(
                    free_space, first_sequence, num_filled, {length: per_sequence}
                )
                if num_filled < run_length:
                    insort(
                        self._runs,
                        (
                            free_space,
                            first_sequence + num_filled,
                            run_length - num_filled,
                        ),
                    )
            num_pieces -= num_filled * per_sequence

    def _fill(
        self,
        free_space: int,
        first_sequence: int,
        run_length: int,
        piece_counts: Mapping[int, int],
    ) -> None:
        for length, count in piece_counts.items():
            offset = self._capacity - free_space
            self.placements.append(
                Placement(
                    length,
                    self.placed[length],
                    run_length * count,
                    first_sequence,
                    count,
                    offset,
                )
            )
            self.placed[length] += run_length * count
            free_space -= length * count
        if free_space:
            insort(self._runs, (free_space, first_sequence, run_length))
