"""Sequence packing via bin packing with linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from a histogram of piece lengths and stores identical sequences as a single layout.
Its size and cost are therefore bounded by the sequence length, regardless of corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from marketbars.llm.configurations import optimise_configurations

GROUPS = 400
SMALL_SHARE = 1 / 4
SMALL_SHARES = (SMALL_SHARE, 1 / 3)


class LengthRun(NamedTuple):
    """A piece length and the number of pieces with that length."""

    length: int
    pieces: int


class SequenceLayout(NamedTuple):
    """The runs packed into a sequence and the number of sequences that share this layout."""

    runs: tuple[LengthRun, ...]
    sequences: int

    @property
    def tokens(self) -> int:
        return sum(run.length * run.pieces for run in self.runs)


def plan_sequences(
    length_counts: Mapping[int, int],
    capacity: int,
    num_groups: int = GROUPS,
    small_share: float = SMALL_SHARE,
) -> list[SequenceLayout]:
    """Return layouts with exactly one slot per piece, given the piece counts by length.

    1. Sort the large pieces (above ``small_share`` of the capacity) into ``num_groups`` equal-sized groups
       and round each length up to its group's maximum.
    2. Find the optimal configurations for the rounded lengths and round their usage counts down to integers.
    3. Replace the rounded lengths with the actual lengths.
    4. Pack the small pieces and any remaining large pieces using best-fit decreasing.

    Rounding up adds at most as many sequences as there are pieces in one group. Full-length pieces
    bypass planning.
    """
    full_layouts = (
        [SequenceLayout((LengthRun(capacity, 1),), length_counts[capacity])]
        if length_counts.get(capacity)
        else []
    )
    runs = [
        LengthRun(*run)
        for run in sorted(length_counts.items(), reverse=True)
        if run[0] < capacity and run[1]
    ]
    small_runs = [run for run in runs if run.length <= small_share * capacity]
    groups_by_length = group_lengths(
        deque(runs[: len(runs) - len(small_runs)]), num_groups
    )
    layouts = list(_pack_groups(groups_by_length, capacity)) if groups_by_length else []
    remaining_counts = Counter()
    for run in (
        *small_runs,
        *(run for group in groups_by_length.values() for run in group),
    ):
        remaining_counts[run.length] += run.pieces
    return full_layouts + _pack_best_fit_decreasing(layouts, remaining_counts, capacity)


def find_best_plan(
    length_counts: Mapping[int, int],
    capacity: int,
    num_groups: int = GROUPS,
    small_shares: Sequence[float] = SMALL_SHARES,
) -> list[SequenceLayout]:
    """Try each threshold in ``small_shares`` and return the first plan with the fewest sequences.

    Treating more pieces as large allows better configurations, but makes the groups coarser and leaves
    fewer pieces to fill the gaps. The best trade-off depends on the length distribution.
    """
    plans = (
        plan_sequences(length_counts, capacity, num_groups, small_share)
        for small_share in small_shares
    )
    return min(plans, key=lambda layouts: sum(layout.sequences for layout in layouts))


def group_lengths(
    descending_runs: deque[LengthRun], num_groups: int
) -> dict[int, deque[LengthRun]]:
    """Group pieces by rounded length, merging groups that round to the same length."""
    group_size = math.ceil(sum(run.pieces for run in descending_runs) / num_groups)
    groups_by_length = defaultdict(deque)
    while descending_runs:
        groups_by_length[descending_runs[0].length].extend(
            _pop_pieces(descending_runs, group_size)
        )
    return groups_by_length


def _pop_pieces(runs: deque[LengthRun], num_pieces: int) -> deque[LengthRun]:
    """Remove and return up to ``num_pieces`` pieces from the front of ``runs``."""
    popped = deque()
    while runs and num_pieces > 0:
        run = runs.popleft()
        if run.pieces > num_pieces:
            runs.appendleft(LengthRun(run.length, run.pieces - num_pieces))
        popped.append(LengthRun(run.length, min(run.pieces, num_pieces)))
        num_pieces -= run.pieces
    return popped


def _pack_groups(
    groups_by_length: dict[int, deque[LengthRun]], capacity: int
) -> Iterator[SequenceLayout]:
    """Fill the optimal configurations with actual pieces, removing them from their groups in place."""
    groups = list(groups_by_length.values())
    demands = np.array([sum(run.pieces for run in group) for group in groups])
    for configuration, usage_count in optimise_configurations(
        np.array(list(groups_by_length)), demands, capacity
    ):
        slots = [
            _pop_pieces(groups[group_idx], math.floor(usage_count + 1e-6))
            for group_idx in configuration
        ]
        while slots := [slot for slot in slots if slot]:
            num_sequences = min(slot[0].pieces for slot in slots)
            yield SequenceLayout(
                tuple(
                    LengthRun(_pop_pieces(slot, num_sequences)[0].length, 1)
                    for slot in slots
                ),
                num_sequences,
            )


def _pack_best_fit_decreasing(
    layouts: list[SequenceLayout], length_counts: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new one if none fits.

    That sequence remains the best fit for pieces of the same length until it runs out of space, so all
    sequences sharing a layout are filled in one step.
    """
    by_free_space = sorted((capacity - layout.tokens, layout) for layout in layouts)
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            idx = bisect_left(by_free_space, (length,))
            free_space, layout = (
                by_free_space.pop(idx)
                if idx < len(by_free_space)
                else (capacity, SequenceLayout((), remaining))
            )
            pieces_per_sequence = min(free_space // length, remaining)
            num_filled = min(layout.sequences, remaining // pieces_per_sequence)
            insort(
                by_free_space,
                (
                    free_space - pieces_per_sequence * length,
                    SequenceLayout(
                        (*layout.runs, LengthRun(length, pieces_per_sequence)),
                        num_filled,
                    ),
                ),
            )
            if layout.runs and num_filled < layout.sequences:
                insort(
                    by_free_space,
                    (
                        free_space,
                        SequenceLayout(layout.runs, layout.sequences - num_filled),
                    ),
                )
            remaining -= num_filled * pieces_per_sequence
    return [layout for _, layout in by_free_space]
