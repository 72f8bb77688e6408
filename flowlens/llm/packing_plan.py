"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

Pieces of equal length are interchangeable, so sequences with the same layout are handled together. Plan size and
planning time depend on the capacity rather than the corpus size, yet the plan covers all pieces globally. The
reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A count of ``sequences`` with identical ``contents``, as (length, count) pairs, and free capacity ``room``."""

    contents: tuple[tuple[int, int], ...]
    sequences: int
    room: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Pack ``counts[length]`` pieces of each length: dominant sets first, then the rest by best-fit decreasing."""
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must be between 1 and {capacity}")
    fixed_layouts, remaining = fix_dominant_sets(counts, capacity)
    return fixed_layouts + best_fit_decreasing(remaining, capacity)


def fix_dominant_sets(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Layout], dict[int, int]]:
    """Return layouts of up to three pieces that belong to some optimal packing, and the remaining counts.

    A set of pieces packed with a given piece is dominant if any alternative set can be partitioned so that each
    subset is no longer than a corresponding piece in it. Swapping the two sets then never exceeds the capacity.
    Consuming pieces only removes alternatives, so a dominant set is fixed as many times as it can be formed, which
    may make other sets dominant.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    layouts, changed = [], True
    while changed:
        changed = False
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[length]
                and (dominant := _find_dominant_lengths(remaining, length, capacity))
                is not None
            ):
                contents = Counter([length, *dominant])
                n_sequences = int(
                    min(
                        remaining[size] // n_pieces
                        for size, n_pieces in contents.items()
                    )
                )
                remaining[list(contents)] -= n_sequences * np.array(
                    list(contents.values())
                )
                layouts.append(
                    Layout(
                        tuple(contents.items()),
                        n_sequences,
                        capacity - length - sum(dominant),
                    )
                )
                changed = True
    return layouts, {
        length: int(remaining[length]) for length in np.flatnonzero(remaining).tolist()
    }


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new one if none fits."""
    by_free_space = attrgetter("room")
    layouts: list[Layout] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(layouts, length, key=by_free_space)
            target = (
                layouts.pop(best_idx)
                if best_idx < len(layouts)
                else Layout((), remaining, capacity)
            )
            # A sequence that receives a piece stays the best fit until no more pieces of this length fit.
            n_pieces = min(target.room // length, remaining)
            n_filled = min(target.sequences, remaining // n_pieces)
            updated = Layout(
                (*target.contents, (length, n_pieces)),
                n_filled,
                target.room - n_pieces * length,
            )
            insort(layouts, updated, key=by_free_space)
            if target.contents and n_filled < target.sequences:
                insort(
                    layouts,
                    target._replace(sequences=target.sequences - n_filled),
                    key=by_free_space,
                )
            remaining -= n_filled * n_pieces
    return layouts


def _find_dominant_lengths(
    remaining: np.ndarray, length: int, capacity: int
) -> list[int] | None:
    """Return up to two lengths that are provably optimal to pack with a piece of ``length``, or ``None``."""
    free_space = capacity - length
    lengths = np.arange(free_space + 1)
    # Pieces that fit, in ascending order. The checks below never need more than three of the same length.
    candidates = np.repeat(
        lengths, np.minimum(remaining[: free_space + 1] - (lengths == length), 3)
    )
    if not len(candidates):
        return []
    longest = int(candidates[-1])
    if (
        longest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [longest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two pieces fit. Pair each candidate with the longest preceding one that fits alongside it.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[pair_idx])[pair_idx >= 0].max() <= longest:
        return [longest]
    if pair_idx[-1] < 0:
        return None
    paired_length = int(candidates[pair_idx[-1]])
    alternatives = candidates[candidates > paired_length][:2]
    return (
        [longest, paired_length]
        if len(alternatives) < 2 or alternatives.sum() > free_space
        else None
    )
