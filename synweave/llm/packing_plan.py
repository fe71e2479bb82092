"""Build a sequence packing plan from a histogram of chunk lengths.

Lengths are rounded up into at most ``MAX_CLASSES`` size classes, and every pattern of up to three
classes that fills a sequence is enumerated. Non-negative least squares (NNLS) fits each pattern's
repeat count to the histogram (Krell et al. 2021, "Efficient sequence packing without
cross-contamination"). The counts are rounded, and remaining chunks use best-fit decreasing.

Planning time and plan size depend on the sequence capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_CLASSES = 512


class Layout(NamedTuple):
    """An arrangement of ``(length, copies)`` chunk runs shared by ``repeats`` sequences."""

    room: int
    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts with exactly one slot per chunk. ``histogram`` maps lengths to counts."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    unplaced = [histogram.get(length, 0) for length in range(capacity + 1)]
    layouts = _build_pattern_layouts(unplaced, capacity)
    return _pack_best_fit_decreasing(layouts, unplaced, capacity)


def enumerate_full_patterns(capacity: int) -> np.ndarray:
    """Return all combinations of three sizes that sum to ``capacity``; 0 marks an unused slot."""
    smallest, middle = np.triu_indices(capacity // 2 + 1)
    patterns = np.column_stack([capacity - smallest - middle, middle, smallest])
    return patterns[patterns[:, 0] >= middle]


def fit_repeats(
    patterns: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve weighted NNLS for the pattern repeats whose slot totals best match ``counts``.

    Uses the Lawson-Hanson active-set method. The solution has no more patterns than there are
    sizes, so rounding error is small. The inverse Gram matrix is updated incrementally as patterns
    enter and leave the active set.
    """
    slots = np.ascontiguousarray(patterns.T)
    targets = (weights * counts)[slots].sum(axis=0)
    tolerance = 1e-6 * targets.max()
    active = np.empty(0, int)
    repeats = np.empty(0)
    gram_inv = np.empty((0, 0))

    for _ in range(10 * len(counts)):
        fitted = np.bincount(
            slots[:, active].ravel(), np.tile(repeats, len(slots)), len(counts)
        )
        gains = (weights * (counts - fitted))[slots].sum(axis=0)
        gains[active] = 0
        entering = gains.argmax()
        column = weights * np.bincount(patterns[entering], minlength=len(counts))
        gram_column = column[slots[:, active]].sum(axis=0)
        direction = np.append(np.einsum("ij,j", gram_inv, gram_column), -1)
        schur_complement = (
            column[patterns[entering]].sum() - gram_column @ direction[:-1]
        )
        if gains[entering] <= tolerance or schur_complement < 1e-10:
            break
        gram_inv = np.pad(gram_inv, (0, 1))
        gram_inv += np.outer(direction, direction / schur_complement)
        active = np.append(active, entering)
        repeats = np.append(repeats, 0)

        while (
            is_negative := (
                unconstrained := np.einsum("ij,j", gram_inv, targets[active])
            )
            < 0
        ).any():
            step_sizes = repeats[is_negative] / (repeats - unconstrained)[is_negative]
            repeats += step_sizes.min() * (unconstrained - repeats)
            leaving = np.flatnonzero(is_negative)[step_sizes.argmin()]
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            for values in (active, repeats, gram_inv, gram_inv.T):
                values[leaving] = values[-1]
            active = active[:-1]
            repeats = repeats[:-1]
            gram_inv = gram_inv[:-1, :-1]
        repeats = unconstrained
    return np.bincount(active, repeats, len(patterns))


def _build_pattern_layouts(unplaced: list[int], capacity: int) -> list[Layout]:
    """Build layouts from the fitted patterns while enough chunks remain to fill every slot.

    Decrements ``unplaced`` in place for each chunk assigned.
    """
    step = -(-capacity // MAX_CLASSES)
    num_classes = capacity // step
    class_lengths = [
        range(size * step, max(size - 1, 0) * step, -1) for size in range(num_classes)
    ]
    # Chunks that fill a sequence alone need no pattern, and their count would dominate the fit.
    class_lengths.append(range(0))
    counts = np.array(
        [sum(unplaced[n] for n in lengths) for lengths in class_lengths], float
    )
    patterns = enumerate_full_patterns(num_classes)
    # Weight by length: an unplaced long chunk costs more than a short one, which can fill a gap.
    repeats = np.rint(
        fit_repeats(patterns, counts, np.arange(num_classes + 1) / num_classes)
    ).astype(int)

    layouts = []
    for pattern, repeats_left in zip(
        patterns[repeats > 0].tolist(), repeats[repeats > 0].tolist()
    ):
        slots = [class_lengths[size] for size in pattern if size]
        while repeats_left and (
            lengths := _select_longest_unplaced(slots, unplaced, capacity)
        ):
            count = min(
                repeats_left,
                *(unplaced[length] // lengths.count(length) for length in lengths),
            )
            for length in lengths:
                unplaced[length] -= count
            runs = tuple((length, 1) for length in lengths)
            layouts.append(Layout(capacity - sum(lengths), runs, count))
            repeats_left -= count
    return layouts


def _select_longest_unplaced(
    slots: list[range], unplaced: list[int], capacity: int
) -> list[int]:
    """Return the longest unplaced length for each slot, or ``[]`` if a size class is exhausted.

    The last slot can also use any capacity that rounding up left unused in the other slots.
    """
    lengths: list[int] = []
    for slot in slots:
        if slot and len(lengths) == len(slots) - 1:
            slot = range(capacity - sum(lengths), slot.stop, -1)
        length = next((n for n in slot if unplaced[n] > lengths.count(n)), None)
        if length is None:
            return []
        lengths.append(length)
    return lengths


def _pack_best_fit_decreasing(
    layouts: list[Layout], unplaced: list[int], capacity: int
) -> list[Layout]:
    """Assign each remaining chunk, longest first, to the fullest sequence that can hold it."""
    layouts = sorted(layouts)
    for length in range(capacity, 0, -1):
        count = unplaced[length]
        while count:
            index = bisect_left(layouts, (length,))
            best_fit = (
                layouts.pop(index)
                if index < len(layouts)
                else Layout(capacity, (), count)
            )
            copies = min(best_fit.room // length, count)
            num_sequences = min(best_fit.repeats, count // copies)
            runs = (*best_fit.runs, (length, copies))
            insort(
                layouts, Layout(best_fit.room - copies * length, runs, num_sequences)
            )
            if best_fit.runs and num_sequences < best_fit.repeats:
                insort(
                    layouts, best_fit._replace(repeats=best_fit.repeats - num_sequences)
                )
            count -= num_sequences * copies
    return layouts
