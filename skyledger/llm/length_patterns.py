"""Plan sequence packing using only the histogram of piece lengths.

The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): enumerate the patterns
of a few lengths that fill a sequence, then use non-negative least squares to find the repeat counts that reproduce the
histogram. The problem size depends on the sequence capacity, not on the corpus size.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np

from skyledger.llm.text import segment_positions

# Number of bins that lengths are rounded to for the fit. This gives about 120,000 patterns of up to four pieces.
LENGTH_CLASSES = 256
MAX_PATTERN_PIECES = 4


@dataclass(frozen=True)
class Layout:
    """A packing layout shared by ``count`` sequences, with ``runs`` of (piece length, piece count) pairs."""

    runs: tuple[tuple[int, int], ...]
    count: int
    fitted: bool

    @property
    def tokens(self) -> int:
        """The number of tokens in each sequence."""
        return sum(length * n_pieces for length, n_pieces in self.runs)


def plan_layouts(histogram: np.ndarray) -> list[Layout]:
    """Plan layouts with exactly ``histogram[n]`` slots of each length ``n``, from 1 to the capacity (the last index).

    The fitted repeat counts are rounded down and the patterns filled with actual lengths. Residual pieces, left over
    by rounding or by the limit on pieces per pattern, are packed using best-fit decreasing.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    n_bins = min(LENGTH_CLASSES, capacity)
    length_to_bin = np.rint(np.arange(capacity + 1) * n_bins / capacity).astype(
        np.int64
    )

    patterns = enumerate_full_patterns(n_bins, MAX_PATTERN_PIECES)
    selected, repeats = fit_repeats(
        patterns, np.bincount(length_to_bin, weights=remaining)
    )
    layouts = []
    for pattern, count in sorted(
        zip(patterns[selected].tolist(), np.floor(repeats + 1e-6).tolist()),
        reverse=True,
    ):
        layouts += _fill(
            [bin_id for bin_id in pattern if bin_id],
            int(count),
            length_to_bin,
            remaining,
        )
    return _add_residuals(layouts, remaining)


def enumerate_full_patterns(total: int, max_pieces: int) -> np.ndarray:
    """Return all integer partitions of ``total`` into at most ``max_pieces`` parts, as descending, zero-padded rows."""
    patterns = np.zeros((1, 0), np.int64)
    remaining = np.array([total])
    max_part = np.array([total])
    for open_slots in range(max_pieces, 0, -1):
        min_part = -(-remaining // open_slots)
        n_choices = np.minimum(remaining, max_part) - min_part + 1
        max_part = np.repeat(min_part, n_choices) + segment_positions(n_choices)
        patterns = np.column_stack([np.repeat(patterns, n_choices, axis=0), max_part])
        remaining = np.repeat(remaining, n_choices) - max_part
    return patterns


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the selected patterns and their repeat counts, using the Lawson-Hanson active-set method.

    Each bin's squared error is weighted by its length, because long residual pieces are harder to pack than short
    ones. At most one pattern per bin is used, so rounding leaves few residual pieces.
    """
    weights = np.sqrt(np.arange(len(histogram)))
    target = weights * histogram
    bins_by_slot = np.ascontiguousarray(patterns.T)
    norms = np.sqrt(
        sum(bins * (bins_by_slot == bins).sum(axis=0) for bins in bins_by_slot)
    )
    selected = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    basis = np.zeros((len(target), 0))

    for _ in range(4 * len(target)):
        gains = (weights * (target - basis @ repeats))[bins_by_slot].sum(axis=0) / norms
        best = gains.argmax()
        if gains[best] <= max(1e-3, 1e-9 * target.max()):
            break
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0.0)
        basis = np.column_stack(
            [basis, weights * np.bincount(patterns[best], minlength=len(target))]
        )
        while (
            unconstrained := np.linalg.solve(basis.T @ basis, basis.T @ target)
        ).min() < 0:
            # Step towards the unconstrained solution until the first count reaches zero, then drop that pattern.
            negative_indices = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[negative_indices] / (
                repeats[negative_indices] - unconstrained[negative_indices]
            )
            keep_mask = (
                np.arange(len(selected)) != negative_indices[step_sizes.argmin()]
            )
            repeats = (repeats + step_sizes.min() * (unconstrained - repeats))[
                keep_mask
            ]
            selected = selected[keep_mask]
            basis = basis[:, keep_mask]
        repeats = unconstrained
    return selected, repeats


def _fill(
    pattern: list[int], count: int, length_to_bin: np.ndarray, remaining: np.ndarray
) -> list[Layout]:
    """Assign actual pieces to up to ``count`` repeats of a pattern of length bins, updating ``remaining`` in place.

    Each slot gets the longest piece that its bin and the free space allow.
    """
    max_lengths = np.searchsorted(length_to_bin, pattern, side="right") - 1
    layouts = []
    while count:
        free_space, assigned, available = (
            len(remaining) - 1,
            Counter(),
            remaining.copy(),
        )
        for max_length in max_lengths:
            candidates = np.flatnonzero(available[: min(max_length, free_space) + 1])
            if len(candidates):
                length = int(candidates[-1])
                assigned[length] += 1
                available[length] -= 1
                free_space -= length
        if not assigned or length_to_bin[max(assigned)] != pattern[0]:
            break
        repeats = min(
            count,
            *(
                int(remaining[length]) // n_pieces
                for length, n_pieces in assigned.items()
            ),
        )
        remaining -= repeats * (remaining - available)
        count -= repeats
        layouts.append(Layout(tuple(assigned.items()), repeats, fitted=True))
    return layouts


def _add_residuals(layouts: list[Layout], remaining: np.ndarray) -> list[Layout]:
    """Pack the remaining pieces using best-fit decreasing, processing identical sequences and pieces in bulk."""
    capacity = len(remaining) - 1
    by_free_space: list[list[Layout]] = [[] for _ in range(capacity)]
    for layout in layouts:
        by_free_space[capacity - layout.tokens].append(layout)

    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_pending = int(remaining[length])
        while n_pending:
            free_space = next(
                (
                    free_space
                    for free_space in range(length, capacity)
                    if by_free_space[free_space]
                ),
                capacity,
            )
            target = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else Layout((), n_pending, fitted=False)
            )
            n_pieces = min(free_space // length, n_pending)
            n_sequences = min(target.count, n_pending // n_pieces)
            by_free_space[free_space - n_pieces * length].append(
                Layout((*target.runs, (length, n_pieces)), n_sequences, target.fitted)
            )
            if target.runs and n_sequences < target.count:
                by_free_space[free_space].append(
                    Layout(target.runs, target.count - n_sequences, target.fitted)
                )
            n_pending -= n_sequences * n_pieces
    return [layout for group in by_free_space for layout in group]
