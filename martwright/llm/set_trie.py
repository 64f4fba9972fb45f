"""Trie-based similarity join of two bounded collections of sets, run within a single task.

The build-side sets, with their elements in one global order, form the paths of a compressed trie.
The trie is traversed depth first along with the probe-side sets that can still match. Each edge
updates their overlap counts once for all the sets below it. A probe is pruned when the elements
remaining in it or in the subtree are too few to reach the threshold, and a subtree with no active
probes is skipped. At a leaf no elements remain, so the upper bound is the exact similarity test.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np

from martwright.llm.batches import offsets, find_run_starts


class _ProbeBitmaps:
    """Probe-side sets stored as bitmap columns, so one popcount covers 64 elements of an edge."""

    def __init__(self, paths: list[np.ndarray], alphabet_size: int) -> None:
        elements = np.concatenate(paths)
        set_indices = np.repeat(np.arange(len(paths)), [len(path) for path in paths])
        self._bits = np.zeros((alphabet_size // 64 + 1, len(paths)), np.uint64)
        np.add.at(self._bits, (elements >> 6, set_indices), _bit_mask(elements))
        counts = np.bitwise_count(self._bits)
        self._later = np.cumsum(counts[::-1], axis=0, dtype=np.int32)[::-1] - counts

    def overlap(self, probes: np.ndarray, edge: np.ndarray) -> np.ndarray:
        starts = find_run_starts(edge >> 6)
        edge_masks = np.add.reduceat(_bit_mask(edge), starts)[:, None]
        probe_bits = self._bits[(edge[starts] >> 6)[:, None], probes]
        return np.bitwise_count(probe_bits & edge_masks).sum(axis=0, dtype=np.int64)

    def remaining(self, probes: np.ndarray, last_element: int) -> np.ndarray:
        word, bit = divmod(last_element, 64)
        return self._later[word, probes] + np.bitwise_count(
            self._bits[word, probes] >> bit >> 1
        )


def join_sets(
    sets: list[np.ndarray],
    build_side: np.ndarray,
    probe_side: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(index, match indices, intersection sizes)`` for each build-side set with matches.

    ``sets`` are sorted arrays, and ``build_side`` and ``probe_side`` are indices into ``sets``. A
    match is a probe-side set with a lower index and a Jaccard similarity of at least ``threshold``.
    """
    if not (len(build_side) and len(probe_side)):
        return
    sizes = np.array([len(elements) for elements in sets])
    paths, alphabet_size = _drop_singleton_elements(sets)
    bitmaps = _ProbeBitmaps([paths[index] for index in probe_side], alphabet_size)
    leaves = np.array(
        sorted(build_side, key=lambda index: paths[index].astype(">u4").tobytes())
    )
    depths = np.array([len(paths[index]) for index in leaves])
    branch_depths = np.array(
        [_common_prefix_length(paths[a], paths[b]) for a, b in pairwise(leaves)],
        np.int64,
    )
    numerator = threshold.numerator
    scale = threshold.numerator + threshold.denominator

    # A subtree is a contiguous range of the sorted leaves, stored with its edge's starting depth.
    subtrees = [
        (
            0,
            len(leaves),
            0,
            np.arange(len(probe_side)),
            np.zeros(len(probe_side), np.int64),
        )
    ]
    while subtrees:
        low, high, start, active, overlap = subtrees.pop()
        subtree_leaves = leaves[low:high]
        is_leaf = high - low == 1
        end = depths[low] if is_leaf else branch_depths[low : high - 1].min()
        remaining = depths[low:high].max() - end
        if end > start:
            edge = paths[subtree_leaves[0]][start:end]
            overlap = overlap + bitmaps.overlap(active, edge)
            remaining = remaining and np.minimum(
                remaining, bitmaps.remaining(active, int(edge[-1]))
            )
        candidates = probe_side[active]
        can_match = (overlap + remaining) * scale >= numerator * (
            sizes[candidates] + sizes[subtree_leaves].min()
        )
        can_match &= candidates < subtree_leaves.max()
        if not can_match.any():
            continue
        active, overlap = active[can_match], overlap[can_match]
        if is_leaf:
            yield subtree_leaves[0], candidates[can_match], overlap
        else:
            splits = low + 1 + np.flatnonzero(branch_depths[low : high - 1] == end)
            subtrees += [
                (a, b, end, active, overlap) for a, b in pairwise([low, *splits, high])
            ]


def _drop_singleton_elements(sets: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """Drop elements that occur in only one set and renumber the rest, preserving their order."""
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    element_ids = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[inverse]
    parts = np.split(element_ids, offsets([len(elements) for elements in sets])[1:-1])
    return [part[part >= 0] for part in parts], int(is_shared.sum())


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if len(mismatches) else min_length


def _bit_mask(elements: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (elements & 63).astype(np.uint64)
