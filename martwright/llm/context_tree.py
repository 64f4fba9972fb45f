"""Prediction by partial matching over bytes, with escape method C and exclusions (Moffat, 1990).

A byte is encoded in the longest context in which it was observed. Each longer context in the tree
first costs an escape, and excludes the bytes it could have encoded. The counts are static, so the
cost of a byte depends only on its *n-gram*: the byte and its context, packed into one integer with
the most recent byte in the lowest bits. The tree is stored as one sorted n-gram array per depth.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from martwright.llm.batches import offsets, find_run_starts

MAX_ORDER = 6
# Pads the context at the start of a text. This byte never occurs in UTF-8.
_START_PADDING = b"\xff"


class _TreeLevel(NamedTuple):
    """The nodes at one depth. Only non-excluded bytes contribute to probability estimates."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # The total count, in the next shorter context, of the bytes observed in this context.
    excludes: np.ndarray


def extract_byte_ngrams(
    texts: Sequence[bytes], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each byte, and the start offset of each text."""
    padding = _START_PADDING * order
    data = np.frombuffer(padding + padding.join(texts), np.uint8)
    ngrams = np.zeros(len(data) - order, np.int64)
    for start in range(order + 1):
        ngrams <<= 8
        ngrams |= data[start : start + len(ngrams)]
    return ngrams[data[order:] != _START_PADDING[0]], offsets(
        [len(text) for text in texts]
    )


class ContextTree:
    """A PPM model of one language, built from distinct n-grams of ``order`` and their counts."""

    def __init__(self, order: int, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self.levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            suffixes, inverse = np.unique(_ending(ngrams, depth), return_inverse=True)
            suffix_counts = np.bincount(inverse, counts)
            starts = find_run_starts(suffixes >> 8)
            if self.levels:
                parent = self.levels[-1]
                parent_counts = parent.counts[
                    parent.grams.searchsorted(_ending(suffixes, depth - 1))
                ]
            else:
                parent_counts = np.ones(len(suffixes))
            totals = np.add.reduceat(suffix_counts, starts)
            excludes = np.add.reduceat(parent_counts, starts)
            escapes = np.diff(starts, append=len(suffixes))
            contexts = suffixes[starts] >> 8
            self.levels.append(
                _TreeLevel(suffixes, suffix_counts, contexts, totals, escapes, excludes)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the ideal code length, in bits, of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _ending(ngrams[pending], depth)
            node, has_context = _search_sorted_keys(level.contexts, suffixes >> 8)
            leaf, has_ngram = _search_sorted_keys(level.grams, suffixes)
            symbol_counts = np.where(
                has_ngram, level.counts[leaf], level.escapes[node]
            )[has_context]
            active = pending[has_context]
            node = node[has_context]
            total_counts = level.totals[node] - excluded[active] + level.escapes[node]
            bits[active] += np.log2(total_counts / symbol_counts)
            excluded[active] = level.excludes[node]
            pending = pending[~has_ngram]
        bits[pending] += np.log2(256 - excluded[pending])
        return bits


def _ending(ngrams: np.ndarray, depth: int) -> np.ndarray:
    return ngrams & ((1 << 8 * (depth + 1)) - 1)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(keys.searchsorted(queries), len(keys) - 1)
    return indices, keys[indices] == queries
