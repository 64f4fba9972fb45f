"""MinHash sketches of shingle sets, small enough to shuffle with every line of a text.

Sketches use one permutation hashing (Li, Owen and Zhang, 2012). The hash range is split into 64
bins, and each bin stores a value from 1 to 15 derived from its smallest shingle, or 0 if it is
empty. The four bits of each value are stored as bit planes in separate integers, so a few bitwise
operations compare all bins at once.
"""

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, greatest, lit, try_divide

from martwright.llm.batches import find_run_starts, to_struct_array
from martwright.llm.shingles import SHINGLE_WORDS, compute_shingle_sets

_BIT_PLANES = ("ones", "twos", "fours", "eights")
_MAX_BIN_VALUE = 2 ** len(_BIT_PLANES) - 1
SKETCH_TYPE = f"struct<{', '.join(f'{plane}: long' for plane in _BIT_PLANES)}>"


def compute_sketches(texts: pa.Array) -> pa.Array:
    """Return a ``SKETCH_TYPE`` struct for each whole text, all zeros if the text has no words."""
    sets = compute_shingle_sets(texts, SHINGLE_WORDS)
    shingles = np.concatenate(sets)
    set_indices = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )
    bins = 64 * set_indices + (shingles >> 58) % 64
    min_indices = find_run_starts(bins)
    bin_values = np.zeros(64 * len(sets), np.uint8)
    bin_values[bins[min_indices]] = 1 + shingles[min_indices] % _MAX_BIN_VALUE
    planes = (
        np.packbits(bin_values >> bit & 1).view(np.int64)
        for bit in range(len(_BIT_PLANES))
    )
    return to_struct_array(**dict(zip(_BIT_PLANES, planes)))


def sketch_similarity(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two sketches, to within about 0.07. Empty sets score 0."""
    n_differing = _count_nonempty_bins(
        left[plane].bitwiseXOR(right[plane]) for plane in _BIT_PLANES
    )
    n_nonempty = _count_nonempty_bins(
        sketch[plane] for sketch in (left, right) for plane in _BIT_PLANES
    )
    # Correct for collisions: one in ``_MAX_BIN_VALUE`` bins with different shingles still matches.
    distance = try_divide(
        n_differing * _MAX_BIN_VALUE, n_nonempty * (_MAX_BIN_VALUE - 1)
    )
    return greatest(1 - distance, lit(0.0))


def _count_nonempty_bins(planes: Iterable[Column]) -> Column:
    return bit_count(reduce(lambda acc, plane: acc.bitwiseOR(plane), planes))
