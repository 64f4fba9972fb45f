"""Lempel-Ziv fingerprints, which measure text similarity by the overlap of phrase dictionaries.

A text's bytes are parsed as in LZ78: each phrase is the shortest one not yet in the dictionary.
The Jaccard similarity of two dictionaries behaves like a compression distance (Raff and Nicholas,
2017), and can be estimated from a bottom-k MinHash signature of each. No shuffle is required.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from martwright.llm.batches import (
    to_list_array,
    find_run_starts,
    make_text_udf,
    to_utf8_bytes,
)

# The standard error of a similarity estimate is at most 0.5 / sqrt(size), here 0.03.
SIGNATURE_SIZE = 256
_HASH_DTYPE = np.dtype(">u4")
# Must be odd to have a multiplicative inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest phrase hashes of the whole text, sorted and hex-encoded.

    Equal texts have equal fingerprints. A null or empty text yields the empty string.
    """
    return fingerprint_array(text, size=size)[0]


def fingerprint_array(*texts: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return an array of each column's :func:`fingerprint`. Texts are deduplicated per batch."""
    return make_text_udf(partial(_compute_signatures, size), "array<string>")(*texts)


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Return the Jaccard similarity, from 0 to 1, of two fingerprinted texts' phrase sets.

    The result is exact up to ``size`` phrases and an estimate beyond that. Two empty texts have
    similarity 1; a null fingerprint is treated as that of the empty text.
    """

    @arrow_udf("double")
    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(
            left_batch.fill_null("").to_pylist(), right_batch.fill_null("").to_pylist()
        )
        return pa.array(
            [_estimate_jaccard(*pair, size) for pair in pairs], pa.float64()
        )

    return compare(left, right)


def find_phrase_boundaries(text: bytes) -> np.ndarray:
    """Return each phrase's start offset and the last one's end. Trailing bytes repeat a phrase."""
    trie: dict[int, dict] = {}
    node, byte_iter = trie, iter(text)
    bytes_left = byte_iter.__length_hint__
    offsets_from_end = [len(text)]
    for byte in byte_iter:
        if byte in node:
            node = node[byte]
        else:
            node[byte] = {}
            node = trie
            offsets_from_end.append(bytes_left())
    return len(text) - np.fromiter(offsets_from_end, np.int64, len(offsets_from_end))


def _compute_signatures(size: int, *columns: pa.Array) -> pa.Array:
    """Compute each row's signatures, deriving polynomial phrase hashes from prefix sums."""
    texts = pa.concat_arrays(columns).fill_null("").dictionary_encode()
    unique_texts = to_utf8_bytes(texts.dictionary)
    powers, inverse_powers = (
        np.full(
            max(map(len, unique_texts)) + 1,
            pow(_HASH_BASE, exponent, 1 << 64),
            np.uint64,
        ).cumprod()
        for exponent in (1, -1)
    )

    def compute_signature(text: bytes) -> str:
        bounds = find_phrase_boundaries(text)
        terms = np.frombuffer(b"\0" + text, np.uint8) + np.uint64(1)
        prefix_sums = (terms * powers[: len(terms)]).cumsum()[bounds]
        raw_hashes = (prefix_sums[1:] - prefix_sums[:-1]) * inverse_powers[bounds[:-1]]
        hashes = ((raw_hashes ^ raw_hashes >> 29) * _HASH_BASE >> 32).astype(np.uint32)
        hashes.sort()
        return (
            hashes[find_run_starts(hashes)[:size]].astype(_HASH_DTYPE).tobytes().hex()
        )

    row_major_indices = texts.indices.to_numpy().reshape(len(columns), -1).T.ravel()
    signatures = pa.array(map(compute_signature, unique_texts), pa.string()).take(
        row_major_indices
    )
    return to_list_array(
        signatures, np.arange(0, len(row_major_indices) + 1, len(columns))
    )


def _estimate_jaccard(left: str, right: str, size: int) -> float:
    """Return the fraction of the union's ``size`` smallest hashes found in both signatures."""
    hashes = np.sort(
        np.frombuffer(bytes.fromhex(left + right), _HASH_DTYPE).astype(np.uint32)
    )
    counts = np.diff(find_run_starts(hashes), append=len(hashes))[:size]
    return np.count_nonzero(counts == 2) / len(counts) if len(counts) else 1.0
