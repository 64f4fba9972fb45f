"""Represent documents as sets of word shingles, each stored as a 64-bit hash."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from martwright.llm.batches import find_run_starts
from martwright.llm.words import WHITE_SPACE, split_words

SHINGLE_WORDS = 5
# Must be odd, so that multiplication modulo 2**64 is invertible and loses no hash bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles, in ascending order.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width``
    words yields a single shingle, and one that is null or has no words yields the empty set.
    """
    words = split_words(texts, WHITE_SPACE)
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
    )
    padding = width - 1
    word_hashes = np.insert(
        vocab_hashes[words.ids], np.repeat(words.bounds[1:], padding), 0
    )
    hashes = np.zeros(max(len(word_hashes) - padding, 0), np.uint64)
    for start in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[start : start + len(hashes)]
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + padding * np.arange(len(word_counts))
    ends = starts + np.where(
        word_counts > padding, word_counts - padding, word_counts > 0
    )
    sorted_hashes = (
        np.sort(hashes[start:end].view(np.int64)) for start, end in zip(starts, ends)
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_hashes]


def compute_set_digests(sets: list[np.ndarray]) -> np.ndarray:
    """Return a 128-bit digest of each set, as a row of two 64-bit integers."""
    digests = b"".join(xxh3_128_digest(shingles.tobytes()) for shingles in sets)
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def unique_digest_indices(digests: np.ndarray) -> np.ndarray:
    """Return the index of one row per distinct digest."""
    return np.unique(digests, axis=0, return_index=True)[1]
