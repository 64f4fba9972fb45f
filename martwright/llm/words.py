"""Split text into words, lowercasing ASCII letters only."""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

from martwright.llm.batches import offsets, to_binary_array, to_utf8_bytes

# Separator sets. Both treat non-ASCII characters as part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(
    code for code in range(128) if chr(code) not in ascii_letters + digits
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` spans ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts into words, encoded as indices into a shared vocabulary. Nulls yield no words."""
    encoded = to_utf8_bytes(texts)
    joined = b" ".join(encoded)
    starts, ends = word_spans(joined, separators)
    word_bytes = np.frombuffer(joined.lower().translate(None, separators), np.uint8)
    words = to_binary_array(word_bytes, offsets(ends - starts)).dictionary_encode()
    bounds = np.searchsorted(starts, offsets([len(text) + 1 for text in encoded]))
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), bounds)


def word_spans(text: bytes, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    is_word_byte = bytes(code not in separators for code in range(256))
    word_mask = np.frombuffer(b"\0" + text.translate(is_word_byte) + b"\0", bool)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    return boundaries[0::2], boundaries[1::2]


def alphanumeric_words(text: Column | str) -> Column:
    """Split text on ``NOT_ALPHANUMERIC`` into an array column. Null gives an empty array."""
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)
