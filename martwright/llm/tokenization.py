"""Encode text to SentencePiece token ids and decode token ids back to text.

Each task pre-tokenizes a few megabytes of text into words, segments the distinct words with
``PieceLattice``, and assembles each text's token ids from the results. The model is shipped to the
executors, so the model file is only needed on the driver. No shuffle is required.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from martwright.llm.batches import (
    to_list_array,
    offsets,
    to_binary_array,
    to_struct_array,
    make_text_udf,
)
from martwright.llm.piece_lattice import WORD_BOUNDARY_MARKER, PieceLattice
from martwright.llm.words import NOT_ALPHANUMERIC

DEFAULT_MODEL = "piece_bpe_32k.model"
# Bytes of text per trie. Larger batches have a lower proportion of distinct words to segment.
TRIE_BYTES = 10 << 20
_DECODE_BATCH_SIZE = 256
_IS_NON_ALPHANUMERIC = bytes(code in NOT_ALPHANUMERIC for code in range(256))


def read_piece_model(path: str | None = None) -> bytes:
    """Read the model file at ``path``, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def encode(text: Column | str, model: bytes) -> Column:
    """Encode text as token ids, without BOS or EOS. Null or empty text gives an empty array.

    Out-of-vocabulary characters use byte fallback if the model has it, otherwise the unknown token.
    """
    return _make_encoder_udf(
        model, "array<int>", lambda tokenizer, texts: tokenizer.encode(texts)
    )(text)


def encode_with_round_trip_check(text: Column | str, model: bytes) -> Column:
    """Return a struct of ``token_ids`` and ``round_trips``, true if decoding restores the text.

    Runs :func:`encode` and :func:`decode` in one pass, which needs half as many Python workers.
    """

    def encode_and_verify(tokenizer: _Tokenizer, texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return to_struct_array(
            token_ids=ids,
            round_trips=pc.equal(_decode_token_ids(tokenizer.spellings, ids), texts),
        )

    return _make_encoder_udf(
        model, "struct<token_ids: array<int>, round_trips: boolean>", encode_and_verify
    )(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """Decode token ids to text. Null arrays and null or out-of-range ids produce no characters.

    This inverts :func:`encode` up to the model's normalization, so the word boundary marker U+2581
    always decodes to a space. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf("string")
    def piece_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_table = _build_decode_table(SentencePieceProcessor(model_proto=model))
        for batch in batches:
            yield _decode_token_ids(decode_table, batch)

    return piece_text(ids)


class _Tokenizer:
    def __init__(self, model: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model)
        self.lattice, self.spellings = PieceLattice(model), _build_decode_table(
            self.processor
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = (self.processor.normalize(text.as_py()).encode() for text in texts)
        return _encode_words(
            self.lattice, *_pretokenize(normalized, self.lattice.scores)
        )


def _make_encoder_udf(
    model: bytes,
    return_type: str,
    encode_fn: Callable[[_Tokenizer, pa.Array], pa.Array],
) -> Callable[[Column | str], Column]:
    # Workers reuse broadcast values across tasks, which preserves the lattice's cached state.
    worker_cache = SparkSession.active().sparkContext.broadcast({"model": model})

    def apply(texts: pa.Array) -> pa.Array:
        if "tokenizer" not in worker_cache.value:
            worker_cache.value["tokenizer"] = _Tokenizer(worker_cache.value["model"])
        result = encode_fn(worker_cache.value["tokenizer"], texts.fill_null(""))
        pa.default_memory_pool().release_unused()
        return result

    return make_text_udf(apply, return_type, TRIE_BYTES)


def _encode_words(
    lattice: PieceLattice, words: pa.Array, text_offsets: np.ndarray
) -> pa.Array:
    sort_order = pc.sort_indices(words.dictionary)
    ids, id_offsets = [], [0]
    for word_ids in lattice.segment(
        words.dictionary.take(sort_order).cast(pa.string()).to_numpy(False)
    ):
        ids += word_ids
        id_offsets.append(len(ids))
    encoded_vocab = to_list_array(np.array(ids, np.int32), np.array(id_offsets)).take(
        pc.sort_indices(sort_order)
    )
    encoded_words = encoded_vocab.take(words.indices)
    tokens = encoded_words.values.to_numpy()
    bounds = encoded_words.offsets.to_numpy()[text_offsets]

    # Collapse consecutive unknown tokens within a text into one.
    unknown_indices = np.flatnonzero(tokens == lattice.unknown_id)
    duplicate_indices = np.setdiff1d(
        unknown_indices[1:][np.diff(unknown_indices) == 1], bounds
    )
    return to_list_array(
        np.delete(tokens, duplicate_indices),
        bounds - duplicate_indices.searchsorted(bounds),
    )


def _pretokenize(
    texts: Iterable[bytes], pieces: Iterable[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into dictionary-encoded words and return them with each text's word offset.

    Each run of word boundary markers starts a new word. Words are also split before punctuation or
    a line break if no piece contains it together with the preceding byte. This leaves the token ids
    unchanged but reduces the number of distinct words.
    """
    buffer, text_starts = bytearray(), [0]
    for text in texts:
        buffer += text
        text_starts.append(len(buffer))
    data = np.frombuffer(buffer, np.uint8)
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    markers = np.flatnonzero(data[:-2] == first)
    markers = markers[(data[markers + 1] == second) & (data[markers + 2] == third)]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[markers] = True
    is_boundary[markers + 3] = False

    vocab_bytes = np.frombuffer(" ".join(pieces).encode(), np.uint8)
    is_vocab_bigram = np.zeros((256, 256), bool)
    is_vocab_bigram[vocab_bytes[:-1], vocab_bytes[1:]] = True
    separators = np.flatnonzero(
        np.frombuffer(buffer.translate(_IS_NON_ALPHANUMERIC), bool)
    )
    is_boundary[
        separators[~is_vocab_bigram[data[separators - 1], data[separators]]]
    ] = True
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(
        data, boundaries
    ).dictionary_encode(), boundaries.searchsorted(text_starts)


def _decode_token_ids(decode_table: pa.Array, batch: pa.Array) -> pa.Array:
    if len(batch) > _DECODE_BATCH_SIZE:
        halves = batch[: len(batch) // 2], batch[len(batch) // 2 :]
        return pa.concat_arrays(
            [_decode_token_ids(decode_table, half) for half in halves]
        )
    ids = batch.flatten().fill_null(-1).to_numpy()
    entry_lengths = pc.binary_length(decode_table).to_numpy()
    entry_indices = 2 * ids.clip(-1, len(decode_table) // 2 - 1).astype(np.intp) + 1
    non_empty = np.flatnonzero(entry_lengths[entry_indices])
    bounds = non_empty.searchsorted(
        offsets(batch.value_lengths().fill_null(0).to_numpy())
    )
    entry_indices = entry_indices[non_empty]
    entry_indices[bounds[bounds < len(entry_indices)]] -= 1
    texts = pc.binary_join(
        to_list_array(decode_table.take(entry_indices), bounds), b""
    ).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _build_decode_table(processor: SentencePieceProcessor) -> pa.Array:
    """Build a lookup table of each id's bytes at the start of a text and at any later position.

    These can differ because of the dummy prefix. Two trailing empty entries cover out-of-range ids.
    """

    def decode_piece(token_id: int) -> tuple[bytes, bytes]:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return (bytes.fromhex(piece[3:5]),) * 2
        decoded = processor.decode([token_id]).encode()
        if processor.is_control(token_id) or processor.is_unknown(token_id):
            return decoded, decoded
        return decoded, piece.replace(WORD_BOUNDARY_MARKER, " ").encode()

    return pa.array(
        [*chain.from_iterable(map(decode_piece, range(len(processor)))), b"", b""]
    )
