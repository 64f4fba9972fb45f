import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from martwright.llm.piece_lattice import WORD_BOUNDARY_MARKER, PieceLattice
from martwright.llm.queries import encode_documents, piece_encodings, read_corpus_table
from martwright.llm.tokenization import _Tokenizer, decode, encode, read_piece_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    create_texts_df,
)
from tests.support import create_df


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_piece_model()


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram without bytes"])
def variant(request, model) -> _Tokenizer:
    """Return the original BPE tokenizer or a unigram one with synthetic scores that rarely tie."""
    proto = model_format.ModelProto.FromString(model)
    if request.param != "bpe":
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        for piece_id, piece in enumerate(proto.pieces):
            piece.score = -4 - piece_id * 7919 % 32003 / 4096
    if request.param == "unigram without bytes":
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    return _Tokenizer(proto.SerializeToString())


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text("aethinrs .-=é中😀\n\r", max_size=24), max_size=12))
def test_token_ids_match_sentencepiece(variant, words):
    words += [word + "ing" for word in words]
    actual = variant.encode(pa.array(words, pa.string())).to_pylist()
    for ids, expected in zip(actual, map(variant.processor.encode, words), strict=True):
        assert (
            ids == expected
            if variant.lattice.by_merging
            else sorted(ids) == sorted(expected)
        )


def test_shared_prefix_is_scored_once(model):
    scored = []

    class SliceRecordingStr(str):
        def __getitem__(self, key):
            scored.append(str(self)[key])
            return scored[-1]

    list(
        PieceLattice(model).segment(
            map(SliceRecordingStr, ["inter", "internal", "internet", "into"])
        )
    )
    assert scored == ["inter", "nal", "et", "o"]


def test_corpus_encoding_matches_sentencepiece_and_round_trips(spark, sample, model):
    texts = [row.text for row in collect_sorted_by_id(read_corpus_table(spark, sample))]
    rows = collect_sorted_by_id(piece_encodings(spark, sample))
    processor = SentencePieceProcessor(model_proto=model)
    assert [row.token_ids for row in rows] == processor.encode(texts)
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


def test_encodes_edge_case_duplicate_and_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "  a  b\n c ",
        " " * 70,
        "<s> <0x41>",
        "twice",
        "twice",
        "a" * 5000,
    ]
    texts += [prose("long", 60_000), f"mark{WORD_BOUNDARY_MARKER}"]
    docs = create_texts_df(spark, texts)
    rows = collect_sorted_by_id(
        encode_documents(docs.withColumn("token_ids", docs.doc_id), model)
    )
    processor = SentencePieceProcessor(model_proto=model)
    assert [row.token_ids for row in rows] == [
        processor.encode(text or "") for text in texts
    ]
    assert [row.round_trips for row in rows] == [True] * (len(texts) - 1) + [False]
    decoded = collect_sorted_by_id(
        docs.select("doc_id", decode(encode("text", model), model))
    )
    assert [row[1] for row in decoded] == [
        (text or "").replace(WORD_BOUNDARY_MARKER, " ") for text in texts
    ]
    assert encode_documents(docs.limit(0), model).collect() == []


def test_decode_skips_null_control_and_out_of_range_ids(spark, model):
    hello_ids = SentencePieceProcessor(model_proto=model).encode("hello there")
    lone_lead_byte = 3 + 0xE4
    id_arrays = [
        None,
        [],
        [1, *hello_ids, 2],
        [None, -1, *hello_ids, 10**6],
        [lone_lead_byte],
    ]
    df = create_df(spark, enumerate(id_arrays), "id int, ids array<int>")
    decoded = [
        row[1] for row in collect_sorted_by_id(df.select("id", decode("ids", model)))
    ]
    assert decoded == [
        "",
        "",
        "hello there",
        "hello there",
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_rejects_model_with_pieces_spanning_words(model):
    proto = model_format.ModelProto.FromString(model)
    proto.pieces.add(piece=f"of{WORD_BOUNDARY_MARKER}the")
    with pytest.raises(ValueError, match="span words"):
        PieceLattice(proto.SerializeToString())
