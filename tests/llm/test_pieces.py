import hashlib
import struct
from itertools import pairwise

import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows
from twinsift.llm import piece_model, queries
from twinsift.llm.piece_model import PieceModel, encode_field, fields
from twinsift.llm.pieces import PieceEncoder, decode_pieces, encode_pieces, round_trip

FRAGMENTS = [
    *" \t\n\0aeé▁ﬁ㍿Ａ①΅ ​�🫠漢ｶﾞ",
    "   ",
    " the",
    "ing",
    "<s>",
    "<ＸY>",
    " word" * 60,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


@pytest.fixture(
    scope="module", params=["as shipped", "rewriting", "squeezing", "no byte pieces"]
)
def variant(request, model):
    """Return a PieceEncoder and a reference SentencePiece processor for the original model or a reconfigured copy."""
    serialized = model.serialized
    if request.param == "no byte pieces":
        keep_flags = (piece.kind != piece_model.BYTE for piece in model.pieces)
        proto_fields = [
            field
            for field in fields(serialized)
            if field[0] != piece_model.PIECES or next(keep_flags)
        ]
        serialized = b"".join(encode_field(*field) for field in proto_fields)
        serialized += encode_field(
            piece_model.TRAINER_SPEC, encode_field(piece_model.BYTE_FALLBACK, 0)
        )
    if request.param != "as shipped":
        spec = sentencepiece.SentencePieceNormalizer(
            rule_name="nmt_nfkc_cf"
        ).serialized_normalizer_spec()
        char_map = encode_field(
            piece_model.CHARACTER_MAP, dict(fields(spec))[piece_model.CHARACTER_MAP]
        )
        squeeze_spaces = encode_field(
            piece_model.SQUEEZE_SPACES, int(request.param == "squeezing")
        )
        user_symbol = encode_field(piece_model.TEXT, "<ＸY>".encode()) + encode_field(
            piece_model.KIND, piece_model.USER_DEFINED
        )
        serialized += encode_field(
            piece_model.NORMALIZER_SPEC, char_map + squeeze_spaces
        ) + encode_field(piece_model.PIECES, user_symbol)
    encoder = PieceEncoder(PieceModel(serialized), add_begin=False, add_end=False)
    return encoder, sentencepiece.SentencePieceProcessor(model_proto=serialized)


@settings(deadline=None, max_examples=400, derandomize=True)
@given(text=TEXTS.map(str.encode))
@example(text=b"")
@example(text=b"   ")
@example(text=b"not \xff UTF-8 \xe2\x96")
def test_ids_and_offsets_match_sentencepiece(variant, text):
    encoder, processor = variant
    ids, offsets = encoder(text)
    expected = processor.encode_as_offset_mapping(text)
    assert ids.tolist() == expected["ids"]
    assert list(pairwise(offsets.tolist())) == expected["offsets"]


def test_query_matches_sentencepiece(spark, documents, corpus_dir, model):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model.serialized)
    actual = collect_by_key(queries.piece_round_trip(spark, corpus_dir), "doc_id")
    assert len(actual) == len(documents)
    for row in documents:
        ids = processor.encode(row["text"] or "", add_bos=True, add_eos=True)
        payloads = [struct.pack(f"<{len(ids)}I", *ids), processor.decode(ids).encode()]
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        *summary, offsets = actual[row["doc_id"]].values()
        assert summary == [row["doc_id"], len(ids), *digests]
        expected_spans = processor.encode_as_offset_mapping(
            (row["text"] or "").encode()
        )["offsets"]
        assert list(pairwise(offsets))[1:-1] == expected_spans


def test_round_trip_handles_nulls_duplicates_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "é"), (1, "twice"), (1, "twice"), (2, None)]),
        "decoded",
    )
    actual = collect_rows(round_trip(docs_df, model))
    assert [row["decoded"] for row in actual] == ["é", "twice", "twice", ""]
    assert_conflicting_columns_preserved(actual, "decoded")
    assert (
        round_trip(make_documents_df(spark, []), model).select("decoded").collect()
        == []
    )


def test_offsets_and_decoding_both_reconstruct_text(spark, model):
    rows = [(None, " Grüße,  🫠\n"), (1, "twice"), (1, "twice"), (2, None)]
    encoded_df = encode_pieces(
        with_conflicting_columns(make_documents_df(spark, rows), "ids"), model
    )
    actual = collect_rows(encoded_df.withColumn("decoded", decode_pieces("ids", model)))
    assert len(actual) == 4
    for row in actual:
        text = row["text"] or ""
        spans = [text.encode()[start:end] for start, end in pairwise(row["offsets"])]
        assert len(spans) == len(row["ids"]) and spans[0] == spans[-1] == b""
        assert b"".join(spans).decode() == row["decoded"] == text
    assert_conflicting_columns_preserved(actual, "ids")


def test_decode_handles_null_and_empty_id_arrays(spark, model):
    ids_df = spark.sql(
        "FROM VALUES (NULL), (array()), (array(1, NULL, 258)) AS arrays (ids)"
    )
    assert ids_df.select(decode_pieces("ids", model)).collect() == [
        (None,),
        ("",),
        ("\ufffd",),
    ]


def test_empty_table(spark, model):
    assert (
        encode_pieces(make_documents_df(spark, []), model)
        .select(decode_pieces("ids", model))
        .collect()
        == []
    )
