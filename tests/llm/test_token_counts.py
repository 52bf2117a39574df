import struct
from collections import Counter

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows
from twinsift.llm import piece_model, queries
from twinsift.llm.normalizer import Normalizer
from twinsift.llm.piece_model import encode_field, fields
from twinsift.llm.token_counts import PRE_TOKEN, ForwardTrie, UnigramModel, count_tokens

SCORE_TAG = b"\x15"
PIECE_SCORES = {
    " ": -3.0,
    " a": -2.0,
    "a": -1.0,
    "b": -2.0,
    "ab": -3.0,
    "ba": -2.5,
    "abé": -6.0,
    "bab": -7.0,
}
SMALL_MODEL = UnigramModel(
    PIECE_SCORES,
    Normalizer(b"", [], add_leading_space=True, squeeze_spaces=False),
    byte_fallback=True,
)


def enumerate_segmentations(word):
    """Yield (score, piece lengths in reverse order, token count) for every segmentation of a word."""
    if not word:
        yield 0.0, [], 0
    for length in range(1, len(word) + 1):
        piece = word[-length:]
        if piece in PIECE_SCORES or length == 1:
            n_piece_tokens = 1 if piece in PIECE_SCORES else len(piece.encode())
            for score, lengths, n_tokens in enumerate_segmentations(word[:-length]):
                yield score + PIECE_SCORES.get(piece, -17.0), [
                    length,
                    *lengths,
                ], n_tokens + n_piece_tokens


@settings(deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=9)), st.sampled_from([3, 1000]))
def test_trie_returns_token_count_of_best_segmentation(words, max_nodes):
    trie = ForwardTrie(SMALL_MODEL, max_nodes)
    assert [trie[word] for word in words] == [
        max(enumerate_segmentations(word))[2] for word in words
    ]


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie(SMALL_MODEL)
    words = ["abab", "abba", "ab", "abab", "b"]
    assert [trie[word] for word in words] == [3, 2, 1, 3, 1]
    assert len(trie.forward) == len({word[:end] for word in words for end in range(5)})


def test_query_matches_sentencepiece_with_same_scores(
    spark, documents, corpus_dir, model
):
    scores = UnigramModel.of(model).scores
    pieces = iter(model.pieces)
    serialized = bytearray()
    for field_number, message in fields(model.without_normalizer()):
        if field_number == piece_model.PIECES:
            message += SCORE_TAG + struct.pack("<f", scores.get(next(pieces).text, 0))
        serialized += encode_field(field_number, message)
    serialized += encode_field(
        piece_model.TRAINER_SPEC,
        encode_field(piece_model.MODEL_TYPE, piece_model.UNIGRAM),
    )
    processor = sentencepiece.SentencePieceProcessor(model_proto=bytes(serialized))
    actual = collect_by_key(queries.token_counts(spark, corpus_dir), "doc_id")
    assert len(actual) == len(documents)
    for row in documents:
        pretokens = (
            PRE_TOKEN.findall(" " + row["text"].replace("▁", " "))
            if row["text"]
            else []
        )
        assert list(actual[row["doc_id"]].values()) == [
            row["doc_id"],
            len(pretokens),
            sum(map(len, processor.encode(pretokens))),
        ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    docs_df = make_documents_df(
        spark, [(None, "ab é"), (1, "a"), (1, "a"), (2, None), (3, "")]
    )
    actual = collect_rows(
        count_tokens(with_conflicting_columns(docs_df, "n_tokens"), SMALL_MODEL)
    )
    counts = Counter(
        (row["doc_id"], row["n_pretokens"], row["n_tokens"]) for row in actual
    )
    assert counts == {(None, 2, 5): 1, (1, 1, 1): 2, (2, 0, 0): 1, (3, 0, 0): 1}
    assert_conflicting_columns_preserved(actual, "n_tokens")


def test_empty_table(spark):
    assert (
        count_tokens(make_documents_df(spark, []), SMALL_MODEL)
        .select("n_tokens")
        .collect()
        == []
    )
