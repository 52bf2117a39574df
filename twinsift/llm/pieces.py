"""SentencePiece encoding and decoding, with the original byte span of every encoded piece.

Text is normalised here while tracking its source offsets. The sentencepiece library then only segments
the normalised text, and the piece boundaries are mapped back to offsets in the original.
"""

import re
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from twinsift.llm.frames import text_bytes, with_computed_columns
from twinsift.llm.normalizer import SPACE_MARK
from twinsift.llm.piece_model import BYTE, PieceModel

# Matches a newline, or a word with its leading spaces.
WORD_PATTERN = re.compile(b" +[^ \n]*|[^ \n]+|\n")
# Limits of the per-task token id cache: maximum number of words, and maximum word length in bytes.
REMEMBERED_WORDS, REMEMBERED_BYTES = 400_000, 64


class PieceEncoder:
    """Encodes one text at a time; see :func:`encode_pieces`."""

    def __init__(self, model: PieceModel, add_begin: bool = True, add_end: bool = True):
        self.normalizer = model.normalizer
        self.segmenter = sentencepiece.SentencePieceProcessor(
            model_proto=model.without_normalizer()
        )
        self.before = [self.segmenter.bos_id()] * add_begin
        self.after = [self.segmenter.eos_id()] * add_end
        if -1 in self.before + self.after:
            raise ValueError("The model has no begin or end piece.")
        self.widths = np.array(
            [
                1 if piece.kind == BYTE else len(piece.text.encode())
                for piece in model.pieces
            ]
        )
        # If no merge crosses a word boundary, words can be segmented independently and cached.
        within_words = all(
            WORD_PATTERN.fullmatch(piece.text.encode()) for piece in model.pieces
        )
        self.by_word = within_words and model.byte_fallback and not model.is_unigram
        self.remembered: dict[bytes, bytes] = {}

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their start offsets in ``text``, followed by the end offset of the last token."""
        normalized, source_offsets = self.normalizer.normalize(text)
        words = WORD_PATTERN.findall(normalized) if self.by_word else [normalized]
        get_cached = self.remembered.get
        piece_ids = np.frombuffer(
            b"".join([get_cached(word) or self._segment(word) for word in words]),
            np.int32,
        )

        boundaries = np.concatenate(
            [[0], np.cumsum(self._widths(piece_ids, normalized))]
        )
        # When a character is split into byte-fallback pieces, the last piece gets its whole span.
        is_continuation_byte = (
            np.frombuffer(normalized + b" ", np.uint8)[boundaries] >> 6 == 2
        )
        offsets = source_offsets[
            np.maximum.accumulate(np.where(is_continuation_byte, 0, boundaries))
        ]
        ids = np.concatenate(
            [self.before, piece_ids, self.after], dtype=np.int32, casting="unsafe"
        )
        return ids, np.concatenate(
            [
                offsets[: len(self.before)],
                offsets,
                offsets[len(offsets) - len(self.after) :],
            ]
        )

    def _segment(self, word: bytes) -> bytes:
        ids = array("i", self.segmenter.encode(word)).tobytes()
        if len(self.remembered) == REMEMBERED_WORDS:
            self.remembered.clear()
        if len(word) <= REMEMBERED_BYTES:
            self.remembered[word] = ids
        return ids

    def _widths(self, piece_ids: np.ndarray, normalized: bytes) -> np.ndarray:
        """Return the normalised byte length of each piece. Unknown pieces require re-encoding to get their text."""
        if self.segmenter.unk_id() not in piece_ids:
            return self.widths[piece_ids]
        piece_texts = self.segmenter.encode(normalized.decode(), out_type=str)
        return np.array(
            [len(piece.encode().replace(SPACE_MARK, b" ")) for piece in piece_texts]
        )


def encode_pieces(
    docs: DataFrame, model: PieceModel, add_begin: bool = True, add_end: bool = True
) -> DataFrame:
    """Add token ``ids`` and byte ``offsets`` for each full ``text``; piece i spans ``offsets[i]:offsets[i + 1]``.

    The ids match those of the sentencepiece library. Pieces with no source text, such as BOS and EOS, have
    empty spans and are the only output for null or empty text. Rows are encoded independently, so duplicates
    are preserved and empty input gives empty output. Existing columns with these two names are replaced.
    """
    encoder = PieceEncoder(model, add_begin, add_end)
    return with_computed_columns(
        docs, encoder, "ids array<int>, offsets array<int>", text_bytes()
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text with sentencepiece. Null arrays return null; null ids are skipped."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model.serialized)

    @arrow_udf("string")
    def decode(id_arrays: pa.Array) -> pa.Array:
        id_lists = (
            row.values.drop_null().to_numpy().tolist() if row.is_valid else None
            for row in id_arrays
        )
        return pa.array(
            [
                None if piece_ids is None else processor.decode(piece_ids)
                for piece_ids in id_lists
            ],
            pa.string(),
        )

    return decode(ids)


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode as in :func:`encode_pieces` and decode in one pass, adding ``packed_ids``, ``offsets`` and ``decoded``.

    The ids are packed as little-endian unsigned 32-bit integers, the format used by training shards.
    """
    encoder = PieceEncoder(model)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model.serialized)

    def encode_and_decode(text: bytes) -> tuple[bytes, np.ndarray, str]:
        ids, offsets = encoder(text)
        return ids.astype("<u4").tobytes(), offsets, processor.decode(ids.tolist())

    return with_computed_columns(
        docs,
        encode_and_decode,
        "packed_ids binary, offsets array<int>, decoded string",
        text_bytes(),
    )
