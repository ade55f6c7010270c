"""Encode text to SentencePiece ids and decode it back, in one pass without a shuffle.

The ids match those from the sentencepiece library. The library is only used to apply the model's normalisation
rules; each distinct word in a slice is then segmented once by ``viterbi``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    get_bytes_and_offsets,
    split_and_dictionary_encode,
    to_list_array,
    counts_to_offsets,
    to_struct_array,
)
from spendloom.llm.batches import map_texts, slice_by_size, to_valid_utf8
from spendloom.llm.pieces.viterbi import Segmenter
from spendloom.llm.pieces.vocabulary import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    WORD_MARK,
    Vocabulary,
)

_SLICE_BYTES = 2**22
_LATTICE_CHARS = 2**18
_DECODER_IDS = 2**18
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids`` (without BOS/EOS tokens) and ``round_trip`` (whether decoding the ids reproduces the text).

    Null and empty texts have no ids and count as a successful round trip. The round trip fails if normalisation
    changes the text, if it contains the word marker U+2581, or if it has unknown characters and the model has no byte
    fallback. Long texts are not truncated. Rows are encoded independently, so duplicates get the same ids and an empty
    DataFrame stays empty. Existing ``ids`` and ``round_trip`` columns are overwritten.
    """
    encoder = PieceEncoder.of(vocabulary)
    decoder = PieceDecoder.of(vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return to_struct_array(ids=ids, round_trip=pc.equal(decoder(ids), texts))

    encoded = map_texts(
        encode,
        "ids array<int>, round_trip boolean",
        to_valid_utf8(),
        slice_bytes=_SLICE_BYTES,
    )
    return docs_df.withColumns(
        {"ids": encoded["ids"], "round_trip": encoded["round_trip"]}
    )


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``text`` column decoded from each row's ``ids``.

    A null list is treated as empty. Control pieces produce no text, null and out-of-range ids decode as the unknown
    piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    decoder = PieceDecoder.of(vocabulary)

    def decode(ids: pa.Array) -> pa.Array:
        return decoder(ids)

    return df.withColumn(
        "text", F.arrow_udf(decode, "string")(F.coalesce("ids", F.array()))
    )


@dataclass(frozen=True)
class PieceEncoder:
    normaliser: sentencepiece.SentencePieceProcessor
    segmenter: Segmenter
    byte_pieces: np.ndarray
    words_stand_alone: bool

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> PieceEncoder:
        return cls(
            sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model_file),
            Segmenter.of(vocabulary),
            byte_pieces=np.array(
                sorted(vocabulary.ids_of_type(BYTE), key=vocabulary.texts.__getitem__),
                np.int32,
            ),
            words_stand_alone=not any(
                WORD_MARK in text.lstrip(WORD_MARK)
                for text in vocabulary.normal_pieces()
            ),
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(
            pa.array(
                [self.normaliser.normalize(text.as_py()).encode() for text in texts]
            )
        )
        words, word_offsets = split_and_dictionary_encode(
            data,
            offsets,
            _find_word_starts(data) if self.words_stand_alone else offsets,
        )
        lengths = pc.utf8_length(words.dictionary).to_numpy()
        chunks = [
            self._encode_words(words.dictionary[batch], lengths[batch])
            for batch in slice_by_size(lengths, _LATTICE_CHARS)
        ]
        ids = (
            pa.chunked_array(chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        return to_list_array(
            ids.values, counts_to_offsets(ids.value_lengths().to_numpy())[word_offsets]
        )

    def _encode_words(self, words: pa.Array, lengths: np.ndarray) -> pa.ListArray:
        code_points = np.frombuffer(
            get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        pieces, ends = self.segmenter.segment(code_points, lengths)
        is_unknown = pieces == self.segmenter.unknown
        word_offsets = ends.searchsorted(counts_to_offsets(lengths))
        counts = np.ones(len(pieces), np.int64)
        if len(self.byte_pieces):
            unknown_code_points = code_points[ends[is_unknown]]
            counts[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_code_points, "right"
            )
            ids = np.repeat(pieces, counts)
            fallback_bytes = np.frombuffer(
                unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[np.repeat(is_unknown, counts)] = self.byte_pieces[fallback_bytes]
        else:
            counts[is_unknown & np.roll(is_unknown, 1)] = 0
            counts[word_offsets[:-1]] = 1
            ids = np.repeat(pieces, counts)
        return to_list_array(ids, counts_to_offsets(counts)[word_offsets])


@dataclass(frozen=True)
class PieceDecoder:
    """Decodes ids to text. ``surfaces`` holds the bytes of all pieces, followed by their start-of-text variants."""

    surfaces: pa.Array
    is_control: np.ndarray
    unknown: int

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> PieceDecoder:
        def get_surface(text: str, piece_type: int, is_first: bool) -> bytes:
            if piece_type == NORMAL:
                trimmed = (
                    text.removeprefix(WORD_MARK)
                    if is_first and vocabulary.drops_first_space
                    else text
                )
                return trimmed.replace(WORD_MARK, " ").encode()
            if piece_type == BYTE:
                return bytes([int(text.strip("<>"), 16)])
            return vocabulary.unknown_surface if piece_type == UNKNOWN else b""

        pieces = list(zip(vocabulary.texts, vocabulary.types.tolist()))
        surfaces = [
            get_surface(text, piece_type, is_first)
            for is_first in (False, True)
            for text, piece_type in pieces
        ]
        return cls(
            pa.array(surfaces),
            vocabulary.types == CONTROL,
            int(vocabulary.ids_of_type(UNKNOWN)[0]),
        )

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        batches = slice_by_size(ids.value_lengths().to_numpy(), _DECODER_IDS)
        return pa.chunked_array(
            [self._decode(ids[batch]) for batch in batches], pa.string()
        ).combine_chunks()

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self.is_control)
        offsets = counts_to_offsets(id_lists.value_lengths().to_numpy())
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.unknown)
        is_control = self.is_control[ids]
        non_control_indices = np.append(np.flatnonzero(~is_control), len(ids))
        first_indices = non_control_indices[
            non_control_indices.searchsorted(offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += vocab_size
        data, piece_offsets = get_bytes_and_offsets(self.surfaces.take(ids))
        # Split at control pieces so that the bytes on either side cannot combine into one character.
        boundaries = np.union1d(offsets, np.flatnonzero(is_control))
        segments = [
            _decode_utf8(data[start:end].tobytes())
            for start, end in pairwise(piece_offsets[boundaries])
        ]
        return pa.array(
            [
                "".join(segments[start:end])
                for start, end in pairwise(boundaries.searchsorted(offsets))
            ],
            pa.string(),
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each run of consecutive word markers."""
    first, second, third = WORD_MARK.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
