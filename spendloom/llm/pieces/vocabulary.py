"""Load the vocabulary from a SentencePiece ``.model`` file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

WORD_MARK = "▁"

# Piece types and field numbers of the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_MARK_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES = 3, 4
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary, with ``texts``, ``scores`` and ``types`` indexed by piece id."""

    model_file: bytes
    texts: list[str]
    scores: np.ndarray
    types: np.ndarray
    is_bpe: bool
    drops_first_space: bool
    unknown_surface: bytes

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a unigram or BPE model. Reject models with user-defined or unused pieces, or trailing word marks."""
        model_bytes = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(model_bytes))
        pieces = [
            dict(_iter_protobuf_fields(payload))
            for field_number, payload in fields
            if field_number == _PIECES
        ]
        trainer, normaliser = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        payload
                        for field_number, payload in fields
                        if field_number == target
                    )
                )
            )
            for target in (_TRAINER, _NORMALISER)
        )
        types = np.array([piece.get(_TYPE, NORMAL) for piece in pieces])
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type > _BPE
            or trainer.get(_MARK_AS_SUFFIX)
            or np.isin(types, (USER_DEFINED, UNUSED)).any()
        ):
            raise ValueError(
                f"{path} is not a unigram or BPE model of ordinary pieces with leading word marks"
            )
        return cls(
            model_bytes,
            texts=[piece[_TEXT].decode() for piece in pieces],
            scores=np.array(
                [
                    struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0]
                    for piece in pieces
                ]
            ),
            types=types,
            is_bpe=model_type == _BPE,
            drops_first_space=bool(
                normaliser.get(_ADD_DUMMY_PREFIX, 1)
                or normaliser.get(_REMOVE_EXTRA_SPACES, 1)
            ),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )

    def ids_of_type(self, piece_type: int) -> np.ndarray:
        return np.flatnonzero(self.types == piece_type)

    def normal_pieces(self) -> dict[str, int]:
        return {
            self.texts[piece_id]: piece_id
            for piece_id in self.ids_of_type(NORMAL).tolist()
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        key, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(key, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
