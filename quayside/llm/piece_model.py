"""Load the vocabulary of a SentencePiece ``.model`` file for unigram segmentation."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quayside.llm.piece_trie import DoubleArrayTrie

SPACE_MARKER = "▁"

# SentencePiece's surface form for the unknown piece, and its penalty relative to the lowest score.
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0

# Protobuf field numbers in the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _MARKER_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _ADDS_PREFIX, _SQUEEZES_SPACES = 2, 3, 4
_UNIGRAM = 1


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType = PieceType.NORMAL

    def surface(self) -> bytes:
        """Return the bytes that this piece decodes to."""
        if self.kind == PieceType.BYTE:
            return bytes([int(self.text[1:-1], 16)])
        special_surfaces = {PieceType.UNKNOWN: _UNKNOWN_SURFACE, PieceType.CONTROL: ""}
        return (
            special_surfaces.get(self.kind, self.text)
            .replace(SPACE_MARKER, " ")
            .encode()
        )


class PieceModel:
    """A vocabulary of pieces with log scores and sequential ids; must include the unknown piece."""

    def __init__(
        self,
        pieces: Sequence[Piece],
        adds_prefix: bool = True,
        squeezes_spaces: bool = False,
    ):
        piece_types = np.array([piece.kind for piece in pieces])
        surfaces = [piece.surface() for piece in pieces]
        matchable_ids = np.flatnonzero(
            np.isin(piece_types, (PieceType.NORMAL, PieceType.USER_DEFINED))
        )
        byte_ids = sorted(
            np.flatnonzero(piece_types == PieceType.BYTE), key=surfaces.__getitem__
        )

        self.adds_prefix = adds_prefix
        self.squeezes_spaces = squeezes_spaces
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.starts_with_marker = np.array(
            [piece.text[:1] == SPACE_MARKER for piece in pieces]
        )
        self.spans_words = any(
            b" " in surfaces[piece_id].lstrip(b" ") for piece_id in matchable_ids
        )
        self.trie = DoubleArrayTrie.build(
            {surfaces[piece_id]: piece_id for piece_id in matchable_ids}
        )
        self.byte_ids = np.array(byte_ids, np.int32) if len(byte_ids) == 256 else None
        self.unknown_id = piece_types.tolist().index(PieceType.UNKNOWN)
        self.scores = np.array([piece.score for piece in pieces], np.float64)
        self.scores[self.unknown_id] = (
            self.scores[matchable_ids].min(initial=0) - _UNKNOWN_PENALTY
        )

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model, rejecting any that uses character normalisation or end-of-word markers.

        BPE models store merge ranks rather than unigram log probabilities. Ranks follow
        frequency, so they are converted to log probabilities using Zipf's law.
        """
        fields = list(_fields(Path(path).read_bytes()))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        if normalizer.get(_CHARACTER_MAP) or trainer.get(_MARKER_AS_SUFFIX):
            raise ValueError(f"{path} rewrites characters or marks the ends of words")
        pieces = [
            _parse_piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        if trainer.get(_MODEL_TYPE, _UNIGRAM) != _UNIGRAM:
            pieces = _score_by_rank(pieces)
        flags = (
            bool(normalizer.get(flag, True))
            for flag in (_ADDS_PREFIX, _SQUEEZES_SPACES)
        )
        return cls(pieces, *flags)


def _score_by_rank(pieces: Sequence[Piece]) -> list[Piece]:
    ranks = np.maximum(
        np.cumsum([piece.kind == PieceType.NORMAL for piece in pieces]), 1
    )
    scores = -np.log(ranks * (1 / np.unique(ranks)).sum()).astype(np.float32)
    return [
        piece._replace(score=score) for piece, score in zip(pieces, scores, strict=True)
    ]


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(
        fields[_PIECE_TEXT].decode(),
        score,
        PieceType(fields.get(_PIECE_KIND, PieceType.NORMAL)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and value: varints as integers, all others as bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]
