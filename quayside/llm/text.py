"""Utilities for processing a chunk of texts as flat arrays of bytes, words and hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quayside.llm.arrays import lengths_to_offsets, splitmix64, concat_ranges

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Spans longer than this are rare and faster to hash individually.
_VECTORIZED_BYTES = 64

# (lead byte, min second byte, max second byte, UTF-8 length) of the non-ASCII whitespace and
# punctuation blocks: Latin-1, General Punctuation, and CJK Symbols and Punctuation.
_PUNCTUATION_BLOCKS = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Invert ``flatten_bytes`` into a large binary or large string array without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        data_type or pa.large_binary(), len(offsets) - 1, buffers
    )


def uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, based only on its content."""
    view = uint64_view(data)
    hashes = splitmix64(
        view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORIZED_BYTES, 8):
        remaining = lengths[pending] - offset
        block = (
            view[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = splitmix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-text offsets of the maximal runs of True within each text."""
    is_first, is_last = mask.copy(), mask.copy()
    is_first[1:] &= ~mask[:-1]
    is_last[:-1] &= ~mask[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(mask))]
    is_first[boundaries], is_last[boundaries - 1] = (
        mask[boundaries],
        mask[boundaries - 1],
    )
    starts = np.flatnonzero(is_first)
    return starts, np.flatnonzero(is_last) + 1, np.searchsorted(starts, offsets)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of ASCII letters, digits and non-ASCII characters other than punctuation."""
    mask = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    for lead_byte, min_second, max_second, length in _PUNCTUATION_BLOCKS:
        matches = np.flatnonzero(data[: 1 - length] == lead_byte)
        matches = matches[
            (data[matches + 1] >= min_second) & (data[matches + 1] <= max_second)
        ]
        mask[matches[:, None] + np.arange(length)] = False
    return mask


class Tokens(NamedTuple):
    """Words or shingles, stored as hashes, byte spans within each text, and per-text offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def shingles(self, width: int) -> Tokens:
        """Return the shingles (n-grams) of ``width`` consecutive tokens within each text."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        first = concat_ranges(self.bounds[:-1], counts)
        rolling_hashes = self.hashes
        for offset in range(1, width):
            rolling_hashes = (
                rolling_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
                + self.hashes[offset:]
            )
        ends = self.ends[first + width - 1]
        return Tokens(
            splitmix64(rolling_hashes[first]),
            self.starts[first],
            ends,
            lengths_to_offsets(counts),
        )


def tokenize_words(texts: pa.Array) -> Tokens:
    """Split valid UTF-8 texts into alphanumeric tokens with case-insensitive hashes."""
    data, text_offsets = flatten_bytes(texts)
    starts, ends, token_offsets = find_runs(is_word_byte(data), text_offsets)
    # Lowercasing can change the byte length, so lowercase each word with its trailing separator.
    splits = np.append(starts, len(data))
    lowered, lowered_splits = flatten_bytes(
        pc.utf8_lower(unflatten_bytes(data, splits, pa.large_string()))
    )
    hashes = hash_spans(
        lowered, lowered_splits[:-1], np.diff(lowered_splits) - (splits[1:] - ends)
    )
    text_starts = np.repeat(text_offsets[:-1], np.diff(token_offsets))
    return Tokens(hashes, starts - text_starts, ends - text_starts, token_offsets)
