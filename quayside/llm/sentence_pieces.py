"""SentencePiece encoding with unigram Viterbi segmentation (Kudo, 2018), and decoding.

Both run in a single scan. Each task splits its texts at boundaries that no piece can span, then
tokenises each distinct segment once, vectorised across all segments in a chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quayside.llm.arrays import (
    lengths_to_offsets,
    group_offsets,
    offsets_to_row_indices,
    concat_ranges,
    is_group_start,
)
from quayside.llm.documents import with_row_key
from quayside.llm.piece_model import PieceModel
from quayside.llm.tasks import Columns, map_chunks
from quayside.llm.text import unflatten_bytes, flatten_bytes

# Larger chunks have a higher share of duplicate words, which are only tokenised once.
_CHUNK_BYTES = 2**21


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips`` for each input row.

    Selects the highest-scoring segmentation, breaking ties by the longer last piece.
    Out-of-vocabulary characters fall back to UTF-8 bytes, or to the unknown id if the model has no
    byte pieces. A literal space marker is treated as out of vocabulary, so it is not mistaken for
    a space. ``round_trips`` indicates whether the ids decode back to the text. Null and empty texts
    produce no tokens, and all rows are encoded regardless of ``doc_id``.
    """

    def encode_pieces(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"].fill_null("")
        ids = _encode(texts, model)
        round_trips = pc.equal(_decode(ids, model), texts.cast(pa.large_binary()))
        return [chunk["doc_id"], ids, ids.value_lengths().cast(pa.int64()), round_trips]

    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trips boolean"
    texts = with_row_key(docs).select("doc_id", "text")
    return map_chunks(texts, encode_pieces, schema, size=_CHUNK_BYTES)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Space markers become spaces, and the dummy prefix added by encoding is stripped. Control ids
    are skipped, null and unknown ids decode to a double question mark, and invalid UTF-8 becomes
    the replacement character. A null list decodes to an empty string.
    """

    def decode_pieces(chunk: pa.RecordBatch) -> Columns:
        return [chunk["doc_id"], _decode(chunk["token_ids"], model).cast(pa.binary())]

    ids = encoded.selectExpr("bigint(doc_id)", "CAST(token_ids AS array<int>)")
    decoded = map_chunks(
        ids, decode_pieces, "doc_id long, bytes binary", sized_by="token_ids"
    )
    return decoded.selectExpr("doc_id", "make_valid_utf8(string(bytes)) AS text")


def _encode(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    if model.squeezes_spaces:
        texts = pc.replace_substring_regex(pc.utf8_trim(texts, " "), "  +", " ")
    data, offsets = flatten_bytes(texts)
    if model.adds_prefix:
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)

    is_boundary = np.zeros(len(data) + 1, bool)
    if not model.spans_words:
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    segments = unflatten_bytes(data, segment_offsets).dictionary_encode()
    ids, id_offsets = _viterbi(*flatten_bytes(segments.dictionary), model)

    dict_indices = segments.indices.to_numpy()
    lengths = np.diff(id_offsets)[dict_indices]
    text_offsets = lengths_to_offsets(lengths)[segment_offsets.searchsorted(offsets)]
    return pa.ListArray.from_arrays(
        text_offsets, ids[concat_ranges(id_offsets[dict_indices], lengths)]
    )


def _build_lattice(
    data: np.ndarray, limits: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and id of every matching piece and out-of-vocabulary character."""
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    starts, ends, ids = model.trie.prefixes(data, char_starts, limits[char_starts])
    unknown_ends = np.zeros(len(data), np.int64)
    unknown_ends[char_starts] = np.append(char_starts, len(data))[1:]
    unknown_ends[starts[unknown_ends[starts] == ends]] = 0
    unknown_starts = np.flatnonzero(unknown_ends)
    ids = np.append(ids, np.full(len(unknown_starts), model.unknown_id, np.int32))
    return (
        np.append(starts, unknown_starts),
        np.append(ends, unknown_ends[unknown_starts]),
        ids,
    )


def _viterbi(
    data: np.ndarray, offsets: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids on each segment's best path, and their per-segment offsets."""
    segment_indices = offsets_to_row_indices(offsets)
    starts, ends, ids = _build_lattice(data, offsets[1:][segment_indices], model)
    relative_offsets = np.arange(len(data)) - offsets[segment_indices]
    relative_offsets = relative_offsets.astype(
        np.min_scalar_type(relative_offsets.max(initial=0))
    )
    order = np.argsort(relative_offsets[starts], kind="stable")
    starts = starts[order]
    ends = ends[order]
    ids = ids[order]

    # Pieces with the same relative start offset have distinct ends, so updates never collide.
    best_scores = np.full(len(data) + 1, -np.inf)
    backpointers = np.zeros(len(data) + 1, np.int64)
    step_offsets = group_offsets(is_group_start(relative_offsets[starts])).tolist()
    for step in map(slice, step_offsets, step_offsets[1:]):
        path_scores = model.scores[ids[step]] + (
            best_scores[starts[step]] if step.start else 0
        )
        improved = np.flatnonzero(path_scores > best_scores[ends[step]])
        improved_ends = ends[step][improved]
        best_scores[improved_ends], backpointers[improved_ends] = (
            path_scores[improved],
            step.start + improved,
        )

    on_best_path = np.zeros(len(ids), bool)
    positions = offsets[1:]
    while len(positions):
        on_best_path[backpointers[positions]] = True
        positions = starts[backpointers[positions]]
        positions = positions[relative_offsets[positions] > 0]

    id_by_offset = np.full(len(data), -1, np.int32)
    id_by_offset[starts[on_best_path]] = ids[on_best_path]
    if model.byte_ids is not None:
        is_unknown = on_best_path & (ids == model.unknown_id)
        fallback = concat_ranges(
            starts[is_unknown], ends[is_unknown] - starts[is_unknown]
        )
        id_by_offset[fallback] = model.byte_ids[data[fallback]]
    return (
        id_by_offset[id_by_offset >= 0],
        lengths_to_offsets(id_by_offset >= 0)[offsets],
    )


def _decode(token_ids: pa.ListArray, model: PieceModel) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, piece_offsets = flatten_bytes(model.surfaces.take(ids))
    offsets = piece_offsets[lengths_to_offsets(token_ids.value_lengths().fill_null(0))]
    if model.adds_prefix:
        prefix_offsets = offsets[:-1][np.diff(offsets) > 0]
        first_ids = ids[piece_offsets.searchsorted(prefix_offsets, "right") - 1]
        prefix_offsets = prefix_offsets[model.starts_with_marker[first_ids]]
        data = np.delete(data, prefix_offsets)
        offsets = offsets - prefix_offsets.searchsorted(offsets)
    return unflatten_bytes(data, offsets)
