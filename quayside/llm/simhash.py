"""Near-duplicate detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes.
The index is keyed by (position, byte). Pairs are counted across its posting lists, filtered by
that minimum, and verified by exact Hamming distance.

A corpus-wide posting list would hold 1/256 of the corpus, so the index is partitioned into *cells*
whose members match at fixed byte positions. The free positions of an oversized cell are split into
``d + 1`` groups, each defining a child cell. Near-duplicates match in at least one group, so no edge
is lost. Fingerprints are deduplicated first, and each task emits a spanning forest, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_json

from quayside.llm.arrays import lengths_to_offsets, concat_ranges, is_group_start
from quayside.llm.documents import ROW_KEY, with_row_key
from quayside.llm.tasks import stored, make_text_udf
from quayside.llm.text import flatten_bytes, find_runs
from quayside.operators.frames import aggregate, union_all
from quayside.operators.graphs import connected_components
from quayside.operators.joins import join_dimension
from quayside.operators.ranking import top_n_per_group

_SEED = 42
_FINGERPRINT_BYTES = 8
_CELL_KEY = ["fixed", "fixed_bytes"]
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    Words are split on ASCII whitespace and ASCII-lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes (seed 42), counting duplicates. A text with too few words
    forms a single shingle; null texts and texts without words have fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes, counts = _shingle_hashes(texts, shingle_words)
        bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
        ]
        bits = 2 * np.hstack(bit_counts) > counts[:, None]
        return pa.array(
            np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
        )

    return make_text_udf(compute_fingerprints, "long")(text)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    starts, ends, word_offsets = find_runs(in_word, text_offsets)
    # Normalise to one space after each word so that every shingle is a contiguous slice.
    normalised = np.insert(data[in_word], np.cumsum(ends - starts), 0x20).tobytes()
    byte_offsets = lengths_to_offsets(ends - starts + 1)

    word_counts = np.diff(word_offsets)
    counts = np.where(
        word_counts >= shingle_words, word_counts - shingle_words + 1, word_counts > 0
    )
    shingle_starts = concat_ranges(word_offsets[:-1], counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), counts
    )
    spans = zip(
        memoryview(byte_offsets[shingle_starts]),
        memoryview(byte_offsets[shingle_ends] - 1),
        strict=True,
    )
    digest = xxhash.xxh64_intdigest
    hashes = (digest(normalised[start:end], _SEED) for start, end in spans)
    return np.fromiter(hashes, "<u8", len(shingle_starts)), counts


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint zero, which is
    matched like any other. Rows with a null id are included; a component of only such rows has a
    null id. Sharing an id does not by itself connect two rows.
    """
    grouped = _assign_components(with_row_key(docs), shingle_words, max_distance)
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Rows are returned unchanged. Ties, such as between duplicate rows, are broken by row content.
    """
    df = with_row_key(docs)
    representatives = top_n_per_group(
        _assign_components(df, shingle_words, max_distance), ["component"], ROW_KEY, 1
    )
    tiebreaker = to_json(col("document").dropFields("text")).alias("details")
    df = top_n_per_group(
        df.select(*ROW_KEY, "document", tiebreaker), ROW_KEY, ["details"], 1
    )
    return df.join(representatives, ROW_KEY, "left_semi").select("document.*")


def _assign_components(
    df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    df = stored(df.select(*ROW_KEY, "doc_id", fingerprint), "fingerprints")
    distinct_df = stored(
        aggregate(df, ["fingerprint"], "min(doc_id) AS first_id"), "fingerprints"
    )
    components = connected_components(
        build_fingerprint_edges(distinct_df, max_distance)
    )
    components = distinct_df.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    ).selectExpr("fingerprint", "first_id", "coalesce(root, fingerprint) AS component")
    components = stored(components, "components")
    component_ids = aggregate(
        components, ["component"], "min(first_id) AS component_id"
    )
    components = join_dimension(
        components, component_ids, ["component"], fact_key=["fingerprint"]
    )
    return join_dimension(df, components, ["fingerprint"], fact_key=ROW_KEY)


def build_fingerprint_edges(
    distinct_df: DataFrame, max_distance: int, cell_size: int = 256
) -> DataFrame:
    """Return ``fingerprint`` edges (``a``, ``b``) giving the same components as all matching pairs.

    Cells larger than ``cell_size`` are split until only ``max_distance`` byte positions are free,
    which caps their size at ``256 ** max_distance``. The components do not depend on ``cell_size``.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be between 0 and {_FINGERPRINT_BYTES - 1}")

    def build_cell_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _rebatch_by_cell(batches):
            fingerprints = cells["fingerprint"].to_numpy()
            roots = _find_component_roots(
                len(cells), *_find_near_pairs(cells, max_distance)
            )
            is_non_root = roots != np.arange(len(cells))
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
            )

    members = (
        _assign_cells(distinct_df, max_distance, cell_size)
        .repartition(*_CELL_KEY)
        .distinct()
    )
    return members.sortWithinPartitions(*_CELL_KEY).mapInArrow(
        build_cell_edges, "a long, b long"
    )


def _refine_masks(parent_mask: int, max_distance: int) -> list[int]:
    """Return the fixed-position bitmasks of a cell's children."""
    mask_bytes = np.array([parent_mask], "<i8").view(np.uint8)
    child_masks = np.tile(mask_bytes, (max_distance + 1, 1))
    for row, positions in enumerate(
        np.array_split(np.flatnonzero(mask_bytes == 0), len(child_masks))
    ):
        child_masks[row, positions] = 0xFF
    return child_masks.view("<i8").ravel().tolist()


def _assign_cells(
    distinct_df: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    assignments, masks = [], [0]
    members = distinct_df.selectExpr("fingerprint", "0L AS fixed")
    while masks:
        map_entries = ", ".join(
            f"{mask}L, array({', '.join(f'{child_mask}L' for child_mask in _refine_masks(mask, max_distance))})"
            for mask in masks
        )
        members = members.selectExpr(
            "fingerprint", f"explode(map({map_entries})[fixed]) AS fixed"
        )
        members = members.selectExpr("*", "fingerprint & fixed AS fixed_bytes")
        split_condition = (
            f"count > {cell_size} AND bit_count(~fixed) > {8 * max_distance}"
        )
        oversized_cells = stored(
            members.groupBy(*_CELL_KEY).count().filter(split_condition), "cells"
        )
        # Safe to collect: there are at most 256 distinct masks.
        masks = [
            row.fixed for row in oversized_cells.select("fixed").distinct().collect()
        ]
        assignments.append(
            members.join(oversized_cells, _CELL_KEY, "left_anti") if masks else members
        )
        members = members.join(oversized_cells, _CELL_KEY, "left_semi")
    return union_all(assignments)


def _is_cell_start(members: pa.RecordBatch) -> np.ndarray:
    return is_group_start(*(members[column].to_numpy() for column in _CELL_KEY))


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no cell spans multiple batches."""
    pending = []
    for batch in batches:
        members = pa.concat_batches([*pending, batch])
        last_cell_start = np.flatnonzero(_is_cell_start(members))[-1]
        pending = [members[last_cell_start:]]
        yield members[:last_cell_start]
    yield from pending


def _iter_posting_list_pairs(
    members: np.ndarray, posting_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of members that share a posting list, batched by their distance in the list."""
    order = np.argsort(posting_keys[members], kind="stable")
    members, posting_keys = members[order], np.append(posting_keys[members[order]], -1)
    indices, gap = np.arange(len(members)), 1
    while len(indices := indices[posting_keys[indices] == posting_keys[indices + gap]]):
        yield members[indices], members[indices + gap]
        gap += 1


def _count_filter(
    cells: pa.RecordBatch, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs within each cell that match in at least ``min_matches`` bytes."""
    cell_ids = np.cumsum(_is_cell_start(cells))
    fingerprint_bytes, mask_bytes = (
        cells[column].to_numpy().view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
        for column in ("fingerprint", "fixed")
    )
    matches_needed = min_matches - np.count_nonzero(mask_bytes, axis=1)
    yield from _iter_posting_list_pairs(np.flatnonzero(matches_needed <= 0), cell_ids)

    pair_keys = [np.zeros(0, np.int64)]
    for position in range(_FINGERPRINT_BYTES):
        members = np.flatnonzero((matches_needed > 0) & (mask_bytes[:, position] == 0))
        candidates = _iter_posting_list_pairs(
            members, cell_ids * 256 + fingerprint_bytes[:, position]
        )
        pair_keys.extend(left * len(cells) + right for left, right in candidates)
    pairs, match_counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    left, right = np.divmod(pairs, max(len(cells), 1))
    yield left[match_counts >= matches_needed[left]], right[
        match_counts >= matches_needed[left]
    ]


def _find_near_pairs(cells: pa.RecordBatch, max_distance: int) -> np.ndarray:
    fingerprints = cells["fingerprint"].to_numpy().view(np.uint64)
    verified = []
    for left, right in _count_filter(cells, _FINGERPRINT_BYTES - max_distance):
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        verified.append((left[is_match], right[is_match]))
    return np.hstack(verified)


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, using union-find."""
    roots = np.arange(num_nodes)
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
