"""Exact substring deduplication using a range-partitioned suffix array.

A *window* is a substring of ``min_bytes`` bytes. Shuffling one suffix per window would move
hundreds of times the corpus size, so the array is sparse: each window selects its minimizer, the
suffix within it whose prefix has the smallest hash. Equal windows make the same selection, and
adjacent windows usually share a suffix. A *run* is one such suffix together with the bytes of all
windows that selected it.

1. Runs with a unique prefix cannot match and are filtered out before the shuffle.
2. The remaining runs are range-partitioned by prefix, using sampled boundaries.
3. Each bucket sorts its suffixes, and separately the reversed bytes preceding them, with multikey
   quicksort. Two windows are equal if their runs share a long enough prefix in both orders.
4. A bucket's first and last prefixes may also occur in other buckets. Those runs are compared
   across the boundaries in another pass, after being split into narrower runs with longer
   prefixes. This handles skew: a passage found in a third of all documents is spread over as many
   buckets as needed, and each bucket forwards a single copy.

Hashes are only used to select and prune suffixes. Every match is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, octet_length

from quayside.llm.arrays import (
    group_offsets,
    is_duplicated,
    splitmix64,
    sliding_argmin,
    is_group_start,
)
from quayside.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    remove_document_spans,
    with_row_key,
    with_spans,
)
from quayside.llm.string_sort import multikey_quicksort
from quayside.llm.tasks import Columns, arrow_schema, map_chunks, stored
from quayside.llm.text import flatten_bytes, hash_spans
from quayside.operators.frames import aggregate, union_all

# A row with a context is a run awaiting comparison, whose suffix starts ``offset`` bytes into the
# context. A row with a null context is a confirmed repeated interval.
_WORK_ITEM_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, end int, offset int, context binary"

_BYTE_HASHES = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_MAX_INITIAL_PREFIX_BYTES = 64
_RUN_SPLIT_FACTOR = 8
_WINDOWS_PER_BATCH = 2**16


class _Runs(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offset: np.ndarray
    lead_hash: np.ndarray

    def take(self, mask: np.ndarray) -> _Runs:
        return _Runs(*(column[mask] for column in self))


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_runs: int = 2**15,
    min_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``document`` (the original row) and ``spans`` for each row.

    Spans are the maximal UTF-8 byte ranges covered by substrings of ``min_bytes`` bytes that also
    occur elsewhere, in the same row or another. Every occurrence is marked, and duplicate rows
    count as separate occurrences. Null, empty and shorter texts have no spans. Null or duplicate
    ``doc_id`` values have no effect. Each bucket holds about ``bucket_runs`` runs, each shorter
    than twice ``min_bytes``; the bucket size does not affect the result.

    A repeat can contain many words and still be shorter than ``min_bytes``. If ``min_words`` is
    set, a second search adds ``passages``: the spans ``remove_repeated_passages`` would remove.
    """
    if min_bytes < 1 or bucket_runs < 64:
        raise ValueError("min_bytes must be positive, and bucket_runs at least 64")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    annotated_df = keyed_df = with_row_key(docs)
    if min_words:
        intervals_df = _find_repeated_intervals(
            keyed_df, _min_passage_bytes(min_words, min_bytes), bucket_runs
        )
        passages = _filter_long_spans(min_words, min_bytes)
        annotated_df = (
            with_spans(keyed_df, intervals_df)
            .withColumn("passages", passages)
            .drop("spans")
        )
    return with_spans(
        annotated_df, _find_repeated_intervals(keyed_df, min_bytes, bucket_runs)
    ).drop(*ROW_KEY)


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove the ``find_repeats`` spans from each text, preserving all rows and columns."""
    return remove_document_spans(find_repeats(docs, min_bytes))


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 51,
    min_bytes: int = 400,
    window_bytes: int | None = None,
) -> DataFrame:
    """Remove repeats that meet a word or byte threshold, preserving all rows and columns.

    Fifty words of prose take only about 300 bytes, so ``remove_repeats`` misses many such passages,
    while a smaller window would also remove common phrases and notices. This function runs
    ``find_repeats`` with a window of ``window_bytes`` and removes only spans with at least
    ``min_words`` whitespace-separated words or ``min_bytes`` bytes. The window defaults to the
    shortest possible such repeat, assuming one byte per word and per separator; a larger window
    misses repeats shorter than itself. Edge cases are handled as in ``find_repeats``.
    """
    if window_bytes is None:
        window_bytes = _min_passage_bytes(min_words, min_bytes)
    if window_bytes > min_bytes:
        raise ValueError("window_bytes must not exceed min_bytes")
    annotated_df = find_repeats(docs, window_bytes)
    return remove_document_spans(
        annotated_df.withColumn("spans", _filter_long_spans(min_words, min_bytes))
    )


def _min_passage_bytes(min_words: int, min_bytes: int) -> int:
    return min(2 * min_words - 1, min_bytes)


def _filter_long_spans(min_words: int, min_bytes: int) -> Column:
    """Keep the ``spans`` of ``text`` with at least ``min_words`` words or ``min_bytes`` bytes."""
    passage = "make_valid_utf8(string(substring(bytes, span.start + 1, span.end - span.start)))"
    is_long = rf"""span.end - span.start >= {min_bytes}
                   OR regexp_count({passage}, r'\S+') >= {min_words}"""
    # The outer lambda casts each text to binary once instead of once per span.
    return expr(
        f"transform(array(binary(text)), bytes -> filter(spans, span -> {is_long}))[0]"
    )


def _find_repeated_intervals(
    keyed_df: DataFrame, min_bytes: int, bucket_runs: int
) -> DataFrame:
    """Return intervals, by row key, that cover all repeated substrings of ``min_bytes`` bytes."""
    prefix_len = min(_MAX_INITIAL_PREFIX_BYTES, 2 ** max(0, min_bytes.bit_length() - 3))
    texts_df = keyed_df.select(*ROW_KEY, "text").filter(
        octet_length("text") >= min_bytes
    )
    passes = [_numbered(_find_candidate_runs(texts_df, min_bytes, prefix_len))]
    while run_count := (runs_df := passes[-1].filter("offset IS NOT NULL")).count():
        next_prefix_len = min_bytes - (min_bytes - prefix_len) // _RUN_SPLIT_FACTOR
        num_buckets = -(-run_count // bucket_runs)
        passes.append(
            _numbered(
                _sort_buckets(
                    runs_df, num_buckets, min_bytes, prefix_len, next_prefix_len
                )
            )
        )
        prefix_len = next_prefix_len
    return union_all(passes).filter("offset IS NULL")


def _numbered(df: DataFrame) -> DataFrame:
    """Materialize a tiebreaker ID so range boundaries split equal runs consistently on retry."""
    return stored(df.withColumn("number", monotonically_increasing_id()), "suffixes")


def _find_candidate_runs(
    texts_df: DataFrame, min_bytes: int, prefix_len: int
) -> DataFrame:
    """Return the runs that may share a prefix with another run, plus any periodic intervals."""

    def hash_prefixes(chunk: pa.RecordBatch) -> Columns:
        runs, _ = _extract_runs(*flatten_bytes(chunk["text"]), min_bytes, prefix_len)
        keys = chunk.select(ROW_KEY).take(runs.text)
        return [*keys.columns, runs.start, runs.lead_hash.view(np.int64)]

    def build_work_items(chunk: pa.RecordBatch) -> Columns:
        data, text_offsets = flatten_bytes(chunk["text"])
        runs, periodic = _extract_runs(data, text_offsets, min_bytes, prefix_len)
        singletons = chunk["lone"]
        singletons = (
            np.repeat(text_offsets[:-1], singletons.value_lengths().fill_null(0))
            + singletons.flatten().to_numpy()
        )
        runs = runs.take(~np.isin(text_offsets[runs.text] + runs.start, singletons))
        spans = zip(
            text_offsets[runs.text] + runs.start,
            text_offsets[runs.text] + runs.end,
            strict=True,
        )
        nulls = [None] * len(periodic)
        return [
            *chunk.select(ROW_KEY).take(np.append(runs.text, periodic[:, 0])).columns,
            np.append(runs.start, periodic[:, 1]),
            np.append(runs.end, periodic[:, 2]),
            runs.offset.tolist() + nulls,
            [data[start:end].tobytes() for start, end in spans] + nulls,
        ]

    prefixes_df = map_chunks(
        texts_df, hash_prefixes, f"{ROW_KEY_SCHEMA}, start int, lead_hash long"
    )
    # Listing singleton runs avoids a join on the hash, so frequent prefixes do not cause skew.
    location_aggs = [f"min({column}) AS {column}" for column in (*ROW_KEY, "start")]
    singletons_df = aggregate(
        prefixes_df, ["lead_hash"], *location_aggs, "count(*) AS runs"
    ).filter("runs = 1")
    singletons_df = aggregate(singletons_df, ROW_KEY, "collect_list(start) AS lone")
    return map_chunks(
        texts_df.join(singletons_df, ROW_KEY, "left"),
        build_work_items,
        _WORK_ITEM_SCHEMA,
    )


def _select_suffixes(
    data: np.ndarray, min_bytes: int, prefix_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the minimizer changes, and the suffix selected at each."""
    windows, suffixes = [], []
    for batch_start in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH):
        hashes = _BYTE_HASHES.take(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + min_bytes - 1]
        )
        for level in range(prefix_len.bit_length() - 1):
            hashes = (
                hashes[: -(2**level)] * (_BYTE_HASHES[level] | 1) + hashes[2**level :]
            )
        minimizers = sliding_argmin(hashes, min_bytes - prefix_len + 1)
        changes = np.flatnonzero(is_group_start(minimizers))
        windows.append(batch_start + changes)
        suffixes.append(batch_start + minimizers[changes].astype(np.int64))
    changes = is_group_start(suffixes := np.concatenate(suffixes))
    return np.concatenate(windows)[changes], suffixes[changes]


def _extract_runs(
    data: np.ndarray, text_offsets: np.ndarray, min_bytes: int, prefix_len: int
) -> tuple[_Runs, np.ndarray]:
    """Extract runs and periodic (text, start, end) intervals from texts of at least ``min_bytes``."""
    changes, suffixes = _select_suffixes(data, min_bytes, prefix_len)
    starts = np.union1d(changes, text_offsets[:-1])
    suffix_starts = suffixes[np.searchsorted(changes, starts, "right") - 1]
    text_ids = np.searchsorted(text_offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)) + min_bytes - 1, text_offsets[text_ids + 1]
    )
    prefix_hashes = hash_spans(
        data, suffix_starts, np.full(len(suffix_starts), prefix_len)
    )
    keep_mask = ends - starts >= min_bytes

    # Text with a short period produces one identical run per period. Keep only the first.
    periodic = []
    groups = group_offsets(
        is_group_start(text_ids, prefix_hashes, suffix_starts - starts, ends - starts)
    )
    for group in np.flatnonzero((np.diff(groups) > 1) & keep_mask[groups[:-1]]):
        first, last = groups[group], groups[group + 1] - 1
        segment = data[starts[first] : ends[last]]
        period = starts[first + 1] - starts[first]
        mismatches = starts[first] + np.flatnonzero(
            segment[:-period] != segment[period:]
        )
        equals_next = mismatches.searchsorted(
            starts[first:last]
        ) == mismatches.searchsorted(ends[first:last])
        keep_mask[first + 1 : last + 1] = ~equals_next
        edges = first + np.flatnonzero(
            np.diff(equals_next, prepend=False, append=False)
        )
        text_start = text_offsets[text_ids[first]]
        for start_run, end_run in edges.reshape(-1, 2):
            periodic.append(
                (
                    text_ids[first],
                    starts[start_run] - text_start,
                    ends[end_run] - text_start,
                )
            )

    runs = _Runs(
        text_ids,
        starts - text_offsets[text_ids],
        ends - text_offsets[text_ids],
        suffix_starts - starts,
        prefix_hashes,
    )
    return runs.take(keep_mask), np.array(periodic, np.int64).reshape(-1, 3)


def _sort_buckets(
    runs_df: DataFrame,
    num_buckets: int,
    min_bytes: int,
    prefix_len: int,
    next_prefix_len: int,
) -> DataFrame:
    """Return the intervals repeated within each bucket and the runs to compare across buckets."""
    output_schema = arrow_schema(_WORK_ITEM_SCHEMA)

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        bucket = pa.concat_batches(batches)
        data, context_offsets = flatten_bytes(bucket["context"])
        suffix_offsets = bucket["offset"].to_numpy().astype(np.int64)
        suffix_starts = context_offsets[:-1] + suffix_offsets
        forward = multikey_quicksort(
            data, suffix_starts, context_offsets[1:] - suffix_starts
        )
        backward = multikey_quicksort(
            data[::-1], len(data) - suffix_starts, suffix_offsets
        )

        first, last = _find_repeated_windows(
            forward, backward, suffix_offsets, np.diff(context_offsets), min_bytes
        )
        matched = np.flatnonzero(last >= 0)
        starts = bucket["start"].to_numpy()[matched]
        intervals = [starts + first[matched], starts + last[matched] + min_bytes]
        nulls = [None] * len(matched)
        keys = bucket.select(ROW_KEY).take(matched).columns
        yield pa.record_batch([*keys, *intervals, nulls, nulls], schema=output_schema)

        if num_buckets > 1:
            order, lcp = forward
            prefix_ids = np.cumsum(lcp < prefix_len)
            boundary_runs = bucket.take(
                order[(prefix_ids == prefix_ids[0]) | (prefix_ids == prefix_ids[-1])]
            )
            subruns = _split_runs(
                boundary_runs, min_bytes, min_bytes - next_prefix_len + 1
            )
            yield pa.record_batch(
                [*map(list, zip(*subruns, strict=True))], schema=output_schema
            )

    if num_buckets > 1:
        prefix = expr(f"substring(context, offset + 1, {prefix_len})")
        runs_df = runs_df.repartitionByRange(num_buckets, prefix, "number")
    else:
        runs_df = runs_df.repartition(1)
    return runs_df.mapInArrow(sort_bucket, _WORK_ITEM_SCHEMA)


def _find_repeated_windows(
    forward: tuple[np.ndarray, np.ndarray],
    backward: tuple[np.ndarray, np.ndarray],
    suffix_offsets: np.ndarray,
    lengths: np.ndarray,
    min_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's first and last window that also occurs in another run, or -1 if none.

    All windows of a run overlap, so these two cover every window between them.
    """
    first, last = np.full((2, len(suffix_offsets)), -1)
    forward_rank = np.argsort(forward[0])
    backward_rank = np.argsort(backward[0])
    last_offsets = suffix_offsets - (lengths - min_bytes)
    for bytes_before in range(suffix_offsets.max() + 1):
        runs = np.flatnonzero(
            (last_offsets <= bytes_before) & (bytes_before <= suffix_offsets)
        )
        forward_groups = np.cumsum(forward[1] < min_bytes - bytes_before)[
            forward_rank[runs]
        ]
        backward_groups = np.cumsum(backward[1] < bytes_before)[backward_rank[runs]]
        runs = runs[
            is_duplicated(forward_groups * (len(suffix_offsets) + 1) + backward_groups)
        ]
        first[runs] = suffix_offsets[runs] - bytes_before
        last[runs] = np.maximum(last[runs], first[runs])
    return first, last


def _split_runs(runs: pa.RecordBatch, min_bytes: int, max_windows: int) -> list[tuple]:
    """Split runs into distinct subruns of at most ``max_windows`` windows, with earlier suffixes.

    Split points depend only on a window's offset from the suffix, so equal windows stay together.
    """
    distinct: dict[tuple[int, bytes], tuple] = {}
    for run in {
        (run["offset"], run["context"]): run for run in runs.to_pylist()
    }.values():
        offset, context = run["offset"], run["context"]
        for first in range(
            offset % max_windows - max_windows + 1,
            len(context) - min_bytes + 1,
            max_windows,
        ):
            segment = context[max(first, 0) : first + max_windows + min_bytes - 1]
            first = max(first, 0)
            start = run["start"] + first
            key = ((offset - first) % max_windows, segment)
            distinct[key] = (
                run["row_id"],
                run["row_hash"],
                start,
                start + len(segment),
                *key,
            )
    return list(distinct.values())
