"""Detect near-duplicates of passages from earlier documents using MinHash over compact windows.

1. For each hash function, compute the compact windows of a text's word shingles. These represent
   the MinHash values of all its sufficiently long subsequences.
2. Interval-join the windows within each LSH band to group subsequences that share a signature. A
   single MinHash is not selective enough: in a large corpus, most shingles occur elsewhere.
3. Drop groups with a unique signature and match the rest to the earliest group with the same
   signature. A passage in n documents thus produces n matches instead of n^2, each pointing to the
   copy that is retained.
4. Merge the matches between each pair of documents into candidate segments. Only these segments
   are extracted from the texts and verified by exact Jaccard similarity.
5. The earliest group may fail verification where a later one would pass, so index the ambiguous
   ("contested") segments, whose signatures occur in further groups, by shingle. A minimum-length
   passage shares both boundary shingles with its match, and at least one of any few others. Each
   passage not yet marked for removal probes the index with the rarest such choice, and is verified
   against progressively more postings ("holders") until it is marked or none remain.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.llm.arrays import (
    lengths_to_offsets,
    group_offsets,
    is_duplicated,
    offsets_to_row_indices,
    concat_ranges,
    is_group_start,
)
from quayside.llm.compact_windows import signature_groups
from quayside.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    remove_document_spans,
    with_row_key,
    with_spans,
)
from quayside.llm.tasks import Columns, iter_chunk_slices, map_chunks, stored
from quayside.llm.text import Tokens, unflatten_bytes, flatten_bytes, tokenize_words
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import join_dimension

# The upper 32 bits of the row hash are enough to distinguish rows with the same ID.
_TAG_EXPR = "int(shiftright(row_hash, 32)) AS tag"
_GROUP_DTYPE = np.dtype(
    [
        ("row_id", "<i8"),
        ("tag", "<i4"),
        ("signature", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
    ]
)
_GROUP_SCHEMA = "row_id long, tag int, signature long, start int, end int"
_PAIR_KEY = ["row_id", "tag", "source_id", "source_tag"]
_OFFSETS_SCHEMA = "start int, end int, source_start int, source_end int"
_GROUP_KEY = ["row_id", "tag", "start"]
_PROBE_SCHEMA = f"{_GROUP_SCHEMA}, holders long"
_PASSAGE_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, source_id long, {_OFFSETS_SCHEMA}, similarity double"
)
_EARLIEST_SOURCE_EXPR = "min(struct(row_id, tag, start, end)) AS source"
_MATCH_COLUMNS = [
    *_GROUP_KEY,
    "end",
    "source.row_id AS source_id",
    *(f"source.{name} AS source_{name}" for name in ("tag", "start", "end")),
]

# Bands are independent, so process a few at a time to limit shuffle disk usage.
_BANDS_PER_SHUFFLE = 4
_GROUPS_PER_BUCKET = 2**17
_PACKED_TEXT_BYTES = 2**23
# Extra bytes extracted on each side of a segment to detect whether it starts or ends mid-word.
_MARGIN = 4
# Each pass multiplies the number of postings checked per shingle by this factor.
_WIDENING = 32
_PASSAGES_PER_BATCH = 2**14


@dataclass(frozen=True)
class PassageRule:
    """Thresholds and LSH settings for matching near-duplicate passages.

    Passages of at least ``min_words`` words match if the Jaccard similarity of their shingle sets
    is at least ``similarity``. Exact duplicates always share a signature. The number of bands, each
    with ``band_hashes`` hash functions, is chosen so that a match right at the threshold shares no
    signature with probability at most ``miss_rate``.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    miss_rate: float = 0.01
    band_hashes: int = 3

    def __post_init__(self):
        if (
            not 1 <= self.shingle_words <= self.min_words
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "A shingle must fit in a passage, and the similarity be in (0, 1]"
            )
        if self.band_hashes < 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "A band must have a hash function, and the miss rate be in (0, 1)"
            )

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - self.similarity**self.band_hashes
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """Minimum shared shingles: equal-size sets need 2s / (1 + s) overlap for similarity s."""
        return math.ceil(
            2 * self.similarity / (1 + self.similarity) * self.min_shingles - 1e-9
        )


def find_near_passages(docs: DataFrame, rule: PassageRule | None = None) -> DataFrame:
    """Find passages that are near-duplicates of a passage in an earlier document.

    Returns one row per input row: ``doc_id``, ``text``, ``document``, ``passages`` and ``spans``.

    Each passage has UTF-8 byte offsets ``start`` and ``end``, the offsets of its match in document
    ``source_id``, and their ``similarity``. It starts and ends with a shared shingle. The spans are
    the union of the passages. Sources come earlier in ID order, so the first occurrence of a
    passage has no span. Duplicates within a single document are not detected.

    Null, empty and short texts have no passages. Null IDs sort last, and ties on ID are broken by a
    hash of the text. Rows with the same ID and text count as one document.
    """
    rule = rule or PassageRule()
    keyed_docs = with_row_key(docs)
    texts = keyed_docs.select(*ROW_KEY, "text")
    candidates = _find_minhash_candidates(texts, rule)
    verified = stored(_verify_candidates(candidates, texts, rule), "passages")
    verified = _add_missed_passages(
        _find_ambiguous_texts(texts, candidates, verified), verified, rule
    )
    passage_expr = f"""struct(start, end, nullif(source_id, {2**63 - 1}) AS source_id,
                         source_start, source_end, similarity)"""
    passages = aggregate(
        verified, ROW_KEY, f"sort_array(collect_set({passage_expr})) AS passages"
    )
    annotated = with_spans(keyed_docs, verified).join(passages, ROW_KEY, "left")
    return annotated.withColumn("passages", expr("coalesce(passages, array())")).drop(
        *ROW_KEY
    )


def remove_near_passages(docs: DataFrame, rule: PassageRule | None = None) -> DataFrame:
    """Remove the ``find_near_passages`` spans from each text, preserving all rows and columns."""
    return remove_document_spans(find_near_passages(docs, rule))


def _find_minhash_candidates(texts: DataFrame, rule: PassageRule) -> DataFrame:
    num_spaces_expr = "octet_length(text) - octet_length(replace(text, ' '))"
    estimated_words = (
        texts.selectExpr(
            f"sum(greatest({num_spaces_expr}, octet_length(text) / 8))"
        ).first()[0]
        or 0
    )
    windows_per_hash = estimated_words * 2 / (rule.min_shingles + 1)
    hash_ids = np.arange(rule.bands * rule.band_hashes).reshape(rule.bands, -1)
    groups = []
    for bands in np.array_split(hash_ids, -(-rule.bands // _BANDS_PER_SHUFFLE)):
        iter_groups = partial(_iter_signature_groups, rule=rule, bands=bands)
        collisions = _find_colliding_groups(
            texts.selectExpr("*", _TAG_EXPR), iter_groups, windows_per_hash * bands.size
        )
        groups.append(stored(collisions, "signatures"))
    candidates = [
        stored(_build_candidate_pairs(_find_earliest_matches(df)), "candidates")
        for df in groups
    ]
    return stored(_build_candidate_pairs(union_all(candidates)), "candidates")


def _iter_signature_groups(
    chunk: pa.RecordBatch, rule: PassageRule, bands: np.ndarray
) -> Iterator[np.ndarray]:
    shingles = tokenize_words(chunk["text"]).shingles(rule.shingle_words)
    for band in bands:
        row_idx, signatures, first, last = signature_groups(
            shingles.hashes, shingles.bounds, rule.min_shingles, band
        )
        keys = (chunk[name].to_numpy()[row_idx] for name in ("row_id", "tag"))
        offsets = shingles.starts[first], shingles.ends[last]
        yield np.rec.fromarrays(
            [*keys, signatures.view(np.int64), *offsets], dtype=_GROUP_DTYPE
        )


def _find_ambiguous_texts(
    texts: DataFrame, candidates: DataFrame, verified: DataFrame
) -> DataFrame:
    """Return texts with ambiguous (``contested``) segments not in an exact match (``copied``)."""
    ambiguous = candidates.where("is_contested").selectExpr(
        "row_id", "tag", "struct(start, end) AS contested"
    )
    exact_matches = verified.where("similarity = 1").selectExpr(
        "row_id", _TAG_EXPR, "struct(start, end) copied"
    )
    agg_exprs = "collect_set(contested) AS contested", "collect_set(copied) AS copied"
    segments = aggregate(
        union_all([ambiguous, exact_matches]), _PAIR_KEY[:2], *agg_exprs
    )
    is_covered_expr = (
        "exists(copied, copy -> copy.start <= own.start AND own.end <= copy.end)"
    )
    segments = segments.where(f"exists(contested, own -> NOT {is_covered_expr})")
    texts = texts.selectExpr("*", _TAG_EXPR).join(
        segments.hint("shuffle_hash"), _PAIR_KEY[:2]
    )
    return stored(texts.dropDuplicates(_PAIR_KEY[:2]), "contested")


def _add_missed_passages(
    texts: DataFrame, verified: DataFrame, rule: PassageRule
) -> DataFrame:
    """Extend ``verified`` with passages found by matching ambiguous segments against each other."""
    total_bytes_df = texts.selectExpr(
        "sum(array_max(contested.end) - array_min(contested.start))"
    )
    index = _find_colliding_groups(
        texts,
        partial(_build_shingle_index, rule=rule),
        (total_bytes_df.first()[0] or 0) / 6,
    )
    index = stored(index, "shingles")
    stats = "count(*) AS holders", "min(struct(row_id, tag)) AS earliest"
    stats = stored(aggregate(index, ["signature"], *stats), "holders")
    seen_shingles = join_dimension(index, stats, ["signature"], fact_key=_GROUP_KEY)
    seen_shingles = seen_shingles.where("struct(row_id, tag) != earliest")
    seen_shingles = aggregate(
        seen_shingles, _PAIR_KEY[:2], "collect_set(struct(signature, holders)) AS seen"
    )
    pending = texts.join(seen_shingles.hint("merge"), _PAIR_KEY[:2]).drop("copied")
    pending = stored(pending, "searching")
    max_postings = 1

    def build_chunk_probes(chunk: pa.RecordBatch) -> Columns:
        return _build_probes(chunk, rule)

    while True:
        probes = map_chunks(
            with_spans(pending, verified), build_chunk_probes, _PROBE_SCHEMA
        )
        probes = stored(probes.where(f"holders > {max_postings}"), "probes")
        if probes.isEmpty():
            return verified
        max_postings *= _WIDENING
        candidates = stored(
            _build_candidate_pairs(_match_probes(probes, index, max_postings)),
            "candidates",
        )
        new_passages = _verify_candidates(
            candidates, texts.select(*ROW_KEY, "text"), rule
        )
        verified = verified.unionByName(
            stored(_filter_redundant_passages(new_passages, verified), "passages")
        )
        pending = pending.join(
            probes.where(f"holders > {max_postings}"), _PAIR_KEY[:2], "semi"
        )


def _build_shingle_index(
    chunk: pa.RecordBatch, rule: PassageRule
) -> Iterator[np.ndarray]:
    """Yield groups for the shingles of ambiguous minimum-length passages not in an exact match."""
    shingles = tokenize_words(chunk["text"]).shingles(rule.shingle_words)
    starts, offsets = _min_length_passages(shingles, rule.min_shingles)
    starts = starts[
        _is_within_intervals(*offsets, chunk["contested"])
        & ~_is_within_intervals(*offsets, chunk["copied"])
    ]
    lengths = np.minimum(
        np.diff(starts, append=len(shingles.hashes)), rule.min_shingles
    )
    yield _build_context_groups(chunk, shingles, concat_ranges(starts, lengths), rule)[
        0
    ]


def _build_probes(chunk: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Select probe shingles for ambiguous passages with words not yet marked for removal.

    Any text that matches such a passage must contain at least one of its probe shingles.
    """
    words = tokenize_words(chunk["text"])
    width = rule.min_shingles
    shingles = words.shingles(rule.shingle_words)
    # A shingle that does not occur in an earlier text gets a posting count of zero.
    signatures, counts = (
        column.to_numpy() for column in chunk["seen"].flatten().flatten()
    )
    seen_keys = pd.Index(
        signatures + np.repeat(np.arange(len(chunk)), chunk["seen"].value_lengths())
    )
    seen_idx = seen_keys.get_indexer(
        shingles.hashes.view(np.int64) + offsets_to_row_indices(shingles.bounds)
    )
    posting_counts = np.append(counts, 0)[seen_idx]

    starts, offsets = _min_length_passages(shingles, width)
    word_starts, _ = _min_length_passages(words, rule.min_words)
    unmarked_cumsum = lengths_to_offsets(
        ~_is_within_intervals(*_min_length_passages(words, 1)[1], chunk["spans"])
    )
    shared_cumsum = lengths_to_offsets(posting_counts > 0)
    starts = starts[
        _is_within_intervals(*offsets, chunk["contested"])
        & (unmarked_cumsum[word_starts + rule.min_words] > unmarked_cumsum[word_starts])
        & (shared_cumsum[starts + width] - shared_cumsum[starts] >= rule.min_shared)
    ]

    is_probe = np.zeros(len(posting_counts), bool)
    sort_keys = posting_counts << 32 | np.arange(len(posting_counts))
    for batch_start in range(0, len(starts), _PASSAGES_PER_BATCH):
        passages = sort_keys[
            starts[batch_start : batch_start + _PASSAGES_PER_BATCH, None]
            + np.arange(width)
        ]
        boundary = np.minimum(passages[:, 0], passages[:, -1])
        rarest = np.sort(passages)[:, : width - rule.min_shared + 1]
        use_boundary = boundary >> 32 <= (rarest >> 32).sum(axis=1)
        is_probe[
            np.append(boundary[use_boundary], rarest[~use_boundary]) & 0xFFFFFFFF
        ] = True
    groups, probe_idx = _build_context_groups(
        chunk, shingles, np.flatnonzero(is_probe & (posting_counts > 0)), rule
    )
    return [
        *(groups[name].copy() for name in _GROUP_DTYPE.names),
        posting_counts[probe_idx],
    ]


def _min_length_passages(
    tokens: Tokens, width: int
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Return the start index and byte offsets of every sliding window of ``width`` tokens.

    Offsets are packed with the row index, as ``_is_within_intervals`` expects.
    """
    starts = concat_ranges(
        tokens.bounds[:-1], np.maximum(np.diff(tokens.bounds) - width + 1, 0)
    )
    row_bits = offsets_to_row_indices(tokens.bounds)[starts] << 32
    return starts, (
        row_bits | tokens.starts[starts],
        row_bits | tokens.ends[starts + width - 1],
    )


def _build_context_groups(
    chunk: pa.RecordBatch, shingles: Tokens, shingle_idx: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Build a group for the context around each selected shingle, merging nearby repeats.

    Returns the groups and the index of the first selected shingle in each.
    """
    radius = 2 * rule.min_shingles
    shingle_idx = shingle_idx[np.argsort(shingles.hashes[shingle_idx], kind="stable")]
    row_idx, signatures = offsets_to_row_indices(shingles.bounds)[
        shingle_idx
    ], shingles.hashes[shingle_idx].view(np.int64)
    offsets = group_offsets(
        is_group_start(row_idx, signatures)
        | (np.diff(shingle_idx, prepend=0) > 2 * radius)
    )
    group_first = offsets[:-1]
    group_last = offsets[1:] - 1
    row_idx = row_idx[group_first]
    first = np.maximum(shingle_idx[group_first] - radius, shingles.bounds[row_idx])
    last = np.minimum(
        shingle_idx[group_last] + radius, shingles.bounds[row_idx + 1] - 1
    )
    keys = (chunk[name].to_numpy()[row_idx] for name in ("row_id", "tag"))
    columns = [
        *keys,
        signatures[group_first],
        shingles.starts[first],
        shingles.ends[last],
    ]
    return np.rec.fromarrays(columns, dtype=_GROUP_DTYPE), shingle_idx[group_first]


def _match_probes(probes: DataFrame, index: DataFrame, max_postings: int) -> DataFrame:
    """Join each probe to its shingle's postings in earlier documents.

    If a shingle has more than ``max_postings`` postings, they are hashed into that many buckets and
    only the earliest in each bucket is used.
    """
    probe_keys = probes.select("signature", "holders").distinct()
    hash_expr = f"xxhash64({', '.join(_GROUP_KEY)})"
    sources = join_dimension(
        index, probe_keys, ["signature"], fact_key=_GROUP_KEY
    ).selectExpr(
        "*",
        f"IF(holders > {max_postings}, pmod({hash_expr}, {max_postings}), {hash_expr}) AS lot",
    )
    sources = aggregate(sources, ["signature", "lot"], _EARLIEST_SOURCE_EXPR)
    sources = aggregate(sources, ["signature"], "collect_list(source) AS sources")
    return (
        join_dimension(probes, sources, ["signature"], fact_key=_GROUP_KEY)
        .selectExpr(*_GROUP_DTYPE.names, "explode(sources) AS source")
        .where("struct(source.row_id, source.tag) < struct(row_id, tag)")
        .selectExpr(*_MATCH_COLUMNS, "true AS is_contested")
    )


def _filter_redundant_passages(passages: DataFrame, verified: DataFrame) -> DataFrame:
    """Drop passages already covered by ``verified`` and by passages with earlier sources."""
    fields = ["source_id", "start", "end", "source_start", "source_end", "similarity"]
    earliest_expr = f"min(struct({', '.join(fields)})) AS passage"
    passages = aggregate(passages, [*ROW_KEY, "start", "end"], earliest_expr)
    passages = aggregate(
        passages, ROW_KEY, "sort_array(collect_list(passage)) AS passages"
    )

    def drop_covered(chunk: pa.RecordBatch) -> Columns:
        results = []
        for row in chunk.to_pylist():
            is_covered = np.zeros(
                max(passage["end"] for passage in row["passages"]), bool
            )
            for span in row["spans"]:
                is_covered[span["start"] : span["end"]] = True
            for passage in row["passages"]:
                if not is_covered[passage["start"] : passage["end"]].all():
                    is_covered[passage["start"] : passage["end"]] = True
                    results.append(row | passage)
        return [[row[name] for row in results] for name in (*ROW_KEY, *fields)]

    return map_chunks(
        with_spans(passages, verified), drop_covered, _PASSAGE_SCHEMA, "passages"
    )


def _is_within_intervals(
    starts: np.ndarray, ends: np.ndarray, intervals: pa.ListArray
) -> np.ndarray:
    """Return whether each span is contained in one of its row's intervals.

    ``starts`` and ``ends`` are byte offsets with the row index packed into the upper 32 bits.
    """
    row_bits = np.repeat(np.arange(len(intervals)), intervals.value_lengths()) << 32
    interval_starts, interval_ends = (
        row_bits | column.to_numpy() for column in intervals.flatten().flatten()
    )
    order = np.argsort(interval_starts)
    running_max_end = np.maximum.accumulate(np.append(-1, interval_ends[order]))
    return ends <= running_max_end[interval_starts[order].searchsorted(starts, "right")]


def _find_colliding_groups(
    texts: DataFrame,
    iter_groups: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    estimated_groups: float,
) -> DataFrame:
    """Return the subsequence groups that share their signature with another group.

    There is roughly one group per two words, so groups are packed into binary blobs for the shuffle
    and bucketed by signature, with ``estimated_groups`` determining the bucket count. Each chunk
    sends only one group per signature to that signature's bucket, flagging whether it has more. The
    rest are already known to collide and can go to any bucket, which avoids skew from frequent
    passages.
    """
    num_buckets = 1 + int(estimated_groups / _GROUPS_PER_BUCKET)

    def pack_groups(chunk: pa.RecordBatch) -> Columns:
        parts = (chunk[part] for part in iter_chunk_slices(chunk["text"]))
        groups = np.concatenate(
            [batch for part in parts for batch in iter_groups(part)]
        )
        signatures = groups["signature"].copy()
        codes, _ = pd.factorize(signatures)
        is_first = is_group_start(np.maximum.accumulate(codes))
        salted_keys = signatures + np.arange(len(groups)) * ~is_first
        blob_ids = salted_keys % num_buckets * 2 + (np.bincount(codes)[codes] > 1)
        order = np.sort(blob_ids << 32 | np.arange(len(groups))) & 0xFFFFFFFF
        offsets = group_offsets(is_group_start(blob_ids[order]))
        blobs = unflatten_bytes(
            groups.take(order).view(np.uint8), offsets * _GROUP_DTYPE.itemsize
        )
        blob_ids = blob_ids[order[offsets[:-1]]]
        return [blob_ids // 2, blob_ids % 2 == 1, blobs.cast(pa.binary())]

    def select_collisions(bucket: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(bucket["groups"].combine_chunks())
        groups = data.view(_GROUP_DTYPE)
        is_shared = np.repeat(
            bucket["is_shared"].to_numpy(), np.diff(offsets) // _GROUP_DTYPE.itemsize
        )
        groups = groups[is_shared | is_duplicated(groups["signature"].copy())]
        return pa.table({name: groups[name].copy() for name in _GROUP_DTYPE.names})

    schema = "bucket long, is_shared boolean, groups binary"
    packed_groups = map_chunks(texts, pack_groups, schema, size=_PACKED_TEXT_BYTES)
    return packed_groups.groupBy("bucket").applyInArrow(
        select_collisions, _GROUP_SCHEMA
    )


def _find_earliest_matches(groups: DataFrame) -> DataFrame:
    """Match each group to the earliest group with the same signature.

    A match is ambiguous (``is_contested``) if more than two groups share the signature.
    """
    sources = aggregate(
        groups, ["signature"], _EARLIEST_SOURCE_EXPR, "count(*) > 2 AS is_contested"
    )
    return (
        join_dimension(groups, sources, ["signature"], fact_key=_GROUP_KEY)
        .where("struct(row_id, tag, start, end) != source")
        .selectExpr(*_MATCH_COLUMNS, "is_contested")
    )


def _build_candidate_pairs(matches: DataFrame) -> DataFrame:
    """Merge overlapping matches into candidate pairs of a segment and an earlier source segment.

    Both segments may belong to the same document.
    """
    match_expr = "struct(start, end, source_start, source_end, int(is_contested) AS is_contested)"
    pairs = aggregate(matches, _PAIR_KEY, f"collect_set({match_expr}) AS matches")

    def merge_matches(chunk: pa.RecordBatch) -> Columns:
        pair_idx = np.repeat(np.arange(len(chunk)), chunk["matches"].value_lengths())
        columns = [column.to_numpy() for column in chunk["matches"].flatten().flatten()]
        order = np.argsort(pair_idx << 32 | columns[0])
        start, end, source_start, source_end, is_ambiguous = (
            column[order] for column in columns
        )
        running_max_end = np.maximum.accumulate(np.append(-1, pair_idx << 32 | end))[
            :-1
        ]
        group_starts = np.flatnonzero(pair_idx << 32 | start > running_max_end)
        return [
            *chunk.select(_PAIR_KEY).take(pair_idx[group_starts]).columns,
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
            np.minimum.reduceat(source_start, group_starts),
            np.maximum.reduceat(source_end, group_starts),
            np.maximum.reduceat(is_ambiguous, group_starts) > 0,
        ]

    key_schema = "row_id long, tag int, source_id long, source_tag int"
    schema = f"{key_schema}, {_OFFSETS_SCHEMA}, is_contested boolean"
    return map_chunks(pairs, merge_matches, schema, sized_by="matches")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    candidates = candidates.where("row_id != source_id OR tag != source_tag")
    texts = texts.selectExpr("*", _TAG_EXPR).dropDuplicates(["row_id", "tag"])

    def with_segment(pairs: DataFrame, join_key: list[str], prefix: str) -> DataFrame:
        start_expr = f"greatest({prefix}start - {_MARGIN}, 0)"
        segment_expr = f"substring(binary(text), {start_expr} + 1, {prefix}end + {_MARGIN} - {start_expr})"
        renamed_texts = texts.toDF(
            join_key[0], f"{prefix}row_hash", "text", join_key[1]
        )
        joined = join_dimension(
            pairs, renamed_texts, join_key, fact_key=candidates.columns
        )
        return joined.selectExpr(
            "* EXCEPT (text)", f"{segment_expr} AS {prefix}stretch"
        )

    def verify_passages(chunk: pa.RecordBatch) -> Columns:
        keys = zip(
            *chunk.select([*ROW_KEY, "source_id"]).to_pydict().values(), strict=True
        )
        segments = (
            _shingle_segments(chunk, prefix, rule.shingle_words)
            for prefix in ("", "source_")
        )
        verified = [
            (*key, *target.span(*bounds[:2]), *source.span(*bounds[2:]), similarity)
            for key, target, source in zip(keys, *segments, strict=True)
            for *bounds, similarity in find_similar_ranges(
                target.hashes, source.hashes, rule
            )
        ]
        return [
            [row[i] for row in verified] for i in range(len(_PASSAGE_SCHEMA.split(",")))
        ]

    pairs = with_segment(
        with_segment(candidates, _PAIR_KEY[2:], "source_"), _PAIR_KEY[:2], ""
    )
    return map_chunks(
        pairs, verify_passages, _PASSAGE_SCHEMA, sized_by="source_stretch"
    )


class _Segment(NamedTuple):
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def span(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])


def _shingle_segments(
    chunk: pa.RecordBatch, prefix: str, width: int
) -> Iterator[_Segment]:
    """Yield the shingles fully contained in each segment, with document-relative byte offsets."""
    # If the margin splits a multi-byte character, each leftover byte becomes a question mark.
    texts = (
        raw.decode(errors="surrogateescape")
        for raw in chunk[f"{prefix}stretch"].to_pylist()
    )
    texts = pa.array([text.encode(errors="replace") for text in texts], pa.binary())
    shingles = tokenize_words(texts).shingles(width)
    spans = zip(
        chunk[f"{prefix}start"].to_pylist(),
        chunk[f"{prefix}end"].to_pylist(),
        strict=True,
    )
    for row_idx, (start, end) in enumerate(spans):
        row_slice = slice(*shingles.bounds[row_idx : row_idx + 2])
        base_offset = max(start - _MARGIN, 0)
        starts = shingles.starts[row_slice] + base_offset
        ends = shingles.ends[row_slice] + base_offset
        contained = slice(starts.searchsorted(start), ends.searchsorted(end, "right"))
        yield _Segment(
            shingles.hashes[row_slice][contained], starts[contained], ends[contained]
        )


def find_similar_ranges(
    target: np.ndarray, source: np.ndarray, rule: PassageRule
) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield ranges of two shingle sequences that meet the threshold, with Jaccard similarity."""
    width = rule.min_shingles
    if len(target) < width:
        return
    if np.array_equal(target, source):
        yield 0, len(target), 0, len(source), 1.0
        return

    sorted_source = np.sort(source)
    is_shared = _isin_sorted(target, sorted_source)
    shared_cumsum = lengths_to_offsets(is_shared)
    has_min_overlap = shared_cumsum[width:] - shared_cumsum[:-width] >= rule.min_shared
    bounds = np.flatnonzero(
        np.diff(has_min_overlap, prepend=False, append=False)
    ).reshape(-1, 2)
    pending = [(start, end + width - 1) for start, end in bounds.tolist()]
    while pending:
        start, end = _trim_to_shared_range(is_shared, *pending.pop())
        if end - start < width:
            continue
        target_set = np.unique(target[start:end])
        in_target = _isin_sorted(source, target_set)
        length = min(end - start, len(source))
        overlap_cumsum = lengths_to_offsets(in_target)
        best_start = int(np.argmax(overlap_cumsum[length:] - overlap_cumsum[:-length]))
        source_start, source_end = _trim_to_shared_range(
            in_target, best_start, best_start + length
        )
        source_set = np.unique(source[source_start:source_end])
        num_shared = np.count_nonzero(_isin_sorted(source_set, target_set))
        similarity = num_shared / (len(target_set) + len(source_set) - num_shared)
        if similarity >= rule.similarity:
            yield start, end, source_start, source_end, similarity
        elif (match_start := _find_subarray(target[start:end], source)) is not None:
            # In repetitive text, the window with the most shared shingles may not be the match.
            yield start, end, match_start, match_start + end - start, 1.0
        elif end - start > width:
            # Split the range, since its parts may match different positions in the source.
            middle = (start + end - width) // 2
            pending += [(start, middle + width), (middle + 1, end)]


def _find_subarray(pattern: np.ndarray, values: np.ndarray) -> int | None:
    """Return the index of the first occurrence of ``pattern`` in ``values``, or None."""
    pattern_bytes = pattern.tobytes()
    value_bytes = values.tobytes()
    offset = -1
    while (offset := value_bytes.find(pattern_bytes, offset + 1)) >= 0:
        if offset % values.itemsize == 0:
            return offset // values.itemsize
    return None


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _trim_to_shared_range(
    is_shared: np.ndarray, start: int, end: int
) -> tuple[int, int]:
    indices = np.flatnonzero(is_shared[start:end])
    return (
        (start + int(indices[0]), start + int(indices[-1]) + 1)
        if len(indices)
        else (start, start)
    )
