"""Detect copied or paraphrased benchmark items in a corpus using latent semantic retrieval.

1. Encode texts once with the benchmark vocabulary, since other words cannot add to similarity.
2. Build a TF-IDF matrix of their passages, with document frequencies from the whole corpus.
3. Append the benchmark passages at the same total weight and fit the latent space with a
   distributed randomised SVD. Fitted on the corpus alone, it would be dominated by common words.
4. Compare every passage with every benchmark passage by cosine similarity in that space.
5. Verify candidate pairs by longest common subsequence and check for the item's answer.
6. Look up verbatim quotes directly, regardless of how little of the item they cover.

The corpus is scanned but never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quayside.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from quayside.llm.benchmark_items import (
    LeakEvidence,
    BenchmarkItems,
    LeakRule,
    QuoteIndex,
)
from quayside.llm.documents import ROW_KEY, ROW_KEY_SCHEMA, VALID_TEXT, with_row_key
from quayside.llm.randomized_svd import right_singular_vectors, sum_over_blocks
from quayside.llm.sparse import SparseRows
from quayside.llm.tasks import Columns, iter_chunk_slices, map_chunks, stored
from quayside.llm.text import unflatten_bytes, flatten_bytes, tokenize_words
from quayside.operators.frames import aggregate, create_empty_df, union_all

_LEAKS_SCHEMA = f"""{ROW_KEY_SCHEMA}, item_id long, cosine double, lcs double, coverage double,
    has_answer boolean"""
_CHUNK_BYTES = 2**17
_SCORES_PER_BATCH = 2**18

# Pseudo-count for IDF smoothing: a small corpus cannot distinguish rare words from common ones.
_PRIOR_PASSAGES = 100


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval.

    Passages are ``2 * stride`` words long and start every ``stride`` words. A passage is a
    candidate if its latent cosine similarity to a benchmark passage reaches ``min_cosine`` and its
    projection onto that passage's vector exceeds ``min_share`` of the vector's norm. The second
    check is needed because a single rare word can also give a high cosine.
    """

    rank: int = 128
    stride: int = 16
    min_cosine: float = 0.4
    min_share: float = 0.3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig | None = None,
    rule: LeakRule | None = None,
    block_bytes: int = 2**18,
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``document`` (the original row) and ``leaks`` per input row.

    ``benchmark`` has ``item_id``, ``text`` and, optionally, ``answer``. Each leak has the item ID,
    the latent ``cosine``, the fraction of the item's words found in order (``lcs``), its term
    ``coverage``, and ``has_answer``. Case and punctuation are ignored. Null and empty texts on
    either side never match. IDs may be null or duplicated; identical rows get identical results.

    The benchmark is searched in blocks of about ``block_bytes`` of text, each with its own latent
    space. This limits the broadcast size and the number of items sharing the space's dimensions.
    """
    keyed_df = with_row_key(docs)
    answer = (
        "make_valid_utf8(string(answer))"
        if "answer" in benchmark.columns
        else "string(NULL)"
    )
    items_df = benchmark.selectExpr(
        "bigint(item_id)", f"{VALID_TEXT} AS text", f"{answer} AS answer"
    )
    items_df = items_df.filter("text != ''").distinct()
    total_bytes = (
        items_df.selectExpr("sum(octet_length(concat_ws(' ', text, answer)))").first()[
            0
        ]
        or 0
    )
    num_blocks = -(-total_bytes // block_bytes)

    leak_dfs = [create_empty_df(docs.sparkSession, _LEAKS_SCHEMA)]
    for block_idx in range(num_blocks):
        block = items_df.filter(f"pmod(hash(*), {num_blocks}) = {block_idx}").toArrow()
        block = BenchmarkItems(
            block.sort_by([(name, "ascending") for name in block.column_names])
        )
        if len(block.terms):
            leak_dfs.append(
                _search_leaks(
                    keyed_df, block, retrieval or RetrievalConfig(), rule or LeakRule()
                )
            )
    leak_expr = "struct(item_id, round(cosine, 3) AS cosine, lcs, coverage, has_answer)"
    leaks_df = aggregate(
        union_all(leak_dfs), [*ROW_KEY, "item_id"], f"max({leak_expr}) AS leak"
    )
    leaks_df = stored(
        aggregate(leaks_df, ROW_KEY, "sort_array(collect_list(leak)) AS leaks"), "leaks"
    )
    annotated_df = keyed_df.join(leaks_df, ROW_KEY, "left")
    return annotated_df.withColumn("leaks", expr("coalesce(leaks, array())")).drop(
        *ROW_KEY
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig | None = None,
    rule: LeakRule | None = None,
) -> DataFrame:
    """Return the input rows, unchanged, in which ``find_leaks`` detects no leaks."""
    annotated_df = find_leaks(docs, benchmark, retrieval, rule)
    return annotated_df.filter("size(leaks) = 0").select("document.*")


def _term_counts(
    terms: np.ndarray, bounds: np.ndarray, words_per_row: int, vocab_size: int
) -> tuple[SparseRows, np.ndarray]:
    """Return term counts per ``words_per_row`` words of each text, and each text's row bounds."""
    row_bounds = lengths_to_offsets(-(-np.diff(bounds) // words_per_row))
    known = np.flatnonzero(terms)
    shift = np.repeat(
        row_bounds[:-1] * words_per_row - bounds[:-1],
        np.diff(known.searchsorted(bounds)),
    )
    rows = (known + shift) // words_per_row
    return SparseRows.count(rows, terms[known], row_bounds[-1], vocab_size), row_bounds


def _embed_passages(
    terms: np.ndarray, bounds: np.ndarray, stride: int, term_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's text index, start position and embedding (summed over its halves)."""
    halves, half_bounds = _term_counts(terms, bounds, stride, len(term_vectors))
    vectors = np.vstack((halves.times(term_vectors), np.zeros_like(term_vectors[:1])))
    counts = np.diff(half_bounds)
    first = concat_ranges(half_bounds[:-1], counts - (counts > 1))
    text_idx = offsets_to_row_indices(half_bounds)[first]
    second = np.where(counts[text_idx] > 1, first + 1, -1)
    return (
        text_idx,
        (first - half_bounds[text_idx]) * stride,
        vectors[first] + vectors[second],
    )


def _fit_latent_space(
    encoded_df: DataFrame, items: BenchmarkItems, retrieval: RetrievalConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's inverse document frequency (IDF) and IDF-weighted latent vector."""
    passage_size = 2 * retrieval.stride
    vocab_size = items.width
    term_type = items.term_type

    def count_terms(batch: pa.RecordBatch) -> Iterator[SparseRows]:
        for chunk in iter_chunk_slices(batch["terms"], _CHUNK_BYTES):
            yield _term_counts(
                *_unpack_terms(batch["terms"][chunk], term_type),
                passage_size,
                vocab_size,
            )[0]

    def count_doc_freqs(block: SparseRows) -> np.ndarray:
        return np.append(np.bincount(block.columns, minlength=vocab_size), block.height)

    def apply_idf(block: SparseRows) -> SparseRows:
        return block.with_values(block.values * idf[block.columns])

    encoded_df = encoded_df.select("terms")
    *doc_freqs, num_passages = sum_over_blocks(
        encoded_df, count_terms, count_doc_freqs, np.zeros(vocab_size + 1)
    )
    idf = np.log((num_passages + _PRIOR_PASSAGES) / (np.array(doc_freqs) + 1))
    item_tfidf = apply_idf(
        _term_counts(items.terms, items.bounds, passage_size, vocab_size)[0]
    )
    item_tfidf = item_tfidf.with_values(
        item_tfidf.values * np.sqrt(max(num_passages / item_tfidf.height, 1))
    )
    _, components = right_singular_vectors(
        encoded_df,
        lambda batch: map(apply_idf, count_terms(batch)),
        item_tfidf,
        retrieval.rank,
    )
    return idf, np.ascontiguousarray(components * idf[:, None], np.float32)


def _unpack_terms(
    packed: pa.Array, term_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_bytes(packed)
    return data.view(term_type), bounds // term_type.itemsize


def _find_candidate_pairs(
    passages: np.ndarray, queries: np.ndarray, retrieval: RetrievalConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield (passage index, benchmark passage index, cosine) per candidate, scoring in batches."""
    query_norms = np.maximum(np.linalg.norm(queries, axis=1), 1e-12)
    unit_queries = np.ascontiguousarray((queries / query_norms[:, None]).T)
    batch_size = max(_SCORES_PER_BATCH // len(queries), 1)
    for start in range(0, len(passages), batch_size):
        projections = passages[start : start + batch_size] @ unit_queries
        hits = np.flatnonzero(projections > retrieval.min_share * query_norms)
        passage, query = np.divmod(hits, len(queries))
        cosine = projections[passage, query] / np.linalg.norm(
            passages[start + passage], axis=1
        )
        is_candidate = cosine >= retrieval.min_cosine
        columns = (
            column[is_candidate].tolist() for column in (start + passage, query, cosine)
        )
        yield from zip(*columns, strict=True)


def _search_leaks(
    keyed_df: DataFrame,
    items: BenchmarkItems,
    retrieval: RetrievalConfig,
    rule: LeakRule,
) -> DataFrame:
    def encode_terms(chunk: pa.RecordBatch) -> Columns:
        words = tokenize_words(chunk["text"])
        terms = items.encode(words.hashes)
        packed = unflatten_bytes(terms.view(np.uint8), words.bounds * terms.itemsize)
        return [*chunk.select(ROW_KEY).columns, packed.cast(pa.binary())]

    schema = f"{ROW_KEY_SCHEMA}, terms binary"
    encoded_df = stored(
        map_chunks(keyed_df.select(*ROW_KEY, "text"), encode_terms, schema), "terms"
    )
    idf, term_vectors = _fit_latent_space(encoded_df, items, retrieval)
    stride = retrieval.stride
    item_idx, query_starts, queries = _embed_passages(
        items.terms, items.bounds, stride, term_vectors
    )
    quote_index = QuoteIndex(items, idf, rule)

    def get_unit_vector(
        vectors: np.ndarray, rows: np.ndarray, row: int, pos: int
    ) -> np.ndarray:
        start, end = rows.searchsorted([row, row + 1])
        vector = vectors[min(start + pos // stride, end - 1)]
        return vector / max(np.linalg.norm(vector), 1e-12)

    def search_passages(chunk: pa.RecordBatch) -> Columns:
        terms, bounds = _unpack_terms(chunk["terms"], items.term_type)
        text_idx, starts, passages = _embed_passages(
            terms, bounds, stride, term_vectors
        )
        best: dict[tuple[int, int], tuple[LeakEvidence, float]] = {}
        for passage, query, cosine in _find_candidate_pairs(
            passages, queries, retrieval
        ):
            pair = row, item = text_idx[passage], item_idx[query]
            text = terms[bounds[row] : bounds[row + 1]]
            if evidence := items.check(
                item, query_starts[query], text, starts[passage], idf, rule
            ):
                best[pair] = max(best.get(pair, ()), (evidence, cosine))
        for row, text_pos, item, item_pos, evidence in quote_index.find(terms, bounds):
            passage_vector = get_unit_vector(passages, text_idx, row, text_pos)
            cosine = float(
                passage_vector @ get_unit_vector(queries, item_idx, item, item_pos)
            )
            best[row, item] = max(best.get((row, item), ()), (evidence, cosine))
        keys = chunk.select(ROW_KEY).take(
            pa.array([row for row, _ in best], pa.int64())
        )
        return [
            *keys.columns,
            [items.ids[item] for _, item in best],
            [cosine for _, cosine in best.values()],
            *(
                [getattr(leak, name) for leak, _ in best.values()]
                for name in LeakEvidence._fields
            ),
        ]

    return map_chunks(
        encoded_df, search_passages, _LEAKS_SCHEMA, sized_by="terms", size=_CHUNK_BYTES
    )
