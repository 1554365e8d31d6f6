"""Extract the main text of web pages, using a suffix array to detect each host's template.

Each page is first filtered to candidate text blocks based on its markup. The tokens of a host's
pages are then concatenated and indexed in a suffix array. Word n-grams (called "runs" in columns
and settings) that occur on many distinct pages form the host's template. Blocks covered by these
n-grams are removed as boilerplate, and unique blocks are kept.

Large hosts are partitioned into shards of bounded size without changing the result (Savasere et
al., 1995): an n-gram that occurs on a given fraction of the host's pages reaches that fraction in
at least one shard. The per-shard suffix arrays therefore generate all candidates, and a second pass
counts them across the host. A site section's template may be infrequent in every shard, so all
n-grams outside articles are also counted across shards. Pages are parsed and shuffled once, and
every pass reuses that shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
)

from quayside.llm.arrays import group_offsets, offsets_to_row_indices, is_group_start
from quayside.llm.html_blocks import main_blocks
from quayside.llm.sparse import SparseRows
from quayside.llm.tasks import Columns, arrow_schema, map_chunks, stored
from quayside.llm.text import Tokens, tokenize_words
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import join_dimension

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
_SHARD_KEY = ["host", "shard"]

# In a shard with very few pages, every n-gram would meet the min_share threshold.
_MIN_SHARD_PAGES = 16


@dataclass(frozen=True)
class TemplateRule:
    """Per-host page frequency thresholds for treating a ``run_words``-word n-gram as template.

    Inside an article element, repeated text is more often a quotation or licence than template, so
    it must occur on nearly all pages. Outside articles, ``section_pages`` distinct pages are enough
    regardless of host size, since a section or language may have its own template. Duplicate pages
    do not count towards that threshold: a page counts only if at least ``own_runs`` of its n-grams,
    or half of them, occur on fewer than ``section_pages`` pages.
    """

    run_words: int = 6
    min_pages: int = 2
    min_share: float = 0.4
    min_pages_in_article: int = 8
    min_share_in_article: float = 0.9
    section_pages: int = 50
    own_runs: int = 20


def extract_main_text(
    pages: DataFrame, rule: TemplateRule | None = None, shard_bytes: int = 2**20
) -> DataFrame:
    """Extract the main text from pages with ``page_id``, ``url`` and ``html`` columns.

    Returns one row per input row, with ``page_id``, ``url``, ``text`` and ``template_blocks``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A block is template if template n-grams cover most of its words. Duplicate pages
    keep their text, since a template block must be more frequent than the page itself. Null, empty
    or malformed HTML yields whatever text can be recovered, possibly an empty string. Pages without
    a host are filtered by markup only. IDs may be null or duplicated.
    """
    rule = rule or TemplateRule()
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        col("html").cast("binary"),
        coalesce(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("")).alias("host"),
    )
    num_shards_expr = (
        f"least(sum(length(html)) / {shard_bytes}, count(*) / {_MIN_SHARD_PAGES})"
    )
    agg_exprs = (
        "count_if(length(html) > 0) AS host_pages",
        f"greatest(ceil({num_shards_expr}), 1) AS shards",
    )
    hosts = stored(aggregate(pages, ["host"], *agg_exprs), "hosts")
    sharded_pages = join_dimension(
        pages, hosts, ["host"], fact_key=["page_id", "url"]
    ).selectExpr("*", "pmod(xxhash64(page_id, url), shards) AS shard")
    shards = _parse_pages(sharded_pages).repartition(*_SHARD_KEY).groupBy(*_SHARD_KEY)

    def replicate_to_shards(ngrams: DataFrame) -> DataFrame:
        shard_keys = hosts.selectExpr(
            "host", "explode(sequence(0, shards - 1)) AS shard"
        )
        return shard_keys.join(ngrams, "host")

    def generate_candidates(shard: pa.Table) -> pa.Table:
        ngrams = _find_frequent_ngrams(shard, rule)
        return pa.table(
            {"host": pa.repeat(shard["host"][0], len(ngrams)), "run": ngrams}
        )

    def count_candidates(shard: pa.Table, candidates: pa.Table) -> pa.Table:
        counts = _count_pages_per_ngram(shard, candidates["run"].to_numpy(), rule)
        return candidates.select(["host", "run"]).append_column(
            "pages", pa.array(counts, pa.int64())
        )

    schema = "page_id long, url string, text string, template_blocks long"
    output_schema = arrow_schema(schema)

    def remove_template(shard: pa.Table, template: pa.Table) -> pa.Table:
        texts, removed_counts = _remove_template_blocks(shard, template, rule)
        return pa.table(
            [shard["page_id"], shard["url"], texts, removed_counts],
            schema=output_schema,
        )

    candidates = shards.applyInArrow(
        generate_candidates, "host string, run long"
    ).where("host != ''")
    counts = shards.cogroup(
        replicate_to_shards(candidates.distinct()).groupBy(*_SHARD_KEY)
    ).applyInArrow(count_candidates, "host string, run long, pages long")
    template = (
        aggregate(counts, ["host", "run"], "sum(pages) AS pages")
        .join(hosts, "host")
        .where(f"pages >= greatest({rule.min_pages}, {rule.min_share} * host_pages)")
    )
    template = union_all(
        [
            replicate_to_shards(template),
            _find_non_article_ngrams(shards, rule).join(hosts, "host"),
        ]
    )
    return shards.cogroup(template.groupBy(*_SHARD_KEY)).applyInArrow(
        remove_template, schema
    )


def _find_non_article_ngrams(shards: GroupedData, rule: TemplateRule) -> DataFrame:
    """Return each shard's non-article n-grams found on enough distinct pages, with page counts."""

    def build_inverted_index(shard: pa.Table) -> pa.Table:
        shard = shard.filter(~pc.field("in_article") & (pc.field("host") != ""))
        if not len(shard):
            return output_schema.empty_table()
        ngrams = tokenize_words(shard["text"].combine_chunks()).shingles(rule.run_words)
        order = np.argsort(ngrams.hashes, kind="stable")
        hashes = ngrams.hashes[order].view(np.int64)
        page_idx = offsets_to_row_indices(ngrams.bounds)[order]
        is_first = is_group_start(hashes, page_idx)
        hashes = hashes[is_first]
        page_idx = page_idx[is_first]
        content_hashes = np.zeros(len(shard), np.int64)
        np.add.at(content_hashes, page_idx, hashes)
        fields = [page_idx, content_hashes[page_idx], np.bincount(page_idx)[page_idx]]
        offsets = group_offsets(is_group_start(hashes))
        postings = pa.StructArray.from_arrays(fields, ["page", "content", "runs"])
        keys = (pa.repeat(shard[name][0], len(offsets) - 1) for name in _SHARD_KEY)
        columns = [
            *keys,
            hashes[offsets[:-1]],
            pa.ListArray.from_arrays(offsets, postings),
        ]
        return pa.table(columns, schema=output_schema)

    postings_schema = "holders array<struct<page: long, content: long, runs: long>>"
    output_schema = arrow_schema(
        schema := f"host string, shard long, run long, {postings_schema}"
    )
    # Each n-gram has one row per shard, regardless of how many pages contain it.
    window_clause = "OVER (PARTITION BY host, run)"
    frequent = (
        shards.applyInArrow(build_inverted_index, schema)
        .selectExpr("*", f"sum(size(holders)) {window_clause} AS pages")
        .where(f"pages >= {rule.section_pages}")
        .selectExpr(*_SHARD_KEY, "run", "pages", "inline(holders)")
    )
    rare_count_expr = "runs - count(*) OVER (PARTITION BY host, shard, page)"
    frequent = frequent.selectExpr(
        "*", f"{rare_count_expr} >= least({rule.own_runs}, runs / 2) AS is_original"
    )
    # Keep only as many distinct content hashes as are needed to meet the threshold.
    originals_expr = (
        f"slice(collect_set(IF(is_original, content, NULL)), 1, {rule.section_pages})"
    )
    frequent = aggregate(
        frequent, [*_SHARD_KEY, "run", "pages"], f"{originals_expr} AS originals"
    )
    distinct_originals = frequent.selectExpr(
        "host", "run", "explode(originals)"
    ).distinct()
    template = aggregate(distinct_originals, ["host", "run"], "count(*) AS originals")
    template = template.where(f"originals >= {rule.section_pages}")
    return frequent.join(template.hint("merge"), ["host", "run"], "semi").drop(
        "originals"
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    passthrough_cols = [*_SHARD_KEY, "page_id", "url"]

    def parse_chunk(chunk: pa.RecordBatch) -> Columns:
        markup = [
            (html or b"").decode(errors="replace") for html in chunk["html"].to_pylist()
        ]
        blocks, in_article = zip(*map(main_blocks, markup), strict=True)
        return [
            *chunk.select(passthrough_cols).columns,
            [*map("\n".join, blocks)],
            list(in_article),
        ]

    schema = "host string, shard long, page_id long, url string, text string, in_article boolean"
    return map_chunks(
        pages.select(*passthrough_cols, "html"), parse_chunk, schema, sized_by="html"
    )


def build_suffix_array(words: Tokens, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and ranks of the concatenated texts, comparing ``depth`` words.

    Uses prefix doubling (Manber and Myers, 1993). Suffixes do not cross text boundaries. Suffixes
    with the same first ``depth`` words share a rank and keep their original order.
    """
    num_words = len(words.hashes)
    suffix_lengths = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        num_words
    )
    ranks = np.unique(words.hashes, return_inverse=True)[1]
    sorted_depth = 1
    while sorted_depth < depth:
        step = min(sorted_depth, depth - sorted_depth)
        next_ranks = np.where(suffix_lengths > step, np.roll(ranks, -step) + 1, 0)
        ranks = np.unique(ranks << 32 | next_ranks, return_inverse=True)[1]
        sorted_depth += step
    sorted_keys = np.sort(ranks << 32 | np.arange(num_words))
    return sorted_keys & 0xFFFFFFFF, sorted_keys >> 32


def _find_frequent_ngrams(shard: pa.Table, rule: TemplateRule) -> np.ndarray:
    """Return hashes of n-grams found on at least ``min_share`` of the shard's non-empty pages."""
    words = tokenize_words(shard["text"].combine_chunks())
    suffixes, ranks = build_suffix_array(words, rule.run_words)
    page_idx = offsets_to_row_indices(words.bounds)[suffixes]
    page_counts = np.bincount(ranks[is_group_start(ranks, page_idx)])
    min_support = rule.min_share * np.count_nonzero(np.diff(words.bounds)) - 1e-9
    frequent_idx = group_offsets(is_group_start(ranks))[:-1][page_counts >= min_support]

    page_idx, positions = (
        page_idx[frequent_idx],
        suffixes[frequent_idx] - words.bounds[page_idx[frequent_idx]],
    )
    ngrams = words.shingles(rule.run_words)
    is_full_ngram = positions < np.diff(ngrams.bounds)[page_idx]
    return ngrams.hashes[(ngrams.bounds[page_idx] + positions)[is_full_ngram]].view(
        np.int64
    )


def _count_pages_per_ngram(
    shard: pa.Table, candidates: np.ndarray, rule: TemplateRule
) -> np.ndarray:
    if not len(candidates):
        return candidates
    ngrams = tokenize_words(shard["text"].combine_chunks()).shingles(rule.run_words)
    ngram_idx = pd.Index(candidates).get_indexer(ngrams.hashes.view(np.int64))
    counts = SparseRows.count(
        offsets_to_row_indices(ngrams.bounds)[ngram_idx >= 0],
        ngram_idx[ngram_idx >= 0],
        len(shard),
        len(candidates),
    )
    return np.bincount(counts.columns, minlength=len(candidates))


def _remove_template_blocks(
    shard: pa.Table, template: pa.Table, rule: TemplateRule
) -> tuple[list[str] | pa.ChunkedArray, np.ndarray]:
    """Return the shard's texts with template blocks removed, and the number removed per page."""
    removed_counts = np.zeros(len(shard), np.int64)
    if not len(template):
        return shard["text"], removed_counts
    words = tokenize_words(shard["text"].combine_chunks())
    ngrams = words.shingles(rule.run_words)
    page_counts = (
        pd.Series(template["pages"].to_numpy())
        .groupby(template["run"].to_numpy())
        .max()
    )
    ngram_idx = page_counts.index.get_indexer(ngrams.hashes.view(np.int64))
    ngram_freqs = np.append(page_counts, 0)[ngram_idx]
    host_pages = pc.max(template["host_pages"]).as_py()
    article_threshold = max(
        rule.min_pages_in_article, rule.min_share_in_article * host_pages
    )

    texts = shard["text"].to_pylist()
    in_article = shard["in_article"].to_pylist()
    for page_idx in np.unique(offsets_to_row_indices(ngrams.bounds)[ngram_idx >= 0]):
        blocks = texts[page_idx].encode().split(b"\n")
        sizes = np.array([len(block) + 1 for block in blocks])
        word_starts = words.starts[words.bounds[page_idx] : words.bounds[page_idx + 1]]
        block_freqs = _block_page_frequency(
            ngram_freqs[ngrams.bounds[page_idx] : ngrams.bounds[page_idx + 1]],
            word_starts.searchsorted(np.cumsum(sizes)[:-1]),
            rule.run_words,
        )
        is_template = block_freqs > block_freqs[block_freqs >= 0].min()
        if in_article[page_idx]:
            is_template &= block_freqs >= article_threshold
            is_template &= 2 * sizes[is_template].sum() < sizes.sum()
        content_blocks = (
            block for block, drop in zip(blocks, is_template, strict=True) if not drop
        )
        texts[page_idx], removed_counts[page_idx] = (
            b"\n".join(content_blocks).decode(),
            is_template.sum(),
        )
    return texts, removed_counts


def _block_page_frequency(
    ngram_freqs: np.ndarray, split_indices: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the median page frequency of each block's words: 0 if rare, -1 if it has no words."""
    padded = np.pad(ngram_freqs, ngram_size - 1)
    word_freqs = np.lib.stride_tricks.sliding_window_view(padded, ngram_size).max(
        axis=1
    )
    blocks = np.split(word_freqs, split_indices)
    return np.array(
        [
            np.sort(freqs)[(len(freqs) - 1) // 2] if len(freqs) else -1
            for freqs in blocks
        ]
    )
