"""Benchmark items encoded as term IDs, and the checks that detect them in a text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from quayside.llm.arrays import (
    lengths_to_offsets,
    group_offsets,
    splitmix64,
    concat_ranges,
    is_group_start,
)
from quayside.llm.text import tokenize_words

# For long items, only an excerpt around the retrieved passage is compared.
_EXCERPT_WORDS = 96
# An item with no answer is treated as a completion task, with its last words as the answer.
_CLOSING_WORDS = 4


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a span of text as a copy or paraphrase of an item.

    The span must contain ``min_coverage`` of the item's terms, weighted by IDF, and ``min_lcs`` of
    its words in order. If the item's answer appears nearby, ``min_lcs_with_answer`` is enough. The
    longest common subsequence (LCS) always needs ``min_words`` words, so shorter items never match.

    A verbatim quote of at least ``quote_words`` words matches regardless of the item's length. To
    exclude common phrases, its total IDF weight must reach ``min_quote_weight`` times the weight
    of ``quote_words`` average terms of the item.
    """

    min_coverage: float = 0.5
    min_lcs: float = 0.5
    min_lcs_with_answer: float = 0.25
    min_words: int = 6
    quote_words: int = 13
    min_quote_weight: float = 0.5


class LeakEvidence(NamedTuple):
    lcs: float
    coverage: float
    has_answer: bool


class BenchmarkItems:
    """Encoded items (``item_id``, ``text``, ``answer``). Term ID 0 means out of vocabulary."""

    def __init__(self, table: pa.Table):
        words, answers = (
            tokenize_words(table[name].combine_chunks()) for name in ("text", "answer")
        )
        self.ids = table["item_id"].to_pylist()
        self.vocabulary = pd.Index(np.union1d(words.hashes, answers.hashes))
        self.width = len(self.vocabulary) + 1
        self.term_type = np.min_scalar_type(self.width)
        self.terms = self.encode(words.hashes)
        self.bounds = words.bounds
        self._answers = np.split(self.encode(answers.hashes), answers.bounds[1:-1])

    def encode(self, word_hashes: np.ndarray) -> np.ndarray:
        return (self.vocabulary.get_indexer(word_hashes) + 1).astype(self.term_type)

    def check(
        self,
        item: int,
        item_pos: int,
        text: np.ndarray,
        text_pos: int,
        idf: np.ndarray,
        rule: LeakRule,
    ) -> LeakEvidence | None:
        """Compare an item around word ``item_pos`` with a text around word ``text_pos``."""
        terms = self.terms[self.bounds[item] : self.bounds[item + 1]]
        margin = _EXCERPT_WORDS // 3
        offset = max(min(item_pos - margin, len(terms) - _EXCERPT_WORDS), 0)
        excerpt = terms[offset : offset + _EXCERPT_WORDS]
        origin = text_pos - item_pos
        context = text[
            max(origin + offset - margin, 0) : origin + offset + len(excerpt) + margin
        ]

        excerpt_terms = set(excerpt.tolist())
        weights = memoryview(idf)
        total_weight = sum(map(weights.__getitem__, excerpt_terms))
        overlap_weight = sum(
            map(weights.__getitem__, excerpt_terms.intersection(context.tolist()))
        )
        if overlap_weight < rule.min_coverage * total_weight:
            return None

        # Score only the best window of 1.5 times the excerpt length, since any long text contains
        # the common words in some order.
        is_match = np.isin(context, excerpt)
        window_size = min(len(excerpt) * 3 // 2, len(context))
        cumulative_weight = np.append(0, np.cumsum(idf[context] * is_match))
        start = np.argmax(
            cumulative_weight[window_size:] - cumulative_weight[:-window_size]
        )
        matched_terms = context[start : start + window_size][
            is_match[start : start + window_size]
        ]
        coverage = float(
            idf[np.unique(matched_terms)].sum() / idf[np.unique(excerpt)].sum()
        )
        if coverage < rule.min_coverage:
            return None

        lcs_words = lcs_length(excerpt.tolist(), matched_terms.tolist())
        has_answer = self.has_answer(item, text, origin)
        min_lcs = rule.min_lcs_with_answer if has_answer else rule.min_lcs
        if lcs_words < max(min_lcs * len(excerpt), rule.min_words):
            return None
        return LeakEvidence(lcs_words / len(excerpt), coverage, has_answer)

    def has_answer(self, item: int, text: np.ndarray, origin: int) -> bool:
        """Return whether the answer appears near a copy of the item starting at word ``origin``."""
        terms = self.terms[self.bounds[item] : self.bounds[item + 1]]
        margin = _EXCERPT_WORDS // 3
        answer = (
            self._answers[item] if len(self._answers[item]) else terms[-_CLOSING_WORDS:]
        )
        context = text[
            max(origin - margin, 0) : origin + len(terms) + len(answer) + 2 * margin
        ]
        return _contains_phrase(context, answer)


class QuoteIndex:
    """An n-gram index of the items, for verbatim quotes too short to be retrieved reliably."""

    def __init__(self, items: BenchmarkItems, idf: np.ndarray, rule: LeakRule):
        self._items = items
        self._idf = idf
        self._rule = rule
        ngrams = _hash_ngrams(items.terms, items.bounds, rule.quote_words)
        order = np.argsort(ngrams[0])
        self._hashes, self._item, self._offset = (column[order] for column in ngrams)
        item_weights = [
            idf[np.unique(terms)] for terms in np.split(items.terms, items.bounds[1:-1])
        ]
        self._weights = [(weights.sum(), len(weights)) for weights in item_weights]

    def find(
        self, terms: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, LeakEvidence]]:
        """Yield (row, word position in row, item, word position in item, evidence) per maximal quote."""
        hashes, rows, positions = _hash_ngrams(terms, bounds, self._rule.quote_words)
        low, high = (
            self._hashes.searchsorted(hashes, side) for side in ("left", "right")
        )
        for row in np.unique(rows[high > low]):
            text = terms[bounds[row] : bounds[row + 1]]
            row_slice = slice(*rows.searchsorted([row, row + 1]))
            counts = high[row_slice] - low[row_slice]
            entry = concat_ranges(low[row_slice], counts)
            pos = np.repeat(positions[row_slice], counts)
            hits = np.array([pos, pos - self._offset[entry], self._item[entry]])
            pos, origin, item = hits[:, np.lexsort(hits)]
            run_bounds = group_offsets(
                is_group_start(item, origin, pos - np.arange(len(pos)))
            )
            for start, count in zip(run_bounds[:-1], np.diff(run_bounds), strict=True):
                quote = text[
                    pos[start] : pos[start] + count + self._rule.quote_words - 1
                ]
                if evidence := self._weighed(item[start], quote, text, origin[start]):
                    yield row, pos[start], item[start], pos[start] - origin[
                        start
                    ], evidence

    def _weighed(
        self, item: int, quote: np.ndarray, text: np.ndarray, origin: int
    ) -> LeakEvidence | None:
        items, rule = self._items, self._rule
        weight, (total, num_distinct) = (
            self._idf[np.unique(quote)].sum(),
            self._weights[item],
        )
        if weight < rule.min_quote_weight * rule.quote_words * total / num_distinct:
            return None
        lcs_ratio = len(quote) / int(items.bounds[item + 1] - items.bounds[item])
        return LeakEvidence(
            lcs_ratio, float(weight / total), items.has_answer(item, text, origin)
        )


def _hash_ngrams(
    terms: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and start position of each n-gram of in-vocabulary words."""
    known_counts = lengths_to_offsets(terms > 0)
    starts = np.flatnonzero(
        known_counts[ngram_size:] - known_counts[:-ngram_size] == ngram_size
    )
    text_idx = bounds.searchsorted(starts, "right") - 1
    in_bounds = starts + ngram_size <= bounds[text_idx + 1]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    hashes = np.zeros(len(starts), np.uint64)
    for offset, factor in enumerate(
        splitmix64(np.arange(1, ngram_size + 1, dtype=np.uint64))
    ):
        hashes += terms[starts + offset] * factor
    return hashes, text_idx, starts - bounds[text_idx]


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length using bit-parallel DP (Hyyrö, 2004)."""
    match_masks: dict[int, int] = defaultdict(int)
    for pos, term in enumerate(left):
        match_masks[term] |= 1 << pos
    row = full_mask = (1 << len(left)) - 1
    for term in right:
        matched = row & match_masks[term]
        row = ((row + matched) | (row - matched)) & full_mask
    return len(left) - row.bit_count()


def _contains_phrase(text: np.ndarray, phrase: np.ndarray) -> bool:
    starts = np.flatnonzero(text == phrase[0])
    return any(
        np.array_equal(text[start : start + len(phrase)], phrase) for start in starts
    )
