from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm.arrays import lengths_to_offsets, sliding_argmin
from quayside.llm.sparse import SparseRows
from quayside.llm.string_sort import multikey_quicksort
from quayside.llm.tasks import iter_chunk_slices
from quayside.llm.text import flatten_bytes, tokenize_words

_TEXT_FRAGMENTS = st.sampled_from([*"aAéÉKK7 ,\n—\xa0。日", "x" * 9, "y" * 70])


@given(
    st.lists(
        st.none() | st.lists(_TEXT_FRAGMENTS, max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_tokenize_words_returns_byte_offsets_and_case_insensitive_hashes(texts):
    words = tokenize_words(pa.array(["before", *texts], pa.string())[1:])
    hashes = {}
    for row_idx, text in enumerate(texts):
        row_slice = slice(*words.bounds[row_idx : row_idx + 2])
        spans = zip(words.starts[row_slice], words.ends[row_slice], strict=True)
        actual_words = [text.encode()[start:end].decode() for start, end in spans]
        assert actual_words == re.findall(r"\w+", text or "")
        for word, word_hash in zip(actual_words, words.hashes[row_slice], strict=True):
            assert hashes.setdefault(word.lower(), word_hash) == word_hash
    assert len(set(hashes.values())) == len(hashes)


@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(values, window_size):
    window_starts = range(len(values) - window_size + 1)
    expected = [
        start + int(np.argmin(values[start : start + window_size]))
        for start in window_starts
    ]
    assert sliding_argmin(np.array(values, np.uint32), window_size).tolist() == expected


@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b"a" * 6]), max_size=7).map(b"".join)
    )
)
def test_multikey_quicksort_returns_sort_order_and_common_prefix_lengths(strings):
    data, offsets = flatten_bytes(pa.array(strings, pa.binary()))
    order, lcp_lengths = multikey_quicksort(data, offsets[:-1], np.diff(offsets))
    sorted_strings = [strings[i] for i in order]
    assert sorted_strings == sorted(strings)
    pairs = zip([b"", *sorted_strings], sorted_strings, strict=False)
    assert lcp_lengths.tolist() == [len(os.path.commonprefix(pair)) for pair in pairs]


def test_sparse_matrix_products_match_dense():
    rng = np.random.default_rng(0)
    rows = rng.zipf(1.5, 500) % 40
    columns = rng.integers(30, size=500)
    dense = np.zeros((41, 30))
    np.add.at(dense, (rows, columns), 1)
    sparse = SparseRows.count(rows, columns, 41, 30)
    right = rng.random((30, 4))
    left = rng.random((41, 4))
    assert np.allclose(sparse.times(right), dense @ right)
    assert np.allclose(sparse.transposed().times(left), dense.T @ left)
    assert np.allclose(
        sparse.beside(left).dot(np.ones(34)), np.hstack((dense, left)).sum(axis=1)
    )


def test_chunks_cover_every_value_once():
    values = pa.array(["a" * 9, None, "", "b" * 50, "c", "d" * 9])
    chunks = list(iter_chunk_slices(values, 10))
    sizes = [chunk.stop - chunk.start for chunk in chunks]
    assert len(chunks) > 1 and lengths_to_offsets(sizes).tolist() == [
        0,
        *(chunk.stop for chunk in chunks),
    ]
    assert sum(sizes) == len(values)
