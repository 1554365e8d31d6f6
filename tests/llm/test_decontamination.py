from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm.benchmark_items import lcs_length
from quayside.llm.decontamination import RetrievalConfig, drop_contaminated, find_leaks
from quayside.llm.documents import read_table
from quayside.llm.queries import benchmark_leaks
from quayside.llm.randomized_svd import right_singular_vectors
from quayside.llm.sparse import SparseRows
from tests.llm.corpus import documents, generate_edge_case_rows, generate_text
from tests.support import assert_rows, create_df

_ITEMS_SCHEMA = "item_id bigint, text string, answer string"
_TERMS = st.lists(st.integers(0, 3), max_size=25)


@given(_TERMS, _TERMS)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for term in left:
        prev_row, row = row, [0]
        for i, candidate in enumerate(right):
            row.append(
                prev_row[i] + 1 if term == candidate else max(row[-1], prev_row[i + 1])
            )
    assert lcs_length(left, right) == row[-1]


def test_distributed_svd_recovers_top_singular_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((300, 4)) @ rng.standard_normal((4, 2000))
    matrix += rng.normal(0, 0.01, matrix.shape)

    def to_sparse(dense):
        rows, columns = np.nonzero(dense)
        return SparseRows(rows, columns, dense[rows, columns], *dense.shape)

    def get_row_blocks(batch):
        return [to_sparse(matrix[batch["id"].to_numpy()])]

    values, vectors = right_singular_vectors(
        spark.range(290), get_row_blocks, to_sparse(matrix[290:]), rank=4
    )
    _, exact_values, exact_vectors = np.linalg.svd(matrix, full_matrices=False)
    assert np.allclose(values, exact_values[:4], rtol=1e-4)
    assert np.allclose(np.abs(exact_vectors[:4] @ vectors), np.eye(4), atol=1e-3)


@pytest.mark.parametrize("block_bytes", [2**18, 20_000])
def test_detects_copies_and_paraphrases_without_false_positives(spark, block_bytes):
    rng = Random(1)

    def generate_unique_words(count):
        # A repeated word would lengthen the common subsequence of a reordered item by chance.
        return " ".join([*dict.fromkeys(generate_text(rng, 2 * count).split())][:count])

    lengths = (rng.choice([18, 30, 60]) for _ in range(150))
    items = [
        (n, generate_unique_words(length), generate_text(rng, 3))
        for n, length in enumerate(lengths)
    ]

    def paraphrase(words):
        return [
            generate_text(rng, rng.randint(0, 2)) if pos % 4 == 2 else word
            for pos, word in enumerate(words)
        ]

    def reorder(words):
        third = len(words) // 3
        return words[-third:] + words[third:-third] + words[:third]

    rows, expected = [], []
    for item_id, text, answer in items:
        words = text.split()
        is_leak, inserted = [
            (True, [f"{word.upper()}," for word in words]),
            (True, paraphrase(words)),
            (True, [*reorder(words), "so", answer]),
            # For the longest items, a third or a quarter is long enough to count as a quote.
            (len(words) // 3 >= 13, reorder(words)),
            (len(words) // 4 >= 13, [*words[: len(words) // 4], answer]),
            (False, []),
        ][item_id % 6]
        prefix = generate_text(rng, rng.randint(0, 300))
        suffix = generate_text(rng, rng.randint(0, 300))
        rows.append((item_id, " ".join([prefix, *inserted, suffix])))
        expected.append((item_id, [item_id] * is_leak))
    benchmark = create_df(spark, _ITEMS_SCHEMA, items)
    result = find_leaks(documents(spark, rows), benchmark, block_bytes=block_bytes)
    assert_rows(result.select("doc_id", "leaks.item_id"), expected)


def test_drops_documents_containing_frequent_item_or_excerpt(spark):
    rng = Random(2)
    items = [generate_text(rng, 20) for _ in range(60)] + [generate_text(rng, 900)]
    rows = [
        (n, f"{generate_text(rng, 12)} {items[0] * (n % 3 == 0)}") for n in range(900)
    ]
    rows.append(
        (900, f"{generate_text(rng, 50)} {' '.join(items[-1].split()[400:490])}")
    )
    benchmark = create_df(spark, "item_id bigint, text string", enumerate(items))
    clean_docs = drop_contaminated(
        documents(spark, rows), benchmark, RetrievalConfig(rank=48)
    )
    assert_rows(clean_docs.select("doc_id"), [(n,) for n in range(900) if n % 3])


def test_detects_quotes_regardless_of_item_coverage(spark):
    rng, rows, expected = Random(4), [], []
    boilerplate = generate_text(rng, 14)
    items = [[f"w{n}x{pos}" for pos in range(59 if n % 2 else 400)] for n in range(40)]
    for item_id, words in enumerate(items):
        length = [12, 13, 25, 40][item_id // 10]
        start = rng.randint(0, len(words) - length)
        quote = " ".join(words[start : start + length])
        rows.append(
            (item_id, f"{generate_text(rng, item_id)} {quote} {generate_text(rng, 50)}")
        )
        expected.append((item_id, [item_id] * (length >= 13)))
    shuffled = [word for pos in range(50, -1, -10) for word in items[1][pos : pos + 10]]
    clean_texts = [
        " ".join(shuffled),
        "0 " * 20,
        *(f"{boilerplate} {generate_text(rng, 9)}" for _ in range(300)),
    ]
    rows += enumerate(clean_texts, 100)
    expected += [(doc_id, []) for doc_id, _ in enumerate(clean_texts, 100)]
    item_texts = [
        *map(" ".join, items),
        f"{boilerplate} {'0 ' * 20} {generate_text(rng, 80)}",
    ]
    benchmark = create_df(spark, "item_id bigint, text string", enumerate(item_texts))
    result = find_leaks(documents(spark, rows), benchmark)
    assert_rows(result.select("doc_id", "leaks.item_id"), expected)


def test_handles_edge_case_rows(spark, like_a_cluster):
    rng = Random(3)
    item = generate_text(rng, 30)
    clean_rows = generate_edge_case_rows(rng)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, "ba"),
    ]
    benchmark = create_df(spark, _ITEMS_SCHEMA, items)
    docs = documents(
        spark, [*clean_rows, (904, item), (None, item), (7, item), (7, item)]
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes
    assert_rows(clean_docs.select("doc_id", "text"), clean_rows)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert drop_contaminated(docs.limit(0), benchmark).collect() == []


def test_benchmark_leaks_matches_substring_search(spark, sample_dir):
    items = sorted(read_table(spark, sample_dir, "benchmark").collect())
    expected = [
        (
            doc.doc_id,
            [item_id for item_id, text in items if text.upper() in doc.text.upper()],
        )
        for doc in read_table(spark, sample_dir, "documents").collect()
    ]
    assert any(ids for _, ids in expected)
    assert_rows(
        benchmark_leaks(spark, sample_dir).select("doc_id", "item_ids"), expected
    )
