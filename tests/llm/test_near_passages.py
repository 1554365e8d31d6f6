from __future__ import annotations

from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm.arrays import lengths_to_offsets
from quayside.llm.compact_windows import compact_windows
from quayside.llm.near_passages import (
    PassageRule,
    find_near_passages,
    remove_near_passages,
)
from tests.llm.corpus import documents, generate_edge_case_rows, generate_text
from tests.support import assert_rows

_HASHES = st.lists(st.integers(0, 5), max_size=20)


@given(st.lists(_HASHES, min_size=1, max_size=4), st.integers(1, 6))
def test_compact_windows_cover_each_long_subsequence_once_with_its_min_hash(
    texts, width
):
    hashes = np.array([value for text in texts for value in text], np.uint32)
    offsets = lengths_to_offsets([len(text) for text in texts])
    covered = [
        (text_idx, start, end, centre)
        for text_idx, first, centre, last in zip(
            *compact_windows(hashes, offsets, width), strict=True
        )
        for start in range(first, centre + 1)
        for end in range(max(centre + 1, start + width), last + 2)
    ]
    expected = [
        (text_idx, start, end, start + np.argmin(hashes[start:end]))
        for text_idx in range(len(texts))
        for start in range(offsets[text_idx], offsets[text_idx + 1])
        for end in range(start + width, offsets[text_idx + 1] + 1)
    ]
    assert sorted(covered) == expected


def _shingles(text, start, end):
    words = text.encode()[start:end].decode().lower().split()
    return {tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)}


def test_detects_near_duplicates_with_exact_similarity_and_earliest_source(
    spark, like_a_cluster
):
    rng, texts, injected_spans = Random(1), {}, {}
    for i in range(60):
        words = generate_text(rng, rng.choice([50, 55, 80, 200])).split()
        texts[i] = (
            f"{generate_text(rng, 150)} {' '.join(words)} {generate_text(rng, 40)}"
        )
        for pos in range(40, len(words) - 20, 70):
            words[pos : pos + 1] = rng.choice([["other"], [], [words[pos], "added"]])
        prefix = generate_text(rng, rng.randint(0, 99))
        near_duplicate = " ".join(words).upper()
        texts[100 + i] = f"{prefix} {near_duplicate} {generate_text(rng, 90)}"
        injected_spans[100 + i] = len(prefix.encode()) + 1, len(near_duplicate.encode())
    texts[200] = (
        f"{generate_text(rng, 99)} {' '.join(texts[0].split()[:40])} {generate_text(rng, 99)}"
    )

    for row in find_near_passages(documents(spark, texts.items())).collect():
        start, size = injected_spans.get(row.doc_id, (0, 0))
        removed_offsets = {offset for span in row.spans for offset in range(*span)}
        assert len(removed_offsets & set(range(start, start + size))) >= 0.9 * size
        assert len(removed_offsets) <= size + 20 * bool(size)
        for passage in row.passages:
            shingles = _shingles(row.text, passage.start, passage.end)
            source_shingles = _shingles(
                texts[passage.source_id], passage.source_start, passage.source_end
            )
            assert passage.source_id == row.doc_id - 100
            assert (
                passage.similarity
                == len(shingles & source_shingles) / len(shingles | source_shingles)
                >= 0.8
            )


def test_detects_duplicate_passage_despite_earlier_partial_matches(spark):
    rng, rows = Random(5), []
    for i in range(20):
        words = generate_text(rng, 70).split()
        fragments = [" ".join(words[start : start + 30]) for start in (0, 20, 40)]
        for j, passage in enumerate([*fragments, " ".join(words), " ".join(words)]):
            rows.append(
                (
                    100 * j + i,
                    f"{generate_text(rng, 60)} {passage} {generate_text(rng, 60)}",
                )
            )
    result = find_near_passages(documents(spark, rows)).filter("size(spans) > 0")
    expected = [(400 + i, [300 + i]) for i in range(20)]
    assert_rows(
        result.selectExpr("doc_id", "array_distinct(passages.source_id)"), expected
    )


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    rng = Random(2)
    passage = generate_text(rng, 70)
    docs = documents(spark, [(n, f"{n}a {passage} {n}b") for n in range(2000)])
    expected = [(0, f"0a {passage} 0b"), *((n, f"{n}a  {n}b") for n in range(1, 2000))]
    assert_rows(remove_near_passages(docs).select("doc_id", "text"), expected)


def test_handles_edge_case_rows(spark):
    rng = Random(3)
    text = generate_text(rng, 100)
    periodic_text = f"{generate_text(rng, 7)} " * 2000
    rows = generate_edge_case_rows(rng) + [(1, text), (2, periodic_text)]
    docs = documents(spark, [*rows, (None, text), (3, periodic_text)])
    deduplicated = remove_near_passages(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(deduplicated.select("doc_id", "text"), [*rows, (None, ""), (3, " ")])
    assert remove_near_passages(docs.limit(0)).collect() == []


def test_recall_at_length_and_similarity_thresholds(spark):
    rng, rows = Random(4), []
    for i in range(300):
        words = generate_text(rng, 50).split()
        edited = [*words[:25], "other", *words[26:]]
        for doc_id, passage in ((i, words), (1000 + i, edited)):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [generate_text(rng, 60), *passage, generate_text(rng, 60)]
                    ),
                )
            )
    assert (
        find_near_passages(documents(spark, rows)).filter("size(spans) > 0").count()
        >= 0.92 * 300
    )


def test_detects_exact_duplicate_despite_signature_collisions(spark):
    rng = Random(6)
    boilerplate = generate_text(rng, 43)
    rows = [
        (n, f"{generate_text(rng, 30)} {boilerplate} {generate_text(rng, 30)}")
        for n in range(200)
    ]
    for i in range(60):
        passage = f"{boilerplate} {' '.join(f'w{i}x{pos}' for pos in range(7))}"
        rows += [(1000 + i, passage), (2000 + i, passage)]
    result = find_near_passages(documents(spark, rows)).filter(
        "size(spans) > 0 AND doc_id >= 1000"
    )
    expected = [(2000 + i, [1000 + i]) for i in range(60)]
    assert_rows(
        result.selectExpr("doc_id", "array_distinct(passages.source_id)"), expected
    )


def test_no_exact_duplicate_passages_remain_across_documents(spark, like_a_cluster):
    rng = Random(7)
    lines = [generate_text(rng, rng.choice([4, 9, 30, 43])) for _ in range(25)]
    lines += [" ".join([word] * 40) for word in ("ba", "do", "fi")]
    rows = [(n, " ".join(rng.choices(lines, k=rng.randint(2, 4)))) for n in range(500)]
    doc_id_by_ngram = {}
    for row in find_near_passages(documents(spark, rows)).collect():
        boundaries = [0, *(offset for span in row.spans for offset in span), None]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True):
            words = row.text.encode()[start:end].split()
            for pos in range(len(words) - 49):
                assert (
                    doc_id_by_ngram.setdefault(tuple(words[pos : pos + 50]), row.doc_id)
                    == row.doc_id
                )
    assert doc_id_by_ngram


def _generate_edited_copies(boilerplate):
    for i in range(60):
        unique_words = [f"w{i}x{pos}" for pos in range(7)]
        yield 1000 + i, " ".join([*boilerplate, *unique_words])
        yield 2000 + i, " ".join([*boilerplate[:-1], f"other{i}", *unique_words])


def _find_source_pairs(spark, rows):
    result = find_near_passages(documents(spark, rows)).filter("doc_id >= 1000")
    return set(
        map(tuple, result.selectExpr("doc_id", "explode(passages.source_id)").collect())
    )


def test_detects_near_duplicate_despite_signature_collisions(spark):
    rng = Random(6)
    boilerplate = generate_text(rng, 43).split()
    earlier_rows = [
        (n, " ".join([generate_text(rng, 30), *boilerplate, generate_text(rng, 30)]))
        for n in range(200)
    ]
    near_duplicates = list(_generate_edited_copies(boilerplate))
    expected_pairs = {(2000 + i, 1000 + i) for i in range(60)}
    assert _find_source_pairs(spark, near_duplicates) == expected_pairs
    assert _find_source_pairs(spark, earlier_rows + near_duplicates) == expected_pairs


def test_finds_source_when_all_its_shingles_are_frequent(spark):
    rng = Random(8)
    words = generate_text(rng, 50).split()
    fragments = [words[:45], words[5:]]
    rows = [
        (n, " ".join([f"a{n}"] * 9 + fragments[n % 2] + [f"b{n}"] * 9))
        for n in range(600)
    ]
    rows += [
        (1000, " ".join(words)),
        (1001, " ".join([*words[:25], "other", *words[26:]])),
    ]
    result = find_near_passages(documents(spark, rows)).filter("size(spans) > 0")
    assert_rows(result.select("doc_id", "passages.source_id"), [(1001, [1000])])


@given(st.floats(0.3, 1), st.integers(1, 4))
def test_lsh_false_negative_rate_is_at_most_one_percent_at_threshold(
    similarity, band_hashes
):
    rule = PassageRule(similarity=similarity, band_hashes=band_hashes)
    assert (1 - similarity**band_hashes) ** rule.bands <= 0.01 + 1e-12
