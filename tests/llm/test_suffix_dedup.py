from __future__ import annotations

import hashlib
import re
from collections import Counter
from random import Random
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from quayside.llm.documents import read_table
from quayside.llm.queries import repeated_bytes
from quayside.llm.suffix_dedup import (
    find_repeats,
    remove_repeated_passages,
    remove_repeats,
)
from tests.llm.corpus import documents, generate_edge_case_rows, generate_text
from tests.support import assert_rows


def _spans_by_brute_force(texts, min_bytes):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(t[i : i + min_bytes])
        for t in encoded
        for i in range(len(t) - min_bytes + 1)
    )
    for text in encoded:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if counts[hash(text[i : i + min_bytes])] > 1:
                repeat_mask[i : i + min_bytes] = b"\1" * min_bytes
        yield [match.span() for match in re.finditer(b"\1+", repeat_mask)]


def _assert_spans_match_brute_force(spark, rows, min_bytes, **options):
    actual = find_repeats(documents(spark, rows), min_bytes, **options).collect()
    expected = _spans_by_brute_force([text for _, text in rows], min_bytes)
    assert_rows(
        [(row.doc_id, list(map(tuple, row.spans))) for row in actual],
        [(doc_id, spans) for (doc_id, _), spans in zip(rows, expected, strict=True)],
    )


@pytest.mark.parametrize(
    ("size", "bucket_runs"), [(1, 64), (13, 400), (90, 64), (400, 2**15)]
)
def test_overlapping_and_periodic_repeats_match_brute_force(spark, size, bucket_runs):
    rng = Random(size)
    base_text = "".join(rng.choices("ab", k=6 * size + 20))

    def generate_fragment():
        start = rng.randrange(len(base_text))
        pattern = "".join(rng.choices("abé", k=rng.randint(1, 9)))
        choices = base_text[
            start : start + rng.randint(0, 2 * size)
        ], pattern * rng.randint(1, size)
        return rng.choice(choices)

    rows = [
        (doc_id, "".join(generate_fragment() for _ in range(3))) for doc_id in range(25)
    ]
    _assert_spans_match_brute_force(spark, rows, size, bucket_runs=bucket_runs)


def test_edge_case_rows_and_length_boundary_match_brute_force(spark, like_a_cluster):
    rng = Random(1)
    passage = generate_text(rng, 200).encode("ascii", "ignore").decode()
    rows = [
        (1, f"A{passage[:400]}B"),
        (2, f"C{passage[:400]}D"),
        (3, f"E{passage[500:899]}F"),
    ]
    rows += [
        (4, f"G{passage[500:899]}H"),
        (5, "z" * 400),
        (6, "y" * 401),
        (7, "w" * 300_000),
    ]
    _assert_spans_match_brute_force(spark, rows + generate_edge_case_rows(rng), 400)


def test_passage_shared_by_all_documents_does_not_skew_partitions(spark):
    rng = Random(2)
    passage = generate_text(rng, 30)
    rows = [
        (n, f"{generate_text(rng, 8)} {passage} {generate_text(rng, 8)}")
        for n in range(600)
    ]
    df_class = type(spark.range(0))
    partition_sizes = []
    original_repartition = df_class.repartitionByRange

    def repartition_and_record_sizes(runs_df, *args):
        partitioned_df = original_repartition(runs_df, *args)
        partition_sizes.extend(
            size
            for _, size in partitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return partitioned_df

    with mock.patch.object(
        df_class, "repartitionByRange", repartition_and_record_sizes
    ):
        _assert_spans_match_brute_force(spark, rows, 100, bucket_runs=200)
    assert 0 < max(partition_sizes) < 400


def test_remove_repeats_preserves_schema_and_valid_utf8(spark):
    shared_text = generate_text(Random(3), 100)
    docs_df = documents(
        spark,
        [(1, f"a{shared_text}é1"), (2, f"b{shared_text}è2"), (3, None), (4, "clean")],
    )
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [(1, "a1", 2), (2, "b2", 2), (3, None, None), (4, "clean", 5)]
    assert_rows(
        cleaned_df.filter("spans = 'mine'").select("doc_id", "text", "n_chars"),
        expected,
    )
    assert remove_repeats(docs_df.limit(0)).collect() == []


def test_repeated_bytes_query_matches_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    expected = []
    repeats = _spans_by_brute_force([doc.text for doc in docs], 400)
    short_repeats = _spans_by_brute_force([doc.text for doc in docs], 101)
    for doc, spans, short_spans in zip(docs, repeats, short_repeats, strict=True):
        cleaned_bytes = bytearray(text := doc.text.encode())
        for start, end in reversed(spans):
            del cleaned_bytes[start:end]
        digest = hashlib.sha256(cleaned_bytes).hexdigest()
        runs = (text[start:end] for start, end in short_spans)
        passage_lengths = [
            len(run) for run in runs if len(run) >= 400 or len(run.split()) > 50
        ]
        removal_stats = (
            doc.doc_id,
            len(text),
            len(text) - len(cleaned_bytes),
            len(spans),
            digest,
        )
        expected.append((*removal_stats, sum(passage_lengths), len(passage_lengths)))
    assert_rows(repeated_bytes(spark, sample_dir), expected)


def test_repeated_bytes_query_reports_passages_below_removal_threshold(spark, tmp_path):
    long_text, short_text = (
        " ".join(f"{n_words}{n:02}" for n in range(n_words)) for n_words in (51, 50)
    )
    rows = [
        (1, f"a{long_text}b"),
        (2, f"c{long_text}d"),
        (3, f"e{short_text}f"),
        (4, f"g{short_text}h"),
        (5, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    counts_df = repeated_bytes(spark, str(tmp_path))
    assert_rows(
        counts_df.select("doc_id", "n_removed", "n_passage_bytes", "n_passages"),
        [
            (1, 0, len(long_text), 1),
            (2, 0, len(long_text), 1),
            (3, 0, 0, 0),
            (4, 0, 0, 0),
            (5, 0, 0, 0),
        ],
    )


def test_removes_passages_meeting_word_or_byte_threshold(spark):
    words = [f"é{i:02}" for i in range(51)]
    cases = {
        "\n".join(words): True,
        " ".join(words[:50]): False,
        "".join(f"a{i:03}" for i in range(100)): True,
        "".join(f"b{i:03}" for i in range(100))[:399]: False,
    }
    rows = generate_edge_case_rows(Random(1))
    expected = [(doc_id, "" if doc_id == 903 else text) for doc_id, text in rows]
    for i, (passage, should_remove) in enumerate(2 * list(cases.items())):
        rows.append((i, f"{i}{passage}{i}"))
        expected.append((i, f"{i}{i}") if should_remove else rows[-1])
    docs_df = documents(spark, rows)
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert_rows(cleaned_df.select("doc_id", "text"), expected)


def test_removes_passage_of_single_character_words(spark):
    rng = Random(4)
    long_text, short_text = (
        " ".join(rng.choices("0123456789", k=n_words)) for n_words in (51, 50)
    )
    unchanged_rows = [(3, f"e{short_text}000f"), (4, f"g{short_text}000h")]
    docs_df = documents(
        spark, [(1, f"a{long_text}b"), (2, f"c{long_text}d"), *unchanged_rows]
    )
    cleaned_df = remove_repeated_passages(docs_df)
    assert_rows(
        cleaned_df.select("doc_id", "text"), [(1, "ab"), (2, "cd"), *unchanged_rows]
    )
