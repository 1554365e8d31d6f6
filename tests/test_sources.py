"""Tests for CSV files, API responses and exports. The malformed inputs are synthetic."""

from __future__ import annotations

import pytest

from quayside.datasets import FEEDBACK, PAYMENTS, Dataset, ColumnType
from quayside.operators.normalize import align_to_schema, normalize, add_load_timestamp
from quayside.sources.api_pages import (
    extract_api_records,
    parse_responses,
    explode_responses,
)
from quayside.sources.csv_files import extract_csv_records
from quayside.sources.json_files import read_json, write_json
from quayside.sources.tables import AppendTable
from tests import by_hand
from tests.support import assert_rows, feed, create_df, responses, uploads

PAIRS_DATASET = Dataset(
    "pairs", {"a": ColumnType.TEXT, "b": ColumnType.TEXT}, key=("a",)
)

CSV_FILES = {
    "a,b\n1,2": [("1", "2")],
    "\N{BYTE ORDER MARK}b,a\r\n2,1\r\n\r\n4,3\r\n": [("1", "2"), ("3", "4")],
    '\n" a ",extra\n1,x,y\n \n': [("1", None), (" ", None)],
    'a,b\n"x,""y""\r\n\r\nz",c:\\\n"",\n': [('x,"y"\r\n\r\nz', "c:\\"), ("", "")],
    'a,b\n5" nail,1\n2,x\ry': [('5" nail', "1"), ("2", "x\ry")],
    "a,b,a\n1,2,3": [("3", "2")],
    "A,B\n1,2": [(None, None)],
    "a,b": [],
    "": [],
    None: [],
}


def test_csv_files_are_read_by_header_name(spark):
    uploads_df = uploads(spark, [(1, "pairs", content) for content in CSV_FILES])
    expected = [
        (file_no, record_no, *record)
        for file_no, records in enumerate(CSV_FILES.values(), 1)
        for record_no, record in enumerate(records, 1)
    ]
    assert_rows(
        extract_csv_records(uploads_df, PAIRS_DATASET).drop("load_ts"), expected
    )


def test_large_field_is_not_truncated(spark):
    value = 'ab"c,\n\\' * 100_000
    quoted = '"' + value.replace('"', '""') + '"'
    escaped = value.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n")
    csv_df = extract_csv_records(
        uploads(spark, [(1, "pairs", f"a,b\n{quoted},1")]), PAIRS_DATASET
    )
    responses_df = responses(
        spark, [(1, "pairs", 200, f'[{{"a": "{escaped}", "b": 1}}]')]
    )
    assert_rows(
        csv_df.union(extract_api_records(responses_df, PAIRS_DATASET)).select("a", "b"),
        [(value, "1")] * 2,
    )


def test_responses_are_classified_strictly(spark):
    malformed_bodies = [
        '{"a": 1}',
        '[{"a": 1}',
        '[{"a": 1}] x',
        '[{"a": 1}]]',
        '[{"a": 1}],[{"a": 2}]',
        '[{"a": 1},]',
        '[{"a": 1}],[{"end of":"body"}]] junk',
        '[{"a": 1}, null]',
        '[{"a": 1}, 2]',
        '[{"a": 1}, ""]',
        '[{"a": 1}, []]',
        '[[{"a": 1}]]',
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"a": 1.}]',
        "[{1: 2}]",
        "null",
        '""',
        "<html>",
    ]
    cases = [(200, body, "malformed") for body in malformed_bodies]
    cases += [(200, body, "blank") for body in (None, "", " \N{NO-BREAK SPACE}")]
    cases += [(status, "[{}]", "http_error") for status in (None, 400, 503)]
    cases += [(200, " [ ] ", "empty")]
    cases += [(399, "\n[{}]\n", "ok"), (200, '[{"a": [1, {"b": 2}]}]', "ok")]
    responses_df = responses(
        spark, [(1, "pairs", status, body) for status, body, _ in cases]
    )
    assert_rows(
        parse_responses(responses_df).select("http_status", "body", "outcome"), cases
    )


def test_json_fields_preserve_original_text(spark):
    body = r'[{"b": 10.50, "a": -0}, {"a": 1E+3, "b": true}, {"\u0061": "\"7\": 1.50\\", "A": 1}]'
    records_df = extract_api_records(
        responses(spark, [(1, "pairs", 200, body)]), PAIRS_DATASET
    )
    expected = [(1, "-0", "10.50"), (2, "1E+3", "true"), (3, '"7": 1.50\\', None)]
    assert_rows(records_df.select("record_no", "a", "b"), expected)


def test_raw_hash_distinguishes_null_from_missing_fields(spark):
    responses_df = responses(
        spark, [(1, "pairs", 200, '[{"a": "x", "b": null}, {"a": "x"}]')]
    )
    expected = [(1, by_hand.md5(["x", "None"])), (2, by_hand.md5(["x", ""]))]
    assert_rows(
        explode_responses(responses_df, PAIRS_DATASET).select("record_no", "md5_hash"),
        expected,
    )


def test_schema_alignment_matches_target_column_names_order_and_types(spark, database):
    table = AppendTable(
        database, "stock", "size int, name string, seen timestamp_ntz, n bigint"
    )
    source_schema = "name string, size string, n string, junk string"
    source_df = create_df(spark, source_schema, [(" x", "1.9", "7", "y")])
    aligned_df = align_to_schema(source_df, table.read().schema)
    assert aligned_df.dtypes == table.read().dtypes
    assert_rows(aligned_df, [(1, "x", None, 7)])


def test_json_export_overwrites_previous_export_at_same_path(spark, tmp_path):
    feedback_dfs = (
        normalize(feed(spark, FEEDBACK, [(1, feedback_id)]), FEEDBACK)
        for feedback_id in ("old", "new")
    )
    assert len({write_json(df, FEEDBACK, str(tmp_path)) for df in feedback_dfs}) == 1
    assert_rows(
        read_json(spark, FEEDBACK, str(tmp_path)).select("feedback_id"), [("new",)]
    )
    assert spark.read.text(str(tmp_path), recursiveFileLookup=True).count() == 1


def _create_payments_df(spark, *order_ids):
    raw_df = feed(
        spark,
        PAYMENTS,
        [(1, order_id, "1", None, "2", "9.5") for order_id in order_ids],
    )
    return add_load_timestamp(normalize(raw_df, PAYMENTS))
