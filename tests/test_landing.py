"""Tests for exactly-once file ingestion from a landing zone. All files are synthetic."""

from __future__ import annotations

import os
from datetime import datetime
from functools import partial

import pytest

from quayside.datasets import SELLERS, USERS
from quayside.plans.landed import load_landed_responses, stage_landed_files
from quayside.sources.landing import Landing
from tests.support import SimulatedJobFailure, assert_rows, settings, stop_at, work_done

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def landing(database, tmp_path) -> Landing:
    return Landing(database, str(tmp_path / "landed [here]"))


def _write_landing_file(landing, relative_path, content):
    path = os.path.join(landing.folder, relative_path)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content.encode())
    os.utime(path, (1, 1))


def _stage(landing, load_ts, **options):
    return stage_landed_files(landing, [SELLERS], load_ts, **options)[SELLERS]


def test_each_file_loads_once_regardless_of_modification_time(like_a_cluster, landing):
    assert _stage(landing, MONDAY).labels == []
    _write_landing_file(
        landing, "sellers/10.csv", "seller_id,seller_city\ns1,Later\n,Nowhere"
    )
    _write_landing_file(
        landing, "sellers/9.csv", "\N{BYTE ORDER MARK}seller_city,seller_id\r\nÉvry,s1"
    )
    _stage(landing, MONDAY)
    _write_landing_file(landing, "sellers/9.csv", "seller_id\nnever read")
    _write_landing_file(landing, "sellers/0 +%é*.csv", "seller_id\ns2")
    _write_landing_file(landing, "sellers/empty.csv", "")
    _write_landing_file(landing, "sellers/_partial.csv", "seller_id\ns3")
    labels = _stage(landing, TUESDAY).labels
    tables = _stage(landing, WEDNESDAY)

    assert tables.labels == labels
    assert_rows(
        tables.read("stage", "archive").select(
            "layer", "row_id", "seller_id", "seller_city"
        ),
        [
            ("stage", 1, "s1", "Évry"),
            ("archive", 2, "s1", "Later"),
            ("stage", 3, "s2", None),
        ],
    )
    assert_rows(
        tables["files"].read(),
        [
            (1, "9.csv", MONDAY, 1, 1, 0, 0),
            (2, "10.csv", MONDAY, 2, 0, 1, 1),
            (3, "0 +%é*.csv", TUESDAY, 1, 1, 0, 0),
            (4, "empty.csv", TUESDAY, 0, 0, 0, 0),
        ],
    )


def test_small_files_are_packed_into_few_tasks(spark, landing):
    for file_no in range(1200):
        _write_landing_file(
            landing, f"sellers/{file_no}.csv", f"seller_id\ns{file_no % 1100}"
        )
    with work_done(spark) as metrics, settings(
        spark, {"spark.sql.files.maxPartitionBytes": "16m"}
    ):
        file_log_df = _stage(landing, MONDAY)["files"].read()
    assert metrics["tasks"] < 200
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
    assert_rows(
        file_log_df,
        [
            (n + 1, f"{n}.csv", MONDAY, 1, int(n < 1100), int(n >= 1100), 0)
            for n in range(1200)
        ],
    )


def test_failed_run_commits_nothing_and_stale_load_ts_still_loads_new_files(landing):
    _write_landing_file(landing, "sellers/a.csv", "seller_id\ns1")
    with stop_at("sellers_stage"), pytest.raises(SimulatedJobFailure):
        _stage(landing, TUESDAY)
    assert landing.spark.table(f"{landing.database.name}.sellers_files").isEmpty()
    _stage(landing, WEDNESDAY)
    _write_landing_file(landing, "sellers/b.csv", "seller_id\ns2")
    file_log_df = (
        _stage(landing, MONDAY)["files"]
        .read()
        .select("file_name", "loaded_at", "staged")
    )
    assert_rows(
        file_log_df,
        [("a.csv", TUESDAY, 1), ("b.csv", TUESDAY.replace(microsecond=1), 1)],
    )


def test_large_export_preserves_record_order_across_splits(
    spark, like_a_cluster, landing
):
    lines = [f'x,s{i},"a ""b"", c"' for i in range(4000)]
    header = "\N{BYTE ORDER MARK}note, seller_id ,seller_city"
    _write_landing_file(landing, "sellers/b.csv", "\r\n".join([header, *lines[3000:]]))
    _write_landing_file(landing, "sellers/a.csv", "\n".join([header, *lines[:3000]]))
    reader = partial(landing.export_records, quoted_line_breaks=False)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        staged_df = _stage(landing, MONDAY, read_records=reader)["stage"].read()
    assert_rows(
        staged_df.select("row_id", "record_no", *SELLERS.columns),
        [
            (1 + n // 3000, 1 + n % 3000, f"s{n}", None, 'a "b", c', None)
            for n in range(4000)
        ],
    )


def test_export_reader_handles_empty_files_and_multiline_fields(landing):
    _write_landing_file(landing, "sellers/0.csv", "")
    _stage(landing, MONDAY, read_records=landing.export_records)
    _write_landing_file(
        landing,
        "sellers/a.csv",
        '\N{BYTE ORDER MARK}seller_id,seller_city\ns1,"a\nb",x\ns2',
    )
    staged_df = _stage(landing, TUESDAY, read_records=landing.export_records)[
        "stage"
    ].read()
    assert_rows(
        staged_df.select("seller_id", "seller_city"), [("s1", "a\nb"), ("s2", None)]
    )


def test_new_pages_loaded_in_one_call_form_a_single_run(landing):
    _write_landing_file(landing, "users/1.json", '[{"user_name": "u1"}]')
    _write_landing_file(landing, "users/2.json", '[{"user_name": "u2"}]')
    load_landed_responses(landing, [USERS], MONDAY)
    _write_landing_file(landing, "users/3.json", '[{"user_name": "u3"}]')
    load_landed_responses(landing, [USERS], TUESDAY)
    runs_df = load_landed_responses(landing, [USERS], WEDNESDAY)
    expected = [(MONDAY, False, 2), (TUESDAY, False, 1)]
    assert_rows(runs_df.select("load_ts", "refused", "inserted"), expected)
