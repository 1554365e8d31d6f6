"""Tests for idempotent, atomic table writes and table recovery in a new session."""

from __future__ import annotations

import uuid
from pathlib import Path
from unittest import mock

import pytest

from quayside.runtime import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    map_concurrently,
    new_scratch_path,
    temporary_results,
)
from quayside.sources.tables import (
    AppendTable,
    Database,
    LayeredTables,
    SnapshotTable,
    UnusableTableError,
)
from tests.support import SimulatedJobFailure, assert_rows, create_df, stop_at


def _create_numbers_df(spark, *numbers):
    return create_df(spark, "n int", [(n,) for n in numbers])


def _reopen_in_new_catalog(database):
    return Database(database.spark, database.location, f"again_{uuid.uuid4().hex}")


def test_append_is_idempotent_per_label(spark, database):
    table = AppendTable(database, "numbers", "n int")
    table.append(_create_numbers_df(spark, 1), "first")
    initial_df = table.read()
    table.append(_create_numbers_df(spark, 9), "first")
    table.append(_create_numbers_df(spark, 2), "second")
    assert_rows(initial_df, [(1,)])
    assert_rows(table.read("second"), [(2,)])
    assert_rows(table.read_before("second"), [(1,)])
    assert_rows(spark.sql(f"SELECT n FROM {database.name}.numbers"), [(1,), (2,)])


def test_failed_append_leaves_all_layers_unchanged(spark, database):
    tables = LayeredTables(database, "numbers", "n int", ["odd", "even"])
    df = spark.range(8).selectExpr("IF(id % 2 = 0, 'even', 'odd') AS layer", "id")
    with pytest.raises(Exception, match="boom"):
        tables.append(
            df.selectExpr("*", "int(IF(id = 7, raise_error('boom'), id)) AS n"), "x"
        )
    tables = LayeredTables(database, "numbers", "n int", ["odd", "even"])
    assert tables.read().isEmpty()
    tables.append(df.selectExpr("layer", "int(id) AS n"), "x")
    assert_rows(tables["odd"].read(), [(1,), (3,), (5,), (7,)])


@pytest.mark.parametrize(("finished", "expected"), [(False, 1), (True, 2)])
def test_interrupted_replace_is_atomic(spark, database, finished, expected):
    database.replace("numbers", _create_numbers_df(spark, 1))
    with stop_at("numbers", finished), pytest.raises(SimulatedJobFailure):
        database.replace("numbers", _create_numbers_df(spark, 2))
    assert_rows(spark.table(f"{database.name}.numbers"), [(1,)])
    assert_rows(SnapshotTable(database, "numbers", "n int").read(), [(expected,)])


def test_tables_are_restored_from_storage(spark, database):
    AppendTable(database, "log", "n int").append(_create_numbers_df(spark, 1), "first")
    database.replace("latest", _create_numbers_df(spark, 2))
    reopened_db = _reopen_in_new_catalog(database)
    assert_rows(AppendTable(reopened_db, "log", "n int").read("first"), [(1,)])
    assert_rows(SnapshotTable(reopened_db, "latest", "n int").read(), [(2,)])


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, database):
    AppendTable(database, "numbers", "n int").append(_create_numbers_df(spark, 1))
    assert_rows(
        AppendTable(database, "numbers", "n int, note string").read(), [(1, None)]
    )
    with pytest.raises(UnusableTableError):
        AppendTable(database, "numbers", "n string")


def test_location_supports_quotes_and_spaces(spark, tmp_path):
    table = AppendTable(Database(spark, f"{tmp_path}/it's here"), "numbers", "n int")
    table.append(_create_numbers_df(spark, 1))
    assert_rows(table.read(), [(1,)])


def test_scratch_paths_are_under_checkpoint_dir(spark):
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "x").startswith(base_dir)


def test_temporary_results_removes_only_results_materialized_in_scope(spark):
    dfs = [materialize(_create_numbers_df(spark, 1), "kept")]
    with temporary_results(spark):
        dfs.append(materialize(_create_numbers_df(spark, 2), "temporary"))
    files = [Path(df.inputFiles()[0].removeprefix("file:")) for df in dfs]
    assert [path.exists() for path in files] == [True, False]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        new_scratch_path(mock_spark, "x")


def test_map_concurrently_reports_all_failures(spark):
    with pytest.raises(ExceptionGroup) as exc_info:
        map_concurrently(spark, int, ["1", "x", "y"])
    assert len(exc_info.value.exceptions) == 2
