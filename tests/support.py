"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import Dataset
from quayside.functions.keys import time_literal
from quayside.sources.feeds import RESPONSE_SCHEMA, UPLOAD_SCHEMA, feed_schema
from quayside.sources.tables import BatchFolder, Database

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def load_time(load_no: int) -> datetime:
    """Return the timestamp of a load. Load 1 falls in a North American daylight-saving gap."""
    return datetime(2024, 3, 10, 2, 30) + (load_no - 1) * timedelta(
        days=30, microseconds=250_000
    )


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    column_names = [name for name, _ in fields]
    records = [dict(zip(column_names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing values with nulls."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def _received(rows: Iterable[Sequence]) -> list[tuple]:
    return [
        (row_number, load_time(row[0]), *row[1:])
        for row_number, row in enumerate(rows, 1)
    ]


def feed(spark: SparkSession, dataset: Dataset, rows: Iterable[Sequence]) -> DataFrame:
    """Create a text feed DataFrame from ``(load_no, *values)`` tuples, numbering rows from 1."""
    return create_df(spark, feed_schema(dataset), _received(rows)).selectExpr(
        "*", "1 AS record_no"
    )


def uploads(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create an uploads DataFrame from ``(load_no, dataset, content)`` tuples."""
    return create_df(spark, UPLOAD_SCHEMA, _received(rows))


def responses(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a responses DataFrame from ``(load_no, endpoint, status, body)`` tuples."""
    return create_df(spark, RESPONSE_SCHEMA, _received(rows))


def iter_load_snapshots(source_df: DataFrame) -> Iterator[DataFrame]:
    """Yield a cumulative snapshot of the source as of each load timestamp."""
    for load in source_df.select("load_ts").distinct().orderBy("load_ts").collect():
        yield source_df.filter(f"load_ts <= {time_literal(load.load_ts)}")


def read_table(data_dir: str, table: str) -> list[dict]:
    """Read a source table's rows in ingestion order."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return arrow_table.sort_by(
        [("load_ts", "ascending"), (arrow_table.column_names[0], "ascending")]
    ).to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _to_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_reprs,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that DataFrames or lists of tuples are equal, with a tolerance for floats only."""
    actual = _to_tuples(actual)
    expected = _to_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(table: str, finished: bool = False) -> Iterator[None]:
    """Simulate a job failure while writing ``table``.

    Fail mid-write or, if ``finished``, after the files are written but before they are published.
    """
    original_write = BatchFolder.write

    def write_and_fail(folder: BatchFolder, save, label=None):
        batch = original_write(folder, save, label)
        if batch and re.search(rf"/{table}(_buckets/of_\d+)?$", folder.path):
            if not finished:
                Path(batch.path.removeprefix("file:"), "_SUCCESS").unlink()
            raise SimulatedJobFailure(table)
        return batch

    with mock.patch.object(BatchFolder, "write", write_and_fail):
        yield


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter[str]]:
    """Collect metrics for the Spark jobs run inside the block.

    The counter is populated on exit with ``tasks`` (completed tasks), ``read`` (input records)
    and ``shuffled`` (shuffle write records).
    """
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    jobs = range(first_job_id, sc.dagScheduler().numTotalJobs())
    jobs = filter(None, map(spark.sparkContext.statusTracker().getJobInfo, jobs))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Long sessions evict skipped stages from the status store. They ran no tasks, so ignore them.
    for stage_id in filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids):
        stage_data = sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=stage_data.inputRecords(), shuffled=stage_data.shuffleWriteRecords()
        )
        metrics.update(tasks=stage_data.numCompleteTasks())


def assert_same_tables(actual: Database, expected: Database) -> None:
    """Assert that all tables match, skipping bucketed tables that back an index or a view."""

    def load_tables(database):
        table_rows = database.spark.sql(f"SHOW TABLES IN {database.name}").collect()
        return {
            name: database.spark.table(f"{database.name}.{name}").drop("batch_no")
            for _, name, _ in table_rows
            if not name.endswith("_buckets")
        }

    actual_tables = load_tables(actual)
    expected_tables = load_tables(expected)
    assert expected_tables and actual_tables.keys() == expected_tables.keys()
    for name, expected_df in expected_tables.items():
        assert_rows(actual_tables[name], expected_df)
