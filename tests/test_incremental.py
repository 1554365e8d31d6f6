"""Check that incremental runs and retries produce the same tables as one uninterrupted run."""

from __future__ import annotations

from functools import cache

import pytest

from quayside.datasets import FEEDBACK, ORDER_ITEMS, ORDERS, PAYMENTS, SESSIONS, USERS
from quayside.plans import api_loads, feedback, sessions, staging, upserts
from quayside.plans.end_to_end import run_api_to_warehouse, run_files_to_reports
from quayside.queries import named_queries
from quayside.sources.feeds import read_feed, read_responses, read_uploads
from quayside.sources.tables import LOCATION_SETTING, Database, UnusableTableError
from tests.support import (
    SimulatedJobFailure,
    iter_load_snapshots,
    assert_rows,
    assert_same_tables,
    settings,
    stop_at,
)


def _make_feed_reader(dataset):
    return lambda spark, data_dir: read_feed(spark, data_dir, dataset)


def _bind_dataset(job, dataset):
    return lambda database, source: job(database, dataset, source)


def _stage_and_load_sessions(database, source):
    sessions.load_session_dimension(database, sessions.stage_sessions(database, source))


# Each entry is (job, source reader, tables to inject failures at), with tables in write order.
JOBS = {
    "stage": (
        _bind_dataset(staging.stage_feed, ORDER_ITEMS),
        _make_feed_reader(ORDER_ITEMS),
        ["order_items_stage"],
    ),
    "sessions": (
        _stage_and_load_sessions,
        _make_feed_reader(SESSIONS),
        ["sessions_stage", "sessions_runs", "dim_sessions"],
    ),
    "api by key": (
        _bind_dataset(api_loads.load_endpoint, ORDERS),
        read_responses,
        ["api_orders_stage", "api_orders_runs"],
    ),
    "api by content": (
        _bind_dataset(api_loads.load_endpoint, PAYMENTS),
        read_responses,
        ["api_payments_runs", "api_payments_refused_keys"],
    ),
    "api in full": (
        _bind_dataset(api_loads.load_endpoint, USERS),
        read_responses,
        ["api_users_runs"] * 2,
    ),
    "feedback files": (
        feedback.load_feedback_files,
        read_uploads,
        ["csv_feedback_final", "csv_feedback_runs"],
    ),
    "feedback feed": (
        feedback.load_feedback_feed,
        _make_feed_reader(FEEDBACK),
        ["feedback_forms_final"],
    ),
    "audit": (
        _bind_dataset(upserts.refresh_audit, PAYMENTS),
        _make_feed_reader(PAYMENTS),
        ["payments_audited"],
    ),
    "latest": (
        _bind_dataset(upserts.keep_latest, ORDERS),
        _make_feed_reader(ORDERS),
        ["orders_current"],
    ),
    "history": (
        _bind_dataset(upserts.keep_history, USERS),
        _make_feed_reader(USERS),
        ["users_history"],
    ),
}


@cache
def _run_full_load(spark, data_dir: str, name: str) -> Database:
    """Run the job once over all loads and return the resulting database."""
    job, read_source, _ = JOBS[name]
    database = Database.scratch(spark)
    job(database, read_source(spark, data_dir))
    return database


@pytest.mark.parametrize("name", JOBS)
def test_incremental_loads_match_full_load(spark, dirty_dir, database, name):
    job, read_source, _ = JOBS[name]
    source_df = read_source(spark, dirty_dir)
    for snapshot_df in [source_df.limit(0), *iter_load_snapshots(source_df), source_df]:
        job(database, snapshot_df)
    assert_same_tables(database, _run_full_load(spark, dirty_dir, name))


@pytest.mark.parametrize("finished", [False, True], ids=["midway", "unpublished"])
@pytest.mark.parametrize("name", JOBS)
def test_retries_while_new_loads_arrive(spark, dirty_dir, database, name, finished):
    job, read_source, failure_tables = JOBS[name]
    source_df = read_source(spark, dirty_dir)
    for table, snapshot_df in zip(
        failure_tables, list(iter_load_snapshots(source_df))[1:], strict=False
    ):
        with stop_at(table, finished), pytest.raises(SimulatedJobFailure):
            job(database, snapshot_df)
    job(database, source_df)
    assert_same_tables(database, _run_full_load(spark, dirty_dir, name))


@pytest.mark.parametrize(
    "name",
    [
        "align_to_table",
        "enforce_keys",
        "migrate_stage_schema",
        "promote_by_content",
        "stage_users",
    ],
)
def test_query_is_idempotent_on_persistent_tables(spark, dirty_dir, database, name):
    baseline_db = Database.scratch(spark)
    results = []
    for target_db in (baseline_db, database, database):
        with settings(spark, {LOCATION_SETTING: target_db.location}):
            results.append(named_queries()[name](spark, dirty_dir).collect())
    assert_rows(results[-1], results[0])
    assert_same_tables(database, baseline_db)


def test_multi_pass_backlog_load_matches_single_pass(
    spark, dirty_dir, database, monkeypatch
):
    source_df = read_responses(spark, dirty_dir)
    baseline_db = Database.scratch(spark)
    api_loads.load_endpoint(baseline_db, ORDER_ITEMS, source_df)
    monkeypatch.setattr(api_loads, "RUNS_PER_PASS", 2)
    api_loads.load_endpoint(database, ORDER_ITEMS, source_df)
    assert_same_tables(database, baseline_db)


def test_files_to_reports_recovers_after_failure(spark, dirty_dir, database):
    source_df = read_uploads(spark, dirty_dir)
    baseline_db = Database.scratch(spark)
    run_files_to_reports(baseline_db, source_df)
    with stop_at("dim_users"), pytest.raises(SimulatedJobFailure):
        run_files_to_reports(database, source_df)
    assert not spark.catalog.tableExists(f"{database.name}.fact_sales")
    run_files_to_reports(database, source_df)
    assert_same_tables(database, baseline_db)


def test_api_to_warehouse_recovers_after_failure(spark, dirty_dir, database):
    sources = read_responses(spark, dirty_dir), read_uploads(spark, dirty_dir)
    run_api_to_warehouse(baseline_db := Database.scratch(spark), *sources)
    with stop_at("dim_payments"), pytest.raises(SimulatedJobFailure):
        run_api_to_warehouse(database, *sources)
    assert not spark.catalog.tableExists(f"{database.name}.fact_sales")
    run_api_to_warehouse(database, *sources)
    assert_same_tables(database, baseline_db)


def test_table_rejects_load_from_different_source(spark, dirty_dir, database):
    uploads_df = read_uploads(spark, dirty_dir)
    staging.stage_uploads(database, uploads_df, [ORDERS])
    sessions.stage_session_uploads(database, uploads_df)
    with settings(spark, {LOCATION_SETTING: database.location}):
        for name in ("stage_orders", "sessions_to_dimension", "migrate_stage_schema"):
            with pytest.raises(UnusableTableError, match="filled from uploads"):
                named_queries()[name](spark, dirty_dir)
