"""Load shopper sessions through a stage table into a dimension with stable surrogate keys.

Sessions have no natural key, so they are deduplicated by a hash of their 18 typed values. The hash
excludes the load timestamp so that a redelivered session is detected as a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import AUDIT_COLUMNS, AUDIT_SCHEMA, RECORD_ID_COLUMNS, SESSIONS
from quayside.operators.frames import union_all
from quayside.operators.joins import exclude_existing_keys
from quayside.operators.merges import get_rows_to_insert
from quayside.operators.normalize import normalize, add_load_timestamp
from quayside.operators.sequences import add_sequence_number
from quayside.operators.sizing import repartition_small_input
from quayside.plans.loads import (
    get_pending_loads,
    require_no_stream,
    filter_unapplied_rows,
)
from quayside.plans.run_log import log_runs, open_run_log
from quayside.sources.csv_files import extract_csv_records, filter_uploads
from quayside.sources.feeds import read_feed, read_uploads
from quayside.sources.layouts import KeyIndex
from quayside.sources.tables import AppendTable, Database, SnapshotTable

_STAGE_SCHEMA = f"{SESSIONS.typed_schema}, {AUDIT_SCHEMA}, row_id bigint, record_no int"


def open_session_dimension(database: Database) -> AppendTable:
    return AppendTable(database, "dim_sessions", f"dim_id bigint, {_STAGE_SCHEMA}")


def stage_sessions(
    database: Database,
    received_rows: DataFrame,
    source: str = "feed",
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> AppendTable:
    """Append new sessions from pending loads to the stage table and log the record counts.

    ``received_rows`` is the feed, or any input with ``load_ts`` that ``parse`` turns into raw records.
    """
    database.claim("sessions_stage", source)
    stage = AppendTable(database, "sessions_stage", _STAGE_SCHEMA)
    run_log = open_run_log(database, "sessions")
    if pending := get_pending_loads(received_rows, run_log):
        records = parse(pending.rows) if parse else pending.rows
        sessions = normalize(
            repartition_small_input(records, RECORD_ID_COLUMNS), SESSIONS
        )
        existing_hashes = KeyIndex(stage, "hash", ["md5_hash"]).matching(sessions)
        stage.append(
            add_load_timestamp(
                get_rows_to_insert(sessions, existing_hashes, ["md5_hash"])
            ),
            pending.label,
        )
        log_runs(run_log, records, stage.read(), pending.label)
    return stage


def stage_session_uploads(
    database: Database, uploads: DataFrame, source: str = "uploads"
) -> AppendTable:
    """Stage sessions from new CSV files."""
    return stage_sessions(
        database,
        filter_uploads(uploads, SESSIONS),
        source,
        lambda files: extract_csv_records(files, SESSIONS),
    )


def add_to_dimension(dimension: AppendTable, sessions: DataFrame, label: str) -> None:
    """Append new sessions, assigning surrogate keys in arrival order after the current maximum."""
    max_id_table = SnapshotTable(
        dimension.database, f"{dimension.short_name}_last_id", "dim_id bigint"
    )

    def update_max_id() -> None:
        if dimension.labels:
            ids = union_all(
                [max_id_table.read(), dimension.read_after(max_id_table.last_label)]
            )
            max_id_table.replace(
                ids.selectExpr("max(dim_id) AS dim_id"), dimension.last_label
            )

    update_max_id()
    if label not in dimension.labels:
        max_id = max_id_table.read().selectExpr("coalesce(max(dim_id), 0)").first()[0]
        order_columns = ["dv_load_timestamp", *RECORD_ID_COLUMNS]
        dimension.append(
            add_sequence_number(sessions, order_columns, "dim_id", after=max_id), label
        )
        update_max_id()


def load_session_dimension(database: Database, stage: AppendTable) -> AppendTable:
    """Insert staged sessions missing from the dimension. Existing rows and ids never change."""
    dimension = open_session_dimension(database)
    require_no_stream(dimension)
    if stage.labels:
        pending_rows = filter_unapplied_rows(
            stage.read(), dimension, "dv_load_timestamp"
        )
        existing_hashes = KeyIndex(dimension, "hash", ["md5_hash"]).matching(
            pending_rows
        )
        add_to_dimension(
            dimension,
            exclude_existing_keys(pending_rows, existing_hashes, ["md5_hash"]),
            stage.last_label,
        )
    return dimension


def stage_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the uploaded session files and return the deduplicated sessions."""
    stage = stage_session_uploads(
        Database.default(spark), read_uploads(spark, data_dir)
    )
    return stage.read().selectExpr(*SESSIONS.columns, *AUDIT_COLUMNS)


def sessions_to_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the session feed through the stage table and return the dimension."""
    database = Database.default(spark)
    stage = stage_sessions(database, read_feed(spark, data_dir, SESSIONS))
    dimension = load_session_dimension(database, stage)
    return dimension.read().selectExpr(
        "row_id", "dim_id", *SESSIONS.columns, *AUDIT_COLUMNS
    )
