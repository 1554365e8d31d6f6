"""Load each file in a landing zone exactly once, regardless of its modification time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from quayside.datasets import API_ENDPOINTS, FEEDBACK, KEYED_DATASETS, SESSIONS, Dataset
from quayside.operators.frames import aggregate, union_all
from quayside.plans.api_loads import load_endpoint
from quayside.plans.feedback import load_feedback_files
from quayside.plans.loads import get_pending_loads, filter_unapplied_rows
from quayside.plans.run_log import open_run_log
from quayside.plans.sessions import stage_session_uploads
from quayside.plans.staging import open_stage, routed_batch
from quayside.runtime import materialize, map_concurrently, temporary_results
from quayside.sources.csv_files import extract_csv_records, filter_uploads
from quayside.sources.landing import Landing
from quayside.sources.tables import AppendTable, LayeredTables

_SOURCE = "landing"
_LEDGER_SCHEMA = (
    "row_id bigint, file_name string, loaded_at timestamp_ntz, records bigint, staged bigint, "
    "archived bigint, dropped bigint"
)


def stage_landed_files(
    landing: Landing,
    datasets: Sequence[Dataset] = KEYED_DATASETS,
    load_ts: datetime | None = None,
    read_records: Callable[[DataFrame, Dataset], DataFrame] | None = None,
) -> dict[Dataset, LayeredTables]:
    """Stage new CSV files for the keyed datasets concurrently.

    The write that stores a file's records also adds a row to the ``<dataset>_files`` ledger with
    its staged, archived and dropped counts. Each file is read whole and parsed using its own
    header, unless ``read_records`` is provided, e.g. ``Landing.export_records``.
    """
    received_files = landing.receive(datasets, "csv", load_ts)

    def read_whole_files(files: DataFrame, dataset: Dataset) -> DataFrame:
        return extract_csv_records(landing.uploads(files, dataset), dataset)

    def stage_files(dataset: Dataset) -> LayeredTables:
        landing.database.claim(f"{dataset.name}_stage", _SOURCE)
        tables = open_stage(landing.database, dataset)
        tables.companion("files", _LEDGER_SCHEMA)
        if pending := get_pending_loads(
            filter_uploads(received_files, dataset), tables
        ):
            with temporary_results(landing.spark):
                files = pending.rows
                records = materialize(
                    (read_records or read_whole_files)(files, dataset), "records"
                )
                with routed_batch(tables, dataset, records) as rows:
                    rows = materialize(rows, "routed")
                    tables.append(
                        union_all([rows, _build_ledger_rows(files, rows)]),
                        pending.label,
                    )
        return tables

    with landing.many_files():
        return map_concurrently(landing.spark, stage_files, datasets)


def _build_ledger_rows(files: DataFrame, routed_rows: DataFrame) -> DataFrame:
    return aggregate(
        union_all(
            [
                files.withColumnRenamed("file_no", "row_id"),
                routed_rows.select("row_id", "layer"),
            ]
        ),
        ["row_id"],
        "max(file_name) AS file_name",
        "max(load_ts) AS loaded_at",
        "count(layer) AS records",
        "count_if(layer = 'stage') AS staged",
        "count_if(layer = 'archive') AS archived",
        "count_if(layer = 'dropped') AS dropped",
    ).selectExpr("*", "'files' AS layer")


def load_landed_responses(
    landing: Landing,
    datasets: Sequence[Dataset] = API_ENDPOINTS,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Load each endpoint's new JSON files as one run and return the report for all runs."""
    database = landing.database
    received_files = landing.receive(datasets, "json", load_ts)

    def load_dataset(dataset: Dataset) -> DataFrame:
        files = filter_unapplied_rows(
            received_files, open_run_log(database, f"api_{dataset.name}")
        )
        return load_endpoint(
            database, dataset, landing.responses(files, dataset), _SOURCE
        ).report()

    with landing.many_files():
        return union_all(
            map_concurrently(landing.spark, load_dataset, datasets).values()
        )


def load_landed_feedback(
    landing: Landing, load_ts: datetime | None = None
) -> LayeredTables:
    """Load new feedback files, promoting unique forms and archiving repeated ones."""
    with landing.many_files():
        uploads = _get_pending_uploads(landing, FEEDBACK, "csv_feedback", load_ts)
        return load_feedback_files(landing.database, uploads, _SOURCE)


def stage_landed_sessions(
    landing: Landing, load_ts: datetime | None = None
) -> AppendTable:
    """Stage sessions from new files in the landing zone."""
    with landing.many_files():
        uploads = _get_pending_uploads(landing, SESSIONS, "sessions", load_ts)
        return stage_session_uploads(landing.database, uploads, _SOURCE)


def _get_pending_uploads(
    landing: Landing, dataset: Dataset, job_name: str, load_ts: datetime | None
) -> DataFrame:
    received_files = landing.receive([dataset], "csv", load_ts)
    return landing.uploads(
        filter_unapplied_rows(received_files, open_run_log(landing.database, job_name)),
        dataset,
    )
