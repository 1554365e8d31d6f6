"""Log each load's received and inserted record counts and rejection status in ``<name>_runs``.

A job writes this table last, so it also serves as the commit marker for completed loads.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from quayside.functions.keys import timestamp_in
from quayside.operators.frames import aggregate, union_all
from quayside.plans.loads import filter_unapplied_rows
from quayside.sources.tables import AppendTable, Database

_SCHEMA = "load_ts timestamp_ntz, received bigint, inserted bigint, refused boolean"


def open_run_log(database: Database, job_name: str) -> AppendTable:
    return AppendTable(database, f"{job_name}_runs", _SCHEMA)


def log_runs(
    run_log: AppendTable,
    received_rows: DataFrame,
    target_rows: DataFrame,
    label: str,
    rejected_runs: Collection[datetime] = (),
) -> None:
    """Log received and inserted counts for each new load, counting inserts from ``target_rows``."""
    rows = union_all(
        [
            received_rows.selectExpr("load_ts", "record_no"),
            target_rows.selectExpr("dv_load_timestamp AS load_ts", "true AS inserted"),
        ]
    )
    run_stats = aggregate(
        filter_unapplied_rows(rows, run_log),
        ["load_ts"],
        "count(record_no) AS received",
        "count(inserted) AS inserted",
        f"{timestamp_in('load_ts', rejected_runs)} AS refused",
    )
    run_log.append(run_stats, label)
