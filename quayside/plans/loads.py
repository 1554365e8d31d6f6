"""Track which loads have been applied to a table and which are pending.

A load is the set of source rows that share a ``load_ts``. Loads are assumed to arrive complete and
in order. A job labels each batch with its latest load, so the table carries its own high watermark,
and filtering on ``load_ts`` keeps the next run from reading older data.

A job processes all pending loads in one pass. Its operators respect arrival order, so the result is
the same as running after every load, and the cost of a backfill depends only on its row count.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from quayside.functions.keys import time_literal
from quayside.operators.frames import union_all
from quayside.sources.tables import UnusableTableError

LOAD_PREFIX = "load-"
STREAM_PREFIX = "stream-"


class Table(Protocol):
    @property
    def labels(self) -> list[str]: ...


class PendingLoads(NamedTuple):
    """The rows of all pending loads and the batch label to write them under."""

    rows: DataFrame
    label: str


def format_load_label(load_ts: datetime) -> str:
    return LOAD_PREFIX + load_ts.isoformat().replace("-", "").replace(":", "")


def labelled_load(label: str | None) -> datetime | None:
    """Parse a label's load timestamp, ignoring any ``_`` suffix; return None if it has none."""
    if label is None or not label.startswith(LOAD_PREFIX):
        return None
    return datetime.fromisoformat(label.removeprefix(LOAD_PREFIX).partition("_")[0])


def get_last_applied_load(table: Table) -> datetime | None:
    """Return the timestamp of the latest load applied to the table, if any."""
    return max(filter(None, map(labelled_load, table.labels)), default=None)


def filter_unapplied_rows(
    rows: DataFrame, table: Table, ts_column: str = "load_ts"
) -> DataFrame:
    """Return the rows received after the table's last applied load."""
    watermark = get_last_applied_load(table)
    return (
        rows.filter(f"{ts_column} > {time_literal(watermark)}") if watermark else rows
    )


def get_latest_load_ts(*sources: DataFrame) -> datetime | None:
    """Return the maximum ``load_ts`` across the sources, or None if they are empty."""
    timestamps = union_all(source.select("load_ts") for source in sources)
    return timestamps.selectExpr("max(load_ts)").first()[0]


def before_latest_load_predicate(*sources: DataFrame) -> str:
    """Return a SQL predicate matching rows received before the sources' latest load."""
    return f"(load_ts < {time_literal(get_latest_load_ts(*sources) or datetime.min)})"


def require_no_stream(table: Table) -> None:
    if any(label.startswith(STREAM_PREFIX) for label in table.labels):
        raise UnusableTableError(
            "A stream has taken this table over, and only it knows how far it got"
        )


def get_pending_loads(source: DataFrame, table: Table) -> PendingLoads | None:
    """Return the loads not yet applied to the table, or None if it is up to date."""
    require_no_stream(table)
    rows = filter_unapplied_rows(source, table)
    latest_load_ts = get_latest_load_ts(rows)
    if latest_load_ts is None:
        return None
    return PendingLoads(
        rows.filter(f"load_ts <= {time_literal(latest_load_ts)}"),
        format_load_label(latest_load_ts),
    )
