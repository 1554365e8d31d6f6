"""Compute the seven standard reports from existing warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import FEEDBACK, KEYED_DATASETS, ORDERS, PAYMENTS, USERS, Dataset
from quayside.operators.frames import union_all
from quayside.plans.warehouse import open_dimension, write_dimensions
from quayside.reports import delivery, payments, routes, scores, timing
from quayside.runtime import map_concurrently
from quayside.sources.feeds import read_staged
from quayside.sources.tables import Database, UnusableTableError


class Report(NamedTuple):
    """A report's compute function, input dimensions and, for multi-row reports, label column."""

    compute: Callable[..., DataFrame]
    dimensions: Sequence[Dataset]
    label: str | None = None


REPORTS = {
    "payment_mix": Report(payments.mix, [PAYMENTS], "payment_type"),
    "orders_by_hour": Report(timing.per_hour, [ORDERS], "hour_of_day"),
    "orders_by_month": Report(timing.per_month, [ORDERS], "month_name"),
    "top_routes": Report(routes.busiest, routes.ROUTE_SOURCES, "route"),
    "delivery_by_state": Report(delivery.per_state, [ORDERS, USERS], "customer_state"),
    "avg_installments": Report(payments.mean_installments, [PAYMENTS]),
    "delay_score_correlation": Report(scores.correlation, [ORDERS, FEEDBACK]),
}


def _get_required_datasets(names: Iterable[str]) -> list[Dataset]:
    required = {dataset for name in names for dataset in REPORTS[name].dimensions}
    return [dataset for dataset in KEYED_DATASETS if dataset in required]


def run_reports(
    database: Database, names: Sequence[str] = tuple(REPORTS)
) -> dict[str, DataFrame]:
    """Compute the given reports (all by default) from stored dimensions, without writing any data."""
    tables = {
        dataset: open_dimension(database, dataset)
        for dataset in _get_required_datasets(names)
    }
    if missing_tables := [table.name for table in tables.values() if not table.labels]:
        raise UnusableTableError(f"The warehouse lacks {', '.join(missing_tables)}")
    return {
        name: REPORTS[name].compute(
            *(tables[dataset].read() for dataset in REPORTS[name].dimensions)
        )
        for name in names
    }


def write_reports(database: Database) -> dict[str, DataFrame]:
    """Overwrite the seven ``report_<name>`` tables concurrently and return their contents."""
    reports = run_reports(database)
    return map_concurrently(
        database.spark,
        lambda name: database.replace(f"report_{name}", reports[name]),
        reports,
    )


def get_report_metrics(
    database: Database, names: Sequence[str] = tuple(REPORTS)
) -> DataFrame:
    """Unpivot the reports into one DataFrame with a row per ``report``, ``label`` and ``measure``."""

    def unpivot_report(name: str, rows: DataFrame) -> DataFrame:
        label_column = REPORTS[name].label
        stack_pairs = [
            f"'{column}', double({column})"
            for column in rows.columns
            if column != label_column
        ]
        return rows.selectExpr(
            f"'{name}' AS report",
            f"string({label_column or 'NULL'}) AS label",
            f"stack({len(stack_pairs)}, {', '.join(stack_pairs)}) AS (measure, value)",
        )

    return union_all(
        unpivot_report(*report) for report in run_reports(database, names).items()
    )


def reports_from_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of all seven reports, reading feeds only to build missing dimensions."""
    database = Database.default(spark)
    missing_datasets = [
        dataset
        for dataset in _get_required_datasets(REPORTS)
        if not open_dimension(database, dataset).labels
    ]
    write_dimensions(
        database,
        {
            dataset: read_staged(spark, data_dir, dataset)
            for dataset in missing_datasets
        },
    )
    return get_report_metrics(database)
