"""Pipelines that load uploaded files or API responses into the warehouse via stage and final tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import FEEDBACK, KEYED_DATASETS, ORDER_ITEMS, PAYMENTS, Dataset
from quayside.functions.cells import trim_to_null, parse_as_type
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import join_dimension
from quayside.operators.ranking import top_n_per_group
from quayside.plans.api_loads import PROMOTIONS, load_endpoint
from quayside.plans.feedback import load_feedback_files
from quayside.plans.staging import stage_uploads
from quayside.plans.stored_reports import write_reports
from quayside.plans.validation import require_equal_counts, require_valid_keys
from quayside.plans.warehouse import (
    promote_to_final,
    write_dimensions,
    write_fact,
    write_warehouse,
)
from quayside.reports import delivery
from quayside.runtime import run_concurrently, map_concurrently
from quayside.sources.feeds import read_responses, read_uploads
from quayside.sources.tables import Database, LayeredTables


def run_stages_to_reports(
    database: Database, tables_by_dataset: Mapping[Dataset, LayeredTables]
) -> dict[str, DataFrame]:
    """Promote and validate the stage tables, rebuild the warehouse and write the reports.

    Every step is idempotent, so an interrupted run can simply be retried.
    """
    stage_dfs = {
        dataset: tables["stage"].read() for dataset, tables in tables_by_dataset.items()
    }

    def promote(dataset: Dataset) -> DataFrame:
        last_label = tables_by_dataset[dataset].last_label
        return promote_to_final(
            database, dataset, stage_dfs[dataset], "stage", last_label
        ).read()

    final_dfs = map_concurrently(database.spark, promote, stage_dfs)
    run_concurrently(
        database.spark,
        lambda: require_equal_counts(stage_dfs, final_dfs),
        lambda: require_valid_keys(final_dfs),
    )
    write_warehouse(database, final_dfs)
    return write_reports(database)


def run_files_to_reports(
    database: Database, uploads: DataFrame
) -> dict[str, DataFrame]:
    """Stage newly uploaded files, then rebuild the warehouse and reports."""
    return run_stages_to_reports(database, stage_uploads(database, uploads))


def build_typed_dimension(raw_rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Trim and cast string columns, drop rows with a null key column, and deduplicate by key.

    If keys collide after casting, keep the row with the earliest load timestamp (when that column
    is present), breaking ties by the smallest raw key.
    """
    order_columns = [*{"dv_load_timestamp"} & {*raw_rows.columns}, *dataset.key]
    trimmed_rows = raw_rows.selectExpr(
        f"struct({', '.join(order_columns)}) AS precedence",
        *(f"{trim_to_null(column)} AS {column}" for column in dataset.columns),
    )
    cast_exprs = (
        f"{parse_as_type(column, column_type)} AS {column}"
        for column, column_type in dataset.kinds.items()
    )
    typed_rows = trimmed_rows.selectExpr("precedence", *cast_exprs).dropna(
        subset=list(dataset.key)
    )
    return top_n_per_group(typed_rows, dataset.key, ["precedence"], 1).select(
        *dataset.columns
    )


def run_api_to_warehouse(
    database: Database, responses: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Run the six API loaders and the feedback loader, then build the warehouse from their tables.

    Failed responses and rejected runs are logged to audit tables and do not fail the pipeline.
    Return the stored fact table with the payment and feedback counts of each item's order.
    """

    def load_dataset(dataset: Dataset) -> DataFrame:
        if dataset is FEEDBACK:
            raw_rows = load_feedback_files(database, uploads)["final"].read()
        elif dataset in PROMOTIONS:
            raw_rows = (
                load_endpoint(database, dataset, responses).promoted["final"].read()
            )
        else:
            full_load = load_endpoint(database, dataset, responses)
            raw_rows = full_load.target.read().select(dataset.columns)
        return build_typed_dimension(raw_rows, dataset)

    dimensions = write_dimensions(
        database, map_concurrently(database.spark, load_dataset, KEYED_DATASETS)
    )
    require_valid_keys(dimensions)
    fact = write_fact(database, dimensions)

    child_rows = union_all(
        dimensions[dataset].selectExpr("order_id", f"true AS {dataset.name}")
        for dataset in (PAYMENTS, FEEDBACK)
    )
    measures = "count(payments) AS payment_count", "count(feedback) AS feedback_count"
    counts_by_order = aggregate(child_rows, ["order_id"], *measures)
    fact_with_counts = join_dimension(
        fact, counts_by_order, ["order_id"], "left", fact_key=ORDER_ITEMS.key
    )
    return fact_with_counts.fillna(0, ["payment_count", "feedback_count"])


def files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the uploaded files and return the stored delivery report."""
    reports = run_files_to_reports(
        Database.default(spark), read_uploads(spark, data_dir)
    )
    return delivery.sort_by_delay_desc(reports["delivery_by_state"])


def api_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the API responses and feedback files, build the warehouse, and return its sales fact."""
    sources = read_responses(spark, data_dir), read_uploads(spark, data_dir)
    return run_api_to_warehouse(Database.default(spark), *sources)
