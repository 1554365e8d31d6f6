"""Create the stage database and migrate legacy tables that lack the audit columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import AUDIT_COLUMNS, AUDIT_SCHEMA, KEYED_DATASETS, Dataset
from quayside.functions.keys import concat_key, time_literal
from quayside.operators.frames import union_all
from quayside.operators.merges import get_rows_to_insert
from quayside.operators.normalize import normalize, add_load_timestamp
from quayside.plans.loads import format_load_label
from quayside.runtime import map_concurrently
from quayside.sources.feeds import read_feed
from quayside.sources.tables import AppendTable, Database, LayeredTables


def create_plain_stage(database: Database, dataset: Dataset) -> LayeredTables:
    """Create the stage table without audit columns if it does not exist."""
    return LayeredTables(database, dataset.name, dataset.typed_schema, ("stage",))


def migrate(database: Database, dataset: Dataset) -> LayeredTables:
    """Add audit columns to a stage table and create empty archive and final tables with its schema.

    The migration is idempotent and metadata-only: no rows are rewritten, and existing rows return
    null for the new columns.
    """
    schema = f"{dataset.typed_schema}, {AUDIT_SCHEMA}"
    tables = LayeredTables(database, dataset.name, schema, ("stage", "archive"))
    AppendTable(database, f"{dataset.name}_final", schema, like=tables["stage"])
    return tables


def _stage_new_keys(
    tables: LayeredTables, dataset: Dataset, rows: DataFrame, label: str
) -> None:
    new_rows = add_load_timestamp(
        get_rows_to_insert(rows, tables["stage"].read(), dataset.key)
    )
    tables.append(new_rows.selectExpr("*", "'stage' AS layer"), label)


def migrate_stage_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each feed's first load without audit columns, migrate, then stage the remaining loads."""
    database = Database.default(spark)

    def load_and_migrate(dataset: Dataset) -> DataFrame:
        database.claim(f"{dataset.name}_stage", "migration")
        feed = read_feed(spark, data_dir, dataset)
        bounds = feed.selectExpr("min(load_ts)", "max(load_ts)").first()
        first_load_ts, last_load_ts = (bound or datetime.min for bound in bounds)
        rows = normalize(feed, dataset)
        is_first_load = f"load_ts = {time_literal(first_load_ts)}"

        legacy_tables = create_plain_stage(database, dataset)
        _stage_new_keys(
            legacy_tables,
            dataset,
            rows.filter(is_first_load),
            format_load_label(first_load_ts),
        )
        migrated_tables = migrate(database, dataset)
        _stage_new_keys(
            migrated_tables,
            dataset,
            rows.filter(f"NOT {is_first_load}"),
            format_load_label(last_load_ts),
        )
        return migrated_tables.read("stage").selectExpr(
            f"'{dataset.name}' AS dataset",
            f"{concat_key(dataset.key)} AS record_key",
            *AUDIT_COLUMNS,
        )

    return union_all(map_concurrently(spark, load_and_migrate, KEYED_DATASETS).values())
