"""Load feedback forms and deduplicate them by content hash.

The hash excludes ``feedback_id`` because a resubmitted form gets a new id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import (
    ARRIVAL_ORDER_COLUMNS,
    AUDIT_COLUMNS,
    AUDIT_SCHEMA,
    FEEDBACK,
)
from quayside.functions.hashes import raw_hash
from quayside.operators.merges import get_rows_to_insert
from quayside.operators.normalize import normalize, add_load_timestamp
from quayside.operators.promotion import promote_by_hash, promote_singletons
from quayside.plans.loads import get_pending_loads
from quayside.plans.run_log import log_runs, open_run_log
from quayside.runtime import materialize, temporary_results
from quayside.sources.csv_files import extract_csv_records, filter_uploads
from quayside.sources.feeds import read_feed, read_uploads
from quayside.sources.tables import AppendTable, Database, LayeredTables


class FeedbackTables:
    """The stage, final and archive tables of a feedback pipeline."""

    def __init__(self, database: Database, name: str, schema: str):
        schema = f"{schema}, {AUDIT_SCHEMA}"
        self.stage = AppendTable(database, f"{name}_stage", schema)
        self.promoted = LayeredTables(database, name, schema, ("final", "archive"))

    def load(
        self, forms: DataFrame, promote: Callable[..., DataFrame], label: str
    ) -> None:
        """Stage the first form for each new id, then apply ``promote`` to the stage table."""
        new_forms = get_rows_to_insert(forms, self.stage.read(), FEEDBACK.key)
        self.stage.append(add_load_timestamp(new_forms), label)
        final = self.promoted["final"].read()
        archive = self.promoted["archive"].read()
        self.promoted.append(
            promote(self.stage.read(), final, archive, FEEDBACK.key), label
        )


def load_feedback_files(
    database: Database, uploads: DataFrame, source: str = "uploads"
) -> LayeredTables:
    """Load new feedback files as text; promote unique forms and archive all that repeat."""
    database.claim("csv_feedback_stage", source)
    tables = FeedbackTables(database, "csv_feedback", FEEDBACK.text_schema)
    run_log = open_run_log(database, "csv_feedback")
    if pending := get_pending_loads(filter_uploads(uploads, FEEDBACK), run_log):
        records = extract_csv_records(pending.rows, FEEDBACK).selectExpr(
            *ARRIVAL_ORDER_COLUMNS,
            *(f"nullif({column}, '') AS {column}" for column in FEEDBACK.columns),
        )
        with temporary_results(database.spark):
            forms = records.selectExpr("*", f"{raw_hash(FEEDBACK.payload)} AS md5_hash")
            forms = materialize(forms, "forms")
            tables.load(forms, promote_singletons, pending.label)
            log_runs(run_log, forms, tables.stage.read(), pending.label)
    return tables.promoted


def load_feedback_feed(database: Database, feed: DataFrame) -> LayeredTables:
    """Load new feedback as typed rows, promoting new content and archiving later duplicates."""
    tables = FeedbackTables(database, "feedback_forms", FEEDBACK.typed_schema)
    if pending := get_pending_loads(feed, tables.promoted):
        forms = normalize(pending.rows, FEEDBACK, hashed=FEEDBACK.payload)
        tables.load(forms, promote_by_hash, pending.label)
    return tables.promoted


def feedback_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded feedback files, and return the final and archive rows."""
    return load_feedback_files(
        Database.default(spark), read_uploads(spark, data_dir)
    ).read()


def promote_feedback_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feedback feed, and return each staged form with the layer that it went to."""
    promoted = load_feedback_feed(
        Database.default(spark), read_feed(spark, data_dir, FEEDBACK)
    )
    return promoted.read().selectExpr(*FEEDBACK.columns, "layer", *AUDIT_COLUMNS)
