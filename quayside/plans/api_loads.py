"""Load API responses, treating each load as an all-or-nothing run.

Fields are stored as raw strings. Orders, order items and payments load incrementally: a run skips
keys already in ``api_<dataset>_stage``, and the stage is then promoted to a final table and a
duplicate archive. Buyers, sellers and products are fully loaded into ``api_<dataset>``, and a run
is rejected if it contains an existing key.

Three audit tables record the outcome: ``api_<dataset>_runs`` has the counts per run,
``api_<dataset>_refused_keys`` the keys that caused a run to be rejected, and
``api_<dataset>_failed_responses`` the responses that could not be loaded.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import (
    API_ENDPOINTS,
    AUDIT_SCHEMA,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RECORD_ID_COLUMNS,
    SELLERS,
    USERS,
    Dataset,
)
from quayside.functions.keys import timestamp_in, time_literal
from quayside.operators.constraints import (
    contested_keys,
    find_rejected_runs,
    find_violating_keys,
)
from quayside.operators.frames import aggregate, union_all
from quayside.operators.merges import get_rows_to_insert
from quayside.operators.normalize import (
    align_to_schema,
    drop_header_rows,
    add_load_timestamp,
)
from quayside.operators.promotion import promote_by_content, promote_by_key
from quayside.plans.loads import (
    get_last_applied_load,
    get_latest_load_ts,
    format_load_label,
    get_pending_loads,
    filter_unapplied_rows,
)
from quayside.plans.run_log import log_runs, open_run_log
from quayside.runtime import materialize, map_concurrently, temporary_results
from quayside.sources.api_pages import (
    IS_FAILED,
    extract_api_records,
    explode_responses,
    filter_responses,
)
from quayside.sources.feeds import read_responses
from quayside.sources.tables import AppendTable, Database, LayeredTables

PROMOTIONS = {
    ORDERS: promote_by_key,
    ORDER_ITEMS: promote_by_content,
    PAYMENTS: promote_by_content,
}

# Rejected runs are tracked as a list of load timestamps, so a larger backlog takes several passes.
RUNS_PER_PASS = 500

_REJECTED_KEYS_SCHEMA = (
    "load_ts timestamp_ntz, record_key string, violation string, copies bigint"
)
_FAILED_RESPONSES_SCHEMA = "response_id bigint, load_ts timestamp_ntz, http_status int, outcome string, body string"


class FullLoad:
    """Appends all records of a run, or none if any key is null, duplicated or already stored."""

    skips_stored_keys = False
    target_suffix = ""

    def __init__(self, database: Database, dataset: Dataset):
        self.dataset = dataset
        self.name = name = f"api_{dataset.name}"
        self.schema = f"{dataset.text_schema}, {AUDIT_SCHEMA}"
        self.target = AppendTable(database, name + self.target_suffix, self.schema)
        self.refused_keys = AppendTable(
            database, f"{name}_refused_keys", _REJECTED_KEYS_SCHEMA
        )
        self.failed_responses = AppendTable(
            database, f"{name}_failed_responses", _FAILED_RESPONSES_SCHEMA
        )
        self.runs = open_run_log(database, name)

    def run(self, responses: DataFrame) -> None:
        """Apply the endpoint's runs that are not yet in the run log."""
        responses = filter_responses(responses, self.dataset)
        while True:
            pending = filter_unapplied_rows(responses, self.runs)
            runs = (
                pending.select("load_ts")
                .distinct()
                .orderBy("load_ts")
                .take(RUNS_PER_PASS)
            )
            if runs:
                last_load_ts = runs[-1].load_ts
                self._apply(
                    pending.filter(f"load_ts <= {time_literal(last_load_ts)}"),
                    format_load_label(last_load_ts),
                )
            if len(runs) < RUNS_PER_PASS:
                return

    def report(self) -> DataFrame:
        """Return counts of records, failed responses and key violations for each run."""
        tables = self.runs, self.failed_responses, self.refused_keys
        events = union_all(table.read() for table in tables)
        return aggregate(
            events.selectExpr(f"'{self.dataset.name}' AS endpoint", "*"),
            ["endpoint", "load_ts"],
            "bool_or(refused) AS refused",
            "sum(received) AS received",
            "sum(inserted) AS inserted",
            "count(response_id) AS failed_responses",
            *(
                f"sum(IF(violation = '{violation}', copies, 0)) AS {violation}_records"
                for violation in ("null_key", "repeated_key", "stored_key")
            ),
        )

    def _apply(self, responses: DataFrame, label: str) -> None:
        with temporary_results(responses.sparkSession):
            rows = materialize(explode_responses(responses, self.dataset), "responses")
            rejected_runs = self._store(rows, label)
            self._after_storing(
                rows.filter(
                    f"NOT {IS_FAILED} AND NOT {timestamp_in('load_ts', rejected_runs)}"
                )
            )
            log_runs(self.runs, rows, self.target.read(), label, rejected_runs)

    def _store(self, rows: DataFrame, label: str) -> set[datetime]:
        """Append accepted records, log key violations and failures, and return the rejected runs."""
        key = self.dataset.key
        skip_existing = self.skips_stored_keys
        records = rows.filter("record_no IS NOT NULL")
        if self.dataset is ORDER_ITEMS:
            records = drop_header_rows(records)
        # An interrupted attempt may already have written rows for these runs. Exclude them so
        # that a retry accepts and rejects the same runs.
        watermark = time_literal(get_last_applied_load(self.runs) or datetime.min)
        existing_rows = self.target.read().filter(f"dv_load_timestamp <= {watermark}")
        key_conflicts = materialize(
            contested_keys(records, existing_rows, key, skip_existing), "contested-keys"
        )
        rejected_runs = find_rejected_runs(key_conflicts, key, skip_existing)

        accepted_rows = add_load_timestamp(
            records.filter(f"NOT {timestamp_in('load_ts', rejected_runs)}")
        )
        rows_by_table = {
            self.target: (
                get_rows_to_insert(accepted_rows, existing_rows, key)
                if skip_existing
                else accepted_rows
            ),
            self.refused_keys: find_violating_keys(
                key_conflicts, key, skip_existing, rejected_runs
            ),
            self.failed_responses: rows.filter(IS_FAILED).selectExpr(
                "row_id AS response_id", "*"
            ),
        }
        map_concurrently(
            rows.sparkSession,
            lambda table: table.append(
                filter_unapplied_rows(rows_by_table[table], table), label
            ),
            rows_by_table,
        )
        return rejected_runs

    def _after_storing(self, accepted_rows: DataFrame) -> None:
        """Post-write hook for subclasses; a no-op for full loads."""


class IncrementalLoad(FullLoad):
    """Stages a run's new keys, then promotes the stage table to the final and archive tables.

    A run loads nothing if its new records contain a null or duplicate key, or if all its responses
    failed. An empty response counts as a normal run and still triggers promotion.
    """

    skips_stored_keys = True
    target_suffix = "_stage"

    def __init__(self, database: Database, dataset: Dataset):
        super().__init__(database, dataset)
        self.promoted = LayeredTables(
            database, self.name, self.schema, ("final", "archive")
        )

    def _after_storing(self, accepted_rows: DataFrame) -> None:
        if latest_load_ts := get_latest_load_ts(accepted_rows):
            final = self.promoted["final"].read()
            archive = self.promoted["archive"].read()
            promote = PROMOTIONS[self.dataset]
            promoted_rows = promote(
                self.target.read(), final, archive, self.dataset.key, latest_load_ts
            )
            self.promoted.append(promoted_rows, format_load_label(latest_load_ts))


def load_endpoint(
    database: Database,
    dataset: Dataset,
    responses: DataFrame,
    source: str = "responses",
) -> FullLoad:
    """Apply an endpoint's new runs as an incremental or full load, depending on the dataset."""
    database.claim(f"api_{dataset.name}", source)
    loader = (IncrementalLoad if dataset in PROMOTIONS else FullLoad)(database, dataset)
    loader.run(responses)
    return loader


def load_endpoints(
    database: Database,
    responses: DataFrame,
    datasets: Iterable[Dataset] = API_ENDPOINTS,
) -> DataFrame:
    """Load the given endpoints (all by default) concurrently and return the combined run report."""
    reports = map_concurrently(
        database.spark,
        lambda dataset: load_endpoint(database, dataset, responses).report(),
        datasets,
    )
    return union_all(reports.values())


def _load(spark: SparkSession, data_dir: str, dataset: Dataset) -> FullLoad:
    return load_endpoint(
        Database.default(spark), dataset, read_responses(spark, data_dir)
    )


def api_orders_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage API orders, promote them by key, and return the final and archive rows."""
    return _load(spark, data_dir, ORDERS).promoted.read()


def api_order_items_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage API order items, excluding header rows, and promote them by content."""
    return _load(spark, data_dir, ORDER_ITEMS).promoted.read()


def api_payments_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage API payments, promote them by content, and return the final and archive rows."""
    return _load(spark, data_dir, PAYMENTS).promoted.read()


def api_users_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load buyers from the API, rejecting runs that violate the key constraint."""
    return _load(spark, data_dir, USERS).target.read().select(*USERS.columns)


def api_sellers_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sellers from the API, rejecting runs that violate the key constraint."""
    return _load(spark, data_dir, SELLERS).target.read().select(*SELLERS.columns)


def api_products_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products from the API, rejecting runs that violate the key constraint."""
    return _load(spark, data_dir, PRODUCTS).target.read().select(*PRODUCTS.columns)


def api_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six endpoints and report each run's record counts and rejection reasons."""
    return load_endpoints(Database.default(spark), read_responses(spark, data_dir))


def append_aligned(
    table: AppendTable, dataset: Dataset, responses: DataFrame
) -> DataFrame:
    """Align an endpoint's records to the table's schema and append those from pending loads.

    Return the records of all loads, with ``response_id`` and ``record_no`` as the leading columns.
    """

    def extract_aligned_records(pages: DataFrame) -> DataFrame:
        return align_to_schema(
            extract_api_records(pages, dataset),
            table.read().schema,
            keep=RECORD_ID_COLUMNS,
        )

    if pending := get_pending_loads(filter_responses(responses, dataset), table):
        table.append(extract_aligned_records(pending.rows), pending.label)
    return extract_aligned_records(responses).withColumnRenamed("row_id", "response_id")


def align_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert API product pages to rows that match the products table schema."""
    schema = f"{PRODUCTS.typed_schema}, {AUDIT_SCHEMA}"
    table = AppendTable(Database.default(spark), "products", schema)
    return append_aligned(table, PRODUCTS, read_responses(spark, data_dir))
