"""Streaming loads into tables that are deduplicated by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import (
    ARRIVAL_ORDER_COLUMNS,
    AUDIT_COLUMNS,
    ORDER_ITEMS,
    PAYMENTS,
    SESSIONS,
    Dataset,
)
from quayside.functions.cells import trim_to_null, parse_as_type
from quayside.functions.keys import all_not_null
from quayside.operators.frames import aggregate, union_all
from quayside.operators.normalize import normalize, add_load_timestamp
from quayside.operators.routing import route
from quayside.plans.loads import filter_unapplied_rows
from quayside.plans.sessions import add_to_dimension, open_session_dimension
from quayside.plans.staging import open_stage
from quayside.runtime import run_concurrently
from quayside.sources.api_pages import IS_FAILED, explode_responses
from quayside.sources.feeds import read_feed, read_responses
from quayside.sources.tables import AppendTable, Database
from quayside.streaming.job import StreamJob
from quayside.streaming.state import (
    read_backfill_streams,
    collect_earliest,
    deduplicate_stream,
)

_QUARANTINE_SCHEMA = (
    "response_id bigint, record_no int, load_ts timestamp_ntz, http_status int, reason string, "
    "content string"
)


class StageStream(StreamJob):
    """Streams a keyed feed into staging, archiving duplicates no matter how late they arrive.

    The state holds each key's first two occurrences and the hash of the second. The job can resume
    from a batch backfill, skipping the loads that were already applied.
    """

    def __init__(self, database: Database, dataset: Dataset):
        super().__init__(database, f"{dataset.name}_stage")
        database.claim(f"{dataset.name}_stage", "feed")
        self.dataset = dataset
        self.tables = open_stage(database, dataset)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return the normalized rows, unioned with state updates in the ``news`` column.

        One update is emitted for each first occurrence, second occurrence and new hash.
        """
        key = list(self.dataset.key)
        df = normalize(filter_unapplied_rows(stream_df, self.tables), self.dataset)
        backfill_dfs = (
            backfill_df.selectExpr(
                "*", "dv_load_timestamp AS load_ts", "true AS is_stored"
            )
            for backfill_df in read_backfill_streams(self.tables)
        )
        keyed_df = union_all(
            [df.selectExpr("*", "false AS is_stored"), *backfill_dfs]
        ).dropna(subset=key)
        state_updates_df = (
            keyed_df.groupBy(key)
            .agg(
                collect_earliest(
                    [*ARRIVAL_ORDER_COLUMNS, "md5_hash", "is_stored"], 2
                ).alias("copies")
            )
            .selectExpr("posexplode(copies) AS (position, copy)")
            .select("position", "copy.*")
            .selectExpr(
                "is_stored",
                f"""stack(2, position + 1, struct({", ".join(ARRIVAL_ORDER_COLUMNS)}), NULL,
                          NULL, NULL, IF(position = 1, md5_hash, NULL))
                    AS (copy_no, arrival, md5_hash)""",
            )
            .filter("copy_no IS NOT NULL OR md5_hash IS NOT NULL")
            .dropDuplicates()
        )
        return union_all([df, state_updates_df.selectExpr("struct(*) AS news")])

    def apply(self, batch_df: DataFrame, label: str) -> None:
        occurrences_df = batch_df.filter("news.copy_no IS NOT NULL").select(
            "news.arrival.*", "news.copy_no"
        )
        hashes_df = batch_df.select("news.md5_hash", "news.is_stored").dropna()
        new_hashes_df = aggregate(
            hashes_df, ["md5_hash"], "bool_or(is_stored) AS old"
        ).filter("NOT old")
        df = (
            batch_df.filter("news IS NULL")
            .drop("news")
            .join(occurrences_df, list(ARRIVAL_ORDER_COLUMNS), "left")
        )
        df = df.fillna(3, ["copy_no"])
        routed_df = route(
            df,
            archived=lambda duplicates_df: duplicates_df.join(
                new_hashes_df, "md5_hash", "anti"
            ),
        )
        self.tables.append(add_load_timestamp(routed_df), label)

    def result(self) -> DataFrame:
        return self.tables.read("stage", "archive").selectExpr(
            "layer", "row_id", *self.dataset.columns, *AUDIT_COLUMNS
        )


class ApiStream(StreamJob):
    """Parses an endpoint's records into typed columns and appends those with new keys.

    Failed responses and records with missing keys are quarantined instead of failing the stream.
    """

    def __init__(self, database: Database, dataset: Dataset):
        name = f"api_{dataset.name}_typed"
        super().__init__(database, name)
        self.dataset = dataset
        schema = f"{dataset.typed_schema}, response_id bigint, dv_load_timestamp timestamp_ntz"
        self.table = AppendTable(database, name, schema)
        self.quarantine = AppendTable(
            database, f"{name}_quarantine", _QUARANTINE_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        records_df = explode_responses(stream_df, self.dataset)
        dataset = self.dataset
        deduped_df = deduplicate_stream(
            normalize(records_df, dataset), dataset.key, dataset.payload
        )
        deduped_df = add_load_timestamp(deduped_df).withColumnRenamed(
            "row_id", "response_id"
        )
        return union_all(
            [deduped_df, self._rejects(records_df).select(self.quarantine.schema.names)]
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            self.spark,
            lambda: self.table.append(batch_df.filter("reason IS NULL"), label),
            lambda: self.quarantine.append(
                batch_df.filter("reason IS NOT NULL"), label
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _rejects(self, df: DataFrame) -> DataFrame:
        column_types = self.dataset.kinds
        has_key = all_not_null(
            parse_as_type(trim_to_null(column), column_types[column])
            for column in self.dataset.key
        )
        return df.filter(
            f"{IS_FAILED} OR record_no IS NOT NULL AND NOT {has_key}"
        ).selectExpr(
            "*",
            "row_id AS response_id",
            f"IF({IS_FAILED}, outcome, 'keyless') AS reason",
            f"IF({IS_FAILED}, body, to_json(struct({', '.join(column_types)}))) AS content",
        )


class SessionStream(StreamJob):
    """Appends new sessions to the session dimension, assigning each a stable surrogate key."""

    def __init__(self, database: Database):
        super().__init__(database, "dim_sessions")
        self.dimension = open_session_dimension(database)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Backfilled sessions have null arrival columns, so they sort first during deduplication.
        backfill_dfs = (
            backfill_df.select("md5_hash")
            for backfill_df in read_backfill_streams(self.dimension)
        )
        sessions_df = union_all([normalize(stream_df, SESSIONS), *backfill_dfs])
        deduped_df = deduplicate_stream(sessions_df, ["md5_hash"], SESSIONS.columns)
        return add_load_timestamp(deduped_df.filter("load_ts IS NOT NULL"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        add_to_dimension(self.dimension, batch_df, label)

    def result(self) -> DataFrame:
        return self.dimension.read().selectExpr(
            "row_id", "dim_id", *SESSIONS.columns, "dv_load_timestamp"
        )


def stream_stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order item feed into the stage and archive tables, and return their rows."""
    items_df = read_feed(spark, data_dir, ORDER_ITEMS, stream=True)
    return StageStream(Database.default(spark), ORDER_ITEMS).drain(items_df)


def stream_api_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the API responses into a typed payments table, and return it."""
    responses_df = read_responses(spark, data_dir, stream=True)
    return ApiStream(Database.default(spark), PAYMENTS).drain(responses_df)


def stream_session_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the session feed into the session dimension table, and return it."""
    sessions_df = read_feed(spark, data_dir, SESSIONS, stream=True)
    return SessionStream(Database.default(spark)).drain(sessions_df)
