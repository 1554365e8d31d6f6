"""Streaming jobs that track order status changes and join feedback to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.datasets import ARRIVAL_ORDER_COLUMNS, FEEDBACK, ORDERS
from quayside.functions.keys import time_literal
from quayside.functions.measures import DELAY_DAYS
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import join_dimension
from quayside.operators.normalize import normalize, trim_cells
from quayside.operators.ranking import top_n_per_group
from quayside.operators.sequences import detect_value_changes
from quayside.sources.feeds import read_feed
from quayside.sources.tables import AppendTable, Database, SnapshotTable
from quayside.streaming.job import StreamJob
from quayside.streaming.state import BATCH_TIME, collect_earliest


class StatusLogStream(StreamJob):
    """Logs each order's initial status and every status change, compared case-insensitively.

    The state holds an order's first ``REMEMBERED_ROWS`` rows, which is the full history for nearly
    all orders. The latest status of the few hot keys is kept in a small snapshot table. As a result,
    no micro-batch scans the full log, and no single task has to process all rows of an order.
    """

    REMEMBERED_ROWS = 32

    def __init__(self, database: Database):
        super().__init__(database, "order_status_log")
        log_schema = (
            "order_id string, change_no int, from_status string, to_status string, "
            "row_id bigint, load_ts timestamp_ntz"
        )
        self.log = AppendTable(database, "order_status_log", log_schema)
        snapshot_schema = "order_id string, to_status string, change_no int"
        self.busy = SnapshotTable(database, "order_status_busy", snapshot_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return the status rows, plus each order's statuses from prior batches in ``earlier``."""
        trimmed_df = trim_cells(stream_df, ORDERS)
        status_df = trimmed_df.selectExpr(
            "order_id", "lower(order_status) AS to_status", *ARRIVAL_ORDER_COLUMNS
        ).dropna()
        history_agg = collect_earliest(
            ["batch_time", *ARRIVAL_ORDER_COLUMNS, "to_status"], self.REMEMBERED_ROWS
        )
        history_df = (
            status_df.selectExpr("*", BATCH_TIME)
            .groupBy("order_id")
            .agg(history_agg.alias("history"), F.max("batch_time").alias("this_batch"))
            .selectExpr(
                "order_id",
                "filter(history, row -> row.batch_time < this_batch).to_status AS earlier",
                f"size(history) = {self.REMEMBERED_ROWS} AS is_busy",
            )
        )
        return union_all([status_df, history_df])

    def apply(self, batch_df: DataFrame, label: str) -> None:
        has_full_history = f"size(earlier) BETWEEN 1 AND {self.REMEMBERED_ROWS - 1}"
        previous_status_df = self.busy.read().union(
            batch_df.filter(has_full_history).selectExpr(
                "order_id",
                "element_at(earlier, -1)",
                "size(filter(earlier, (status, i) -> NOT status <=> get(earlier, i - 1)))",
            )
        )
        if label not in self.log.labels:
            status_df = batch_df.filter("earlier IS NULL").drop("earlier", "is_busy")
            changes_df = detect_value_changes(
                status_df, "order_id", "to_status", previous_status_df
            )
            self.log.append(
                changes_df.withColumnRenamed("previous_value", "from_status"), label
            )
        if not batch_df.filter("is_busy").isEmpty():
            hot_keys_df = union_all(
                [self.busy.read(), batch_df.filter("is_busy")]
            ).select("order_id")
            hot_status_df = union_all([previous_status_df, self.log.read(label)]).join(
                hot_keys_df, "order_id", "semi"
            )
            self.busy.replace(
                top_n_per_group(hot_status_df, ORDERS.key, ["change_no DESC"], 1), label
            )

    def result(self) -> DataFrame:
        return self.log.read()


class FeedbackDelayStream(StreamJob):
    """Enriches each feedback record with its order's delivery delay once both have arrived.

    The state holds every feedback record and order, and serves the order lookups. Feedback that
    arrives before its order is buffered in a table, since the count per order is unbounded. The
    buffer is read only when a missing order arrives, starting from that order's earliest feedback.
    """

    def __init__(self, database: Database):
        name = "feedback_delays"
        super().__init__(database, name)
        feedback_schema = "feedback_id string, order_id string, feedback_score int"
        self.waiting = AppendTable(
            database, f"{name}_waiting", f"{feedback_schema}, load_ts timestamp_ntz"
        )
        match_schema = f"{feedback_schema}, user_name string, delay_days int, matched_at timestamp_ntz"
        self.matches = AppendTable(database, name, match_schema)

    @staticmethod
    def combine(feedback_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        """Normalize the raw feedback and order feeds and union them into the job's input stream."""
        scores_df = normalize(feedback_df, FEEDBACK).selectExpr(
            *ARRIVAL_ORDER_COLUMNS,
            "feedback_id",
            "order_id",
            "feedback_score",
            "true AS is_form",
        )
        delays_df = normalize(orders_df, ORDERS).selectExpr(
            *ARRIVAL_ORDER_COLUMNS,
            "order_id",
            "user_name",
            f"{DELAY_DAYS} AS delay_days",
            "false AS is_form",
        )
        return union_all([scores_df, delays_df])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return the earliest row for each feedback ID and order ID in the micro-batch."""
        keyed_df = stream_df.selectExpr(
            "*",
            BATCH_TIME,
            "stack(2, true, feedback_id, false, order_id) AS (of_form, id)",
        )
        row_struct = f"struct(batch_time, {', '.join(stream_df.columns)})"
        return aggregate(
            keyed_df.filter("id IS NOT NULL"),
            ["of_form", "id"],
            f"min(IF(is_form = of_form, {row_struct}, NULL)) AS first",
            "max(batch_time) AS this_batch",
            "IF(min(batch_time) < max(batch_time), min(load_ts), NULL) AS awaited_since",
        ).selectExpr(
            "first.*", "first.batch_time = this_batch AS is_new", "awaited_since"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        feedback_df = batch_df.filter("is_form AND is_new AND order_id IS NOT NULL")
        orders_df = batch_df.filter("NOT is_form")
        new_orders_df = batch_df.filter("NOT is_form AND is_new")
        joined_df = self._pair(
            feedback_df.select(self.waiting.schema.names), orders_df, "left"
        )
        self.waiting.append(joined_df.filter("order_load_ts IS NULL"), label)

        matched_df = joined_df.filter("order_load_ts IS NOT NULL")
        if min_pending_ts := new_orders_df.selectExpr("min(awaited_since)").first()[0]:
            pending_df = self.waiting.read_before(label).filter(
                f"load_ts >= {time_literal(min_pending_ts)}"
            )
            matched_df = matched_df.union(
                self._pair(pending_df, new_orders_df, "inner")
            )
        self.matches.append(matched_df, label)

    def result(self) -> DataFrame:
        return self.matches.read()

    @staticmethod
    def _pair(feedback_df: DataFrame, orders_df: DataFrame, how: str) -> DataFrame:
        lookup_df = orders_df.selectExpr(
            "order_id", "user_name", "delay_days", "load_ts AS order_load_ts"
        )
        return join_dimension(
            feedback_df, lookup_df, ORDERS.key, how, fact_key=FEEDBACK.key
        ).selectExpr("*", "greatest(load_ts, order_load_ts) AS matched_at")


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all order versions into the status change log, and return it."""
    orders_df = read_feed(spark, data_dir, ORDERS, stream=True)
    return StatusLogStream(Database.default(spark)).drain(orders_df)


def stream_feedback_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feedback stream to the order stream, and return the matched rows."""
    stream_dfs = (
        read_feed(spark, data_dir, dataset, stream=True)
        for dataset in (FEEDBACK, ORDERS)
    )
    return FeedbackDelayStream(Database.default(spark)).drain(
        FeedbackDelayStream.combine(*stream_dfs)
    )
