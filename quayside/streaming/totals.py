"""Streaming reports backed by incrementally updated aggregates."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import ORDERS, PAYMENTS
from quayside.operators.frames import aggregate
from quayside.operators.normalize import normalize
from quayside.reports.payments import add_transaction_share
from quayside.sources.feeds import read_feed
from quayside.sources.tables import Database, SnapshotTable
from quayside.streaming.job import StreamJob
from quayside.streaming.state import deduplicate_stream


class RunningTotals(StreamJob):
    """Base class for jobs that merge each micro-batch into a small persisted aggregate table."""

    def __init__(self, database: Database, name: str, schema: str):
        super().__init__(database, name)
        self.table = SnapshotTable(database, name, schema)

    @abstractmethod
    def fold(self, totals_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Merge ``batch_df`` into ``totals_df`` and return the updated totals."""

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.table.replace(self.fold(self.table.read(), batch_df), label)


class PaymentMixStream(RunningTotals):
    """Maintains count, share and average installments per payment type, excluding duplicates."""

    def __init__(self, database: Database):
        base_schema = "payment_type string, txn_cnt bigint"
        totals_schema = f"{base_schema}, installments bigint, with_installments bigint"
        super().__init__(database, "live_payment_totals", totals_schema)
        report_schema = f"{base_schema}, pct double, avg_installments double"
        self.report = SnapshotTable(database, "live_payment_mix", report_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        columns = ["payment_type", "payment_installments"]
        return deduplicate_stream(normalize(stream_df, PAYMENTS), PAYMENTS.key, columns)

    def fold(self, totals_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        payments = batch_df.selectExpr(
            "payment_type",
            "1 AS txn_cnt",
            "payment_installments AS installments",
            "int(payment_installments IS NOT NULL) AS with_installments",
        )
        sum_exprs = (f"sum({column}) AS {column}" for column in totals_df.columns[1:])
        return aggregate(payments.unionByName(totals_df), ["payment_type"], *sum_exprs)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        super().apply(batch_df, label)
        avg_expr = "try_divide(installments, with_installments) AS avg_installments"
        self.report.replace(
            add_transaction_share(self.table.read()).selectExpr("*", avg_expr), label
        )

    def result(self) -> DataFrame:
        return self.report.read()


class HourlyOrdersStream(RunningTotals):
    """Counts orders in hourly event-time windows, updating past windows for late-arriving data."""

    def __init__(self, database: Database):
        schema = (
            "window_start timestamp_ntz, window_end timestamp_ntz, orders bigint, "
            "last_load_ts timestamp_ntz"
        )
        super().__init__(database, "live_hourly_orders", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            normalize(stream_df, ORDERS), ORDERS.key, ["order_date"]
        )

    def fold(self, totals_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        orders = batch_df.selectExpr(
            "window(order_date, '1 hour') AS hour", "load_ts"
        ).selectExpr(
            "hour.start AS window_start",
            "hour.end AS window_end",
            "1 AS orders",
            "load_ts AS last_load_ts",
        )
        return aggregate(
            orders.unionByName(totals_df),
            ["window_start", "window_end"],
            "sum(orders) AS orders",
            "max(last_load_ts) AS last_load_ts",
        )

    def result(self) -> DataFrame:
        return self.table.read()


def stream_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment feed into the live payment mix, and return it."""
    payments = read_feed(spark, data_dir, PAYMENTS, stream=True)
    return PaymentMixStream(Database.default(spark)).drain(payments)


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed into hourly counts, and return them."""
    orders = read_feed(spark, data_dir, ORDERS, stream=True)
    return HourlyOrdersStream(Database.default(spark)).drain(orders)
