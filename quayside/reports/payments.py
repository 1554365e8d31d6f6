"""Payment mix, installments and monthly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from quayside.datasets import ORDERS, PAYMENTS
from quayside.functions.measures import ORDER_MONTH, to_money, rounded_ratio, total
from quayside.operators.frames import aggregate
from quayside.operators.joins import join_dimension
from quayside.sources.feeds import read_all_staged, read_staged


def add_transaction_share(counts: DataFrame) -> DataFrame:
    """Add ``pct``, each row's ``txn_cnt`` as a percentage of the total, rounded to two decimals."""
    return (
        counts.withColumn("all_txn", counts.selectExpr("sum(txn_cnt)").scalar())
        .selectExpr("*", f"{rounded_ratio('100 * txn_cnt', 'all_txn')} AS pct")
        .drop("all_txn")
    )


def mix(payments: DataFrame) -> DataFrame:
    """Return the payment count and percentage per type (including null), most frequent first."""
    counts = aggregate(payments, ["payment_type"], "count(*) AS txn_cnt")
    return add_transaction_share(counts).orderBy(desc("txn_cnt"), "payment_type")


def mean_installments(payments: DataFrame) -> DataFrame:
    """Return a single row with the mean number of installments per payment."""
    return payments.selectExpr("avg(payment_installments) AS avg_installments")


def compute_monthly_trend(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute count, share, amount, installments and count change per order month and payment type.

    The change is relative to the previous calendar month, whose count is 0 if it has no row.
    """
    order_months = orders.filter("order_date IS NOT NULL").selectExpr(
        "order_id", f"{ORDER_MONTH} AS order_month"
    )
    monthly_payments = aggregate(
        join_dimension(payments, order_months, ["order_id"], fact_key=PAYMENTS.key),
        ["order_month", "payment_type"],
        "count(*) AS txn_cnt",
        f"{total(to_money('payment_value'))} AS paid",
        "avg(payment_installments) AS avg_installments",
    )
    previous_month_window = (
        "PARTITION BY payment_type ORDER BY 12 * year(order_month) + month(order_month) "
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return monthly_payments.selectExpr(
        "order_month",
        "payment_type",
        "txn_cnt",
        "100 * txn_cnt / sum(txn_cnt) OVER (PARTITION BY order_month) AS pct",
        "paid",
        "avg_installments",
        f"txn_cnt - coalesce(sum(txn_cnt) OVER ({previous_month_window}), 0) AS txn_change",
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of staged payments by payment type."""
    return mix(read_staged(spark, data_dir, PAYMENTS))


def avg_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean number of installments across staged payments."""
    return mean_installments(read_staged(spark, data_dir, PAYMENTS))


def payment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment mix and mean installments by month."""
    return compute_monthly_trend(*read_all_staged(spark, data_dir, PAYMENTS, ORDERS))
