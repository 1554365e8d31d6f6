"""Check that small loads into large tables avoid shuffling stored rows, even without broadcasts."""

from __future__ import annotations

from datetime import date

import pytest

from quayside.datasets import ORDER_ITEMS, ORDERS, PRODUCTS, SELLERS, USERS
from quayside.operators.normalize import normalize
from quayside.plans import upserts, warehouse
from quayside.plans.staging import stage_feed
from quayside.plans.validation import append_strict
from quayside.sources.tables import AppendTable, Database
from tests.support import assert_rows, feed, get_executed_plan, work_done

STORED_ROWS = 20_000


def _history(spark):
    return spark.range(-2 * STORED_ROWS, 0).selectExpr(
        "id AS row_id",
        "TIMESTAMP_NTZ '2020-01-01' AS load_ts",
        f"string(-id % {STORED_ROWS}) AS user_name",
        *(f"'old' AS {column}" for column in USERS.payload),
        "1 AS record_no",
    )


def _append_strictly(database, dataset, rows):
    table = AppendTable(database, "strict", f"{dataset.typed_schema}, md5_hash string")
    deduplicated_df = rows.filter("user_name != '7'").dropDuplicates(["user_name"])
    append_strict(table, dataset, normalize(deduplicated_df, dataset))
    return table


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (stage_feed, ["new", "old", "old"]),
        (upserts.refresh_audit, ["old"]),
        (upserts.keep_latest, ["new"]),
        (upserts.keep_history, ["new", "old"]),
        (_append_strictly, []),
    ],
)
def test_stored_rows_are_not_shuffled(spark, like_a_cluster, database, job, expected):
    job(database, USERS, _history(spark))
    with work_done(spark) as metrics:
        table = job(
            database, USERS, feed(spark, USERS, [(1, "7", "new"), (1, "unseen", "new")])
        )
    assert metrics["shuffled"] < 100
    affected_df = table.read().filter("user_name IN ('7', 'unseen')")
    expected = [("unseen", "new"), *(("7", zip_code) for zip_code in expected)]
    assert_rows(affected_df.select("user_name", "customer_zip_code"), expected)
    assert "Exchange" not in get_executed_plan(affected_df)


def test_refresh_fact_does_not_shuffle_fully_matched_rows(
    spark, like_a_cluster, database
):
    matched_items = [(1, "o1", str(item_id), "p1", "s1") for item_id in range(1000)]
    feeds = {
        ORDER_ITEMS: [
            *matched_items,
            (1, "o2", "1", "p1", "late"),
            (1, "o2", "2", "p1", "unknown"),
            (2, "o2", "3", "p1", "s1"),
        ],
        ORDERS: [(1, order_id, "u1", "new", "2024-01-05") for order_id in ("o1", "o2")],
        USERS: [(1, "u1", "01", "Town", "North")],
        SELLERS: [(1, "s1", "02", "Port", "South"), (2, "late", "03", "Bay", "West")],
        PRODUCTS: [(1, "p1", "tools")],
    }
    tables = {
        dataset: normalize(feed(spark, dataset, rows), dataset)
        for dataset, rows in feeds.items()
    }
    first_load = {
        dataset: df.filter("month(load_ts) = 3") for dataset, df in tables.items()
    }
    warehouse.write_fact(database, first_load)
    with work_done(spark) as metrics:
        warehouse.refresh_fact(database, tables)
    assert metrics["shuffled"] < 100
    assert_rows(
        warehouse.open_fact(database)
        .read()
        .select("order_id", "order_item_id", "seller_state"),
        [("o1", item_id, "South") for item_id in range(1000)]
        + [("o2", 1, "West"), ("o2", 2, None), ("o2", 3, "South")],
    )


def test_refresh_fact_does_not_rewrite_unaffected_partitions(
    spark, like_a_cluster, database
):
    feeds = dict.fromkeys(warehouse.FACT_SOURCES, []) | {
        ORDER_ITEMS: [(1, "january", "1"), (1, "late", "1"), (2, "february", "1")],
        ORDERS: [
            (1, "january", None, None, "2024-01-05"),
            (1, "february", None, None, "2024-02-05"),
            (2, "late", None, None, "2024-03-05"),
        ],
    }
    tables = {
        dataset: normalize(feed(spark, dataset, rows), dataset)
        for dataset, rows in feeds.items()
    }
    first_load = {
        dataset: df.filter("month(load_ts) = 3") for dataset, df in tables.items()
    }

    def get_partition_files():
        fact_df = spark.table(f"{database.name}.fact_sales")
        return dict(fact_df.selectExpr("order_month", "input_file_name()").collect())

    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    warehouse.write_fact(database, first_load)
    files_before = get_partition_files()
    warehouse.refresh_fact(database, tables)
    assert files_before.keys() == {january, None} and get_partition_files().keys() == {
        january,
        february,
        march,
    }
    assert get_partition_files()[january] == files_before[january]

    warehouse.write_fact(database, first_load)
    reopened_db = Database(spark, database.location, f"{database.name}_again")
    for db in (database, reopened_db):
        fact_df = warehouse.open_fact(db).read()
        assert_rows(fact_df.select("order_id"), [("january",), ("late",)])
