"""Test every report against hand-calculated results for a small synthetic shop dataset."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from quayside.datasets import DATASETS, SESSION_ATTRIBUTES
from quayside.plans.stored_reports import get_report_metrics, reports_from_warehouse
from quayside.queries import named_queries
from quayside.sources.feeds import feed_schema
from quayside.sources.tables import LOCATION_SETTING, Database
from tests.support import create_arrow_table, assert_rows, load_time, settings

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
FIRST, SECOND = load_time(1), load_time(2)
EXPECTED_CORRELATION = -(3**0.5) / 2

# Each row starts with its load number.
FEEDS = {
    "users": [(1, "u1", "1", "Ash", "North"), (1, "u2", "2", "Elm", "South")],
    "sellers": [
        (1, "s1", "3", "Oak", "East"),
        (1, "s2", "4", "Yew", "West"),
        (1, "s3"),
    ],
    "products": [(1, "p1", "tools"), (1, "p2", "tools"), (1, "p3", "toys")],
    "orders": [
        (1, "o1", "u1", "", "1/10/2024 8:00", "1/10/2024 10:00", "1/12/2024 10:00")
        + ("1/15/2024 10:00", "2024-01-15"),
        (
            1,
            "o2",
            "u1",
            "",
            "2/1/2024 8:30",
            "2/1/2024 8:00",
            "",
            "2/4/2024 12:00",
            "2024-02-06",
        ),
        (2, "o3", "u2", "", "2/20/2024 23:00"),
        (2, " o1 ", "u2", "", "3/1/2024 1:00"),
    ],
    "order_items": [
        (1, "o1", "1", "p1", "s1", "2024-01-11", "10.005", "1"),
        (1, "o1", "2", "p2", "s1", "2024-01-13", "20", "1"),
        (1, "o1", "3", "p3", "s2", "", "5", ""),
        (1, "o2", "1", "p1", "s1", "", "10", "2"),
        (1, "o3", "1", "p3", "s2", "", "7", "0"),
        (1, "o9", "1", "p9", "s2", "", "1", "0"),
    ],
    "payments": [
        (1, "o1", "1", "card", "3", "30"),
        (1, "o1", "2", "voucher", "1", "7.01"),
        (1, "o2", "1", "card", "", "12.01"),
        (2, "o3", "1", "card", "2", "7"),
    ],
    "feedback": [
        (1, "f1", "o1", "3", "", "2024-01-21"),
        (1, "f2", "o1", "1", "", "2024-01-20"),
        (1, "f3", "o2", "5"),
    ],
    "sessions": [
        (1, pages, *[""] * 16, paid) for pages, paid in ("11", "11", "20", "30", "4?")
    ],
}


def _money(*amounts):
    return tuple(Decimal(str(amount)).quantize(Decimal("0.01")) for amount in amounts)


EXPECTED_RESULTS = {
    "payment_mix": [("card", 3, 75.0), ("voucher", 1, 25.0)],
    "avg_installments": [(2.0,)],
    "orders_by_hour": [(8, 2), (23, 1)],
    "orders_by_month": [(1, "Jan", 1), (2, "Feb", 2)],
    "top_routes": [("East→North", 2), ("West→North", 1), ("West→South", 1)],
    "delivery_by_state": [("North", 4.0, -1.0, 50.0)],
    "delay_score_correlation": [(EXPECTED_CORRELATION * 2 / 3, EXPECTED_CORRELATION)],
    "order_summary": [
        (
            "o1",
            "u1",
            datetime(2024, 1, 10, 8),
            3,
            2,
            *_money(35.01, 2),
            2,
            *_money(37.01),
            2,
            3,
        ),
        (
            "o2",
            "u1",
            datetime(2024, 2, 1, 8, 30),
            1,
            1,
            *_money(10, 2),
            1,
            *_money(12.01),
            1,
            5,
        ),
        (
            "o3",
            "u2",
            datetime(2024, 2, 20, 23),
            1,
            1,
            *_money(7, 0),
            1,
            *_money(7),
            0,
            None,
        ),
    ],
    "seller_scorecard": [
        ("s1", "East", 3, 2, *_money(40.01), 1, 1, 3.0),
        ("s2", "West", 3, 3, *_money(13), 0, 1, 2.0),
        ("s3", None, 0, 0, *_money(0), 0, 0, None),
    ],
    "payment_trend": [
        (JAN, "card", 1, 50.0, *_money(30), 3.0, 1),
        (JAN, "voucher", 1, 50.0, *_money(7.01), 1.0, 1),
        (FEB, "card", 2, 100.0, *_money(19.01), 2.0, 1),
    ],
    "revenue_rollup": [
        ("month_category", JAN, "tools", 2, 1, *_money(30.01, 2)),
        ("month_category", JAN, "toys", 1, 1, *_money(5, 0)),
        ("month_category", FEB, "tools", 1, 1, *_money(10, 2)),
        ("month_category", FEB, "toys", 1, 1, *_money(7, 0)),
        ("month_category", None, None, 1, 1, *_money(1, 0)),
        ("month", JAN, None, 3, 1, *_money(35.01, 2)),
        ("month", FEB, None, 2, 2, *_money(17, 2)),
        ("month", None, None, 1, 1, *_money(1, 0)),
        ("category", None, "tools", 3, 2, *_money(40.01, 4)),
        ("category", None, "toys", 2, 2, *_money(12, 0)),
        ("category", None, None, 1, 1, *_money(1, 0)),
        ("total", None, None, 6, 4, *_money(53.01, 4)),
    ],
    "top_products_per_category": [
        ("tools", 1, "p1", 2, *_money(20.01, 40.01)),
        ("tools", 2, "p2", 1, *_money(20, 40.01)),
        ("toys", 1, "p3", 2, *_money(12, 12)),
    ],
    "route_delivery_performance": [
        ("East", "North", 2, 4.0, 3, 5, 50.0),
        ("West", "North", 1, 5.0, 5, 5, 100.0),
    ],
    "score_by_delay": [(-1, 1, 5.0, None, 100 / 3), (0, 2, 2.0, 2**0.5, 100.0)],
    "order_payment_mismatches": [
        ("o2", *_money(12, 12.01, 0.01), "overpaid"),
        ("o9", *_money(1, 0, -1), "no_payments"),
    ],
    "order_timeline_violations": [("o2", "order_approved_date", "order_date", 1800)],
    "orphan_references": [
        ("order_items", "order_id", "o9", 1, FIRST),
        ("order_items", "product_id", "p9", 1, FIRST),
    ],
    "late_parents": [
        ("orders", "user_name", FIRST, 2, 2, 0, 0, 0),
        ("orders", "user_name", SECOND, 1, 1, 0, 0, 0),
        ("order_items", "order_id", FIRST, 6, 4, 1, 1, 30),
        ("order_items", "product_id", FIRST, 6, 5, 0, 1, 0),
        ("order_items", "seller_id", FIRST, 6, 6, 0, 0, 0),
        ("payments", "order_id", FIRST, 3, 3, 0, 0, 0),
        ("payments", "order_id", SECOND, 1, 1, 0, 0, 0),
        ("feedback", "order_id", FIRST, 3, 3, 0, 0, 0),
    ],
    "buyer_cohorts": [
        (JAN, 0, 1, 1, 100.0),
        (JAN, 1, 1, 1, 100.0),
        (FEB, 0, 1, 1, 100.0),
    ],
    "fulfilment_times": [
        (JAN, "approval", 1, 2.0, 0.0),
        (JAN, "handling", 1, 48.0, 100.0),
        (JAN, "transit", 1, 72.0, 100.0),
    ],
    "session_conversion": [
        (attribute, None, 3, 1, 100 / 3) for attribute in SESSION_ATTRIBUTES
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("shop")
    for name, rows in FEEDS.items():
        raw_rows = [
            (n, load_time(load), *values) for n, (load, *values) in enumerate(rows)
        ]
        table = create_arrow_table(feed_schema(DATASETS[name]), raw_rows)
        pq.write_table(table, data_dir / f"raw_{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, shop_dir, name):
    assert_rows(named_queries()[name](spark, shop_dir), EXPECTED_RESULTS[name])


def test_persisted_warehouse_serves_reports_without_source_feeds(
    spark, shop_dir, database
):
    metrics = {
        ("payment_mix", "card"): {"txn_cnt": 3, "pct": 75},
        ("payment_mix", "voucher"): {"txn_cnt": 1, "pct": 25},
        ("orders_by_hour", "8"): {"orders": 2},
        ("orders_by_hour", "23"): {"orders": 1},
        ("orders_by_month", "Jan"): {"month_num": 1, "orders": 1},
        ("orders_by_month", "Feb"): {"month_num": 2, "orders": 2},
        ("delivery_by_state", "North"): {
            "avg_ship_days": 4,
            "avg_actual_minus_est_days": -1,
            "pct_late": 50,
        },
        ("avg_installments", None): {"avg_installments": 2},
        ("delay_score_correlation", None): {
            "pearson_corr": EXPECTED_CORRELATION * 2 / 3,
            "pearson_r": EXPECTED_CORRELATION,
        },
    } | {
        ("top_routes", route): {"orders": orders}
        for route, orders in EXPECTED_RESULTS["top_routes"]
    }
    expected = [
        (*key, name, float(x))
        for key, row in metrics.items()
        for name, x in row.items()
    ]
    with settings(spark, {LOCATION_SETTING: database.location}):
        for data_dir in (shop_dir, "no such folder"):
            assert_rows(reports_from_warehouse(spark, data_dir), expected)
    reopened_db = Database(spark, database.location, f"{database.name}_again")
    assert_rows(get_report_metrics(reopened_db), expected)
