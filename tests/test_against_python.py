"""Check the CSV, API and session jobs against a row-by-row Python reference implementation."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from quayside.datasets import (
    API_ENDPOINTS,
    DATASETS,
    FEEDBACK,
    KEYED_DATASETS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    SESSIONS,
    USERS,
)
from quayside.plans import (
    api_loads,
    end_to_end,
    feedback,
    sessions,
    staging,
    validation,
)
from quayside.quality import consistency, intake
from quayside.streaming import loads
from tests import by_hand
from tests.by_hand import select_values
from tests.support import assert_rows, read_table


def _get_declared_columns(name):
    return DATASETS[name].columns if name in DATASETS else []


def _read_typed_csv_records(data_dir, dataset):
    return by_hand.normalize_records(
        by_hand.extract_csv_records(data_dir, dataset), dataset
    )


def _read_typed_api_records(data_dir, dataset):
    return by_hand.normalize_records(
        by_hand.extract_api_records(data_dir, dataset), dataset
    )


def test_csv_stage_all(spark, data_dir):
    expected = [
        (dataset.name, layer, "|".join(map(str, select_values(row, dataset.key))))
        + select_values(row, ["md5_hash", "load_ts"])
        for dataset in KEYED_DATASETS
        for layer, row in by_hand.route(
            _read_typed_csv_records(data_dir, dataset), dataset.key
        )
    ]
    assert_rows(staging.csv_stage_all(spark, data_dir), expected)


def test_preview_rows(spark, data_dir):
    expected = []
    for dataset in KEYED_DATASETS:
        rows = {
            select_values(row, dataset.key): row
            for row in by_hand.staged(data_dir, dataset)
        }
        for row_number, key in enumerate(sorted(rows)[:10], 1):
            audit_values = select_values(rows[key], ["md5_hash", "load_ts"])
            record = [
                (column, _as_json(rows[key][column])) for column in dataset.columns
            ]
            expected.append(
                (
                    dataset.name,
                    "|".join(map(str, key)),
                    row_number,
                    *audit_values,
                    record,
                )
            )
    preview = validation.preview_rows(spark, data_dir).collect()
    assert_rows(
        [(*row[:-1], [*json.loads(row.record).items()]) for row in preview], expected
    )


def _as_json(value):
    if isinstance(value, datetime):
        return value.isoformat(timespec="milliseconds")
    return json.dumps(value) if value in (float("inf"), float("-inf")) else value


def test_files_to_reports(spark, data_dir):
    users = by_hand.deduplicate_rows(_read_typed_csv_records(data_dir, USERS), USERS)
    state_by_user = {user["user_name"]: user["customer_state"] for user in users}
    measures = defaultdict(list)
    for order in by_hand.deduplicate_rows(
        _read_typed_csv_records(data_dir, ORDERS), ORDERS
    ):
        ordered_at, delivered_at, due_at = select_values(
            order, ["order_date", "delivered_date", "estimated_time_delivery"]
        )
        if (
            ordered_at
            and delivered_at
            and due_at
            and order["user_name"] in state_by_user
        ):
            days = [
                (delivered_at.date() - start.date()).days
                for start in (ordered_at, due_at)
            ]
            measures[state_by_user[order["user_name"]]].append(
                (*days, 100 * (delivered_at > due_at))
            )

    def rounded_mean(values):
        return float(
            (Decimal(sum(values)) / len(values)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )

    expected = [
        (state, *map(rounded_mean, zip(*rows, strict=True)))
        for state, rows in measures.items()
    ]
    assert_rows(end_to_end.files_to_reports(spark, data_dir), expected)


def test_stage_session_files(spark, data_dir):
    result = sessions.stage_session_files(spark, data_dir)
    expected = by_hand.deduplicate_rows(
        _read_typed_csv_records(data_dir, SESSIONS), SESSIONS
    )
    columns = [*SESSIONS.columns, "load_ts"]
    assert_rows(
        result.drop("md5_hash"),
        [select_values(session, columns) for session in expected],
    )
    assert result.select("md5_hash").distinct().count() == len(expected)


@pytest.mark.parametrize(
    "query", [sessions.sessions_to_dimension, loads.stream_session_dimension]
)
def test_session_dimension_assigns_surrogate_keys_in_arrival_order(
    spark, data_dir, query
):
    expected = [
        (
            session["row_id"],
            surrogate_key,
            *select_values(session, [*SESSIONS.columns, "load_ts"]),
        )
        for surrogate_key, session in enumerate(by_hand.staged(data_dir, SESSIONS), 1)
    ]
    assert_rows(query(spark, data_dir).drop("md5_hash"), expected)


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (api_loads.api_orders_etl, ORDERS),
        (api_loads.api_order_items_etl, ORDER_ITEMS),
        (api_loads.api_payments_etl, PAYMENTS),
    ],
)
def test_incremental_api_load(spark, data_dir, query, dataset):
    assert_rows(
        query(spark, data_dir), by_hand.expected_incremental_load(data_dir, dataset)
    )


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (api_loads.api_users_full_load, USERS),
        (api_loads.api_sellers_full_load, SELLERS),
        (api_loads.api_products_full_load, PRODUCTS),
    ],
)
def test_full_api_load(spark, data_dir, query, dataset):
    assert_rows(query(spark, data_dir), by_hand.expected_full_load(data_dir, dataset))


def test_api_run_report(spark, data_dir):
    report = {
        run[:2]: run for run in api_loads.api_run_report(spark, data_dir).collect()
    }
    failures = [
        (response["endpoint"], response["load_ts"])
        for response in read_table(data_dir, "api_responses")
        if by_hand.has_failed(response)
    ]
    for dataset in API_ENDPOINTS:
        runs = by_hand.get_api_runs(data_dir, dataset)
        for load_ts, records in runs.items():
            run = report[dataset.name, load_ts]
            assert run.received == len(records)
            assert run.failed_responses == failures.count((dataset.name, load_ts))
            key_violations = (
                run.null_key_records + run.repeated_key_records + run.stored_key_records
            )
            assert run.refused == (key_violations > 0)
            assert not (run.refused and run.inserted)
        if dataset in api_loads.PROMOTIONS:
            layer_rows = by_hand.expected_incremental_load(data_dir, dataset)
            stored_rows = [row for row in layer_rows if row[0] == "final"]
        else:
            stored_rows = by_hand.expected_full_load(data_dir, dataset)
        assert sum(report[dataset.name, load_ts].inserted for load_ts in runs) == len(
            stored_rows
        )


def test_feedback_etl(spark, data_dir):
    assert_rows(
        feedback.feedback_etl(spark, data_dir), by_hand.expected_feedback_load(data_dir)
    )


def test_api_to_warehouse(spark, data_dir):
    def build_dimension(dataset):
        if dataset is FEEDBACK:
            stored_rows = by_hand.expected_feedback_load(data_dir)
        elif dataset in api_loads.PROMOTIONS:
            stored_rows = by_hand.expected_incremental_load(data_dir, dataset)
        else:
            stored_rows = [
                ("final", *row, "", 0)
                for row in by_hand.expected_full_load(data_dir, dataset)
            ]
        columns = ["layer", *dataset.columns, "md5_hash", "load_ts"]
        raw_records = [
            dict(zip(columns, row, strict=True))
            for row in stored_rows
            if row[0] == "final"
        ]
        raw_records.sort(key=lambda row: select_values(row, ["load_ts", *dataset.key]))
        return by_hand.deduplicate_rows(
            by_hand.normalize_records(raw_records, dataset), dataset
        )

    def build_lookup(dataset):
        rows = {row[dataset.key[0]]: row for row in build_dimension(dataset)}
        return defaultdict(lambda: dict.fromkeys(dataset.columns), rows)

    orders, users, sellers, products = map(
        build_lookup, (ORDERS, USERS, SELLERS, PRODUCTS)
    )
    counts = [
        Counter(row["order_id"] for row in build_dimension(dataset))
        for dataset in (PAYMENTS, FEEDBACK)
    ]
    result = end_to_end.api_to_warehouse(spark, data_dir)
    expected = []
    for item in build_dimension(ORDER_ITEMS):
        order = orders[item["order_id"]]
        row = (
            users[order["user_name"]]
            | sellers[item["seller_id"]]
            | products[item["product_id"]]
        )
        row |= order | item
        row["order_month"] = row["order_date"] and row["order_date"].date().replace(
            day=1
        )
        row["payment_count"], row["feedback_count"] = (
            counter[row["order_id"]] for counter in counts
        )
        expected.append(select_values(row, result.columns))
    assert_rows(result, expected)


def test_align_to_table(spark, data_dir):
    columns = ["response_id", "record_no", *PRODUCTS.columns]
    expected = [
        (*select_values(row, columns), None, None)
        for row in _read_typed_api_records(data_dir, PRODUCTS)
    ]
    assert_rows(api_loads.align_to_table(spark, data_dir), expected)


def test_stream_api_payments(spark, data_dir):
    payments = by_hand.deduplicate_rows(
        _read_typed_api_records(data_dir, PAYMENTS), PAYMENTS
    )
    expected = [
        select_values(row, [*PAYMENTS.columns, "response_id", "load_ts"])
        for row in payments
    ]
    assert_rows(loads.stream_api_payments(spark, data_dir), expected)


def test_reconcile_csv_api_orders(spark, data_dir):
    csv_orders = by_hand.staged_by_key(data_dir, ORDERS)
    api_orders = {
        row["order_id"]: row
        for row in by_hand.deduplicate_rows(
            _read_typed_api_records(data_dir, ORDERS), ORDERS
        )
    }
    expected = [(key, "csv_only", []) for key in csv_orders.keys() - api_orders.keys()]
    expected += [(key, "api_only", []) for key in api_orders.keys() - csv_orders.keys()]
    for key in csv_orders.keys() & api_orders.keys():
        mismatched_columns = [
            name
            for name in ORDERS.payload
            if csv_orders[key][name] != api_orders[key][name]
        ]
        expected.append(
            (key, "different" if mismatched_columns else "same", mismatched_columns)
        )
    assert_rows(consistency.reconcile_csv_api_orders(spark, data_dir), expected)


def test_audit_csv_files(spark, data_dir):
    def audit_upload(upload):
        header, lines = by_hand.parse_csv(upload["content"])
        declared_columns = _get_declared_columns(upload["dataset"])
        return (
            *select_values(upload, ["upload_id", "dataset"]),
            (upload["content"] or "").startswith("\N{BYTE ORDER MARK}"),
            len(lines),
            sum(len(line) < len(header) for line in lines),
            sum(len(line) > len(header) for line in lines),
            [name for name in declared_columns if name not in header],
            [name for name in header if name not in declared_columns],
        )

    expected = map(audit_upload, read_table(data_dir, "csv_uploads"))
    assert_rows(intake.audit_csv_files(spark, data_dir), expected)


def test_audit_api_responses(spark, data_dir):
    def audit_response(response):
        outcome, records = by_hand.parse_response(response)
        declared_columns = _get_declared_columns(response["endpoint"])
        return (
            *select_values(response, ["response_id", "endpoint"]),
            outcome.replace("blank", "empty"),
            len(records),
            sum(name not in record for record in records for name in declared_columns),
            sum(
                record.get(name, "") is None
                for record in records
                for name in declared_columns
            ),
            sorted(
                {name for record in records for name in record} - set(declared_columns)
            ),
        )

    expected = map(audit_response, read_table(data_dir, "api_responses"))
    assert_rows(intake.audit_api_responses(spark, data_dir), expected)
