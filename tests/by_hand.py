"""Pure-Python reference implementation of the parsing and load rules, used to verify the jobs."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from datetime import datetime
from functools import cache

from quayside.datasets import (
    FEEDBACK,
    ORDER_ITEMS,
    ORDERS,
    SELLERS,
    USERS,
    Dataset,
    ColumnType,
)
from tests.support import read_table

_DATE = r"(?P<year>\d{4})-(?P<month>\d\d?)-(?P<day>\d\d?)"
_TIME_PATTERNS = [
    rf"{_DATE}([ Tt](?P<hour>\d\d?):(?P<minute>\d\d?):(?P<second>\d\d?))?",
    r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})( (?P<hour>\d\d?):(?P<minute>\d\d?))?",
]


def trim(cell: str | None) -> str | None:
    return (cell or "").strip() or None


def parse_cell(cell: str | None, column_type: ColumnType):
    text = trim(cell)
    if text is None or column_type is ColumnType.TEXT:
        return text
    if column_type is ColumnType.FLAG:
        return {"true": 1, "1": 1, "false": 0, "0": 0}.get(text.lower())
    with suppress(ValueError, OverflowError):
        if column_type is ColumnType.TIME:
            for pattern in _TIME_PATTERNS:
                if match := re.fullmatch(pattern, " ".join(text.split()), re.ASCII):
                    return datetime(
                        **{part: int(n) for part, n in match.groupdict("0").items()}
                    )
        elif (
            text.isascii() and "_" not in text and not math.isnan(number := float(text))
        ):
            if column_type is ColumnType.FLOAT:
                return number
            return int(number) if -(2**31) <= int(number) < 2**31 else None
    return None


def md5(fields: Iterable[str]) -> str:
    return hashlib.md5("|".join(fields).encode()).hexdigest()


def select_values(record: dict, columns: Iterable[str]) -> tuple:
    return tuple(record.get(column) for column in columns)


def normalize_records(records: Iterable[dict], dataset: Dataset) -> list[dict]:
    return [
        record
        | {
            column: parse_cell(record.get(column), column_type)
            for column, column_type in dataset.kinds.items()
        }
        | {
            "md5_hash": md5(
                (trim(cell) or "").lower()
                for cell in select_values(record, dataset.columns)
            )
        }
        for record in records
    ]


def deduplicate_rows(rows: Iterable[dict], dataset: Dataset) -> list[dict]:
    """Keep the first normalized row per non-null key; keyless sessions compare on all columns."""
    seen: dict[tuple, dict] = {}
    for row in rows:
        if None not in select_values(row, dataset.key):
            seen.setdefault(select_values(row, dataset.key or dataset.columns), row)
    return list(seen.values())


@cache
def feed_rows(data_dir: str, dataset: Dataset) -> list[dict]:
    return normalize_records(read_table(data_dir, f"raw_{dataset.name}"), dataset)


def staged(data_dir: str, dataset: Dataset) -> list[dict]:
    return deduplicate_rows(feed_rows(data_dir, dataset), dataset)


def staged_by_key(data_dir: str, dataset: Dataset) -> dict[str, dict]:
    return {row[dataset.key[0]]: row for row in staged(data_dir, dataset)}


def iter_shipments(data_dir: str) -> Iterator[tuple[dict, dict, dict]]:
    """Yield (seller, order, buyer) for each staged order item that joins to all three."""
    sellers, orders, users = (
        staged_by_key(data_dir, dataset) for dataset in (SELLERS, ORDERS, USERS)
    )
    for item in staged(data_dir, ORDER_ITEMS):
        seller = sellers.get(item["seller_id"])
        order = orders.get(item["order_id"])
        if seller and order and order["user_name"] in users:
            yield seller, order, users[order["user_name"]]


def latest_load(data_dir: str, dataset: Dataset) -> datetime:
    return feed_rows(data_dir, dataset)[-1]["load_ts"]


def route(
    rows: Iterable[dict], key_columns: Sequence[str]
) -> Iterator[tuple[str, dict]]:
    key_counts: Counter = Counter()
    archived_hashes = set()
    for row in rows:
        key_counts[select_values(row, key_columns)] += None not in select_values(
            row, key_columns
        )
        if key_counts[select_values(row, key_columns)] == 1:
            yield "stage", row
        elif (
            key_counts[select_values(row, key_columns)] == 2
            and row["md5_hash"] not in archived_hashes
        ):
            archived_hashes.add(row["md5_hash"])
            yield "archive", row


def parse_csv(content: str | None) -> tuple[list[str], list[list[str]]]:
    """Parse CSV content into a trimmed header and a list of records."""
    buffer = io.StringIO(
        (content or "").removeprefix("\N{BYTE ORDER MARK}"), newline=""
    )
    header, *records = [row for row in csv.reader(buffer) if row] or [[]]
    return [name.strip() for name in header], records


def extract_csv_records(data_dir: str, dataset: Dataset) -> Iterator[dict]:
    for upload in read_table(data_dir, "csv_uploads"):
        if upload["dataset"] == dataset.name:
            header, rows = parse_csv(upload["content"])
            for row in rows:
                metadata = {name: upload[name] for name in ("upload_id", "load_ts")}
                yield dict(zip(header, row, strict=False)) | metadata


def parse_response(response: dict) -> tuple[str, list[dict]]:
    """Parse an API response and return its outcome and records."""
    if response["http_status"] is None or response["http_status"] >= 400:
        return "http_error", []
    if trim(response["body"]) is None:
        return "blank", []
    try:
        body = json.loads(
            response["body"], parse_int=str, parse_float=str, parse_constant=int
        )
    except ValueError:
        return "malformed", []
    if not isinstance(body, list) or not all(
        isinstance(record, dict) for record in body
    ):
        return "malformed", []
    bool_to_str = {True: "true", False: "false"}
    records = [
        {name: bool_to_str.get(value, value) for name, value in record.items()}
        for record in body
    ]
    return "ok" if body else "empty", records


def has_failed(response: dict) -> bool:
    return parse_response(response)[0] not in ("ok", "empty")


def get_api_runs(data_dir: str, dataset: Dataset) -> dict[datetime, list[dict]]:
    """Group the records from an endpoint's successful responses by load timestamp."""
    runs: dict[datetime, list[dict]] = {}
    for response in read_table(data_dir, "api_responses"):
        if response["endpoint"] == dataset.name and not has_failed(response):
            metadata = {
                "load_ts": response["load_ts"],
                "response_id": response["response_id"],
            }
            runs.setdefault(response["load_ts"], []).extend(
                record | metadata | {"record_no": record_no}
                for record_no, record in enumerate(parse_response(response)[1], 1)
            )
    return runs


def extract_api_records(data_dir: str, dataset: Dataset) -> list[dict]:
    return [
        record for batch in get_api_runs(data_dir, dataset).values() for record in batch
    ]


def _has_key_violation(records: Sequence[dict], key_columns: Sequence[str]) -> bool:
    keys = [select_values(record, key_columns) for record in records]
    return len(set(keys)) < len(keys) or any(None in key for key in keys)


def expected_full_load(data_dir: str, dataset: Dataset) -> list[tuple]:
    table: list[dict] = []
    for batch in get_api_runs(data_dir, dataset).values():
        if not _has_key_violation(table + batch, dataset.key):
            table += batch
    return [select_values(record, dataset.columns) for record in table]


def expected_incremental_load(data_dir: str, dataset: Dataset) -> list[tuple]:
    stage, final, archive = {}, {}, {}
    for batch in get_api_runs(data_dir, dataset).values():
        if dataset is ORDER_ITEMS:
            batch = [
                r
                for r in batch
                if r.get("order_id") and not r["order_id"].startswith("order_")
            ]
        new_records = [
            record
            for record in batch
            if select_values(record, dataset.key) not in stage
        ]
        if _has_key_violation(new_records, dataset.key):
            continue
        for record in new_records:
            row_hash = md5(str(record.get(column, "")) for column in dataset.columns)
            stage[select_values(record, dataset.key)] = record | {"md5_hash": row_hash}
        final_hashes = {row["md5_hash"] for row in final.values()}
        for key, row in stage.items():
            is_duplicate = (
                key in final if dataset is ORDERS else row["md5_hash"] in final_hashes
            )
            (archive if is_duplicate else final).setdefault(key, row)
    return _flatten_layers(dataset, final, archive)


def expected_feedback_load(data_dir: str) -> list[tuple]:
    records = [
        {column: cell or None for column, cell in record.items()}
        for record in extract_csv_records(data_dir, FEEDBACK)
    ]
    stage, final, archive = {}, {}, {}
    for load_ts in sorted({record["load_ts"] for record in records}):
        for record in records:
            if record["load_ts"] == load_ts and record.get("feedback_id"):
                row_hash = md5(map(str, select_values(record, FEEDBACK.payload)))
                stage.setdefault(record["feedback_id"], record | {"md5_hash": row_hash})
        hash_counts = Counter(row["md5_hash"] for row in stage.values())
        for key, row in stage.items():
            (archive if hash_counts[row["md5_hash"]] > 1 else final).setdefault(
                key, row
            )
    return _flatten_layers(FEEDBACK, final, archive)


def _flatten_layers(dataset: Dataset, final: dict, archive: dict) -> list[tuple]:
    return [
        (layer, *select_values(row, [*dataset.columns, "md5_hash", "load_ts"]))
        for layer, table in {"final": final, "archive": archive}.items()
        for row in table.values()
    ]
