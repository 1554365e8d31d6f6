"""Small synthetic test tables with far more data quality issues than any real feed.

Keys are skewed (a third of the rows share one), row numbers do not follow load order, and keys
collide when case-folded or concatenated with the ``|`` delimiter.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from quayside.datasets import API_ENDPOINTS, DATASETS, Dataset, ColumnType
from quayside.sources.feeds import RESPONSE_SCHEMA, UPLOAD_SCHEMA, feed_schema
from tests.support import create_arrow_table, load_time

LOADS = 5
FEED_ROW_COUNTS = {
    "order_items": 4000,
    "orders": 2000,
    "payments": 1500,
    "feedback": 1500,
}

EDGE_CASE_CELLS = {
    ColumnType.TEXT: [
        "None",
        "a|1",
        "a",
        'say "hi", then\r\ngo',
        "back\\slash",
        "ÉTÉ",
        "été",
        "x" * 300,
    ],
    ColumnType.INT: [
        "1.0",
        "3.9",
        "-3.9",
        "1e3",
        "2147483648",
        "-0.5",
        "inf",
        "nan",
        "1,5",
        "+2",
        "1|1",
    ],
    ColumnType.FLOAT: [
        "7.",
        ".5",
        "-0.0",
        "0",
        "1.005",
        "-2.675",
        "1e12",
        "-Infinity",
        "2f",
        "0x1p3",
    ],
    ColumnType.FLAG: ["TRUE", "False", "yes", "1.0"],
    ColumnType.TIME: [
        "2024-03-10 02:15:00",
        "2024-3-4t5:6:7",
        "2024-02-30",
        "13/04/2024",
        "2024-03-04 05:06",
        "2024-03-04 05:06:07.5",
        "2024-03-04 \t 05:06:07",
        "0001-01-01",
        "1582-10-10",
        "1969-12-31 23:59:59",
        "9999-12-30",
    ],
}
_BLANKS = [None, "", " ", "\t\N{IDEOGRAPHIC SPACE}"]
_PADDING = [" ", "\t", "\N{NO-BREAK SPACE}", "\x1f", "\n"]
_TIME_FORMATS = [
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d",
    "%m/%d/%Y %H:%M",
    "%m/%d/%Y",
    "%Y-%m-%dT%H:%M:%S",
]
_TEXT_CARDINALITIES = {
    "order_id": 900,
    "feedback_id": 900,
    "user_name": 150,
    "product_id": 90,
}


def _generate_clean_cell(rng: Random, column: str, column_type: ColumnType) -> str:
    if column_type is ColumnType.TEXT:
        suffix = (
            0
            if rng.random() < 1 / 3
            else rng.randrange(_TEXT_CARDINALITIES.get(column, 9))
        )
        return f"{column[-4:]}{suffix}"
    if column_type is ColumnType.TIME:
        timestamp = datetime(2024, 1, 1) + timedelta(
            minutes=rng.randrange(200 * 24 * 60)
        )
        return timestamp.strftime(rng.choice(_TIME_FORMATS))
    if column_type is ColumnType.INT:
        return str(
            rng.randint(1, rng.choice([5, 3000]) if column == "order_item_id" else 5)
        )
    if column_type is ColumnType.FLOAT:
        return str(rng.randrange(5000) / 100)
    return rng.choice(["0", "1", "true"])


def _generate_cell(rng: Random, column: str, column_type: ColumnType) -> str | None:
    draw = rng.random()
    if draw < 0.04:
        return rng.choice(_BLANKS)
    return (
        rng.choice(EDGE_CASE_CELLS[column_type])
        if draw < 0.1
        else _generate_clean_cell(rng, column, column_type)
    )


def _records(rng: Random, dataset: Dataset, count: int) -> list[list[str | None]]:
    """Generate new records mixed with exact, padded, case-swapped and re-keyed duplicates."""
    records: list[list[str | None]] = []
    for _ in range(count):
        new = [
            _generate_cell(rng, column, column_type)
            for column, column_type in dataset.kinds.items()
        ]
        duplicate = rng.choice(records[-20:] or [new])
        padded = [cell and cell + rng.choice(_PADDING) for cell in duplicate]
        case_swapped = [cell and cell.swapcase() for cell in duplicate]
        candidates = [new, duplicate, padded, case_swapped, new[:1] + duplicate[1:]]
        records.append(rng.choices(candidates, weights=[12, 2, 1, 2, 1])[0])
    return records


def _generate_csv_file(rng: Random, dataset: Dataset) -> str:
    header = rng.sample(
        [*dataset.columns, "note"], len(dataset.columns) + rng.randint(0, 1)
    )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(rng.choice(["", " "]) + name for name in header)
    for record in _records(rng, dataset, rng.randrange(40)):
        cells = [
            dict(zip(dataset.columns, record, strict=True)).get(name) for name in header
        ]
        writer.writerow(
            rng.choices([cells, cells[:2], [*cells, "more"], []], [20, 1, 1, 1])[0]
        )
    return rng.choice(["", "\N{BYTE ORDER MARK}", "\r\n"]) + buffer.getvalue()


def _generate_api_response(
    rng: Random, dataset: Dataset
) -> tuple[int | None, str | None]:
    # Keep key cardinality low enough that some runs, but not all, contain duplicate keys.
    key_cardinality = 66 if len(dataset.key) == 1 else 7
    json_records = []
    for record in _records(rng, dataset, rng.randrange(4)):
        fields = dict(zip(dataset.columns, record, strict=True))
        fields |= {
            column: str(rng.randrange(key_cardinality)) for column in dataset.key
        }
        fields.pop(rng.choice(dataset.payload * 8 + [dataset.key[0]]))
        json_records.append(
            fields | rng.choice([{}, {"version": 2.5}, {dataset.payload[0]: 1.0}])
        )
    body = json.dumps(json_records, ensure_ascii=rng.random() < 0.5)
    failed_responses = [
        (500, body),
        (None, None),
        (200, body[:-2]),
        (200, '{"detail": 1}'),
        (200, " "),
    ]
    return (200, body) if rng.random() < 0.8 else rng.choice(failed_responses)


def _write_table(
    output_dir: Path, table_name: str, schema: str, rows: list, rng: Random
) -> None:
    row_ids = rng.sample(range(-1000, 100_000), len(rows))
    rows_with_metadata = [
        (row_id, load_time(rng.randint(1, LOADS)), *row)
        for row_id, row in zip(row_ids, rows, strict=True)
    ]
    pq.write_table(
        create_arrow_table(schema, rows_with_metadata),
        output_dir / f"{table_name}.parquet",
    )


def write_dirty_data(output_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    for name, dataset in DATASETS.items():
        records = _records(rng, dataset, FEED_ROW_COUNTS.get(name, 400))
        _write_table(output_dir, f"raw_{name}", feed_schema(dataset), records, rng)

    uploads = [
        (name, _generate_csv_file(rng, dataset))
        for name, dataset in list(DATASETS.items()) * 12
    ]
    uploads += [
        ("orders", None),
        ("users", ""),
        ("feedback", "\n\n"),
        ("notes", "a,a,\n1"),
    ]
    _write_table(output_dir, "csv_uploads", UPLOAD_SCHEMA, uploads, rng)

    responses = [
        (dataset.name, *_generate_api_response(rng, dataset))
        for dataset in API_ENDPOINTS * 20
    ]
    _write_table(
        output_dir,
        "api_responses",
        RESPONSE_SCHEMA,
        [*responses, ("stock", 200, '[{"n": 1}]')],
        rng,
    )
    return str(output_dir)


def write_empty_data(output_dir: Path) -> str:
    schemas = {
        f"raw_{name}": feed_schema(dataset) for name, dataset in DATASETS.items()
    }
    schemas |= {"csv_uploads": UPLOAD_SCHEMA, "api_responses": RESPONSE_SCHEMA}
    for table_name, schema in schemas.items():
        pq.write_table(
            create_arrow_table(schema, []), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)
