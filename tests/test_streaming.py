"""Tests that streaming results match a single-batch run across micro-batches and restarts."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quayside.datasets import FEEDBACK, ORDER_ITEMS, ORDERS, PAYMENTS, SESSIONS
from quayside.plans.staging import stage_feed
from quayside.sources.feeds import read_feed, read_responses
from quayside.sources.tables import Database, UnusableTableError
from quayside.streaming.loads import ApiStream, SessionStream, StageStream
from quayside.streaming.orders import FeedbackDelayStream, StatusLogStream
from quayside.streaming.totals import HourlyOrdersStream, PaymentMixStream
from tests import by_hand
from tests.support import (
    iter_load_snapshots,
    assert_rows,
    read_table,
    stop_at,
    work_done,
)

NUM_CHUNKS = 4


def _make_stream_reader(dataset):
    return lambda spark, folder: read_feed(spark, folder, dataset, stream=True)


def _read_feedback_and_order_streams(spark, folder):
    streams = (
        read_feed(spark, folder, dataset, stream=True) for dataset in (FEEDBACK, ORDERS)
    )
    return FeedbackDelayStream.combine(*streams)


# Job name -> (job factory, stream reader, table at which to inject a failure).
JOBS = {
    "stage": (
        lambda db: StageStream(db, ORDER_ITEMS),
        _make_stream_reader(ORDER_ITEMS),
        "order_items_stage",
    ),
    "api": (
        lambda db: ApiStream(db, PAYMENTS),
        lambda spark, folder: read_responses(spark, folder, stream=True),
        "api_payments_typed",
    ),
    "sessions": (SessionStream, _make_stream_reader(SESSIONS), "dim_sessions"),
    "payment mix": (
        PaymentMixStream,
        _make_stream_reader(PAYMENTS),
        "live_payment_totals",
    ),
    "hourly orders": (
        HourlyOrdersStream,
        _make_stream_reader(ORDERS),
        "live_hourly_orders",
    ),
    "feedback delays": (
        FeedbackDelayStream,
        _read_feedback_and_order_streams,
        "feedback_delays",
    ),
    "order status": (StatusLogStream, _make_stream_reader(ORDERS), "order_status_log"),
}


def _write_input_chunk(data_dir: str, folder: Path, chunk_index: int) -> None:
    """Write one chunk of every table, in arrival order. Chunk boundaries fall within loads."""
    for path in Path(data_dir).glob("*.parquet"):
        table = pq.read_table(path)
        table = table.sort_by(
            [("load_ts", "ascending"), (table.column_names[0], "ascending")]
        )
        chunk_size = -(-len(table) // NUM_CHUNKS)
        os.makedirs(folder / path.name, exist_ok=True)
        pq.write_table(
            table.slice(chunk_index * chunk_size, chunk_size),
            folder / path.name / f"{chunk_index}.parquet",
        )


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batch_boundaries_and_restarts(
    spark, dirty_dir, database, tmp_path, name
):
    create_job, read_stream, failing_table = JOBS[name]
    for chunk_index, failure_mode in enumerate([None, "midway", "unpublished", None]):
        _write_input_chunk(dirty_dir, tmp_path, chunk_index)
        if failure_mode:
            with stop_at(failing_table, failure_mode == "unpublished"), pytest.raises(
                StreamingQueryException
            ):
                create_job(database).drain(read_stream(spark, str(tmp_path)))
        result_df = create_job(database).drain(read_stream(spark, str(tmp_path)))
    assert_rows(
        result_df,
        create_job(Database.scratch(spark)).drain(read_stream(spark, dirty_dir)),
    )


def test_running_stream_processes_batches_on_arrival(
    spark, dirty_dir, database, tmp_path
):
    job = PaymentMixStream(database)
    read_stream = _make_stream_reader(PAYMENTS)
    _write_input_chunk(dirty_dir, tmp_path, 0)
    query = job.start(read_stream(spark, str(tmp_path)))
    txn_counts = []
    try:
        for chunk_index in range(1, NUM_CHUNKS):
            query.processAllAvailable()
            txn_counts.append(sum(row.txn_cnt for row in job.result().collect()))
            _write_input_chunk(dirty_dir, tmp_path / "next", chunk_index)
            relative_path = f"raw_payments.parquet/{chunk_index}.parquet"
            os.link(tmp_path / "next" / relative_path, tmp_path / relative_path)
        query.processAllAvailable()
    finally:
        query.stop()
    txn_counts.append(sum(row.txn_cnt for row in job.result().collect()))
    assert txn_counts == sorted(set(txn_counts))
    assert txn_counts[-1] == len(by_hand.staged(dirty_dir, PAYMENTS))


def test_stream_resumes_from_backfill_and_blocks_later_batch_loads(
    spark, dirty_dir, database
):
    items_df = read_feed(spark, dirty_dir, ORDER_ITEMS)
    stage_feed(database, ORDER_ITEMS, next(iter_load_snapshots(items_df)))
    job = StageStream(database, ORDER_ITEMS)
    job.drain(read_feed(spark, dirty_dir, ORDER_ITEMS, stream=True))
    assert_rows(
        job.tables.read(),
        stage_feed(Database.scratch(spark), ORDER_ITEMS, items_df).read(),
    )
    with pytest.raises(UnusableTableError):
        stage_feed(database, ORDER_ITEMS, items_df)


def test_failed_responses_and_null_key_records_are_quarantined(
    spark, dirty_dir, database
):
    job = ApiStream(database, PAYMENTS)
    job.drain(read_responses(spark, dirty_dir, stream=True))
    records = by_hand.normalize_records(
        by_hand.extract_api_records(dirty_dir, PAYMENTS), PAYMENTS
    )
    null_key_records = [
        record
        for record in records
        if None in by_hand.select_values(record, PAYMENTS.key)
    ]
    expected = [(record["response_id"], "keyless") for record in null_key_records]
    for response in read_table(dirty_dir, "api_responses"):
        outcome, _ = by_hand.parse_response(response)
        if response["endpoint"] == "payments" and by_hand.has_failed(response):
            expected.append((response["response_id"], outcome))
    assert_rows(job.quarantine.read().select("response_id", "reason"), expected)


@pytest.mark.parametrize(
    "name", ["stage", "api", "sessions", "feedback delays", "order status"]
)
def test_micro_batch_does_not_rescan_history(
    spark, sample_dir, database, tmp_path, name
):
    create_job, read_stream, _ = JOBS[name]
    feed_names = (
        f"raw_{dataset}" for dataset in (FEEDBACK, ORDERS, ORDER_ITEMS, SESSIONS)
    )
    tables = ["api_responses", *feed_names]
    tables = {
        table_name: pq.read_table(f"{sample_dir}/{table_name}.parquet")
        for table_name in tables
    }
    for table_name, table in tables.items():
        os.makedirs(tmp_path / f"{table_name}.parquet")
        pq.write_table(table, tmp_path / f"{table_name}.parquet/0.parquet")
    initial_row_count = (
        create_job(database).drain(read_stream(spark, str(tmp_path))).count()
    )
    for table_name, table in tables.items():
        if table_name == "api_responses":
            table = table.filter(pc.field("endpoint") == "payments")
        duplicate_row = table[-1:].set_column(0, table.column_names[0], [[2**62]])
        pq.write_table(duplicate_row, tmp_path / f"{table_name}.parquet/1.parquet")
    with work_done(spark) as metrics:
        create_job(database).drain(read_stream(spark, str(tmp_path)))
    assert 0 < metrics["read"] < 50 < initial_row_count / 10
