"""Tests for column pruning, predicate pushdown, broadcast size checks and data skew handling."""

from __future__ import annotations

import re
from random import Random
from unittest import mock

import duckdb
import pytest
from pyspark.sql.functions import spark_partition_id

from quayside.datasets import ORDER_ITEMS, ORDERS, USERS
from quayside.estimates.hot_keys import find_frequent_values
from quayside.operators.joins import flag_not_in, join_dimension, split_by_batch
from quayside.operators.merges import upsert
from quayside.operators.routing import normalize_and_number_records, route
from quayside.operators.sequences import add_sequence_number, detect_value_changes
from quayside.operators.sizing import fits_broadcast
from quayside.plans.loads import get_pending_loads
from quayside.plans.staging import stage_feed, stage_uploads
from quayside.reports.timing import orders_by_hour
from quayside.runtime import materialize
from quayside.sources.feeds import read_feed, read_uploads
from quayside.sources.tables import LayeredTables
from tests.support import (
    iter_load_snapshots,
    assert_rows,
    create_df,
    get_executed_plan,
    settings,
    work_done,
)


def _largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot_value", ["7", "NULL"])
def test_dimension_join_mitigates_skew_without_losing_rows(
    spark, like_a_cluster, hot_value
):
    fact_df = spark.range(90_000).selectExpr(
        "id", f"IF(id < 30000, {hot_value}, id % 900) AS parent"
    )
    dimension_df = spark.range(800).selectExpr("id AS parent", "-id AS value")
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        joined_df = join_dimension(
            fact_df, dimension_df, ["parent"], "left", fact_key=["id"]
        )
        baseline_df = fact_df.join(dimension_df, "parent", "left")
        assert _largest_task_share(baseline_df) > 1 / 3
        assert _largest_task_share(joined_df) < 0.08
        assert "Broadcast" not in get_executed_plan(joined_df)
        assert (
            joined_df.count() == 90_000 and joined_df.exceptAll(baseline_df).isEmpty()
        )


def test_fits_broadcast_accepts_only_small_inputs(spark):
    small_df = spark.range(1000)
    large_df = spark.range(10**9)
    assert fits_broadcast(small_df.join(small_df.join(small_df, "id"), "id"))
    assert not fits_broadcast(large_df)
    assert not fits_broadcast(large_df.join(small_df, "id", "left"))


def test_small_batch_upsert_does_not_shuffle_large_table(spark):
    target_df = materialize(
        spark.range(20_000).selectExpr("id", "id AS first", "id AS last"), "table"
    )
    batch_df = spark.range(19_999, 20_001).selectExpr(
        "id",
        "0L AS first",
        "0L AS last",
        "id AS load_ts",
        "id AS row_id",
        "1 AS record_no",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        matched_df, unmatched_df = split_by_batch(target_df, batch_df, ["id"])
        assert (matched_df.count(), unmatched_df.count()) == (1, 19_999)
        merged_df = upsert(target_df, batch_df, ["id"], ["last"])
        assert merged_df.count() == 20_001
        expected = [(19_998, 19_998, 19_998), (19_999, 19_999, 0), (20_000, 0, 0)]
        assert_rows(merged_df.filter("id >= 19998"), expected)


@pytest.mark.parametrize("listed", [[], ["a"], ["a", None], [None]])
def test_not_in_follows_three_valued_logic(spark, like_a_cluster, listed):
    df = create_df(spark, "id int, x string", [(1, "a"), (2, "b"), (3, None)])
    values_df = create_df(spark, "x string", [(value,) for value in listed])
    not_in_sql = "SELECT ?::TEXT NOT IN (SELECT unnest(?::TEXT[]))"
    expected = [
        (x, i, *duckdb.execute(not_in_sql, [x, listed]).fetchone())
        for i, x in df.collect()
    ]
    assert_rows(flag_not_in(df, "x", values_df, "passes", row_key=["id"]), expected)


def test_report_prunes_columns_and_reduces_rows_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(orders_by_hour(spark, sample_dir))
    assert (
        "struct<row_id:bigint,load_ts:timestamp_ntz,order_id:string,order_date:string>"
        in plan
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "md5" not in plan and "Python" not in plan


def test_exploded_join_side_is_not_broadcast_despite_small_input(spark):
    source_df = materialize(spark.range(10), "seeds")
    exploded_df = source_df.selectExpr(
        "explode(sequence(id * 1000, id * 1000 + 999)) AS id"
    )
    assert fits_broadcast(source_df) and not fits_broadcast(exploded_df.distinct())
    assert "Broadcast" not in get_executed_plan(
        join_dimension(spark.range(50), exploded_df, ["id"], fact_key=["id"])
    )


def test_upload_staging_reuses_cached_parsed_and_numbered_records(
    spark, dirty_dir, database
):
    plans = []

    def capture_plan(_tables, df, _label):
        plans.append(df._jdf.queryExecution().optimizedPlan())

    with mock.patch.object(LayeredTables, "append", capture_plan):
        stage_uploads(database, read_uploads(spark, dirty_dir), [ORDERS])

    def get_cache_builders(plan):
        leaves = plan.collectLeaves()
        return [leaves.apply(n).cacheBuilder() for n in range(leaves.size())]

    numbered_cache, other_numbered_cache = get_cache_builders(plans[0])
    assert numbered_cache.equals(other_numbered_cache)
    parsed_cache, other_parsed_cache = get_cache_builders(
        numbered_cache.cachedPlan().inputPlan().logicalLink().get()
    )
    assert parsed_cache.equals(other_parsed_cache)
    assert "EqualTo(dataset,orders)" in parsed_cache.cachedPlan().toString()


def test_frequent_values_are_sketched_per_input_partition(spark):
    df = spark.range(0, 6000, 1, 60).selectExpr("string(IF(id % 3 = 0, -1, id)) AS key")
    with work_done(spark) as metrics:
        assert [
            row.key_value for row in find_frequent_values(df, ["key"]).collect()
        ] == ["-1"]
    assert 60 < metrics["shuffled"] < 120


@pytest.mark.parametrize(
    ("hot_key", "kept"), [("'hot'", ["stage", "archive"]), ("NULL", [])]
)
def test_routing_is_balanced_and_correct_under_key_skew(
    spark, like_a_cluster, hot_key, kept
):
    records_df = spark.range(90_000).selectExpr(
        "-id AS row_id",
        "TIMESTAMP_NTZ '2024-01-01' AS load_ts",
        "1 AS record_no",
        f"IF(id % 3 = 0, {hot_key}, string(id)) AS user_name",
        *(f"'x' AS {column}" for column in USERS.payload),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        routed_df = route(normalize_and_number_records(records_df, USERS))
        assert _largest_task_share(routed_df) < 0.06
        assert routed_df.count() == 90_000
        hot_key_df = routed_df.filter("row_id % 3 = 0 AND layer != 'dropped'").select(
            "layer", "row_id"
        )
        assert_rows(hot_key_df, zip(kept, [-89_997, -89_994], strict=False))


def test_incremental_run_pushes_down_watermark_filter(spark, sample_dir, database):
    items_df = read_feed(spark, sample_dir, ORDER_ITEMS)
    tables = stage_feed(database, ORDER_ITEMS, next(iter_load_snapshots(items_df)))
    assert "GreaterThan(load_ts" in get_executed_plan(
        get_pending_loads(items_df, tables).rows
    )


def test_rows_are_numbered_across_partitions(spark, like_a_cluster):
    numbered_df = add_sequence_number(
        spark.range(1000).selectExpr("-id AS x"), ["x"], "number", after=50
    )
    assert_rows(numbered_df, [(x, 1050 + x) for x in range(-999, 1)])


def test_value_changes_for_one_key_are_detected_across_partitions(
    spark, like_a_cluster
):
    values = Random(3).choices("aab", k=300) + ["a"] * 300 + ["b"]
    df = create_df(spark, "row_id bigint, value string", enumerate(values)).selectExpr(
        "'k' AS key", "*", "0 AS load_ts", "1 AS record_no"
    )
    latest_df = create_df(
        spark, "key string, value string, change_no int", [("k", values[0], 5)]
    )
    change_indices = [i for i in range(1, len(values)) if values[i] != values[i - 1]]
    with settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        result_df = detect_value_changes(df, "key", "value", latest_df)
        expected = [
            (i, values[i - 1], change_no)
            for change_no, i in enumerate(change_indices, 6)
        ]
        assert_rows(result_df.select("row_id", "previous_value", "change_no"), expected)
