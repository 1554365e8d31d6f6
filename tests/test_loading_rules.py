"""Tests for the loading rules on small inputs. The shorthand ``1a`` means key 1, content a."""

from __future__ import annotations

import json

import pytest

from quayside.datasets import (
    AUDIT_SCHEMA,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    USERS,
    Dataset,
    ColumnType,
)
from quayside.operators import promotion
from quayside.operators.constraints import KeyViolationError
from quayside.operators.merges import get_rows_to_insert
from quayside.operators.normalize import drop_header_rows, normalize, add_load_timestamp
from quayside.plans import migration, validation, warehouse
from quayside.plans.api_loads import load_endpoint
from quayside.plans.staging import open_stage, stage_feed, stage_uploads
from quayside.sources.tables import AppendTable, UnusableTableError
from tests.support import (
    iter_load_snapshots,
    assert_rows,
    feed,
    create_df,
    load_time,
    responses,
    uploads,
)

SAMPLE_DATASET = Dataset(
    "things", {"id": ColumnType.TEXT, "content": ColumnType.TEXT}, key=("id",)
)


def _create_sample_feed(spark, *loads):
    rows = [
        (load_no, *row) for load_no, load in enumerate(loads, 1) for row in load.split()
    ]
    return feed(spark, SAMPLE_DATASET, rows)


def _table(spark, *loads, hashed=None):
    return add_load_timestamp(
        normalize(_create_sample_feed(spark, *loads), SAMPLE_DATASET, hashed)
    )


def _group_by_layer(df) -> dict[str, str]:
    rows_by_layer: dict[str, list[str]] = {}
    for row in df.collect():
        rows_by_layer.setdefault(row.layer, []).append(row.id + row.content)
    return {layer: " ".join(sorted(rows)) for layer, rows in rows_by_layer.items()}


def test_file_sent_three_times_is_archived_once(spark, database):
    expected_archives = ["1c", "1c 2b", "1c 2b"]
    for num_loads, expected in enumerate(expected_archives, 1):
        tables = stage_feed(
            database,
            SAMPLE_DATASET,
            _create_sample_feed(spark, *["1a 2b 1c 1d"] * num_loads),
        )
        assert _group_by_layer(tables.read("stage", "archive")) == {
            "stage": "1a 2b",
            "archive": expected,
        }


def test_duplicate_with_archived_hash_prevents_later_archiving_of_its_key(
    spark, database
):
    loads = ["ka Kb kx", "KX", "Ky"]
    for num_loads in (1, 2, 3):
        tables = stage_feed(
            database, SAMPLE_DATASET, _create_sample_feed(spark, *loads[:num_loads])
        )
    assert _group_by_layer(tables.read()) == {
        "stage": "Kb ka",
        "archive": "kx",
        "dropped": "KX Ky",
    }


def test_unusable_target_table_does_not_block_other_datasets(spark, database):
    AppendTable(database, "users_stage", "user_name int")
    uploads_df = uploads(
        spark, [(1, "users", "user_name\nu1"), (1, "sellers", "seller_id\ns1")]
    )
    with pytest.raises(UnusableTableError):
        stage_uploads(database, uploads_df, [USERS, SELLERS])
    assert open_stage(database, SELLERS)["stage"].read().count() == 1


def test_insert_ignores_conflicts_and_keeps_first_row_per_new_key(spark):
    inserts_df = get_rows_to_insert(
        _table(spark, "1b 2c 2d"), _table(spark, "1a"), SAMPLE_DATASET.key
    )
    assert_rows(inserts_df.select(*SAMPLE_DATASET.columns), [("2", "c")])


def test_strict_append_is_atomic(spark, database):
    table = AppendTable(
        database, "things", f"{SAMPLE_DATASET.typed_schema}, {AUDIT_SCHEMA}"
    )
    validation.append_strict(
        table,
        SAMPLE_DATASET,
        normalize(_create_sample_feed(spark, "ka"), SAMPLE_DATASET),
    )
    with pytest.raises(KeyViolationError) as exc_info:
        validation.append_strict(
            table,
            SAMPLE_DATASET,
            normalize(_create_sample_feed(spark, "kb 2c 2d KA"), SAMPLE_DATASET),
        )
    expected = [(1, "stored_key"), (3, "repeated_key"), (4, "repeated_hash")]
    assert_rows(exc_info.value.rows.select("row_id", "violation"), expected)
    assert_rows(table.read().select(*SAMPLE_DATASET.columns), [("k", "a")])


def test_header_rows_are_dropped_by_exact_prefix(spark):
    order_ids = [None, "", "order_id", "order_7", "Order_7", "orderX"]
    filtered_df = drop_header_rows(
        create_df(spark, "order_id string", [(order_id,) for order_id in order_ids])
    )
    assert_rows(filtered_df, [("Order_7",), ("orderX",)])


def test_promotion_by_key(spark):
    tables = _table(spark, "1x 2y 3z"), _table(spark, "1a 2b"), _table(spark, "2b")
    promoted_df = promotion.promote_by_key(*tables, SAMPLE_DATASET.key, load_time(1))
    assert _group_by_layer(promoted_df) == {"final": "3z", "archive": "1x"}


def test_promotion_by_content_drops_changed_rows(spark):
    stage_df = _table(spark, "1a 2y 3z")
    final_df = _table(spark, "1a 2b")
    promoted_df = promotion.promote_by_content(
        stage_df, final_df, _table(spark), SAMPLE_DATASET.key, load_time(1)
    )
    assert _group_by_layer(promoted_df) == {"final": "3z", "archive": "1a"}
    assigned_df = promotion.assign_layer_by_content(
        stage_df, final_df, SAMPLE_DATASET.key
    )
    assert _group_by_layer(assigned_df) == {
        "final": "3z",
        "archive": "1a",
        "dropped": "2y",
    }


def test_singleton_promotion_excludes_duplicate_hashes_from_final_unless_loaded_first(
    spark,
):
    stage_df = _table(spark, "1a 2a 3b 4c", "5b", hashed=["content"])
    promoted_df = promotion.promote_singletons(
        stage_df, _table(spark), _table(spark), SAMPLE_DATASET.key
    )
    assert _group_by_layer(promoted_df) == {"final": "3b 4c", "archive": "1a 2a 3b 5b"}


def test_promotion_by_hash_allows_duplicate_hashes_within_a_batch(spark):
    stage_df, final_df = (
        _table(spark, rows, hashed=["content"]) for rows in ("1a 2a 3b 4b", "1a")
    )
    promoted_df = promotion.promote_by_hash(
        stage_df, final_df, _table(spark), SAMPLE_DATASET.key
    )
    assert _group_by_layer(promoted_df) == {"final": "3b 4b", "archive": "2a"}


def _get_rejections_per_run(spark, database, dataset, *runs):
    pages = [
        (run_no, dataset.name, 200, json.dumps([{dataset.key[0]: key} for key in run]))
        for run_no, run in enumerate(runs, 1)
    ]
    load = load_endpoint(database, dataset, responses(spark, pages))
    return [run.refused for run in load.report().orderBy("load_ts").collect()]


def test_keys_from_rejected_full_load_can_be_loaded_later(spark, database):
    rejections = _get_rejections_per_run(
        spark, database, USERS, "a", "ab", "bc", "cd", "de", "ff", [None], ""
    )
    assert rejections == [False, True, False, True, False, True, True, False]


def test_incremental_run_is_rejected_for_duplicates_only_when_key_is_new(
    spark, database
):
    rejections = _get_rejections_per_run(
        spark, database, ORDERS, "aab", "bbc", "ccd", "d", "dde"
    )
    assert rejections == [True, True, True, False, False]


@pytest.mark.parametrize(
    ("status", "body", "layers"),
    [(200, "[]", ["final", "archive"]), (500, "[]", ["final"]), (200, "", ["final"])],
)
def test_only_valid_response_triggers_promotion(spark, database, status, body, layers):
    pages = [(1, "orders", 200, '[{"order_id": "a"}]'), (2, "orders", status, body)]
    load = load_endpoint(database, ORDERS, responses(spark, pages))
    assert_rows(load.promoted.read().select("layer"), [(layer,) for layer in layers])


def test_migration_is_idempotent_and_migrated_tables_accept_new_loads(spark, database):
    legacy_df = _table(spark, "1a").selectExpr("*", "'stage' AS layer")
    migration.create_plain_stage(database, SAMPLE_DATASET).append(legacy_df)
    for _ in range(2):
        migration.migrate(database, SAMPLE_DATASET)
        stage_df, *clones = (
            spark.table(f"{database.name}.things_{layer}")
            for layer in ("stage", "archive", "final")
        )
        assert_rows(stage_df.drop("batch_no"), [("1", "a", None, None)])
        assert all(
            clone.isEmpty() and clone.dtypes == stage_df.dtypes for clone in clones
        )
    tables = stage_feed(database, SAMPLE_DATASET, _create_sample_feed(spark, "1b 2c"))
    assert _group_by_layer(tables.read()) == {"stage": "1a 2c", "archive": "1b"}


def test_validation_detects_corrupt_stage_table(spark, database):
    tables = open_stage(database, SAMPLE_DATASET)
    corrupt_df = _table(spark, "2c 1b 1a").replace(
        _table(spark, "2c").first().md5_hash, None
    )
    tables.append(corrupt_df.selectExpr("*", "'stage' AS layer"))
    report = validation.validate(database, {SAMPLE_DATASET: tables})
    assert_rows(report.summary.drop("preview_hashes"), [("things", 3, 0, 1, 1)])
    assert_rows(report.repeated_keys, [("things", "1", 2)])
    assert (
        report.previews.filter("row_no = 3").first().record
        == '{"id":"2","content":"c"}'
    )

    stage, archive = (
        {SAMPLE_DATASET: tables[layer].read()} for layer in ("stage", "archive")
    )
    with pytest.raises(KeyViolationError):
        validation.require_valid_keys(stage)
    with pytest.raises(UnusableTableError):
        validation.require_equal_counts(stage, archive)


def test_fact_refresh_backfills_late_arriving_dimensions_and_is_idempotent(
    spark, database
):
    feeds = {
        ORDER_ITEMS: [
            (1, "o1", "1", "p1", "s1"),
            (1, "o2", "1", "p1", "s9"),
            (2, "o1", "2"),
        ],
        ORDERS: [(1, "o2", "u1", "new", "2024-01-05"), (2, "o1", None, "new")],
        USERS: [(1, "u1", "01", "Town", "North")],
        SELLERS: [(1, "s1", "02", "Port", "South")],
        PRODUCTS: [(1, "p1", "tools")],
    }
    tables = {
        dataset: normalize(feed(spark, dataset, rows), dataset)
        for dataset, rows in feeds.items()
    }
    first_load = {
        dataset: next(iter_load_snapshots(df)) for dataset, df in tables.items()
    }
    warehouse.write_fact(database, first_load)

    changes_df = warehouse.refresh_fact(database, tables)
    assert_rows(
        changes_df.select(
            "order_id", "order_item_id", "change_type", "changed_columns"
        ),
        [("o1", 1, "update", ["order_status"]), ("o1", 2, "insert", ["order_status"])],
    )
    assert warehouse.refresh_fact(database, tables).isEmpty()
    assert_rows(
        warehouse.open_fact(database).read(), warehouse.write_fact(database, tables)
    )
