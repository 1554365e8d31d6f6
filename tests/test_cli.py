"""Tests for the CLI commands, run in the shared test Spark session."""

from __future__ import annotations

import uuid

import pytest

from quayside.cli import main
from quayside.sources.tables import UnusableTableError
from tests.support import assert_rows

# Synthetic input files for the landing directory.
INPUT_FILES = {
    "users/1.csv": "user_name,customer_state\nu1,North\n",
    "orders/1.csv": (
        "order_id,user_name,order_date,delivered_date,estimated_time_delivery\n"
        "o1,u1,2024-01-01,2024-01-10 09:00:00,2024-01-10\n"
    ),
    "feedback/1.csv": "feedback_id,order_id\nf1,o1\nf2,o1\nf3,o2\n",
    "sessions/1.csv": "month,weekend\nJan,TRUE\nJan,1\n",
    "sellers/1.json": '[{"seller_id": "s1"}]',
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a command on landing files or tables and returns its output."""
    for name, text in INPUT_FILES.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True)
        path.write_text(text)

    def run_command(*args, database=None, tables="tables"):
        run_id = f"cli_{uuid.uuid4().hex}"
        storage_args = [
            "--tables",
            str(tmp_path / tables),
            "--database",
            database or run_id,
        ]
        landing_args = ["--landing", str(tmp_path / "landing")]
        source_args = [] if {"sql", "report", "--data"} & {*args} else landing_args
        main([*args, *storage_args, *source_args, "--output", str(tmp_path / run_id)])
        return spark.read.parquet(str(tmp_path / run_id))

    return run_command


def test_builds_reports_and_queries_warehouse_from_another_catalog(run):
    assert_rows(run("build-reports"), [("North", 9.0, 0.0, 100.0)])
    assert_rows(
        run("sql", "SELECT order_id FROM later.dim_orders", database="later"), [("o1",)]
    )
    assert_rows(run("report", "orders_by_hour"), [(0, 1)])
    assert run("report").filter("label = 'North'").count() == 3
    with pytest.raises(UnusableTableError):
        run("report", tables="nowhere")
    with pytest.raises(UnusableTableError):
        run("sql", "SELECT 1", database="later", tables="elsewhere")


def test_load_commands(run, dirty_dir):
    assert_rows(run("load-files", "--datasets", "users").select("stage_rows"), [(1,)])
    assert_rows(run("load-api", "--datasets", "sellers").select("inserted"), [(1,)])
    assert_rows(run("load-feedback"), [("final", 1), ("archive", 2)])
    assert_rows(run("load-sessions"), [(1, 1)])
    reload_args = "--split", "--load-time", "2999-01-01"
    reload_df = run("load-feeds", *reload_args, "--datasets", "users", "orders")
    assert_rows(reload_df.select("stage_rows", "archive_rows"), [(1, 0)] * 2)
    validation_df = run("load-feeds", "--data", dirty_dir, "--datasets", "products")
    assert_rows(validation_df.select("dataset", "repeated_keys"), [("products", 0)])


def test_list_and_query_commands_print_output(spark, sample_dir, capsys):
    main(["list"])
    assert "orders_by_month" in capsys.readouterr().out
    main(["query", "orders_by_month", "--data", sample_dir])
    assert "Dec" in capsys.readouterr().out
