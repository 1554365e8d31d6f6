"""Run the marketplace loads and queries from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import API_ENDPOINTS, DATASETS, KEYED_DATASETS, Dataset
from quayside.plans import (
    api_loads,
    end_to_end,
    feedback,
    landed,
    sessions,
    staging,
    stored_reports,
    validation,
    warehouse,
)
from quayside.queries import named_queries
from quayside.runtime import create_local_session
from quayside.sources.feeds import read_feed, read_responses, read_uploads
from quayside.sources.landing import Landing
from quayside.sources.tables import (
    LOCATION_SETTING,
    NAME_SETTING,
    Database,
    LayeredTables,
)

type Options = argparse.Namespace


def _get_database(spark: SparkSession, options: Options) -> Database:
    return Database(spark, options.tables, options.database)


def _get_landing_zone(spark: SparkSession, options: Options) -> Landing:
    return Landing(_get_database(spark, options), options.landing)


def _stage_files(
    spark: SparkSession, options: Options, datasets: Sequence[Dataset]
) -> Mapping[Dataset, LayeredTables]:
    if options.landing:
        return landed.stage_landed_files(
            _get_landing_zone(spark, options), datasets, options.load_time
        )
    uploads = read_uploads(spark, options.data)
    return staging.stage_uploads(_get_database(spark, options), uploads, datasets)


def _selected_datasets(options: Options) -> list[Dataset]:
    return [DATASETS[name] for name in options.datasets]


def _run_quality_checks(
    database: Database, loaded: Mapping[Dataset, LayeredTables], options: Options
) -> DataFrame:
    summary, *details = validation.validate(database, loaded)
    if options.verbose:
        for detail in details:
            detail.show(len(loaded) * validation.PREVIEW_ROWS, truncate=100)
    return summary


def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made query. With --tables, a load or stream goes on where it last stopped."""
    if options.tables:
        spark.conf.set(LOCATION_SETTING, options.tables)
        spark.conf.set(NAME_SETTING, options.database)
    return named_queries()[options.name](spark, options.data)


def load_files(spark: SparkSession, options: Options) -> DataFrame:
    """Stage new CSV files of the keyed datasets, and check the stored tables."""
    loaded = _stage_files(spark, options, _selected_datasets(options))
    return _run_quality_checks(_get_database(spark, options), loaded, options)


def load_feeds(spark: SparkSession, options: Options) -> DataFrame:
    """Stage new loads of the keyed feeds or of large CSV exports, and check the stored tables."""
    database = _get_database(spark, options)
    datasets = _selected_datasets(options)
    if options.landing:
        landing = _get_landing_zone(spark, options)
        read = partial(landing.export_records, quoted_line_breaks=not options.split)
        loaded = landed.stage_landed_files(landing, datasets, options.load_time, read)
    else:
        feeds = {
            dataset: read_feed(spark, options.data, dataset) for dataset in datasets
        }
        loaded = staging.stage_feeds(database, feeds)
    return _run_quality_checks(database, loaded, options)


def load_api(spark: SparkSession, options: Options) -> DataFrame:
    """Load new API responses, and report on every run."""
    if options.landing:
        landing = _get_landing_zone(spark, options)
        return landed.load_landed_responses(
            landing, _selected_datasets(options), options.load_time
        )
    responses = read_responses(spark, options.data)
    return api_loads.load_endpoints(
        _get_database(spark, options), responses, _selected_datasets(options)
    )


def load_feedback(spark: SparkSession, options: Options) -> DataFrame:
    """Load new feedback files, promoting unique forms and archiving repeated ones."""
    if options.landing:
        promoted = landed.load_landed_feedback(
            _get_landing_zone(spark, options), options.load_time
        )
    else:
        uploads = read_uploads(spark, options.data)
        promoted = feedback.load_feedback_files(_get_database(spark, options), uploads)
    return promoted.read().groupBy("layer").count()


def load_sessions(spark: SparkSession, options: Options) -> DataFrame:
    """Take new session files through the stage into the session dimension."""
    database = _get_database(spark, options)
    if options.landing:
        stage = landed.stage_landed_sessions(
            _get_landing_zone(spark, options), options.load_time
        )
    else:
        stage = sessions.stage_session_uploads(
            database, read_uploads(spark, options.data)
        )
    dimension = sessions.load_session_dimension(database, stage).read()
    return dimension.selectExpr("count(*) AS sessions", "max(dim_id) AS largest_id")


def build_reports(spark: SparkSession, options: Options) -> DataFrame:
    """Run everything from new CSV files to the warehouse and the seven reports."""
    loaded = _stage_files(spark, options, KEYED_DATASETS)
    return end_to_end.run_stages_to_reports(_get_database(spark, options), loaded)[
        "delivery_by_state"
    ]


def report(spark: SparkSession, options: Options) -> DataFrame:
    """Run one report, or list the figures of all seven, on the warehouse as it is stored."""
    if options.name:
        return stored_reports.run_reports(
            _get_database(spark, options), [options.name]
        )[options.name]
    return stored_reports.get_report_metrics(_get_database(spark, options))


def sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run a SQL statement on the stored dimensions and fact, such as dwh.dim_orders."""
    warehouse.open_warehouse(_get_database(spark, options))
    return spark.sql(options.statement)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    def command(run: Callable) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        sub.add_argument(
            "--tables", required=run is not query, help="folder of the stored tables"
        )
        sub.add_argument(
            "--database", default="dwh", help="their database in the catalog"
        )
        sub.add_argument(
            "--output", help="write the result to this new folder as Parquet"
        )
        sub.add_argument(
            "--cores", type=int, help="run on this machine with so many cores"
        )
        sub.add_argument(
            "--verbose", action="store_true", help="show previews and counts"
        )
        return sub

    def loader(
        run: Callable, datasets: Iterable[Dataset] = ()
    ) -> argparse.ArgumentParser:
        sub = command(run)
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument("--data", help="folder with the received tables")
        source.add_argument(
            "--landing", help="folder with one subfolder of files per dataset"
        )
        sub.add_argument(
            "--load-time",
            type=datetime.fromisoformat,
            help="of the new landed files (UTC; now)",
        )
        if names := [dataset.name for dataset in datasets]:
            sub.add_argument("--datasets", nargs="+", choices=names, default=names)
        return sub

    loader(load_files, KEYED_DATASETS)
    loader(load_feeds, KEYED_DATASETS).add_argument(
        "--split",
        action="store_true",
        help="read a file in parts; no cell may hold a line break",
    )
    loader(load_api, API_ENDPOINTS)
    for run in (load_feedback, load_sessions, build_reports):
        loader(run)
    command(report).add_argument("name", nargs="?", choices=stored_reports.REPORTS)
    command(sql).add_argument("statement")
    named = command(query)
    named.add_argument("name", choices=named_queries(), metavar="NAME")
    named.add_argument("--data", required=True, help="folder with the received tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(arguments)
    if options.run is None:
        for name, function in named_queries().items():
            print(f"{name:28} {inspect.getdoc(function).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    if options.cores:
        scratch = options.tables and f"{options.tables}/_scratch"
        spark = create_local_session(options.cores, shared_folder=scratch)
    else:
        spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    result = options.run(spark, options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)
