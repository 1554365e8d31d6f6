"""Ingest landing zone files exactly once and read them with the schemas of the raw tables.

The landing zone has one subdirectory per dataset, as in ``orders/2024-07-01.csv``. Files are
immutable and stay in place. Files still being written must have a ``_`` or ``.`` name prefix.

A file is new if its name is not in the ``landed_files`` table; file timestamps are ignored. Each
call registers its new files as one load and assigns them permanent sequence numbers: integer names
first, in numeric order, then other names in lexicographic order. Jobs open only the files of loads
they have not yet processed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import UTC, datetime, timedelta
from itertools import batched

from pyspark.sql import DataFrame, DataFrameReader

from quayside.datasets import ARRIVAL_ORDER_COLUMNS, Dataset
from quayside.functions.keys import string_array_literal, time_literal
from quayside.operators.frames import aggregate, create_empty_df
from quayside.operators.joins import join_dimension
from quayside.operators.sequences import add_sequence_number
from quayside.operators.sizing import parallelism
from quayside.runtime import (
    default_settings,
    escape_glob,
    list_matching_paths,
    materialize,
    map_concurrently,
    temporary_results,
)
from quayside.sources.tables import AppendTable, Database

_FILES_SCHEMA = (
    "file_no bigint, dataset string, file_name string, load_ts timestamp_ntz"
)
_DECODE_NAME_TEMPLATE = "url_decode(replace({}, '+', '%2B')) AS file_name"
_INPUT_FILE_NAME_SQL = _DECODE_NAME_TEMPLATE.format("_metadata.file_name")
_NAMES_PER_ROW = 1000
_OPEN_COST_BYTES = 32 * 2**10


class Landing:
    """A landing directory whose ingested files are tracked in a database."""

    def __init__(self, database: Database, folder: str):
        self.database = database
        self.spark = database.spark
        self.folder = folder.rstrip("/")
        self._received = AppendTable(database, "landed_files", _FILES_SCHEMA)

    def many_files(self) -> AbstractContextManager[None]:
        """Temporarily pack many small files into each task, respecting existing session settings.

        By default, Spark starts one listing task per input path and assumes a 4 MB open cost per
        file.
        """
        num_tasks = parallelism(self.spark)
        small_file_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
            "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
        }
        return default_settings(self.spark, small_file_settings)

    def receive(
        self,
        datasets: Iterable[Dataset],
        extension: str,
        load_ts: datetime | None = None,
    ) -> DataFrame:
        """Register the datasets' new files as one load and return all their registered files.

        ``load_ts`` defaults to the current UTC time. If it is not later than the last load of these
        datasets, it is advanced to one microsecond after that load.
        """
        dataset_names = [dataset.name for dataset in datasets]
        file_filter = f"array_contains({string_array_literal(dataset_names)}, dataset) AND file_name LIKE '%.{extension}'"
        registered_files = self._received.read()
        new_files = self._listed(dataset_names, extension).join(
            registered_files, ["dataset", "file_name"], "left_anti"
        )
        numeric_name_expr = (
            rf"try_cast(regexp_extract(file_name, r'^(-?\d+)\.{extension}$') AS bigint)"
        )
        with temporary_results(self.spark):
            new_files = materialize(new_files, "new-files")
            if not new_files.isEmpty():
                last_file_no, last_ts = registered_files.selectExpr(
                    "coalesce(max(file_no), 0)",
                    f"max(load_ts) FILTER (WHERE {file_filter})",
                ).first()
                load_ts = load_ts or datetime.now(UTC).replace(tzinfo=None)
                load_ts = (
                    max(load_ts, last_ts + timedelta(microseconds=1))
                    if last_ts
                    else load_ts
                )
                new_files = new_files.selectExpr(
                    "*",
                    f"{time_literal(load_ts)} AS load_ts",
                    f"struct({numeric_name_expr} IS NULL, {numeric_name_expr}) AS by_number",
                )
                sort_columns = ["dataset", "by_number", "file_name"]
                self._received.append(
                    add_sequence_number(
                        new_files, sort_columns, "file_no", after=last_file_no
                    )
                )
        return self._received.read().filter(file_filter)

    def uploads(self, files: DataFrame, dataset: Dataset) -> DataFrame:
        """Read a dataset's registered ``files`` with the ``csv_uploads`` schema.

        Headers may differ between files, but each file must fit in a task's memory. For larger
        files, see ``export_records``.
        """
        return self._texts(files, dataset).selectExpr(
            "file_no AS upload_id", "load_ts", "dataset", "text AS content"
        )

    def responses(self, files: DataFrame, dataset: Dataset) -> DataFrame:
        """Read a dataset's registered ``files`` with the ``api_responses`` schema and status 200."""
        return self._texts(files, dataset).selectExpr(
            "file_no AS response_id",
            "load_ts",
            "dataset AS endpoint",
            "200 AS http_status",
            "text AS body",
        )

    def export_records(
        self, files: DataFrame, dataset: Dataset, quoted_line_breaks: bool = True
    ) -> DataFrame:
        """Read raw string records from a dataset's registered CSV ``files`` of any size.

        This uses Spark's CSV reader, so all files must have the same header and empty cells become
        null. With ``quoted_line_breaks`` disabled, even a single file can be split across tasks.
        """
        paths = self._paths(files, dataset)
        reader = self.spark.read.format("csv").options(header=True, escape='"')
        reader = reader.schema(self._load(reader, paths).schema)
        raw_df = self._load(
            reader.options(enforceSchema=False, multiLine=quoted_line_breaks), paths
        )
        column_refs = {name.strip(): f"`{name}`" for name in raw_df.columns}
        records = raw_df.selectExpr(
            *(
                f"{column_refs.get(column, 'string(NULL)')} AS {column}"
                for column in dataset.columns
            ),
            _INPUT_FILE_NAME_SQL,
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS origin",
        )
        numbered_df = add_sequence_number(records, ["file_name", "origin"], "line_no")
        file_offsets = aggregate(numbered_df, ["file_name"], "min(line_no) AS first_no")
        file_offsets = file_offsets.join(_filter_files(files, dataset), "file_name")
        return (
            join_dimension(
                numbered_df, file_offsets, ["file_name"], fact_key=["line_no"]
            )
            .selectExpr(
                "*", "file_no AS row_id", "int(line_no - first_no + 1) AS record_no"
            )
            .select(*ARRIVAL_ORDER_COLUMNS, *dataset.columns)
        )

    def _listed(self, dataset_names: list[str], extension: str) -> DataFrame:
        def list_files(dataset_name: str) -> list[tuple[str]]:
            dataset_dir = escape_glob(f"{self.folder}/{dataset_name}")
            # A scan skips empty files, but its file index includes them.
            scan = self.spark.read.load(
                dataset_dir, "binaryFile", pathGlobFilter=f"*.{extension}"
            )
            # Join the URIs in the JVM to avoid per-file Py4J calls. URIs never contain spaces.
            string_utils = getattr(
                self.spark._jvm, "org.apache.hadoop.util.StringUtils"
            )
            uris = string_utils.join(" ", scan._jdf.inputFiles()).split(" ")
            paths = ("/".join(uri.rsplit("/", 2)[1:]) for uri in uris if uri)
            return [(" ".join(batch),) for batch in batched(paths, _NAMES_PER_ROW)]

        existing_dirs = sorted(
            {*dataset_names} & {*list_matching_paths(self.spark, self.folder, "*")}
        )
        path_batches = [
            row
            for rows in map_concurrently(self.spark, list_files, existing_dirs).values()
            for row in rows
        ]
        return (
            self.spark.createDataFrame(path_batches, "paths string")
            .selectExpr("explode(split(paths, ' ')) AS path")
            .selectExpr(
                "substring_index(path, '/', 1) AS dataset",
                _DECODE_NAME_TEMPLATE.format("substring_index(path, '/', -1)"),
            )
        )

    def _load(self, reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
        """Load ``paths`` like ``reader.load(paths)``, but without a Py4J call per path."""
        if not paths:
            return reader.load([])
        separator = getattr(self.spark._jvm, "java.util.regex.Pattern").compile(r"\x00")
        return DataFrame(
            reader._jreader.load(separator.split("\0".join(paths))), self.spark
        )

    def _paths(self, files: DataFrame, dataset: Dataset) -> list[str]:
        file_names = _filter_files(files, dataset).select("file_name").collect()
        return [
            escape_glob(f"{self.folder}/{dataset.name}/{name}")
            for (name,) in file_names
        ]

    def _texts(self, files: DataFrame, dataset: Dataset) -> DataFrame:
        if not (paths := self._paths(files, dataset)):
            return create_empty_df(self.spark, f"{_FILES_SCHEMA}, text string")
        files = _filter_files(files, dataset)
        contents = self._load(self.spark.read.format("binaryFile"), paths).selectExpr(
            _INPUT_FILE_NAME_SQL, "make_valid_utf8(CAST(content AS STRING)) AS text"
        )
        empty_files = files.join(contents, "file_name", "left_anti").selectExpr(
            "*", "'' AS text"
        )
        return join_dimension(
            contents, files, ["file_name"], fact_key=None
        ).unionByName(empty_files)


def _filter_files(files: DataFrame, dataset: Dataset) -> DataFrame:
    return files.filter(f"dataset = '{dataset.name}'")
