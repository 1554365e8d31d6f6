"""Parquet-backed catalog tables with a write-then-publish commit protocol.

Spark's built-in append and overwrite can leave partial output when a job fails. Here each batch is
written to a new directory, which is registered with ``ADD PARTITION`` or ``SET LOCATION`` only
after the write commits. Each batch label is applied at most once, so retries are idempotent.
Opening a table registers any committed directories missing from the catalog, which also restores
the tables in a session without a persistent metastore.

Concurrent writers are not supported. Files are never deleted: cleanup of unreferenced directories
is left to the storage retention policy.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import batched, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from quayside.operators.frames import create_empty_df
from quayside.runtime import list_matching_paths, resolve_path, new_scratch_path

LOCATION_SETTING = "spark.quayside.tables"
NAME_SETTING = "spark.quayside.database"

# The Hive metastore does not support TIMESTAMP_NTZ. Such a column can only be added later if the
# table was created with Spark's native metadata format.
_FORMAT = "USING parquet OPTIONS (skipHiveMetadata 'true')"
_PARTITIONS_PER_STATEMENT = 500


class UnusableTableError(Exception):
    """Raised when a job cannot write to its target table."""


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer using the session's compression codec, or Zstandard if unset.

    The data is mostly hex IDs and hashes, which Spark's default codec, Snappy, compresses poorly.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.format("parquet").option("compression", codec)


class Batch(NamedTuple):
    number: int
    label: str
    path: str


class BatchFolder:
    """A directory of ``<number>_<label>`` batch outputs. Only committed batches are tracked."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.batches: list[Batch] = []
        for marker_path in list_matching_paths(spark, self.path, "[0-9]*_*/_SUCCESS"):
            name = marker_path.removesuffix("/_SUCCESS")
            batch_no, _, label = name.partition("_")
            self.batches.append(Batch(int(batch_no), label, f"{self.path}/{name}"))

    @property
    def labels(self) -> list[str]:
        return [batch.label for batch in self.batches]

    def after(self, label: str | None) -> list[Batch]:
        """Return the batches committed after ``label``, or all batches if it is None."""
        return self.batches[self.labels.index(label) + 1 if label else 0 :]

    def write(
        self, save_fn: Callable[[str], object], label: str | None = None
    ) -> Batch | None:
        """Write the next batch, or skip it and return None if ``label`` is already committed."""
        if label in self.labels:
            return None
        label = label or f"run-{uuid.uuid4().hex[:12]}"
        batch_no = self.batches[-1].number + 1 if self.batches else 1
        while self._holds(f"{batch_no:09d}_{label}"):
            batch_no += 1
        name = f"{batch_no:09d}_{label}"
        save_fn(f"{self.path}/{name}")
        if not self._holds(f"{name}/_SUCCESS"):
            raise UnusableTableError(
                "Tables need an output committer that marks finished jobs"
            )
        self.batches.append(Batch(batch_no, label, f"{self.path}/{name}"))
        return self.batches[-1]

    def _holds(self, name: str) -> bool:
        path, fs = resolve_path(self.spark, f"{self.path}/{name}")
        return fs.exists(path)


class Database:
    """A Spark SQL database with all tables under one directory, created if it does not exist."""

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        # Qualify the path, since the catalog resolves relative paths against its warehouse directory.
        path, fs = resolve_path(spark, location)
        self.location = fs.makeQualified(path).toString()
        self.name = (
            name or f"quayside_{hashlib.sha1(self.location.encode()).hexdigest()[:12]}"
        )
        if not spark.catalog.databaseExists(self.name):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {quote_sql_string(self.location)}"
            )
        elif spark.catalog.getDatabase(self.name).locationUri != self.location:
            raise UnusableTableError(
                f"The database {self.name} exists, but not in {self.location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create an empty database in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "tables"))

    @classmethod
    def default(cls, spark: SparkSession) -> Database:
        """Open the database at ``spark.quayside.tables``, or a scratch database if unset."""
        if location := spark.conf.get(LOCATION_SETTING, None):
            return cls(spark, location, spark.conf.get(NAME_SETTING, None))
        return cls.scratch(spark)

    def claim(self, table_name: str, source: str) -> None:
        """Register a table's source, raising if a different source is already registered.

        Batch labels track progress through one source and are not valid for any other.
        """
        marker_dir = f"{self.location}/_sources/{table_name}"
        if not (registered_sources := list_matching_paths(self.spark, marker_dir, "*")):
            marker_path, fs = resolve_path(self.spark, f"{marker_dir}/{source}")
            fs.createNewFile(marker_path)
        elif registered_sources != [source]:
            raise UnusableTableError(
                f"{self.name}.{table_name} is filled from {registered_sources[0]}, not {source}"
            )

    def replace(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored data."""
        table = SnapshotTable(self, name, df.schema)
        table.replace(df, label)
        return table.read()


class Table:
    """Base class for tables, with a catalog name, a schema and a batch directory."""

    def __init__(
        self,
        database: Database,
        name: str,
        schema: str | StructType,
        folder: BatchFolder | None = None,
    ):
        self.database = database
        self.spark = database.spark
        self.short_name = name
        self.name = f"{database.name}.{name}"
        self.location = f"{database.location}/{name}"
        self.folder = folder or BatchFolder(self.spark, self.location)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )

    @property
    def labels(self) -> list[str]:
        """The labels of all committed batches, oldest first."""
        return self.folder.labels

    @property
    def last_label(self) -> str | None:
        return next(reversed(self.labels), None)

    def _whole(self) -> DataFrame:
        return (
            self.spark.table(self.name)
            if self.labels
            else create_empty_df(self.spark, self.schema)
        )

    def _exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _create(self, definition: str, location: str) -> None:
        path, fs = resolve_path(self.spark, location)
        if not fs.mkdirs(path):
            raise UnusableTableError(f"Cannot create {location} for {self.name}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} {definition} LOCATION {quote_sql_string(location)}"
        )

    def _create_partitioned(
        self, partition_column: str, extra_column_ddl: str = "", bucket_clause: str = ""
    ) -> None:
        columns_ddl = ", ".join(filter(None, [self.schema.toDDL(), extra_column_ddl]))
        self._create(
            f"({columns_ddl}) {_FORMAT} PARTITIONED BY ({partition_column}) {bucket_clause}",
            self.location,
        )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _partitions(self) -> set[str]:
        """Return the partition values registered in the catalog."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {spec.partition("=")[2] for (spec,) in partition_rows}

    def _add_partitions(self, paths: Mapping[str, str]) -> None:
        clauses = (
            f"PARTITION ({spec}) LOCATION {quote_sql_string(path)}"
            for spec, path in paths.items()
        )
        for chunk in batched(clauses, _PARTITIONS_PER_STATEMENT):
            self._alter(f"ADD IF NOT EXISTS {' '.join(chunk)}")

    def _add_missing_columns(self) -> None:
        """Evolve the table to the target schema. New columns are null for existing rows."""
        existing_types = {
            field.name: field.dataType for field in self.spark.table(self.name).schema
        }
        mismatched_columns = [
            f.name
            for f in self.schema
            if existing_types.get(f.name, f.dataType) != f.dataType
        ]
        if mismatched_columns:
            raise UnusableTableError(
                f"{self.name} stores {', '.join(mismatched_columns)} with another type"
            )
        missing_columns = StructType(
            [field for field in self.schema if field.name not in existing_types]
        )
        if missing_columns.fields:
            self._alter(f"ADD COLUMNS ({missing_columns.toDDL()})")

    def _shaped(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema.names).to(self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return table_writer(self._shaped(df))

    def _save(self, df: DataFrame, path: str) -> None:
        self._writer(df).save(path)


class AppendTable(Table):
    """An append-only table with one partition per batch.

    A missing table is created on open, using the definition of ``like`` if given. For an existing
    table, missing columns are added and a column type mismatch raises ``UnusableTableError``.
    """

    _layout = ""

    def __init__(
        self,
        database: Database,
        name: str,
        schema: str | StructType,
        like: AppendTable | None = None,
        folder: BatchFolder | None = None,
        subfolder: str = "",
    ):
        super().__init__(database, name, schema, folder)
        self._subfolder = subfolder
        existing_partitions: set[str] = set()
        if self._exists():
            self._add_missing_columns()
            existing_partitions = self._partitions()
        elif like:
            self._create(f"LIKE {like.name}", self.location)
        else:
            self._create_partitioned("batch_no", "batch_no int", self._layout)
        self.attach(
            *(
                batch
                for batch in self.folder.batches
                if str(batch.number) not in existing_partitions
            )
        )

    def attach(self, *batches: Batch) -> None:
        paths = {
            f"batch_no = {batch_no}": path + self._subfolder
            for batch_no, _, path in batches
        }
        self._add_partitions(paths)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` atomically, unless ``label`` is already committed."""
        if batch := self.folder.write(partial(self._save, df), label):
            self.attach(batch)

    def read(self, label: str | None = None) -> DataFrame:
        """Read a snapshot of the table, or one batch. Later appends do not change the result."""
        return self._read(
            [batch for batch in self.folder.batches if label in (None, batch.label)]
        )

    def read_before(self, label: str) -> DataFrame:
        """Read the rows committed before batch ``label``."""
        return self._read(
            list(takewhile(lambda batch: batch.label != label, self.folder.batches))
        )

    def read_after(self, label: str | None) -> DataFrame:
        """Read the rows committed after batch ``label``, or all rows if it is None."""
        return self._read(self.folder.after(label))

    def _read(self, batches: Sequence[Batch]) -> DataFrame:
        return self._numbered(batches).drop("batch_no")

    def _numbered(self, batches: Sequence[Batch]) -> DataFrame:
        numbers = [batch.number for batch in batches]
        predicate = (
            f"batch_no >= {numbers[0]} AND batch_no <= {numbers[-1]}"
            if numbers
            else "false"
        )
        return self.spark.table(self.name).filter(predicate)


class LayeredTables:
    """Append-only ``<name>_<layer>`` tables that share a schema and commit batches atomically.

    A single write, partitioned by the ``layer`` column, populates all of them.
    """

    def __init__(
        self, database: Database, name: str, schema: str, layers: Sequence[str]
    ):
        self.database = database
        self.short_name = name
        self.folder = BatchFolder(
            database.spark, f"{database.location}/{name}_{layers[0]}"
        )
        self.schema = StructType.fromDDL(schema)
        self.tables: dict[str, AppendTable] = {}
        self._companions: dict[str, AppendTable] = {}
        for layer in layers:
            self.tables[layer] = self._open(
                layer, self.schema, self.tables.get(layers[0])
            )

    def _open(
        self, layer: str, schema: str | StructType, like: AppendTable | None
    ) -> AppendTable:
        name = f"{self.short_name}_{layer}"
        return AppendTable(
            self.database, name, schema, like, self.folder, f"/layer={layer}"
        )

    def companion(self, layer: str, schema: str) -> AppendTable:
        """Open a table with its own schema, populated from the ``layer`` rows of the same writes."""
        self._companions[layer] = self._open(layer, schema, None)
        return self._companions[layer]

    def __getitem__(self, layer: str) -> AppendTable:
        return (self.tables | self._companions)[layer]

    @property
    def labels(self) -> list[str]:
        return self.folder.labels

    @property
    def last_label(self) -> str | None:
        return next(reversed(self.labels), None)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append each row to the table for its ``layer``, unless ``label`` is already committed."""
        tables = (self.tables | self._companions).values()
        fields = {field.name: field for table in tables for field in table.schema}
        merged_schema = StructType([*fields.values()]).add("layer", "string")
        writer = table_writer(
            df.selectExpr(*merged_schema.names).to(merged_schema)
        ).partitionBy("layer")
        if batch := self.folder.write(writer.save, label):
            for table in tables:
                table.attach(batch)

    def read(self, *layers: str, label: str | None = None) -> DataFrame:
        """Read ``layers`` (default: all), optionally for one batch, with ``layer`` as first column."""
        return self._stacked(layers, lambda table: table.read(label))

    def read_after(self, label: str | None) -> DataFrame:
        """Read every layer's rows committed after batch ``label``, or all rows if it is None."""
        return self._stacked((), lambda table: table.read_after(label))

    def _stacked(
        self, layers: Sequence[str], read_fn: Callable[[AppendTable], DataFrame]
    ) -> DataFrame:
        layer_dfs = (
            read_fn(self[layer]).selectExpr(f"'{layer}' AS layer", "*")
            for layer in layers or self.tables
        )
        return reduce(DataFrame.unionByName, layer_dfs)


class SnapshotTable(Table):
    """A table overwritten in full. The old snapshot stays readable until the new one is published."""

    def __init__(self, database: Database, name: str, schema: str | StructType):
        super().__init__(database, name, schema)
        if self.folder.batches:
            self._switch_to(self.folder.batches[-1])

    def _switch_to(self, batch: Batch) -> None:
        if self._exists():
            self._add_missing_columns()
            self._alter(f"SET LOCATION {quote_sql_string(batch.path)}")
        else:
            self._create(f"({self.schema.toDDL()}) {_FORMAT}", batch.path)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table unless ``label`` is already committed. ``df`` may read from it."""
        if batch := self.folder.write(partial(self._save, df), label):
            self._switch_to(batch)

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first ``replace``."""
        return self._whole()
