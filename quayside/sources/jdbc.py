"""Read and write keyed tables in a relational database through Spark's JDBC data source."""

from __future__ import annotations

import logging
import sys
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.functions.keys import concat_key
from quayside.operators.joins import exclude_existing_keys
from quayside.runtime import materialize

logger = logging.getLogger(__name__)

URL_SETTING = "spark.quayside.jdbc.url"

# Column types by dialect. String keys must compare exactly; other strings can have any length.
_COLUMN_TYPES = {
    "derby": {"key": "VARCHAR(32672)", "string": "CLOB", "timestamp_ntz": "TIMESTAMP"},
    "mysql": {
        "key": "VARCHAR(512) COLLATE utf8mb4_bin",
        "string": "LONGTEXT",
        "timestamp_ntz": "DATETIME(6)",
    },
    "postgresql": {"key": "TEXT", "string": "TEXT", "timestamp_ntz": "TIMESTAMP"},
}
_NUMBER_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE PRECISION"}

# A Derby index entry must fit in half a page, regardless of the declared column length.
_DERBY_KEY_BYTES = 16_000
_WRITE_ATTEMPTS = 3

# Concurrent catalog changes (DDL) can deadlock the database.
_catalog_lock = threading.Lock()


class TextTooLongError(ValueError):
    """Raised when a string exceeds a column or key length limit."""


class StoredColumn(NamedTuple):
    name: str
    definition: str
    text_length: int | None


@dataclass(frozen=True)
class JdbcDatabase:
    """A Derby, MySQL or PostgreSQL client with configurable parallelism and batch size."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 5000

    @classmethod
    def from_settings(cls, spark: SparkSession, **options) -> JdbcDatabase:
        """Create a client for ``spark.quayside.jdbc.url``, or for a new in-memory database if unset.

        The fallback uses Spark's embedded Derby. It is visible only to this process, so the
        executors must run in the same process as the driver.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url is None:
            if spark.sparkContext.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {URL_SETTING} to a database that all executors can reach"
                )
            # Prevent Derby from writing a log file to the working directory.
            null_stream_method = "java.io.OutputStream.nullOutputStream"
            spark._jvm.System.setProperty(
                "derby.stream.error.method", null_stream_method
            )
            url = f"jdbc:derby:memory:quayside_{uuid.uuid4().hex};create=true"
        return cls(spark, url, **options)

    @property
    def _dialect(self) -> str:
        return self.url.split(":")[1]

    def _quoted(self, name: str) -> str:
        return f"`{name}`" if self._dialect == "mysql" else f'"{name}"'

    @contextmanager
    def _connection(self) -> Iterator:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            yield connection
        finally:
            connection.close()

    def check_connection(self, timeout_seconds: int = 5) -> None:
        """Raise ``ConnectionError`` if the database is unreachable or unresponsive."""
        try:
            with self._connection() as connection:
                is_valid = connection.isValid(timeout_seconds)
        except Py4JJavaError as error:
            raise ConnectionError(
                f"Cannot connect to the {self._dialect} database"
            ) from error
        if not is_valid:
            raise ConnectionError(f"The {self._dialect} database does not answer")

    def check_time_zone(self) -> None:
        """Require a UTC JVM, since JDBC converts timestamps via its time zone and could shift them."""
        rules = self.spark._jvm.java.time.ZoneId.systemDefault().getRules()
        if not rules.equals(self.spark._jvm.java.time.ZoneOffset.UTC.getRules()):
            raise RuntimeError("Start Spark and its executors with -Duser.timezone=UTC")

    def columns(self, table: str) -> list[StoredColumn]:
        """Return the table's columns in order, or an empty list if it does not exist."""
        with _catalog_lock, self._connection() as connection:
            metadata = connection.getMetaData()
            escaped_table = table.replace("_", f"{metadata.getSearchStringEscape()}_")
            result_set = metadata.getColumns(
                connection.getCatalog(), connection.getSchema(), escaped_table, None
            )
            columns = []
            while result_set.next():
                dtype, size = result_set.getString(
                    "TYPE_NAME"
                ).upper(), result_set.getInt("COLUMN_SIZE")
                is_text = any(
                    text_type in dtype for text_type in ("CHAR", "TEXT", "CLOB")
                )
                definition = (
                    f"{dtype}({size})"
                    if dtype in ("CHAR", "VARCHAR", "CLOB")
                    else dtype
                )
                name = result_set.getString("COLUMN_NAME")
                columns.append(
                    StoredColumn(name, definition, size if is_text else None)
                )
            return columns

    def create_table(
        self, table: str, schema: StructType, key_columns: Sequence[str]
    ) -> bool:
        """Create a table with the given primary key unless it exists. Return True if created."""
        type_mapping = _COLUMN_TYPES[self._dialect] | _NUMBER_TYPES
        definitions = {}
        for column in schema:
            dtype = column.dataType.simpleString()
            dtype = "key" if dtype == "string" and column.name in key_columns else dtype
            definitions[column.name] = type_mapping[dtype]
        return self._create(table, self._column_list(definitions, key_columns))

    def create_like(
        self, table: str, source_table: str, key_columns: Sequence[str]
    ) -> bool:
        """Create a table with ``source_table``'s schema unless it exists. Return True if created."""
        if not (columns := self.columns(source_table)):
            raise LookupError(f"The database has no table {source_table}")
        ddl_by_dialect = {
            "mysql": f"LIKE {self._quoted(source_table)}",
            "postgresql": f"(LIKE {self._quoted(source_table)} INCLUDING ALL)",
            "derby": self._column_list(
                {column.name: column.definition for column in columns}, key_columns
            ),
        }
        return self._create(table, ddl_by_dialect[self._dialect])

    def read(self, table: str, key_columns: Sequence[str]) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on the first key column."""
        column = self._quoted(self._stored_name(table, key_columns[0]))
        quoted_table = self._quoted(table)
        offset_template = {"mysql": "LIMIT {}, 1"}.get(
            self._dialect, "OFFSET {} ROWS FETCH NEXT ROW ONLY"
        )
        with self._connection() as connection:

            def fetch_scalar(query: str) -> object:
                result_set = connection.createStatement().executeQuery(query)
                return result_set.getObject(1) if result_set.next() else None

            count = fetch_scalar(f"SELECT count(*) FROM {quoted_table}")
            stride = max(-(-count // self.connections), self.batch_size)
            key_query = f"SELECT {column} FROM {quoted_table} ORDER BY {column}"
            boundaries = [
                fetch_scalar(f"{key_query} {offset_template.format(offset)}")
                for offset in range(stride, count, stride)
            ]
        boundaries = [
            self._literal(boundary) for boundary in boundaries if boundary is not None
        ]
        lower_bounds = [
            "1 = 1",
            *(f"{column} >= {boundary}" for boundary in boundaries),
        ]
        upper_bounds = [*(f"{column} < {boundary}" for boundary in boundaries), "1 = 1"]
        predicates = [
            " AND ".join(bounds)
            for bounds in zip(lower_bounds, upper_bounds, strict=True)
        ]
        reader = self.spark.read.option("preferTimestampNTZ", "true")
        return reader.jdbc(
            self.url,
            quoted_table,
            predicates=predicates,
            properties=dict(self.properties),
        )

    def check_lengths(
        self, table: str, df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Raise ``TextTooLongError`` if any value exceeds a column or key length limit."""
        is_derby, limits = self._dialect == "derby", {}
        # Derby counts a non-BMP character as two characters and stores it in six bytes.
        length_template = (
            "octet_length(encode({0}, 'UTF-16BE')) DIV 2" if is_derby else "length({0})"
        )
        for name, column in self._shared_columns(table, df).items():
            if column.text_length:
                limits[name] = (
                    length_template.format(f"string({name})"),
                    column.text_length,
                )
        if is_derby:
            key_expr = concat_key(key_columns)
            size = f"octet_length({key_expr}) + 2 * ({length_template.format(key_expr)} - length({key_expr}))"
            limits["the key, in bytes,"] = size, _DERBY_KEY_BYTES
        max_exprs = (f"max({size})" for size, _ in limits.values())
        _, *max_lengths = df.selectExpr("count(*)", *max_exprs).first()
        for (name, (_, limit)), size in zip(limits.items(), max_lengths, strict=True):
            if size and size > limit:
                raise TextTooLongError(
                    f"In {table}, {name} may be {limit} long, but a row needs {size}"
                )

    def insert_missing(
        self, table: str, df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Batch-insert the rows whose key is not yet in the table. Keys must be unique in ``df``.

        The table is created if needed. String lengths are validated before any row is written.
        """
        is_empty = self.create_table(table, df.schema, key_columns)
        self.check_lengths(table, df, key_columns)
        self._fill(table, df, key_columns, is_empty)

    def insert_together(
        self, dfs_by_table: Mapping[str, DataFrame], key_columns: Sequence[str]
    ) -> None:
        """Atomically insert rows with new keys into multiple existing tables.

        Tasks load temporary tables in parallel, then one transaction copies them to the targets.
        """
        for table, df in dfs_by_table.items():
            self.check_lengths(table, df, key_columns)
        temp_tables = {table: f"work_{uuid.uuid4().hex}" for table in dfs_by_table}
        try:
            copy_statements = []
            for table, df in dfs_by_table.items():
                columns = self._shared_columns(table, df)
                self.insert_missing(
                    temp_tables[table], df.select(*columns), key_columns
                )
                copy_statements.append(
                    self._copy_statement(temp_tables[table], table, columns)
                )
            self._execute(*copy_statements)
        finally:
            for name in filter(self.columns, temp_tables.values()):
                with _catalog_lock:
                    self._execute(f"DROP TABLE {self._quoted(name)}")

    def _shared_columns(self, table: str, df: DataFrame) -> dict[str, StoredColumn]:
        """Return the table columns that are also in ``df``, keyed by DataFrame column name."""
        table_columns = {column.name.lower(): column for column in self.columns(table)}
        return {
            name: column for name, column in table_columns.items() if name in df.columns
        }

    def _copy_statement(
        self, source: str, target: str, columns: Mapping[str, StoredColumn]
    ) -> str:
        # Only Derby needs an explicit cast, as it does not convert types on assignment.
        value_template = "CAST({} AS {})" if self._dialect == "derby" else "{}"
        column_list = ", ".join(
            self._quoted(column.name) for column in columns.values()
        )
        select_list = ", ".join(
            value_template.format(self._quoted(name), column.definition)
            for name, column in columns.items()
        )
        source = self._quoted(source)
        target = self._quoted(target)
        return (
            f"INSERT INTO {target} ({column_list}) SELECT {select_list} FROM {source}"
        )

    def _cast(self, column: str, dtype: str) -> str:
        """Build a SQL expression that casts a column to ``dtype``.

        Only PostgreSQL supports infinity, so other dialects clamp it to the finite double range.
        """
        if dtype == "double" and self._dialect != "postgresql":
            clamped_expr = f"sign({column}) * {sys.float_info.max!r}D"
            return f"IF(abs({column}) = double('inf'), {clamped_expr}, {column}) AS {column}"
        return f"CAST({column} AS {dtype}) AS {column}"

    def _literal(self, value: object) -> str:
        if not isinstance(value, str):
            return str(value)
        escaped = value.replace("\\", "\\\\") if self._dialect == "mysql" else value
        return "'" + escaped.replace("'", "''") + "'"

    def _stored_name(self, table: str, column_name: str) -> str:
        return {column.name.lower(): column.name for column in self.columns(table)}[
            column_name
        ]

    def _column_list(
        self, definitions: Mapping[str, str], key_columns: Sequence[str]
    ) -> str:
        quoted_names = {name.lower(): self._quoted(name) for name in definitions}
        columns = ", ".join(
            f"{self._quoted(name)} {dtype}" for name, dtype in definitions.items()
        )
        return f"({columns}, PRIMARY KEY ({', '.join(map(quoted_names.get, key_columns))}))"

    def _create(self, table: str, definition: str) -> bool:
        if is_missing := not self.columns(table):
            with _catalog_lock:
                self._execute(f"CREATE TABLE {self._quoted(table)} {definition}")
        return is_missing

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _fill(
        self, table: str, df: DataFrame, key_columns: Sequence[str], is_empty: bool
    ) -> None:
        """Insert the missing rows with retries, using one transaction per partition.

        If a task is rerun after committing, the write fails with a primary key violation and the
        next attempt inserts only the rows that are still missing.
        """
        for attempt in range(1, _WRITE_ATTEMPTS + 1):
            try:
                self._insert(
                    table,
                    df if is_empty else self._missing(table, df, key_columns),
                    key_columns,
                )
                return
            except (Py4JJavaError, PySparkException):
                if attempt == _WRITE_ATTEMPTS:
                    raise
                logger.warning(
                    "Writing %s failed; sending the missing rows again", table
                )
                is_empty = False

    def _missing(
        self, table: str, df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        # Materialize the keys first so that no task reads the table while others write to it.
        existing_keys = materialize(
            self.read(table, key_columns).select(*key_columns), "stored-keys"
        )
        return exclude_existing_keys(df, existing_keys, key_columns)

    def _insert(self, table: str, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append ``df``, selecting the shared columns in the table's column order and types."""
        options = dict(
            self.properties, batchsize=str(self.batch_size), preferTimestampNTZ="true"
        )
        with _catalog_lock:
            target_dtypes = self.spark.read.jdbc(
                self.url, self._quoted(table), properties=options
            ).dtypes
        aligned_df = df.repartition(self.connections, *key_columns).selectExpr(
            *(
                self._cast(name, dtype)
                for name, dtype in target_dtypes
                if name.lower() in df.columns
            )
        )
        aligned_df.write.jdbc(
            self.url, self._quoted(table), mode="append", properties=options
        )
