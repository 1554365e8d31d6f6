"""Bucketed and partitioned tables that avoid full shuffles and rewrites on incremental loads."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from quayside.functions.keys import string_array_literal
from quayside.operators.frames import union_all
from quayside.operators.sizing import fits_broadcast, has_small_inputs
from quayside.runtime import list_matching_paths
from quayside.sources.tables import (
    AppendTable,
    BatchFolder,
    Database,
    LayeredTables,
    Table,
    quote_sql_string,
    table_writer,
)

BUCKETS_SETTING = "spark.quayside.buckets"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class BucketedTable(AppendTable):
    """An append-only table ``<name>_buckets``, bucketed by ``key`` so joins do not shuffle it.

    The bucket count is fixed by the first batch: ``spark.quayside.buckets`` if set, otherwise the
    number of shuffle partitions. Choose it based on the table's expected final size.
    """

    def __init__(self, database: Database, name: str, schema: str, key: Sequence[str]):
        spark, name = database.spark, f"{name}_buckets"
        existing_dirs = list_matching_paths(
            spark, f"{database.location}/{name}", "of_*"
        )
        default_buckets = spark.conf.get(
            BUCKETS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.key = list(key)
        self.buckets = int(
            existing_dirs[0].removeprefix("of_") if existing_dirs else default_buckets
        )
        self._layout = f"CLUSTERED BY ({', '.join(key)}) INTO {self.buckets} BUCKETS"
        folder = BatchFolder(spark, f"{database.location}/{name}/of_{self.buckets}")
        super().__init__(database, name, schema, folder=folder)

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return stored rows matching the batch's keys, with ``batch_no``, without shuffling them."""
        keys_df = batch_df.select(*self.key).distinct()
        join_hint = "broadcast" if fits_broadcast(keys_df) else "shuffle_hash"
        return self._numbered(self.folder.batches).join(
            keys_df.hint(join_hint), self.key, "left_semi"
        )

    def _save(self, df: DataFrame, path: str) -> None:
        # Bucketed writes require a table. Use an external one, whose files remain after DROP TABLE.
        temp_table = f"{self.name}_{uuid.uuid4().hex}"
        writer = self._writer(df.repartition(self.buckets, *self.key))
        writer.bucketBy(self.buckets, *self.key).saveAsTable(temp_table, path=path)
        self.spark.sql(f"DROP TABLE {temp_table}")


class KeyIndex:
    """A bucketed copy of a table's key columns, used to check which incoming keys already exist.

    ``row_filter`` selects the rows to index. The index is created once the keys are too large to
    broadcast. It backfills missing batches, so a failure between table and index writes is safe.
    """

    def __init__(
        self,
        table: AppendTable | LayeredTables,
        name: str,
        key: Sequence[str],
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._table = table
        self._name = name
        self._key = list(key)
        self._entries = row_filter

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored keys that match the batch, or all keys if no index is needed yet."""
        index_table = self.update()
        return (
            index_table.matching(batch_df).select(*self._key)
            if index_table
            else self._keys_after(None)
        )

    def update(self) -> BucketedTable | None:
        """Append missing batches to the index and return it, or None if no index is needed yet."""
        all_keys_df = self._keys_after(None)
        if not self._table.labels or fits_broadcast(all_keys_df):
            return None
        name = f"{self._table.short_name}_{self._name}"
        schema = all_keys_df.schema.toDDL()
        index_table = BucketedTable(self._table.database, name, schema, self._key)
        index_table.append(
            self._keys_after(index_table.last_label), self._table.last_label
        )
        return index_table

    def _keys_after(self, label: str | None) -> DataFrame:
        return self._entries(self._table.read_after(label)).select(*self._key).dropna()


class MergedTable:
    """A merge-on-read table that upserts by appending new row versions to a bucketed table.

    A merge writes only the changed rows. The table is exposed as a view of the latest version of
    each row, identified by ``key`` and ``extra_key_columns``. Reading it requires no shuffle.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: str,
        key: Sequence[str],
        extra_key_columns: Sequence[str] = (),
    ):
        self.name = f"{database.name}.{name}"
        self.versions = BucketedTable(database, name, schema, key)
        primary_key = ", ".join([*key, *extra_key_columns])
        self._age = f"row_number() OVER (PARTITION BY {primary_key} ORDER BY batch_no DESC) AS age"
        database.spark.sql(f"""CREATE OR REPLACE VIEW {self.name} AS
                SELECT {", ".join(self.versions.schema.names)}
                FROM (SELECT *, {self._age} FROM {self.versions.name}) WHERE age = 1""")

    @property
    def labels(self) -> list[str]:
        return self.versions.labels

    def read(self) -> DataFrame:
        return self.versions.spark.table(self.name)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str,
    ) -> None:
        """Apply ``merge_fn`` to the current rows matching the batch's keys and upsert the result."""
        current_df = (
            self.versions.matching(batch_df)
            .selectExpr("*", self._age)
            .filter("age = 1")
        )
        self.versions.append(
            merge_fn(current_df.select(*self.versions.schema.names)), label
        )


class PartitionedTable(Table):
    """A date-partitioned table that supports overwriting individual partitions.

    Each batch writes new files for the partitions it overwrites. Partition locations are updated
    in the catalog only after all files have been written.
    """

    def __init__(
        self, database: Database, name: str, schema: str, partition_column: str
    ):
        super().__init__(database, name, schema)
        self.column = partition_column
        self._shown: set[str] = set()
        if self.folder.batches:
            self._publish(self.folder.batches[0].number)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[date | None] | None = None,
        label: str = "",
    ) -> None:
        """Overwrite the partitions present in ``df`` and those in ``partitions`` (default: all).

        Each task writes one file per table partition it holds rows for. Only small inputs are
        rebalanced by the partition column first, to avoid small files.
        """
        df = self._shaped(df).selectExpr("*", "'rows' AS content")
        if has_small_inputs(df):
            df = df.hint("rebalance", self.column)
        if values := self._shown if partitions is None else [*map(str, partitions)]:
            # Empty partitions produce no directory, so write a marker to record the overwrite.
            marker_expr = f"explode(try_cast({string_array_literal(values)} AS array<date>)) AS {self.column}"
            df = union_all(
                [df, self.spark.sql(f"SELECT {marker_expr}, 'mark' AS content")]
            )
        writer = table_writer(df).partitionBy("content", self.column)
        batch = self.folder.write(
            writer.save, f"{label or 'run'}_{uuid.uuid4().hex[:12]}"
        )
        self._publish(batch.number)

    def read(self, partitions: Collection[date | None] | None = None) -> DataFrame:
        """Read the given partitions (default: all). Empty before the first ``replace``."""
        df = self._whole().select(*self.schema.names)
        if partitions is None:
            return df
        value_expr = f"coalesce(string({self.column}), 'None')"
        return df.filter(
            f"array_contains({string_array_literal(map(str, partitions))}, {value_expr})"
        )

    def _publish(self, min_batch_no: int) -> None:
        """Point partitions overwritten from batch ``min_batch_no`` onward at their latest files."""
        self._create_partitioned(self.column)
        latest_paths: dict[str, str | None] = {}
        for batch in self.folder.batches:
            if batch.number >= min_batch_no:
                for path in list_matching_paths(
                    self.spark, batch.path, "content=*/*=*"
                ):
                    has_rows = path.startswith("content=rows")
                    latest_paths[path.rpartition("=")[2]] = (
                        f"{batch.path}/{path}" if has_rows else None
                    )

        existing_values = self._partitions()
        new_partitions = {}
        for value, path in latest_paths.items():
            spec = f"{self.column} = {'NULL' if value == _NULL_PARTITION else quote_sql_string(value)}"
            if value not in existing_values:
                new_partitions |= {spec: path} if path else {}
            elif path:
                self._alter(f"PARTITION ({spec}) SET LOCATION {quote_sql_string(path)}")
            else:
                self._alter(f"DROP PARTITION ({spec})")
        self._add_partitions(new_partitions)
        self._shown = {
            value
            for value in existing_values | latest_paths.keys()
            if latest_paths.get(value, True)
        }
