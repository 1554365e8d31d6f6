"""Streaming helpers that use Spark's state store so micro-batches never rescan historical data.

State is maintained by update-mode aggregations. ``dropDuplicates`` would keep an arbitrary row per
key within a micro-batch; an aggregation keeps the earliest, and partially aggregates hot keys
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sort_array, struct
from pyspark.sql.internal import InternalFunction

from quayside.datasets import ARRIVAL_ORDER_COLUMNS
from quayside.functions.keys import all_not_null
from quayside.operators.frames import aggregate
from quayside.plans.loads import STREAM_PREFIX
from quayside.runtime import escape_glob
from quayside.sources.tables import AppendTable, LayeredTables

# The micro-batch timestamp from the offset log, which is stable across replays.
BATCH_TIME = "current_timestamp() AS batch_time"


def deduplicate_stream(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Emit the earliest row for each key once, dropping rows with a null in any key column.

    The output contains ``key``, the arrival order columns and ``columns``.
    """
    return (
        aggregate(
            df.selectExpr("*", BATCH_TIME),
            key,
            f"min(struct({', '.join([*ARRIVAL_ORDER_COLUMNS, *columns])})) AS first",
            # A key-only filter would be pushed below the type parsing and evaluate all of it twice.
            f"min(batch_time) = max(batch_time) AND bool_or({all_not_null(key)}) AS is_new",
        )
        .filter("is_new")
        .select(*key, "first.*")
    )


def collect_earliest(fields: Sequence[str], limit: int) -> Column:
    """Return a bounded aggregate of the ``limit`` smallest ``fields`` structs, sorted ascending."""
    return sort_array(
        InternalFunction.collect_top_k(struct(*fields), limit, reverse=True)
    )


def read_backfill_streams(table: AppendTable | LayeredTables) -> list[DataFrame]:
    """Return a list with one stream that reads the backfilled batches once, or [] if none exist."""
    backfill_batches = (
        batch
        for batch in table.folder.batches
        if not batch.label.startswith(STREAM_PREFIX)
    )
    if not (
        dir_names := ",".join(
            batch.path.rpartition("/")[2] for batch in backfill_batches
        )
    ):
        return []
    reader = table.database.spark.readStream.schema(table.schema)
    path_glob = f"{escape_glob(table.folder.path)}/{{{dir_names}}}"
    return [reader.parquet(path_glob, recursiveFileLookup=True)]
