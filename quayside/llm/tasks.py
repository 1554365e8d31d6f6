"""Run array code in Spark tasks, a bounded chunk at a time, and keep results between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.arrays import group_offsets, is_group_start
from quayside.runtime import default_settings, materialize

type Columns = Sequence[np.ndarray | pa.Array | list]

# Small enough for a chunk's working arrays to stay in the processor's cache.
CHUNK_SIZE = 2**19

_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder, free the shuffle files behind them, and read them back.

    Later steps start from these files, so a lost executor never costs more than one step.
    """
    with default_settings(rows.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(rows, label)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Slices that hold about ``size`` bytes or list elements each; no value is ever cut."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    ends = np.cumsum(length(values).fill_null(0).to_numpy(), dtype=np.int64)
    bounds = group_offsets(is_group_start(ends // size)).tolist()
    return map(slice, bounds, bounds[1:])


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """The rows that ``function`` makes, as columns of ``schema``, from each chunk of ``rows``."""
    output = arrow_schema(schema)

    def each_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch[sized_by], size):
                yield pa.record_batch(list(function(batch[chunk])), schema=output)

    each_chunk.__name__ = function.__name__
    return rows.mapInArrow(each_chunk, schema)


def make_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """A column function that gives one value per text, computed chunk by chunk."""

    def each_chunk(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    each_chunk.__name__ = function.__name__
    return arrow_udf(each_chunk, result_type)
