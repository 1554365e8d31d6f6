"""Randomised SVD (Halko, Martinsson and Tropp, 2011) of a tall, distributed sparse matrix."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.sparse import SparseRows

type RowBlocks = Callable[[pa.RecordBatch], Iterable[SparseRows]]

_OVERSAMPLING = 8
_VALUES_PER_SLICE = 2**13
_SLICES_SCHEMA = "number long, total binary"


def sum_over_blocks(
    df: DataFrame,
    to_blocks: RowBlocks,
    block_fn: Callable[[SparseRows], np.ndarray],
    initial: np.ndarray,
) -> np.ndarray:
    """Add ``block_fn`` of every matrix block that ``to_blocks`` builds from ``df`` to ``initial``.

    Each task computes a partial sum. Slices of those sums are then shuffled and reduced in a
    streaming pass, so the driver collects only one total regardless of the number of tasks.
    """

    def to_record_batch(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        packed = pa.array([total.tobytes() for total in totals.values()], pa.binary())
        return pa.record_batch(
            {"number": pa.array(totals, pa.int64()), "total": packed}
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for block in to_blocks(batch):
                total += block_fn(block).ravel()
        slices = np.split(total, range(_VALUES_PER_SLICE, size, _VALUES_PER_SLICE))
        yield to_record_batch(
            {slice_id: values for slice_id, values in enumerate(slices) if values.any()}
        )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for slice_id, partial_sum in zip(
                batch["number"].to_pylist(), batch["total"], strict=True
            ):
                totals[slice_id] = totals[slice_id] + np.frombuffer(
                    partial_sum.as_buffer()
                )
        yield to_record_batch(totals)

    size = initial.size
    result = initial.astype(np.float64).ravel()
    partial_sums = df.mapInArrow(sum_blocks, _SLICES_SCHEMA).repartition("number")
    for slice_id, total in partial_sums.mapInArrow(
        sum_slices, _SLICES_SCHEMA
    ).collect():
        result[
            slice_id * _VALUES_PER_SLICE : (slice_id + 1) * _VALUES_PER_SLICE
        ] += np.frombuffer(total)
    return result.reshape(initial.shape)


def right_singular_vectors(
    df: DataFrame,
    to_blocks: RowBlocks,
    local_rows: SparseRows,
    rank: int,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors (as columns) of a matrix A.

    A consists of the blocks of ``df`` stacked on ``local_rows``.
    The first pass sketches the row space as the range of ``A.T @ A @ Omega``; the second finds the
    principal axes within it. Only matrices of ``width`` by ``rank`` are broadcast or collected.
    """

    def broadcast_and_sum(
        block_fn: Callable[..., np.ndarray], matrix: np.ndarray
    ) -> np.ndarray:
        broadcast_matrix = df.sparkSession.sparkContext.broadcast(
            matrix.astype(np.float32)
        )
        result = sum_over_blocks(
            df,
            to_blocks,
            lambda block: block_fn(block, broadcast_matrix.value),
            block_fn(local_rows, matrix),
        )
        broadcast_matrix.destroy()
        return result

    def compute_sketch(block: SparseRows, random_matrix: np.ndarray) -> np.ndarray:
        return block.transposed().times(block.times(random_matrix))

    def compute_gram(block: SparseRows, basis: np.ndarray) -> np.ndarray:
        projected = block.times(basis)
        return projected.T @ projected

    shape = local_rows.width, min(rank + _OVERSAMPLING, local_rows.width)
    basis, _ = np.linalg.qr(
        broadcast_and_sum(
            compute_sketch, np.random.default_rng(seed).standard_normal(shape)
        )
    )
    eigenvalues, eigenvectors = np.linalg.eigh(broadcast_and_sum(compute_gram, basis))
    return (
        np.sqrt(np.maximum(eigenvalues[::-1][:rank], 0)),
        basis @ eigenvectors[:, ::-1][:, :rank],
    )
