"""A sparse matrix with the multiplication operations required by the linear models."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ENTRIES_PER_BATCH = 2**17


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def count(
        cls, rows: np.ndarray, columns: np.ndarray, height: int, width: int
    ) -> SparseRows:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        cells, counts = np.unique(rows << 32 | columns, return_counts=True)
        return cls(cells >> 32, cells & 0xFFFFFFFF, counts, height, width)

    def bounds(self) -> np.ndarray:
        return self.rows.searchsorted(np.arange(self.height + 1))

    def with_values(self, values: np.ndarray) -> SparseRows:
        return self._replace(values=values)

    def take(self, row_mask: np.ndarray, column_mask: np.ndarray) -> SparseRows:
        """Select the rows in ``row_mask``, keeping only their entries in ``column_mask``."""
        entry_mask = row_mask[self.rows] & column_mask[self.columns]
        rows = (np.cumsum(row_mask, dtype=self.rows.dtype) - 1)[self.rows[entry_mask]]
        return SparseRows(
            rows,
            self.columns[entry_mask],
            self.values[entry_mask],
            row_mask.sum(),
            self.width,
        )

    def beside(self, dense: np.ndarray) -> SparseRows:
        """Return this matrix with the columns of ``dense`` appended."""
        rows, columns = np.nonzero(dense)
        positions = self.rows.searchsorted(rows.astype(self.rows.dtype), "right")
        value_type = np.result_type(self.values, np.float32)
        return SparseRows(
            np.insert(self.rows, positions, rows),
            np.insert(self.columns, positions, self.width + columns),
            np.insert(
                self.values.astype(value_type, copy=False),
                positions,
                dense[rows, columns],
            ),
            self.height,
            self.width + dense.shape[1],
        )

    def transposed(self) -> SparseRows:
        order = np.sort(self.columns << 32 | np.arange(len(self.columns))) & 0xFFFFFFFF
        entries = self.columns[order], self.rows[order], self.values[order]
        return SparseRows(*entries, self.width, self.height)

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return self._sums(self.rows, self.height, self.columns, vector)

    def transposed_dot(self, vector: np.ndarray) -> np.ndarray:
        return self._sums(self.columns, self.width, self.rows, vector)

    def _sums(
        self,
        out_indices: np.ndarray,
        size: int,
        in_indices: np.ndarray,
        vector: np.ndarray,
    ) -> np.ndarray:
        """Accumulate a matrix-vector product in batches to keep temporary arrays small."""
        totals = np.zeros(size)
        for start in range(0, len(out_indices), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            totals += np.bincount(
                out_indices[batch],
                self.values[batch] * vector.take(in_indices[batch]),
                size,
            )
        return totals

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, padding and batching rows of similar length."""
        product = np.zeros((self.height, dense.shape[1]), dense.dtype)
        offsets = self.bounds()
        lengths = np.diff(offsets)
        length_buckets = np.frexp(lengths**2)[1]
        for bucket in np.unique(length_buckets[lengths > 0]):
            rows = np.flatnonzero(length_buckets == bucket)
            positions = np.arange(lengths[rows].max())
            is_entry = positions < lengths[rows, None]
            entries = offsets[rows, None] + positions * is_entry
            values = (self.values[entries] * is_entry).astype(dense.dtype)
            product[rows] = (
                values[:, None] @ dense.take(self.columns[entries], axis=0)
            )[:, 0]
        return product
