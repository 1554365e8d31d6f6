"""Approximate maximum inner product search using a random-projection forest.

Vectors are hash-partitioned into shards of bounded size, with one forest per shard. Queries are
hash-partitioned into blocks, and a task searches one shard for one block: it pops leaves from a
priority queue shared by all trees and reranks their vectors exactly. Shard results are then merged.

The number of leaves to search depends on the data, so it is calibrated at runtime: each task also
runs a sample of its queries by brute force and picks the leaf budget that meets the target recall.
"""

from __future__ import annotations

from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quayside.llm.arrays import lengths_to_offsets, concat_ranges
from quayside.llm.projection_forest import Forest, build_trees
from quayside.llm.tasks import arrow_schema, stored
from quayside.operators.frames import aggregate
from quayside.operators.joins import join_dimension
from quayside.operators.ranking import top_n_per_group

# Each row holds either a distinct vector (with its ids and leaf per tree) or a tree's hyperplanes.
_INDEX_SCHEMA = """dimension int, shard long, ids array<long>, vector array<double>, leaves array<int>,
    tree int, planes array<float>"""
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_CELL_KEY = ["dimension", "shard", "block"]


def build_index(
    vectors: DataFrame, trees: int = 24, leaf_size: int = 96, shard_bytes: int = 2**24
) -> DataFrame:
    """Build an index over ``vec_id`` and ``embedding`` that can be saved as a regular table.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a
    null or non-finite component. Duplicate ids keep the lexicographically smallest vector. Vectors
    of different dimensions are indexed separately and never compared.
    """
    if trees < 1 or leaf_size < 2:
        raise ValueError("A forest needs a tree, and leaves of at least two vectors")
    output_schema = arrow_schema(_INDEX_SCHEMA)

    def build_shard_index(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        unique_vectors, inverse = np.unique(
            _lists_to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        planes, leaves = build_trees(
            unique_vectors, trees, leaf_size, seed=key[1].as_py()
        )
        ids = shard["vec_id"].to_numpy()[np.argsort(inverse, kind="stable")]
        ids = pa.ListArray.from_arrays(lengths_to_offsets(np.bincount(inverse)), ids)
        vector_rows = pa.table(
            {
                "ids": ids,
                "vector": _matrix_to_lists(unique_vectors),
                "leaves": _matrix_to_lists(leaves),
            }
        )
        tree_rows = pa.table(
            {
                "tree": np.arange(trees),
                "planes": _matrix_to_lists(planes.reshape(trees, -1)),
            }
        )
        index_rows = pa.concat_tables(
            [vector_rows, tree_rows], promote_options="default"
        )
        key_columns = (pa.repeat(value, len(index_rows)) for value in key)
        return pa.table([*key_columns, *index_rows.columns], schema=output_schema)

    shards = _assign_partitions(
        _get_valid_vectors(vectors),
        f"count(*) * 8 * dimension / {shard_bytes}",
        "shard",
    )
    return stored(
        shards.groupBy("dimension", "shard").applyInArrow(
            build_shard_index, _INDEX_SCHEMA
        ),
        "forest",
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    sample_size: int = 48,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Queries use the same schema and validation as ``build_index``; a query never matches its own
    id. The score is the double-precision inner product, with ties broken by the smaller id. If
    there are at most ``k`` candidates, all are returned. Each block uses ``sample_size`` queries to
    calibrate the number of leaves needed to reach the target ``recall`` within the shard.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    output_schema = arrow_schema(_MATCHES_SCHEMA)

    def search_forest(index_rows: pa.Table, block: pa.Table) -> pa.Table:
        if not len(index_rows) or not len(block):
            return output_schema.empty_table()
        shard = _Shard.of(index_rows)
        block = block.sort_by("draw")
        ids = block["vec_id"].to_numpy()
        vectors = _lists_to_matrix(block["vector"])
        leaf_budget = shard.leaves_for_recall(
            ids[:sample_size], vectors[:sample_size], k, recall
        )
        results = [
            shard.search(*query, k, leaf_budget)
            for query in zip(ids, vectors, strict=True)
        ]
        query_ids = np.repeat(ids, [len(neighbours) for neighbours, _ in results])
        return pa.table(
            [query_ids, *map(np.concatenate, zip(*results, strict=True))],
            schema=output_schema,
        )

    blocks = stored(
        _assign_partitions(
            _get_valid_vectors(queries), f"count(*) / {block_rows}", "block"
        ),
        "queries",
    )
    blocks = blocks.selectExpr("*", "xxhash64('probe', vec_id) AS draw")
    matches = (
        _replicate_across_partitions(index, blocks, "block", ["ids", "shard", "tree"])
        .groupBy(*_CELL_KEY)
        .cogroup(
            _replicate_across_partitions(blocks, index, "shard", ["vec_id"]).groupBy(
                *_CELL_KEY
            )
        )
        .applyInArrow(search_forest, _MATCHES_SCHEMA)
    )
    top_matches = top_n_per_group(matches, ["query_id"], ["score DESC", "vec_id"], k)
    return top_matches.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.selectExpr(
        "bigint(vec_id)", "CAST(embedding AS array<double>) AS vector"
    ).filter(
        """vec_id IS NOT NULL AND exists(vector, x -> x != 0)
           AND forall(vector, x -> abs(x) < double('infinity'))"""
    )
    return top_n_per_group(valid_df, ["vec_id"], ["vector"], 1).selectExpr(
        "vec_id", "vector", "size(vector) AS dimension"
    )


def _assign_partitions(
    df: DataFrame, num_partitions_expr: str, partition_col: str
) -> DataFrame:
    """Hash ids into partitions, using an aggregate expression for the count per dimension."""
    counts = stored(
        aggregate(df, ["dimension"], f"ceil({num_partitions_expr}) AS parts"), "parts"
    )
    joined_df = join_dimension(df, counts, ["dimension"], fact_key=["vec_id"])
    return joined_df.selectExpr(
        "*", f"pmod(xxhash64('{partition_col}', vec_id), parts) AS {partition_col}"
    ).drop("parts")


def _replicate_across_partitions(
    df: DataFrame, other_df: DataFrame, partition_col: str, row_key: list[str]
) -> DataFrame:
    """Replicate each row of ``df`` to every partition of ``other_df`` with the same dimension."""
    max_partitions = stored(
        aggregate(other_df, ["dimension"], f"max({partition_col}) AS last_part"),
        "parts",
    )
    df = join_dimension(df, max_partitions, ["dimension"], fact_key=row_key)
    return df.selectExpr(
        "* EXCEPT (last_part)", f"explode(sequence(0, last_part)) AS {partition_col}"
    )


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


class _Shard(NamedTuple):
    """A shard of deduplicated vectors; ``id_bounds`` holds the offsets of each one's sorted ids."""

    vectors: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    leaves: np.ndarray
    forest: Forest

    @classmethod
    def of(cls, table: pa.Table) -> _Shard:
        vector_rows = table.filter(table["tree"].is_null())
        tree_rows = table.filter(table["tree"].is_valid())
        vectors = _lists_to_matrix(vector_rows["vector"])
        leaves = _lists_to_matrix(vector_rows["leaves"])
        planes = _lists_to_matrix(tree_rows.sort_by("tree")["planes"])
        planes = planes.reshape(len(tree_rows), -1, vectors.shape[1] + 1)
        return cls(
            vectors,
            pc.list_flatten(vector_rows["ids"]).to_numpy(),
            lengths_to_offsets(pc.list_value_length(vector_rows["ids"]).to_numpy()),
            leaves + np.arange(len(tree_rows)) * planes.shape[1],
            Forest.of(planes, leaves),
        )

    def search(
        self, query_id: int, query: np.ndarray, k: int, leaf_budget: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores from ``leaf_budget`` leaves, or more to fill ``k``."""
        leaves = self.forest.leaves_near(query)
        is_candidate = np.zeros(len(self.vectors), bool)
        while np.count_nonzero(is_candidate) <= k and (
            leaf_batch := list(islice(leaves, leaf_budget))
        ):
            is_candidate[self.forest.members[leaf_batch]] = True
        candidates = np.flatnonzero(is_candidate)
        # Score in chunks to keep the gathered vectors in the CPU cache.
        chunks = np.split(candidates, range(1024, len(candidates), 1024))
        approx_scores = np.concatenate(
            [self.vectors.take(chunk, axis=0) @ query for chunk in chunks]
        )
        return self._best(query_id, query, candidates, approx_scores, k)[1:]

    def leaves_for_recall(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> int:
        """Return the per-query leaf budget that reaches ``recall`` against brute-force search."""
        hit_ranks = []
        for query_id, query in zip(query_ids, queries, strict=True):
            all_indices = np.arange(len(self.vectors))
            nearest, _, _ = self._best(
                query_id, query, all_indices, self.vectors @ query, k
            )
            target_leaves = self.leaves[nearest]
            leaves = self.forest.leaves_near(query)
            leaf_ranks = np.full(len(self.forest.members), np.inf)
            num_visited = 0
            while np.isinf(
                first_hit_ranks := leaf_ranks[target_leaves].min(axis=1)
            ).any():
                leaf_batch = list(islice(leaves, 64))
                leaf_ranks[leaf_batch] = num_visited + 1 + np.arange(len(leaf_batch))
                num_visited += len(leaf_batch)
            hit_ranks.extend(first_hit_ranks)
        return int(np.quantile(hit_ranks or [1], recall, method="higher"))

    def _best(
        self,
        query_id: int,
        query: np.ndarray,
        candidates: np.ndarray,
        approx_scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the vector indices, ids and scores of the top ``k`` matches.

        Rounding in a matrix product depends on row position, so the top candidates are rescored
        with a fixed summation order. Identical vectors in different shards then tie exactly.
        """
        if len(candidates) > k + 1:
            threshold = np.partition(approx_scores, -k - 1)[-k - 1]
            candidates = candidates[
                ~(approx_scores < threshold - 1e-12 * np.abs(approx_scores).max())
            ]
        scores = np.cumsum(self.vectors[candidates] * query, axis=1)[:, -1]
        counts = np.minimum(
            self.id_bounds[candidates + 1] - self.id_bounds[candidates], k + 1
        )
        ids = self.ids[concat_ranges(self.id_bounds[candidates], counts)]
        candidates = np.repeat(candidates, counts)
        scores = np.repeat(scores, counts)
        order = np.lexsort((ids, -scores))
        order = order[ids[order] != query_id][:k]
        return candidates[order], ids[order], scores[order]
