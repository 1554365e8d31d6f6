"""Incrementally maintained token totals by source, language and tokenizer version.

Each text is tokenized once. Every batch of inserts, deletes and revised counts is written to a
journal as signed deltas, whose sums are added to the totals, so a commit never recounts the corpus.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from quayside.llm.arrays import lengths_to_offsets
from quayside.llm.documents import VALID_TEXT
from quayside.llm.tasks import Columns, map_chunks, stored
from quayside.llm.text import unflatten_bytes, flatten_bytes
from quayside.operators.frames import aggregate, create_empty_df, union_all
from quayside.operators.joins import join_dimension
from quayside.sources.tables import AppendTable, Database, SnapshotTable

# Pre-tokenization pattern that GPT-2-style byte-level BPE tokenizers apply before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_MEASURE_COLUMNS = ["documents", "bytes", "tokens"]
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, documents long, bytes long, tokens long"
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"

# Larger chunks have a higher share of duplicate words, which are only encoded once per chunk.
_CHUNK_BYTES = 2**23


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the BPE merge ranks from a ``.tiktoken`` file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def count_tokens(
    docs: DataFrame, tokenizers: Mapping[str, Mapping[bytes, int]]
) -> DataFrame:
    """Count tokens per row and tokenizer version. ``tokenizers`` maps names to merge ranks.

    Each entry has ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``documents`` (1), ``bytes`` and
    ``tokens``. Null and empty texts have zero bytes and tokens; other nulls are passed through.
    """
    # Safe to broadcast: vocabulary size does not depend on the data.
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(tokenizers))
    encodings: dict[str, tiktoken.Encoding] = {}

    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        for name in broadcast_ranks.value.keys() - encodings.keys():
            encodings[name] = tiktoken.Encoding(
                name,
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=broadcast_ranks.value[name],
                special_tokens={},
            )
        data, offsets = flatten_bytes(chunk["text"])
        splits = _find_split_points(data, offsets)
        words = unflatten_bytes(data, splits, pa.large_string()).dictionary_encode()
        distinct_words = words.dictionary.to_pylist()
        word_ids = words.indices.to_numpy()
        counts = []
        for encoding in encodings.values():
            lengths = np.fromiter(
                map(len, map(encoding.encode_ordinary, distinct_words)), np.int64
            )
            counts.append(
                np.diff(
                    lengths_to_offsets(lengths[word_ids])[splits.searchsorted(offsets)]
                )
            )
        row_indices = np.tile(np.arange(len(chunk)), len(encodings))
        return [
            *chunk.select(["doc_id", "source", "lang"]).take(row_indices).columns,
            np.repeat(list(encodings), len(chunk)),
            np.ones(len(row_indices), np.int64),
            np.diff(offsets)[row_indices],
            np.ravel(counts),
        ]

    texts_df = docs.selectExpr(
        "bigint(doc_id)", "string(source)", "string(lang)", f"{VALID_TEXT} AS text"
    )
    return map_chunks(texts_df, count_chunk_tokens, _ENTRIES_SCHEMA, size=_CHUNK_BYTES)


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find where pre-tokenization always splits: text boundaries and spaces next to visible ASCII."""
    is_visible = data - ord("!") <= ord("~") - ord("!")
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_split[offsets] = True
    return np.flatnonzero(is_split)


class TokenLedger:
    """Maintains signed deltas in ``<name>_journal`` and their sums in ``<name>_totals``.

    A batch is committed once its entries are in the journal. Each batch ID is applied only once, so
    commits are idempotent. Totals left stale by an interruption are updated on the next read.
    Only one writer at a time is supported.
    """

    def __init__(self, database: Database, name: str = "token"):
        self._journal = AppendTable(database, f"{name}_journal", _ENTRIES_SCHEMA)
        self._totals = SnapshotTable(database, f"{name}_totals", _TOTALS_SCHEMA)

    def commit(
        self,
        batch_id: str | int,
        inserts: DataFrame | None = None,
        revisions: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return whether it was new.

        ``inserts`` are entries in the ``count_tokens`` format. They are not deduplicated and may
        be negative. ``revisions`` have the same format and are upserted by ``doc_id`` and
        tokenizer. ``deletes`` retract all counts for their ``doc_id``. Revisions and deletes only
        affect earlier batches, and retract nothing for null, unknown or already deleted IDs.
        """
        label = (
            quote(f"batch-{batch_id}", safe="").replace("~", "%7E").replace("%", "~")
        )
        is_new = label not in self._journal.labels
        if is_new:
            columns = self._journal.schema.names
            if revisions is not None:
                revisions = stored(revisions.select(columns), "revisions")
            deltas = [inserts, revisions, self._withdrawn(revisions, deletes)]
            entries = (df.select(columns) for df in deltas if df is not None)
            self._journal.append(union_all(entries), label)
        self._catch_up()
        return is_new

    def totals(self) -> DataFrame:
        """Return the totals of each nonzero group. A null source or language is its own group."""
        self._catch_up()
        return self._totals.read()

    def rollup(self) -> DataFrame:
        """Return per-tokenizer totals at every ``level``: overall, by source, language or both."""
        level = "elt(grouping_id() + 1, 'source and lang', 'source', 'lang', 'all') AS level"
        sums = ", ".join(f"sum({measure}) AS {measure}" for measure in _MEASURE_COLUMNS)
        return self._totals.spark.sql(
            f"""SELECT tokenizer, {level}, source, lang, {sums}
                FROM {{totals}} GROUP BY tokenizer, CUBE (source, lang)""",
            totals=self.totals(),
        )

    def _withdrawn(
        self, revisions: DataFrame | None, deletes: DataFrame | None
    ) -> DataFrame:
        """Return the negated net counts of revised and deleted documents in one journal scan."""
        targets = []
        if revisions is not None:
            targets.append(
                revisions.selectExpr("doc_id", "tokenizer", "false AS is_deleted")
            )
        if deletes is not None:
            delete_exprs = "string(NULL) AS tokenizer", "true AS is_deleted"
            targets.append(deletes.selectExpr("doc_id", *delete_exprs))
        if not targets:
            return create_empty_df(self._journal.spark, _ENTRIES_SCHEMA)
        target_aggs = (
            "collect_set(struct(tokenizer)) AS revised",
            "bool_or(is_deleted) AS is_deleted",
        )
        targets = stored(
            aggregate(union_all(targets), ["doc_id"], *target_aggs), "targets"
        )
        entries_df = join_dimension(
            self._journal.read(),
            targets,
            ["doc_id"],
            fact_key=["doc_id", *_MEASURE_COLUMNS],
        )
        entries_df = entries_df.filter(
            "is_deleted OR array_contains(revised, struct(tokenizer))"
        )
        negated_sums = (f"-sum({measure}) AS {measure}" for measure in _MEASURE_COLUMNS)
        return aggregate(entries_df, ["doc_id", *_GROUP_COLUMNS], *negated_sums)

    def _catch_up(self) -> None:
        sums = [
            f"coalesce(sum({measure}), 0) AS {measure}" for measure in _MEASURE_COLUMNS
        ]
        is_nonzero = " OR ".join(f"{measure} != 0" for measure in _MEASURE_COLUMNS)
        for label in self._journal.labels[len(self._totals.labels) :]:
            combined_df = union_all([self._totals.read(), self._journal.read(label)])
            self._totals.replace(
                aggregate(combined_df, _GROUP_COLUMNS, *sums).filter(is_nonzero), label
            )
