"""Convert ARC files to WARC with payload deduplication, and read WARC files.

Each task streams its assigned archives one record at a time through Arrow filesystems. Payloads are
never shuffled: the first pass lists captures and their digests, Spark picks the original capture
for each payload, and the second pass writes one WARC file per ARC file.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.arc_format import ArcRecord, read_arc
from quayside.llm.gzip_members import GZIP_WBITS, MultiMemberGzipReader
from quayside.llm.tasks import arrow_schema, stored
from quayside.llm.warc_format import WarcRecord, from_arc, read_warc
from quayside.operators.frames import aggregate
from quayside.operators.joins import join_dimension
from quayside.operators.sizing import parallelism
from quayside.runtime import resolve_path

_CAPTURES_SCHEMA = """path string, number long, payload_key binary, priority long, date string,
    record_id string, url string"""
_CONVERSION_SUMMARY_SCHEMA = """arc_path string, path string, records long, revisits long, truncated long,
    skipped_bytes long, gzip_ends_early boolean"""
_RECORDS_SCHEMA = """path string, record_id string, record_type string, date string, url string,
    payload_digest string, refers_to string, http_head string, payload_bytes long, payload binary"""
_RECORD_FIELDS = (
    "Record-ID",
    "Type",
    "Date",
    "Target-URI",
    "Payload-Digest",
    "Refers-To",
)

_BATCH_BYTES = 2**22
_BUFFER_BYTES = 2**18


def list_archives(
    spark: SparkSession, directory: str, pattern: str = "*.{arc,arc.gz}"
) -> DataFrame:
    """Recursively list the ``path`` URIs of matching files without opening them."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return (
        reader.format("binaryFile")
        .load(directory)
        .selectExpr("_metadata.file_path AS path")
    )


def resolve_folder_uri(spark: SparkSession, directory: str) -> str:
    """Return a directory's fully qualified URI, so it resolves identically on every executor."""
    path, fs = resolve_path(spark, directory)
    return fs.makeQualified(path).toUri().toASCIIString()


def write_archive(uri: str, records: Iterable[bytes], gzip_level: int) -> None:
    """Write one gzip member per record to a temporary file, then rename it to ``uri``."""
    fs, path = FileSystem.from_uri(uri)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for record in records:
            stream.write(zlib.compress(record, gzip_level, GZIP_WBITS))
    fs.move(temp_path, path)


def convert_arc_files(
    arc_files: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    priority_header: str | None = None,
    gzip_level: int = 1,
) -> DataFrame:
    """Convert the ARC files in the ``path`` URI column into a new subdirectory of ``output_dir``.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: one
    remains a response and the rest become revisit records that refer to it. The original is chosen
    by highest integer value of the HTTP header ``priority_header``, then earliest date, then lowest
    record ID. Truncated records are never deduplicated. Null and duplicate paths are dropped.

    Returns one row per file with ``arc_path``, the WARC ``path``, counts of ``records``,
    ``revisits`` and ``truncated`` records, and the number of unparseable ``skipped_bytes``. A
    truncated gzip file is converted up to where it ends and flagged with ``gzip_ends_early``, while
    corrupt gzip data fails the job. Task retries are idempotent: same bytes, same path.
    """
    run_uri = f"{resolve_folder_uri(arc_files.sparkSession, output_dir)}/run-{uuid.uuid4().hex[:12]}"
    paths = _repartition_paths(arc_files)
    captures = stored(
        _find_revisit_candidates(paths, min_revisit_bytes, priority_header), "captures"
    )
    sort_keys = "priority IS NULL, ~priority, date, record_id"
    original_sql = f"min(struct({sort_keys}, path, number, url)) AS original"
    originals = aggregate(
        captures, ["payload_key"], original_sql, "count(*) AS copies"
    ).filter("copies > 1")
    revisits = (
        join_dimension(
            captures, originals, ["payload_key"], fact_key=["path", "number"]
        )
        .filter("path != original.path OR number != original.number")
        .select("path", "number", "original.record_id", "original.url", "original.date")
    )
    schema = arrow_schema(_CONVERSION_SUMMARY_SCHEMA)

    def write_warc(arc_file: pa.Table, revisits: pa.Table) -> pa.Table:
        arc_path = arc_file["path"][0].as_py()
        stem = _file_name(arc_path).removesuffix(".gz").removesuffix(".arc")
        warc_name = f"{stem}-{hashlib.sha1(arc_path.encode()).hexdigest()[:16]}.warc.gz"
        originals = {
            row.pop("number"): row for row in revisits.drop_columns("path").to_pylist()
        }
        stats = Counter(dict.fromkeys(schema.names[2:], 0))
        warc_path = f"{run_uri}/{quote(warc_name)}"
        write_archive(
            warc_path,
            _iter_output_records(arc_path, warc_name, originals, stats),
            gzip_level,
        )
        return pa.Table.from_pylist(
            [{"arc_path": arc_path, "path": warc_path, **stats}], schema
        )

    # Each row represents a whole file, so fix the partition count to prevent AQE coalescing.
    num_partitions = 4 * parallelism(arc_files.sparkSession)
    files, revisits = (
        df.repartition(num_partitions, "path").groupBy("path")
        for df in (paths, revisits)
    )
    return stored(
        files.cogroup(revisits).applyInArrow(write_warc, _CONVERSION_SUMMARY_SCHEMA),
        "archives",
    )


def read_warc_files(warc_files: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the plain or gzipped WARC files in the ``path`` URI column, one row per record.

    Missing fields are null. ``payload_bytes`` is the size of the record's own payload, which is 0
    for a revisit. Block digests are verified, and a corrupt file fails the job.
    """
    schema = arrow_schema(_RECORDS_SCHEMA)

    def iter_rows(path: str) -> Iterator[tuple]:
        with _open_uri(path) as stream:
            for fields, http_head, payload in read_warc(stream):
                field_values = (fields.get(f"WARC-{name}") for name in _RECORD_FIELDS)
                content = payload if with_payloads else None
                yield path, *field_values, http_head.decode("latin-1"), len(
                    payload
                ), content

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_record_batches(
            (row for path in _paths(batches) for row in iter_rows(path)), schema
        )

    return _repartition_paths(warc_files).mapInArrow(read_records, _RECORDS_SCHEMA)


def _repartition_paths(files: DataFrame) -> DataFrame:
    return (
        files.select("path")
        .dropna()
        .distinct()
        .repartition(parallelism(files.sparkSession))
    )


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _file_name(uri: str) -> str:
    return unquote(uri.rpartition("/")[2])


@contextmanager
def _open_uri(uri: str, compression: str | None = "detect") -> Iterator[BinaryIO]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(path, compression=compression) as stream:
        yield io.BufferedReader(stream, _BUFFER_BYTES)


def _iter_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while True:
        batch, batch_bytes = [], 0
        for row in rows:
            batch.append(row)
            batch_bytes += sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if batch_bytes >= _BATCH_BYTES:
                break
        if not batch:
            return
        yield pa.record_batch([*map(list, zip(*batch, strict=True))], schema=schema)


def _iter_arc_records(arc_path: str, stats: Counter[str]) -> Iterator[ArcRecord]:
    is_gzipped = arc_path.endswith(".gz")
    with _open_uri(arc_path, None if is_gzipped else "detect") as stream:
        if is_gzipped:
            stream = io.BufferedReader(MultiMemberGzipReader(stream), _BUFFER_BYTES)
        skipped_trailing_bytes = yield from read_arc(stream)
        stats["skipped_bytes"] += skipped_trailing_bytes
        stats["gzip_ends_early"] = is_gzipped and stream.raw.ends_early


def _iter_converted_records(
    arc_path: str, stats: Counter[str]
) -> Iterator[tuple[int, WarcRecord]]:
    """Yield (index, WARC record) pairs, tracking skipped bytes and gzip truncation in ``stats``."""
    file_name = _file_name(arc_path)
    for record_idx, record in enumerate(_iter_arc_records(arc_path, stats)):
        stats["skipped_bytes"] += record.skipped
        yield record_idx, from_arc(record, file_name, record_idx)


def _find_revisit_candidates(
    paths: DataFrame, min_bytes: int, priority_header: str | None
) -> DataFrame:
    """List responses eligible for deduplication. Uses SHA-256, as SHA-1 collisions can be crafted."""
    schema = arrow_schema(_CAPTURES_SCHEMA)

    def iter_rows(path: str) -> Iterator[tuple]:
        for record_idx, record in _iter_converted_records(path, Counter()):
            fields, http_head, payload = record
            if (
                http_head
                and len(payload) >= min_bytes
                and "WARC-Truncated" not in fields
            ):
                priority = _parse_int64(
                    priority_header and record.http_header(priority_header)
                )
                field_values = (
                    fields[f"WARC-{name}"]
                    for name in ("Date", "Record-ID", "Target-URI")
                )
                yield path, record_idx, hashlib.sha256(
                    payload
                ).digest(), priority, *field_values

    def list_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_record_batches(
            (row for path in _paths(batches) for row in iter_rows(path)), schema
        )

    return paths.mapInArrow(list_captures, _CAPTURES_SCHEMA)


def _parse_int64(text: str | None) -> int | None:
    try:
        number = int(text or "")
    except ValueError:
        return None
    return number if -(2**63) <= number < 2**63 else None


def _iter_output_records(
    arc_path: str, warc_name: str, originals: dict[int, dict], stats: Counter[str]
) -> Iterator[bytes]:
    warcinfo_ref = {}
    for record_idx, record in _iter_converted_records(arc_path, stats):
        if record.fields["WARC-Type"] == "warcinfo":
            record.fields["WARC-Filename"] = warc_name
            warcinfo_ref = {"WARC-Warcinfo-ID": record.fields["WARC-Record-ID"]}
        else:
            record.fields.update(warcinfo_ref)
        if record_idx in originals:
            record = record.as_revisit(**originals[record_idx])
        stats["records"] += 1
        stats["revisits"] += record_idx in originals
        stats["truncated"] += "WARC-Truncated" in record.fields
        yield record.to_bytes()
