"""Write pages as WARC files with Spark, and read WARC files with corruption recovery."""

import logging
import string
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from io import BufferedReader, BytesIO
from typing import BinaryIO
from urllib.parse import quote, urlsplit
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silthouse.functions.times import to_naive_utc
from silthouse.llm.tasks import (
    BATCH_BYTES,
    map_partitions,
    shuffle_partitions,
    workspace,
)
from silthouse.llm.warc_records import (
    MAX_RECORD_BYTES,
    CorruptRecordError,
    format_record,
    gzip_member,
    recover_records,
)
from silthouse.operators.star import join_dimension
from silthouse.session import materialize
from silthouse.sources.folders import Folder

logger = logging.getLogger(__name__)

RESPONSE, REVISIT = "response", "revisit"
# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100
# File systems that tasks can stream from. For any other scheme, Spark loads each file in full.
STREAMED_SCHEMES = ("file", "hdfs", "s3", "gs")

_ENTRY_COLUMNS = {
    "path": "STRING",
    "offset": "LONG",
    "length": "LONG",
    "damage": "STRING",
    "fields": "MAP<STRING, STRING>",
    "http_head": "STRING",
    "payload": "BINARY",
}
_RUN_BYTES = 2**18


def write_archives(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime,
    target_file_bytes: int = 2**27,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row to a new folder of ``.warc.gz`` files, published atomically.

    Payloads of at least 100 bytes are deduplicated: the page with the smallest id gets a response
    record and the others get revisit records. The ids are stored in the ``Page-ID`` and
    ``Refers-To-Page-ID`` fields. Null HTML becomes an empty payload and a null URL becomes
    ``about:blank``. A row with a null id is always a response, and duplicate rows produce identical
    records. Payloads are never truncated, other columns are not read, and empty input produces a
    folder with no records.
    """
    target_dir = Folder(pages_df.sparkSession, path)
    payload = F.coalesce(F.col(html_column).cast("binary"), F.lit(b""))
    pages_df = pages_df.select(
        F.col(id_column).alias("page_id"),
        F.col(url_column).cast("binary").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    with workspace(
        pages_df.sparkSession
    ) as scratch_dir, target_dir.parent.draft() as staging_dir:
        records_df = pages_df.join(
            _find_revisits(pages_df, scratch_dir), ["page_id", "digest"], "left"
        )
        date = to_naive_utc(captured_at).isoformat(timespec="seconds") + "Z"
        runs_df = map_partitions(
            records_df, partial(_member_runs, date=date), "run BINARY"
        )
        # Spark's text writer commits each task's files exactly once on any file system. The NUL
        # line separator after each row supplies the final byte of the run's last gzip member.
        writer = runs_df.select(F.col("run").cast("string")).write
        writer.option("maxRecordsPerFile", max(1, target_file_bytes // _RUN_BYTES))
        writer.text(staging_dir.path, compression="none", lineSep="\0")
        for file in staging_dir.glob("part-*.txt"):
            file.publish_as(staging_dir / f"{file.name.removesuffix('.txt')}.warc.gz")
        staging_dir.publish_as(target_dir)


def scan_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    streamed_schemes: Iterable[str] = STREAMED_SCHEMES,
) -> DataFrame:
    """Return one row per valid record or corrupt byte range in the WARC files under ``path``.

    Scans ``.warc`` and ``.warc.gz`` files recursively. Every row has the file's ``path`` and a byte
    ``offset`` and ``length``. Records also have ``fields`` (keyed by lowercase name), ``http_head``
    and ``payload``. Corrupt ranges are logged and have the failed check in ``damage``. Files are
    read in parallel, one record at a time. A record over ``max_record_bytes`` is reported as
    corrupt so that it cannot exhaust task memory. Empty files produce no rows.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(path)
    uri = F.col("_metadata.file_path").alias("uri")
    if urlsplit(Folder(spark, path).uri).scheme in streamed_schemes:
        files_df = files_df.select(uri).repartition(shuffle_partitions(spark))
    else:
        files_df = files_df.select(uri, "content")
    output_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ENTRY_COLUMNS.items()
    )
    return map_partitions(
        files_df, partial(_scan_files, limit=max_record_bytes), output_schema
    )


def recover_archives(
    spark: SparkSession, path: str, target_path: str
) -> tuple[DataFrame, DataFrame]:
    """Scan archives once into Parquet and return the valid records and quarantined byte ranges."""
    entries_df = scan_archives(spark, path).withColumn(
        "quarantined", F.isnotnull("damage")
    )
    entries_df.write.partitionBy("quarantined").parquet(target_path)
    stored_df = spark.read.schema(entries_df.schema).parquet(target_path)
    quarantined_df = stored_df.filter("quarantined").select(
        "path", "offset", "length", "damage"
    )
    return (
        stored_df.filter("NOT quarantined").drop("quarantined", "damage"),
        quarantined_df,
    )


def _find_revisits(pages_df: DataFrame, scratch_dir: Folder) -> DataFrame:
    """Map each page with a duplicate payload to its canonical page, without shuffling payloads."""
    candidates_df = pages_df.filter(F.length("payload") >= MIN_REVISIT_BYTES).select(
        "page_id", "digest"
    )
    candidates_df = materialize(candidates_df, scratch_dir)
    duplicates_df = (
        candidates_df.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
        .filter("refers_to < last")
    )
    matched_df = join_dimension(
        candidates_df,
        materialize(duplicates_df.drop("last"), scratch_dir),
        "digest",
        "inner",
    )
    return materialize(matched_df.filter("page_id > refers_to").distinct(), scratch_dir)


def _member_runs(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[dict]:
    """Serialize pages as gzip members and yield them concatenated in runs of similar size."""
    buffer = bytearray()
    for batch in batches:
        for page in batch.to_pylist():
            buffer += gzip_member(_page_record(date, **page))
            if len(buffer) >= _RUN_BYTES:
                yield {"run": [_avoid_trailing_zero(buffer)]}
                buffer.clear()
    if buffer:
        yield {"run": [_avoid_trailing_zero(buffer)]}


def _avoid_trailing_zero(members: bytearray) -> bytes:
    """Strip the trailing zero byte, which the writer's line separator restores.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero, an empty member is appended first.
    """
    return bytes(members + gzip_member(b"") if members[-1] else members)[:-1]


def _page_record(
    date: str,
    page_id: int | None,
    digest: str,
    url: bytes | None,
    payload: bytes,
    refers_to,
) -> bytes:
    fields = {
        "WARC-Type": RESPONSE if refers_to is None else REVISIT,
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or b"about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(payload)
    if refers_to is None:
        return format_record(fields, http_head + payload)
    revisit_fields = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(refers_to, digest),
        "Refers-To-Page-ID": refers_to,
    }
    return format_record(fields | revisit_fields, http_head)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _scan_files(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[dict]:
    entries, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        for entry in _read_entries(file["uri"], file.get("content"), limit):
            entries.append(entry)
            buffered_bytes += entry["length"] + len(entry.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield _as_columns(entries)
                entries, buffered_bytes = [], 0
    yield _as_columns(entries)


def _read_entries(uri: str, content: bytes | None, limit: int) -> Iterator[dict]:
    with _open_uri(uri) if content is None else BytesIO(content) as file:
        for start, end, result in recover_records(file, limit):
            location = {"path": uri, "offset": start, "length": end - start}
            if isinstance(result, CorruptRecordError):
                logger.warning(
                    "%s: quarantined bytes %d to %d: %s", uri, start, end, result
                )
                yield location | {"damage": str(result)}
            else:
                http_head = result.http_head.decode("latin-1")
                yield location | {
                    "fields": result.fields,
                    "http_head": http_head,
                    "payload": result.payload,
                }


def _open_uri(uri: str) -> BinaryIO:
    filesystem, path = FileSystem.from_uri(uri)
    return BufferedReader(filesystem.open_input_file(path), BATCH_BYTES)


def _as_columns(entries: list[dict]) -> dict:
    return {name: [entry.get(name) for entry in entries] for name in _ENTRY_COLUMNS}
