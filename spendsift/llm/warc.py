"""Write pages to WARC archives, make the archives splittable, and read them in parallel.

An archive stored as a single gzip stream can only be read sequentially, by one task.
`normalize_archives` decompresses it once, rewrites each record as a separate gzip member, and
writes a sidecar index of their offsets. `read_records` can then distribute any subset of the
records across any number of tasks.

Tasks stream files through PyArrow because Spark has no WARC writer. Each file is written to a
hidden temporary path and renamed on completion. File names and contents are deterministic, so
writes are idempotent when a task is retried or runs twice.
"""

import gzip
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendsift.llm import warc_format
from spendsift.llm.batches import iter_slices
from spendsift.llm.frames import null_to_empty
from spendsift.operators.joins import lookup_join
from spendsift.sources.filesystem import (
    FileSystem,
    escape_glob,
    resolve_arrow_filesystem,
)
from spendsift.sources.raw_files import list_files
from spendsift.sources.scratch import store

SUFFIX, INDEX_SUFFIX = ".warc.gz", ".idx"
RESPONSE, REVISIT = "response", "revisit"
ARCHIVE_BYTES = 1 << 30
INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, url string"
)
_REPORT_SCHEMA = pa.schema(
    {"archive": pa.string(), "n_records": pa.int64(), "error": pa.string()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 2 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 6,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new or empty folder.

    Each archive holds about `archive_bytes` of uncompressed data, in a single gzip stream for the
    best compression. Returns each `archive` with its `n_records`. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest id is written as a response, and
    the others as revisit records that refer to it.

    Null HTML becomes an empty payload, a null URL is written as `about:blank`, and there is no
    payload size limit. Null ids rank lowest. Rows that tie for the largest id, such as duplicate
    rows, are all responses. Other columns are ignored, and empty input writes no archives.
    """
    folder = _reserve_output_folder(pages.sparkSession, folder)
    payloads = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        payloads.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    is_revisit = ~col("original.page_id").eqNullSafe(col("page_id"))
    records = (
        lookup_join(
            payloads, originals.drop("copies"), ["content"], salt_by=["page_id", "url"]
        )
        .sortWithinPartitions("page_id", "url", "content")
        .select(
            "page_id",
            "url",
            "payload",
            when(is_revisit, col("original")).alias("original"),
        )
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_partition, folder, date, archive_bytes, level)
    return store(
        records.mapInArrow(write, from_arrow_schema(_REPORT_SCHEMA))
    ).frame.drop("error")


def normalize_archives(
    spark: SparkSession, source: str, target: str, *, level: int = 6
) -> DataFrame:
    """Rewrite each `*.warc.gz` in `source` to `target` with one gzip member per record.

    `target` must be new or empty. Record bytes and order are preserved regardless of the source's
    member boundaries, and records of any size are streamed. Each archive gets a sidecar index,
    `<archive>.idx`, with one JSON line of `INDEX_SCHEMA` per record. Returns each `archive` with
    its `n_records`, or with an `error` if it is corrupt. A corrupt archive is skipped entirely and
    does not affect the others.
    """
    paths = list_files(spark, source).select("path").where(col("path").endswith(SUFFIX))
    normalize = partial(
        _normalize_partition, _reserve_output_folder(spark, target), level
    )
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    return store(
        partitioned_paths.mapInArrow(normalize, from_arrow_schema(_REPORT_SCHEMA))
    ).frame


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sidecar indexes in a folder, with `archive` as a fully qualified path."""
    reader = spark.read.schema(INDEX_SCHEMA).option("mode", "FAILFAST")
    entries = reader.json(
        escape_glob(folder), pathGlobFilter=f"*{SUFFIX}{INDEX_SUFFIX}"
    )
    prefix = FileSystem(spark, folder).qualified(folder) + "/"
    return entries.withColumn("archive", concat(lit(prefix), "archive"))


def read_records(index: DataFrame) -> DataFrame:
    """Read the record for each `read_index` entry. Filter the index first to read a subset.

    `payload` is the HTTP body, or the whole block for non-HTTP records. `payload_bytes` and
    `payload_digest` (base32 SHA-1) are computed from it. Revisit records have no payload, so both
    values come from their headers. `page_id` and `refers_to` are set by `write_archives` and are
    null in third-party archives; resolve those revisits by joining `refers_to_record` to
    `record_id`.
    """
    # Set the partition count explicitly, or Spark would coalesce the small index partitions.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = "archive", "offset"
    entries = index.select(*sort_keys, "length")
    sorted_entries = entries.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_entries.mapInArrow(_read_members, from_arrow_schema(_RECORD_SCHEMA))


def _reserve_output_folder(spark: SparkSession, folder: str) -> str:
    """Reserve an empty folder with a marker file, so renames only overwrite this job's files."""
    filesystem = FileSystem(spark, folder)
    if filesystem.names_in(folder):
        raise FileExistsError(f"{folder} is not empty.")
    filesystem.touch(f"{folder}/_STARTED")
    return filesystem.qualified(folder)


@contextmanager
def _open_atomic(location: str) -> Iterator[BinaryIO]:
    filesystem, path = resolve_arrow_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.tmp"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _write_partition(
    folder: str,
    date: str,
    archive_bytes: int,
    level: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows].to_pylist()
        for batch in batches
        for rows in iter_slices(batch["payload"])
    )
    records = (_build_page_record(date, **page) for page in chain.from_iterable(chunks))
    for file_index, first_record in zip(count(), records):
        archive = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{file_index:04d}{SUFFIX}"
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        size = 0
        n_records = 0
        with _open_atomic(archive) as stream:
            for record in chain([first_record], records):
                stream.write(compressor.compress(record))
                size, n_records = size + len(record), n_records + 1
                if size >= archive_bytes:
                    break
            stream.write(compressor.flush())
        yield pa.RecordBatch.from_pylist(
            [{"archive": archive, "n_records": n_records}], _REPORT_SCHEMA
        )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = warc_format.payload_digest(payload)

    def make_record_id(page_id: int | None, url: str | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.encode_header_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if not original:
        return warc_format.serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": warc_format.REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(**original),
        "WARC-Refers-To-Target-URI": warc_format.encode_header_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return warc_format.serialize_record(fields | revisit_fields, http_header)


def _normalize_partition(
    target: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source in (path for batch in batches for path in batch["path"].to_pylist()):
        # Spark skips index files with a leading `.` or `_`, and cannot open names containing `:`.
        name = re.sub(
            "^[._]|:", lambda match: f"%{ord(match[0]):X}", source.rpartition("/")[2]
        )
        report = {"archive": f"{target}/{name}"}
        try:
            report["n_records"] = _normalize_archive(source, report["archive"], level)
        except (
            warc_format.MalformedArchive,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as error:
            report["error"] = str(error)
        yield pa.RecordBatch.from_pylist([report], _REPORT_SCHEMA)


def _normalize_archive(source: str, target: str, level: int) -> int:
    filesystem, path = resolve_arrow_filesystem(source)
    name = target.rpartition("/")[2]
    offset = 0
    n_records = 0
    # The index is renamed last, so it never references a missing archive.
    with (
        filesystem.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream,
        _open_atomic(target + INDEX_SUFFIX) as index,
        _open_atomic(target) as archive,
    ):
        for fields, chunks in warc_format.stream_records(
            gzip.GzipFile(fileobj=stream, mode="rb")
        ):
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            length = sum(archive.write(compressor.compress(chunk)) for chunk in chunks)
            length += archive.write(compressor.flush())
            entry = {
                "archive": name,
                "offset": offset,
                "length": length,
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            offset, n_records = offset + length, n_records + 1
        if not n_records:
            raise warc_format.MalformedArchive("the file holds no record")
    return n_records


def _read_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _group_nearby_entries(
        entry for batch in batches for entry in batch.to_pylist()
    ):
        archive, start = group[0]["archive"], group[0]["offset"]
        filesystem, path = resolve_arrow_filesystem(archive)
        with filesystem.open_input_file(path) as stream:
            data = memoryview(
                stream.read_at(group[-1]["offset"] + group[-1]["length"] - start, start)
            )
        members = (
            data[entry["offset"] - start :][: entry["length"]] for entry in group
        )
        records = [
            _parse_record(zlib.decompress(member, _GZIP_WBITS)) for member in members
        ]
        yield pa.RecordBatch.from_pylist(
            [a | b for a, b in zip(group, records)], _RECORD_SCHEMA
        )


def _group_nearby_entries(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group sorted index entries so that each group can be fetched with one bounded range read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["archive"] != group[0]["archive"]
            or entry["offset"] - group[0]["offset"] > _BUFFER_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _parse_record(record: bytes) -> dict:
    fields, rest = warc_format.split_head(record)
    http_fields = {}
    payload = rest[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, payload = warc_format.split_head(payload)
    if fields.get("warc-type") == REVISIT:
        digest_header = fields.get("warc-payload-digest", "")
        digest = (
            digest_header.removeprefix("sha1:")
            if digest_header.startswith("sha1:")
            else None
        )
        payload = None
        size = _parse_int(http_fields.get("content-length"))
    else:
        size = len(payload)
        digest = warc_format.payload_digest(payload)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None
