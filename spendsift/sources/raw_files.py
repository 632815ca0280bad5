"""Read raw export files into DataFrames with one row per file or one row per record.

A DataFrame of files has the file name in `raw_file`, and either `file_bytes` or a `path` from which
a task streams a file of any size. Gzip is not splittable, so a single task decompresses and
validates each file once; its record blocks are materialized and then parsed in parallel.
"""

import hashlib
import io
from collections import defaultdict, deque
from collections.abc import Iterator
from contextlib import closing
from datetime import datetime
from functools import partial
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    md5,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendsift.columns import RECORD_FIELDS
from spendsift.functions.basic import total
from spendsift.operators.joins import lookup_join, rebalance
from spendsift.sources import export_format
from spendsift.sources.extra_columns import collect_distinct_names
from spendsift.sources.filesystem import FileSystem, resolve_arrow_filesystem
from spendsift.sources.parts import PartedTable
from spendsift.sources.scratch import new_scratch_path
from spendsift.sources.small import iter_batches, literal_table

SUFFIX = ".csv.gz"
SEPARATOR = ";"
FILES_PER_PAGE = 20_000

# Columns beyond the required three are stored in `extras`, so all files share one schema.
RECORD_SCHEMA = (
    "raw_file string, row_seq bigint, id string, panel string, designation string,"
    " extras map<string,string>"
)
_LISTING_SCHEMA = "raw_file string, size_bytes long"
_VALIDATION_FIELDS = {
    "status": pa.string(),
    "column_names": pa.list_(pa.string()),
    "record_count": pa.int64(),
}
_FILE_FIELDS = {
    "raw_file": pa.string(),
    "md5": pa.string(),
    "previous_md5": pa.string(),
    **_VALIDATION_FIELDS,
}
# Each file yields its block rows, then one validation result, which is the only row with a status.
_DECODED_SCHEMA = pa.schema(
    {**_FILE_FIELDS, "first_row": pa.int64(), "text": pa.binary()}
)
# By default, Parquet checks the row group size too infrequently for megabyte-sized rows.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 64 << 10
# Each Arrow batch and each parse has a fixed overhead, so small files are processed in chunks.
_BUNDLE_BYTES, _BUNDLE_ROWS = 1 << 20, 1_000


class RawScan(NamedTuple):
    """A scan result: each file's checksum and validation result, and the valid files' blocks."""

    files: DataFrame
    refused_count: int
    blocks: DataFrame
    separator: str

    @property
    def records(self) -> DataFrame:
        return self.records_where(lit(True))

    def records_where(self, file_filter: Column) -> DataFrame:
        """Parse the records of only those files whose `raw_file` matches the filter."""
        parse_batches = partial(_parse_block_batches, self.separator)
        return self.blocks.where(file_filter).mapInArrow(parse_batches, RECORD_SCHEMA)


def fingerprint(files: DataFrame) -> DataFrame:
    """Add the `md5` and `size_bytes` of each file's raw, still compressed bytes."""
    size = octet_length("file_bytes").cast("long")
    return files.withColumns({"md5": md5("file_bytes"), "size_bytes": size})


def list_files(
    spark: SparkSession,
    folder: str,
    *,
    modified_after: datetime | None = None,
    page_files: int = FILES_PER_PAGE,
) -> DataFrame:
    """List `raw_file`, `path` and `size_bytes` for a folder's files, even empty and hidden ones.

    The listing is written to a scratch table in pages of `page_files`, so it scales to any number
    of files. A checksum requires a full read; use `modified_after` to skip files known to be old.
    """
    fs = FileSystem(spark, folder)
    cutoff = modified_after.timestamp() if modified_after else -np.inf
    entries = (entry[:2] for entry in fs.files_in(folder) if entry.modified_s > cutoff)
    listing = PartedTable(spark, new_scratch_path(spark, "listing"), _LISTING_SCHEMA)
    for page in iter_batches(entries, page_files):
        listing.write(literal_table(spark, page, _LISTING_SCHEMA).coalesce(1))
    path = concat(lit(f"{fs.qualified(folder)}/"), "raw_file")
    return listing.read().select("raw_file", path.alias("path"), "size_bytes")


def check_files(files: DataFrame, *, separator: str = SEPARATOR) -> DataFrame:
    """Validate files, replacing `file_bytes` with `status`, `column_names` and `record_count`.

    The status is the first match among `ignored` (wrong suffix), `unreadable` (invalid gzip or
    UTF-8), `missing_columns`, `malformed` (too many fields or an unclosed quote) and `ok`. The
    other two columns are only set for `ok` files.
    """

    def validate(names: pa.Array, contents: pa.Array, paths: pa.Array) -> pa.Array:
        decoded_files = (
            _decode(*file, None, separator, False)
            for file in _rows(names, contents, paths)
        )
        return pa.array(
            [deque(rows, maxlen=1).pop() for rows in decoded_files],
            pa.struct(_VALIDATION_FIELDS),
        )

    validate_udf = arrow_udf(
        validate, from_arrow_schema(pa.schema(_VALIDATION_FIELDS))
    ).asNondeterministic()
    validated_files = files.withColumn(
        "verdict", validate_udf(*_decode_input_columns(files)[:3])
    )
    return validated_files.select("*", "verdict.*").drop("file_bytes", "verdict")


def scan_files(files: DataFrame, *, separator: str = SEPARATOR) -> RawScan:
    """Checksum, validate and read files, decompressing each once. File names must be unique.

    A file whose checksum matches the optional `previous_md5` column is marked ok without being
    decompressed, and yields no records. Records are numbered from 1 within each file. Fields are
    resolved from each file's own header and kept as strings; missing ones are empty, never null.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for file in _iter_rows(batches)
            for row in _decode(*file, separator, True)
        )
        return (
            pa.RecordBatch.from_pylist(chunk, _DECODED_SCHEMA)
            for chunk in _chunk_rows(rows)
        )

    spark = files.sparkSession
    input_df = (
        _repartition_by_size(files) if "path" in files.columns else files
    ).select(_decode_input_columns(files))
    decoded = PartedTable(
        spark, new_scratch_path(spark, "exports"), **_LARGE_ROW_OPTIONS
    ).store(
        input_df.mapInArrow(decode_batches, from_arrow_schema(_DECODED_SCHEMA)),
        refused=count_if(_is_refused()),
    )
    validated_files = decoded.frame.where(isnotnull("status")).select(*_FILE_FIELDS)
    blocks = decoded.frame.where(isnull("status"))
    if refused_count := decoded.metrics["refused"]:
        # A file may fail validation after some of its blocks have already been written.
        blocks = lookup_join(
            blocks,
            select_refused_files(validated_files),
            ["raw_file"],
            "left_anti",
            salt_by=["first_row"],
        )
    blocks = blocks.select(
        "raw_file", "column_names", "first_row", "record_count", "text"
    )
    return RawScan(
        validated_files, refused_count, rebalance(blocks, decoded.size_bytes), separator
    )


def read_records(files: DataFrame, *, separator: str = SEPARATOR) -> DataFrame:
    """Run `scan_files` and return only the records."""
    return scan_files(files, separator=separator).records


def scan_folder(
    spark: SparkSession,
    folder: str,
    *,
    separator: str = SEPARATOR,
    refused_files: PartedTable | None = None,
) -> RawScan:
    """Read a folder's valid exports and report refused files, by default to a scratch table."""
    scan = scan_files(list_files(spark, folder), separator=separator)
    report_refused_files(
        scan, refused_files or PartedTable(spark, new_scratch_path(spark, "refused"))
    )
    return scan


def select_refused_files(validated_files: DataFrame) -> DataFrame:
    """Return (raw_file, status) for files that have the export suffix but failed validation."""
    return validated_files.where(_is_refused()).select("raw_file", "status")


def report_refused_files(
    scan: RawScan, table: PartedTable, run_id: str | None = None
) -> None:
    """Publish the name and status of every refused file, if there are any."""
    if scan.refused_count:
        refused_df = select_refused_files(scan.files).withColumn(
            "run_id", lit(run_id).cast("string")
        )
        table.report(refused_df, "refused raw files")


def _is_refused() -> Column:
    return ~col("status").isin("ok", "ignored")


def _decode_input_columns(files: DataFrame) -> list[Column]:
    """Return the columns for the leading arguments of `_decode`, using null for missing ones."""
    column_types = {
        "raw_file": "string",
        "file_bytes": "binary",
        "path": "string",
        "previous_md5": "string",
    }
    return [
        col(name) if name in files.columns else lit(None).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    ]


def _repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition by total file size, since Spark only sees the size of the tiny listing itself."""
    estimated_bytes = files.agg(total(col("size_bytes") + _OPEN_COST_BYTES)).first()[0]
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(
        max(parallelism, estimated_bytes // _TASK_BYTES), "raw_file"
    )


class _HashingReader:
    """A file reader that computes an MD5 checksum of exactly the bytes it returns."""

    def __init__(self, file_bytes: bytes | None, path: str | None):
        self._md5 = hashlib.md5()
        self._stream: BinaryIO = io.BytesIO(file_bytes)
        if file_bytes is None and path is not None:
            filesystem, fs_path = resolve_arrow_filesystem(path)
            self._stream = filesystem.open_input_stream(
                fs_path, compression=None, buffer_size=1 << 20
            )

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self._md5.update(data)
        return data

    def digest(self) -> str:
        """Consume the rest of the stream and return the hex digest of the whole file."""
        deque(iter(partial(self.read, 1 << 20), b""), maxlen=0)
        return self._md5.hexdigest()

    def close(self) -> None:
        self._stream.close()


def _decode(
    raw_file: str,
    file_bytes: bytes | None,
    path: str | None,
    previous_md5: str | None,
    separator: str,
    with_text: bool,
) -> Iterator[dict]:
    """Yield one file's blocks and then its validation result, as `_DECODED_SCHEMA` rows."""
    result = {"raw_file": raw_file, "previous_md5": previous_md5, "status": "ok"}
    if not raw_file.endswith(SUFFIX):
        yield result | {"status": "ignored"}
        return
    if previous_md5:
        with closing(_HashingReader(file_bytes, path)) as reader:
            if reader.digest() == previous_md5:
                yield result | {"md5": previous_md5}
                return
    with closing(_HashingReader(file_bytes, path)) as reader:
        try:
            for block in export_format.cut(reader, separator, with_text=with_text):
                if block.record_count:
                    yield {
                        "raw_file": raw_file,
                        "column_names": block.header,
                        **block._asdict(),
                    }
            count = block.first_row - 1 + block.record_count
            result |= {"column_names": block.header, "record_count": count}
        except export_format.Refused as error:
            result["status"] = str(error)
        except OverflowError as error:
            raise OverflowError(f"{raw_file}: {error}") from None
        yield result | {"md5": reader.digest()}


def _rows(*columns: pa.Array) -> Iterator[list]:
    """Convert rows to Python values lazily, since each row may hold a whole file."""
    return ([value.as_py() for value in row] for row in zip(*columns))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return (row for batch in batches for row in _rows(*batch.columns))


def _chunk_rows(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Group rows into chunks, flushing when the `text` size or the row count reaches its limit."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += len(row.get("text", b""))
        if size >= _BUNDLE_BYTES or len(chunk) >= _BUNDLE_ROWS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _parse_block_batches(
    separator: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        dict(zip(batch.schema.names, row))
        for batch in batches
        for row in _rows(*batch.columns)
    )
    for chunk in _chunk_rows(rows):
        blocks_by_header = defaultdict(list)
        for block in chunk:
            blocks_by_header[tuple(block["column_names"])].append(block)
        for header, blocks in blocks_by_header.items():
            yield _parse_blocks(blocks, list(header), separator)


def _parse_blocks(
    blocks: list[dict], header: list[str], separator: str
) -> pa.RecordBatch:
    """Concatenate and parse blocks that share a header. Safe because blocks hold whole records."""
    file_names, first_rows, counts, texts = (
        [block[field] for block in blocks]
        for field in ("raw_file", "first_row", "record_count", "text")
    )
    columns = export_format.split_fields(b"".join(texts), header, separator)
    required = {name: columns.pop(name) for name in RECORD_FIELDS}
    block_indices = np.repeat(np.arange(len(blocks)), counts)
    row_offsets = first_rows - (np.cumsum(counts) - counts)
    return pa.record_batch(
        {
            "raw_file": pa.array(file_names).take(block_indices),
            "row_seq": np.arange(len(block_indices)) + row_offsets[block_indices],
            **required,
            "extras": _to_map_array(columns, len(block_indices)),
        }
    )


def _to_map_array(columns: dict[str, pa.Array], count: int) -> pa.Array:
    """Build one map per row, keyed by column name, or nulls if there are no columns."""
    if not columns:
        return pa.nulls(count, pa.map_(pa.string(), pa.string()))
    row_idx, col_idx = np.divmod(np.arange(count * len(columns)), len(columns))
    values = pa.concat_arrays(list(columns.values())).take(col_idx * count + row_idx)
    offsets = np.arange(count + 1) * len(columns)
    return pa.MapArray.from_arrays(
        offsets, pa.array(list(columns)).take(col_idx), values
    )


def extra_column_names(validated_files: DataFrame) -> list[str]:
    """Return the sorted names of all non-required columns found in any valid file."""

    @arrow_udf("array<string>")
    def unique_names(headers: pa.Array) -> pa.Array:
        return pa.array(
            map(export_format.unique_names, headers.to_pylist()), headers.type
        )

    headers = (
        validated_files.where(isnotnull("column_names"))
        .select("column_names")
        .distinct()
    )
    return sorted(
        collect_distinct_names(headers, unique_names("column_names"))
        - set(RECORD_FIELDS)
    )
