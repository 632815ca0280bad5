"""Split each raw file into batches of consecutive records, the unit in which loads are tracked."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    format_string,
    least,
    lit,
    sequence,
)

from spendsift.defaults import BATCH_ROWS
from spendsift.functions.basic import total
from spendsift.sources.scratch import Stored, store

BATCH_KEY = ("raw_file", "batch_no")


class BatchedRecords(NamedTuple):
    """Records with their batch label in `chunk`, such as `chunk_0000001_0100000.parquet`."""

    records: DataFrame
    record_count: int


def batch_no(batch_rows: int = BATCH_ROWS) -> Column:
    """Return the zero-based index of a record's batch within its file."""
    return expr(f"(row_seq - 1) div {batch_rows:d}")


def summarize_batches(
    records: DataFrame, *extra_aggs: Column, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Return one row per batch with its `chunk` label, `row_count` and any `extra_aggs`."""
    batches = records.groupBy("raw_file", batch_no(batch_rows).alias("batch_no")).agg(
        F.max("row_seq").alias("last_row"), count("*").alias("row_count"), *extra_aggs
    )
    return _with_batch_label(batches, batch_rows)


def derive_batches_from_files(
    files: DataFrame, *, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Return one row per file and batch, like `summarize_batches`, using only `record_count`."""
    last_batch_no = expr(f"(record_count - 1) div {batch_rows:d}")
    row_offset = col("batch_no") * batch_rows
    last_row = least(row_offset + batch_rows, col("record_count"))
    batches = (
        files.filter(col("record_count") > 0)
        .withColumn("batch_no", explode(sequence(lit(0), last_batch_no)))
        .withColumns({"last_row": last_row, "row_count": last_row - row_offset})
    )
    return _with_batch_label(batches, batch_rows)


def _with_batch_label(batches: DataFrame, batch_rows: int) -> DataFrame:
    label = format_string("chunk_%07d_%07d.parquet", "first_row", "last_row")
    first_row = col("batch_no") * batch_rows + 1
    return batches.withColumn("first_row", first_row).withColumn("chunk", label)


def join_batches(
    records: DataFrame, batches: Stored, *, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Inner join records to the given batches, adding the batch columns.

    A batch has at most `batch_rows` records, so large files do not cause join key skew.
    """
    with_batch_no = records.withColumn("batch_no", batch_no(batch_rows))
    return with_batch_no.join(batches.join_side, list(BATCH_KEY))


def label_batches(
    records: DataFrame, *, batch_rows: int = BATCH_ROWS
) -> BatchedRecords:
    """Label each record with its batch."""
    batches = summarize_batches(records, batch_rows=batch_rows).select(
        *BATCH_KEY, "chunk", "row_count"
    )
    batches = store(batches, records=total("row_count"))
    labelled = join_batches(
        records, batches.select(*BATCH_KEY, "chunk"), batch_rows=batch_rows
    )
    return BatchedRecords(labelled.drop("batch_no"), batches.metrics["records"])
