"""Helpers for moving small data, such as configuration, between the driver and Spark."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendsift.sources.filesystem import escape_glob


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds `limit` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}.")
    return rows


def iter_batches(items: Iterable, batch_size: int) -> Iterator[list]:
    """Lazily yield lists of at most `batch_size` items, for inputs that may not fit in memory."""
    iterator = iter(items)
    while batch := list(islice(iterator, batch_size)):
        yield batch


def read_text(spark: SparkSession, path: str) -> str:
    """Read a configuration file, or a directory's only file, stripping any byte-order mark."""
    files = spark.read.text(escape_glob(path), wholetext=True)
    text = "".join(row.value for row in collect_at_most(files, 1, f"file in {path}"))
    return text.removeprefix("\N{BYTE ORDER MARK}")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame embedded in the query plan, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
