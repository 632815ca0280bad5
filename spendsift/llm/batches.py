"""Helpers for applying vectorized functions to a column in size-bounded Arrow slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendsift.functions.basic import evaluate_once
from spendsift.llm.frames import null_to_empty, unique_column_name

SLICE_BYTES = 1 << 19
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_valid_utf8(column: str) -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(null_to_empty(column))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each slice of `source`.

    Only `source` is sent to Python, and only once, regardless of how the new columns are used.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            for row_slice in iter_slices(batch, slice_bytes):
                columns = zip(compute(batch[row_slice]), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            release_memory()

    temp_col = unique_column_name(df, "computed")
    new_columns = {name: col(temp_col)[name] for name in result_type.names}
    return (
        df.withColumn(temp_col, evaluate_once(compute_udf(source)))
        .withColumns(new_columns)
        .drop(temp_col)
    )


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Return `df` bound to a copy of its session that limits Arrow batches to 4 MiB.

    Batches are held off-heap, adding to the JVM heap growth of a long-running job. The original
    session is not modified. If it already sets a batch size, `df` is returned unchanged.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid4().hex}"
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None):
        return df
    new_session = spark.newSession()
    settings = spark.conf.getAll | {_ARROW_BATCH_BYTES_KEY: "4m"}
    for name, value in settings.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def release_memory() -> None:
    """Release unused Arrow memory to the OS so that reused workers don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous slices of about `size` bytes or list elements, never splitting a value."""
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    slice_ids = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size
    starts = np.flatnonzero(run_start_mask(slice_ids))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask
