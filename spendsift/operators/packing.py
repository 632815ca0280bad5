"""Repartition text-heavy DataFrames by shuffling compressed batches of rows.

Shuffled row by row, purchase text takes over twice the space it takes in a data file. To reduce
shuffle size, rows bound for the same partition are packed into a small Parquet table and sent as a
single binary value.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Below this row count, Python worker overhead outweighs the savings from packing.
_MIN_PACKED_ROWS = 1_000_000
_BUFFER_BYTES = 32 << 20
_BATCH_ROWS = 10_000
_PACK_SCHEMA = "task int, pack binary"
# Each task sorts one range partition, and spills to disk if it does not fit in memory.
_BYTES_PER_RANGE = 96 << 20
_SAMPLE_ROWS = 50_000

Batches = Iterable[pa.RecordBatch]
# Returns the rows sorted by target partition, along with each row's partition ID.
Partitioner = Callable[[pa.Table], tuple[pa.Table, np.ndarray]]


def should_pack(count: int) -> bool:
    """Return whether the row count is large enough to benefit from a packed shuffle."""
    return count >= _MIN_PACKED_ROWS


def repartition_packed(rows: DataFrame, num_partitions: int, task: Column) -> DataFrame:
    """Repartition like `repartitionById`, using a packed shuffle. `task` is the partition ID."""
    return _shuffle_packed(
        rows.select(task.alias("target_task"), "*"),
        _partition_by_first_column,
        num_partitions,
        rows,
    )


def repartition_by_range_packed(
    rows: DataFrame,
    count: int,
    sort_cols: Sequence[str],
    row_bytes: Column,
    *,
    without: Sequence[str],
) -> DataFrame:
    """Range-partition `count` rows into partitions of bounded size, using a packed shuffle.

    Range boundaries are estimated from a sample of the sort keys. Columns in `without` are used
    only for partitioning and are dropped from the result.
    """
    keys = rows.select(*sort_cols, row_bytes.cast("long").alias("row_bytes"))
    sample = keys.sample(min(1.0, _SAMPLE_ROWS / count), seed=0).toArrow()
    sample = sample.take(_sort_indices(sample.select(sort_cols)))
    cumulative_bytes = np.cumsum(sample["row_bytes"].to_numpy()) * (count / len(sample))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores * math.ceil(cumulative_bytes[-1] / _BYTES_PER_RANGE / cores)
    bound_indices = cumulative_bytes.searchsorted(
        np.arange(1, num_partitions) * cumulative_bytes[-1] / num_partitions
    )
    partitioner = partial(
        _partition_by_range, sample.select(sort_cols).take(bound_indices)
    )
    return _shuffle_packed(rows, partitioner, num_partitions, rows.drop(*without))


def iter_tables(
    batches: Batches, size_bytes: int = _BUFFER_BYTES
) -> Iterator[pa.Table]:
    """Buffer record batches and yield them as Arrow tables of roughly `size_bytes` each."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _shuffle_packed(
    rows: DataFrame,
    partitioner: Partitioner,
    num_partitions: int,
    output_template: DataFrame,
) -> DataFrame:
    packed = rows.mapInArrow(
        partial(_pack, partitioner, output_template.columns), _PACK_SCHEMA
    )
    return packed.repartitionById(num_partitions, "task").mapInArrow(
        _unpack, output_template.schema
    )


def _partition_by_first_column(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    sorted_rows = rows.take(pc.sort_indices(rows[0]))
    return sorted_rows.remove_column(0), sorted_rows[0].to_numpy()


def _partition_by_range(
    bounds: pa.Table, rows: pa.Table
) -> tuple[pa.Table, np.ndarray]:
    keys = rows.select(bounds.column_names)
    indices = _sort_indices(pa.concat_tables([bounds.cast(keys.schema), keys]))
    is_row = indices >= len(bounds)
    return rows.take(indices[is_row] - len(bounds)), np.cumsum(~is_row)[is_row]


def _sort_indices(keys: pa.Table) -> np.ndarray:
    """Return sort indices matching Spark's ascending order: bytewise strings, nulls first."""
    sort_keys = [(name, "ascending") for name in keys.column_names]
    return pc.sort_indices(
        keys.combine_chunks(), sort_keys, null_placement="at_start"
    ).to_numpy()


def _pack(partitioner: Partitioner, columns: list[str], batches: Batches) -> Batches:
    for rows, partition_ids in map(partitioner, iter_tables(batches)):
        starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(rows)]):
            sink = pa.BufferOutputStream()
            partition_rows = rows[start:stop].select(columns)
            pq.write_table(
                partition_rows,
                sink,
                compression="zstd",
                compression_level=3,
                write_statistics=False,
            )
            partition_id = pa.array([partition_ids[start]], pa.int32())
            yield pa.record_batch(
                {"task": partition_id, "pack": [sink.getvalue().to_pybytes()]}
            )


def _unpack(batches: Batches) -> Batches:
    for batch in batches:
        for payload in batch["pack"]:
            with pq.ParquetFile(pa.BufferReader(payload.as_buffer())) as parquet_file:
                yield from parquet_file.iter_batches(_BATCH_ROWS, use_threads=False)
