"""Partition rows into data files so that each source can later be deleted independently."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, pmod, xxhash64

from spendsift.operators.packing import should_pack, repartition_packed
from spendsift.sources.small import literal_table

# A small load is written in parallel only if each task gets at least this many rows.
_MIN_ROWS_PER_TASK = 5_000
# A source gets dedicated files once it reaches both this fraction of a file and this row count.
_MIN_OWN_SHARE, _MIN_OWN_ROWS = 1 / 16, 1_000


def repartition_by_source(
    df: DataFrame,
    records: DataFrame,
    record_count: int,
    rows_per_file: int,
    *,
    pack: bool = True,
) -> DataFrame:
    """Repartition into one partition per data file, each with up to about `rows_per_file` rows.

    A large source gets dedicated files, each holding a range of its rows, so deleting it requires
    no rewrite. Smaller sources share files, and none of them is split across files.

    Source sizes come from `records`, the `record_count` raw records that `df` is derived from,
    because they are cheaper to scan. With `pack`, large inputs are compressed for the shuffle,
    which uses less disk but takes longer.
    """
    spark = df.sparkSession
    rows_per_core = math.ceil(record_count / spark.sparkContext.defaultParallelism)
    rows_per_task = min(rows_per_file, max(rows_per_core, _MIN_ROWS_PER_TASK))
    min_dedicated_rows = max(rows_per_task * _MIN_OWN_SHARE, _MIN_OWN_ROWS)

    # This collects at most 16 rows per full data file, which also bounds the broadcast size.
    source_sizes = (
        records.groupBy("raw_file").count().filter(col("count") >= min_dedicated_rows)
    )
    large_sources = (
        sorted(source_sizes.collect()) if record_count >= min_dedicated_rows else []
    )
    num_shared_partitions = max(
        1,
        math.ceil(
            (record_count - sum(size for _, size in large_sources)) / rows_per_task
        ),
    )
    num_partitions = num_shared_partitions
    assignments = []
    # Spark starts tasks in order, so schedule the largest sources first to avoid stragglers.
    for source, size in sorted(large_sources, key=lambda row: -row["count"]):
        num_files = math.ceil(size / rows_per_task)
        assignments.append(
            (source, num_partitions, num_files, math.ceil(size / num_files))
        )
        num_partitions += num_files

    partition_id = pmod(xxhash64("raw_file"), num_shared_partitions)
    assigned = df
    if assignments:
        schema = "raw_file string, first_task int, pieces int, stretch long"
        assigned = df.join(
            broadcast(literal_table(spark, assignments, schema)), "raw_file", "left"
        )
        partition_id = coalesce(
            expr("first_task + pmod((row_seq - 1) div stretch, pieces)"), partition_id
        )
    if pack and should_pack(record_count):
        return repartition_packed(
            assigned, num_partitions, partition_id.cast("int")
        ).select(*df.columns)
    return assigned.repartitionById(num_partitions, partition_id.cast("int")).select(
        *df.columns
    )
