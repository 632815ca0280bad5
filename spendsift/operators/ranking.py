"""Deduplicate, rank and number rows without moving a whole table or group to one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from spendsift.sources.scratch import store
from spendsift.sources.small import literal_table

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the `order_by` columns.

    Using an aggregate reduces a hot key to one row per task before the shuffle, and lets Catalyst
    prune columns that are unused downstream. Rows that tie on `order_by` must be exact duplicates.
    """
    return _one_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the `order_by` columns; see `first_per_key`."""
    return _one_per_key(df, keys, order_by, max_by)


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    sort_key = struct(*order_by)
    agg_exprs = [
        agg_func(column, sort_key).alias(column)
        for column in df.columns
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def most_frequent(column: str) -> Column:
    """Aggregate to the value with the highest `row_count`, breaking ties by smallest value."""
    return min_by(column, struct(-col("row_count"), column))


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top `n` rows with `rank_no` prepended. Each task emits only its local top `n`."""
    rank_no = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank_no.alias("rank_no"), "*")


def number_rows(
    df: DataFrame, *order_by: Column | str, running_sum_of: str | None = None
) -> DataFrame:
    """Add `row_no`, a global 1-based row number under the total ordering `order_by`.

    The table is range-partitioned and each partition is numbered in parallel, then offset by the
    row count of the preceding partitions. If `running_sum_of` names an integer column, also add its
    cumulative sum, computed the same way, as `running_sum` and its overall sum as `grand_total`.
    """
    weight = col(running_sum_of) if running_sum_of else lit(0)
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_row_no = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK) + 1
    # Range boundaries are sampled, so materialize the partitions before counting their rows.
    partitioned = store(
        partitioned.withColumns(
            {"range_no": spark_partition_id(), "row_no": local_row_no}
        )
    )

    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        partitioned.frame.groupBy("range_no").agg(count("*"), F.sum(weight)).collect()
    )
    row_offsets = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=0
    )
    sum_offsets = list(
        accumulate((subtotal for _, _, subtotal in partition_stats), initial=0)
    )
    offsets = literal_table(
        df.sparkSession,
        zip((range_no for range_no, _, _ in partition_stats), row_offsets, sum_offsets),
        "range_no int, rows_before bigint, sum_before bigint",
    )

    numbered = partitioned.frame.join(broadcast(offsets), "range_no")
    numbered = numbered.withColumn("row_no", col("rows_before") + col("row_no"))
    if running_sum_of:
        running_window = Window.partitionBy("range_no").orderBy("row_no")
        numbered = numbered.withColumns(
            {
                "running_sum": col("sum_before") + F.sum(weight).over(running_window),
                "grand_total": lit(sum_offsets[-1]).cast("long"),
            }
        )
    return numbered.drop("range_no", "rows_before", "sum_before")
