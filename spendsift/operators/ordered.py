"""Cumulative computations over a total order, without moving a whole table or key to one task.

Rows are range-partitioned by the sort order, with bounds sampled from the data. Each range is
windowed independently, and only one value per range is carried over to later ranges. The sort keys
must uniquely identify each row, and the input must not have a `range_no` column.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from numbers import Number
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    split,
    struct,
    when,
)

from spendsift.functions.basic import total
from spendsift.sources.scratch import Stored, store

SortOrder = Sequence[Column | str]


class RunningSums(NamedTuple):
    """A DataFrame with running sum columns, and the grand total of each."""

    frame: DataFrame
    totals: dict[str, Number]


def running_sums(frame: DataFrame, order: SortOrder, **sums: str) -> RunningSums:
    """Add an inclusive running sum for each `output_name=input_column` keyword argument.

    Input columns must be long or decimal, so that the sums do not depend on the range bounds.
    """
    ranges = _materialize_ranges(frame, order).frame
    subtotals = [total(column).alias(name) for name, column in sums.items()]
    # Collects only one row per shuffle partition.
    subtotals_by_range = {
        row.range_no: row
        for row in ranges.groupBy("range_no").agg(*subtotals).collect()
    }
    ordered_subtotals = [
        subtotals_by_range.get(n)
        for n in range(max(subtotals_by_range, default=-1) + 1)
    ]

    sum_columns, totals = {}, {}
    for name, column in sums.items():
        dtype = frame.schema[column].dataType.simpleString()
        offsets = list(
            accumulate(
                (row[name] if row else 0 for row in ordered_subtotals), initial=0
            )
        )
        local_sum = (
            F.sum(coalesce(column, lit(0))).over(_cumulative_window(order)).cast(dtype)
        )
        sum_columns[name], totals[name] = (
            _lookup_range_value(offsets, dtype) + local_sum
        ).cast(dtype), offsets[-1]
    return RunningSums(ranges.withColumns(sum_columns).drop("range_no"), totals)


def forward_fill(frame: DataFrame, order: SortOrder, column: str) -> DataFrame:
    """Fill nulls in `column` with the last preceding non-null value, across range boundaries."""
    has_value = isnotnull(column)
    range_no = col("range_no")
    ranges = _materialize_ranges(
        frame,
        order,
        last=F.max(range_no),
        giving=collect_set(when(has_value, range_no)),
    )
    # Carry each range's last non-null value forward, up to and including the next range with one.
    num_ranges = (ranges.metrics["last"] or 0) + 1
    next_non_null_range = dict(
        pairwise([*sorted(ranges.metrics["giving"]), num_ranges])
    )
    target_ranges = sequence(
        range_no + 1,
        _lookup_range_value(
            (next_non_null_range.get(n, n) for n in range(num_ranges)), "int"
        ),
    )
    last_row = max_by(struct(*frame.columns), struct(*order)).alias("row")
    carryover_rows = (
        ranges.frame.filter(has_value)
        .groupBy(range_no)
        .agg(last_row)
        .select(
            "row.*",
            explode(target_ranges).alias("range_no"),
            lit(True).alias("is_copy"),
        )
    )
    return (
        ranges.frame.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumn(
            column, last(column, ignorenulls=True).over(_cumulative_window(order))
        )
        .filter(isnull("is_copy"))
        .select(*frame.columns)
    )


def _materialize_ranges(
    frame: DataFrame, order: SortOrder, **metrics: Column
) -> Stored:
    """Range-partition and materialize the rows, since sampled bounds can change on recompute."""
    partitioned = frame.repartitionByRange(*order).withColumn(
        "range_no", spark_partition_id()
    )
    return store(partitioned, **metrics)


def _cumulative_window(order: SortOrder) -> WindowSpec:
    window = Window.partitionBy("range_no").orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _lookup_range_value(values: Iterable[Number], dtype: str) -> Column:
    """Index `values` by `range_no`, using a constant array built with a single `lit` call."""
    values_array = split(lit(",".join(map(str, values))), ",").cast(f"array<{dtype}>")
    return values_array[col("range_no")]
