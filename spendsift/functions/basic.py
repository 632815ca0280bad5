"""General-purpose column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    transform,
    try_divide,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a new column's expression so that it is evaluated once per row.

    Catalyst inlines a column's expression into every downstream filter on that column, but does not
    inline generators.
    """
    return explode(array(value))


def isolate_codegen(value: Column) -> Column:
    """Compile a long, deterministic expression into its own method within a projection.

    Whole-stage codegen fuses a stage into one method, and the JVM does not JIT-compile methods over
    8,000 bytes. Subexpression elimination extracts an expression that occurs twice into a separate
    method, and still evaluates it only once.
    """
    return greatest(value, value)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true when at least one of the conditions is true."""
    return reduce(or_, conditions)


def percent(part: Column, whole: Column | int) -> Column:
    """Return `part` as an unrounded percentage of `whole`, or null when `whole` is 0."""
    return try_divide(part * 100.0, lit(whole))


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return a percentage in audit trail format: rounded half-even to 2 decimals, 0 if `whole` is 0."""
    return coalesce(bround(percent(part, whole), 2), lit(0.0))


def total(values: Column | str) -> Column:
    """Sum `values`, returning 0 instead of null when there are none."""
    return coalesce(F.sum(values), lit(0))


def weighted_count_if(condition: Column) -> Column:
    """Compute `count_if` on a pre-aggregated table, weighting each row by `row_count`."""
    return total(when(condition, col("row_count")))
