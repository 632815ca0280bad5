"""Text cleaning as a sequence of steps, some of which are applied conditionally."""

from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from spendsift.functions.basic import evaluate_once


class Step(NamedTuple):
    """A text transformation. If `only_if` is set, only values matching that predicate are rewritten."""

    rewrite: Callable[[Column], Column]
    only_if: Callable[[Column], Column] | None = None


def apply_steps(
    df: DataFrame, input_col: str, output_col: str, steps: Sequence[Step]
) -> DataFrame:
    """Apply all steps to `input_col` and store the result in `output_col`.

    A conditional step references its input three times, so nesting them in one expression would
    triple the work at each step. Instead, each conditional step starts a new projection, and
    Spark's generated code holds the intermediate text in a variable.
    """
    for projection in _build_projections(
        df.sparkSession.sparkContext, input_col, output_col, tuple(steps)
    ):
        df = df.withColumn(output_col, projection)
    return df


# Building the expressions takes hundreds of JVM calls, and every load and micro-batch needs them.
# They are bound to one JVM, so the SparkContext is part of the cache key.
@lru_cache(maxsize=64)
def _build_projections(
    _context: SparkContext, input_col: str, output_col: str, steps: tuple[Step, ...]
) -> list[Column]:
    projections, text = [], col(input_col)
    for rewrite, only_if in steps:
        if only_if is None:
            text = rewrite(text)
            continue
        projections.append(text)
        text = col(output_col)
        text = when(only_if(text), rewrite(text)).otherwise(text)
    return [*projections, evaluate_once(text)]
