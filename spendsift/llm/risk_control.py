"""Calibrate the strictness of a set of rules while bounding the false rejection rate.

Based on Angelopoulos et al., "Learn then test" (2021), and Laufer-Goldshtein et al., "Efficiently
controlling multiple risks with Pareto testing" (ICLR 2023). Each rule has levels from 0 (disabled)
to its strictest, and a candidate assigns one level to each rule. Within each stratum:

1. The bad examples and a quarter of the good ones are used to order the Pareto-optimal candidates,
   from the most conservative to the one with the fewest errors.
2. The remaining good examples are held out to compute an exact binomial (Clopper-Pearson) upper
   bound on each candidate's false rejection rate.
3. Candidates are tested in order until a bound exceeds the limit; the last one to pass is selected.

Fixed-sequence testing corrects for the number of candidates, and a Bonferroni correction accounts
for the number of strata. Spark pre-aggregates the labelled examples into counts per combination of
levels, so a stratum's task size does not depend on its number of examples.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from spendsift.sources.scratch import store

MAX_FALSE_REJECTION = 0.05
CONFIDENCE = 0.95
_SPLIT_MODULUS = 4
_BAD, _ORDERING, _HELD_OUT = range(3)


def calibrate_levels(
    examples: DataFrame,
    level_counts: Sequence[int],
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return each `stratum` with its `chosen` rule levels and certified false rejection `bound`.

    `examples` must have a string `stratum`, a unique `example` key, `is_good`, and `levels`. For
    each rule, `levels` holds the lowest level that rejects the example, or one more than the rule's
    entry in `level_counts` if none does. If no candidate can be certified, all levels are 0.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "The rejection limit and the confidence lie strictly between 0 and 1."
        )
    in_ordering_split = pmod(xxhash64("example"), lit(_SPLIT_MODULUS)) == 0
    role = (
        when(~col("is_good"), _BAD)
        .when(in_ordering_split, _ORDERING)
        .otherwise(_HELD_OUT)
    )
    histogram = store(
        examples.groupBy("stratum", role.alias("role"), "levels").count()
    ).frame
    alpha = (1 - confidence) / max(histogram.select("stratum").distinct().count(), 1)

    def calibrate_stratum(table: pa.Table) -> pa.Table:
        levels, bound = _select_levels(table, level_counts, max_false_rejection, alpha)
        return pa.table(
            {"stratum": table["stratum"][:1], "chosen": [levels], "bound": [bound]}
        )

    schema = "stratum string, chosen array<long>, bound double"
    return histogram.groupBy("stratum").applyInArrow(calibrate_stratum, schema)


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= `events`) equals `alpha`."""
    counts = np.arange(events + 1)
    log_coefficients = np.r_[
        0.0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    ]
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_pmf = (
            log_coefficients
            + counts * np.log(rate)
            + (trials - counts) * np.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_pmf).sum() > alpha else (low, rate)
    return high


def _select_levels(
    histogram: pa.Table,
    level_counts: Sequence[int],
    max_false_rejection: float,
    alpha: float,
) -> tuple[list[int], float]:
    shape = [count + 1 for count in level_counts]
    rejected, totals = _count_rejections(histogram, shape)
    selected, certified_bound = 0, 0.0
    for candidate in _pareto_candidates(rejected, shape):
        bound = binomial_upper_bound(
            rejected[_HELD_OUT, candidate], totals[_HELD_OUT], alpha
        )
        if bound > max_false_rejection:
            break
        selected, certified_bound = candidate, bound
    return [int(level) for level in np.unravel_index(selected, shape)], certified_bound


def _count_rejections(
    histogram: pa.Table, shape: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return rejection counts per role and candidate, and total example counts per role."""
    levels = (
        histogram["levels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(shape))
    )
    passed = np.zeros((3, *shape), np.int64)
    # Count each example at the strictest candidate it passes; suffix sums cover more lenient ones.
    passed[histogram["role"].to_numpy(), *(levels - 1).T] = histogram[
        "count"
    ].to_numpy()
    for axis in range(1, passed.ndim):
        passed = np.flip(np.flip(passed, axis).cumsum(axis), axis)
    passed = passed.reshape(3, -1)
    return passed[:, :1] - passed, passed[:, 0]


def _pareto_candidates(rejected: np.ndarray, shape: Sequence[int]) -> np.ndarray:
    """Return the Pareto front, from the most conservative candidate to the lowest-error one."""
    true_rejections = rejected[_BAD]
    false_rejections = rejected[_ORDERING]
    strictness = np.indices(shape).sum(axis=0).ravel()
    order = np.lexsort((strictness, -true_rejections, false_rejections))
    pareto_front = order[
        np.diff(np.maximum.accumulate(true_rejections[order]), prepend=0) > 0
    ]
    gains = np.r_[
        0,
        true_rejections[pareto_front] - _SPLIT_MODULUS * false_rejections[pareto_front],
    ]
    return pareto_front[: gains.argmax()]
