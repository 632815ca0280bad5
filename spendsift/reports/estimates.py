"""Approximate, sketch-based reports for when exact aggregation is too expensive.

Each shuffles one bounded-size sketch per group and task instead of the raw values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    least,
    percentile_approx,
    spark_partition_id,
)

from spendsift.defaults import MAX_TOKENS

_PERCENTILES = (25, 50, 75, 90, 95, 99)


def estimate_distinct_designations(
    gold_df: DataFrame, *, precision_bits: int = 14
) -> DataFrame:
    """Return each panel's row count and a HyperLogLog estimate of its distinct designations.

    The default precision has a standard error of 0.8%. Sketches start in sparse mode, so the many
    rare panels take only a few bytes each and their estimates are practically exact.
    """
    estimate = hll_sketch_estimate(hll_sketch_agg("designation_clean", precision_bits))
    return gold_df.groupBy("panel_clean").agg(
        count("*").alias("row_count"),
        least(estimate, count("*")).alias("designation_estimate"),
    )


def token_quantiles(
    silver_df: DataFrame, *, max_tokens: int = MAX_TOKENS, accuracy: int = 2_000
) -> DataFrame:
    """Estimate token count quantiles per top-level category, to evaluate gold's token limit.

    The rank error is at most 1/accuracy.
    """
    fractions = [percentile / 100 for percentile in _PERCENTILES]
    category_stats_df = (
        silver_df.filter(isnotnull("panel_clean"))
        .groupBy("category_l1")
        .agg(
            count("*").alias("row_count"),
            count_if(col("token_count") > max_tokens).alias("over_limit_rows"),
            percentile_approx("token_count", fractions, accuracy).alias("quantiles"),
        )
    )
    quantile_columns = {
        f"p{p}": col("quantiles")[index] for index, p in enumerate(_PERCENTILES)
    }
    return category_stats_df.withColumns(quantile_columns).drop("quantiles")


def frequent_panels(
    records_df: DataFrame, *, min_share: float = 0.002, sketches_per_merge: int = 1_000
) -> DataFrame:
    """Return every panel with at least `min_share` of the records, and none below half that share.

    Uses a single-pass frequent-items sketch whose error is below 3.5 divided by its counter count.
    The sketch is sized to keep the error under a quarter of `min_share`, and the threshold is midway
    between the two bounds. Per-task sketches are merged in groups first so no task receives them all.
    """
    num_counters = round(20 / min_share)
    top_k = round(2 / min_share)
    merge_group = floor(spark_partition_id() / sketches_per_merge)
    sketches_df = (
        records_df.filter(isnotnull("panel_clean"))
        .select("panel_clean", merge_group.alias("group"))
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(panel_clean, {num_counters})").alias(
                "sketch"
            ),
            count("*").alias("row_count"),
        )
    )
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    # Group by an always-true key so that empty input yields no rows instead of an empty sketch.
    merged_df = sketches_df.groupBy(col("group") >= 0).agg(
        top_items.alias("items"), F.sum("row_count").alias("total_rows")
    )
    panels_df = merged_df.select(
        inline("items").alias("panel_clean", "row_estimate"), "total_rows"
    )
    return panels_df.filter(col("row_estimate") >= 0.75 * min_share * col("total_rows"))
