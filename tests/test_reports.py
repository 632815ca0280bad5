import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, lit, log2, sqrt, when
from spendsift.plans.publish import publish_breakdown, publish_dashboard
from spendsift.reports import estimates, quality
from spendsift.sources.small import literal_table
from spendsift.sources.tables import SCHEMAS
from tests.builders import gold, records, taxonomy, collect_tuples, words


def test_rates_round_half_to_even(spark):
    run_log = [
        ("a", "f", "c", 800, 799, 1),
        ("b", "f", "c", 800, 797, 3),
        ("c", "f", "c", None, None, None),
    ]
    run_log = literal_table(
        spark, [(*row, *[None] * 5) for row in run_log], SCHEMAS["run_log"]
    )
    assert dict(
        collect_tuples(quality.run_summary(run_log), "run_id", "rejection_rate_pct")
    ) == {
        "a": 0.12,
        "b": 0.38,
        "c": 0.0,
        "": 0.25,
    }


def test_detects_run_log_anomalies(spark):
    valid_metrics = (5, 4, 1, 20.0, 1, 1, 2, 0.5)
    run_log = [
        ("r", "f", "sound", *valid_metrics),
        ("r", "f", "wrong", 6, *valid_metrics[1:]),
    ]
    run_log += [(run_id, "f", "twice", *valid_metrics) for run_id in "rs"] + [
        ("r", "f", "cut", *valid_metrics[:-1], None)
    ]
    assert collect_tuples(
        quality.run_log_anomalies(literal_table(spark, run_log, SCHEMAS["run_log"]))
    ) == [
        ("f", "cut", 1, 1, 1, 0),
        ("f", "twice", 2, 2, 0, 0),
        ("f", "wrong", 1, 1, 0, 1),
    ]


def test_null_marker_categories_are_disjoint(spark):
    values = [None, "", "\xa0N/A ", "???", "(-)", "nùll", "NA", ".", "---"]
    profile_df = quality.null_marker_profile(
        records(spark, {"a": [("1", "p", v) for v in values]})
    )
    assert collect_tuples(profile_df)[0] == ("a", "designation", 9, 1, 2, 3)


def test_distinct_estimates_are_within_tolerance_across_cardinalities(spark):
    size_bucket = floor(log2(col("id")))
    df = spark.range(1, 1 << 18).select(
        size_bucket.cast("string").alias("panel_clean"),
        floor(col("id") / 2).cast("string").alias("designation_clean"),
    )
    for _, row_count, estimate in collect_tuples(
        estimates.estimate_distinct_designations(df)
    ):
        assert estimate == pytest.approx(math.ceil(row_count / 2), rel=0.03)


def test_quantile_estimates_are_within_rank_error(spark):
    df = spark.range(100_000, numPartitions=7).select(
        lit("p").alias("panel_clean"),
        lit("a").alias("category_l1"),
        (col("id") * 7919 % 100_000).alias("token_count"),
    )
    actual = estimates.token_quantiles(df).first()
    assert actual[:3] == ("a", 100_000, 99_699)
    assert actual[3:] == pytest.approx(
        [1000 * p for p in (25, 50, 75, 90, 95, 99)], abs=100
    )


@pytest.mark.parametrize("sketches_per_merge", [2, 1_000])
def test_frequent_panels_finds_heavy_hitters_in_long_tailed_data(
    spark, sketches_per_merge
):
    total = 300_000
    panel = when(col("id") % 2 == 0, floor(sqrt(col("id") / 2))).otherwise(-col("id"))
    df = spark.range(total, numPartitions=5).select(
        panel.cast("string").alias("panel_clean")
    )
    exact_counts = Counter(str(math.isqrt(n)) for n in range(total // 2))
    frequent_df = estimates.frequent_panels(df, sketches_per_merge=sketches_per_merge)
    approx_counts = dict(collect_tuples(frequent_df, "panel_clean", "row_estimate"))
    assert {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    } <= set(approx_counts)
    assert all(exact_counts[name] >= 0.001 * total for name in approx_counts)
    assert all(
        abs(estimate - exact_counts[name]) <= 0.001 * total
        for name, estimate in approx_counts.items()
    )


def test_breakdown_distinguishes_empty_values_from_subtotals(
    spark, warehouse, written_plans
):
    with pytest.raises(FileNotFoundError):
        publish_breakdown(warehouse)
    rows = [
        ("rule", "", "pneu", "Pneu", 10),
        ("rule", "", "pneu", "Pneu", 11),
        ("rule", None, "pneus", "Pneu", 150),
        ("model", "Cuisine", "sel", "Sel", 151),
    ]
    columns = (
        "origin string, category_l1 string, panel_clean string, panel_canonical string"
    )
    warehouse.enriched_gold.write(
        literal_table(spark, rows, f"{columns}, token_count long")
    )
    report_df = publish_breakdown(warehouse)
    assert collect_tuples(report_df.filter("subtotal_no >= 5")) == [
        (5, "", None, "", 1, 1, 1, 150, 25),
        (5, "", "", "", 2, 1, 1, 10.5, 50),
        (5, "", "Cuisine", "", 1, 1, 1, 151, 25),
        (6, "", "", "1-10", 1, 1, 1, 10, 25),
        (6, "", "", "11-50", 1, 1, 1, 11, 25),
        (6, "", "", "51-150", 1, 1, 1, 150, 25),
        (6, "", "", ">150", 1, 1, 1, 151, 25),
        (7, "", "", "", 4, 3, 2, 80.5, 100),
    ]
    assert written_plans[-1].count("Expand") == 1
