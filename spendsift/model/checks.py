"""Rule-based validation of model classifications, and calibration metrics from the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    when,
)

from spendsift.columns import LEVELS, UNCLASSIFIED
from spendsift.functions.basic import percent
from spendsift.functions.paths import truncate_path, format_path
from spendsift.model.replies import parse_audits
from spendsift.operators.ranking import last_per_key
from spendsift.sources.taxonomy import Taxonomy


def _with_taxonomy_depth(results: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return successful results with their path (`names`), `depth`, and taxonomy `known_depth`."""
    with_paths = results.filter(col("status") == "ok").withColumns(
        {"names": truncate_path(array(*LEVELS), UNCLASSIFIED), "known_depth": lit(0)}
    )
    nodes = broadcast(taxonomy.node_table.select(col("names").alias("node")))
    for depth in range(1, len(LEVELS) + 1):
        with_paths = (
            with_paths.join(nodes, F.slice("names", 1, depth) == col("node"), "left")
            .withColumn("known_depth", coalesce(array_size("node"), "known_depth"))
            .drop("node")
        )
    return with_paths.withColumn("depth", array_size("names"))


def check_paths(results: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Flag successful results with a path gap, an unknown path, or an inconsistent confidence."""
    num_classified_levels = array_size(array_remove(array(*LEVELS), UNCLASSIFIED))
    has_gap = num_classified_levels > col("depth")
    known_path = col("known_depth") == col("depth")
    hard_fail = has_gap | ~known_path
    confidence = col("confidence")
    confidence_flag = (
        when((confidence < 0.40) & (num_classified_levels > 0), "INCONSISTENT")
        .when((confidence >= 0.90) & hard_fail, "OVERCONFIDENT")
        .when((confidence < 0.50) & ~hard_fail, "CONSERVATIVE")
        .otherwise("OK")
    )
    return _with_taxonomy_depth(results, taxonomy).select(
        *results.columns,
        "depth",
        has_gap.alias("has_gap"),
        known_path.alias("known_path"),
        hard_fail.alias("hard_fail"),
        confidence_flag.alias("confidence_flag"),
    )


def find_unknown_categories(results: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Aggregate the first unknown category in each path, as candidates to add to the taxonomy."""
    return (
        _with_taxonomy_depth(results, taxonomy)
        .filter(col("known_depth") < col("depth"))
        .groupBy(
            format_path(F.slice("names", lit(1), col("known_depth"))).alias(
                "parent_path"
            ),
            get("names", "known_depth").alias("new_name"),
            (col("known_depth") + 1).alias("depth"),
        )
        .agg(
            count("*").alias("reply_count"),
            count_distinct("panel").alias("panel_count"),
            F.min("panel").alias("example_panel"),
        )
    )


def audit_calibration(results: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Summarize each reply's latest audit by confidence band, for tuning the audit threshold."""
    latest_audits = last_per_key(audit_log, ["reply_id"], ["replied_at", "audit_id"])
    audits = parse_audits(latest_audits).filter("parsed")
    audits = audits.select("reply_id", "is_valid", "verdict", "has_correction")
    confidence = col("confidence")
    band = (
        when(confidence >= 0.90, "exact")
        .when(confidence >= 0.70, "strong")
        .when(confidence >= 0.50, "plausible")
        .otherwise("weak")
    )
    return (
        results.filter(col("status") == "ok")
        .select("reply_id", band.alias("band"))
        .join(audits, "reply_id", "left")
        .groupBy("band")
        .agg(
            count("*").alias("reply_count"),
            count("verdict").alias("reviewed_count"),
            count_if("is_valid").alias("valid_count"),
            count_if(col("verdict") == "HARD_FAIL").alias("hard_fail_count"),
            count_if(~col("is_valid") & col("has_correction")).alias("corrected_count"),
        )
        .withColumn("valid_pct", percent(col("valid_count"), col("reviewed_count")))
    )
