"""Group the misspelt and plural variants of a panel under its most frequent spelling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    first,
    isnotnull,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    overlay,
    posexplode,
    when,
    xxhash64,
)

from spendsift.functions.text import char_ngrams
from spendsift.operators.components import connected_components
from spendsift.operators.gold import aggregate_counts
from spendsift.operators.joins import lookup_join, rebalance
from spendsift.operators.ranking import most_frequent
from spendsift.sources.scratch import store

_NO_DELETION = 0


def group_spelling_variants(gold_df: DataFrame, *, min_length: int = 5) -> DataFrame:
    """Return each panel with its group's most frequent spelling (`leader`), panel count and row count.

    Panels of at least `min_length` code points are linked when they differ by one insertion,
    deletion or substitution. Edits involving a digit are excluded, so model numbers are not merged.
    Each group is a connected component of the resulting graph.
    """
    panels = store(
        aggregate_counts(gold_df, "panel_clean").withColumn(
            "node", monotonically_increasing_id()
        )
    )
    eligible_df = panels.frame.filter(length("panel_clean") >= min_length)
    components_df = connected_components(
        _build_variant_edges(rebalance(eligible_df, panels.size_bytes, "node"))
    )

    members_df = panels.frame.join(components_df, "node", "left")
    groups_df = (
        members_df.filter(isnotnull("component"))
        .groupBy("component")
        .agg(
            most_frequent("panel_clean").alias("leader"),
            count("*").alias("group_panels"),
            F.sum("row_count").alias("group_rows"),
        )
    )
    return lookup_join(members_df, groups_df, ["component"], salt_by=["node"]).select(
        "panel_clean",
        "row_count",
        coalesce("leader", "panel_clean").alias("leader"),
        coalesce("group_panels", lit(1)).alias("group_panels"),
        coalesce("group_rows", "row_count").alias("group_rows"),
    )


def _build_variant_edges(panels_df: DataFrame) -> DataFrame:
    """Build enough edges to connect all linked panels, without pairwise comparison.

    Each panel is keyed by a 128-bit hash of its own text and of every text obtained by deleting one
    non-digit character. Within a key, the panel with no deletion is one insertion away from all
    others, and panels with a deletion at the same position are one substitution apart. Each entry
    is linked to only one neighbour, so the edge count is linear in the number of panels rather than
    quadratic. A key has at most one entry per position and character, so there are no hot keys.
    """
    panel = col("panel_clean")
    characters = concat(array(lit("")), char_ngrams(panel, 1))
    deletion_variant = overlay(panel, lit(""), "dropped", 1)
    blocking_key = when(col("dropped") == _NO_DELETION, panel).otherwise(
        deletion_variant
    )
    entries_df = (
        panels_df.select(
            "node", panel, posexplode(characters).alias("dropped", "character")
        )
        .filter(~col("character").between("0", "9"))
        .withColumn("rest", blocking_key)
        .select(
            "node",
            "dropped",
            xxhash64("rest").alias("hash_1"),
            xxhash64(lit(1), "rest").alias("hash_2"),
        )
    )
    key_window = Window.partitionBy("hash_1", "hash_2").orderBy("dropped", "node")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    neighbour = when(
        first("dropped").over(running_window) == _NO_DELETION,
        first("node").over(running_window),
    ).when(
        lag("dropped").over(key_window) == col("dropped"), lag("node").over(key_window)
    )
    return entries_df.select(col("node").alias("a"), neighbour.alias("b")).dropna()
