"""Suggest a canonical for each unmatched panel by fuzzy matching against known panels.

This is an exact set-similarity join using prefix filtering, after Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection" (WWW 2008), with the pairwise signatures of Wang et
al., "Local similarity search for unstructured text" (SIGMOD 2016). Each panel's trigrams are
sorted from rare to common and partitioned into a few classes. Two similar panels overlap enough
that their prefixes must share two trigrams of the same class. The join key combines such a pair
with both panels' size bands, which yields few false positives and no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    try_mod,
    when,
    xxhash64,
)

from spendsift.defaults import MIN_PANEL_ROWS
from spendsift.functions.basic import evaluate_once
from spendsift.functions.text import char_ngrams
from spendsift.operators.gold import aggregate_counts
from spendsift.operators.joins import lookup_join, rebalance
from spendsift.operators.ranking import number_rows
from spendsift.operators.rules import classify_distinct
from spendsift.sources.scratch import store
from spendsift.sources.taxonomy import Rule

# Candidate filters use a slightly lower threshold, so floating-point error cannot drop a match.
_EPSILON = 1e-9


def trigrams(panel: Column) -> Column:
    """Return the distinct code point trigrams of a panel padded with one space at each end."""
    return array_distinct(char_ngrams(concat(lit(" "), panel, lit(" ")), 3))


def suggest_canonicals(
    gold_df: DataFrame,
    rules: Sequence[Rule],
    *,
    min_similarity: float = 0.6,
    min_known_rows: int = MIN_PANEL_ROWS,
) -> DataFrame:
    """Find the nearest known panel for each unmatched panel by trigram Jaccard similarity.

    Known panels match a rule and have at least `min_known_rows` rows. Ties are broken in favour of
    the more frequent panel.
    """
    is_known = isnotnull("rule_priority")
    panels = store(
        classify_distinct(aggregate_counts(gold_df, "panel_clean"), rules)
        .filter(~is_known | (col("row_count") >= min_known_rows))
        .select(
            monotonically_increasing_id().alias("panel_id"),
            "panel_clean",
            "row_count",
            "panel_canonical",
            is_known.alias("is_known"),
            trigrams(col("panel_clean")).alias("trigrams"),
        )
    )
    unmatched_df = rebalance(
        panels.frame.filter(~col("is_known")), panels.size_bytes, "panel_id"
    )
    known_df = panels.frame.filter("is_known")

    pairs_df = find_candidate_pairs(
        unmatched_df, known_df, min_similarity - _EPSILON
    ).distinct()
    pairs_df = pairs_df.join(unmatched_df, "panel_id")
    known_df = known_df.toDF(*(f"known_{column}" for column in known_df.columns))
    pairs_df = lookup_join(
        pairs_df, known_df, ["known_panel_id"], "inner", salt_by=["panel_id"]
    )

    intersection_size = F.size(array_intersect("trigrams", "known_trigrams"))
    union_size = F.size("trigrams") + F.size("known_trigrams") - intersection_size
    match = struct(
        col("known_panel_clean").alias("nearest_panel"),
        "similarity",
        col("known_panel_canonical").alias("suggested_canonical"),
    )
    sort_key = struct(-col("similarity"), -col("known_row_count"), "known_panel_clean")
    return (
        pairs_df.withColumn("similarity", evaluate_once(intersection_size / union_size))
        .filter(col("similarity") >= min_similarity)
        .groupBy("panel_id", "panel_clean", "row_count")
        .agg(min_by(match, sort_key).alias("best"))
        .select("panel_clean", "row_count", "best.*")
    )


def find_candidate_pairs(
    unmatched_df: DataFrame, known_df: DataFrame, threshold: float
) -> DataFrame:
    """Return one (panel_id, known_panel_id) row per signature shared by two panels' `trigrams`.

    The result includes every pair whose similarity reaches `threshold`, which must be positive.
    """
    panels_df = unmatched_df.withColumn("is_known", lit(False))
    panels_df = panels_df.unionByName(known_df.withColumn("is_known", lit(True)))
    trigrams_df = panels_df.withColumn("size", F.size("trigrams"))
    trigrams_df = trigrams_df.select(
        "is_known", "panel_id", "size", explode("trigrams").alias("trigram")
    )

    # Rank trigrams by the number of pairs they would join, and drop those that join none.
    pair_count = count_if("is_known") * count_if(~col("is_known"))
    shared_df = (
        trigrams_df.groupBy("trigram")
        .agg(pair_count.alias("joined"))
        .filter(col("joined") > 0)
    )
    ranks_df = number_rows(shared_df, "joined", "trigram").select("trigram", "row_no")
    ranked_df = lookup_join(
        trigrams_df, ranks_df, ["trigram"], "inner", salt_by=["panel_id"]
    )
    ranked_df = ranked_df.groupBy("is_known", "panel_id", "size")
    ranked_df = store(
        ranked_df.agg(sort_array(collect_list("row_no")).alias("ranks"))
    ).frame

    index_df = _build_signatures(ranked_df.filter("is_known"), threshold).toDF(
        "known_panel_id", "signature"
    )
    probe_df = _build_signatures(ranked_df.filter("NOT is_known"), threshold)
    return lookup_join(
        probe_df, index_df, ["signature"], "inner", salt_by=["panel_id"]
    ).drop("signature")


def _build_signatures(panels_df: DataFrame, threshold: float) -> DataFrame:
    """Generate each panel's signatures for every size band that could contain a similar panel."""
    size = col("size")
    ranks = col("ranks")
    other_band = col("other_band")
    first = col("first")
    second = col("second")
    classes = col("classes")

    def min_overlap(size_a: Column, size_b: Column) -> Column:
        return ceil(threshold / (1 + threshold) * (size_a + size_b)).cast("int")

    min_size = ceil(size * threshold)
    max_size = floor(size / threshold)
    candidate_bands = array_distinct(
        transform(sequence(min_size, max_size), _size_band)
    )
    # Both panels must use the same classes, so the class count depends only on their bands. More
    # classes limit the number of trigram pairs for long panels. When one shared trigram is enough,
    # the class count is zero and each signature is a single trigram.
    own_band = _size_band(size)
    class_count = least(
        2 + floor((own_band + other_band) / 64), min_overlap(own_band, other_band) - 1
    ).cast("int")
    slack = F.size(ranks) - min_overlap(size, greatest(other_band, min_size))
    bands = when(col("is_known"), array(own_band, other_band)).otherwise(
        array(other_band, own_band)
    )
    is_same_class = try_mod(ranks[second] - ranks[first], classes) == 0
    return (
        panels_df.withColumn("other_band", explode(candidate_bands))
        .withColumn("spare", evaluate_once(slack))
        .filter(col("spare") >= 0)
        .withColumns({"classes": class_count, "bands": xxhash64(bands)})
        .withColumn("first", explode(sequence(lit(0), col("spare") + classes)))
        .withColumn("second", explode(sequence(first, col("spare") + classes)))
        .filter(when(second == first, classes == 0).otherwise(is_same_class))
        .select(
            "panel_id",
            xxhash64("bands", ranks[first], ranks[second]).alias("signature"),
        )
    )


def _size_band(size: Column) -> Column:
    """Round `size` down to four significant bits."""
    shift = greatest(length(F.bin(size)) - 4, lit(0))
    return (size - size % call_function("shiftleft", lit(1), shift)).cast("long")
