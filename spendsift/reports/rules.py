"""Rule maintenance reports: unmatched rows, shadowed rules, conflicts and change impact.

Rules are evaluated once per distinct panel, never per row.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count,
    count_if,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    regexp_like,
    struct,
    transform,
    when,
)

from spendsift.columns import CATEGORY_COLUMNS
from spendsift.functions.basic import weighted_count_if
from spendsift.functions.paths import format_path
from spendsift.functions.regex import WORD_CHAR_CLASS, to_jvm_pattern
from spendsift.operators.gold import aggregate_counts
from spendsift.operators.joins import lookup_join
from spendsift.operators.ranking import most_frequent
from spendsift.operators.rules import classify_distinct, filter_unmatched, with_matches
from spendsift.sources.taxonomy import Rule, Taxonomy


def unmatched_rows(gold: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows whose panel matches no rule, with a `panel_rows` count. Scans `gold` twice."""
    panels = filter_unmatched(aggregate_counts(gold, "panel_clean"), rules).toDF(
        "panel_clean", "panel_rows"
    )
    unmatched = lookup_join(
        gold, panels, ["panel_clean"], "inner", salt_by=["row_hash"]
    )
    return unmatched.select(*gold.columns, "panel_rows")


def _rule_matches(gold: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per panel and matching rule, with its `priority` and the panel's `winner`."""
    panels = with_matches(aggregate_counts(gold, "panel_clean"), rules)
    match_structs = transform(
        "matches", lambda priority: struct(priority, array_min("matches"))
    )
    return panels.select(
        "panel_clean", "row_count", inline(match_structs).alias("priority", "winner")
    )


def _starts_midword(rules: Sequence[Rule]) -> Column:
    """Check if the leftmost match of the rule at `priority` starts between two word characters."""
    patterns = [None] * (max((rule.priority for rule in rules), default=0) + 1)
    for rule in rules:
        prefix_pattern = f"(?>(?s:.*?)(?={to_jvm_pattern(rule.regex)}))"
        patterns[rule.priority] = (
            f"^{prefix_pattern}(?<={WORD_CHAR_CLASS})(?={WORD_CHAR_CLASS})"
        )
    pattern = get(from_json(lit(json.dumps(patterns)), "array<string>"), "priority")
    return regexp_like("panel_clean", pattern)


def rule_usage(gold: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return each rule's match and win counts, and its status.

    The status is `unused`, `shadowed` (by earlier rules) or `live`. `midword_rows` flags overly
    broad patterns, such as `riz` being the winning match for `horizontal`.
    """
    is_winner = col("priority") == col("winner")
    usage = (
        _rule_matches(gold, taxonomy.rules)
        .groupBy("priority")
        .agg(
            F.sum("row_count").alias("matched_rows"),
            count("*").alias("matched_panels"),
            weighted_count_if(is_winner).alias("won_rows"),
            count_if(is_winner).alias("won_panels"),
            weighted_count_if(is_winner & _starts_midword(taxonomy.rules)).alias(
                "midword_rows"
            ),
        )
    )
    status = (
        when(col("matched_rows") == 0, "unused")
        .when(col("won_rows") == 0, "shadowed")
        .otherwise("live")
    )
    rules = taxonomy.rule_table.select("priority", "canonical")
    return rules.join(usage, "priority", "left").fillna(0).withColumn("status", status)


def rule_conflicts(gold: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return (winner, loser) rule pairs that map the same panels to different canonical names."""
    pairs = (
        _rule_matches(gold, taxonomy.rules)
        .filter(col("priority") != col("winner"))
        .groupBy(
            col("winner").alias("winner_priority"),
            col("priority").alias("loser_priority"),
        )
        .agg(
            count("*").alias("panel_count"),
            F.sum("row_count").alias("row_count"),
            most_frequent("panel_clean").alias("example_panel"),
        )
    )
    rules = taxonomy.rule_table.select("priority", "canonical", "l1")
    for role in ("winner", "loser"):
        prefixed_rules = rules.toDF(*(f"{role}_{column}" for column in rules.columns))
        pairs = pairs.join(broadcast(prefixed_rules), f"{role}_priority")
    return pairs.filter(col("winner_canonical") != col("loser_canonical")).select(
        "winner_priority",
        "loser_priority",
        "winner_canonical",
        "loser_canonical",
        "panel_count",
        "row_count",
        "example_panel",
        (col("winner_l1") != col("loser_l1")).alias("crosses_domain"),
    )


def rule_change_impact(
    gold: DataFrame, old_rules: Sequence[Rule], new_rules: Sequence[Rule]
) -> DataFrame:
    """Return the panels whose classification differs between `old_rules` and `new_rules`."""
    panels = aggregate_counts(gold, "panel_clean")
    for version, rules in (("old", old_rules), ("new", new_rules)):
        panels = classify_distinct(panels, rules).select(
            *panels.columns,
            isnotnull("rule_priority").alias(f"{version}_matched"),
            col("panel_canonical").alias(f"{version}_canonical"),
            array(*CATEGORY_COLUMNS).alias(f"{version}_path"),
        )
    canonical_changed = col("old_canonical") != col("new_canonical")
    change_kind = (
        when(~col("old_matched"), "gained")
        .when(~col("new_matched"), "lost")
        .when(canonical_changed, "regrouped")
        .otherwise("moved")
    )
    return panels.filter(
        canonical_changed | (col("old_path") != col("new_path"))
    ).select(
        "panel_clean",
        "row_count",
        "old_canonical",
        "new_canonical",
        *(format_path(col(path)).alias(path) for path in ("old_path", "new_path")),
        change_kind.alias("change_kind"),
    )
