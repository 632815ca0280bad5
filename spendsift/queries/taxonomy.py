"""Queries for taxonomy documents, rule-based classification and rule audits."""

from pyspark.sql import DataFrame, SparkSession

from spendsift.columns import CLASSIFICATION_COLUMNS, POSITION_COLUMNS
from spendsift.operators.records import clean_panels
from spendsift.operators.rules import classify, classify_distinct
from spendsift.queries.dataset import Dataset
from spendsift.reports import categories, rules
from spendsift.sources import taxonomy
from spendsift.sources.scratch import store


def load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxonomy document's ordered rules, reporting invalid documents and rules separately."""
    dataset = Dataset(spark, data_dir)
    documents_df = dataset.table("taxonomy_files")
    problems_table = dataset.new_warehouse().taxonomy_problems
    problems_table.report(
        taxonomy.find_rule_problems(documents_df),
        "unusable taxonomy documents and rules",
    )
    return taxonomy.extract_rules(documents_df)


def taxonomy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's categories, showing mismatches between its tree and its rules."""
    nodes_df = taxonomy.extract_nodes(Dataset(spark, data_dir).table("taxonomy_files"))
    return nodes_df.select("doc_name", "path", "depth", "in_tree", "in_rules")


def classify_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record the canonical name and categories of the first rule matching its panel."""
    dataset = Dataset(spark, data_dir)
    panels_df = clean_panels(dataset.records(), dataset.clauses).select(
        *POSITION_COLUMNS, "panel_clean"
    )
    classified_df = classify(panels_df, dataset.active.rules)
    return classified_df.select(
        *POSITION_COLUMNS, "panel_clean", "rule_priority", *CLASSIFICATION_COLUMNS
    )


def classify_large_ruleset(
    spark: SparkSession, data_dir: str, *, name: str = "bulk"
) -> DataFrame:
    """Classify each gold panel using a taxonomy with a thousand or more rules."""
    dataset = Dataset(spark, data_dir)
    return classify_distinct(dataset.gold_tally(), dataset.taxonomy(name).rules)


def canonical_to_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each canonical name to one category path and report the gold rows this would reclassify."""
    dataset = Dataset(spark, data_dir)
    return categories.canonical_placement(dataset.classified_tally(), dataset.active)


def unmatched_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows whose panel matches no rule, with that panel's row count."""
    dataset = Dataset(spark, data_dir)
    gold_df = store(dataset.gold_rows().select("row_hash", "id", "panel_clean")).frame
    return rules.unmatched_rows(gold_df, dataset.active.rules)


def taxonomy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rules and gold rows under each category of the active taxonomy."""
    dataset = Dataset(spark, data_dir)
    return categories.taxonomy_report(dataset.classified_tally(), dataset.active)


def rule_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each rule matches and classifies, to find unused, shadowed and overly broad rules."""
    dataset = Dataset(spark, data_dir)
    return rules.rule_usage(dataset.gold_tally(), dataset.active)


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of conflicting rules that are resolved only by priority order."""
    dataset = Dataset(spark, data_dir)
    return rules.rule_conflicts(dataset.gold_tally(), dataset.active)


def rule_change_impact(
    spark: SparkSession, data_dir: str, *, proposal: str = "draft"
) -> DataFrame:
    """Return the gold panels that a proposed taxonomy would classify differently."""
    dataset = Dataset(spark, data_dir)
    return rules.rule_change_impact(
        dataset.gold_tally(), dataset.active.rules, dataset.taxonomy(proposal).rules
    )
