"""Taxonomy induction from frequent panels, replaying logged replies instead of calling the model."""

from pyspark.sql import DataFrame, SparkSession

from spendsift.model import induction
from spendsift.model.replies import parse_groups
from spendsift.operators.gold import aggregate_counts
from spendsift.operators.rules import with_rule_priority
from spendsift.plans import bootstrap
from spendsift.queries.dataset import Dataset
from spendsift.sources.scratch import store
from spendsift.sources.taxonomy import rule_table


def top_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most frequent gold panels in request batches of 100."""
    return induction.top_panels(Dataset(spark, data_dir).gold_tally())


def induce_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the proposed panel groups from the logged induction replies."""
    return parse_groups(Dataset(spark, data_dir).table("induction_replies"))


def tree_from_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a two-level category tree from the induced groups."""
    return induction.tree_from_groups(
        induction.usable_groups(induce_groups(spark, data_dir))
    )


def induced_category_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gold panel support per proposed category, flagging low support and long names."""
    groups_df = induction.usable_groups(induce_groups(spark, data_dir))
    return induction.category_support(groups_df, Dataset(spark, data_dir).gold_tally())


def bootstrap_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Induce and publish a taxonomy, and return its rules with the gold row count each classifies."""
    dataset = Dataset(spark, data_dir)
    panels_df = store(dataset.gold_tally()).frame
    taxonomy = bootstrap.bootstrap_taxonomy(
        dataset.new_warehouse(), panels_df, dataset.inducer
    )
    rules = taxonomy.rules if taxonomy else ()
    counts_df = aggregate_counts(
        with_rule_priority(panels_df, rules), "rule_priority"
    ).toDF("priority", "won_rows")
    return rule_table(spark, rules).join(counts_df, "priority", "left").fillna(0)
