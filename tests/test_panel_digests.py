"""Tests for the number of rows sorted to select each panel's example."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from spendsift.operators.gold import summarize_panels
from tests.builders import collect_tuples


def test_each_task_pre_aggregates_to_one_row_per_panel(spark, monkeypatch):
    # The row hashes are synthetic.
    gold_df = spark.range(0, 3_000, 1, 2).selectExpr(
        "nullif(string(id % 5), '0') AS panel_clean",
        "if(id = 2001, NULL, id % 7) AS token_count",
        "md5(string(id % 100)) AS row_hash",
        "elt(int(id % 3) + 1, 'é', 'ﬁ', '𐐀') AS designation_clean",
    )
    example = F.min(struct("token_count", "row_hash", "designation_clean")).alias(
        "example"
    )
    expected_df = gold_df.groupBy("panel_clean").agg(
        count("*").alias("row_count"), example
    )
    input_counts = []
    original_group_by = type(gold_df).groupBy

    def spy_group_by(df, *keys):
        input_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(gold_df), "groupBy", spy_group_by)
    assert collect_tuples(summarize_panels(gold_df)) == collect_tuples(
        expected_df, "panel_clean", "row_count", "example.*"
    )
    assert input_counts == [10]
