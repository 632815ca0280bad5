"""Tests for the query plan and partitioning properties that jobs need in order to scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    length,
    lit,
    spark_partition_id,
    when,
)

from spendsift.operators import dedup, joins
from spendsift.operators.gold import build_gold
from spendsift.operators.records import clean_panels, validate
from spendsift.operators.rules import MAX_INLINE_RULES, classify
from spendsift.plans.settings import LoadSettings
from spendsift.plans.silver import append_to_silver
from spendsift.sources import raw_files, scratch
from spendsift.sources.layer import Layer
from spendsift.sources.small import literal_table
from spendsift.sources.taxonomy import Rule
from tests.builders import (
    BOILERPLATE_CLAUSES,
    make_export_bytes,
    gold,
    records,
    taxonomy,
)


def explain_plan(df, capsys, mode: str = "formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return one file's records, where a third are duplicates and half share the same panel."""
    is_duplicate = col("id") % 3 == 0
    df = spark.range(1, 30_001).select(
        lit("a").alias("raw_file"),
        col("id").alias("row_seq"),
        when(is_duplicate, 0).otherwise(col("id")).cast("string").alias("id"),
        when(col("id") % 2 == 0, "Pneu")
        .otherwise(col("id").cast("string"))
        .alias("panel"),
        lit("Même texte").alias("designation"),
    )
    return scratch.store(df).frame


def clean_and_filter(df, clauses, rules):
    classified_df = classify(clean_panels(validate(df), clauses), rules)
    filtered_df = classified_df.filter(
        "is_valid AND token_count < 9 AND category_l1 <> category_l2"
    )
    return filtered_df.select("row_hash", "panel_canonical")


def test_cleaning_and_classification_run_in_single_jvm_pass(spark, skewed, capsys):
    plan = explain_plan(
        clean_and_filter(skewed, BOILERPLATE_CLAUSES, taxonomy(spark).rules), capsys
    )
    assert not any(operator in plan for operator in ("Python", "Exchange", "Join"))
    for pattern in ("haut +de +gamme", "carte(?! memoire)"):
        assert sum(pattern in operator for operator in plan.split("\n\n")) == 1
    assert "ReadSchema: struct<id:string,panel:string,designation:string>" in plan


def test_generated_code_evaluates_each_pattern_once(skewed, capsys):
    def count_matchers(clauses, rules) -> int:
        code = explain_plan(clean_and_filter(skewed, clauses, rules), capsys, "codegen")
        return code.count(".matcher(")

    rules = [Rule(1, "a+", "A"), Rule(2, "b+", "B")]
    baseline = count_matchers([], rules[:1])
    assert (count_matchers(["c+"], rules[:1]), count_matchers([], rules)) == (
        baseline + 1,
        baseline + 1,
    )


def test_generated_methods_fit_jit_size_limit(skewed, capsys):
    clauses = [f"clause +{n}" for n in range(15)]
    rules = [Rule(n + 1, f"un {n}|deux {n}", "X") for n in range(MAX_INLINE_RULES // 2)]
    code = explain_plan(clean_and_filter(skewed, clauses, rules), capsys, "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8_000


def test_dedup_without_hot_ids_shuffles_raw_text_once(skewed, capsys):
    plan = explain_plan(dedup.assign_outcomes(skewed.filter(col("id") != "0")), capsys)
    (shuffle,) = (
        operator for operator in plan.split("\n\n") if ") Exchange" in operator
    )
    assert "designation_clean" not in shuffle


def test_silver_load_does_not_shuffle_cleaned_text(
    spark, warehouse, skewed, monkeypatch, capsys
):
    plans, original_stage = [], Layer.stage

    def explain_and_stage(layer, df, part):
        plans.append(explain_plan(df, capsys))
        original_stage(layer, df, part)

    monkeypatch.setattr(Layer, "stage", explain_and_stage)
    append_to_silver(warehouse, skewed, LoadSettings(taxonomy(spark).rules))
    id_shuffle, source_shuffle = (
        operator for operator in plans[0].split("\n\n") if ") Exchange" in operator
    )
    assert (
        "hashpartitioning(id" in id_shuffle
        and "_clean" not in id_shuffle + source_shuffle
    )
    assert warehouse.read_silver().count() == 20_001


def test_silver_stays_partitioned_by_source_with_many_rules(
    warehouse, skewed, no_broadcasts
):
    rules = [Rule(n + 1, f"pneu|mot {n}", "X") for n in range(MAX_INLINE_RULES)]
    delivery_df = skewed.withColumn("raw_file", expr("string(row_seq div 10001)"))
    append_to_silver(warehouse, delivery_df, LoadSettings(rules))
    contents_df = warehouse.silver.files().contents
    assert contents_df.count() == contents_df.select("file").distinct().count()
    assert warehouse.read_silver().filter("panel_canonical = 'X'").count() == 10_000


def test_heavily_duplicated_record_does_not_skew_partitions(skewed, fixed_partitions):
    outcomes_df = dedup.assign_outcomes(skewed, batch_rows=100, hot_id_rows=100)
    assert max_partition_share(outcomes_df.filter(length("outcome") > 0)) < 0.15
    assert outcomes_df.filter(col("outcome") == dedup.KEPT).count() == 20_001


@pytest.mark.parametrize("is_stored", [False, True])
def test_duplicates_across_many_small_files_do_not_skew_partitions(
    spark, is_stored, either_size, written_plans
):
    line_id = when(col("id") % 4 == 0, 0).otherwise(col("id")).cast("string")
    df = spark.range(200_000).select(
        format_string("%05d", expr("id div 4")).alias("raw_file"),
        (col("id") % 4 + 1).alias("row_seq"),
        line_id.alias("id"),
        lit("x").alias("designation"),
    )
    history_df = validate(df.limit(1)) if is_stored else None
    outcomes_df = dedup.assign_outcomes(df, history_df, hot_id_rows=1_000)
    with_task_df = scratch.store(
        outcomes_df.withColumn("task", spark_partition_id())
    ).frame

    duplicates_df = with_task_df.filter(col("id") == "0")
    expected = (
        {dedup.HISTORY: 50_000} if is_stored else {dedup.KEPT: 1, dedup.CROSS: 49_999}
    )
    assert dict(duplicates_df.groupBy("outcome").count().collect()) == expected
    assert (
        max(count for _, count in duplicates_df.groupBy("task").count().collect())
        < 1.1 * 50_000 / 8
    )
    assert not re.search(r"hashpartitioning\(row_hash#\d+, \d", written_plans[-1])


def test_gold_sort_spreads_hot_panel_across_partitions(skewed, fixed_partitions):
    silver_df = clean_panels(dedup.keep_first(validate(skewed)), [])
    silver_df = silver_df.withColumns({"source_file": lit("c"), "run_id": lit("r")})
    assert max_partition_share(build_gold(silver_df, [])) < 0.2


def test_salted_join_spreads_hot_key_across_partitions(skewed, fixed_partitions):
    dimension_df = scratch.store(skewed.select("panel").distinct()).frame
    joined_df = joins.salted_join(
        skewed, dimension_df, ["panel"], salt_by=["row_seq"], rows_per_shard=100
    )
    assert max_partition_share(joined_df) < 0.2


def test_single_large_export_is_parsed_in_parallel(spark, fixed_partitions):
    content = make_export_bytes((n, "p", "d" * 1000) for n in range(30_000))
    files_df = literal_table(
        spark, [("a.csv.gz", content)], "raw_file string, file_bytes binary"
    )
    assert max_partition_share(raw_files.read_records(files_df)) < 0.3


def test_large_dimension_is_not_broadcast(skewed, no_broadcasts, capsys):
    joined_df = joins.lookup_join(
        skewed, skewed.select("panel").distinct(), ["panel"], salt_by=["row_seq"]
    )
    assert "SortMergeJoin" in explain_plan(joined_df, capsys)


def test_read_silver_prunes_partitions_and_columns(spark, warehouse, capsys):
    append_to_silver(
        warehouse, records(spark, {"a": [("1", "p", "d")]}), LoadSettings()
    )
    plan = explain_plan(warehouse.read_silver().select("row_hash"), capsys)
    assert "= kept)]" in plan.partition("PartitionFilters")[2]
    assert "ReadSchema: struct<row_hash:string>" in plan


def test_scratch_path_uses_shared_checkpoint_dir(spark):
    scratch_path = scratch.new_scratch_path(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "x")
