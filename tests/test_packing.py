"""Tests that packed repartitioning produces the same rows and layout as a plain shuffle."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, octet_length, spark_partition_id, when

from spendsift.columns import GOLD_SORT_COLUMNS
from spendsift.operators import packing
from spendsift.operators.gold import build_gold
from spendsift.operators.layout import repartition_by_source
from spendsift.operators.records import row_hash


def get_exchange_steps(df, capsys) -> str:
    df.explain("formatted")
    return "".join(
        step for step in capsys.readouterr().out.split("\n\n") if ") Exchange" in step
    )


def test_packing_preserves_partition_assignment(spark, monkeypatch, capsys):
    records_df = spark.range(0, 6_000, 1, 3).selectExpr(
        "if(id % 2 = 0, 'large', string(id % 7)) AS raw_file",
        "id + 1 AS row_seq",
        "elt(int(id % 3) + 1, NULL, '', 'دقيق é') AS designation",
        "if(id % 5 = 0, map('unite', string(id), 'note', NULL), NULL) AS extras",
    )

    def collect_with_partition_ids(df) -> list:
        return sorted(df.select("row_seq", spark_partition_id(), "*").collect())

    plain_df = repartition_by_source(records_df, records_df, 6_000, 2_000)
    monkeypatch.setattr(packing, "_MIN_PACKED_ROWS", 1)
    packed_df = repartition_by_source(records_df, records_df, 6_000, 2_000)
    assert "designation" not in get_exchange_steps(packed_df, capsys)
    assert collect_with_partition_ids(packed_df) == collect_with_partition_ids(plain_df)


def test_large_gold_is_sorted_in_size_bounded_partitions(spark, monkeypatch, capsys):
    df = spark.range(0, 2_000, 1, 3).selectExpr(
        "string(id) AS id",
        "repeat('x', if(id % 10 = 1, 3000, 10)) AS designation_clean",
        "elt(int(least(id % 10, 4)) + 1, 'é', 'ﬁ', '𐐀', 'Z', 'sel') AS panel_clean",
        "id % 3 AS token_count",
        "'c' AS source_file",
        "'r' AS run_id",
    )
    # Some row hashes are synthetic and must be preserved unchanged.
    hash_col = when(col("id").endswith("7"), md5("id")).otherwise(row_hash())
    silver_df = df.withColumn("row_hash", hash_col)
    expected = build_gold(silver_df, []).orderBy(*GOLD_SORT_COLUMNS).collect()

    monkeypatch.setattr(packing, "_MIN_PACKED_ROWS", 1)
    monkeypatch.setattr(packing, "_BYTES_PER_RANGE", 100_000)
    gold_df = build_gold(silver_df, [])
    assert "designation_clean" not in get_exchange_steps(gold_df, capsys)
    assert gold_df.collect() == expected
    sizes_df = gold_df.groupBy(spark_partition_id()).agg(
        F.sum(octet_length("designation_clean"))
    )
    assert max(size for _, size in sizes_df.collect()) <= 100_000
