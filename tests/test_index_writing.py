"""Tests for how fingerprint index shards are distributed across write tasks."""

from pathlib import Path

from pyspark.sql.functions import col, lit, sha2

from spendsift.sources.fingerprint_index import FingerprintIndex


def test_each_shard_is_written_by_a_separate_task(spark, warehouse, written_plans):
    table = warehouse.fingerprints
    row_hash = sha2(col("id").cast("string"), 256)
    changes = spark.range(1_600).withColumns({"row_hash": row_hash, "change": lit(1)})
    FingerprintIndex(table, [], 100).record(changes, 1_600, table.next_part())
    task_ids = [path.name.split("-")[1] for path in Path(table.path).rglob("part-*")]
    assert len(task_ids) == len(set(task_ids)) == 16
    assert written_plans[-1].count("Exchange") == 1
