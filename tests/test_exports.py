"""Tests for exporting published tables as plain Parquet to stable paths."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnull, raise_error

from spendsift.columns import GOLD_COLUMNS, GOLD_SORT_COLUMNS
from spendsift.plans.publish import export_tables
from spendsift.sources.filesystem import FileSystem
from spendsift.sources.stable_path import write_export
from tests.builders import gold, collect_tuples, words


def test_export_replaces_and_backs_up_previous_export(
    spark, warehouse, tmp_path, fixed_partitions
):
    path, backup_paths = tmp_path / "for others", []
    for num_rows in (200, 3, 0):
        lines = [(f"sel {n % 7}", words(n % 5 + 1)) for n in range(num_rows)]
        published = warehouse.gold.publish(gold(spark, lines))
        backup_paths.append(export_tables(warehouse, {"gold": f"{path}/"})["gold"])

        exported = spark.read.parquet(str(path))
        assert exported.columns == list(GOLD_COLUMNS) and collect_tuples(
            exported
        ) == collect_tuples(published)
        sort_keys = [
            tuple(map(row.get, GOLD_SORT_COLUMNS))
            for row in pq.read_table(path).to_pylist()
        ]
        assert len(sort_keys) == num_rows and sort_keys == sorted(sort_keys)

    assert [
        backup and spark.read.parquet(backup).count() for backup in backup_paths
    ] == [None, 200, 3]
    files = sorted((tmp_path / Path(backup_paths[1]).name).glob("*.parquet"))
    assert len(files) > 1
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "ZSTD"


def test_failed_export_preserves_previous_export(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "export")
    rename = FileSystem.rename
    write_export(spark.range(3), path)
    with pytest.raises(Exception, match="on purpose"):
        write_export(spark.range(1).filter(isnull(raise_error("on purpose"))), path)

    def fail_staging_rename(fs, source, target):
        assert ".unfinished-" not in source, "on purpose"
        rename(fs, source, target)

    monkeypatch.setattr(FileSystem, "rename", fail_staging_rename)
    with pytest.raises(AssertionError, match="on purpose"):
        write_export(spark.range(1), path)
    assert pq.read_table(path).num_rows == 3


def test_target_must_be_empty_or_a_previous_export(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "notes.txt").write_text("mine")
    assert write_export(spark.range(3), str(tmp_path / "empty")) is None
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="not an earlier export"):
            write_export(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"
