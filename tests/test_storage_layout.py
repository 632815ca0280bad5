"""Tests for silver read and rewrite costs: layout by source, fingerprint index and compaction."""

import hashlib
import random
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    format_string,
    lit,
    sha2,
    spark_partition_id,
    sqrt,
    when,
)
from spendsift.operators.layout import repartition_by_source
from spendsift.plans import publish
from spendsift.plans.compact import compact_layers
from spendsift.plans.settings import LoadSettings
from spendsift.plans.silver import append_to_silver, withdraw_files
from spendsift.reports.storage import read_physical_rows
from spendsift.sources.fingerprint_index import (
    FingerprintIndex,
    iter_candidate_row_groups,
)
from spendsift.sources.parts import PartedTable
from spendsift.sources.small import literal_table
from spendsift.sources.warehouse import Snapshot, Warehouse
from spendsift.streaming.core import read_arrivals
from spendsift.streaming.ingest import start_ingest
from tests.builders import records, collect_tuples

SETTINGS = LoadSettings()


class SimulatedCrash(Exception):
    pass


def stop(*_, **__):
    raise SimulatedCrash


def make_skewed_sources(spark):
    """Build 22 skewed source files (124 records in the first), with invalid and duplicate rows."""
    source_id = floor(sqrt(col("id") / 124))
    row_id = col("id")
    return spark.range(60_000).select(
        format_string("%02d", source_id).alias("raw_file"),
        (row_id - source_id * source_id * 124 + 1).alias("row_seq"),
        when(row_id % 50 == 0, 7).otherwise(row_id).cast("string").alias("id"),
        lit("Toner").alias("panel"),
        when(row_id % 30 == 1, "-").otherwise("noir").alias("designation"),
    )


def silver_files(warehouse) -> set[Path]:
    files = collect_tuples(Snapshot(warehouse).silver_files.contents, "file")
    return {Path(warehouse.silver.path, file) for (file,) in files}


def holding(files: set[Path], source: str) -> set[Path]:
    return {
        path for path in files if source in pq.read_table(path)["raw_file"].to_pylist()
    }


@pytest.fixture
def unreadable():
    """Provide a function that corrupts files so reads fail and returns a restore callback."""

    def corrupt(paths):
        contents = {path: path.read_bytes() for path in paths}
        for path, content in contents.items():
            path.write_bytes(bytes(len(content)))
        return lambda: [path.write_bytes(content) for path, content in contents.items()]

    return corrupt


def test_withdrawal_rewrites_at_most_two_small_files(spark, warehouse, unreadable):
    input_df = make_skewed_sources(spark)
    append_to_silver(warehouse, input_df, replace(SETTINGS, rows_per_file=5_000))
    files_before = silver_files(warehouse)
    unaffected_files = files_before - holding(files_before, "00")
    retained_rows = collect_tuples(warehouse.read_silver().filter("raw_file <> '00'"))
    withdrawn_rows = collect_tuples(warehouse.read_silver().filter("raw_file = '00'"))

    restore = unreadable(unaffected_files)
    assert (
        collect_tuples(warehouse.read_silver(input_df.filter("raw_file = '00'")))
        == withdrawn_rows
    )
    withdraw_files(warehouse, input_df.filter("raw_file = '00'"))
    restore()
    files_after = silver_files(warehouse)
    assert (
        len(files_before) > 15
        and len(files_before - files_after) == 2
        and len(files_after - files_before) <= 2
    )
    assert collect_tuples(warehouse.read_silver()) == retained_rows and not holding(
        files_after, "00"
    )
    assert (
        sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        < 2_000
    )

    withdraw_files(warehouse, input_df.filter("raw_file = '21'"))
    assert silver_files(warehouse) == files_after - holding(files_after, "21")
    assert collect_tuples(warehouse.read_silver()) == [
        row for row in retained_rows if row[0] != "21"
    ]


def test_skewed_source_is_split_evenly_into_dedicated_partitions(spark):
    source = expr("if(id < 30000, 'huge', string(id div 10))")
    df = spark.range(45_000).select(
        source.alias("raw_file"), (col("id") + 7).alias("row_seq")
    )
    by_partition = repartition_by_source(df, df, 45_000, 3_000).groupBy(
        spark_partition_id()
    )
    sizes = collect_tuples(
        by_partition.agg(count_if(col("raw_file") == "huge"), count("*"))
    )
    assert [
        (skewed_count, size) for _, skewed_count, size in sizes if skewed_count
    ] == [(3_000, 3_000)] * 10
    assert len(sizes) == 15 and max(size for *_, size in sizes) < 3_500


def hash_prefix(row_hash: str) -> int:
    return int(row_hash[:14], 16)


def test_small_batch_skips_silver_and_prunes_index_partitions(
    spark, tmp_path, unreadable, no_broadcasts
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), index_piece_entries=1_000)
    append_to_silver(warehouse, make_skewed_sources(spark), SETTINGS)
    (run,) = Snapshot(warehouse).index.runs
    ids = ["5", "59999", "new"]
    hashes = [hashlib.sha256(f"{line_id}|noir".encode()).hexdigest() for line_id in ids]
    required_partitions = {
        f"piece={hash_prefix(row_hash) >> 56 - run.bits}" for row_hash in hashes
    }
    index_files = list(Path(warehouse.fingerprints.path).rglob("part-*"))
    assert len(index_files) == 64

    batch_df = records(spark, {"late": [(line_id, "Toner", "NOIR") for line_id in ids]})
    batch_df.write.parquet(str(tmp_path / "in"))
    pruned_files = [
        path for path in index_files if path.parent.name not in required_partitions
    ]
    restore = unreadable([*silver_files(warehouse), *pruned_files])
    stream = read_arrivals(spark, str(tmp_path / "in"), batch_df.schema)
    start_ingest(stream, warehouse, SETTINGS).awaitTermination()
    restore()
    assert collect_tuples(warehouse.read_silver().filter("load_no = 2"), "id") == [
        ("new",)
    ]


def fingerprints(spark, start: int, stop: int):
    return spark.range(start, stop).withColumn(
        "row_hash", sha2(col("id").cast("string"), 256)
    )


def test_index_lookup_reads_one_row_group_per_fingerprint_without_join(
    spark, warehouse, capsys
):
    table = warehouse.fingerprints
    changes_df = fingerprints(spark, 0, 200_000).withColumn("change", lit(1))
    FingerprintIndex(table, []).record(changes_df, 200_000, table.next_part())
    index = FingerprintIndex(table, table.parts())

    prefixes = np.array([hash_prefix(hashlib.sha256(b"7").hexdigest())])
    run_dir = f"{table.path}/{index.runs[0].folder}"
    ((_, entries),) = iter_candidate_row_groups(
        fs.LocalFileSystem(), run_dir, index.runs[0].bits, prefixes
    )
    assert len(entries) < 30_000

    matched_df = index.held(fingerprints(spark, 150_000, 250_000), 3_000_000)
    assert tuple(matched_df.agg(count("*"), F.min("id"), F.max("id")).first()) == (
        50_000,
        150_000,
        199_999,
    )
    matched_df.explain()
    assert "Join" not in (plan := capsys.readouterr().out) and "FileScan" not in plan

    shutil.rmtree(run_dir)
    with pytest.raises(PythonException, match="cannot reach the index"):
        matched_df.count()


def test_small_index_updates_merge_runs_and_preserve_fingerprints(spark, warehouse):
    table, rng, expected = warehouse.fingerprints, random.Random(1), set()
    # Synthetic fingerprints; each group of four shares a hash prefix.
    hashes = [f"{n // 4 * 5:02x}{n:062x}" for n in range(200)]
    for _ in range(18):
        toggled_hashes = set(rng.sample(hashes, 20))
        changes = [
            (row_hash, -1 if row_hash in expected else 1) for row_hash in toggled_hashes
        ]
        changes = literal_table(spark, changes, "row_hash string, change int")
        FingerprintIndex(table, table.parts(), 50).record(
            changes, 20, table.next_part()
        )
        expected ^= toggled_hashes

    index = FingerprintIndex(table, table.parts())
    lookup_rows = zip(hashes)
    matched_df = index.held(
        literal_table(spark, lookup_rows, "row_hash string"), len(hashes)
    )
    assert collect_tuples(matched_df) == sorted(zip(expected)) and len(index.runs) <= 5


def make_lines(*ids: str) -> list[tuple]:
    return [(line_id, "Toner", "noir") for line_id in ids]


def read_visible_rows(warehouse) -> list:
    tables = ("bronze", "silver", "quarantine", "run_log", "manifest")
    return [
        collect_tuples(getattr(warehouse, f"read_{name}")().drop("extras"))
        for name in tables
    ]


def test_compacting_empty_warehouse_is_noop(warehouse):
    assert compact_layers(warehouse) == (0, 0, [])
    assert read_physical_rows(warehouse).count() == 0


def test_obsolete_folders_raises_when_layer_has_no_catalog(spark, warehouse):
    PartedTable(spark, warehouse.silver.path).write(
        records(spark, {"a": make_lines("1")})
    )
    with pytest.raises(RuntimeError, match="no catalog"):
        warehouse.obsolete_folders()
