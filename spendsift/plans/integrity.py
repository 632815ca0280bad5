"""Verify that indexes and catalogs are consistent with the data files, and rebuild the indexes.

Loads rely on this metadata instead of scanning the layers. A load fails if an index run or part of
an index is missing, but cannot detect incorrect entries, for example after a restore.
Both jobs read only the layers' key columns, never their text columns.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    least,
    lit,
    lower,
    struct,
    unhex,
    when,
)

from spendsift.functions.basic import total
from spendsift.sources.fingerprint_index import FingerprintIndex
from spendsift.sources.warehouse import Snapshot, Warehouse


def verify_storage(warehouse: Warehouse) -> DataFrame:
    """Return one row per `check_name`, with `found_rows` in the data files and `expected_rows`.

    - `fingerprint_index`: the index contains exactly the fingerprints in silver.
    - `standby_index`: the index contains exactly the standby duplicates for each source file.
    - `unique_fingerprints`: each fingerprint appears only once in silver.
    - `silver_catalog`, `bronze_catalog`: each data file's size and sources match the catalog.

    `faults` counts the mismatched fingerprints or catalog entries, so errors cannot cancel out,
    and `first_fault` identifies one of them. This job is read-only, and fails if a data file is
    unreadable.
    """
    snapshot = Snapshot(warehouse)
    standby_index, duplicates = _expected_index_rows(snapshot)["standby_index"]
    checks = [
        _check_fingerprints(*_expected_index_rows(snapshot)["fingerprint_index"]),
        _compare_counts(
            "standby_index", _with_unit_count(duplicates), standby_index.entries()
        ),
    ]
    for layer_name, files in (
        ("silver", snapshot.silver_files),
        ("bronze", warehouse.bronze.files()),
    ):
        actual_counts = files.layer.count_contents(files.paths)
        checks.append(
            _compare_counts(f"{layer_name}_catalog", actual_counts, files.contents)
        )
    return reduce(DataFrame.union, checks)


def rebuild_indexes(warehouse: Warehouse) -> None:
    """Rebuild both indexes from silver in a single commit, without reading the existing indexes.

    This does not remove duplicates already loaded because of a corrupt index; reload their source
    files to remove them.
    """
    load = warehouse.begin_load()
    if not load.base.has_silver():
        return
    for index, expected_df in _expected_index_rows(load.base).values():
        index.start_anew(expected_df, expected_df.count(), load.part)
    warehouse.commit(load)


def _expected_index_rows(
    snapshot: Snapshot,
) -> dict[str, tuple[FingerprintIndex, DataFrame]]:
    """Map each index name to the index and the silver rows it should contain."""
    return {
        "fingerprint_index": (snapshot.index, snapshot.read_kept().select("row_hash")),
        "standby_index": (
            snapshot.standby_index,
            snapshot.read_duplicates().select("row_hash", "raw_file"),
        ),
    }


def _check_fingerprints(index: FingerprintIndex, silver_hashes: DataFrame) -> DataFrame:
    """Run the index and uniqueness checks with a single shuffle of the binary fingerprints."""
    fingerprints = silver_hashes.select(
        unhex("row_hash").alias("fingerprint"), lit(1).alias("copies")
    )
    fingerprint_counts = (
        fingerprints.unionByName(index.changes(), allowMissingColumns=True)
        # Fingerprints rarely repeat within a task, so map-side aggregation would only waste memory.
        .repartition("fingerprint")
        .groupBy("fingerprint")
        .agg(total("copies").alias("copies"), total("change").alias("listed"))
    )

    def build_check(check_name: str, expected: Column) -> Column:
        is_mismatch = col("copies") != expected
        return struct(
            lit(check_name).alias("check_name"),
            total("copies").alias("found_rows"),
            total(expected).alias("expected_rows"),
            count_if(is_mismatch).alias("faults"),
            F.min(when(is_mismatch, lower(F.hex("fingerprint")))).alias("first_fault"),
        )

    checks = array(
        build_check("fingerprint_index", col("listed")),
        build_check("unique_fingerprints", least("copies", lit(1))),
    )
    return fingerprint_counts.agg(checks.alias("checks")).select(inline("checks"))


def _with_unit_count(df: DataFrame) -> DataFrame:
    return df.withColumn("row_count", lit(1))


def _compare_counts(
    check_name: str, actual_df: DataFrame, expected_df: DataFrame
) -> DataFrame:
    """Compare `row_count` totals per key. Uses a union because a join would skew on hot keys."""
    key_cols = [column for column in actual_df.columns if column != "row_count"]
    combined = actual_df.select(
        *key_cols, col("row_count").alias("found_rows")
    ).unionByName(
        expected_df.select(*key_cols, col("row_count").alias("expected_rows")),
        allowMissingColumns=True,
    )
    sums = [total(column).alias(column) for column in ("found_rows", "expected_rows")]
    is_mismatch = col("found_rows") != col("expected_rows")
    counts_per_key = combined.groupBy(*key_cols).agg(*sums)
    return counts_per_key.agg(
        lit(check_name).alias("check_name"),
        *sums,
        count_if(is_mismatch).alias("faults"),
        F.min(when(is_mismatch, concat_ws(" ", *key_cols))).alias("first_fault"),
    )
