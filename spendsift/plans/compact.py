"""Compact the warehouse after many loads by merging small files and removing stale rows.

Readers see the same rows before, during and after compaction. Each pass commits atomically, so an
interrupted compaction can be rerun. No files are deleted; obsolete paths are returned for the
caller to clean up.
"""

from typing import NamedTuple

from pyspark.sql import Window
from pyspark.sql.functions import ceil, col, concat_ws, count, expr, regexp_extract

from spendsift.defaults import TARGET_FILE_BYTES
from spendsift.operators.ranking import number_rows
from spendsift.sources.layer import LiveFiles
from spendsift.sources.scratch import Stored, scratch_scope, store
from spendsift.sources.warehouse import Snapshot, Warehouse


class CompactionResult(NamedTuple):
    """The number of data files replaced in each layer, and all paths that are no longer in use."""

    bronze_files: int
    silver_files: int
    obsolete_paths: list[str]


def compact_layers(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Remove superseded and withdrawn source file versions from bronze, and merge small files.

    Files smaller than half of `target_bytes` are merged with adjacent files in source name order;
    other files are rewritten only if they contain stale rows. Silver never has stale rows, because
    loads remove them immediately. Each fingerprint index's runs are merged into one. Compaction is
    idempotent: a second run rewrites nothing.
    """
    if target_bytes < 1:
        raise ValueError("The target file size must be positive.")
    replaced_counts = []
    for compact_layer in (_compact_bronze, _compact_silver):
        replaced_counts.append(0)
        # Rows compress better together, so merged files may still be small and need another pass.
        with scratch_scope(warehouse.spark):
            while file_count := compact_layer(warehouse, target_bytes):
                replaced_counts[-1] += file_count
    load = warehouse.begin_load()
    indexes = load.base.index, load.base.standby_index
    if fragmented_indexes := [index for index in indexes if len(index.runs) > 1]:
        for index in fragmented_indexes:
            index.merge(load.part)
        warehouse.commit(load)
    return CompactionResult(*replaced_counts, warehouse.obsolete_folders())


def _compact_bronze(warehouse: Warehouse, target_bytes: int) -> int:
    bronze = warehouse.bronze
    current_versions = Snapshot(warehouse).read_current_versions()
    files, part = bronze.files(), bronze.next_part()
    ingested_versions = files.contents.select(*current_versions.columns).distinct()
    stale_versions = store(
        ingested_versions.join(current_versions, current_versions.columns, "left_anti")
    )
    plan = _plan_compaction(files, stale_versions, target_bytes)
    if plan.rows:
        bronze.rewrite(
            plan.frame.filter(col("staying_rows") > 0), part, without=stale_versions
        )
        bronze.finish(part, retired=plan.frame)
    return plan.rows


def _compact_silver(warehouse: Warehouse, target_bytes: int) -> int:
    load = warehouse.begin_load()
    plan = _plan_compaction(load.base.silver_files, None, target_bytes)
    if plan.rows:
        warehouse.silver.widened(load.base.extra_columns.columns).rewrite(
            plan.frame, load.part
        )
        warehouse.silver.finish(load.part, retired=plan.frame)
        warehouse.commit(load)
    return plan.rows


def _plan_compaction(
    files: LiveFiles, stale_sources: Stored | None, target_bytes: int
) -> Stored:
    """Return the files to rewrite. Files with the same `group` are merged into one output file."""
    has_stale_rows = col("staying_rows") < col("row_count")
    retained_bytes = ceil(col("staying_rows") / col("row_count") * col("size_bytes"))
    candidates = (
        files.without(stale_sources)
        .filter(has_stale_rows | (col("size_bytes") * 2 < target_bytes))
        .withColumns(
            {"bytes": retained_bytes, "kind": regexp_extract("file", "/(.*)/", 1)}
        )
    )
    numbered = number_rows(
        candidates, "kind", "first_source", "file", running_sum_of="bytes"
    )
    bin_index = expr(f"(running_sum - bytes) div {target_bytes:d}")
    grouped = numbered.withColumn("group", concat_ws(" ", "kind", bin_index))
    grouped = grouped.withColumn(
        "group_files", count("*").over(Window.partitionBy("group"))
    )
    return store(grouped.filter(has_stale_rows | (col("group_files") > 1)))
