"""Write the silver layer (cleaned, valid, deduplicated, classified records) and its audit trail.

Updates avoid a full scan of silver. New records are checked against the fingerprint index. Each
source file's rows are clustered in a few data files, so replacing or withdrawing it touches only
those files. Duplicates to promote in place of removed rows are found through a separate index.
Only a delivery that is large relative to silver also scans silver's ids, which is cheaper than
an index lookup for every record.
"""

from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count_if,
    current_timestamp,
    isnull,
    lit,
    map_keys,
    map_values,
    octet_length,
    when,
    zeroifnull,
)

from spendsift.columns import POSITION_COLUMNS, RECORD_FIELDS
from spendsift.operators.batches import BatchedRecords, label_batches
from spendsift.operators.changes import FORGOTTEN, BLOCKED, WITHDRAWN
from spendsift.operators.dedup import (
    KEPT,
    REJECTED,
    validate_marked_records,
    mark_duplicates,
)
from spendsift.operators.joins import lookup_join, bloom_semi_join, rebalance
from spendsift.operators.layout import repartition_by_source
from spendsift.operators.ranking import first_per_key
from spendsift.operators.records import clean_panels, rejected_reasons, validate
from spendsift.operators.rules import classify, should_inline_rules
from spendsift.plans.concurrency import run_concurrently
from spendsift.plans.settings import LoadSettings
from spendsift.reports.quality import batch_metrics
from spendsift.sources.extra_columns import ExtraColumns
from spendsift.sources.fingerprint_index import FingerprintIndex
from spendsift.sources.layer import collect_file_names
from spendsift.sources.scratch import Stored, scratch_scope, store
from spendsift.sources.warehouse import (
    SET_ASIDE,
    STANDBY_STATUSES,
    LoadTransaction,
    Warehouse,
)

_BYTES_PER_RECORD = 200
# Each task sorts the rows of one data file and spills to disk if they do not fit in memory.
_SORTED_BYTES_PER_TASK = 192 << 20
# Per-row overhead excluding text: fingerprint, provenance, categories and field offsets.
_JUDGED_ROW_BYTES = 550
# Minimum delivery size, in records and as a fraction of silver, for prefiltering on silver's ids.
_MIN_SIEVED_RECORDS = 500_000
_MIN_SIEVED_SHARE = 1 / 4
_DUPLICATE_KEY = ["row_hash", "raw_file"]


class Judged(NamedTuple):
    """Materialized records with `chunk` and `outcome` columns, plus total and rejected counts.

    `extra_columns` holds the extra columns used to write the records to silver, if they were written.
    """

    records: DataFrame
    record_count: int
    rejected_count: int
    extra_columns: ExtraColumns | None = None

    @classmethod
    def of(cls, outcomes_df: DataFrame) -> "Judged":
        """Materialize records that have an outcome but were not written to silver."""
        stored = store(outcomes_df, rejected=count_if(col("outcome") == REJECTED))
        return cls(stored.frame, stored.rows, stored.metrics["rejected"])


class _Removal(NamedTuple):
    """The source files that a load removes (`sources`) and the data `files` that contain them.

    `freed` holds the fingerprints of their silver rows, and `duplicates` the keys of their standby
    duplicates.
    """

    sources: Stored
    files: DataFrame
    freed: Stored
    duplicates: Stored


def write_silver(
    warehouse: Warehouse,
    load: LoadTransaction,
    delivery: BatchedRecords,
    settings: LoadSettings,
    *,
    replaced_files: DataFrame | None = None,
    next_file: str | None = None,
    pack: bool = True,
) -> Judged:
    """Validate, deduplicate and classify a delivery, and write it as the load's part of silver.

    Existing rows take precedence, except those from `replaced_files`, which the load removes.
    Duplicates of removed rows become eligible for promotion. If the delivery continues in another
    load starting at `next_file`, duplicates in files from that name onward are deferred to it.
    For `pack`, see `repartition_by_source`.
    """
    extra_columns = warehouse.admit_columns(load, delivery.records)
    removal = (
        None
        if replaced_files is None
        else _stage_removal(warehouse, load, replaced_files)
    )
    candidates_df = delivery.records.withColumn("readmitted", lit(False))
    count = delivery.record_count
    if removal or load.base.vacancies is not None:
        promotable_df, promotable_count = _find_promotable_duplicates(
            warehouse, load, removal, next_file
        )
        candidates_df = candidates_df.unionByName(
            promotable_df, allowMissingColumns=True
        )
        count += promotable_count

    history_df = _history(load, candidates_df, count, removal)
    marked_df = mark_duplicates(
        candidates_df, history_df, batch_rows=settings.batch_rows
    )
    # Drop readmitted rows that are still duplicates; their original load already recorded them.
    marked_df = marked_df.filter(~col("readmitted") | isnull("outcome"))
    provenance = {
        "source_file": col("chunk"),
        "run_id": lit(load.run_id),
        "load_no": lit(load.number),
        "standing": when(col("outcome") == KEPT, KEPT).otherwise(SET_ASIDE),
    }
    rows = _classify_and_partition(marked_df, candidates_df, count, settings, pack)
    rows = validate_marked_records(rows).withColumns(provenance)
    observation = Observation()
    outcomes = (KEPT, REJECTED, *STANDBY_STATUSES)
    rows = rows.sortWithinPartitions("standing", *POSITION_COLUMNS).observe(
        observation,
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes),
    )
    run_concurrently(
        warehouse.spark,
        lambda: extra_columns.stage(warehouse.silver, rows, load.part),
        lambda: warehouse.note_clauses(load, settings.clauses),
    )

    staged_df = extra_columns.read(warehouse.silver, [load.part]).filter(
        col("load_no") == load.number
    )
    _update_catalog_and_indexes(
        warehouse, load, staged_df, Counter(observation.get), removal
    )
    delivered_df = staged_df.filter(~col("readmitted")).withColumnRenamed(
        "source_file", "chunk"
    )
    return Judged(
        delivered_df, delivery.record_count, observation.get[REJECTED], extra_columns
    )


def _classify_and_partition(
    rows: DataFrame, records: DataFrame, count: int, settings: LoadSettings, pack: bool
) -> DataFrame:
    """Classify and repartition by source, shuffling first unless a join could undo the partitioning."""
    rows_per_file = min(settings.rows_per_file, _max_sort_rows(records))
    if should_inline_rules(settings.rules):
        partitioned_df = repartition_by_source(
            rows, records, count, rows_per_file, pack=pack
        )
        return classify(clean_panels(partitioned_df, settings.clauses), settings.rules)
    classified_df = classify(
        store(clean_panels(rows, settings.clauses)).frame, settings.rules
    )
    return repartition_by_source(
        classified_df, records, count, rows_per_file, pack=pack
    )


def _max_sort_rows(records: DataFrame) -> int:
    """Estimate how many records one task can sort in memory, counting both raw and cleaned text."""
    row_bytes = 2 * sum(
        zeroifnull(octet_length(name)).cast("long") for name in RECORD_FIELDS
    )
    if "extras" in records.columns:
        row_bytes += octet_length(
            concat_ws("", map_keys("extras"), map_values("extras"))
        )
    avg_row_bytes = records.agg(avg(row_bytes)).first()[0] or 0
    return max(1, int(_SORTED_BYTES_PER_TASK / (avg_row_bytes + _JUDGED_ROW_BYTES)))


def find_stored_duplicates(
    index: FingerprintIndex, records: DataFrame, count: int
) -> DataFrame:
    """Return (id, row_hash) of the raw records already in the index. `count` estimates the input size."""
    text_df = rebalance(records.select("id", "designation"), count * _BYTES_PER_RECORD)
    return index.held(
        validate(text_df).filter("is_valid").select("id", "row_hash").distinct(), count
    )


def _history(
    load: LoadTransaction, records: DataFrame, count: int, removal: _Removal | None
) -> DataFrame | None:
    """Return the `find_stored_duplicates` matches that remain in silver, or None if silver is empty."""
    if not load.base.index.runs:
        return None
    entry_count = sum(run.entries for run in load.base.index.runs)
    if count >= max(_MIN_SIEVED_RECORDS, entry_count * _MIN_SIEVED_SHARE):
        # Duplicates share an id, so records with a new id can skip cleaning and the index lookup.
        records = bloom_semi_join(records, _retained_ids(load, removal), ["id"])
    existing_df = find_stored_duplicates(load.base.index, records, count)
    if removal:
        existing_df = existing_df.join(removal.freed.join_side, "row_hash", "left_anti")
    return store(existing_df).frame


def _retained_ids(load: LoadTransaction, removal: _Removal | None) -> DataFrame:
    ids_df = load.base.read_kept().select("id", *POSITION_COLUMNS)
    return _join_on_file(ids_df, removal.sources, "left_anti") if removal else ids_df


def _stage_removal(
    warehouse: Warehouse, load: LoadTransaction, names: DataFrame
) -> _Removal:
    """Stage the removal of these sources, rewriting any data files they share with other sources."""
    base = load.base
    sources = store(names.select("raw_file").distinct())
    is_affected = col("staying_rows") < col("row_count")
    affected_files_df = store(
        base.silver_files.without(sources).filter(is_affected)
    ).frame
    paths = collect_file_names(affected_files_df)
    removed_hashes_df = _join_on_file(
        base.read_kept(paths), sources, "left_semi"
    ).select("row_hash")
    duplicates_df = _join_on_file(
        base.read_duplicates(paths), sources, "left_semi"
    ).select(*_DUPLICATE_KEY)
    shared_files_df = affected_files_df.filter(col("staying_rows") > 0)
    warehouse.silver.widened(base.extra_columns.columns).copy_without(
        shared_files_df, load.part, sources
    )
    return _Removal(
        sources, affected_files_df, store(removed_hashes_df), store(duplicates_df)
    )


def _join_on_file(rows: DataFrame, files: Stored, how: str) -> DataFrame:
    return lookup_join(rows, files, ["raw_file"], how, salt_by=["row_seq"])


def _find_promotable_duplicates(
    warehouse: Warehouse,
    load: LoadTransaction,
    removal: _Removal | None,
    next_file: str | None,
) -> tuple[DataFrame, int]:
    """Return the earliest duplicate of each removed row and their count, excluding deferred ones."""
    earliest = first_per_key(
        _find_replacement_candidates(load, removal), ["row_hash"], POSITION_COLUMNS
    ).select(
        "row_hash",
        *POSITION_COLUMNS,
        *RECORD_FIELDS,
        "extras",
        col("source_file").alias("chunk"),
        lit(True).alias("readmitted"),
    )
    is_deferred = lit(False) if next_file is None else col("raw_file") >= next_file
    earliest = store(earliest, waiting=count_if(is_deferred))
    if earliest.metrics["waiting"] or load.base.vacancies is not None:
        warehouse.vacancies.write(earliest.frame.filter(is_deferred), load.part)
    return (
        earliest.frame.filter(~is_deferred).drop("row_hash"),
        earliest.rows - earliest.metrics["waiting"],
    )


def _find_replacement_candidates(
    load: LoadTransaction, removal: _Removal | None
) -> DataFrame:
    """For each removed fingerprint, return its duplicates from the first remaining source with any.

    Only the earliest duplicate can be promoted, so the data files of other sources are not read.
    """
    base = load.base
    if removal and base.vacancies is not None:
        removed_hashes = store(base.vacancies.union(removal.freed.frame).distinct())
    else:
        removed_hashes = removal.freed if removal else store(base.vacancies)
    entries_df = base.standby_index.entries_for(
        removed_hashes.frame, removed_hashes.rows
    )
    if removal:
        entries_df = lookup_join(
            entries_df, removal.sources, ["raw_file"], "left_anti", salt_by=["row_hash"]
        )
    first_sources = store(
        entries_df.groupBy("row_hash").agg(F.min("raw_file").alias("raw_file"))
    )
    if not first_sources.rows:
        return base.read_duplicates([])
    paths = base.silver_files.holding(
        store(first_sources.frame.select("raw_file").distinct())
    )
    return lookup_join(
        base.read_duplicates(paths),
        first_sources,
        _DUPLICATE_KEY,
        "left_semi",
        salt_by=["row_seq"],
    )


def _update_catalog_and_indexes(
    warehouse: Warehouse,
    load: LoadTransaction,
    added_df: DataFrame,
    outcome_counts: Counter,
    removal: _Removal | None,
) -> None:
    """Apply the load's staged changes to the file catalog and both fingerprint indexes."""

    def update_index(
        index: FingerprintIndex, rows: DataFrame, count: int, removed: Stored | None
    ) -> None:
        changes_df = rows.select(*_DUPLICATE_KEY, lit(1).alias("change"))
        if removed:
            deletes_df = removed.frame.withColumn("change", lit(-1))
            changes_df = changes_df.unionByName(deletes_df, allowMissingColumns=True)
        index.record(changes_df, count + (removed.rows if removed else 0), load.part)

    kept_df = added_df.filter(col("standing") == KEPT)
    standby_df = added_df.filter(
        (col("standing") == SET_ASIDE) & col("outcome").isin(*STANDBY_STATUSES)
    )
    base = load.base
    standby_count = sum(outcome_counts[outcome] for outcome in STANDBY_STATUSES)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.silver.finish(load.part, removal.files if removal else None),
        lambda: update_index(
            base.index, kept_df, outcome_counts[KEPT], removal and removal.freed
        ),
        lambda: update_index(
            base.standby_index,
            standby_df,
            standby_count,
            removal and removal.duplicates,
        ),
    )


def write_quarantine(
    warehouse: Warehouse, load: LoadTransaction, judged: Judged
) -> None:
    """Write rejected records and their reasons to quarantine. Write nothing if there are none."""
    if not judged.rejected_count:
        return
    rejected_df = judged.records.filter(col("outcome") == REJECTED)
    extra_columns = judged.extra_columns or warehouse.admit_columns(load, rejected_df)
    audit_columns = {"run_id": lit(load.run_id), "rejected_reasons": rejected_reasons()}
    extra_columns.write(
        warehouse.quarantine, rejected_df.withColumns(audit_columns), load.part
    )


def write_run_log(warehouse: Warehouse, load: LoadTransaction, judged: Judged) -> None:
    """Log one row of metrics per batch.

    Batches run in parallel, so the load's elapsed time is prorated by each batch's record count.
    """
    duration = col("total_rows") * (load.elapsed_s / max(judged.record_count, 1))
    audit_columns = {"run_id": lit(load.run_id), "duration_s": duration}
    warehouse.run_log.write(
        batch_metrics(judged.records).withColumns(audit_columns), load.part
    )


def write_manifest(
    warehouse: Warehouse, load: LoadTransaction, files_df: DataFrame
) -> None:
    """Record in the manifest how the load handled each file."""
    audit_columns = {
        "load_no": lit(load.number),
        "run_id": lit(load.run_id),
        "loaded_at": current_timestamp(),
    }
    warehouse.manifest.write(files_df.withColumns(audit_columns), load.part)


def append_to_silver(
    warehouse: Warehouse,
    records: DataFrame,
    settings: LoadSettings,
    *,
    run_id: str | None = None,
) -> None:
    """Append records with new fingerprints to silver, without a bronze copy or audit trail."""
    load = warehouse.begin_load(run_id)
    with scratch_scope(warehouse.spark):
        delivery = label_batches(records, batch_rows=settings.batch_rows)
        write_silver(warehouse, load, delivery, settings)
    warehouse.commit(load)


def withdraw_files(
    warehouse: Warehouse, files_df: DataFrame, *, keep_out: bool = False
) -> None:
    """Delete all silver rows of the given `raw_file` names without promoting their duplicates.

    Only the data files containing those rows are read, and they become obsolete. A data file shared
    with other small sources is rewritten without the deleted rows. The next load re-ingests a
    withdrawn file if it is still delivered; with `keep_out`, it does so only if the file has changed.
    """
    load = warehouse.begin_load()
    if not load.base.has_silver():
        return
    with scratch_scope(warehouse.spark):
        removal = _stage_removal(warehouse, load, files_df)
        _update_catalog_and_indexes(
            warehouse, load, warehouse.silver.read([]), Counter(), removal
        )
        _mark_files_in_manifest(
            warehouse, load, removal.sources.frame, BLOCKED if keep_out else WITHDRAWN
        )
    warehouse.commit(load)


def forget_files(warehouse: Warehouse, files_df: DataFrame) -> None:
    """Make the next load treat the given `raw_file` names as new, regardless of their checksums.

    Their silver rows are retained, so that load only adds records missing from silver, such as
    duplicates of rows that were withdrawn with another file.
    """
    load = warehouse.begin_load()
    _mark_files_in_manifest(
        warehouse, load, files_df.select("raw_file").distinct(), FORGOTTEN
    )
    warehouse.commit(load)


def _mark_files_in_manifest(
    warehouse: Warehouse, load: LoadTransaction, names: DataFrame, strategy: str
) -> None:
    if load.base.live_parts(warehouse.manifest):
        loaded_df = names.join(
            load.base.read_loaded_files().select("raw_file", "md5"), "raw_file"
        )
        write_manifest(warehouse, load, loaded_df.withColumn("strategy", lit(strategy)))


def import_run_log(warehouse: Warehouse, rows: DataFrame) -> None:
    """Import run log rows from external loads so that reports cover the full history."""
    load = warehouse.begin_load()
    warehouse.run_log.write(rows, load.part)
    warehouse.commit(load)
