"""Warehouse storage layout, snapshots and load transactions.

    bronze/                    raw records by file version
    silver/                    validated records, clustered by source; `standing=kept` holds the
                               accepted rows and `standing=aside` the rejected and duplicate rows
    bronze_files/, silver_files/   the sources in each data file, and which files are superseded
    fingerprints/              the index of silver fingerprints
    standby/                   the index of the sources that hold a duplicate of each fingerprint
    quarantine/, run_log/      each load's rejected records and batch metrics, as CSV
    manifest/                  the files and checksums that each load ingested
    extra_columns/             the columns that each load added to silver and the quarantine
    clauses/                   the boilerplate patterns, written whenever a load changes them
    vacancies/                 fingerprints whose row was removed, pending the rest of a delivery
    commits/                   one marker per completed load, listing the indexes it updated
    refused_files/, taxonomy_problems/                     the invalid inputs of each run
    gold/, enriched_gold/, taxonomy_map/, taxonomies/      published versions
    reports/, taxonomy_reports/, dashboard/, breakdown/    published reports
    exports/                                               the paths that tables were exported to
    panel_changes/                                         per-panel changes from each refresh
    model_cache/, model_replies/, audit_replies/, induction_replies/    model cache and reply logs

A load writes one part to each of several tables under the same name, then a single commit marker.
Readers only see committed loads, so an interrupted load has no effect. Stored files are never
modified or deleted; `obsolete_folders` lists what a retention job may remove. Concurrent writers
are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from time import monotonic
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendsift.columns import CLASSIFICATION_SCHEMA, SILVER_COLUMNS
from spendsift.operators.changes import FORGOTTEN, BLOCKED, WITHDRAWN
from spendsift.operators.dedup import CROSS, HISTORY, KEPT
from spendsift.operators.joins import lookup_join
from spendsift.operators.ranking import last_per_key
from spendsift.sources import fingerprint_index
from spendsift.sources.extra_columns import CATALOG_SCHEMA, ExtraColumns
from spendsift.sources.layer import Layer, LiveFiles
from spendsift.sources.model_cache import ModelCache
from spendsift.sources.parts import PartedTable, new_part_name, part_number
from spendsift.sources.raw_files import RECORD_SCHEMA
from spendsift.sources.scratch import store
from spendsift.sources.small import literal_table
from spendsift.sources.stable_path import list_stale_exports
from spendsift.sources.tables import SCHEMAS

SET_ASIDE = "aside"
# Deduplication outcomes of the duplicates that may later be promoted to replace the kept row.
STANDBY_STATUSES = (HISTORY, CROSS)

_BRONZE_SCHEMA = f"{RECORD_SCHEMA}, md5 string, chunk string"
_VALIDATED_SCHEMA = (
    "raw_file string, row_seq bigint, id string, panel string, designation string,"
    " designation_clean string, panel_clean string, row_hash string,"
    f" source_file string, run_id string, token_count bigint, {CLASSIFICATION_SCHEMA},"
    " load_no int, readmitted boolean, outcome string, standing string"
)
_QUARANTINE_SCHEMA = (
    "run_id string, chunk string, raw_file string, row_seq bigint, id string, panel string,"
    " designation string, designation_clean string, panel_clean string, rejected_reasons string"
)
_MANIFEST_SCHEMA = (
    "raw_file string, md5 string, strategy string, batch_count bigint, rows_written bigint,"
    " load_no int, run_id string, loaded_at timestamp"
)
_GOLD_SCHEMA = (
    f"id string, designation_clean string, panel_clean string, {CLASSIFICATION_SCHEMA},"
    " token_count bigint, row_hash string, source_file string, run_id string"
)


class Snapshot:
    """A point-in-time view of the committed loads. Each table's part listing is cached."""

    def __init__(self, warehouse: "Warehouse"):
        self._warehouse = warehouse
        self._live_parts: dict[PartedTable, list[str]] = {}
        self.commits = warehouse.commits.parts()

    def has_committed(self, tag: str) -> bool:
        return any(part.endswith(tag) for part in self.commits)

    def live_parts(self, table: PartedTable) -> list[str]:
        """Return the committed parts of a table that loads write to."""
        if table not in self._live_parts:
            self._live_parts[table] = sorted(set(table.parts()) & set(self.commits))
        return self._live_parts[table]

    def read(self, table: PartedTable) -> DataFrame:
        return table.read(self.live_parts(table))

    def has_silver(self) -> bool:
        return bool(self.live_parts(self._warehouse.silver))

    @cached_property
    def silver_files(self) -> LiveFiles:
        return self._warehouse.silver.files(self.live_parts(self._warehouse.silver))

    @cached_property
    def silver_paths(self) -> list[str]:
        return self.silver_files.paths

    @cached_property
    def index(self) -> fingerprint_index.FingerprintIndex:
        """The fingerprint index of the rows in `read_kept`."""
        return self._index_in("fingerprints")

    @cached_property
    def standby_index(self) -> fingerprint_index.FingerprintIndex:
        """The fingerprint and source index of the rows in `read_duplicates`."""
        return self._index_in("standby")

    def _index_in(self, name: str) -> fingerprint_index.FingerprintIndex:
        table = self._warehouse.indexes[name]
        entries_per_bucket = self._warehouse.index_piece_entries
        expected_parts = set(self._warehouse.commits.parts_with(name)) & set(
            self.commits
        )
        parts = sorted(expected_parts.union(self.live_parts(table)))
        return fingerprint_index.FingerprintIndex(table, parts, entries_per_bucket)

    @cached_property
    def vacancies(self) -> DataFrame | None:
        """Fingerprints whose row was removed, pending the rest of a delivery; None if empty."""
        table = self._warehouse.vacancies
        latest = self.live_parts(table)[-1:]
        return (
            None if not latest or table.read(latest).isEmpty() else table.read(latest)
        )

    @cached_property
    def clauses(self) -> list[str]:
        """The boilerplate patterns that the latest load removed from panels."""
        latest = self.live_parts(self._warehouse.clauses)[-1:]
        return self._warehouse.clauses.read(latest).first().patterns if latest else []

    def kept_paths(self) -> list[str]:
        """Return the folders and data files in silver's `standing=kept` partitions."""
        kept_partition = f"/standing={KEPT}"
        parts = set(self._warehouse.silver.parts_with(kept_partition[1:]))
        paths = (
            path + kept_partition if path in parts else path
            for path in self.silver_paths
        )
        return [path for path in paths if kept_partition in path]

    def silver_bytes(self) -> int:
        """Return the storage size of the kept records, in bytes."""
        return self._warehouse.silver.size_bytes(self.kept_paths())

    @cached_property
    def extra_columns(self) -> ExtraColumns:
        """The columns found in the loaded exports in addition to the required ones."""
        table = self._warehouse.extra_columns
        if not self.live_parts(table):
            return ExtraColumns()
        return ExtraColumns.listed_in(self.read(table))

    def read_silver(self, sources: DataFrame | None = None) -> DataFrame:
        """Read silver, with one row per fingerprint. The result is empty before the first load.

        Extra columns come last and are null where the source file lacks them. If `sources` is
        given, filter to its `raw_file` values and skip data files that contain none of them.
        """
        if sources is None:
            df = self.read_kept()
        else:
            raw_files = store(sources.select("raw_file").distinct())
            df = self.read_kept(self.silver_files.holding(raw_files))
            df = lookup_join(
                df, raw_files, ["raw_file"], "left_semi", salt_by=["row_seq"]
            )
        return df.select(
            *SILVER_COLUMNS, "load_no", "readmitted", *self.extra_columns.unpacked()
        )

    def read_quarantine(self) -> DataFrame:
        """Read the rejected records of all loads.

        CSV does not distinguish nulls from empty strings, so both are returned as empty strings.
        """
        table = self._warehouse.quarantine
        extra_columns = self.extra_columns
        df = table.widened(extra_columns.columns).read([])
        # CSV columns are positional, so read each group of parts with its original schema.
        parts_by_schema = groupby(
            self.live_parts(table), lambda part: extra_columns.as_of(part_number(part))
        )
        for part_extras, parts in parts_by_schema:
            parts_df = table.widened(part_extras.columns).read(list(parts))
            df = df.unionByName(parts_df, allowMissingColumns=True)
        return df.fillna("")

    def read_kept(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the kept silver rows with their `extras`, optionally only from `paths`."""
        paths = self.silver_paths if paths is None else paths
        records = self.extra_columns.read(self._warehouse.silver, paths)
        return records.filter(col("standing") == KEPT)

    def read_duplicates(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the cross-batch duplicates that are candidates to replace the kept row."""
        paths = self.silver_paths if paths is None else paths
        records = self.extra_columns.read(self._warehouse.silver, paths)
        return records.filter(
            (col("standing") == SET_ASIDE) & col("outcome").isin(*STANDBY_STATUSES)
        )

    def read_bronze(self) -> DataFrame:
        """Read the raw records of each file's current version."""
        records = self._warehouse.bronze.read()
        versions = self.read_current_versions()
        return lookup_join(
            records, versions, versions.columns, "inner", salt_by=["row_seq"]
        )

    def read_current_versions(self) -> DataFrame:
        """Return (`raw_file`, `md5`) for each current file version, excluding blocked files."""
        loaded_files = self.read_loaded_files().filter(col("strategy") != BLOCKED)
        return loaded_files.select("raw_file", "md5")

    def read_loaded_files(self) -> DataFrame:
        """Return the latest manifest row per file, excluding withdrawn and forgotten files."""
        latest = last_per_key(
            self.read(self._warehouse.manifest), ["raw_file"], ["load_no"]
        )
        return latest.filter(~col("strategy").isin(WITHDRAWN, FORGOTTEN))


@dataclass(frozen=True)
class LoadTransaction:
    """One attempt to update silver from snapshot `base`. `part` is its part name in each table."""

    part: str
    run_id: str
    base: Snapshot
    started: float = field(default_factory=monotonic)

    @property
    def number(self) -> int:
        return part_number(self.part)

    @property
    def elapsed_s(self) -> float:
        return monotonic() - self.started


class Warehouse:
    """The tables under `root`, a folder on any file system accessible to Spark and PyArrow."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        index_piece_entries: int = fingerprint_index.ENTRIES_PER_BUCKET,
    ):
        def table(name: str, schema: str | None = None, **options) -> PartedTable:
            return PartedTable(spark, f"{self.root}/{name}", schema, **options)

        self.spark = spark
        self.root = root.rstrip("/")
        self.index_piece_entries = index_piece_entries
        self.bronze = Layer(
            spark,
            f"{self.root}/bronze",
            _BRONZE_SCHEMA,
            source_key=["raw_file", "md5", "chunk"],
        )
        self.silver = Layer(
            spark,
            f"{self.root}/silver",
            _VALIDATED_SCHEMA,
            source_key=["raw_file"],
            partition_by=["standing"],
        )
        index_options = {"partition_by": ["piece"], **fingerprint_index.ENTRY_OPTIONS}
        self.fingerprints = table(
            "fingerprints", fingerprint_index.ENTRY_SCHEMA, **index_options
        )
        self.standby = table(
            "standby", fingerprint_index.STANDBY_SCHEMA, **index_options
        )
        self.indexes = {"fingerprints": self.fingerprints, "standby": self.standby}
        self.quarantine = table("quarantine", _QUARANTINE_SCHEMA, file_format="csv")
        self.run_log = table("run_log", SCHEMAS["run_log"], file_format="csv")
        self.manifest = table("manifest", _MANIFEST_SCHEMA)
        self.extra_columns = table("extra_columns", CATALOG_SCHEMA)
        self.clauses = table("clauses", "patterns array<string>")
        self.vacancies = table("vacancies", "row_hash string")
        self.commits = table("commits")
        self.refused_files = table(
            "refused_files", "run_id string, raw_file string, status string"
        )
        self.taxonomy_problems = table("taxonomy_problems")
        self.gold = table("gold", _GOLD_SCHEMA)
        self.enriched_gold = table("enriched_gold", f"{_GOLD_SCHEMA}, origin string")
        self.taxonomy_map = table(
            "taxonomy_map",
            f"panel_clean string, {CLASSIFICATION_SCHEMA}, origin string",
        )
        self.taxonomies = table("taxonomies", "body string", file_format="text")
        self.reports = table("reports", file_format="json")
        self.taxonomy_reports = table("taxonomy_reports")
        self.dashboard = table("dashboard")
        self.breakdown = table("breakdown")
        self.exports = table("exports", "path string")
        self.panel_changes = table("panel_changes")
        self.model_replies = table("model_replies")
        self.audit_replies = table("audit_replies")
        self.induction_replies = table("induction_replies")
        self.model_cache = ModelCache(spark, f"{self.root}/model_cache")

    def begin_load(
        self, run_id: str | None = None, *, tag: str = ""
    ) -> LoadTransaction:
        """Begin the next load. `tag` is an idempotency key that `has_committed` can check."""
        base = Snapshot(self)
        load_no = max(map(part_number, base.commits), default=0) + 1
        return LoadTransaction(
            new_part_name(load_no) + tag, run_id or str(uuid4()), base
        )

    def admit_columns(self, load: LoadTransaction, records: DataFrame) -> ExtraColumns:
        """Register any new columns in `records` and return all the extra columns to store.

        New columns become visible once the load is committed.
        """
        existing = load.base.extra_columns
        merged = existing.extended(
            records, load.number, self.silver.columns + self.quarantine.columns
        )
        if new_entries := merged.entries[len(existing.entries) :]:
            catalog_df = literal_table(self.spark, new_entries, CATALOG_SCHEMA)
            self.extra_columns.write(catalog_df.coalesce(1), load.part)
        return merged

    def note_clauses(self, load: LoadTransaction, clauses: Sequence[str]) -> None:
        """Save the load's boilerplate patterns if changed, so SQL can clean panels the same way."""
        if list(clauses) != load.base.clauses:
            clauses_df = literal_table(
                self.spark, [(clauses,)], "patterns array<string>"
            )
            self.clauses.write(clauses_df, load.part)

    def commit(self, load: LoadTransaction) -> None:
        """Atomically make all of the load's writes visible."""
        if part_number(self.commits.next_part()) != load.number:
            raise RuntimeError(
                "Another load was committed meanwhile; run this one again."
            )
        for name, table in self.indexes.items():
            if table.is_finished(load.part):
                self.commits.mark(load.part, name)
        self.commits.finish(load.part)

    def has_silver(self) -> bool:
        return Snapshot(self).has_silver()

    def read_silver(self, sources: DataFrame | None = None) -> DataFrame:
        """Read current silver, optionally filtered by `raw_file`; see `Snapshot.read_silver`."""
        return Snapshot(self).read_silver(sources)

    def read_manifest(self) -> DataFrame:
        """Read the manifest, with one row per load or withdrawal of a file."""
        return Snapshot(self).read(self.manifest)

    def read_loaded_files(self) -> DataFrame:
        """Read the manifest row of each file's current version."""
        return Snapshot(self).read_loaded_files()

    def read_bronze(self) -> DataFrame:
        """Read the raw records of each file's current version."""
        return Snapshot(self).read_bronze()

    def read_quarantine(self) -> DataFrame:
        """Read all rejected records with every extra column. Null strings are returned as empty."""
        return Snapshot(self).read_quarantine()

    def read_run_log(self) -> DataFrame:
        """Read the run log, with one row per batch of each load."""
        return Snapshot(self).read(self.run_log)

    def taxonomy_path(self) -> str:
        """Return the path of the most recently induced taxonomy."""
        return f"{self.taxonomies.path}/{self.taxonomies.latest_part()}"

    def obsolete_folders(self) -> list[str]:
        """List the paths that no new reader needs.

        These are failed attempts, old versions and exports, and superseded files. Call this only
        while no job is writing, since an in-progress write looks like a failed attempt.
        """
        snapshot = Snapshot(self)
        logs = (self.quarantine, self.run_log, self.manifest, self.extra_columns)
        reports = (self.dashboard, self.breakdown)
        published = (self.gold, self.enriched_gold, self.taxonomy_map, *reports)
        retained = {
            self.fingerprints: [run.part for run in snapshot.index.runs],
            self.standby: [run.part for run in snapshot.standby_index.runs],
            **{
                table: snapshot.live_parts(table)[-1:]
                for table in (self.clauses, self.vacancies)
            },
            self.model_cache.table: self.model_cache.live_parts(),
            **{table: snapshot.live_parts(table) for table in logs},
            **{table: table.parts()[-1:] for table in published},
        }
        exports = (
            self.exports.read().distinct().toLocalIterator()
            if self.exports.parts()
            else ()
        )
        return [
            *self.bronze.files().obsolete(),
            *snapshot.silver_files.obsolete(),
            *(
                path
                for table, parts in retained.items()
                for path in table.folders_except(parts)
            ),
            *(
                path
                for (export,) in exports
                for path in list_stale_exports(self.spark, export)
            ),
        ]
