"""Bronze and silver layers: Parquet files with a catalog of the sources in each file.

The catalog prunes a read to the few data files of a source without opening the others. Row deletion
and small-file compaction are both copy-on-write: a new part holds the retained rows, and its
catalog entry retires the files that it replaces.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    struct,
    substring_index,
    when,
)

from spendsift.columns import POSITION_COLUMNS
from spendsift.functions.basic import weighted_count_if, total
from spendsift.operators.joins import lookup_join
from spendsift.sources.parts import PartedTable
from spendsift.sources.scratch import Stored
from spendsift.sources.small import iter_batches, literal_table

_ADDED, _RETIRED = "added", "retired"
_FILES_PER_JOB = 10_000


class Layer(PartedTable):
    """A table whose parts are committed via a catalog keyed by the `source_key` string columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        source_key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by=partition_by, mode="append")
        self._source_key = list(source_key)
        key_ddl = "".join(f"{column} string, " for column in source_key)
        catalog_ddl = f"file string, size_bytes long, {key_ddl}row_count long, part string, state string"
        self.catalog = PartedTable(
            spark, f"{self.path}_files", catalog_ddl, partition_by=["state"]
        )

    def parts(self) -> list[str]:
        parts = self.catalog.parts()
        # Treating a layer without a catalog as empty would list all its files as obsolete.
        if not parts and super().parts():
            raise RuntimeError(
                f"{self.path} has no catalog; load its files into a new warehouse."
            )
        return parts

    def files(self, parts: Sequence[str] | None = None) -> "LiveFiles":
        """Return the live data files as of the given parts (default: all committed parts)."""
        return LiveFiles(self, tuple(self.parts() if parts is None else parts))

    def read(self, parts: Sequence[str] | None = None, **options) -> DataFrame:
        return super().read(self.files().paths if parts is None else parts, **options)

    def finish(self, part: str, retired: DataFrame | None = None) -> None:
        """Commit a part's staged files to the catalog and retire each `file` in `retired`."""
        entries = self.catalog.read([])
        if self._files.exists(f"{self.path}/{part}"):
            entries = self.count_contents([part]).withColumn("state", lit(_ADDED))
        if retired is not None:
            retired_entries = retired.select("file", lit(_RETIRED).alias("state"))
            entries = entries.unionByName(retired_entries, allowMissingColumns=True)
        self.catalog.write(entries.withColumn("part", lit(part)), part)

    def count_contents(self, paths: Sequence[str]) -> DataFrame:
        """Compute the catalog statistics of the given parts or files by scanning their data."""
        if not paths:
            return self.catalog.read([]).drop("part", "state")
        file_columns = self._file_name(), col("_metadata.file_size").alias("size_bytes")
        sources = self.read(paths).select(*file_columns, *self._source_key)
        return sources.groupBy(*sources.columns).agg(count("*").alias("row_count"))

    def copy_without(self, files: DataFrame, part: str, sources: Stored) -> None:
        """Stage the rows of the data `files`, excluding the given `sources`, without sorting."""
        unpartitioned = PartedTable(self.spark, self.path, mode="append")
        # Write one partition at a time, since a partitioned write makes Spark sort the rows.
        for partition, paths in groupby(
            sorted(collect_file_names(files), key=_partition_folders),
            _partition_folders,
        ):
            join_key = sources.frame.columns
            # Wrap rows in a struct to avoid name collisions, as extra columns may have any name.
            rows = self.read(list(paths)).select(
                struct("*").alias("row"), *join_key, "row_seq"
            )
            retained = lookup_join(
                rows, sources, join_key, "left_anti", salt_by=["row_seq"]
            ).select("row.*")
            unpartitioned.stage(
                retained.drop(*self._partition_by), "/".join([part, *partition])
            )

    def rewrite(
        self, files: DataFrame, part: str, without: Stored | None = None
    ) -> None:
        """Compact each `group` of `files` into one staged file, excluding sources in `without`."""
        sorted_files = (
            files.select("file", "group").orderBy("group", "file").toLocalIterator()
        )
        for batch in iter_batches(sorted_files, _FILES_PER_JOB):
            task_ids: dict[str, int] = {}
            assignments = [
                (file, task_ids.setdefault(group, len(task_ids)))
                for file, group in batch
            ]
            # Wrap rows in a struct to avoid name collisions, as extra columns may have any name.
            rows = self.read([file for file, _ in assignments]).select(
                struct("*").alias("row"),
                *self._source_key,
                "row_seq",
                self._file_name(),
            )
            if without:
                join_key = without.frame.columns
                rows = lookup_join(
                    rows, without, join_key, "left_anti", salt_by=["row_seq"]
                )
            task_lookup = broadcast(
                literal_table(self.spark, assignments, "file string, task int")
            )
            rows = rows.join(task_lookup, "file").repartitionById(len(task_ids), "task")
            sort_columns = (*self._partition_by, *POSITION_COLUMNS)
            self.stage(rows.select("row.*").sortWithinPartitions(*sort_columns), part)

    def _file_name(self) -> Column:
        """Return each row's data file as a relative path that starts with the part name."""
        depth = 2 + len(self._partition_by)
        return substring_index("_metadata.file_path", "/", -depth).alias("file")


@dataclass(frozen=True)
class LiveFiles:
    """A snapshot of a layer: the data files that the given parts added and did not retire."""

    layer: Layer
    parts: tuple[str, ...]

    @property
    def contents(self) -> DataFrame:
        """One row per `file` and source, with the file's `size_bytes` and a `row_count`."""
        return self._entries(_ADDED).join(self._entries(_RETIRED), "file", "left_anti")

    @property
    def paths(self) -> list[str]:
        """The paths to read: intact parts, plus the live files of partially retired parts."""
        return (
            _remaining_paths(self)
            if self._parts_that(_RETIRED)
            else self._parts_that(_ADDED)
        )

    def holding(self, raw_files: Stored) -> list[str]:
        """Return the data files that contain rows from any of the given `raw_file` names."""
        return collect_file_names(
            self.contents.join(raw_files.join_side, "raw_file", "left_semi")
        )

    def without(self, sources: Stored | None) -> DataFrame:
        """Return each `file` with its `row_count` and the `staying_rows` not from `sources`."""
        contents = self.contents.withColumn("goes", lit(False))
        if sources:
            excluded = sources.select("*", lit(True).alias("goes")).join_side
            contents = self.contents.join(excluded, sources.frame.columns, "left")
        return contents.groupBy("file", "size_bytes").agg(
            F.min("raw_file").alias("first_source"),
            total("row_count").alias("row_count"),
            weighted_count_if(~col("goes").eqNullSafe(True)).alias("staying_rows"),
        )

    def obsolete(self) -> list[str]:
        """Return the paths that no reader needs. Any subset can be deleted, in any order."""
        layer, paths = self.layer, set(self.paths)
        live_parts = {path.partition("/")[0] for path in paths}
        retired = {
            file for part in live_parts - paths for file in layer.data_files(part)
        } - paths
        # A file's tombstone (its "retired" entry) must outlive its "added" entry.
        tombstones = self._entries(_RETIRED).join(
            self._entries(_ADDED), "file", "left_semi"
        )
        required_parts = {
            *live_parts,
            *self.parts[-1:],
            *_collect_values(tombstones.select("part").distinct()),
        }
        return [
            *layer.folders_except(live_parts),
            *(f"{layer.path}/{file}" for file in sorted(retired)),
            *layer.catalog.folders_except(required_parts),
        ]

    def _parts_that(self, state: str) -> list[str]:
        return sorted(
            set(self.parts) & set(self.layer.catalog.parts_with(f"state={state}"))
        )

    def _entries(self, state: str) -> DataFrame:
        return self.layer.catalog.read(self._parts_that(state)).filter(
            col("state") == state
        )


def collect_file_names(files: DataFrame) -> list[str]:
    """Collect the distinct `file` values. The driver has to hold a scan's file names anyway."""
    return sorted(_collect_values(files.select("file").distinct()))


# Cached because parts are immutable and one job reads a layer several times.
@lru_cache(maxsize=8)
def _remaining_paths(files: LiveFiles) -> list[str]:
    part = substring_index("file", "/", 1).alias("part")
    affected_parts = (
        files._entries(_RETIRED).select(part, lit(True).alias("is_thinned")).distinct()
    )
    path = when(col("is_thinned"), col("file")).otherwise(col("part"))
    return collect_file_names(
        files.contents.join(affected_parts, "part", "left").withColumn("file", path)
    )


def _partition_folders(file: str) -> list[str]:
    """Return the partition directories in a data file's path."""
    return file.split("/")[1:-1]


def _collect_values(df: DataFrame) -> list[str]:
    return [value for (value,) in df.collect()]
