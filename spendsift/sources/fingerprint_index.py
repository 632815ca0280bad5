"""A narrow index of the fingerprints in silver, queried by lookup instead of a join.

Each load appends a *sorted run* of deltas: +1 for every fingerprint it inserted and -1 for every
one it deleted. A fingerprint is in silver if its deltas sum to more than 0. Each run is
partitioned by hash prefix into sorted *buckets* (the `piece` column), whose number depends on the
size of the run.

For a lookup, the incoming fingerprints are range-partitioned, one range per task, and each task
reads only the buckets and row groups that may contain its keys. The cost therefore scales with
the incoming data, and the history is never shuffled.

A second index with the same layout tracks standby duplicates, which can replace a stored line. Its
entries also include the source file, and are summed per fingerprint and source file.

Missing entries would silently let duplicates into silver. Every bucket therefore starts with a
sentinel entry that distinguishes an empty bucket from a missing one, and a lookup or compaction
fails if a bucket is missing.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    expr,
    length,
    lit,
    lower,
    shiftright,
    substring,
    unhex,
)

from spendsift.sources.filesystem import FileSystem, resolve_arrow_filesystem
from spendsift.sources.parts import PartedTable, part_number
from spendsift.sources.small import iter_batches

ENTRY_SCHEMA = "lead long, fingerprint binary, change int, piece int"
STANDBY_SCHEMA = f"{ENTRY_SCHEMA}, raw_file string"
# Hashes gain nothing from dictionary encoding or compression. Row groups are kept small because
# lookups read them in full.
ENTRY_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary#lead": "false",
    "parquet.enable.dictionary#fingerprint": "false",
    "parquet.block.size": str(1 << 20),
}
ENTRIES_PER_BUCKET = 1 << 20
_PREFIX_BITS = 56
_BUCKETS_PER_TASK = 16
_BATCHES_PER_SEARCH = 64
# Compaction thresholds for a load: the minimum number of runs and their maximum combined size.
_RUNS_PER_MERGE = 8
_BUCKETS_PER_MERGE = 16
_MISSING_INDEX_MESSAGE = (
    "Part of the index at {} is lost; run `verify --rebuild-indexes`."
)


class SortedRun(NamedTuple):
    """The deltas from load number `since` through the load of `part`, in 2^`bits` buckets."""

    part: str
    since: int
    entries: int
    bits: int

    @property
    def folder(self) -> str:
        return f"{self.part}/run_{self.since}_{self.entries}_{self.bits}"


@dataclass(frozen=True)
class FingerprintIndex:
    """A fingerprint index backed by the given `parts` of `table`."""

    table: PartedTable
    parts: Sequence[str]
    piece_entries: int = ENTRIES_PER_BUCKET

    @cached_property
    def runs(self) -> list[SortedRun]:
        """The runs that have not been compacted into a later run, newest first."""
        runs, parts = [], set(self.parts)
        for run_dir in sorted(self.table.paths_matching("*/run_*"), reverse=True):
            part, _, name = run_dir.partition("/")
            if part in parts and (not runs or part_number(part) < runs[-1].since):
                runs.append(SortedRun(part, *map(int, name.split("_")[1:])))
        return runs

    @cached_property
    def _all_runs(self) -> list[SortedRun]:
        """Same as `runs`, but raises if any part is not covered by a run."""
        for part in self.parts:
            load_no = part_number(part)
            if not any(
                run.since <= load_no <= part_number(run.part) for run in self.runs
            ):
                raise FileNotFoundError(
                    _MISSING_INDEX_MESSAGE.format(f"{self.table.path}/{part}")
                )
        return self.runs

    def held(self, lines: DataFrame, approx_count: int) -> DataFrame:
        """Return the rows of `lines` whose fingerprint is already in silver.

        `lines` must be unique by `row_hash` and have roughly `approx_count` rows.
        """
        partitioned = self._in_ranges(lines, approx_count)
        matched = partitioned.mapInArrow(
            partial(_filter_indexed, self._folders), partitioned.schema
        )
        return matched.select(*lines.columns)

    def entries(self) -> DataFrame:
        """Return all index entries: `row_hash`, any other key columns, and the net `row_count`."""
        return self._added_up(self.changes())

    def changes(self) -> DataFrame:
        """Return the unaggregated deltas: binary `fingerprint`, other key columns and `change`."""
        return self.table.read([run.folder for run in self.runs]).select(
            *self._key, "change"
        )

    def entries_for(self, lines: DataFrame, approx_count: int) -> DataFrame:
        """Look up `entries` for roughly `approx_count` distinct hashes without a full scan."""
        schema = self.table.read([]).select(*self._key, "change").schema
        lookup_fn = partial(_find_matching_entries, self._folders, schema.names)
        partitioned = self._in_ranges(lines.select("row_hash"), approx_count)
        return self._added_up(partitioned.mapInArrow(lookup_fn, schema))

    def record(self, changes: DataFrame, max_count: int, part: str) -> None:
        """Write a load's run from at most `max_count` rows of (`row_hash`, `change`).

        Recent runs of a similar size are compacted into it, which keeps the number of runs low
        after many small loads.
        """
        if not max_count:
            return
        runs_to_merge, size = [], max_count
        for run in self._all_runs:
            within_size_limit = (
                size + run.entries <= _BUCKETS_PER_MERGE * self.piece_entries
            )
            if run.entries > 2 * size or not within_size_limit:
                break
            runs_to_merge.append(run)
            size += run.entries
        if len(runs_to_merge) + 1 < _RUNS_PER_MERGE:
            runs_to_merge, size = [], max_count
        first_load_no = runs_to_merge[-1].since if runs_to_merge else part_number(part)
        self._write(
            [_with_index_keys(changes)],
            runs_to_merge,
            self._run(part, first_load_no, size),
        )

    def merge(self, part: str) -> None:
        """Compact all runs into one, dropping entries whose deltas sum to zero."""
        self._write(
            [],
            self._all_runs,
            self._run(part, 0, sum(run.entries for run in self.runs)),
        )

    def start_anew(self, df: DataFrame, approx_count: int, part: str) -> None:
        """Rebuild the index from roughly `approx_count` rows, superseding all existing runs.

        The existing runs are not read.
        """
        self._write(
            [_with_index_keys(df.withColumn("change", lit(1)))],
            [],
            self._run(part, 0, approx_count),
        )

    @property
    def _key(self) -> list[str]:
        """The grouping columns for summing deltas, `fingerprint` first."""
        return [
            name
            for name in self.table.columns
            if name not in ("lead", "change", "piece")
        ]

    @property
    def _folders(self) -> dict[str, int]:
        root = FileSystem(self.table.spark, self.table.path).qualified(self.table.path)
        return {f"{root}/{run.folder}": run.bits for run in self._all_runs}

    def _in_ranges(self, lines: DataFrame, approx_count: int) -> DataFrame:
        buckets_to_read = sum(min(approx_count, 1 << run.bits) for run in self.runs)
        num_partitions = math.ceil(
            max(
                1,
                approx_count / ENTRIES_PER_BUCKET,
                buckets_to_read / _BUCKETS_PER_TASK,
            )
        )
        partition_id = expr(
            f"int(lead div {-(-(1 << _PREFIX_BITS) // num_partitions)})"
        )
        return (
            _with_index_keys(lines)
            .repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("lead")
        )

    def _added_up(self, changes: DataFrame) -> DataFrame:
        net_counts = changes.groupBy(*self._key).agg(F.sum("change").alias("row_count"))
        row_hash = lower(F.hex("fingerprint")).alias("row_hash")
        return net_counts.filter(col("row_count") != 0).select(
            row_hash, *self._key[1:], "row_count"
        )

    def _run(self, part: str, first_load_no: int, size: int) -> SortedRun:
        return SortedRun(
            part,
            first_load_no,
            size,
            (max(size - 1, 0) // self.piece_entries).bit_length(),
        )

    def _write(
        self,
        new_changes: list[DataFrame],
        runs_to_merge: list[SortedRun],
        run: SortedRun,
    ) -> None:
        inputs = [*new_changes, self._whole(runs_to_merge)]
        changes = (df.select("lead", *self._key, "change") for df in inputs)
        bucket_starts = self.table.spark.range(
            0, 1 << _PREFIX_BITS, 1 << _PREFIX_BITS - run.bits, 1
        )
        sentinels = bucket_starts.selectExpr(
            "id AS lead", "X'' AS fingerprint", "0 AS change"
        )
        entries = (
            reduce(DataFrame.union, changes)
            .unionByName(sentinels, allowMissingColumns=True)
            .withColumn(
                "piece", shiftright("lead", _PREFIX_BITS - run.bits).cast("int")
            )
            .repartitionById(1 << run.bits, "piece")
            .groupBy("piece", "lead", *self._key)
            .agg(F.sum("change").cast("int").alias("change"))
            .filter((col("change") != 0) | (length("fingerprint") == 0))
        )
        self.table.stage(entries.sortWithinPartitions("piece", "lead"), run.folder)
        self.table.finish(run.part)

    def _whole(self, runs: list[SortedRun]) -> DataFrame:
        """Read the entries of the given runs, raising if any bucket is missing."""
        entries = self.table.read([run.folder for run in runs])
        if runs and entries.filter("change = 0").count() != sum(
            1 << run.bits for run in runs
        ):
            raise FileNotFoundError(_MISSING_INDEX_MESSAGE.format(self.table.path))
        return entries


def _with_index_keys(df: DataFrame) -> DataFrame:
    """Add the binary `fingerprint` and `lead`, its numeric prefix used for sorting and lookups."""
    prefix = conv(substring("row_hash", 1, _PREFIX_BITS // 4), 16, 10).cast("long")
    return df.withColumns({"lead": prefix, "fingerprint": unhex("row_hash")})


def _filter_indexed(
    bits_by_run_dir: dict[str, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for probe, row_groups in _iter_search_batches(bits_by_run_dir, batches):
        net_counts = np.zeros(len(probe), np.int64)
        for probe_slice, entries in row_groups:
            match_indices = pc.index_in(
                probe["fingerprint"][probe_slice], entries["fingerprint"]
            )
            net_counts[probe_slice] += (
                entries["change"].take(match_indices).fill_null(0).to_numpy()
            )
        yield from probe.filter(net_counts > 0).to_batches()


def _find_matching_entries(
    bits_by_run_dir: dict[str, int],
    columns: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for probe, row_groups in _iter_search_batches(bits_by_run_dir, batches):
        for probe_slice, entries in row_groups:
            is_match = pc.is_in(
                entries["fingerprint"], probe["fingerprint"][probe_slice]
            )
            yield from entries.select(columns).filter(is_match).to_batches()


def _iter_search_batches(
    bits_by_run_dir: dict[str, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.Table, Iterator[tuple[slice, pa.Table]]]]:
    """Yield each chunk of a task's sorted rows with its candidate row groups from all runs."""
    runs = [
        (*resolve_arrow_filesystem(run_dir), bits)
        for run_dir, bits in bits_by_run_dir.items()
    ]
    for filesystem, run_dir, _ in runs:
        # A missing bucket directory lists as empty, so check that the run itself is reachable.
        if filesystem.get_file_info(run_dir).type != fs.FileType.Directory:
            raise FileNotFoundError(
                f"This executor cannot reach the index at {run_dir}."
            )
    # Combine Arrow batches to avoid reopening the same buckets for each one.
    for probe in map(pa.Table.from_batches, iter_batches(batches, _BATCHES_PER_SEARCH)):
        prefixes = probe["lead"].to_numpy()
        yield probe, chain(*(iter_candidate_row_groups(*run, prefixes) for run in runs))


def iter_candidate_row_groups(
    filesystem: fs.FileSystem, run_dir: str, bits: int, prefixes: np.ndarray
) -> Iterator[tuple[slice, pa.Table]]:
    """Yield (slice of `prefixes`, row group) for each row group in a run that may contain them.

    `prefixes` must be sorted. Row groups are pruned using their min/max statistics.
    """
    for bucket in np.unique(prefixes >> (_PREFIX_BITS - bits)):
        selector = fs.FileSelector(f"{run_dir}/piece={bucket}", allow_not_found=True)
        file_infos = filesystem.get_file_info(selector)
        paths = [info.path for info in file_infos if info.base_name.startswith("part-")]
        if not paths:
            raise FileNotFoundError(_MISSING_INDEX_MESSAGE.format(selector.base_dir))
        for path in paths:
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                _, *columns = file.schema_arrow.names
                for group_index in range(file.num_row_groups):
                    stats = file.metadata.row_group(group_index).column(0).statistics
                    start, stop = prefixes.searchsorted([stats.min, stats.max + 1])
                    if start < stop:
                        yield slice(start, stop), file.read_row_group(
                            group_index, columns, False
                        )
