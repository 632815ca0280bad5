"""Base classes for streaming jobs that finalize results by event time without dropping late data.

Spark's built-in watermarks drop late rows with no way to recover them. These jobs instead store
their state in tables, with each part labelled by the event-time span of its batch. A batch reads
only the parts that overlap its own span. For on-time data that is the last few parts; those behind
the watermark are skipped unless a late row needs them. `compact` merges the parts of past batches
so that a long-running job does not have to list and open an ever-growing number of them.

All times are microseconds since the Unix epoch, and the event-time column is always `replied_at`.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from spendsift.plans.concurrency import run_concurrently
from spendsift.sources.parts import PartedTable, new_part_name, part_number
from spendsift.sources.scratch import Stored, scratch_scope, store
from spendsift.streaming.core import Trigger, start

_MIN_EVENT_TIME = -(1 << 62)


def event_time() -> Column:
    return unix_micros("replied_at")


class Span(NamedTuple):
    """An event-time range from `first` to `last`, inclusive."""

    first: int
    last: int

    def widened(self, margin: int) -> "Span":
        return Span(self.first - margin, self.last + margin)

    def overlaps(self, other: "Span") -> bool:
        return max(self.first, other.first) <= min(self.last, other.last)


class BatchChange(NamedTuple):
    """A batch's output: the rows for each table, their event-time span and the new watermark."""

    rows: Mapping[str, DataFrame]
    span: Span
    watermark: int = _MIN_EVENT_TIME


class _Commit(NamedTuple):
    """Commit metadata encoded in a part name. Covers the changes from `since` through `number`."""

    number: int
    batch_id: int
    first: int
    last: int
    watermark: int
    since: int

    @classmethod
    def of(cls, part: str) -> "_Commit":
        number = part_number(part)
        metadata = map(int, part.split("_")[1:])
        # A part name without `since` covers a single change.
        return cls(*[number, *metadata, number][: len(cls._fields)])

    def new_part(self) -> str:
        return "_".join([new_part_name(self.number), *map(str, self[1:])])


class ChangeLog:
    """A point-in-time view of a job's committed changes.

    A change writes a part to some of the tables, then a commit marker. Their shared name encodes
    the batch ID, span and watermark, so a directory listing provides all the commit metadata.
    """

    def __init__(self, commits: PartedTable, tables: Mapping[str, PartedTable]):
        self._commits, self._tables = commits, tables
        self._spans: dict[str, Span] = {}
        self._changes = 0
        self.last_batch = -1
        self.watermark = _MIN_EVENT_TIME
        metadata = {part: _Commit.of(part) for part in commits.parts()}
        # A compacted part sorts before the parts that it replaces.
        for part in sorted(
            metadata, key=lambda part: (metadata[part].since, -metadata[part].number)
        ):
            if metadata[part].number >= self._changes:
                number, self.last_batch, first, last, self.watermark, _ = metadata[part]
                self._changes, self._spans[part] = number + 1, Span(first, last)

    @property
    def end(self) -> int:
        """An upper bound on the event time of all stored rows."""
        return max(
            (span.last for span in self._spans.values()), default=_MIN_EVENT_TIME
        )

    def parts(self, table: str, span: Span | None = None) -> list[str]:
        """List a table's committed parts, oldest first, optionally only those overlapping `span`."""
        committed = (
            part for part in self._tables[table].parts() if part in self._spans
        )
        return [
            part
            for part in committed
            if span is None or self._spans[part].overlaps(span)
        ]

    def all(self, table: str) -> DataFrame:
        """Read all committed parts of an append-only table."""
        return self._tables[table].read(self.parts(table))

    def last(self, table: str) -> DataFrame:
        """Read the latest part of a table that each change rewrites in full."""
        return self._tables[table].read(self.parts(table)[-1:])

    def within(self, table: str, span: Span) -> DataFrame:
        """Read an append-only table's rows within `span`, pruning parts that do not overlap it."""
        return (
            self._tables[table]
            .read(self.parts(table, span))
            .filter(event_time().between(*span))
        )

    def commit(self, change: BatchChange, batch_id: int) -> None:
        """Commit a change atomically. The watermark never decreases."""
        number = self._changes
        watermark = max(change.watermark, self.watermark)
        self._write(
            change.rows, _Commit(number, batch_id, *change.span, watermark, number)
        )

    def runs_to_merge(self, run_size: int) -> list[list[str]]:
        """Return the parts of each complete run of `run_size` changes that is not yet compacted."""
        runs = groupby(self._spans, lambda part: part_number(part) // run_size)
        complete_runs = (
            list(parts) for run, parts in runs if run < self._changes // run_size
        )
        return [parts for parts in complete_runs if len(parts) > 1]

    def merge(self, run: Sequence[str], retained: Mapping[str, set[str]]) -> None:
        """Compact consecutive changes into one, keeping only each table's `retained` parts."""
        rows_by_table = {
            name: table.read(parts).hint("rebalance")
            for name, table in self._tables.items()
            if (parts := [part for part in run if part in retained[name]])
        }
        starts, ends = zip(*(self._spans[part] for part in run))
        bounds = {
            "first": min(starts),
            "last": max(ends),
            "since": _Commit.of(run[0]).since,
        }
        self._write(rows_by_table, _Commit.of(run[-1])._replace(**bounds))

    def obsolete_markers(self) -> list[str]:
        """List the folders of commit markers superseded by compaction."""
        return self._commits.folders_except(self._spans)

    def _write(self, rows_by_table: Mapping[str, DataFrame], commit: _Commit) -> None:
        part = commit.new_part()
        if writes := [
            partial(self._tables[name].write, rows_by_table[name], part)
            for name in rows_by_table
        ]:
            run_concurrently(self._commits.spark, *writes)
        self._commits.finish(part)


class EventTimeJob(ABC):
    """Base class for a job that stores its checkpoint and the tables in `schemas` in one folder."""

    schemas: Mapping[str, str]

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._checkpoint = f"{folder}/checkpoint"
        self._commits = PartedTable(spark, f"{folder}/commits")
        self._tables = {
            name: PartedTable(spark, f"{folder}/{name}", schema)
            for name, schema in self.schemas.items()
        }

    def compact(self, run_size: int = 256) -> int:
        """Compact each complete run of `run_size` batches and return the number of runs compacted.

        Results are unchanged and superseded state is dropped. Each run is rewritten only once,
        unless a larger `run_size` is used later. Compaction may run alongside the stream, but not
        alongside another compaction, and is safe to retry if interrupted. Replaced parts are listed
        by `obsolete_folders`.
        """
        if run_size < 2:
            raise ValueError("A merge takes at least two batches.")
        changelog = self._history()
        runs = changelog.runs_to_merge(run_size)
        retained = self._needed(changelog)
        for run in runs:
            changelog.merge(run, retained)
        return len(runs)

    def obsolete_folders(self) -> list[str]:
        """List superseded parts and failed attempts for deletion. Stop the job before calling."""
        changelog = self._history()
        retained = self._needed(changelog)
        tables = self._tables
        paths = (
            path
            for name in retained
            for path in tables[name].folders_except(retained[name])
        )
        return [*paths, *changelog.obsolete_markers()]

    def _needed(self, changelog: ChangeLog) -> dict[str, set[str]]:
        retained = {name: changelog.parts(name) for name in self._tables} | self._state(
            changelog
        )
        return {name: set(parts) for name, parts in retained.items()}

    def _state(self, changelog: ChangeLog) -> dict[str, list[str]]:
        """Return the parts of each state table that later batches still need."""
        return {}

    def _history(self) -> ChangeLog:
        return ChangeLog(self._commits, self._tables)

    def _start(
        self, events: DataFrame, trigger: Trigger, **metrics: Column
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            changelog = self._history()
            if batch_id <= changelog.last_batch:
                return
            with scratch_scope(self._spark):
                bounds = {"first": F.min(event_time()), "last": F.max(event_time())}
                batch = store(batch_df.distinct(), **bounds, **metrics)
                if batch.rows:
                    span = Span(*map(batch.metrics.get, bounds))
                    changelog.commit(self._advance(changelog, batch, span), batch_id)

        return start(events, self._checkpoint, process_batch, trigger)

    @abstractmethod
    def _advance(self, changelog: ChangeLog, batch: Stored, span: Span) -> BatchChange:
        """Compute the change for a batch's distinct rows, which may duplicate earlier batches'."""


def filter_unseen_keys(
    batch: Stored, seen_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in `seen_df`. A small batch avoids shuffling it."""
    duplicate_keys = seen_df.select(*key_cols).join(
        batch.select(*key_cols).join_side, list(key_cols), "left_semi"
    )
    return batch.frame.join(duplicate_keys, list(key_cols), "left_anti")
