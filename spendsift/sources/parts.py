"""Tables stored as numbered, immutable directories.

Plain Parquet and CSV have no transactions: a failed overwrite destroys a table and a failed append
leaves partial data. Every write therefore goes to a new directory, a *part*, which is committed by
adding a marker file. A log is the union of its parts, and a published table is its latest part.
"""

import logging
from collections.abc import Iterable, Sequence
from copy import copy
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from spendsift.sources.filesystem import FileSystem, escape_glob
from spendsift.sources.scratch import Stored, measured

log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_FINISHED"
# Name suffix of a base part: a full snapshot of a log that supersedes all earlier parts.
BASE_TAG = "-base"

# These CSV options round-trip any text, except that null and empty strings are indistinguishable.
# The resulting files are not splittable, hence the limit on records per file.
_FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": {
        "header": True,
        "quoteAll": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 500_000,
    },
    "json": {"ignoreNullFields": True},
    "text": {},
}


def new_part_name(number: int) -> str:
    """Generate a part name that sorts by number and is unique even if the number is retried."""
    return f"{number:010d}-{uuid4().hex[:12]}"


def part_number(part: str) -> int:
    return int(part.partition("-")[0])


def parts_since_last_base(parts: Sequence[str]) -> list[str]:
    """Return the parts that have not been superseded by a base part."""
    base = max((part for part in parts if part.endswith(BASE_TAG)), default="")
    return [part for part in parts if part >= base]


class PartedTable:
    """A table stored as a directory of parts. Without a `schema`, each read infers it.

    With `mode="append"`, a part may be staged in several writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        mode: str = "error",
        **options: str | bool,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._ddl = schema
        self._format = file_format
        self._partition_by = list(partition_by)
        self._mode = mode
        self._options = {**_FORMAT_OPTIONS[file_format], **options}
        self._files = FileSystem(spark, self.path)

    @cached_property
    def _schema(self) -> StructType | None:
        return StructType.fromDDL(self._ddl) if self._ddl else None

    @property
    def columns(self) -> list[str]:
        """The column names. Requires an explicit schema."""
        return self._schema.fieldNames()

    def widened(self, columns: Sequence[str]) -> "PartedTable":
        """Return a table at the same path with extra string columns appended to the schema."""
        table = copy(self)
        extra_fields = (StructField(column, StringType()) for column in columns)
        table._schema = StructType([*self._schema, *extra_fields])
        return table

    def parts(self) -> list[str]:
        """List the committed parts, oldest first."""
        return self.parts_with(_SUCCESS_MARKER)

    def parts_with(self, name: str) -> list[str]:
        """List the parts, committed or not, that contain a file or directory called `name`."""
        return self._files.folders_holding(self.path, name)

    def next_part(self) -> str:
        return new_part_name(max(map(part_number, self.parts()), default=0) + 1)

    def finish(self, part: str) -> None:
        """Commit a part by writing its success marker."""
        self.mark(part, _SUCCESS_MARKER)

    def is_finished(self, part: str) -> bool:
        return self._files.exists(f"{self.path}/{part}/{_SUCCESS_MARKER}")

    def mark(self, part: str, name: str) -> None:
        """Create a marker file in the part, so that `parts_with(name)` lists it."""
        self._files.touch(f"{self.path}/{part}/{name}")

    def stage(self, frame: DataFrame, part: str) -> None:
        """Write the files of a part, or of one of its subdirectories, without committing it."""
        writer = (
            self._conform(frame).write.format(self._format).options(**self._options)
        )
        writer.partitionBy(self._partition_by).save(
            f"{self.path}/{part}", mode=self._mode
        )

    def write(self, frame: DataFrame, part: str | None = None) -> str:
        """Write and commit the DataFrame as a part (default: the next one) and return its name."""
        part = part or self.next_part()
        self.stage(frame, part)
        self.finish(part)
        return part

    def publish(self, frame: DataFrame, part: str | None = None) -> DataFrame:
        """Write and commit a part, then return a DataFrame that reads it back."""
        return self.read([self.write(frame, part)], schema=frame.schema)

    def store(
        self, frame: DataFrame, part: str | None = None, **metrics: Column
    ) -> Stored:
        """Like `publish`, but also collect the same metrics as `scratch.store`."""
        part = part or self.next_part()
        stored = self.draft(frame, part, **metrics)
        self.finish(part)
        return stored

    def draft(self, frame: DataFrame, part: str, **metrics: Column) -> Stored:
        """Like `store`, but leave the part uncommitted."""
        observed, observation = measured(self._conform(frame), **metrics)
        self.stage(observed, part)
        return Stored.of(self.read([part], schema=observed.schema), observation)

    def report(self, findings: DataFrame, description: str) -> DataFrame:
        """Publish findings that need review and, if there are any, log their count and location."""
        part = self.next_part()
        stored = self.store(findings, part)
        if stored.rows:
            log.warning(
                "%d %s are listed in %s/%s", stored.rows, description, self.path, part
            )
        return stored.frame

    def read(
        self, parts: Sequence[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given parts or files (default: all committed parts). The result may be empty."""
        parts = self.parts() if parts is None else parts
        if not parts:
            return self._empty()
        reader = self.spark.read.format(self._format).options(**self._options)
        if self._schema or schema:
            reader = reader.schema(self._schema or schema)
        if self._partition_by:
            # Each part is the root of its partition directories, even when reading only some files.
            reader = reader.options(
                basePath=self.path, ignoreInvalidPartitionPaths=True
            )
        return reader.load([escape_glob(f"{self.path}/{part}") for part in parts])

    def data_files(self, part: str) -> list[str]:
        """List a part's data files as relative paths that start with the part name."""
        return self.paths_matching(
            "/".join([part, *["*"] * len(self._partition_by), "part-*"])
        )

    def paths_matching(self, pattern: str) -> list[str]:
        return self._files.paths_matching(self.path, pattern)

    def latest_part(self) -> str:
        """Return the latest committed part, or raise if nothing has been published."""
        parts = self.parts()
        if not parts:
            raise FileNotFoundError(f"Nothing has been published to {self.path}.")
        return parts[-1]

    def latest(self) -> DataFrame:
        """Read the latest part. The DataFrame stays valid after a newer part is published."""
        return self.read([self.latest_part()])

    def size_bytes(self, paths: Sequence[str]) -> int:
        """Return the total size on disk of parts, or of directories or files within parts."""
        return sum(self._files.size_bytes(f"{self.path}/{path}") for path in paths)

    def folders_except(self, parts: Iterable[str]) -> list[str]:
        """List the paths of all parts, committed or not, except the given ones."""
        other_parts = sorted(set(self._files.names_in(self.path)) - set(parts))
        return [f"{self.path}/{name}" for name in other_parts]

    def _empty(self) -> DataFrame:
        if not self._schema:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return self.spark.range(0).select().limit(0).to(self._schema)

    def _conform(self, frame: DataFrame) -> DataFrame:
        """Align the DataFrame to the table's schema, filling missing columns with null."""
        return frame.to(self._schema) if self._schema else frame
