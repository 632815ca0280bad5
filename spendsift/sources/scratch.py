"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is reused, or that must not be recomputed, is materialized here and read back. Unlike
a cached DataFrame it survives executor loss, and the write also measures its size, which determines
whether it can be broadcast.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import Context, ContextVar
from dataclasses import dataclass, replace
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from spendsift.functions.basic import total
from spendsift.sources.filesystem import FileSystem, escape_glob

BROADCAST_SETTING = "spark.spendsift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Maps each shared directory to the scratch root that this process created in it.
_roots: dict[str, str] = {}
_roots_lock = Lock()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


@dataclass(frozen=True)
class Stored:
    """A materialized table and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: dict[str, Any]

    @classmethod
    def of(cls, frame: DataFrame, observation: Observation) -> "Stored":
        metrics = dict(observation.get)
        return cls(frame, metrics.pop("rows"), metrics.pop("size_bytes"), metrics)

    def select(self, *columns: Column | str) -> "Stored":
        """Select or rename columns. The measured size is kept as an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    @property
    def is_small(self) -> bool:
        """Whether the uncompressed size is within the broadcast limit."""
        return self.size_bytes <= broadcast_limit(self.frame.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame hinted for a join without key skew: broadcast if small, else sort-merge."""
        return self.frame.hint("broadcast" if self.is_small else "merge")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's broadcast threshold in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def measured(frame: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects row count, size and `metrics` on the next action."""
    observation = Observation()
    row_bytes = expr(" + ".join(_field_bytes(field) for field in frame.schema))
    aggregates = {"rows": count("*"), "size_bytes": total(row_bytes), **metrics}
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return frame.observe(observation, *metric_columns), observation


def measure_size(frame: DataFrame) -> Stored:
    """Measure a DataFrame that is cheap to recompute, without materializing it."""
    row_bytes = expr(" + ".join(_field_bytes(field) for field in frame.schema))
    return Stored(frame, *frame.agg(count("*"), total(row_bytes)).first(), {})


def _field_bytes(field: StructField) -> str:
    quoted_name = "`" + field.name.replace("`", "``") + "`"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"8L + 2L * coalesce(octet_length(cast({quoted_name} AS string)), 0)"
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({quoted_name}), 0)"
    return "8L"


def store(frame: DataFrame, **metrics: Column) -> Stored:
    """Materialize the DataFrame to scratch storage, collecting `metrics` in the same pass."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    observed, observation = measured(frame, **metrics)
    observed.write.parquet(path, compression="zstd")
    return Stored.of(
        spark.read.schema(frame.schema).parquet(escape_glob(path)), observation
    )


def store_persistent(frame: DataFrame, **metrics: Column) -> Stored:
    """Like `store`, but keep the table until the application ends, even inside `scratch_scope`."""
    return Context().run(store, frame, **metrics)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access, deleted by application exit at latest."""
    root = _step_folder.get() or _scratch_root(spark, _shared_folder(spark))
    return f"{root}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block."""
    root = _scratch_root(spark, _shared_folder(spark))
    with FileSystem(spark, root).passing_folder(root) as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendsift-"))
    return sc.getCheckpointDir()


def _scratch_root(spark: SparkSession, shared_folder: str) -> str:
    with _roots_lock:
        if shared_folder not in _roots:
            root = f"{shared_folder.rstrip('/')}/spendsift-{uuid4().hex}"
            FileSystem(spark, root).make_temporary_folder(root)
            _roots[shared_folder] = root
        return _roots[shared_folder]
