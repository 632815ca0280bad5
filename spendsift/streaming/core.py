"""Shared streaming helpers: Parquet source, query startup, deduplication and idempotent output."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from spendsift.sources.parts import PartedTable, new_part_name, part_number

Trigger = Mapping[str, str | bool] | None


def read_arrivals(
    spark: SparkSession, folder: str, schema: str, *, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files from `folder` recursively. A large backlog is split across batches."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": bytes_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def start(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch's new or updated rows. Batches may be replayed."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def flag_new_keys(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each batch's distinct keys, with `is_new` true if no earlier batch contained them.

    This replaces `dropDuplicates`, which would send every duplicate of a hot key to one task,
    whereas an aggregation combines them before the shuffle. `current_timestamp` is the batch
    timestamp, so it is stable on replay.
    """
    timestamped = stream.withColumn("batch_time", current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return timestamped.groupBy(*keys).agg(is_new.alias("is_new"), *aggregates)


class LiveTable:
    """A monitor's result table and checkpoint, stored in the same folder.

    Each batch writes one part, numbered by batch ID and derived only from earlier parts. Only one
    part is read per batch ID, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.checkpoint = f"{folder}/checkpoint"
        self._table = PartedTable(spark, f"{folder}/result", schema)

    def _parts(self, before_batch: float) -> list[str]:
        part_by_batch = {part_number(part): part for part in self._table.parts()}
        return [
            part for batch_id, part in part_by_batch.items() if batch_id < before_batch
        ]

    def last(self, before_batch: float = float("inf")) -> DataFrame:
        """Read the latest part, for monitors that write the full result in each batch."""
        return self._table.read(self._parts(before_batch)[-1:])

    def all(self, before_batch: float = float("inf")) -> DataFrame:
        """Read all parts, for monitors that append to the result in each batch."""
        return self._table.read(self._parts(before_batch))

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._table.write(df, new_part_name(batch_id))
