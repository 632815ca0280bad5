"""Streaming ingestion of records into the warehouse's silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendsift.operators.batches import label_batches
from spendsift.plans.concurrency import run_concurrently
from spendsift.plans.settings import LoadSettings
from spendsift.plans.silver import write_quarantine, write_run_log, write_silver
from spendsift.sources.scratch import scratch_scope
from spendsift.sources.warehouse import Warehouse
from spendsift.streaming.core import Trigger, start


def start_ingest(
    records: DataFrame,
    warehouse: Warehouse,
    settings: LoadSettings,
    *,
    name: str = "ingest",
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch as one load, with its quarantine and run log.

    Records are deduplicated against the fingerprints in silver, so the query itself is stateless.
    Commits are tagged with the batch ID, which makes replays idempotent: committed batches are
    skipped and uncommitted writes are never visible. `name` gives each source its own checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is unique per checkpoint, so tags cannot collide with those of another
        # stream or of a discarded checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        tag = f"-{query_id}-{batch_id}"
        load = warehouse.begin_load(tag=tag)
        if load.base.has_committed(tag):
            return
        with scratch_scope(warehouse.spark):
            labelled_df = label_batches(batch_df, batch_rows=settings.batch_rows)
            # A micro-batch is bounded and blocks the next one, so favor latency over disk usage.
            validated = write_silver(warehouse, load, labelled_df, settings, pack=False)
            run_concurrently(
                warehouse.spark,
                lambda: write_quarantine(warehouse, load, validated),
                lambda: write_run_log(warehouse, load, validated),
            )
        warehouse.commit(load)

    return start(
        records, f"{warehouse.root}/checkpoints/{name}", process_batch, trigger
    )
