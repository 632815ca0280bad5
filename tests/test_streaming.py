import json
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendsift.columns import UNCLASSIFIED
from spendsift.plans.settings import LoadSettings
from spendsift.sources.scratch import new_scratch_path
from spendsift.sources.small import literal_table
from spendsift.sources.tables import SCHEMAS
from spendsift.sources.taxonomy import Rule
from spendsift.sources.warehouse import Warehouse
from spendsift.streaming import monitors
from spendsift.streaming.core import LiveTable, read_arrivals
from spendsift.streaming.ingest import start_ingest
from tests.builders import result, collect_tuples, words

SETTINGS = LoadSettings([Rule(1, "pneu", "Pneu", "Mobilité", "Pièces")])

MICRO_BATCHES = [
    [("b", 1, "1", "Pneu", "a b"), ("b", 2, "1", "Sel", "A B"), ("b", 3, "", "-", "x")]
    + [("b", 10 + n, str(n), "Sel", "fin") for n in range(3)],
    [
        ("a", 1, "1", "Pneu", "a b"),
        ("a", 2, "9", "Sel", words(301)),
        ("a", 3, "0", "Sel", "fin"),
    ],
    [
        ("b", 4, "2", "Pneu", None),
        ("b", 5, "3", "Sel", "fin"),
        ("c", 1, "1", "Cire", "a b"),
    ],
    [("c", 2, "4", "Sel", "fin")],
]


class StreamSource:
    """File source that writes each micro-batch to an input directory and restarts the query."""

    def __init__(self, spark, input_dir, table, start_query):
        self._spark = spark
        self._folder = input_dir
        self._schema = SCHEMAS[table]
        self._start = start_query

    def deliver(self, rows):
        literal_table(self._spark, rows, self._schema).write.mode("append").parquet(
            str(self._folder)
        )
        self.resume()

    def resume(self):
        self._start(
            read_arrivals(self._spark, str(self._folder), self._schema)
        ).awaitTermination()

    def deliver_and_crash(self, rows, target, method_name: str, *, after: bool):
        """Write rows, fail the query just before or after the given method, then restart it."""
        original = getattr(target, method_name)

        def crash(*args):
            if after:
                original(*args)
            raise RuntimeError("stopped on purpose")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(target, method_name, crash)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                self.deliver(rows)
        self.resume()


def test_scratch_tables_do_not_accumulate_across_micro_batches(
    spark, warehouse, tmp_path, monkeypatch
):
    rows = [(f"file {n}", 1, str(n % 4), "Sel", "fin") for n in range(6)]
    input_df = literal_table(spark, rows, SCHEMAS["purchase_lines"])
    input_df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "in")
    )
    scratch_root = Path(urlsplit(new_scratch_path(spark, "x")).path).parent
    original_commit = warehouse.commit
    scratch_counts = []

    def count_and_commit(load):
        scratch_counts.append(len(list(scratch_root.iterdir())))
        original_commit(load)

    monkeypatch.setattr(warehouse, "commit", count_and_commit)
    stream = read_arrivals(
        spark, str(tmp_path / "in"), input_df.schema, bytes_per_batch=1
    )
    start_ingest(stream, warehouse, SETTINGS).awaitTermination()
    assert scratch_counts == scratch_counts[:1] * len(rows)
    assert warehouse.read_silver().count() == 4


def test_ingest_writes_valid_and_rejected_rows_exactly_once(spark, warehouse, tmp_path):
    source = StreamSource(
        spark,
        tmp_path / "in",
        "purchase_lines",
        lambda stream: start_ingest(stream, warehouse, SETTINGS),
    )
    source.deliver_and_crash(MICRO_BATCHES[0], Warehouse, "commit", after=False)
    source.deliver_and_crash(
        MICRO_BATCHES[1] + MICRO_BATCHES[2], Warehouse, "commit", after=True
    )
    source.resume()
    assert collect_tuples(
        warehouse.read_silver(), "raw_file", "row_seq", "load_no"
    ) == [
        ("a", 2, 2),
        ("b", 1, 1),
        ("b", 5, 2),
        *(("b", 10 + n, 1) for n in range(3)),
    ]
    assert collect_tuples(warehouse.read_quarantine(), "row_seq") == [(3,), (4,)]
    assert warehouse.read_run_log().agg(F.sum("total_rows")).first()[0] == 12
    assert len(warehouse.commits.parts()) == 2


def run_monitor(spark, tmp_path, monitor):
    """Yield the monitor's results after each micro-batch; the third is replayed after a crash."""
    source = StreamSource(spark, tmp_path / "in", "purchase_lines", monitor.start)
    for batch_index, batch in enumerate(MICRO_BATCHES):
        if batch_index == 2:
            source.deliver_and_crash(batch, LiveTable, "write", after=True)
        else:
            source.deliver(batch)
        yield collect_tuples(monitor.read())


def test_file_quality(spark, tmp_path):
    first, *_, last = run_monitor(
        spark, tmp_path, monitors.FileQualityMonitor(spark, str(tmp_path / "m"), [])
    )
    assert first == [("b", 6, 5, 1, 16.67, 1, 0, 1)]
    assert last == [
        ("a", 3, 3, 0, 0.0, 0, 0, 0),
        ("b", 8, 6, 2, 25.0, 1, 1, 1),
        ("c", 2, 2, 0, 0.0, 0, 0, 0),
    ]


def test_category_counts(spark, tmp_path):
    *_, last = run_monitor(
        spark,
        tmp_path,
        monitors.CategoryCountsMonitor(spark, str(tmp_path / "m"), SETTINGS),
    )
    assert last == [
        ("Mobilité", "Pièces", 2, 1, 2),
        (UNCLASSIFIED, UNCLASSIFIED, 8, 6, 7),
    ]


def test_panel_is_queued_once_on_reaching_five_lines(spark, tmp_path):
    queue_snapshots = run_monitor(
        spark, tmp_path, monitors.CandidateQueue(spark, str(tmp_path / "m"), SETTINGS)
    )
    assert list(queue_snapshots) == [[], [], [("sel", "fin")], [("sel", "fin")]]


def test_reply_health_handles_late_and_duplicate_replies(spark, tmp_path):
    def make_reply(reply_id, day, minute, response):
        # Build a synthetic model reply; a float becomes a well-formed response with that confidence.
        if isinstance(response, float):
            response = json.dumps(result("c", confidence=response))
        return (
            reply_id,
            "p",
            None,
            datetime(2025, 1, day, 10, minute, tzinfo=UTC),
            response,
        )

    monitor = monitors.ReplyHealthMonitor(spark, str(tmp_path / "m"))
    source = StreamSource(spark, tmp_path / "in", "model_replies", monitor.start)
    source.deliver(
        [
            make_reply(1, 1, 0, 0.85),
            make_reply(1, 1, 0, 0.85),
            make_reply(2, 30, 5, None),
        ]
    )
    late_replies = [
        make_reply(1, 1, 0, 0.85),
        make_reply(3, 1, 59, 0.15),
        make_reply(4, 1, 1, 85.0),
        make_reply(5, 1, 2, "{"),
    ]
    source.deliver_and_crash(late_replies, LiveTable, "write", after=True)
    assert collect_tuples(
        monitor.read().withColumn("hour_start", col("hour_start").cast("string"))
    ) == [
        ("2025-01-01 10:00:00", 4, 0, 1, 3, 2, 0.5),
        ("2025-01-30 10:00:00", 1, 1, 0, 0, 0, None),
    ]
