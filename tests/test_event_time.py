"""Tests for the event-time streaming jobs. All replies and audits are synthetic."""

import json
import shutil
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import unix_micros

from spendsift.sources.parts import PartedTable
from spendsift.sources.small import literal_table
from spendsift.sources.tables import SCHEMAS
from spendsift.streaming.audit_pairing import AuditPairing
from spendsift.streaming.core import read_arrivals
from spendsift.streaming.event_time import ChangeLog
from spendsift.streaming.late_replies import HourlyCalls
from spendsift.streaming.outages import OutageTracker
from tests.builders import result, collect_tuples
from tests.test_streaming import StreamSource

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR, TICK = 3600, 1e-6
SURE, UNSURE = (json.dumps(result("Sel", confidence=value)) for value in (0.85, 0.84))


def make_reply(
    reply_id: int, seconds: float, response: str | None = SURE, panel: str = "sel"
) -> tuple:
    return reply_id, panel, "fin", EPOCH + timedelta(seconds=seconds), response


def make_audit(
    audit_id: int, reply_id: int, seconds: float, verdict: str | None = "PASS"
) -> tuple:
    response = verdict and json.dumps({"valid": True, "verdict": verdict})
    return audit_id, reply_id, EPOCH + timedelta(seconds=seconds), response


def collect_in_time_units(df, unit_seconds: int, *timestamp_cols: str) -> list[tuple]:
    return collect_tuples(
        df.withColumns(
            {name: unix_micros(name) / (unit_seconds * 1e6) for name in timestamp_cols}
        )
    )


def corrupt(base_dir, *tables: str) -> None:
    """Overwrite the tables' existing part files with zeros so that any read of them fails."""
    for table in tables:
        for path in (base_dir / table).rglob("part-*"):
            path.write_bytes(bytes(path.stat().st_size))


def test_hourly_windows_close_once_and_late_replies_are_stored_separately(
    spark, tmp_path
):
    job = HourlyCalls(
        spark, str(tmp_path / "job"), timedelta(hours=2), remember=timedelta(hours=1)
    )
    source = StreamSource(spark, tmp_path / "in", "model_replies", job.start)
    first = make_reply(1, -10)
    late = make_reply(5, -HOUR, "prose")

    source.deliver([first, first, make_reply(2, 2 * HOUR - TICK)])
    assert job.closed_hours().count() == 0
    source.deliver_and_crash(
        [make_reply(3, -TICK, None), make_reply(4, 2 * HOUR)],
        PartedTable,
        "finish",
        after=True,
    )
    assert collect_in_time_units(job.closed_hours(), HOUR, "hour_start") == [(-1, 2, 1)]
    source.deliver_and_crash(
        [first, late, late, make_reply(6, -9 * HOUR), make_reply(7, 0)],
        ChangeLog,
        "commit",
        after=True,
    )
    source.deliver([late, make_reply(6, -9 * HOUR), make_reply(7, 0)])

    assert collect_in_time_units(job.closed_hours(), HOUR, "hour_start") == [(-1, 2, 1)]
    assert collect_tuples(
        job.late_replies(), "reply_id", "designation", "response"
    ) == [
        (5, "fin", "prose"),
        (6, "fin", SURE),
    ]
    assert collect_in_time_units(job.read(), HOUR, "hour_start") == [
        (-9, 0, 0, 1, 0, True),
        (-1, 2, 1, 1, 1, True),
        *((hour, 1, 0, 0, 0, False) for hour in range(3)),
    ]


def test_state_is_bounded_and_closed_windows_are_not_reread(spark, tmp_path):
    job = HourlyCalls(spark, str(tmp_path / "job"), grace=timedelta(hours=2))
    source = StreamSource(spark, tmp_path / "in", "model_replies", job.start)
    for batch in range(20):
        source.deliver(
            [make_reply(n, n * HOUR / 2) for n in range(batch * 12, batch * 12 + 12)]
        )
        latest_ids_part = max((tmp_path / "job" / "open_ids").iterdir())
        assert (job.open_hours().count(), len(pq.read_table(latest_ids_part))) == (3, 6)
        corrupt(tmp_path / "job", "closed_hours", "open_ids")
    state_parts = [
        sorted(tmp_path.glob(f"job/{table}/*")) for table in ("open_hours", "open_ids")
    ]
    assert job.obsolete_folders() == [
        str(part) for parts in state_parts for part in parts[:-1]
    ]


class TwoLogs(StreamSource):
    """A test source that provides an audit stream alongside the reply stream."""

    def __init__(self, spark, base_dir, job):
        self._audits = base_dir / "audits"
        self._audit_schema = SCHEMAS["audit_replies"]
        self._audits.mkdir()

        def start(replies):
            return job.start(
                replies, read_arrivals(spark, str(self._audits), self._audit_schema)
            )

        super().__init__(spark, base_dir / "replies", "model_replies", start)

    def log_audits(self, *rows) -> "TwoLogs":
        audits = literal_table(self._spark, rows, self._audit_schema)
        audits.write.mode("append").parquet(str(self._audits))
        return self


def test_replies_are_paired_or_reported_overdue_across_restarts(
    spark, tmp_path, either_size
):
    job = AuditPairing(spark, str(tmp_path / "job"), lateness=timedelta(seconds=100))
    source = TwoLogs(spark, tmp_path, job)

    def collect_ids(df) -> list[int]:
        return [reply_id for (reply_id,) in collect_tuples(df, "reply_id")]

    too_early = make_audit(1, 2, -TICK)
    too_late = make_audit(2, 2, 30 + TICK)
    arrives_before_reply = make_audit(3, 5, 130)
    source.log_audits(
        too_early,
        too_late,
        arrives_before_reply,
        make_audit(9, 1, 0),
        make_audit(4, 99, 5),
    )
    source.deliver(
        [make_reply(1, 0), make_reply(2, 0), make_reply(3, 0, UNSURE), make_reply(4, 0)]
    )
    assert (collect_ids(job.waiting()), collect_ids(job.overdue())) == ([2, 4], [])

    source.log_audits(
        make_audit(9, 1, 0),
        make_audit(8, 1, 30, None),
        make_audit(7, 1, 30),
        make_audit(5, 6, 130 + TICK),
    )
    replies = [make_reply(1, 0), make_reply(5, 100), make_reply(7, 90)]
    source.deliver_and_crash(replies, ChangeLog, "commit", after=True)
    assert (collect_ids(job.waiting()), collect_ids(job.overdue())) == ([7], [2, 4])

    # Both the audit and the reply exceed the allowed lateness.
    source.log_audits(make_audit(6, 4, 1)).deliver([make_reply(8, -500)])
    assert (collect_ids(job.waiting()), collect_ids(job.overdue())) == ([7], [2, 8])
    assert collect_tuples(job.read().filter("outcome = 'waiting'"), "reply_id") == [
        (7,)
    ]

    for _ in range(2):
        job.finish()
    assert collect_tuples(
        job.read(), "reply_id", "audit_ids", "verdict", "outcome"
    ) == [
        (1, [9, 7, 8], "HARD_FAIL", "audited"),
        (2, [], None, "overdue"),
        (3, [], None, "not_due"),
        (4, [6], "PASS", "audited"),
        (5, [3], "PASS", "audited"),
        (7, [], None, "overdue"),
        (8, [], None, "overdue"),
    ]
    assert job.pairs().count() == 5 and not collect_ids(job.waiting())


def test_finalized_replies_and_audits_are_not_reread(spark, tmp_path):
    job = AuditPairing(spark, str(tmp_path / "job"), lateness=timedelta(0))
    source = TwoLogs(spark, tmp_path, job)
    source.log_audits(make_audit(1, 1, 1)).deliver([make_reply(1, 0), make_reply(2, 0)])
    finalized_files = [
        path
        for path in (tmp_path / "job").rglob("part-*")
        if "overdue" not in str(path)
    ]
    source.log_audits(make_audit(2, 3, 501)).deliver(
        [make_reply(3, 500), make_reply(4, 500)]
    )

    corrupt(tmp_path, *(path.parent for path in finalized_files))
    source.log_audits(make_audit(3, 5, 901)).deliver([make_reply(5, 900)])
    assert job.waiting().count() == 0


def test_late_failure_merges_two_outages(spark, tmp_path, either_size):
    job = OutageTracker(spark, str(tmp_path / "job"))
    source = StreamSource(spark, tmp_path / "in", "model_replies", job.start)

    def collect_outages() -> list[tuple]:
        return collect_in_time_units(job.read(), 1, "started_at", "ended_at")

    source.deliver([make_reply(9, 0)])
    assert collect_outages() == []
    timeouts = [
        make_reply(n, seconds, None)
        for n, seconds in enumerate((-600, 0, 1200, 1801, 9000))
    ]
    source.deliver([*timeouts, make_reply(8, 600)])
    isolated_outages = [(1801, 1801, 1, 1, 1), (9000, 9000, 1, 1, 1)]
    assert collect_outages() == [
        (-600, 0, 2, 2, 1),
        (1200, 1200, 1, 1, 1),
        *isolated_outages,
    ]

    late_failures = [
        make_reply(5, 600, "prose", "Sel"),
        make_reply(6, 600, "prose"),
        timeouts[1],
    ]
    source.deliver_and_crash(late_failures, ChangeLog, "commit", after=False)
    assert collect_outages() == [(-600, 1200, 5, 3, 2), *isolated_outages]


def compact_and_vacuum(job, num_batches: int) -> int:
    """Compact, then delete obsolete folders in two passes, asserting the output is unchanged."""
    expected = collect_tuples(job.read())
    num_compactions = job.compact(num_batches)
    for step in (-2, 1):
        for path in job.obsolete_folders()[::step]:
            shutil.rmtree(path)
        assert collect_tuples(job.read()) == expected
    return num_compactions


def test_compaction_preserves_counts_watermark_and_open_ids(
    spark, tmp_path, monkeypatch
):
    job = HourlyCalls(spark, str(tmp_path / "job"), grace=timedelta(hours=1))
    source = StreamSource(spark, tmp_path / "in", "model_replies", job.start)
    for n in range(4):
        source.deliver([make_reply(n, 3 * n * HOUR), make_reply(10 + n, n)])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job._commits, "finish", lambda _: 1 / 0)
        job.compact(2)
    assert (job.compact(5), job.compact(2), job.compact(2)) == (0, 2, 0)
    assert compact_and_vacuum(job, 4) == 1
    for table in ("commits", *job.schemas):
        assert len(list(tmp_path.glob(f"job/{table}/*"))) == 1

    source.deliver(
        [
            make_reply(3, 9 * HOUR),
            make_reply(13, 3),
            make_reply(20, 3 * HOUR),
            make_reply(21, 9 * HOUR),
        ]
    )
    assert collect_in_time_units(job.read(), HOUR, "hour_start") == [
        (0, 3, 0, 2, 0, True),
        (3, 1, 0, 1, 0, True),
        (6, 1, 0, 0, 0, True),
        (9, 2, 0, 0, 0, False),
    ]


def test_late_rows_join_against_compacted_parts(spark, tmp_path):
    job = AuditPairing(spark, str(tmp_path / "job"), lateness=timedelta(0))
    source = TwoLogs(spark, tmp_path, job)
    source.log_audits(make_audit(1, 1, 1)).deliver([make_reply(2, 0)])
    source.log_audits(make_audit(2, 3, 501)).deliver([make_reply(3, 500)])
    assert compact_and_vacuum(job, 2) == 1 and collect_tuples(
        job.overdue(), "reply_id"
    ) == [(2,)]

    source.log_audits(make_audit(3, 2, 2), make_audit(2, 3, 501)).deliver(
        [make_reply(1, 0)]
    )
    assert collect_tuples(job.pairs(), "reply_id", "audit_id") == [
        (1, 1),
        (2, 3),
        (3, 2),
    ]
    assert job.overdue().count() == 0


def test_compaction_is_safe_during_in_flight_batch(spark, tmp_path, monkeypatch):
    job = OutageTracker(spark, str(tmp_path / "job"))
    commit = ChangeLog.commit
    source = StreamSource(spark, tmp_path / "in", "model_replies", job.start)
    monkeypatch.setattr(
        ChangeLog, "commit", lambda *args: (job.compact(2), commit(*args))
    )
    for n, seconds in enumerate((0, 1200, 600)):
        source.deliver([make_reply(n, seconds, None)])
    assert (
        compact_and_vacuum(job, 2) == 0
        and len(list(tmp_path.glob("job/failures/*"))) == 2
    )
    assert collect_in_time_units(job.read(), 1, "started_at", "ended_at") == [
        (0, 1200, 3, 3, 1)
    ]
