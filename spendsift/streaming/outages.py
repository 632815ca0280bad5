"""Model outage detection using session windows over failed replies."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from spendsift.defaults import OUTAGE_GAP
from spendsift.model.replies import parse_classifications
from spendsift.operators.temporal import to_microseconds, with_sessions
from spendsift.sources.scratch import Stored, store
from spendsift.streaming.core import Trigger
from spendsift.streaming.event_time import (
    BatchChange,
    EventTimeJob,
    ChangeLog,
    Span,
    filter_unseen_keys,
)


def sessionize_failures(failures: DataFrame, gap: timedelta = OUTAGE_GAP) -> DataFrame:
    """Return one row per session of failures at most `gap` apart. Expects deduplicated input."""
    return (
        with_sessions(failures, "replied_at", gap, salt_by=["reply_id"])
        .groupBy(col("session_start").alias("started_at"))
        .agg(
            F.max("replied_at").alias("ended_at"),
            count("*").alias("failed_count"),
            count_if("is_timeout").alias("timeout_count"),
            count_distinct("panel").alias("panel_count"),
        )
    )


class OutageTracker(EventTimeJob):
    """Incrementally maintains the result of `sessionize_failures` over all failed replies.

    Late failures are never dropped and may extend an existing session or merge two. Each batch
    recomputes only the sessions within `gap` of its event-time span. Do not change `gap` between
    runs that use the same directory.
    """

    schemas = {
        "failures": "reply_id bigint, replied_at timestamp, panel string, is_timeout boolean",
        "episodes": (
            "started_at timestamp, ended_at timestamp, failed_count bigint, timeout_count bigint,"
            " panel_count bigint"
        ),
    }

    def __init__(self, spark: SparkSession, base_dir: str, gap: timedelta = OUTAGE_GAP):
        super().__init__(spark, base_dir)
        self._gap = gap

    def start(self, replies: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one."""
        failures = parse_classifications(replies).filter(col("status") != "ok")
        is_timeout = isnull("response").alias("is_timeout")
        return self._start(
            failures.select("reply_id", "replied_at", "panel", is_timeout), trigger
        )

    def read(self) -> DataFrame:
        """Return the outage sessions as of the last completed batch."""
        return self._history().last("episodes")

    def _state(self, history: ChangeLog) -> dict[str, list[str]]:
        return {"episodes": history.parts("episodes")[-1:]}

    def _advance(self, history: ChangeLog, batch: Stored, span: Span) -> BatchChange:
        new_failures = store(
            filter_unseen_keys(batch, history.within("failures", span), ["reply_id"])
        ).frame
        sessions_df = history.last("episodes")
        padded_span = span.widened(to_microseconds(self._gap))
        start_micros = unix_micros("started_at")
        end_micros = unix_micros("ended_at")
        is_affected = (start_micros <= padded_span.last) & (
            end_micros >= padded_span.first
        )

        failures = new_failures
        affected_span = Span(
            *sessions_df.filter(is_affected)
            .agg(F.min(start_micros), F.max(end_micros))
            .first()
        )
        if affected_span.first is not None:
            failures = new_failures.unionByName(
                history.within("failures", affected_span)
            )
        updated_df = sessions_df.filter(~is_affected).unionByName(
            sessionize_failures(failures, self._gap)
        )
        return BatchChange(
            {"failures": new_failures, "episodes": updated_df.hint("rebalance")}, span
        )
