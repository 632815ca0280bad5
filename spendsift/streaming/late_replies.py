"""Append-only hourly counts of model calls, with late replies routed to a separate table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from spendsift.defaults import HOURLY_GRACE_PERIOD
from spendsift.functions.basic import total
from spendsift.model.replies import parse_classifications
from spendsift.operators.temporal import to_microseconds, round_down
from spendsift.sources.scratch import Stored, store
from spendsift.sources.tables import SCHEMAS
from spendsift.streaming.core import Trigger
from spendsift.streaming.event_time import (
    BatchChange,
    EventTimeJob,
    ChangeLog,
    Span,
    event_time,
    filter_unseen_keys,
)

_HOUR = to_microseconds(timedelta(hours=1))
_ON_TIME = ("on_time_count", "on_time_failed")
_LATE = ("late_count", "late_failed")
_HOURLY_SCHEMA = "hour_start timestamp, on_time_count bigint, on_time_failed bigint"


class HourlyCalls(EventTimeJob):
    """Counts deduplicated replies and failures per UTC hour.

    An hourly window closes after the first batch with a reply at least `grace` past the window end.
    Its final counts are appended to `closed_hours`, and any of its replies in later batches are
    written in full to `late_replies`. State holds the counts and reply IDs of open windows, so a
    counted reply that is redelivered after its window closes is treated as late. To detect such
    duplicates, set `remember` to the extra time for which IDs should be retained.
    """

    schemas = {
        "open_hours": _HOURLY_SCHEMA,
        "closed_hours": _HOURLY_SCHEMA,
        "late_replies": f"{SCHEMAS['model_replies']}, is_failed boolean",
        "open_ids": "reply_id bigint, replied_at timestamp",
    }

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        grace: timedelta = HOURLY_GRACE_PERIOD,
        *,
        remember: timedelta = timedelta(0),
    ):
        super().__init__(spark, base_dir)
        self._grace = to_microseconds(grace)
        self._remember = to_microseconds(remember)

    def start(self, replies: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one."""
        is_failed = (col("status") != "ok").alias("is_failed")
        flagged_df = parse_classifications(replies).select(*replies.columns, is_failed)
        return self._start(flagged_df, trigger)

    def open_hours(self) -> DataFrame:
        """Return the running counts of windows that are still open."""
        return self._history().last("open_hours")

    def closed_hours(self) -> DataFrame:
        """Return the final counts of closed windows. These rows are immutable."""
        return self._history().all("closed_hours")

    def late_replies(self) -> DataFrame:
        """Return the replies that arrived after their window closed."""
        return self._history().all("late_replies")

    def read(self) -> DataFrame:
        """Return on-time counts, late counts and `is_closed` for every hour that has replies."""
        history = self._history()
        on_time_df = history.all("closed_hours").union(history.last("open_hours"))
        late_df = _to_count_rows(history.all("late_replies"), *_LATE)
        hourly_df = _sum_by_hour(
            on_time_df.unionByName(late_df, allowMissingColumns=True), *_ON_TIME, *_LATE
        )
        return hourly_df.withColumn(
            "is_closed", _is_window_closed("hour_start", history.watermark)
        )

    def _state(self, history: ChangeLog) -> dict[str, list[str]]:
        retention_span = Span(self._remembered_from(history.watermark), history.end)
        return {
            "open_hours": history.parts("open_hours")[-1:],
            "open_ids": history.parts("open_ids", retention_span),
        }

    def _remembered_from(self, watermark: int) -> int:
        return watermark // _HOUR * _HOUR - self._remember

    def _advance(self, history: ChangeLog, batch: Stored, span: Span) -> BatchChange:
        retention_span = span._replace(
            first=max(span.first, self._remembered_from(history.watermark))
        )
        seen_df = history.within("open_ids", retention_span)
        seen_df = seen_df.union(
            history.within("late_replies", span).select(*seen_df.columns)
        )
        is_late = _is_window_closed("replied_at", history.watermark)
        new_replies = store(
            filter_unseen_keys(batch, seen_df, ["reply_id"]), late=count_if(is_late)
        )
        on_time_df = _to_count_rows(new_replies.frame.filter(~is_late), *_ON_TIME)
        hourly_df = _sum_by_hour(
            history.last("open_hours").union(on_time_df), *_ON_TIME
        )

        watermark = max(history.watermark, span.last - self._grace)
        is_closed = _is_window_closed("hour_start", watermark)
        open_ids_df = new_replies.frame.filter(
            event_time() >= self._remembered_from(watermark)
        )
        outputs = {"open_ids": open_ids_df, "open_hours": hourly_df.filter(~is_closed)}
        if watermark // _HOUR > history.watermark // _HOUR:
            outputs["closed_hours"] = hourly_df.filter(is_closed)
        if new_replies.metrics["late"]:
            outputs["late_replies"] = new_replies.frame.filter(is_late)
        return BatchChange(outputs, span, watermark)


def _is_window_closed(timestamp_col: str, watermark: int) -> Column:
    return round_down(unix_micros(timestamp_col), _HOUR) + _HOUR <= watermark


def _to_count_rows(replies: DataFrame, count_col: str, failed_col: str) -> DataFrame:
    return replies.select(
        timestamp_micros(round_down(event_time(), _HOUR)).alias("hour_start"),
        lit(1).cast("long").alias(count_col),
        col("is_failed").cast("long").alias(failed_col),
    )


def _sum_by_hour(counts_df: DataFrame, *columns: str) -> DataFrame:
    return counts_df.groupBy("hour_start").agg(
        *(total(name).alias(name) for name in columns)
    )
