"""Stream-stream interval join of classifier replies and their subsequent audits."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spendsift.defaults import AUDIT_DEADLINE, AUDIT_THRESHOLD, MAX_LOG_LATENESS
from spendsift.model.replies import parse_audits, parse_classifications
from spendsift.operators.joins import lookup_join
from spendsift.operators.temporal import to_microseconds
from spendsift.sources.scratch import Stored, store
from spendsift.streaming.core import Trigger
from spendsift.streaming.event_time import (
    BatchChange,
    EventTimeJob,
    ChangeLog,
    Span,
    event_time,
    filter_unseen_keys,
)


class AuditPairing(EventTimeJob):
    """Joins each reply to the audits made within `deadline` of it, regardless of arrival order.

    A high-confidence reply with no such audit is reported as overdue once the audit stream advances
    more than `lateness` past its deadline, or on `finish`. Rows that arrive after that are still
    joined, which retracts the overdue report. Input rows are deduplicated. An audit is stored only
    if it meets the deadline or its reply has not arrived yet.
    """

    schemas = {
        "replies": "reply_id bigint, replied_at timestamp, panel string, is_due boolean",
        "waiting_audits": "reply_id bigint, replied_at timestamp, audit_id bigint, verdict string",
        "pairs": (
            "reply_id bigint, replied_at timestamp, audit_id bigint, audited_at timestamp,"
            " verdict string"
        ),
        "overdue": "reply_id bigint, replied_at timestamp, panel string",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        deadline: timedelta = AUDIT_DEADLINE,
        lateness: timedelta = MAX_LOG_LATENESS,
        audit_threshold: float = AUDIT_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._deadline = to_microseconds(deadline)
        self._lateness = to_microseconds(lateness)
        self._audit_threshold = audit_threshold

    def start(
        self, replies: DataFrame, audits: DataFrame, trigger: Trigger = None
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if there is one."""
        is_due = (col("status") == "ok") & (col("confidence") >= self._audit_threshold)
        common_cols = ("reply_id", "replied_at")
        reply_events = parse_classifications(replies).select(
            *common_cols, "panel", is_due.alias("is_due")
        )
        audit_events = parse_audits(audits).select(*common_cols, "audit_id", "verdict")
        max_audit_time = F.max(when(isnotnull("audit_id"), event_time()))
        events = reply_events.unionByName(audit_events, allowMissingColumns=True)
        return self._start(
            events.select("*", _dedup_key()), trigger, last_audit=max_audit_time
        )

    def finish(self) -> None:
        """Mark both streams complete and expire all pending replies. Stop the query first."""
        changelog = self._history()
        watermark = changelog.end + 1
        if watermark > changelog.watermark:
            expiring_span = self._expiring(changelog, watermark)
            replies, pairs = (
                changelog.within(table, expiring_span) for table in ("replies", "pairs")
            )
            change = BatchChange(
                {"overdue": _find_unaudited_replies(replies, pairs)},
                expiring_span,
                watermark,
            )
            changelog.commit(change, changelog.last_batch)

    def pairs(self) -> DataFrame:
        """Return one row per pair of reply and on-time audit."""
        return self._history().all("pairs")

    def waiting(self) -> DataFrame:
        """Return the high-confidence replies still awaiting an on-time audit."""
        changelog = self._history()
        pending_span = Span(changelog.watermark - self._deadline, changelog.end)
        return _find_unaudited_replies(
            *(changelog.within(table, pending_span) for table in ("replies", "pairs"))
        )

    def overdue(self) -> DataFrame:
        """Return the replies reported as overdue, except those cleared by a late-arriving audit."""
        changelog = self._history()
        return changelog.all("overdue").join(
            changelog.all("pairs"), "reply_id", "left_anti"
        )

    def read(self) -> DataFrame:
        """Return each reply with its on-time `audit_ids` in time order and the latest `verdict`.

        `outcome` is `audited`, `overdue`, `waiting` or, if no audit was required, `not_due`.
        """
        changelog = self._history()
        audits = col("audits")
        sorted_audits = sort_array(
            collect_list(struct("audited_at", "audit_id", "verdict"))
        )
        audits_by_reply = (
            changelog.all("pairs")
            .groupBy("reply_id")
            .agg(sorted_audits.alias("audits"))
        )
        overdue_flags = changelog.all("overdue").select(
            "reply_id", lit(True).alias("is_reported")
        )
        outcome = (
            when(audits.isNotNull(), "audited")
            .when(col("is_reported"), "overdue")
            .when(col("is_due"), "waiting")
            .otherwise("not_due")
        )
        replies = changelog.all("replies").join(audits_by_reply, "reply_id", "left")
        return replies.join(overdue_flags, "reply_id", "left").select(
            "reply_id",
            "panel",
            "replied_at",
            coalesce(audits["audit_id"], array()).alias("audit_ids"),
            try_element_at(audits, lit(-1))["verdict"].alias("verdict"),
            outcome.alias("outcome"),
        )

    def _advance(self, changelog: ChangeLog, batch: Stored, span: Span) -> BatchChange:
        join_span = span.widened(self._deadline)
        prior_events = changelog.within("replies", join_span).unionByName(
            changelog.within("waiting_audits", join_span), allowMissingColumns=True
        )
        seen_keys = prior_events.select(_dedup_key()).union(
            changelog.within("pairs", join_span).select(_dedup_key())
        )
        new_events = store(filter_unseen_keys(batch, seen_keys, ["identity"])).frame
        audits = store(self._with_replies(prior_events, new_events)).frame
        pairs = audits.filter(isnotnull("replied_at"))
        unmatched_audits = audits.filter(isnull("replied_at"))

        watermark = changelog.watermark
        if (max_audit_time := batch.metrics["last_audit"]) is not None:
            watermark = max(watermark, max_audit_time - self._lateness)
        expiring_span = self._expiring(changelog, watermark)
        is_reply = isnull("audit_id")
        expired = changelog.within("replies", expiring_span).unionByName(
            new_events.filter(is_reply & (event_time() <= expiring_span.last)),
            allowMissingColumns=True,
        )
        rows_by_table = {
            "replies": new_events.filter(is_reply),
            "waiting_audits": unmatched_audits.withColumn(
                "replied_at", col("audited_at")
            ),
            "pairs": pairs,
            "overdue": _find_unaudited_replies(
                expired, changelog.within("pairs", expiring_span).unionByName(pairs)
            ),
        }
        return BatchChange(rows_by_table, join_span, watermark)

    def _with_replies(
        self, prior_events: DataFrame, new_events: DataFrame
    ) -> DataFrame:
        """Return the new pairs, plus new audits with no reply yet (their `replied_at` is null).

        Each pair is emitted exactly once, by the batch in which its second row arrives.
        """
        events = new_events.withColumn("is_new", lit(True)).unionByName(
            prior_events, allowMissingColumns=True
        )
        replies = events.filter(isnull("audit_id")).select(
            "reply_id", "replied_at", col("is_new").alias("is_new_reply")
        )
        audits = events.filter(isnotnull("audit_id")).withColumnRenamed(
            "replied_at", "audited_at"
        )
        delay = unix_micros("audited_at") - event_time()
        is_new_pair = delay.between(0, self._deadline) & (
            col("is_new") | col("is_new_reply")
        )
        return (
            lookup_join(audits, replies, ["reply_id"], salt_by=["audit_id"])
            .filter(is_new_pair | (col("is_new") & isnull("replied_at")))
            .select(*self._tables["pairs"].columns)
        )

    def _expiring(self, changelog: ChangeLog, watermark: int) -> Span:
        """Return the span of reply times that expire when the watermark advances to `watermark`."""
        return Span(
            changelog.watermark - self._deadline, watermark - self._deadline - 1
        )


def _dedup_key() -> Column:
    """Build the deduplication key for a reply or audit. Struct comparison is null-safe."""
    return struct("reply_id", "audit_id").alias("identity")


def _find_unaudited_replies(replies: DataFrame, pairs: DataFrame) -> DataFrame:
    audited_ids = pairs.select("reply_id").distinct()
    due_replies = replies.filter("is_due").select("reply_id", "replied_at", "panel")
    return due_replies.join(audited_ids, "reply_id", "left_anti")
