"""Live tables that are updated incrementally from streams of records or model replies.

Final results are independent of arrival order, micro-batch boundaries and restarts. Each monitor
needs its own directory; `read` returns its current result at any time.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    theta_sketch_agg,
    theta_sketch_estimate,
    timestamp_seconds,
    try_divide,
    unhex,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spendsift.defaults import AUDIT_THRESHOLD, MIN_PANEL_ROWS
from spendsift.functions.basic import total
from spendsift.model.replies import parse_classifications
from spendsift.operators.gold import is_gold_eligible
from spendsift.operators.ranking import last_per_key
from spendsift.operators.records import clean_panels, validate
from spendsift.operators.rules import classify
from spendsift.plans.settings import LoadSettings
from spendsift.reports.quality import validation_summary
from spendsift.streaming.core import LiveTable, Trigger, flag_new_keys, start


class Monitor(ABC):
    """Base class for streaming aggregations that merge updated rows into a result table."""

    schema: str

    def __init__(self, spark: SparkSession, base_dir: str):
        self._result = LiveTable(spark, base_dir, self.schema)

    def start(self, stream: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one."""

        def process_batch(updates_df: DataFrame, batch_id: int) -> None:
            self._result.write(self._fold(updates_df, batch_id), batch_id)

        return start(
            self._aggregate(stream), self._result.checkpoint, process_batch, trigger
        )

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self._result.last()

    @abstractmethod
    def _aggregate(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation, whose state is managed by Spark."""

    @abstractmethod
    def _fold(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to write for a batch, given the aggregate rows it updated."""


def _classify_valid_lines(records: DataFrame, settings: LoadSettings) -> DataFrame:
    """Classify the valid, gold-eligible records without deduplicating them."""
    valid_df = clean_panels(validate(records).filter("is_valid"), settings.clauses)
    return classify(
        valid_df.filter(is_gold_eligible(settings.max_tokens)), settings.rules
    )


class FileQualityMonitor(Monitor):
    """Tracks validation counts per source file, with one state row per file."""

    schema = (
        "raw_file string, total_rows bigint, valid_rows bigint, rejected_rows bigint,"
        " rejection_rate double, missing_id bigint, null_designation bigint, null_panel bigint"
    )

    def __init__(self, spark: SparkSession, base_dir: str, clauses: Sequence[str]):
        super().__init__(spark, base_dir)
        self._clauses = clauses

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        return validation_summary(stream, self._clauses, "raw_file")

    def _fold(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        combined_df = updates_df.unionByName(self._result.last(batch_id))
        return last_per_key(combined_df, ["raw_file"], ["total_rows"])


class CategoryCountsMonitor(Monitor):
    """Counts records, distinct purchase lines and their tokens per (L1, L2) category pair.

    Exact distinct counts need one state row per line, so use the RocksDB state store at scale.
    """

    schema = (
        "category_l1 string, category_l2 string, record_count bigint, line_count bigint,"
        " token_sum bigint"
    )
    _PAIR = ("category_l1", "category_l2")

    def __init__(self, spark: SparkSession, base_dir: str, settings: LoadSettings):
        super().__init__(spark, base_dir)
        self._settings = settings

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        # Emit each record twice: under its row hash, and under a null key for the pair's subtotal.
        line_key = explode(array(unhex("row_hash"), lit(None)))
        lines_df = _classify_valid_lines(stream, self._settings).withColumn(
            "line", line_key
        )
        agg_exprs = [count("*").alias("records"), F.max("token_count").alias("tokens")]
        return flag_new_keys(lines_df, [*self._PAIR, "line"], *agg_exprs)

    def _fold(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        is_new_line = col("is_new") & isnotnull("line")
        updates_df = updates_df.select(
            *self._PAIR,
            when(isnull("line"), col("records")).alias("record_count"),
            is_new_line.cast("long").alias("line_count"),
            when(is_new_line, col("tokens")).alias("token_sum"),
        )
        return (
            updates_df.unionByName(self._result.last(batch_id))
            .groupBy(*self._PAIR)
            .agg(
                F.max("record_count").alias("record_count"),
                *(
                    total(column).alias(column)
                    for column in ("line_count", "token_sum")
                ),
            )
        )


class CandidateQueue(Monitor):
    """Enqueues each unmatched panel once, when it reaches `min_lines` distinct lines.

    A theta sketch is exact up to its nominal size and never estimates below that size once it is
    exceeded. Sizing it just above the threshold bounds state to a few hundred bytes per panel,
    regardless of the number of lines.
    """

    schema = "panel_clean string, designation_clean string"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        settings: LoadSettings,
        min_lines: int = MIN_PANEL_ROWS,
    ):
        super().__init__(spark, base_dir)
        self._settings = settings
        self._min_lines = min_lines

    def read(self) -> DataFrame:
        return self._result.all()

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        sketch = theta_sketch_agg("row_hash", max(4, self._min_lines.bit_length()))
        return (
            _classify_valid_lines(stream, self._settings)
            .filter(isnull("rule_priority"))
            .groupBy("panel_clean")
            .agg(
                theta_sketch_estimate(sketch).alias("lines"),
                min_by("designation_clean", "token_count").alias("designation_clean"),
            )
        )

    def _fold(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        eligible_df = updates_df.filter(col("lines") >= self._min_lines)
        return eligible_df.join(self._result.all(batch_id), "panel_clean", "left_anti")


class ReplyHealthMonitor(Monitor):
    """Tracks timeouts, malformed replies and confidence per UTC hour, over deduplicated replies."""

    schema = (
        "hour_start timestamp, reply_count bigint, timeout_count bigint, malformed_count bigint,"
        " ok_count bigint, audit_due_count bigint, confidence_sum double, confidence_count bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        audit_threshold: float = AUDIT_THRESHOLD,
    ):
        super().__init__(spark, base_dir)
        self._audit_threshold = audit_threshold

    def read(self) -> DataFrame:
        sum_cols = ("confidence_sum", "confidence_count")
        return (
            super()
            .read()
            .withColumn("avg_confidence", try_divide(*sum_cols))
            .drop(*sum_cols)
        )

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        kind = when(isnull("response"), "timeout").otherwise(col("status"))
        seconds = unix_seconds("replied_at")
        replies = parse_classifications(stream).withColumns(
            {
                "kind": kind,
                "hour_start": timestamp_seconds(seconds - pmod(seconds, 3600)),
            }
        )
        confidence = F.max("confidence").alias("confidence")
        return flag_new_keys(replies, ["reply_id", "hour_start", "kind"], confidence)

    def _fold(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        kind = col("kind")
        confidence = col("confidence")
        has_valid_confidence = (kind == "ok") & confidence.between(0, 1)
        count_conditions = {
            "reply_count": lit(True),
            "timeout_count": kind == "timeout",
            "malformed_count": kind == "failed",
            "ok_count": kind == "ok",
            "audit_due_count": (kind == "ok") & (confidence >= self._audit_threshold),
            "confidence_count": has_valid_confidence,
        }
        increments_df = updates_df.filter("is_new").select(
            "hour_start",
            *(
                condition.cast("long").alias(name)
                for name, condition in count_conditions.items()
            ),
            when(has_valid_confidence, confidence).alias("confidence_sum"),
        )
        agg_exprs = [
            total(column).alias(column)
            for column in (*count_conditions, "confidence_sum")
        ]
        return (
            increments_df.unionByName(self._result.last(batch_id))
            .groupBy("hour_start")
            .agg(*agg_exprs)
        )
