"""Reports on language model requests, failure rates and potential cache savings."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, isnull, lit, when

from spendsift.columns import LEVELS
from spendsift.defaults import FAILURE_PERIOD
from spendsift.functions.basic import percent
from spendsift.model.replies import level_or_unclassified, parse_classifications
from spendsift.operators.temporal import asof_join, trailing_sums
from spendsift.sources.scratch import store
from spendsift.sources.warehouse import Warehouse


def cache_as_of_reply(
    replies_df: DataFrame, cache_df: DataFrame, model_name: str, taxonomy_name: str
) -> DataFrame:
    """Join each distinct reply to the cache entry in effect at the reply's timestamp.

    `outcome` is the first that applies: `uncached` if there was no entry; `retry` if the entry was
    a failure; `failed` if the reply failed; `same` if the answers match, so the call was avoidable;
    otherwise `changed`.
    """
    request_columns = ["panel", coalesce("designation", lit("")).alias("designation")]
    answer = array(
        coalesce("canonical", lit("")),
        *(level_or_unclassified(col(level)) for level in LEVELS)
    ).alias("answer")
    parsed_df = parse_classifications(replies_df.distinct())
    answers_df = store(
        parsed_df.select("reply_id", *request_columns, "replied_at", "status", answer)
    ).frame
    entries_df = cache_df.filter(
        (col("model_name") == model_name) & (col("taxonomy_name") == taxonomy_name)
    ).select("entry_id", *request_columns, "cached_at", "status", answer)

    joined_df = asof_join(
        answers_df,
        entries_df,
        ["panel", "designation"],
        at="replied_at",
        valid_from="cached_at",
        salt_by=["reply_id"],
        tie_break=["entry_id"],
        name="entry",
    )
    outcome = (
        when(isnull("entry"), "uncached")
        .when(col("entry.status") != "ok", "retry")
        .when(col("status") != "ok", "failed")
        .when(col("answer") == col("entry.answer"), "same")
        .otherwise("changed")
    )
    columns = ("reply_id", "panel", "replied_at", "entry.entry_id", "entry.cached_at")
    return joined_df.select(*columns, outcome.alias("outcome"))


def trailing_failure_rate(
    replies_df: DataFrame, period: timedelta = FAILURE_PERIOD
) -> DataFrame:
    """Compute the failure rate over the trailing `period` up to and including each distinct reply."""
    is_failed = (col("status") != "ok").alias("is_failed")
    outcomes_df = parse_classifications(replies_df).select(
        "reply_id", "replied_at", is_failed
    )
    sum_columns = {"reply_count": lit(1), "failed_count": col("is_failed")}
    counts_df = trailing_sums(
        store(outcomes_df.distinct()).frame,
        "replied_at",
        period,
        sum_columns,
        salt_by=["reply_id"],
    )
    failure_pct = percent(col("failed_count"), col("reply_count")).alias("failure_pct")
    return counts_df.select("reply_id", "replied_at", *sum_columns, failure_pct)


def calls_per_panel(warehouse: Warehouse, *, after_write: int = 0) -> DataFrame:
    """Count model calls per panel from the stored replies of all runs, including unfinished ones.

    `ok_calls` counts successful classifier replies, `audit_calls` all auditor calls, and
    `ok_entries` successful results written to the cache after write number `after_write`.
    """

    def to_events(
        event_name: str, df: DataFrame, panel_column: str = "panel_clean"
    ) -> DataFrame:
        return df.select(
            col(panel_column).alias("panel_clean"), lit(event_name).alias("event")
        )

    def count_events(event_name: str) -> Column:
        return count_if(col("event") == event_name).alias(event_name)

    cache = warehouse.model_cache
    is_ok = col("status") == "ok"
    entries_df = cache.table.read(cache.live_parts()).filter(
        col("write_no") > after_write
    )
    event_dfs = [to_events("ok_entries", entries_df.filter(is_ok), "panel")]
    if warehouse.model_replies.parts():
        results_df = parse_classifications(warehouse.model_replies.read())
        event_dfs.append(to_events("ok_calls", results_df.filter(is_ok)))
    if warehouse.audit_replies.parts():
        event_dfs.append(to_events("audit_calls", warehouse.audit_replies.read()))
    by_panel = reduce(DataFrame.union, event_dfs).groupBy("panel_clean")
    return by_panel.agg(*map(count_events, ("ok_calls", "audit_calls", "ok_entries")))
