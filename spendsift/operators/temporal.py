"""Temporal joins and windows that stay parallel when data is skewed on a key or timestamp.

Timestamps are compared at full precision, independent of time zone. `salt_by` names columns that
vary among rows with the same key and timestamp, such as an id.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from spendsift.functions.basic import total
from spendsift.operators.joins import lookup_join
from spendsift.operators.ordered import forward_fill, running_sums
from spendsift.sources.scratch import store


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds. Raises `ValueError` if it is negative."""
    if duration < timedelta(0):
        raise ValueError(
            f"Expected a length of time that is not negative, got {duration}."
        )
    return duration // timedelta(microseconds=1)


def round_down(micros: Column, step: int) -> Column:
    """Floor `micros` to a multiple of `step`, including negative (pre-1970) values."""
    return micros - pmod(micros, step)


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    valid_from: str,
    salt_by: Sequence[str],
    tie_break: Sequence[str] = (),
    max_age: timedelta | None = None,
    name: str = "version",
) -> DataFrame:
    """Join each row to the version of its key in effect at time `at`, as the struct column `name`.

    The match is the version with the latest `valid_from` at or before that time, with ties going to
    the greatest `tie_break`. The struct is null if there is no match, if the match is older than
    `max_age`, or if the timestamp or a join key is null. Each input row is returned exactly once.

    The two tables are unioned and sorted, and versions are forward-filled. This costs one sort,
    whereas an equi-join on the key would pair every row of a key with all of its versions.
    """
    join_key = _key(keys)

    def to_timeline(
        source_df: DataFrame, time_col: str, is_row: bool, **extra_cols: Column
    ) -> DataFrame:
        # Lead with a numeric hash, which Spark sorts much faster than a struct.
        sort_cols = {
            "key_hash": xxhash64(join_key),
            "key": join_key,
            "time": unix_micros(time_col),
        }
        columns = sort_cols | {"is_row": lit(is_row)} | extra_cols
        return source_df.select(
            *(expr.alias(col_name) for col_name, expr in columns.items())
        )

    version = struct(
        join_key.alias("key"),
        unix_micros(valid_from).alias("time"),
        struct("*").alias("values"),
    )
    valid_versions = versions.dropna(subset=[*keys, valid_from])
    timeline = to_timeline(
        valid_versions, valid_from, False, tie=_key(tie_break), version=version
    )
    timeline = timeline.unionByName(
        to_timeline(df, at, True, salt=xxhash64(*salt_by), row=struct("*")),
        allowMissingColumns=True,
    )
    order_by = ["key_hash", "key", "time", "is_row", "tie", "salt"]
    is_match = col("version.key") == col("key")
    if max_age is not None:
        is_match &= col("time") - col("version.time") <= to_microseconds(max_age)
    filled = forward_fill(timeline, order_by, "version").filter("is_row")
    return filled.select("row.*", when(is_match, col("version.values")).alias(name))


def trailing_sums(
    events: DataFrame,
    time_col: str,
    period: timedelta,
    sums: Mapping[str, Column],
    *,
    salt_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add rolling sums of integer values over the `period` ending at each event, bounds inclusive.

    Sums are grouped by the `by` columns, with nulls treated as equal. Events with a null timestamp
    are excluded from all sums and get null results.

    Each timestamp's total is added to a running sum and subtracted one period later, so the cost is
    independent of the number of events per window. The sum returns to zero at the end of each key,
    so a single global running sum works for all keys.
    """
    time_key = struct(_key(by).alias("key"), unix_micros(time_col).alias("time"))
    agg_exprs = [total(value.cast("long")).alias(name) for name, value in sums.items()]
    timestamp_totals = (
        events.filter(isnotnull(time_col))
        .groupBy(time_key.alias("instant"))
        .agg(*agg_exprs)
    )

    exit_flag = col("leaves")
    deltas = timestamp_totals.withColumn("leaves", explode(lit([0, 1]))).withColumns(
        {
            "changes_at": col("instant.time")
            + exit_flag.cast("long") * to_microseconds(period),
            **{name: col(name) * (1 - 2 * exit_flag) for name in sums},
        }
    )
    order_by = ["instant.key", "changes_at", "leaves"]
    cumulative = running_sums(deltas, order_by, **{name: name for name in sums}).frame
    return _join_to_events(
        events,
        time_key,
        cumulative.filter(exit_flag == 0).select("instant", *sums),
        salt_by,
    )


def with_sessions(
    events: DataFrame,
    time_col: str,
    gap: timedelta,
    *,
    salt_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sessionize events by adding `session_start`, the timestamp of the session's first event.

    Consecutive events with the same `by` values share a session if they are at most `gap` apart.
    Events with a null timestamp belong to no session.

    Events are grouped into time buckets of width `gap`, so all events in a bucket share a session,
    which can only continue from the preceding bucket. This lets even a very long session be
    processed across many tasks.
    """
    gap_micros = to_microseconds(gap)
    micros = unix_micros(time_col)
    bucket_width = max(gap_micros, 1)
    bucket = struct(
        _key(by).alias("key"), round_down(micros, bucket_width).alias("start")
    )
    buckets = events.filter(isnotnull(time_col)).groupBy(bucket.alias("cell"))
    buckets = store(
        buckets.agg(F.min(micros).alias("first"), F.max(micros).alias("last"))
    )

    next_bucket = col("cell").withField("start", col("cell.start") + bucket_width)
    previous_buckets = buckets.select(
        next_bucket.alias("cell"), col("last").alias("last_before")
    )
    continues_session = (col("first") - col("last_before") <= gap_micros).eqNullSafe(
        True
    )
    session_start = when(~continues_session, timestamp_micros("first")).alias(
        "session_start"
    )
    session_starts = buckets.frame.join(
        previous_buckets.join_side, "cell", "left"
    ).select("cell", session_start)
    return _join_to_events(
        events, bucket, forward_fill(session_starts, ["cell"], "session_start"), salt_by
    )


def _key(columns: Sequence[str]) -> Column:
    """Combine zero or more columns into a null-safe composite key."""
    return struct(
        *(col(name).alias(f"part_{i}") for i, name in enumerate(columns)), lit(0)
    )


def _join_to_events(
    events: DataFrame, join_key: Column, lookup_df: DataFrame, salt_by: Sequence[str]
) -> DataFrame:
    """Join `lookup_df` to `events`, matching its first column to `join_key` and adding the rest."""
    key_col, *value_cols = lookup_df.columns
    keyed_events = events.select(
        struct("*").alias("row"),
        join_key.alias(key_col),
        xxhash64(*salt_by).alias("salt"),
    )
    return lookup_join(keyed_events, lookup_df, [key_col], salt_by=["salt"]).select(
        "row.*", *value_cols
    )
