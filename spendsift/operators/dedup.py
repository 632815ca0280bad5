"""Deduplicate records by fingerprint, keeping the first by file name and row position."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from spendsift.columns import POSITION_COLUMNS
from spendsift.defaults import BATCH_ROWS
from spendsift.operators.batches import BATCH_KEY, batch_no
from spendsift.operators.joins import find_hot_keys, lookup_join, split_repeated_keys
from spendsift.operators.ranking import first_per_key
from spendsift.operators.records import validate
from spendsift.sources.scratch import Stored, store

KEPT = "kept"
REJECTED = "rejected"
INTRA = "intra"
HISTORY = "history"
CROSS = "cross"

HOT_ID_ROWS = 20_000


def keep_first(validated: DataFrame) -> DataFrame:
    """Return the first valid record per fingerprint in one shuffle, discarding all others."""
    return first_per_key(
        validated.filter("is_valid").drop("is_valid"), ["row_hash"], POSITION_COLUMNS
    )


def assign_outcomes(
    records: DataFrame,
    history: DataFrame | None = None,
    *,
    batch_rows: int = BATCH_ROWS,
    hot_id_rows: int = HOT_ID_ROWS,
) -> DataFrame:
    """Validate raw records and assign each the first `outcome` that applies.

    - `rejected`: the record is invalid.
    - `intra`: an earlier record in the same batch has the same fingerprint.
    - `history`: the fingerprint exists in `history`, a table of distinct (id, row_hash).
    - `cross`: a record in an earlier batch has the same fingerprint.
    - `kept`: the record is the first occurrence.

    Duplicates share a raw id, so one shuffle by id co-locates them before cleaning doubles the
    text size. Ids with more than `hot_id_rows` rows would overload a task, so they are
    deduplicated without being co-located. Finding them takes an extra scan of the ids in both
    inputs, so pass materialized tables.
    """
    combined = _union_with_history(records, history, batch_rows)
    return _flag_duplicates(
        combined, find_hot_keys(combined, ["id"], hot_id_rows), hot_id_rows
    )


def mark_duplicates(
    records: DataFrame,
    history: DataFrame | None = None,
    *,
    batch_rows: int = BATCH_ROWS,
    hot_id_rows: int = HOT_ID_ROWS,
) -> DataFrame:
    """Return the raw records with `outcome` set for duplicates only.

    This is the first half of `assign_outcomes`. A record with a unique id has no duplicates, so
    it is neither cleaned nor shuffled here. Use this when the records must be shuffled later
    anyway, and call `validate_marked_records` after that shuffle.
    """
    records = records.drop("outcome")
    unique, candidates, max_id_rows = split_repeated_keys(
        _union_with_history(records, history, batch_rows), ["id"]
    )
    hot_keys = (
        find_hot_keys(candidates, ["id"], hot_id_rows)
        if max_id_rows > hot_id_rows
        else None
    )
    outcome = when(col("outcome").isin(INTRA, HISTORY, CROSS), col("outcome"))
    marked = _flag_duplicates(candidates, hot_keys, hot_id_rows).select(
        *records.columns, outcome.alias("outcome")
    )
    unmarked = unique.filter(isnull("stored_hash")).select(*records.columns)
    return unmarked.unionByName(marked, allowMissingColumns=True)


def validate_marked_records(marked: DataFrame) -> DataFrame:
    """Validate the output of `mark_duplicates` without a shuffle and fill each null `outcome`."""
    outcome = coalesce("outcome", when(col("is_valid"), KEPT).otherwise(REJECTED))
    return validate(marked).withColumn("outcome", outcome).drop("is_valid")


def _union_with_history(
    records: DataFrame, history: DataFrame | None, batch_rows: int
) -> DataFrame:
    incoming = records.withColumns(
        {"batch_no": batch_no(batch_rows), "stored_hash": lit(None).cast("string")}
    )
    if history is None:
        return incoming
    # History rows have null position columns, so they sort first within their group.
    history_hashes = history.select("id", col("row_hash").alias("stored_hash"))
    return incoming.unionByName(history_hashes, allowMissingColumns=True)


def _flag_duplicates(
    df: DataFrame, hot_keys: Stored | None, hot_id_rows: int
) -> DataFrame:
    if hot_keys and hot_keys.rows:
        hot_ids = broadcast(hot_keys.frame)
        is_hot = xxhash64("id") == col("hot_key")
        flagged = _flag_duplicates_by_id(df.join(hot_ids, is_hot, "left_anti"))
        hot_rows = df.join(hot_ids, is_hot, "left_semi")
        flagged = flagged.unionByName(
            _flag_duplicates_by_first_position(hot_rows, hot_id_rows)
        )
    else:
        flagged = _flag_duplicates_by_id(df)
    return flagged.filter(isnull("stored_hash")).drop("stored_hash")


def _flag_duplicates_by_id(df: DataFrame) -> DataFrame:
    return _with_fingerprint(df.repartition("id")).withColumn(
        "outcome", _dedup_outcome_within("id")
    )


def _flag_duplicates_by_first_position(df: DataFrame, rows_per_shard: int) -> DataFrame:
    """Flag duplicates within each batch, then against each fingerprint's first position.

    The first position is partially aggregated before the shuffle, so this scales to any number
    of files.
    """
    # Set the partition count explicitly: duplicates compress so well that Spark's size-based
    # coalescing would merge them back into one task.
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)

    df = store(
        _with_fingerprint(
            df.repartition(num_partitions, *POSITION_COLUMNS, "stored_hash")
        )
    ).frame
    position = struct(*POSITION_COLUMNS)
    first_positions = df.groupBy("row_hash").agg(F.min(position).alias("first"))
    df = lookup_join(
        df,
        first_positions,
        ["row_hash"],
        salt_by=POSITION_COLUMNS,
        rows_per_shard=rows_per_shard,
    )

    df = df.withColumn("piece", xxhash64(*BATCH_KEY, "row_hash")).repartition(
        num_partitions, "piece"
    )
    df = df.withColumn("outcome", _dedup_outcome_within("piece"))
    outcome = (
        when(col("outcome").isin(REJECTED, INTRA), col("outcome"))
        .when(isnull("first.row_seq"), HISTORY)
        .when(col("first") != position, CROSS)
        .otherwise(KEPT)
    )
    return df.withColumn("outcome", outcome).drop("first", "piece")


def _with_fingerprint(df: DataFrame) -> DataFrame:
    validated = validate(df).drop("is_valid")
    return validated.withColumn("row_hash", coalesce("row_hash", "stored_hash"))


def _dedup_outcome_within(*partition_columns: str) -> Column:
    """Return each row's outcome among rows with the same fingerprint and `partition_columns`."""
    window = Window.partitionBy("row_hash", *partition_columns).orderBy(
        *POSITION_COLUMNS
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_file, same_batch = (
        lag(column).over(window) == col(column) for column in BATCH_KEY
    )
    return (
        when(isnull("row_hash"), REJECTED)
        .when(same_file & same_batch, INTRA)
        .when(first("row_seq").over(cumulative_window).isNull(), HISTORY)
        .when(row_number().over(window) > 1, CROSS)
        .otherwise(KEPT)
    )
