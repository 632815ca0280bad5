"""Skew-resistant joins and partitioning."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from spendsift.sources.scratch import Stored, broadcast_limit, measure_size, store

ROWS_PER_SHARD = 1_000_000
# Only this many of the largest keys are salted. Any other key holds under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000
_MIN_SPLIT_BYTES = 64 << 20
# Spark's minimum scan split size, and the most rows a task in a balanced scan may read, as a
# multiple of the per-core average.
_MIN_SCAN_BYTES, _MAX_EVEN_SHARES = 4 << 20, 1.5
_BYTES_PER_FILTER_WORD = 32


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame | Stored,
    keys: Sequence[str],
    how: str = "left",
    *,
    salt_by: Sequence[str],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Join facts with potentially skewed keys to a dimension of unknown size.

    The dimension is materialized to measure its size. A small dimension is broadcast, so the facts
    are not shuffled. Otherwise this falls back to `salted_join`, which documents the other
    arguments.
    """
    stored = dimension if isinstance(dimension, Stored) else store(dimension)
    if stored.is_small:
        return facts.join(broadcast(stored.frame), list(keys), how)
    return salted_join(
        facts, stored.frame, keys, how, salt_by=salt_by, rows_per_shard=rows_per_shard
    )


def sparse_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    *,
    salt_by: Sequence[str],
) -> DataFrame:
    """Run a left `lookup_join` optimized for the case where most facts have no match.

    If the dimension is too large to broadcast, a Bloom filter on its keys keeps unmatched facts
    out of the shuffle. Both inputs are scanned more than once, so they should be materialized.
    """
    stored = measure_size(dimension)
    if stored.is_small:
        return lookup_join(facts, stored, keys, salt_by=salt_by)
    key_hashes = stored.frame.select(
        xxhash64(*keys).alias("key_hash"), lit(1).alias("count")
    )
    unmatched, candidates, _ = _split_by_bloom_filter(facts, keys, key_hashes)
    joined = lookup_join(candidates, stored, keys, salt_by=salt_by)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    salt_by: Sequence[str],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Run a shuffle join that salts each hot key into shards of about `rows_per_shard` rows.

    Facts are assigned to shards by hashing the `salt_by` columns, which must vary within a key.
    Only dimension rows with hot keys are replicated. `how` must be `inner`, `left`, `left_semi`
    or `left_anti`. Counting the keys takes one extra scan of `facts`.
    """
    hot_keys = broadcast(find_hot_keys(facts, keys, rows_per_shard).frame)

    def with_shard_count(df: DataFrame) -> DataFrame:
        return df.withColumn("hot_key", xxhash64(*keys)).join(
            hot_keys, "hot_key", "left"
        )

    num_shards = coalesce("hot_shards", lit(1))
    left = with_shard_count(facts).withColumn(
        "shard", pmod(xxhash64(*salt_by), num_shards)
    )
    right = with_shard_count(dimension).withColumn(
        "shard", explode(sequence(lit(0), num_shards - 1))
    )
    left, right = (df.drop("hot_key", "hot_shards") for df in (left, right))
    return left.join(right.hint("merge"), [*keys, "shard"], how).drop("shard")


def find_hot_keys(frame: DataFrame, keys: Sequence[str], rows_per_shard: int) -> Stored:
    """Return the hash (`hot_key`) and shard count (`hot_shards`) of keys needing multiple shards.

    The result is capped so that it is small enough to broadcast.
    """
    return store(
        frame.groupBy(xxhash64(*keys).alias("hot_key"))
        .agg(ceil(count("*") / rows_per_shard).alias("hot_shards"))
        .filter(col("hot_shards") > 1)
        .orderBy(desc("hot_shards"))
        .limit(_MAX_HOT_KEYS)
    )


class KeySplit(NamedTuple):
    """Rows split by key.

    `alone` holds rows whose key is definitely unique, `others` holds the remaining rows, and
    `most_rows` is the maximum row count of any key.
    """

    alone: DataFrame
    others: DataFrame
    most_rows: int


def split_repeated_keys(frame: DataFrame, keys: Sequence[str]) -> KeySplit:
    """Separate rows with unique keys from possible duplicates, shuffling only key hashes.

    Repeated keys go into a Bloom filter sized to fit the broadcast limit. More repeated keys only
    raise the false positive rate, which puts more unique rows in `others`. `frame` is scanned once
    for each side of the split.
    """
    key_counts = frame.groupBy(xxhash64(*keys).alias("key_hash")).count()
    return _split_by_bloom_filter(frame, keys, key_counts.filter(col("count") > 1))


def bloom_semi_join(
    frame: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in `other`, plus some false positives, shuffling only key hashes."""
    left_hashes, right_hashes = (
        df.select(xxhash64(*keys).alias("key_hash")) for df in (frame, other)
    )
    tagged_hashes = left_hashes.withColumn("side", lit(1)).union(
        right_hashes.withColumn("side", lit(2))
    )
    common_hashes = (
        tagged_hashes.groupBy("key_hash")
        .agg(bit_or("side").alias("sides"))
        .filter("sides = 3")
    )
    return _split_by_bloom_filter(
        frame, keys, common_hashes.withColumn("count", lit(1))
    ).others


def _split_by_bloom_filter(
    frame: DataFrame, keys: Sequence[str], key_counts: DataFrame
) -> KeySplit:
    """Split rows by whether their key may be in `key_counts`, a table of (key_hash, count)."""
    num_words = max(1, broadcast_limit(frame.sparkSession) // _BYTES_PER_FILTER_WORD)
    bit_position = {
        "filter_word": pmod(shiftright("key_hash", 6), num_words),
        "filter_bit": expr("shiftleft(1L, int(key_hash & 63))"),
    }
    bloom_filter = (
        key_counts.withColumns(bit_position)
        .groupBy("filter_word")
        .agg(bit_or("filter_bit").alias("filter_bits"), F.max("count").alias("count"))
    )
    bloom_filter = store(bloom_filter, most_rows=F.max("count"))

    filter_bits = broadcast(bloom_filter.frame.drop("count"))
    hashed = frame.withColumn("key_hash", xxhash64(*keys))
    probed = hashed.withColumns(bit_position).join(filter_bits, "filter_word", "left")
    is_absent = expr("coalesce(filter_bits & filter_bit, 0) = 0")
    splits = (
        probed.filter(condition).select(*frame.columns)
        for condition in (is_absent, ~is_absent)
    )
    return KeySplit(*splits, bloom_filter.metrics["most_rows"] or 1)


def rebalance(frame: DataFrame, size_bytes: int, *unique_key: str) -> DataFrame:
    """Repartition a small materialized table across all cores before expensive per-row work.

    Spark splits scans by bytes, so a small table may leave most cores idle. A large table is
    returned unchanged, avoiding a shuffle.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(num_cores, *unique_key)
        if size_bytes < num_cores * _MIN_SPLIT_BYTES
        else frame
    )


def rebalance_if_skewed(
    frame: DataFrame, size_bytes: int, *unique_key: str
) -> DataFrame:
    """`rebalance` a table that is cheap to count, unless its scan already uses all cores evenly."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    if _MIN_SCAN_BYTES <= size_bytes / num_cores < _MIN_SPLIT_BYTES:
        partition_counts = frame.groupBy(spark_partition_id()).count()
        max_rows, total_rows = partition_counts.agg(
            F.max("count"), F.sum("count")
        ).first()
        if total_rows and max_rows <= _MAX_EVEN_SHARES * total_rows / num_cores:
            return frame
    return rebalance(frame, size_bytes, *unique_key)
