"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    translate,
    when,
    xxhash64,
)

from spendsift.operators.joins import lookup_join
from spendsift.sources.scratch import Stored

_SAMPLE_HASH_RANGE = 1 << 62
_TEXTS_PER_SHARD = 1_000


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. `text` is evaluated several times, so it should be cheap."""
    # `lower` is many times faster than `translate` and gives the same result on ASCII input.
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies documents despite null or reused ids. Duplicate rows share it."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_findings(
    df: DataFrame,
    key: Column,
    findings: Stored,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `findings` and add the columns that `derive_columns` builds from each finding.

    `findings` has one row (`key`, `finding`) per key; unmatched rows get a null finding. `df` is
    not shuffled if `findings` is small enough to broadcast, and is shuffled once otherwise. In that
    case the join is salted by input position, so any number of duplicate rows spreads across tasks.
    """
    row_struct = struct("*").alias("row")
    finding_column = unique_column_name(df, "finding")
    if findings.is_small:
        key_column = unique_column_name(df, "key")
        lookup = findings.select(
            col("key").alias(key_column), col("finding").alias(finding_column)
        )
        joined = df.withColumn(key_column, key).join(
            lookup.join_side, key_column, "left"
        )
        joined = joined.drop(key_column)
    else:
        salted = df.select(
            row_struct, key.alias("key"), monotonically_increasing_id().alias("salt")
        )
        joined = lookup_join(
            salted, findings, ["key"], salt_by=["salt"], rows_per_shard=_TEXTS_PER_SHARD
        )
        joined = joined.select("row.*", col("finding").alias(finding_column))
    return joined.withColumns(derive_columns(col(finding_column))).drop(finding_column)


def bounded_sample(
    df: DataFrame, size: int, *key_columns: str, rows: int | None = None
) -> DataFrame:
    """Sample at most `size` rows by a hash of `key_columns`, independent of partitioning.

    `rows` is the row count of `df`, if already known.
    """
    sample_hash = pmod(xxhash64(*key_columns, lit("sample")), lit(_SAMPLE_HASH_RANGE))
    # Filter first so that each task does not send `size` rows to the final sort.
    fraction = min(1.0, (2 * size + 100) / max(df.count() if rows is None else rows, 1))
    return (
        df.filter(sample_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(sample_hash, *key_columns)
        .limit(size)
    )
