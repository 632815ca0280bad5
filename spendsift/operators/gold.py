"""Gold layer: silver rows eligible for analysis, classified with the current rules."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from spendsift.columns import CLASSIFICATION_COLUMNS, GOLD_COLUMNS, GOLD_SORT_COLUMNS
from spendsift.defaults import MAX_TOKENS
from spendsift.operators.dedup import keep_first
from spendsift.operators.packing import (
    Batches,
    iter_tables,
    should_pack,
    repartition_by_range_packed,
)
from spendsift.operators.records import clean_panels, row_hash, validate
from spendsift.operators.rules import (
    classify,
    should_inline_rules,
    with_classification,
    with_winning_rule,
)
from spendsift.sources.taxonomy import Rule

# Per-row sort overhead in bytes, excluding text columns: fingerprint, provenance and field offsets.
_SORTED_ROW_BYTES = 230
_EXAMPLE_COLUMNS = ("token_count", "row_hash", "designation_clean")


def is_gold_eligible(max_tokens: int = MAX_TOKENS) -> Column:
    """Check that a silver row has a panel and a designation of at most `max_tokens` tokens."""
    return isnotnull("panel_clean") & (col("token_count") <= max_tokens)


def build_gold(
    silver: DataFrame, rules: Sequence[Rule], *, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Build the gold table in its published sort order, replacing silver's classification.

    The fingerprint is the last sort key, so a skewed panel is spread across range partitions.
    `silver` is counted and sampled first, so it should be a materialized table.
    """
    required_columns = (
        column for column in GOLD_COLUMNS if column not in CLASSIFICATION_COLUMNS
    )
    eligible = silver.filter(is_gold_eligible(max_tokens)).select(*required_columns)
    # Add the categories after sorting to avoid shuffling them; a projection preserves the order.
    if should_inline_rules(rules):
        return classify(_sort_gold(eligible), rules).select(*GOLD_COLUMNS)
    sorted_df = _sort_gold(with_winning_rule(eligible, rules))
    return with_classification(sorted_df, rules).select(*GOLD_COLUMNS)


def _sort_gold(df: DataFrame) -> DataFrame:
    """Sort without shuffling the fingerprints, which are incompressible but can be recomputed."""
    fingerprint = coalesce("other_hash", row_hash())
    hash_override = when(~col("row_hash").eqNullSafe(row_hash()), col("row_hash"))
    with_override = df.withColumn("other_hash", hash_override)
    if should_pack(row_count := df.count()):
        text_columns = ("id", "designation_clean", "panel_clean")
        row_bytes = (
            sum(zeroifnull(octet_length(name)) for name in text_columns)
            + _SORTED_ROW_BYTES
        )
        partitioned = repartition_by_range_packed(
            with_override, row_count, GOLD_SORT_COLUMNS, row_bytes, without=["row_hash"]
        )
    else:
        sort_keys = (
            fingerprint if column == "row_hash" else column
            for column in GOLD_SORT_COLUMNS
        )
        partitioned = with_override.drop("row_hash").repartitionByRange(*sort_keys)
    restored = partitioned.withColumn("row_hash", fingerprint).select(*df.columns)
    return restored.sortWithinPartitions(*GOLD_SORT_COLUMNS)


def with_row_count(df: DataFrame) -> DataFrame:
    """Add `row_count`, the number of gold rows each row represents, as 1 if it is missing."""
    return df if "row_count" in df.columns else df.withColumn("row_count", lit(1))


def aggregate_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Sum `row_count` grouped by `columns`. The result can be rolled up again to a coarser grain.

    If `columns` includes `token_sum`, it is computed as each group's total token count instead of
    being used as a grouping key.
    """
    aggregates = [F.sum("row_count").alias("row_count")]
    if "token_sum" in columns:
        token_expr = (
            "token_sum" if "token_sum" in df.columns else "token_count * row_count"
        )
        aggregates.append(F.sum(expr(token_expr)).alias("token_sum"))
    return (
        with_row_count(df)
        .groupBy(*(name for name in columns if name != "token_sum"))
        .agg(*aggregates)
    )


def aggregate_record_counts(
    records: DataFrame,
    clauses: Sequence[str],
    *columns: str,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Count gold rows by panel and `columns` from raw records, cleaning each spelling only once."""
    deduplicated = keep_first(validate(records)).filter(
        col("token_count") <= max_tokens
    )
    panel_counts = clean_panels(
        aggregate_counts(deduplicated, "panel", *columns), clauses
    )
    return aggregate_counts(
        panel_counts.dropna(subset="panel_clean"), "panel_clean", *columns
    )


def summarize_panels(gold: DataFrame) -> DataFrame:
    """Return each panel's row count, with its first row in gold sort order as an example.

    Spark uses sort-based aggregation for a minimum over strings, which spills to disk on large
    partitions. To avoid that, each chunk of rows is pre-aggregated to one row per panel.
    """
    df = with_row_count(gold).select(
        "panel_clean", *_EXAMPLE_COLUMNS, col("row_count").cast("long")
    )
    example = F.min(struct(*_EXAMPLE_COLUMNS))
    panels = df.mapInArrow(_summarize_panel_batches, df.schema).groupBy("panel_clean")
    panels = panels.agg(F.sum("row_count").alias("row_count"), example.alias("example"))
    return panels.select("panel_clean", "row_count", "example.*")


def _summarize_panel_batches(batches: Batches) -> Batches:
    sort_keys = [(name, "ascending") for name in _EXAMPLE_COLUMNS]
    for table in iter_tables(batches):
        sort_indices = pc.sort_indices(
            table.combine_chunks(), sort_keys, null_placement="at_start"
        )
        sorted_table = table.select(["panel_clean", "row_count"]).take(sort_indices)
        panels = sorted_table.append_column("place", sort_indices).group_by(
            "panel_clean", use_threads=False
        )
        panels = panels.aggregate([("place", "first"), ("row_count", "sum")])
        first_rows = table.drop_columns("row_count").take(panels["place_first"])
        yield from first_rows.append_column(
            "row_count", panels["row_count_sum"]
        ).to_batches()
