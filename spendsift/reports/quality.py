"""Data quality and reconciliation reports for ingested records."""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    bround,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from spendsift.columns import RECORD_FIELDS
from spendsift.defaults import MAX_TOKENS
from spendsift.functions.basic import any_of, rounded_percent, total
from spendsift.functions.regex import to_jvm_pattern
from spendsift.functions.steps import apply_steps
from spendsift.functions.text import BASE_CLEANING_STEPS, NULL_MARKERS, is_null_marker
from spendsift.operators.dedup import CROSS, HISTORY, INTRA, KEPT, REJECTED
from spendsift.operators.gold import aggregate_counts
from spendsift.operators.joins import lookup_join
from spendsift.operators.records import clean_panels, rejection_conditions, validate
from spendsift.sources.scratch import store

_LOGGED_COUNTS = ("total_rows", "valid_rows", "rejected_rows")


def validation_counts() -> list[Column]:
    """Return aggregates over `is_valid`: total, valid and rejected counts, and rejection rate."""
    rejected_count = count_if(~col("is_valid"))
    return [
        count("*").alias("total_rows"),
        count_if("is_valid").alias("valid_rows"),
        rejected_count.alias("rejected_rows"),
        rounded_percent(rejected_count, count("*")).alias("rejection_rate"),
    ]


def validation_summary(
    records: DataFrame, clauses: Sequence[str], *group_cols: str
) -> DataFrame:
    """Return validation and rejection reason counts for raw records, overall or by `group_cols`.

    A rejected record is counted under each of its reasons. Only the panels of rejected records
    need cleaning.
    """
    is_rejected = ~col("is_valid")
    validated = validate(records).withColumn("panel", when(is_rejected, col("panel")))
    reason_counts = [
        count_if(is_rejected & condition).alias(name)
        for name, condition in rejection_conditions().items()
    ]
    return (
        clean_panels(validated, clauses)
        .groupBy(*group_cols)
        .agg(*validation_counts(), *reason_counts)
    )


def batch_metrics(outcomes: DataFrame) -> DataFrame:
    """Return one row per batch with its validation and duplicate counts."""
    outcome = col("outcome")
    return (
        outcomes.withColumn("is_valid", outcome != REJECTED)
        .groupBy("raw_file", "chunk")
        .agg(
            *validation_counts(),
            count_if(outcome == INTRA).alias("intra_duplicates"),
            count_if(outcome.isin(CROSS, HISTORY)).alias("cross_duplicates"),
            count_if(outcome == KEPT).alias("written_to_silver"),
        )
    )


def run_totals() -> list[Column]:
    """Return aggregates over the run log. All rows are included, and nulls are treated as 0."""
    return [
        count("*").alias("chunks_processed"),
        *(total(column).alias(column) for column in _LOGGED_COUNTS),
        rounded_percent(total("rejected_rows"), total("total_rows")).alias(
            "rejection_rate_pct"
        ),
        total("written_to_silver").alias("written_to_silver"),
        total("duration_s").alias("total_duration_s"),
    ]


def run_summary(run_log: DataFrame) -> DataFrame:
    """Return totals per run (scope `run`) and for the whole log (scope `all`)."""
    runs = (
        run_log.groupBy("run_id")
        .agg(*run_totals())
        .select(lit("run").alias("scope"), "*")
    )
    return runs.union(run_log.select(lit("all"), lit(""), *run_totals()))


def run_log_anomalies(run_log: DataFrame) -> DataFrame:
    """Return batches with duplicate log rows, null metrics or inconsistent counts."""
    metric_cols = run_log.drop("run_id", "raw_file", "chunk").columns
    is_consistent = expr(
        "total_rows = valid_rows + rejected_rows"
        " AND valid_rows = intra_duplicates + cross_duplicates + written_to_silver"
    )
    batches = run_log.groupBy("raw_file", "chunk").agg(
        count("*").alias("log_rows"),
        count_distinct("run_id").alias("run_count"),
        count_if(any_of(map(isnull, metric_cols))).alias("incomplete_rows"),
        count_if(~is_consistent).alias("contradictory_rows"),
    )
    return batches.filter(
        "log_rows > 1 OR incomplete_rows > 0 OR contradictory_rows > 0"
    )


def silver_stats(silver: DataFrame) -> DataFrame:
    """Return one row with the number of rows, distinct batches and distinct runs in silver."""
    source_counts = aggregate_counts(silver, "raw_file", "source_file", "run_id")
    return source_counts.agg(
        total("row_count").alias("total_rows"),
        count_distinct("raw_file", "source_file").alias("chunks_seen"),
        count_distinct("run_id").alias("runs_seen"),
    )


def gold_stats(gold: DataFrame) -> DataFrame:
    """Return one row with the gold row count and designation token count statistics."""
    return gold.agg(
        count("*").alias("total_rows"),
        bround(avg("token_count"), 1).alias("avg_tokens"),
        F.min("token_count").alias("min_tokens"),
        F.max("token_count").alias("max_tokens"),
    )


def layer_reconciliation(
    outcomes: DataFrame, *, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Count, per file, the records dropped at each pipeline step and those that reach gold."""
    status = (
        when(col("outcome") == REJECTED, "rejected")
        .when(col("outcome") != KEPT, "duplicate")
        .when(isnull("panel_clean"), "no_panel")
        .when(col("token_count") > max_tokens, "too_long")
        .otherwise("gold")
    )
    statuses = ("rejected", "duplicate", "no_panel", "too_long", "gold")
    return outcomes.groupBy("raw_file").agg(
        count("*").alias("raw_rows"),
        *(count_if(status == name).alias(f"{name}_rows") for name in statuses),
    )


def conflicting_ids(validated: DataFrame) -> DataFrame:
    """Return ids whose valid records have more than one distinct designation or panel."""
    id_stats = (
        validated.filter("is_valid")
        .groupBy("id")
        .agg(
            count("*").alias("record_count"),
            count_distinct("raw_file").alias("file_count"),
            # Within an id, the fingerprint identifies the designation and is cheaper to shuffle.
            count_distinct("row_hash").alias("designation_count"),
            count_distinct("panel_clean").alias("panel_count"),
        )
    )
    return id_stats.filter((col("designation_count") > 1) | (col("panel_count") > 1))


def duplicate_flows(validated: DataFrame) -> DataFrame:
    """Count the lines and records in each `raw_file` that duplicate an earlier `first_file`."""
    lines = store(
        aggregate_counts(validated.filter("is_valid"), "row_hash", "raw_file")
    ).frame
    file_aggs = F.min("raw_file").alias("first_file"), count("*").alias("file_count")
    shared_hashes = (
        lines.groupBy("row_hash").agg(*file_aggs).filter(col("file_count") > 1)
    )
    return (
        lookup_join(lines, shared_hashes, ["row_hash"], "inner", salt_by=["raw_file"])
        .filter(col("raw_file") != col("first_file"))
        .groupBy("raw_file", "first_file")
        .agg(count("*").alias("line_count"), F.sum("row_count").alias("record_count"))
    )


def resent_file_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count unchanged, added and dropped valid lines for each file present in both raw inputs.

    Lines are compared by fingerprint, so reordering records or changing their case has no effect.
    """
    old_files, new_files = (
        df.select("raw_file").distinct() for df in (existing, incoming)
    )
    resent_files = store(old_files.join(new_files, "raw_file"))

    def select_valid_lines(records: DataFrame, is_new: bool) -> DataFrame:
        validated = validate(
            lookup_join(
                records, resent_files, ["raw_file"], "inner", salt_by=["row_seq"]
            )
        )
        return validated.filter("is_valid").select(
            "raw_file", "row_hash", lit(is_new).alias("is_new")
        )

    in_old, in_new = col("in_old"), col("in_new")
    changes = (
        select_valid_lines(existing, False)
        .union(select_valid_lines(incoming, True))
        .groupBy("raw_file", "row_hash")
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
        .groupBy("raw_file")
        .agg(
            count_if(in_old & in_new).alias("unchanged_lines"),
            count_if(~in_old).alias("added_lines"),
            count_if(~in_new).alias("dropped_lines"),
        )
    )
    return resent_files.frame.join(changes, "raw_file", "left").fillna(0)


def null_marker_profile(records: DataFrame) -> DataFrame:
    """Count nulls, null markers and markers found only after cleaning, per file and field."""

    def classify_null(field: str) -> Column:
        return (
            when(isnull(field), "null")
            .when(is_null_marker(col(field)), "marker")
            .when(col("cleaned").isin(*NULL_MARKERS), "hidden")
        )

    def profile_field(field: str) -> Column:
        null_kinds = ("null", "marker", "hidden")
        return struct(
            lit(field).alias("field_name"),
            count("*").alias("row_count"),
            *(
                count_if(col(field) == name).alias(f"{name}_rows")
                for name in null_kinds
            ),
        )

    for field in RECORD_FIELDS:
        records = apply_steps(records, field, "cleaned", BASE_CLEANING_STEPS)
        records = records.withColumn(field, classify_null(field))
    profiles = records.groupBy("raw_file").agg(
        array(*map(profile_field, RECORD_FIELDS)).alias("fields")
    )
    return profiles.select("raw_file", inline("fields"))


def clause_prevalence(
    records: DataFrame, clauses: Sequence[tuple[int, str, str]]
) -> DataFrame:
    """Count records matching each (seq_no, name, pattern) in the raw text and the cleaned panel.

    A clause that is common in raw panels but absent from cleaned ones depends on an accent or
    punctuation mark that cleaning removes first.
    """
    text_cols = ("designation", "panel", "cleaned_panel")

    def count_matches(seq_no: int, name: str, regex: str) -> Column:
        pattern = to_jvm_pattern(regex, ignore_case=True)
        match_counts = (count_if(col(column).rlike(pattern)) for column in text_cols)
        return struct(lit(seq_no), lit(name), *match_counts)

    fields = "seq_no bigint, clause_name string, " + ", ".join(
        f"{c}_rows bigint" for c in text_cols
    )
    return (
        apply_steps(records, "panel", "cleaned_panel", BASE_CLEANING_STEPS)
        .agg(
            array(*starmap(count_matches, clauses))
            .cast(f"array<struct<{fields}>>")
            .alias("clauses")
        )
        .select(inline("clauses"))
    )
