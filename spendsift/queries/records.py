"""Validation and deduplication queries for a delivery, with their data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from spendsift.columns import POSITION_COLUMNS
from spendsift.operators.dedup import KEPT, REJECTED, assign_outcomes
from spendsift.operators.records import clean_panels, rejected_reasons, validate
from spendsift.plans.silver import find_stored_duplicates
from spendsift.queries.dataset import Dataset
from spendsift.reports import quality
from spendsift.sources.fingerprint_index import FingerprintIndex
from spendsift.sources.scratch import store


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record for silver and list the rejection reasons for invalid ones."""
    dataset = Dataset(spark, data_dir)
    reasons = when(~col("is_valid"), rejected_reasons()).alias("rejected_reasons")
    validated_df = clean_panels(validate(dataset.records()), dataset.clauses)
    return validated_df.select(
        *POSITION_COLUMNS, "id", "designation_clean", "panel_clean", "is_valid", reasons
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of validation counts for the whole delivery."""
    dataset = Dataset(spark, data_dir)
    return quality.validation_summary(dataset.records(), dataset.clauses)


def _select_valid_outcomes(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.filter(col("outcome") != REJECTED).select(
        *POSITION_COLUMNS, "row_hash", "outcome"
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid record as kept, a within-batch duplicate or a cross-batch duplicate."""
    return _select_valid_outcomes(
        assign_outcomes(Dataset(spark, data_dir).table("purchase_lines"))
    )


def dedup_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid record of the later delivery as new, or by where it was first seen."""
    dataset = Dataset(spark, data_dir)
    history = store(
        validate(dataset.records()).filter("is_valid").select("row_hash").distinct()
    )
    table = dataset.new_warehouse().fingerprints
    delivery_df = dataset.table("later_lines")
    inserts_df = history.frame.withColumn("change", lit(1))
    FingerprintIndex(table, []).record(inserts_df, history.rows, table.next_part())

    existing_df = find_stored_duplicates(
        FingerprintIndex(table, table.parts()), delivery_df, delivery_df.count()
    )
    outcomes_df = assign_outcomes(delivery_df, store(existing_df).frame)
    return _select_valid_outcomes(outcomes_df).replace(KEPT, "new", "outcome")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per file, the records dropped at each stage and those that reached gold."""
    dataset = Dataset(spark, data_dir)
    outcomes_df = assign_outcomes(dataset.table("purchase_lines"))
    return quality.layer_reconciliation(clean_panels(outcomes_df, dataset.clauses))


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that appear with more than one designation or panel."""
    dataset = Dataset(spark, data_dir)
    return quality.conflicting_ids(
        clean_panels(validate(dataset.records()), dataset.clauses)
    )


def duplicate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files duplicate records from which earlier files, to find overlapping exports."""
    return quality.duplicate_flows(validate(Dataset(spark, data_dir).records()))


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records that each resent file in the later delivery would keep, add and drop."""
    dataset = Dataset(spark, data_dir)
    return quality.resent_file_changes(
        dataset.records(), dataset.spread_table("later_lines", *POSITION_COLUMNS)
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the run log per run and across all runs."""
    return quality.run_summary(Dataset(spark, data_dir).table("run_log"))


def run_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches whose duplicated, incomplete or inconsistent log rows distort the run totals."""
    return quality.run_log_anomalies(Dataset(spark, data_dir).table("run_log"))
