"""Queries showing the output of text cleaning on a delivery, per step and end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower

from spendsift.columns import POSITION_COLUMNS
from spendsift.functions import panel, text, units
from spendsift.functions.steps import Step, apply_steps
from spendsift.operators.records import clean_designations, clean_panels
from spendsift.queries.dataset import Dataset
from spendsift.reports import quality


def text_base_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each designation after each of the four base cleaning steps."""
    records_df = Dataset(spark, data_dir).records()
    return (
        records_df.select(*POSITION_COLUMNS, lower("designation").alias("lowered"))
        .withColumn("folded", text.fold_accents(col("lowered")))
        .withColumn("stripped", text.strip_punctuation(col("folded")))
        .withColumn("base_text", text.squeeze_whitespace(col("stripped")))
    )


def text_standardize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize units in each raw designation by attaching them to their numbers."""
    units_text = units.standardize_units(col("designation"))
    return (
        Dataset(spark, data_dir)
        .records()
        .select(*POSITION_COLUMNS, units_text.alias("units_text"))
    )


def text_remove_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate clauses from each raw designation, treating null as an empty string."""
    dataset = Dataset(spark, data_dir)
    cleaned_text = text.remove_boilerplate(
        coalesce("designation", lit("")), dataset.clauses
    )
    return dataset.records().select(*POSITION_COLUMNS, cleaned_text.alias("bare_text"))


def _read_raw_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Dataset(spark, data_dir)
        .table("purchase_lines")
        .select("panel")
        .dropna()
        .distinct()
    )


def text_strip_leading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply base cleaning to each distinct panel and strip its leading action phrase and determiner."""
    steps = (*text.BASE_CLEANING_STEPS, Step(panel.strip_leading))
    return apply_steps(
        _read_raw_panels(spark, data_dir), "panel", "stripped_text", steps
    )


def text_strip_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each distinct panel and strip trailing quantities, tax wording and remarks."""
    stripped_text = panel.strip_trailing(text.squeeze_whitespace(lower("panel")))
    return _read_raw_panels(spark, data_dir).withColumn("stripped_text", stripped_text)


def normalize_designation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's normalized designation and its token count."""
    cleaned_df = clean_designations(Dataset(spark, data_dir).records())
    return cleaned_df.select(*POSITION_COLUMNS, "designation_clean", "token_count")


def normalize_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's panel to its core product phrase."""
    dataset = Dataset(spark, data_dir)
    return clean_panels(dataset.records(), dataset.clauses).select(
        *POSITION_COLUMNS, "panel_clean"
    )


def null_marker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and placeholders per file and field, to find low-quality exports."""
    return quality.null_marker_profile(Dataset(spark, data_dir).records())


def clause_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each boilerplate clause occurs before and after cleaning."""
    dataset = Dataset(spark, data_dir)
    return quality.clause_prevalence(dataset.records(), dataset.clause_rows)
