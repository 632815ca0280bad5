"""Clean, validate and fingerprint purchase records. None of these transformations shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, isnull, lit, sha2, when

from spendsift.functions.panel import build_panel_cleaning_steps
from spendsift.functions.steps import apply_steps
from spendsift.functions.text import (
    BASE_CLEANING_STEPS,
    NULL_MARKER_STEP,
    count_tokens,
    is_blank,
)
from spendsift.functions.units import JOIN_UNITS_STEPS

DESIGNATION_CLEANING = (*BASE_CLEANING_STEPS, *JOIN_UNITS_STEPS, NULL_MARKER_STEP)


def clean_designations(records: DataFrame) -> DataFrame:
    """Add `designation_clean` (null for placeholder values) and its `token_count`."""
    cleaned = apply_steps(
        records, "designation", "designation_clean", DESIGNATION_CLEANING
    )
    return cleaned.withColumn("token_count", count_tokens(col("designation_clean")))


def clean_panels(records: DataFrame, boilerplate_patterns: Sequence[str]) -> DataFrame:
    """Add `panel_clean`, removing the `boilerplate_patterns` in order."""
    return apply_steps(
        records,
        "panel",
        "panel_clean",
        build_panel_cleaning_steps(*boilerplate_patterns),
    )


def rejection_conditions() -> dict[str, Column]:
    """Map each rejection reason to its condition, in order. A null panel alone does not reject."""
    return {
        "missing_id": is_blank(col("id")),
        "null_designation": isnull("designation_clean"),
        "null_panel": isnull("panel_clean"),
    }


def is_valid() -> Column:
    """Return whether a record is valid for the silver layer. Requires `designation_clean`."""
    conditions = rejection_conditions()
    return ~(conditions["missing_id"] | conditions["null_designation"])


def row_hash() -> Column:
    """Return a valid record's fingerprint: the SHA-256 of its raw id and cleaned designation.

    The panel is excluded, so the same purchase line under a different label is still a duplicate.
    """
    return sha2(concat("id", lit("|"), "designation_clean"), 256)


def validate(records: DataFrame) -> DataFrame:
    """Clean the designation, then add `is_valid` and, for valid records, `row_hash`."""
    validated = clean_designations(records).withColumn("is_valid", is_valid())
    return validated.withColumn("row_hash", when(col("is_valid"), row_hash()))


def rejected_reasons() -> Column:
    """Return all rejection reasons that apply to a cleaned record as a comma-separated string."""
    return concat_ws(
        ", ",
        *(
            when(condition, reason)
            for reason, condition in rejection_conditions().items()
        )
    )
