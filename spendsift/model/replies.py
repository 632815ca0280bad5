"""Parse a model's raw `response` into typed columns. Malformed responses never raise an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    cardinality,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    when,
)

from spendsift.columns import LEVELS, UNCLASSIFIED
from spendsift.functions.basic import evaluate_once
from spendsift.functions.regex import SPACE_CHARS
from spendsift.functions.strict_json import (
    as_boolean,
    as_list,
    as_number,
    as_object,
    as_string,
    is_string_or_null,
    get_field,
    as_string_list,
    with_parsed_json,
)
from spendsift.functions.text import is_blank, trim_whitespace

_CODE_FENCE = "```"


def level_or_unclassified(level: Column) -> Column:
    """Default a blank level to `UNCLASSIFIED`, since models leave unassigned levels blank."""
    return when(is_blank(level), UNCLASSIFIED).otherwise(level)


def _reply_field(key: str) -> Column:
    return get_field(col("reply"), key)


def _nullify_unusable_reply(parsed: DataFrame, is_usable: Column) -> DataFrame:
    return parsed.withColumn("reply", evaluate_once(when(is_usable, col("reply"))))


def parse_classifications(replies: DataFrame) -> DataFrame:
    """Add `status`, `canonical`, the five levels, `confidence` and `match_rationale`.

    A reply is `ok` if it is a single strict JSON object in which `canonical` and every level are
    present as strings or nulls, and `confidence` is numeric or absent (defaulting to 1). Any other
    reply is `failed`, with an empty `canonical`, unclassified levels and confidence 0.
    """
    is_usable = (
        _reply_field("confidence").isNull()
        | as_number(_reply_field("confidence")).isNotNull()
    )
    for key in ("canonical", *LEVELS):
        is_usable &= is_string_or_null(_reply_field(key))
    parsed = _nullify_unusable_reply(
        with_parsed_json(replies, "reply", col("response")), is_usable
    )

    is_ok = isnotnull("reply")
    return parsed.withColumns(
        {
            "status": when(is_ok, "ok").otherwise("failed"),
            "canonical": as_string(_reply_field("canonical"), ""),
            **{
                level: level_or_unclassified(as_string(_reply_field(level)))
                for level in LEVELS
            },
            "confidence": coalesce(
                as_number(_reply_field("confidence")), is_ok.cast("double")
            ),
            "match_rationale": as_string(_reply_field("match_rationale")),
        }
    ).drop("reply")


def parse_audits(replies: DataFrame) -> DataFrame:
    """Add the auditor's verdict and any correction.

    Unlike classifications, audit replies may be wrapped in a Markdown code fence. A reply is
    `parsed` if it is a single strict JSON object with a boolean `valid` and a string `verdict`.
    Any other reply is a hard fail with no correction, which leaves the classification unchanged.
    """
    text = trim_whitespace(col("response"))
    unfenced = regexp_replace(text, f"(?m)^[{SPACE_CHARS}]*{_CODE_FENCE}.*", "")
    parsed = with_parsed_json(
        replies, "reply", when(text.startswith(_CODE_FENCE), unfenced).otherwise(text)
    )
    is_valid = as_boolean(_reply_field("valid"))
    verdict = as_string(_reply_field("verdict"))
    parsed = _nullify_unusable_reply(parsed, is_valid.isNotNull() & verdict.isNotNull())

    correction = _reply_field("corrected")
    has_correction = coalesce(cardinality(as_object(correction)) > 0, lit(False))
    levels = [
        level_or_unclassified(as_string(get_field(correction, level)))
        for level in LEVELS
    ]
    correction_columns = {
        "corrected_canonical": as_string(get_field(correction, "canonical"), ""),
        "corrected_levels": array(*levels),
        "corrected_confidence": as_number(
            get_field(correction, "corrected_confidence")
        ),
    }
    return (
        parsed.withColumns(
            {
                "parsed": isnotnull("reply"),
                "is_valid": coalesce(is_valid, lit(False)),
                "verdict": coalesce(verdict, lit("HARD_FAIL")),
                "failed_checks": as_string_list(_reply_field("failed_checks")),
                "confidence_flag": as_string(_reply_field("confidence_flag")),
                "audit_note": as_string(_reply_field("audit_note"), ""),
                "has_correction": has_correction,
            }
        )
        .withColumns(
            {
                name: when(col("has_correction"), value)
                for name, value in correction_columns.items()
            }
        )
        .drop("reply")
    )


def parse_groups(replies: DataFrame) -> DataFrame:
    """Explode each induction reply that is a single strict JSON array into one row per object.

    `group_no` is the object's 1-based position in the array. Groups are not cleaned, merged or
    validated here.
    """
    group = col("group")
    return (
        with_parsed_json(replies, "reply", col("response"))
        .select("batch_no", posexplode(as_list(col("reply"))).alias("index", "group"))
        .filter(as_object(group).isNotNull())
        .select(
            "batch_no",
            (col("index") + 1).alias("group_no"),
            as_string(get_field(group, "canonical"), "").alias("canonical"),
            *(
                as_string(get_field(group, level), UNCLASSIFIED).alias(level)
                for level in LEVELS
            ),
            array_remove(as_string_list(get_field(group, "panels")), "").alias(
                "panels"
            ),
        )
    )
