"""From gold to audited model results: choose panels, consult the cache, ask, and ask for an audit.

A model call costs as much as millions of row operations, so everything works on distinct panels.
Raw replies are stored by `keep` before they are parsed, so no later action repeats a call.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from spendsift.columns import LEVELS
from spendsift.defaults import AUDIT_THRESHOLD, MIN_PANEL_ROWS
from spendsift.model.clients import Model
from spendsift.model.prompts import audit_prompt, classification_prompt
from spendsift.model.replies import (
    level_or_unclassified,
    parse_audits,
    parse_classifications,
)
from spendsift.operators.gold import summarize_panels
from spendsift.operators.rules import filter_unmatched
from spendsift.sources.scratch import Stored, store
from spendsift.sources.taxonomy import Rule, Taxonomy

PersistFn = Callable[[DataFrame], Stored]

_REQUEST_COLUMNS = ["panel_clean", "designation_clean"]
_RESULT_COLUMNS = ["canonical", *LEVELS, "confidence", "match_rationale"]


def select_model_candidates(
    gold: DataFrame, rules: Sequence[Rule], *, min_rows: int = MIN_PANEL_ROWS
) -> DataFrame:
    """The frequent panels that no rule matches, each with its first designation in gold order."""
    panels = summarize_panels(gold).select(
        "panel_clean", "row_count", "designation_clean"
    )
    return filter_unmatched(panels.filter(col("row_count") >= min_rows), rules)


def cache_lookup(
    candidates: DataFrame,
    latest_entries: DataFrame,
    model_name: str,
    taxonomy_name: str,
) -> DataFrame:
    """Mark each candidate with `is_hit`, and give the hits their cached result.

    Only an entry of this model and taxonomy serves, and only if it did not fail.
    """
    entries = latest_entries.filter(
        (col("model_name") == model_name) & (col("taxonomy_name") == taxonomy_name)
    ).withColumnsRenamed({"panel": "panel_clean", "designation": "designation_clean"})
    is_hit = col("status").eqNullSafe("ok")
    result = {
        "canonical": coalesce("canonical", lit("")),
        **{level: level_or_unclassified(col(level)) for level in LEVELS},
        "confidence": col("confidence"),
    }
    return candidates.join(entries, _REQUEST_COLUMNS, "left").select(
        *_REQUEST_COLUMNS,
        is_hit.alias("is_hit"),
        "entry_id",
        "cached_at",
        *(when(is_hit, value).alias(name) for name, value in result.items()),
    )


def classify_panels(
    requests: DataFrame,
    taxonomy: Taxonomy,
    classifier: Model,
    *,
    keep: PersistFn = store,
) -> DataFrame:
    """Ask the classifier once per request. A timeout or a malformed reply gives a `failed` row."""
    replies = classifier.answer(
        requests.select(_REQUEST_COLUMNS), classification_prompt(taxonomy.outline)
    )
    results = parse_classifications(keep(replies).frame)
    return results.select(
        *_REQUEST_COLUMNS,
        col("answer_id").alias("reply_id"),
        "status",
        *_RESULT_COLUMNS,
    )


def audit_results(
    results: DataFrame,
    taxonomy: Taxonomy,
    auditor: Model,
    *,
    threshold: float = AUDIT_THRESHOLD,
    keep: PersistFn = store,
) -> DataFrame:
    """Have the confident results audited, adding `audited`, `verdict` and `corrected`.

    Confident results are the ones that people trust, so a wrong one does the most harm. A result
    that the auditor rejects and corrects is replaced whole; any other stays.
    """
    is_due = (col("status") == "ok") & (col("confidence") >= threshold)
    replies = auditor.answer(results.filter(is_due), audit_prompt(taxonomy.outline))
    audits = parse_audits(keep(replies).frame.select(*_REQUEST_COLUMNS, "response"))

    corrected = (~col("is_valid") & col("has_correction")).eqNullSafe(True)
    correction = [
        col("corrected_canonical"),
        *(col("corrected_levels")[index] for index in range(len(LEVELS))),
        col("corrected_confidence"),
        col("audit_note"),
    ]
    return results.join(audits, _REQUEST_COLUMNS, "left").select(
        *_REQUEST_COLUMNS,
        "reply_id",
        "status",
        is_due.alias("audited"),
        "verdict",
        corrected.alias("corrected"),
        *(
            when(corrected, replacement).otherwise(col(name)).alias(name)
            for name, replacement in zip(_RESULT_COLUMNS, correction, strict=True)
        ),
    )
