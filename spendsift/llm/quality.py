"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

Two base rules are fixed. The other cutoffs are calibrated from labels separately for each stratum,
so that few good documents are rejected in any stratum; see `risk_control`.
"""

import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    get,
    lit,
    size,
    struct,
    to_json,
    try_divide,
    xxhash64,
    zip_with,
)

from spendsift.llm.batches import to_valid_utf8, with_computed_columns
from spendsift.llm.risk_control import CONFIDENCE, MAX_FALSE_REJECTION, calibrate_levels
from spendsift.operators.joins import lookup_join
from spendsift.sources.scratch import store

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_word_lines",
    "n_capital_words",
)
# Each rule rejects a document whose ratio of two signals exceeds the cutoff. Entries are
# (numerator, denominator, candidate cutoffs), with the most lenient cutoff first.
RULES = {
    "symbols": ("n_symbols", "n_words", (2.0, 1.0, 0.4, 0.3, 0.2, 0.1, 0.05)),
    "capitals": ("n_capital_words", "n_words", (0.9, 0.7, 0.5, 0.3, 0.2)),
    "duplicate_lines": ("n_dup_lines", "n_word_lines", (0.8, 0.6, 0.4, 0.3, 0.2)),
    "repeated_words": ("n_repeat_words", "n_words", (0.4, 0.3, 0.2, 0.1)),
    "long_words": ("word_chars", "n_words", (20.0, 15.0, 12.0, 10.0, 8.0)),
    "short_words": ("n_words", "word_chars", (0.5, 0.4, 0.33, 0.28)),
}
_SYMBOLS = b"#*$%&|<>"
_WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def with_signals(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add the `SIGNALS` columns, computed over each full text, and the `base_failed` flag.

    Words are split on ASCII whitespace and lines on `\\n`. `word_chars` counts code points in
    words, `n_symbols` the characters `#*$%&|<>`, and `n_capital_words` uppercase words.
    `n_word_lines` counts non-blank lines, of which `n_dup_lines` duplicate an earlier line.
    `n_repeat_words` counts words covered by a trigram that occurs more than once. A text fails the
    base rules if it has fewer than 50 words (including null and empty texts) or if more than half
    of its words are repeated.
    """
    schema = ", ".join(f"{signal} long" for signal in SIGNALS)
    signals = with_computed_columns(
        docs, to_valid_utf8(text_column), _compute_batch_signals, schema
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return signals.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return the id, the `with_signals` columns and the quality verdict for each input row.

    `labels` marks a random sample of the documents as good (1) or bad (0). `failed_rules` lists the
    rules whose calibrated cutoff a document exceeds; a ratio equal to the cutoff passes. A document
    is `kept` if it passes both the calibrated and the base rules. With the given `confidence`,
    simultaneously across all strata, the calibrated rules reject at most a fraction
    `false_rejection_bound` of the distinct good texts that pass the base rules. That bound never
    exceeds `max_false_rejection`. A stratum with too few labels for this guarantee uses only the
    base rules and reports a bound of 0.

    Null is treated as its own stratum. Calibration excludes documents with a null id and labels
    other than 0 or 1, including null. Duplicate texts count once, and as good if any of their
    labels is good. Duplicate rows get the same verdict, other columns are ignored, and either table
    may be empty.
    """
    stratum = to_json(array(*(col(name).cast("string") for name in strata)))
    texts = docs.select(
        col(id_column).alias("id"),
        col(text_column).alias("text"),
        stratum.alias("stratum"),
    )
    signals = store(with_signals(texts).withColumn("text", xxhash64("text"))).frame

    label = col(label_column).cast("int")
    labels_by_id = labels.filter(label.isin(0, 1)).groupBy(col(id_column).alias("id"))
    examples = (
        signals.filter(~col("base_failed"))
        .join(labels_by_id.agg(bool_or(label == 1).alias("is_good")), "id")
        .groupBy(
            "stratum", col("text").alias("example"), _rejection_levels().alias("levels")
        )
        .agg(bool_or("is_good").alias("is_good"))
    )
    level_counts = [len(cutoffs) for _, _, cutoffs in RULES.values()]
    calibration = calibrate_levels(
        examples, level_counts, max_false_rejection, confidence
    )

    failure_flags = zip_with(
        _rejection_levels(), "chosen", lambda min_level, level: level >= min_level
    )
    failed_rules = F.filter(lit(list(RULES)), lambda _, i: col("fails")[i])
    evaluated = lookup_join(
        signals, calibration, ["stratum"], salt_by=["id", "text"]
    ).withColumn("fails", failure_flags)
    return evaluated.select(
        col("id").alias(id_column),
        *SIGNALS,
        "base_failed",
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
        _cutoffs_by_rule(col("chosen")).alias("cutoffs"),
        coalesce("bound", lit(0.0)).alias("false_rejection_bound"),
    )


def _rejection_levels() -> Column:
    """Return, per rule, the 1-based index of the first cutoff that rejects the document.

    If no cutoff rejects it, the index is one past the last cutoff.
    """

    def rejection_level(
        numerator: str, denominator: str, cutoffs: Sequence[float]
    ) -> Column:
        ratio = coalesce(try_divide(numerator, denominator), lit(0.0))
        return sum(((ratio <= cutoff).cast("int") for cutoff in cutoffs), lit(1))

    return array(*(rejection_level(*rule) for rule in RULES.values()))


def _cutoffs_by_rule(levels: Column) -> Column:
    """Return a struct of the active cutoffs by rule name, with null for disabled rules."""
    return struct(
        *(
            get(lit(list(cutoffs)), levels[i] - 1).alias(name)
            for i, (name, (_, _, cutoffs)) in enumerate(RULES.items())
        )
    )


def _compute_batch_signals(texts: pa.Array) -> list[tuple[int, ...]]:
    return list(zip(*map(_compute_signals, texts.to_pylist())))


def _compute_signals(text: str) -> tuple[int, ...]:
    encoded = text.encode()
    words = _WORD_PATTERN.findall(text)
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated = {trigram for trigram, count in Counter(trigrams).items() if count > 1}
    repeat_starts = (
        [start for start, trigram in enumerate(trigrams) if trigram in repeated]
        if repeated
        else []
    )
    return (
        len(words),
        sum(map(len, words)),
        len(encoded) - len(encoded.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
        len(lines),
        sum(map(str.isupper, words)),
    )
