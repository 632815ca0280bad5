"""Unit normalization: join numbers to their units so `64 GB` and `64gb` yield the same token."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
    zip_with,
)

from spendsift.functions.basic import any_of, let
from spendsift.functions.regex import SPACE_CHARS, WORD_CHAR_CLASS
from spendsift.functions.steps import Step

# Units are joined to the preceding number, and pipe size prefixes to the following number.
UNITS = ("gb", "tb", "mb", "mm", "cm", "kg", "kw", "mpa", "bar", "m", "g", "l", "w")
SIZE_PREFIXES = ("dn", "pn")

# Each pattern runs its word-boundary lookbehind only after its leading characters have matched,
# which rejects most positions at half the cost.
_OPTIONAL_SPACE = f"[{SPACE_CHARS}]*+"
_NUMBER = rf"(\p{{Nd}}(?<!{WORD_CHAR_CLASS}.)\p{{Nd}}*+)"
_QUANTITY = f"{_NUMBER}{_OPTIONAL_SPACE}({'|'.join(UNITS)})(?!{WORD_CHAR_CLASS})"
_SIZE = rf"({'|'.join(SIZE_PREFIXES)})(?<!{WORD_CHAR_CLASS}..){_OPTIONAL_SPACE}(\p{{Nd}}++)(?!{WORD_CHAR_CLASS})"
_TERABYTES = f"{_NUMBER}{_OPTIONAL_SPACE}to(?!{WORD_CHAR_CLASS})"

# Expects base-cleaned (already lowercased) text. Use `standardize_units` for arbitrary text.
JOIN_UNITS_STEPS = (
    Step(lambda text: regexp_replace(text, _QUANTITY, "$1$2")),
    Step(
        lambda text: regexp_replace(text, _SIZE, "$1$2"),
        only_if=lambda text: any_of(
            text.contains(f"{prefix} ") for prefix in SIZE_PREFIXES
        ),
    ),
    Step(
        lambda text: regexp_replace(text, _TERABYTES, "$1tb"),
        only_if=lambda text: text.contains("to") & text.rlike("to(?![a-z])"),
    ),
)


def standardize_units(text: Column) -> Column:
    """Join numbers to their units, ignoring case: `2 To` becomes `2tb` and `PN 16` becomes `pn16`.

    Quantities take precedence over size prefixes, so `DN 50 mm` becomes `DN 50mm`.
    """
    for pattern in (_QUANTITY, _SIZE):
        text = _join_and_lower(text, f"(?iu:{pattern})")
    return regexp_replace(text, f"(?iu){_TERABYTES}", "$1tb")


def _join_and_lower(text: Column, pattern: str) -> Column:
    """Lowercase each match and remove its whitespace, which a regex replacement string can't do."""
    split_pattern = lit(rf"((?s:.*?))({pattern}|\z)")

    def normalize_matches(value: Column) -> Column:
        parts = zip_with(
            regexp_extract_all(value, split_pattern, 1),
            regexp_extract_all(value, split_pattern, 2),
            lambda prefix, match: concat(
                prefix, lower(regexp_replace(match, f"[{SPACE_CHARS}]", ""))
            ),
        )
        return when(value.rlike(pattern), array_join(parts, "")).otherwise(value)

    return let(text, normalize_matches)
