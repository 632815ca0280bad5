"""Generic text cleaning functions for string columns."""

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
    try_reflect,
    when,
)

from spendsift.functions.basic import any_of
from spendsift.functions.regex import (
    SPACE_CHARS,
    WHITESPACE,
    WORD_CHARS,
    to_jvm_pattern,
    required_words,
)
from spendsift.functions.steps import Step

# Placeholders that source exports use for missing values.
NULL_MARKERS = ("", "-", "nan", "none", "null", "n/a")
# Symbols that cleaning preserves in addition to word characters and whitespace.
PRESERVED_SYMBOLS = "°/.-"

_SUPERSCRIPTS = "⁰¹²³⁴⁵⁶⁷⁸⁹"
_DIGITS = "0123456789"
# Punctuation that may be left dangling after a clause is removed.
_PUNCTUATION = ",;.:-"
# A regex that fails immediately without scanning the text.
_NO_MATCH = r"\A(?!)"
# Case-insensitive JVM regexes match `ı`, `ſ` and `İ` as ASCII letters; `lower` leaves a
# combining dot after the last one.
_CASE_VARIANTS = {"ı": "i", "ſ": "s", "\N{COMBINING DOT ABOVE}": ""}


def replace_each(
    text: Column, replacements: Iterable[tuple[Column | str, str]]
) -> Column:
    """Apply (regex pattern, replacement) pairs sequentially."""
    for pattern, replacement in replacements:
        text = regexp_replace(text, pattern, replacement)
    return text


def fold_accents(text: Column) -> Column:
    """Normalize to NFD and remove non-spacing marks; `œ`, `ß` and `ø` are unchanged."""
    return _strip_combining_marks(_normalize_nfd(text))


def _normalize_nfd(text: Column) -> Column:
    """Apply Unicode canonical decomposition (NFD).

    Spark has no normalization function, so this calls its bundled ICU library; `try_reflect`
    returns null for null input. Catalyst treats reflection calls as non-deterministic, so project
    the result into a column before using it as a join or grouping key.
    """
    return try_reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )


def _strip_combining_marks(nfd_text: Column) -> Column:
    return regexp_replace(nfd_text, r"\p{Mn}", "")


def strip_punctuation(text: Column) -> Column:
    """Convert superscript digits to ASCII and replace punctuation with spaces.

    Only word characters, whitespace and `PRESERVED_SYMBOLS` are kept.
    """
    translated = translate(text, _SUPERSCRIPTS, _DIGITS)
    return regexp_replace(
        translated, f"[^{WORD_CHARS}{SPACE_CHARS}{PRESERVED_SYMBOLS}]", " "
    )


def squeeze_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, f"[{SPACE_CHARS}]+", " "))


def trim_whitespace(text: Column) -> Column:
    """Trim all leading and trailing whitespace; Spark's `trim` only removes spaces."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return ~coalesce(text.rlike(f"[^{SPACE_CHARS}]"), lit(False))


def is_null_marker(text: Column) -> Column:
    """Return true if the trimmed, lowercased text is one of `NULL_MARKERS`."""
    return text.rlike(
        rf"^[{SPACE_CHARS}]*+(?i:{'|'.join(NULL_MARKERS)})[{SPACE_CHARS}]*+\z"
    )


def clean_unicode_text(text: Column) -> Column:
    """Apply `lower`, `fold_accents`, `strip_punctuation` and `squeeze_whitespace` in order."""
    return clean_nfd(_normalize_nfd(lower(text)))


def clean_nfd(nfd_text: Column) -> Column:
    """Clean text that is already lowercased and NFD-normalized, as `clean_unicode_text` does."""
    return squeeze_whitespace(strip_punctuation(_strip_combining_marks(nfd_text)))


# Unicode blocks from Latin to Arabic, punctuation and symbols, and Latin ligatures. Except for
# capital sigma, cleaning maps each of these to at most one character, regardless of context.
_COMMON_CHAR_RANGES = ((0x0001, 0x06FF), (0x2000, 0x27BF), (0xFB00, 0xFB06))


def _has_uncommon_characters(text: Column) -> Column:
    ranges = "|".join(
        rf"[\x{{{first:x}}}-\x{{{last:x}}}]++" for first, last in _COMMON_CHAR_RANGES
    )
    return text.contains("Σ") | ~text.rlike(rf"^(?:{ranges})*+\z")


def _clean_common_characters(text: Column) -> Column:
    """Lowercase, fold accents and strip punctuation with a single lookup per character."""
    characters = (
        chr(code)
        for first, last in _COMMON_CHAR_RANGES
        for code in range(first, last + 1)
    )
    char_map = {old: new for old in characters if (new := _clean_character(old)) != old}
    # Sort deletions last: `translate` drops characters beyond the end of the replacement string.
    source_chars = sorted(char_map, key=lambda old: not char_map[old])
    return translate(
        text, "".join(source_chars), "".join(map(char_map.get, source_chars))
    )


def _clean_character(character: str) -> str:
    if character in _SUPERSCRIPTS:
        return str(_SUPERSCRIPTS.index(character))
    base = unicodedata.normalize("NFD", character.lower())[0]
    category = unicodedata.category(base)
    if category == "Mn":
        return ""
    return base if category[0] in "LN" or base in f"_{PRESERVED_SYMBOLS}" else " "


# Equivalent to `clean_unicode_text`. Nearly all text takes the lookup table fast path, which gives
# the same result in half the time.
BASE_CLEANING_STEPS = (
    Step(clean_unicode_text, only_if=_has_uncommon_characters),
    Step(_clean_common_characters),
    Step(trim),
    Step(
        lambda text: regexp_replace(text, "  +", " "),
        only_if=lambda text: text.contains("  "),
    ),
)

# Expects text that is already lowercased and trimmed.
NULL_MARKER_STEP = Step(
    lambda _: lit(None), only_if=lambda text: text.isin(*NULL_MARKERS)
)


def remove_boilerplate(text: Column, clauses: Iterable[str]) -> Column:
    """Replace each clause pattern with a space, then clean up leftover punctuation.

    Patterns are case-insensitive and applied in order. Each only runs on text that contains one of
    its `required_words`, a much cheaper check than the regex. Replacing a match with a space cannot
    create new words, so all of these checks run against the original text.
    """
    lowered = lower(text)
    for variant, letter in _CASE_VARIANTS.items():
        lowered = replace(lowered, lit(variant), lit(letter))
    patterns, prefilters = [], [lit(False)]
    for clause in clauses:
        words = required_words(clause)
        prefilters.append(any_of(map(lowered.contains, words)) if words else lit(True))
        pattern = to_jvm_pattern(clause, ignore_case=True)
        patterns.append(when(prefilters[-1], pattern).otherwise(_NO_MATCH))
    if patterns:
        # Null out text that fails every prefilter, since nulls skip regex evaluation.
        candidate = when(greatest(*prefilters), text)
        text = coalesce(
            replace_each(candidate, ((pattern, " ") for pattern in patterns)), text
        )
    cleanup_rules = [(f"[*{SPACE_CHARS}]+", " "), (f" ([{_PUNCTUATION}]) ?", "$1 ")]
    return btrim(replace_each(text, cleanup_rules), lit(" " + _PUNCTUATION))


def count_tokens(cleaned: Column) -> Column:
    """Count the words in cleaned, non-empty text. Return 0 for null."""
    n_spaces = octet_length(cleaned) - octet_length(replace(cleaned, lit(" ")))
    return coalesce(n_spaces + 1, lit(0)).cast("long")


def extract_alpha_words(cleaned: Column) -> Column:
    """Extract sequences of three or more letters, keeping content words but not numbers or codes."""
    return regexp_extract_all(cleaned, lit(r"\p{L}{3,}"), 0)


def char_ngrams(text: Column, size: int) -> Column:
    """Return all character n-grams of `size` code points, in order and including duplicates."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1)
