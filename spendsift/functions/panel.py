"""Cleaning steps that normalize a purchase label to its product name."""

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from spendsift.functions.basic import isolate_codegen
from spendsift.functions.steps import Step
from spendsift.functions.text import (
    BASE_CLEANING_STEPS,
    NULL_MARKER_STEP,
    remove_boilerplate,
    replace_each,
)
from spendsift.functions.units import JOIN_UNITS_STEPS

# Prefixes that describe the type of purchase, in match order, followed by a determiner.
LEADING_PHRASES = (
    "achats? de?",
    "acquisitions? de?",
    "locations? de?",
    "remplacements? de?",
    "installations? de?",
    "maintenances? de?",
    "entretiens? de?",
    "am[eé]nagements? de?",
    "mise en (?:place|œuvre|oeuvre|service) de?",
    "fourniture et pose de?",
    "prestations? de",
    "r[eé]parations? de",
    "r[eé]novations? de",
    "(?:un|une|de|des|du)",
)

# Suffixes that do not identify the product, in match order.
TRAILING_PHRASES = (
    r"\p{Nd}[\p{Nd} ,]*+(?:kg|g|l|m|cm|mm|kw|w|ml|cl|dl|€|(?:euro|unité|pi[eè]ce|lot)s?)\.?",
    r"etc\.?|…|\.\.\.",
    r"(?:environ|approx|environnement)[\p{Nd} ]*+",
    r"y compris|y/c|compris",
    r"hors taxe|ht|ttc",
    r"\(.*\)",
    r"\[.*\]",
)


def strip_leading(text: Column) -> Column:
    """Remove each leading phrase at most once, in order, from lowercase, whitespace-normalized text.

    A sequence of optional groups does this in one pass: both phrases are removed from
    `achat de location de tentes`, but only the first from `location d achat de tentes`.
    """
    prefix_pattern = "".join(f"(?:{phrase} )?" for phrase in LEADING_PHRASES)
    return regexp_replace(text, f"^{prefix_pattern}", "")


def strip_trailing(text: Column) -> Column:
    """Remove each trailing phrase at most once, in order, from lowercase, whitespace-normalized text."""
    return replace_each(
        text, [(_build_suffix_pattern(phrase), "") for phrase in TRAILING_PHRASES]
    )


def _build_suffix_pattern(*phrases: str) -> str:
    return f" (?:{'|'.join(phrases)})$"


@lru_cache(maxsize=16)
def build_panel_cleaning_steps(*clauses: str) -> tuple[Step, ...]:
    """Build the steps that reduce a label to its core product phrase, or null if there is none.

    Base cleaning runs first, so clause alternatives that require accents or punctuation never match
    here. Each step runs once, and cleaning is not idempotent: a second pass may change the result.
    """
    return (
        *BASE_CLEANING_STEPS,
        Step(lambda text: isolate_codegen(remove_boilerplate(text, clauses))),
        Step(strip_leading),
        Step(
            strip_trailing,
            only_if=lambda text: text.rlike(_build_suffix_pattern(*TRAILING_PHRASES)),
        ),
        *JOIN_UNITS_STEPS,
        NULL_MARKER_STEP,
    )
