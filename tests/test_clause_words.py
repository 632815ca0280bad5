"""Tests for the keyword prefilter that skips clause patterns on texts they cannot match."""

import pytest
from pyspark.sql.functions import length

from spendsift.functions import text
from spendsift.functions.regex import required_words
from tests.builders import apply_cleaning, random_texts


@pytest.mark.parametrize(
    ("pattern", "words"),
    [
        ("haut +de +GAMME", ["gamme"]),
        ("(marque|fabricant) +[a-z]+ +ou", ["marque", "fabricant"]),
        ("(facultatif)?frais?(?!interdit)", ["frai"]),
        ("(?:port)+", ["port"]),
        ("garantie|[0-9]+", []),
        (r"garantie \p{L}", []),
        (r"(a)\141bcd", []),
    ],
)
def test_required_words(pattern, words):
    assert required_words(pattern) == words


def test_prefilter_does_not_change_output(spark, monkeypatch):
    clauses = ["risk", "port +inclus", "x+y", "(ou +)?assimil[eé]|kit"]
    # Synthetic text with every letter that the JVM case-folds to an ASCII letter.
    fragments = [
        "rıſ\N{KELVIN SIGN}",
        "RİSK",
        "port",
        "İNCLUS",
        " ",
        "xy",
        "ASSIMILÉ",
        "Kıt",
        "-",
        "k",
    ]
    texts = [None, "portriskinclus", *random_texts(fragments, 2_000)]
    cleaned = apply_cleaning(
        spark, texts, lambda value: text.remove_boilerplate(value, clauses)
    )
    monkeypatch.setattr(text, "required_words", lambda _: [])
    assert cleaned == apply_cleaning(
        spark, texts, lambda value: text.remove_boilerplate(value, clauses)
    )
    assert cleaned[:2] == [None, ""]


def test_skips_pattern_when_required_words_are_missing(spark):
    # Running the first pattern on a text this long overflows the JVM stack.
    clauses = ["(a|bc)+ +garantie", "port"]
    lengths = apply_cleaning(
        spark,
        ["abc" * 100_000 + " port"],
        lambda value: length(text.remove_boilerplate(value, clauses)),
    )
    assert lengths == [300_000]
