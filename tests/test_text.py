import re
import sys
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lower

from spendsift.functions import panel, regex, text, units
from spendsift.operators.records import DESIGNATION_CLEANING
from tests import brute_force
from tests.builders import BOILERPLATE_CLAUSES, apply_cleaning, random_texts

EDGE_CASE_CHARACTERS = [
    *"aZé5 \t\n\xa0\u202f\x1c\x85\u200b_°/.-*,;:'(²⁴₂½٢İßẞœﬁΣσK한ொ📦𐐀𝟓\x00",
    "e\u0301",
    "وَرَق",
]
QUANTITIES = [
    "5",
    "12",
    "٢",
    " ",
    " ",
    "\xa0",
    "m",
    "M",
    "mm",
    "MPa",
    "bar",
    "kg",
    "to",
    "To",
]
QUANTITIES += ["dn", "PN", "x", "_", ".", "é", "𐐀", "²", "\u212aw"]
LABEL_WORDS = [
    f"{word} "
    for word in (
        "Achat achats d' de des du un la location Réparation mise en œuvre pneu 30 2,5 kg lots"
        " etc. environ y compris TTC hors taxe - . (x) ou analogue haut gamme n/a dn to"
    ).split()
]


def assert_outputs(spark, expression, expected: dict):
    assert (
        dict(zip(expected, apply_cleaning(spark, list(expected), expression)))
        == expected
    )


def assert_matches_reference(spark, expression, reference_fn, texts):
    assert_outputs(spark, expression, {value: reference_fn(value) for value in texts})


def test_designation_cleaning(spark):
    examples = {
        "Clé USB, 64 GB": "cle usb 64gb",
        "Disque 2 To": "disque 2tb",
        "Tube DN 50 PN 16": "tube dn50 pn16",
        "DN 50 mm": "dn 50mm",
        "Dalle 10 m²": "dalle 10 m2",
        "Bidon 1,5 L": "bidon 1 5l",
        "Cœur n°3": "cœur n°3",
        "ورق A4": "ورق a4",
        ".": ".",
        "---": "---",
        "NA": "na",
        **dict.fromkeys(["N/A", " - ", "???", "", "NULL", None]),
    }
    assert_outputs(spark, DESIGNATION_CLEANING, examples)


def test_panel_cleaning(spark):
    examples = {
        "Achat d'une POMPE": "pompe",
        "Achat des pneus": "achat des pneus",
        "Achat de location de tentes": "tentes",
        "Location d'achat de tentes": "achat de tentes",
        "De la chaux": "la chaux",
        "Chaux 30 kg": "chaux",
        "Chaux 30 kg TTC": "chaux 30kg",
        "Pneu (urgent)": "pneu urgent",
        "Seau ou analogue": "seau",
        "Seau ou assimilé": "seau ou assimile",
        "Livraison et montage des stores": "s stores",
        "Table - bois": "table- bois",
        **dict.fromkeys(["Haut de gamme", "-", "", None]),
    }
    assert_outputs(
        spark, panel.build_panel_cleaning_steps(*BOILERPLATE_CLAUSES), examples
    )


def test_standardize_units_preserves_surrounding_raw_text(spark):
    examples = {
        "Disque 2 To": "Disque 2tb",
        "PN\xa016 Bleu": "pn16 Bleu",
        "DN 50 MM": "DN 50mm",
        "10 m² à 4 bars": "10 m² à 4 bars",
        "𐐀5 kg": "𐐀5 kg",
        None: None,
    }
    assert_outputs(spark, units.standardize_units, examples)


def test_remove_boilerplate_is_case_insensitive_for_accented_letters(spark):
    examples = {
        "Table - bois OU ASSIMILÉ.": "Table- bois",
        "* Vis * ; , écrou": "Vis; , écrou",
        None: None,
    }
    assert_outputs(
        spark,
        lambda value: text.remove_boilerplate(value, BOILERPLATE_CLAUSES),
        examples,
    )


def test_strip_trailing_removes_raw_text_suffixes(spark):
    examples = {
        "sel 3 unités": "sel",
        "sel 2 €": "sel",
        "sel (a) b (c)": "sel",
        "sel [x] …": "sel",
    }
    assert_outputs(spark, panel.strip_trailing, examples)


def test_token_counts(spark):
    assert_outputs(spark, text.count_tokens, {None: 0, "a": 1, "é - ورق": 3})


def test_char_ngrams_split_on_code_points(spark):
    assert_outputs(
        spark,
        lambda value: text.char_ngrams(value, 2),
        {"a📦\nb": ["a📦", "📦\n", "\nb"], "a": []},
    )


def base_stages(value):
    folded = text.fold_accents(lower(value))
    stripped = text.strip_punctuation(folded)
    return array(lower(value), folded, stripped, text.squeeze_whitespace(stripped))


def assert_base_cleaning_matches(spark, texts):
    """Check each of the four stages, and the optimized steps replacing them, against the reference."""
    assert_matches_reference(
        spark,
        base_stages,
        lambda value: list(brute_force.base_cleaning_stages(value)),
        texts,
    )
    assert_matches_reference(
        spark,
        text.BASE_CLEANING_STEPS,
        lambda value: brute_force.base_cleaning_stages(value)[-1],
        texts,
    )


def test_base_cleaning_of_edge_case_characters(spark):
    assert_base_cleaning_matches(spark, random_texts(EDGE_CASE_CHARACTERS, 3000))


# Python, ICU and the JVM support different Unicode versions, but agree on the older characters.
STABLE_UNICODE_CHARACTERS = [
    character
    for character in map(chr, range(sys.maxunicode + 1))
    if unicodedata.ucd_3_2_0.category(character) == unicodedata.category(character)
    and unicodedata.category(character) not in ("Cn", "Cs", "Co")
]


def test_base_cleaning_of_all_stable_unicode_characters(spark):
    texts = [" x".join(STABLE_UNICODE_CHARACTERS[offset::500]) for offset in range(500)]
    texts += [f"x{character}x {character}" for character in STABLE_UNICODE_CHARACTERS]
    assert_base_cleaning_matches(spark, texts)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.sampled_from(STABLE_UNICODE_CHARACTERS[:3000])),
        min_size=30,
        max_size=60,
    )
)
def test_designation_cleaning_matches_reference_on_arbitrary_text(spark, texts):
    assert_matches_reference(
        spark, DESIGNATION_CLEANING, brute_force.clean_designation, texts
    )


def test_unit_standardization_matches_reference_on_random_quantities(spark):
    texts = random_texts(QUANTITIES, 20_000)
    assert_matches_reference(
        spark, units.standardize_units, brute_force.normalize_units, texts
    )
    assert_matches_reference(
        spark, DESIGNATION_CLEANING, brute_force.clean_designation, texts
    )


def test_panel_cleaning_matches_reference_on_random_labels(spark):
    assert_matches_reference(
        spark,
        panel.build_panel_cleaning_steps(*BOILERPLATE_CLAUSES),
        lambda value: brute_force.clean_panel(value, BOILERPLATE_CLAUSES),
        random_texts(LABEL_WORDS, 20_000, longest=6)
        + random_texts(EDGE_CASE_CHARACTERS + QUANTITIES, 3000),
    )


def test_remove_boilerplate_matches_reference_on_random_text(spark):
    assert_matches_reference(
        spark,
        lambda value: text.remove_boilerplate(value, BOILERPLATE_CLAUSES),
        lambda value: brute_force.remove_boilerplate(value, BOILERPLATE_CLAUSES),
        random_texts(
            [
                *EDGE_CASE_CHARACTERS,
                "OU ASSIMILÉ",
                "haut de ",
                "gamme",
                "ou",
                " analogue",
            ],
            5000,
        ),
    )


def test_long_texts_are_cleaned_without_truncation(spark):
    texts = [
        "Vis Ø 5 MM, " * 50_000 + "fin",
        "a" + " " * 300_000 + "b",
        "7" * 300_000 + " x",
    ]
    assert_matches_reference(
        spark, DESIGNATION_CLEANING, brute_force.clean_designation, texts
    )
    assert_matches_reference(
        spark, units.standardize_units, brute_force.normalize_units, texts
    )
    assert_matches_reference(
        spark, panel.build_panel_cleaning_steps(), brute_force.clean_panel, texts
    )


PYTHON_PATTERNS = [
    r"(?P<first_letter>\w)(?P=first_letter)",
    r"a\Z",
    r"^a{,2}b",
    r"a{2}",
    r"a{b",
    r"[[a]b",
    r"[]&a]b",
    r"^\w+$",
    r"a.b",
    r"\bé",
    r"(?i)É\ \-",
]


@pytest.mark.filterwarnings("ignore:Possible nested set")
def test_to_jvm_pattern_preserves_python_regex_semantics(spark):
    assert_matches_reference(
        spark,
        lambda value: array(
            *(value.rlike(regex.to_jvm_pattern(p)) for p in PYTHON_PATTERNS)
        ),
        lambda value: [bool(re.search(pattern, value)) for pattern in PYTHON_PATTERNS],
        random_texts("aab{[]&é -\n\rو", 3000, longest=4),
    )


@pytest.mark.parametrize(
    ("pattern", "phrases"),
    [
        (r"four v2\.1|œufs 1/2|a\|b", ["four v2.1", "œufs 1/2", "a|b"]),
        (r"a\ b\\", ["a b\\"]),
        *(
            (pattern, [])
            for pattern in ("", "a|", "a.b", "^a", r"a\d", "(a|b)", "a{2}", "a\\")
        ),
    ],
)
def test_extract_literal_phrases(pattern, phrases):
    assert regex.extract_literal_phrases(pattern) == phrases


def test_escaped_text_round_trips_as_single_literal_phrase(spark):
    texts = [value for value in random_texts("a\\.^$|?*+()[]{}- \n#&é", 500) if value]
    patterns = apply_cleaning(spark, texts, regex.escape)
    assert [regex.extract_literal_phrases(pattern) for pattern in patterns] == [
        [value] for value in texts
    ]
