"""Tests for model response parsing. All responses are synthetic, many deliberately malformed."""

import json
import random

from pyspark.sql.functions import col, isnotnull

from spendsift.columns import LEVELS, UNCLASSIFIED
from spendsift.functions.strict_json import with_parsed_json
from spendsift.model.replies import parse_audits, parse_classifications, parse_groups
from spendsift.sources.small import literal_table
from tests.builders import random_texts, result, collect_tuples

VALID_RESPONSE = json.dumps(
    result("Pneu", "Mobilité", confidence=0.9, match_rationale="évident")
)
FAILED_RESULT = ("failed", "", *[UNCLASSIFIED] * 5, 0.0, None)


def make_replies(spark, responses):
    return literal_table(
        spark, enumerate(responses), "batch_no bigint, response string"
    ).repartition(2)


def parse_responses(spark, parser, responses):
    return [
        row[2:]
        for row in parser(make_replies(spark, responses)).orderBy("batch_no").collect()
    ]


def is_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text.strip(), parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def test_json_validation_matches_strict_reference_parser(spark):
    rng = random.Random(1)
    tokens = [
        *"{}[]\",:' \n\t\xa0\\01.e-+/",
        "null",
        "true",
        "NaN",
        "Infinity",
        '"a"',
        "/**/",
        "\x00",
    ]
    texts = random_texts(tokens, 10_000, longest=5)
    for _ in range(10_000):
        pos = rng.randrange(len(VALID_RESPONSE) + 1)
        texts.append(
            VALID_RESPONSE[:pos]
            + rng.choice([*tokens, ""])
            + VALID_RESPONSE[pos + rng.randrange(2) :]
        )
    texts += [
        VALID_RESPONSE + suffix
        for suffix in ("]", "] x", ",1", VALID_RESPONSE, ',"x"]', "\n\nVoilà.")
    ]
    parsed_df = with_parsed_json(make_replies(spark, texts), "value", col("response"))
    validity_by_text = dict(parsed_df.select("response", isnotnull("value")).collect())
    assert validity_by_text == {text: is_strict_json(text) for text in texts}


def test_parses_valid_classifications(spark):
    responses = [
        f"\xa0\n{VALID_RESPONSE} ",
        json.dumps(
            result(None, " Soins ", None, "", " ", "x", match_rationale=3, other=[])
        ),
        VALID_RESPONSE[:-1] + ', "confidence": 85, "l1": "Nature"}',
    ]
    unclassified_levels = [UNCLASSIFIED] * 4
    assert parse_responses(spark, parse_classifications, responses) == [
        ("ok", "Pneu", "Mobilité", *unclassified_levels, 0.9, "évident"),
        ("ok", "", " Soins ", *unclassified_levels[1:], "x", 1.0, None),
        ("ok", "Pneu", "Nature", *unclassified_levels, 85.0, "évident"),
    ]


def test_marks_malformed_classifications_as_failed(spark):
    without_l5 = {key: value for key, value in result("Pneu").items() if key != "l5"}
    responses = [
        None,
        "",
        f"```json\n{VALID_RESPONSE}\n```",
        f"Voici : {VALID_RESPONSE}",
        f"[{VALID_RESPONSE}]",
        VALID_RESPONSE[:-1] + ",}",
    ]
    responses += [
        VALID_RESPONSE.replace('"', "'"),
        json.dumps(VALID_RESPONSE),
        json.dumps(without_l5),
        "null",
    ]
    responses += [
        json.dumps(result("Pneu", confidence=invalid))
        for invalid in (None, True, "0.9", [1])
    ]
    responses += [
        json.dumps(result(7)),
        json.dumps(result("Pneu", {})),
        VALID_RESPONSE.replace("l1", "L1"),
    ]
    assert parse_responses(spark, parse_classifications, responses) == [
        FAILED_RESULT
    ] * len(responses)


def test_parses_valid_and_malformed_audits(spark):
    correction = {
        "canonical": "Riz",
        "l1": "Cuisine",
        "l2": " ",
        "l3": 4,
        "corrected_confidence": 1,
    }
    rejection = {"valid": False, "verdict": "SOFT_WARN", "corrected": correction}
    details = {
        "failed_checks": ["a", 1, None, "b"],
        "confidence_flag": "OK",
        "audit_note": "vu",
    }
    responses = [
        f"  ```json\r\n{json.dumps(rejection | details, indent=1)}\r\n  ``` fin",
        json.dumps(
            {"valid": True, "verdict": "PASS", "corrected": {}, "failed_checks": "a"}
        ),
        json.dumps(
            {"valid": True, "verdict": "", "corrected": {"corrected_confidence": "1"}}
        ),
    ]
    malformed = [None, '{"valid": "true", "verdict": "PASS"}', '{"valid": true}']
    malformed += [f"{json.dumps(rejection)}\n```", f"```{json.dumps(rejection)}```"]
    unclassified_levels = [UNCLASSIFIED] * 5
    assert parse_responses(spark, parse_audits, responses + malformed) == [
        (
            True,
            False,
            "SOFT_WARN",
            ["a", "b"],
            "OK",
            "vu",
            True,
            "Riz",
            ["Cuisine", *unclassified_levels[1:]],
            1.0,
        ),
        (True, True, "PASS", [], None, "", False, None, None, None),
        (True, True, "", [], None, "", True, "", unclassified_levels, None),
        *[(False, False, "HARD_FAIL", [], None, "", False, None, None, None)]
        * len(malformed),
    ]


def test_parse_groups_preserves_array_positions(spark):
    group = {
        "canonical": "Riz",
        "l1": "",
        "l2": 2,
        "panels": ["riz", "", None, 5, "riz"],
    }
    json_array = json.dumps(["texte", group, [group], {"panels": "riz"}])
    groups_df = parse_groups(
        make_replies(
            spark, [json_array, f"```\n{json_array}\n```", json.dumps(group), None]
        )
    )
    assert collect_tuples(
        groups_df, "batch_no", "group_no", "canonical", *LEVELS[:2], "panels"
    ) == [
        (0, 2, "Riz", "", UNCLASSIFIED, ["riz", "riz"]),
        (0, 4, "", UNCLASSIFIED, UNCLASSIFIED, []),
    ]
