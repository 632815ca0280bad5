import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from spendsift.discovery import clusters, keywords, learning, suggestions, variants
from spendsift.sources.small import literal_table
from spendsift.sources.taxonomy import Rule
from tests import brute_force
from tests.builders import (
    gold,
    make_panel_counts,
    random_texts,
    result,
    taxonomy,
    collect_tuples,
)
from tests.compare import assert_same_rows

VOCABULARY = {
    "Mobilité": "gomme jante valve essieu frein".split(),
    "Cuisine": "grain sachet cuisson blanc sucre".split(),
}


def random_panel_counts(fragments, count, longest) -> dict[str, int]:
    rng = random.Random(count)
    texts = (text.strip() for text in random_texts(fragments, count, longest))
    return {text: rng.choice([1, 1, 4, 5, 9]) for text in texts if text}


def test_spelling_variants_match_brute_force(spark, either_size):
    counts = random_panel_counts("aaaabbbb 1𐐨", 900, longest=7)
    counts |= {"pompe" * 400 + suffix: 1 for suffix in ("", "s", "x", "2", "xy")}
    expected = brute_force.group_variants(counts)
    assert max(row["group_panels"] for row in expected) > 20
    assert_same_rows(
        variants.group_spelling_variants(make_panel_counts(spark, counts)), expected
    )


def test_digit_edits_short_panels_and_transpositions_are_not_variants(spark):
    counts = dict.fromkeys(
        ["pneu", "pneus", "vis m4", "vis m5", "vis m", "balai", "balia"], 1
    )
    assert (
        variants.group_spelling_variants(make_panel_counts(spark, counts))
        .filter("group_panels > 1")
        .isEmpty()
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6])
def test_suggestions_match_brute_force(spark, either_size, threshold):
    counts = random_panel_counts(["ab", "ba", "a", " c", "𐐨", "z"], 1500, longest=7)
    rules = [Rule(1, "z$", "Fin"), Rule(2, "bab", "Milieu")]
    expected = brute_force.suggest_rules(counts, rules, threshold)
    assert any(row["similarity"] == threshold for row in expected)
    actual = suggestions.suggest_canonicals(
        make_panel_counts(spark, counts), rules, min_similarity=threshold
    )
    assert_same_rows(actual, expected)


def test_suggestions_match_brute_force_for_long_panels(spark):
    rng, counts = random.Random(1), {}
    for length in range(20, 400, 7):
        text = "".join(rng.choices("abcdefgh", k=length))
        counts[f"{text}z"] = 5
        for prefix_len in range(
            length * 65 // 100, length * 85 // 100, 1 + length // 50
        ):
            counts[
                text[:prefix_len]
                + "".join(rng.choices("abcdefgh", k=length - prefix_len))
            ] = 1
    rules = [Rule(1, "z$", "Fin")]
    expected = brute_force.suggest_rules(counts, rules, 0.6)
    assert len(counts) / 4 < len(expected) < len(counts) * 3 / 4
    assert_same_rows(
        suggestions.suggest_canonicals(make_panel_counts(spark, counts), rules),
        expected,
    )


def test_join_key_yields_few_candidate_pairs(spark):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(4, 9)))
        for _ in range(150)
    ]
    texts = literal_table(
        spark,
        [(n, " ".join(rng.sample(words, 3))) for n in range(2000)],
        "panel_id long, text string",
    )
    panels = texts.withColumn("trigrams", suggestions.trigrams(col("text")))
    join_sides = panels.filter("panel_id < 1000"), panels.filter("panel_id >= 1000")
    assert (
        suggestions.find_candidate_pairs(*join_sides, 0.6).distinct().count()
        < 0.015 * 1000**2
    )


@pytest.mark.parametrize("shortlist_size", [2, 16])
def test_keywords_match_naive_greedy_set_cover(spark, shortlist_size):
    fragments = [f"mot{letter}é " for letter in "abcdefghijklmnopqrstuvwx"] + [
        "vis ",
        "pneus ",
    ]
    counts = random_panel_counts(fragments, 150, longest=4)
    rules = [Rule(1, "pneu", "Pneu")]
    selected = keywords.select_covering_keywords(
        make_panel_counts(spark, counts), rules, shortlist_size=shortlist_size
    )
    assert collect_tuples(selected) == brute_force.keyword_cover(counts, rules)


def test_keyword_selection_stops_when_candidates_are_exhausted(spark):
    selected = keywords.select_covering_keywords(
        make_panel_counts(spark, {"balai balai brosse": 2, "vis": 7}), []
    )
    assert collect_tuples(selected) == [(1, "balai", 2, 1, 7)]


def make_described_lines(panel: str, domain: str, count: int) -> list[tuple[str, str]]:
    rng = random.Random(panel)
    return [
        (panel, " ".join([*rng.sample(VOCABULARY[domain], 2), "avec"]))
        for _ in range(count)
    ]


@pytest.fixture
def described_gold(spark):
    lines = [
        *make_described_lines("enjoliveur", "Mobilité", 6),
        *make_described_lines("cric horizontal", "Mobilité", 40),
    ]
    for n in range(12):
        lines += make_described_lines(
            f"pneu {n}", "Mobilité", 20
        ) + make_described_lines(f"riz {n}", "Cuisine", 20)
    return gold(
        spark,
        [*lines, *[("muet", "12")] * 5, ("rare", "inconnu")],
        taxonomy(spark).rules,
    )


def test_predicts_domains_from_designations(described_gold):
    predictions = learning.predict_from_designations(described_gold)
    rows = predictions.join(
        described_gold.select("row_hash", "panel_clean"), "row_hash"
    ).collect()
    holdout = [
        row for row in rows if row.role == "holdout" and row.panel_clean[:3] != "cri"
    ]
    assert holdout and all(row.predicted_l1 == row.category_l1 for row in holdout)
    assert {row.predicted_l1 for row in rows if row.panel_clean == "enjoliveur"} == {
        "Mobilité"
    }
    assert all(row.predicted_l1 in VOCABULARY and 0 <= row.score <= 1 for row in rows)


def test_holdout_labels_do_not_leak_into_training(described_gold):
    is_holdout = (col("row_hash") < "3") & col("category_l1").isin(*VOCABULARY)
    label = when(is_holdout, "Fuite").otherwise(col("category_l1"))
    baseline = learning.predict_from_designations(described_gold).drop("category_l1")
    relabeled = learning.predict_from_designations(
        described_gold.withColumn("category_l1", label)
    )
    assert collect_tuples(relabeled.drop("category_l1")) == collect_tuples(baseline)


@pytest.mark.parametrize("known", [0, 20])
def test_handles_zero_or_one_training_domain(spark, known):
    gold_df = gold(
        spark,
        [("sel", "fin"), *make_described_lines("pneu", "Mobilité", known)],
        taxonomy(spark).rules,
    )
    predictions = learning.predict_from_designations(gold_df).filter(
        "role = 'unclassified'"
    )
    assert collect_tuples(predictions, "predicted_l1", "score") == [
        ("Mobilité", 1.0) if known else (None, None)
    ]


def test_distillation_uses_latest_reply_per_panel(spark):
    # Synthetic model replies. The last two leave their panels unlabeled.
    replies = [(f"enjoliveur {n}", "Mobilité") for n in range(9)]
    replies += [(f"farine {n}", "Cuisine") for n in range(9)] + [
        ("farine 0", "Inventé"),
        ("x", "Bureau"),
    ]
    rows = [
        (n, panel, json.dumps(result("c", domain)))
        for n, (panel, domain) in enumerate(replies)
    ]
    reply_log = literal_table(
        spark, rows, "reply_id long, panel string, response string"
    )
    reply_log = reply_log.withColumn("replied_at", timestamp_seconds(lit(0)))
    counts = {"enjolivur": 4, "farine 0": 1, "enjoliveurs": 5, "pneu": 1}
    predictions = learning.distill_model(
        make_panel_counts(spark, counts), reply_log, taxonomy(spark)
    )
    assert collect_tuples(
        predictions.filter("role = 'rare'"), "panel", "model_l1", "predicted_l1"
    ) == [
        ("enjolivur", None, "Mobilité"),
        ("farine 0", None, "Cuisine"),
    ]


def test_flags_misclassified_panel(described_gold):
    enriched = described_gold.withColumn("origin", lit("rule"))
    flagged = learning.find_suspect_classifications(enriched, list(VOCABULARY))
    assert collect_tuples(flagged, "panel_clean", "category_l1", "predicted_l1") == [
        ("cric horizontal", "Cuisine", "Mobilité")
    ]


def test_flags_single_row_panels_and_domains_without_evidence(spark, described_gold):
    incorrect_rules = [
        Rule(1, "jante", "J", "Cuisine"),
        Rule(2, "cale", "C", "Inventé"),
    ]
    incorrect_rules += [Rule(3, "feu", "F", "Seul")]
    lines = [
        line
        for panel in ("jante", "cale", "feu")
        for line in make_described_lines(panel, "Mobilité", 1)
    ]
    enriched = described_gold.union(gold(spark, lines, incorrect_rules)).withColumn(
        "origin", lit("rule")
    )
    flagged = learning.find_suspect_classifications(
        enriched, [*VOCABULARY, "Seul"]
    ).filter("row_count = 1")
    assert collect_tuples(flagged, "panel_clean", "predicted_l1", "reason") == [
        ("cale", "Mobilité", "unknown_domain"),
        ("feu", "Mobilité", "no_peers"),
        ("jante", "Mobilité", "other_domain"),
    ]


def test_panel_terms_keep_rare_word_and_dampen_frequent_word(spark):
    rows = [("ruban", "noir")] * 10_000 + [("ruban", "violet")]
    df = literal_table(spark, rows, "panel_clean string, designation_clean string")
    assert sorted(Counter(clusters.build_panel_terms(df).first().terms).values()) == [
        1,
        14,
    ]


def test_clusters_panels_by_designation(described_gold):
    by_panel = {
        row.panel_clean: row
        for row in clusters.cluster_panels(described_gold, 3).collect()
    }
    assert "rare" not in by_panel and "muet" in by_panel
    tyre_clusters, rice_clusters = (
        {by_panel[f"{name} {n}"].cluster_no for n in range(12)}
        for name in ("pneu", "riz")
    )
    assert (
        not tyre_clusters & rice_clusters
        and by_panel["cric horizontal"].cluster_no in tyre_clusters
    )
    cluster_ids = [row.cluster_no for row in by_panel.values()]
    assert set(cluster_ids) == set(range(1, max(cluster_ids) + 1))
    assert all(
        row.cluster_panels == cluster_ids.count(row.cluster_no)
        for row in by_panel.values()
    )
