from math import log

import numpy as np
import pytest

from spendsift.llm.toxicity import fit_toxicity, log_count_ratios, score_toxicity
from spendsift.sources.small import literal_table
from tests.llm import brute_force
from tests.llm.builders import (
    LABELS_SCHEMA,
    assert_extra_columns_preserved,
    collect_multiset,
    make_documents,
    prose,
    with_clashing_columns,
)

# Nonsense words used as placeholders for insults.
INSULTS = ("zwyxqaj", "vjözzwy")


def make_examples(start_id: int, count: int) -> list[tuple[int, str]]:
    """Return (doc_id, text) rows in which every fifth text contains an insult."""
    return [
        (n, prose(n, 40) + f" {INSULTS[n % 2]}" * (n % 5 == 0))
        for n in range(start_id, start_id + count)
    ]


def fit_model(spark, rows, extra_labels=(), **options):
    labels = [(n, None, int(n % 5 == 0)) for n, _ in rows if n is not None]
    labels = with_clashing_columns(
        literal_table(spark, [*labels, *extra_labels], LABELS_SCHEMA), "text"
    )
    return fit_toxicity(
        with_clashing_columns(make_documents(spark, rows), "toxic"), labels, **options
    )


def score_texts(spark, model, texts) -> list[float]:
    return [
        row.score
        for row in score_toxicity(
            make_documents(spark, enumerate(texts)), model
        ).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, make_examples(0, 400))


def test_classifies_unseen_texts(spark, model):
    scored = score_toxicity(make_documents(spark, make_examples(1000, 200)), model)
    assert all(row.predicted == (row.doc_id % 5 == 0) for row in scored.collect())


def test_detects_spelling_variants_and_insult_at_end_of_long_text(spark, model):
    long_text = prose(1, 100_000)
    texts = ["ZWYXQAJ!!", "zwyxqajs", "VJÖZZWY", f"{long_text}\nzwyxqaj", long_text]
    assert [score >= 0.3 for score in score_texts(spark, model, texts)] == [
        True
    ] * 4 + [False]


def test_score_depends_only_on_text(spark, model):
    rows = [(1, None), (None, ""), (2, "zw"), (3, "yxqaj"), (3, "yxqaj"), (4, " \n")]
    docs = with_clashing_columns(
        make_documents(spark, rows).coalesce(1), "score", "predicted"
    )
    scored = score_toxicity(docs, model)
    assert_extra_columns_preserved(scored)
    batch_scores = [row.score for row in scored.collect()]
    assert batch_scores == [score_texts(spark, model, [text])[0] for _, text in rows]
    assert (
        batch_scores[0] == batch_scores[1] == batch_scores[5]
        and 0 < batch_scores[0] < 0.3
    )


def test_threshold_is_inclusive(spark, model):
    (score,) = score_texts(spark, model, [""])
    scored = score_toxicity(make_documents(spark, [(1, "")]), model, threshold=score)
    assert scored.first().predicted == 1


def test_log_count_ratios_match_naive_bayes(spark):
    # A one-letter word has a single n-gram: the letter padded with spaces.
    rows = [("x z z", 1)] * 30 + [("y z", 0)] * 90
    _, ratios = log_count_ratios(
        literal_table(spark, rows, "text string, label int"), -1
    )
    x = log((30 / 0.25 + 10) / 10)
    y = log(10 / (90 / 0.75 + 10))
    z = 0
    assert sorted(ratios) == pytest.approx([y, z, x])


def test_invalid_labels_and_duplicates_do_not_affect_model(spark, model):
    rows = make_examples(0, 400)
    invalid_labels = [(None, 0, 1), (1, 0, None), (2, 0, 7), (9999, 0, 1), (5, 0, 0)]
    refitted = fit_model(
        spark, [*rows[::-1], *rows[:50], (None, "zwyxqaj")], invalid_labels
    )
    assert np.array_equal(refitted.grams, model.grams) and np.array_equal(
        refitted.weights, model.weights
    )


def test_training_sample_is_capped_and_reweighted(spark, stored_frames):
    # The texts differ only in whitespace, so no n-gram is predictive.
    rows = [(n, "a" + " " * n) for n in range(2000)]
    prior_only_model = fit_model(spark, rows, max_examples_per_class=50)
    assert [df.count() for df in stored_frames if "text" in df.columns] == [100]
    assert score_texts(spark, prior_only_model, ["a"]) == pytest.approx([0.2], abs=0.01)


def test_unmatched_labels_do_not_affect_sampling(spark):
    rows = make_examples(0, 400)
    unmatched_labels = [(n, 0, n % 2) for n in range(1000, 21_000)]
    baseline, with_unmatched = (
        fit_model(spark, rows, extra, max_examples_per_class=60)
        for extra in ([], unmatched_labels)
    )
    assert len(baseline.weights) and np.array_equal(
        baseline.weights, with_unmatched.weights
    )
    assert baseline.bias == with_unmatched.bias


def test_scores_match_brute_force(spark, model):
    texts = [text for _, text in make_examples(1000, 20)] + [
        "",
        " É\tzwyxqaj\xa0😀 ",
        "vjözzwy" * 900,
    ]
    texts += [
        f"{prose(n, 700)} {INSULTS[0]} {prose(n, 70 * n)} {INSULTS[1]}"
        for n in range(6)
    ]
    weights = dict(zip(model.grams.tolist(), model.weights))
    expected = [brute_force.toxicity_score(text, weights, model.bias) for text in texts]
    assert score_texts(spark, model, texts) == pytest.approx(expected)


def test_small_training_set_ranks_toxic_above_clean(spark):
    toxic, clean = score_texts(
        spark, fit_model(spark, make_examples(0, 20)), [INSULTS[0], prose(99, 40)]
    )
    assert toxic > clean


def test_handles_empty_and_single_class_training_sets(spark):
    assert score_texts(spark, fit_model(spark, []), ["a", None]) == pytest.approx(
        [0.1, 0.1], abs=1e-3
    )
    clean_only_model = fit_model(spark, [(1, None), (2, "abc"), (3, "def")])
    assert collect_multiset(
        score_toxicity(make_documents(spark, [(1, "abc")]), clean_only_model),
        "predicted",
    ) == {(0,): 1}
    assert score_toxicity(make_documents(spark, []), clean_only_model).count() == 0
