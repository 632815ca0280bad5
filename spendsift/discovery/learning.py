"""Train top-level category classifiers on data already labelled by the rules or the language model.

The classifier is naive Bayes over hashed terms. Training is a single aggregation and prediction is
a projection. Model size depends on the number of domains, not on the data volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    sha2,
    substring,
    when,
    xxhash64,
)

from spendsift.columns import UNCLASSIFIED
from spendsift.defaults import MIN_PANEL_ROWS
from spendsift.functions.text import char_ngrams, extract_alpha_words
from spendsift.model.replies import parse_classifications
from spendsift.operators.gold import aggregate_counts
from spendsift.operators.ranking import last_per_key
from spendsift.operators.rules import filter_unmatched
from spendsift.sources.scratch import store
from spendsift.sources.small import collect_at_most
from spendsift.sources.taxonomy import Taxonomy

_NUM_FEATURES = 1 << 16
_MAX_DOMAINS = 1_000


@dataclass(frozen=True)
class DomainClassifier:
    """Predicts a domain from `terms`, a column expression that evaluates to an array of strings."""

    terms: Column
    domains: Sequence[str]
    model: NaiveBayesModel | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        terms: Column,
        label_col: str,
        *,
        smoothing: float = 0.05,
    ) -> "DomainClassifier":
        labels = collect_at_most(
            train_df.select(label_col).distinct(), _MAX_DOMAINS, "domains"
        )
        domains = sorted(row[label_col] for row in labels)
        if not domains:
            return cls(terms, domains, None)
        indexed_df = train_df.withColumn(
            "label", array_position(lit(domains), col(label_col)) - 1
        )
        return cls(
            terms,
            domains,
            NaiveBayes(smoothing=smoothing).fit(_hash_features(indexed_df, terms)),
        )

    def probabilities(self, df: DataFrame) -> DataFrame:
        """Add `probabilities`, an array aligned with `domains`; null if there was no training data."""
        if self.model is None:
            return df.withColumn("probabilities", lit(None).cast("array<double>"))
        scored_df = self.model.transform(_hash_features(df, self.terms))
        return scored_df.select(
            *df.columns, vector_to_array("probability").alias("probabilities")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely domain as `predicted_l1` and its probability as `score`."""
        return _with_top_prediction(self.probabilities(df), self.domains).drop(
            "probabilities"
        )


def _hash_features(df: DataFrame, terms: Column) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(df.withColumn("terms", terms))


def _with_top_prediction(df: DataFrame, domains: Sequence[str]) -> DataFrame:
    score = array_max("probabilities")
    index = array_position("probabilities", score).cast("int") - 1
    domain_names = lit(list(domains)).cast("array<string>")
    return df.withColumns({"predicted_l1": get(domain_names, index), "score": score})


def _is_held_out(hex_digest: Column) -> Column:
    """Return true for the deterministic 3/16 holdout split used to measure accuracy."""
    return substring(hex_digest, 1, 1).isin("0", "1", "2")


def predict_from_designations(gold_df: DataFrame) -> DataFrame:
    """Predict a domain from the designation alone for unclassified and holdout gold rows.

    `gold_df` is scanned several times, so it should be materialized.
    """
    role = when(col("category_l1") == UNCLASSIFIED, "unclassified").when(
        _is_held_out(col("row_hash")), "holdout"
    )
    split_df = gold_df.withColumn("role", role)
    words = extract_alpha_words(col("designation_clean"))
    classifier = DomainClassifier.fit(
        split_df.filter(isnull("role")), words, "category_l1"
    )
    predictions_df = classifier.predict(split_df.filter(isnotnull("role")))
    return predictions_df.select(
        "row_hash", "role", "category_l1", "predicted_l1", "score"
    )


def distill_model(
    gold_df: DataFrame,
    reply_log_df: DataFrame,
    taxonomy: Taxonomy,
    *,
    min_rows: int = MIN_PANEL_ROWS,
) -> DataFrame:
    """Train on the language model's replies to classify unmatched panels too rare for a model call.

    Each panel is labelled by its latest reply, provided that reply names a domain in the taxonomy.
    Character n-grams make the classifier robust to misspellings. Returns predictions for the `rare`
    and `holdout` panels.
    """
    latest_df = parse_classifications(
        last_per_key(reply_log_df, ["panel"], ["replied_at", "reply_id"])
    )
    labelled_df = latest_df.filter(
        (col("status") == "ok") & col("l1").isin(taxonomy.domains)
    )
    role = when(_is_held_out(sha2("panel", 256)), "holdout").alias("role")
    labelled_df = store(
        labelled_df.select("panel", role, col("l1").alias("model_l1"))
    ).frame

    rare_df = aggregate_counts(gold_df, "panel_clean").filter(
        col("row_count") < min_rows
    )
    rare_df = filter_unmatched(rare_df, taxonomy.rules)
    rare_df = rare_df.select(
        col("panel_clean").alias("panel"), lit("rare").alias("role")
    )
    inference_df = labelled_df.filter(isnotnull("role")).unionByName(
        rare_df.join(labelled_df, "panel", "left_anti"), allowMissingColumns=True
    )
    padded = concat(lit(" "), lower("panel"), lit(" "))
    ngrams = concat(*(char_ngrams(padded, size) for size in (3, 4, 5)))
    classifier = DomainClassifier.fit(
        labelled_df.filter(isnull("role")), ngrams, "model_l1"
    )
    return classifier.predict(inference_df)


def find_suspect_classifications(
    enriched_gold_df: DataFrame,
    domains: Sequence[str],
    *,
    min_score: float = 0.6,
    folds: int = 2,
) -> DataFrame:
    """Return the classified panels, of any row count, whose domain needs review, with a `reason`.

    - `other_domain`: the designations predict another of the `domains` with at least `min_score`.
    - `unknown_domain`: the assigned domain is not in `domains`.
    - `no_peers`: no panel in another fold has the same domain, so it has no training examples.

    `score` is the mean probability of `predicted_l1` over the panel's rows, and `own_score` is that
    of its assigned domain, if present in the training data. Panels are split into folds and scored
    out of fold, so a large misclassified panel cannot leak its own label into its prediction.
    """
    classified_df = enriched_gold_df.filter(col("category_l1") != UNCLASSIFIED)
    is_known = col("category_l1").isin(list(domains))
    fold = pmod(xxhash64("panel_clean"), folds)
    words = extract_alpha_words(col("designation_clean"))

    def score_fold(fold_index: int) -> DataFrame:
        train_df = classified_df.filter(is_known & (fold != fold_index))
        classifier = DomainClassifier.fit(train_df, words, "category_l1")
        trained_domains = lit(list(classifier.domains)).cast("array<string>")
        mean_probs = [
            avg(col("probabilities")[index]) for index in range(len(classifier.domains))
        ]
        panels_df = (
            classifier.probabilities(classified_df.filter(fold == fold_index))
            .groupBy("panel_clean", "panel_canonical", "origin", "category_l1")
            .agg(
                count("*").alias("row_count"),
                array(*mean_probs).cast("array<double>").alias("probabilities"),
            )
        )
        label_index = (
            array_position(trained_domains, col("category_l1")).cast("int") - 1
        )
        panels_df = panels_df.withColumn("own_score", get("probabilities", label_index))
        return _with_top_prediction(panels_df, classifier.domains).drop("probabilities")

    is_confident_mismatch = (col("predicted_l1") != col("category_l1")) & (
        col("score") >= min_score
    )
    reason = (
        when(~is_known, "unknown_domain")
        .when(isnull("own_score"), "no_peers")
        .when(is_confident_mismatch, "other_domain")
    )
    scored_df = reduce(DataFrame.union, map(score_fold, range(folds)))
    return scored_df.withColumn("reason", reason).dropna(subset="reason")
