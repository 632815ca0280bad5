"""Toxicity scoring with a linear classifier over character n-grams.

Based on Wang and Manning, "Baselines and bigrams" (ACL 2012): each feature is an n-gram's binary
presence scaled by its naive Bayes log-count ratio, and a regularised logistic regression learns
the feature weights. N-grams are limited to one word and its surrounding spaces, so they capture
stems and spelling variants in any language.

Weak signals accumulate with length, which would make any long text score as toxic. Each text is
therefore split into equal-length passages, and their odds are pooled by root mean square. This
tracks the most toxic passage, but requires stronger evidence as the number of passages grows.

N-gram counting and feature selection run in Spark. Only the selected features of the training
examples are collected to fit the weights. Scoring is a single pass with no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, lit, log, xxhash64

from spendsift.llm.batches import (
    run_start_mask,
    lengths_to_offsets,
    iter_slices,
    to_valid_utf8,
    with_computed_columns,
)
from spendsift.llm.frames import bounded_sample
from spendsift.llm.optimize import minimize
from spendsift.sources.scratch import store

THRESHOLD = 0.3
MAX_EXAMPLES_PER_CLASS = 5_000
PASSAGE_CHARS = 2_000
_SHORTEST, _LONGEST = 3, 8
# N-grams are hashed to this many bits, which bounds the model size.
_NGRAM_HASH_BITS = 24
_PSEUDO_COUNT = 10.0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_FILTER_BITS = 20
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model of passage log-odds: sorted n-gram hashes, their weights, and the bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
    penalty: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the full text of the documents that `labels` marks as 1 (toxic) or 0.

    At most `max_examples_per_class` documents are sampled per class, then reweighted to restore
    the class distribution of all labelled documents.

    Labels that are null, are neither 0 nor 1, or match no document are ignored. Identical texts are
    deduplicated into one example, which is toxic if any of its labels is. With no examples, every
    text scores 0.1; with only one class, scores are close to that class's label.
    """
    label = col(label_column).cast("int")
    labels_by_id = labels.filter(label.isin(0, 1)).groupBy(col(id_column).alias("id"))
    doc_ids = docs.select(col(id_column).alias("id")).distinct().hint("merge")
    labels = labels_by_id.agg(F.max(label).alias("label")).join(
        doc_ids, "id", "left_semi"
    )
    labels = store(labels, toxic=count_if(col("label") == 1))
    class_sizes = np.array(
        [labels.rows - labels.metrics["toxic"], labels.metrics["toxic"]]
    )
    clean, toxic = (
        bounded_sample(
            labels.frame.filter(f"label = {n}"), max_examples_per_class, "id", rows=rows
        )
        for n, rows in enumerate(class_sizes.tolist())
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    sampled = texts.join(broadcast(clean.union(toxic)), "id").withColumn(
        "text", to_valid_utf8("text")
    )
    examples = sampled.groupBy("text").agg(F.max("label").alias("label"))
    # The sample is small in bytes but expands to many n-grams, so write one file per core.
    examples = store(
        examples.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )

    # Raise the threshold with the sample size, as more n-grams look significant by chance.
    grams, ratios = log_count_ratios(
        examples.frame, 2 * math.log(max(examples.rows, 1))
    )
    extract_features = partial(_extract_features, _Vocabulary(grams))
    schema = "passages long, found array<long>"
    features = with_computed_columns(
        examples.frame, col("text"), extract_features, schema, _SLICE_BYTES
    )
    # Sort so that floating-point sums during training do not depend on the partitioning.
    table = features.withColumn("order", xxhash64("text")).drop("text").toArrow()
    sampling_rates = np.minimum(
        1.0, max_examples_per_class / np.maximum(class_sizes, 1)
    )
    weights, bias = _fit_logistic_regression(
        table.sort_by("order"), ratios, 1 / sampling_rates, penalty
    )
    return ToxicityModel(grams, weights * ratios, bias)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted`, 1 or 0.

    A score equal to `threshold` predicts 1. Scores depend only on the text, so duplicate rows score
    the same. Null or empty text scores like any text with no known n-grams. Long texts are not
    truncated, and length alone does not raise the score. Empty input returns an empty DataFrame.
    Existing columns with the same names are overwritten.
    """
    vocabulary = _Vocabulary(model.grams)

    def compute_scores(texts: pa.Array) -> list[np.ndarray]:
        counts, passages, features = vocabulary.find(texts)
        log_odds = model.bias + np.bincount(
            passages, model.weights[features], counts.sum()
        )
        return [_sigmoid(_pool_log_odds(log_odds, counts)[0])]

    scored = with_computed_columns(
        docs, to_valid_utf8(text_column), compute_scores, "score double", _SLICE_BYTES
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def log_count_ratios(
    examples: DataFrame, min_g_statistic: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select discriminative n-grams and return their sorted hashes and log-count ratios.

    The ratio is log(p / q), where p and q are the n-gram's smoothed relative frequencies in the
    toxic and clean texts. An n-gram is counted once per text, and is selected if its G statistic is
    at least `min_g_statistic`.
    """
    counts = examples.mapInArrow(
        _count_ngrams, "gram long, toxic long, clean long"
    ).groupBy("gram")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = store(counts, toxic=F.sum("toxic"), clean=F.sum("clean"))
    if not all(counts.metrics.values()):
        return np.empty(0, np.uint32), np.empty(0)
    class_share = {
        name: count / sum(counts.metrics.values())
        for name, count in counts.metrics.items()
    }

    def g_test_term(name: str) -> Column:
        expected = (col("toxic") + col("clean")) * class_share[name]
        return coalesce(2 * col(name) * log(col(name) / expected), lit(0.0))

    def smoothed_count(name: str) -> Column:
        return col(name) / class_share[name] + _PSEUDO_COUNT

    g_statistic = g_test_term("toxic") + g_test_term("clean")
    ratio = log(smoothed_count("toxic") / smoothed_count("clean"))
    selected = counts.frame.filter(g_statistic >= min_g_statistic).select(
        "gram", ratio.alias("ratio")
    )
    table = selected.toArrow().sort_by("gram")
    return table["gram"].to_numpy().astype(np.uint32), table["ratio"].to_numpy()


def _fit_logistic_regression(
    examples: pa.Table, ratios: np.ndarray, class_weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on features scaled by `ratios` and return the weights and bias."""
    feature_lists, labels = (
        examples["found"].combine_chunks(),
        examples["label"].to_numpy(),
    )
    # A synthetic empty text, 10% toxic, keeps the bias finite when a class has no examples.
    sample_weights, labels = np.r_[class_weights[labels], 0.9, 0.1], np.r_[labels, 0, 1]
    counts = np.r_[examples["passages"].to_numpy(), 1, 1]
    passages, features = np.divmod(
        feature_lists.flatten().to_numpy(), 1 << _NGRAM_HASH_BITS
    )
    passages += np.repeat(
        lengths_to_offsets(counts)[: len(feature_lists)],
        feature_lists.value_lengths().to_numpy(),
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, weights = params[0], params[1:]
        passage_log_odds = bias + np.bincount(
            passages, (weights * ratios)[features], counts.sum()
        )
        log_odds, pooling_weights = _pool_log_odds(passage_log_odds, counts)
        loss = sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        errors = (
            np.repeat(sample_weights * (_sigmoid(log_odds) - labels), counts)
            * pooling_weights
        )
        gradient = (
            ratios * np.bincount(features, errors[passages], len(ratios))
            + penalty * weights
        )
        return loss + penalty / 2 * weights @ weights, np.r_[errors.sum(), gradient]

    params = minimize(objective, 1 + len(ratios))
    return params[1:], float(params[0])


def _pool_log_odds(
    log_odds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log-odds, pooled over its `counts` passages, and each passage's weight."""
    log_sums = np.logaddexp.reduceat(2 * log_odds, lengths_to_offsets(counts)[:-1])
    return (log_sums - np.log(counts)) / 2, np.exp(
        2 * log_odds - np.repeat(log_sums, counts)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class _Vocabulary:
    """Looks up the selected n-grams in texts. A hash-prefix filter rejects most others cheaply."""

    def __init__(self, grams: np.ndarray):
        self._grams = grams

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage count per text and the distinct (passage, feature) index pairs.

        Passages are numbered across all texts. An n-gram belongs to the passage where it starts.
        """
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        prefix_filter[self._grams >> (_NGRAM_HASH_BITS - _FILTER_BITS)] = True
        chars, text_indices = _to_code_points(texts)
        starts = text_indices.searchsorted(np.arange(len(texts) + 1))
        lengths = np.diff(starts)
        counts = -(-lengths // PASSAGE_CHARS)
        pairs = []
        passage_offsets = lengths_to_offsets(counts)
        for hashes, in_word in _hash_ngrams(chars):
            positions = np.flatnonzero(
                in_word
                & prefix_filter.take(hashes >> (_NGRAM_HASH_BITS - _FILTER_BITS))
            )
            features = self._grams.searchsorted(hashes[positions]).clip(
                max=len(self._grams) - 1
            )
            is_known = self._grams[features] == hashes[positions]
            positions, text_idx = positions[is_known], text_indices[positions[is_known]]
            passages = (
                passage_offsets[text_idx]
                + (positions - starts[text_idx]) * counts[text_idx] // lengths[text_idx]
            )
            pairs.append(passages << 32 | features[is_known])
        return counts, *np.divmod(_sorted_unique(pairs), 1 << 32)


def _extract_features(
    vocabulary: _Vocabulary, texts: pa.Array
) -> list[np.ndarray | pa.Array]:
    """Return each text's passage count and bit-packed (passage index within text, feature) pairs."""
    counts, passages, features = vocabulary.find(texts)
    passage_offsets = lengths_to_offsets(counts)
    offsets = passages.searchsorted(passage_offsets)
    passages -= np.repeat(passage_offsets[:-1], np.diff(offsets))
    return [
        counts,
        pa.ListArray.from_arrays(offsets, passages << _NGRAM_HASH_BITS | features),
    ]


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts that contain each n-gram, per batch slice."""
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            chars, text_indices = _to_code_points(batch["text"][rows])
            pairs = [
                hashes[in_word].astype(np.int64) << 31
                | text_indices[: len(hashes)][in_word]
                for hashes, in_word in _hash_ngrams(chars)
            ]
            grams, text_indices = np.divmod(_sorted_unique(pairs), 1 << 31)
            bounds = np.r_[np.flatnonzero(run_start_mask(grams)), len(grams)]
            toxic = np.diff(
                lengths_to_offsets(batch["label"][rows].to_numpy()[text_indices])[
                    bounds
                ]
            )
            clean = np.diff(bounds) - toxic
            yield pa.record_batch(
                {"gram": grams[bounds[:-1]], "toxic": toxic, "clean": clean}
            )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased, space-padded texts and the text index of each."""
    padded = [f" {' '.join(text.lower().split())} " for text in texts.to_pylist()]
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return chars, np.repeat(np.arange(len(padded)), list(map(len, padded)))


def _hash_ngrams(chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash at every position and a mask of single-word n-grams."""
    hashes = (chars + np.uint32(1)) * _HASH_MULTIPLIER
    in_word = np.ones(len(chars), bool)
    is_non_space = chars != ord(" ")
    for length in range(2, _LONGEST + 1):
        hashes = (hashes[:-1] ^ chars[length - 1 :]) * _HASH_MULTIPLIER
        in_word = (
            in_word[:-1]
            if length == 2
            else in_word[:-1] & is_non_space[length - 2 : -1]
        )
        if length >= _SHORTEST:
            yield hashes >> (32 - _NGRAM_HASH_BITS), in_word


def _sorted_unique(arrays: list[np.ndarray]) -> np.ndarray:
    sorted_values = np.sort(np.concatenate(arrays))
    return sorted_values[run_start_mask(sorted_values)]
