from collections import Counter
from fractions import Fraction
from math import ceil
from random import Random

from spendsift.llm.token_counts import length_histogram, length_profile
from spendsift.sources.small import literal_table
from tests.llm.builders import make_documents, prose, with_clashing_columns

HISTOGRAM_SCHEMA = "n_tokens long, n_docs long"


def test_histogram_counts_every_row(spark, tokenizer, library_tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "c d"),
        (3, "c d"),
        (4, prose(1, 50_000)),
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "n_tokens", "n_docs")
    lengths = (
        len(library_tokenizer.encode(text or "", add_special_tokens=False))
        for _, text in rows
    )
    assert dict(length_histogram(docs, tokenizer).collect()) == Counter(lengths)


def test_profile_matches_brute_force_for_every_context_limit(spark, fixed_partitions):
    rng = Random(1)
    lengths = sorted([0] * 7 + [int(rng.lognormvariate(4, 1)) + 1 for _ in range(93)])
    quantiles = (0.0, 0.07, 0.5, 0.999, 1.0)
    partial_counts = literal_table(
        spark, [(length, 1) for length in lengths], HISTOGRAM_SCHEMA
    )
    limits = (0, 17, 2000)
    rows = sorted(
        length_profile(
            partial_counts, context_limits=limits, quantiles=quantiles
        ).collect()
    )

    assert [row.n_tokens for row in rows] == sorted({*lengths, *limits})
    assert [row.n_tokens for row in rows if row.is_context_limit] == list(limits)
    for row in rows:
        tail_lengths = [length for length in lengths if length >= row.n_tokens]
        assert (row.n_docs, row.total_docs) == (
            lengths.count(row.n_tokens),
            len(lengths),
        )
        assert (row.docs_at_least, row.tokens_at_least) == (
            len(tail_lengths),
            sum(tail_lengths),
        )
        assert row.truncated_docs == sum(length > row.n_tokens for length in lengths)
        assert row.total_tokens == sum(lengths)
    for limit in range(2001):
        row = next(row for row in rows if row.n_tokens >= limit)
        total = row.truncated_total - (row.n_tokens - limit) * row.docs_at_least
        assert total == sum(min(length, limit) for length in lengths)
    actual = [(q, row.n_tokens) for row in rows for q in row.quantiles]
    assert actual == [
        (q, lengths[max(ceil(Fraction(str(q)) * 100), 1) - 1]) for q in quantiles
    ]


def test_large_counts_do_not_lose_precision(spark):
    histogram = literal_table(
        spark, [(1, 10**11 + 1), (10**6, 10**11)], HISTOGRAM_SCHEMA
    )
    first, _ = sorted(
        length_profile(histogram, context_limits=(), quantiles=[0.5]).collect()
    )
    assert (first.total_tokens, first.quantiles) == (10**17 + 10**11 + 1, [0.5])


def test_empty_table(spark, tokenizer):
    histogram = length_histogram(make_documents(spark, []), tokenizer)
    (row,) = length_profile(histogram, context_limits=[8]).collect()
    assert tuple(row) == (8, 0, 0, 0, 0, 0, 0, 0, [], True)
