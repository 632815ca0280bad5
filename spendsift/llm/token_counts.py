"""Exact corpus token statistics, computed from a histogram of document lengths in tokens.

A corpus of N tokens has at most about sqrt(2N) distinct lengths, so the histogram stays small for
any corpus. Its suffix sums (the document and token counts at or above each length) are enough to
compute totals, quantiles and truncation statistics without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, desc, greatest, lit

from spendsift.llm.bpe import Tokenizer, count_tokens
from spendsift.operators.ranking import number_rows
from spendsift.sources.scratch import store
from spendsift.sources.small import literal_table

CONTEXT_LIMITS = tuple(2**power for power in range(7, 18))
QUANTILES = (0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999, 1.0)


def length_histogram(
    docs: DataFrame, tokenizer: Tokenizer, *, text_column: str = "text"
) -> DataFrame:
    """Return the document count `n_docs` for each distinct token length `n_tokens`.

    Every row is counted, including duplicates, using its full text; null and empty texts have
    length 0. Other columns are ignored, and empty input gives an empty histogram. The union of
    several histograms, such as one per corpus shard, is also a valid input to `length_profile`.
    """
    lengths = count_tokens(docs.select(col(text_column).alias("text")), tokenizer)
    return lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))


def length_profile(
    histogram: DataFrame,
    *,
    context_limits: Sequence[int] = CONTEXT_LIMITS,
    quantiles: Sequence[float] = QUANTILES,
) -> DataFrame:
    """Return one row of statistics per length `n_tokens` in the histogram or in `context_limits`.

    - `n_docs` counts documents of exactly this length. `docs_at_least` counts those of this length
      or longer, and `tokens_at_least` their tokens. `total_docs` and `total_tokens` are corpus
      totals.
    - With this length as the context limit, `truncated_docs` documents are truncated and
      `truncated_total` tokens remain. For a limit between two rows, take the longer row's
      `truncated_total` and subtract its `docs_at_least` times the difference in length.
    - `quantiles` lists the requested quantiles that fall at this length. Quantile q is the smallest
      length that at least a fraction q of the documents, including ties, do not exceed.
    - `is_context_limit` flags the rows for the requested limits.

    An empty histogram gives only the context limit rows, with zero counts and no quantiles.
    """
    if any(limit < 0 for limit in context_limits) or not all(
        0 <= q <= 1 for q in quantiles
    ):
        raise ValueError(
            "Limits cannot be negative, and quantiles lie between 0 and 1."
        )
    limit_rows = [(limit, 0) for limit in context_limits]
    limit_bins = literal_table(
        histogram.sparkSession, limit_rows, "n_tokens long, n_docs long"
    )
    bins = histogram.select(*limit_bins.columns).union(limit_bins).groupBy("n_tokens")
    bins = store(bins.agg(F.sum("n_docs").alias("n_docs"))).frame

    length = col("n_tokens")
    n_docs = col("n_docs")
    cumulative = _with_suffix_sum(
        _with_suffix_sum(bins, "docs", n_docs), "tokens", n_docs * length
    )
    docs_at_least = col("docs_at_least")
    return cumulative.select(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        "total_docs",
        "total_tokens",
        (docs_at_least - n_docs).alias("truncated_docs"),
        (col("total_tokens") - col("tokens_at_least") + length * docs_at_least).alias(
            "truncated_total"
        ),
        _quantiles_in_bin(quantiles).alias("quantiles"),
        length.isin(list(context_limits)).alias("is_context_limit"),
    )


def _with_suffix_sum(bins: DataFrame, name: str, value: Column) -> DataFrame:
    cumulative = number_rows(
        bins.withColumn(name, value), desc("n_tokens"), running_sum_of=name
    )
    renames = {"running_sum": f"{name}_at_least", "grand_total": f"total_{name}"}
    return cumulative.withColumnsRenamed(renames).drop(name, "row_no")


def _quantiles_in_bin(quantiles: Sequence[float]) -> Column:
    n_shorter_docs = col("total_docs") - col("docs_at_least")

    def is_in_bin(quantile: Column) -> Column:
        rank = greatest(ceil(quantile * col("total_docs")), lit(1))
        return (rank > n_shorter_docs) & (rank <= n_shorter_docs + col("n_docs"))

    # Use decimals: with doubles, 0.07 * 100 is slightly above 7 and would round up to rank 8.
    decimal_quantiles = array(*(lit(Decimal(str(quantile))) for quantile in quantiles))
    return F.filter(decimal_quantiles.cast("array<decimal(16, 15)>"), is_in_bin).cast(
        "array<double>"
    )
