"""Predefined corpus queries. Each takes a SparkSession and a data directory; see `tables`."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    isnotnull,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from spendsift.llm import (
    bpe,
    decontamination,
    line_dedup,
    quality,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from spendsift.llm.fill_in_middle import fill_in_middle
from spendsift.llm.main_text import extract_main_text, fit_layout_model
from spendsift.llm.mixing import mix_sources, round_robin_weights
from spendsift.llm.tables import read_table
from spendsift.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from spendsift.sources.scratch import new_scratch_path
from spendsift.sources.small import literal_table

TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule from `URL_RULES`. Unmatched URLs are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(pages, literal_table(spark, URL_RULES, RULE_SCHEMA))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages as whole-file gzip WARCs, normalise them, and read them back via the indexes."""
    monolithic_dir, normalized_dir = (
        new_scratch_path(spark, name) for name in ("warc", "warc-members")
    )
    warc.write_archives(read_table(spark, data_dir, "pages"), monolithic_dir, level=1)
    report = warc.normalize_archives(spark, monolithic_dir, normalized_dir)
    if failure := report.filter(isnotnull("error")).first():
        raise ValueError(f"{failure.archive}: {failure.error}")
    records = warc.read_records(warc.read_index(spark, normalized_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using the model trained on common layouts."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages"), fit_layout_model(spark)
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenized = bpe.encode_and_decode(
        docs, load_default_tokenizer(tokenizer_dir), packed=True
    )
    return tokenized.select("doc_id", "n_tokens", *token_digest_columns())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes its language's cutoffs."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    verdicts = quality.evaluate_quality(docs, labels)
    return verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "false_rejection_bound",
    )


def token_length_profile(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return counts, totals, truncation and quantiles per token length and common context limit."""
    docs = read_table(spark, data_dir, "documents")
    histogram = token_counts.length_histogram(
        docs, load_default_tokenizer(tokenizer_dir)
    )
    quantiles = array_join(col("quantiles").cast("array<string>"), ",")
    return token_counts.length_profile(histogram).withColumn("quantiles", quantiles)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped per document by cross-document dedup, and hash the remaining text."""
    cleaned = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents"))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, capped at 2 epochs."""
    docs = read_table(spark, data_dir, "documents")
    weight = round_robin_weights([5, 2, 1])
    usage = mix_sources(
        docs, weight, budget_share=1.5, max_repeats=2, split_documents=True
    ).usage
    return usage.selectExpr(
        "document.id AS doc_id", "size", "source_size", "target", "taken"
    )


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM split and order, with digests of the output and its inverse."""
    return fill_in_middle(read_table(spark, data_dir, "documents"), keep_output=False)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, holding out a quarter for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity(docs, labels.filter(~_is_held_out()))


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load `TOKENIZER_FILE` from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digest_columns() -> list[Column]:
    """Return SHA-256 digest columns for the packed output of `bpe.encode_and_decode`."""
    return [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
