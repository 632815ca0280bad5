"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the columns of the `documents` table and drop any other input column.
Every stage handles nulls in any column, texts of any length, duplicate rows and an empty table.

A text that occurs ten or more times consists only of shared lines, so line deduplication empties
all its copies. Empty texts and other texts without words then form one near-duplicate group, of
which one row is kept. That row is tokenized like any other and has no tokens if its text is empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from spendsift.llm.batches import with_small_arrow_batches
from spendsift.llm.bpe import encode_and_decode
from spendsift.llm.decontamination import find_contamination
from spendsift.llm.line_dedup import drop_shared_lines
from spendsift.llm.queries import (
    load_default_tokenizer,
    token_digest_columns,
    train_toxicity_model,
)
from spendsift.llm.simhash import drop_near_duplicates
from spendsift.llm.tables import TABLE_COLUMNS, read_table
from spendsift.llm.toxicity import score_toxicity
from spendsift.sources.filesystem import escape_glob
from spendsift.sources.scratch import new_scratch_path

DOCUMENT_COLUMNS = TABLE_COLUMNS["documents"]


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents predicted toxic by a model trained on the labelled documents in `sf_dir`.

    Null text is scored as an empty string.
    """
    scored_df = score_toxicity(
        with_small_arrow_batches(docs), train_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(col("predicted") == 0).select(*DOCUMENT_COLUMNS)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and update `n_chars`.

    All rows are kept, even if their text becomes empty. Rows with no removed lines are unchanged.
    """
    cleaned_df = drop_shared_lines(docs)
    has_dropped_lines = col("n_dropped") > 0
    updates = {
        "text": when(has_dropped_lines, col("kept_text")).otherwise(col("text")),
        "n_chars": when(has_dropped_lines, length("kept_text")).otherwise(
            col("n_chars")
        ),
    }
    return cleaned_df.withColumns(updates).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Texts without words form one group."""
    return drop_near_duplicates(
        with_small_arrow_batches(docs.select(*DOCUMENT_COLUMNS))
    )


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    flagged_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed `token_ids`, with checksums of the ids and the decoded text.

    Null text produces no tokens.
    """
    tokenized_df = encode_and_decode(
        with_small_arrow_batches(docs), load_default_tokenizer(), packed=True
    )
    return tokenized_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", *token_digest_columns()
    )


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("bpe", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the tokenized output.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by
    the next stage, so losing an executor never recomputes a completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        checkpoint_path = new_scratch_path(spark, name)
        result_df.write.parquet(checkpoint_path)
        docs = spark.read.schema(result_df.schema).parquet(escape_glob(checkpoint_path))
    return docs
