"""Corpus tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from spendsift.sources.filesystem import escape_glob
from spendsift.sources.tables import table_path

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding", "label"),
    # Evaluation items, which must not appear in training data.
    "benchmark": ("item_id", "text"),
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": ("doc_id", "quality", "toxic"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(table_path(data_dir, name))).select(
        *TABLE_COLUMNS[name]
    )
