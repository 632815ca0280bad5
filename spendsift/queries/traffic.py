"""Time-series queries over the language model's replies."""

from pyspark.sql import DataFrame, SparkSession

from spendsift.queries.dataset import ACTIVE_TAXONOMY, CURRENT_MODEL, Dataset
from spendsift.reports import model_traffic


def cache_as_of_reply(
    spark: SparkSession, data_dir: str, *, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Join each reply to the cache entry as of its timestamp and report whether they agree."""
    dataset = Dataset(spark, data_dir)
    replies_df = dataset.table("model_replies")
    cache_df = dataset.table("cached_results")
    return model_traffic.cache_as_of_reply(
        replies_df, cache_df, model_name, ACTIVE_TAXONOMY
    )


def trailing_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's failure rate over the 24-hour window ending at each reply."""
    return model_traffic.trailing_failure_rate(
        Dataset(spark, data_dir).table("model_replies")
    )
