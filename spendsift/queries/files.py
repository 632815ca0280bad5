"""Pre-load checks on uploaded export files."""

from pyspark.sql import DataFrame, SparkSession

from spendsift.operators.changes import plan_deliveries
from spendsift.queries.dataset import Dataset
from spendsift.sources import raw_files


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checksum and size of each upload, used for change detection."""
    uploads_df = raw_files.fingerprint(Dataset(spark, data_dir).table("inbox_files"))
    return uploads_df.select(
        "upload_id", "delivery_no", "raw_file", "md5", "size_bytes"
    )


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).spread_table("inbox_files", "upload_id")


def check_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload is a readable export with the required columns."""
    checked_df = raw_files.check_files(_read_uploads(spark, data_dir))
    return checked_df.select(
        "upload_id", "raw_file", "status", "column_names", "record_count"
    )


def detect_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load strategy for each upload, assuming deliveries are loaded in order."""
    uploads_df = raw_files.fingerprint(_read_uploads(spark, data_dir))
    plan_df = plan_deliveries(raw_files.check_files(uploads_df))
    return plan_df.select(
        "upload_id", "delivery_no", "raw_file", "md5", "previous_md5", "strategy"
    )
