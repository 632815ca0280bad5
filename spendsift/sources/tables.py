"""Schemas and reader for the input tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spendsift.sources.filesystem import escape_glob

_LINES_SCHEMA = (
    "raw_file string, row_seq bigint, id string, panel string, designation string"
)

SCHEMAS = {
    # Parsed export records: an initial delivery, and a later one with resent and new files.
    "purchase_lines": _LINES_SCHEMA,
    "later_lines": _LINES_SCHEMA,
    # Raw bytes of the export files, as uploaded in numbered deliveries.
    "inbox_files": (
        "upload_id bigint, delivery_no int, raw_file string, received_at timestamp,"
        " file_bytes binary"
    ),
    # Configuration: taxonomy documents, and boilerplate patterns in the order they are applied.
    "taxonomy_files": "doc_name string, body string",
    "clause_patterns": "seq_no bigint, clause_name string, regex string",
    # Unparsed language model responses.
    "model_replies": (
        "reply_id bigint, panel string, designation string, replied_at timestamp, response string"
    ),
    "audit_replies": "audit_id bigint, reply_id bigint, replied_at timestamp, response string",
    "induction_replies": "batch_no bigint, response string",
    # State persisted by previous runs.
    "cached_results": (
        "entry_id bigint, panel string, designation string, model_name string,"
        " taxonomy_name string, status string, canonical string, l1 string, l2 string, l3 string,"
        " l4 string, l5 string, confidence double, match_rationale string, cached_at timestamp"
    ),
    "run_log": (
        "run_id string, raw_file string, chunk string, total_rows bigint, valid_rows bigint,"
        " rejected_rows bigint, rejection_rate double, intra_duplicates bigint,"
        " cross_duplicates bigint, written_to_silver bigint, duration_s double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )
