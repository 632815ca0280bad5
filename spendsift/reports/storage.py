"""Reports on warehouse contents, computed from the stored tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from spendsift.columns import POSITION_COLUMNS
from spendsift.functions.basic import total
from spendsift.sources.parts import PartedTable
from spendsift.sources.tables import SCHEMAS
from spendsift.sources.warehouse import Snapshot, Warehouse

_STORED_ROW_SCHEMA = f"{SCHEMAS['purchase_lines']}, row_hash string, run_id string"


def rows_per_file(warehouse: Warehouse) -> DataFrame:
    """Count rows per raw file in each table a load writes, to verify a load after a restart."""
    tables = {
        "bronze_rows": warehouse.read_bronze(),
        "rejected_rows": warehouse.read_quarantine(),
        "silver_rows": warehouse.read_silver(),
        "log_rows": warehouse.read_run_log(),
        "manifest_rows": warehouse.read_manifest(),
    }
    tagged = (
        df.select("raw_file", lit(name).alias("table")) for name, df in tables.items()
    )
    counts = [count_if(col("table") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged).groupBy("raw_file").agg(*counts)


def read_stored_records(warehouse: Warehouse, extra_names: Sequence[str]) -> DataFrame:
    """Read all silver and quarantine records, with their `layer` and the requested extra columns.

    An extra column missing from a record's source file is null in silver and an empty string in
    the quarantine.
    """
    snapshot = Snapshot(warehouse)
    null_string = lit(None).cast("string")
    extra_cols = [
        snapshot.extra_columns.stored_value(name).alias(name) for name in extra_names
    ]

    def select_with_layer(df: DataFrame, layer: str) -> DataFrame:
        layer_col = lit(layer).alias("layer")
        return df.select(
            *POSITION_COLUMNS,
            layer_col,
            "id",
            "row_hash",
            "rejected_reasons",
            *extra_cols,
        )

    silver = select_with_layer(
        snapshot.read_silver().withColumn("rejected_reasons", null_string), "silver"
    )
    quarantine = select_with_layer(
        snapshot.read_quarantine().withColumn("row_hash", null_string), "quarantine"
    )
    return silver.union(quarantine.fillna("").withColumn("row_hash", null_string))


def read_physical_rows(warehouse: Warehouse) -> DataFrame:
    """Read every row in the active bronze and silver data files, tagged with its `layer`.

    The files are read as plain, unfiltered Parquet, as an external tool would read them. This
    shows whether deleted rows have been physically removed.
    """
    active_files = {
        "bronze": (warehouse.bronze, warehouse.bronze.files().paths),
        "silver": (warehouse.silver, Snapshot(warehouse).kept_paths()),
    }
    layers = (
        PartedTable(
            warehouse.spark, layer.path, _STORED_ROW_SCHEMA, recursiveFileLookup=True
        )
        .read(paths)
        .select(lit(name).alias("layer"), "*")
        for name, (layer, paths) in active_files.items()
    )
    return reduce(DataFrame.union, layers)


def load_status(warehouse: Warehouse) -> DataFrame:
    """Summarize the manifest in one row: the latest load time and totals across all loads."""
    return warehouse.read_manifest().agg(
        F.max("loaded_at").alias("last_load"),
        count_distinct("load_no").alias("loads"),
        count_distinct("raw_file").alias("files"),
        total("batch_count").alias("batches"),
        total("rows_written").alias("rows_written"),
    )
