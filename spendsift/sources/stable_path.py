"""Export plain Parquet to a path that stays the same across exports."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spendsift.sources.filesystem import FileSystem, escape_glob

# Identifies a directory as an export. Parquet readers skip names with a leading underscore.
_MARKER_FILE = "_EXPORT"


def write_export(rows: DataFrame, path: str) -> str | None:
    """Replace the export at `path` with `rows` and return the previous one's backup path, if any.

    Nothing is deleted. The new export is fully staged next to the previous one, which is then
    renamed to `<path>.replaced-<time>`. Raises if `path` contains anything other than an export.
    """
    fs = FileSystem(rows.sparkSession, path)
    path = fs.qualified(path)
    if fs.is_vacant(path):
        _write(fs, rows, path)
        return None
    if not fs.exists(f"{path}/{_MARKER_FILE}"):
        raise FileExistsError(f"{path} holds something that is not an earlier export.")

    staging_path = f"{path}.unfinished-{uuid4().hex}"
    backup_path = f"{path}.replaced-{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
    _write(fs, rows, staging_path)
    fs.rename(path, backup_path)
    try:
        fs.rename(staging_path, path)
    except Exception:
        fs.rename(backup_path, path)
        raise
    return backup_path


def list_stale_exports(spark: SparkSession, path: str) -> list[str]:
    """List the replaced and unfinished exports next to `path`, which must be fully qualified."""
    parent, _, name = path.rpartition("/")
    pattern = escape_glob(name) + ".{replaced,unfinished}-*"
    markers = FileSystem(spark, path).paths_matching(
        parent, f"{pattern}/{_MARKER_FILE}"
    )
    return sorted(f"{parent}/{marker.partition('/')[0]}" for marker in markers)


def _write(fs: FileSystem, rows: DataFrame, folder: str) -> None:
    # Create the marker first, so that an interrupted write does not block the next export.
    fs.touch(f"{folder}/{_MARKER_FILE}")
    rows.write.parquet(folder, mode="append", compression="zstd")
