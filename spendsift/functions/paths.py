"""Column expressions for category paths, represented as arrays of level names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, array_join, array_position, transform

from spendsift.columns import PATH_SEPARATOR


def format_path(path: Column) -> Column:
    """Format a path for display, e.g. `Soins > Diagnostic`."""
    return array_join(path, PATH_SEPARATOR)


def path_prefixes(path: Column) -> Column:
    """Return every non-empty prefix of a path, one per node along it."""
    return transform(path, lambda _, index: F.slice(path, 1, index + 1))


def truncate_path(path: Column, *stop_names: str) -> Column:
    """Truncate a path just before its first element that is in `stop_names`."""
    stop_flags = array_append(
        transform(path, lambda name: name.isin(*stop_names)), True
    )
    return F.slice(path, 1, array_position(stop_flags, True).cast("int") - 1)
