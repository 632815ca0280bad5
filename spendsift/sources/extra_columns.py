"""Schema evolution for export columns beyond the required ones.

During processing, extra columns are packed into the `extras` map so that no header can collide
with an internal column. Silver and the quarantine store each one as a separate string column.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, explode, lit, map_keys

from spendsift.sources.parts import PartedTable
from spendsift.sources.small import collect_at_most

CATALOG_SCHEMA = "load_no int, name string, column string"
_MAX_COLUMNS = 10_000
# The last two are reserved by Spark's file readers.
_RESERVED_NAMES = ("", "extras", "_metadata", "_corrupt_record")


class ExtraColumn(NamedTuple):
    """Mapping of an exact header `name` to its stored `column`, with the load that added it."""

    load_no: int
    name: str
    column: str


@dataclass(frozen=True)
class ExtraColumns:
    """Catalog of a warehouse's extra columns, in the order they were added.

    The catalog is append-only, so any part's schema can be derived without opening a data file.
    """

    entries: tuple[ExtraColumn, ...] = ()

    @classmethod
    def listed_in(cls, catalog: DataFrame) -> "ExtraColumns":
        rows = collect_at_most(catalog, _MAX_COLUMNS, "extra columns")
        return cls(tuple(sorted(ExtraColumn(*row) for row in rows)))

    @property
    def columns(self) -> list[str]:
        return [entry.column for entry in self.entries]

    def as_of(self, load_no: int) -> "ExtraColumns":
        """Return the columns that existed when the given load wrote its parts."""
        return ExtraColumns(
            tuple(entry for entry in self.entries if entry.load_no <= load_no)
        )

    def extended(
        self, records: DataFrame, load_no: int, reserved_names: Iterable[str]
    ) -> "ExtraColumns":
        """Return a copy with the new columns in `records` appended, avoiding `reserved_names`."""
        new_names = sorted(names_in(records) - {entry.name for entry in self.entries})
        if len(self.entries) + len(new_names) > _MAX_COLUMNS:
            raise ValueError(f"Expected at most {_MAX_COLUMNS:,} extra columns.")
        name_pairs = _assign_column_names(
            new_names, [*reserved_names, *self.columns]
        ).items()
        return ExtraColumns(
            (*self.entries, *(ExtraColumn(load_no, *pair) for pair in name_pairs))
        )

    def stored_value(self, name: str) -> Column:
        """Return the stored column for this exact header name, or null if no export had it."""
        matches = (
            _quoted_col(entry.column) for entry in self.entries if entry.name == name
        )
        return next(matches, lit(None).cast("string"))

    def unpacked(self) -> list[Column]:
        """Return expressions that unpack the `extras` map into the stored columns."""
        return [col("extras")[entry.name].alias(entry.column) for entry in self.entries]

    def write(self, table: PartedTable, records: DataFrame, part: str) -> None:
        """Write and commit a part with the table's base columns followed by the extra columns."""
        self.stage(table, records, part)
        table.finish(part)

    def stage(self, table: PartedTable, records: DataFrame, part: str) -> None:
        """Write a part like `write`, but without committing it."""
        base_cols = [column for column in table.columns if column in records.columns]
        extra_cols = self.unpacked() if "extras" in records.columns else []
        table.widened(self.columns).stage(records.select(*base_cols, *extra_cols), part)

    def read(self, table: PartedTable, parts: Sequence[str]) -> DataFrame:
        """Read Parquet parts of any schema version, packing the extra columns into `extras`."""
        pairs = [(lit(entry.name), _quoted_col(entry.column)) for entry in self.entries]
        extras = (
            create_map(*(item for pair in pairs for item in pair))
            if pairs
            else lit(None)
        )
        stored = table.widened(self.columns).read(parts)
        return stored.select(
            *table.columns, extras.cast("map<string,string>").alias("extras")
        )


def collect_distinct_names(df: DataFrame, names: Column) -> set[str]:
    """Collect the distinct column names in the `names` arrays. Raises above `_MAX_COLUMNS`."""
    distinct_names = df.select(explode(names)).distinct()
    return {
        name
        for (name,) in collect_at_most(
            distinct_names, _MAX_COLUMNS, "different column names"
        )
    }


def names_in(records: DataFrame) -> set[str]:
    """Return the names of the extra columns present in any record."""
    return (
        collect_distinct_names(records, map_keys("extras"))
        if "extras" in records.columns
        else set()
    )


def expand_extras(records: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Expand the `extras` map of raw or bronze records into columns, using all keys by default.

    A column is null if and only if the record's source file lacks it.
    """
    column_mapping = _assign_column_names(
        sorted(names_in(records)) if names is None else names, records.columns
    )
    extra_cols = [
        col("extras")[name].alias(column) for name, column in column_mapping.items()
    ]
    return records.select("*", *extra_cols).drop("extras")


def _assign_column_names(
    names: Iterable[str], reserved_names: Iterable[str]
) -> dict[str, str]:
    """Map each name to a unique column name, appending underscores to resolve collisions.

    Names are compared case-insensitively, as in Spark.
    """
    used_names = {column.lower() for column in (*_RESERVED_NAMES, *reserved_names)}
    column_mapping = {}
    for name in dict.fromkeys(names):
        column = name
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        column_mapping[name] = column
    return column_mapping


def _quoted_col(column: str) -> Column:
    return col("`" + column.replace("`", "``") + "`")
