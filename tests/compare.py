"""Helpers for comparing query results against their DuckDB reference SQL."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spendsift.columns import LEVELS
from spendsift.queries import sql
from spendsift.sources.tables import SCHEMAS, table_path
from spendsift.sources.taxonomy import Rule


class SqlRunner:
    """Runs reference SQL against a data directory, materializing each shared step only once."""

    def __init__(self, data_dir: str | Path):
        self.data_dir = str(data_dir)
        self.connection = duckdb.connect()
        self.connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = table_path(self.data_dir, table)
            self.connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{path}')"
            )

    def run(self, text: str) -> pa.Table:
        for name, step_sql in sql.resolve_dependencies(text).items():
            self.connection.execute(f"CREATE TABLE IF NOT EXISTS {name} AS\n{step_sql}")
        return self.connection.sql(text).to_arrow_table()

    def rows(self, name: str) -> list[dict]:
        """Return the rows of the named input table, query or shared step."""
        return self.run(f"FROM {name}").to_pylist()

    def panel_sizes(self) -> dict[str, int]:
        return {
            row["panel_clean"]: row["row_count"] for row in self.rows("_gold_panels")
        }

    def rules(self, doc_name: str) -> list[Rule]:
        return sorted(
            Rule(**row)
            for row in self.rows("load_rules")
            if row.pop("doc_name") == doc_name
        )

    def induced_rules(self) -> list[Rule]:
        """Build rules from the logged model replies to the top-panel batches."""
        requested_batches = {row["batch_no"] for row in self.rows("top_panels")}
        groups = [
            row
            for row in self.rows("_usable_groups")
            if row["batch_no"] in requested_batches
        ]
        groups.sort(key=lambda group: group["place"])
        return [
            Rule(
                priority,
                "|".join(map(re.escape, group["panels"])),
                group["canonical"],
                *map(group.get, LEVELS),
            )
            for priority, group in enumerate(groups, 1)
        ]

    def assert_states(self, text: str, result: pa.Table) -> None:
        """Assert that the rows match the SQL output, and the column names too unless it is partial."""
        expected = self.run(text)
        if sql.has_all_columns(text):
            assert result.column_names == expected.column_names
        assert_same_rows(result.select(expected.column_names), expected.to_pylist())


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def assert_same_rows(result: DataFrame | pa.Table, expected: list[dict]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""

    def sort_key(row: dict) -> str:
        return repr(
            [str(row[name]) for name in sorted(row) if not isinstance(row[name], float)]
        )

    actual = collect_dicts(result)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
