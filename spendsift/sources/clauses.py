"""Load the ordered list of boilerplate patterns that panel cleaning removes."""

from pyspark.sql import DataFrame, Row, SparkSession

from spendsift.sources.small import collect_at_most, read_text

MAX_CLAUSES = 1_000


def collect_ordered_clauses(clause_table: DataFrame) -> list[Row]:
    """Collect the (seq_no, clause_name, regex) rows in the order they are applied."""
    clauses = clause_table.select("seq_no", "clause_name", "regex")
    return sorted(collect_at_most(clauses, MAX_CLAUSES, "clauses"))


def read_clauses(spark: SparkSession, path: str) -> list[str]:
    """Read one pattern per line from a text file, skipping blank lines."""
    return [line for line in read_text(spark, path).splitlines() if line.strip()]
