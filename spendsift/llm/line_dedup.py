"""Line-level deduplication: remove lines common to many documents (menus, notices, licences).

Only line hashes and positions are aggregated and joined. Each text is rebuilt within its own row,
so the lines themselves are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from spendsift.functions.basic import let
from spendsift.llm.frames import ascii_lower, join_findings, document_key, null_to_empty
from spendsift.operators.joins import lookup_join
from spendsift.sources.scratch import store

MIN_DOCUMENTS = 10
_ASCII_WHITESPACE = " \t\n\v\f\r"
# Use 128 bits: at 10^11 lines, a 64-bit hash would make some rare line collide with a frequent one.
_LINE_HASH_COLUMNS = ["hash_a", "hash_b"]


def drop_shared_lines(
    docs: DataFrame,
    *,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `kept_text` (shared lines removed), `n_lines` (original line count) and `n_dropped`.

    Lines are split on `\\n` and normalized for comparison by trimming ASCII whitespace and
    lowercasing A-Z. A line with at least `min_chars` normalized characters that appears in at least
    `min_documents` documents is dropped everywhere; all other lines are preserved verbatim.

    Null or empty text counts as one empty line. A document whose lines are all dropped is kept with
    empty text. Documents are keyed by id (which may be null) and text, so duplicate rows count once
    and get the same result. Text length is unlimited, and empty input yields empty output. Existing
    columns with the same names as the output columns are overwritten.
    """
    lines = store(_hash_lines(docs, id_column, text_column, min_chars)).frame
    # Distinct (line, document) pairs are computed first, which avoids skew from very common lines.
    doc_counts = lines.groupBy(*_LINE_HASH_COLUMNS).agg(
        count_distinct("key").alias("documents")
    )
    shared_hashes = doc_counts.filter(col("documents") >= min_documents).select(
        *_LINE_HASH_COLUMNS
    )
    dropped_lines = lookup_join(
        lines,
        shared_hashes,
        _LINE_HASH_COLUMNS,
        "left_semi",
        salt_by=["key", "position"],
    )
    positions_by_doc = store(
        dropped_lines.groupBy("key").agg(collect_set("position").alias("finding"))
    )
    text = null_to_empty(text_column)

    def build_output_columns(drop_positions: Column) -> dict[str, Column]:
        newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
        return {
            "n_lines": (newline_count + 1).cast("long"),
            "n_dropped": coalesce(array_size(drop_positions), lit(0)).cast("long"),
            "kept_text": when(drop_positions.isNull(), text).otherwise(
                _remove_lines_at(text, drop_positions)
            ),
        }

    return join_findings(
        docs,
        document_key(id_column, text_column),
        positions_by_doc,
        build_output_columns,
    )


def _hash_lines(
    docs: DataFrame, id_column: str, text_column: str, min_chars: int
) -> DataFrame:
    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_ASCII_WHITESPACE))
    )
    key = document_key(id_column, text_column).alias("key")
    # Select the key before exploding; in the same select it would rehash the full text per line.
    return (
        docs.select(key, null_to_empty(text_column).alias("text"))
        .select("key", posexplode(trimmed_lines).alias("position", "line"))
        .filter(length("line") >= min_chars)
        .withColumn("line", ascii_lower(col("line")))
        .withColumns({name: xxhash64(lit(name), "line") for name in _LINE_HASH_COLUMNS})
        .drop("line")
    )


def _remove_lines_at(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(keep_positions, lambda position: lines[position]), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)
