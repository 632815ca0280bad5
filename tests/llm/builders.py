"""Builders for small corpus test tables. All texts are synthetic."""

from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spendsift.sources.small import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
ITEMS_SCHEMA = "item_id long, text string"
# Names that operators use for temporary columns, plus some that require quoting.
INTERNAL_COLUMN_NAMES = (
    *"key KEY_ finding computed row page position line id label salt shard hot_key leads".split(),
    *("range_no", "deciding_rule", "count", "content", "window", "a.b", "with `tick`"),
)


def prose(seed: int, num_words: int) -> str:
    """Generate random words, so that texts with different seeds have almost no overlap."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def make_documents(
    spark, rows: Iterable[tuple[int | None, str | None]], lang: str = "en"
) -> DataFrame:
    document_rows = [
        (doc_id, text, lang, None, text and len(text) or 0) for doc_id, text in rows
    ]
    return literal_table(spark, document_rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names))
    )


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    table = result_df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert all(
        set(table[name].to_pylist()) == {"mine"} for name in INTERNAL_COLUMN_NAMES
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def explain_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
