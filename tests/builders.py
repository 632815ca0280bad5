"""Test data builders. All records and model replies in the tests are synthetic."""

import csv
import gzip
import hashlib
import io
import json
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from spendsift.columns import LEVELS, RECORD_FIELDS, UNCLASSIFIED
from spendsift.functions.steps import Step, apply_steps
from spendsift.operators.gold import build_gold
from spendsift.sources.small import literal_table
from spendsift.sources.tables import SCHEMAS
from spendsift.sources.taxonomy import Taxonomy

BOILERPLATE_CLAUSES = [
    "ou +analogue|ou +assimilé",
    "haut +de +gamme",
    "(avec +)?livraison +et +montage( +de)?",
]

TAXONOMY_DOCUMENT = {
    "version": "7",
    "patterns": [
        {
            "regex": "pneu",
            "canonical": "Pneu",
            "l1": "Mobilité",
            "l2": "Pièces",
            "l3": "Roues",
        },
        {
            "regex": "riz|semoule",
            "canonical": "Féculent",
            "l1": "Cuisine",
            "l2": "Épicerie",
        },
        {"regex": "carte(?! memoire)", "canonical": "Carte", "l1": "Bureau"},
        {
            "regex": "chambre a air",
            "canonical": "Pneu",
            "l1": "Mobilité",
            "l2": "Divers",
        },
    ],
    "tree": {
        "Mobilité": {"children": [{"name": "Pièces", "children": ["Roues"]}, "Engins"]},
        "Cuisine": {"children": ["Épicerie"]},
        UNCLASSIFIED: {"children": [UNCLASSIFIED]},
    },
}


def taxonomy(spark, document: dict = TAXONOMY_DOCUMENT, name: str = "test") -> Taxonomy:
    documents_df = literal_table(
        spark, [(name, json.dumps(document))], SCHEMAS["taxonomy_files"]
    )
    return Taxonomy(documents_df, name)


def apply_cleaning(spark, texts: Sequence[str | None], transform) -> list:
    """Apply a column function or a sequence of steps to the texts; return results in order."""
    df = literal_table(spark, enumerate(texts), "n int, text string").repartition(2)
    steps = [Step(transform)] if callable(transform) else transform
    return [
        value
        for _, value in collect_tuples(
            apply_steps(df, "text", "value", steps), "n", "value"
        )
    ]


def random_texts(
    fragments: Sequence[str], count: int, longest: int = 8, seed: int = 0
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def make_export_bytes(
    rows: Iterable[Sequence], header: Sequence[str] = RECORD_FIELDS
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows([header, *rows])
    return gzip.compress(buffer.getvalue().encode("utf-8-sig"), mtime=0)


def records(spark, rows_by_file: dict[str, Iterable[Sequence]]) -> DataFrame:
    """Build a DataFrame of raw records from each file's (id, panel, designation) rows."""
    rows = [
        (name, n, *row)
        for name, lines in rows_by_file.items()
        for n, row in enumerate(lines, 1)
    ]
    return literal_table(spark, rows, SCHEMAS["purchase_lines"])


def gold(spark, lines: Iterable[tuple[str, str]], rules=()) -> DataFrame:
    """Build a gold DataFrame from (cleaned panel, cleaned designation) pairs."""
    rows = [
        (
            str(n),
            panel,
            text,
            len(text.split()),
            hashlib.sha256(b"%d" % n).hexdigest(),
            "c",
            "r",
        )
        for n, (panel, text) in enumerate(lines)
    ]
    schema = (
        "id string, panel_clean string, designation_clean string, token_count bigint,"
        " row_hash string, source_file string, run_id string"
    )
    return build_gold(literal_table(spark, rows, schema), rules)


def make_panel_counts(spark, row_counts: dict[str, int]) -> DataFrame:
    return literal_table(
        spark, row_counts.items(), "panel_clean string, row_count bigint"
    )


def words(count: int) -> str:
    return " ".join(["mot"] * count)


def result(canonical: str, *path: str, **extra_fields) -> dict:
    """Build a model classification payload, padding the category path with `UNCLASSIFIED`."""
    return {
        "canonical": canonical,
        **dict(zip(LEVELS, [*path, *[UNCLASSIFIED] * 5])),
        **extra_fields,
    }


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*(columns or "*")).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
