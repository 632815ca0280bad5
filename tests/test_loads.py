import json
import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendsift.columns import GOLD_COLUMNS, GOLD_SORT_COLUMNS
from spendsift.plans import publish, silver
from spendsift.plans.settings import LoadSettings
from spendsift.sources.taxonomy import Rule
from tests.builders import records, taxonomy, collect_tuples, words

SETTINGS = LoadSettings([Rule(1, "toner", "Toner", "Bureau")], batch_rows=5)

LINES = [
    ("1", "Toner", "Noir"),
    ("1", "Papier", "NOIR!"),
    ("2", "-", "Bleu"),
    (" ", "Toner", "Cyan"),
    ("", "N/A", "-"),
    ("1", "Toner", "noir"),
    ("1", "Toner", "noir"),
    ("1", "Toner", "Jaune"),
]


def file_mtimes(warehouse) -> dict[Path, int]:
    files = (path for path in Path(warehouse.root).rglob("*") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files}


def strategies_by_file(plan) -> dict[str, str]:
    return dict(collect_tuples(plan.files, "raw_file", "strategy"))


class SimulatedCrash(Exception):
    pass


def stop(*_, **__):
    raise SimulatedCrash


def test_commit_fails_if_concurrent_load_committed_first(warehouse):
    slow_load = warehouse.begin_load()
    fast_load = warehouse.begin_load()
    warehouse.commit(fast_load)
    with pytest.raises(RuntimeError, match="Another load"):
        warehouse.commit(slow_load)


def test_append_and_withdraw_are_idempotent(spark, warehouse):
    delivery = records(spark, {"a": LINES[:3], "b": LINES[5:]})
    for _ in range(2):
        silver.append_to_silver(warehouse, delivery, SETTINGS)
    assert collect_tuples(warehouse.read_silver(), "raw_file", "load_no") == [
        ("a", 1),
        ("a", 1),
        ("b", 1),
    ]
    for _ in range(2):
        silver.withdraw_files(warehouse, records(spark, {"a": LINES, "unknown": LINES}))
        assert collect_tuples(warehouse.read_silver(), "raw_file", "designation") == [
            ("b", "Jaune")
        ]


@pytest.mark.parametrize("filler_rules", [0, 400])
def test_gold_is_filtered_sorted_and_reclassified(
    spark, warehouse, fixed_partitions, filler_rules
):
    non_matching_rules = [
        Rule(10 + n, f"jamais {n}", "Rien") for n in range(filler_rules)
    ]
    panels = ["Zinc", "Œufs", "ورق", "Toner", "Acier"]
    lines = [(str(n), panels[n % 5], words(n % 7 + 1)) for n in range(200)]
    lines += [
        ("a", "Toner", words(300)),
        ("b", "Toner", words(301)),
        ("c", "-", "x"),
        ("c", "Sel", "x"),
    ]
    settings = LoadSettings([*SETTINGS.rules, *non_matching_rules])
    silver.append_to_silver(warehouse, records(spark, {"a": lines}), settings)
    old_gold = publish.publish_gold(warehouse, settings.rules)
    new_gold = publish.publish_gold(
        warehouse, [Rule(1, "zinc|acier", "Métal"), *non_matching_rules]
    )

    assert new_gold.columns == list(GOLD_COLUMNS)
    assert dict(collect_tuples(new_gold.groupBy("panel_canonical").count())) == {
        "Métal": 80,
        "toner": 41,
        "œufs": 40,
        "ورق": 40,
    }
    assert old_gold.filter("panel_canonical = 'Toner'").count() == 41
    files = sorted(
        Path(warehouse.gold.path, warehouse.gold.latest_part()).glob("*.parquet")
    )
    sort_keys = [
        tuple(row.values())
        for f in files
        for row in pq.read_table(f, columns=list(GOLD_SORT_COLUMNS)).to_pylist()
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "ZSTD"


def test_publish_fails_when_upstream_layer_is_missing(warehouse):
    with pytest.raises(FileNotFoundError):
        publish.publish_gold(warehouse, [])
    with pytest.raises(FileNotFoundError):
        publish.publish_dashboard(warehouse)


def read_report(warehouse) -> dict:
    (path,) = Path(warehouse.reports.path, warehouse.reports.latest_part()).glob(
        "report/*.json"
    )
    return json.loads(path.read_text())
