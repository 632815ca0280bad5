"""Tests for ordered reads of a table part, which skip the sort if it was stored sorted."""

import pyarrow.parquet as pq
import pytest

from spendsift.columns import GOLD_SORT_COLUMNS
from spendsift.plans.publish import export_tables
from tests.builders import gold, words


def test_gold_export_preserves_order_without_shuffle_or_sort(
    spark, warehouse, tmp_path, fixed_partitions, written_plans
):
    warehouse.gold.publish(
        gold(spark, [(f"sél {n % 7}", words(n % 5 + 1)) for n in range(200)])
    )
    export_tables(warehouse, {"gold": str(tmp_path / "gold")})
    assert "Exchange" not in written_plans[-1] and "Sort" not in written_plans[-1]
    sort_keys = [
        tuple(map(row.get, GOLD_SORT_COLUMNS))
        for row in pq.read_table(tmp_path / "gold").to_pylist()
    ]
    assert len(sort_keys) == 200 and sort_keys == sorted(sort_keys)
