"""Tests for the cost of deleting one source's rows from a shared data file."""

from spendsift.plans.settings import LoadSettings
from spendsift.plans.silver import append_to_silver, withdraw_files
from tests.builders import records, collect_tuples


def test_retained_rows_are_rewritten_without_shuffle_or_sort(
    spark, warehouse, written_plans
):
    delivery_df = records(
        spark, {name: [(name, "Sel", "fin"), ("", "Sel", "fin")] for name in "ab"}
    )
    append_to_silver(warehouse, delivery_df, LoadSettings())
    retained_rows = collect_tuples(warehouse.silver.read().filter("raw_file = 'b'"))
    written_plans.clear()

    withdraw_files(warehouse, delivery_df.filter("raw_file = 'a'"))
    rewrite_plans = [plan for plan in written_plans if "designation_clean" in plan]
    assert rewrite_plans and not any(
        "Sort" in plan or "- Exchange" in plan for plan in rewrite_plans
    )
    assert (
        len(retained_rows) == 2
        and collect_tuples(warehouse.silver.read()) == retained_rows
    )
