"""Tests for the shuffle cost of warehouse verification."""

from spendsift.plans.integrity import verify_storage
from spendsift.plans.settings import LoadSettings
from spendsift.plans.silver import append_to_silver
from tests.builders import records, collect_tuples


def test_silver_fingerprints_are_scanned_and_shuffled_once(spark, warehouse, capsys):
    input_df = records(spark, {"a": [("1", "Sel", "fin"), ("2", "Sel", "gros")]})
    append_to_silver(warehouse, input_df, LoadSettings())
    checks_df = verify_storage(warehouse)
    checks_df.explain("formatted")
    assert capsys.readouterr().out.count("ReadSchema: struct<row_hash:string>") == 1
    assert [row for row in collect_tuples(checks_df) if "fingerprint" in row[0]] == [
        ("fingerprint_index", 2, 2, 0, None),
        ("unique_fingerprints", 2, 2, 0, None),
    ]
