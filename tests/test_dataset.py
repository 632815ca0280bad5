"""Tests for the rows that queries derive from a delivery without loading it into the warehouse."""

from spendsift.queries import dataset
from tests.builders import records, collect_tuples


def test_deduplication_only_compares_records_with_duplicate_ids(
    spark, tmp_path, monkeypatch
):
    input_counts, keep_first = [], dataset.keep_first

    def keep_first_spy(df):
        input_counts.append(df.count())
        return keep_first(df)

    monkeypatch.setattr(dataset, "keep_first", keep_first_spy)
    data = dataset.Dataset(spark, str(tmp_path))
    data.clause_rows = []
    first_file = [(str(n), "Sel", "fin") for n in range(50)]
    second_file = [
        ("0", "Riz", "FIN"),
        ("1", "Riz", "long"),
        (None, "Riz", "rond"),
        ("x", "Riz", "-"),
    ]
    silver_df = data.silver_rows(records(spark, {"a": first_file, "b": second_file}))
    expected = [*(("a", n + 1, "sel") for n in range(50)), ("b", 2, "riz")]
    assert collect_tuples(silver_df, "raw_file", "row_seq", "panel_clean") == expected
    assert input_counts == [4]
