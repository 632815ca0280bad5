"""Tests for when a delivery is repartitioned solely to use all available cores."""

import pytest

from spendsift.operators import joins
from spendsift.queries.dataset import Dataset
from spendsift.sources.tables import table_path
from tests.builders import records


@pytest.mark.parametrize("one_file", [True, False])
def test_repartitions_only_with_fewer_files_than_cores(
    spark, tmp_path, monkeypatch, capsys, one_file
):
    monkeypatch.setattr(joins, "_MIN_SCAN_BYTES", 0, raising=False)
    num_cores = spark.sparkContext.defaultParallelism
    num_files = 1 if one_file else num_cores
    delivery_df = records(
        spark, {"a": [(str(n), "Sel", "fin") for n in range(50 * num_cores)]}
    )
    delivery_df.repartition(num_files).write.parquet(
        table_path(str(tmp_path), "purchase_lines")
    )

    records_df = Dataset(spark, str(tmp_path)).records()
    records_df.explain()
    assert ("Exchange" in capsys.readouterr().out) == (num_files < num_cores)
    assert records_df.count() == 50 * num_cores
