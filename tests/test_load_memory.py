"""Tests for per-task memory usage during a load."""

from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, octet_length

from spendsift.plans import silver
from spendsift.plans.settings import LoadSettings
from tests.builders import records, words


def test_sort_partitions_stay_within_byte_limit_for_long_texts(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(silver, "_SORTED_BYTES_PER_TASK", 500_000, raising=False)
    delivery = records(
        spark, {"a": [(str(n), "Sel", words(250)) for n in range(1_000)]}
    )
    silver.append_to_silver(warehouse, delivery, LoadSettings())
    text_bytes = F.sum(octet_length("designation") + octet_length("designation_clean"))
    file_stats = (
        warehouse.read_silver()
        .groupBy(input_file_name())
        .agg(text_bytes, F.count("*"))
        .collect()
    )
    assert max(size for _, size, _ in file_stats) <= 500_000
    assert sum(count for *_, count in file_stats) == 1_000
