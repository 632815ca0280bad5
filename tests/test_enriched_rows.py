"""Tests for applying a taxonomy map to the gold table without shuffling the whole table."""

from pyspark.sql.functions import lit, nullif
from spendsift.operators import joins
from spendsift.sources.scratch import Stored, store
from tests.builders import gold, collect_tuples


def test_sparse_lookup_join_prefilters_facts_for_large_dimension(spark, monkeypatch):
    fact_counts, salted_join = [], joins.salted_join

    def salted_join_spy(facts, *args, **kwargs):
        fact_counts.append(facts.count())
        return salted_join(facts, *args, **kwargs)

    monkeypatch.setattr(Stored, "is_small", False)
    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    facts = spark.range(1_000).withColumn("key", nullif("id", lit(1)))
    dimension = spark.range(0, 2_000, 10).selectExpr("id AS key", "-id AS value")
    joined = joins.sparse_lookup_join(facts, dimension, ["key"], salt_by=["id"])
    assert collect_tuples(joined, "id", "value") == [
        (n, None if n % 10 else -n) for n in range(1_000)
    ]
    assert fact_counts == [100]
