import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, rand, when

from spendsift.operators import batches, changes, dedup, joins, ranking
from spendsift.operators.components import connected_components
from spendsift.operators.records import validate
from spendsift.sources.scratch import broadcast_limit, store
from spendsift.sources.small import collect_at_most, literal_table
from tests import brute_force
from tests.builders import records, collect_tuples


@pytest.mark.parametrize(
    "hot_id_rows", [1, 30, 1000], ids=["all hot", "some hot", "none hot"]
)
def test_dedup_outcomes_match_reference_on_random_records(spark, hot_id_rows):
    rng = random.Random(3)
    ids = ["7", "7", "007", "7 ", "NA", "\xa0", "", None]
    texts = ["Noir", "NOIR!", "bleu", "-", None]
    files = {
        name: [
            (rng.choice(ids), rng.choice("pq"), rng.choice(texts)) for _ in range(45)
        ]
        for name in ("z", "é", "B", "a")
    }
    history = {brute_force.fingerprint("NA", "bleu"), "0" * 64}

    expected, seen, seen_in_batch = [], set(), set()
    for name in sorted(files):
        for index, (record_id, _, designation) in enumerate(files[name]):
            row_hash = brute_force.fingerprint(record_id, designation)
            batch_key = (row_hash, name, index // 10)
            conditions = {
                "rejected": row_hash is None,
                "intra": batch_key in seen_in_batch,
                "history": row_hash in history,
                "cross": row_hash in seen,
            }
            expected.append(
                (
                    name,
                    index + 1,
                    row_hash,
                    next(filter(conditions.get, conditions), "kept"),
                )
            )
            seen.add(row_hash)
            seen_in_batch.add(batch_key)

    shuffled_df = records(spark, files).orderBy(rand(1))
    history_df = literal_table(
        spark,
        [("NA", known_hash) for known_hash in history],
        "id string, row_hash string",
    )
    outcomes_df = dedup.assign_outcomes(
        shuffled_df, history_df, batch_rows=10, hot_id_rows=hot_id_rows
    )
    assert (
        collect_tuples(outcomes_df, "raw_file", "row_seq", "row_hash", "outcome")
        == expected
    )
    marked_df = dedup.mark_duplicates(
        shuffled_df, history_df, batch_rows=10, hot_id_rows=hot_id_rows
    )
    outcomes_df = dedup.validate_marked_records(marked_df)
    assert (
        collect_tuples(outcomes_df, "raw_file", "row_seq", "row_hash", "outcome")
        == expected
    )

    kept_df = dedup.assign_outcomes(shuffled_df).filter(col("outcome") == dedup.KEPT)
    deduped_df = dedup.keep_first(validate(shuffled_df))
    assert collect_tuples(deduped_df, *shuffled_df.columns) == collect_tuples(
        kept_df, *shuffled_df.columns
    )


def test_mark_then_validate_matches_assign_outcomes_for_mostly_unique_ids(
    spark, either_size
):
    lines = [(str(n), "p", "-" if n % 9 == 0 else "noir") for n in range(300)]
    df = records(
        spark, {"a": lines, "b": [*lines[:20], (None, None, None), ("21", "p", "bleu")]}
    )
    df = store(df.union(df.filter("row_seq = 50"))).frame
    history = [
        (line_id, brute_force.fingerprint(line_id, "noir"))
        for line_id in ("1", "70", "x")
    ]
    history_df = literal_table(spark, history, "id string, row_hash string")
    outcomes_df = dedup.validate_marked_records(dedup.mark_duplicates(df, history_df))
    assert collect_tuples(outcomes_df) == collect_tuples(
        dedup.assign_outcomes(df, history_df), *outcomes_df.columns
    )


def test_saturated_filter_finds_all_repeated_keys(spark, either_size):
    df = spark.range(5_000).withColumn(
        "key", expr("if(id < 1000, nullif(id div 4, 0), id)")
    )
    unique_df, candidates_df, max_key_rows = joins.split_repeated_keys(df, ["key"])
    assert (
        collect_tuples(unique_df.union(candidates_df)) == collect_tuples(df)
        and max_key_rows == 4
    )
    assert candidates_df.filter("id < 1000").count() == 1_000
    assert unique_df.count() == 4_000 or broadcast_limit(spark) < 0


def test_batch_label_ends_at_last_row_seq(spark, either_size):
    positions = [("a", 1), ("a", 100_000), ("a", 100_001), ("b", 7), ("b", 12_345_678)]
    labelled = batches.label_batches(
        literal_table(spark, positions, "raw_file string, row_seq long")
    )
    assert [chunk for *_, chunk in collect_tuples(labelled.records)] == [
        "chunk_0000001_0100000.parquet",
        "chunk_0000001_0100000.parquet",
        "chunk_0100001_0100001.parquet",
        "chunk_0000001_0000007.parquet",
        "chunk_12300001_12345678.parquet",
    ]


def test_plans_load_strategies_for_delivery_backlog(spark):
    uploads = [
        (1, "a", "x", "unreadable", None, "REFUSED"),
        (2, "a", "1", "ok", None, "FULL"),
        (2, "b", "1", "ok", None, "FULL"),
        (3, "a", "y", "malformed", "1", "REFUSED"),
        (3, "b", "2", "ok", "1", "UPSERT"),
        (3, "c", "1", "ignored", None, "IGNORED"),
        (9, "a", "1", "ok", "1", "SKIP"),
        (9, "b", "1", "ok", "2", "UPSERT"),
        (9, "d", "1", "ok", None, "INCREMENTAL"),
    ]
    schema = (
        "upload_id long, delivery_no int, raw_file string, md5 string, status string"
    )
    uploads_df = literal_table(
        spark, [(n, *row[:4]) for n, row in enumerate(uploads)], schema
    )
    assert (
        collect_tuples(changes.plan_deliveries(uploads_df).drop("upload_id")) == uploads
    )


@pytest.fixture
def skewed_facts(spark):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 > 0, col("id") % 200)
    return spark.range(3000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed_facts, how):
    dimension_df = spark.range(130).select(
        (col("id") % 120).alias("key"), col("id").alias("value")
    )
    salted_df = joins.salted_join(
        skewed_facts, dimension_df, ["key"], how, salt_by=["id"], rows_per_shard=25
    )
    expected_df = skewed_facts.join(dimension_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert collect_tuples(salted_df) == collect_tuples(expected_df)


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_row_numbers_and_running_sums_span_range_partitions(
    spark, fixed_partitions, count
):
    df = spark.range(count).withColumn("weight", col("id") * 7919 % 5)
    numbered_df = ranking.number_rows(df, desc("weight"), "id", running_sum_of="weight")
    sorted_ids = sorted(range(count), key=lambda n: (-(n * 7919 % 5), n))
    running_sums = accumulate(n * 7919 % 5 for n in sorted_ids)
    assert collect_tuples(numbered_df, "row_no", "id", "running_sum") == list(
        zip(range(1, count + 1), sorted_ids, running_sums)
    )


@pytest.mark.parametrize("edges_per_block", [7, 1_000_000])
def test_connected_components_of_chain_and_star_graphs(
    spark, fixed_partitions, edges_per_block
):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, n) for n in range(1001, 1100)]
    edges_df = literal_table(
        spark, [*chain, *star, (-5, -6), (-6, -5)], "a long, b long"
    )
    members = {}
    for node, component in collect_tuples(
        connected_components(edges_df, edges_per_block=edges_per_block)
    ):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == [
        [-6, -5],
        list(range(151)),
        list(range(1000, 1100)),
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_store_reports_uncompressed_size(spark):
    stored = store(
        spark.range(1000).withColumn("text", lit("é" * 500)), top=F.max("id")
    )
    assert (stored.rows, stored.metrics) == (1000, {"top": 999})
    assert stored.size_bytes >= 1_000_000


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_at_most(spark.range(4), 3, "things")
