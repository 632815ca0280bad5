from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, lit, sqrt

from spendsift.llm.mixing import (
    mix_sources,
    join_mix_texts,
    truncate_to_taken_words,
    weights_by_name,
    round_robin_weights,
)
from spendsift.sources.small import literal_table
from tests.llm import brute_force
from tests.llm.builders import collect_multiset, explain_plan, with_clashing_columns

SOURCES = ["web"] * 20 + ["Books"] * 4 + ["code", "é", "", "😀", "￿", None]


def table(spark, rows):
    return literal_table(spark, rows, "doc_id long, source string, text string")


def random_rows(count: int = 1500) -> list[tuple]:
    rng = Random(1)
    return [(n, rng.choice(SOURCES), "w " * rng.randint(0, 30)) for n in range(count)]


def source_sizes(rows) -> Counter:
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(brute_force.split_words(text))
    return sizes


@pytest.mark.parametrize(("share", "repeats"), [(1.5, 2), (0.2, 1), (2.5, 4)])
def test_schedule_follows_weighted_fair_queuing_up_to_budget(
    spark, fixed_partitions, share, repeats
):
    rows = random_rows()
    sizes = source_sizes(rows)
    targets = brute_force.mix_targets(sizes, [5, 2, 1], share, repeats)
    weight = round_robin_weights([5, 2, 1])
    mix = mix_sources(
        table(spark, rows), weight, budget_share=share, max_repeats=repeats
    )
    assert dict(mix.sources.select("source", "target").collect()) == pytest.approx(
        targets
    )

    schedule = sorted(mix.schedule.collect())
    queued = Counter()
    finish_times = []
    for entry in schedule:
        assert entry.repeat == queued[entry.source] // sizes[entry.source]
        queued[entry.source] += entry.size
        finish_times.append(round(queued[entry.source] / targets[entry.source], 9))
    assert finish_times == sorted(finish_times)
    assert [entry.position for entry in schedule] == list(range(1, len(schedule) + 1))
    offsets = list(accumulate((entry.taken for entry in schedule), initial=0))
    assert offsets == [
        *(entry.offset for entry in schedule),
        int(share * sizes.total()),
    ]
    assert len({(entry.document.id, entry.repeat) for entry in schedule}) == len(
        schedule
    )
    tolerance = 30 * len(sizes) / offsets[-1]
    assert all(
        target - 30 < queued[name] <= target * (1 + tolerance)
        for name, target in targets.items()
    )

    taken = Counter()
    for entry in schedule:
        taken[entry.document.id] += entry.taken
    assert collect_multiset(mix.usage, "document.id", "taken") == Counter(
        (n, taken[n]) for n, _, _ in rows
    )


@pytest.mark.parametrize("share", [1.5, 0.013])
def test_splitting_documents_meets_every_source_target(spark, fixed_partitions, share):
    rng = Random(2)
    rows = [(n, f"s{n % 40}", " é\tw" * rng.choice([0, 1, 5, 400])) for n in range(120)]
    rows += [(120, None, "w " * 50_000), (121, "empty", None), (122, "tiny", "w")]
    docs = with_clashing_columns(table(spark, rows), "quota", "length")
    sizes = source_sizes(rows)
    weight = round_robin_weights([5, 2, 1])
    mix = mix_sources(
        docs, weight, budget_share=share, max_repeats=2, split_documents=True
    )

    taken = Counter(dict.fromkeys(sizes, 0))
    truncated_sources = set()
    for entry in (
        join_mix_texts(docs, mix)
        .withColumn("part", truncate_to_taken_words())
        .collect()
    ):
        assert entry.text.startswith(entry.part) and entry.offset == taken.total()
        assert entry.source not in truncated_sources
        taken[entry.source] += len(brute_force.split_words(entry.part))
        if entry.taken < entry.size:
            truncated_sources.add(entry.source)
    assert taken == pytest.approx(
        brute_force.mix_targets(sizes, [5, 2, 1], share, 2), abs=2
    )
    assert truncated_sources and taken.total() == int(share * sizes.total())
    usage = mix.usage.collect()
    assert len(usage) == len(rows) and all(row.taken <= 2 * row.size for row in usage)


def test_order_depends_on_seed_but_not_partitioning(
    spark, fixed_partitions, no_broadcasts
):
    docs = table(spark, random_rows(200))

    def collect_schedule(df, seed: int) -> Counter:
        mix = mix_sources(df, sqrt("source_size"), budget_share=0.5, seed=seed)
        return collect_multiset(mix.schedule, "position", "document.id", "taken")

    assert (
        collect_schedule(docs, 1)
        == collect_schedule(docs.repartition(5), 1)
        != collect_schedule(docs, 2)
    )


def test_edge_case_rows_and_column_name_collisions(spark, stored_frames, capsys):
    long_text = "w\n" * 300_000
    rows = [
        (1, "a", None),
        (2, "a", " \t"),
        (None, "a", "x y"),
        *[(3, None, "x\xa0y z")] * 3,
    ]
    rows += [(4, "empty", ""), (5, "unwanted", "x"), (6, "a", long_text)]
    docs = with_clashing_columns(
        table(spark, rows), "size", "weight", "target", "document"
    )
    weight = weights_by_name({"a": 1, None: 3, "empty": 9, "unwanted": -1})
    mix = mix_sources(docs, weight, budget_share=5, max_repeats=2)
    assert collect_multiset(mix.usage, "document.id", "size", "target", "taken") == {
        (1, 0, 600_004, 0): 1,
        (2, 0, 600_004, 0): 1,
        (None, 2, 600_004, 4): 1,
        (3, 2, 12, 4): 3,
        (4, 0, 0, 0): 1,
        (5, 1, 0, 0): 1,
        (6, 300_000, 600_004, 600_000): 1,
    }
    texts = join_mix_texts(docs, mix).collect()
    assert [row.position for row in texts] == list(range(1, 11))
    assert Counter(row.text for row in texts) == {"x y": 2, "x\xa0y z": 6, long_text: 2}
    plans = "".join(explain_plan(df, capsys) for df in (*stored_frames, mix.usage))
    assert not any(
        name in plans for name in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_hot_source_with_duplicate_rows_does_not_skew_partitions(
    spark, fixed_partitions, stored_frames
):
    docs = spark.range(40_000).selectExpr(
        "1 AS doc_id", "'web' AS source", "'w' AS text", "3 AS n"
    )
    mix = mix_sources(docs, lit(1), budget_share=0.5, size=col("n"))
    assert collect_multiset(mix.usage, "taken") == {(3,): 20_000, (0,): 20_000}
    for ranges_df in (
        df for df in stored_frames if {"range_no", "row"} <= set(df.columns)
    ):
        assert max(collect_multiset(ranges_df, "range_no").values()) < 10_000


@pytest.mark.parametrize("split", [False, True])
@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_gives_empty_schedule(spark, rows, split):
    mix = mix_sources(table(spark, rows), lit(1), split_documents=split)
    assert (mix.usage.count(), mix.schedule.count()) == (len(rows), 0)
