from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from spendsift.llm.decontamination import find_contamination, winnow
from spendsift.sources.small import literal_table
from tests.llm import brute_force
from tests.llm.builders import (
    ITEMS_SCHEMA,
    assert_extra_columns_preserved,
    collect_multiset,
    make_documents,
    explain_plan,
    prose,
    with_clashing_columns,
)


def assert_equals_brute_force(spark, rows, items, window_words=10, **options):
    docs = make_documents(spark, rows)
    benchmark = literal_table(spark, items, ITEMS_SCHEMA)
    results = find_contamination(
        docs, benchmark, window_words=window_words, **options
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        n_words, hit_positions, item_ids = brute_force.contamination(
            row.text, items, window_words
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert row.contaminated == bool(hit_positions)
        assert [pos for span in row.spans for pos in range(*span)] == sorted(
            hit_positions
        )
        assert not any(span.stop in hit_positions for span in row.spans)
    return results


@pytest.mark.parametrize(
    ("window_words", "gram_words"), [(10, 5), (10, 1), (7, 3), (6, 9)]
)
def test_finds_all_matches_with_many_duplicate_hashes(spark, window_words, gram_words):
    rng = Random(gram_words)

    def random_text(n_words: int) -> str:
        return " ".join(rng.choices("ab", k=n_words))

    rows = [(n, random_text(rng.randint(0, 60))) for n in range(200)] + [
        (200, "a " * 40)
    ]
    items = [(n, random_text(rng.randint(8, 14))) for n in range(8)] + [(8, "a " * 10)]
    results = assert_equals_brute_force(
        spark, rows, items, window_words, gram_words=gram_words
    )
    assert 20 < sum(row.contaminated for row in results) < len(rows)


def test_edge_case_documents_and_benchmark_items(spark, either_size):
    passage = prose(1, 30)
    words = passage.split()
    texts = [
        *(
            None,
            "",
            "?!",
            passage,
            passage.upper().replace(" ", "_,\n"),
            "lone",
            "alone",
            "Été x",
        ),
        *(
            "été x",
            " ".join(words[3:12]),
            " ".join(words[3:13]),
            "two words two",
            "two, 😀 words",
        ),
        f"{prose(2, 50_000)} {passage} {prose(3, 7)} {' '.join(words[:10])}",
    ]
    rows = [
        *enumerate(texts),
        (3, passage),
        (3, "clean"),
        (None, passage),
        (None, "clean"),
    ]
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (1, None),
        (2, "..."),
        (3, "Lone!"),
    ]
    assert_equals_brute_force(spark, rows, [*items, (None, "two words"), (4, "Été X")])


def test_empty_tables(spark):
    assert_equals_brute_force(spark, [], [(1, "a")])
    assert_equals_brute_force(spark, [(1, prose(1, 20))], [])


def test_handles_column_name_collisions(spark):
    docs = with_clashing_columns(
        make_documents(spark, [(1, "a b")]), "n_hit", "item_id", "start"
    )
    items = with_clashing_columns(
        literal_table(spark, [(1, "b")], ITEMS_SCHEMA), "doc_id"
    )
    result = find_contamination(docs, items)
    assert_extra_columns_preserved(result)
    assert set(collect_multiset(result, "n_words", "n_hit")) == {(2, 1)}


def test_winnowing_long_text_gives_expected_fingerprint_density(spark):
    texts = literal_table(spark, [(1, prose(1, 700_000))], "key long, text string")
    words_in_context = winnow(texts, [10], 5).agg(F.sum(size("context"))).first()[0]
    assert words_in_context / 15 == pytest.approx(700_000 * 2 / 7, rel=0.01)


def test_plans_have_no_python_udfs_or_cross_joins(
    spark, stored_frames, either_size, capsys
):
    docs = make_documents(spark, [(1, prose(1, 20))])
    result = find_contamination(docs, docs.withColumnRenamed("doc_id", "item_id"))
    plans = "".join(explain_plan(df, capsys) for df in (*stored_frames, result))
    assert not any(
        name in plans for name in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_finds_matches_across_chunk_boundaries(spark):
    passage = prose(1, 10)
    filler = prose(2, 2100).split()
    offsets = [*range(1010, 1036), *range(2036, 2050), 2100]
    rows = [
        (n, " ".join([*filler[:n], passage, *filler[n : n + n % 3 * 20]]))
        for n in offsets
    ]
    results = assert_equals_brute_force(
        spark, rows, [(1, passage), (2, " ".join(filler[1023:1026]))]
    )
    assert all(1 in row.item_ids for row in results)


def test_with_whole_stage_codegen_disabled(spark):
    passage = prose(1, 12)
    rows = [(1, None), (2, passage), (3, f"{prose(2, 200_000)} {passage}")]
    spark.conf.set("spark.sql.codegen.wholeStage", "false")
    try:
        assert_equals_brute_force(spark, rows, [(1, passage)])
    finally:
        spark.conf.unset("spark.sql.codegen.wholeStage")


def test_many_benchmark_items_with_common_prefix(spark):
    prefix = prose(1, 14)
    items = [(n, f"{prefix} {prose(n + 2, 3)}") for n in range(500)]
    assert_equals_brute_force(spark, [(1, f"{prefix} x " * 3), (2, items[7][1])], items)
