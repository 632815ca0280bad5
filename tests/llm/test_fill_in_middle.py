import hashlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import asc, desc, lit, spark_partition_id

from spendsift.llm.fill_in_middle import FimConfig, fill_in_middle, restore_texts
from tests.llm import brute_force
from tests.llm.builders import (
    collect_multiset,
    make_documents,
    explain_plan,
    prose,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output")
FRAGMENTS = [
    "a",
    "bé",
    "😀",
    " ",
    "  ",
    "\n",
    "\v",
    "\xa0",
    "\x1c",
    "\0",
    " <P ",
    " S> ",
    "<",
    "<M",
]


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def edge_case_rows() -> list[tuple]:
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", " ", "one", "a <S> b", "<P>", prose(1, 20_000)] * 6
    return [*enumerate(texts, -5), *[(None, "no id at all"), (7, "a reused id")] * 3]


@pytest.mark.parametrize("piece_tokens", [3, 4096])
def test_outputs_and_digests_match_brute_force(spark, tiny_batches, piece_tokens):
    rows = edge_case_rows() if piece_tokens > 3 else edge_case_rows()[:400]
    expected = Counter()
    for doc_id, text in rows:
        *metadata, output = brute_force.fill_in_middle(doc_id, text)
        expected[doc_id, *metadata, output, sha256(output), sha256(text)] += 1
    docs = with_clashing_columns(
        make_documents(spark, rows), "n", "form", "piece", "output", "draws"
    )
    result = fill_in_middle(docs, FimConfig(piece_tokens=piece_tokens))
    assert (
        collect_multiset(result, *COLUMNS, "output_sha256", "restored_sha256")
        == expected
    )
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


def test_restore_texts_round_trip(spark):
    sentinels = {
        name: f"<|fim_{name[:6]}|>"
        for name in ("prefix_mark", "middle_mark", "suffix_mark")
    }
    rows = edge_case_rows()
    config = FimConfig(seed=7, rate_percent=100, spm_percent=50, **sentinels)
    outputs = fill_in_middle(make_documents(spark, rows), config).select(
        "doc_id", "form", "output"
    )
    assert outputs.filter("form = 'plain' AND output <> ''").isEmpty()
    restored = collect_multiset(restore_texts(outputs, config), "doc_id", "restored")
    assert restored == Counter((doc_id, text or "") for doc_id, text in rows)


def test_long_text_requires_single_shuffle(spark, capsys):
    text = prose(2, 1000) * 1000
    docs = make_documents(spark, [(1, text)])
    result = fill_in_middle(docs, FimConfig(rate_percent=100), keep_output=False)
    assert explain_plan(result, capsys).count(") Exchange") == 1
    assert "output" not in result.columns and result.first().restored_sha256 == sha256(
        text
    )


def test_duplicate_rows_do_not_skew_partitions(spark, fixed_partitions):
    docs = spark.range(8000).select(lit(1).alias("doc_id"), lit("a b c").alias("text"))
    partition_sizes = collect_multiset(fill_in_middle(docs), spark_partition_id())
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) < 1200


def test_partitioning_is_independent_of_row_order_within_partitions(
    spark, fixed_partitions
):
    docs = spark.range(0, 600, 1, 3).selectExpr("id % 150 AS doc_id", "'a b c' AS text")
    ascending, descending = (
        collect_multiset(
            fill_in_middle(docs.sortWithinPartitions(order)),
            "doc_id",
            spark_partition_id(),
        )
        for order in (asc("doc_id"), desc("doc_id"))
    )
    assert ascending == descending and ascending.total() == 600


def test_empty_table(spark):
    assert fill_in_middle(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("mark", ["", "<S>", "x<S>y", "||", "P<"])
def test_rejects_ambiguous_sentinels(mark):
    with pytest.raises(ValueError, match="mark"):
        FimConfig(prefix_mark=mark)
