"""Validate corpus queries on the sample tables against SQL, brute force or held-out labels."""

import hashlib
import os
import struct
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from spendsift.llm import queries, sql
from spendsift.llm.quality import evaluate_quality
from spendsift.llm.tables import TABLE_COLUMNS, read_table
from spendsift.llm.toxicity import score_toxicity
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.builders import collect_multiset, make_documents


def folder(name: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def run_sql(statement: str, data_dir: str):
    connection = duckdb.connect()
    for table in TABLE_COLUMNS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(statement).to_arrow_table()


def read_labels(column: str, data_dir: str) -> dict[int, int]:
    return dict(
        zip(
            *run_sql(f"SELECT doc_id, {column} FROM labels", data_dir)
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def rows():
    return list(
        zip(
            *run_sql("SELECT doc_id, text FROM documents", folder())
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def token_ids(rows, library_tokenizer):
    return {
        n: library_tokenizer.encode(text, add_special_tokens=False).ids
        for n, text in rows
    }


@pytest.mark.parametrize(
    "name",
    [
        "url_verdicts",
        "shared_line_removal",
        "benchmark_contamination",
        "fill_in_middle_digests",
    ],
)
def test_query_matches_reference_sql(spark, name):
    expected = run_sql(sql.get_query_sql(name), folder())
    assert_same_rows(getattr(queries, name)(spark, folder()), expected.to_pylist())


def test_simhash_groups(spark, rows):
    expected = [
        (n, f"{simhash:016x}", group_id)
        for n, simhash, group_id in brute_force.simhash_groups(rows)
    ]
    assert collect_multiset(queries.simhash_groups(spark, folder()), "*") == Counter(
        expected
    )


def test_bpe_digests(spark, token_ids, library_tokenizer):
    def compute_digests(ids: list[int]) -> list[str]:
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return [hashlib.sha256(data).hexdigest() for data in (packed, decoded)]

    expected = Counter(
        (n, len(ids), *compute_digests(ids)) for n, ids in token_ids.items()
    )
    assert collect_multiset(queries.bpe_digests(spark, folder()), "*") == expected


def test_token_length_profile(spark, token_ids):
    profile = queries.token_length_profile(spark, folder()).collect()
    lengths = list(map(len, token_ids.values()))
    assert {row.n_tokens: row.n_docs for row in profile if row.n_docs} == Counter(
        lengths
    )
    assert all(
        row.truncated_total == sum(min(n, row.n_tokens) for n in lengths)
        for row in profile
    )


def test_quality_signals(spark, rows):
    result = queries.quality_verdicts(spark, folder())
    expected = Counter((n, *brute_force.base_signals(text)) for n, text in rows)
    assert collect_multiset(result, *result.columns[:7]) == expected


def test_quality_filter_error_rates_on_held_out_labels(spark):
    labels = {
        n: label
        for n, label in read_labels("quality", folder("sf0.1")).items()
        if n % 3 == 0
    }
    docs, labels_df = (
        read_table(spark, folder("sf0.1"), name) for name in ("documents", "labels")
    )
    results = (
        evaluate_quality(docs, labels_df.filter("doc_id % 3 <> 0"))
        .filter("NOT base_failed")
        .collect()
    )
    confusion = Counter(
        (labels[row.doc_id], row.kept) for row in results if row.doc_id in labels
    )
    assert confusion[1, False] < 0.05 * confusion[1, True]
    assert confusion[0, True] < 0.1 * confusion[0, False]


def test_quality_filter_error_rates_on_all_labels(spark):
    labels = read_labels("quality", folder("sf0.1"))
    results = (
        queries.quality_verdicts(spark, folder("sf0.1"))
        .filter("NOT base_failed")
        .collect()
    )
    confusion = Counter(
        (labels[row.doc_id], row.kept) for row in results if row.doc_id in labels
    )
    assert confusion[1, False] < 0.05 * confusion[1, True]
    assert confusion[0, True] < 0.1 * confusion[0, False]


def test_toxicity_f1_score_on_held_out_documents(spark):
    labels = read_labels("toxic", folder("sf0.1"))
    scored = queries.toxicity_scores(spark, folder("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.9
    )


def test_long_document_is_flagged_only_with_toxic_suffix(spark):
    data_dir = folder("sf0.1")
    docs = run_sql(
        "FROM documents JOIN labels USING (doc_id) ORDER BY 1", data_dir
    ).to_pylist()
    clean_text = "\n".join(doc["text"] for doc in docs if not doc["toxic"])[:2_500_000]
    toxic_suffix = next(
        doc["text"] for doc in docs if doc["toxic"] and len(doc["text"]) > 3_000
    )
    texts = make_documents(
        spark, enumerate([clean_text, f"{clean_text}\n{toxic_suffix}"])
    )
    scored = score_toxicity(texts, queries.train_toxicity_model(spark, data_dir))
    assert collect_multiset(scored, "doc_id", "predicted") == {(0, 0): 1, (1, 1): 1}


def test_source_mix_meets_targets(spark):
    docs = run_sql("FROM documents", folder("sf0.1")).to_pylist()
    mix_by_id = {
        row.doc_id: row for row in queries.source_mix(spark, folder("sf0.1")).collect()
    }
    sizes, taken = Counter(), Counter()
    for doc in docs:
        row, size = mix_by_id[doc["doc_id"]], len(brute_force.split_words(doc["text"]))
        assert row.size == size and 0 <= row.taken <= 2 * size
        sizes[doc["source"]] += size
        taken[doc["source"]] += row.taken
    targets = brute_force.mix_targets(sizes, [5, 2, 1], 1.5, 2)
    assert {
        doc["source"]: mix_by_id[doc["doc_id"]].source_size for doc in docs
    } == sizes
    assert {
        doc["source"]: mix_by_id[doc["doc_id"]].target for doc in docs
    } == pytest.approx(targets)
    assert taken == pytest.approx(targets, abs=2) and taken.total() == int(
        1.5 * sizes.total()
    )
