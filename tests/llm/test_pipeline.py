import struct
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from spendsift.llm.queries import train_toxicity_model
from spendsift.sources.small import literal_table
from tests.llm.builders import (
    ITEMS_SCHEMA,
    LABELS_SCHEMA,
    collect_multiset,
    make_documents,
    prose,
    with_clashing_columns,
)

BENCHMARK_PASSAGE = prose(-1, 25) + " end"
# "zwyxqaj" is a made-up placeholder for a toxic term.
TOXIC = {n: f"{prose(n, 60)} zwyxqaj" for n in range(100, 160)}
CLEAN = {n: prose(n, 300) for n in range(200, 400)}
WITH_FOOTER = {n: f"{prose(n, 60)}\nAll rights reserved" for n in range(400, 410)}
DUPLICATES = {500: CLEAN[200], 501: CLEAN[201].upper(), 502: CLEAN[202] + " more"}
CONTAMINATED = {600: f"{prose(600, 60)} {BENCHMARK_PASSAGE}"}
TEXTS = TOXIC | CLEAN | WITH_FOOTER | DUPLICATES | CONTAMINATED


def write_data_dir(spark, data_dir, label_fn) -> str:
    labels = [(n, 1, label_fn(n)) for n in range(110, 350) if n in TEXTS]
    make_documents(spark, TEXTS.items()).write.parquet(
        str(data_dir / "documents.parquet")
    )
    literal_table(spark, labels, LABELS_SCHEMA).write.parquet(
        str(data_dir / "labels.parquet")
    )
    literal_table(spark, [(1, BENCHMARK_PASSAGE)], ITEMS_SCHEMA).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_data_dir(
        spark, tmp_path_factory.mktemp("corpus"), lambda n: int(n in TOXIC)
    )


def test_pipeline_applies_all_stages(spark, folder, library_tokenizer):
    def encode_and_pack(text: str) -> bytes:
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    expected = CLEAN | {n: text.split("\n")[0] for n, text in WITH_FOOTER.items()}
    result = collect_multiset(corpus_pipeline.run(spark, folder), "doc_id", "token_ids")
    assert result == Counter((n, encode_and_pack(text)) for n, text in expected.items())


def test_held_out_labels_do_not_leak_into_training(spark, folder, tmp_path):
    def flip_held_out_label(doc_id: int) -> int:
        return int((doc_id in TOXIC) != (zlib.crc32(b"%d" % doc_id) % 4 == 2))

    flipped_model = train_toxicity_model(
        spark, write_data_dir(spark, tmp_path, flip_held_out_label)
    )
    assert np.array_equal(
        flipped_model.weights, train_toxicity_model(spark, folder).weights
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(spark, folder, name, stage):
    distinct_rows = [(1, None), (None, "no id"), (3, "twice"), (4, prose(4, 50_000))]
    rows = [*distinct_rows, (2, ""), (3, "twice")]
    docs = make_documents(spark, rows, lang=None)
    extra_columns = ("predicted", "n_dropped", "kept_text", "contaminated", "n_tokens")
    result = stage(spark, with_clashing_columns(docs, *extra_columns), folder)
    if name == "bpe":
        assert collect_multiset(result, "doc_id") == collect_multiset(docs, "doc_id")
    else:
        assert result.dtypes == docs.dtypes
        assert collect_multiset(result, "doc_id", "text") == Counter(
            distinct_rows if "simhash" in name else rows
        )
    assert stage(spark, make_documents(spark, []), folder).count() == 0


def test_emptied_documents_are_deduplicated_and_session_conf_is_unchanged(
    spark, folder
):
    initial_conf = spark.conf.getAll
    docs = make_documents(spark, [(n, CLEAN[200]) for n in range(10)])
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = spark.createDataFrame(stage(spark, docs, folder).toArrow())
    assert collect_multiset(docs, "doc_id", "n_tokens") == {(0, 0): 1}
    assert spark.conf.getAll == initial_conf and not any(
        "maxBytesPerBatch" in key for key in initial_conf
    )
