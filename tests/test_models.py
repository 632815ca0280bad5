"""Tests for the model clients, cache and checks, using fake models and synthetic responses."""

import io
import json
import os
import time
from hashlib import sha256
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from spendsift.columns import UNCLASSIFIED
from spendsift.model import checks, clients
from spendsift.model.replies import parse_classifications
from spendsift.sources.model_cache import read_json_cache
from spendsift.sources.small import literal_table
from tests.builders import gold, records, result, taxonomy, collect_tuples


class FakeModel:
    """A fake live model that applies `respond` to each prompt's input and logs calls to disk."""

    def __init__(self, folder: Path, respond):
        folder.mkdir()
        self._folder = folder

        def generate(prompt: str) -> str:
            (folder / uuid4().hex).write_text(prompt)
            return json.dumps(respond(json.loads(prompt.rpartition("Input:\n")[2])))

        self.model = clients.LiveModel(folder.name, generate, concurrency=2)

    def prompts(self) -> list[str]:
        return [path.read_text() for path in self._folder.iterdir()]

    def inputs(self) -> list:
        return [
            json.loads(prompt.rpartition("Input:\n")[2]) for prompt in self.prompts()
        ]


def test_live_model_runs_calls_up_to_concurrency_limit(spark):
    def generate(prompt: str) -> str:
        start_time = time.time()
        time.sleep(0.3)
        return json.dumps([prompt, os.getpid(), start_time, time.time()])

    model = clients.LiveModel("m", generate, concurrency=3, calls_per_task=4)
    rows = model.answer(spark.range(9), col("id").cast("string")).collect()
    assert all(row.prompt_sha256 == sha256(b"%d" % row.id).hexdigest() for row in rows)
    prompts, pids, starts, ends = zip(*(json.loads(row.response) for row in rows))
    assert list(prompts) == [str(row.id) for row in rows] and len(set(pids)) == 1
    assert (
        max(sum(start <= t < end for start, end in zip(starts, ends)) for t in starts)
        == 3
    )


def test_batched_model_isolates_failures_per_batch(spark):
    def generate(prompts: list[str]) -> list[str]:
        return (
            []
            if "0" in prompts
            else [f"{prompt} of {len(prompts)}" for prompt in prompts]
        )

    model = clients.BatchedModel("m", generate, batch_size=4, concurrency=1)
    rows = model.answer(spark.range(12), col("id").cast("string")).collect()
    assert sum(row.error is not None and row.response is None for row in rows) == 4
    assert sum(row.response == f"{row.id} of 4" for row in rows) == 8


def test_cache_handles_corruption_compaction_and_reset(spark, warehouse):
    def add_entries(*entries):
        schema = "panel string, designation string, canonical string, second long, entry_id long"
        entries_df = literal_table(spark, entries, schema).withColumn(
            "cached_at", timestamp_seconds("second")
        )
        cache.add(
            entries_df.withColumns({"model_name": lit("m"), "taxonomy_name": lit("t")})
        )

    def read_entries():
        return collect_tuples(cache.latest(), "panel", "designation", "canonical")

    cache = warehouse.model_cache
    assert read_entries() == []
    add_entries(("a", None, "newest", 9, 1), ("b", "x", "older write", 5, 9))
    add_entries(
        ("a", "", "stale", 1, 2),
        ("b", "x", "smaller id", 5, 1),
        ("b", "x", "winner", 5, 2),
    )
    expected = [("a", "", "newest"), ("b", "x", "winner")]
    assert read_entries() == expected
    cache.compact()
    assert read_entries() == expected and len(cache.live_parts()) == 1

    add_entries(("c", "", "lost", 1, 1))
    for path in Path(cache.table.path, cache.table.latest_part()).glob("*.parquet"):
        path.write_bytes(b"damaged on purpose")
    assert read_entries() == expected
    cache.reset()
    assert read_entries() == []


def test_imports_json_cache(spark, warehouse, tmp_path):
    path = tmp_path / "cache.json"
    entries = {
        "sel||fin || gros": result("Sel", confidence=0.9),
        "cire": result("", confidence=0.0),
    }
    path.write_text(json.dumps(entries))
    warehouse.model_cache.add(
        read_json_cache(spark, str(path), model_name="m", taxonomy_name="t")
    )
    assert collect_tuples(
        warehouse.model_cache.latest(), "panel", "designation", "status"
    ) == [
        ("cire", "", "failed"),
        ("sel", "fin || gros", "ok"),
    ]


def test_validates_category_paths_and_flags_confidence(spark):
    payloads = [
        result("a", "Mobilité", "Divers", confidence=0.49),
        result("a", "Mobilité", "pièces", "Roues", confidence=0.9),
        result("a", UNCLASSIFIED, "Épicerie", confidence=0.39),
        result("a", confidence=0.1),
        result("a", "Mobilité > Engins", confidence=0.89),
    ]
    replies = [(n, "p", json.dumps(payload)) for n, payload in enumerate(payloads)] + [
        (9, "p", None)
    ]
    results_df = parse_classifications(
        literal_table(spark, replies, "n int, panel string, response string")
    )
    sample_taxonomy = taxonomy(spark)
    checked_df = checks.check_paths(results_df, sample_taxonomy)
    assert collect_tuples(
        checked_df, "n", "depth", "has_gap", "known_path", "confidence_flag"
    ) == [
        (0, 2, False, True, "CONSERVATIVE"),
        (1, 3, False, False, "OVERCONFIDENT"),
        (2, 0, True, True, "INCONSISTENT"),
        (3, 0, False, True, "CONSERVATIVE"),
        (4, 1, False, False, "OK"),
    ]
    unknown_df = checks.find_unknown_categories(results_df, sample_taxonomy)
    assert collect_tuples(unknown_df, "parent_path", "new_name", "depth") == [
        ("", "Mobilité > Engins", 1),
        ("Mobilité", "pièces", 2),
    ]


def test_ollama_endpoint_sends_expected_request(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append((request.full_url, json.loads(request.data), timeout))
        return io.BytesIO(b'{"response": "bonjour"}')

    monkeypatch.setattr(clients, "urlopen", fake_urlopen)
    assert (
        clients.OllamaEndpoint("http://models.invalid/", "petit")("salut") == "bonjour"
    )
    body = {"model": "petit", "prompt": "salut", "stream": False}
    body["options"] = {"temperature": 0.1, "num_predict": 512}
    assert sent_requests == [("http://models.invalid/api/generate", body, 30)]
