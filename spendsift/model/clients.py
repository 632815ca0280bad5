"""Model clients that answer a DataFrame of requests with live calls or replayed responses."""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import Protocol
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, sha2, when

from spendsift.operators.ranking import last_per_key
from spendsift.sources.scratch import Stored, store


class Model(Protocol):
    """Interface for model clients. `name` is part of the cache key."""

    name: str

    def answer(self, requests: DataFrame, prompt: Column) -> DataFrame:
        """Add `prompt_sha256` and the nullable `response`, `error` and `answer_id` columns."""


@dataclass(frozen=True)
class BatchedModel:
    """Model client that calls `generate(prompts)` on the executors in batches.

    Each call takes up to `batch_size` prompts and must return one response per prompt. At most
    `concurrency` calls are in flight overall, and at most `calls_per_task` per task. An exception
    produces rows with a null response, so a single timeout does not fail the job. Calls have side
    effects, so operators materialize the responses before using them.
    """

    name: str
    generate: Callable[[list[str]], Sequence[str | None]]
    batch_size: int = 16
    concurrency: int = 8
    calls_per_task: int = 4

    def answer(self, requests: DataFrame, prompt: Column) -> DataFrame:
        generate = self.generate
        batch_size = self.batch_size
        num_tasks = math.ceil(self.concurrency / self.calls_per_task)
        num_threads = self.concurrency // num_tasks

        def call_model(prompts: pa.Array) -> list[tuple[str | None, str | None]]:
            try:
                return list(
                    zip(
                        generate(prompts.to_pylist()),
                        [None] * len(prompts),
                        strict=True,
                    )
                )
            except Exception as error:
                return [(None, repr(error))] * len(prompts)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(num_threads) as pool:
                for batch in filter(len, batches):
                    prompt_batches = (
                        batch["prompt"].slice(i, batch_size)
                        for i in range(0, len(batch), batch_size)
                    )
                    result_columns = zip(
                        *chain.from_iterable(pool.map(call_model, prompt_batches))
                    )
                    batch = batch.drop_columns("prompt")
                    for name, values in zip(("response", "error"), result_columns):
                        batch = batch.append_column(name, pa.array(values, pa.string()))
                    yield batch

        # Use hash partitioning rather than round-robin so a retried task gets the same requests.
        with_prompts = requests.repartition(num_tasks, *requests.columns).withColumn(
            "prompt", prompt
        )
        with_prompts = _with_prompt_digest(with_prompts, col("prompt"))
        null_string = lit(None).cast("string")
        schema = (
            with_prompts.drop("prompt")
            .withColumns({"response": null_string, "error": null_string})
            .schema
        )
        return with_prompts.mapInArrow(process_partition, schema).withColumn(
            "answer_id", lit(None).cast("long")
        )


@dataclass(frozen=True)
class LiveModel:
    """`BatchedModel` adapter for servers that take one prompt per call, as `generate(prompt)`."""

    name: str
    generate: Callable[[str], str | None]
    concurrency: int = BatchedModel.concurrency
    calls_per_task: int = BatchedModel.calls_per_task

    def answer(self, requests: DataFrame, prompt: Column) -> DataFrame:
        generate = self.generate
        limits = (self.concurrency, self.calls_per_task)
        model = BatchedModel(
            self.name, lambda prompts: [generate(*prompts)], 1, *limits
        )
        return model.answer(requests, prompt)


def _with_prompt_digest(requests: DataFrame, prompt: Column) -> DataFrame:
    return requests.withColumn("prompt_sha256", sha2(prompt, 256))


@dataclass(frozen=True)
class OllamaEndpoint:
    """A `generate` callable for `LiveModel` that sends the prompt to an Ollama server."""

    url: str
    model: str
    timeout_s: float = 30
    temperature: float = 0.1
    max_tokens: int = 512

    def __call__(self, prompt: str) -> str:
        options = {"temperature": self.temperature, "num_predict": self.max_tokens}
        body = {
            "model": self.model,
            "prompt": prompt,
            "stream": False,
            "options": options,
        }
        request = Request(
            f"{self.url.rstrip('/')}/api/generate",
            data=json.dumps(body).encode(),
            headers={"Content-Type": "application/json"},
        )
        with urlopen(request, timeout=self.timeout_s) as response:
            return json.load(response)["response"]


@dataclass(frozen=True)
class ReplayedModel:
    """Model client that joins requests to logged responses, to reproduce a run without a model.

    `answers` has one row per value of the join column `key`. Unmatched requests get a null
    response.
    """

    name: str
    answers: DataFrame
    key: str

    @cached_property
    def _stored_answers(self) -> Stored:
        """Materialize the answers once and reuse them for every round of requests."""
        return store(self.answers)

    def answer(self, requests: DataFrame, prompt: Column) -> DataFrame:
        answers = self._stored_answers.join_side
        joined = _with_prompt_digest(requests, prompt).join(answers, self.key, "left")
        return joined.withColumn(
            "error", when(isnull("response"), "no logged response")
        )


def replayed_classifier(replies: DataFrame, name: str) -> ReplayedModel:
    """Replay the latest logged reply for each panel, regardless of the prompt's designation."""
    replies = replies.withColumnRenamed("panel", "panel_clean")
    return _replay_latest(name, replies, key="panel_clean", id_column="reply_id")


def replayed_auditor(
    audits: DataFrame, name: str = "replayed-auditor"
) -> ReplayedModel:
    """Replay the latest logged audit for each classification reply."""
    return _replay_latest(name, audits, key="reply_id", id_column="audit_id")


def replayed_inducer(
    replies: DataFrame, name: str = "replayed-inducer"
) -> ReplayedModel:
    """Replay the logged reply for each induction batch, keyed by `batch_no`."""
    answers = replies.select("batch_no", "response", col("batch_no").alias("answer_id"))
    return ReplayedModel(name, answers, "batch_no")


def _replay_latest(
    name: str, log: DataFrame, *, key: str, id_column: str
) -> ReplayedModel:
    latest = last_per_key(log, [key], ["replied_at", id_column])
    answers = latest.select(key, "response", col(id_column).alias("answer_id"))
    return ReplayedModel(name, answers, key)
