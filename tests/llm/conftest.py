import os
from pathlib import Path

import pytest
import tokenizers

from spendsift.llm import queries
from spendsift.sources import scratch


@pytest.fixture(scope="session")
def tokenizer():
    return queries.load_default_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    """Load the default vocabulary with the `tokenizers` library, as a reference implementation."""
    path = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    return tokenizers.Tokenizer.from_file(str(path))


@pytest.fixture
def stored_frames(monkeypatch):
    """Capture the DataFrames written to scratch tables during the test."""
    captured_dfs = []
    original_measured = scratch.measured

    def capture_df(df, **metrics):
        captured_dfs.append(df)
        return original_measured(df, **metrics)

    monkeypatch.setattr(scratch, "measured", capture_df)
    return captured_dfs


@pytest.fixture
def tiny_batches(spark):
    """Use very small Arrow batches so Python tasks must carry state across batch boundaries."""
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, "7")
    yield
    spark.conf.unset(conf_key)
