import os
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from spendsift.session import get_session
from spendsift.sources.scratch import BROADCAST_SETTING
from spendsift.sources.tables import SCHEMAS, table_path
from spendsift.sources.warehouse import Warehouse
from tests.compare import SqlRunner

# The tests run thousands of tiny jobs, so the JVM's C1 JIT compiler is sufficient.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return a factory that gives a cached `SqlRunner` for a named sample dataset."""

    @cache
    def get_runner(name: str) -> SqlRunner:
        return SqlRunner(Path(os.environ["TEST_DATA_DIR"]) / name)

    return get_runner


@pytest.fixture(scope="session")
def no_data(sample, tmp_path_factory):
    """Return a `SqlRunner` over a dataset whose tables are all empty."""
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in SCHEMAS:
        schema = pq.read_schema(table_path(sample("sf0.001").data_dir, table))
        pq.write_table(schema.empty_table(), table_path(data_dir, table))
    return SqlRunner(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def raw(tmp_path):
    """Create an empty directory for raw export files."""
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    return raw_dir


@pytest.fixture
def no_broadcasts(spark):
    """Disable size-based broadcasts to exercise the code paths for large tables."""
    spark.conf.set(BROADCAST_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_SETTING)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test once with broadcasts and once without."""
    if request.param == "large":
        request.getfixturevalue("no_broadcasts")


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so small test data stays in multiple partitions."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame the test writes, including to scratch."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans
