"""Spark session setup. Sessions created elsewhere must be passed to `configure_session`."""

from pyspark.sql import SparkSession

# Keep the last value of duplicate JSON keys. Spark only exposes this as a session setting.
REQUIRED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every Column call makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default cache holds, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Exact distinct counts on a stream keep one state row per line, too many for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master and sizing come from `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("spendsift")
    return builder.config(
        map=REQUIRED_CONF | RECOMMENDED_CONF | (settings or {})
    ).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply `REQUIRED_CONF` to an existing session and return it."""
    for name, value in REQUIRED_CONF.items():
        spark.conf.set(name, value)
    return spark
