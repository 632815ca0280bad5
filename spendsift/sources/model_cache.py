"""Cache of model results from earlier runs, to avoid paying for the same panel twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, lit, split, when

from spendsift.columns import LEVELS
from spendsift.functions.strict_json import (
    as_number,
    as_object,
    as_string,
    get_field,
    with_parsed_json,
)
from spendsift.operators.ranking import last_per_key
from spendsift.sources.filesystem import escape_glob
from spendsift.sources.parts import (
    BASE_TAG,
    PartedTable,
    part_number,
    parts_since_last_base,
)

# A result is only valid for the model and taxonomy that produced it.
CACHE_KEY = ("panel", "designation", "model_name", "taxonomy_name")

_SCHEMA = (
    "panel string, designation string, model_name string, taxonomy_name string, status string,"
    " canonical string, l1 string, l2 string, l3 string, l4 string, l5 string, confidence double,"
    " match_rationale string, cached_at timestamp, write_no bigint, entry_id bigint"
)


class ModelCache:
    """An append-only log of results in which the latest entry for each key takes precedence.

    A missing cache or a corrupt file is treated as empty: the only cost is calling the model again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartedTable(spark, path, _SCHEMA, ignoreCorruptFiles=True)

    def live_parts(self) -> list[str]:
        return parts_since_last_base(self.table.parts())

    def add(self, entries: DataFrame) -> str:
        """Append entries with the next `write_no` and return the name of the new `table` part."""
        part = self.table.next_part()
        numbered = entries.withColumn("write_no", lit(part_number(part)))
        return self.table.write(numbered.fillna("", ["designation"]), part)

    def latest(self) -> DataFrame:
        """Return the latest entry per key, breaking ties by highest `write_no`, then `entry_id`."""
        return latest_entries(self.table.read(self.live_parts()))

    def compact(self) -> None:
        """Rewrite the cache with one entry per key, so that reads skip the old log."""
        self.table.write(self.latest(), self.table.next_part() + BASE_TAG)

    def reset(self) -> None:
        """Clear the cache by writing an empty base part."""
        self.table.write(self.table.read([]), self.table.next_part() + BASE_TAG)


def latest_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate cache entries to the latest one per key, even if that one failed."""
    order_columns = [
        name
        for name in ("cached_at", "write_no", "entry_id")
        if name in entries.columns
    ]
    return last_per_key(entries, CACHE_KEY, order_columns)


def read_json_cache(
    spark: SparkSession, path: str, *, model_name: str, taxonomy_name: str
) -> DataFrame:
    """Read a JSON object of `"panel||designation": {result}` pairs as entries for `ModelCache.add`.

    The format has no status, so a result with neither canonical nor confidence is marked as failed.
    """
    raw_df = spark.read.text(escape_glob(path), wholetext=True)
    raw_df = raw_df.withColumn("cached_at", col("_metadata.file_modification_time"))
    pairs = with_parsed_json(raw_df, "cache", col("value")).select(
        "cached_at", explode(as_object(col("cache"))).alias("key", "result")
    )
    key = split("key", r"\|\|", 2)
    result = col("result")
    fields = ("canonical", *LEVELS, "match_rationale")
    entries = pairs.select(
        key[0].alias("panel"),
        get(key, 1).alias("designation"),
        lit(model_name).alias("model_name"),
        lit(taxonomy_name).alias("taxonomy_name"),
        *(as_string(get_field(result, field)).alias(field) for field in fields),
        as_number(get_field(result, "confidence")).alias("confidence"),
        "cached_at",
    )
    has_result = (col("canonical") != "") | (col("confidence") != 0)
    return entries.withColumn("status", when(has_result, "ok").otherwise("failed"))
