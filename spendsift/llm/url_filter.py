"""URL allowlist and blocklist filtering by host and path, using a sort-merge range join.

Reversing a host's labels makes it sort next to its subdomains: `www.example.org` has the key
`org.example.www.`, and a rule for `example.org` covers the interval of keys that start with
`org.example.`. Any two such intervals are either nested or disjoint. URLs and rules are therefore
range-partitioned on the same bounds and sorted together, and a single scan of each partition keeps
a stack of the hosts whose interval is open. Neither side is broadcast, and a task only holds the
rules for the current host and its parent domains in memory.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from spendsift.llm.batches import to_valid_utf8
from spendsift.llm.frames import ascii_lower, bounded_sample, unique_column_name

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 50
_MAX_SAMPLES = 500_000
# URL salts are non-negative, so a rule sorts before the URLs of its own host.
_RULE_SALT = -1


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's `host` and `path`, its best matching `rule`, and the resulting `verdict`.

    The host follows the first `://` and is ASCII-lowercased; the path follows the host and excludes
    the query and fragment. `rules` must follow `RULE_SCHEMA`. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. Its name is its host plus its path. The
    longest name takes precedence, then the longer host, then `block`. If no rule matches, `rule` is
    null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Ids are only
    used for salting, so they may be null or duplicated. URLs may be any length. A rule with no host
    matches nothing, a rule with no path matches every path, and an unknown verdict raises an error.
    Either input may be empty. Existing columns with the output names are overwritten. All other
    columns pass through the sort and the Python workers, so drop large ones such as the HTML first.
    """
    host, path = (
        regexp_extract(to_valid_utf8(url_column), _HOST_AND_PATH, n) for n in (1, 2)
    )
    parsed = pages.withColumns({"host": host, "path": path})
    urls = parsed.withColumn("host", ascii_lower(col("host"))).select(
        _reversed_host_key(col("host")).alias("key"),
        # Partition by key and salt so that a skewed host is spread across multiple partitions.
        shiftrightunsigned(xxhash64(id_column, url_column), 1).alias("salt"),
        "path",
        struct("*").alias("page"),
    )
    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _compute_range_bounds(urls, num_partitions)
    urls = urls.withColumn(
        "range_no", _range_partition_id(col("key"), col("salt"), bounds)
    )
    combined = urls.unionByName(
        _replicate_rules_by_range(rules, bounds), allowMissingColumns=True
    )
    combined = combined.repartitionById(
        num_partitions, "range_no"
    ).sortWithinPartitions("key", "salt")
    matched = combined.mapInArrow(
        _match_sorted_urls, combined.select("page", "rule").schema
    )

    rule_column = unique_column_name(pages, "deciding_rule")
    verdict = coalesce(col(rule_column)["verdict"], lit(default))
    matched = matched.select("page.*", col("rule").alias(rule_column))
    return matched.withColumns(
        {"rule": col(rule_column)["name"], "verdict": verdict}
    ).drop(rule_column)


def _reversed_host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _compute_range_bounds(
    urls: DataFrame, num_partitions: int
) -> list[tuple[str, int]]:
    """Sample the (key, salt) lower bounds of evenly sized partitions, omitting the first."""
    sample_size = min(num_partitions * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    sample = sorted(
        map(
            tuple,
            bounded_sample(urls.select("key", "salt"), sample_size, "salt").collect(),
        )
    )
    return (
        [sample[n * len(sample) // num_partitions] for n in range(1, num_partitions)]
        if sample
        else []
    )


def _range_partition_id(
    key: Column, salt: Column, bounds: Sequence[tuple[str, int]]
) -> Column:
    @arrow_udf("int")
    def get_partition_id(keys: pa.Array, salts: pa.Array) -> pa.Array:
        sort_keys = zip(keys.to_pylist(), salts.to_pylist())
        return pa.array(
            [bisect_right(bounds, sort_key) for sort_key in sort_keys], pa.int32()
        )

    return get_partition_id(key, salt)


def _replicate_rules_by_range(
    rules: DataFrame, bounds: Sequence[tuple[str, int]]
) -> DataFrame:
    """Replicate each rule to every range partition that overlaps its host's key interval."""
    host = ascii_lower(to_valid_utf8("host"))
    path = to_valid_utf8("path")
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(concat(lit("Neither allow nor block: the rule for "), host, path))
    )
    keyed_rules = rules.filter(col("host") != "").select(
        _reversed_host_key(host).alias("key"),
        lit(_RULE_SALT).cast("long").alias("salt"),
        path.alias("path"),
        struct(concat(host, path).alias("name"), verdict.alias("verdict")).alias(
            "rule"
        ),
    )
    # `/` is the character after `.`, so this is the interval's exclusive upper bound.
    end_key = regexp_replace("key", r"\.\z", "/")
    first, last = (
        _range_partition_id(key, col("salt"), bounds) for key in (col("key"), end_key)
    )
    return keyed_rules.withColumn("range_no", explode(sequence(first, last)))


@dataclass
class _ActiveHost:
    """A host whose key interval contains the current scan position, with its rules by path."""

    key: str
    rules: dict[str, dict] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, rule: dict) -> None:
        if path not in self.rules or rule["verdict"] == BLOCK:
            self.rules[path] = rule
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[dict]:
        return filter(
            None, (self.rules.get(path[:length]) for length in self.path_lengths)
        )


def _match_sorted_urls(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the highest-precedence matching rule for each URL in a sorted partition."""
    stack: list[_ActiveHost] = []
    for batch in batches:
        best_matches = []
        for key, path, rule in zip(
            *(batch[name].to_pylist() for name in ("key", "path", "rule"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if rule is None:
                matches = (
                    match for host in reversed(stack) for match in host.fitting(path)
                )
                best_matches.append(
                    max(matches, key=lambda match: len(match["name"]), default=None)
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHost(key))
            stack[-1].add(path, rule)
        pages = batch["page"].filter(batch["rule"].is_null())
        yield pa.record_batch(
            {"page": pages, "rule": pa.array(best_matches, batch["rule"].type)}
        )
