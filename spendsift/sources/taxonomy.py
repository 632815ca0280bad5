"""Parse taxonomy documents: JSON with an ordered list of rules and a category tree.

    {"version": "1.0", "description": "...", "default_canonical": null,
     "patterns": [{"regex": "pneu", "canonical": "Pneu", "l1": "Mobilité", "l2": "Pièces"}],
     "tree": {"Mobilité": {"description": "", "children": ["Engins", {"name": "Pièces"}]}}}

The functions take a DataFrame of documents (doc_name, body). `Taxonomy` wraps a single document.
"""

import hashlib
import logging
from collections.abc import Iterable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    isnull,
    lit,
    posexplode_outer,
    regexp_like,
    size,
    when,
)

from spendsift.columns import LEVELS, PATH_SEPARATOR, UNCLASSIFIED
from spendsift.functions.paths import truncate_path, format_path, path_prefixes
from spendsift.functions.regex import to_jvm_pattern, extract_literal_phrases
from spendsift.functions.strict_json import (
    as_list,
    as_object,
    as_string,
    get_field,
    with_parsed_json,
)
from spendsift.sources.filesystem import FileSystem
from spendsift.sources.small import collect_at_most, literal_table, read_text

log = logging.getLogger(__name__)

# The active taxonomy must stay small: it is compiled into query plans and prompts, and broadcast.
MAX_RULES = 200_000
MAX_NODES = 200_000

_RULE_SCHEMA = (
    "priority int, regex string, canonical string,"
    " l1 string, l2 string, l3 string, l4 string, l5 string"
)


class Rule(NamedTuple):
    """Maps panels matching `regex` to `canonical`. The lowest priority value takes precedence."""

    priority: int
    regex: str
    canonical: str
    l1: str = UNCLASSIFIED
    l2: str = UNCLASSIFIED
    l3: str = UNCLASSIFIED
    l4: str = UNCLASSIFIED
    l5: str = UNCLASSIFIED

    @property
    def levels(self) -> tuple[str, ...]:
        return self.l1, self.l2, self.l3, self.l4, self.l5


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    return literal_table(spark, rules, _RULE_SCHEMA)


def _parse_documents(documents: DataFrame) -> DataFrame:
    return with_parsed_json(documents, "document", col("body")).select(
        "doc_name", "document"
    )


def _entries(documents: DataFrame) -> DataFrame:
    """Return one row per rule entry, valid or not, and one row per document with no entries."""
    document = col("document")
    entry = col("entry")
    entry_cols = posexplode_outer(as_list(get_field(document, "patterns"))).alias(
        "index", "entry"
    )
    parsed = _parse_documents(documents).withColumn(
        "readable", as_object(document).isNotNull()
    )
    exploded = parsed.select("doc_name", "readable", entry_cols)
    entries = exploded.select(
        "doc_name",
        "readable",
        (col("index") + 1).alias("priority"),
        *(
            as_string(get_field(entry, key)).alias(key)
            for key in ("regex", "canonical")
        ),
        *(
            as_string(get_field(entry, level), UNCLASSIFIED).alias(level)
            for level in LEVELS
        ),
    )
    problem = (
        when(~col("readable"), "unreadable_document")
        .when(isnull("priority"), "no_rules")
        .when(isnull("regex"), "rule_without_regex")
        .when(isnull("canonical"), "rule_without_canonical")
    )
    return entries.withColumn("problem", problem)


def extract_rules(documents: DataFrame) -> DataFrame:
    """Return one row per complete rule. Missing levels default to unclassified."""
    return (
        _entries(documents).filter(isnull("problem")).select("doc_name", *Rule._fields)
    )


def find_rule_problems(documents: DataFrame) -> DataFrame:
    """Return (doc_name, priority, problem) for everything that `extract_rules` skips.

    `priority` is null for document-level problems.
    """
    return (
        _entries(documents)
        .select("doc_name", "priority", "problem")
        .dropna(subset="problem")
    )


def _log_problem(doc_name: str, priority: int | None, problem: str) -> None:
    log.warning(
        "Taxonomy %r%s: %s", doc_name, f", rule {priority}" if priority else "", problem
    )


def _child_name(child: Column) -> Column:
    return coalesce(as_string(child), as_string(get_field(child, "name")))


def _flatten_tree_paths(documents: DataFrame) -> DataFrame:
    """Return the root-to-leaf paths of each category tree, truncated to five levels."""
    roots = explode(as_object(get_field(col("document"), "tree"))).alias("name", "node")
    paths = (
        _parse_documents(documents)
        .select("doc_name", roots)
        .withColumn("names", array("name"))
    )
    children = as_list(get_field(col("node"), "children"))
    named_child = explode_outer(
        F.filter(children, lambda child: _child_name(child).isNotNull())
    )
    child_path = array_compact(array_append("names", _child_name(col("node"))))
    for _ in LEVELS[1:]:
        paths = paths.withColumn("node", named_child).withColumn("names", child_path)
    return paths.select("doc_name", "names")


def extract_nodes(documents: DataFrame) -> DataFrame:
    """Return one row per document and category, with `in_tree` and `in_rules` flags."""
    rule_path = truncate_path(array(*LEVELS), UNCLASSIFIED, "")
    from_rules = extract_rules(documents).select("doc_name", rule_path.alias("names"))
    paths = _flatten_tree_paths(documents).withColumn("of_tree", lit(True))
    paths = paths.unionByName(from_rules.withColumn("of_tree", lit(False)))
    return (
        paths.withColumn("names", explode(path_prefixes(col("names"))))
        .groupBy("doc_name", "names")
        .agg(
            bool_or("of_tree").alias("in_tree"),
            bool_or(~col("of_tree")).alias("in_rules"),
        )
        .withColumns({"path": format_path(col("names")), "depth": size("names")})
    )


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return each document's version, count of complete rules and tree node count per level."""
    version = as_string(get_field(col("document"), "version"))
    rule_counts = (
        extract_rules(documents).groupBy("doc_name").agg(count("*").alias("rule_count"))
    )
    level_aggs = [
        count_if(col("depth") == depth).alias(f"{level}_nodes")
        for depth, level in enumerate(LEVELS, 1)
    ]
    node_counts = (
        extract_nodes(documents).filter("in_tree").groupBy("doc_name").agg(*level_aggs)
    )
    versions = _parse_documents(documents).select("doc_name", version.alias("version"))
    return (
        versions.join(rule_counts, "doc_name", "left")
        .join(node_counts, "doc_name", "left")
        .fillna(0)
    )


class Taxonomy:
    """The taxonomy in document `name`. A missing or unreadable document has no rules or nodes."""

    def __init__(self, documents: DataFrame, name: str):
        self.name = name
        self.document = documents.filter(col("doc_name") == name)
        self._spark = documents.sparkSession

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Taxonomy":
        """Read a taxonomy file, naming it by its MD5 so that edits invalidate the model cache."""
        schema = "doc_name string, body string"
        if not FileSystem(spark, path).exists(path):
            return cls(literal_table(spark, [], schema), path)
        body = read_text(spark, path)
        name = hashlib.md5(body.encode()).hexdigest()
        return cls(literal_table(spark, [(name, body)], schema), name)

    @cached_property
    def rules(self) -> tuple[Rule, ...]:
        """Complete rules in priority order. Logs incomplete rules; raises on an invalid regex."""
        entries = collect_at_most(_entries(self.document), MAX_RULES, "rules")
        if not entries:
            _log_problem(self.name, None, "missing_document")
        for entry in entries:
            if entry.problem:
                _log_problem(self.name, entry.priority, entry.problem)
        valid_entries = (entry for entry in entries if not entry.problem)
        rules = sorted(
            Rule(*(entry[field] for field in Rule._fields)) for entry in valid_entries
        )
        self._compile(
            [rule.regex for rule in rules if not extract_literal_phrases(rule.regex)]
        )
        return tuple(rules)

    def _compile(self, patterns: list[str]) -> None:
        """Fail fast on an invalid pattern, rather than when a row first reaches its rule."""
        patterns_df = literal_table(
            self._spark, [[to_jvm_pattern(p)] for p in patterns], "pattern string"
        )
        patterns_df.select(regexp_like(lit(""), "pattern")).collect()

    @cached_property
    def nodes(self) -> dict[tuple[str, ...], bool]:
        """Category paths, mapped to True if in the tree and False if only in the rules."""
        rows = collect_at_most(extract_nodes(self.document), MAX_NODES, "categories")
        return dict(sorted((tuple(row.names), row.in_tree) for row in rows))

    @property
    def rule_table(self) -> DataFrame:
        """`rules` as a DataFrame that is safe to broadcast."""
        return rule_table(self._spark, self.rules)

    @property
    def node_table(self) -> DataFrame:
        """`nodes` as a DataFrame (names, in_tree) that is safe to broadcast."""
        return literal_table(
            self._spark, self.nodes.items(), "names array<string>, in_tree boolean"
        )

    @property
    def domains(self) -> list[str]:
        """The top-level categories of the tree, excluding the unclassified branch."""
        roots = [
            names[0]
            for names, in_tree in self.nodes.items()
            if in_tree and len(names) == 1
        ]
        return [root for root in roots if root != UNCLASSIFIED]

    @property
    def outline(self) -> str:
        """The root-to-leaf paths, one per line, for use in model prompts."""
        parents = {names[:-1] for names in self.nodes}
        return "\n".join(
            PATH_SEPARATOR.join(names) for names in self.nodes if names not in parents
        )
