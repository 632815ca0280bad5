"""Classify cleaned panels using ordered rules; the first matching rule wins.

A short rule list is compiled into a single expression and needs no join. A long list, such as one
produced by rule induction, consists mostly of literal phrases. These are matched by joining each
panel's character n-grams to an inverted index of the phrases, so the cost per panel scales with its
length rather than with the number of rules.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from spendsift.columns import CATEGORY_COLUMNS, CLASSIFICATION_SCHEMA, UNCLASSIFIED
from spendsift.functions.basic import isolate_codegen, evaluate_once
from spendsift.functions.regex import to_jvm_pattern, extract_literal_phrases
from spendsift.functions.text import char_ngrams
from spendsift.operators.joins import lookup_join
from spendsift.sources.small import literal_table
from spendsift.sources.taxonomy import Rule

MAX_INLINE_RULES = 200
_ANCHOR_LENGTH = 4


def should_inline_rules(rules: Sequence[Rule]) -> bool:
    """Return whether evaluating every rule on every row is cheaper than a join."""
    return (
        sum(len(extract_literal_phrases(rule.regex)) or 1 for rule in rules)
        <= MAX_INLINE_RULES
    )


def classify(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Set `rule_priority`, `panel_canonical` and the five category columns from `panel_clean`.

    An unmatched panel uses `panel_clean` as its canonical name and is unclassified at every level.
    A null panel yields nulls. With a long rule list `df` is read twice, so materialize it first.
    """
    return with_classification(with_winning_rule(df, rules), rules)


def with_winning_rule(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Set `rule_priority` from the first matching rule. This is the first step of `classify`."""
    if should_inline_rules(rules) or df.isStreaming:
        return _with_first_match(df, rules)
    priority_lookup = with_rule_priority(
        df.select("panel_clean").distinct(), rules
    ).dropna()
    df = df.drop("rule_priority")
    scalar_cols = [name for name, dtype in df.dtypes if "<" not in dtype]
    return lookup_join(df, priority_lookup, ["panel_clean"], salt_by=scalar_cols)


def classify_distinct(panels: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Like `classify`, but for distinct rows such as per-panel counts. Reads the input once."""
    return with_classification(with_rule_priority(panels, rules), rules)


def with_rule_priority(panels: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the first matching rule's `rule_priority`, or null. Input rows must be distinct."""
    if should_inline_rules(rules):
        return _with_first_match(panels, rules)
    matched = with_matches(panels, rules).withColumn(
        "rule_priority", evaluate_once(array_min("matches"))
    )
    return matched.drop("matches")


def filter_unmatched(panels: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows whose panel matches no rule. Input rows must be distinct."""
    return (
        with_rule_priority(panels, rules)
        .filter(isnull("rule_priority"))
        .drop("rule_priority")
    )


def with_matches(panels: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `matches`, the priorities of all matching rules. Input rows must be distinct."""
    if should_inline_rules(rules):
        return _with_all_matches(panels, rules)

    indexable_rules = [rule for rule in rules if _can_be_indexed(rule)]
    phrase_index = literal_table(
        panels.sparkSession,
        _index_phrases(indexable_rules),
        "anchor string, phrase string, priority int",
    )
    ngrams = char_ngrams(col("panel_clean"), _ANCHOR_LENGTH)
    join_condition = (col("ngram") == col("anchor")) & col("panel_clean").contains(
        col("phrase")
    )
    index_matches = (
        panels.select("*", posexplode_outer(ngrams).alias("offset", "ngram"))
        .join(broadcast(phrase_index), join_condition, "left")
        # Always keep each panel's first row so that unmatched panels are not dropped.
        .filter(isnotnull("priority") | (coalesce("offset", lit(0)) == 0))
        .groupBy(*panels.columns)
        .agg(collect_set("priority").alias("hits"))
    )
    evaluated = _with_all_matches(
        index_matches, [rule for rule in rules if not _can_be_indexed(rule)]
    )
    return evaluated.withColumn("matches", concat("matches", "hits")).drop("hits")


def _can_be_indexed(rule: Rule) -> bool:
    return (
        min(map(len, extract_literal_phrases(rule.regex)), default=0) >= _ANCHOR_LENGTH
    )


def _index_phrases(rules: Sequence[Rule]) -> list[tuple[str, str, int]]:
    """Index each phrase by its least frequent n-gram across all phrases."""
    phrases = [
        (phrase, rule.priority)
        for rule in rules
        for phrase in extract_literal_phrases(rule.regex)
    ]
    ngrams_by_phrase = {
        phrase: [
            phrase[i : i + _ANCHOR_LENGTH]
            for i in range(len(phrase) - _ANCHOR_LENGTH + 1)
        ]
        for phrase, _ in phrases
    }
    ngram_counts = Counter(
        ngram for ngrams in ngrams_by_phrase.values() for ngram in ngrams
    )
    return [
        (min(ngrams_by_phrase[phrase], key=ngram_counts.get), phrase, priority)
        for phrase, priority in phrases
    ]


# Rule expressions are built as SQL strings because hundreds of Column calls would take seconds.
def _sql_string_literal(value: str) -> str:
    return (
        "'"
        + "".join(c if c.isalnum() or c == " " else f"\\U{ord(c):08x}" for c in value)
        + "'"
    )


def _sql_predicate(rule: Rule) -> str:
    phrases = extract_literal_phrases(rule.regex)
    if 0 < len(phrases) <= MAX_INLINE_RULES:
        return " OR ".join(
            f"contains(subject, {_sql_string_literal(phrase)})" for phrase in phrases
        )
    return f"subject RLIKE {_sql_string_literal(to_jvm_pattern(rule.regex))}"


def _with_first_match(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {_sql_predicate(rule)} THEN {rule.priority}" for rule in rules
    )
    priority_sql = (
        f"CASE WHEN panel_clean IS NULL THEN CAST(NULL AS int) {when_clauses} END"
    )
    return _evaluate_rules(df, "rule_priority", priority_sql, rules)


def _with_all_matches(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    match_exprs = ", ".join(
        f"IF({_sql_predicate(rule)}, {rule.priority}, 0)" for rule in rules
    )
    matches_sql = f"array_remove(CAST(array({match_exprs}) AS array<int>), 0)"
    return _evaluate_rules(df, "matches", matches_sql, rules)


def _evaluate_rules(
    df: DataFrame, output_col: str, sql: str, rules: Sequence[Rule]
) -> DataFrame:
    if should_inline_rules(rules):
        rule_expr = isolate_codegen(expr(sql))
    else:
        # Spark interprets lambda bodies, which avoids generating and compiling a huge method.
        rule_expr = expr(f"transform(array(subject), subject -> {sql})[0]")
    # A non-nullable `subject` halves the generated code. Placing the predicates between two
    # generators stops Catalyst from merging them into an aggregate or copying them into a filter.
    df = df.withColumn("subject", evaluate_once(coalesce("panel_clean", lit(""))))
    return (
        df.withColumn(output_col, rule_expr)
        .withColumn(output_col, evaluate_once(col(output_col)))
        .drop("subject")
    )


def with_classification(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Set the canonical name and categories from a literal array indexed by `rule_priority`."""
    by_priority = {rule.priority: [rule.canonical, *rule.levels] for rule in rules}
    lookup = [
        by_priority.get(priority) for priority in range(max(by_priority, default=0) + 1)
    ]
    classification = get(
        from_json(lit(json.dumps(lookup)), "array<array<string>>"), "rule_priority"
    )
    unclassified = when(isnotnull("panel_clean"), UNCLASSIFIED)
    columns = {"panel_canonical": coalesce(classification[0], col("panel_clean"))}
    for level, category in enumerate(CATEGORY_COLUMNS, 1):
        columns[category] = coalesce(classification[level], unclassified)
    return df.withColumns(columns)


def with_canonical_paths(panels: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Assign each `panel_canonical` the category path of the first rule with that canonical name.

    Overwrites the category columns and adds that rule's priority as `path_priority`. Categories
    are unclassified if no rule has the name.
    """
    first_rules = {rule.canonical: rule for rule in reversed(rules)}.values()
    paths = literal_table(
        panels.sparkSession,
        [(rule.priority, rule.canonical, *rule.levels) for rule in first_rules],
        f"path_priority int, {CLASSIFICATION_SCHEMA}",
    )
    joined = panels.drop(*CATEGORY_COLUMNS).join(
        broadcast(paths), "panel_canonical", "left"
    )
    return joined.fillna(UNCLASSIFIED, list(CATEGORY_COLUMNS))
