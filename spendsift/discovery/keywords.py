"""Propose the keywords that would classify the most unmatched rows if added as rules."""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrays_overlap,
    count,
    desc,
    explode,
    length,
    lit,
    split,
)

from spendsift.functions.basic import total
from spendsift.operators.gold import aggregate_counts
from spendsift.operators.rules import filter_unmatched
from spendsift.sources.scratch import store
from spendsift.sources.small import literal_table
from spendsift.sources.taxonomy import Rule

SHORTLIST_SIZE = 16
_SCHEMA = "round_no int, keyword string, new_rows bigint, new_panels bigint, remaining_rows bigint"


def select_covering_keywords(
    gold_df: DataFrame,
    rules: Sequence[Rule],
    max_keywords: int = 20,
    *,
    min_length: int = 5,
    shortlist_size: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Select keywords by greedy maximum coverage, each covering the most rows not yet covered.

    The result is identical to recounting after every selection, but takes far fewer passes. Each
    pass counts all words, shortlists the top ones, and counts the rows for each combination of
    shortlisted words (at most 2 ** `shortlist_size`). Marginal gains never increase, so keywords
    can be selected from those counts as long as they outrank the best word outside the shortlist.
    """
    words = F.filter(split("panel_clean", " "), lambda word: length(word) >= min_length)
    panels = filter_unmatched(aggregate_counts(gold_df, "panel_clean"), rules)
    panels = panels.select(array_distinct(words).alias("words"), "row_count")
    panels = store(panels, total_rows=total("row_count"))

    selected: list[tuple] = []
    remaining_rows = panels.metrics["total_rows"]
    while len(selected) < max_keywords:
        selected_keywords = lit([keyword for _, keyword, *_ in selected]).cast(
            "array<string>"
        )
        uncovered_df = panels.frame.filter(~arrays_overlap("words", selected_keywords))
        gains_df = aggregate_counts(
            uncovered_df.withColumn("word", explode("words")), "word"
        )
        top_words = (
            gains_df.orderBy(desc("row_count"), "word")
            .limit(shortlist_size + 1)
            .collect()
        )
        if not top_words:
            break
        shortlist = lit([row.word for row in top_words[:shortlist_size]])
        combinations_df = uncovered_df.groupBy(
            array_intersect(shortlist, "words").alias("words")
        ).agg(F.sum("row_count").alias("rows"), count("*").alias("panels"))
        excluded = top_words[shortlist_size:]
        for keyword, row_count, panel_count in _iter_guaranteed_picks(
            combinations_df.collect(), excluded
        ):
            remaining_rows -= row_count
            selected.append(
                (len(selected) + 1, keyword, row_count, panel_count, remaining_rows)
            )
    return literal_table(gold_df.sparkSession, selected[:max_keywords], _SCHEMA)


def _iter_guaranteed_picks(
    combinations: list[Row], excluded: list[Row]
) -> Iterator[tuple[str, int, int]]:
    """Yield (keyword, row count, panel count) in greedy order.

    Stops as soon as a word excluded from the shortlist could rank higher.
    """
    while True:
        gains = Counter()
        for combination in combinations:
            gains.update(dict.fromkeys(combination.words, combination.rows))
        best = min(((-gain, word) for word, gain in gains.items()), default=None)
        if best is None or any((-row.row_count, row.word) < best for row in excluded):
            return
        keyword = best[1]
        yield keyword, gains[keyword], sum(
            c.panels for c in combinations if keyword in c.words
        )
        combinations = [c for c in combinations if keyword not in c.words]
