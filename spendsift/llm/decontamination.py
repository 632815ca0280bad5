"""Finding benchmark passages in training documents by winnowing.

After Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(SIGMOD 2003). A window of words is represented by the smallest hash of its k-grams. Neighbouring
windows mostly share that fingerprint, so a text has few of them; and equal windows always have the
same one, so joining on fingerprints misses no shared window. Each hit is then extended to the
windows around it, which are compared word for word, and overlapping windows are merged into spans.

Everything is a built-in function, and no document is shuffled to be searched.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spendsift.functions.basic import let
from spendsift.llm.frames import ascii_lower, join_findings, document_key, null_to_empty
from spendsift.operators.joins import lookup_join
from spendsift.sources.scratch import Stored, store

WINDOW_WORDS = 10
NGRAM_WORDS = 5
_SEGMENT_WINDOWS = 1024
# ASCII letters and digits, and every character beyond ASCII.
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add to each document what it shares with the benchmark `items` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z in lower case. A
    window is `window_words` consecutive words of an item, or all words of a shorter item. A word of
    a document is hit if it lies in an occurrence of a window. The added columns are:

    - `n_words`, `n_hit`, and `contaminated`, which is true if any word is hit;
    - `spans`: the runs of hit words, as `start` (from 0) and `stop` (exclusive);
    - `item_ids`: the sorted, distinct ids of the items whose windows occur.

    `gram_words` changes only the cost: shorter grams give fewer fingerprints but more false hits.

    A null or empty text has no words, on either side, and long texts are searched whole. An item
    without an id contaminates but is not listed. Repeated items count once; documents that are
    repeated or lack an id are each judged by their own text. Without items, nothing is hit, and an
    empty `docs` gives an empty table. Columns named like the added ones are replaced.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("Windows and grams need at least one word.")
    key = document_key(id_column, text_column)
    texts = docs.select(key.alias("key"), null_to_empty(text_column).alias("text"))
    windows = _build_item_windows(items, window_words, gram_words)
    windows = store(windows, widths=collect_set("width"))
    findings = store(
        _aggregate_by_document(
            _find_window_occurrences(texts, windows, gram_words), windows
        )
    )

    def results(finding: Column) -> dict[str, Column]:
        return {
            "n_hit": coalesce(finding["n_hit"], lit(0)).cast("long"),
            "spans": coalesce(finding["spans"], array()),
            "item_ids": coalesce(finding["item_ids"], array()),
            "contaminated": finding.isNotNull(),
        }

    n_words = regexp_count(null_to_empty(text_column), lit(_WORD_PATTERN)).cast("long")
    return join_findings(docs.withColumn("n_words", n_words), key, findings, results)


def winnow(texts: DataFrame, widths: Sequence[int], gram_words: int) -> DataFrame:
    """Each `fingerprint` of the rows (`key`, `text`), for windows of each `width` in words.

    It comes with the `start` of the first window that selects it, and with the words of all windows
    that can, as `context`. So a hit is extended without going back to its document.
    """
    words, hashes, width, grams, start = map(
        col, ("words", "hashes", "width", "grams", "start")
    )

    def segments(all_words: Column) -> Column:
        """Stretches of a long text that overlap, so that every window is whole in one."""
        last = F.size(all_words) - 1
        reach = _SEGMENT_WINDOWS + max(widths) - 2

        def segment(first: Column) -> Column:
            positions = sequence(first, least(first + reach, last))
            return transform(positions, lambda position: all_words[position])

        cut = transform(sequence(lit(0), last, lit(_SEGMENT_WINDOWS)), segment)
        return when(last > reach, cut).otherwise(array(all_words))

    def scheme(size: int) -> Column:
        gram = min(gram_words, size)
        return struct(
            lit(size).alias("width"),
            lit(size - gram + 1).alias("grams"),
            _ngram_hashes(words, gram).alias("hashes"),
        )

    def smallest(first: Column) -> Column:
        return array_min(F.slice(hashes, first + 1, grams))

    # The window before selected another hash, or an equal one that has now dropped out.
    previous = greatest(start - 1, lit(0))
    before = smallest(previous)
    is_new = (start == 0) | (before != smallest(start)) | (before == hashes[previous])
    # A row per window, rather than a lambda, puts this in generated code, where the rows share the
    # arrays of their segment. Without generated code each row copies them, hence the segments.
    return (
        texts.select(
            "key", posexplode(let(_words(col("text")), segments)).alias("n", "words")
        )
        .select("*", inline(array(*map(scheme, widths))))
        .filter(F.size(words) >= width)
        .withColumn("start", explode(_window_starts(words, width)))
        .filter(is_new)
        .select(
            "key",
            smallest(start).alias("fingerprint"),
            "width",
            (col("n") * _SEGMENT_WINDOWS + start).alias("start"),
            F.slice(words, start + 1, width + grams - 1).alias("context"),
        )
    )


def _find_window_occurrences(texts: DataFrame, windows: Stored, gram: int) -> DataFrame:
    """One row per occurrence of a window: the text's `key`, `start`, `width` and `item_list`."""
    # The guarantee holds per width, so short items have the documents winnowed at theirs too.
    fingerprints = winnow(
        texts, sorted(windows.metrics["widths"]) or [WINDOW_WORDS], gram
    )
    # Joining distinct values keeps a phrase that many items share from multiplying the hits.
    wanted = windows.frame.select("fingerprint").distinct()
    hits = lookup_join(
        fingerprints, wanted, ["fingerprint"], "left_semi", salt_by=["key", "start"]
    )

    around = posexplode(_sliding_windows(col("context"), col("width"))).alias(
        "shift", "window"
    )
    extended = store(hits).frame.select("key", "start", around)
    extended = extended.select(
        "key", (col("start") + col("shift")).alias("start"), "window"
    )
    known = store(windows.frame.select("window", "width", "item_list"))
    return lookup_join(extended, known, ["window"], "inner", salt_by=["key", "start"])


def _build_item_windows(items: DataFrame, window_words: int, gram: int) -> DataFrame:
    """The distinct windows of the items, with `width`, `fingerprint` and `item_ids`.

    Thousands of items may share a window, so its occurrences carry only their hash, `item_list`.
    """

    def windows(words: Column) -> Column:
        width = least(F.size(words), lit(window_words))
        return when(width > 0, _sliding_windows(words, width))

    def fingerprint(words: Column) -> Column:
        return array_min(_ngram_hashes(words, gram))

    words = split("window", " ")
    return (
        items.select(
            "item_id",
            explode(let(_words(null_to_empty("text")), windows)).alias("window"),
        )
        .groupBy("window")
        .agg(array_sort(collect_set("item_id")).alias("item_ids"))
        .withColumns({"width": F.size(words), "fingerprint": let(words, fingerprint)})
        .withColumn("item_list", xxhash64("item_ids"))
    )


def _aggregate_by_document(occurrences: DataFrame, windows: Stored) -> DataFrame:
    """Each contaminated document's `key`, with its `n_hit`, `spans` and `item_ids` as `finding`."""
    at = collect_set(struct("start", "width")).alias("windows")
    by_list = store(occurrences.groupBy("key", "item_list").agg(at)).frame
    lists = windows.frame.select("item_list", "item_ids").distinct()
    found = (
        lookup_join(by_list, lists, ["item_list"], "inner", salt_by=["key"])
        .groupBy("key")
        .agg(
            flatten(collect_list("windows")).alias("windows"),
            collect_list("item_ids").alias("item_ids"),
        )
    )

    def finding(hit: Column) -> Column:
        starts = F.filter(hit, lambda word, n: ~get(hit, n - 1).eqNullSafe(word - 1))
        ends = F.filter(hit, lambda word, n: ~get(hit, n + 1).eqNullSafe(word + 1))
        spans = zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), (end + 1).alias("stop")),
        )
        item_ids = _sorted_union(col("item_ids")).alias("item_ids")
        return struct(F.size(hit).alias("n_hit"), spans.alias("spans"), item_ids)

    covered = transform(
        "windows", lambda at: sequence(at.start, at.start + at.width - 1)
    )
    return found.select("key", let(_sorted_union(covered), finding).alias("finding"))


def _words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(_WORD_PATTERN), 0)


def _window_starts(words: Column, width: Column | int) -> Column:
    """The positions, from 0, at which `width` words start; only 0 if there are fewer."""
    return sequence(lit(0), greatest(F.size(words) - width, lit(0)))


def _sliding_windows(words: Column, width: Column) -> Column:
    def window(start: Column) -> Column:
        positions = sequence(start, start + width - 1)
        return concat_ws(" ", transform(positions, lambda position: words[position]))

    return transform(_window_starts(words, width), window)


def _ngram_hashes(words: Column, gram: int) -> Column:
    """The hash of every `gram` consecutive words, or of all words if there are fewer."""

    # Within a lambda, `slice` would copy the whole array for every position.
    def gram_hash(start: Column) -> Column:
        return xxhash64(*(get(words, start + shift) for shift in range(gram)))

    return transform(_window_starts(words, gram), gram_hash)


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))
