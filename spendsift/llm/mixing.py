"""Mixing sources to target weights by weighted fair queueing.

After Demers, Keshav and Shenker, "Analysis and simulation of a fair queueing algorithm" (SIGCOMM
1989). Each source is a queue of its shuffled documents, repeated if it has to be. A document's
virtual finish time is the size of its queue up to and including it, divided by the source's target.
Sorted by that time, the sources keep their proportions in every stretch of the mix, and the mix is
cut where the budget is spent. As with packets on a network, fairness is only as fine as the largest
document, so the one that reaches over its source's target can be queued as two fragments.

Everything is a built-in function, and only ids and sizes are shuffled. All running sums are over
sorted ranges, so there may be any number of sources, of any size.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spendsift.functions.basic import total
from spendsift.llm.frames import document_key
from spendsift.operators.joins import lookup_join
from spendsift.operators.ordered import running_sums
from spendsift.sources.scratch import Stored, store

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Sums of decimals, unlike those of doubles, do not depend on the order of adding.
_WEIGHT_TYPE = "decimal(28, 9)"


class Mix(NamedTuple):
    """Three views of a mix. In the last two, `document` holds a row's `id` and `text_hash`.

    - `sources`: each `source` with its `source_size`, `weight` and `target`.
    - `schedule`: the mix in order. At each `position`, from 1, come `taken` words of a `document`,
      in its `repeat` from 0, after `offset` words of others. They are the document's first.
    - `usage`: each input row with its `size`, its source's columns, and all its `taken` words.
    """

    sources: DataFrame
    schedule: DataFrame
    usage: DataFrame


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Gives the sources these weights in the order of their names, and then starts over."""
    return lit(list(map(float, weights)))[(col("source_no") % len(weights)).cast("int")]


def weights_by_name(weights: Mapping[str | None, float], others: float = 0.0) -> Column:
    """Gives each named source its weight, and all `others` the same one."""
    named = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    return coalesce(*named, lit(float(others)))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    split_documents: bool = False,
    seed: int = 42,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> Mix:
    """Draw `budget_share` times the size of all documents, from each source by its weight.

    `weight` is a function of `source`, `source_size` and `source_no`, which counts the sources from
    0 by code point, null last. It is read to nine decimals; one that is null or not positive leaves
    the source out. No target exceeds `max_repeats` times its source: the excess goes to the other
    sources by weight, and if all are at their limit the mix is short. Documents are taken whole,
    so a source falls short of its target by less than one of them, and the slack that this leaves
    goes to those next in line. With `split_documents`, each source's last document may instead be
    taken in part, which brings every source within two words of its target, however small it is. A
    document's `size` is by default its number of words.

    A null or empty text has size 0 and is never taken; a long one counts whole. Null is a source
    like any other. Rows that are repeated or lack an id each count as a document. Equal finish
    times go by source, so the mix depends on the rows and the `seed` but not on their partitioning.
    Other columns, whatever their names, are left behind. An empty table gives an empty mix.
    """
    if not 0 <= budget_share < math.inf or max_repeats < 1:
        raise ValueError(
            "A mix needs a finite budget of at least 0, and at least one repeat."
        )
    size = regexp_count(text_column, lit(_WORD_PATTERN)) if size is None else size
    sized = docs.select(
        document_key(id_column, text_column).alias("document"),
        col(source_column).alias("source"),
        greatest(size, lit(0)).cast("long").alias("size"),
        # Only tells apart rows that are equal in all that matters here.
        monotonically_increasing_id().alias("row"),
    )
    sized = store(sized, words=total("size"))
    budget = budget_share * sized.metrics["words"]
    sources = _allocate_targets(
        _compute_source_weights(sized.frame, weight), budget, max_repeats
    )
    no_quota = lit(None).cast("long").alias("quota")
    sources = (
        _allocate_quotas(sources.frame)
        if split_documents
        else sources.select("*", no_quota)
    )

    order = [asc_nulls_last("finish"), "source_no", "row", "repeat"]
    entries = _with_finish_times(sized.frame, sources, seed).withColumn(
        "one", _long_one()
    )
    queue = running_sums(entries, order, position="one", mixed="length").frame
    offset = col("mixed") - col("length")
    room = when(isnotnull("finish"), math.floor(budget) - offset)
    taken = least(greatest(room, lit(0)), "length")
    queue = queue.withColumns({"offset": offset, "taken": taken})

    per_row = queue.groupBy(
        "row", "document", "source", "size", "source_size", "target"
    )
    return Mix(
        sources.frame.select(
            "source", "source_size", col("weight").cast("double"), "target"
        ),
        queue.filter(col("taken") > 0).select(
            "position", "document", "source", "repeat", "offset", "size", "taken"
        ),
        per_row.agg(total("taken").alias("taken")).drop("row"),
    )


def join_mix_texts(
    docs: DataFrame, mix: Mix, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The `schedule` of a mix of these documents with each one's whole `text`, sorted."""
    key = document_key(id_column, text_column).alias("document")
    texts = docs.select(key, col(text_column).alias("text")).distinct()
    return lookup_join(mix.schedule, texts, ["document"], salt_by=["position"]).orderBy(
        "position"
    )


def truncate_to_taken_words() -> Column:
    """For a row of `mixed_texts` whose size is in words, its text up to the last `taken` word."""
    words = regexp_extract_all("text", lit(rf"\G[\x20\x09-\x0D]*+{_WORD_PATTERN}"), 0)
    beginning = array_join(F.slice(words, 1, col("taken").cast("int")), "")
    return when(col("taken") < col("size"), beginning).otherwise(col("text"))


def _compute_source_weights(sized: DataFrame, weight: Column) -> DataFrame:
    """Each source with `source_no`, its `weight`, and the size of all sources `before` it."""
    sources = sized.groupBy("source").agg(
        total("size").alias("source_size"), _long_one().alias("one")
    )
    numbered = running_sums(
        sources, [_source_sort_order()], count="one", through="source_size"
    ).frame.select(
        "source",
        "source_size",
        (col("count") - 1).alias("source_no"),
        (col("through") - col("source_size")).alias("before"),
    )
    usable = greatest(weight.cast(_WEIGHT_TYPE), lit(0).cast(_WEIGHT_TYPE))
    return store(numbered.withColumn("weight", usable)).frame


def _allocate_targets(sources: DataFrame, budget: float, max_repeats: int) -> Stored:
    """Each source gets the same `level` of words per weight, or its limit if that is less.

    The sources reach their limits in the order of limit per weight. Taking any leading ones as full
    and sharing the rest of the budget never gives too high a level, and the right ones give the
    right level. So it is the greatest of these, and no iteration is needed.
    """
    limit = col("limit")
    weight = col("weight").cast("double")
    sources = sources.withColumn("limit", col("source_size") * max_repeats)
    wanted = sources.filter(weight > 0)
    last_full_first = [desc(limit / weight), "source_no"]
    rest = running_sums(wanted, last_full_first, limits="limit", weights="weight")
    left_over = budget - (rest.totals["limits"] - col("limits"))
    (level,) = rest.frame.agg(F.max(left_over / col("weights").cast("double"))).first()
    return store(
        sources.withColumn("target", least(limit.cast("double"), weight * (level or 0)))
    )


def _allocate_quotas(sources: DataFrame) -> Stored:
    """Each target as a whole `quota`. Rounding their running sum keeps the total, and any limit."""
    shares = sources.withColumn("share", col("target").cast(_WEIGHT_TYPE))
    summed = running_sums(shares, ["source_no"], shares="share").frame
    quota = F.round("shares") - F.round(col("shares") - col("share"))
    return store(summed.select(*sources.columns, quota.cast("long").alias("quota")))


def _with_finish_times(sized: DataFrame, sources: Stored, seed: int) -> DataFrame:
    """Each row once per `repeat` that its source needs; `finish` is null if it cannot be taken.

    All repeats have the same shuffled order, which keeps a document's copies furthest apart. A row
    that reaches over its source's quota gives two entries, each with its own `length`.
    """
    shuffled = [
        _source_sort_order(),
        xxhash64(lit(seed), "document"),
        "document",
        "size",
        "row",
    ]
    lined_up = running_sums(sized, shuffled, through="size").frame
    # Within a struct, null equals null.
    source = struct("source").alias("source_key")
    facts = sources.select(
        source, "source_no", "source_size", "before", "target", "quota"
    )
    rows = lookup_join(
        lined_up.select("*", source), facts, ["source_key"], salt_by=["row"]
    )

    repeats = greatest(ceil(try_divide("target", "source_size")), lit(1)).cast("int")
    queued = col("repeat") * col("source_size") + col("through") - col("before")
    size, quota = col("size"), col("quota")
    excess = queued - quota
    in_two = array(_make_fragment(size - excess, quota), _make_fragment(excess, queued))
    whole = array(_make_fragment(size, queued))
    finish = try_divide("end", coalesce(quota.cast("double"), "target"))
    return (
        rows.withColumn("repeat", explode(sequence(lit(0), repeats - 1)))
        .select("*", inline(when(excess.between(1, size - 1), in_two).otherwise(whole)))
        .withColumn("finish", when(col("length") > 0, finish))
        .drop("source_key", "through", "before", "quota", "end")
    )


def _make_fragment(length: Column, end: Column) -> Column:
    return struct(length.alias("length"), end.alias("end"))


def _source_sort_order() -> Column:
    return asc_nulls_last("source")


def _long_one() -> Column:
    return lit(1).cast("long")
