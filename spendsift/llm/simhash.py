"""Group near-duplicate documents by SimHash (Charikar, STOC 2002).

Texts are scanned once to compute fingerprints. The fingerprints are deduplicated before any
comparison, then matched with a trie-based similarity join; see `hamming_trie`.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, min_by, struct, xxhash64

from spendsift.llm.batches import with_computed_columns
from spendsift.llm.frames import (
    join_findings,
    document_key,
    null_to_empty,
    unique_column_name,
)
from spendsift.llm.hamming_trie import find_spanning_edges
from spendsift.operators.components import connected_components
from spendsift.operators.joins import lookup_join
from spendsift.sources.scratch import store

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_SHINGLES_PER_STEP = 1 << 15


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, 64-bit `fingerprint` and `component_id` for each input row.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A shingle is
    `shingle_words` consecutive words, or all words of a shorter text. A fingerprint bit is set if
    it is set in more than half of the XXH64 hashes of all shingles; long texts are not truncated.
    Documents are linked if the Hamming distance between their fingerprints is at most
    `max_distance`, and `component_id` is the smallest id in the connected component.

    A text without words, including null, has fingerprint 0 and is linked like any other. Duplicate
    rows and rows that share an id are each grouped by their own text. `component_id` is null only
    if all ids in the group are null. Other columns are ignored, and empty input gives empty output.
    """
    grouped = _with_group_representatives(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return grouped.select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each of the `near_duplicate_groups`.

    The row with the smallest id is kept, with null ids sorted last. Ties, including duplicate rows,
    are broken by a hash of the row's values.
    """
    grouped = _with_group_representatives(
        docs, shingle_words, max_distance, id_column, text_column
    )
    key_counts = grouped.groupBy(
        "key", (col("key") == col("leader")).alias("finding")
    ).count()
    # Most keys are group leaders that occur once, so store only the rest, flagging any leaders.
    duplicates = key_counts.filter(~col("finding") | (col("count") > 1)).drop("count")
    duplicates = store(duplicates, repeated_leaders=count_if("finding"))

    key = document_key(id_column, text_column)
    is_leader_column = unique_column_name(docs, "leads")
    flagged = join_findings(
        docs, key, duplicates, lambda finding: {is_leader_column: finding}
    )
    unique_leaders = flagged.filter(col(is_leader_column).isNull()).drop(
        is_leader_column
    )
    if not duplicates.metrics["repeated_leaders"]:
        return unique_leaders
    tied_leaders = (
        flagged.filter(is_leader_column)
        .drop(is_leader_column)
        .select(key.alias("key"), struct("*").alias("row"))
    )
    selected_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return unique_leaders.union(
        tied_leaders.groupBy("key").agg(selected_row).select("row.*")
    )


def _with_group_representatives(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader` (its group representative's key)."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    texts = docs.select(
        document_key(id_column, text_column).alias("key"),
        null_to_empty(text_column).cast("binary").alias("text"),
    )
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    hashed_docs = with_computed_columns(
        texts, col("text"), fingerprint_fn, "fingerprint long"
    )
    hashed_docs = store(hashed_docs.drop("text")).frame

    sort_key = struct(col("key.id").isNull().alias("lacks_id"), "key")
    fingerprints = store(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    ).frame
    edges = find_spanning_edges(fingerprints.select("fingerprint"), max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    component = coalesce("component", "fingerprint")
    assignments = fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", component
    )
    assignments = store(assignments)
    leaders = assignments.frame.groupBy("component").agg(
        F.min("rank")["key"].alias("leader")
    )

    hashed_docs = lookup_join(
        hashed_docs,
        assignments.select("fingerprint", "component"),
        ["fingerprint"],
        salt_by=["key"],
    )
    return lookup_join(hashed_docs, leaders, ["component"], salt_by=["key"]).drop(
        "component"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[list[int]]:
    return [[_compute_simhash(text, shingle_words) for text in texts.to_pylist()]]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # `bytes.lower` and `bytes.split` only recognise ASCII letters and whitespace.
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while chunk := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )
