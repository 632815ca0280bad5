"""Mine hard negatives: rows with a different label that score almost as high as a true positive.

Each row is materialized once with its one-bit code. Anchors and rows are hash-partitioned into
blocks, and each task searches one row block for one anchor block. The codes give lower and upper
bounds on every score. A row is pruned if its bounds fall outside the target band or below scores
already found, and the rest are scored with integer arithmetic. The result is therefore exact, and
each task emits only its top k.

Row blocks are searched in waves of increasing size, each starting from the best scores of earlier
waves. The number of candidates emitted per anchor thus grows logarithmically with the row count.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    try_element_at,
    xxhash64,
)

from spendsift.llm.batches import iter_slices
from spendsift.llm.one_bit_codes import (
    Codes,
    encode,
    inner_product_bounds,
    random_rotation,
)
from spendsift.operators.ranking import first_per_key
from spendsift.sources.scratch import store

# Vector components per block of rows or anchors.
BLOCK_COMPONENTS = 1 << 22
# Number of rows with the highest estimates that are scored first, to raise the pruning threshold.
_INITIAL_SCORE_BATCH_SIZE = 64
_SCORE_BATCH_SIZE = 1024
_BATCH_GROWTH_FACTOR = 8
_MAX_NORM = (1 << 31) - 1
_SCORE_BOUND = 1 << 62
_CANDIDATE_COLUMNS = ("anchor_id", "band", "id", "score")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    band_percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    seed: int = 42,
    block_components: int = BLOCK_COMPONENTS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return the top `negatives` within the score band for each of an anchor's top `positives`.

    Each component x is quantized to floor(`scale` * x), and a score is the integer inner product
    with the anchor. Rows are ranked by descending score, with ties broken by the smaller id.
    Positives are other rows with the anchor's label. Negatives have a different label and score
    within `band_percent` of the positive's score, bounds included. If fewer rows qualify, all are
    returned. The output columns are `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`,
    `positive_score` and `negative_score`.

    A row is skipped if its id, label or vector is null, or any component is null or not finite.
    Short and empty vectors are zero-padded. Rows are deduplicated by id, keeping the smallest by
    label and vector. All other columns are dropped, regardless of name, and empty input yields
    empty output. A vector whose scaled norm reaches 2^31 cannot be scored exactly and fails the
    job. `seed` and `block_components` affect only the cost, which grows with anchors times rows.
    """
    low, high = band_percent
    if min(positives, negatives) < 1 or not 0 <= low <= high < 200:
        raise ValueError(
            "Expected counts of at least 1, and a rising band from 0 to under 200%."
        )
    rows = embeddings.select(
        col(id_column).cast("long").alias("id"),
        col(label_column).alias("label"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
        col(vector_column).alias("vector"),
    )
    index = _CodeIndex.of(rows, scale, seed, block_components)

    anchors = index.rows.filter("is_anchor").selectExpr(
        "id AS anchor_id", "label", "vector", "norm"
    )
    anchors = store(anchors).frame
    unbounded_bands = array(_make_band(lit(0), lit(-_SCORE_BOUND), lit(_SCORE_BOUND)))
    top_positives = index.search(
        anchors.withColumn("bands", unbounded_bands), positives, same_label=True
    )
    top_positives = store(
        top_positives.selectExpr("anchor_id", "id AS band", "score AS positive_score")
    )

    one_percent = col("positive_score").cast("decimal(20, 0)") / 100
    band = _make_band(col("band"), ceil(one_percent * low), floor(one_percent * high))
    bands = top_positives.frame.groupBy("anchor_id").agg(
        collect_list(band).alias("bands")
    )
    hard_negatives = index.search(
        anchors.join(bands, "anchor_id"), negatives, same_label=False
    )
    return hard_negatives.join(
        top_positives.join_side, ["anchor_id", "band"]
    ).selectExpr(
        "anchor_id",
        "band AS positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _make_band(band_id: Column, low: Column, high: Column) -> Column:
    return array(*(value.cast("long") for value in (band_id, low, high)))


class _CodeIndex(NamedTuple):
    """Materialized rows with their quantized vectors and codes, plus the search partitioning."""

    rows: DataFrame
    dimensions: int
    seed: int
    row_blocks: int
    anchor_blocks: int
    first_wave: int

    @classmethod
    def of(
        cls, rows: DataFrame, scale: int, seed: int, block_components: int
    ) -> "_CodeIndex":
        is_finite = forall("vector", lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
        valid_rows = rows.dropna().filter(is_finite)
        dimensions = valid_rows.agg(F.max(size("vector"))).first()[0] or 1
        deduplicated = first_per_key(
            valid_rows, ["id"], ["label", "vector", "is_anchor"]
        )
        schema = (
            f"id long, label {rows.schema['label'].dataType.simpleString()}, is_anchor boolean,"
            " vector binary, code binary, alignment double, norm double"
        )
        encoded = deduplicated.mapInArrow(
            partial(_quantize_batches, scale, dimensions, seed), schema
        )
        encoded = store(encoded, anchors=count_if("is_anchor"))

        rows_per_block = max(1, block_components // dimensions)
        anchor_blocks = max(1, math.ceil(encoded.metrics["anchors"] / rows_per_block))
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        first_wave = math.ceil(parallelism / anchor_blocks)
        row_blocks = max(math.ceil(encoded.rows / rows_per_block), first_wave)
        return cls(
            encoded.frame, dimensions, seed, row_blocks, anchor_blocks, first_wave
        )

    def search(self, anchors: DataFrame, k: int, *, same_label: bool) -> DataFrame:
        """Return the top `k` rows in each of the anchors' `bands`, with `id`, `score` and `rank`."""
        wave = range(self.first_wave)
        top_k = _rank_top_k(self._search_wave(wave, anchors, k, same_label), k)
        while wave := range(
            wave.stop, min(wave.stop * _BATCH_GROWTH_FACTOR, self.row_blocks)
        ):
            previous_top_k = store(top_k).frame
            candidates = self._search_wave(
                wave, _narrow_bands(anchors, previous_top_k, k), k, same_label
            )
            top_k = _rank_top_k(candidates.unionByName(previous_top_k.drop("rank")), k)
        return top_k

    def _search_wave(
        self, wave: range, anchors: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top `k` per anchor and band of each block in `wave`, as `_CANDIDATE_COLUMNS`."""

        def group_by_tile(df: DataFrame, row_block: Column, anchor_block: Column):
            with_blocks = df.withColumn("row_block", row_block).withColumn(
                "tile", anchor_block
            )
            tile = (col("tile") * len(wave) + col("row_block")).cast("int")
            num_tiles = len(wave) * self.anchor_blocks
            return (
                with_blocks.withColumn("tile", tile)
                .repartitionById(num_tiles, "tile")
                .groupBy("tile")
            )

        def hash_to_block(num_blocks: int, key_column: str) -> Column:
            return pmod(xxhash64(key_column), num_blocks)

        def explode_blocks(num_blocks: int) -> Column:
            return explode(sequence(lit(0), lit(num_blocks - 1)))

        def search_tile(tile_rows: pa.Table, tile_anchors: pa.Table) -> pa.Table:
            rotation = random_rotation(dimensions, seed)
            candidates = [np.empty((0, len(_CANDIDATE_COLUMNS)), np.int64)]
            candidates += _search_block(
                tile_rows, tile_anchors, rotation, k, same_label
            )
            return pa.table(dict(zip(_CANDIDATE_COLUMNS, np.concatenate(candidates).T)))

        dimensions, seed = self.dimensions, self.seed
        block = hash_to_block(self.row_blocks, "id") - wave.start
        wave_rows = self.rows.filter(block.between(0, len(wave) - 1))
        grouped_rows = group_by_tile(
            wave_rows, block, explode_blocks(self.anchor_blocks)
        )
        grouped_anchors = group_by_tile(
            anchors,
            explode_blocks(len(wave)),
            hash_to_block(self.anchor_blocks, "anchor_id"),
        )
        return grouped_rows.cogroup(grouped_anchors).applyInArrow(
            search_tile, " long, ".join(_CANDIDATE_COLUMNS) + " long"
        )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("anchor_id", "band").orderBy(desc("score"), "id")
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        f"rank <= {k:d}"
    )


def _narrow_bands(anchors: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Raise the lower bound of each band that already has `k` rows to its k-th best score.

    The bound stays inclusive because a tied row with a smaller id can still rank higher.
    """
    kth_by_anchor = top_k.filter(col("rank") == k).groupBy("anchor_id")
    thresholds = store(
        kth_by_anchor.agg(expr("map_from_entries(collect_list((band, score))) AS bars"))
    )

    def apply_threshold(band: Column) -> Column:
        return _make_band(
            band[0], greatest(band[1], try_element_at("bars", band[0])), band[2]
        )

    with_thresholds = anchors.join(thresholds.join_side, "anchor_id", "left")
    return with_thresholds.withColumn(
        "bands", transform("bands", apply_threshold)
    ).drop("bars")


def _quantize_batches(
    scale: int, dimensions: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rotation = random_rotation(dimensions, seed)
    for chunk in (
        batch[rows] for batch in batches for rows in iter_slices(batch["vector"])
    ):
        vectors = chunk["vector"]
        scaled = np.zeros((len(chunk), dimensions))
        is_present = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
        scaled[is_present] = np.floor(
            scale * vectors.flatten().to_numpy().astype(np.float64)
        )
        codes = encode(scaled, rotation)
        if not (codes.norm < _MAX_NORM).all():
            raise OverflowError(
                "A vector is too long to be scored exactly; lower the scale."
            )
        encoded_columns = {
            "vector": list(map(bytes, scaled.astype("<i4"))),
            "code": list(map(bytes, codes.bits)),
            "alignment": codes.alignment,
            "norm": codes.norm,
        }
        yield pa.record_batch(
            {name: chunk[name] for name in ("id", "label", "is_anchor")}
            | encoded_columns
        )


def _search_block(
    rows: pa.Table, anchors: pa.Table, rotation: np.ndarray, k: int, same_label: bool
) -> Iterator[np.ndarray]:
    """Yield this block's top `k` rows for each anchor and band, as `_CANDIDATE_COLUMNS`."""
    if not len(rows) or not len(anchors):
        return
    ids = rows["id"].to_numpy()
    vectors = _unpack_matrix(rows["vector"], "<i4")
    bits = _unpack_matrix(rows["code"], "<u8")
    codes = Codes(bits, rows["alignment"].to_numpy(), rows["norm"].to_numpy())
    labels = rows["label"].to_numpy()
    anchor_labels = anchors["label"].to_numpy()
    anchor_ids = anchors["anchor_id"].to_numpy()
    queries = _unpack_matrix(anchors["vector"], "<i4")
    # int32 is twice as fast, so widen only on overflow risk. The norm product bounds partial sums.
    if codes.norm.max() * anchors["norm"].to_numpy().max() >= np.iinfo(np.int32).max:
        vectors = vectors.astype(np.int64)
        queries = queries.astype(np.int64)

    for label in np.unique(anchor_labels):
        eligible = np.flatnonzero((labels == label) == same_label)
        eligible_ids = ids[eligible]
        eligible_codes = codes.take(eligible)
        for i in np.flatnonzero(anchor_labels == label) if len(eligible) else ():
            lower, upper = inner_product_bounds(eligible_codes, queries[i], rotation)
            is_not_self = eligible_ids != anchor_ids[i]
            bands = anchors["bands"][i].as_py()
            intervals = eligible[is_not_self], lower[is_not_self], upper[is_not_self]
            candidates = prune_candidates(*intervals, vectors, queries[i], bands, k)
            candidate_ids = ids[candidates]
            scores = _compute_scores(vectors, candidates, queries[i])
            for band, low, high in bands:
                top = _top_k_in_band(scores, low, high, k)
                top = top[np.lexsort((candidate_ids[top], -scores[top]))[:k]]
                columns = np.broadcast_arrays(
                    anchor_ids[i], band, candidate_ids[top], scores[top]
                )
                yield np.column_stack(columns)


def prune_candidates(
    row_indices: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    vectors: np.ndarray,
    query: np.ndarray,
    bands: list[list[int]],
    k: int,
) -> np.ndarray:
    """Return the row indices whose score bounds allow them to be in the top `k` of some band."""
    if len(row_indices) > _INITIAL_SCORE_BATCH_SIZE:
        initial_indices = row_indices[
            np.argpartition(lower + upper, -_INITIAL_SCORE_BATCH_SIZE)[
                -_INITIAL_SCORE_BATCH_SIZE:
            ]
        ]
    else:
        initial_indices = row_indices[:0]
    initial_scores = _compute_scores(vectors, initial_indices, query)
    is_candidate = np.zeros(len(row_indices), bool)
    for _, low, high in bands:
        top_scores = initial_scores[_top_k_in_band(initial_scores, low, high, k)]
        threshold = top_scores.min() if len(top_scores) >= k else low
        is_candidate |= (upper >= threshold) & (lower <= high) & (threshold <= high)
    return row_indices[is_candidate]


def _compute_scores(
    vectors: np.ndarray, row_indices: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Compute integer inner products in batches small enough to stay in the CPU cache."""
    scores = np.empty(len(row_indices), np.int64)
    for start in range(0, len(row_indices), _SCORE_BATCH_SIZE):
        batch_slice = slice(start, start + _SCORE_BATCH_SIZE)
        scores[batch_slice] = np.einsum(
            "ij,j->i", vectors.take(row_indices[batch_slice], axis=0), query
        )
    return scores


def _top_k_in_band(scores: np.ndarray, low: int, high: int, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores in [`low`, `high`], including ties."""
    in_band = np.flatnonzero((scores >= low) & (scores <= high))
    if len(in_band) <= k:
        return in_band
    return in_band[scores[in_band] >= np.partition(scores[in_band], -k)[-k]]


def _unpack_matrix(packed: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(len(packed), -1)
