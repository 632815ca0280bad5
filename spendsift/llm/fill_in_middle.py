"""Apply and invert the fill-in-the-middle (FIM) transformation on documents.

Based on Bavarian et al., "Efficient training of language models to fill in the middle" (2022). Each
text is split into pieces of a few thousand tokens, keyed by document and output position. A
secondary sort (partition by document, sort by position) streams them into an incremental digest.
The same stream is then split at its sentinels, keyed by original position and sorted again, which
verifies that the text can be restored from the output alone. A document's pieces are already
co-located at that point, so the second sort needs no shuffle.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from spendsift.llm.batches import iter_slices, to_valid_utf8

PLAIN, PSM, SPM = "plain", "psm", "spm"
_PREFIX, _MIDDLE, _SUFFIX, _END = range(4)
_SEGMENT_ORDER = {PSM: (_PREFIX, _SUFFIX, _MIDDLE), SPM: (_SUFFIX, _PREFIX, _MIDDLE)}
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# `monotonically_increasing_id` stores the partition id above these bits.
_ROW_NUMBER_BITS = 33

# Every piece carries its document's key and form. Other document columns are set on the last only.
_KEY_COLUMNS = ["document_hash", "document_row"]
_PIECE_SCHEMA = pa.schema(
    {
        "segment": pa.int32(),
        "place": pa.int32(),
        "piece": pa.binary(),
        "is_last": pa.bool_(),
    }
)
_SPLIT_SCHEMA = pa.schema(
    {
        "n": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
    }
)

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class FimConfig:
    """Settings for the FIM transformation.

    `rate_percent` of the documents are transformed, and `spm_percent` of those use suffix-first
    order. `piece_tokens` affects only performance.
    """

    seed: int = 42
    rate_percent: int = 50
    spm_percent: int = 80
    prefix_mark: str = "<P>"
    middle_mark: str = "<M>"
    suffix_mark: str = "<S>"
    piece_tokens: int = 4096

    def __post_init__(self):
        if self.piece_tokens < 1:
            raise ValueError("A piece needs at least one token.")
        # Reject overlaps, or a sentinel plus adjacent text could be parsed as another sentinel.
        for (i, sentinel), (j, other) in product(enumerate(self.marks), repeat=2):
            overlaps = any(
                other.startswith(sentinel[start:]) for start in range(1, len(sentinel))
            )
            if overlaps or (i != j and sentinel in other):
                raise ValueError("No mark may hold another, or end as any mark begins.")

    @property
    def marks(self) -> list[bytes]:
        """The UTF-8 encoded sentinels, indexed by segment."""
        return [
            mark.encode()
            for mark in (self.prefix_mark, self.middle_mark, self.suffix_mark)
        ]


def fill_in_middle(
    docs: DataFrame,
    config: FimConfig = FimConfig(),
    *,
    keep_output: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply the FIM transformation and return one row per document.

    Each row has the id, the token count `n`, the `form` and, if `keep_output` is set, the `output`.
    A token is a word with its leading ASCII whitespace, or the text's trailing whitespace. The
    SHA-256 of the seed and id selects two token boundaries as split points, and the form: `psm`
    (prefix, suffix, middle) or `spm` (suffix, prefix, middle), with a sentinel before each segment,
    or `plain`. `prefix_chars` and `middle_chars` are lengths in code points, null if plain.
    `output_sha256` is the digest of the output, and `restored_sha256` is the digest of the text
    restored from it.

    Null text is treated as empty. Text that is empty or contains a sentinel stays plain. Text is
    never truncated, and is never reassembled unless `keep_output` is set. A null id hashes like an
    empty one. Duplicate rows get identical results and stay as distributed across tasks as in the
    input. All other columns are dropped, regardless of name. Empty input yields empty output.
    """
    seeded_id = concat_ws("", lit(f"{config.seed}:"), col(id_column).cast("string"))
    texts = _with_document_key(
        docs, id_column, text_column, sha2(seeded_id, 256).alias("draws")
    )
    base_schema = texts.drop("draws", "text").schema.toNullable()
    schema = StructType(
        [
            *base_schema,
            *from_arrow_schema(_SPLIT_SCHEMA),
            *from_arrow_schema(_PIECE_SCHEMA),
        ]
    )
    pieces = texts.mapInArrow(partial(_split_batches, config), schema)

    def digest_and_split(batches: Batches) -> Batches:
        return _split_at_sentinels(
            config.marks, _compute_digests("output", keep_output, batches)
        )

    sorted_pieces = _sort_pieces(_repartition_by_document(pieces))
    schema = _add_digest_fields(schema, "output", keep_output)
    restored = _assemble_documents(
        sorted_pieces.mapInArrow(digest_and_split, schema), keep_text=False
    )
    return restored.withColumnRenamed("id", id_column)


def restore_texts(
    outputs: DataFrame, config: FimConfig = FimConfig(), *, id_column: str = "doc_id"
) -> DataFrame:
    """Invert the FIM transformation using each row's `output` and `form`.

    The result has the id, the `restored` text and `restored_sha256`. A null output is treated as
    empty. An output whose form is neither `psm` nor `spm` is returned unchanged.
    """
    texts = _with_document_key(outputs, id_column, "output", col("form"))
    single_piece = lit(0), lit(0), col("text"), lit(True)
    pieces = texts.withColumns(dict(zip(_PIECE_SCHEMA.names, single_piece))).drop(
        "text"
    )
    split_pieces = pieces.mapInArrow(
        partial(_split_at_sentinels, config.marks), pieces.schema.toNullable()
    )
    return _assemble_documents(split_pieces, keep_text=True).withColumnRenamed(
        "id", id_column
    )


def _with_document_key(
    docs: DataFrame, id_column: str, text_column: str, extra_column: Column
) -> DataFrame:
    key = xxhash64(id_column, text_column), monotonically_increasing_id()
    return docs.select(
        *(value.alias(name) for name, value in zip(_KEY_COLUMNS, key)),
        col(id_column).alias("id"),
        extra_column,
        to_valid_utf8(text_column).cast("binary").alias("text"),
    )


def _repartition_by_document(pieces: DataFrame) -> DataFrame:
    """Repartition documents by content hash and input partition, never by row number.

    After an executor is lost, a partition may be recomputed with a different row order. If that
    moved documents between tasks, some already finished, they would be dropped or duplicated.
    """
    num_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_key = pmod("document_hash", num_partitions) + shiftright(
        "document_row", _ROW_NUMBER_BITS
    )
    return pieces.repartitionById(
        num_partitions, pmod(partition_key, num_partitions).cast("int")
    )


def _sort_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.sortWithinPartitions(*_KEY_COLUMNS, "segment", "place")


def _add_digest_fields(schema: StructType, name: str, keep_text: bool) -> StructType:
    digest_fields = StructType.fromDDL(
        f"{name}_sha256 string" + f", {name} string" * keep_text
    )
    return StructType([*schema, *digest_fields]).toNullable()


def _assemble_documents(pieces: DataFrame, keep_text: bool) -> DataFrame:
    """Combine pieces keyed by their original position into one row per document."""
    temp_columns = [*_KEY_COLUMNS, *_PIECE_SCHEMA.names]

    def assemble(batches: Batches) -> Batches:
        for batch in _compute_digests("restored", keep_text, batches):
            yield batch.drop_columns(temp_columns).filter(batch["is_last"])

    schema = _add_digest_fields(
        pieces.drop(*temp_columns).schema, "restored", keep_text
    )
    return _sort_pieces(pieces).mapInArrow(assemble, schema)


def _split_batches(config: FimConfig, batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        split_records, pieces = [], []
        for row, document in enumerate(
            zip(chunk["text"].to_pylist(), chunk["draws"].to_pylist())
        ):
            split_record, parts = _split_document(config, *document)
            split_records.append(split_record)
            pieces += [
                (row, 0, n, part, n == len(parts)) for n, part in enumerate(parts, 1)
            ]
        documents = chunk.drop_columns(["draws", "text"])
        for field, values in zip(_SPLIT_SCHEMA, zip(*split_records)):
            documents = documents.append_column(field, pa.array(values, field.type))
        yield _build_piece_batch(documents, pieces)


def _split_document(
    config: FimConfig, text: bytes, id_hash: str
) -> tuple[tuple, list[bytes]]:
    """Return a document's `_SPLIT_SCHEMA` values and its ordered output pieces (at least one)."""
    if not text:
        return (0, PLAIN, None, None), [text]
    is_space = _IS_SPACE.take(np.frombuffer(text, np.uint8))
    # Multi-byte UTF-8 characters contain no ASCII bytes, so these offsets never split a code point.
    token_offsets = np.concatenate(
        [[0], np.flatnonzero(is_space[1:] > is_space[:-1]) + 1, [len(text)]]
    )
    num_tokens = len(token_offsets) - 1
    sentinels = config.marks

    def split_token_range(first: int, stop: int) -> list[bytes]:
        offsets = [
            *token_offsets[first : stop : config.piece_tokens].tolist(),
            int(token_offsets[stop]),
        ]
        return [text[start:end] for start, end in pairwise(offsets)] or [b""]

    split_draw_a, split_draw_b, rate_draw, form_draw = (
        int(id_hash[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if rate_draw % 100 >= config.rate_percent or any(
        sentinel in text for sentinel in sentinels
    ):
        return (num_tokens, PLAIN, None, None), split_token_range(0, num_tokens)

    split_points = (
        0,
        *sorted([split_draw_a % (num_tokens + 1), split_draw_b % (num_tokens + 1)]),
        num_tokens,
    )
    segments = [
        split_token_range(*token_range) for token_range in pairwise(split_points)
    ]
    lengths = (
        sum(len(piece.decode()) for piece in segments[s]) for s in (_PREFIX, _MIDDLE)
    )
    form = SPM if form_draw % 100 < config.spm_percent else PSM
    output = []
    for segment in _SEGMENT_ORDER[form]:
        first, *rest = segments[segment]
        output += [sentinels[segment] + first, *rest]
    return (num_tokens, form, *lengths), output


def _compute_digests(
    name: str, keep_text: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Add each document's SHA-256 digest, and its text if `keep_text` is set, to its last piece."""
    digest, parts = hashlib.sha256(), []
    for batch in batches:
        digests = [None] * len(batch)
        texts = [None] * len(batch)
        for row, (piece, is_last) in enumerate(_iter_rows(batch, "piece", "is_last")):
            digest.update(piece)
            if keep_text:
                parts.append(piece)
            if is_last:
                digests[row], texts[row] = digest.hexdigest(), b"".join(parts)
                digest, parts = hashlib.sha256(), []
        batch = batch.append_column(f"{name}_sha256", pa.array(digests, pa.string()))
        yield (
            batch.append_column(name, pa.array(texts, pa.string()))
            if keep_text
            else batch
        )


def _split_at_sentinels(
    sentinels: list[bytes], batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Split output pieces and key them by original segment, inferred only from the sentinels."""
    sentinel_pattern = re.compile(b"(" + b"|".join(map(re.escape, sentinels)) + b")")
    segment, position = _PREFIX, 0
    for chunk in (
        batch[rows] for batch in batches for rows in iter_slices(batch["piece"])
    ):
        pieces = []
        for row, (form, piece, is_last) in enumerate(
            _iter_rows(chunk, "form", "piece", "is_last")
        ):
            for i, part in enumerate(
                sentinel_pattern.split(piece) if form in _SEGMENT_ORDER else [piece]
            ):
                if i % 2:
                    segment = sentinels.index(part)
                elif part:
                    pieces.append((row, segment, position := position + 1, part, False))
            if is_last:
                pieces.append((row, _END, 0, b"", True))
                segment, position = _PREFIX, 0
        if pieces:
            yield _build_piece_batch(chunk, pieces)


def _build_piece_batch(source: pa.RecordBatch, pieces: list[tuple]) -> pa.RecordBatch:
    """Build a batch from tuples of a row index into `source` and the `_PIECE_SCHEMA` values."""
    row_indices, *values = zip(*pieces)
    piece_columns = {
        field.name: pa.array(column, field.type)
        for field, column in zip(_PIECE_SCHEMA, values)
    }
    all_indices = np.array(row_indices)
    last_only_indices = pa.array(all_indices, mask=~np.array(values[-1]))
    source_columns = {
        name: source[name].take(
            all_indices if name in (*_KEY_COLUMNS, "form") else last_only_indices
        )
        for name in source.column_names
    }
    return pa.record_batch(source_columns | piece_columns)


def _iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in columns))
