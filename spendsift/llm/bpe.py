"""Byte-pair encoding (BPE) and decoding, as defined by a `tokenizer.json` file.

Each task processes its partition in size-bounded slices. A slice is split into roughly word-sized
chunks, which are deduplicated so that each distinct string is processed once. The tokenizer's own
normalizer and pre-tokenizer, whose Unicode tables define what counts as a letter, convert chunks
to words. BPE merges are then applied to all words in the slice at once; see `pair_index`.
"""

import json
import re
from collections.abc import Sequence
from functools import partial
from pathlib import Path
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendsift.llm.batches import (
    lengths_to_offsets,
    release_memory,
    iter_slices,
    to_valid_utf8,
    with_computed_columns,
)
from spendsift.llm.pair_index import BOUNDARY, MergeTable, apply_merges

# Bytes of text per pair index. Larger slices deduplicate more words but use more memory.
INDEX_BYTES = 8 << 20
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_SPLIT_PROBE_TEXT = (
    "It's a  test.\n\nOne, two   3rd 45 Été.com,\n 東京 \N{COMBINING ACUTE ACCENT}x"
)


def encode(
    docs: DataFrame,
    tokenizer: "Tokenizer",
    *,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Tokenize each text into `token_ids` and `n_tokens` columns, without adding special tokens.

    Ids are returned as an array or, if `packed` is set, as binary little-endian 32-bit integers
    for training loops. Special token strings in the text are encoded as those tokens. Null or empty
    text has no tokens, and long text is never truncated. Rows are encoded independently, so
    duplicates are preserved and empty input gives empty output. Existing columns with the same
    names as the output columns are overwritten.
    """
    compute = partial(_encode_batch, tokenizer, packed, False)
    return with_computed_columns(
        docs, to_valid_utf8(text_column), compute, _schema(packed), INDEX_BYTES
    )


def decode(
    df: DataFrame, tokenizer: "Tokenizer", *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a `decoded_text` column from the array or packed token ids produced by `encode`.

    Special tokens are kept. Null and out-of-vocabulary ids are skipped, and a row without ids
    decodes to an empty string. An existing `decoded_text` column is overwritten.
    """
    return with_computed_columns(
        df, col(ids_column), partial(_decode_batch, tokenizer), "decoded_text string"
    )


def encode_and_decode(
    docs: DataFrame,
    tokenizer: "Tokenizer",
    *,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Run `encode` and `decode` in a single pass to get the text as a model will see it."""
    schema = f"{_schema(packed)}, decoded_text string"
    compute = partial(_encode_batch, tokenizer, packed, True)
    return with_computed_columns(
        docs, to_valid_utf8(text_column), compute, schema, INDEX_BYTES
    )


def count_tokens(
    docs: DataFrame, tokenizer: "Tokenizer", *, text_column: str = "text"
) -> DataFrame:
    """Add only the `n_tokens` column of `encode`, without sending token ids back to the JVM."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [tokenizer.encode(texts).value_lengths()]

    return with_computed_columns(
        docs, to_valid_utf8(text_column), compute, "n_tokens long", INDEX_BYTES
    )


class Tokenizer:
    """A byte-level BPE tokenizer built from the contents of a `tokenizer.json` file.

    Definitions that this implementation cannot reproduce exactly are rejected. Truncation, padding
    and post-processing are not applied.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        _validate_tokenizer_spec(spec)
        hf_tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._normalizer = hf_tokenizer.normalizer or tokenizers.normalizers.Sequence(
            []
        )
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer

        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._read_symbols(vocab, model["end_of_word_suffix"] or "", added_tokens)
        added_vocab = {token["content"]: token["id"] for token in added_tokens}
        self._read_spellings(vocab | added_vocab, spec["decoder"])
        self._read_plain_letters()

        probe = " ".join(
            [
                _SPLIT_PROBE_TEXT,
                *(f"a{token}. \n\n{token}" for token in self._stand_ins),
            ]
        )
        chunks, _ = _split_into_chunks(pa.array([probe]))
        if self._words_per_chunk(chunks).flatten().to_pylist() != self._words(probe):
            raise ValueError(
                "Unsupported tokenizer: its words reach across spaces or full stops."
            )

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a local file. Executors don't need it: the vocabulary is serialized with the job."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. `texts` must not contain nulls."""
        chunks, text_offsets = _split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        words_per_chunk = self._words_per_chunk(chunks.dictionary)
        words = words_per_chunk.flatten().dictionary_encode()
        ids_per_word = self._merged(_to_string_list(words.dictionary))
        ids_per_chunk = _concat_list_groups(
            ids_per_word.take(words.indices), words_per_chunk.offsets
        )
        return _concat_list_groups(ids_per_chunk.take(chunks.indices), text_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._has_spelling))
        in_vocab[in_vocab] = self._has_spelling[flat_ids[in_vocab]]
        offsets = lengths_to_offsets(in_vocab)[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        token_bytes = pa.ListArray.from_arrays(
            offsets, self._spellings.take(flat_ids[in_vocab])
        )
        joined = pc.binary_join(token_bytes, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _read_symbols(
        self, ids: dict[str, int], word_suffix: str, added_tokens: Sequence[dict]
    ) -> None:
        """Build character-to-id lookup tables for word-internal and word-final positions.

        Each added token is represented as a word of one placeholder character from outside the
        byte alphabet.
        """
        alphabet = _build_byte_alphabet()
        first_placeholder = ord(max(alphabet)) + 1
        self._stand_ins = {
            token["content"]: chr(n)
            for n, token in enumerate(added_tokens, first_placeholder)
        }
        longest_first = map(re.escape, sorted(self._stand_ins, key=len, reverse=True))
        self._added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._inner, self._final = np.full(
            (2, first_placeholder + len(added_tokens)), BOUNDARY, np.int32
        )
        for char in alphabet:
            if char not in ids or char + word_suffix not in ids:
                raise ValueError(
                    "Unsupported tokenizer: it lacks a token for some bytes."
                )
            self._inner[ord(char)], self._final[ord(char)] = (
                ids[char],
                ids[char + word_suffix],
            )
        self._final[first_placeholder:] = [token["id"] for token in added_tokens]

    def _read_spellings(self, ids: dict[str, int], decoder: dict | None) -> None:
        """Build the id-to-bytes decoding table. Without a decoder, raw tokens are space-joined."""
        char_to_byte = {char: byte for byte, char in enumerate(_build_byte_alphabet())}
        id_to_bytes: list[bytes | None] = [None] * (max(ids.values()) + 1)
        for token, token_id in ids.items():
            is_byte_level = decoder and all(char in char_to_byte for char in token)
            id_to_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(id_to_bytes, pa.binary())
        self._has_spelling = np.array(
            [token_bytes is not None for token_bytes in id_to_bytes]
        )
        self._separator = b"" if decoder else b" "

    def _read_plain_letters(self) -> None:
        """Build a fast-path translation table for letters from Latin to Arabic and a leading space.

        Most chunks contain nothing else, and a table lookup is ten times faster than the normalizer
        and pre-tokenizer. The table is only used if it reproduces their output for probe words
        made of all these letters.
        """
        candidates = filter(str.isalpha, map(chr, range(0x700)))
        letters = "".join(
            char for char in candidates if len(self._words(f"a{char}a")) == 1
        )
        self._plain = {ord(letter): "".join(self._words(letter)) for letter in letters}
        self._plain[ord(" ")] = "".join(self._words(" a"))[:-1]
        probes = (letters, f" {letters[::-1]}", *letters)
        is_equivalent = all(
            self._words(probe) == [probe.translate(self._plain)] for probe in probes
        )
        self._plain_word = re.compile(f" ?[{letters}]+" if is_equivalent else "(?!)")

    def _words(self, text: str) -> list[str]:
        words = []
        for part in self._added.split(text):
            if part in self._stand_ins:
                words.append(self._stand_ins[part])
            else:
                pre_tokens = self._pre_tokenizer.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                words += [word for word, _ in pre_tokens]
        return words

    def _words_per_chunk(self, chunks: pa.Array) -> pa.ListArray:
        def pre_tokenize(chunk: str) -> list[str]:
            is_plain = self._plain_word.fullmatch(chunk)
            return [chunk.translate(self._plain)] if is_plain else self._words(chunk)

        list_type = pa.list_(pa.string())
        batches = (
            _to_string_list(chunks[row_slice])
            for row_slice in iter_slices(chunks, 1 << 14)
        )
        arrays = [
            pa.array(list(map(pre_tokenize, batch)), list_type) for batch in batches
        ]
        return pa.chunked_array(arrays, list_type).combine_chunks()

    def _merged(self, words: list[str]) -> pa.ListArray:
        # NUL is not in the byte alphabet, so it is safe to use as a word delimiter.
        code_points = np.frombuffer(
            "\0".join(["", *words, ""]).encode("utf-32-le"), np.uint32
        )
        symbols = self._inner[code_points]
        word_ends = np.flatnonzero(code_points == 0)[1:] - 1
        symbols[word_ends] = self._final[code_points[word_ends]]
        tokens = apply_merges(symbols, self._merges)
        boundaries = np.flatnonzero(tokens == BOUNDARY)
        offsets = boundaries - np.arange(len(boundaries))
        return pa.ListArray.from_arrays(offsets, tokens[tokens != BOUNDARY])


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    errors = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    for token in spec["added_tokens"]:
        errors += [option for option in _UNSUPPORTED_TOKEN_OPTIONS if token[option]]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(spec["pre_tokenizer"]):
        errors.append("not byte-level BPE")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        errors.append(f"decoder {spec['decoder']['type']}")
    if errors:
        raise ValueError(f"Unsupported tokenizer: {', '.join(dict.fromkeys(errors))}.")


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, or else the next one from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries, without copying the data.

    Splits occur before a space or newline that precedes a word, and before a `.` or `,` that
    follows a letter. Returns the chunks and each text's offset into them.
    """
    texts = texts.cast(pa.string())
    _, offsets, buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]]

    def is_byte_in(byte_values: bytes, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(256), list(byte_values))[data[positions]]

    # Exclude the UTF-8 lead bytes C2, E1, E2 and E3, which can start non-ASCII whitespace.
    lead_bytes = bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
    word_start_bytes = (ascii_letters + digits).encode() + lead_bytes
    is_split = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_split[space_positions] = is_byte_in(word_start_bytes, space_positions + 1)
    punct_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    is_split[punct_positions] = is_byte_in(ascii_letters.encode(), punct_positions - 1)
    # Don't split at a text's last byte, since its lookahead byte belongs to the next text.
    is_split[offsets - offsets[0] - 1] = False
    is_split[offsets - offsets[0]] = True

    chunk_offsets = np.flatnonzero(is_split).astype(np.int32) + offsets[0]
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), buffer
    )
    return chunks, chunk_offsets.searchsorted(offsets)


def _to_string_list(texts: pa.Array) -> list[str]:
    """Convert to a Python list, many times faster than `to_pylist` for short strings."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def _concat_list_groups(
    lists: pa.ListArray, group_offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate each group of consecutive lists, as delimited by `group_offsets`."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _schema(packed: bool) -> str:
    return f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"


def _encode_batch(
    tokenizer: Tokenizer, packed: bool, include_decoded: bool, texts: pa.Array
) -> list:
    ids = tokenizer.encode(texts)
    release_memory()
    columns = [ids, ids.value_lengths()]
    if packed:
        columns[0] = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
    if include_decoded:
        columns.append(
            pa.concat_arrays(
                [tokenizer.decode(ids[row_slice]) for row_slice in iter_slices(ids)]
            )
        )
    return columns


def _decode_batch(tokenizer: Tokenizer, ids: pa.Array) -> list[pa.Array]:
    if not pa.types.is_list(ids.type):
        unpacked = [np.frombuffer(row or b"", "<u4") for row in ids.to_pylist()]
        ids = pa.array(unpacked, pa.list_(pa.uint32()))
    return [tokenizer.decode(ids.cast(pa.list_(pa.int64())))]
