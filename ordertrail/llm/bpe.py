"""Byte-level BPE encoding and decoding with the `tokenizers` library, over Arrow batches and without a shuffle.

Rows are processed independently: duplicate rows and rows with null ids each produce a result, and empty input
produces empty output. Null text is encoded as an empty string. Columns not listed in `keep` are ignored, and a result
column replaces a `keep` column of the same name.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from ordertrail.llm.arrays import counts_to_offsets, concat_ranges
from ordertrail.llm.batches import (
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    list_sizes,
    build_list_array,
    map_column,
)
from ordertrail.llm.words import WHITESPACE, in_byte_class, is_code_point_start

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"
_REMEMBERED_PIECES = 400_000
_PIECES_PER_CALL = 2_000
_WHITE_SPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]


def encode(
    docs_df: DataFrame, vocabulary: str | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each `text` without truncation into token `ids`, with `starts` and `ends` as code point offsets.

    When a character is split across tokens, each token spans the whole character. Special token strings are treated
    as plain text. `vocabulary` is the path to a tokenizer JSON file, by default `byte_bpe_50k.json` in `TOKENIZER_DIR`.
    """
    return map_column(
        docs_df, "text", ByteCodec(vocabulary).encode, _ENCODED_SCHEMA, keep
    )


def decode(
    df: DataFrame, vocabulary: str | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each list of `ids` into its exact `bytes` and the corresponding `text`.

    Characters split across tokens are reassembled. Truncated characters and null or unknown ids become U+FFFD in the
    text. A null list is treated as empty.
    """
    codec = ByteCodec(vocabulary)
    decoded_df = map_column(
        df, "ids", lambda ids: [codec.decode(ids)], "bytes binary", keep
    )
    return decoded_df.withColumn("text", make_valid_utf8(col("bytes").cast("string")))


def round_trip(
    docs_df: DataFrame, vocabulary: str | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in one pass, returning the `encode` columns plus the decoded `bytes`."""
    codec = ByteCodec(vocabulary)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids, starts, ends = codec.encode(texts)
        return [ids, starts, ends, codec.decode(ids)]

    return map_column(
        docs_df, "text", encode_and_decode, f"{_ENCODED_SCHEMA}, bytes binary", keep
    )


class ByteCodec:
    """A byte-level BPE tokenizer that caches the token ids of each distinct word. Each task uses its own copy."""

    def __init__(self, vocabulary: str | None = None):
        path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        tokenizer_json = path.read_text(encoding="utf-8")
        self._tokenizer = _load_byte_level_tokenizer(tokenizer_json)
        self._spellings = _build_token_bytes(Tokenizer.from_str(tokenizer_json))
        self._token_sizes = np.diff(to_bytes_and_offsets(self._spellings)[1])
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._known_ids = np.empty(0, np.int32)
        self._known_bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        data, text_offsets = to_bytes_and_offsets(texts.fill_null(""))
        pieces = from_bytes_and_offsets(
            data, _find_piece_bounds(data, text_offsets), pa.string()
        ).dictionary_encode()
        cache_indices = self._learn(pieces.dictionary.to_numpy(zero_copy_only=False))[
            pieces.indices.to_numpy()
        ]
        cache_starts = self._known_bounds[cache_indices]
        ids = self._known_ids[
            concat_ranges(
                cache_starts, self._known_bounds[cache_indices + 1] - cache_starts
            )
        ]

        token_offsets = counts_to_offsets(self._token_sizes[ids])
        list_offsets = np.searchsorted(token_offsets, text_offsets)
        char_offsets = counts_to_offsets(is_code_point_start(data)).astype(np.int32)
        text_char_starts = np.repeat(
            char_offsets[text_offsets[:-1]], np.diff(list_offsets)
        )
        starts = char_offsets[token_offsets[:-1] + 1] - 1 - text_char_starts
        ends = char_offsets[token_offsets[1:]] - text_char_starts
        return [
            build_list_array(values, list_offsets) for values in (ids, starts, ends)
        ]

    def _learn(self, pieces: np.ndarray) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any cache misses."""
        if (
            len(self._numbers) > _REMEMBERED_PIECES
            or len(self._known_ids) > 10 * _REMEMBERED_PIECES
        ):
            self._forget()
        cache = self._numbers
        num_cached = len(self._numbers)
        cache_indices = np.array(
            [cache.setdefault(piece, len(cache)) for piece in pieces], np.int64
        )
        new_pieces = pieces[cache_indices >= num_cached].tolist()
        ids = []
        for start in range(0, len(new_pieces), _PIECES_PER_CALL):
            batch = [new_pieces[start : start + _PIECES_PER_CALL]]
            ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.int32)
        piece_ends = to_bytes_and_offsets(pa.array(new_pieces, pa.string()))[1][1:]
        bounds = np.searchsorted(
            counts_to_offsets(self._token_sizes[ids]), piece_ends
        ) + len(self._known_ids)
        self._known_ids = np.concatenate([self._known_ids, ids])
        self._known_bounds = np.concatenate([self._known_bounds, bounds])
        return cache_indices

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        data, token_offsets = to_bytes_and_offsets(
            self._spellings.take(np.where(ids < 0, unk_id, ids).clip(max=unk_id))
        )
        return from_bytes_and_offsets(
            data, token_offsets[counts_to_offsets(list_sizes(id_lists))], pa.binary()
        )


def _load_byte_level_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without special tokens, padding or truncation. It must not modify the input text."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    uses_standard_split = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not uses_standard_split
        or config.get("normalizer")
    ):
        raise ValueError(
            "the vocabulary must be byte-level BPE with the standard split and no normaliser"
        )
    return Tokenizer.from_str(
        json.dumps({**config, "added_tokens": [], "padding": None, "truncation": None})
    )


def _build_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes, with U+FFFD as the last entry.

    The vocabulary maps printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    code_point_to_byte = {
        0x100 + i: byte
        for i, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    vocabulary = tokenizer.get_vocab()
    token_bytes = ["�".encode()] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(code_point_to_byte).encode("latin-1")
    return pa.array(token_bytes, pa.large_binary())


def _find_piece_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets that no token can cross: text boundaries and whitespace that follows non-whitespace."""
    space_indices = np.flatnonzero(in_byte_class(data, WHITESPACE))
    padded = np.concatenate([np.zeros(4, np.uint8), data])
    preceding_bytes = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,))[
        space_indices
    ].astype(np.uint32)
    follows_space = np.zeros(len(space_indices), bool)
    for space in _WHITE_SPACE:
        follows_space |= (
            preceding_bytes & ((1 << 8 * len(space)) - 1)
        ) == int.from_bytes(space)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[~follows_space]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
