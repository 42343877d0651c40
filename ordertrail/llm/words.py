"""Tokenize a batch of texts into flat arrays of word offsets and hashes."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordertrail.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    salt_hashes,
    find_true_runs,
)
from ordertrail.llm.batches import to_bytes_and_offsets

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> bytes:
    """Build a translation table that maps `members` to 1 and all other bytes to 0."""
    return bytes(byte in members for byte in range(256))


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), bool)


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


WHITESPACE = byte_class(b" \t\n\v\f\r")
LETTERS_AND_DIGITS = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = salt_hashes(
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]), lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, block_counts)
    offsets = concat_ranges(1, block_counts) * 8
    blocks = (
        uint64_view[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        salt_hashes(mix64(blocks), -offsets), counts_to_offsets(block_counts)[:-1]
    )
    return hashes


class Words:
    """A batch of tokenized texts, with words indexed consecutively across the batch. Null text is treated as empty.

    `data` holds the newline-terminated bytes of each text, and text `t` begins at `text_starts[t]`. Its word indices
    are the half-open range `first[t]:first[t + 1]`. Word `w` belongs to text `owner[w]` and covers the byte range
    `starts[w]:ends[w]`.
    """

    def __init__(
        self,
        data: np.ndarray,
        text_starts: np.ndarray,
        word_mask: np.ndarray,
        spelling: np.ndarray,
    ):
        self.data = data
        self.text_starts = text_starts
        self.starts, self.ends = find_true_runs(word_mask)
        self.first = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.first)
        self.owner = counts_to_group_ids(self.counts)
        self.hashes = hash_spans(spelling, self.starts, self.ends)

    @classmethod
    def verbatim(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace, without normalisation."""
        data, text_starts = _to_newline_terminated_bytes(texts)
        return cls(data, text_starts, ~in_byte_class(data, WHITESPACE), data)

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Tokenize into case-insensitive runs of letters and digits."""
        data, text_starts = _to_newline_terminated_bytes(pc.utf8_lower(texts))
        word_mask = in_byte_class(data, LETTERS_AND_DIGITS)
        # Treat U+0080-U+00BF, U+2000-U+203F and U+3000-U+303F (spaces, quotes, dashes and symbols) as delimiters.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xE3, 3)):
            delimiter_starts = np.flatnonzero(data == lead_byte)
            delimiter_starts = (
                delimiter_starts
                if length == 2
                else delimiter_starts[data[delimiter_starts + 1] == 0x80]
            )
            word_mask[delimiter_starts[:, None] + np.arange(length)] = False
        # Sharp s (U+00DF) uppercases to SS, so case-fold it to ss. Both take two bytes, so offsets are unchanged.
        spelling = np.frombuffer(data.tobytes().replace("ß".encode(), b"ss"), np.uint8)
        return cls(data, text_starts, word_mask, spelling)

    def __len__(self) -> int:
        return len(self.starts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. The hash is invalid where fewer than `n` words remain in the text."""
        hashes = self.hashes.copy()
        for shift in range(1, n):
            hashes *= GOLDEN_GAMMA
            hashes[:-shift] += self.hashes[shift:]
        return mix64(hashes)

    def code_points(self, text_idx: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets from the start of the given text."""
        start, end = self.text_starts[text_idx : text_idx + 2]
        return counts_to_offsets(is_code_point_start(self.data[start:end]))[
            byte_offsets - start
        ]


def _to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )
