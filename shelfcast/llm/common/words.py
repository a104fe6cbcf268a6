"""Tokenize batches of texts into words, represented as buffer offsets and 64-bit hashes."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.common.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    to_binary_array,
    mix64,
    parent_indices,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = make_byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = make_byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def match_byte_class(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that match a table from `make_byte_class`."""
    return np.frombuffer(data.translate(table), bool)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concat_texts(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Return one space-delimited, space-padded buffer of all texts, and their offsets in it."""
    offsets = 1 + sizes_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    return b" ".join([b"", *texts, b" " * 8]), offsets


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of a padded buffer, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
    ) + sizes.view(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    extra_block_counts = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_block_counts)
    block_offsets = 8 * concat_ranges(
        np.ones_like(extra_block_counts), extra_block_counts
    )
    blocks = uint64_view[starts[span_indices] + block_offsets] & _LOW_BYTE_MASKS.take(
        sizes[span_indices] - block_offsets, mode="clip"
    )
    blocks = mix64(blocks + block_offsets.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += np.add.reduceat(
        blocks, sizes_to_offsets(extra_block_counts)[:-1]
    )
    return mix64(hashes)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the last word."""
    padded = np.concatenate([word_hashes, np.zeros(ngram_size - 1, np.uint64)])
    ngram_hashes, current_size = padded, 1
    for bit in f"{ngram_size:b}"[1:]:
        ngram_hashes = (
            ngram_hashes[:-current_size]
            * np.uint64(pow(int(GOLDEN_GAMMA), current_size, 1 << 64))
            + ngram_hashes[current_size:]
        )
        current_size *= 2
        if bit == "1":
            ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + padded[current_size:]
            current_size += 1
    return mix64(ngram_hashes)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as spans of one buffer.

    Word i is `data[starts[i]:ends[i]]`, and text t contains the words `bounds[t]:bounds[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = False
    ) -> "Words":
        """Tokenize texts into runs of `word_bytes`. `lower` lowercases ASCII letters only."""
        data, offsets = concat_texts(to_utf8_bytes(texts))
        return cls.within(data.lower() if lower else data, offsets, word_bytes)

    @classmethod
    def within(
        cls, data: bytes, offsets: np.ndarray, word_bytes: bytes = NOT_SPACE
    ) -> "Words":
        """Tokenize a buffer produced by `concat_texts`."""
        is_word_byte = match_byte_class(data, word_bytes)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def prints(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def spelled(self) -> pa.Array:
        """Return the bytes of each word as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            2 * np.arange(len(self.starts))
        )
