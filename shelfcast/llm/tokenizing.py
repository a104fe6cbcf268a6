"""Encode texts to token ids using a Hugging Face `tokenizers` file."""

import json
import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from shelfcast.llm.common.arrays import sizes_to_offsets, to_binary_array, to_list_array
from shelfcast.llm.common.batches import as_numpy, release_memory
from shelfcast.llm.common.words import make_byte_class, match_byte_class, to_utf8_bytes

FRAGMENT_BATCH_SIZE = 20_000
# Much longer runs of whitespace overflow the stack in tiktoken's regex engine.
MAX_FRAGMENT_LENGTH = 10_000

# The pre-tokenization regex that byte-level BPE applies before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points from 256 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_SPACE = make_byte_class(rb" ")
_NON_SPACE_START = make_byte_class(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_LETTER = make_byte_class(rb"[A-Za-z]")
_PUNCTUATION_OR_NEWLINE = make_byte_class(rb"[.,;:!?\n]")


class Encoder:
    """Encodes batches of texts exactly as the tokenizer at `path` does, adding no special tokens.

    Plain byte-level BPE never merges across word boundaries, so each batch is split at them and
    every distinct fragment is encoded once. Ordinary fragments use tiktoken, which is faster, with
    the same vocabulary. Other tokenizer types encode the texts without splitting.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._added = [
            token["content"] for token in json.loads(self._definition)["added_tokens"]
        ]
        self._ranks = _build_byte_ranks(self._definition)
        # Parsing the vocabulary leaves many small freed blocks on the heap; return them to the OS.
        release_memory()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        utf8_texts = to_utf8_bytes(texts)
        data = b"".join(utf8_texts)
        offsets = sizes_to_offsets([len(text) for text in utf8_texts])
        del utf8_texts
        if self._ranks is None:
            id_lists = self._encode_each(to_binary_array(data, offsets))
            return as_numpy(id_lists.values), as_numpy(id_lists.offsets).astype(
                np.int64
            )
        split_points = _find_word_boundaries(data, offsets)
        fragments = to_binary_array(data, split_points).dictionary_encode()
        id_lists = self._encode_each(fragments.dictionary).take(fragments.indices)
        token_offsets = as_numpy(id_lists.offsets)[
            np.searchsorted(split_points, offsets)
        ]
        return as_numpy(id_lists.values), token_offsets.astype(np.int64)

    def _encode_each(self, fragments: pa.Array) -> pa.Array:
        ids, sizes = [np.empty(0, "<u4")], []
        for start in range(0, len(fragments), FRAGMENT_BATCH_SIZE):
            batch = fragments[start : start + FRAGMENT_BATCH_SIZE].cast(
                pa.large_string()
            )
            id_lists = self._encode_strings(as_numpy(batch).tolist())
            sizes.extend(map(len, id_lists))
            ids.append(np.fromiter(chain.from_iterable(id_lists), "<u4"))
        return to_list_array(np.concatenate(ids), np.array(sizes, np.int64))

    def _encode_strings(self, strings: list[str]) -> list[list[int]]:
        if self._are_ordinary(strings):
            return list(map(self._by_rank.encode_ordinary, strings))
        return [
            (
                self._by_rank.encode_ordinary(text)
                if self._are_ordinary([text])
                else self._general.encode(text, add_special_tokens=False).ids
            )
            for text in strings
        ]

    def _are_ordinary(self, strings: list[str]) -> bool:
        if self._ranks is None or max(map(len, strings)) > MAX_FRAGMENT_LENGTH:
            return False
        joined = " ".join(strings)
        return not any(token in joined for token in self._added)

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _find_word_boundaries(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level pattern always splits, regardless of wider context."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        match_byte_class(data, _SPACE)[:-1]
        & match_byte_class(data, _NON_SPACE_START)[1:]
    )
    is_boundary[1:-1] |= (
        match_byte_class(data, _LETTER)[:-1]
        & match_byte_class(data, _PUNCTUATION_OR_NEWLINE)[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _build_byte_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Build tiktoken's bytes-to-rank mapping, or return None if its ids might not match.

    Merging by lowest id is guaranteed to reproduce the tokenizer's ids for plain byte-level BPE
    where the ids follow merge order and every token encodes to itself.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model["dropout"]
        )
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not re.fullmatch(r"<[\w|/]+>", token["content"])
            for token in config["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    non_printable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    byte_decoder = dict(zip(PRINTABLE_BYTES, PRINTABLE_BYTES)) | dict(
        enumerate(non_printable_bytes, 256)
    )
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    vocab = model["vocab"]
    bpe_model = Tokenizer.from_str(tokenizer_json).model
    if not all(
        token in vocab and len(bpe_model.tokenize(token)) == 1 for token in tokens
    ):
        return None
    if np.any(np.diff([vocab[token] for token in merged_tokens]) <= 0):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }
