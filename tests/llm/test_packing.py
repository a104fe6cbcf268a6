"""Tests that sequence packing preserves token IDs exactly and adds little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import queries
from shelfcast.llm.packing import (
    pack_pieces,
    build_sequences,
    shortest_pack_first,
    tokenize_into_pieces,
)
from shelfcast.llm.tokenizing import Encoder, get_tokenizer_path
from shelfcast.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS

TOKENIZER_PATH = get_tokenizer_path(queries.TOKENIZER_FILE)
TEXT_FRAGMENTS = [
    *"  \n\t.,!'sa1é  　\x1c\x85中😀",
    "'ll",
    "The",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(TOKENIZER_PATH)


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [chunk.tolist() for chunk in np.split(token_ids, offsets[1:-1])]


def check_fill_ratio(pieces, capacity):
    """Assert that pieces are contiguous and fit their sequences, then return the fill ratio."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_distinct_fragments_matches_tokenizer(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_encodes_very_long_whitespace_run(encoder, ids_of):
    texts = ["before", "\n" * 1_100_000 + "after"]
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_other_tokenizers_fall_back_to_whole_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["Some words,  here.", ""]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_texts(Encoder(path), texts) == [encoding.ids for encoding in expected]


def test_assigns_longest_pieces_first_to_shortest_pack():
    patterns = shortest_pack_first({7: 2, 6: 1, 3: 2, 1: 1}, 10)
    assert sorted(patterns) == [((6, 3), 1), ((7, 1), 1), ((7, 3), 1)]
    assert shortest_pack_first({3: 10**12}, 10) == [((3, 3, 3), 10**12 // 3), ((3,), 1)]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**9)))
def test_packs_each_piece_once_with_bounded_pattern_count(histogram):
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern, num_packs in patterns:
        assert sum(pattern) <= 32
        packed_counts.update(
            {length: num_packs * pattern.count(length) for length in pattern}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_query_packs_all_tokens_with_little_padding(
    spark, sample_folder, sample_texts, ids_of
):
    pieces = queries.packed_pieces(spark, sample_folder).collect()
    expected = [
        (doc_id, start, len(chunk), zlib.crc32(np.array(chunk, "<u4")), len(ids))
        for doc_id, ids in enumerate([*ids_of(text), 0] for text in sample_texts)
        for start in range(0, len(ids), 1024)
        if (chunk := ids[start : start + 1024])
    ]
    assert sorted(piece[:5] for piece in pieces) == expected
    assert check_fill_ratio(pieces, 1024) > 0.99


def test_edge_case_rows_round_trip_through_padded_sequences(odd_docs, no_docs, ids_of):
    actual = Counter()
    for row in build_sequences(
        pack_pieces(tokenize_into_pieces(odd_docs, TOKENIZER_PATH, 500), 500),
        500,
        pad_id=9,
    ).collect():
        *chunks, padding = np.split(
            np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)
        )
        assert len(row.ids) == 4 * 500 and set(padding) <= {9}
        actual.update(zip(row.doc_ids, map(tuple, chunks), strict=True))
    tokenized_docs = [
        (doc_id, [*ids_of(text), 0]) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (doc_id, tuple(ids[start : start + 500]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 500)
    )
    assert (
        build_sequences(
            pack_pieces(tokenize_into_pieces(no_docs, TOKENIZER_PATH))
        ).collect()
        == []
    )


def test_packs_many_identical_pieces_together(scattered):
    schema = "doc_id long, start long, length long, offset string"
    rows = [(1, 0, 25, "extra")] * 4000 + [
        (n, 0, 1 + n % 100, None) for n in range(2000)
    ]
    packed = pack_pieces(create_local_df(scattered, rows, schema), 100).collect()
    assert len(packed) == 6000 and check_fill_ratio(packed, 100) > 0.99
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack_pieces(create_local_df(scattered, rows[:1], schema), 10)
