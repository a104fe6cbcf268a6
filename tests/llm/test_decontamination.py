"""Tests for benchmark decontamination against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.decontamination import (
    SEPARATOR,
    SuffixArray,
    count_covered_words,
    find_contamination,
    find_longest_matches,
    remove_contaminated,
)
from shelfcast.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents

ITEMS_SCHEMA = "item_id long, text string"


def letters(rng, max_length):
    return "".join(rng.choices(["a ", "B,", "c\n", "é-"], k=rng.randrange(max_length)))


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([SEPARATOR, 0, 0, 0, 1, 500])))
def test_suffix_array_is_sorted(codes):
    codes = [*codes, SEPARATOR]
    suffixes = [
        codes[pos : codes.index(SEPARATOR, pos)]
        for pos in SuffixArray(np.array(codes)).suffixes
    ]
    assert suffixes == sorted(suffixes) and len(suffixes) == len(codes) - codes.count(
        SEPARATOR
    )


def test_query_matches_brute_force(spark, sample_folder, sample_texts):
    items = queries.read(spark, sample_folder, "benchmark").collect()
    rows = sorted(queries.benchmark_contamination(spark, sample_folder).collect())
    hits = brute_force.find_benchmark_hits(sample_texts, items, 10)
    for row, text, hit in zip(rows, sample_texts, hits, strict=True):
        counts = map(
            len, (brute_force.alphanumeric_words(text), set().union(*hit.values()), hit)
        )
        assert row[1:6] == (
            *counts,
            brute_force.sha256(",".join(sorted(hit))),
            bool(hit),
        )
    assert any(hits)


@pytest.mark.parametrize("block_bytes", [200, 10**6])
def test_finds_dense_matches_with_short_and_edge_case_items_for_any_block_size(
    scattered, block_bytes
):
    rng = random.Random(6)
    texts = [letters(rng, 80) for _ in range(120)] + ["a " * 500]
    items = [(i % 25, letters(rng, 14)) for i in range(30)]
    items += [
        (None, "a b c"),
        (40, None),
        (41, "..."),
        (42, "a " * 50),
        (42, "a " * 50),
    ]
    benchmark_df = create_local_df(scattered, items, ITEMS_SCHEMA)
    result_df = find_contamination(
        documents(scattered, texts), benchmark_df, 5, block_bytes
    )
    rows = sorted(
        result_df.withColumn("n_hit", count_covered_words("passages")).collect()
    )
    for row, hit in zip(
        rows, brute_force.find_benchmark_hits(texts, items, 5), strict=True
    ):
        covered = {
            (p.item_id, word) for p in row.passages for word in range(p.start, p.end)
        }
        assert covered == {(item, word) for item in hit for word in hit[item]}
        assert row.n_hit == len(set().union(*hit.values()))
    assert rows[-1].longest_match == 50


def test_finds_longest_match_and_position_for_each_suffix(spark):
    docs_df = documents(spark, ["x one two y", "two three four", "zero one"])
    benchmark_df = create_local_df(spark, [(7, "One, two, three, five")], ITEMS_SCHEMA)
    matches = sorted(find_longest_matches(docs_df, benchmark_df).collect())
    assert matches == [("7", 0, 2, 0, 1), ("7", 1, 2, 1, 0), ("7", 2, 1, 1, 1)]


def test_handles_edge_case_rows_and_empty_tables(spark, odd_docs, no_docs):
    leaked_items = [
        (1, EDGE_CASE_TEXTS[5]),
        (2, " ".join(EDGE_CASE_TEXTS[8].split()[-10:])),
    ]
    benchmark_df = create_local_df(spark, leaked_items, ITEMS_SCHEMA)
    clean_df = remove_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns
    assert to_multiset(odd_docs, "doc_id") - to_multiset(clean_df, "doc_id") == {
        (4,): 2,
        (5,): 1,
    }
    unmatched_df = find_contamination(odd_docs, benchmark_df.limit(0)).filter(
        "size(passages) = 0"
    )
    assert to_multiset(unmatched_df, "doc_id", "start") == to_multiset(
        odd_docs, "doc_id", "start"
    )
    assert find_contamination(no_docs, benchmark_df).collect() == []
