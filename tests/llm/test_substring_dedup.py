"""Tests for substring deduplication against a brute-force reference."""

import random
from collections import Counter

import pytest

from shelfcast.llm import queries
from shelfcast.llm.substring_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, generate_text


def test_query_matches_brute_force(spark, sample_folder, sample_texts):
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(retained_words),
            brute_force.sha256(" ".join(retained_words)),
        )
        for doc_id, retained_words in enumerate(
            brute_force.remove_repeated_windows(sample_texts, 35)
        )
        for words in [brute_force.words(sample_texts[doc_id])]
    ]
    assert sorted(queries.repeated_passages(spark, sample_folder).collect()) == expected


@pytest.mark.parametrize(
    "window, group_windows", [(1, 5), (12, 100_000), (12, 3), (14, 40)]
)
def test_dense_duplicates_match_brute_force_for_any_partitioning(
    scattered, window, group_windows
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    texts += ["a " * 200, "only once", generate_text(1, 40)]
    deduplicated_df = remove_duplicate_substrings(
        documents(scattered, texts), window, group_windows
    )
    actual = [row.text.split() for row in sorted(deduplicated_df.collect())]
    assert actual == brute_force.remove_repeated_windows(texts, window)


def test_removes_only_full_window_duplicates_and_preserves_whitespace(spark):
    full_window = generate_text(1, 35)
    partial_window = generate_text(2, 34)
    texts = [
        f"One\ttwo\n{full_window} three  four",
        f"{partial_window} x {full_window}",
        f"{partial_window} y {full_window.upper()}",
    ]
    rows = sorted(remove_duplicate_substrings(documents(spark, texts)).collect())
    assert [row.text for row in rows] == [
        "One\ttwo\nthree  four",
        f"{partial_window} x ",
        texts[2],
    ]
    assert [row.removed for row in rows] == [[(2, 37)], [(35, 70)], []]


def test_texts_are_shuffled_only_once(scattered, sample_folder, capsys):
    result_df = queries.repeated_passages(scattered, sample_folder)
    result_df.collect()
    result_df.explain()
    reused_exchanges = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "ReusedExchange" in line
    ]
    assert any("text#" in line for line in reused_exchanges)


def test_handles_edge_case_rows_and_empty_tables(odd_docs, no_docs):
    rows = remove_duplicate_substrings(odd_docs).collect()
    actual = [
        (r.doc_id, r.text is None, r.n_words, *brute_force.words(r.text)) for r in rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, text is None, len(brute_force.words(text)), *retained_words)
        for (doc_id, text, _), retained_words in zip(
            EDGE_CASE_ROWS, brute_force.remove_repeated_windows(EDGE_CASE_TEXTS, 35)
        )
    )
    assert {row.print for row in rows} == {"extra"}
    assert remove_duplicate_substrings(no_docs).collect() == []
