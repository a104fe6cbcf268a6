"""Tests that the language model has exact counts, is normalised and beats a unigram baseline."""

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.lm_scoring import fit_language_model, score_texts
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

# A synthetic language in which every word has exactly one successor.
CYCLIC_WORDS = [f"w{i}" for i in range(40)]


def assert_scores_close(rows, expected):
    actual = sorted((row.n_tokens, row.n_known, row.base_score) for row in rows)
    np.testing.assert_allclose(actual, sorted(expected), rtol=1e-9, atol=1e-9)


@pytest.fixture(scope="module")
def cyclic(spark):
    return fit_language_model(
        documents(spark, [" ".join(CYCLIC_WORDS * 50)] * 120), epochs=2
    )


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_folder, sample_texts
):
    rows = queries.language_model_scores(spark, sample_folder).collect()
    train_texts = [sample_texts[row.doc_id] for row in rows if not row.held_out]
    assert_scores_close(rows, brute_force.unigram_scores(train_texts, sample_texts))
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in rows if row.held_out
    ]
    assert np.mean(gains) > 0.2 and min(gains) > 0


def test_perplexity_depends_on_word_order(spark, cyclic):
    docs_df = documents(
        spark, [" ".join(CYCLIC_WORDS), " ".join(reversed(CYCLIC_WORDS))]
    )
    forward_row, reversed_row = score_texts(docs_df, cyclic).orderBy("doc_id").collect()
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert forward_row.perplexity < 3 and reversed_row.perplexity > 40


def test_next_token_probabilities_sum_to_one(cyclic):
    masses = cyclic.vocabulary.masses
    symbols = np.flatnonzero(masses)
    for context in ([1024, 1025, 1026], [3, 1050, 1050]):
        log_ratios = cyclic.network.lifts(np.tile(context, (len(symbols), 1)), symbols)
        assert np.exp(log_ratios) @ masses[symbols] / masses.sum() == pytest.approx(
            1, abs=1e-4
        )


def test_handles_edge_case_rows_when_most_counts_come_from_join(odd_docs):
    model = fit_language_model(
        odd_docs.filter("doc_id != 6"), max_symbols=1152, max_listed=200
    )
    assert len(model.vocabulary.tokens) <= 200 < model.distinct_tokens
    train_texts = [row.text for row in odd_docs.filter("doc_id != 6").collect()]
    rows = score_texts(odd_docs, model).collect()
    assert_scores_close(rows, brute_force.unigram_scores(train_texts, EDGE_CASE_TEXTS))
    assert all(-np.inf < row.score < 0 for row in rows)


def test_handles_empty_tables(spark, no_docs):
    model = fit_language_model(no_docs)
    assert score_texts(no_docs, model).collect() == []
    assert_scores_close(
        score_texts(documents(spark, ["two words"]), model).collect(), [(3, 0, 0)]
    )
