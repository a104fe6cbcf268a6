"""Tests for language identification on held-out texts, unseen words and edge-case rows."""

import pytest
from pyspark.sql.functions import col

from shelfcast.llm import queries
from shelfcast.llm.language_id import (
    fit_profiles,
    identify_language,
    filter_by_language_score,
)
from tests.llm.corpus import SYLLABLES, to_multiset, documents, generate_text


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    return documents(spark, [*rows, (99, "kakikutatitu " * 30, "bb")])


@pytest.fixture(scope="module")
def profiles(labelled):
    return fit_profiles(labelled)


def predict_languages(spark, profiles, *texts):
    rows = (
        identify_language(documents(spark, list(texts)), profiles)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.score) for row in rows]


def test_predicts_language_of_held_out_documents(spark, sample_folder):
    held_out_df = queries.document_languages(spark, sample_folder).filter("held_out")
    rows = held_out_df.join(
        queries.read(spark, sample_folder, "documents"), "doc_id"
    ).collect()
    assert 150 < len(rows) < 250
    assert sum(
        row.lang_pred == row.lang and row.score > 0.9 for row in rows
    ) > 0.99 * len(rows)


def test_scores_known_words_directly_and_falls_back_to_ngrams(spark, profiles):
    predictions = predict_languages(
        spark, profiles, "kakikutatitu", "kakikutatitumi", "ДАНЕРОМИЛУЖИ", "qqжqq"
    )
    assert [lang for lang, _ in predictions] == ["bb", "aa", "cc", "cc"]


def test_rejects_texts_without_letters_or_in_unknown_script(spark, profiles):
    texts = [None, "", "12 + 3 ́ 😀", "中文", generate_text(77, 20, "cc")]
    assert predict_languages(spark, profiles, *texts)[:4] == [("und", 0)] * 3 + [
        ("bb", 0)
    ]
    assert to_multiset(
        filter_by_language_score(documents(spark, texts), profiles), "doc_id"
    ) == {(4,): 1}


def test_long_text_is_not_truncated(spark, profiles):
    text = f"{generate_text(1, 20_000)} {generate_text(2, 60_000, 'cc')}"
    assert predict_languages(spark, profiles, text)[0][0] == "cc"


def test_model_respects_size_limits(spark, labelled):
    small_model = fit_profiles(
        labelled, docs_per_language=8, max_languages=2, max_features=300
    )
    assert small_model.languages == ["bb", "aa"] and len(small_model.gains) <= 300
    assert predict_languages(spark, small_model, generate_text(77, 30))[0][0] == "aa"


def test_handles_edge_case_rows_and_empty_tables(odd_docs, no_docs, profiles):
    result_df = identify_language(odd_docs, fit_profiles(odd_docs))
    assert to_multiset(result_df, "doc_id", "text", "node") == to_multiset(
        odd_docs, "doc_id", "text", "node"
    )
    assert to_multiset(result_df.filter("doc_id = 4"), "lang_pred") == {("bb",): 3}
    assert (
        to_multiset(result_df.filter(col("score").between(0, 1)), "lang_pred")["und",]
        == 5
    )
    assert set(
        to_multiset(
            identify_language(odd_docs, fit_profiles(no_docs)), "lang_pred", "score"
        )
    ) == {("und", 0)}
    assert identify_language(no_docs, profiles).collect() == []
