"""Tests for toxicity classification on held-out texts. All insults are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import expr

from shelfcast.llm import queries
from shelfcast.llm.toxicity import fit_toxicity, score_toxicity
from shelfcast.sources.tables import create_local_df
from tests.llm.corpus import to_multiset, documents, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"


def test_query_detects_held_out_toxic_texts_without_label_leakage(
    spark, sample_folder, tmp_path
):
    scores_df = queries.toxicity_scores(spark, sample_folder)
    labelled_df = scores_df.join(queries.read(spark, sample_folder, "labels"), "doc_id")
    confusion = to_multiset(labelled_df.filter("held_out"), "toxic", "predicted")
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0]
        and confusion[0, 0] >= 40 * confusion[0, 1]
    )

    flipped_df = labelled_df.withColumn("toxic", expr("if(held_out, 1 - toxic, toxic)"))
    flipped_df.select("doc_id", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    queries.read(spark, sample_folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert to_multiset(rescored_df, "doc_id", "score") == to_multiset(
        scores_df, "doc_id", "score"
    )


@pytest.mark.parametrize("rank, least, most", [(8, 0.97, 1), (0, 0, 0.8)])
def test_context_dependent_toxicity_requires_pairwise_interactions(
    spark, rank, least, most
):
    # Two of the four word pairs are labelled toxic, e.g. "vermin" with "neighbours".
    # Each word is equally common in both classes, so they are not linearly separable.
    rng, texts, labels = random.Random(5), [], []
    for doc_id in range(1000):
        has_insult = rng.random() < 0.5
        targets_people = rng.random() < 0.5
        pair = ("vermin" if has_insult else "welcome"), (
            "neighbours" if targets_people else "rats"
        )
        texts.append(" ".join([pair[0], generate_text(doc_id, 12), pair[1]]))
        labels.append((doc_id, int(has_insult == targets_people)))
    docs_df = documents(spark, texts)
    model = fit_toxicity(
        docs_df, create_local_df(spark, labels[:800], LABELS_SCHEMA), rank=rank
    )
    rows = score_toxicity(
        docs_df.filter("doc_id >= 800"), model, threshold=0.5
    ).collect()
    assert (
        least
        <= sum(row.predicted == labels[row.doc_id][1] for row in rows) / 200
        <= most
    )


def test_downsampling_preserves_class_prior(spark):
    docs_df = documents(spark, [f"same {doc_id}" for doc_id in range(3000)])
    labels_df = create_local_df(
        spark, [(n, int(n % 10 == 0)) for n in range(3000)], LABELS_SCHEMA
    )
    model = fit_toxicity(docs_df, labels_df, max_per_label=300, max_terms=8)
    assert len(model.terms) <= 8
    assert score_toxicity(docs_df, model).first().score == pytest.approx(0.1, abs=0.03)


def test_handles_edge_case_rows_and_empty_tables(spark, odd_docs, no_docs):
    labels = [(None, 1), (1, None), (2, 0), (4, 0), (4, 1), (5, 0), (6, 7), (404, 1)]
    model = fit_toxicity(odd_docs, create_local_df(spark, labels, LABELS_SCHEMA))
    scored_df = score_toxicity(odd_docs, model).filter(
        "predicted = int(score >= 0.3) and score >= 0"
    )
    assert to_multiset(scored_df, "doc_id", "text", "row") == to_multiset(
        odd_docs, "doc_id", "text", "row"
    )
    assert len(to_multiset(scored_df.filter("doc_id in (1, 2, 3)"), "score")) == 1
    untrained_model = fit_toxicity(no_docs, create_local_df(spark, [], LABELS_SCHEMA))
    assert set(to_multiset(score_toxicity(odd_docs, untrained_model), "predicted")) == {
        (0,)
    }
    assert score_toxicity(no_docs, model).collect() == []
