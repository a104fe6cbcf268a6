"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from shelfcast.llm import jaccard_join, queries
from shelfcast.llm.gram_sets import SimilarityConfig, against_centre, centre
from shelfcast.llm.jaccard_join import (
    deduplicate_by_cluster,
    find_similar_pairs,
    cluster_near_duplicates,
)
from shelfcast.session import materialize
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, documents, generate_text


def expected_classes(texts):
    edges = brute_force.links(texts)
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    components = brute_force.groups(len(texts), edges)
    return [
        (doc_id, min(component), degrees[doc_id])
        for doc_id, component in enumerate(components)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_banding_meets_target_recall_with_max_rows_per_band():
    assert SimilarityConfig().banding() == (31, 6)
    assert SimilarityConfig(recall=0.99, max_hashes=64).banding() == (12, 5)
    with pytest.raises(ValueError, match="recall"):
        SimilarityConfig(threshold=0.1, max_hashes=8).banding()


def test_query_matches_brute_force(spark, sample_folder, sample_texts):
    actual = queries.near_duplicate_classes(spark, sample_folder).collect()
    assert sorted(actual) == expected_classes(sample_texts)


def test_large_cluster_across_tiles_counts_each_pair_exactly_once(
    scattered, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", (3000, 3000))
    rng = random.Random(4)
    base_text = generate_text(1, 120)
    texts = [apply_random_edits(base_text, rng.randint(0, 3), rng) for _ in range(220)]
    edit_chain = [generate_text(2, 120)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts += edit_chain + [generate_text(seed, 120) for seed in range(10, 40)]
    actual = cluster_near_duplicates(documents(scattered, texts)).collect()
    assert sorted(actual) == expected_classes(texts)


def test_clusters_many_near_duplicates_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "overlaps", None)
    base_words = generate_text(1, 100).split()
    texts = [
        " ".join([*base_words[: n % 100], f"edit{n}", *base_words[n % 100 + 1 :]])
        for n in range(6000)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, texts + texts[:5]))
    assert to_multiset(clusters_df, "class_id", "n_links") == {(0, 6004): 6005}


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 8), st.integers(8, 34)), min_size=2, max_size=20)
)
def test_similar_texts_share_prefix_key_for_any_centre_sample(spans):
    words = generate_text(1, 34).split()
    texts = [" ".join(words[start:end]) for start, end in spans]
    for centre_sample in (texts, texts[:1], texts[-5:], [generate_text(2, 30)]):
        centres = pa.array(
            [centre(SimilarityConfig(), pa.array(centre_sample))] * len(texts)
        )
        comparison = against_centre(SimilarityConfig(), pa.array(texts), centres)
        prefix_keys = [
            set([*sorted(other_ngrams), "centre"][: len(other_ngrams) - surplus])
            for other_ngrams, surplus in zip(
                comparison["others"].to_pylist(), comparison["surplus"]
            )
        ]
        assert all(
            prefix_keys[left] & prefix_keys[right]
            for left, right in brute_force.links(texts)
        )


def test_buckets_skewed_by_boilerplate_keep_all_pairs_with_bounded_replication(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", (30_000, 30_000))
    monkeypatch.setattr(jaccard_join, "CROWDED_BUCKET", 2)
    original_tiles = jaccard_join._Candidates.tiles
    captured_dfs = []

    def capture_tiles(*args):
        captured_dfs.append(materialize(original_tiles(*args)))
        return captured_dfs[0]

    monkeypatch.setattr(jaccard_join._Candidates, "tiles", capture_tiles)
    rng = random.Random(6)
    boilerplate = generate_text(1, 80)
    texts = [f"{boilerplate} {generate_text(seed, 30)}" for seed in range(10, 610)]
    texts += [apply_random_edits(text, 2, rng) for text in texts[:40]]
    texts += [
        f"{boilerplate} {generate_text(700 + size, size)}" for size in range(0, 24, 3)
    ]
    actual = cluster_near_duplicates(documents(spark, texts)).collect()
    assert sorted(actual) == expected_classes(texts)
    assert captured_dfs[0].count() < 1.5 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    word_lists = [generate_text(seed, 104).split() for seed in range(100)]
    texts = [" ".join(words[:size]) for words in word_lists for size in (104, 84, 83)]
    pairs = find_similar_pairs(documents(spark, texts)).collect()
    assert {row[:2]: row.similarity for row in pairs} == {
        pair: float(jaccard) for pair, jaccard in brute_force.links(texts).items()
    }
    assert sum(row.similarity == 0.8 for row in pairs) == 100


def test_handles_edge_case_rows_and_empty_tables(odd_docs, no_docs):
    empty_text_cluster = {(doc_id, 1, 3): 1 for doc_id in (1, 2, 3, None)}
    singletons = {(doc_id, doc_id, 0): 1 for doc_id in (None, 4, 5, 6, 7, -(2**63))}
    actual = to_multiset(
        cluster_near_duplicates(odd_docs), "doc_id", "class_id", "n_links"
    )
    assert actual == empty_text_cluster | singletons | {(4, 4, 1): 2}
    docs_df = odd_docs.withColumn("tags", create_map(lit("a"), lit(1)))
    deduplicated_df = deduplicate_by_cluster(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        row[:1] for row in [*singletons, (1,), (4,)]
    )
    assert cluster_near_duplicates(no_docs).collect() == []
