"""Tests for top-k vector search against a brute-force reference."""

import math
import random

import numpy as np

from shelfcast.llm import queries
from shelfcast.llm.top_k import (
    SENTINEL_SCORE,
    KDTree,
    quantize_vector,
    find_top_k_matches,
)
from shelfcast.sources.tables import create_local_df
from tests.llm import brute_force


def search(spark, corpus_rows, query_rows, k=5, **search_options):
    def create_vector_df(vectors):
        schema = "vec_id long, x array<double>, rank string"
        raw_df = create_local_df(spark, [(*row, "extra") for row in vectors], schema)
        return raw_df.withColumn("vector", quantize_vector("x"))

    return sorted(
        find_top_k_matches(
            create_vector_df(corpus_rows),
            create_vector_df(query_rows),
            k,
            **search_options,
        ).collect()
    )


def test_query_matches_brute_force(spark, sample_folder):
    rows = queries.read(spark, sample_folder, "embeddings")[
        "vec_id", "embedding"
    ].collect()
    expected = brute_force.top_matches(
        rows, [row for row in rows if row.vec_id % 50 == 0], 5
    )
    assert (
        sorted(queries.nearest_embeddings(spark, sample_folder).collect()) == expected
    )


def test_handles_ties_and_skew_across_many_shards_and_rounds(scattered):
    rng = random.Random(2)
    rows = [
        (vec_id, [rng.randint(-3, 3) / 7 for _ in range(3)])
        for vec_id in range(-300, 300)
    ]
    rows += [(vec_id, [0.4, 0.4, -0.4]) for vec_id in range(300, 600)]
    actual = search(scattered, rows, rows[::9], shard_values=120, leaf_rows=4)
    assert actual == brute_force.top_matches(rows, rows[::9], 5)


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [math.inf, 1.0]),
    ]
    rows += [(None, [1.0, 1.0]), (5, []), (6, [2.0]), (6, [2.0]), (6, [1.0, 1.0, 9.0])]
    rows += [(7, [4e6, 4e6 + 0.01]), (8, [4e6 + 0.004, 4e6])]
    assert search(spark, [*rows, (9, [1e30])], rows, k=9) == brute_force.top_matches(
        rows, rows, 9
    )
    assert (
        search(spark, [], rows)
        == search(spark, rows, [])
        == search(spark, rows[:1], rows[:1])
    )


def test_bounding_boxes_and_kth_score_prune_most_rows():
    points = np.random.default_rng(3).integers(-999, 999, (20_000, 3))
    tree = KDTree.build(np.arange(len(points)), points, leaf_rows=32)

    def count_comparisons(kth_score):
        scores = np.full((1, 5), kth_score)
        ids = np.zeros((1, 5), np.int64)
        return tree.search(np.array([-1]), np.array([[1, 2, 3]]), scores, ids)

    assert (
        count_comparisons(6000)
        == 0
        < count_comparisons(SENTINEL_SCORE)
        < len(points) / 50
    )
