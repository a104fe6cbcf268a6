"""Tests for tokenization, fingerprints, row numbering, Bloom filters and connected components."""

import pickle
import random
import subprocess
import sys

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, spark_partition_id

from shelfcast.llm.common.components import connected_components
from shelfcast.llm.common.tables import add_group_row_numbers, bloom_prefilter
from shelfcast.llm.common.words import Words, hash_ngrams
from shelfcast.sources.tables import create_local_df
from tests.llm import brute_force

TEXTS = st.lists(st.none() | st.text("aaab\x00é \n", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_fingerprints_map_one_to_one_to_ngrams(texts, ngram_size):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in brute_force.words(text)]
    assert [word.decode() for word in words.spelled().to_pylist()] == expected
    assert words.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    pairs = set(
        zip(
            brute_force.grams(expected, ngram_size),
            hash_ngrams(words.prints(), ngram_size),
        )
    )
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def test_pickled_task_runs_without_library_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        (Words.of, pa.array(["one two"])), pickle.HIGHEST_PROTOCOL
    )
    script = "import pickle, sys; f, x = pickle.load(sys.stdin.buffer); print(f(x).counts[0])"
    result = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout.strip() == b"2"


def test_row_numbers_are_contiguous_and_skewed_key_spans_partitions(scattered):
    df = scattered.range(0, 9000, 1, 16).selectExpr(
        "id % 2 as kind", "if(id % 3 > 0, id, 0) key"
    )
    numbered_df, group_sizes = add_group_row_numbers(
        df.withColumn("kind", col("key") % 2), "kind", ["key"], "place"
    )
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    for kind, size in group_sizes.collect():
        assert sorted(row.place for row in rows if row.kind == kind) == list(
            range(size)
        )
    assert len({row.task for row in rows if row.key == 0}) > 3


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("nullif(id, 0) as key")
    keys_df = df.filter("key is null or key % 10 = 0")
    filtered_df = bloom_prefilter(df, keys_df, "key")
    assert keys_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() < 10_100


def test_connected_components_on_path_star_and_random_graphs(scattered):
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((599, leaf) for leaf in range(300, 599))]
    edges += [tuple(rng.sample(range(600, 1000), 2)) for _ in range(250)]
    actual = connected_components(
        create_local_df(scattered, edges, "node long, root long")
    ).collect()
    components = brute_force.groups(1000, edges)
    assert sorted(actual) == [
        (node, min(component))
        for node, component in enumerate(components)
        if len(component) > 1
    ]
