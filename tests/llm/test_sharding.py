"""Tests that rendezvous hashing respects shard weights and moves few records when resharding."""

import zlib
from collections import Counter

import pytest

from shelfcast.llm import queries
from shelfcast.llm.__main__ import main
from shelfcast.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import to_multiset


@pytest.fixture
def keys(spark):
    return spark.range(40_000).toDF("doc_id")


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shard_sizes_are_proportional_to_weights(keys):
    shard_sizes = dict(
        keys.groupBy(shard_for_key("doc_id", [1, 0, 3, 4])).count().collect()
    )
    assert shard_sizes == pytest.approx({0: 5000, 2: 15_000, 3: 20_000}, rel=0.04)
    for weights in ([], [0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError, match="weights"):
            shard_for_key("doc_id", weights)


def test_resharding_only_moves_records_to_or_from_changed_shard(keys):
    moved_counts = to_multiset(find_moved_records(keys, [1] * 16, [1] * 17), "to_shard")
    assert moved_counts == pytest.approx({(16,): 40_000 / 17}, rel=0.06)
    assert set(
        to_multiset(find_moved_records(keys, [2, 2, 2], [2, 1, 2]), "from_shard")
    ) == {(1,)}


def test_query_assigns_shards_without_python_udfs(
    spark, sample_folder, sample_texts, capsys
):
    result_df = queries.document_shards(spark, sample_folder)
    rows = sorted(result_df.collect())
    contents = [text.encode() for text in sample_texts]
    assert [row[1:4] for row in rows] == [
        (len(c) + 1, zlib.crc32(c), "key") for c in contents
    ]
    assert {row.shard for row in rows} == set(range(16))
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    assert_contiguous_slots(rows)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


def test_slots_are_independent_of_partitioning_and_preserved_on_write(
    spark, keys, tmp_path
):
    assigned_df = assign_shards(keys, [1] * 4)
    write_shards(
        assign_shards(keys.repartition(5), [1] * 4), str(tmp_path / "out"), 4000
    )
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_multiset(written_df, *assigned_df.columns) == to_multiset(
        assigned_df, *assigned_df.columns
    )
    assert len(list(tmp_path.glob("out/shard=0/part=*/*.parquet"))) == 3


def test_handles_edge_case_rows_and_empty_tables(odd_docs, no_docs):
    assigned_df = assign_shards(odd_docs, [1, 2, 3], ties=["text"])
    assert_contiguous_slots(assigned_df.collect())
    assert to_multiset(assigned_df, "doc_id", "text", "`a.b`") == to_multiset(
        odd_docs, "doc_id", "text", "`a.b`"
    )
    assert len(to_multiset(assigned_df, "doc_id", "shard")) == len(
        to_multiset(odd_docs, "doc_id")
    )
    assert assign_shards(no_docs, [1]).collect() == []


def test_cli_writes_query_output(spark, sample_folder, sample_texts, tmp_path):
    main(
        [
            "document_shards",
            "--data",
            sample_folder,
            "--output",
            str(tmp_path / "shards"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(sample_texts)
