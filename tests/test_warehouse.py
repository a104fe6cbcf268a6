"""Tests that warehouse commits are atomic across tables and never delete existing files."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from shelfcast import RetailData
from shelfcast.session import broadcast_if_small, new_shared_folder
from shelfcast.sources.tables import create_local_df


def weeks(spark, **values):
    rows = [(int(week[1:]), value) for week, value in values.items()]
    return create_local_df(spark, rows, "week_idx bigint, value string")


def test_failed_transaction_publishes_no_tables(spark, warehouse):
    warehouse.write("a", weeks(spark, w0="old"))
    with pytest.raises(Exception, match="broken"), warehouse.transaction() as txn:
        txn.replace("a", weeks(spark, w0="new"))
        txn.replace("b", spark.range(1).filter(raise_error("broken").isNull()))
    assert warehouse.read("a").first().value == "old"
    assert "b" not in warehouse.published()


def test_replace_weeks_overwrites_or_clears_only_specified_weeks(spark, warehouse):
    warehouse.write("t", weeks(spark, w0="a", w1="a", w2="a", w3="a"))
    for updates, target_weeks in [
        ({"w1": "b", "w2": "b"}, [1, 2]),
        ({"w2": "c", "w4": "c"}, [2, 3, 4]),
    ]:
        with warehouse.transaction() as txn:
            txn.replace_weeks("t", weeks(spark, **updates), target_weeks)
    assert sorted(warehouse.read("t").collect()) == [
        (0, "a"),
        (1, "b"),
        (2, "c"),
        (4, "c"),
    ]

    with warehouse.transaction() as txn:
        txn.replace_weeks("t", weeks(spark, w1="d"), [1])
    assert len(warehouse.published().listing["t"]["parts"]) == 3


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    old_df = warehouse.write("t", weeks(spark, w0="old"))
    warehouse.write("t", weeks(spark, w0="new"))
    assert (old_df.first().value, warehouse.read("t").first().value) == ("old", "new")
    (unused_folder,) = warehouse.unused_folders()
    assert spark.read.parquet(unused_folder).first().value == "old"


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as stale_txn:
        stale_txn.replace("t", weeks(spark, w0="slower"))
        warehouse.write("t", weeks(spark, w0="faster"))
    assert warehouse.read("t").first().value == "faster"


def test_adopted_files_are_unmodified_and_queries_read_warehouse(
    spark, warehouse, odd_folder
):
    mtimes = {path: path.stat().st_mtime_ns for path in Path(odd_folder).rglob("*")}
    with warehouse.adopt(odd_folder, "sales_raw").transaction() as txn:
        txn.replace_weeks("sales_raw", txn["sales_raw"].limit(0), range(1, 278))
    stored_cells = RetailData(spark, warehouse.root).cells
    assert stored_cells.select("week_idx").distinct().collect() == [(0,)]
    assert mtimes == {
        path: path.stat().st_mtime_ns for path in Path(odd_folder).rglob("*")
    }


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_shared_folder(spark, "a")
    second = new_shared_folder(spark, "a")
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and second.startswith(root)


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcasts_only_within_size_limit(spark, capsys, limit, join):
    joined = spark.range(10).join(broadcast_if_small(spark.range(100), limit), "id")
    joined.explain()
    assert join in capsys.readouterr().out
    assert joined.count() == 10
