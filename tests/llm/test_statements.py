"""Tests that corpus queries exactly match their reference SQL, where one exists."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import queries, statements
from shelfcast.sources.tables import table_path
from tests.compare import assert_tables_equal
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

SQL_BY_QUERY = {
    queries.nearest_embeddings: statements.NEAREST_EMBEDDINGS_SQL,
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    queries.near_duplicate_classes: statements.NEAR_DUPLICATE_CLASSES,
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION,
}


def write(folder: Path, table: str, columns: list[str], rows: list[tuple]) -> None:
    records = [dict(zip(columns, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records), table_path(str(folder), table))


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    """Write synthetic tables with nulls, duplicate rows, ties, short items and invalid vectors."""
    folder = tmp_path_factory.mktemp("odd_corpus")
    near_duplicates = [
        (8, f"{generate_text(1, 60).upper()} ka"),
        (9, f"{generate_text(9, 40)}\n{generate_text(9, 36)}"),
    ]
    write(folder, "documents", ["doc_id", "text"], EDGE_CASE_ROWS + near_duplicates)
    items = [
        (10, generate_text(1, 25)),
        (9, generate_text(1, 12)),
        (9, generate_text(1, 12)),
        (None, "12, 34"),
        (3, None),
    ]
    write(folder, "benchmark", ["item_id", "text"], items)
    vectors = [(vec_id, [vec_id % 3 / 7, -0.3]) for vec_id in range(0, 200, 10)] * 2
    vectors += [
        (1, None),
        (2, [math.nan, 1.0]),
        (250, [None, 1.0]),
        (None, [9.0]),
        (3, [9.0]),
    ]
    write(folder, "embeddings", ["vec_id", "embedding"], vectors)
    return str(folder)


@pytest.mark.parametrize("data", ["sample_folder", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(request, spark, query, data):
    folder = request.getfixturevalue(data)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{table_path(folder, table)}'")
        expected = conn.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_tables_equal(query(spark, folder), expected)
