"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame

from tests.llm import corpus


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return corpus.create_edge_case_documents(spark)


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return corpus.documents(spark, [])


@pytest.fixture(scope="session")
def sample_texts(spark, sample_folder) -> list[str]:
    """Texts of the sample documents, indexed by document ID."""
    rows = (
        spark.read.parquet(f"{sample_folder}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in rows] == list(range(len(rows)))
    return [row.text for row in rows]


@pytest.fixture
def scattered(spark):
    """A session with small Arrow batches and no partition coalescing or automatic broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session
