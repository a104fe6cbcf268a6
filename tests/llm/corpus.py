"""Helpers for building test documents. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.sources.tables import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka ki ku ta ti tu ma mi mu sa".split(),
    "bb": "ré lo vè ço ne bé do gré ol en".split(),
    "cc": "да не ро ми лу жи ва по ск от".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "lang_pred",
        "spans",
        "n_words",
        "passages",
        "predicted",
        "shard",
        "slot",
        "digest",
    ),
    *(
        "node",
        "root",
        "id",
        "print",
        "start",
        "length",
        "offset",
        "row",
        "count",
        "n",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


# Null and duplicate IDs; null, empty and blank texts; a duplicate row; a very long text and word.
EDGE_CASE_ROWS = [
    (1, None, "aa"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r ", "aa"),
    (None, generate_text(1, 60), "aa"),
    (None, None, None),
    (4, generate_text(2, 60, "bb"), "bb"),
    (4, generate_text(2, 60, "bb"), "bb"),
    (4, generate_text(3, 60, "bb"), None),
    (5, generate_text(4, 250_000), "aa"),
    (6, "x" * 300_000, "aa"),
    (-(2**63), "Ünï cödé \x00 😀 中文 İ", "bb"),
    (7, "12 34 -- !!", "aa"),
]
EDGE_CASE_TEXTS = [text for _, text, _ in EDGE_CASE_ROWS]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from (id, text, lang) tuples, or from texts with their index as ID."""
    rows = [
        row if isinstance(row, tuple) else (i, row, None) for i, row in enumerate(rows)
    ]
    full_rows = [(*row, None, row[1] and len(row[1]) or 0) for row in rows]
    return create_local_df(spark, full_rows, SCHEMA).repartition(3)


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create the edge-case documents, with extra columns to test for name collisions."""
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))
