"""End-to-end tests that the packed tokens reflect every pipeline stage. All PII is synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm.queries import TOKENIZER_FILE
from shelfcast.llm.tokenizing import get_tokenizer_path
from shelfcast.sources.tables import create_local_df
from tests.llm.corpus import documents, generate_text

LEAKED_TEXT = generate_text(500, 15)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_local_df(
        spark, [(1, LEAKED_TEXT)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_drops_or_masks_dirty_documents_and_preserves_clean_ones(spark, folder):
    clean_rows = [
        (n, generate_text(n, 600, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    dirty_rows = [
        (100, "12345 !!!", "aa"),
        (101, None, None),
        (102, clean_rows[0][1], "aa"),
        (103, f"{clean_rows[1][1]} lo", "bb"),
        (104, f"{generate_text(104, 50)} {LEAKED_TEXT.upper()}", "aa"),
        (
            105,
            f"{generate_text(105, 50)} kim@mail.example {generate_text(106, 5)}",
            None,
        ),
    ]
    documents(spark, clean_rows + dirty_rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    ids_by_doc = {}
    for piece in corpus_pipeline.run_pipeline(spark, folder).orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    expected = {doc_id: text for doc_id, text, _ in clean_rows}
    expected[105] = dirty_rows[-1][1].replace("kim@mail.example", "[EMAIL]")
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == expected


def test_empty_corpus_produces_no_pieces(spark, folder, no_docs):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, folder).collect() == []


@pytest.mark.parametrize("stage, rows", [(0, 7), (1, 8), (2, 12), (3, 12)])
def test_document_stages_handle_edge_case_rows_and_preserve_schema(
    spark, folder, odd_docs, stage, rows
):
    result_df = corpus_pipeline.PIPELINE_STAGES[stage][1](spark, odd_docs, folder)
    assert result_df.dtypes == odd_docs.dtypes
    assert len(result_df.collect()) == rows
