"""Detect and mask PII in full texts. Rule-based spans are always kept, and the model adds to them."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, pmod, substring

from shelfcast.llm.common.batches import (
    MEGABYTE,
    ColumnBatch,
    as_numpy,
    make_text_udf,
    iter_text_chunks,
    sanitize_text,
)
from shelfcast.llm.common.tables import uniform
from shelfcast.llm.pii.crf import SemiMarkovCRF
from shelfcast.llm.pii.examples import generate_synthetic_examples
from shelfcast.llm.pii.rules import PII_KINDS, find_rule_spans
from shelfcast.llm.pii.segments import CUE_PREFILTER_PATTERN

SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
)
SNIPPET_CHARACTERS = 200
# Most texts contain no PII cue, so prefilter in large chunks and tag the matches in smaller ones.
SCREENING_CHUNK_BYTES = 8 * MEGABYTE
TAGGING_CHUNK_BYTES = MEGABYTE // 4

DetectedSpan = tuple[str, int, int, bool]


def fit_tagger(
    docs: DataFrame,
    annotated_df: DataFrame | None = None,
    max_examples: int = 6000,
    max_snippets: int = 200,
) -> SemiMarkovCRF:
    """Train the tagger on `max_examples` lines that mix corpus words with synthetic values.

    The words come from a hash sample of up to `max_snippets` short snippets of `docs`, which may be
    empty. If `annotated_df` is given, a hash sample of up to `max_examples` of its rows is added to
    the training set. It needs `text` (single lines) and `spans` with `kind`, `start` and `end`.
    """
    snippet_start = pmod(F.hash("text"), length(sanitize_text()) + 1)
    snippet = substring(sanitize_text(), snippet_start, SNIPPET_CHARACTERS)
    sample = _hash_sample(docs, max_snippets, snippet)
    words = [word for (text,) in sample for word in text.split() if word.isalpha()]
    examples = generate_synthetic_examples(words, max_examples)
    if annotated_df is not None:
        rows = _hash_sample(annotated_df, max_examples, sanitize_text(), "spans")
        for index, (text, spans) in enumerate(rows):
            gold_spans = [
                (span["kind"], span["start"], span["end"]) for span in spans or []
            ]
            examples.insert(index * len(examples) // len(rows), (text, gold_spans))
    return SemiMarkovCRF.fit(examples)


def detect_pii(docs: DataFrame, model: SemiMarkovCRF) -> DataFrame:
    """Add a `spans` column (`kind`, `start`, `end`, `by_rule`) with the PII in each row's full `text`.

    Offsets are in code points with an exclusive end, and spans are sorted by kind, then start.
    Model spans fully covered by rule-based spans are dropped. A null or empty text has no spans,
    duplicate rows get identical results, and an existing `spans` column is overwritten. Empty
    input gives empty output.
    """
    return docs.withColumns(
        make_text_udf(
            partial(_build_span_column, model), SPANS_SCHEMA, SCREENING_CHUNK_BYTES
        )(sanitize_text())
    )


def mask_pii(docs: DataFrame, model: SemiMarkovCRF) -> DataFrame:
    """Replace each span that `detect_pii` finds in `text` with a tag such as [EMAIL].

    Overlapping spans are merged and take the tag of the earliest. A null text stays null, and
    other columns are unchanged.
    """
    masked_text = make_text_udf(
        partial(_mask_texts, model), "text string", SCREENING_CHUNK_BYTES
    )(sanitize_text())["text"]
    return docs.withColumn("text", coalesce(masked_text, "text"))


def _hash_sample(
    df: DataFrame, sample_size: int, *columns: Column | str
) -> list[tuple]:
    """Collect up to `sample_size` distinct rows, prefiltering so that each task need not return that many."""
    sample_key = uniform("text")
    sampled_df = df.filter(sample_key < 2 * sample_size / max(df.count(), 1)).select(
        sample_key.alias("lot"), *columns
    )
    return [row[1:] for row in sampled_df.distinct().orderBy("lot").take(sample_size)]


def _detect_spans(
    model: SemiMarkovCRF, texts: pa.Array
) -> dict[int, tuple[str, list[DetectedSpan]]]:
    """Return a mapping from index to (text, spans) for texts with at least one detected span."""
    has_cue = pc.match_substring_regex(texts, CUE_PREFILTER_PATTERN)
    candidates = pa.record_batch(
        {"index": np.arange(len(texts)), "text": texts}
    ).filter(has_cue)
    detections = {}
    for chunk in iter_text_chunks(
        [candidates] if len(candidates) else [], TAGGING_CHUNK_BYTES
    ):
        chunk_texts = chunk["text"].to_pylist()
        for index, text, model_spans in zip(
            as_numpy(chunk["index"]), chunk_texts, model.decode(chunk_texts)
        ):
            spans = [(*span, True) for span in find_rule_spans(text)]
            rule_coverage = bytearray(len(text))
            for _, start, end, _ in spans:
                rule_coverage[start:end] = b"\1" * (end - start)
            spans += [
                (kind, lo, hi, False)
                for kind, lo, hi in model_spans
                if 0 in rule_coverage[lo:hi]
            ]
            if spans:
                detections[index] = text, sorted(
                    spans, key=lambda s: (PII_KINDS.index(s[0]), *s[1:])
                )
    return detections


def _build_span_column(model: SemiMarkovCRF, texts: pa.Array) -> ColumnBatch:
    detections = _detect_spans(model, texts)
    return {
        "spans": [
            detections[i][1] if i in detections else [] for i in range(len(texts))
        ]
    }


def _mask_texts(model: SemiMarkovCRF, texts: pa.Array) -> ColumnBatch:
    """Return the masked texts, with null for texts that have no detected PII."""
    masked_texts = [None] * len(texts)
    for index, (text, spans) in _detect_spans(model, texts).items():
        parts, cursor = [], 0
        for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        masked_texts[index] = "".join([*parts, text[cursor:]])
    return {"text": masked_texts}
