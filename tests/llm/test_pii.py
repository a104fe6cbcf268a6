"""Tests for PII detection against reference regexes and held-out lines. All values are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.pii.crf import NUM_LABELS, SemiMarkovCRF
from shelfcast.llm.pii.detection import detect_pii, fit_tagger, mask_pii
from shelfcast.llm.pii.examples import generate_synthetic_examples
from shelfcast.llm.pii.rules import PII_KINDS, find_rule_spans
from shelfcast.llm.pii.segments import FEATURE_HASH_BITS, Tokens
from shelfcast.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    documents,
    create_edge_case_documents,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"a@.._-+ (1)",
    "25",
    "256",
    "0001",
    "b.c",
    "1.2.",
    "4111 1111",
    "1111111",
    "+49 ",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_tagger(create_edge_case_documents(spark))


def mask_texts(spark, model, texts):
    rows = mask_pii(documents(spark, texts), model).orderBy("doc_id").collect()
    return [row.text for row in rows]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_linear_time_rules_match_reference_regexes(text):
    assert sorted(find_rule_spans(text)) == sorted(brute_force.find_pii_spans(text))


def test_query_keeps_all_rule_spans_and_ignores_plain_prose(
    spark, sample_folder, sample_texts
):
    rows = sorted(queries.personal_data_spans(spark, sample_folder).collect())
    for row, text in zip(rows, sample_texts, strict=True):
        spans = brute_force.find_pii_spans(text)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [
            sum(span[0] == kind for span in spans) for kind in brute_force.PII_PATTERNS
        ]
        assert row[1:6] == (*counts, brute_force.sha256(",".join(formatted_spans)))
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert not row.spans or any(map(str.isdigit, text))
    assert any("secret" in row.spans for row in rows)


def test_precision_and_recall_on_held_out_lines(model):
    examples = generate_synthetic_examples(generate_text(9, 500, "bb").split(), 7000)[
        6000:
    ]
    decoded = model.decode([text for text, _ in examples])
    predicted = {(i, *span) for i, spans in enumerate(decoded) for span in spans}
    expected = {(i, *span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_model_masks_pii_missed_by_rules_without_false_positives(spark, model):
    expected = {
        "é😀 mail jo.ray [at] example [dot] com now": "é😀 mail [EMAIL] now",
        "Call (555) 010-4477, or ask Dr. Jane Müller.": "Call [PHONE], or ask Dr. [NAME].",
        "paid with 4111 1111 1111 1112 today": "paid with [CARD] today",
        "SSN 000-12-3456 lives at 221 Baker Street": "SSN [SSN] lives at [ADDRESS]",
        f'api_key = "{"0a1b" * 10}" is set': 'api_key = "[SECRET]" is set',
        "a@b.example and 10.0.0.1\n+1 (555) 010-9999": "[EMAIL] and [IP]\n[PHONE]",
    }
    non_pii_texts = [
        "Version 2.0. was out on 2024-03-15 at 12:30 for $19.99, see page 114.",
        f"commit {'0a1b' * 10} has 1,250,000 rows from 1998-2004",
    ]
    assert mask_texts(spark, model, [*expected, *non_pii_texts]) == [
        *expected.values(),
        *non_pii_texts,
    ]


@pytest.mark.parametrize("seed", range(20))
def test_decode_returns_highest_scoring_labelling(seed):
    rng = np.random.default_rng(seed)
    text = "a 1 b 2 3"
    transitions = rng.normal(0, 1, (NUM_LABELS, NUM_LABELS))
    transitions[0, 0] = 0
    model = SemiMarkovCRF(
        rng.normal(-0.1, 0.3, (1 << FEATURE_HASH_BITS, len(PII_KINDS))), transitions
    )
    segments_by_start = {pos: [(pos + 1, 0, 0.0)] for pos in range(5)}
    for starts, ends, features in Tokens([text]).candidates():
        for start, end, scores in zip(starts, ends, model.scores(features)):
            segments_by_start[start] += [
                (end, label, score) for label, score in enumerate(scores, 1)
            ]

    def find_best_path(pos, prev_label):
        if pos == 5:
            return transitions[prev_label, 0], []
        candidates = []
        for end, label, score in segments_by_start[pos]:
            suffix_score, spans = best_paths[end, label]
            span = [(PII_KINDS[label - 1], 2 * pos, 2 * end - 1)] if label else []
            candidates.append(
                (transitions[prev_label, label] + score + suffix_score, span + spans)
            )
        return max(candidates)

    best_paths = {}
    for pos in reversed(range(6)):
        best_paths |= {
            (pos, label): find_best_path(pos, label) for label in range(NUM_LABELS)
        }
    assert model.decode([text]) == [best_paths[0, 0][1]]


def test_learns_new_pattern_from_annotated_examples(spark, no_docs):
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    rows = [(f"pin {1000 + 7 * n} ok", [("secret", 4, 8)]) for n in range(300)] + [
        (None, None)
    ]
    rows += [(f"{generate_text(n, 1)} {1003 + 7 * n} ok", []) for n in range(300)]
    model = fit_tagger(no_docs, create_local_df(spark, rows, schema), max_examples=1000)
    assert model.decode(["the pin 9876 ok", "in 9876 too"]) == [[("secret", 8, 12)], []]


def test_handles_edge_case_rows_long_texts_and_empty_tables(
    spark, model, odd_docs, no_docs
):
    assert to_multiset(mask_pii(odd_docs, model), "text", "id") == to_multiset(
        odd_docs, "text", "id"
    )
    assert (
        detect_pii(odd_docs, model).filter("size(spans) = 0").count()
        == odd_docs.count()
    )
    assert detect_pii(no_docs, model).collect() == []
    long_prefix = f"{generate_text(1, 200_000)} {'x' * 100_000} @ {'1.' * 5000}x"
    assert mask_texts(spark, model, [f"{long_prefix} a@b.example"])[0].endswith(
        "x [EMAIL]"
    )
