"""Tests for PII detection and redaction. All personal data and credentials are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linegauge.llm import queries, semi_crf
from linegauge.llm.pii import (
    PATTERN_KINDS,
    find_pii,
    fit_pii_model,
    find_pii_spans,
    redact_personal_data,
)
from linegauge.llm.pii_examples import generate_synthetic_examples
from tests.llm import brute_force
from tests.llm.corpora import read_document_column, make_documents_df
from tests.support import collect_sorted_rows, collect_sorted_values

TEXT_FRAGMENTS = [
    *"a@.-_+( )\n01é",
    "255",
    "256",
    "0001",
    "b.c",
    "1.2.3.4",
    "4111111111111111",
    "202 555 0143",
]


@pytest.fixture(scope="module")
def model():
    return fit_pii_model()


def test_query_returns_all_regex_spans_and_none_for_clean_texts(spark, any_corpus):
    texts = read_document_column(any_corpus)
    rows = collect_sorted_rows(queries.pii_spans(spark, any_corpus))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        pattern_spans = brute_force.find_pattern_spans(texts[doc_id])
        formatted_spans = ["{}:{}:{}".format(*span) for span in pattern_spans]
        assert counts == [
            sum(span[0] == kind for span in pattern_spans) for kind in PATTERN_KINDS
        ]
        assert digest == brute_force.sha256(",".join(formatted_spans))
        assert [
            span for span in spans.split(",") if span in formatted_spans
        ] == formatted_spans
        assert not spans or set(texts[doc_id]) & set("0123456789@")


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_brute_force(model, text):
    assert [
        span[:3] for span in find_pii_spans(text, model) if span.by_pattern
    ] == brute_force.find_pattern_spans(text)


def test_exact_span_precision_and_recall_on_held_out_examples(model):
    num_correct = num_predicted = num_expected = 0
    for text, spans in generate_synthetic_examples(500, seed=1):
        predicted = {
            span[:3]
            for span in find_pii_spans(text, model)
            if not span.by_pattern or span[:3] in spans
        }
        num_correct = num_correct + len(predicted & set(spans))
        num_predicted = num_predicted + len(predicted)
        num_expected = num_expected + len(spans)
    assert num_correct / num_predicted > 0.93 and num_correct / num_expected > 0.93


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Please ask Dr. Mara Quillon, who knows.", [("name", "Mara Quillon")]),
        (
            "She lives at 221 Larkspur Street in town.",
            [("address", "221 Larkspur Street")],
        ),
        (
            "Write to mara [at] example [dot] org today",
            [("email", "mara [at] example [dot] org")],
        ),
        (
            "Ring (202) 555-0143 or 202-555-0188.",
            [("phone", "(202) 555-0143"), ("phone", "202-555-0188")],
        ),
        ("It ran from 2021-03-14 until 1999-2004 and cost 12 500 000 in all.", []),
        ("Licensed under the Apache License, Version 2.0.", []),
    ],
)
def test_model_detects_entities_missed_by_regex(model, text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_pii_spans(text, model)
    ] == expected


def test_long_character_runs_are_scanned_in_linear_time(model):
    assert not any(
        span.by_pattern
        for span in find_pii_spans("a" * 300_000 + "@ " + "7" * 300_000, model)
    )


def test_decoding_and_expectations_match_exhaustive_enumeration():
    lattice = [
        [(length, [f"{end}/{length}"]) for length in (1, 2, 3) if length <= end]
        for end in range(1, 6)
    ]
    features, rng = {}, np.random.default_rng(5)
    example = semi_crf._build_example(lattice, [], features, 3)
    model = semi_crf.SemiCrf(
        features, rng.normal(size=(len(features) + 1, 3)), rng.normal(size=(3, 3))
    )

    def enumerate_paths(start: int, prev_label: int):
        if start == 5:
            yield 0.0, []
        for length, label in [(1, 0), *product((1, 2, 3), (1, 2))]:
            if (end := start + length) <= 5:
                segment_score = model.transitions[prev_label, label] + (
                    label and model.weights[features[f"{end}/{length}"], label]
                )
                yield from (
                    (segment_score + score, [(start, end, label), *rest])
                    for score, rest in enumerate_paths(end, label)
                )

    scores, segmentations = zip(*enumerate_paths(0, 0))
    assert model.decode(lattice) == [
        segment for segment in segmentations[np.argmax(scores)] if segment[2]
    ]
    probabilities = np.exp(scores) / np.exp(scores).sum()
    marginals, _ = semi_crf._compute_expectations(
        example, model.weights, model.transitions
    )
    for row, (end, length) in enumerate(zip(example.ends, example.lengths)):
        assert marginals[row, 2] == pytest.approx(
            probabilities
            @ [(end - length, end, 2) in segments for segments in segmentations]
        )


def test_model_learns_new_format_from_labelled_rows(spark):
    rows = [
        (f"staff badge {n}/{n + 7}/{n} seen", [("national_id", 12, 23)])
        for n in range(100, 160)
    ] + [(None, None)]
    training_data = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    spans = find_pii_spans(
        "the badge 731/204/988 was lost", fit_pii_model(training_data, 150)
    )
    assert spans == [("national_id", 10, 21, False)]


def test_redaction_replaces_spans_with_tags_and_updates_length(spark, model):
    texts = {
        1: "\N{GRINNING FACE} a@192.0.2.7, then 192.0.2.7!",
        2: "clean",
        3: None,
        4: "",
    }
    redacted = redact_personal_data(
        make_documents_df(spark, texts).selectExpr("*", "-1L AS size"), model, "size"
    )
    unchanged_rows = [(doc_id, texts[doc_id], -1) for doc_id in (2, 3, 4)]
    assert collect_sorted_rows(redacted) == [
        (1, "\N{GRINNING FACE} <EMAIL>, then <IP>!", 21),
        *unchanged_rows,
    ]


def test_preserves_rows_with_null_ids_duplicate_ids_and_conflicting_columns(
    untidy_documents, model
):
    result = find_pii(untidy_documents, model)
    assert result.columns == untidy_documents.columns
    assert collect_sorted_values(result, "spans") == [[]] * untidy_documents.count()
