"""Personal data. Every address and number in this file is made up for the tests."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import assert_rows
from veilframe.llm import jobs, span_tagger
from veilframe.llm.personal_data import (
    KINDS,
    find_personal_data,
    label_by_patterns,
    detect_pii_spans,
    train_tagger,
)
from veilframe.llm.span_tagger import Span, SpanTagger


@pytest.fixture(scope="module")
def tagger(spark, small):
    return train_tagger(
        label_by_patterns(
            spark.read.parquet(f"{small}/documents.parquet").filter("doc_id % 2 = 0")
        )
    )


def reference_search(text):
    matches = (
        (name, match)
        for name, kind in KINDS.items()
        for match in re.finditer(kind.pattern, text)
    )
    return [
        Span(name, *match.span())
        for name, match in matches
        if KINDS[name].is_valid(match[0])
    ]


def extract_span_texts(spans_df, texts):
    rows = spans_df.orderBy("doc_id").collect()
    return [
        [(span.kind, texts[row.doc_id][span.start : span.end]) for span in row.spans]
        for row in rows
    ]


def test_job_matches_regex_reference_without_false_positives(
    spark, small, sample_texts
):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = reference_search(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span.kind == kind for span in spans) for kind in KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert_rows(jobs.personal_data(spark, small), expected)


def test_patterns_match_known_examples(corpus):
    cases = {
        "😀é a@b.c_d@e.f and x@y": [("email", "a@b.c"), ("email", "_d@e.f")],
        "1.2.3.4.5 256.1.1.1.1 0001.2.3.255": [
            ("ip", "1.2.3.4"),
            ("ip", "0001.2.3.255"),
        ],
        "4111 1111-1111 1111, 4111111111111112, 0000 4111111111111111": [
            ("card", "4111 1111-1111 1111")
        ],
        "+1 (555) 555-0100. or +1 555 0100": [("phone", "+1 (555) 555-0100")],
        "+4222222222222": [("card", "4222222222222"), ("phone", "+4222222222222")],
        f"{'a' * 300_000} {'7' * 300_000}.1.1.1 {'9' * 300_000} k@l.m": [
            ("email", "k@l.m")
        ],
    }
    spans_df = corpus(list(cases)).select(
        "doc_id", detect_pii_spans("text").alias("spans")
    )
    assert extract_span_texts(spans_df, list(cases)) == list(cases.values())


def test_gradients_match_finite_differences():
    model = SpanTagger(["a", "b"])
    rng = np.random.default_rng(0)
    model.weights = {
        name: values + rng.normal(0, 0.3, values.shape)
        for name, values in model.weights.items()
    }
    batch = model.as_arrays(
        [("x 12@y z", [Span("a", 2, 6)]), ("9.9 é", [Span("b", -1, 3)])]
    )
    for name, gradient in model.gradients(*batch)[1].items():
        original = model.weights[name]
        direction = rng.normal(size=gradient.shape)
        losses = []
        for step in (1e-6, -1e-6, 0):
            model.weights[name] = original + step * direction
            losses.append(model.gradients(*batch)[0])
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), rel=1e-5
        )


@pytest.mark.parametrize("seed", range(4))
def test_decoding_finds_most_likely_path(monkeypatch, seed):
    monkeypatch.setattr(span_tagger, "WINDOW", 5)
    monkeypatch.setattr(span_tagger, "OVERLAP", 0)
    model = SpanTagger(["1", "2"])
    rng = np.random.default_rng(seed)
    model.weights = {
        name: rng.normal(0, 1, values.shape) for name, values in model.weights.items()
    }
    model.weights["transition"] = (np.eye(3) - 1) * rng.random((3, 3))
    symbols, _ = model.as_arrays([("a1@.z", [])])
    paths = itertools.product(range(3), repeat=5)
    losses = {
        "".join(map(str, path)): model.gradients(symbols, np.array(path)[:, None])[0]
        for path in paths
    }
    assert sum(np.exp(-loss) for loss in losses.values()) == pytest.approx(1)
    expected = [
        Span(match[0][0], *match.span())
        for match in re.finditer("1+|2+", min(losses, key=losses.get))
    ]
    assert model.tag(pa.array(["a1@.z"])).get(0, []) == expected


def test_resolve_overlaps_maximizes_total_score():
    scored_spans = [
        (Span("a", 0, 10), 5.0),
        (Span("a", 0, 4), 3.0),
        (Span("b", 4, 10), 3.0),
        (Span("b", 4, 10), 2.0),
    ]
    assert span_tagger.resolve_overlaps(scored_spans) == [
        Span("a", 0, 4),
        Span("b", 4, 10),
    ]


def test_tagger_recall_on_held_out_spans(tagger, sample_texts):
    texts = [text for doc_id, text in sample_texts.items() if doc_id % 2]
    expected = {
        (row, span) for row, text in enumerate(texts) for span in reference_search(text)
    }
    actual = {
        (row, span)
        for row, spans in tagger.tag(pa.array(texts)).items()
        for span in spans
    }
    assert len(actual & expected) >= 0.9 * len(expected) > 10


def test_tagger_detects_alternate_formats_across_window_boundaries(
    corpus, tagger, sample_texts
):
    filler = next(
        text
        for text in sample_texts.values()
        if len(text) > 600 and not re.search("[0-9@]", text)
    )
    pii = {
        "email": "anna.12 [at] mail3.example [dot] com",
        "ip": "10[.]20[.]33[.]4",
        "phone": "(415) 555-0132",
    }
    non_pii = ["2024-03-01", "1234567890", "4111.1111.1111.1112", "300[.]20[.]33[.]4"]
    cases = [(value, [(kind, value)]) for kind, value in pii.items()] + [
        (value, []) for value in non_pii
    ]
    examples = [
        (f"{filler[:pos]} {value} {filler}", spans)
        for pos in range(400, 530, 7)
        for value, spans in cases
    ]
    texts, expected = map(list, zip(*examples))
    assert (
        extract_span_texts(find_personal_data(corpus(texts), tagger), texts) == expected
    )


def test_edge_case_rows_and_empty_table(odd_docs, corpus):
    untrained_tagger = train_tagger(label_by_patterns(odd_docs), steps=5)
    assert_rows(
        find_personal_data(odd_docs, untrained_tagger),
        [(row[0], []) for row in EDGE_CASE_ROWS],
    )
    assert (
        find_personal_data(
            corpus([]), train_tagger(label_by_patterns(corpus([])))
        ).collect()
        == []
    )
