"""Tests for PII patterns and skip-chain CRF inference. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.llm import queries
from cardsift.llm.pii import PiiModel
from cardsift.llm.pii_examples import generate_labelled_text
from cardsift.llm.pii_patterns import find_pattern_spans
from cardsift.llm.skip_chain import Graph, RandomField
from tests.llm.corpus import make_text_block, column, documents, read_table_rows

FILLER = " and the talk went on about other things for a while," * 30
FRAGMENTS = [
    *"@.+- (_é",
    "a",
    "b.c",
    "@d.e",
    "0",
    "1.2",
    "256",
    "0007",
    "42424242",
    "+1 ",
]


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match):
    return (
        sum(
            sum(extract_digits(str(digit * (1 + index % 2))))
            for index, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, small_tables):
    return PiiModel.fit(queries.read_table(spark, small_tables, "documents"))


def detect_pii(model, text):
    return [
        (span.kind, text[span.start : span.end])
        for span in model.spans(make_text_block([text]))[1].get(0, [])
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14))
@settings(max_examples=1500, deadline=None)
def test_linear_time_patterns_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_scans_long_character_runs_in_linear_time():
    assert find_pattern_spans("a" * 300_000 + "@ " + "1" * 300_000 + ".1.1.1") == []


def test_tree_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    edges = [(np.array([0, 1]), np.array([1, 2])), (np.array([1, 1]), np.array([3, 4]))]
    graph = Graph(np.arange(5)[None], np.array([-1, -1, -1, 2, -1]), edges)
    crf = RandomField(rng.normal(size=(3, 5)), rng.normal(size=(2, 3, 3)))

    def count_features(labels):
        onehot = np.eye(3)[:, labels]
        return onehot, np.array(
            [onehot[:, left] @ onehot[:, right].T for left, right in edges]
        )

    feature_counts = [
        count_features(labels)
        for labels in map(list, product(range(3), repeat=5))
        if labels[3] == 2
    ]
    potentials = [
        np.exp((nodes * crf.weights).sum() + (pairs * crf.couplings).sum())
        for nodes, pairs in feature_counts
    ]
    expected = [
        np.average(counts, axis=0, weights=potentials)
        for counts in zip(*feature_counts)
    ]
    assert crf.marginals(graph) == pytest.approx(expected[0])
    labels = np.array([0, 1, 1, 2, 0])
    for gradient, observed, mean in zip(
        crf.gradient(graph, labels), count_features(labels), expected
    ):
        assert gradient == pytest.approx(observed - mean)


def test_cycle_marginals_are_independent_of_position_in_large_graph():
    rng = np.random.default_rng(1)
    crf = RandomField(rng.normal(size=(3, 7)), rng.normal(size=(1, 3, 3)))

    def build_cycles(count):
        nodes = np.arange(7 * count)
        return Graph(
            nodes[None] % 7,
            np.full(len(nodes), -1),
            [(nodes, nodes // 7 * 7 + (nodes + 1) % 7)],
        )

    assert np.allclose(
        crf.marginals(build_cycles(3000)),
        np.tile(crf.marginals(build_cycles(1)), 3000),
        rtol=1e-12,
        atol=0,
    )


def test_skip_edges_propagate_labels_to_distant_mentions_within_document_only(model):
    suffix = f"{FILLER} until Quillon left. QUILLON was tired."
    text = f"é we met Dr. Orla Quillon there{suffix}"
    assert detect_pii(model, text) == [
        ("name", "Orla Quillon"),
        ("name", "Quillon"),
        ("name", "QUILLON"),
    ]
    assert list(model.spans(make_text_block([text, suffix]))[1]) == [0]

    linear_chain_crf = replace(
        model.field,
        couplings=model.field.couplings * np.array([1, 1, 0, 0])[:, None, None],
    )
    assert ("name", "QUILLON") not in detect_pii(
        replace(model, field=linear_chain_crf), text
    )


def test_detects_partial_numbers_from_their_full_form(model):
    text = f"pay with 4242424242424242 or ring +1 (212) 555-0142 now{FILLER} so ****4242 and (212) 555-0142, in 1999"
    assert detect_pii(model, text) == [
        ("card", "4242424242424242"),
        ("phone", "+1 (212) 555-0142"),
        ("card", "****4242"),
        ("phone", "(212) 555-0142"),
    ]


def test_detects_held_out_mentions_without_flagging_clean_documents(
    model, medium_tables
):
    texts = [doc["text"] for doc in read_table_rows(medium_tables, "documents")]
    rng = Random(7)
    matches, spans = model.spans(make_text_block(texts))
    assert spans.keys() == matches.keys()

    examples = [generate_labelled_text(text, rng) for text in texts if len(text) > 500]
    matches, spans = model.spans(make_text_block([text for text, _ in examples]))
    pattern_spans = {
        (index, span) for index, doc_spans in matches.items() for span in doc_spans
    }
    predicted = {
        (index, span) for index, doc_spans in spans.items() for span in doc_spans
    } - pattern_spans
    expected = {
        (index, span)
        for index, (_, doc_spans) in enumerate(examples)
        for span in doc_spans
    } - pattern_spans
    assert len(predicted & expected) >= 0.95 * len(predicted)
    assert len(predicted & expected) >= 0.85 * len(expected)


def test_query_reports_pattern_matches_for_every_row(spark, odd_corpus):
    def build_expected_row(doc):
        spans = reference_spans(doc["text"] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        return (
            doc["doc_id"],
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    rows = queries.personal_data(spark, odd_corpus).collect()
    assert Counter(map(tuple, rows)) == Counter(
        map(build_expected_row, read_table_rows(odd_corpus, "documents"))
    )


def test_masks_all_matches_when_fitted_on_empty_corpus(spark):
    texts = [
        None,
        "",
        "Nothing here.",
        "é a.b@c.example, (Mrs. Tovell)",
        "4242424242424242 10.0.0.1",
        "a@10.0.0.1",
    ]
    masked_df = PiiModel.fit(documents(spark, [])).mask(documents(spark, texts))
    assert column(masked_df, "text") == [
        None,
        "",
        "Nothing here.",
        "é [EMAIL], (Mrs. [NAME])",
        "[CARD] [IP]",
        "[EMAIL]",
    ]
