"""Tests for PII detection. All names, addresses, numbers and credentials are synthetic."""

import random
import re

import numpy as np
import pytest

from shelfledger.llm.privacy.detection import detect_pii
from shelfledger.llm.privacy.label_model import estimate_accuracies, fit_classifier
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_corpus


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    candidates = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in candidates
        if REFERENCE_RULES[kind][1](match[0])
    ]


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        *"a1_.-+@ \né😀",
        *(
            "a@b.co",
            "10.0.0.255",
            "1.2.3.256",
            "0000001.2.3.4",
            "4111 1111 1111 1111",
            "4111111111111112",
        ),
        *("+1 (555) 010-9999", "+12 34"),
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=30)) for _ in range(400)),
    ]
    rows = collect_sorted_by_id(detect_pii(make_corpus(spark, texts)))
    assert [[span[:3] for span in row.spans if span.is_base] for row in rows] == [
        find_reference_spans(t or "") for t in texts
    ]


def test_classifier_adds_pii_spans_and_ignores_hard_negatives(spark):
    expected = {
        "Dear Mary Okonkwo, thanks": [("name", "Mary Okonkwo")],
        "ask Dr. Zorbu Quillan about it": [("name", "Zorbu Quillan")],
        'token = "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c"': [
            ("secret", "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c")
        ],
        "ssn 123-45-6789, born 1980-02-03": [
            ("number", "123-45-6789"),
            ("birthdate", "1980-02-03"),
        ],
        "lives at 12 Example Street now": [("address", "12 Example Street")],
        "call +1 (555) 010-9999": [("phone", "+1 (555) 010-9999")],
        "commit 9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c of 2020-02-03": [],
        "the General Public License. Blue Whales swim. Ha Ha Ha": [],
    }
    rows = collect_sorted_by_id(detect_pii(make_corpus(spark, list(expected))))
    for (text, spans), row in zip(expected.items(), rows, strict=True):
        assert [(span.kind, text[span.start : span.end]) for span in row.spans] == spans


def test_handles_long_character_runs_and_duplicate_rows(spark):
    texts = [
        "7" * 300_000 + " " + "a" * 300_000 + " a@b.co",
        "a@b.co " * 20_000,
        "a@b.co",
        "a@b.co",
        "a@b.co",
    ]
    rows = collect_sorted_by_id(
        detect_pii(make_corpus(spark, texts, [0, 1, 2, 2, None]))
    )
    actual = [(len(row.spans), row.spans[-1].end) for row in rows]
    assert actual == [(1, len(texts[0])), (20_000, len(texts[1]) - 1), (1, 6), (1, 6)]


def test_empty_input_produces_no_spans(spark):
    assert detect_pii(make_corpus(spark, [])).collect() == []


def test_accuracies_and_feature_weights_are_learned_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    is_pii = rng.random((20_000, 1)) < 0.25
    votes = np.where(is_pii == (rng.random((20_000, 4)) < accuracies), 1, -1) * (
        rng.random((20_000, 4)) < 0.7
    )
    features = np.hstack([is_pii, rng.random((20_000, 1)) < 0.5])
    signals, counts = np.unique(
        np.hstack([votes, features]), axis=0, return_counts=True
    )
    estimated_accuracies = estimate_accuracies(signals[:, :4], counts)
    *_, informative_weight, noise_weight = fit_classifier(
        signals[:, :4], signals[:, 4:], counts, estimated_accuracies
    )
    assert estimated_accuracies == pytest.approx(accuracies, abs=0.02)
    assert informative_weight > 5 * abs(noise_weight)
