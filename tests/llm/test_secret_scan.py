"""Test secret patterns and entropy against reference implementations. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from fraudlens.llm import plans
from fraudlens.llm.secret_scan import SecretScanner, find_secrets, window_entropies
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

HIGH_ENTROPY_STRING = "q8Zr3KxV0mTb7LwP2nYc5HdJ9sGf"


def find_pattern_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_incremental_entropy_matches_per_window_computation():
    text = "".join(random.Random(0).choices("aaaabbc01XYZ", k=3000))
    window_counts = [
        Counter(text[start : start + 20]).values() for start in range(len(text) - 19)
    ]
    expected = [
        -sum(count / 20 * math.log2(count / 20) for count in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_detects_random_keys_in_each_alphabet(alphabet):
    rng = random.Random(0)
    results = [
        SecretScanner().scan(f"é {''.join(rng.choices(alphabet, k=32))}.")
        for _ in range(1000)
    ]
    assert sum(any(span[1:] == (2, 34) for span in spans) for spans in results) >= 990


def test_sliding_window_detects_key_in_low_entropy_padding():
    text = "A" * 300 + HIGH_ENTROPY_STRING + "A" * 300
    assert SecretScanner().scan(text) == [("entropy_base64", 0, len(text))]


@pytest.mark.parametrize(
    "harmless",
    [
        "3f2b8c1e-9d47-4a60-b5e3-7c1f0a9d2e84",
        "JumpingQuickBrownFoxFactory",
        "org/docs/v2/quick-brown-fox-jumps-2024",
        "90817263549081726354",
        f"sha256-{HIGH_ENTROPY_STRING}",
        f"{HIGH_ENTROPY_STRING}EXAMPLE",
    ],
)
def test_allowlist_suppresses_entropy_false_positives(harmless):
    assert SecretScanner(allowed=()).scan(harmless) and not SecretScanner().scan(
        harmless
    )


def test_allowlist_does_not_suppress_pattern_matches():
    assert SecretScanner().scan("password=changeme") == [("assign", 0, 17)]


def test_edge_case_rows_and_fuzzed_patterns(spark):
    fragments = [
        " ",
        *'ToKen api_key ſecret passwd = : " abc12 x AKIA Q7W8E9R1 0f0f0f0f0f0f 😀'.split(),
    ]
    fuzzed_texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 50_000)} {HIGH_ENTROPY_STRING}",
        *fuzzed_texts,
    ]
    rows = [
        *enumerate(texts),
        (None, HIGH_ENTROPY_STRING),
        (-1, HIGH_ENTROPY_STRING),
        (-1, HIGH_ENTROPY_STRING),
    ]
    actual = find_secrets(documents(spark, rows)).collect()
    texts = dict(rows)
    assert len(actual) == len(rows)
    for doc_id, spans in actual:
        assert spans == SecretScanner().scan(texts[doc_id] or "")
        assert [
            span for span in spans if "entropy" not in span.kind
        ] == find_pattern_spans(texts[doc_id] or "")
    assert {span.kind for row in actual for span in row.spans} >= {
        "assign",
        "access",
        "hex",
        "entropy_base64",
    }
    assert find_secrets(documents(spark, [])).collect() == []


def test_report_matches_reference(spark, corpus_dir, corpus_texts):
    actual = collect_by_id(plans.report_secrets(spark, corpus_dir))
    assert actual.keys() == corpus_texts.keys()
    for doc_id, (*counts, digest, reported_spans) in actual.items():
        spans = find_pattern_spans(corpus_texts[doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(reported_spans.split(",")) and bool(
            reported_spans
        ) == bool(formatted_spans)
