"""Tests for secret scanning. All keys, passwords and hosts are synthetic."""

import re
from random import Random

from aerosift.llm.secret_scan import find_secrets
from tests.llm.support import make_corpus

ACCESS_ID = "AKIA" + "MADEUP00" * 2
BLOB = "madeUp/Key+0" * 3
STRONG_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_spans_by_doc_id(spark, texts, **options):
    return {
        row.doc_id: row.spans
        for row in find_secrets(make_corpus(spark, texts), **options).collect()
    }


def test_strong_spans_match_brute_force(spark, many_partitions):
    rng = Random(0)
    fragments = ["Token", "api_key", "PASSWD", "=", "=", ": ", '"', " ", "😀", "\n"]
    fragments += ["AKIA", "X" * 8, "0a" * 6, "abcde", "f"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)] + [
        "token=token: abcdefg",
        "toKen=abcdefg",
    ]
    spans_by_doc = find_spans_by_doc_id(spark, texts)
    for doc_id, text in enumerate(texts):
        expected = sorted(
            (match.start(), pattern_index, kind, match.end())
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                STRONG_PATTERNS
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        strong_spans = [span[:3] for span in spans_by_doc[doc_id] if not span.weak]
        assert strong_spans == [(kind, start, end) for start, _, kind, end in expected]


def test_weak_spans_are_reported_only_near_a_corroborating_match(spark):
    cases = {
        f"😀 {ACCESS_ID} and {BLOB}": [("blob", BLOB)],
        f"only {BLOB}": [],
        f"{ACCESS_ID}\n \n{BLOB}": [],
        f"{ACCESS_ID}\n[other]\n{BLOB}": [],
        f"{ACCESS_ID}{' ' * 50}{BLOB}": [("blob", BLOB)],
        f"{ACCESS_ID}{' ' * 51}{BLOB}": [],
        f"{BLOB}{' ' * 50}{ACCESS_ID}": [("blob", BLOB)],
        "user=jo host=db.example": [],
        f"pwd=abc {BLOB}": [],
        "user=jo\npwd=abc\nhost=db": [
            ("user", "user=jo"),
            ("weak_assign", "pwd=abc"),
            ("host", "host=db"),
        ],
        "password=longenough at https://api.example/v1": [
            ("url", "https://api.example")
        ],
        "see https://api.example/v1/A_Long/Path_In_Mixed_Case/2024": [],
        "mysql://jo:abc@db.example:3306/x": [
            ("url", "mysql://jo:abc@db.example:3306"),
            ("url_login", "jo:abc"),
        ],
    }
    spans_by_doc = find_spans_by_doc_id(spark, list(cases), reach=50)
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            (span.kind, text[span.start : span.end])
            for span in spans_by_doc[doc_id]
            if span.weak
        ] == expected, text


def test_handles_edge_case_rows_and_large_match_counts(spark):
    rows = [
        (None, "token=abcdef"),
        (1, ACCESS_ID),
        (1, ACCESS_ID),
        (1, "none"),
        (2, None),
        (3, ""),
    ]
    rows += [(4, "user=jo token=abcdef " * 5000), (5, "a" * 10**6)]
    span_counts_df = find_secrets(make_corpus(spark, rows)).selectExpr(
        "doc_id", "size(spans)"
    )
    expected = [(None, 1), (1, 0), (1, 1), (1, 1), (2, 0), (3, 0), (4, 10_000), (5, 1)]
    assert [
        tuple(row) for row in span_counts_df.orderBy(*span_counts_df.columns).collect()
    ] == expected
