"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerosift.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, DeobfuscatedText
from aerosift.llm.personal_data import find_personal_data, find_spans
from tests.llm.support import make_corpus
from tests.support import collect_rows


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall("[0-9]", number)[::-1]]
    checksum = sum(digits[::2]) + sum(
        [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a_@@.. -+(😀é",
    "b.c",
    "1.2",
    "255",
    "256",
    "007",
    "+1",
    "4111111111111111",
    "00000",
    "12345",
]
OBFUSCATED_FRAGMENTS = [
    *TEXT_FRAGMENTS,
    " at ",
    " AT ",
    " dot ",
    "[at]",
    "(.)",
    "one",
    "two ",
    "fünf ",
    "plus ",
    " @ ",
]
OBFUSCATED_FRAGMENTS += [
    "\N{ZERO WIDTH SPACE}",
    "\N{CYRILLIC SMALL LETTER O}",
    "\N{FULLWIDTH DIGIT ONE}",
]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    expected = {
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    }
    assert {span[:3] for span in find_spans(text) if not span.disguised} == expected


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(OBFUSCATED_FRAGMENTS), max_size=8).map("".join))
def test_prefilter_detects_all_obfuscation_and_offsets_map_back_to_source(text):
    deobfuscated = DeobfuscatedText(text)
    assert (
        deobfuscated.text == text
        or pc.match_substring_regex(text, OBFUSCATION_HINT_PATTERN).as_py()
    )
    for match in re.finditer("😀", deobfuscated.text):
        assert text[slice(*deobfuscated.source_span(*match.span()))] == "😀"


@pytest.mark.parametrize(
    ("kind", "written"),
    [
        ("email", "jo.doe [at] mail (dot) example {DOT} org"),
        ("email", "jo dot doe at example dot org"),
        ("email", "jo AT example.org"),
        ("email", "jо\u200be＠exаmple．org"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("card", "４１１１ 1111 one one one one 1111"),
        ("phone", "plus one (five five five) 555-zero one zero zero"),
        ("phone", "+vier neun drei null 1234 fünf sechs sieben"),
    ],
)
def test_obfuscated_spans_have_exact_source_offsets(kind, written):
    text = f"😀 so\u00adon one two, write {written}; or\u200b not"
    assert [(s.kind, text[s.start : s.end], s.disguised) for s in find_spans(text)] == [
        (kind, written, True)
    ]


@pytest.mark.parametrize(
    "text", ["look at example.org", "one or two at noon", "un 4111 1111", "и всё. Пока"]
)
def test_no_false_positives_on_ordinary_prose(text):
    assert find_spans(text) == []


def test_long_repetitive_input_is_scanned_in_linear_time():
    assert (
        find_spans(
            "a" * 10**6 + " " + "1" * 10**6 + ".1.1.1 " + "a@" * 10**5 + " at " * 10**5
        )
        == []
    )


def test_redaction_handles_edge_case_rows(spark):
    rows = [
        (None, "at a@b.example"),
        (1, "a (at) b.example or 10.0.0.1"),
        (1, "a (at) b.example or 10.0.0.1"),
    ]
    redacted_df = find_personal_data(
        make_corpus(spark, [*rows, (2, None), (3, ""), (4, "x " * 10**6 + "10.0.0.1")]),
        redact=True,
    )
    duplicates = [(1, "<email> or <ip>")] * 2
    long_row = (4, "x " * 10**6 + "<ip>")
    assert collect_rows(redacted_df, "doc_id", "text") == [
        (None, "at <email>"),
        *duplicates,
        (2, ""),
        (3, ""),
        long_row,
    ]
