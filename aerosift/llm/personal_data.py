"""PII detection for e-mail addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Detectors run on both the original and the deobfuscated text. Spans from the latter are mapped back to source offsets.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aerosift.llm.corpus import doc_id, map_texts, sanitize_text
from aerosift.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, DeobfuscatedText

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A match at code point offsets ``[start, end)``. ``disguised`` is true if found only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    # Scan backwards from each "@" to stay linear. A regex would retry from every position in a long word.
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(min_start, text.rfind("@", min_start, domain.start()))
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP_ADDRESS.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD_NUMBER.finditer(text):
        digits = [
            int(character) for character in reversed(match[0]) if character.isdigit()
        ]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if 14 <= len(digits) <= 19 and luhn_sum % 10 == 0:
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE_NUMBER.finditer(text)
        if 10 <= sum(map(str.isdigit, match[0])) <= 15
    )


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
KINDS = tuple(_DETECTORS)


def _run_detectors(text: str) -> set[tuple[str, int, int]]:
    return {
        (kind, *span)
        for kind, detector in _DETECTORS.items()
        for span in detector(text)
    }


def find_spans(text: str, deobfuscate: bool = True) -> list[Span]:
    """Return the PII spans in ``text``, sorted by start offset and then in ``KINDS`` order."""
    plain_spans, deobfuscated_spans = _run_detectors(text), set()
    if deobfuscate and (normalised := DeobfuscatedText(text)).text != text:
        deobfuscated_spans = {
            (kind, *normalised.source_span(start, end))
            for kind, start, end in _run_detectors(normalised.text)
        }
    spans = (
        Span(*span, disguised=span not in plain_spans)
        for span in plain_spans | deobfuscated_spans
    )
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _redact(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"<{span.kind}>"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (see :class:`Span`) per row, plus the masked ``text`` if ``redact`` is set.

    Matches of each kind are leftmost and non-overlapping. Those that fail validation are dropped: IP octets must be
    at most 255, card numbers need 14 to 19 digits and a valid Luhn checksum, and phone numbers need 10 to 15 digits.
    Spans found by deobfuscation are added to those found in the original text and never replace them.

    Null or empty text has no spans, and rows with null or duplicate ids are scanned normally. Text is never
    truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """

    def scan_batch(batch: pa.RecordBatch) -> dict[str, list]:
        texts = batch["text"].to_pylist()
        hints = (
            pc.match_substring_regex(batch["text"], pattern).to_pylist()
            for pattern in ("[0-9@]", OBFUSCATION_HINT_PATTERN)
        )
        spans = [
            find_spans(text, deobfuscate) if maybe_pii or deobfuscate else []
            for text, maybe_pii, deobfuscate in zip(texts, *hints)
        ]
        return {
            "spans": spans,
            "text": list(map(_redact, texts, spans)) if redact else None,
        }

    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
    return map_texts(
        docs.select(doc_id(), sanitize_text()),
        scan_batch,
        schema + ", text string" * redact,
    )
