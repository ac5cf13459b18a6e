"""Deobfuscate addresses and numbers while tracking character offsets into the source text.

A transducer scans text from left to right and yields ``(start, end, replacement)`` edits. Transducers run in
sequence, and a span in the final text is mapped back through their edits to its offsets in the source.
"""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator

Edit = tuple[int, int, str]

# Maps Cyrillic letters, Greek letters and punctuation to their ASCII lookalikes.
_HOMOGLYPHS = {
    "асеһіјорԛѕԝху": "acehijopqswxy",
    "АВСЕНІЈКМОРЅТХ": "ABCEHIJKMOPSTX",
    "αικνορυ": "aikvopu",
    "ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ": "ABEHIKMNOPTXYZ",
    "‐‑‒–−": "-----",
    "。·": "..",
}
# Names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = "|".join(_DIGITS)


def _build_ascii_translation_table() -> dict[int, str]:
    """Map homoglyphs, Unicode digits and fullwidth, circled and mathematical forms to single ASCII characters."""
    table = {
        ord(glyph): ascii_char
        for pair in _HOMOGLYPHS.items()
        for glyph, ascii_char in zip(*pair, strict=True)
    }
    for character in map(
        chr, [*range(0xA0, 0x3001), *range(0xFE00, 0xFFF0), *range(0x1D400, 0x1D800)]
    ):
        normalized = (
            str(int(character))
            if character.isdecimal()
            else unicodedata.normalize("NFKC", character)
        )
        if len(normalized) == 1 and normalized.isascii():
            table[ord(character)] = normalized
    return table


def _build_bracketed_pattern(pattern: str) -> str:
    return rf" ?[\[({{<] ?(?:{pattern}) ?[\])}}>] ?"


_ASCII_TRANSLATION_TABLE = _build_ascii_translation_table()
_INVISIBLE_CHARS = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]+")
_DOT = _build_bracketed_pattern(r"dot|\.") + "| dot |_dot_"
_OBFUSCATED_DOT = re.compile(rf"(?<=\w)(?:{_DOT})(?=\w)", re.IGNORECASE)
# Treat a bare "at" as ordinary prose unless it is uppercase or followed by an obfuscated domain.
_OBFUSCATED_AT = re.compile(
    rf"(?<=\w)(?:{_build_bracketed_pattern('at|@')}|_at_| @ |(?-i:(?<=[a-z0-9]) AT )| at (?=[a-z0-9.-]++(?:{_DOT})))(?=\w)",
    re.IGNORECASE,
)
_NUMBER_PART = rf"(?:(?:{_DIGIT_NAME_PATTERN})\b|[0-9]++)"
_SPELLED_NUMBER = re.compile(
    rf"\b(?:plus )?{_NUMBER_PART}(?:[ ().-]{{1,3}}{_NUMBER_PART})++", re.IGNORECASE
)
_SPELLED_DIGIT = re.compile(
    rf"plus |({_DIGIT_NAME_PATTERN})\b(?:[ -](?=[a-z]))?", re.IGNORECASE
)

# Prefilter that matches any text a transducer would change and is cheap enough to run on a whole batch.
OBFUSCATION_HINT_PATTERN = (
    r"[^\x00-\x7F\x{C0}-\x{17E}]|[\[({<_] ?(?i:at|dot|[.@])| @ | AT |(?i: dot |plus [0-9]"
    rf"|\b(?:{_DIGIT_NAME_PATTERN})[ ().0-9-]+(?:{_DIGIT_NAME_PATTERN}))"
)


def _make_regex_transducer(
    pattern: re.Pattern[str], replacement: str
) -> Callable[[str], Iterator[Edit]]:
    return lambda text: (
        (*match.span(), replacement) for match in pattern.finditer(text)
    )


def _find_spelled_digit_edits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits and "plus" in numbers. A lone digit name is treated as prose."""
    for number in _SPELLED_NUMBER.finditer(text):
        matches = list(_SPELLED_DIGIT.finditer(text, *number.span()))
        if len(matches) >= 2 or matches and not matches[0][1]:
            for match in matches:
                yield *match.span(), (
                    _DIGITS.get(match[1].lower(), match[0]) if match[1] else "+"
                )


_TRANSDUCERS = (
    _make_regex_transducer(_INVISIBLE_CHARS, ""),
    _make_regex_transducer(_OBFUSCATED_AT, "@"),
    _make_regex_transducer(_OBFUSCATED_DOT, "."),
    _find_spelled_digit_edits,
)


class _EditedText:
    """Text with edits applied, tracking each edit's span in both the source and the result."""

    def __init__(self, source: str, edits: Iterable[Edit]) -> None:
        self._before = [(0, 0)]
        self._starts = [0]
        self._ends = [0]
        parts = []
        for start, end, replacement in edits:
            unchanged = source[self._before[-1][1] : start]
            parts += [unchanged, replacement]
            self._before.append((start, end))
            self._starts.append(self._ends[-1] + len(unchanged))
            self._ends.append(self._starts[-1] + len(replacement))
        self.text = "".join([*parts, source[self._before[-1][1] :]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        first = bisect_right(self._starts, start) - 1
        last = bisect_left(self._starts, end) - 1
        inside_edit = start < self._ends[first]
        source_start = (
            self._before[first][0]
            if inside_edit
            else self._before[first][1] + start - self._ends[first]
        )
        return source_start, self._before[last][1] + max(0, end - self._ends[last])


class DeobfuscatedText:
    """Text normalized for homoglyphs, invisible characters, obfuscated at signs and dots, and spelled-out digits."""

    def __init__(self, source: str) -> None:
        # Homoglyph replacement is one-to-one, so offsets are unchanged.
        self.text = source.translate(_ASCII_TRANSLATION_TABLE)
        self._rewrites = []
        for transducer in _TRANSDUCERS:
            self._rewrites.append(_EditedText(self.text, transducer(self.text)))
            self.text = self._rewrites[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of ``text`` back to its offsets in the source."""
        for rewrite in reversed(self._rewrites):
            start, end = rewrite.source_span(start, end)
        return start, end
