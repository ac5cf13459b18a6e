"""A lenient HTML parser that reduces a page to its block elements and their text runs."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

CONTAINER_TAGS = frozenset("body main article section div td form center".split())
_BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 "
    "header hgroup legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that do not create an element: void elements, implied document structure, and inline formatting.
_IGNORED_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body b em font i strong u".split()
)
# Elements whose content is not readable page text and is skipped without parsing.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noscript script select style svg template textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``block`` is the nearest enclosing block element, which may be the element itself."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    block: "Element | None" = None
    in_link: bool = False


class TextRun(NamedTuple):
    """Decoded text with its parent element and the index of the text block it belongs to."""

    text: str
    element: Element
    block_number: int


def _tokenize_html(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield the preceding text, tag name, end-tag flag and raw attribute string for each tag."""
    position = 0
    while match := _TAG.search(html, position):
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield html[position : match.start()], (
            "" if tag in _RAW_TEXT_END_PATTERNS else tag
        ), bool(closing_slash), attributes
        position = match.end()
        if (
            tag in _RAW_TEXT_END_PATTERNS
            and not closing_slash
            and not attributes.endswith("/")
        ):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
    yield html[position:], "", False, ""


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return (
        {
            name: "".join(values)
            for name, *values in _ATTRIBUTE.findall(raw_attrs.lower())
        }
        if raw_attrs
        else {}
    )


class _OpenElementStack:
    """The stack of open elements, rooted at the body."""

    def __init__(self, body: Element) -> None:
        self.top = body
        self._by_tag: dict[str, list[Element]] = {}

    def open(self, tag: str, attributes: dict[str, str]) -> Element:
        is_block = tag in _BLOCK_TAGS
        while is_block and (
            self.top.block.tag == "p"
            or self.top.block.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_through(self.top.block)
        if tag == "a":
            self.close("a")
        element = Element(
            tag,
            attributes,
            self.top,
            self.top.block,
            self.top.in_link or "href" in attributes,
        )
        if is_block:
            element.block = element
        self._by_tag.setdefault(tag, []).append(element)
        self.top = element
        return element

    def close(self, tag: str) -> None:
        """Close the innermost matching element, if there is one. Any heading end tag closes an open heading."""
        if tag in _HEADING_TAGS and self.top.block.tag in _HEADING_TAGS:
            tag = self.top.block.tag
        if candidates := self._by_tag.get(tag):
            self._close_through(candidates[-1])

    def _close_through(self, element: Element) -> None:
        while self.top is not element.parent:
            self._by_tag[self.top.tag].pop()
            self.top = self.top.parent


def parse_html(html: str) -> tuple[list[Element], list[TextRun]]:
    """Parse HTML into elements (starting with the body) and text runs, both in document order.

    Block elements, ``<br>`` and ``<hr>`` end a text block. Text in unclosed or misnested tags is preserved.
    """
    body = Element("body", {}, None)
    body.block = body
    elements = [body]
    runs = []
    stack = _OpenElementStack(body)
    block_number = 0
    for text, tag, is_end_tag, attributes in _tokenize_html(html):
        if text:
            decoded = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            runs.append(TextRun(decoded, stack.top, block_number))
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            block_number += 1
        if not tag or tag in _IGNORED_TAGS:
            continue
        if is_end_tag:
            stack.close(tag)
        elif tag in _BLOCK_TAGS or not attributes.endswith(("'/", '"/', " /")):
            elements.append(stack.open(tag, _parse_attributes(attributes)))
    return elements, runs
