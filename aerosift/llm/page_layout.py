"""Heuristics for separating the main content of an HTML page from its boilerplate."""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

from aerosift.llm.markup import CONTAINER_TAGS, Element, TextRun, parse_html

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adv advert promo promoted promotion sponsor".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert announcement aside banner breadcrumb comment consent cookie copyright cta disclaimer discussion disqus "
    "feedback foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice notification "
    "overlay pager pagination popular popup rail recommended related replies reply respond responses search share "
    "sharing side sidebar signup social subscribe tags toolbar topbar trending widget".split()
)
# Keywords that are unambiguous even as substrings of a longer name, such as "leftsidebar" or "commentList".
_BOILERPLATE_STEM = re.compile(
    "advert|breadcrumb|comment(?!ar[yi])|cookie|footer|menu|newsletter|notice|sidebar|sponsor"
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Headings that introduce boilerplate sections, in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|leave a (?:comment|reply)|related (?:articles|posts|stories)|advertisement"
    r"|sponsored|kommentare|anzeige|commentaires|publicité|comentarios|publicidad)(?: \(\d+\))?:?",
    re.IGNORECASE,
)
# Class names that describe an element's state or topic rather than its role in the layout.
_MODIFIER_PREFIX = re.compile(r"(?:has|is|no|with|tag|category)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"(?<![a-z0-9])([a-z]+)[0-9]?(?![a-z0-9])")
_NUMBER = re.compile(r"(?<![a-z0-9])[0-9]+|[0-9]{3,}")
_LIST_TAGS = frozenset("ul ol dl table".split())

# Decay factor for text in nested containers, so that the innermost container enclosing the text scores highest.
_NESTED_SHARE = 0.7
_ARTICLE_BONUS = 1.6
_HEADLINE_BONUS = 2.5
_SUSPECT_PENALTY = 0.05
_MAX_PATH_LENGTH = 2000


def _get_classes_and_id(element: Element) -> list[str]:
    """Return the element's ``.class`` and ``#id`` selectors, excluding modifier classes."""
    if not element.attributes:
        return []
    classes = sorted(
        name
        for name in element.attributes.get("class", "").split()
        if not _MODIFIER_PREFIX.match(name)
    )
    return [f".{name}" for name in classes] + [
        f"#{name}" for name in element.attributes.get("id", "").split()
    ]


def _tokenize_names(names: str) -> list[str]:
    return _NAME_WORD.findall(names) + _BOILERPLATE_STEM.findall(names) if names else []


def _is_boilerplate(element: Element) -> bool:
    """Return whether the element is hidden or has a boilerplate tag or ARIA role."""
    attributes = element.attributes
    return (
        element.tag in _BOILERPLATE_TAGS
        or bool(attributes)
        and (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or attributes.get("role") in _BOILERPLATE_ROLES
            or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
        )
    )


class PageLayout:
    """A page's containers, each with a content score and a normalised path such as ``body>div.post-0>article``."""

    def __init__(self, html: str) -> None:
        self._elements, self._runs = parse_html(html)
        self.paths: dict[Element, str] = {}
        self._furniture: set[Element] = set()
        self._suspects: set[Element] = set()
        self._headers: set[Element] = set()
        # Maps each element to its nearest ancestor container, excluding headers.
        self._around: dict[Element | None, Element | None] = {None: None}
        self._classify()
        self._headlines = {
            element for element in self._elements if element.tag == "h1"
        } - self._furniture
        self._reconsider_suspects()
        self.scores = self._score(self._measure_prose())

    def _classify(self) -> None:
        """Build container paths and flag boilerplate and headers.

        Forms and class/id keyword matches are only suspected boilerplate: they are excluded from an enclosing article
        but may themselves wrap one.
        """
        element_paths: dict[Element | None, str] = {None: ""}
        for element in self._elements:
            if element.parent in self._furniture or _is_boilerplate(element):
                self._furniture.add(element)
                continue
            names = "".join(_get_classes_and_id(element))
            words = _tokenize_names(names)
            keywords = _BOILERPLATE_WORDS if element.block is element else _ADVERT_WORDS
            if element.tag == "form" or not keywords.isdisjoint(words):
                self._suspects.add(element)
            elif (
                element.tag == "header"
                or element.tag in CONTAINER_TAGS
                and "header" in words
            ):
                self._headers.add(element)
            parent = element.parent
            path = element_paths[element.parent]
            is_container = parent in self.paths and parent not in self._headers
            self._around[element] = parent if is_container else self._around[parent]
            if element.tag in CONTAINER_TAGS and len(path) < _MAX_PATH_LENGTH:
                path = self.paths[element] = (
                    f"{path}>{element.tag}{_NUMBER.sub('0', names)}".lstrip(">")
                )
            element_paths[element] = path

    def _reconsider_suspects(self) -> None:
        """Unflag suspects that wrap the article, and flag other containers that start with a boilerplate heading.

        An ancestor of the headline wraps the article if its tag, class or id has a content keyword, or if it contains
        more than half of the page's prose.
        """
        body = self._elements[0]
        headline_ancestors: set[Element | None] = {None, body}
        wrappers = [
            element
            for headline in self._headlines
            for element in _iter_unvisited_ancestors(headline, headline_ancestors)
        ]
        if suspect_wrappers := self._suspects.intersection(wrappers):
            prose_chars = self._all_prose()
            for element in suspect_wrappers:
                has_content_keyword = not _CONTENT_WORDS.isdisjoint(
                    [
                        element.tag,
                        *_tokenize_names("".join(_get_classes_and_id(element))),
                    ]
                )
                if has_content_keyword or 2 * prose_chars[element] > prose_chars[body]:
                    self._suspects.discard(element)

        visited = set(headline_ancestors)
        for text, element, _ in self._runs:
            if element not in visited and (text := text.strip()):
                containers = [
                    node
                    for node in _iter_unvisited_ancestors(element, visited)
                    if node in self.paths or node in self._suspects
                ]
                if containers and _BOILERPLATE_HEADING.fullmatch(text):
                    self._suspects.add(containers[0])

    def _all_prose(self) -> Counter[Element]:
        """Count characters per subtree, excluding links, headlines and definite boilerplate but including suspects."""
        prose_chars = Counter()
        for text, element, _ in self._runs:
            if (
                not element.in_link
                and element not in self._furniture
                and element.block not in self._headlines
            ):
                prose_chars[element] += len(text.strip())
        for element in self._elements[:0:-1]:
            prose_chars[element.parent] += prose_chars[element]
        return prose_chars

    def _measure_prose(self) -> Counter[Element]:
        """Count weighted non-link characters per element, and flag lists and containers with high link density."""
        plain_chars, link_chars = Counter(), Counter()
        for text, element, _ in self._runs:
            (link_chars if element.in_link else plain_chars)[element] += len(
                text.strip()
            )
        prose_chars = plain_chars.copy()
        for element in self._elements[:0:-1]:
            if (
                element.tag in CONTAINER_TAGS or element.tag in _LIST_TAGS
            ) and link_chars[element] > 2 * plain_chars[element]:
                if element not in self._headers and not _is_article(element):
                    self._suspects.add(element)
            if element not in self._furniture and not self._is_aside(element):
                prose_chars[element.parent] += prose_chars[element] * (
                    _NESTED_SHARE if element in self.paths else 1
                )
                plain_chars[element.parent] += plain_chars[element]
                link_chars[element.parent] += link_chars[element]
        return prose_chars

    def _score(self, prose_chars: Counter[Element]) -> dict[Element, float]:
        """Score containers by prose length, with a bonus for a headline and a penalty inside suspects and headers.

        A container marked up as an article outranks its own sections.
        """
        weights: dict[Element | None, float] = {None: 1.0}
        for element in self._elements:
            weights[element] = weights[element.parent] * (
                _SUSPECT_PENALTY if self._is_aside(element) else 1
            )
        with_headline = {self._around[headline] for headline in self._headlines} - {
            self._elements[0]
        }
        scores, best_nested = {}, Counter()
        for container in reversed(self.paths):
            score = (
                prose_chars[container]
                * weights[container]
                * (_HEADLINE_BONUS if container in with_headline else 1)
            )
            best = max(score, best_nested[container])
            scores[container] = (
                best * _ARTICLE_BONUS if _is_article(container) else score
            )
            ancestor = self._around[container]
            best_nested[ancestor] = max(best_nested[ancestor], best)
        return scores

    def _is_aside(self, element: Element) -> bool:
        return element in self._suspects or element in self._headers

    def _is_page_header(self, element: Element) -> bool:
        return element in self._headers and element.parent.tag == "body"

    def best_container(self, path: str | None = None) -> Element:
        """Return the highest-scoring container, restricted to ``path`` if any match. Ties go to the first."""
        path_matches = [
            container for container in self.paths if self.paths[container] == path
        ]
        candidates = (
            container
            for container in self.paths
            if _is_article(container) or not self._is_aside(container)
        )
        return max(path_matches or candidates, key=self.scores.get)

    def text_of(self, container: Element) -> str:
        """Extract the article text from ``container``, one block per line.

        Siblings with the same tag and class are included, since a long article may span several. The headline is
        included even if it is inside a header or just before the container.
        """
        roots = {container}
        if container.tag == "section" or "class" in container.attributes:
            roots.update(
                other
                for other in self.paths
                if _get_sibling_group_key(other) == _get_sibling_group_key(container)
            )
        included, in_header = set(), set()
        for element in self._elements:
            if element in roots:
                included.add(element)
            elif (
                element in self._furniture
                or element in self._suspects
                or self._is_page_header(element)
            ):
                continue
            elif element.parent in in_header:
                (included if element in self._headlines else in_header).add(element)
            elif element.parent in included:
                (in_header if element in self._headers else included).add(element)

        runs = [run for run in self._runs if run.element in included]
        if runs and included.isdisjoint(self._headlines):
            runs = self._headline_before(container, runs[0].block_number) + runs
        blocks = (
            "".join(run.text for run in block)
            for _, block in groupby(runs, attrgetter("block_number"))
        )
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

    def _headline_before(self, container: Element, block_number: int) -> list[TextRun]:
        ancestor = self._around[container]
        nearby_headlines = {
            headline
            for headline in self._headlines
            if self._around[headline] is ancestor
            and (ancestor.parent or headline.parent is ancestor)
        }
        earlier = [
            run
            for run in self._runs
            if run.element.block in nearby_headlines and run.block_number < block_number
        ]
        return [
            run for run in earlier if run.element.block is earlier[-1].element.block
        ]


def _iter_unvisited_ancestors(
    element: Element | None, visited: set[Element | None]
) -> Iterator[Element]:
    """Yield the element and its ancestors, adding each to ``visited`` and stopping at the first already visited."""
    while element not in visited:
        visited.add(element)
        yield element
        element = element.parent


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articlebody"
    )


def _get_sibling_group_key(element: Element) -> tuple[Element | None, str, str | None]:
    return element.parent, element.tag, element.attributes.get("class")
