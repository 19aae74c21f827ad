"""Parse HTML into lines of text, one per block, using the standard library's event-based parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in a page.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE = HEADINGS | {"p", "blockquote", "pre", "li", "dt", "dd", "figcaption", "caption"}
CONTAINERS = {"body", "main", "article", "section", "div", "td", "center", "form"}
_BOILERPLATE_TAGS = {"nav", "menu", "header", "footer", "aside", "dialog"}
_BLOCK_TAGS = {
    *(PROSE | CONTAINERS | _BOILERPLATE_TAGS),
    *"address details dl fieldset figure hgroup hr legend ol summary table th tr ul".split(),
}
_IGNORED_TAGS = set(
    """audio button canvas datalist iframe label noscript object script select style svg template
    textarea title video""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Words in a class, id or ARIA role that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split()
)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_STATE_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")
_MARKUP_START = re.compile(r"<[a-zA-Z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    # The nearest block-level ancestor.
    outer: Element | None = None
    classes: str = ""
    # Whether its tag, class, id or role marks it as boilerplate (menu, advert, comment, etc.).
    is_furniture: bool = False
    unread: bool = False
    in_link: bool = False
    # Which of the h1 and main tags occur in its subtree, including itself.
    holds: frozenset[str] = frozenset()
    # Indices of the lines it contains.
    lines: range = range(0)

    @property
    def block(self) -> Element:
        return self if self.tag in _BLOCK_TAGS else self.outer


@dataclass
class Line:
    text: str
    n_tags: int
    n_link_chars: int
    block: Element


class LineParser(HTMLParser):
    """Collects ``lines`` and ``elements`` in document order. Tolerates malformed markup."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("body", None)]
        self._current = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_tags = self._n_link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
                self._close(self._current.block.tag)
        self._n_tags += 1
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._open(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self._current.tag == tag:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.unread:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._current.in_link:
                self._n_link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, like browsers. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard a truncated tag at the end of the page, which the base class would emit as text.
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._close("body")

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        element = Element(tag, parent, parent.block, attributes.get("class") or "")
        element.is_furniture = (
            tag in _BOILERPLATE_TAGS
            or tag == "form"
            or _has_boilerplate_label(attributes)
        )
        element.unread = parent.unread or tag in _IGNORED_TAGS or _is_hidden(attributes)
        element.in_link = (
            parent.in_link and tag != "p" or tag == "a" and "href" in attributes
        )
        if tag in ("h1", "main"):
            ancestor = element
            while ancestor and tag not in ancestor.holds:
                ancestor.holds |= {tag}
                ancestor = ancestor.parent
        element.lines = range(len(self.lines), len(self.lines))
        self.elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        while True:
            element = self._current
            if element.tag in _BLOCK_TAGS:
                self._end_line()
            element.lines = range(element.lines.start, len(self.lines))
            self._open_tags[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        """Flush buffered text as a line. Tag counts of empty blocks carry over to the next line."""
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._n_tags, self._n_link_chars, self._current.block)
            )
            self._n_tags = 0
        self._parts, self._n_link_chars, self._after_break = [], 0, False


def _has_boilerplate_label(attributes: dict[str, str | None]) -> bool:
    if not attributes:
        return False
    labels = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    words = _LABEL_WORD.findall(_STATE_CLASS.sub("", labels))
    return not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or (attributes.get("style") and _HIDDEN_STYLE.search(attributes["style"]))
    )
