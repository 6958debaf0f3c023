"""Parse HTML into an element tree and blocks of visible text. Malformed markup is parsed in linear time."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# HTML tags, grouped by their role in text layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section td".split()
)
_BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS).union(
    "address blockquote caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary table tbody tfoot "
    "th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object option select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
# Maps a start tag to the open elements it implicitly closes, provided no other block lies between them.
_CLOSED_BY = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_CHARREF_PATTERN = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element.

    ``names`` holds its identifying attribute values, such as class and id. ``block`` is the element itself if it is
    block-level, and otherwise its nearest block-level ancestor.
    """

    tag: str
    parent: Element | None = field(default=None, repr=False)
    names: str = ""
    is_hidden: bool = False
    is_link: bool = False
    block: Element | None = field(default=None, repr=False)


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, stored as (text fragment, parent element) pairs."""

    element: Element
    pieces: list[tuple[str, Element]]


@dataclass
class Page:
    """A parsed page. Both lists are in document order, so the root element is first and parents precede children."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(source: str) -> Page:
    builder, position = _PageBuilder(), 0
    while markup := _MARKUP_PATTERN.search(source, position):
        builder.text(source[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if markup["closes"]:
            builder.close(tag)
        elif tag not in _RAW_TEXT_TAGS:
            builder.open(tag, markup["attributes"])
        elif not markup["attributes"].endswith("/"):
            position = (
                re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE)
                .search(source, position)
                .start()
            )
    builder.text(source[position:])
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        root = Element("body")
        root.block = root
        self.page = Page([root], [])
        self._current = root
        self._open_tags: Counter[str] = Counter()
        self._in_block = False

    def text(self, text: str) -> None:
        if self._current.is_hidden or not (text if self._in_block else text.strip()):
            return
        if not self._in_block:
            self.page.blocks.append(Block(self._current.block, []))
            self._in_block = True
        decoded = html.unescape(
            _NUMERIC_CHARREF_PATTERN.sub(r"\1", text) if "&#" in text else text
        )
        self.page.blocks[-1].pieces.append((decoded, self._current))

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._current.block.tag == "p":
            self.close("p")
        while (
            ancestor := self._current.block if tag in _BLOCK_TAGS else self._current
        ).tag in _CLOSED_BY.get(tag, ()):
            self.close(ancestor.tag)
        self._end_block_at(tag)
        if tag in _VOID_TAGS or tag in _NON_TEXT_TAGS and raw_attributes.endswith("/"):
            return

        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        names = _extract_names(attributes)
        parent = self._current
        is_hidden = parent.is_hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        element = Element(
            tag,
            parent,
            names,
            is_hidden,
            parent.is_link or tag == "a" and "href" in attributes,
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        self.page.elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. An inline end tag never closes a block."""
        self._end_block_at(tag)
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or self._current.tag not in _BLOCK_TAGS
        ):
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def _end_block_at(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._in_block = False


def _extract_names(attributes: dict[str, str]) -> str:
    """Join an element's identifying attribute values.

    ``aria-label`` is included only if it is a single word, because longer labels tend to be titles.
    """
    label = attributes.get("aria-label", "")
    names = [
        *map(attributes.get, ("class", "id", "role", "itemprop")),
        label if label.isalpha() else None,
    ]
    return " ".join(filter(None, names))


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
