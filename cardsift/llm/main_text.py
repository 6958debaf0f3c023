"""Main content extraction from web pages by scoring the DOM tree.

Elements marked as menus, ads, comments or other boilerplate are removed. Each remaining paragraph is scored by
length and comma count, and its score propagates to its ancestors with decreasing weight. Ancestor scores are
discounted by link density. The top-scoring element is kept, along with any siblings that continue the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardsift.llm.blocks import annotate
from cardsift.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Page,
    parse_page,
)

# Keywords commonly used in tags, classes, IDs and roles to identify page sections.
_CONTENT_KEYWORDS = frozenset("article content entry main post prose story".split())
_COMMENT_KEYWORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_KEYWORDS = _COMMENT_KEYWORDS.union(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer form gdpr header "
    "login masthead menu menubar modal nav navbar navigation newsletter notice overlay pager pagination popup promo "
    "recommended related share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_QUALIFIER_PATTERN = re.compile(
    r"(?:^|[\s_-])(?:category|has|no|tag|with|without)[_-]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Prefixes and suffixes often attached to a keyword without a hyphen, as in "sitefooter" or "adbox".
_AFFIX_PATTERN = re.compile(
    r"^(?:bottom|left|main|page|reader|right|site|sub|top|user)"
    r"|(?:area|bar|block|box|container|links|list|section|slot|unit|wrap|wrapper)$"
)
_COMMENT_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+ )?(?:reader |user )?comments?|\d+ (?:replies|responses)|(?:add|leave|post) a (?:comment|reply))"
    r"(?: \(\d+\))?:?",
    re.IGNORECASE,
)

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Length thresholds in characters: for a paragraph to score in full, and for a sibling to count as article text.
_FULL_PARAGRAPH, _LOOSE_PARAGRAPH = 25, 80
_SIBLING_SHARE, _SIBLING_FLOOR = 0.2, 10
_LINK_DENSITY_THRESHOLD = 0.5


def with_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add a ``text`` column containing the article's blocks in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed; ``<br>`` ends a block. The text is
    empty if the page is null, empty or has no article. Malformed and arbitrarily nested markup is supported.
    """
    return annotate(
        pages,
        column,
        "text string",
        lambda block: [list(map(main_text, block.texts.to_pylist()))],
    )


def main_text(source: str) -> str:
    page = parse_page(source.removeprefix("\ufeff"))
    words = {element: _extract_name_words(element) for element in page.elements}
    paragraphs = _remove_boilerplate(page, words, list(_paragraphs(page, words)))
    paragraphs = _remove_nested_replies(page, _remove_comment_thread(page, paragraphs))
    return "\n".join(
        paragraph.text for paragraph in _ScoredTree(page, words, paragraphs).article()
    )


@dataclass(frozen=True, slots=True)
class _Paragraph:
    element: Element
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        length = len(self.text)
        comma_count = sum(map(self.text.count, ",，、،"))
        return (1 + comma_count + min(length // 100, 3)) * min(
            length / _FULL_PARAGRAPH, 1
        )


def _extract_name_words(element: Element) -> set[str]:
    if not element.names or element.tag in HEADING_TAGS:
        return {element.tag}
    name_words = set(
        map(
            str.lower,
            _NAME_WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub(" ", element.names)),
        )
    )
    return {
        element.tag,
        *name_words,
        *_BOILERPLATE_KEYWORDS.intersection(
            _AFFIX_PATTERN.sub("", word) for word in name_words
        ),
    }


def _paragraphs(page: Page, words: dict[Element, set[str]]) -> Iterator[_Paragraph]:
    """Yield the blocks that still contain text after removing inline boilerplate such as sponsored links."""
    excluded = set()
    for element in page.elements:
        if element is not element.block and (
            element.parent in excluded or words[element] & _BOILERPLATE_KEYWORDS
        ):
            excluded.add(element)
    for block in page.blocks:
        pieces = [
            (piece, parent) for piece, parent in block.pieces if parent not in excluded
        ]
        if text := " ".join("".join(piece for piece, _ in pieces).split()):
            link_chars = sum(
                len(" ".join(piece.split()))
                for piece, parent in pieces
                if parent.is_link
            )
            yield _Paragraph(block.element, text, link_chars)


def _sum_by_subtree(
    page: Page, values: Iterable[tuple[Element, float]]
) -> Counter[Element]:
    sums: Counter[Element] = Counter()
    for element, value in values:
        sums[element] += value
    for element in reversed(page.elements[1:]):
        if element in sums:
            sums[element.parent] += sums[element]
    return sums


def _collect_subtrees(page: Page, roots: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their descendants."""
    nodes = set(roots)
    for element in page.elements:
        if element.parent in nodes:
            nodes.add(element)
    return nodes


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_nearest_ancestors(
    page: Page, predicate: Callable[[Element], bool]
) -> dict[Element, Element | None]:
    """Map each element to its nearest ancestor (including itself) that satisfies ``predicate``, or to None."""
    nearest = {}
    for element in page.elements:
        nearest[element] = (
            element if predicate(element) else nearest.get(element.parent)
        )
    return nearest


def _find_content_wrappers(
    page: Page,
    words: dict[Element, set[str]],
    paragraphs: list[_Paragraph],
    boilerplate: set[Element],
) -> set[Element]:
    """Return the content element containing the headline, and its ancestors, if it is misclassified as boilerplate.

    Names such as "comments-open" or "sidebar-right" can cause this. The content must have more non-link body text
    than would remain on the page without it, which rules out teasers and site titles.
    """

    def is_content(element: Element) -> bool:
        return (
            bool(words[element] & _CONTENT_KEYWORDS)
            and element.tag not in _BOILERPLATE_KEYWORDS
            and "header" not in words[element]
        )

    nearest_boilerplate = _find_nearest_ancestors(page, boilerplate.__contains__)
    headlines = [
        para.element
        for para in paragraphs
        if para.element.tag == "h1" and nearest_boilerplate[para.element]
    ]
    if not headlines:
        return set()
    non_link_chars: Counter[Element | None] = Counter()
    for paragraph in paragraphs:
        if paragraph.element.tag not in HEADING_TAGS:
            non_link_chars[nearest_boilerplate[paragraph.element]] += (
                len(paragraph.text) - paragraph.link_chars
            )
    candidates = filter(
        None, map(_find_nearest_ancestors(page, is_content).get, headlines)
    )
    best = max(
        candidates,
        key=lambda node: non_link_chars[nearest_boilerplate[node]],
        default=None,
    )
    return (
        set(_iter_ancestors(best))
        if best and non_link_chars[nearest_boilerplate[best]] > non_link_chars[None]
        else set()
    )


def _remove_boilerplate(
    page: Page, words: dict[Element, set[str]], paragraphs: list[_Paragraph]
) -> list[_Paragraph]:
    """Drop paragraphs in boilerplate elements, except for main content wrappers and the article's own headline."""
    boilerplate = {
        element for element in page.elements if words[element] & _BOILERPLATE_KEYWORDS
    }
    boilerplate -= _find_content_wrappers(page, words, paragraphs, boilerplate)
    non_link_chars = _sum_by_subtree(
        page, ((para.element, len(para.text) - para.link_chars) for para in paragraphs)
    )
    content_nodes = {
        node
        for node in page.elements
        if non_link_chars[node]
        and (node.tag == "h1" or words[node] & _CONTENT_KEYWORDS)
    }
    if content_nodes <= _collect_subtrees(page, boilerplate):
        content_counts = _sum_by_subtree(page, ((node, 1) for node in content_nodes))
        paragraph_counts = _sum_by_subtree(
            page, ((para.element, 1) for para in paragraphs)
        )
        boilerplate -= {
            element
            for element in boilerplate
            if 2 * non_link_chars[element] > non_link_chars[page.elements[0]]
            and paragraph_counts[element] > 1
            and not words[element] & _COMMENT_KEYWORDS
            if content_counts[element]
            or element.tag == "form"
            and non_link_chars[element] >= 20 * _FULL_PARAGRAPH
        }

    article_nodes = _collect_subtrees(
        page, (element for element in page.elements if element.tag == "article")
    )
    article_headers = {
        element
        for element in boilerplate
        if words[element] & _BOILERPLATE_KEYWORDS == {"header"}
        and (element in article_nodes or words[element] & _CONTENT_KEYWORDS - {"main"})
    }
    excluded = _collect_subtrees(page, boilerplate - article_headers)
    header_nodes = _collect_subtrees(page, article_headers)
    return [
        para
        for para in paragraphs
        if para.element not in excluded
        and (para.element not in header_nodes or para.element.tag in HEADING_TAGS)
    ]


def _remove_comment_thread(
    page: Page, paragraphs: list[_Paragraph]
) -> list[_Paragraph]:
    """Drop a heading such as "12 comments" and the rest of its parent, unless the article continues after it."""
    thread_starts, highest_later_heading = {}, "h7"
    for index, paragraph in reversed(list(enumerate(paragraphs))):
        tag = paragraph.element.tag
        if tag not in HEADING_TAGS:
            continue
        if (
            index
            and "h1" < tag < highest_later_heading
            and _COMMENT_HEADING_PATTERN.fullmatch(paragraph.text)
        ):
            thread_starts[paragraph.element.parent] = index
        else:
            highest_later_heading = min(highest_later_heading, tag)
    if not thread_starts:
        return paragraphs
    nearest_thread = _find_nearest_ancestors(page, thread_starts.__contains__)
    return [
        para
        for i, para in enumerate(paragraphs)
        if i < thread_starts.get(nearest_thread[para.element], len(paragraphs))
    ]


def _remove_nested_replies(
    page: Page, paragraphs: list[_Paragraph]
) -> list[_Paragraph]:
    """Drop articles nested in an article with its own headline and body, the HTML convention for comments."""
    articles = [element for element in page.elements if element.tag == "article"]
    if len(articles) < 2:
        return paragraphs
    nearest_article = _find_nearest_ancestors(
        page, lambda element: element.tag == "article"
    )
    long_paragraph_counts = Counter(
        nearest_article[para.element]
        for para in paragraphs
        if len(para.text) > _LOOSE_PARAGRAPH
    )
    articles_with_headline = {
        nearest_article[para.element] for para in paragraphs if para.element.tag == "h1"
    }
    main_articles = {
        article
        for article in articles_with_headline
        if article and long_paragraph_counts[article] > 1
    }
    replies = _collect_subtrees(
        page,
        (
            article
            for article in articles
            if nearest_article[article.parent] in main_articles
        ),
    )
    return [para for para in paragraphs if para.element not in replies]


class _ScoredTree:
    def __init__(
        self, page: Page, words: dict[Element, set[str]], paragraphs: list[_Paragraph]
    ) -> None:
        self._page = page
        self._words = words
        self._paragraphs = paragraphs
        self._chars = _sum_by_subtree(
            page, ((para.element, len(para.text)) for para in paragraphs)
        )
        self._link_chars = _sum_by_subtree(
            page, ((para.element, para.link_chars) for para in paragraphs)
        )
        self._points: Counter[Element] = Counter()
        # Score from an element's direct paragraphs. Comment threads score low, as each comment has its own container.
        self._own_points: Counter[Element] = Counter()
        self._headed: set[Element] = set()
        for paragraph in paragraphs:
            container = paragraph.element
            points = paragraph.points
            if (
                container.parent
                and container.tag != "article"
                and self._chars[container] == len(paragraph.text)
            ):
                container = container.parent
            self._own_points[container] += points
            for weight, ancestor in zip(
                _ANCESTOR_SCORE_WEIGHTS, _iter_ancestors(container)
            ):
                self._points[ancestor] += weight * points
            if paragraph.element.tag == "h1":
                self._headed.add(container)

    def article(self) -> list[_Paragraph]:
        """Return the paragraphs of the top-scoring container and its selected siblings, excluding link lists."""
        if (
            not self._points
            or self._score(best := max(self._points, key=self._score)) <= 0
        ):
            return []
        best = self._whole(best)
        siblings = [
            node
            for node in self._page.elements
            if node.parent is best.parent and self._chars[node]
        ]
        preceding = set(siblings[: siblings.index(best)])
        headlines = (
            set()
            if self._has_headline(best)
            else {node for node in preceding if self._is_headline(node)}
        )
        content_indices = [
            i
            for i, node in enumerate(siblings)
            if node is best or self._continues(node, best)
        ]
        intervening = (
            node
            for node in siblings[content_indices[0] : content_indices[-1]]
            if node.tag not in CONTAINER_TAGS
        )
        selected = _collect_subtrees(
            self._page,
            {*headlines, *(siblings[i] for i in content_indices), *intervening},
        )
        link_lists = (
            element
            for element in selected - {best}
            if element.tag in ("div", "ol", "section", "table", "ul")
            and self._link_density(element) > _LINK_DENSITY_THRESHOLD
        )
        selected -= _collect_subtrees(self._page, link_lists)
        return [
            paragraph for paragraph in self._paragraphs if paragraph.element in selected
        ]

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / (self._chars[element] or 1)

    def _score(self, element: Element) -> float:
        points = self._points[element] + self._own_points[element] * (
            element in self._headed
        )
        if self._words[element] & _CONTENT_KEYWORDS:
            points = 2 * points + 5
        return points * (1 - self._link_density(element))

    def _whole(self, best: Element) -> Element:
        """Expand the top-scoring section, list or wrapped container to its enclosing content element."""
        if article := next(
            (node for node in _iter_ancestors(best) if node.tag == "article"), None
        ):
            best = article
        while best.parent and best.tag != "article":
            if (
                best.tag in CONTAINER_TAGS
                and self._chars[best.parent] > self._chars[best]
            ):
                break
            best = best.parent
        return best.parent if self._is_boxed_paragraph(best) else best

    def _is_boxed_paragraph(self, best: Element) -> bool:
        """Return whether ``best`` is one of several similar sibling divs that each wrap a single paragraph."""
        p_blocks = [para for para in self._paragraphs if para.element.tag == "p"]
        if best.tag != "div" or all(
            len(para.text) != self._chars[best] for para in p_blocks
        ):
            return False
        p_counts = _sum_by_subtree(self._page, ((para.element, 1) for para in p_blocks))
        p_chars = _sum_by_subtree(
            self._page, ((para.element, len(para.text)) for para in p_blocks)
        )
        similar_siblings = (
            node
            for node in p_counts
            if (node.parent, node.tag, node.names)
            == (best.parent, best.tag, best.names)
        )
        wrappers = [
            node
            for node in similar_siblings
            if p_counts[node] == 1
            and self._chars[node] == p_chars[node] > _LOOSE_PARAGRAPH
        ]
        return best in wrappers and len(wrappers) > 2

    def _has_headline(self, best: Element) -> bool:
        subtree = _collect_subtrees(self._page, [best])
        return (
            next(
                para for para in self._paragraphs if para.element in subtree
            ).element.tag
            == "h1"
        )

    def _is_headline(self, element: Element) -> bool:
        return element.tag in ("h1", "h2", "hgroup") or bool(
            self._words[element] & {"header", "headline", "title"}
        )

    def _continues(self, sibling: Element, best: Element) -> bool:
        own_score = self._own_points[sibling] * (1 - self._link_density(sibling))
        meets_threshold = own_score >= max(
            _SIBLING_FLOOR, _SIBLING_SHARE * self._score(best)
        )
        if best.tag in ("article", "main"):
            return meets_threshold and sibling.tag == best.tag
        is_similar = sibling.tag == best.tag and (
            best.tag == "section" or best.names and sibling.names == best.names
        )
        is_body_text = (
            sibling.tag not in CONTAINER_TAGS
            and self._chars[sibling] > _LOOSE_PARAGRAPH
        )
        return (
            meets_threshold
            or bool(is_similar or is_body_text)
            and self._link_density(sibling) < _LINK_DENSITY_THRESHOLD / 2
        )
