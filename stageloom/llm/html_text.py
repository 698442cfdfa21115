"""Extract the main text of web pages by scoring each page's element tree.

Non-content elements are dropped during parsing. Each remaining text block is scored by length and
comma count, and the score propagates to its ancestors with decreasing weight. Scores are discounted
by link density, and the best container is kept along with similar siblings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.llm.batches import with_computed_columns
from stageloom.llm.frames import unicode_text

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset("b big code em font i s small strike strong tt u".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p pre address caption figcaption summary".split()
)
_GROUPING_TAGS = frozenset(
    "blockquote ul ol li dl dt dd figure hgroup thead tbody tfoot tr".split()
)
_CONTAINER_TAGS = frozenset(
    "html body main article section div center details table td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form fieldset dialog".split()
)
_INVISIBLE_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video "
    "button select textarea label".split()
)
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | {"hr"}
)

# Optional end tags: start tag -> (open tags it implicitly closes, ancestors that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}

# Keywords in class names, ids and roles that identify boilerplate or article content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Classes such as "has-sidebar" and "tag-social" describe layout or topic, not the element's role.
_DESCRIPTIVE_CLASS = re.compile(
    r"\b(?:has|with|without|no)[-_]|^(?:tag|category|topic)[-_]"
)

# A decimal character reference with more digits than any valid code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{8,})")

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 3, 1 / 6, 1 / 9)
_ARTICLE_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MAX_LINK_DENSITY = 0.5
_LONG_PARAGRAPH_CHARS = 80
_CONFIDENT_ARTICLE_CHARS = 500


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    is_dropped: bool = False
    is_article: bool = False
    # Marks non-heading elements in an article header, where only headings are extracted.
    is_byline: bool = False
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    first_block: int = 0
    end_block: int = 0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_density)


def _normalize_html(html: str) -> str:
    """Rewrite marked sections and overlong numeric character references.

    Browsers accept both, but ``HTMLParser`` rejects them.
    """
    html = _LONG_CHAR_REFERENCE.sub(
        lambda match: "&#0" + match[1].lstrip("0")[:8], html
    )
    return html.replace("<![", "<!-[")


class _Page(HTMLParser):
    """Parses a page into elements in document order and text blocks paired with their elements.

    If ``lenient`` is set, keeps forms and elements marked as both article and boilerplate.
    """

    def __init__(self, html: str, lenient: bool = False) -> None:
        super().__init__()
        self._lenient = lenient
        self.elements = [_Element("")]
        self.blocks: list[tuple[_Element, str]] = []
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._follows_break = False
        self.feed(_normalize_html(html))
        self.close()
        while self._open:
            self._close_innermost()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._close_implied({"p"}, _CONTAINER_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close_implied(*_IMPLIED_END_TAGS[tag])
        parent = self._open[-1]
        if not parent.is_dropped:
            if tag in _BLOCK_TAGS or tag == "br" and self._follows_break:
                self._end_block()
            if tag == "br":
                self._pieces.append(" ")
                self._follows_break = True
        element = self._describe(tag, dict(attrs), parent)
        # Plain formatting tags are not tracked, so misnested ones cannot close a block.
        if tag in _VOID_TAGS or tag in _FORMATTING_TAGS and not element.is_dropped:
            return

        self.elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._open_blocks[-1].tag in _HEADING_TAGS:
            tag = self._open_blocks[-1].tag
        if self._n_open[tag]:
            while self._close_innermost().tag != tag:
                pass
        elif tag in ("p", "br"):
            # Browsers treat an unmatched </p> as an empty paragraph and </br> as a line break.
            self.handle_startendtag(tag, [])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_dropped and not self._open[-1].is_byline:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._n_open["a"] else 0
            self._follows_break &= data.isspace()

    def _describe(
        self, tag: str, attrs: dict[str, str | None], parent: _Element
    ) -> _Element:
        keywords = self._names(tag, attrs)
        style = (attrs.get("style") or "").replace(" ", "").lower()
        is_hidden = (
            "hidden" in attrs or "display:none" in style or "visibility:hidden" in style
        )
        is_article = tag in ("article", "main") or not keywords.isdisjoint(
            _ARTICLE_NAMES
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(
            _BOILERPLATE_NAMES
        )
        is_plain_header = tag == "header" and keywords & _BOILERPLATE_NAMES <= {
            "header"
        }
        is_article_header = is_plain_header and self._n_open["article"] > 0
        if (
            tag == "main"
            or is_article_header
            or self._lenient
            and (is_article or tag == "form")
        ):
            is_boilerplate = False
        return _Element(
            tag,
            parent,
            is_dropped=parent.is_dropped
            or tag in _INVISIBLE_TAGS
            or is_hidden
            or is_boilerplate,
            is_article=is_article,
            is_byline=(is_article_header or parent.is_byline)
            and tag not in _HEADING_TAGS,
            first_block=len(self.blocks),
        )

    def _names(self, tag: str, attrs: dict[str, str | None]) -> set[str]:
        """Return the class, id and role keywords used to classify an element.

        Ignores syntax-highlighting spans in code blocks, and heading ids, which only repeat the
        heading text.
        """
        if (
            not attrs
            or tag in ("html", "body")
            or tag == "span"
            and self._n_open["pre"]
        ):
            return set()
        attr_names = (
            ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
        )
        labels = " ".join(attrs.get(name) or "" for name in attr_names).split()
        labels = " ".join(filterfalse(_DESCRIPTIVE_CLASS.search, labels))
        return {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", labels)}

    def _close_implied(
        self, tags_to_close: set[str], scope_tags: frozenset[str] | set[str]
    ) -> None:
        if any(self._n_open[tag] for tag in tags_to_close):
            nearest = next(
                e.tag
                for e in reversed(self._open)
                if e.tag in tags_to_close or e.tag in scope_tags
            )
            if nearest in tags_to_close:
                self.handle_endtag(nearest)

    def _close_innermost(self) -> _Element:
        element = self._open.pop()
        if element is self._open_blocks[-1]:
            if not element.is_dropped:
                self._end_block()
            self._open_blocks.pop()
        self._n_open[element.tag] -= 1
        element.end_block = len(self.blocks)
        if element.parent:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
        return element

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open_blocks[-1]
            element.chars += len(text)
            element.link_chars += min(self._link_chars, len(text))
            self.blocks.append((element, text))
        self._pieces, self._link_chars = [], 0


def _find_containers(page: _Page) -> dict[_Element, _Element]:
    """Map each element to its nearest container ancestor, or to itself if it is a container."""
    containers: dict[_Element, _Element] = {}
    for element in page.elements:
        is_container = element.tag in _CONTAINER_TAGS or element.parent is None
        containers[element] = element if is_container else containers[element.parent]
    return containers


def _propagate_scores(page: _Page, containers: dict[_Element, _Element]) -> None:
    for element, text in page.blocks:
        block_score = min(len(text) / 25, 1) + min(len(text) / 100, 3) + text.count(",")
        container = containers[element]
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            container.points += block_score * weight
            if container.parent is None:
                break
            container = containers[container.parent]


def _find_best_container(page: _Page) -> _Element:
    def score_candidate(element: _Element) -> float:
        return element.score + element.is_article * _ARTICLE_BONUS * (
            1 - element.link_density
        )

    best = max(
        (element for element in page.elements if element.points), key=score_candidate
    )
    # Prefer the enclosing <article>; otherwise move up through wrappers that add no text.
    ancestor: _Element | None = best
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        return ancestor
    while best.parent and best.parent.chars == best.chars and not best.is_article:
        best = best.parent
    return best


def _should_include_sibling(sibling: _Element, best: _Element, page: _Page) -> bool:
    if not sibling.chars or sibling.link_density > _MAX_LINK_DENSITY / 2:
        return False
    if best.is_article and not sibling.is_article:
        # The article is explicitly marked, so only its title is included from outside it.
        is_title = sibling.tag == "h1" and sibling.end_block == best.first_block
        return is_title and page.blocks[best.first_block][0].tag != "h1"
    if sibling.tag in _CONTAINER_TAGS:
        return sibling.score >= best.score * _SIBLING_SCORE_RATIO
    if sibling.tag in _HEADING_TAGS:
        return sibling.first_block < best.first_block
    last_text = page.blocks[sibling.end_block - 1][1]
    return sibling.chars > _LONG_PARAGRAPH_CHARS or last_text.endswith((".", "!", "?"))


def extract_article(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines."""
    if text := _get_article_text(_Page(html)):
        return text
    # Some sites wrap everything in a form, or in an element with a misleading name.
    text = _get_article_text(_Page(html, lenient=True))
    return text if len(text) >= _CONFIDENT_ARTICLE_CHARS else ""


def _get_article_text(page: _Page) -> str:
    if not page.blocks:
        return ""
    containers = _find_containers(page)
    _propagate_scores(page, containers)
    best = _find_best_container(page)

    # Within the selected content, treat link-heavy lists and containers as unlabelled menus.
    selected: set[_Element] = set()
    for element in page.elements:
        can_be_menu = element.tag not in _PARAGRAPH_TAGS and element.tag not in (
            "li",
            "td",
            "th",
            "tr",
        )
        is_article_root = element is best and best.is_article
        if (
            can_be_menu
            and element.link_density > _MAX_LINK_DENSITY
            and not is_article_root
        ):
            continue
        if element.parent is best.parent:
            if element is best or _should_include_sibling(element, best, page):
                selected.add(element)
        elif element.parent in selected:
            selected.add(element)
    return "\n\n".join(
        text for block_element, text in page.blocks if block_element in selected
    )


def _extract(html_blocks: Iterator[pa.Array]) -> Iterator[Sequence]:
    for pages in html_blocks:
        yield [[extract_article(html) for html in pages.to_pylist()]]


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``, each page's article text, and ``n_chars``, its length, without a shuffle.

    Character references are decoded, and whitespace within a block is collapsed to one space.
    Malformed markup is tolerated. Null or empty pages, and pages with only boilerplate and links,
    produce an empty string. Ties between containers are broken by document order. Returns one row
    per input row.
    """
    extracted = with_computed_columns(
        pages, unicode_text(html_column), _extract, "text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
