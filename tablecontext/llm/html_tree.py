"""Build an element tree with the standard library's HTML parser and flag boilerplate elements."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories, following the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary".split()
)
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | CONTAINER_TAGS
    | frozenset(
        """aside blockquote br details dialog dl fieldset figure footer header hgroup hr menu nav ol table tbody tfoot th
    thead tr ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea
    title video""".split()
)
# A start tag implicitly closes the nearest open element in the first tuple, unless one in the second is in between.
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Boilerplate indicators: tags, ARIA roles, and keywords in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_ENGAGEMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus recommended related replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _ENGAGEMENT_WORDS | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs consent cookie
    cookies copyright foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_TEASER_WORDS = _ENGAGEMENT_WORDS | {"sidebar", "widget"}
_HEADER_WORDS = frozenset(("head", "header"))
_ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))
# Names such as "has-sidebar" or "tag-cookies" describe a layout or a topic, not the element.
_DESCRIPTIVE_NAME = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*")
# Classes and ids on an <article> usually describe its topic. Only these identify it as a user comment.
_COMMENT_NAME = re.compile(r"(?:div-)?(?:comment|reply)(?:[-_]+(?:\d+|body|item))?")
# Headings that start a comment thread. "Comments" or "Discussion" alone could be a section of the article.
_THREAD_HEADING = re.compile(
    r"\d+ (?:comments?|reply|replies)|(?:comments|replies) \(\d+\)|reader comments|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element. ``content`` holds its text and child elements in document order.

    ``number`` is its index in document order. ``article`` is the nearest enclosing ``<article>``, including itself.
    """

    tag: str
    parent: "Element | None"
    number: int
    article: "Element | None" = None
    classes: str = ""
    names: frozenset[str] = frozenset()
    is_unseen: bool = False
    is_furniture: bool = False
    is_header: bool = False
    is_link: bool = False
    content: list["str | Element"] = field(default_factory=list)


def _name_words(tag: str, attrs: dict[str, str | None]) -> frozenset[str]:
    """Tokenize class, id and itemprop into lowercase words. ``aria-label`` is free text, so it is kept as one token."""
    names = " ".join(filter(None, map(attrs.get, ("class", "id", "itemprop"))))
    if tag == "article":
        names = " ".join(filter(_COMMENT_NAME.fullmatch, names.split()))
    words = _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names)) if names else []
    if label := attrs.get("aria-label"):
        words.append(label.strip())
    return frozenset(map(str.lower, words))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body", None, 0)]
        self._open = [self.elements[0]]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._cleared: set[tuple[str, int]] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and tag != "br":
            self._close(("p",), ("td", "th", "button"))
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _VOID_TAGS and tag not in BLOCK_TAGS:
            return
        element = Element(tag, self._open[-1], len(self.elements))
        element.article = element if tag == "article" else element.parent.article
        self._classify(element, dict(attrs))
        if tag in ("article", "main", "h1") and not element.is_furniture:
            self._clear_wrappers(tag)
        element.parent.content.append(element)
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), ())
            self.handle_data(" ")
        else:
            # A misnested formatting end tag must not close block elements opened after its start tag.
            self._close(
                (tag,),
                () if tag == "a" or tag in _IGNORED_TAGS or "-" in tag else BLOCK_TAGS,
            )

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._open[-1].content.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing without emitting a truncated trailing tag or comment as text."""
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        depth = self._innermost(tags)
        if depth and (
            depth == len(self._open) - 1 or depth >= self._innermost(boundary_tags)
        ):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _classify(self, element: Element, attrs: dict[str, str | None]) -> None:
        tag = element.tag
        if attrs and tag != "main":
            element.classes = "" if tag == "article" else attrs.get("class") or ""
            element.names = _name_words(tag, attrs)
        element.is_link = tag == "a" and "href" in attrs
        element.is_unseen = (
            element.parent.is_unseen
            or tag in _IGNORED_TAGS
            or "hidden" in attrs
            or ("style" in attrs and bool(_HIDING_STYLE.search(attrs["style"] or "")))
        )
        # Avoid false positives: heading ids are derived from their text, and highlighted code uses class "comment".
        hints = (
            frozenset() if tag in HEADING_TAGS or self._depths["pre"] else element.names
        )
        element.is_header = (
            tag == "header" or bool(hints & _HEADER_WORDS)
        ) and hints.isdisjoint(_ARTICLE_WORDS)
        element.is_furniture = (
            tag in _BOILERPLATE_TAGS
            or attrs.get("role") in _BOILERPLATE_ROLES
            or attrs.get("aria-hidden") == "true"
            or not hints.isdisjoint(_BOILERPLATE_WORDS)
            or (
                element.is_header
                and ("site" in hints or not self._innermost(("article", "main")))
            )
        )

    def _clear_wrappers(self, tag: str) -> None:
        """Clear the boilerplate flag on the article's ancestors, such as a page-wide form or an unclosed menu.

        Comments and teasers often use ``<article>`` too, so that tag does not clear the flag on their containers.
        """
        for element in reversed(self._open):
            holds_teasers = (
                element.tag in ("aside", "footer") or element.names & _TEASER_WORDS
            )
            if (
                element.tag == tag
                or (tag == "article" and holds_teasers)
                or (tag, element.number) in self._cleared
            ):
                return
            self._cleared.add((tag, element.number))
            if tag != "h1" or element.tag in ("fieldset", "form"):
                element.is_furniture = False


def _unmark_article_wrappers(elements: list[Element]) -> None:
    """Clear the boilerplate flag on containers that hold a title and most of the page's paragraphs."""
    n_paragraphs = [0] * len(elements)
    has_title = [False] * len(elements)
    for element in reversed(elements[1:]):
        n_paragraphs[element.parent.number] += n_paragraphs[element.number] + (
            element.tag == "p"
        )
        has_title[element.parent.number] |= (
            has_title[element.number] or element.tag == "h1"
        )
    for element, contains_title, count in zip(elements, has_title, n_paragraphs):
        if (
            contains_title
            and count > max(2, n_paragraphs[0] / 2)
            and element.names.isdisjoint(_ENGAGEMENT_WORDS)
        ):
            element.is_furniture = False


def _mark_comment_threads(elements: list[Element]) -> None:
    """Flag containers that start with a heading such as "5 comments" as boilerplate, regardless of class or id."""
    for heading in (
        element
        for element in elements
        if element.tag in HEADING_TAGS and element.tag != "h1"
    ):
        container = heading.parent
        heading_text = "".join(
            node for node in heading.content if isinstance(node, str)
        )
        if (
            container.tag in ("div", "section")
            and heading.number == container.number + 1
        ):
            is_first = container.content[0] is heading or container.content[0].isspace()
            container.is_furniture |= is_first and bool(
                _THREAD_HEADING.fullmatch(heading_text.strip())
            )


def _mark_site_headers(elements: list[Element]) -> None:
    """Flag a header as boilerplate, even inside ``main``, if an ``h1`` follows it before any paragraph."""
    is_skipped, headers = [False] * len(elements), []
    for element in elements[1:]:
        if (
            is_skipped[element.parent.number]
            or element.is_furniture
            or element.is_unseen
        ):
            is_skipped[element.number] = True
        elif element.tag in ("h1", "p"):
            for header in headers:
                header.is_furniture = element.tag == "h1"
            return
        elif element.is_header and not element.article:
            is_skipped[element.number] = True
            headers.append(element)


def parse_page(html: str) -> list[Element]:
    """Parse HTML into elements in document order, body first. Non-visible text, such as scripts, is dropped."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.close()
    _mark_site_headers(builder.elements)
    _unmark_article_wrappers(builder.elements)
    _mark_comment_threads(builder.elements)
    return builder.elements
