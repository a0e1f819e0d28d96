"""Main content extraction from HTML pages using composite text density.

Based on Sun, Song and Liao, "DOM based content extraction via text density" (2011). Boilerplate is counted as
link text, which the metric treats as noise, so that a long comment thread cannot outscore a short article.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tablecontext.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    parse_page,
)

# An additional dense subtree is included if its density sum is at least this fraction of the core container's.
# A much lower fraction applies to subtrees next to the page title.
_MIN_SUM_SHARE, _MIN_SUM_SHARE_BY_TITLE = 0.6, 0.1
# A low-density block inside the article is a link list if link text exceeds this fraction of its text.
_MAX_LINK_SHARE = 0.6
_BOX_TAGS = frozenset(("div", "ol", "section", "table", "ul"))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, boosted where links are rarer than on the page, or 0 if all text is link text."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


def _are_same_kind(left: Element, right: Element) -> bool:
    """Return whether two elements have the same tag and classes. Only sections can match without a class."""
    return (left.tag, left.classes) == (right.tag, right.classes) and (
        left.tag == "section" or bool(left.classes)
    )


class Page:
    """A parsed page with each element's ``density`` and its children's ``density_sum``, indexed by element number."""

    def __init__(self, html: str):
        self.elements = parse_page(html)
        size = len(self.elements)
        is_noise = [False] * size
        for element in self.elements[1:]:
            is_noise[element.number] = (
                element.is_link
                or element.is_furniture
                or is_noise[element.parent.number]
            )

        self.chars = [0] * size
        self.link_chars = [0] * size
        tags = [0] * size
        link_tags = [0] * size
        self._own_chars = [0] * size
        for element in reversed(self.elements):
            idx = element.number
            direct_chars = sum(
                [len(node.strip()) for node in element.content if isinstance(node, str)]
            )
            self.chars[idx] += direct_chars
            (self.link_chars if is_noise[idx] else self._own_chars)[idx] += direct_chars
            if element.parent and not element.is_unseen:
                parent_idx = element.parent.number
                self.chars[parent_idx] += self.chars[idx]
                self.link_chars[parent_idx] += self.link_chars[idx]
                tags[parent_idx] += tags[idx] + 1
                link_tags[parent_idx] += link_tags[idx] + element.is_link

        link_ratio = max(self.link_chars[0], 1) / max(self.chars[0], 1)
        counts = zip(self.chars, tags, self.link_chars, link_tags)
        self.density = [
            composite_density(*element_counts, link_ratio) for element_counts in counts
        ]
        # An element's direct text counts as one additional child.
        self.density_sum = [
            composite_density(n_chars, 1, 0, 0, link_ratio)
            for n_chars in self._own_chars
        ]
        for element in self.elements[1:]:
            self.density_sum[element.parent.number] += self.density[element.number]

    def _densest_containers(self) -> list[Element | None]:
        """Return the container with the highest density sum in each element's subtree. Ties go to the first."""
        best: list[Element | None] = [None] * len(self.elements)

        def update_best(root: Element, candidate: Element) -> None:
            current = best[root.number]
            if (
                current is None
                or self.density_sum[candidate.number]
                >= self.density_sum[current.number]
            ):
                best[root.number] = candidate

        for element in reversed(self.elements):
            if element.tag in CONTAINER_TAGS:
                update_best(element, element)
            if element.parent and best[element.number] and not element.is_furniture:
                update_best(element.parent, best[element.number])
        return best

    def _prose_children(self, element: Element) -> list[Element]:
        children = [node for node in element.content if isinstance(node, Element)]
        return [
            child
            for child in children
            if self.chars[child.number] > self.link_chars[child.number]
        ]

    def _is_titled(self, element: Element) -> bool:
        return element.parent is not None and any(
            child.tag == "h1" for child in self._prose_children(element)
        )

    def _core(self, densest: list[Element | None]) -> Element:
        """Return the article's core container, by default the one with the highest density sum.

        Many small blocks, such as a comment thread, can outscore a short article. A container next to the page
        title therefore takes precedence if its sum is high enough and it is denser or inside the title's ``article``.
        """
        best = densest[0]
        min_sum = _MIN_SUM_SHARE_BY_TITLE * self.density_sum[best.number]
        for title in (
            element
            for element in self.elements
            if element.tag == "h1" and self._own_chars[element.number]
        ):
            in_separate_article = title.article is not None and best.article is None
            if candidate := densest[
                (title.article if in_separate_article else title.parent).number
            ]:
                is_denser = self.density[candidate.number] >= self.density[best.number]
                if (in_separate_article or is_denser) and self.density_sum[
                    candidate.number
                ] >= min_sum:
                    return candidate
        return best

    def _whole_article(self, path: list[Element]) -> Element:
        """Expand from the core, ``path[0]``, toward the body while ancestors add only prose and matching siblings."""
        if path[0].article:
            return path[0].article
        article = path[0]
        for node, parent in zip(path, path[1:-1]):
            containers = [
                child
                for child in self._prose_children(parent)
                if child.tag in CONTAINER_TAGS | {node.tag}
            ]
            if not all(
                container is node or _are_same_kind(container, node)
                for container in containers
            ):
                break
            article = parent
        return article

    def content(self) -> Iterator[str]:
        """Yield the article text in document order.

        The threshold is the minimum density on the path from the body to the core. Subtrees off that path are
        searched for additional article content only if they meet the threshold.
        """
        densest = self._densest_containers()
        path = [self._core(densest)]
        while path[-1].parent:
            path.append(path[-1].parent)
        threshold = min(self.density[element.number] for element in path)
        article = self._whole_article(path)
        selected = [article]
        for node in path[path.index(article) : -1]:
            if node.tag in ("article", "main") or self._is_titled(node):
                break
            min_ratio = (
                _MIN_SUM_SHARE_BY_TITLE
                if self._is_titled(node.parent)
                else _MIN_SUM_SHARE
            )
            min_sum = min_ratio * self.density_sum[path[0].number]
            for sibling in (
                child
                for child in self._prose_children(node.parent)
                if child is not node
            ):
                best = densest[sibling.number]
                is_heading = (
                    sibling.tag in HEADING_TAGS and sibling.number < node.number
                )
                if node is article and (is_heading or _are_same_kind(sibling, node)):
                    selected.append(sibling)
                elif best and self.density[sibling.number] >= threshold:
                    is_intro = (
                        node is article
                        and sibling.number < node.number
                        and node.parent.parent is not None
                    )
                    if self.density_sum[best.number] >= min_sum or (
                        is_intro and self._is_titled(best)
                    ):
                        selected.append(best)
        for element in sorted(selected, key=lambda element: element.number):
            yield from self._text_of(element, threshold)

    def _text_of(self, root: Element, threshold: float) -> Iterator[str]:
        stack = [" ", *reversed(root.content)]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
                continue
            separator = [" "] if node.tag in BLOCK_TAGS else []
            is_skipped = node.is_furniture or self._is_link_list(node, threshold)
            stack += (
                separator
                if is_skipped
                else [*separator, *reversed(node.content), *separator]
            )

    def _is_link_list(self, element: Element, threshold: float) -> bool:
        idx = element.number
        is_link_heavy = (
            element.tag in _BOX_TAGS
            and self.link_chars[idx] > _MAX_LINK_SHARE * self.chars[idx]
        )
        if not is_link_heavy or self.density[idx] >= threshold:
            return False
        return all(
            child.tag in HEADING_TAGS or self.link_chars[child.number]
            for child in self._prose_children(element)
        )


def extract_article(html: str | None) -> str:
    return " ".join("".join(Page(html or "").content()).split())


def main_text(html: str | Column) -> Column:
    """Extract a page's article text, excluding menus, headers, footers, sidebars, ads, forms and comments.

    Decodes character references, joins blocks with a single space and collapses whitespace. Malformed markup
    is parsed leniently at any nesting depth. Returns an empty string if the page is null or has no article.
    """

    @arrow_udf("string")
    def extract_articles(pages: pa.Array) -> pa.Array:
        return pa.array([extract_article(page.as_py()) for page in pages], pa.string())

    return extract_articles(html)
