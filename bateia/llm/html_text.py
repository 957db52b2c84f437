"""Extract the main text of web pages by scoring their element trees.

Paragraphs are scored by length and comma count, and scores propagate to ancestors with decreasing weight.
Each element's score is discounted by its link density. The top-scoring element is selected, along with
siblings that also score well or look like prose. Semantic markup only adjusts the scores, so a teaser in
an `article` element does not displace a long story next to it.
"""

import re
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column

from bateia.functions.columns import ColumnOrName
from bateia.llm.batches import apply_text_udf
from bateia.llm.html_tree import HEADING_TAGS, Block, Element, Page

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_CHARS_PER_POINT = 100
_ARTICLE_CHARS = 300
_ARTICLE_WEIGHT = 4
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.5
_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}
_PROSE_TAGS = _PARAGRAPH_TAGS | {"blockquote", "dl", "figure", "ol", "table", "ul"}
_MENU_TAGS = {"div", "dl", "ol", "section", "table", "ul"}

# Common headings for comment threads, ads and related links in English, German, French and Spanish.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)|advertisement|sponsored"
    r"|related (?:articles|posts|stories)|kommentare|anzeige|commentaires|publicité|comentarios|publicidad)"
    r"(?: ?\(\d+\))? ?:?",
    re.IGNORECASE,
)


def main_text(html: ColumnOrName) -> Column:
    """Extract the article from each full HTML page, as text blocks in document order joined by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages (menus, notices, etc.) return an empty string. Score ties resolve to the first
    element. Each row is processed independently, using only this column.
    """
    return apply_text_udf(
        html,
        lambda pages: [extract_article(page) for page in pages.to_pylist()],
        "string",
    )


def extract_article(html: str) -> str:
    """Extract the main text of a single page."""
    return "\n\n".join(block.text for block in _ScoredPage(Page(html)).article())


class _ScoredPage:
    def __init__(self, page: Page):
        self.page = page
        self.clutter = _find_boilerplate(page)
        keep_mask = [block.element not in self.clutter for block in page.blocks]
        self.chars = [
            0,
            *accumulate(
                len(block.text) * keep for block, keep in zip(page.blocks, keep_mask)
            ),
        ]
        self.link_chars = [
            0,
            *accumulate(
                block.link_chars * keep for block, keep in zip(page.blocks, keep_mask)
            ),
        ]
        self.points: dict[Element, float] = defaultdict(float)
        for block, keep in zip(page.blocks, keep_mask):
            if keep:
                self._pass_points(block)
        self._weigh_markup()

    def article(self) -> list[Block]:
        candidates = [
            element for element in self.points if self._link_density(element) < 1
        ]
        if not candidates:
            return []
        best = self._widened(max(candidates, key=self._score))
        selected = {best}
        for element in self.page.elements:
            if (
                element in self.clutter
                or element.tag in _MENU_TAGS
                and self._link_density(element) > _MENU_LINK_DENSITY
            ):
                continue
            if (
                element.parent in selected
                or element.parent is best.parent
                and self._continues(element, best)
            ):
                selected.add(element)
        return [block for block in self.page.blocks if block.element in selected]

    def _pass_points(self, block: Block) -> None:
        text, element = block.text, block.element
        num_commas = sum(map(text.count, ",，、"))
        score = (
            min(len(text) / _FULL_PARAGRAPH_CHARS, 1)
            + len(text) / _CHARS_PER_POINT
            + num_commas
        )
        is_container = element.tag not in _PARAGRAPH_TAGS and (
            element.is_content or element.end - element.first > 1
        )
        ancestor = element if is_container else element.parent or element
        for weight in _ANCESTOR_WEIGHTS:
            if ancestor:
                self.points[ancestor] += score * weight
                ancestor = ancestor.parent

    def _weigh_markup(self) -> None:
        """Boost elements marked as content, especially a page's only `article`, to outscore long comment threads."""
        for element in self.points:
            self.points[element] += _CONTENT_BONUS * element.is_content
        articles = [element for element in self.points if element.tag == "article"]
        if len(articles) == 1 and self._size(articles[0]) >= _ARTICLE_CHARS:
            self.points[articles[0]] *= _ARTICLE_WEIGHT

    def _size(self, element: Element) -> int:
        return self.chars[element.end] - self.chars[element.first]

    def _link_density(self, element: Element) -> float:
        return (self.link_chars[element.end] - self.link_chars[element.first]) / max(
            self._size(element), 1
        )

    def _score(self, element: Element) -> float:
        return self.points.get(element, 0) * (1 - self._link_density(element))

    def _declared(self, candidates: list[Element]) -> Element | None:
        """Return the page's only `article` if it has enough prose, since a long comment thread could outscore it."""
        articles = [element for element in candidates if element.tag == "article"]
        if len(articles) == 1 and self._size(articles[0]) >= _ARTICLE_CHARS:
            return (
                articles[0]
                if self._link_density(articles[0]) < _PROSE_LINK_DENSITY
                else None
            )
        return None

    def _widened(self, best: Element) -> Element:
        """Return the enclosing `article`, falling back to the outermost wrapper so that its siblings are considered."""
        ancestor = best
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        if ancestor:
            return ancestor
        while (
            best.tag in _PROSE_TAGS
            or best.parent
            and not best.is_content
            and self._size(best.parent) == self._size(best)
        ):
            best = best.parent
        return best

    def _continues(self, sibling: Element, best: Element) -> bool:
        """Return whether a sibling belongs to the article.

        A sibling of an `article` or `main` element must have the same tag or be its title.
        """
        if sibling.tag == "h1":
            return (
                sibling.first < best.first
                and self._link_density(sibling) < _PROSE_LINK_DENSITY
            )
        if best.tag in ("article", "main") and sibling.tag != best.tag:
            return False
        if sibling.tag in _PROSE_TAGS:
            return self._link_density(sibling) < _PROSE_LINK_DENSITY
        return self._score(sibling) >= _SIBLING_SCORE_RATIO * self._score(best)


def _find_boilerplate(page: Page) -> set[Element]:
    """Return boilerplate elements and their descendants, excluding wrappers around the main content.

    An `h1` in an article's own header is reparented to the article so that it is not dropped with the header.
    """
    char_offsets = [
        0,
        *accumulate(len(block.text) - block.link_chars for block in page.blocks),
    ]
    landmarks = (
        element
        for tag in ("main", "h1", "article")
        for element in page.elements
        if element.tag == tag
    )
    wrappers, ancestor = set(), next(landmarks, None)
    while ancestor:
        has_most_text = (
            char_offsets[ancestor.end] - char_offsets[ancestor.first]
            > char_offsets[-1] / 2
        )
        if (
            has_most_text
            and ancestor.tag in ("article", "div", "form")
            and char_offsets[ancestor.first] <= char_offsets[-1] / 10
        ):
            wrappers.add(ancestor)
        ancestor = ancestor.parent
    boilerplate = _find_boilerplate_by_heading(page)
    for element in page.elements:
        if (
            element.tag == "h1"
            and element.parent.tag == "header"
            and element.parent.parent.tag == "article"
        ):
            element.parent = element.parent.parent
        if (
            element.parent in boilerplate
            or element.is_clutter
            and element not in wrappers
        ):
            boilerplate.add(element)
    return boilerplate


def _find_boilerplate_by_heading(page: Page) -> set[Element]:
    """Return containers that start with a heading such as '12 comments', unless they contain an `h1`."""
    h1_counts = [0, *accumulate(block.element.tag == "h1" for block in page.blocks)]
    containers = set()
    for i, block in enumerate(page.blocks):
        if (
            block.element.tag in HEADING_TAGS
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text)
        ):
            container = block.element.parent
            if (
                container.parent
                and not container.is_content
                and container.first == i
                and h1_counts[container.end] == h1_counts[i]
            ):
                containers.add(container)
    return containers
