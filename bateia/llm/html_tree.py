"""Parse HTML into a tree of block elements and their text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag names grouped by their role in HTML.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Keywords in class names and IDs that usually indicate main content or boilerplate.
_CONTENT_KEYWORDS = frozenset(
    "article body content entry main post prose story text".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright discussion disqus foot footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element whose text spans `page.blocks[first:end]`."""

    tag: str
    parent: "Element | None"
    first: int
    end: int = 0
    is_clutter: bool = False
    is_content: bool = False


@dataclass(slots=True)
class Block:
    """Contiguous text that does not cross a block element boundary."""

    text: str
    link_chars: int
    element: Element


class Page(HTMLParser):
    """A parsed page, exposing its `elements` (parents first) and its text `blocks` in document order."""

    def __init__(self, html: str):
        super().__init__()
        self._current = Element("body", None, 0)
        self.elements, self.blocks = [self._current], []
        self._open: list[str] = []
        self._open_counts = Counter()
        self._hidden_from: int | None = None
        self._pieces: list[str] = []
        self._link_chars, self._after_break = 0, False
        # Browsers treat marked sections as comments, but HTMLParser fails on unknown ones.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        while self._open:
            self._pop()
        self._end_block()
        self._current.end = len(self.blocks)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is unused and takes a significant share of parsing time."""
        return end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                if (
                    self._hidden_from is not None
                    and self._open[self._hidden_from] in _NON_TEXT_TAGS
                ):
                    break
                self.handle_endtag(self._current.tag)
            self._end_block()
        elif tag == "br":
            self._break()
        elif tag == "a" and self._open[-1:] == ["a"]:
            self._pop()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        is_hidden, is_boilerplate, is_content = _classify(tag, dict(attrs))
        # In code blocks, class names such as 'comment' come from a syntax highlighter.
        is_boilerplate = is_boilerplate and not (
            tag == "span" and (self._open_counts["pre"] or self._open_counts["code"])
        )
        if self._hidden_from is None and (
            is_hidden or is_boilerplate and tag not in _BLOCK_TAGS
        ):
            self._hidden_from = len(self._open)
        self._open.append(tag)
        self._open_counts[tag] += 1
        if tag in _BLOCK_TAGS:
            self._current = Element(
                tag, self._current, len(self.blocks), 0, is_boilerplate, is_content
            )
            self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            if tag == "p":
                self._end_block()
        elif tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS:
            while self._pop() != tag:
                pass
        else:
            # An inline end tag does not close block elements opened inside it.
            while self._open[-1] not in _BLOCK_TAGS and self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._hidden_from is None:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._open_counts["a"]:
                self._link_chars += len(data.strip())

    def _break(self) -> None:
        """Treat a single line break as whitespace and two consecutive breaks as the end of a paragraph."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _pop(self) -> str:
        tag = self._open.pop()
        self._open_counts[tag] -= 1
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._current.end, self._current = len(self.blocks), self._current.parent
        if self._hidden_from == len(self._open):
            self._hidden_from = None
        return tag

    def _end_block(self) -> None:
        if self._pieces and self._hidden_from is None:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(self._link_chars, len(text)), self._current)
                )
            self._pieces, self._link_chars = [], 0


def _classify(tag: str, attributes: dict[str, str | None]) -> tuple[bool, bool, bool]:
    """Return `(is_hidden, is_boilerplate, is_content)` based on an element's tag and attributes."""
    is_hidden = tag in _NON_TEXT_TAGS
    is_boilerplate = tag in _BOILERPLATE_TAGS
    is_content = tag in ("article", "main")
    if attributes.keys() - {"href"}:
        names = _MODIFIER_CLASS_PATTERN.sub(
            "",
            " ".join(
                attributes.get(name) or "" for name in ("class", "id", "itemprop")
            ),
        )
        tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}
        is_hidden |= "hidden" in attributes or attributes.get("aria-hidden") == "true"
        is_hidden |= bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        has_boilerplate_name = (
            tag != "main"
            and tag not in HEADING_TAGS
            and not tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
        )
        is_boilerplate |= (
            attributes.get("role") in _BOILERPLATE_ROLES or has_boilerplate_name
        )
        is_content |= attributes.get("role") == "main" or not tokens.isdisjoint(
            _CONTENT_KEYWORDS
        )
    return is_hidden, is_boilerplate, is_content
