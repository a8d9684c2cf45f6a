"""Parse real-world, often malformed HTML into visible text blocks annotated with their position in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum
from functools import lru_cache
from html import unescape


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories, following the terminology of the HTML standard.
HEADINGS = _names("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = HEADINGS | _names(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead tr ul"
)
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _names("iframe noembed noframes noscript script style textarea title")
_IGNORED_TAGS = _names("audio button canvas datalist object select svg template video")
_BOILERPLATE_TAGS = _names("aside dialog footer form header menu nav search")
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": _names("li p"),
    "dd": _names("dd dt p"),
    "dt": _names("dd dt p"),
    "td": _names("td th p"),
    "th": _names("td th p"),
    "tr": _names("tr td th p"),
}
_PARAGRAPH_TAGS = _names("p")

# Keywords in a class, id or role that indicate boilerplate and article content, respectively.
_BOILERPLATE_WORDS = _names(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot "
    "footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo recommended related replies reply respond search share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget"
)
_ARTICLE_WORDS = _names("article content entry main post story")
# A class with one of these prefixes describes the element's state, e.g. has-sidebar.
_STATE_WORDS = _names("category has is no tag with without")

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Role(Enum):
    """The type of content an element holds, inferred from its own tag and attributes."""

    ARTICLE = "article"
    NAMED_LIKE_ARTICLE = "named like an article"
    HEADER = "header"
    FURNITURE = "furniture"
    HIDDEN = "hidden"


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    role: Role | None
    parent: "Element | None"
    depth: int
    hidden: bool


@dataclass(slots=True)
class Block:
    """Text between two block-level tags. ``distance`` is the path length in the tree from the previous block."""

    text: str
    link_share: float
    element: Element
    distance: int


@lru_cache(maxsize=4096)
def _infer_role(tag: str, attribute_text: str) -> Role | None:
    if tag in ("html", "body"):
        return None
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attribute_text)
    }
    if (
        tag in _IGNORED_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return Role.HIDDEN
    words: set[str] = set()
    for attribute in ("class", "id", "role", "itemprop"):
        for name in attributes.get(attribute, "").split():
            parts = [part.lower() for part in _NAME_PART.findall(name)]
            is_title_slug = attribute == "id" and (
                tag in HEADINGS or (tag == "section" and len(parts) > 2)
            )
            if parts and parts[0] not in _STATE_WORDS and not is_title_slug:
                words.update(parts)
    boilerplate_markers = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    if boilerplate_markers and tag != "main":
        return Role.HEADER if boilerplate_markers == {"header"} else Role.FURNITURE
    if tag in ("article", "main") or attributes.get("role") in ("article", "main"):
        return Role.ARTICLE
    return (
        Role.NAMED_LIKE_ARTICLE
        if words & _ARTICLE_WORDS and tag in _BLOCK_TAGS
        else None
    )


class Page:
    """A parsed page: blocks in document order and elements in pre-order. Plain inline elements are omitted."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("", None, None, 0, False)]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_characters = 0
        self._in_link = False
        self._shallowest = 0

        position = 0
        while markup := _MARKUP.search(html, position):
            start, end = markup.span()
            if start > position:
                self._text(html[position:start])
            position = end
            closing, tag, attribute_text = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, attribute_text)
            elif not attribute_text.endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
        self._text(html[position:])
        self._finish_block()

    def _text(self, text: str) -> None:
        if not self._current.hidden:
            self._pieces.append(unescape(text))
            if self._in_link:
                self._linked_characters += len(self._pieces[-1].strip())

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag == "a":
            self._in_link = "href" in attribute_text.lower()
            return
        if tag in _BLOCK_TAGS:
            self._finish_block()
            while self._current.tag in _IMPLIED_END_TAGS.get(tag, _PARAGRAPH_TAGS):
                self._close()
        elif tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or (
            attribute_text.endswith("/") and tag not in _BLOCK_TAGS
        ):
            return
        role = _infer_role(tag, attribute_text)
        # Track a plain inline element only if its end tag would otherwise close an ancestor with the same tag.
        if role or tag in _BLOCK_TAGS or self._open[tag]:
            if role and role is not Role.HIDDEN:
                self._finish_block()
            parent = self._current
            self._current = Element(
                tag,
                role,
                parent,
                parent.depth + 1,
                parent.hidden or role is Role.HIDDEN,
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag == "br":
            self._pieces.append(" ")

    def _close(self) -> str:
        element = self._current
        if not element.hidden and (element.role or element.tag in _BLOCK_TAGS):
            self._finish_block()
            self._in_link = False
        self._open[element.tag] -= 1
        self._current = element.parent
        if element.depth <= self._shallowest:
            self._shallowest = element.depth - 1
        return element.tag

    def _finish_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            depth = self._current.depth
            distance = (
                self.blocks[-1].element.depth + depth - 2 * self._shallowest
                if self.blocks
                else 0
            )
            self.blocks.append(
                Block(
                    text,
                    min(self._linked_characters / len(text), 1.0),
                    self._current,
                    distance,
                )
            )
            self._shallowest = depth
        self._pieces.clear()
        self._linked_characters = 0
