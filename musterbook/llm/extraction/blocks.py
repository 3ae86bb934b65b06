"""Split an HTML page into leaf blocks of visible text in linear time."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# Block-level tags, which end the preceding text block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Void and document-level tags, which carry no information about an individual block.
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Tags whose content is excluded from the page text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tag names and class, id and role keywords that commonly identify each page region.
REGION_KEYWORDS = {
    "content": "article content entry main post story",
    "header": "header masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "footer": "colophon contentinfo copyright foot footer legal",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adv advert advertisement advertising banner promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "tools": "byline meta share sharing social tags toolbar",
    "comments": "comment comments discussion feedback replies reply respond responses",
}

_KEYWORD_TO_REGION = {
    keyword: region
    for region, keywords in REGION_KEYWORDS.items()
    for keyword in keywords.split()
}
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
        | (iframe|noscript|script|style|textarea|title)(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>
          .*?(?:</\1\b[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier classes such as has-comments or tag-social do not identify an element's region.
_MODIFIER_RE = re.compile(r"(?<![\w-])(?:category|has|is|no|tag|with)[-_]\S*+")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate long numeric character references: int() rejects inputs with thousands of digits, and
# eight digits already exceed the Unicode range.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its enclosing regions and its block index range, ``first`` to ``end``."""

    tag: str = ""
    names: tuple[str, ...] = ()
    parent: Element | None = None
    container: Element | None = None
    depth: int = 0
    regions: tuple[str, ...] = ()
    is_link: bool = False
    is_mute: bool = False
    first: int = 0
    end: int = 0

    @property
    def box(self) -> Element:
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self if self.tag in BLOCK_TAGS else self.container or self


@dataclass(slots=True)
class Block:
    """A text block, the outermost element directly containing its text, and its link word count.

    ``fork_depth`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    element: Element
    link_words: int
    fork_depth: int


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's class, id, itemprop and role tokens, and whether it is hidden."""
    name_tokens, is_hidden = [], False
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "itemprop", "role"):
            name_tokens += map(
                str.lower, _NAME_WORD_RE.findall(_MODIFIER_RE.sub("", value))
            )
        is_hidden |= (
            name == "hidden" or name == "style" and bool(_HIDDEN_STYLE_RE.search(value))
        )
    return tuple(name_tokens), is_hidden


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._root = self._current = Element()
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._pieces: list[str] = []
        self._holder: Element | None = None
        self._link_words = self._fork_depth = 0
        self._after_break = False

    def text(self, raw_text: str) -> None:
        if self._current.is_mute:
            return
        text = (
            html.unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._pieces.append(text)
        if text and not text.isspace():
            self._after_break = False
            if self._holder is None or self._current.depth < self._holder.depth:
                self._holder = self._current
            if self._current.is_link:
                self._link_words += len(text.split())

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                block_element := self._current.box
            ).tag == "p" or block_element.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(block_element)
        elif tag == "br":
            # A single <br> is treated as whitespace; consecutive ones separate paragraphs.
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag not in VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._push(tag, *_parse_attributes(attributes))

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if open_elements := self._open.get(tag):
            element = open_elements[-1]
            # A misnested formatting end tag must not close paragraphs opened inside its element.
            is_formatting = not (
                tag in BLOCK_TAGS or element.is_link or element.is_mute
            )
            if not is_formatting or element.box is self._current.box:
                self._close(element)

    def finish(self) -> list[Block]:
        self._end_block()
        while self._current is not self._root:
            self._close(self._current)
        self._root.end = len(self.blocks)
        return self.blocks

    def _push(self, tag: str, name_tokens: tuple[str, ...], is_hidden: bool) -> None:
        parent, regions = self._current, self._current.regions
        for region in filter(None, map(_KEYWORD_TO_REGION.get, (tag, *name_tokens))):
            regions = (*(outer for outer in regions if outer != region), region)
        self._current = Element(
            tag,
            name_tokens,
            parent,
            parent.box,
            parent.depth + 1,
            regions,
            is_link=parent.is_link or tag == "a",
            is_mute=parent.is_mute or is_hidden or tag in NON_TEXT_TAGS,
            first=len(self.blocks),
        )
        self._open[tag].append(self._current)

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop().end = len(self.blocks)
            self._current = self._current.parent
        if self._holder is None:
            self._fork_depth = min(self._fork_depth, self._current.depth)

    def _end_block(self) -> None:
        if self._holder is not None:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(text, self._holder, self._link_words, self._fork_depth)
            )
            self._holder, self._link_words, self._fork_depth = (
                None,
                0,
                self._current.depth,
            )
        self._pieces.clear()


def split_blocks(page: str) -> list[Block]:
    """Return the page's blocks in order, with character references decoded and whitespace collapsed.

    Scripts, styles, comments and hidden elements are skipped. Malformed HTML never raises an error.
    """
    parser, position = _BlockParser(), 0
    for match in _MARKUP_RE.finditer(page):
        if match.start() > position:
            parser.text(page[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(page[position:])
    return parser.finish()
