"""Parse an HTML page into text blocks and the tree of block-level elements that contain them."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# HTML tags that group content, hold a single text block, or semantically mark non-article content.
CONTAINER_TAGS = frozenset(
    "article body center details div dl figure main ol section table ul".split()
)
BLOCK_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th tr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog fieldset footer form header label menu nav select svg template".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
# Start tags mapped to the open elements they implicitly close. Any block-level tag also closes a paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NON_BOILERPLATE_TAGS = frozenset("body h1 h2 h3 h4 h5 h6 main".split())
_STRUCTURAL_TAGS = CONTAINER_TAGS | BLOCK_TAGS | BOILERPLATE_TAGS

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe)(?![\w-]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?"
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_LETTERS_PATTERN = re.compile("[a-z]+")
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{64,};?")


@dataclass(eq=False)
class Element:
    """A block-level element. Its ``label`` combines the tag with the tokens in its class, id and role."""

    tag: str
    label: str
    parent: Element | None
    is_furniture: bool = False
    children: list[str] = field(default_factory=list)


class Block(NamedTuple):
    element: Element
    text: str
    link_chars: int


class Outline:
    """The ``elements`` and ``blocks`` of a page in document order. Accepts any text, including malformed HTML."""

    def __init__(self, page_html: str):
        self.elements = [Element("body", "", None)]
        self.blocks: list[Block] = []
        self._open = self.elements.copy()
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

        parts = _MARKUP_PATTERN.split(_OVERLONG_CHARREF_PATTERN.sub("�", page_html))
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._add_tag(tag.lower(), bool(closing_slash), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._pieces.append(html.unescape(text))
        if self._in_link:
            self._link_chars += len(self._pieces[-1])

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag in _STRUCTURAL_TAGS:
            self._end_block()
            if not is_end_tag:
                self._start_element(tag, attributes)
            elif self._open_tags[tag]:
                while self._end_element() != tag:
                    continue

    def _start_element(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag == "p" or self._open[
            -1
        ].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._end_element()
        label_tokens, is_hidden = _parse_attributes(attributes)
        is_article_header = self._open_tags["article"] and "header" in (
            tag,
            *label_tokens,
        )
        has_boilerplate_keyword = (
            tag not in _NON_BOILERPLATE_TAGS
            and not BOILERPLATE_KEYWORDS.isdisjoint(label_tokens)
        )
        is_boilerplate = (
            is_hidden
            or (tag in BOILERPLATE_TAGS or has_boilerplate_keyword)
            and not is_article_header
        )
        element = Element(
            tag, ".".join([tag, *label_tokens]), self._open[-1], is_boilerplate
        )
        element.parent.children.append(element.label)
        self.elements.append(element)
        if not (tag == "svg" and attributes.endswith("/")):
            self._open.append(element)
            self._open_tags[tag] += 1

    def _end_element(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open[-1], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return an element's class, id and role tokens and whether it is hidden.

    Digits are dropped because they vary between pages.
    """
    if not attributes:
        return [], False
    values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    label_tokens = _LETTERS_PATTERN.findall(
        " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    return label_tokens, "hidden" in values or "display:none" in values.get(
        "style", ""
    ).replace(" ", "")
