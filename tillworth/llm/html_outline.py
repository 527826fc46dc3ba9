"""A lenient, non-recursive HTML parser that extracts a page's text blocks and subtree hashes."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import count
from typing import NamedTuple

import xxhash

from tillworth.llm.html_hints import (
    PROSE,
    Hint,
    classify_element,
    names,
    parse_attributes,
)

# HTML elements, grouped by how they segment a page's text.
_BLOCKS = PROSE | names(
    "html body main article section div header footer nav aside menu form fieldset legend dialog details summary "
    "figure figcaption address center hgroup"
)
_BREAKS = names("br hr")
_VOID = names("area base col embed img input link meta param source track wbr")
_CONTROLS = names("input button select")
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | [!?][^>]*+>?
        | (script|style|title|textarea|noscript|template|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# Truncates long numeric character references: eight significant digits already exceed the Unicode range, and Python
# refuses to parse integers with thousands of digits.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """The text between two block-level tags.

    ``mass`` is the number of characters outside links. ``part`` is the index of the nearest enclosing element with a
    hint, and ``article`` is the number of the outermost enclosing article element. Each is 0 if there is none.
    """

    text: str
    mass: int
    part: int
    article: int
    in_main: bool
    is_headline: bool


@dataclass(slots=True)
class Part:
    """A hinted element, with the index of its nearest hinted ancestor and the number of form controls directly in it."""

    hint: Hint | None
    parent: int
    n_controls: int = 0


class Subtree(NamedTuple):
    """A block-level element that contains text, spanning the blocks from ``first`` to ``end`` (exclusive).

    ``in_story`` is true within a main or article element. Elsewhere, an element with a class, id or hint also has a
    ``shape``, a structural hash that ignores the text.
    """

    hash: int
    in_story: bool
    shape: int | None
    first: int
    end: int


@dataclass(slots=True)
class _Element:
    tag: str
    part: int = 0
    article: int = 0
    in_main: bool = False
    first: int = 0
    name: str = ""
    contents: list[str] = field(default_factory=list)
    shapes: list[str] = field(default_factory=list)

    @property
    def in_story(self) -> bool:
        return self.in_main or self.article > 0


class Outline:
    """A page parsed into ``blocks``, ``parts`` and ``subtrees``. Part 0 is the page itself.

    A subtree's hash covers its block tags and text but not attributes or inline tags, so a menu hashes the same
    whichever entry is highlighted. Unmatched end tags are ignored, and unclosed elements close with their parent.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.parts = [Part(None, 0)]
        self.subtrees: list[Subtree] = []
        self._article_numbers = count(1)
        self._open = [_Element("")]
        self._n_open = Counter()
        self._text: list[str] = []
        self._in_link = False
        self._in_code = False
        self._link_chars = 0
        self._muted_by: list[str] = []
        self._muted_in: _Element | None = None
        tokens = iter(
            _MARKUP.split(_LONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
        )
        self._add_text(next(tokens))
        for _, slash, tag, attribute_text, text in zip(*[tokens] * 5, strict=True):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attribute_text)
            if text:
                self._add_text(text)
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._muted_by:
            self._text.append(unescape(text))
            self._link_chars += len(self._text[-1].strip()) if self._in_link else 0

    def _start(self, tag: str, attribute_text: str) -> None:
        attributes = parse_attributes(attribute_text)
        parent = self._open[-1]
        if tag in _CONTROLS and attributes.get("type", "").lower() != "hidden":
            self.parts[parent.part].n_controls += 1
        if tag in _BREAKS:
            self._flush()
        elif tag in _BLOCKS:
            self._start_block(tag, attributes)
        elif self._muted_by:
            self._muted_by += [tag] * (tag == self._muted_by[0])
        elif tag == "code":
            self._in_code = True
        elif self._hint(tag, attributes, parent) in (Hint.FURNITURE, Hint.BARRED):
            if tag not in _VOID and not attribute_text.endswith("/"):
                self._muted_by, self._muted_in = [tag], parent
        elif tag == "a":
            self._in_link = "href" in attribute_text.lower()

    def _start_block(self, tag: str, attributes: dict[str, str]) -> None:
        self._flush()
        while self._open[-1].tag == "p" or self._open[
            -1
        ].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close()
        parent = self._open[-1]
        is_main = tag == "main" or attributes.get("role", "").lower() == "main"
        article = parent.article or (
            next(self._article_numbers) if tag == "article" else 0
        )
        element = _Element(
            tag,
            0 if is_main else parent.part,
            article,
            is_main or parent.in_main,
            len(self.blocks),
        )
        if hint := self._hint(tag, attributes, element):
            self.parts.append(Part(hint, element.part))
            element.part = len(self.parts) - 1
        if hint or "class" in attributes or "id" in attributes:
            element.name = f"{attributes.get('class', '')}#{attributes.get('id', '')}"
        self._open.append(element)
        self._n_open[tag] += 1

    def _hint(
        self, tag: str, attributes: dict[str, str], context: _Element
    ) -> Hint | None:
        return classify_element(
            tag,
            attributes,
            context.in_story,
            self._in_code or bool(self._n_open.get("pre")),
        )

    def _end(self, tag: str) -> None:
        if self._muted_by and tag == self._muted_by[0]:
            self._muted_by.pop()
        elif tag == "a":
            self._in_link = False
        elif tag == "code":
            self._in_code = False
        elif self._n_open.get(tag):
            while self._close() != tag:
                pass

    def _close(self) -> str:
        self._flush()
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        self._in_link = self._in_code = False
        if element is self._muted_in:
            self._muted_by = []
        if element.contents:
            # Deduplicate item shapes so that a list's structural hash does not depend on its length.
            shapes = (
                sorted(set(element.shapes))
                if element.tag in ("ul", "ol")
                else element.shapes
            )
            digest = _hash(element.tag, *element.contents)
            shape = _hash("", element.tag, element.name, *shapes)
            subtree_shape = shape if element.name and not element.in_story else None
            self.subtrees.append(
                Subtree(
                    digest,
                    element.in_story,
                    subtree_shape,
                    element.first,
                    len(self.blocks),
                )
            )
            if self._open:
                self._open[-1].contents.append(f"<{digest}>")
                self._open[-1].shapes.append(str(shape))
        return element.tag

    def _flush(self) -> None:
        if not self._text:
            return
        text = " ".join("".join(self._text).split())
        element = self._open[-1]
        if text:
            non_link_chars = max(len(text) - self._link_chars, 0)
            self.blocks.append(
                Block(
                    text,
                    non_link_chars,
                    element.part,
                    element.article,
                    element.in_main,
                    element.tag == "h1",
                )
            )
            element.contents.append(text)
        self._text, self._link_chars = [], 0


def _hash(*values: str) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(values).encode()) >> 1
