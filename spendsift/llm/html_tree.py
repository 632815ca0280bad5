"""Fault-tolerant HTML parsing into a tree of block elements with text blocks as leaves."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

from spendsift.llm.batches import lengths_to_offsets

# Block-level tags by node kind. All other elements are inline; the text of an inline element with a
# boilerplate hint is split from its block into a separate "phrase" node.
TAGS_BY_KIND = {
    "text": "",
    "phrase": "",
    "page": "",
    "article": "article",
    "main": "main",
    "section": "section",
    "box": "div center details fieldset",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "form": "form",
    "list": "ul ol dl",
    "item": "li dt dd",
    "paragraph": "p pre blockquote figure figcaption caption",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup summary legend",
    "header": "header",
    "footer": "footer address",
    "menu": "nav menu",
    "aside": "aside dialog",
}
# Keywords in an element's class, id or role, by hint category. The model learns their weights.
HINT_KEYWORDS = {
    "content": "article body content entry main post story text",
    "menu": (
        "breadcrumb breadcrumbs links menu nav navbar navigation pager pagination skip toc topnav"
    ),
    "header": "head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": (
        "ad ads adsbygoogle advert advertisement advertising adverts anuncio anzeige banner promo"
        " pubblicita publicidad publicidade publicite reklame sponsor sponsored werbung"
    ),
    "comment": (
        "comentarios comment commentaires commenti commentlist comments discussion disqus"
        " kommentare replies reply respond responses thread"
    ),
    "action": "login newsletter search share sharing signup social subscribe tags",
}
# Hint keywords that also appear in section titles and style names.
_AMBIGUOUS_WORDS = set(
    "advertising alert bottom discussion head legal links notice overlay popular rail related reply"
    " respond responses search sharing side skip social tags thread top trending".split()
)
# Generic words that do not affect a name's hints.
_FILLER_WORDS = set(
    "area articles bar block box button buttons col column container form global inner item items"
    " left list outer page panel posts primary right section site slot unit wrap wrapper".split()
)
KIND_IDS = {kind: kind_id for kind_id, kind in enumerate(TAGS_BY_KIND)}
_KIND_BY_TAG = {
    tag: KIND_IDS[kind] for kind, tags in TAGS_BY_KIND.items() for tag in tags.split()
}
_HINT_BY_WORD = {
    word: 1 << n
    for n, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
# The `HINT_KEYWORDS` bits are followed by two bits for weak hints: an ambiguous id such as
# `discussion`, and a name that also contains unknown words, such as `related-work`.
_VAGUE_ID, _VAGUE_NAME, _IN_LINK, _UNSEEN = (
    1 << len(HINT_KEYWORDS) + n for n in range(4)
)
HINT_BITS = len(HINT_KEYWORDS) + 2
_ALL_HINTS_MASK = (1 << HINT_BITS) - 1
# Every `HINT_KEYWORDS` category except the first ("content") indicates boilerplate.
BOILERPLATE_HINTS_MASK = (1 << len(HINT_KEYWORDS)) - 2

_BREAK_TAGS = {"br", "hr"}
_EMPTY_TAGS = {
    *"area base body col embed head html img input link meta param source track wbr".split(),
    *_BREAK_TAGS,
}
_CONTROL_TAGS = {"button", "input", "select"}
_NON_TEXT_TAGS = {
    "audio",
    "button",
    "canvas",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
# Open elements that each start tag implicitly closes. Every block element closes a `p`.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SPACES = re.compile(r"\s+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Capture at most 8 digits: that already exceeds any code point, and `int` rejects very long input.
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class Forest(NamedTuple):
    """Nodes of multiple pages in document order, so a subtree is the slice from a node to `stop`.

    Roots have `parent` -1. Only leaves have `texts`, `chars` and `link_chars`; `controls` counts
    the form controls in a node's subtree. When a phrase splits a block, `continues` is set on each
    leaf after the first, and the block's leaves keep their leading and trailing spaces.
    """

    page: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    continues: np.ndarray
    controls: np.ndarray
    stop: np.ndarray
    texts: np.ndarray

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.stop] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        closed_sums = np.bincount(self.stop, values, len(values) + 1)[:-1]
        return np.cumsum(values - closed_sums).astype(np.int64)

    def is_a(self, *kinds: str) -> np.ndarray:
        return np.isin(self.kind, [KIND_IDS[kind] for kind in kinds])

    @property
    def root(self) -> np.ndarray:
        return np.flatnonzero(self.depth == 0)[self.page]


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse pages into block trees, skipping anything a browser would not render as text."""
    nodes: list[list[int]] = []
    texts: list[str] = []
    for page_index, html in enumerate(pages):
        _PageParser(page_index, nodes, texts).read(html)
    columns = np.array(nodes, np.int64).reshape(-1, len(Forest._fields) - 1).T
    return _prune_redundant_nodes(Forest(*columns, np.array(texts, object)))


def _prune_redundant_nodes(forest: Forest) -> Forest:
    """Drop elements without text, and hintless wrappers that contain all of their parent's text."""
    chars = forest.below(forest.chars)
    is_wrapper = (
        forest.is_a("box", "section")
        & (forest.hints == 0)
        & (chars == chars[forest.parent])
    )
    keep_mask = forest.is_a("page") | ((chars > 0) & ~is_wrapper)
    nearest_kept = np.where(keep_mask, np.arange(len(keep_mask)), forest.parent)
    while (nearest_kept != nearest_kept[nearest_kept]).any():
        nearest_kept = nearest_kept[nearest_kept]
    new_indices = lengths_to_offsets(keep_mask)
    reindexed = forest._replace(
        parent=np.where(
            forest.parent < 0, -1, new_indices[nearest_kept[forest.parent]]
        ),
        depth=forest.above(keep_mask) - 1,
        controls=forest.below(forest.controls),
        stop=new_indices[forest.stop],
    )
    return Forest(*(column[keep_mask] for column in reindexed))


_DEPTH, _CONTROL_COUNT, _STOP = map(Forest._fields.index, ("depth", "controls", "stop"))


class _OpenElement(NamedTuple):
    """An open element, with the node and stack index of its nearest block (possibly itself).

    For `block_place`, non-text elements such as buttons count as blocks, so tags inside them cannot
    close an enclosing paragraph.
    """

    tag: str
    node: int
    block_place: int
    flags: int


class _PageParser:
    def __init__(self, page: int, nodes: list[list[int]], texts: list[str]):
        self.page = page
        self.nodes = nodes
        self.texts = texts
        self.stack = [_OpenElement("", self._add(-1, KIND_IDS["page"], 0), 0, 0)]
        self.places: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self.pieces: list[tuple[str, int]] = []

    def read(self, html: str) -> None:
        tokens = iter(
            [*_MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}")), *[None] * 4]
        )
        for text, _, is_end_tag, tag, attributes in zip(*[tokens] * 5):
            if text and not self.stack[-1].flags & _UNSEEN:
                decoded = (
                    unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
                self.pieces.append((decoded, self.stack[-1].flags))
            if tag and is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_text_block()
        self._close_from(0)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _CONTROL_TAGS:
            self.nodes[self.stack[-1].node][_CONTROL_COUNT] += 1
        if tag in _BREAK_TAGS:
            self._end_text_block()
        if tag in _EMPTY_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        flags = (_parse_attribute_flags(attributes) if attributes else 0) | _UNSEEN * (
            tag in _NON_TEXT_TAGS
        )
        if tag in _KIND_BY_TAG:
            while self.stack[self.stack[-1].block_place].tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close_from(self.stack[-1].block_place)
            if not flags & _UNSEEN:
                self._end_text_block()
            _, parent, _, inherited_flags = self.stack[-1]
            node = self._add(parent, _KIND_BY_TAG[tag], flags & _ALL_HINTS_MASK)
            element = _OpenElement(
                tag, node, len(self.stack), (inherited_flags | flags) & ~_ALL_HINTS_MASK
            )
        else:
            if tag in ("a", "button"):
                self._end(tag)
            _, node, block_index, inherited_flags = self.stack[-1]
            block_index = len(self.stack) if tag in _NON_TEXT_TAGS else block_index
            element = _OpenElement(tag, node, block_index, inherited_flags | flags)
        self.places[tag].append(len(self.stack))
        self.stack.append(element)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its descendants.

        As an exception, a visible inline element stays open if it contains an open block.
        """
        if stack_indices := self.places[tag]:
            is_visible_inline = (
                tag not in _KIND_BY_TAG
                and not self.stack[stack_indices[-1]].flags & _UNSEEN
            )
            if not is_visible_inline or stack_indices[-1] > self.stack[-1].block_place:
                self._close_from(stack_indices[-1])
        elif tag in ("p", "br"):
            self._end_text_block()

    def _close_from(self, stack_index: int) -> None:
        while len(self.stack) > stack_index:
            if self.stack[-1].tag in _KIND_BY_TAG:
                self._end_text_block()
            element = self.stack.pop()
            self.places[element.tag].pop()
            self.nodes[element.node][_STOP] = len(self.nodes)

    def _end_text_block(self) -> None:
        """Flush buffered text to a leaf, or several if it has phrases. No-op in hidden elements."""
        if not self.pieces or self.stack[-1].flags & _UNSEEN:
            return
        runs: list[_TextRun] = []
        whitespace = ""
        for fragment, flags in self.pieces:
            if not fragment.strip():
                whitespace += fragment
                continue
            if runs and (flags ^ runs[-1].hints) & BOILERPLATE_HINTS_MASK:
                runs[-1].pieces.append(whitespace)
                runs.append(_TextRun())
            elif not runs:
                runs.append(_TextRun())
            runs[-1].add(whitespace + fragment, flags)
            whitespace = ""
        for i, run in enumerate(runs):
            raw_text = "".join(run.pieces)
            text = (
                " ".join(raw_text.split())
                if len(runs) == 1
                else _SPACES.sub(" ", raw_text)
            )
            kind = KIND_IDS[
                (
                    "phrase"
                    if len(runs) > 1 and run.hints & BOILERPLATE_HINTS_MASK
                    else "text"
                )
            ]
            link_chars = min(run.link_chars, len(text))
            self._add(
                self.stack[-1].node, kind, run.hints, text, link_chars, continues=i > 0
            )
        self.pieces = []

    def _add(
        self,
        parent: int,
        kind: int,
        hints: int,
        text: str = "",
        link_chars=0,
        continues=False,
    ) -> int:
        node = len(self.nodes)
        depth = 0 if parent < 0 else self.nodes[parent][_DEPTH] + 1
        self.nodes.append(
            [
                self.page,
                parent,
                depth,
                kind,
                hints,
                len(text),
                link_chars,
                continues,
                0,
                node + 1,
            ]
        )
        self.texts.append(text)
        return node


class _TextRun:
    """Consecutive text fragments of a block and the hints common to all of them."""

    def __init__(self):
        self.pieces: list[str] = []
        self.hints, self.link_chars = _ALL_HINTS_MASK, 0

    def add(self, fragment: str, flags: int) -> None:
        self.pieces.append(fragment)
        self.hints &= flags
        self.link_chars += len(fragment.strip()) if flags & _IN_LINK else 0


def _parse_attribute_flags(attributes: str) -> int:
    flags = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for token in value.split():
                flags |= _parse_name_hints(token, is_id=name == "id")
        elif name == "href":
            flags |= _IN_LINK
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            flags |= _UNSEEN
    return flags


def _parse_name_hints(name: str, is_id: bool) -> int:
    """Return the hint bitmask for a class, id or role name.

    A boilerplate keyword is downgraded to a weak hint if at least two of these hold: the keyword is
    ambiguous; the name also has unknown words; the name is an id (often generated from a heading).
    """
    words = [word.lower() for word in _NAME_PART.findall(name)]
    hints = 0
    has_unknown = any(
        word not in _HINT_BY_WORD and word not in _FILLER_WORDS for word in words
    )
    for word in _HINT_BY_WORD.keys() & words:
        if (
            _HINT_BY_WORD[word] & BOILERPLATE_HINTS_MASK
            and (word in _AMBIGUOUS_WORDS) + has_unknown + is_id > 1
        ):
            hints |= _VAGUE_NAME if has_unknown else _VAGUE_ID
        else:
            hints |= _HINT_BY_WORD[word]
    return hints
