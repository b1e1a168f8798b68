"""A page's text as runs that know their place in its style tree.

Only elements that lay out a page, or that carry a class, an id or a role, are
nodes of the tree. Paragraphs, lists, headings and the like belong to the node
around them, so pages made from one template have the same tree.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML elements by what they mean for the text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
PHRASING = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var img wbr br".split()
)
LAYOUT = frozenset("html body div section article main nav header footer aside form dialog center search fieldset details".split())
CELLS = frozenset(["td", "th"])
CLOSES_P = LAYOUT | frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl menu pre blockquote address figure figcaption table hr hgroup summary".split())
# An element that ends when one of the same kind begins, unless one of those after it lies between.
SIBLINGS = {
    **dict.fromkeys(["li"], (("li",), ("ul", "ol", "menu"))),
    **dict.fromkeys(["dt", "dd"], (("dt", "dd"), ("dl",))),
    **dict.fromkeys(["td", "th"], (("td", "th"), ("table", "tr"))),
    **dict.fromkeys(["tr"], (("tr",), ("table",))),
    **dict.fromkeys(["thead", "tbody", "tfoot"], (("thead", "tbody", "tfoot"), ("table",))),
    **dict.fromkeys(["option"], (("option",), ("select",))),
}

# Elements and roles that never hold a page's main text.
NEVER = frozenset(
    "head script style title textarea iframe noscript noembed noframes template object svg math canvas audio video map select button "
    "datalist nav footer aside dialog menu search".split()
)
NEVER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar tablist".split())
# Words in a class or id that mark a branch beside the main text.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert "
    "popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar topbar sidebar footer masthead comment "
    "comments commentlist disqus respond reply replies share sharing social follow newsletter subscribe signup login search related "
    "recommended widget copyright".split()
)
ENTRY_CLASSES = frozenset("post entry article hentry content story".split())

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>?""", re.DOTALL
)
_ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role|itemprop|hidden|aria-hidden|style)(?![\w-])(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Run(NamedTuple):
    node: int
    block: int
    text: str
    linked: bool


class Node:
    """An element of the style tree."""

    __slots__ = ("beside", "entry", "holds_entry", "key", "never", "parent", "shape")

    def __init__(self, parent: int, key: int, never: bool, beside: bool, entry: bool):
        self.parent, self.key, self.never, self.beside, self.entry = parent, key, never, beside, entry
        self.holds_entry = False
        self.shape = 0


def hash_text(text: str) -> int:
    """A 64-bit hash of a text, the same in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=1 << 16)
def hashed(*parts: object) -> int:
    """``hash_text`` of a few small values."""
    return hash_text(repr(parts))


def _attributes(raw: str) -> dict[str, str]:
    return {name.lower(): unescape(value.strip("\"'")) for name, value in _ATTRIBUTE.findall(raw)} if raw and not raw.isspace() else {}


class Page:
    """``nodes`` of the style tree (parents first) and ``runs`` of text of one page.

    Follows the rules of HTML for elements that end without an end tag. Malformed
    markup never fails: what can't be a tag is text.
    """

    def __init__(self, html: str):
        self.nodes = [Node(0, 0, False, False, False)]
        self.runs: list[Run] = []
        self.block = 0
        self.open: list[tuple[str, int]] = []
        self.count: dict[str, int] = {}
        at, end = 0, len(html)
        while at < end:
            found = _TOKEN.search(html, at)
            self._text(html[at : found.start()] if found else html[at:])
            if found is None:
                break
            at = found.end()
            closing, name, raw = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
            if not name:
                continue
            name = name.lower()
            if closing:
                self._end(name)
                continue
            self._start(name, raw)
            if name in RAW:
                close = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                at = close.start() if close else end

    def _text(self, text: str) -> None:
        node = self.open[-1][1] if self.open else 0
        if text and not self.nodes[node].never:
            self.runs.append(Run(node, self.block, unescape(text) if "&" in text else text, self.count.get("a", 0) > 0))

    def _close(self, names: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        """End the innermost open element of ``names`` with all inside it, unless one of ``within`` lies between."""
        for name in names:
            if self.count.get(name):
                break
        else:
            return
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name in names:
                for gone, _ in self.open[i:]:
                    self.count[gone] -= 1
                del self.open[i:]
                return
            if name in within:
                return

    def _end(self, name: str) -> None:
        if name not in PHRASING:
            self.block += name not in CELLS
        # Inline end tags don't end the blocks around them, and nothing reaches out of a table cell.
        self._close((name,), () if name in ("table", "tr", "td", "th", "body", "html") else ("td", "th", *(("p", "div") if name in PHRASING else ())))

    def _start(self, name: str, raw: str) -> None:
        if name in CLOSES_P:
            self._close(("p",), ("td", "th", "button"))
        if name in SIBLINGS:
            self._close(*SIBLINGS[name])
        if name == "a":
            self._close(("a",), ("td", "th"))
        if name in CELLS or name == "br":
            self._text(" ")
        elif name not in PHRASING:
            self.block += 1
        if name in VOID:
            return
        parent = self.open[-1][1] if self.open else 0
        inside = self.nodes[parent].never
        self.open.append((name, parent if inside else self._node(parent, name, _attributes(raw))))
        self.count[name] = self.count.get(name, 0) + 1

    def _node(self, parent: int, name: str, given: dict[str, str]) -> int:
        """The node that an element's text belongs to: a new one, or ``parent``."""
        label, role = f"{given.get('class', '')} {given.get('id', '')}", given.get("role", "").lower()
        entry = name in ("article", "main") or role in ("main", "article") or "articleBody" in given.get("itemprop", "")
        if name == "h1":
            self._mark_entry(parent)
        if not (name in LAYOUT or name in NEVER or given):
            return parent
        words = {w.lower() for w in _WORD.findall(label)}
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or bool(_HIDDEN.search(given.get("style", "")))
        beside = bool(words & BESIDE) and name not in ("html", "body") and not (entry and words & ENTRY_CLASSES)
        never = name in NEVER or role in NEVER_ROLES or hidden
        style = (name, role, tuple(sorted(words)))
        above = self.nodes[parent]
        node = Node(parent, hashed(above.key, style), never, beside or name in ("form", "header"), entry and not beside)
        above.shape = hashed(above.shape, style)
        self.nodes.append(node)
        if node.entry and not never:
            self._mark_entry(parent)
        return len(self.nodes) - 1

    def _mark_entry(self, node: int) -> None:
        while not self.nodes[node].holds_entry:
            self.nodes[node].holds_entry = True
            node = self.nodes[node].parent

    def kept(self) -> list[int]:
        """Per node, the topmost article or main element around it (0 if none), or -1 where the main text can't be."""
        out = [0]
        for i, node in enumerate(self.nodes[1:], 1):
            around = out[node.parent]
            if around < 0 or node.never or (node.beside and not node.holds_entry):
                out.append(-1)
            else:
                out.append(around or (i if node.entry else 0))
        return out
