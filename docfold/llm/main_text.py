"""The main text of web pages, by rules over their text blocks in two passes.

A page is cut into blocks of text at its block elements.  The first pass decides
the clear cases: blocks in menus, footers, sidebars, adverts, forms or comments, and
blocks that are mostly links, are clutter; long blocks with a natural share of stop
words are text.  The second pass gives every block that is still open, such as a
short paragraph or a heading, the label of the nearest decided one.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.llm.texts import text_udf

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he his in is it not of on or she that the their
they this to was were which will with you
aber als am auch auf aus bei das dass dem den der des die durch ein eine einer er es für hat
ich im ist mit nach nicht noch nur sich sie sind über um und von vor war werden wie wird zu zum
au aux avec ce cette dans de du elle en est et il ils la le les leur mais ne nous ou par pas
plus pour qui sa se ses son sont sur un une
al como con del el ella era esta este ha hay las lo los más muy no o para pero por que su sus
también una y ya
""".split())

# A block of this many characters can be decided by its words.
LONG = 70
# Least share of stop words in running text, and most of a block without any sentence.
STOP_SHARE, FEW_STOPS = 0.2, 0.05
# Share of a block's characters that lie in links, from which it is a menu.
LINK_SHARE = 0.5

# Elements whose content is no text of the page.
SILENT = frozenset("""audio button canvas datalist iframe noscript object script select style svg
template textarea title video""".split())
# Elements that hold clutter as a whole.
CLUTTER = frozenset("aside dialog footer form header menu nav".split())
# Elements that hold what the page is about.
CONTENT = frozenset(["article", "main"])
# Other elements that enclose blocks, and those that only begin a new one.
HOLDERS = frozenset("""address blockquote body center dd details div dl dt fieldset figcaption
figure html li ol section summary table tbody td tfoot th thead tr ul""".split())
BREAKS = frozenset("br h1 h2 h3 h4 h5 h6 hr p pre".split())

# Words in a class, id or role that mark clutter; those of the second list do so even
# around an article, as reader comments are often articles of their own.
HINTS = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb
breadcrumbs complementary consent contentinfo cookie cookies copyright dialog gdpr login masthead
menu modal navbar navigation newsletter notice notification overlay pager pagination popup promo
promoted promotion recommended related search share sharing sidebar signup skyscraper social
sponsor sponsored subscribe subscription teaser toolbar widget""".split())
COMMENTS = frozenset("comment comments commentlist disqus replies reply respond".split())
# Clutter unless it belongs to an article.
PAGE_HINTS = frozenset(["footer", "header"])

_WORD = re.compile(r"[^\W\d_]+")
_HINT = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A tag that the end of the page cuts off is no text.
_CUT_TAG = re.compile(r"</?[A-Za-z][^<>]*\Z")


class Block(NamedTuple):
    """A stretch of text and where it stands: the number of the element that encloses
    it, whether that lies in an article, and whether it lies in clutter."""

    text: str
    links: int
    holder: int
    content: bool
    clutter: bool


class _Holder(NamedTuple):
    tag: str
    number: int
    content: bool
    clutter: bool
    final: bool


class _Blocks(HTMLParser):
    """Collects the blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Holder("", 0, False, False, False)]
        self._count = 0
        self._silent = ""
        self._link = False
        self._parts: list[str] = []
        self._linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            at = self._open[-1]
            self.blocks.append(Block(text, self._linked, at.number, at.content, at.clutter))
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._silent:
            return
        if tag in SILENT:
            self._silent = tag
        elif tag == "a":
            self._link = True
        elif tag in BREAKS:
            self.end_block()
        elif tag in HOLDERS or tag in CLUTTER or tag in CONTENT:
            self.end_block()
            self._count += 1
            self._open.append(self._enter(tag, dict(attrs)))

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> _Holder:
        """The element's place: what it inherits, and what its own name and marks say."""
        around = self._open[-1]
        named = " ".join(attrs.get(k) or "" for k in ("class", "id", "role"))
        marks = {w.lower() for w in _HINT.findall(named)} if tag not in ("html", "body") else set()
        content = around.content or tag in CONTENT
        clutter = around.clutter and (around.final or tag not in CONTENT)
        final = around.final or bool(marks & COMMENTS) or tag in ("aside", "footer", "nav")
        hidden = "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(" ", "")
        clutter = (clutter or final or hidden or bool(marks & HINTS)
                   or (tag in CLUTTER and not (tag == "header" and content))
                   or (not content and bool(marks & PAGE_HINTS)))
        return _Holder(tag, self._count, content, clutter, final)

    def handle_endtag(self, tag: str) -> None:
        if self._silent:
            if tag == self._silent:
                self._silent = ""
        elif tag == "a":
            self._link = False
        elif tag in BREAKS:
            self.end_block()
        elif any(h.tag == tag for h in self._open):
            self.end_block()
            self._link = False
            while self._open.pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._parts.append(data)
            if self._link:
                self._linked += len("".join(data.split()))


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in their order."""
    parser = _Blocks()
    parser.feed(_CUT_TAG.sub("", html or ""))
    parser.close()
    parser.end_block()
    return parser.blocks


def outside_articles(blocks: list[Block]) -> list[Block]:
    """``blocks``, those outside of articles marked as clutter if articles hold most of
    the page's text; pages whose only articles are short teasers stay as they are."""
    sizes = {True: 0, False: 0}
    for b in blocks:
        if not b.clutter:
            sizes[b.content] += len(b.text)
    if sizes[True] <= sizes[False]:
        return blocks
    return [b if b.content else b._replace(clutter=True) for b in blocks]


def first_pass(block: Block) -> bool | None:
    """True for text, False for clutter, None where the block alone does not tell."""
    if block.clutter:
        return False
    letters = len(block.text) - block.text.count(" ")
    if block.links >= LINK_SHARE * letters:
        # Articles may hold a line that is a link; menus outside of them are clutter.
        return None if block.content else False
    if len(block.text) < LONG:
        return None
    found = _WORD.findall(block.text.lower())
    share = sum(w in STOP_WORDS for w in found) / max(len(found), 1)
    if share >= STOP_SHARE:
        return True
    return False if share < FEW_STOPS and not block.content and block.text.isascii() else None


def second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Labels for all blocks: an open one takes that of the nearest decided block, of
    those in the same element if there are any, and the better one of two at the same
    distance.  Where an article has no decided text, its open blocks are text."""
    before = _nearest(blocks, labels, range(len(blocks)))
    after = _nearest(blocks, labels, range(len(blocks) - 1, -1, -1))
    out = []
    for at, (block, label) in enumerate(zip(blocks, labels)):
        if label is None and block.content:
            # All that is clutter in an article was marked as such by its element.
            label = True
        elif label is None:
            near = [n for n in (*before[at], *after[at]) if n is not None]
            same = [n for n in near if blocks[n].holder == block.holder]
            ranked = [(abs(n - at), not labels[n]) for n in same or near]
            label = not min(ranked)[1] if ranked else True
        out.append(label)
    return out


def _nearest(blocks: list[Block], labels: list[bool | None],
             order: range) -> list[tuple[int | None, int | None]]:
    """For each block, the last decided one met before it in this order, and the last
    one in the same element."""
    out: list[tuple[int | None, int | None]] = [(None, None)] * len(blocks)
    last, in_holder = None, {}
    for at in order:
        out[at] = (last, in_holder.get(blocks[at].holder))
        if labels[at] is not None:
            last = in_holder[blocks[at].holder] = at
    return out


def main_text(html: str | None) -> str:
    """The main text of one page: its text blocks, joined by one space."""
    blocks = outside_articles(page_blocks(html))
    keep = second_pass(blocks, [first_pass(b) for b in blocks])
    return " ".join(b.text for b, k in zip(blocks, keep) if k)


def _start() -> Callable[[list[str | None]], pd.DataFrame]:
    return lambda pages: pd.DataFrame({"text": [main_text(p) for p in pages]})


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` without ``html`` and with ``into``, the main text of each page.

    Null and empty pages, and pages without any text, give an empty text.  Each row is
    worked on alone and whole, so repeated rows give repeated results and an empty
    table an empty one.  A column that is already called ``into`` is replaced."""
    take = text_udf("text string", _start)
    others = [F.col(c) for c in pages.columns if c not in (html, into)]
    found: Column = take(F.col(html))["text"]
    return pages.select(*others, found.alias(into))
