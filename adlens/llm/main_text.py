"""The main text of web pages, found by composite text density.

An article has many characters for each tag and few of them in links.  Parts
that mark themselves as menus, adverts and the like are left out first, unless
they hold an article or most of the text.  The
density of every other element then says where the article is: the element whose
children have the largest sum of densities is its core.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from math import e, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import scan_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Start tags that end an open element of the named kinds, up to the element that holds them.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table article section div main body td th blockquote aside nav".split())

LEFT_OUT = frozenset("head title script style template noscript nav footer aside form button select textarea iframe "
                     "object svg canvas dialog menu".split())
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form".split())
# Words in class names and ids of parts that do not belong to an article.
HINTS = frozenset("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner comment "
                  "comments disqus sidebar nav navbar navigation menu breadcrumb breadcrumbs footer cookie cookies "
                  "consent gdpr notice popup modal overlay newsletter subscribe signup login share sharing social "
                  "related recommended widget masthead toolbar pagination skip".split())
# Words that may stand beside them in such names; with others the name tells of something else.
PLAIN_WORDS = frozenset("area bar block body bottom box button buttons container content group header icons inline inner "
                        "item items left link links list message panel right section slot top unit wrap wrapper".split())
COMMENTS = frozenset("comment comments disqus".split())
WRAPPER = re.compile(r"(?:has|with|no|is)[-_]")
HEADINGS = frozenset("h1 h2 h3".split())
WHOLE = frozenset(("article", "main"))
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())
TITLED = frozenset("section h1 h2 h3 h4 h5 h6".split())
COMMENT_END = re.compile(r"(?<=<!--)-?>|--!?>")


class Page(HTMLParser):
    """The elements of a page in page order, and the pieces of text with the element that holds them.

    An element and all below it have consecutive numbers.  A piece ``None``
    marks the edge of a block.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.ends = ["body"], [0], [1]
        self.pieces: list[tuple[int, str | None]] = []
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.dropping = 0  # depth of ``open`` at which a part left out began
        self.hinted: dict[int, bool] = {}  # elements named like parts to leave out; whether like comments
        self.feed(html)
        self.close()
        self.leave(1)
        if self.hinted:
            self.drop_hinted()

    def leave(self, depth: int) -> None:
        """Close the elements at and beyond a depth."""
        for node in self.open[depth:]:
            self.ends[node] = len(self.tags)
            self.open_tags[self.tags[node]] -= 1
            if self.tags[node] not in INLINE:
                self.pieces.append((self.parents[node], None))
        del self.open[depth:]
        if depth <= self.dropping:
            self.dropping = 0
        self.ends[0] = len(self.tags)

    def unwanted(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in LEFT_OUT:
            return True
        if tag in ("html", "body", *WHOLE):
            return False
        inside = any(self.open_tags[whole] for whole in WHOLE)
        if tag == "header":
            return not inside
        for key, value in attrs:
            value = (value or "").lower()
            if key == "hidden" or key == "role" and value in LEFT_OUT_ROLES:
                return True
        return False

    def note_hints(self, node: int, attrs: list[tuple[str, str | None]]) -> None:
        """Remember an element whose class or id has a word of ``HINTS``."""
        inside = any(self.open_tags[whole] for whole in WHOLE)
        names = [set(filter(None, re.split(r"[^a-z]+", name))) for key, value in attrs if key in ("class", "id")
                 for name in (value or "").lower().split() if not WRAPPER.match(name)]
        words = {word for name in names if not inside or name <= HINTS | PLAIN_WORDS for word in name}
        if not HINTS.isdisjoint(words) or "header" in words and not inside:
            self.hinted[node] = not COMMENTS.isdisjoint(words)

    def drop_hinted(self) -> None:
        """Leave out hinted elements, but none that hold an article or most of the unlinked text around them.

        Headings and sections inside an article are often named after their
        titles, so their names say nothing.  Comments may be longer than the article.
        """
        n = len(self.tags)
        wholes = [i for i in range(n) if self.tags[i] == "article" and i not in self.hinted]
        wholes = wholes or [i for i in range(n) if self.tags[i] == "main"]
        known, around, linked = set(wholes), [0] * n, [False] * n
        for i in range(1, n):
            parent = self.parents[i]
            around[i] = around[parent] or (parent if parent in known else 0)
            linked[i] = linked[parent] or self.tags[i] == "a"
        sums = [0] * (n + 1)
        for node, piece in self.pieces:
            if piece and not linked[node]:
                sums[node + 1] += len("".join(piece.split()))
        sums = list(accumulate(sums))
        size = lambda node: sums[self.ends[node]] - sums[node]
        gone = bytearray(n)
        for node, comments in self.hinted.items():
            next_whole = bisect_right(wholes, node)
            if (gone[node] or self.tags[node] in WHOLE or next_whole < len(wholes) and wholes[next_whole] < self.ends[node]
                    or around[node] and self.tags[node] in TITLED
                    or 2 * size(node) > size(around[node]) and not (comments and wholes)):
                continue
            gone[node:self.ends[node]] = b"\1" * (self.ends[node] - node)
        self.pieces = [(node, piece) for node, piece in self.pieces if piece is None or not gone[node]]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag == "br":
            self.handle_data(" ")
        if tag in CLOSES:
            self.end_open(CLOSES[tag], HOLDERS - {"td", "th"} if tag == "tr" else HOLDERS - CLOSES[tag])
        elif tag not in INLINE:
            self.end_open({"p"}, HOLDERS)
        node = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.ends.append(node + 1)
        if tag not in INLINE:
            self.pieces.append((self.open[-1], None))
        if tag not in VOID:
            self.open.append(node)
            self.open_tags[tag] += 1
            if not self.dropping and self.unwanted(tag, attrs):
                self.dropping = len(self.open) - 1
            if not self.dropping and attrs:
                self.note_hints(node, attrs)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes no HTML element

    def end_open(self, kinds: set[str], holders: frozenset[str]) -> None:
        """Close the innermost open element of some kinds, unless a holder stands before it."""
        if not any(self.open_tags[kind] for kind in kinds):
            return None
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in kinds:
                return self.leave(depth)
            if tag in holders:
                return None
        return None

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID and tag not in ("html", "body"):
            # An inline end tag never closes a block, and no stray one leaves its holder.
            self.end_open({tag}, HOLDERS if tag in INLINE or tag in CLOSES or tag == "p" else frozenset())

    def parse_comment(self, i: int, report: int = 1) -> int:
        """End of the comment at ``i``; one that is never closed takes the rest of the page, as in browsers."""
        end = COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![`` begins a comment that the next ``>`` ends, as in browsers."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_data(self, data: str) -> None:
        if not self.dropping:
            self.pieces.append((self.open[-1], data))


def densities(page: Page) -> list[float]:
    """Characters per tag of every element, lowered where many of them stand in links."""
    n = len(page.tags)
    chars, linked, below, links = [0] * n, [0] * n, [0] * n, [0] * n
    for node, piece in page.pieces:
        if piece:
            chars[node] += len(piece) - piece.count(" ")
    for node in range(n - 1, 0, -1):
        if page.tags[node] == "a":
            linked[node] = chars[node]
            links[node] += 1
        parent = page.parents[node]
        chars[parent] += chars[node]
        linked[parent] += linked[node]
        below[parent] += below[node] + 1
        links[parent] += links[node]
    share = linked[0] / max(chars[0], 1)
    found = []
    for c, lc, t, lt in zip(chars, linked, below, links):
        t = max(t, 1)
        base = log(c / max(c - lc, 1) * lc + share * c + e)
        ratio = c / max(lc, 1) * t / max(lt, 1)
        found.append(c / t * log(ratio) / log(base) if c and ratio > 1 and base > 1 else c / t if c and not lc else 0.0)
    return found


def selected(page: Page) -> bytearray:
    """For every element, whether its text belongs to the article."""
    density, tags, parents, ends = densities(page), page.tags, page.parents, page.ends
    n = len(density)
    taken, sums = bytearray(n), [0.0] * n
    for node in range(1, n):
        sums[parents[node]] += density[node]
    core = max(range(n), key=sums.__getitem__)
    path = [core]
    while path[-1]:
        path.append(parents[path[-1]])
    whole = next((node for node in path if tags[node] in WHOLE), None)
    if whole is not None:
        parts = [whole]
    else:
        # Other blocks, plain paragraphs too, belong to the article if they are as dense as
        # the thinnest element between the core and the body.  A block of no kind that
        # is much thinner than those in the core is a line at the page's edge.
        threshold, around = min(density[node] for node in path), set(path)
        inner = sorted(density[node] for node in range(core + 1, ends[core]) if parents[node] == core and density[node])
        usual = inner[len(inner) // 2] / 2 if inner else 0.0
        parts, node = [], 1
        while node < n:
            least = threshold if tags[node] in PARAGRAPHS else max(threshold, usual)
            if node == core or density[node] >= least and density[node] and node not in around and tags[node] not in INLINE:
                parts.append(node)
                node = ends[node]
            else:
                node += 1
        if not core:
            parts = parts or [0]
            taken[0] = 1  # text of the page itself
        # What stands between two parts goes with them if it is a paragraph, a heading or the like.
        first, last = parts[0], parts[-1]
        for node in range(first, last):
            if parents[node] in around and tags[node] in PARAGRAPHS:
                parts.append(node)
        node = ends[last]
        while node < n and parents[node] == parents[last] and tags[node] in PARAGRAPHS:
            parts.append(node)
            node = ends[node]
    # Headings right before the article are its titles.
    first = min(parts)
    for node in range(first - 1, parents[first], -1):
        if parents[node] == parents[first]:
            if tags[node] not in HEADINGS:
                break
            parts.append(node)
    for node in parts:
        taken[node:ends[node]] = b"\1" * (ends[node] - node)
    if whole is None:
        for node in range(core + 1, ends[core]):  # a block of links alone is a menu
            if parents[node] == core and not density[node] and tags[node] not in INLINE | PARAGRAPHS:
                taken[node:ends[node]] = bytes(ends[node] - node)
    return taken


def main_text(html: str) -> tuple[str, int]:
    """The article's text, a line for each block, and its length."""
    page = Page(html)
    taken = selected(page)
    blocks, block = [], []
    for node, piece in [*page.pieces, (0, None)]:
        if piece is None:
            if line := " ".join("".join(block).split()):
                blocks.append(line)
            block = []
        elif taken[node]:
            block.append(piece)
    text = "\n".join(blocks)
    return text, len(text)


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: page id, ``url``, ``text`` and ``n_chars``, its code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out.  White space inside a block becomes one
    space; blocks are joined by line breaks.  A page without text, an empty or
    a missing one gives the empty text.
    """
    rows = pages.select(F.struct(F.col(id_col).alias("id"), F.col(url_col).alias("url")).alias("page"),
                        F.col(html_col).alias("html"))
    found = scan_texts(rows, "page", "html", main_text, "text string, n_chars long")
    return found.select(F.col("page.id").alias(id_col), F.col("page.url").alias("url"), "text", "n_chars")
