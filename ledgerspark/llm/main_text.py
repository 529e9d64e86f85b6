"""The main text of web pages by composite text density.

Each element of a page gets a density: its characters per tag, scaled down the more of
its characters and tags belong to links (menus and link lists). An element's density
sum adds up the densities of its children; running text in many paragraphs makes it
large. The least density on the way from <body> to the densest element is the page's
threshold, and the element with the largest density sum among those that reach it is
the core of the article. The article is the <article> or <main> around the core, or else
the core with the neighbours that reach the threshold too. Elements that can hold no article text (scripts, forms, navigation and the
like) are left out before anything is counted.

A class, id or role such as "sidebar" or "comment-list" is only evidence, and only if it
holds no other words: "share-price" or "login-shell" are subjects. It counts for nothing
inside a line of text, on a heading and on an element that holds the article or most of the page's
unlinked text. Other elements named so cannot be the article; inside it their density
decides, except for adverts, comments and the like, which can be as dense as an article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.rows import prepare


# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never article text.
NO_TEXT = set(
    "annotation applet audio button canvas datalist dialog embed fieldset footer form head iframe input label map menu "
    "meter nav noscript object option progress script select style svg template textarea title video aside".split()
)
# Elements that stay inside a line of text; all others start and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mroot mrow ms msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)
# Words in a class, id or role that hint at no article text.
BOILERPLATE = set(
    "ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies discussion disqus footer form gdpr login menu modal nav navbar "
    "navigation newsletter notice notices notification overlay pagination paywall popup promo promotion recommended "
    "related replies search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar".split()
)
# Words that say no more than which part of a page is meant, as in "comment-list".
LAYOUT = set(
    "area author bar block body bottom box button card center column container content count entry field frame group head "
    "heading icon inline inner input is item items js label large layer layout left link links list main meta middle mobile "
    "module outer page panel part post reader readers right row section site slot small space text thread title top unit user "
    "users view widget wrap wrapper zone".split()
)
# Those of BOILERPLATE that, at the start of a name, mean text of others at any density.
FOREIGN = set(
    "ad ads advert advertisement advertisements adverts comment comments consent cookie cookies disqus gdpr login "
    "newsletter paywall popup promo replies sponsor sponsored subscribe subscription".split()
)
NAMING = BOILERPLATE | LAYOUT | {"header"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Share of the article's density from which a part with such a name is text of the article.
LEAST_SHARE = 0.1
# Elements that an open element of the second set ends, up to the nearest of the third.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
_WORD = re.compile(r"[a-z]+")


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of `pages` (page_id, url, html).

    Blocks of the article are joined by one line feed, white space inside a block is one
    space. A page that is null, empty or has no article text gives an empty string.
    """
    prepare(pages.sparkSession)
    wanted = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    kinds = dict(wanted.dtypes)
    found = wanted.mapInArrow(_extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([article(html.as_py()) for html in batch.column(2)], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])


def article(html: str) -> str:
    """The article text of one page."""
    page = Page()
    page.feed(html)
    page.close()
    return page.article()


class Page(HTMLParser):
    """Elements in page order, each with its parent and its stretch of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._parent, self._tags, self._first, self._end = [-1], ["html"], [0], [0]
        self._open = [0]
        self._count: Counter[str] = Counter()  # open elements by tag
        self._skipped: list[str] = []
        # Elements whose names hint at no article text, and whether that is text of others; elements named as the article.
        self._hinted: dict[int, bool] = {}
        self._titled: list[int] = []
        # Text with its element, or None where a block starts or ends.
        self._text: list[tuple[int, str] | None] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped:
            if tag not in VOID:
                self._skipped.append(tag)
            return
        self._close_implied(tag)
        if tag not in INLINE:
            self._text.append(None)
        if tag in VOID:
            if tag == "br":
                self._text.append((self._open[-1], " "))
            return
        named = {name: value or "" for name, value in attrs}
        if self._has_no_text(tag, named):
            self._skipped.append(tag)
            return
        if named:
            self._judge(tag, named)
        self._parent.append(self._open[-1])
        self._tags.append(tag)
        self._first.append(len(self._text))
        self._end.append(0)
        self._open.append(len(self._tags) - 1)
        self._count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._skipped:
            if tag in self._skipped:
                while self._skipped.pop() != tag:
                    pass
                if not self._skipped:
                    self._text.append(None)
                return
            # The end of an element around the skipped one ends that too.
            if tag in INLINE or tag == "p" or not self._count[tag]:
                return
            self._skipped.clear()
        if not self._count[tag]:
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._tags[self._open[depth]] == tag:
                self._close(depth)
                break

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._text.append((self._open[-1], data))

    def _close_implied(self, tag: str) -> None:
        ends, within = CLOSES.get(tag, (set(), set()))
        if tag not in INLINE:
            ends, within = ends | {"p"}, within | {"table", "td", "th", "button", "object"}
        if not any(self._count[name] for name in ends):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            name = self._tags[self._open[depth]]
            if name in ends:
                self._close(depth)
                break
            if name in within:
                break

    def _close(self, depth: int) -> None:
        for k in self._open[depth:]:
            if self._tags[k] not in INLINE:
                self._text.append(None)
            self._end[k] = len(self._text)
            self._count[self._tags[k]] -= 1
        del self._open[depth:]

    def _in_article(self) -> bool:
        return self._count["article"] + self._count["main"] > 0

    def _has_no_text(self, tag: str, named: dict[str, str]) -> bool:
        if tag in ("html", "body", "article", "main"):
            return False
        if tag in NO_TEXT or tag == "header" and not self._in_article():
            return True
        return "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in named.get("style", "").replace(" ", "")

    def _judge(self, tag: str, named: dict[str, str]) -> None:
        """Note what the names of the element that starts now say about it."""
        if named.get("id") in ("article", "content", "main") or named.get("role") in ("article", "main"):
            self._titled.append(len(self._tags))
        if tag in HEADINGS or tag in INLINE or tag in ("html", "body", "article", "main"):
            return
        names = [_WORD.findall(name) for key in ("class", "id", "role") for name in named.get(key, "").lower().split()]
        names = [name for name in names if NAMING.issuperset(name)]
        words = {word for name in names for word in name}
        if not BOILERPLATE.isdisjoint(words) or "header" in words and not self._in_article():
            self._hinted[len(self._tags)] = any(name and name[0] in FOREIGN for name in names)

    def article(self) -> str:
        self._close(1)
        n = len(self._tags)
        self._end[0] = len(self._text)
        own = [0] * n
        for entry in self._text:
            if entry:
                own[entry[0]] += len("".join(entry[1].split()))
        apart = self._apart(*self._counts(own, {})[:3]) if self._hinted else {}
        chars, links, tags, link_tags = self._counts(own, apart)
        if not chars[0]:
            return ""
        densities = [_density(chars[k], tags[k], links[k], link_tags[k], links[0] / chars[0]) for k in range(n)]
        inside = [True] * n
        sums = [0.0] * n
        for k in range(1, n):
            inside[k] = inside[self._parent[k]] and k not in apart
            if inside[k]:
                sums[self._parent[k]] += densities[k]
        at = max((k for k in range(n) if inside[k]), key=densities.__getitem__)
        least = densities[at]
        while at > 0:
            least = min(least, densities[at])
            at = self._parent[at]
        chosen = max((k for k in range(n) if inside[k] and densities[k] >= least), key=lambda k: (sums[k], chars[k], -k))
        if not sums[chosen]:
            chosen = 0
        dropped = {k for k, foreign in apart.items() if foreign or densities[k] < LEAST_SHARE * densities[chosen]}
        chosen, beside = self._widened(chosen, [inside[k] and densities[k] >= least for k in range(n)])
        dropped |= beside
        return self._blocks(chosen, dropped, chars, links, link_tags)

    def _widened(self, core: int, dense: list[bool]) -> tuple[int, set[int]]:
        """The element that holds the whole article around `core`, and its children before and after the article."""
        above = [core]
        while above[-1] > 0:
            above.append(self._parent[above[-1]])
        for tag in ("article", "main"):
            if around := [k for k in above if self._tags[k] == tag]:
                return around[-1], set()
        children: dict[int, list[int]] = {k: [] for k in above}
        for k in range(1, len(self._tags)):
            if self._parent[k] in children:
                children[self._parent[k]].append(k)
        chosen, beside = core, set()
        for below, k in zip(above, above[1:]):
            # A title has too few characters to be dense.
            run = [c for c in children[k] if c == below or dense[c] or self._tags[c] == "h1"]
            if len(run) > 1:
                chosen = k
            beside.update(c for c in children[k] if not run[0] <= c <= run[-1])
        return chosen, beside

    def _counts(self, own: list[int], apart: dict[int, bool]) -> tuple[list[int], list[int], list[int], list[int]]:
        """Characters, linked characters, tags and link tags in each element, without the parts set `apart`."""
        n = len(own)
        chars, links, tags, link_tags = own[:], [0] * n, [0] * n, [0] * n
        for k in range(n - 1, -1, -1):
            if self._tags[k] == "a":
                links[k], link_tags[k] = chars[k], 1
            if k and k not in apart:
                up = self._parent[k]
                chars[up] += chars[k]
                links[up] += links[k]
                tags[up] += tags[k] + 1
                link_tags[up] += link_tags[k]
        return chars, links, tags, link_tags

    def _apart(self, chars: list[int], links: list[int], tags: list[int]) -> dict[int, bool]:
        """The hinted elements that are not the article, nor around it, nor most of the page's text."""
        plain = [c - l for c, l in zip(chars, links)]
        named = [k for k, tag in enumerate(self._tags) if tag == "article"] or [k for k, tag in enumerate(self._tags) if tag == "main"]
        article = max(named or self._titled, key=plain.__getitem__, default=0)
        apart = {}
        for k, foreign in self._hinted.items():
            around = article and k <= article <= k + tags[k]
            # Long comments beside a short article are most of the text too.
            beside = foreign and not article <= k <= article + tags[article]
            if not around and (beside or 2 * plain[k] <= plain[0]):
                apart[k] = foreign
        return apart

    def _blocks(self, chosen: int, dropped: set[int], chars: list[int], links: list[int], link_tags: list[int]) -> str:
        """The chosen element's blocks, without the `dropped` parts and menus around its text."""
        n = len(self._tags)
        gone, lists = [False] * n, [0] * n
        for k in range(chosen + 1, n):
            up = self._parent[k]
            gone[k] = gone[up] or k in dropped
            is_list = self._tags[k] in ("ul", "ol", "dl", "table", "div", "section")
            lists[k] = lists[up] or (k if is_list and link_tags[k] > 1 and links[k] > 0.6 * chars[k] else 0)
        span = range(self._first[chosen], self._end[chosen])
        if any(lists) and not self._within(chosen, {"article"}):
            # Lists of links between the article's texts or under its last heading belong to it, others are menus.
            texts = [i for i in span if (e := self._text[i]) and not gone[e[0]] and not lists[e[0]] and e[1].strip()]
            if texts:
                last = self._text[texts[-1]]
                introduced = self._within(last[0], HEADINGS) or last[1].rstrip().endswith(":")
                for k in range(chosen + 1, n):
                    gone[k] |= bool(lists[k]) and not texts[0] < self._first[lists[k]] < (span.stop if introduced else texts[-1])
        blocks, block = [], []
        for entry in [*self._text[span.start : span.stop], None]:
            if entry is None:
                if text := " ".join("".join(block).split()):
                    blocks.append(text)
                block = []
            elif not gone[entry[0]]:
                block.append(entry[1])
        return "\n".join(blocks)

    def _within(self, k: int, tags: set[str]) -> bool:
        while k > 0 and self._tags[k] not in tags:
            k = self._parent[k]
        return k > 0


def _density(chars: int, tags: int, links: int, link_tags: int, page_links: float) -> float:
    """Characters per tag, adjusted by the share of links in the element and in the page."""
    if not chars:
        return 0.0
    tags, links, link_tags = max(tags, 1), max(links, 1), max(link_tags, 1)
    base = math.log(chars / max(chars - links, 1) * links + page_links * chars + math.e)
    return chars / tags * math.log(max(chars / links * tags / link_tags, 1)) / math.log(max(base, 1.0001) + 1)
