"""Main text of web pages, chosen by gradient-boosted trees over the nodes of the document tree.

A page is parsed into a tree of elements. Every element except inline ones gets
features: its tag, the words in its class, id and role, those of its ancestors, the
amount and density of text and links below it, its depth, and how it compares with its
siblings. Boosted trees turn them into log-odds of belonging to the article, and
``decode`` picks the best set of elements in which everything kept has a kept parent, so an
article can't be kept inside a dropped sidebar, nor an advert's text survive its removal.

The trees are trained once per call on page layouts that ``layouts`` composes, whose
parts are known. Null, empty or text-free pages give an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import slices

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("head title script style noscript template svg iframe object select textarea button".split())
IN_HEAD = frozenset("head base link meta title style script noscript template".split())
FOREIGN = frozenset(["svg", "math"])     # only in these does a slash end an element
ENDED_BY_BLOCK = frozenset(["p"])
ENDED_BY_SAME = frozenset("li dt dd tr td th option".split())
TAG_GROUPS = ("p blockquote pre figcaption", "h1 h2 h3 h4 h5 h6", "article main", "nav menu", "aside", "header", "footer",
              "form fieldset", "ul ol dl li", "table tr td th tbody", "div section")
GOOD_WORDS = frozenset("article content main post entry story text body".split())
BAD_WORDS = frozenset("ad ads advert advertisement banner sponsor promo nav navigation menu breadcrumb breadcrumbs sidebar side "
                      "footer header masthead cookie cookies consent notice alert popup modal comment comments reply respond "
                      "discussion share social related recommended newsletter subscribe signup login search form widget "
                      "contentinfo complementary".split())


class Page(HTMLParser):
    """Elements of a page in document order, and its text with the element and block that hold each piece."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words, self.marked = ["#page"], [-1], [frozenset()], [True]
        self.texts: list[tuple[int, int, str, bool]] = []
        self.open: list[tuple[str, int]] = [("#page", 0)]
        self.open_tags = Counter()               # so that no end looks through a deep page in vain
        self.block = self.silent = self.links = 0
        self.feed(html)
        self.close()

    def _end(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.open_tags[tag] -= 1
            self.silent -= tag in SILENT
            self.links -= tag == "a"
            self.block += tag not in INLINE
        del self.open[depth:]

    def _end_open(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """End the innermost open element of ``tags``, unless an element of ``within`` stands between."""
        if not any(self.open_tags[tag] for tag in tags):
            return None
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                return self._end(depth)
            if self.open[depth][0] in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_open(frozenset(["head"]), frozenset(["noscript", "template"]))
        if tag not in INLINE:
            self.block += 1
            self._end_open(ENDED_BY_BLOCK, frozenset(["table", "button"]))
            if tag in ENDED_BY_SAME:
                self._end_open(frozenset([tag]), frozenset(["ul", "ol", "dl", "table", "select"]))
        if tag in VOID:
            if tag == "br" and not self.silent:
                self.texts.append((self.open[-1][1], self.block, " ", self.links > 0))
            return
        node = self.open[-1][1]
        if tag not in INLINE:
            found = dict(attrs)
            self.tags.append(tag)
            self.parents.append(node)
            self.words.append(frozenset(re.findall("[a-z]+", " ".join([found.get(k) or "" for k in ("class", "id", "role")]).lower())))
            self.marked.append("data-keep" in found)
            node = len(self.tags) - 1
        self.open.append((tag, node))
        self.open_tags[tag] += 1
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and any(self.open_tags[t] for t in FOREIGN):
            self._end(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        self._end_open(frozenset([tag]), frozenset())

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._end(len(self.open) - 1)
        if not self.silent:
            self.texts.append((self.open[-1][1], self.block, data, self.links > 0))

    def features(self) -> np.ndarray:
        """One row of features per element."""
        n = len(self.tags)
        parents = np.array(self.parents)
        own = np.zeros((n, 4))  # characters, characters in links, sentence marks, elements
        own[:, 3] = 1
        for node, _, text, linked in self.texts:
            size = len(text.strip())
            own[node, :3] += size, size * linked, text.count(".") + text.count(",")
        below, depth, inside = own.copy(), np.zeros(n), np.zeros((n, 4))
        for i in range(n - 1, 0, -1):
            below[parents[i]] += below[i]
        kinds = np.array([[t in group.split() for group in TAG_GROUPS] for t in self.tags], dtype=float)
        good = np.array([len(w & GOOD_WORDS) for w in self.words])
        bad = np.array([len(w & BAD_WORDS) for w in self.words])
        for i in range(1, n):
            p = parents[i]
            depth[i] = depth[p] + 1
            inside[i] = inside[p] + (good[p], bad[p], kinds[p, 2], kinds[p, 3:8].any())
        siblings = np.bincount(parents[1:], minlength=n)[parents]
        rank = np.arange(n) - np.maximum(parents, 0)
        share = below[:, 0] / np.maximum(below[np.maximum(parents, 0), 0], 1)
        numbers = np.column_stack([np.log1p(below[:, 0]), below[:, 0] / below[:, 3], below[:, 1] / np.maximum(below[:, 0], 1),
                                   below[:, 2] / np.maximum(below[:, 0], 1), np.log1p(below[:, 3]), depth, siblings, rank, share,
                                   good, bad])
        return np.hstack([kinds, numbers, inside])

    def text(self, kept: np.ndarray) -> str:
        """Text of the kept elements: white space runs become one space, blocks stand on lines of their own."""
        blocks: dict[int, list[str]] = {}
        for node, block, piece, _ in self.texts:
            if kept[node]:
                blocks.setdefault(block, []).append(piece)
        lines = [" ".join("".join(pieces).split()) for pieces in blocks.values()]
        return "\n".join([line for line in lines if line])


def decode(parents: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The most likely set of kept elements, given log-odds, in which every kept element's parent is kept."""
    gain = odds.astype(float).copy()          # of keeping an element and the best of what is below, over dropping all of it
    for i in range(len(gain) - 1, 0, -1):
        gain[parents[i]] += max(gain[i], 0.0)
    kept = np.zeros(len(gain), dtype=bool)
    kept[0] = True
    for i in range(1, len(gain)):
        kept[i] = kept[parents[i]] and gain[i] > 0
    return kept


class BoostedTrees:
    """Gradient boosting of complete binary trees for two classes; inputs are cut at quantiles."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, cuts: int = 24):
        self.count, self.depth, self.rate, self.cuts = trees, depth, rate, cuts
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, self.cuts + 1)[1:-1], method="lower")) for f in range(x.shape[1])]
        binned = np.column_stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)])
        score = np.zeros(len(x))
        for _ in range(self.count):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(binned, edges, y - p, p * (1 - p))
            self.trees.append(tree)
            score += self._value(tree, x)
        return self

    def _grow(self, binned, edges, gradient, curve):
        inner = 2 ** self.depth - 1
        feature, cut, place = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(binned), int)
        for node in range(inner):
            rows = np.flatnonzero(place == node)
            best = 1e-6
            for f, e in enumerate(edges):
                g = np.cumsum(np.bincount(binned[rows, f], gradient[rows], len(e) + 1))
                h = np.cumsum(np.bincount(binned[rows, f], curve[rows], len(e) + 1))
                won = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
                if len(won) and won.max() > best:
                    best, feature[node], cut[node] = won.max(), f, e[won.argmax()]
            right = np.zeros(len(rows), int) if np.isinf(cut[node]) else (
                binned[rows, feature[node]] > np.searchsorted(edges[feature[node]], cut[node], side="left")).astype(int)
            place[rows] = 2 * node + 1 + right
        leaf = place - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, curve, inner + 1)
        return feature, cut, self.rate * g / (h + 1)

    def _value(self, tree, x: np.ndarray) -> np.ndarray:
        feature, cut, leaves = tree
        place, rows = np.zeros(len(x), int), np.arange(len(x))
        for _ in range(self.depth):
            place = 2 * place + 1 + (x[rows, feature[place]] > cut[place])
        return leaves[place - len(feature)]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return sum(self._value(t, x) for t in self.trees)


def layouts(count: int = 400, seed: int = 17) -> Iterator[str]:
    """Page layouts with invented filler text; elements of the article and around it carry ``data-keep``."""
    r = Random(seed)

    def text(low: int, high: int) -> str:
        return " ".join("x" * r.randint(1, 9) + r.choice(["", "", "", "", ",", "."]) for _ in range(r.randint(low, high))) + "."

    def links(low: int, high: int) -> str:
        return "<ul>" + "".join(f"<li><a href='/'>{'x' * r.randint(2, 12)}</a></li>" for _ in range(r.randint(low, high))) + "</ul>"

    def box(names: str, inner: str, tags: str = "div section aside") -> str:
        tag, name = r.choice(tags.split()), r.choice(names.split())
        return f"<{tag} {r.choice(['class', 'id'])}='{name}'>{inner}</{tag}>"

    def paragraphs(low: int, high: int, keep: str = "") -> str:
        return "".join(f"<p{keep}>{text(3, 120)}</p>" for _ in range(r.randint(low, high)))

    def around() -> list[str]:
        parts = [
            lambda: r.choice([f"<nav>{links(3, 9)}</nav>", box("menu nav navigation breadcrumbs", links(3, 9))]),
            lambda: r.choice([f"<header><h1>{text(1, 5)}</h1>{links(0, 4)}</header>", box("header masthead banner", text(1, 9), "div header")]),
            lambda: r.choice([f"<footer>{text(2, 25)}</footer>", f"<footer><p>{text(2, 25)}</p>{links(0, 5)}</footer>", box("footer", text(2, 25))]),
            lambda: r.choice([f"<aside>{paragraphs(1, 4)}</aside>", box("sidebar widget related", f"<h3>{text(1, 4)}</h3>" + links(2, 8))]),
            lambda: box("ad ads advert sponsor promo", r.choice([text(2, 30), paragraphs(1, 2)])),
            lambda: box("cookie-notice consent notice alert popup", r.choice([text(4, 40), paragraphs(1, 2)])),
            lambda: f"<form class='{r.choice(['search', 'newsletter', 'signup', 'login'])}'>{r.choice(['', paragraphs(1, 1)])}{text(1, 8)}</form>",
        ]
        return [part() for part in parts if r.random() < 0.6]

    def comments() -> str:
        return box("comments comment-list discussion respond", f"<h3>{text(1, 3)}</h3>" + "".join(
            f"<div class='comment'>{paragraphs(1, 3)}</div>" for _ in range(r.randint(1, 6))), "div section")

    keep = " data-keep"
    for _ in range(count):
        title = r.choice([f"<h1{keep}>{text(2, 12)}</h1>", f"<header{keep}><h1{keep}>{text(2, 12)}</h1></header>", ""])
        body = paragraphs(1, 9, keep) + r.choice(["", f"<h2{keep}>{text(1, 7)}</h2>{paragraphs(1, 4, keep)}",
                                                  f"<ul{keep}>" + "".join(f"<li{keep}>{text(3, 20)}</li>" for _ in range(4)) + "</ul>",
                                                  f"<blockquote{keep}>{text(5, 40)}</blockquote>"])
        inner = around()[:1] if r.random() < 0.2 else []
        article = title + body + "".join(inner) + (comments() if r.random() < 0.2 else "")
        article = r.choice([f"<article{keep}>{article}</article>", f"<main{keep}>{article}</main>",
                            f"<div{keep} class='{r.choice(['content', 'post', 'entry-content', 'article-body', 'story'])}'>{article}</div>"])
        rest = around()
        cut = r.randint(0, len(rest))
        page = "".join(rest[:cut]) + article + (comments() if r.random() < 0.3 else "") + "".join(rest[cut:])
        if r.random() < 0.4:
            page = f"<div{keep} {r.choice(['', 'class=wrapper', 'id=page'])}>{page}</div>"
        yield f"<html{keep}><body{keep}>{page}</body></html>"


def train() -> BoostedTrees:
    """Trees fitted to the elements of the composed layouts."""
    pages = [Page(html) for html in layouts()]
    return BoostedTrees().fit(np.vstack([p.features() for p in pages]), np.concatenate([p.marked for p in pages]).astype(float))


def main_texts(trees: BoostedTrees, pages: list[str]) -> list[str]:
    """Main text of each page; the trees score the elements of all pages at once."""
    parsed = [Page(html) for html in pages]
    odds = np.split(trees.log_odds(np.vstack([p.features() for p in parsed])), np.cumsum([len(p.tags) for p in parsed])[:-1])
    return [p.text(decode(np.array(p.parents), o)) for p, o in zip(parsed, odds, strict=True)]


def extract(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of every page as column ``out``; other columns pass through."""
    trees = pages.sparkSession.sparkContext.broadcast(train())

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            sources, found = [h or "" for h in batch], []
            for a, b in slices([len(h) for h in sources], 1_000_000):
                found += main_texts(trees.value, sources[a:b])
            yield pd.Series(found, dtype=object)

    return pages.withColumn(out, main_text(F.col(html)))
