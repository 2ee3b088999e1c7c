"""Main text of web pages, chosen by gradient-boosted trees over the page's elements.

Every block element is described by the density of its subtree, its tag and attribute words,
its depth and its siblings.  The trees turn that into the odds that the element belongs to the
main text.  The choice is then made for the whole page at once: content may start once on a way
down from the root and end once below that, so no element contradicts those above it.

The trees learn from pages that mark their content with ``article`` or ``main``.  Half of the
training elements have their words hidden, so that pages without such marks are judged by shape.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 400
TREES, DEPTH, BINS, RATE = 40, 3, 32, 0.3
# A change between outside, content and excluded costs so much log-odds.
CHANGE_COST = 2.0

BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# Blocks that are themselves text.  Their classes often name their looks or subject ("section-header",
# "share-price"), so words tell of them only if all their words do.
TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p pre blockquote li dt dd td th tr caption figcaption".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title script style template noscript iframe svg select button textarea".split())
# All that a head can hold; anything else ends it, because its end tag may be left out.
HEAD_TAGS = frozenset("head base link meta title script style template noscript".split())
CONTENT_TAGS = frozenset(("article", "main"))
# Words of tags, classes, ids and roles, by what they tell of an element.
WORD_GROUPS = tuple(frozenset(g.split()) for g in (
    "article main content post story entry text body articlebody",
    "nav navigation menu breadcrumb breadcrumbs pagination toc tabs toolbar",
    "header masthead banner topbar logo branding",
    "footer copyright legal colophon",
    "aside sidebar related recommended widget complementary rail",
    "ad ads advert adverts advertisement sponsor sponsored promo promotion",
    "cookie cookies consent notice alert newsletter subscribe popup modal overlay",
    "comment comments reply replies disqus respond discussion",
    "form login search signup share social contentinfo",
))
KNOWN_WORDS = frozenset().union(*WORD_GROUPS)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")


class _Page(HTMLParser):
    """The block elements of a page and its visible text, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words = ["#page"], [-1], [frozenset()]
        self.texts: list[list] = []  # element, parts, characters in links
        self.open: list[tuple[str, int]] = [("#page", 0)]
        self.places: dict[str, list[int]] = {}  # where in ``open`` each tag is open
        self.hidden = self.links = 0
        self.fresh = True
        self.feed(html)
        self.close()

    def updatepos(self, i, j):
        """Line numbers are not needed."""
        return j

    def handle_starttag(self, tag, attrs):
        if self.hidden and tag not in HEAD_TAGS:
            self._close_open("head", HIDDEN - {"head"})
        if tag in BLOCKS:
            self.fresh = True
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th") or self.open[-1][0] == "p":
                self._close_open("p" if tag not in ("li", "dt", "dd", "tr", "td", "th") else tag, BLOCKS - {"p"})
        if tag in VOID:
            if tag == "br" and not self.fresh:
                self.handle_data(" ")
            return
        if tag in BLOCKS:
            text = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            self.parents.append(self.open[-1][1])
            self.tags.append(tag)
            self.words.append(frozenset([tag, *(w.lower() for w in WORD.findall(text))]))
            self._open(tag, len(self.tags) - 1)
        else:
            self._open(tag, self.open[-1][1])
            self.hidden += tag in HIDDEN
            self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.fresh = True
        self._close_open(tag, frozenset() if tag in BLOCKS else BLOCKS)

    def _open(self, tag, element):
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, element))

    def _close_open(self, tag, barrier):
        """Close the nearest open ``tag`` and all inside it, unless a barrier stands between."""
        if not self.places.get(tag):
            return
        at = self.places[tag][-1]
        if at < len(self.open) - 1 and any(self.places[b][-1] > at for b in barrier if self.places.get(b)):
            return
        for inner, _ in self.open[at:]:
            self.places[inner].pop()
            self.hidden -= inner in HIDDEN
            self.links -= inner == "a"
        del self.open[at:]

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self._close_open("head", frozenset())
        if self.hidden:
            return
        if self.fresh or self.texts[-1][0] != self.open[-1][1]:
            self.texts.append([self.open[-1][1], [], 0])
            self.fresh = False
        self.texts[-1][1].append(data)
        self.texts[-1][2] += len(data) if self.links else 0


def page_elements(html: str) -> tuple[_Page, list[str], np.ndarray]:
    """The parsed page, its text blocks, and one row of counts for each element."""
    page = _Page(html)
    blocks = [SPACE.sub(" ", "".join(t[1])).strip() for t in page.texts]
    n = len(page.tags)
    size, links, elements, depth, children, place = ([0] * n for _ in range(6))
    for (at, _, linked), text in zip(page.texts, blocks):
        size[at] += len(text)
        links[at] += min(linked, len(text))
    for k in range(1, n):
        up = page.parents[k]
        depth[k] = depth[up] + 1
        place[k] = children[up]
        children[up] += 1
    own = list(size)
    for k in range(n - 1, 0, -1):
        up = page.parents[k]
        size[up] += size[k]
        links[up] += links[k]
        elements[up] += elements[k] + 1
    above = [max(up, 0) for up in page.parents]
    groups = [_word_groups(w, t in TEXT_TAGS) for w, t in zip(page.words, page.tags)]
    around = _groups_around(page, groups, size)
    numbers = [(size[k], own[k], elements[k], links[k], depth[k], place[k], children[up], size[up], size[0], *groups[k], *around[k])
               for k, up in enumerate(above)]
    return page, blocks, np.array(numbers, dtype=np.float64)


@lru_cache(maxsize=10_000)
def _word_groups(words: frozenset, is_text: bool) -> tuple[bool, ...]:
    if is_text and not words - TEXT_TAGS <= KNOWN_WORDS:
        return (False,) * len(WORD_GROUPS)
    return tuple(not g.isdisjoint(words) for g in WORD_GROUPS)


def _shares(x: np.ndarray) -> np.ndarray:
    """The trees' features: sizes as logarithms, places and links as shares."""
    size, own, elements, links, depth, place, siblings, parent, page = x[:, :9].T
    return np.column_stack([np.log1p(size), np.log1p(own), np.log1p(size / (1 + elements)), links / (size + 1), np.log1p(elements),
                            np.minimum(depth, 20), np.log1p(siblings), place / np.maximum(siblings, 1), size / (parent + 1),
                            size / (page + 1), x[:, 9:]])


def _groups_around(page: _Page, groups: list[tuple[bool, ...]], size: list[int]) -> list[tuple[bool, ...]]:
    """The word groups of each element together with those of the elements around it; ``size`` is
    the text inside each element.  The words of an element that holds the page's largest article, or
    most of that article's text, say nothing of what is inside, such as a body of class "has-sidebar"."""
    core = max((k for k, tag in enumerate(page.tags) if tag in CONTENT_TAGS), key=lambda k: size[k], default=0)
    holds, up = set(), core
    while up >= 0:
        holds.add(up)
        up = page.parents[up]
    inside, around = [k == core for k in range(len(groups))], [(False,) * len(WORD_GROUPS)] * len(groups)
    for k in range(1, len(groups)):
        up = page.parents[k]
        inside[k] = inside[k] or inside[up]
        spared = k in holds or (inside[k] and 2 * size[k] > size[core])
        around[k] = around[up] if spared or not any(groups[k]) else tuple(a or b for a, b in zip(around[up], groups[k]))
    return around


def _marked(page: _Page, x: np.ndarray) -> np.ndarray:
    """Whether each element lies in marked content and in nothing there that is named as a menu,
    comments, a notice or the like."""
    inside = [False] * len(page.tags)
    for k in range(1, len(inside)):
        inside[k] = page.tags[k] in CONTENT_TAGS or inside[page.parents[k]]
    return np.array(inside) & ~_named_otherwise(x)


def _named_otherwise(x: np.ndarray) -> np.ndarray:
    return x[:, 1 - len(WORD_GROUPS):].any(axis=1)


def boosted_trees(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """``feature, limit, value, bias``: complete trees of fixed depth fitted to the log-loss.
    Node k's children are 2k+1 and 2k+2; rows above the limit go to the second."""
    inner = 2 ** DEPTH - 1
    feature, limit, value = np.zeros((TREES, inner), int), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], axis=1)
    bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    score = np.full(len(y), bias)
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = y - chance, chance * (1 - chance)
        at = np.zeros(len(y), int)
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            best = 1e-6
            for f in range(x.shape[1] if len(rows) else 0):
                g = np.cumsum(np.bincount(binned[rows, f], slope[rows], BINS))
                h = np.cumsum(np.bincount(binned[rows, f], bend[rows], BINS))
                gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                k = int(np.argmax(gain[:len(cuts[f])])) if len(cuts[f]) else 0
                if len(cuts[f]) and gain[k] > best:
                    best, feature[t, node], limit[t, node] = gain[k], f, cuts[f][k]
            at[rows] = 2 * node + 1 + (x[rows, feature[t, node]] > limit[t, node])
        leaf = at - inner
        value[t] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        score += value[t][leaf]
    return feature, limit, value, bias


def tree_odds(x: np.ndarray, trees) -> np.ndarray:
    feature, limit, value, bias = trees
    score, rows = np.full(len(x), bias), np.arange(len(x))
    for f, cut, v in zip(feature, limit, value):
        at = np.zeros(len(x), int)
        for _ in range(DEPTH):
            at = 2 * at + 1 + (x[rows, f[at]] > cut[at])
        score += v[at - len(f)]
    return score


def decode(parents: list[int], odds: list[float]) -> list[bool]:
    """Which elements are content, by the best total odds of states that only advance on the
    way down: outside (0), content (1), excluded from content (2)."""
    n = len(parents)
    total = [[-o, o, -o] for o in odds]
    step = [(0, 1)] * n
    for k in range(n - 1, 0, -1):
        a, b, c = total[k]
        step[k] = (1 if b - CHANGE_COST > a else 0, 2 if c - CHANGE_COST > b else 1)
        up = total[parents[k]]
        up[0] += max(a, b - CHANGE_COST)
        up[1] += max(b, c - CHANGE_COST)
        up[2] += c
    state = [0] * n
    for k in range(1, n):
        above = state[parents[k]]
        state[k] = 2 if above == 2 else step[k][above]
    return [s == 1 for s in state]


def train_trees(pages: DataFrame, size: int = TRAINING_PAGES):
    """Trees fitted to about ``size`` pages with marked content, picked by a hash of their id;
    None if there are none."""
    marked = pages.select("page_id", "html").filter(F.lower("html").rlike("<(article|main)[ >]"))
    cells = max(1, marked.count() // size)

    def describe(batches):
        for batch in batches:
            for html in batch.column("html").to_pylist():
                page, _, x = page_elements(html)
                yield pa.RecordBatch.from_arrays([pa.array([x.ravel()], pa.list_(pa.float64())), pa.array([_marked(page, x)], pa.list_(pa.bool_()))],
                                                 ["x", "y"])

    rows = (marked.filter(F.pmod(F.xxhash64("page_id"), F.lit(cells)) == 0).select("html")
            .mapInArrow(describe, "x array<double>, y array<boolean>").toArrow())
    if not len(rows):
        return None
    y = np.concatenate([np.array(r, dtype=np.float64) for r in rows.column("y").to_pylist()])
    x = _shares(np.concatenate([np.array(r) for r in rows.column("x").to_pylist()]).reshape(len(y), -1))
    hidden = x.copy()
    hidden[:, -2 * len(WORD_GROUPS):] = 0
    return boosted_trees(np.concatenate([x, hidden]), np.concatenate([y, y]))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page: the blocks of its main text, white space inside
    them made single blanks, joined by line ends.

    Null and empty pages, and pages without main text, have an empty text.  Rows are handled
    one by one, so repeated and null ids are carried through; other columns are left out.
    If no page marks its content, elements of content words or tags are taken."""
    trees = train_trees(pages)

    def extract(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                read = [page_elements(html or "") for html in part.column("html").to_pylist()]
                x = np.concatenate([r[2] for r in read])
                odds = tree_odds(_shares(x), trees) if trees else 4 * x[:, -2 * len(WORD_GROUPS)] - 2
                texts, at = [], 0
                for page, blocks, rows in read:
                    chosen = decode(page.parents, odds[at:at + len(rows)].tolist())
                    texts.append("\n".join(b for b, t in zip(blocks, page.texts) if b and chosen[t[0]]))
                    at += len(rows)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
