"""Main text of web pages from a graphical model over their element trees.

Every block element is a variable, main text or not. A log-linear potential rates
what the element is like (its name, the words of its class and id, its share of
link text and of the page's prose), and a potential between parent and child says how the states go
together. Messages passed from the leaves up and from the root down give each
element's exact marginal; the same marginals give the gradient in training.
"""

from __future__ import annotations

import re
from html import unescape
from math import exp

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.texts import each, map_texts

# Elements within a line of text; they don't start a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label
    mark meter nobr output picture progress q ruby rb rp rt s samp select small source span strike strong sub sup time tt u
    var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are as common in main text as elsewhere: their parents tell.
NEUTRAL = frozenset("""blockquote caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr legend
    li ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# Elements whose content a browser doesn't show as text.
UNSEEN = ("script", "style", "template", "noscript", "title", "textarea", "svg", "iframe", "object")
# Parts of forms; their text isn't the page's.
CONTROLS = ("select", "button", "datalist", "label")
# Prose has whole sentences: so many characters at least, and a mark that ends one.
PROSE_CHARS = 50
_SENTENCE_END = re.compile("[.!?…。！？]")
# A new one of these ends an open one.
SIBLINGS = {"li": "li", "tr": "tr td th", "td": "td th", "th": "td th", "dt": "dt dd", "dd": "dt dd", "option": "option"}
_LISTS = frozenset("ul ol dl table select article section div".split())

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<svg(?=[\s/])(?:=\s*(?:"[^"]*"|'[^']*'|[^\s>]+)|/(?!>)|[^>=/])*+/>"""  # closes itself
    rf"|<(?P<unseen>{'|'.join(UNSEEN + CONTROLS)})(?=[\s/>])[^>]*>.*?(?:</(?P=unseen)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+)>"""
    r"|<[!?/][^>]*(?:>|\Z)|<[a-z][^>]*\Z", re.I | re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|data-main|hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page:
    """Block elements of a page in document order, and its blocks of text."""

    def __init__(self, html: str):
        self.parents, self.names, self.marks, self.labels = [-1], ["html"], [()], [0]
        self.texts: list[tuple[int, str]] = []
        self.chars, self.link_chars, self.hidden = [0], [0], [False]
        self.open, self.pieces, self.in_link = [0], [], False
        at = 0
        for tag in _TAG.finditer(html):
            self._text(html[at:tag.start()])
            at = tag.end()
            name = (tag["name"] or "").lower()
            if name == "a":
                self.in_link = not tag["end"]
            if name == "br":
                self.pieces.append(" ")
            elif name and name not in INLINE:
                self._end_block()
                if tag["end"]:
                    self._close(name)
                else:
                    self._begin(name, tag["attributes"])
        self._text(html[at:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text:
            text = unescape(text)
            self.pieces.append(text)
            self.chars[self.open[-1]] += len(text)
            if self.in_link:
                self.link_chars[self.open[-1]] += len(text)

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces = []
        if text and not self.hidden[self.open[-1]]:
            self.texts.append((self.open[-1], text))

    def _begin(self, name: str, attributes: str) -> None:
        if name in ("html", "body"):
            self.labels[0] |= 'data-main="1"' in attributes
            return
        if self.names[self.open[-1]] == "p":
            self.open.pop()
        for i in range(len(self.open) - 1, 0, -1):
            other = self.names[self.open[i]]
            if other in SIBLINGS.get(name, "").split():
                del self.open[i:]
                break
            if other in _LISTS:
                break
        marks, label, hidden = [], self.labels[self.open[-1]], self.hidden[self.open[-1]]
        for key, value in _ATTRIBUTE.findall(attributes) if attributes else ():
            value = value.strip("\"'")
            if key == "data-main":
                label = int(value)
            elif key.lower() == "hidden":
                hidden = True
            elif key.lower() == "style":
                hidden |= "display:none" in value.replace(" ", "").lower()
            else:
                marks += [w.lower() for w in _WORDS.findall(value)]
        self.parents.append(self.open[-1])
        self.names.append(name)
        self.marks.append(tuple(marks))
        self.labels.append(label)
        self.hidden.append(hidden)
        self.chars.append(0)
        self.link_chars.append(0)
        if name not in VOID:
            self.open.append(len(self.names) - 1)

    def _close(self, name: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.names[self.open[i]] == name:
                del self.open[i:]
                return

    def features(self) -> list[list[str]]:
        """What each element is like."""
        own_prose = [0] * len(self.names)
        for i, text in self.texts:
            if len(text) >= PROSE_CHARS and self.link_chars[i] * 2 <= self.chars[i] and _SENTENCE_END.search(text):
                own_prose[i] += len(text)
        total, below, direct = sum(own_prose), own_prose[:], own_prose[:]
        for i in range(len(self.names) - 1, 0, -1):
            below[self.parents[i]] += below[i]
            direct[self.parents[i]] += own_prose[i]
        found = []
        for i, (name, marks) in enumerate(zip(self.names, self.marks)):
            own = [*marks] if name in NEUTRAL else [f"<{name}>", *marks]
            if self.link_chars[i] * 2 > self.chars[i]:
                own.append("=links")
            if own_prose[i]:
                own.append("=prose")
            if total and below[i] * 2 >= total:
                own.append("=most prose")
            if total and direct[i] * 2 >= total:
                own.append("=most prose in its own blocks")
            found.append(own)
        return found


def marginals(parents: list[int], scores: list[float], pair: list[list[float]]):
    """Sum-product over the tree: each element's probability of being main text,
    and its joint probabilities with the parent's state.

    ``scores`` are log odds of the elements by themselves, ``pair[p][c]`` the
    potential of parent state p with child state c. Parents come before children.
    """
    n = len(parents)
    (a, b), (c, d) = pair
    own = []
    for s in scores:
        e = 1 / (1 + exp(-max(-30.0, min(30.0, s))))
        own.append([1 - e, e])
    up = [None] * n
    for i in range(n - 1, 0, -1):
        x, y = own[i]
        m0, m1 = a * x + b * y, c * x + d * y
        total = m0 + m1
        up[i] = m0, m1 = m0 / total, m1 / total
        above = own[parents[i]]
        above[0] *= m0
        above[1] *= m1
        total = above[0] + above[1]
        above[0] /= total
        above[1] /= total
    belief, joint = [own[0][1] / sum(own[0])] * n, [None] * n
    for i in range(1, n):
        p, (m0, m1), (x, y) = belief[parents[i]], up[i], own[i]
        r0, r1 = (1 - p) / m0, p / m1  # the parent without this child's message
        j = r0 * a * x, r0 * b * y, r1 * c * x, r1 * d * y
        total = sum(j)
        joint[i] = j = tuple(v / total for v in j)
        belief[i] = j[1] + j[3]
    return belief, joint


class PageModel:
    """Weights of the features and the potential between parent and child."""

    def __init__(self, weights: dict[str, float], pair: list[list[float]]):
        self.weights, self.pair = weights, pair

    def main_text(self, html: str) -> str:
        """Blocks of main text in page order, joined by line breaks."""
        page = Page(html)
        if not page.texts:
            return ""
        get = self.weights.get
        scores = [sum([get(f, 0.0) for f in own]) for own in page.features()]
        belief, _ = marginals(page.parents, scores, self.pair)
        return "\n".join(text for i, text in page.texts if belief[i] >= 0.5)


def train(labelled: list[str], steps: int = 60, rate: float = 1.0, decay: float = 0.0001) -> PageModel:
    """Fit the model to pages with ``data-main`` marks by maximum likelihood."""
    pages = [Page(html) for html in labelled]
    features = [p.features() for p in pages]
    names = {f: i for i, f in enumerate(dict.fromkeys(f for page in features for own in page for f in own))}
    columns = [[[names[f] for f in own] for own in page] for page in features]
    weights, log_pair = np.zeros(len(names)), np.zeros(4)
    seen = np.full(len(names) + 4, 1e-6)
    for _ in range(steps):
        slope = np.zeros(len(names) + 4)
        pair = np.exp(log_pair).reshape(2, 2).tolist()
        for page, own in zip(pages, columns):
            belief, joint = marginals(page.parents, [weights[c].sum() for c in own], pair)
            for i, c in enumerate(own):
                slope[c] += page.labels[i] - belief[i]
                if i:
                    slope[-4:] -= joint[i]
                    slope[len(names) + 2 * page.labels[page.parents[i]] + page.labels[i]] += 1
        slope /= len(pages)
        slope -= decay * np.r_[weights, log_pair]
        seen += slope**2
        move = rate * slope / np.sqrt(seen)
        weights, log_pair = weights + move[:-4], log_pair + move[-4:]
    return PageModel(dict(zip(names, weights.tolist())), np.exp(log_pair).reshape(2, 2).tolist())


def extract_main_text(pages: DataFrame, model: PageModel, html: str = "html", text: str = "text") -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text.

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined by a line break. Null, empty and broken pages give what
    text they have; without main text it is empty. Other columns are carried along.
    """
    return map_texts(pages, html, f"`{text}` string", each(lambda page: (model.main_text(page),)))


def page_report(pages: DataFrame, model: PageModel) -> DataFrame:
    """page_id, url, main text and its length in code points, for every page."""
    found = extract_main_text(pages.select("page_id", "url", "html"), model)
    return found.withColumn("n_chars", F.length("text").cast("long"))
