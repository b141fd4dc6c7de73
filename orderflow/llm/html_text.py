"""Main text of web pages, by boosted trees over the nodes of their DOM.

A gradient-boosted model gives each element the probability of belonging to
the article.  Choosing each element on its own could keep a paragraph inside a
dropped menu, so the best consistent choice for the whole tree is taken: what
lies below a dropped element is dropped.  The model is trained on pages
generated from common layouts, whose elements are known.
"""

from __future__ import annotations

import math
import random
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from orderflow.llm.blocks import pieces

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header html li main menu nav ol p pre section summary table tbody td "
             "tfoot th thead tr ul".split())
UNSEEN = set("title script style noscript template iframe object svg select button textarea".split())
#: Elements that end an open element of the same kind when they start.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = set("article aside body div footer form header html main nav ol section table td th ul".split())
TAGS = ["article", "main", "section", "div", "p", "ul", "li", "nav", "header", "footer", "aside", "form", "table",
        "h1", "h2", "body", "blockquote"]
FRAMES = [{"article", "main"}, {"nav", "header", "footer", "aside", "form"}]
#: Parts of class, id and role values that tell what an element is for.
TOKENS = {
    "article": ["article", "content", "post", "entry", "story", "main", "text"],
    "menu": ["nav", "menu", "breadcrumb", "links", "pagination", "toc", "tags"],
    "edge": ["header", "footer", "masthead", "copyright", "bottom", "top"],
    "side": ["sidebar", "side", "widget", "related", "aside", "recommend"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "banner"],
    "notice": ["notice", "cookie", "consent", "alert", "popup", "modal", "newsletter", "subscribe"],
    "comment": ["comment", "comments", "reply", "discussion", "disqus"],
    "form": ["form", "search", "login", "signup"],
}
TRAINING_PAGES, TREES, DEPTH, SEED = 600, 24, 5, 11
LEAVE = 1.0  # how much the odds must speak against an element for it to be left out of the article around it


class Node:
    __slots__ = ("tag", "names", "parent", "children", "parts", "chars", "linked", "tags", "depth")

    def __init__(self, tag: str, names: str, parent: Node | None):
        self.tag, self.names, self.parent = tag, names, parent
        self.children, self.parts, self.depth = [], [], parent.depth + 1 if parent else 0
        self.chars = self.linked = self.tags = 0


class Tree(HTMLParser):
    """Block elements of a page; inline elements leave their text in the block around them.

    A head ends at its end tag, at ``<body>`` or at the first element that cannot stand in it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", "", None)
        self.open, self.links, self.unseen, self.in_head = [("html", self.root)], 0, [], False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self._end_head()
        if self.unseen:
            self.unseen += [tag] * (tag == self.unseen[-1])
            return
        if tag == "head":
            self.in_head = True
            return
        if tag in UNSEEN:
            self.unseen = [tag]
            return
        top = self.open[-1][1]
        if tag == "br":
            top.parts.append(" ")
        if tag in VOID or tag == "html":
            return
        self.in_head = False
        for i in range(len(self.open) - 1, 0, -1):
            kind = self.open[i][0]
            if kind in CLOSES.get(tag, ()) or kind == "p" and tag in BLOCKS:
                self.links -= sum(k == "a" for k, _ in self.open[i:])
                del self.open[i:]
                break
            if kind in SCOPES:
                break
        top = self.open[-1][1]
        if tag in BLOCKS:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            node = Node(tag, names, top)
            top.children.append(node)
            top.parts.append(node)
            top = node
        else:
            top.tags += 1
        self.links += tag == "a"
        self.open.append((tag, top))

    def _end_head(self):
        if self.in_head:   # with whatever was left open in it
            self.unseen, self.in_head = [], False

    def handle_startendtag(self, tag, attrs):
        if tag not in UNSEEN:   # one that closes itself hides nothing
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "head":
            self._end_head()
            return
        if self.unseen:
            self.unseen = self.unseen[:-1] if tag == self.unseen[-1] else self.unseen
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.links -= sum(k == "a" for k, _ in self.open[i:])
                del self.open[i:]
                return
            if tag not in BLOCKS and self.open[i][0] in BLOCKS:
                return

    def handle_data(self, data):
        if not self.unseen:
            node, size = self.open[-1][1], len(data.strip())
            node.parts.append(data)
            node.chars += size
            node.linked += size * (self.links > 0)


def nodes_of(root: Node) -> list[Node]:
    """All nodes, parents first, their counts summed over what lies below them."""
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        out.append(node)
        stack += reversed(node.children)
    for node in reversed(out):
        node.tags += 1
        if node.parent:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.tags += node.tags
    return out


def features(nodes: list[Node]) -> np.ndarray:
    """One row per node: density of its subtree, attribute words (also of what it lies in), depth and siblings."""
    whole, rows, around = max(1, nodes[0].chars), [], {None: [False] * (len(FRAMES) + len(TOKENS))}
    place = {id(c): i for n in nodes for i, c in enumerate(n.children)}
    for n in nodes:
        words = set("".join(c if c.isalnum() else " " for c in n.names.lower()).split())
        kin = n.parent.children if n.parent else [n]
        own = [*(n.tag == t for t in TAGS), *(not words.isdisjoint(names) for names in TOKENS.values())]
        outer = around[id(n.parent) if n.parent else None]
        around[id(n)] = [a or b for a, b in zip(outer, [n.tag in f for f in FRAMES] + own[len(TAGS):])]
        rows.append([
            n.chars / whole, n.chars / n.tags, n.linked / max(1, n.chars), np.log1p(n.chars), n.depth, len(n.children),
            place.get(id(n), 0) / len(kin), len(kin), n.chars / max(1, n.parent.chars if n.parent else n.chars),
            *own, *outer])
    return np.array(rows, np.float64)


def _layout(rng: random.Random) -> str:
    """A generated page; elements marked ``data-k`` with 1 are article, with 0 are not.

    Many articles have no element or name that tells them: they stand in a
    plain ``div``, in a table cell or right in the body, some of them inside a
    form around the whole page.
    """
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 9)))
    text = lambda a, b: " ".join(word() for _ in range(rng.randint(a, b)))
    links = lambda: "".join(f"<li><a href='/{word()}'>{text(1, 3)}</a></li>" for _ in range(rng.randint(2, 9)))
    plain = lambda: rng.choice(["", f" class='{word()}'", f" id='{word()}-{word()}'"])

    def other(kind: str, inside: str = "") -> str:
        tag = {"menu": "nav", "edge": rng.choice(["header", "footer"]), "side": "aside", "form": "form"}.get(kind, "div")
        names = f" class='{rng.choice(TOKENS[kind])}'"
        if tag != "div" and rng.random() < 0.5:
            names = ""
        elif tag != "div" and rng.random() < 0.6:
            tag = "div"
        inner = {"menu": f"<ul>{links()}</ul>", "form": f"<p>{text(1, 5)}</p>"}.get(
            kind, rng.choice([f"<p>{text(3, 60)}</p>" * rng.randint(1, 4), text(3, 40), f"<ul>{links()}</ul>"]))
        if kind == "menu" and rng.random() < 0.3:   # only its links tell it
            tag, names, inner = "div", plain(), rng.choice([inner, inner.replace("li>", "span>").replace("ul>", "p>")])
        return f"<{tag}{names} data-k='0'>{inside or inner}</{tag}>"

    kinds = [k for k in TOKENS if k != "article"]
    some = lambda chance: "".join(other(k) for k in kinds if rng.random() < chance)
    body = [f"<h1>{text(2, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([1, 1, 2, 3, 5, 9, 20, 40])):
        body.append(rng.choice([f"<p>{text(1, rng.choice([4, 30, 120]))}</p>"] * 6 + [
            f"<ul><li>{text(2, 20)}</li><li>{text(2, 20)}</li></ul>", f"<blockquote>{text(5, 40)}</blockquote>",
            f"<h2>{text(1, 8)}</h2>", f"<div{plain()}>{text(5, 60)}</div>"]))
        if rng.random() < 0.04:
            body.append(other(rng.choice(["advert", "side", "notice"])))
    if rng.random() < 0.2:
        body.append(other(rng.choice(["menu", "edge", "form"]), rng.choice(["", "", text(1, 6)])))
    place = rng.choice(["named"] * 4 + ["plain", "plain", "cell", "body"])
    if place == "named":
        tag = rng.choice(["article", "article", "main", "section", "div"])
        names = f" class='{rng.choice(TOKENS['article'])}'" if tag in ("div", "section") or rng.random() < 0.3 else ""
        page = f"{some(0.4)}<{tag}{names} data-k='1'>{''.join(body)}</{tag}>{some(0.4)}"
    elif place == "plain":
        page = f"{some(0.3)}<div{plain()} data-k='1'>{''.join(body)}</div>{some(0.3)}"
    elif place == "cell":
        page = f"{some(0.2)}<table><tr><td>{some(0.2)}</td><td data-k='1'>{''.join(body)}</td></tr></table>{some(0.2)}"
    else:
        marked = "".join(x if "data-k" in x else x.replace(">", " data-k='1'>", 1) for x in body)
        page = f"{some(0.3)}{marked}{some(0.3)}"
    for _ in range(0 if place == "body" and rng.random() < 0.7 else rng.randint(0, 2)):
        page = f"<div class='{rng.choice(['wrapper', 'page', 'container', word()])}'>{page}</div>"
    if rng.random() < 0.12:
        page = f"<form{plain()} action='/'>{page}</form>"
    return f"<html><body>{page}</body></html>"


class _Marked(Tree):
    """Keeps each element's mark in front of its names."""

    def handle_starttag(self, tag, attrs):
        mark = dict(attrs).get("data-k")
        super().handle_starttag(tag, [*attrs, ("role", f"\0{mark}")] if mark else attrs)


def training_nodes(pages: int = TRAINING_PAGES, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the generated pages' elements; those that hold both kinds count as neither."""
    rng, rows, labels = random.Random(seed), [], []
    for _ in range(pages):
        nodes, known = nodes_of(_Marked(_layout(rng)).root), {}
        for n in nodes:
            n.names, _, mark = n.names.partition("\0")
            known[id(n)] = int(mark) if mark else known.get(id(n.parent))
        keep = [i for i, n in enumerate(nodes) if known[id(n)] is not None]
        rows.append(features(nodes)[keep])
        labels += [known[id(nodes[i])] for i in keep]
    return np.concatenate(rows), np.array(labels)


@lru_cache(maxsize=1)
def trained_trees(pages: int = TRAINING_PAGES) -> list[tuple[float, list[tuple]]]:
    """The boosted trees as (weight, nodes); a node is (feature, threshold, left, right, value)."""
    rows, labels = training_nodes(pages)
    spark = SparkSession.active()
    data = spark.createDataFrame([(float(y), Vectors.dense(x)) for x, y in zip(rows, labels)],
                                 ["label", "features"]).coalesce(1).cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=SEED, stepSize=0.3).fit(data)
    data.unpersist()

    def flat(node, out):
        at = len(out)
        out.append(None)
        if node.subtreeDepth() == 0:
            out[at] = (-1, 0.0, 0, 0, node.prediction())
        else:
            left = flat(node.leftChild(), out)
            right = flat(node.rightChild(), out)
            out[at] = (node.split().featureIndex(), node.split().threshold(), left, right, 0.0)
        return at

    trees = []
    for tree, weight in zip(model.trees, model.treeWeights):
        nodes = []
        flat(tree._call_java("rootNode"), nodes)
        trees.append((weight, nodes))
    return trees


def _arrays(trees) -> tuple[np.ndarray, ...]:
    """The trees side by side: weights, and a row per tree for each of a node's values."""
    size = max(len(nodes) for _, nodes in trees)
    padded = np.array([nodes + [nodes[-1]] * (size - len(nodes)) for _, nodes in trees])
    feature, left, right = (padded[:, :, i].astype(np.int64) for i in (0, 2, 3))
    return np.array([w for w, _ in trees]), feature, padded[:, :, 1], left, right, padded[:, :, 4]


def article_odds(rows: np.ndarray, trees: tuple[np.ndarray, ...]) -> np.ndarray:
    """The log-odds that each node belongs to the article."""
    weights, *tables = trees
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for weight, feature, threshold, left, right, value in zip(weights, *tables):
        at = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            f = feature[at]
            down = np.where(rows[every, f] <= threshold[at], left[at], right[at])
            at = np.where(f < 0, at, down)
        total += weight * value[at]
    return 2 * total


def chosen(nodes: list[Node], odds: list[float]) -> set[int]:
    """Ids of the article's nodes in the most likely consistent choice.

    A node is a frame around the article, part of it, or dropped.  Frames may
    hold anything, article parts no frames, and dropped nodes only dropped ones.
    Most of what an article holds belongs to it, so dropping it needs clear odds.
    """
    yes = [-math.log1p(math.exp(-x)) for x in odds]
    no = [y - x for x, y in zip(odds, yes)]
    best = {}
    for i in range(len(nodes) - 1, -1, -1):
        below = [best[id(c)] for c in nodes[i].children]
        best[id(nodes[i])] = (
            min(yes[i], no[i]) + sum(max(b) for b in below) if below else -np.inf,
            yes[i] + sum(max(b[1], b[2] - LEAVE) for b in below), no[i] + sum(b[2] for b in below))
    state, kept = {}, set()
    for n in nodes:
        least = state[id(n.parent)] if n.parent else 0
        scores = [*best[id(n)][least:]]
        if least == 1:
            scores[1] -= LEAVE
        state[id(n)] = least + scores.index(max(scores))
        if state[id(n)] == 1:
            kept.add(id(n))
    return kept


def _blocks(root: Node, kept: set[int]) -> list[str]:
    """The kept nodes' own text in page order, a block for each stretch between block elements."""
    out, held, stack = [], [], [iter([root])]
    owners = [None]
    while stack:
        part = next(stack[-1], None)
        if part is None or isinstance(part, Node):
            out.append(" ".join("".join(held).split()))
            held = []
            if part is None:
                stack.pop()
                owners.pop()
            else:
                stack.append(iter(part.parts))
                owners.append(id(part))
        elif owners[-1] in kept:
            held.append(part)
    return [x for x in out if x]


def main_texts(pages: list[str | None], trees: tuple[np.ndarray, ...]) -> list[str]:
    """Each page's main text; the trees judge the nodes of all pages at once."""
    roots = [Tree(html or "").root for html in pages]
    nodes = [nodes_of(root) for root in roots]
    odds = article_odds(np.concatenate([features(n) for n in nodes]), trees)
    cuts = np.cumsum([len(n) for n in nodes])[:-1]
    return [" ".join(_blocks(root, chosen(n, own.tolist()))) for root, n, own in zip(roots, nodes, np.split(odds, cuts))]


def page_texts(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """All rows with their columns but ``html``, plus the page's main text.

    Null, empty and text-free pages give an empty text; repeated rows are all
    returned, and ``text`` replaces an input column of that name.
    """
    kept = [c for c in pages.columns if c not in (html, text)]
    source = pages.select(*kept, pages[html].alias("__html"))
    model = trained_trees()

    def apply(batches):
        trees = _arrays(model)
        for batch in batches:
            for part, _ in pieces(batch, len(kept)):
                texts = main_texts(part.column(len(kept)).to_pylist(), trees)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], pa.array(texts, pa.string())],
                                                 names=[*kept, text])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[:-1])
    return source.mapInArrow(apply, f"{fields}`{text}` string")
