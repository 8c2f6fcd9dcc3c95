"""Main text of web pages by tag-path ratios.

A page is a sequence of text nodes, each with its path of tags from the root. Per path,
the mean text length and the mean number of punctuation marks of its nodes are high for
running text and low for lists of links. Both are smoothed over neighbouring nodes and
multiplied; the nodes above a share of the best score mark the content. The article is the
marked one around most of it, or else the smallest element around all of it, with the
headings before it. Elements that never belong to an article are
left out before and after: by tag, or by class name unless they hold most of the text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # Quotes count after an equals sign only. The page's end closes a tag, and nothing is tried twice.
    r"|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_MARKS = re.compile(r"[.,;:!?。，、؟]")
_SPACES = re.compile(r"\s+")
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr".split())
_LEFT_OUT = set("head nav footer aside button select menu dialog".split())
#: Class names, ids and roles of elements outside an article; of names of several words, the first or last is listed
_LEFT_OUT_NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer "
                      "menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
                      "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Those of readers' replies, which can be longer than the article
_REPLIES = set("comment comments disqus replies".split())
#: First words of names that say what is around or about an element, as in has-sidebar or category-social
_ABOUT = set("category has hide hides is no show tag with without".split())
#: Elements nested deeper become siblings, as in browsers
_DEEPEST = 512
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that are parts of an article, never all of it
_PARTS = _INLINE | _HEADINGS | set("p li blockquote pre td tr tbody ul ol".split())
#: Elements that a new one of the given kind ends, as browsers do
_ENDS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


class _Node:
    __slots__ = ("tag", "parent", "out", "path", "depth", "block", "named", "replies", "marked", "header")

    def __init__(self, tag: str, parent: _Node | None, out: bool, names: set[str], paths: dict[tuple[int, str], int]):
        self.tag, self.parent, self.out = tag, parent, out
        #: number of its path of tags from the root
        self.path = paths.setdefault((parent.path if parent else -1, tag), len(paths))
        self.depth = parent.depth + 1 if parent else 0
        #: the innermost element around it, or itself, that begins a block
        self.block = parent.block if parent and tag in _INLINE else self
        #: the innermost element around it, or itself, whose name speaks against it
        self.named = self if names else parent.named if parent else None
        self.replies = bool(names & _REPLIES)
        self.marked = tag in ("article", "main") or bool(parent and parent.marked)
        #: in a header outside marked articles: that of a part of the site, or of an unmarked article
        self.header = bool(parent and parent.header) or tag == "header" and not self.marked

    def upward(self) -> Iterator[_Node]:
        node = self
        while node:
            yield node
            node = node.parent

    def within(self, *tags: str) -> bool:
        return any(node.tag in tags for node in self.upward())


def _listed(attributes: str) -> set[str]:
    """The listed words that names in a tag's attributes begin or end with."""
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower().split()
    words = [re.split(r"[-_]+", name.strip("-_")) for name in names]
    return {w for own in words if own[0] not in _ABOUT for w in (own[0], own[-1])} & _LEFT_OUT_NAMES


def _without_named(found: list[tuple[_Node, int, str]], articles: list[_Node]) -> list[tuple[_Node, int, str]]:
    """The texts outside elements whose names speak against them.

    Readers' replies go, however long, if any running text stands outside all such elements.
    Otherwise a name is only a hint: it doesn't count on an element that holds most of the
    page's running text, unless a marked article stands elsewhere.
    """
    other = any(not node.named and _MARKS.search(text) for node, _, text in found)
    for replies in (True, False):
        held: Counter = Counter()
        total = 0
        for node, _, text in found:
            if _MARKS.search(text):
                total += len(text)
                named = node.named
                while named:
                    held[named] += len(text)
                    named = named.parent.named
        gone: dict[_Node | None, bool] = {None: False}

        def dropped(named: _Node | None) -> bool:
            if named not in gone:
                counts = named.replies == replies and (replies and other or held[named] <= total / 2 or any(
                    named not in a.upward() and a not in named.upward() for a in articles))
                gone[named] = counts or dropped(named.parent.named)
            return gone[named]

        found = [x for x in found if not dropped(x[0].named)]
    return found


def _text_nodes(html: str) -> list[tuple[_Node, int, str]]:
    """(element, block number, text) of every text outside elements that are left out."""
    at, block, found, articles = 0, 0, [], []
    paths: dict[tuple[int, str], int] = {}
    here = _Node("", None, False, set(), paths)

    def text(raw: str) -> None:
        if raw and not here.out:
            found.append((here, block, unescape(raw)))

    for token in _TOKEN.finditer(html):
        text(html[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag not in _INLINE:
            block += 1
        elif tag == "br":
            text(" ")
        if token[2]:
            node = here
            while node.parent and node.tag != tag:
                node = node.parent
            if node.parent:
                here = node.parent
            continue
        if tag in _VOID:
            continue
        if tag not in _INLINE:
            ends = {"p"} | _ENDS.get(tag, set())
            while here.block.parent and here.block.tag in ends:
                here = here.block.parent
        # a heading's id is made from its words
        names = _listed(token[4]) if "=" in token[4] and tag not in _HEADINGS | {"body", "html"} else set()
        out = here.out or tag in _LEFT_OUT or tag == "header" and here.tag in ("", "html", "body")
        around = here if here.depth < _DEEPEST else here.parent
        here = _Node(tag, around, out and tag not in ("body", "html"), names | ({tag} if tag == "form" else set()), paths)
        if tag == "article" and not here.out:
            articles.append(here)
    text(re.sub(r"<[/!?][^>]*\Z", "", html[at:]))  # without a mark that the page's end cuts off
    return _without_named(found, articles) if any(node.named for node, _, _ in found) else found


def _common(a: _Node, b: _Node) -> _Node:
    """The smallest element around both."""
    around = set(a.upward())
    return next(node for node in b.upward() if node in around)


def _article(nodes: list[tuple[_Node, int, str]]) -> list[bool]:
    """Which texts belong to the article, by tag-path ratios."""
    lengths = np.array([0 if node.header else len(t.strip()) for node, _, t in nodes], float)
    marks = np.array([0 if node.header else len(_MARKS.findall(t)) for node, _, t in nodes], float)
    places = defaultdict(list)
    for i, (node, _, _) in enumerate(nodes):
        if lengths[i]:
            places[node.path].append(i)
    ratio = np.zeros((2, len(nodes)))
    for own in places.values():
        ratio[0, own], ratio[1, own] = lengths[own].mean(), marks[own].mean()
    bell = np.array([0.06, 0.24, 0.4, 0.24, 0.06])
    smooth = [np.convolve(np.pad(r, 2), bell, "valid") for r in ratio]
    score = smooth[0] * (1 + smooth[1]) * (lengths > 0)
    weight: Counter = Counter()
    least = 0.1 * score.max()
    for (node, _, _), s, n in zip(nodes, score, lengths, strict=True):
        if n and s >= least:
            weight[node] += n
    for node, n in list(weight.items()):
        while node := node.parent:
            weight[node] += n
    if not weight:
        return [False] * len(nodes)
    most = 0.8 * max(weight.values())
    core = max((n for n in weight if weight[n] >= most), key=lambda n: n.depth)
    while core.parent and core.tag in _PARTS:
        core = core.parent
    marked = next((n for n in core.upward() if n.tag == "article"), None)
    if marked:  # a marked article wins over a part of it
        return _inside(nodes, marked)
    # without smoothing, which lifts short texts beside the article
    plain = ratio[0] * (1 + ratio[1])
    return _unmarked(nodes, core, (plain >= 0.1 * plain.max()) & (lengths > 0))


def _inside(nodes: list[tuple[_Node, int, str]], element: _Node) -> list[bool]:
    known = {element: True, None: False}

    def inside(node: _Node | None) -> bool:
        if node not in known:
            known[node] = inside(node.parent)
        return known[node]

    return [inside(node) for node, _, _ in nodes]


def _unmarked(nodes: list[tuple[_Node, int, str]], core: _Node, content: np.ndarray) -> list[bool]:
    """The texts of the smallest element around all content, and the headings before it.

    Outside ``core``, which holds most of the content, lists of links are left out.
    """
    main = next((n for n in core.upward() if n.tag == "main"), None)
    whole = core
    for (node, _, _), good, within in zip(nodes, content, _inside(nodes, main) if main else content, strict=True):
        if good and within:
            whole = _common(whole, node)
    while whole.parent and whole.tag in _PARTS:
        whole = whole.parent
    kept, in_core = _inside(nodes, whole), _inside(nodes, core)
    around = set(core.upward())
    branches = defaultdict(list)
    for i, (node, _, text) in enumerate(nodes):
        if kept[i] and not in_core[i] and text.strip() and node not in around:
            branches[next(n for n in node.upward() if n.parent in around)].append(i)
    for own in branches.values():
        if not content[own].any() and all(nodes[i][0].within("a") for i in own):
            for i in own:
                kept[i] = False

    top = whole
    while top.parent and not any(k and node.within("h1") for k, (node, _, _) in zip(kept, nodes, strict=True)):
        beside, top_texts = defaultdict(list), _inside(nodes, top)
        for i, within in enumerate(_inside(nodes, top.parent)):
            if top_texts[i]:
                break
            if within and nodes[i][2].strip():
                beside[next((n for n in nodes[i][0].upward() if n.parent is top.parent), None)].append(i)
        headings = {i: nodes[i][0].within(*_HEADINGS) for own in beside.values() for i in own}
        found = [i for own in beside.values() for i in own if nodes[i][0].within("h1") or headings[i] and (
            nodes[i][0].header or all(headings[j] for j in own))]
        for i in found:
            kept[i] = True
        if found:
            break
        top = top.parent
    return kept


def main_text(html: str | None) -> str:
    """The article's blocks, one a line, white space within a block as one space."""
    nodes = _text_nodes(html or "")
    blocks: dict[int, list[str]] = {}
    for (_, block, text), kept in zip(nodes, _article(nodes) if nodes else (), strict=True):
        if kept:
            blocks.setdefault(block, []).append(text)
    lines = (_SPACES.sub(" ", "".join(parts)).strip() for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            part = batch.slice(at, 64)
            texts = pa.array([main_text(h) for h in part.column(2).to_pylist()], pa.string())
            yield pa.record_batch([part.column(0), part.column(1), texts], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every page (page_id, url, html).

    The text is empty where a page is null, empty or has no running text.
    """
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        _extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
