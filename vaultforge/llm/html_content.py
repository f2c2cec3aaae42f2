"""Extract the main text of web pages with a graphical model of the page tree.

Every block element of a page is a node in one of three states: it frames the
parts of the page, it is a part around the article, or it belongs to the article.  What a node looks like (names, share of links, length) speaks for one
state or another, and so does the state of its parent, by the node's tag: a
paragraph in a comment list is a comment, while a new ``div`` may open an article.  Sum-product messages pass the evidence up the tree
and down again, which gives each node its exact marginal probability.  All
probabilities are learned by counting over labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from vaultforge.llm.sharing import share, shared

#: Elements that are part of a line of text and no nodes of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr "
    # Formulas.
    "annotation math mfenced mfrac mi mn mo mover mroot mrow mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements without text for readers, or whose text is part of a form.
SILENT = frozenset(
    "script style noscript template title head textarea select option button label svg annotation iframe object embed canvas "
    "audio video datalist".split()
)
#: Elements that leave an open head open; any other one, or text, ends it.
_IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open element of the second set, up to one of the third.
_BLOCKS = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p "
    "pre section table ul".split()
)
_ENDS = {
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    "td": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "th": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    **{tag: (frozenset({"p"}), _BLOCKS - {"p"} | {"td", "th", "li", "dd"}) for tag in _BLOCKS},
}


@dataclass
class Node:
    """A block element: its parent's number, its names and the text right inside it."""

    parent: int
    tag: str
    names: tuple[str, ...] = ()
    length: int = 0
    linked: int = 0


class PageTree(HTMLParser):
    """The block elements of a page in document order, and its blocks of text."""

    def __init__(self, html: str | None = None) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "document")]
        self.blocks: list[tuple[int, list[str]]] = []
        self._open: list[tuple[str, int]] = [("document", 0)]
        #: How many open elements have each tag, so that a stray end tag costs no search.
        self._named: Counter[str] = Counter()
        self._silent = self._link = 0
        self._fresh = True
        if html:
            self.feed(html)
            self.close()

    def _close_down_to(self, depth: int) -> None:
        for tag, _ in self._open[depth:]:
            self._named[tag] -= 1
            self._silent -= tag in SILENT
            self._fresh |= tag not in INLINE
        del self._open[depth:]

    def _end_head(self) -> None:
        """Close the head, whose end tag may be left out."""
        for depth, (tag, _) in enumerate(self._open):
            if tag == "head":
                self._close_down_to(depth)
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._silent and (tag == "body" or self._open[-1][0] == "head" and tag not in _IN_HEAD):
            self._end_head()
        ended, limit = _ENDS.get(tag, ((), ()))
        for depth in range(len(self._open) - 1, 0, -1) if ended else ():
            if self._open[depth][0] in ended:
                self._close_down_to(depth)
                break
            if self._open[depth][0] in limit:
                break
        if tag == "br":
            self.handle_data(" ")
        if tag not in INLINE:
            self._fresh, self._link = True, 0
        if tag in VOID:
            return
        node = self._open[-1][1]
        if tag == "a":
            self._link = 1
        if tag not in INLINE:
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role", "itemprop") and v)
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
            hidden = any(k == "hidden" or k == "style" and re.search(r"display:\s*none", v or "") for k, v in attrs)
            self.nodes.append(Node(node, tag, tuple(dict.fromkeys(words + ["hidden"] * hidden))))
            node = len(self.nodes) - 1
        self._silent += tag in SILENT
        self._named[tag] += 1
        self._open.append((tag, node))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link = 0
        if not self._named[tag]:
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                self._close_down_to(depth)
                break
            if tag in INLINE and self._open[depth][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self._silent and self._open[-1][0] == "head" and data.strip():
            self._end_head()
        if self._silent:
            return
        node = self._open[-1][1]
        length = len(data.strip())
        if self._fresh or not self.blocks:
            if not length:
                return
            self.blocks.append((node, []))
            self._fresh = False
        self.blocks[-1][1].append(data)
        self.nodes[node].length += length
        self.nodes[node].linked += length * self._link

    def looks(self) -> list[tuple[str, ...]]:
        """What is seen of each node besides its tag: names, amount of text and share of links."""
        length, linked = [n.length for n in self.nodes], [n.linked for n in self.nodes]
        for i in range(len(self.nodes) - 1, 0, -1):
            length[self.nodes[i].parent] += length[i]
            linked[self.nodes[i].parent] += linked[i]
        return [
            (
                f"length:{min(length[i].bit_length(), 12) // 2}",
                f"links:{4 * linked[i] // length[i] if length[i] else 'none'}",
                *(f"name:{word}" for word in node.names),
            )
            for i, node in enumerate(self.nodes)
        ]


#: States of a node: the frame that holds the parts of a page, a part around the article, the article.
FRAME, AROUND, ARTICLE = STATES = range(3)


@dataclass
class ContentModel:
    """Probabilities of the root's state and, by tag, of a node's state given its parent's; of looks given the state."""

    root: list[float]
    child: dict[str, list[list[float]]]
    looks: dict[str, list[float]]
    _seen: dict[tuple[str, ...], list[float]] = field(default_factory=dict, repr=False)

    def evidence(self, look: tuple[str, ...]) -> list[float]:
        """How well ``look`` fits each state, the best one as 1; unknown features say nothing."""
        if look not in self._seen:
            if len(self._seen) > 200_000:
                self._seen.clear()
            fit = [1.0, 1.0, 1.0]
            for feature in look:
                if feature in self.looks:
                    fit = _scaled([f * p for f, p in zip(fit, self.looks[feature])])
            self._seen[look] = fit
        return self._seen[look]

    def marginals(self, page: PageTree) -> list[float]:
        """Each node's probability of belonging to the article, given the whole page."""
        nodes = page.nodes
        moves = [self.child.get(node.tag, self.child[""]) for node in nodes]
        belief = [self.evidence(look) for look in page.looks()]
        up = [belief[0]] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            x, y, z = belief[i]
            up[i] = a, b, c = [p * x + q * y + r * z for p, q, r in moves[i]]
            x, y, z = belief[nodes[i].parent]
            belief[nodes[i].parent] = _scaled([a * x, b * y, c * z])
        belief[0] = _scaled([b * r for b, r in zip(belief[0], self.root)])
        for i in range(1, len(nodes)):
            # The parent's belief without what this node told it.
            a, b, c = [b / u for b, u in zip(belief[nodes[i].parent], up[i])]
            down = [a * p + b * q + c * r for p, q, r in zip(*moves[i])]
            belief[i] = _scaled([b * d for b, d in zip(belief[i], down)])
        return [b[ARTICLE] / sum(b) for b in belief]

    def extract(self, html: str | None) -> str:
        """The article's blocks of text, each with single blanks, with an empty line between them."""
        page = PageTree(html)
        inside = self.marginals(page)
        blocks = (" ".join("".join(parts).split()) for node, parts in page.blocks if inside[node] >= 0.5)
        return "\n\n".join(block for block in blocks if block)


def _scaled(values: list[float]) -> list[float]:
    """``values`` with the largest as 1 and none so small that it vanishes."""
    top = max(values)
    return [v / top + 1e-100 for v in values]


def fit(pages: Iterable[list[tuple[str, int]]]) -> ContentModel:
    """Count states, transitions and looks over labelled pages.

    A page comes as pieces of html with a state; an element has the state of
    the piece that opens it.
    """
    root, moves, seen, count = Counter(), Counter(), Counter(), Counter()
    for pieces in pages:
        page, state = PageTree(), [FRAME]
        for html, piece_state in pieces:
            page.feed(html)
            state += [piece_state] * (len(page.nodes) - len(state))
        page.close()
        root[state[0]] += 1
        for i, (node, look) in enumerate(zip(page.nodes, page.looks())):
            if i:
                moves.update((tag, state[node.parent], state[i]) for tag in ("", node.tag))
            count[state[i]] += 1
            seen.update((feature, state[i]) for feature in look)
    usual = [[(moves["", s, t] + 0.01) / (sum(moves["", s, u] for u in STATES) + 0.03) for t in STATES] for s in STATES]
    child = {"": usual}
    for tag in {tag for tag, _, _ in moves}:  # what a tag was never seen to do counts as unusual for all tags
        seen_from = [sum(moves[tag, s, t] for t in STATES) for s in STATES]
        child[tag] = [[(moves[tag, s, t] + 0.1 * usual[s][t]) / (seen_from[s] + 0.1) for t in STATES] for s in STATES]
    # A feature that a state lacks counts there as a small part of its share among all nodes.
    overall = {f: sum(seen[f, s] for s in STATES) / sum(count.values()) for f in {f for f, _ in seen}}
    looks = {f: [(seen[f, s] + 3 * rate) / (count[s] + 3) for s in STATES] for f, rate in overall.items()}
    for feature, rate in overall.items():
        if not feature.startswith("name:"):  # how much text a frame holds is the page's length and says nothing
            looks[feature][FRAME] = rate
    return ContentModel([root[s] + 0.01 for s in STATES], child, looks)


def extract_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``, from its whole html.

    A page that is NULL, empty or without an article has an empty text.
    Other columns are ignored and repeated rows give repeated results.
    """
    box = share(pages.sparkSession.sparkContext, model)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared(box)
        for frame in frames:
            texts = [model.extract(html if isinstance(html, str) else None) for html in frame["html"]]
            out = pd.DataFrame({"page_id": frame["page_id"].astype("Int64"), "url": frame["url"], "text": texts})
            yield out.assign(n_chars=[len(t) for t in texts])

    return pages.select("page_id", "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long"
    )
