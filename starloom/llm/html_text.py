"""The main text of web pages, by a graphical model over the tree of their elements.

Each block element is either part of the article or not.  What it is called,
how much text it holds and how much of that is links speak for one or the
other, and so do its parent and children.  Sum-product messages, first up the
tree and then down, give every element its probability given all others.

The tables behind both kinds of evidence are counts over pages whose authors
mark the article themselves, on top of prior counts for names that say what
an element is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hgroup html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("button canvas datalist head iframe noscript object option script select style svg template textarea title".split())
# Elements that end when one of the others begins.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
_SCOPES = frozenset("article aside body div dl main nav ol section table ul".split())
# Words in names, classes and roles that tell what an element is for.
ROLES = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toc tabs",
    "header": "header masthead topbar banner",
    "footer": "footer colophon copyright contentinfo bottombar",
    "sidebar": "aside sidebar complementary related recommended widget widgets rail",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe paywall dialog disclaimer",
    "advert": "ad ads adv advert adverts advertisement sponsor sponsored promo promotion banner-ad dfp",
    "form": "form search searchbox login signup fieldset",
    "comments": "comment comments commentlist disqus replies reply respond discussion",
    "share": "share sharing social tags byline-links",
    "article": "article main post entry content story body text articlebody",
}
_ROLE_OF = {word: role for role, words in ROLES.items() for word in words.split()}
_OPEN_END = re.compile(r"<(?:!--(?:(?!-->).)*|[a-zA-Z/!?][^>]*)\Z", re.DOTALL)


@dataclass
class Element:
    """A block of the page: its parent's number, what it is, and its own words, all and linked."""

    parent: int
    tag: str
    role: str
    marked: bool
    # Whether an element around it is called an article.
    inside: bool = False
    # Whether its name or role settles the purpose; classes and ids only speak for it.
    settled: bool = False
    # Whether a class or id around it names another purpose than the article.
    apart: bool = False
    own: int = 0
    linked: int = 0


class _Page(HTMLParser):
    """Collects block elements and the text that stands in each, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element(-1, "html", "none", False)]
        # Open elements: name, number of the block, whether it starts one, unseen, in a link.
        self.open: list[tuple[str, int, bool, bool, bool]] = [("html", 0, True, False, False)]
        self.texts: list[tuple[int, str]] = []
        self.pending: list[tuple[int, str]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr", "img"):
                self._add(" ")
            return
        if tag == "html" or (tag == "body" and any(name == "body" for name, *_ in self.open)):
            return
        if tag in BLOCKS:
            self._close("p", _SCOPES)
            for other in _CLOSES.get(tag, ()):
                self._close(other, _SCOPES - {"div"})
        _, parent, _, unseen, linked = self.open[-1]
        given = dict(attrs)
        style = (given.get("style") or "").replace(" ", "").lower()
        unseen = unseen or tag in UNSEEN or "hidden" in given or "display:none" in style
        role, settled = _role(tag, given, any(name == "article" for name, *_ in self.open))
        starts = tag in BLOCKS
        number = parent
        if starts or role not in ("none", "article"):
            number = len(self.elements)
            marked = tag in ("article", "main") or given.get("itemprop") == "articleBody"
            around = self.elements[parent]
            inside = around.inside or around.role == "article"
            self.elements.append(Element(parent, tag, role, marked, inside, settled=settled))
        if starts:
            self._flush()
        self.open.append((tag, number, starts, unseen, linked or tag == "a"))

    def handle_endtag(self, tag: str) -> None:
        self._close(tag, frozenset() if tag in BLOCKS else BLOCKS - {"p"})

    def _close(self, tag: str, barriers: frozenset[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name == tag:
                if any(starts for _, _, starts, _, _ in self.open[at:]):
                    self._flush()
                del self.open[at:]
                return
            if name in barriers:
                return

    def handle_data(self, data: str) -> None:
        self._add(data)

    def _add(self, data: str) -> None:
        _, number, _, unseen, linked = self.open[-1]
        if unseen:
            return
        self.pending.append((number, data))
        words = len(data.split())
        self.elements[number].own += words
        self.elements[number].linked += words * linked

    def _flush(self) -> None:
        """End the block of text so far; parts with a purpose of their own stay apart."""
        if self.pending:
            by_element: dict[int, list[str]] = {}
            for number, data in self.pending:
                by_element.setdefault(number, []).append(data)
            self.texts += [(n, text) for n, parts in by_element.items() if (text := " ".join("".join(parts).split()))]
            self.pending = []


def _role(tag: str, attrs: dict[str, str | None], in_article: bool) -> tuple[str, bool]:
    """What an element is for, and whether its name or role settles that.

    Classes and ids that name both the article and another purpose say nothing.
    """
    if tag in ("html", "body"):
        return "none", False
    if tag == "header" and in_article:
        return "none", False
    if tag in _ROLE_OF and tag != "main":
        return _ROLE_OF[tag], _ROLE_OF[tag] != "form"
    if given := _named_roles(attrs.get("role")) - {"article"}:
        return min(given, key=list(ROLES).index), True
    found = set().union(*[_named_roles(attrs.get(name)) for name in ("role", "class", "id")])
    if tag == "main":
        found.add("article")
    if "article" in found:
        return ("none" if len(found) > 1 else "article"), False
    return min(found, key=list(ROLES).index, default="none"), False


def _named_roles(names: str | None) -> set[str]:
    """The role of each name; in "comment-body", the purpose beside the article counts."""
    roles = set()
    for name in (names or "").lower().split():
        if not name.startswith(("has-", "with-", "no-")):
            found = {_ROLE_OF[w] for w in (name, *re.split(r"[^a-z]+", name)) if w in _ROLE_OF}
            roles |= found - {"article"} or found
    return roles


def read_page(html: str | None) -> _Page:
    """Parse a whole page; a tag or comment that never ends is dropped."""
    page = _Page()
    page.feed(_OPEN_END.sub("", html or ""))
    page.close()
    page._flush()
    _set_apart(page.elements)
    return page


def _set_apart(elements: list[Element]) -> None:
    """What lies in comments or a sidebar is one more of them; a form may hold the whole page."""
    for e in elements[1:]:
        around = elements[e.parent]
        e.apart = e.role != "article" and not e.marked and (around.apart or around.role not in ("none", "article", "form"))


def _free_largest(elements: list[Element]) -> None:
    """Take away the class or id that keeps the most text apart."""
    words = [e.own - e.linked for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        words[elements[i].parent] += words[i]
    named = [i for i, e in enumerate(elements) if e.role not in ("none", "article") and not e.settled]
    if named:
        elements[max(named, key=words.__getitem__)].role = "none"
        _set_apart(elements)


def _evidence(e: Element) -> tuple[tuple[str, str], ...]:
    """What is seen of an element, apart from its neighbours; one without text of its own shows only its role."""
    role = ("role", e.role)
    if not e.own:
        return (role,)
    if e.apart:
        return role, ("apart", "")
    kind = "heading" if re.fullmatch("h[1-6]", e.tag) else e.tag if e.tag in ("p", "li", "td", "pre", "blockquote") else "other"
    links = "none" if not e.linked else "some" if 3 * e.linked < e.own else "many"
    return role, ("kind", kind), ("links", links), ("size", "short" if e.own < 10 else "long")


@dataclass(frozen=True)
class PageModel:
    """Log-potentials: evidence given the label, and a child's label given its parent's.

    The latter differ inside an element called an article.
    """

    seen: dict[tuple[str, str, int], float] = field(repr=False)
    follows: dict[bool, tuple[float, float]]

    def edge(self, child: Element) -> tuple[tuple[float, float], tuple[float, float]]:
        """By the parent's label, then the child's.

        Nothing below a part outside the article belongs to it, nor does a
        part whose name or role settles another purpose.
        """
        apart = (0.0, -40.0)
        return apart, apart if child.settled and child.role not in ("none", "article") else self.follows[child.inside]

    def part_of_article(self, elements: list[Element]) -> list[float]:
        """The probability of every element, given the whole tree."""
        own = [
            [sum(self.seen.get((*what, label), 0.0) for what in _evidence(e)) if i else 0.0 for label in (0, 1)]
            for i, e in enumerate(elements)
        ]
        up = [[0.0, 0.0] for _ in elements]
        edges = [self.edge(e) for e in elements]
        for i in range(len(elements) - 1, 0, -1):
            parent = elements[i].parent
            up[i] = [_log_sum(*[edges[i][p][c] + own[i][c] for c in (0, 1)]) for p in (0, 1)]
            own[parent] = [a + b for a, b in zip(own[parent], up[i])]
        # The page as a whole holds the article.
        belief = [own[0][0] - 50.0, own[0][1]]
        beliefs = [belief]
        for i in range(1, len(elements)):
            above = beliefs[elements[i].parent]
            rest = [above[p] - up[i][p] for p in (0, 1)]
            low, high = [own[i][c] + _log_sum(*[rest[p] + edges[i][p][c] for p in (0, 1)]) for c in (0, 1)]
            total = _log_sum(low, high)
            beliefs.append([low - total, high - total])
        return [exp(min(0.0, b[1] - _log_sum(*b))) for b in beliefs]


def _log_sum(a: float, b: float) -> float:
    high = max(a, b)
    return high + log(exp(a - high) + exp(b - high))


# Prior counts of text-holding elements, outside and inside articles in general.
_PRIOR = {
    "kind": {"p": (5, 60), "heading": (8, 15), "li": (40, 10), "td": (10, 5), "pre": (1, 5), "blockquote": (1, 5), "other": (40, 10)},
    "links": {"none": (30, 80), "some": (10, 20), "many": (60, 5)},
    "size": {"short": (80, 35), "long": (20, 65)},
}


def page_model(counts: dict[tuple[str, str, int], float], weight: float = 100.0) -> PageModel:
    """Potentials from counts of (feature, value, label) and ("child" with whether it is inside, "", label).

    However many pages were counted, they weigh as much as ``weight`` elements
    beside the prior counts, so that pages of one make do not rule out others.
    """

    def odds(feature: str, prior: dict[str, tuple[float, float]], label: int) -> dict[str, float]:
        seen = {value: counts.get((feature, value, label), 0.0) for value in prior}
        scale = weight / max(sum(seen.values()), weight)
        both = {value: n * scale + prior[value][label] for value, n in seen.items()}
        return {value: log(n / sum(both.values())) for value, n in both.items()}

    seen = {
        (feature, value, label): n
        for feature, prior in _PRIOR.items() for label in (0, 1) for value, n in odds(feature, prior, label).items()
    }
    # A class or id weighs as much as about two long paragraphs.
    seen |= {("role", role, int(role != "article")): -8.0 for role in ROLES}
    # However much text a part with another purpose holds, it does not speak for the article.
    seen["apart", "", 1] = -1.0
    follows = {}
    for inside in (False, True):
        of = [counts.get((f"child {inside}", "", label), 0.0) for label in (0, 1)]
        scale = weight / max(sum(of), weight)
        of = [n * scale + prior for n, prior in zip(of, (1.0, 50.0) if inside else (10.0, 10.0))]
        follows[inside] = (log(of[0] / sum(of)), log(of[1] / sum(of)))
    return PageModel(seen, follows)


def fit_pages(pages: DataFrame, html: str = "html") -> PageModel:
    """Learn from pages that mark their article as such; others are left out.

    An element belongs to the article if it lies in the marked one or around
    it, unless it has another purpose.  The driver receives a few dozen counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for value in batch.column(0):
                elements = read_page(value.as_py()).elements
                if not any(e.marked for e in elements):
                    continue
                labels = [0] * len(elements)
                for i, e in enumerate(elements):
                    apart = e.role not in ("none", "article")
                    inside = i > 0 and labels[e.parent] == 1
                    labels[i] = int((e.marked or inside) and not apart)
                inner = list(labels)
                for i in range(len(elements) - 1, 0, -1):
                    labels[elements[i].parent] |= labels[i]
                for i, e in enumerate(elements[1:], 1):
                    if e.role in ("none", "article") and labels[e.parent]:
                        counts[f"child {e.inside}", "", labels[i]] += 1
                    if inner[i] == labels[i]:
                        counts.update((*what, labels[i]) for what in _evidence(e) if what[0] not in ("role", "apart"))
            keys = list(counts)
            columns = [pa.array([k[i] for k in keys], (pa.string(), pa.string(), pa.int32())[i]) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], names=["f", "v", "y", "n"])

    counted = pages.select(html).mapInArrow(run, "f string, v string, y int, n long").groupBy("f", "v", "y").agg(F.sum("n"))
    return page_model({(f, v, y): float(n) for f, v, y, n in counted.collect()})


def page_text(html: str | None, model: PageModel) -> str:
    """The article's blocks in page order, one on a line.

    Where nothing would be left, the class or id that keeps the most text apart
    is ignored: it may stand around the whole page.
    """
    page = read_page(html)
    for _ in range(2):
        part = model.part_of_article(page.elements)
        if found := [text for number, text in page.texts if part[number] >= 0.5]:
            break
        _free_largest(page.elements)
    return "\n".join(found)


def extract_text(pages: DataFrame, model: PageModel, keep: list[str], html: str = "html", text: str = "text") -> DataFrame:
    """The columns ``keep`` and the main ``text`` of every page.

    NULL, empty and text-free pages give an empty text.  Every row gets one
    result; a kept column called like ``text`` is replaced.
    """
    keep = [c for c in keep if c != text]
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_text(h.as_py(), shared.value) for h in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.string())], names=[*keep, text])

    return pages.select(html, *keep).mapInArrow(run, pages.select(*keep).schema.add(text, "string"))
