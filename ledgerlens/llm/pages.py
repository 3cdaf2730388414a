"""The main text of web pages, found where the pages of a host agree it is.

Pages of one site share their templates. Each page's containers are scored by
how much of the page's prose they hold and how little else; the best one votes
for its path, the tags and classes from the body down to it with numbers
generalised. Spark counts the votes per host. Every page is then read again and
gives the text at its host's winning path, so a page whose own text misleads
the scores follows its neighbours.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import light, staged

# Paths that a host keeps for pages on which its first one is missing.
PATHS_A_HOST = 5
# Containers nested deeper than this count with the one at this depth.
DEEPEST = 64
TEXT = "page_id long, url string, text string, n_chars long"

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']+|\"[^\"]*\"|'[^']*'){0,400}+)>"
    # With a stray quote a tag ends at its first bracket.
    r"|<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*)(?P<rest2>[^>]*)>",
    re.DOTALL,
)
_CLASS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NUMBER = re.compile(r"\d+")

# Elements whose content is not part of the page's text.
_OPAQUE = frozenset("script style title noscript template iframe textarea select svg math object".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINERS = frozenset("article center div main section td".split())
# A start tag ends an open element of its kind, unless one of the elements after it lies between.
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
}
# Page furniture, by tag and by the parts of class names, ids and roles.
_FURNITURE_TAGS = frozenset("aside dialog footer form menu nav".split())
_FURNITURE = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo related "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_SAYS_NOTHING = ("has-", "with-", "no-", "without-")
# A header inside such an element is the article's own.
_ARTICLE = frozenset("article content entry hentry main post story".split())


def _name_parts(names: list[str]) -> set[str]:
    return {p for n in names if not n.startswith(_SAYS_NOTHING) for p in re.split(r"[-_]+", n)}


def _is_furniture(tag: str, parts: set[str], in_article: bool) -> bool:
    if tag in _FURNITURE_TAGS:
        return True
    if tag == "header" or "header" in parts:
        return not in_article
    return tag not in _ARTICLE and bool(parts & _FURNITURE)


class Page:
    """The text blocks of a page, each below a node; nodes know their parent, their path and whether they are furniture."""

    def __init__(self, html: str):
        self.parent, self.path, self.depth, self.furniture = [-1], ["body"], [0], [False]
        self.blocks: list[tuple[int, str, int]] = []
        self._stack = [("body", 0, False)]
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._read(html)

    def _read(self, html: str) -> None:
        # No tag ends after the last bracket.
        at, last = 0, html.rfind(">") + 1
        while found := _TAG.search(html, at, last):
            self._text(html[at : found.start()])
            at = found.end()
            name = found["name"] or found["name2"]
            if name is None:
                if found[0].startswith("<!--") and not found[0].endswith("-->"):
                    at = len(html)
                continue
            name = name.lower()
            if found["end"] or found["end2"]:
                self._end(name)
            elif name in _OPAQUE:
                close = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
                at = close.end() if close else len(html)
            else:
                self._start(name, found["rest"] or found["rest2"] or "")
        self._text(html[at:])
        self._close_block()

    def _text(self, text: str) -> None:
        if text:
            self._pieces.append(text)
            if self._in_link:
                self._linked += len(text)

    def _close_block(self) -> None:
        text = " ".join(unescape("".join(self._pieces)).split()) if self._pieces else ""
        if text:
            self.blocks.append((self._stack[-1][1], text, min(self._linked, len(text))))
        self._pieces, self._linked = [], 0

    def _start(self, name: str, rest: str) -> None:
        if name == "br":
            self._pieces.append(" ")
        elif name == "a":
            self._in_link = True
        elif name in _BLOCKS and name != "body":
            self._close_block()
            self._in_link = False
            self._pop_open(("p",), _BLOCKS - {"p"})
            if name in _ENDS:
                self._pop_open(*_ENDS[name])
            if name != "hr":
                self._push(name, rest)

    def _push(self, name: str, rest: str) -> None:
        _, node, in_article = self._stack[-1]
        said = [(k.lower(), w.lower()) for k, *v in _CLASS.findall(rest) for w in "".join(v).split()] if "=" in rest else []
        parts = _name_parts([w for _, w in said])
        furniture = self.furniture[node] or _is_furniture(name, parts, in_article)
        in_article = in_article or name in _ARTICLE or bool(parts & _ARTICLE)
        if name in _CONTAINERS and self.depth[node] < DEEPEST or furniture != self.furniture[node]:
            step = ".".join([name, *sorted({_NUMBER.sub("#", w) for k, w in said if k == "class"})])
            self.parent.append(node)
            self.path.append(f"{self.path[node]}>{step}")
            self.depth.append(self.depth[node] + 1)
            self.furniture.append(furniture)
            node = len(self.parent) - 1
        self._stack.append((name, node, in_article))

    def _pop_open(self, names: tuple[str, ...], not_beyond: frozenset | tuple) -> None:
        """End the innermost open element of ``names`` and all inside it."""
        for place in range(len(self._stack) - 1, 0, -1):
            name = self._stack[place][0]
            if name in names:
                del self._stack[place:]
                return
            if name in not_beyond:
                return

    def _end(self, name: str) -> None:
        if name == "a":
            self._in_link = False
        elif name in _BLOCKS and name != "body":
            self._close_block()
            self._pop_open((name,), ())

    def best_path(self) -> str | None:
        """The path that holds most of the page's prose and little else; of equal ones the deepest."""
        prose, everything = [0] * len(self.parent), [0] * len(self.parent)
        for node, text, linked in self.blocks:
            everything[node] += len(text)
            if not self.furniture[node] and 2 * linked <= len(text):
                prose[node] += len(text)
        for node in range(len(self.parent) - 1, 0, -1):
            prose[self.parent[node]] += prose[node]
            everything[self.parent[node]] += everything[node]
        if not prose[0]:
            return None
        at_path: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
        for node, path in enumerate(self.path):
            total = at_path[path]
            total[0] += prose[node]
            total[1] += everything[node]
            total[2] = self.depth[node]
        # Harmonic mean of the share of the prose inside and the share of prose in all that is inside.
        return max(at_path, key=lambda p: (2 * at_path[p][0] / (at_path[p][1] + prose[0]), at_path[p][2], p))

    def text_at(self, path: str) -> str:
        """The blocks at and below ``path``, without furniture."""
        inside = [False] * len(self.parent)
        for node, parent in enumerate(self.parent):
            inside[node] = self.path[node] == path or parent >= 0 and inside[parent]
        return "\n\n".join(text for node, text, _ in self.blocks if inside[node] and not self.furniture[node])


def extract(html: str | None, paths: list[str]) -> str:
    """The text at the first of ``paths`` that has any, else at the page's own best path."""
    page = Page(html or "")
    for path in paths:
        if path in page.path and (text := page.text_at(path)):
            return text
    return page.text_at(page.best_path() or "body")


def host_of(url: str = "url"):
    """The lower-case host name of a url column; an empty string if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [Page(html.as_py() or "").best_path() for html in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], names=["host", "path"])


def winning_paths(pages: DataFrame) -> DataFrame:
    """``host`` and its ``paths`` with the most votes, the winner first."""
    votes = pages.select(host_of().alias("host"), "html").mapInArrow(_vote, "host string, path string").dropna()
    counted = votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    by_votes = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    ranked = counted.withColumn("place", F.row_number().over(by_votes)).filter(F.col("place") <= PATHS_A_HOST)
    in_order = F.array_sort(F.collect_list(F.struct("place", "path")))
    return ranked.groupBy("host").agg(F.transform(in_order, lambda p: p["path"]).alias("paths"))


def _read_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [extract(html.as_py(), paths.as_py() or []) for html, paths in zip(batch.column(2), batch.column(3))]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).cast(pa.int64()),
                batch.column(1),
                pa.array(texts, pa.string()),
                pa.array([len(t) for t in texts], pa.int64()),
            ],
            names=["page_id", "url", "text", "n_chars"],
        )


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page (``page_id``, ``url``, ``html``) and its length in code points.

    White space inside a block becomes one space, and blocks are joined by an
    empty line. Menus, page headers, footers, sidebars, notices, adverts, forms
    and reader comments are left out. A page without html or text gives an
    empty string; pages without a usable url vote together. Repeated rows are
    returned as often as they occur.
    """
    paths = staged(winning_paths(pages), "host-paths")
    keyed = pages.select("page_id", "url", "html", host_of().alias("host"))
    return keyed.join(light(paths, array="paths"), on="host", how="left").select("page_id", "url", "html", "paths").mapInArrow(_read_again, TEXT)
