"""Main text of web pages, found by agreement between the pages of a host.

A page's containers are scored by the running text that they hold.  Each page
votes for the path of its best container: the tags and classes from the root
down, without digits, so that pages of one layout vote alike.  The votes are
counted for each host, and every page is then read again from the containers on
its host's winning path, or from its own best one where the path is missing.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import column_function, free_names, with_fields
from ledgerline.session import work_dir

#: Elements whose content is never part of an article.
LEFT_OUT = frozenset(
    "head title script style noscript template iframe object svg canvas nav header footer aside "
    "form button select textarea dialog menu".split()
)
#: Words in class, id and role that mark such content in other elements.
LEFT_OUT_WORDS = frozenset(
    "ad ads advert advertisement advertising adsense sponsor sponsored promo banner cookie cookies "
    "consent notice notices popup modal overlay sidebar comment comments disqus share sharing social "
    "related recommended newsletter subscribe signup breadcrumb breadcrumbs pagination pager menu "
    "nav navbar navigation footer header masthead toolbar widget".split()
)
RAW = frozenset("script style textarea title noscript iframe template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("body article main section div td".split())
#: Start tags that end an open element of the same group.
ENDED_BY = {
    t: frozenset(g.split()) for g in ("p", "li", "dt dd", "tr", "td th", "option") for t in g.split()
}
#: Block elements also end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr main menu nav ol p pre section table ul".split()
)

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/<>]*)([^<>]*)>"""
    r"""|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z][^<>]*\Z""",
    re.DOTALL,
)
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PLAIN = re.compile(r"[^a-z]+")


class Page:
    """The elements of a page and its text in blocks.

    Elements know their parent and their own part of the path only, so that deep
    nesting takes no more room than the page.
    """

    def __init__(self, source: str):
        self.tags, self.parents, self.labels = ["#root"], [0], [""]
        #: the container around an element or itself, and whether a link lies in between
        self.containers, self.linked = [0], [False]
        #: left out by its tag, and by its class, id or role
        self.hidden, self.marked = [False], [False]
        #: (element, text) in page order; None for a text begins a new block
        self.pieces: list[tuple[int, str | None]] = []
        opened, at = [0], 0
        find = _TAG.search
        while tag := find(source, at):
            if tag.start() > at:
                self.pieces.append((opened[-1], source[at : tag.start()]))
            at = tag.end()
            name = (tag[2] or tag[5] or "").lower()
            if not name:
                continue
            if name not in INLINE:
                self.pieces.append((opened[-1], None))
            if tag[1] or tag[4]:
                self._close(opened, name)
                continue
            self._imply_ends(opened, name)
            if name in VOID:
                continue
            opened.append(self._add(opened[-1], name, tag[3] or tag[6] or ""))
            if name in RAW:
                end = re.compile(f"</{re.escape(name)}", re.IGNORECASE).search(source, at)
                at = end.start() if end else len(source)
        self.pieces.append((opened[-1], source[at:]))
        self._hide()

    def _add(self, parent: int, name: str, attributes: str) -> int:
        words, classes = set(), []
        for mark in _MARKS.finditer(attributes):
            value = (mark[2] or mark[3] or mark[4] or "").lower()
            # headings and paragraphs have ids to be linked to, and headings are no page header
            if name not in HEADINGS and (name != "p" or mark[1].lower() != "id"):
                words.update(_PLAIN.split(value))
            if mark[1].lower() == "class":
                classes += [c for c in (re.sub(r"\d+", "", v) for v in value.split()) if c]
        self.tags.append(name)
        self.parents.append(parent)
        self.labels.append(".".join([name, *sorted({*classes})]))
        own, at = name in CONTAINERS, len(self.tags) - 1
        self.containers.append(at if own else self.containers[parent])
        self.linked.append(not own and (name == "a" or self.linked[parent]))
        self.hidden.append(name in LEFT_OUT)
        self.marked.append(name not in ("html", "body") and not words.isdisjoint(LEFT_OUT_WORDS))
        return at

    def _hide(self) -> None:
        """Leave out marked elements too, but for those that hold most of the running text.

        A layout class such as ``with-sidebar`` marks the whole article.
        """
        held = [0] * len(self.tags)
        for i in range(1, len(self.tags)):
            self.hidden[i] = self.hidden[i] or self.hidden[self.parents[i]]
        for element, text in self.pieces:
            if text and not self.hidden[element] and not self.linked[element]:
                held[element] += len(text.strip())
        for i in range(len(self.tags) - 1, 0, -1):  # children come after their parents
            held[self.parents[i]] += held[i]
        for i in range(1, len(self.tags)):
            most = 2 * held[i] > held[0]
            self.hidden[i] = self.hidden[i] or self.hidden[self.parents[i]] or self.marked[i] and not most

    def path(self, element: int) -> str:
        """Tags and classes from the root to an element."""
        parts = []
        while element:
            parts.append(self.labels[element])
            element = self.parents[element]
        return "/".join(["", *reversed(parts)])

    def _on_path(self, path: str) -> set[int]:
        """Elements that have exactly this path."""
        parts = path.split("/")
        depth = [0] + [-1] * (len(self.tags) - 1)  # -1 once an element is off the path
        for i in range(1, len(self.tags)):
            above = depth[self.parents[i]]
            if 0 <= above < len(parts) - 1 and self.labels[i] == parts[above + 1]:
                depth[i] = above + 1
        return {i for i, d in enumerate(depth) if i and d == len(parts) - 1}

    def _close(self, opened: list[int], name: str) -> None:
        for depth in range(len(opened) - 1, 0, -1):
            if self.tags[opened[depth]] == name:
                del opened[depth:]
                return
            if self.tags[opened[depth]] in CONTAINERS and name not in CONTAINERS | {"html"}:
                return  # an end tag without a start doesn't end the container around it

    def _imply_ends(self, opened: list[int], name: str) -> None:
        ended = ENDED_BY.get(name, frozenset()) | ({"p"} if name in ENDS_PARAGRAPH else frozenset())
        if ended:
            for depth in range(len(opened) - 1, 0, -1):
                if self.tags[opened[depth]] in ended:
                    del opened[depth:]
                    return
                if self.tags[opened[depth]] in CONTAINERS | {"ul", "ol", "table", "dl"}:
                    return

    def best_container(self) -> tuple[int, float]:
        """The container with the most running text of its own, and that text's share."""
        held: dict[int, float] = defaultdict(float)
        whole = 0
        for element, text in self.pieces:
            if not text or self.hidden[element]:
                continue
            size = len(text.strip())
            whole += size
            held[self.containers[element]] += 0.0 if self.linked[element] else size
        if not held:
            return 0, 0.0
        for element in sorted(held, reverse=True):  # children come after their parents
            if element:
                parent = self.containers[self.parents[element]]
                # an article dealt out over sections belongs together
                held[parent] = held.get(parent, 0.0) + 0.6 * held[element]
        best = min(held, key=lambda e: (-held[e], e))
        return best, held[best] / max(1, whole)

    def text(self, path: str | None) -> str:
        """Text of the containers on ``path``, else of the page's best container."""
        chosen = self._on_path(path) if path else set()
        if not chosen:
            chosen = {self.best_container()[0]}
        inside = [False] * len(self.tags)
        for i, parent in enumerate(self.parents):
            inside[i] = i in chosen or i > 0 and inside[parent]
        blocks, block = [], []
        for element, text in [*self.pieces, (0, None)]:
            if text is None:
                if block:
                    blocks += " ".join("".join(block).split()),
                block = []
            elif inside[element] and not self.hidden[element]:
                block.append(html.unescape(text))
        return " ".join(b for b in blocks if b)


def host_paths(df: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """The winning path of each host; pages without a host vote together."""

    def start():
        def vote(value: str | None) -> dict:
            page = Page(value or "")
            best, share = page.best_container()
            return {"path": page.path(best) if best else "", "share": share}

        return vote

    vote = column_function("struct<path:string,share:double>", start)
    votes = df.select(host_of(url).alias("host"), vote(F.col(source)).alias("vote"))
    return (
        votes.where(F.col("vote.path") != "")
        .groupBy("host", F.col("vote.path").alias("path"))
        .agg(F.count("*").alias("pages"), F.sum("vote.share").alias("share"))
        .groupBy("host")
        .agg(F.max_by("path", F.struct("pages", F.round("share", 6), "path")).alias("path"))
    )


def host_of(url: str):
    found = F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.coalesce(found, F.lit(""))


def extract_text(df: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """Add ``text``, the page's main text, empty if it has none.

    Null pages count as empty.  A column named ``text`` is replaced; all rows
    and all other columns stay.
    """
    spark = df.sparkSession
    # written first, so that Spark knows its size when it chooses the join
    folder = work_dir(spark, "host-paths")
    host_paths(df, url, source).write.parquet(folder)
    own = free_names(df, "host", "path")
    winners = spark.read.parquet(folder).select(
        F.col("host").alias(own["host"]), F.col("path").alias(own["path"])
    )
    joined = df.withColumn(own["host"], host_of(url)).join(winners, own["host"], "left")
    read = column_function(
        "struct<text:string>", lambda: lambda value, path: {"text": Page(value or "").text(path)}
    )
    return with_fields(joined, read(F.col(source), F.col(own["path"])), ["text"]).drop(*own.values())
