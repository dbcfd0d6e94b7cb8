"""Main text of web pages, by differencing pages with their nearest neighbours.

Pages of one site share their frame: menus, notices, footers. Within each host,
pages are ordered by URL path and every page is compared with the neighbour whose
path is nearest. Both are read as lines of text, the lines are aligned by their
longest common subsequence, and lines that both pages have are deleted as frame.
A copy of a page shares its article too, so neighbours that are mostly the same are
passed over for the nearest one with other content. Where all neighbours are mostly
the same, the page has little but its frame, and what all of them have is frame.

Many sites mark what a line belongs to. Lines inside menus, footers, forms and other
elements that never hold an article are dropped beforehand, since menus can differ
from page to page; lines inside an article element are kept even if a neighbour
repeats them, since articles are copied too.

Pages are compared by the hashes of their lines, so that no text is shuffled: pages are read
once for their outlines and again for their text without the lines found to be frame.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.scratch import Scratch
from martlake.operators.ranking import with_position

# Elements whose content is never part of an article: those that stand between blocks, then those within a line.
DROPPED_BLOCKS = {"head", "nav", "footer", "aside", "form", "dialog", "menu"}
DROPPED = DROPPED_BLOCKS | {
    "script", "style", "noscript", "template", "button", "select", "textarea", "iframe", "svg", "canvas", "object",
}
# Elements that hold the article where a page has them.
ARTICLE = {"article", "main"}
# Classes, ids and roles that mark the same as a dropped element.
DROPPED_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "complementary", "contentinfo", "search",
}
# Words that say only where or how such an element stands: "site-footer" is a footer, "search-method" no search box.
PLAIN_NAMES = {
    "area", "articles", "bar", "block", "bottom", "box", "buttons", "container", "form", "global", "header", "icons", "inner",
    "left", "links", "list", "main", "page", "posts", "primary", "right", "secondary", "section", "signup", "site", "slot",
    "top", "widget", "wrapper",
}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | DROPPED_BLOCKS
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements whose end tag may be left out: what their successor ends, and the elements that it does not look beyond.
_ROWS, _CELLS = {"tr", "tbody", "thead", "tfoot"}, {"td", "th"}
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (_CELLS, {"table"}), "th": (_CELLS, {"table"}), "tr": (_CELLS | {"tr"}, {"table"}),
    "tbody": (_ROWS | _CELLS, {"table"}), "tfoot": (_ROWS | _CELLS, {"table"}), "option": ({"option"}, {"select"}),
}
COPY = 0.8  # share of their characters from which two pages are mostly the same
REACH = 8  # different pages to either side that a page is compared with
BLOCK = 256  # pages decided together
_PARTS = re.compile(r"[^a-z0-9]+")


def _dropped_name(name: str) -> bool:
    """Whether a whole class, id or role names an element that never holds an article."""
    words = set(_PARTS.split(name.lower())) - {""}
    return bool(words & DROPPED_NAMES) and not {w for w in words if not w.isdigit()} - DROPPED_NAMES - PLAIN_NAMES


class _Lines(HTMLParser):
    """Collects (text, in article) for every block of text outside dropped elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, bool, bool]] = []  # tag, dropped, in article

    def _state(self) -> tuple[bool, bool]:
        return self.open[-1][1:] if self.open else (False, False)

    def flush(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self._state()[1]))
        self.text = []

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the outermost open element of ``tags`` that no element of ``within`` encloses more tightly."""
        found = None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in within:
                break
            if self.open[at][0] in tags:
                found = at
        if found is not None:
            del self.open[found:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            self._end({"p"}, BLOCKS - {"p"} | {"button", "object"})
        elif tag == "br":
            self.text.append(" ")
        if tag in ENDED_BY:
            self._end(*ENDED_BY[tag])
        if tag in VOID:
            return
        dropped, article = self._state()
        named = tag not in ("html", "body") and any(
            _dropped_name(name) for key, value in attrs if key in ("class", "id", "role") for name in (value or "").split()
        )
        page_header = tag == "header" and not article
        self.open.append((tag, dropped or page_header or tag in DROPPED or named, article or tag in ARTICLE))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        for at in range(len(self.open) - 1, -1, -1):  # also closes what was left open inside
            if self.open[at][0] == tag:
                del self.open[at:]
                return

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """The text lines of a page in order, each with whether an article element holds it.

    A line is the text of one block element, white space runs turned into single spaces.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.lines


def shared_lines(a: list, b: list) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of the lines of both.

    Works on the lines that both pages have, in time and memory that grow with the
    number of their matching pairs of lines, not with the product of the page lengths.
    """
    places: dict[object, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    from bisect import bisect_left

    ends: list[int] = []  # smallest place in b that ends a common subsequence of each length
    links: list[tuple[int, object]] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            at = bisect_left(ends, j)
            link = (i, links[at - 1] if at else None)
            if at == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[at], links[at] = j, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def _nearness(a: str, b: str) -> int:
    """Characters that two paths have in common from the start."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _differ(a: dict, b: dict) -> bool:
    """Whether two pages have different content: their common lines are not most of the longer one."""
    theirs = set(b["lines"])
    shared = sum(size for line, size in zip(a["lines"], a["sizes"]) if line in theirs)
    return shared <= COPY * max(sum(a["sizes"]), sum(b["sizes"]))


def frame_lines(page: dict, around: list[dict]) -> list[int]:
    """Positions of the lines that a page shares with its neighbours of the same host and no article element holds.

    Pages are dicts of path, lines (their hashes), sizes (their characters) and article (whether an
    article element holds the line). A single neighbour that is mostly the same may be a copy and takes
    nothing away.
    """
    lines = page["lines"]
    differing = [other for other in around if _differ(page, other)]
    if differing:
        shared = shared_lines(lines, max(differing, key=lambda other: _nearness(page["path"], other["path"]))["lines"])
    else:
        common = set(lines).intersection(*(other["lines"] for other in around)) if len(around) > 1 else set()
        shared = {i for i, line in enumerate(lines) if line in common}
        shared = shared if len(shared) < len(lines) else set()
    return sorted(i for i in shared if not page["article"][i])


_OUTLINE = "host string, path string, page binary, lines array<long>, sizes array<int>, article array<boolean>"


def _outlines(pages: DataFrame) -> DataFrame:
    """The lines of every page as hashes, with their lengths and whether an article element holds them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_lines(html) for html in batch.column(3).to_pylist()]
            lines = [
                [int.from_bytes(blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True) for line, _ in page]
                for page in found
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(i) for i in range(3)), pa.array(lines, pa.list_(pa.int64())),
                    pa.array([[len(line) for line, _ in page] for page in found], pa.list_(pa.int32())),
                    pa.array([[article for _, article in page] for page in found], pa.list_(pa.bool_())),
                ],
                ["host", "path", "page", "lines", "sizes", "article"],
            )

    return pages.select("host", "path", "page", "html").mapInArrow(read, _OUTLINE)


def _differenced(contents: DataFrame) -> DataFrame:
    """The frame of each different page (host, content, path, lines, sizes, article) that has
    one, as line positions, one block of neighbours at a time."""

    def decide(table: pa.Table) -> pa.Table:
        pages = table.sort_by("position").to_pylist()
        rows = []
        for i, page in enumerate(pages):
            if page["position"] // BLOCK == page["block"]:
                around = [p for p in pages[max(i - REACH, 0) : i] + pages[i + 1 : i + 1 + REACH] if p["host"] == page["host"]]
                frame = frame_lines(page, around)
                if frame:
                    rows.append((page["host"], page["content"], frame))
        kinds = (pa.string(), pa.string(), pa.list_(pa.int32()))
        return pa.Table.from_arrays(
            [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], ["host", "content", "frame"]
        )

    placed = with_position(contents, [F.col("host"), F.col("path"), F.col("content")])
    at = F.col("position")
    blocks = F.array_distinct(F.array(*[F.floor((at + by) / BLOCK) for by in (-REACH, 0, REACH)]))  # also as neighbours
    return placed.withColumn("block", F.explode(blocks)).groupBy("block").applyInArrow(
        decide, "host string, content string, frame array<int>"
    )


def _texts(pages: DataFrame) -> DataFrame:
    """The text of every page without the lines at the positions in ``frame``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, frame in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                gone = set(frame or ())
                texts.append("\n".join(line for i, (line, _) in enumerate(page_lines(html)) if i not in gone))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html", "frame").mapInArrow(read, "page_id long, url string, text string")


def main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and text, the article's blocks joined by line ends.

    A page without HTML, or of which nothing remains, has empty text. Pages without a
    URL, and those of a host that has only copies of them, have no neighbour and lose no
    shared lines. Pages of one host with the same lines are compared once and get the
    same text. Other columns are ignored.
    """
    address = "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    located = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce(F.lower(F.regexp_extract("url", address, 1)), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract("url", address, 2), F.lit("")).alias("path"),
        F.unhex(F.md5(F.coalesce("html", F.lit("")))).alias("page"), "html",
    )
    scratch = Scratch(pages.sparkSession, "pages")
    outlines = scratch.write("outlines", _outlines(located.filter("host != ''"))).withColumn(
        "content", F.md5(F.to_json(F.struct("lines", "article")))
    )
    contents = outlines.filter("size(lines) > 0").groupBy("host", "content").agg(F.min(F.struct("path", "lines", "sizes", "article")).alias("first"))
    frames = scratch.write("frames", _differenced(contents.select("host", "content", "first.*")))
    framed = scratch.write("framed", outlines.select("host", "content", "page").join(frames, ["host", "content"]).select(
        "host", "page", "frame"
    ).distinct())
    return _texts(located.join(framed, ["host", "page"], "left"))
