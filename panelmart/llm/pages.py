"""Main text of web pages, by markup and by comparing pages with near URLs.

Pages of one host share their frame: menus, notices, sidebars. Each page is paired with the
pages next to it in URL order, both pages' lines are aligned by their longest common
subsequence, and shared lines are deleted. What a page itself marks as its article is kept
even where another page has the same words, since articles are copied and quoted.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm.common import read_table

#: Elements whose content is not text to read; the content may hold anything, tags too.
OPAQUE = ("script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object")
PIECES = re.compile(
    r"<!--.*?(?:-->|$)|<(?P<opaque>" + "|".join(OPAQUE) + r")\b[^>]*>.*?(?:</(?P=opaque)\s*>|$)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I)
BLOCKS = frozenset(("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
                    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody "
                    "td tfoot th thead tr ul").split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id or role, that hold everything but the article.
FRAME_TAGS = frozenset("nav footer aside form button select menu dialog".split())
FRAME_WORDS = frozenset(("ad ads advert adverts advertisement banner sponsored promo nav navbar navigation menu breadcrumb breadcrumbs footer "
                         "sidebar aside cookie cookies consent notice popup modal newsletter subscribe comment comments reply replies respond "
                         "disqus share social related contentinfo complementary").split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
WORDS = re.compile(r"[A-Za-z]+")
#: Names such as has-sidebar, which tell what is beside an element or in it, not what it is.
BESIDE = re.compile(r"(?<![\w-])(?:has|with|no|without)[-_][\w-]*", re.I)
#: What comes first: the end of a form, or an article inside it, as on pages that are one large form.
FORM_CONTENT = re.compile(r"</form\s*>|<(?P<article>article|main)\b", re.I)


class Line(NamedTuple):
    text: str
    article: bool  # inside an element that marks the article


def page_lines(source: str | None) -> list[Line]:
    """The readable blocks of a page outside its marked frame, white space and references resolved."""
    lines: list[Line] = []
    open_: list[tuple[str, bool, bool]] = []  # tag, in the frame, in the article
    parts: list[str] = []
    at, frame, article = 0, False, False

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not frame:
            lines.append(Line(text, article))

    source = source or ""
    for m in PIECES.finditer(source):
        parts.append(source[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag in BLOCKS:
            end_line()
        if m["close"]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == tag:
                    del open_[i:]
                    break
        elif tag not in VOID and not (m["attributes"] or "").endswith("/"):
            if tag in ("p", "li") and open_ and open_[-1][0] == tag:
                open_.pop()  # closed by the next one
            _, in_frame, in_article = open_[-1] if open_ else ("", False, False)
            in_article = in_article or tag in ("article", "main")
            if not in_frame and tag not in ("html", "body", "article", "main"):
                names = {w.lower() for x in NAMES.findall(m["attributes"]) for w in WORDS.findall(BESIDE.sub("", x))}
                whole_page = tag == "form" and (inside := FORM_CONTENT.search(source, at)) and inside["article"]
                in_frame = tag in FRAME_TAGS and not whole_page or tag == "header" and not in_article or bool(names & FRAME_WORDS)
            open_.append((tag, in_frame, in_article))
        _, frame, article = open_[-1] if open_ else ("", False, False)
    parts.append(source[at:])
    end_line()
    return lines


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` on a common subsequence with ``b``: the longest one unless lines repeat.

    The k-th copy of a line only matches the k-th copy on the other side. Every line then has
    one partner at most, and the longest increasing run of partners is found in n log n.
    """
    def numbered(lines: list[str]) -> Iterator[tuple[str, int]]:
        seen: dict[str, int] = {}
        for line in lines:
            seen[line] = seen.get(line, 0) + 1
            yield line, seen[line]

    place = {x: i for i, x in enumerate(numbered(b))}
    ends: list[int] = []
    last: list[int] = []  # place in a that ends the best run of each length
    before: dict[int, int | None] = {}
    for i, x in enumerate(numbered(a)):
        j = place.get(x)
        if j is not None:
            k = bisect_left(ends, j)
            ends[k:k + 1], last[k:k + 1] = [j], [i]
            before[i] = last[k - 1] if k else None
    out: set[int] = set()
    i = last[-1] if last else None
    while i is not None:
        out.add(i)
        i = before[i]
    return out


def main_text(lines: list[Line], neighbours: list[list[Line]]) -> str:
    """The page's lines without those outside the article that a neighbour shares."""
    loose = [i for i, x in enumerate(lines) if not x.article]
    gone: set[int] = set()
    if loose:
        own = [lines[i].text for i in loose]
        for other in neighbours:
            gone |= {loose[k] for k in shared_lines(own, [x.text for x in other if not x.article])}
    return "\n".join(x.text for i, x in enumerate(lines) if i not in gone)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page; text is empty where none is left.

    Pages are range-partitioned by host and path, so a large host is spread over many tasks,
    and compared with the page before and the page after them. The first and the last page of
    a range have one neighbour only. Pages without a URL and sole pages of a host have none;
    for them the markup alone decides. Equal URLs are ordered by page_id.
    """
    url = F.coalesce("url", F.lit(""))
    keyed = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
        F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1).alias("path"))
    order = ["host", "path", "page_id"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        window: list[tuple] = []  # (row, lines) of the page before and the page in hand

        def done(after: tuple | None) -> dict:
            row, lines = window[-1]
            near = [x for x in (window[0] if len(window) > 1 else None, after) if x]
            text = main_text(lines, [x[1] for x in near if row.host and x[0].host == row.host])
            return {"page_id": row.page_id, "url": row.url, "text": text, "n_chars": len(text)}

        for b in batches:
            out = []
            for row in b.itertuples(index=False):
                current = (row._replace(html=None), page_lines(row.html))
                if window:
                    out.append(done(current))
                window = [*window[-1:], current]
            yield _frame(out)
        if window:
            yield _frame([done(None)])

    return (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(run, "page_id long, url string, text string, n_chars long"))


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["page_id", "url", "text", "n_chars"]).astype({"page_id": "Int64", "n_chars": "int64"})


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
