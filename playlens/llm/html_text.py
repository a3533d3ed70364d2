"""Main text of web pages by line-block distribution.

Markup is stripped to one line of text for each block element. Over windows of a few neighbouring
lines, the summed text length surges where the article begins and dives where it ends; the lines
between are the main text. Parts whose markup names another purpose (menus, adverts, forms, ...) have no length.
Where much of that running text lies inside a marked article, the main text is the whole of that article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose content is never text, then start and end tags, then other markup.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|annotation|select|title|object|canvas|audio|video)\b"
    r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>", re.I | re.S)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that close when a sibling or any block starts, so their end tag may be missing.
CLOSED_BY_BLOCK = frozenset("p li dt dd tr td th option".split())
ASIDE_TAGS = frozenset("nav header footer aside form button menu dialog label".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Words of class and id names that mark a part as not the article.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo promoted promotion recommended related replies respond search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe subscription teaser toolbar widget".split())
#: Those of them that never mark the article, however long the part is.
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
ATTRIBUTE = re.compile(r"([a-z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
WINDOW = 3
#: Summed characters of a window from which on it counts as running text.
SURGE = 120
#: A marked article with a smaller share of the running text than this is a teaser beside the main text.
MARKED_SHARE = 0.25


def is_aside(tag: str, attributes: str, doubtful: bool = True) -> bool:
    """Whether an element's tag or attributes say that it isn't part of an article.

    Some pages have their article inside a form, or a class such as ``category-social`` on it. Such signs count only if ``doubtful``.
    """
    if tag in ASIDE_TAGS and (doubtful or tag != "form"):
        return True
    if not attributes.strip():
        return False
    given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in given or given.get("aria-hidden") == "true" or given.get("role", "").lower() in ASIDE_ROLES:
        return True
    if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", given.get("style", ""), re.I):
        return True
    names = ASIDE_NAMES if doubtful else COMMENT_NAMES
    for name in f"{given.get('class', '')} {given.get('id', '')}".split():
        parts = [p.lower() for p in NAME_PARTS.findall(name)]
        if not {"has", "with", "no", "without"} & set(parts) and names & set(parts):
            return True
    return False


def text_lines(page: str, kept: frozenset[int] = frozenset()) -> tuple[list[tuple[str, int, int]], dict[int, int]]:
    """``(text, mark, linked)`` for each block in page order, without parts that are asides, and the length of doubtful asides.

    ``mark`` is 2 inside an ``article``, 1 inside a ``main`` and 0 elsewhere; ``linked`` counts the
    characters inside links. Asides are named by the position of their start tag; those in ``kept`` are read.
    """
    doubtful: dict[int, int] = {}
    aside = -1
    lines: list[tuple[str, int, int]] = []
    held: list[str] = []
    depth = {"article": 0, "main": 0, "a": 0}
    linked, at, skip, nested = 0, 0, "", 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            lines.append((text, 2 if depth["article"] else 1 if depth["main"] else 0, linked))
        held.clear()
        linked = 0

    for m in MARKUP.finditer(page):
        if not skip and m.start() > at:
            held.append(page[at:m.start()])
            linked += (m.start() - at) * (depth["a"] > 0)
        elif skip and aside in doubtful:
            doubtful[aside] += len(page[at:m.start()].strip())
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if skip:
            if tag == skip:
                nested += -1 if m["end"] else 1 if skip not in CLOSED_BY_BLOCK else 0
            if nested > 0 and not (skip in CLOSED_BY_BLOCK and tag in BLOCKS):
                continue
            closed, skip = tag == skip and bool(m["end"]), ""
            if closed:
                continue
        if tag == "br":
            held.append(" ")
        if tag in BLOCKS:
            close()
        if (not m["end"] and tag not in VOID and tag not in ("html", "body", "main")
                and is_aside(tag, m["attributes"], m.start() not in kept)):
            close()
            skip, nested, aside = tag, 1, m.start()
            if not is_aside(tag, m["attributes"], doubtful=False):
                doubtful[aside] = 0
        elif tag in depth:
            depth[tag] = max(0, depth[tag] + (-1 if m["end"] else 1))
    if not skip:
        held.append(page[at:])
    close()
    return lines, doubtful


def article_lines(page: str) -> list[tuple[str, int, int]]:
    """The page's lines as in ``text_lines``; a doubtful aside with more text than all the rest holds the article, and is read."""
    kept: frozenset[int] = frozenset()
    while True:
        lines, doubtful = text_lines(page, kept)
        longest = max(doubtful, key=doubtful.get, default=None)
        if longest is None or doubtful[longest] <= sum(len(t) for t, _, _ in lines) + sum(doubtful.values()) - doubtful[longest]:
            return lines
        kept |= {longest}


def main_text(page: str | None) -> str:
    """The lines from the surge to the dive of the page's text, joined by line feeds."""
    lines = article_lines(page or "")
    weights = [max(0, len(t) - 2 * linked) for t, _, linked in lines]
    sums = [sum(weights[i:i + WINDOW]) for i in range(len(weights))]
    running = [i for i, w in enumerate(weights) if w > 0 and max(sums[max(0, i - WINDOW + 1):i + 1]) >= min(SURGE, max(sums))]
    lengths = [sum(weights[i] for i in running if lines[i][1] == mark) for mark in (0, 1, 2)]
    mark = next((m for m in (2, 1) if lengths[m] and (lengths[m] > MARKED_SHARE * sum(lengths) or sum(lengths) < SURGE)), 0)
    if not mark and running:
        # Short or linked lines do not end the main text.
        lines = lines[running[0]:running[-1] + 1]
    return "\n".join(t for t, m, _ in lines if m == mark) if running else ""


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Adds ``text`` (main text of the page) and ``n_chars`` (its code points) to every row.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by one line feed; nothing is cut. A null, empty or textless page gives an empty text.
    Columns of those names in the input are replaced.
    """
    pages = pages.drop("text", "n_chars")

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    return pages.withColumn("text", extract(html_column)).withColumn("n_chars", F.length("text").cast("long"))
