"""Main text of web pages, by the distribution of text over their lines.

Markup is stripped, so that every block element leaves a line.  Sections that are
boilerplate by their tag or class go with it.  What is left is judged by how much
text stands close together: the lengths of lines are summed over a sliding window,
a sum that surges starts a dense part and one that dives ends it.  Everything
between the first surge and the last dive is the main text; menus, notices and
footers that no markup names lie outside.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Lines whose lengths are summed, and the sum from which they are dense text.
WINDOW = 3
DENSE = 120

# Elements whose content is not text.
RAW = frozenset("script style textarea title noscript template svg iframe".split())
# Elements inside which a line of text goes on.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements that have no content and so never close.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Open elements that the start of another one ends; every block ends a paragraph.
ENDED_BY = {
    "li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "option": ("option",),
    "tr": ("p", "td", "th", "tr"), "td": ("p", "td", "th"), "th": ("p", "td", "th"),
}
END_IS_OPTIONAL = frozenset(("p", *ENDED_BY))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold lines together; text on either side of their edge is apart.
GROUPS = frozenset("address article aside blockquote center div dl footer header main nav ol section table ul".split())
ARTICLES = frozenset(("article", "main"))

# Sections that are never part of an article, by tag, and by a whole class name or role.
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog button select head".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation "
    "menu main-menu breadcrumb breadcrumbs sidebar side-bar widget header site-header page-header masthead footer site-footer "
    "page-footer copyright cookie cookies cookie-banner cookie-notice consent notice popup modal newsletter subscribe signup "
    "share sharing share-buttons social social-links related related-posts comment comments comment-list replies disqus search "
    "search-form login complementary contentinfo".split()
)
# Ids are names of places within a text as well; only these always mean reader comments.
COMMENT_IDS = frozenset(("comments", "disqus_thread"))
# These belong to an article if they stand in one.
HEADERS = frozenset(("header", "page-header"))

TAG_NAME = re.compile(r"</?([a-z][a-z0-9:-]*)", re.IGNORECASE)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
COPYRIGHT = re.compile(r"(?:copyright\s*)?(?:©|\(c\)\s*\d)|copyright\s+\d", re.IGNORECASE)


class Tag(NamedTuple):
    name: str
    closes: bool
    attributes: str


class Line:
    """A line of text: how much of it is no link, whether it stands apart from the
    one before, lies in an article, and was dropped with a boilerplate section."""

    __slots__ = ("text", "weight", "apart", "in_article", "dropped")

    def __init__(self, text: str, weight: int, apart: bool, in_article: bool, dropped: bool):
        self.text, self.weight, self.apart, self.in_article, self.dropped = text, weight, apart, in_article, dropped


def tokens(html: str) -> Iterator[str | Tag]:
    """Texts and tags of a page, without comments and the content of raw elements.

    Goes through the page once: a search for a character that is far off or
    missing is remembered, so broken markup takes no longer than sound one.
    """
    ahead: dict[str, int] = {}

    def find(character: str, at: int) -> int:
        if ahead.get(character, -1) < at:
            found = html.find(character, at)
            ahead[character] = found if found >= 0 else len(html)
        return ahead[character]

    def tag_end(at: int) -> int:
        """The ">" that ends a tag; one in a quoted value does not."""
        while True:
            end = find(">", at)
            quote = min(find('"', at), find("'", at))
            if quote >= end:
                return end
            at = quote + 1
            if html[max(quote - 2, 0) : quote].rstrip().endswith("="):
                closing = find(html[quote], at)
                at = closing + 1 if closing < len(html) else at

    at = 0
    while at < len(html):
        start = find("<", at)
        if start > at:
            yield html[at:start]
        if start == len(html):
            return
        named = TAG_NAME.match(html, start)
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
        elif named or html.startswith(("<!", "<?", "</"), start):
            end = tag_end(named.end()) if named else find(">", start)
            if end == len(html):
                # Cut off in a tag.
                return
            at = end + 1
            if named:
                tag = Tag(named[1].lower(), html[start + 1] == "/", html[named.end() : end])
                yield tag
                if tag.name in RAW and not tag.closes:
                    closing = re.compile(rf"</{tag.name}\b[^>]*>", re.IGNORECASE).search(html, at)
                    at = closing.end() if closing else len(html)
        else:
            yield "<"
            at = start + 1


def is_boilerplate(tag: Tag, in_article: bool) -> bool:
    if tag.name in BOILERPLATE_TAGS:
        return not (in_article and tag.name in HEADERS)
    if tag.name in HEADINGS or tag.name in ("html", "body", *ARTICLES):
        return False
    for attribute, *values in ATTRIBUTE.findall(tag.attributes):
        names = set("".join(values).lower().split())
        if names & COMMENT_IDS if attribute.lower() == "id" else names & (BOILERPLATE_NAMES - HEADERS if in_article else BOILERPLATE_NAMES):
            return True
    return False


def page_lines(html: str) -> list[Line]:
    """The page's lines; white space in a line becomes one blank.

    A boilerplate section ends with its element, also where HTML leaves its end
    tag out.  One that should have an end tag and has none loses its first line
    only, so that a forgotten tag does not cost the rest of the page.
    """
    lines: list[Line] = []
    pieces: list[tuple[str, bool]] = []
    stack: list[str] = []
    opened: Counter[str] = Counter()
    # The outermost boilerplate element: its place in the stack and its first line.
    dropped_from = first_dropped = None
    in_link = apart = after_heading = False

    def joined(parts: list[str]) -> str:
        return " ".join(unescape("".join(parts)).split())

    def end_line() -> None:
        nonlocal in_link, apart, after_heading
        in_link = False
        if not pieces:
            return
        text = joined([t for t, _ in pieces])
        if text:
            plain = joined([t for t, link in pieces if not link]) if any(link for _, link in pieces) else text
            lines.append(Line(text, len(plain), apart, opened["article"] + opened["main"] > 0, dropped_from is not None))
            if dropped_from is None:
                apart = after_heading = False
        pieces.clear()

    def close(explicit: bool) -> None:
        nonlocal dropped_from, first_dropped
        name = stack.pop()
        opened[name] -= 1
        if len(stack) == dropped_from:
            if not explicit and name not in END_IS_OPTIONAL:
                for line in lines[first_dropped + 1 :]:
                    line.dropped = False
            dropped_from = first_dropped = None

    for token in tokens(html):
        if isinstance(token, str):
            pieces.append((token, in_link))
            continue
        if token.name in INLINE:
            if token.name == "br":
                pieces.append((" ", in_link))
            elif token.name == "a":
                in_link = not token.closes
            continue
        end_line()
        if token.closes:
            after_heading |= token.name in HEADINGS
            while opened[token.name]:
                explicit = stack[-1] == token.name
                close(explicit)
                if explicit:
                    break
        else:
            while stack and stack[-1] in ENDED_BY.get(token.name, ("p",)):
                close(False)
            if token.name not in VOID and token.name not in RAW:
                if dropped_from is None and is_boilerplate(token, opened["article"] + opened["main"] > 0):
                    dropped_from, first_dropped = len(stack), len(lines)
                stack.append(token.name)
                opened[token.name] += 1
        # A heading goes with the text below it.
        if token.name in GROUPS and dropped_from is None and not after_heading:
            apart = True
    end_line()
    while stack:
        close(False)
    return lines


def dense_parts(lengths: list[int], window: int = WINDOW, dense: int = DENSE) -> list[tuple[int, int]]:
    """Surge and dive points: ranges of lines, each covered by windows whose
    lengths sum to at least ``dense``."""
    total = np.concatenate([np.zeros(window, np.int64), np.cumsum(lengths, dtype=np.int64)])
    total = np.concatenate([total, np.full(window - 1, total[-1])])
    # Sums of the windows that end at each line and at those after the last.
    sums = total[window:] - total[:-window]
    full = np.flatnonzero(sums >= dense)
    parts: list[tuple[int, int]] = []
    for end in full.tolist():
        surge, dive = max(end - window + 1, 0), min(end + 1, len(lengths))
        if parts and surge <= parts[-1][1]:
            parts[-1] = (parts[-1][0], dive)
        else:
            parts.append((surge, dive))
    return parts


def main_lines(lines: list[Line]) -> list[Line]:
    """The lines of the main text.

    An article element with at least half of the page's text is taken whole.  On
    other pages the text reaches from the first surge to the last dive, less what
    is between dense parts and nothing but links.  A page without any surge is
    short: it keeps all but lines of links.  Copyright lines go.
    """
    lines = [line for line in lines if not line.dropped]
    inside = [line for line in lines if line.in_article]
    if inside and 2 * sum(line.weight for line in inside) >= sum(line.weight for line in lines):
        return inside
    lines = [line for line in lines if line.in_article or not COPYRIGHT.match(line.text)]
    lengths, places = [], []
    for line in lines:
        # Empty lines keep groups of lines out of each other's windows.
        lengths += [0] * (WINDOW - 1) * line.apart
        places.append(len(lengths))
        lengths.append(line.weight)
    parts = dense_parts(lengths)
    if not parts:
        return [line for line in lines if line.weight] or lines
    is_dense = np.zeros(len(lengths), bool)
    for surge, dive in parts:
        is_dense[surge:dive] = True
    return [
        line for line, at in zip(lines, places)
        if is_dense[at] or (line.weight and parts[0][0] <= at < parts[-1][1])
    ]


def main_text(html: str | None) -> str:
    """The page's main text, lines joined by an empty one.  NULL, empty and
    textless pages give ""."""
    return "\n\n".join(line.text for line in main_lines(page_lines(html))) if html else ""


def main_text_column(html: Column) -> Column:
    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py()) for p in pages), pa.string())

    return extract(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    texts = pages.select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
