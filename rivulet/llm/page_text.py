"""The main text of web pages, by markup and by differences to a neighbour page.

What elements and their names say decides first: text in menus, footers, adverts and
the like goes. Each page is then compared with the page of the nearest URL on the same
host that isn't a copy: lines that both pages have in the same order, found as their
longest common subsequence, belong to the site and go too. Only paragraphs, headings and
the like in an article stay even so, since two articles may quote the same text.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import small_batches, stored, with_likely
from rivulet.llm.url_filter import url_host, url_path

#: Comments, tags with their attributes, and declarations. What isn't closed reaches to the
#: end of the page, as in browsers; so nothing is read twice. Quotes count after "=" only.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
    |<[!?][^>]*+(?:>|\Z)""", re.S | re.X)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript template iframe svg".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
ASIDE = frozenset("nav footer aside form button select menu dialog head".split())
MAIN = frozenset("article main".split())
#: Whole names in class, id and role that mark what doesn't belong to the article.
SIDE_NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo
    cookie cookies consent footer menu nav navbar navigation newsletter notice notices popup promo related share sharing sidebar
    sponsor sponsored subscribe toolbar widget
    ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper comment-form comment-list comment-respond comments-area comments-section
    cookie-banner cookie-bar cookie-consent cookie-notice left-sidebar main-menu main-nav main-navigation nav-links nav-menu
    newsletter-signup page-footer post-navigation related-articles related-links related-posts right-sidebar share-buttons
    share-links sidebar-left sidebar-right site-footer site-navigation social-share sponsored-content widget-area""".split())
#: With one of these, a name with "comments" in it tells a state of the page and holds no comments.
STATES = frozenset("allowed closed disabled enabled has no off on open with without".split())
#: Elements that in an article hold nothing but its text; menus and notices stand in others.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption caption td th dt dd".split())
#: Elements that end an open one of the same kind.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())


#: How deep in the main part of a page an element is.
OUTSIDE, IN_MAIN, IN_ARTICLE = range(3)


class _Side:
    """A part of a page that looks like a side part, within ``outer``, until an article shows up in it."""

    __slots__ = ("outer", "out")

    def __init__(self, outer: _Side | None) -> None:
        self.outer, self.out = outer, True


def _left_out(side: _Side | None) -> bool:
    return side is not None and side.out


def _take_in(side: _Side | None) -> None:
    """With a part, all that it is in is taken in."""
    while side and side.out:
        side.out, side = False, side.outer


def _holds_comments(name: str) -> bool:
    parts = name.split("-")
    return any(p == "comment" or p.endswith("comments") for p in parts) and STATES.isdisjoint(parts)


def _is_side(name: str, attributes: str, depth: int) -> bool:
    """An article within another one, such as a comment, is judged by its names; an outer one is no side part."""
    if name in ("html", "body", "main") or name == "article" and depth < IN_ARTICLE:
        return False
    if name in ASIDE or name == "header" and not depth:
        return True
    named = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower().replace("_", "-").split()
    return not SIDE_NAMES.isdisjoint(named) or any(map(_holds_comments, named))


def page_lines(html: str) -> tuple[list[str], bool]:
    """The text blocks of a page that may be main text, and whether an article holds them."""
    lines, _, marked = page_blocks(html)
    return lines, marked


def page_blocks(html: str) -> tuple[list[str], list[bool], bool]:
    """The text blocks of a page that may be main text, which of them are prose of an
    article, and whether an article holds them.

    If the page has an article or main element with text, only that counts. What holds
    it is no side part, whatever its name. Comments and teasers can be articles too, so
    side parts with articles stay out if the page has an article elsewhere.
    """
    lines: list[tuple[list[tuple[str, _Side | None]], int, bool]] = []
    parts: list[tuple[str, _Side | None]] = []
    stack: list[tuple[str, _Side | None, int]] = [("", None, OUTSIDE)]
    articles: list[tuple[_Side | None, int]] = []
    opened: Counter[str] = Counter()
    has_main = False
    at = 0

    def end_line() -> None:
        if parts:
            lines.append((parts.copy(), stack[-1][2], stack[-1][0] in PROSE))
            parts.clear()

    while at < len(html):
        tag = MARKUP.search(html, at)
        _, side, depth = stack[-1]
        if text := html[at:tag.start() if tag else len(html)]:
            parts.append((text, side))
        if not tag:
            break
        at, ends, name = tag.end(), tag[1], (tag[2] or "").lower()
        if name in RAW and not ends:
            close = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif name in VOID:
            parts.append(("" if name == "wbr" else " ", None))
        elif name and not ends:
            if name in INLINE:
                if side or _is_side(name, tag[3], depth):
                    stack.append((name, side or _Side(None), depth))
                    opened[name] += 1
                continue
            end_line()
            if name in SELF_ENDING and stack[-1][0] == name:
                stack.pop()
                opened[name] -= 1
                _, side, depth = stack[-1]
            if name == "body":
                side = None
            elif name == "main":
                has_main = True
                _take_in(side)
            elif name == "article" and depth < IN_ARTICLE:
                articles.append((side, depth))
            if _is_side(name, tag[3], depth):
                side = _Side(side)
            opened[name] += 1
            stack.append((name, side, IN_ARTICLE if name == "article" else max(depth, IN_MAIN) if name == "main" else depth))
        elif name and (side or name not in INLINE):
            if name not in INLINE:
                end_line()
            closed = "" if opened[name] else name
            while closed != name:
                closed = stack.pop()[0]
                opened[closed] -= 1
    end_line()
    if all(_left_out(side) for side, _ in articles):
        for side, depth in articles:
            if depth or not has_main:
                _take_in(side)
    joined = [(" ".join(unescape("".join(text for text, side in line if not _left_out(side))).split()), depth, prose) for line, depth, prose in lines]
    joined = [line for line in joined if line[0]]
    marked = [line for line in joined if line[1]]
    return [text for text, _, _ in marked or joined], [bool(depth and prose) for _, depth, prose in marked or joined], bool(marked) or not joined


def _parsed(pages: pa.Array) -> pa.Array:
    found = [page_blocks(html or "") for html in pages.to_pylist()]
    lines, prose, marked = zip(*found, strict=True) if found else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(lines, pa.list_(pa.string())), pa.array(prose, pa.list_(pa.bool_())), pa.array(marked, pa.bool_())],
                                      names=["lines", "prose", "marked"])


def common_subsequence(a: list[int], b: list[int]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    Matches extend chains of matches (Hunt and Szymanski), so that pages with few
    lines in common take little time.
    """
    places: dict[int, list[int]] = {}
    for j, x in enumerate(b):
        places.setdefault(x, []).append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, x in enumerate(a):
        for j in reversed(places.get(x, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


#: Pages with at least this part of their characters in shared lines are copies.
COPY = 0.95
#: Tasks that the copies of one page may be spread over.
SALTS = 64


def shared_lines(page: dict, other: dict) -> set[int] | None:
    """Places of the lines that two pages share, or None if they are copies: the same
    but for little, such as a date or a counter."""
    own, others = sum(page["sizes"]), sum(other["sizes"])
    if page["ids"] == other["ids"]:
        return None
    shared = common_subsequence(page["ids"], other["ids"])
    return None if 2 * sum(page["sizes"][i] for i in shared) >= COPY * (own + others) else shared


def kept_lines(page: dict, others: list[dict]) -> list[bool]:
    """For each line, whether it stays after the comparison with the page whose path
    shares the longest start, copies aside. An article never goes as a whole."""
    near = [(other["path"], shared) for other in others if (shared := shared_lines(page, other)) is not None]
    _, shared = max(near, key=lambda n: len(os.path.commonprefix([n[0], page["path"]])), default=("", set()))
    kept = [prose or i not in shared for i, prose in enumerate(page["prose"])]
    return kept if any(kept) or not page["marked"] else [True] * len(kept)


def _kept(pages: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array([kept_lines(page, near or []) for page, near in zip(pages.to_pylist(), others.to_pylist(), strict=True)], pa.list_(pa.bool_()))


def neighbours(pages: DataFrame) -> DataFrame:
    """For each site and ``content``, the pages before and after it in the order of paths.

    Copies count once, where the first of them stands. All pages are sorted and numbered
    together, so that a site with very many pages is spread over all tasks. Returns
    near_site, near_content, near_salt (those in use) and ``others``.
    """
    first = pages.groupBy("site", "content").agg(F.min(F.struct("path", "ids", "sizes")).alias("first"), F.collect_set("salt").alias("salts"))
    placed = stored(first.orderBy("site", "first.path", "content").withColumn("place", F.monotonically_increasing_id()), "page-order")
    # The upper bits of a place are the partition; the rows before it make places consecutive.
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = placed.join(offsets, part == F.col("part")).withColumn("at", F.col("offset") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
    told = numbered.select(F.explode(F.array(F.col("at") - 1, F.col("at") + 1)).alias("to"), F.col("site").alias("other_site"), F.col("first").alias("other"))
    met = numbered.join(told, (F.col("at") == F.col("to")) & F.col("site").eqNullSafe(F.col("other_site")))
    found = met.groupBy("at").agg(F.first("site").alias("near_site"), F.first("content").alias("near_content"),
                                  F.first("salts").alias("salts"), F.array_sort(F.collect_list("other")).alias("others"))
    return found.select("near_site", "near_content", F.explode("salts").alias("near_salt"), "others")


def main_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` without its html, with ``text``: the lines of main text, joined by \\n.

    Every row stays; a null or empty page has an empty text. Character references are
    decoded and white space in a line is one space. A page without a neighbour on its
    host, copies aside, keeps all lines that markup leaves. Pages with an article are
    compared with each other, and so are those without. Pages that differ in numbers
    only are copies. A column named text is replaced.
    """
    rest = [c for c in pages.columns if c.lower() not in (html.lower(), "text")]
    parse = F.arrow_udf(_parsed, "struct<lines: array<string>, prose: array<boolean>, marked: boolean>")
    columns = F.struct(*[pages[c] for c in rest]).alias("page")
    keyed = small_batches(pages).select(columns, pages[url].alias("url"), pages[html].alias("html"), F.xxhash64(pages[url], pages[html]).alias("key"))
    # Pages are parsed again for their text: only hashes of lines are stored and sorted.
    parsed = keyed.select("key", "url", parse("html").alias("p")).select("key", "url", "p.*").where(F.size("lines") > 0)
    content = F.xxhash64(F.regexp_replace(F.array_join("lines", "\n"), r"\b[0-9]+\b", ""))
    hashed = stored(parsed.select(
        "key", F.struct(url_host(F.col("url")).alias("host"), "marked").alias("site"), url_path(F.col("url")).alias("path"), content.alias("content"),
        F.transform("lines", lambda line: F.xxhash64(line)).alias("ids"), F.transform("lines", F.length).alias("sizes"), "prose", "marked",
        F.pmod("key", F.lit(SALTS)).alias("salt")), "page-lines")
    near = neighbours(hashed)
    same = (F.col("site") == F.col("near_site")) & (F.col("content") == F.col("near_content")) & (F.col("salt") == F.col("near_salt"))
    kept = F.arrow_udf(_kept, "array<boolean>")(F.struct("path", "ids", "sizes", "prose", "marked"), "others")
    compared = hashed.join(near, same, "left").select("key", kept.alias("kept"))
    cut = stored(compared.where(F.array_contains("kept", False)).dropDuplicates(["key"]), "cut-pages")
    # Most pages stay as they are, so only the others are moved to their cuts.
    found = with_likely(keyed, cut, "key")
    whole = found.where("not likely").select("page", F.array_join(parse("html")["lines"], "\n").alias("text"))
    stays = F.filter("lines", lambda line, at: F.coalesce(F.get("kept", at), F.lit(True)))
    shorter = found.where("likely").select("page", "key", parse("html")["lines"].alias("lines")).join(cut, "key", "left")
    return whole.union(shorter.select("page", F.array_join(stays, "\n").alias("text"))).select("page.*", "text")
