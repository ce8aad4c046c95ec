"""Main text of web pages from flat text blocks and a decision tree.

A page is cut into blocks at its block-level tags.  A small decision tree looks at
each block and its neighbours, how many words they have and how many of those are
links, and at what the enclosing elements call themselves, and keeps the blocks of
the article.  The tree is grown from the labelled blocks below each time it is needed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from rentlens.llm import corpus

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_QUOTED = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Classes that tell about a page's layout rather than name a part, such as has-sidebar.
_STATE = re.compile(r"(?:has|is|js|no|with|without)[-_]")

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math "
                   "nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold plain characters up to their own end tag, and others whose text is not read.
PLAIN = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I) for tag in "script style noscript textarea iframe title".split()}
UNREAD = frozenset("template select datalist button object svg".split())

ARTICLE_TAGS = frozenset({"article", "main"})
OTHER_TAGS = frozenset({"nav", "aside", "footer", "head", "dialog", "menu"})
ARTICLE_WORDS = frozenset("article content main post story entry body text".split())
# Names of parts beside the article, and names that wrappers of a whole page carry as well.
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "cookie cookies disqus masthead modal newsletter notice pagination pager popup promo promoted promotion related "
    "replies reply share sharing signup social sponsor sponsored subscribe subscription widget".split())
WRAPPER_WORDS = frozenset("footer form header login menu nav navbar navigation search sidebar toolbar".split())
ARTICLE, UNNAMED, WRAPPER, OTHER = 1, 0, -1, -2

# Labelled blocks, page by page: region (1 inside an article, -1 inside another named
# part, 0 unnamed), words, words inside links, and whether the block is main text.
LABELLED_PAGES = [
    [(-1, 6, 6, 0), (-1, 14, 0, 0), (1, 7, 0, 1), (1, 85, 0, 1), (1, 2, 0, 1), (1, 40, 3, 1), (-1, 12, 2, 0)],
    [(-1, 1, 1, 0), (-1, 2, 2, 0), (1, 5, 5, 1), (1, 1, 0, 1), (1, 230, 12, 1), (1, 1, 0, 1), (-1, 45, 0, 0)],
    [(-1, 60, 0, 0), (1, 12, 0, 1), (1, 3, 3, 1), (1, 18, 0, 1), (-1, 90, 4, 0), (-1, 35, 0, 0), (-1, 8, 1, 0)],
    [(-1, 1, 1, 0), (1, 3, 0, 1), (1, 4, 0, 1), (1, 1, 0, 1), (-1, 1, 0, 0)],
    [(-1, 5, 5, 0), (1, 8, 0, 1), (1, 20, 0, 1)],
    [(-1, 2, 2, 0), (1, 1, 0, 1), (1, 12, 12, 1), (1, 5, 0, 1), (-1, 3, 3, 0)],
    [(0, 1, 1, 0), (0, 1, 1, 0), (0, 2, 2, 0), (0, 8, 0, 1), (0, 70, 2, 1), (0, 55, 0, 1), (0, 4, 0, 1),
     (0, 64, 5, 1), (0, 3, 3, 0), (0, 2, 2, 0), (0, 6, 1, 0)],
    [(0, 3, 3, 0), (0, 4, 0, 0), (0, 2, 2, 0), (0, 6, 0, 1), (0, 120, 0, 1), (0, 15, 0, 1), (0, 33, 1, 1),
     (0, 9, 8, 0), (0, 11, 10, 0), (0, 7, 7, 0), (0, 5, 0, 0)],
    [(0, 12, 12, 0), (0, 25, 24, 0), (0, 9, 0, 1), (0, 48, 0, 1), (0, 22, 2, 1), (0, 30, 28, 0), (0, 4, 2, 0)],
    [(0, 2, 0, 1), (0, 35, 0, 1)],
    [(0, 28, 0, 1)],
    [(0, 1, 1, 0), (0, 5, 5, 0), (0, 3, 1, 0), (0, 2, 2, 0)],
]

Row = tuple[float, ...]


def features(blocks: list[tuple[int, int, int]]) -> list[Row]:
    """Region, words and link density of each block, then both of these for its neighbours."""
    sizes = [(float(words), linked / words if words else 0.0) for _, words, linked in blocks]
    around = [(0.0, 0.0), *sizes, (0.0, 0.0)]
    return [(float(b[0]), *around[i + 1], *around[i], *around[i + 2]) for i, b in enumerate(blocks)]


def grow_tree(rows: list[Row], labels: list[int], depth: int = 6):
    """A decision tree by least Gini impurity: ``(feature, limit, low, high)`` or a label."""
    share = sum(labels) / len(labels)
    if depth == 0 or share in (0.0, 1.0):
        return int(share >= 0.5)
    best = None
    for f in range(len(rows[0])):
        values = sorted({r[f] for r in rows})
        for limit in ((a + b) / 2 for a, b in zip(values, values[1:])):
            impurity = 0.0
            for side in (True, False):
                part = [y for r, y in zip(rows, labels) if (r[f] <= limit) == side]
                impurity += sum(part) * (len(part) - sum(part)) / len(part)
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, f, limit)
    if best is None:
        return int(share >= 0.5)
    _, f, limit = best
    sides = [[(r, y) for r, y in zip(rows, labels) if (r[f] <= limit) == low] for low in (True, False)]
    return (f, limit, *(grow_tree(*map(list, zip(*side)), depth - 1) for side in sides))


def trained_tree():
    rows, labels = [], []
    for page in LABELLED_PAGES:
        rows += features([b[:3] for b in page])
        labels += [b[3] for b in page]
    return grow_tree(rows, labels)


def decide(tree, row: Row) -> int:
    while isinstance(tree, tuple):
        f, limit, low, high = tree
        tree = low if row[f] <= limit else high
    return tree


def _names(attributes: str) -> set[str]:
    """Words in an element's class, id and role."""
    values = " ".join(m[1] or m[2] or m[3] or "" for m in _ATTRIBUTE.finditer(attributes)).lower().split()
    return {word for value in values if not _STATE.match(value) for word in re.split(r"[^a-z]+", value)}


def _region(tag: str, attributes: str, outer: int) -> int:
    """What an element says about its text; unnamed elements are like the one around them.

    An article counts as one in a wrapper too, such as a form around the whole page.
    """
    if outer == OTHER or tag in OTHER_TAGS or tag == "header" and outer != ARTICLE:
        return OTHER
    names = _names(attributes) if attributes and tag not in ("body", "html") else set()
    if names & OTHER_WORDS:
        return OTHER
    if tag in ARTICLE_TAGS:
        return ARTICLE
    if outer == WRAPPER or tag == "form" or names & WRAPPER_WORDS:
        return WRAPPER
    return ARTICLE if names & ARTICLE_WORDS else outer


def markup(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """``(start, end, slash, tag, attributes)`` of each piece of markup, in time linear in the page.

    Comments, declarations and elements of plain characters have no tag name.
    Where a quote stays open, quotes are ignored from there on.
    """
    at, last, paired, endless = html.find("<"), html.rfind(">"), True, set()
    while 0 <= at < last:
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4)
            end = end + 3 if end >= 0 else len(html)
            yield at, end, "", "", ""
        elif found := _TAG.match(html, at):
            quoted = _QUOTED.match(html, found.end()) if paired else None
            paired = quoted is not None
            end = quoted.end() if paired else html.find(">", found.end()) + 1
            slash, tag = found[1], found[2].lower()
            attributes = html[found.end():end - 1]
            if not slash and tag in PLAIN and tag not in endless:
                closed = PLAIN[tag].search(html, end)
                if closed:
                    end, tag = closed.end(), ""
                elif tag in ("script", "style"):
                    end, tag = len(html), ""
                else:
                    endless.add(tag)
            yield at, end, slash, tag, attributes
        elif html.startswith(("<!", "<?", "</"), at):
            end = html.find(">", at) + 1
            yield at, end, "", "", ""
        else:
            end = at + 1
        at = html.find("<", end)


def text_blocks(html: str) -> list[tuple[int, int, int, str]]:
    """``(region, words, linked words, text)`` of each block of a page that has text."""
    blocks, pieces = [], []
    stack: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()
    region, links, done = UNNAMED, 0, 0
    unread, inside = "", Counter()  # an element whose text is skipped, and what is open in it

    def close() -> None:
        if pieces:
            text = " ".join("".join(p for p, _ in pieces).split())
            if text:
                linked = sum(len(p.split()) for p, link in pieces if link)
                words = len(text.split())
                blocks.append((region, words, min(linked, words), text))
            pieces.clear()

    for start, end, slash, tag, attributes in markup(html):
        if not unread and start > done:
            pieces.append((unescape(html[done:start]), links > 0))
        done = end
        if not tag or tag in PLAIN:
            continue
        if unread:
            if not slash:
                inside[tag] += tag not in VOID and not attributes.endswith("/")
                continue
            if inside[tag]:
                inside[tag] -= 1
                if not inside[unread]:
                    unread = ""
                continue
            if not opened[tag]:
                continue
            unread = ""  # it was left open, and ends with the element around it
        elif tag in UNREAD:
            if not slash and not attributes.endswith("/"):
                unread, inside = tag, Counter([tag])
            continue
        if tag == "a":
            links = 0 if slash else 1
        if tag == "br":
            pieces.append((" ", False))
        if tag in INLINE:
            continue
        close()
        links = 0
        if tag in VOID:
            continue
        if not slash:
            if tag == "body":  # a head may be left open
                stack.clear()
                opened.clear()
                region = UNNAMED
            elif tag == "p" and stack and stack[-1][0] == "p":
                region = stack.pop()[1]
                opened["p"] -= 1
            stack.append((tag, region))
            opened[tag] += 1
            region = _region(tag, attributes, region)
        elif opened[tag]:
            name = ""
            while name != tag:
                name, region = stack.pop()
                opened[name] -= 1
    if not unread and done < len(html):
        pieces.append((unescape(html[done:]), links > 0))
    close()
    return blocks


def main_text(html: str, tree) -> str:
    """The kept blocks of a page in order, joined by an empty line.

    If none is kept, wrappers may hold the article: the names of these are then
    ignored, and only sizes and links decide there.
    """
    blocks = text_blocks(html)
    for wrapper in (-1, 0):
        rows = features([(wrapper if b[0] == WRAPPER else max(b[0], -1), *b[1:3]) for b in blocks])
        kept = [b[3] for b, row in zip(blocks, rows) if decide(tree, row)]
        if kept:
            break
    return "\n\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; a null page or one without main text gives an empty text."""
    tree = trained_tree()

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h or "", tree) for h in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))})

    return pages.select("page_id", "url", "html").mapInPandas(each, "page_id bigint, url string, text string, n_chars bigint")


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract(corpus.read(spark, folder, "pages"))
