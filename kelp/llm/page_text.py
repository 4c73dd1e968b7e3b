"""Main text of web pages from flat text blocks.

A page is cut into blocks, the runs of text between tags that break a line.
Each block is described by its number of words, the share of them in links,
the same two figures of its neighbours, and whether it stands in an article.
Elements that pages use for other things (menus, footers, adverts, forms, reader
comments) are left out before. Such an element counts as a mere wrapper if the page
has its articles, or all of its text, only there. A decision tree, fitted to the small labelled table
below, says which blocks are main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from kelp.llm.texts import map_texts, read_table

#: A comment, an element whose content is no text, a declaration or a tag.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|template|noscript|svg|select)(?=[\s/>])(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
    |<[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)

#: Tags that leave a block in one piece.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr br".split()
)

#: Tags without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Tags of a page's furniture.
FURNITURE_TAGS = frozenset("aside button dialog footer form head header menu nav".split())

#: Words in class, id or role that mark a page's furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form header login menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies search share sharing sidebar signup skip social sponsor "
    "sponsored subscribe tags toolbar widget".split()
)

#: Parts of names that tell how an element is laid out, not what it is, such as "has-sidebar".
LAYOUT = re.compile(r"(?<![^\s])(?:has|with|no|without)[-_]\S+")

NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)

#: Labelled blocks: place (1 in an article, else 0), words and share in links,
#: both for the block before and the block after; last 1 for main text.
LABELLED_BLOCKS = (
    (0, 80, 0.0, 5, 0.0, 60, 0.0, 1),
    (0, 35, 0.1, 70, 0.0, 4, 0.0, 1),
    (0, 22, 0.0, 12, 0.0, 90, 0.0, 1),
    (0, 14, 0.0, 60, 0.0, 45, 0.0, 1),
    (0, 7, 0.0, 3, 1.0, 80, 0.0, 1),
    (0, 5, 0.0, 55, 0.0, 75, 0.0, 1),
    (0, 120, 0.2, 2, 1.0, 1, 1.0, 1),
    (0, 18, 0.0, 0, 0.0, 18, 0.0, 1),
    (0, 17, 0.0, 18, 0.0, 1, 1.0, 1),
    (0, 12, 0.0, 2, 1.0, 2, 1.0, 1),
    (0, 16, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 11, 0.1, 14, 0.0, 25, 0.0, 1),
    (0, 3, 0.0, 2, 1.0, 4, 0.0, 1),
    (0, 4, 0.0, 2, 1.0, 3, 1.0, 1),
    (0, 6, 0.0, 3, 0.0, 2, 1.0, 1),
    (0, 5, 0.0, 4, 0.0, 0, 0.0, 1),
    (0, 1, 0.0, 9, 0.0, 7, 0.0, 1),
    (0, 14, 0.9, 2, 1.0, 30, 0.0, 0),
    (0, 2, 1.0, 30, 0.0, 40, 0.0, 0),
    (0, 1, 1.0, 1, 1.0, 1, 1.0, 0),
    (0, 3, 1.0, 80, 0.0, 4, 1.0, 0),
    (0, 6, 0.9, 5, 1.0, 7, 0.8, 0),
    (0, 20, 0.9, 30, 0.9, 3, 1.0, 0),
    (0, 40, 0.8, 4, 1.0, 6, 0.0, 0),
    (0, 3, 1.0, 60, 0.0, 90, 0.0, 0),
    (0, 4, 1.0, 5, 1.0, 120, 0.0, 0),
    (0, 25, 1.0, 7, 0.0, 70, 0.0, 0),
    (0, 1, 1.0, 0, 0.0, 18, 0.0, 0),
    (0, 6, 1.0, 0, 0.0, 90, 0.0, 0),
    (0, 3, 1.0, 100, 0.0, 60, 0.0, 0),
    (0, 2, 1.0, 95, 0.0, 5, 0.0, 0),
    (1, 6, 0.0, 8, 0.0, 50, 0.0, 1),
    (1, 1, 0.0, 50, 0.0, 70, 0.0, 1),
    (1, 2, 0.0, 1, 0.0, 12, 0.0, 1),
    (1, 3, 1.0, 40, 0.0, 60, 0.0, 1),
    (1, 25, 1.0, 7, 0.0, 5, 0.0, 1),
    (1, 90, 0.0, 6, 0.0, 20, 0.0, 1),
    (1, 400, 0.05, 9, 0.0, 9, 0.0, 1),
    (1, 15, 0.5, 30, 0.0, 0, 0.0, 1),
    (1, 5, 0.0, 1, 1.0, 10, 0.0, 1),
    (1, 9, 0.0, 1, 0.0, 2, 1.0, 1),
    (1, 50, 0.3, 2, 1.0, 3, 1.0, 1),
    (1, 4, 0.0, 0, 0.0, 0, 0.0, 1),
    (1, 3, 1.0, 2, 1.0, 4, 1.0, 0),
    (1, 2, 1.0, 60, 0.0, 3, 1.0, 0),
    (1, 4, 1.0, 3, 1.0, 45, 0.0, 0),
    (1, 5, 0.9, 50, 0.0, 6, 0.9, 0),
    (1, 7, 0.9, 5, 0.8, 0, 0.0, 0),
    (1, 1, 1.0, 1, 1.0, 0, 0.0, 0),
    (1, 2, 1.0, 3, 1.0, 80, 0.0, 0),
    (1, 1, 1.0, 18, 0.0, 3, 1.0, 0),
    (1, 2, 1.0, 20, 0.0, 2, 1.0, 0),
    (1, 1, 1.0, 0, 0.0, 18, 0.0, 1),
    (1, 3, 1.0, 90, 0.0, 60, 0.0, 1),
)


def fit_tree(rows: tuple[tuple[float, ...], ...]):
    """Decision tree over rows whose last value is the class, 0 or 1.

    A leaf is its class, a branch ``(feature, limit, at most, above)``. Splits
    lower the Gini impurity most; of equal ones the first feature counts.
    """
    classes = [row[-1] for row in rows]
    if len(set(classes)) == 1:
        return classes[0]

    def impurity(part):
        ones = sum(row[-1] for row in part)
        return ones * (len(part) - ones) / len(part)

    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({row[feature] for row in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            below = tuple(r for r in rows if r[feature] <= limit)
            above = tuple(r for r in rows if r[feature] > limit)
            cost = impurity(below) + impurity(above)
            if best is None or cost < best[0] - 1e-9:
                best = (cost, feature, limit, below, above)
    if best is None:
        return round(sum(classes) / len(classes))
    return best[1], best[2], fit_tree(best[3]), fit_tree(best[4])


def classify(tree, features) -> int:
    """Class of one block."""
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


class Furniture:
    """An element of page furniture, or the page itself, with what stands in it."""

    def __init__(self, parent: Furniture | None, wraps: bool, hidden: bool, articles: int):
        self.parent, self.wraps, self.hidden, self.articles = parent, wraps, hidden, articles
        self.inner: list[Furniture] = []
        #: Numbers of the blocks that stand in no further furniture.
        self.blocks: list[int] = []
        #: Words in all of the element, and those of articles that begin in it.
        self.words = self.article_words = 0
        #: Whether an article begins in it outside further furniture.
        self.has_article = False


def text_blocks(page: str) -> tuple[list[tuple[str, float, int]], Furniture]:
    """Text, share of words in links, and place of each block in page order; and the page's furniture.

    The place is 1 in an article and 0 elsewhere, in furniture too.
    """
    blocks, pieces, linked = [], [], 0
    open_tags: list[tuple[str, Furniture | None]] = []
    count: Counter[str] = Counter()
    root = within = Furniture(None, True, False, 0)
    every = [root]

    def end_block():
        nonlocal pieces, linked
        words = "".join(pieces).split()
        if words:
            articles = count["article"] + count["main"]
            within.blocks.append(len(blocks))
            within.words += len(words)
            if articles > within.articles:
                within.has_article = True
                within.article_words += len(words)
            blocks.append((" ".join(words), min(1.0, linked / len(words)), int(articles > 0)))
        pieces, linked = [], 0

    def add(text: str):
        nonlocal linked
        if text:
            text = html.unescape(text)
            pieces.append(text)
            if count["a"]:
                linked += len(text.split())

    at = 0
    for found in MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        if tag not in INLINE:
            end_block()
        if found["close"]:
            if count[tag]:
                if any(outside for name, outside in open_tags[-1:] if name == tag):
                    # Furniture may stand within a line.
                    end_block()
                while True:
                    name, outside = open_tags.pop()
                    count[name] -= 1
                    within = outside or within
                    if name == tag:
                        break
        elif tag == "body":
            open_tags, within = [], root
            count.clear()
        elif tag not in EMPTY and not found["attributes"].endswith("/"):
            attributes = found["attributes"]
            other, hidden = tag in FURNITURE_TAGS, bool(attributes and HIDDEN.search(attributes))
            wraps = not hidden and (tag == "form" or not other)
            if attributes and not other:
                names = " ".join(LAYOUT.sub(" ", "".join(x).lower()) for x in NAMES.findall(attributes))
                other = hidden or not FURNITURE_NAMES.isdisjoint(re.split(r"[^a-z]+", names))
            open_tags.append((tag, within if other else None))
            count[tag] += 1
            if other:
                end_block()
                within = Furniture(within, wraps, hidden, count["article"] + count["main"])
                within.parent.inner.append(within)
                every.append(within)
    add(page[at:])
    end_block()
    for element in reversed(every[1:]):
        element.parent.words += element.words
        element.parent.article_words += element.article_words
    return blocks, root


def main_text(page: str, tree) -> str:
    """The page's main text, one block per line; empty if it has none."""
    blocks, root = text_blocks(page)
    sizes = [(0, 0.0), *((text.count(" ") + 1, links) for text, links, _ in blocks), (0, 0.0)]

    def kept(elements: list[Furniture]) -> list[int]:
        own = [i for element in elements for i in element.blocks]
        return [i for i in own if classify(tree, (blocks[i][2], *sizes[i + 1], *sizes[i], *sizes[i + 2]))]

    found = kept([root])
    for tags in ("wrappers", "all") if root.article_words else ():
        # Wrappers are opened from outside until an article begins; menus, headers and the like only if that finds nothing.
        level = [root]
        while not any(element.has_article for element in level):
            level = [x for element in level for x in element.inner if x.article_words and (x.wraps or tags == "all" and not x.hidden)]
            if not level:
                break
            found += kept(level)
        if found:
            break
    level = [root]
    while not found:
        # Without text outside it, an element with most of the page's words is its wrapper.
        inner = [x for element in level for x in element.inner if x.wraps and 2 * x.words > root.words]
        if not inner:
            break
        level = inner
        found = kept(level)
    return "\n".join(blocks[i][0] for i in sorted(found))


def extract_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col``, ``text string`` and ``n_chars long`` per row of ``pages``.

    Null and empty pages, and those without main text, give an empty text.
    Broken markup ends where a browser would end it; repeated rows stay.
    """
    tree = fit_tree(LABELLED_BLOCKS)

    def start():
        def work(pages):
            texts = [main_text(page, tree) for page in pages]
            return [texts, [len(text) for text in texts]]

        return work

    return map_texts(pages, id_col, html_col, "text string, n_chars long", start)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, with its address."""
    pages = read_table(spark, source_dir, "pages")
    # The address travels with the identifier, so no join is needed to bring it back.
    rows = pages.selectExpr("struct(page_id, url) as page", "html")
    return extract_texts(rows, "page").select("page.page_id", "page.url", "text", "n_chars")
