"""Extracts the main text of web pages.

A page is cut into flat text blocks. A decision tree decides for each block
whether it belongs to the main text, from its word count and link density, those
of its neighbours, and what the elements around it are for. The tree is trained
on the small labelled table below.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "aside", "article"]

#: Blocks of typical pages in page order: words, words in links, whether an
#: element around them is meant for something else than the text (menu, advert,
#: form, comments ...), whether they stand in an article, and the label.
LABELLED_PAGES = [
    # a news page: menu, advert, headline, paragraphs, footer
    [(1, 1, 1, 0, 0), (1, 1, 1, 0, 0), (2, 2, 1, 0, 0), (12, 0, 1, 0, 0), (9, 0, 0, 1, 1), (45, 2, 0, 1, 1), (3, 0, 0, 1, 1),
     (80, 0, 0, 1, 1), (1, 0, 0, 1, 1), (25, 0, 1, 0, 0)],
    # a blog post with an advert and reader comments inside the article
    [(3, 3, 1, 0, 0), (1, 0, 0, 1, 1), (60, 0, 0, 1, 1), (30, 0, 1, 1, 0), (2, 0, 0, 1, 1), (5, 5, 0, 1, 1), (40, 0, 1, 1, 0),
     (90, 1, 1, 1, 0), (6, 2, 1, 1, 0)],
    # a page without an article element: link lists, text, short remarks
    [(2, 2, 0, 0, 0), (2, 2, 0, 0, 0), (3, 3, 0, 0, 0), (8, 0, 0, 0, 1), (70, 3, 0, 0, 1), (55, 0, 0, 0, 1), (14, 0, 0, 0, 1),
     (33, 1, 0, 0, 1), (4, 4, 0, 0, 0), (6, 5, 0, 0, 0), (3, 0, 0, 0, 0)],
    # a plain page: notice, long text, footer links
    [(35, 2, 1, 0, 0), (120, 0, 0, 0, 1), (20, 0, 0, 0, 1), (64, 4, 0, 0, 1), (2, 2, 0, 0, 0), (3, 3, 0, 0, 0), (2, 0, 0, 0, 0)],
    # an article of short lines
    [(4, 0, 0, 1, 1), (2, 0, 0, 1, 1), (1, 1, 0, 1, 1), (3, 0, 0, 1, 1), (15, 0, 1, 0, 0), (2, 1, 1, 1, 0), (7, 0, 0, 1, 1), (1, 0, 0, 1, 1)],
    # texts that end the page, also after paragraphs with links
    [(9, 0, 0, 1, 1), (45, 2, 0, 1, 1), (30, 0, 0, 1, 1)], [(9, 0, 0, 1, 1), (20, 4, 0, 1, 1), (12, 0, 0, 1, 1)],
    [(70, 3, 0, 0, 1), (40, 0, 0, 0, 1)], [(60, 0, 0, 0, 1), (25, 2, 0, 0, 1), (18, 0, 0, 0, 1)], [(60, 0, 0, 0, 1), (50, 1, 0, 0, 1), (12, 0, 0, 0, 1)],
    [(1, 0, 0, 1, 1)],
    [(2, 2, 1, 0, 0), (50, 0, 0, 1, 1), (2, 0, 0, 1, 1)],
    [(1, 1, 1, 0, 0), (3, 0, 0, 1, 1), (3, 0, 0, 1, 1)],
]

#: Elements whose content is never text, that stand beside the text, and that do not end a block.
SILENT = {"script", "style", "noscript", "template", "svg", "title", "iframe", "object", "select", "textarea", "button"}
ASIDE = {"nav", "aside", "form", "dialog", "menu", "footer", "header"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that authors often leave open; they matter only when they stand beside the text.
UNCLOSED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Which of them end where another element starts; an open p ends at any block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
            "option": {"option"}}
#: A class, id or role made of these words tells that an element stands beside the text.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer", "gdpr", "masthead",
               "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "popup", "promo", "promotion", "related",
               "replies", "respond", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}

#: Words that may stand with them in such a name. Others, as in has-sidebar, tell of something else.
PLAIN_NAMES = {"area", "article", "bar", "block", "blog", "body", "bottom", "box", "button", "buttons", "center", "col", "column", "container",
               "entries", "entry", "form", "global", "group", "head", "header", "holder", "icons", "inner", "item", "items", "left", "link",
               "links", "list", "main", "mobile", "page", "panel", "popular", "post", "posts", "primary", "recent", "right", "row", "secondary",
               "section", "site", "slot", "text", "title", "top", "unit", "web", "wrap", "wrapper"}
#: What stands beside the text even if it holds articles of its own: reader comments, teasers and adverts.
FIRM_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "comment", "comments", "disqus", "promo", "promotion", "related",
              "replies", "respond", "sponsor", "sponsored"}

#: Words that tell that it holds the text.
ARTICLE_NAMES = {"article", "content", "entry", "main", "post", "story"}

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S)
#: Elements of a page, not of a form to fill in.
PAGE_PARTS = re.compile(r"<(?:h1|article|main|nav|header|footer)\b", re.I)
FORM_END = re.compile(r"</form\s*>", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Block:
    aside: bool
    article: bool
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)


def _purpose(name: str, attributes: str, in_article: bool) -> tuple[int, bool]:
    """Whether an element stands beside the text (2 if also the articles in it do), and whether it holds it."""
    holds = name in ("article", "main")
    if holds or name in ("html", "body"):
        return 0, holds
    words, beside = set(), set()
    for given in (n for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()):
        own = {w for w in re.split(r"[^a-z]+", given.split("__")[-1].split("--")[0]) if len(w) > 1}
        words |= own
        if own <= ASIDE_NAMES | PLAIN_NAMES:
            beside |= own & ASIDE_NAMES
    if name in ASIDE - {"form"} and not (name == "header" and in_article) or beside & FIRM_NAMES:
        return 2, False
    aside = int(name == "form" or bool(beside))
    return aside, not aside and name not in INLINE and bool(words & ARTICLE_NAMES)


def _wraps_page(page: str, at: int) -> bool:
    """Whether the form whose content starts at ``at`` stands around the page."""
    end = FORM_END.search(page, at)
    stop = end.start() if end else len(page)
    return 2 * (stop - at) > len(page) or PAGE_PARTS.search(page, at, stop) is not None


def page_blocks(page: str | None) -> list[Block]:
    """The blocks of a page that hold text, in page order."""
    page, blocks, at = page or "", [], 0
    opened: list[tuple[str, int, bool]] = []  # element, whether inside something aside, inside an article
    aside, article, in_form = 0, False, False
    links, block, new = 0, None, True
    markup_end = page.rfind(">") + 1  # without this bound, each of many open tags would be followed to the end
    unclosed: set[str] = set()  # silent elements that nothing closes from here on

    def read(upto: int) -> None:
        nonlocal block, new
        if upto > at:
            text = html.unescape(page[at:upto])
            if new and text.strip():
                block, new = Block(aside > 0, article), False
                blocks.append(block)
            if not new:
                block.parts.append(text)
                if links:
                    block.linked.append(text)

    while m := MARKUP.search(page, at, markup_end):
        read(m.start())
        at, name = m.end(), (m[2] or "").lower()
        if not name:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(page)
            continue
        if name in SILENT and not m[1] and not m[3].endswith("/"):
            end = None if name in unclosed else re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            new = new or name != "button"
            if end:
                at = end.end()
            else:  # code runs to the end of the page, other elements to the next tag
                unclosed.add(name)
                following = -1 if name in ("script", "style") else page.find("<", at)
                at = len(page) if following < 0 else following
        elif name in INLINE:
            links = (links + 1 if not m[1] else max(0, links - 1)) if name == "a" else links
            if name == "br" and not new:
                block.parts.append(" ")
            if not m[1] and name not in VOID and _purpose(name, m[3], article)[0]:  # an advert in a span is a block of its own
                opened.append((name, aside, article))
                aside, new = max(aside, _purpose(name, m[3], article)[0]), True
            elif m[1] and opened and opened[-1][0] == name:
                _, aside, article = opened.pop()
                new = True
        elif m[1]:
            new, links, in_form = True, 0, in_form and name != "form"
            depth = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name), None)
            if depth is not None:
                _, aside, article = opened[depth]
                del opened[depth:]
        else:
            while opened and (opened[-1][0] == "p" or opened[-1][0] in ENDED_BY.get(name, ()) or opened[-1][0] in INLINE
                              and any(o[0] == "p" for o in opened[-2:-1])):
                _, aside, article = opened.pop()
            new, (beside, holds) = True, _purpose(name, m[3], article)
            if name == "form":
                beside = beside if beside > 1 or not in_form and not _wraps_page(page, at) else 0
                in_form = True
            if holds and aside == 1:  # what stands around an article may be named after something else in it
                opened.append((name, aside, article))
                aside, article = 0, True
                continue
            if name not in VOID and (beside or name not in UNCLOSED):
                opened.append((name, aside, article))
                aside, article = max(aside, beside), article or holds
    comment = page.find("<!--", at)
    read(len(page) if comment < 0 else comment)
    return blocks


def _with_neighbours(blocks: list[tuple[int, int, int, int]]) -> list[list[float]]:
    """Feature rows of the blocks of one page, given as words, linked words, aside, article."""
    own = [(float(w), linked / w if w else 0.0) for w, linked, _, _ in blocks]
    around = [(0.0, 0.0), *own, (0.0, 0.0)]
    return [[*own[i], *around[i], *around[i + 2], float(b[2]), float(b[3])] for i, b in enumerate(blocks)]


def train_block_tree(spark: SparkSession, depth: int = 5) -> tuple:
    """The tree as nested (feature, threshold, below or equal, above) tuples with labels at the leaves."""
    rows = [(*features, float(block[4])) for page in LABELLED_PAGES
            for features, block in zip(_with_neighbours([b[:4] for b in page]), page)]
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spark.createDataFrame(rows, [*FEATURES, "label"]))
    model = DecisionTreeClassifier(maxDepth=depth, seed=1).fit(table)

    def plain(node):
        if node.subtreeDepth() == 0:
            return node.prediction()
        return node.split().featureIndex(), node.split().threshold(), plain(node.leftChild()), plain(node.rightChild())

    return plain(model._call_java("rootNode"))


def main_text(page: str | None, tree) -> str:
    """The blocks that the tree accepts, one a line, white space inside them collapsed."""
    texts, rows = [], []
    for block in page_blocks(page):
        text = " ".join("".join(block.parts).split())
        texts.append(text)
        rows.append((len(text.split()), len("".join(block.linked).split()), block.aside, block.article))
    kept = []
    for text, features in zip(texts, _with_neighbours(rows)):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node and text:
            kept.append(text)
    return "\n".join(kept)


def extract_text(page: Column | str, tree: tuple) -> Column:
    """The main text of each page; empty for null pages and pages without one."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p, tree) for p in pages], dtype=object)

    return extract(page)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    texts = pages.select("page_id", "url", extract_text("html", train_block_tree(spark)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
