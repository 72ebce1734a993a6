"""The main text of web pages, from flat text blocks.

A page becomes a flat list of blocks. Each has its word count, the share of
its words inside links, the same of its neighbours, the length of the longest text
in its section, and whether it stands in an article, in a menu, advert or the
like, or elsewhere. A decision tree trained on a small labelled table tells text
from the rest.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from churnlens.llm.block_examples import BLOCKS
from churnlens.llm.text import per_text

PART = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*"|'[^']*'|["'])*?)> |
        <[!?][^>]*> | (?P<text>[^<]+|<)""", re.S | re.X)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is not text of the page.
UNSEEN = {"script", "style", "head", "title", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "audio",
          "video"}
#: Of these, elements whose content holds no tags.
RAW = {"script", "style", "title", "iframe", "textarea"}
#: Elements that start no new block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
ASIDE = {"nav", "menu", "header", "footer", "aside", "form", "fieldset", "button", "select", "textarea", "dialog"}
#: Words in a class, id or role that mark menus, notices, adverts, forms and comments.
ASIDE_NAMES = {
    "ad", "ads", "adsbygoogle", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer", "gdpr", "login", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Of these, words that mark comments; articles among them are comments, too.
COMMENT_NAMES = {"comment", "comments", "disqus", "replies"}
#: A word after one of these marks nothing, as in has-sidebar.
WITHOUT_NAMES = {"has", "no", "with", "without", "hide", "hidden"}
#: Elements that make a section of the page, and those that hold a paragraph.
SECTIONS, PARAGRAPHS = {"body", "div", "section", "article", "main"}, {"p", "blockquote", "pre"}
#: The place of text in an element that only its name marks as aside; an article in there is an article again.
NAMED_ASIDE = 3
#: An element of these kinds ends an open one of the same kind before it.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@lru_cache(10_000)
def place_of_name(name: str) -> int | None:
    """The place that a class name, id or role marks, if any: sidebar-left marks one, has-sidebar does not.

    Builders of pages call everything a widget, so that counts only as a whole name.
    """
    words = re.findall(r"[a-z0-9]+", name)
    parts = {word for before, word in zip(["", *words], words)
             if word in ASIDE_NAMES and before not in WITHOUT_NAMES and (word != "widget" or len(words) == 1)}
    if not parts:
        return None
    return NAMED_ASIDE if parts.isdisjoint(COMMENT_NAMES) else 0


def place_of(tag: str, rest: str, outer: int) -> int:
    """Where text in this element stands: 2 article, 1 elsewhere, 0 aside, -1 unseen, or NAMED_ASIDE."""
    if outer < 1 or tag in UNSEEN:
        return -1 if tag in UNSEEN or outer < 0 else 0
    if tag in ARTICLE:
        return 2
    if tag in ASIDE:
        return outer if tag == "header" and outer == 2 else 0
    if rest and tag != "body":
        names = " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(rest)).lower().split()
        marked = [p for p in map(place_of_name, names) if p is not None]
        if marked:
            return min(marked)
    return outer


def page_blocks(page: str) -> Iterator[tuple[str, int, int, float, bool, int]]:
    """(text, place, words, link density, is a paragraph, section) of each block with text, in page order."""
    opened: list[tuple[str, int, int]] = []
    held: list[str] = []
    place, at, links, linked, sections = 1, 0, 0, 0, 0

    def block():
        nonlocal linked
        text = " ".join("".join(held).split())
        n, in_links = text.count(" ") + 1, linked
        held.clear()
        linked = 0
        inner, _, section = opened[-1] if opened else ("", place, 0)
        return [(text, 0 if place == NAMED_ASIDE else place, n, min(1.0, in_links / n), inner in PARAGRAPHS, section)
                ] if text and place >= 0 else []

    while match := PART.match(page, at):
        at = match.end()
        if text := match["text"]:
            if place >= 0:
                text = html.unescape(text)
                held.append(text)
                linked += len(text.split()) if links else 0
            continue
        if not (tag := (match["tag"] or "").lower()):
            continue
        if tag == "a":
            links = 0 if match["end"] else 1
        if tag == "br":
            held.append(" ")
        if tag in VOID:
            if tag not in INLINE:
                yield from block()
            continue
        if match["end"]:
            if tag not in INLINE:
                yield from block()
            depth = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == tag), None)
            if depth is not None:
                new = opened[depth - 1][1] if depth else 1
                if new != place:
                    yield from block()
                del opened[depth:]
                place = new
            continue
        if tag not in INLINE:
            yield from block()
            if tag == "body":
                opened.clear()
                place = 1
            if opened and opened[-1][0] in SELF_CLOSING.get(tag, ()):
                opened.pop()
                place = opened[-1][1] if opened else 1
        new = place_of(tag, match["rest"], place)
        if new != place:
            yield from block()
        if tag not in INLINE or new != place:
            sections += tag in SECTIONS
            opened.append((tag, new, sections if tag in SECTIONS or not opened else opened[-1][2]))
            place = new
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
    yield from block()


def train_block_tree(spark: SparkSession, examples: str = BLOCKS) -> tuple:
    """A decision tree over labelled blocks, as nested (feature, threshold, left, right) and 0/1 leaves."""
    rows = [line.split() for line in examples.strip().splitlines()]
    names = [f"f{i}" for i in range(9)]
    table = spark.createDataFrame([(float(r[0] == "text"), *map(float, r[1:])) for r in rows], ["label", *names])
    model = DecisionTreeClassifier(maxDepth=6, maxBins=64, seed=1).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(table))

    def node(of):
        if of.subtreeDepth() == 0:
            return of.prediction() > 0.5
        split = of.split()
        return split.featureIndex(), split.threshold(), node(of.leftChild()), node(of.rightChild())

    return node(model._java_obj.rootNode())


def is_text(tree, features: tuple) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, left, right = tree
        tree = left if features[feature] <= threshold else right
    return tree


def main_text(page: Column, tree: tuple) -> Column:
    """The text blocks of each whole page, joined by line ends; empty for null and empty pages.

    Character references are decoded and white space inside a block becomes
    one space. Nothing else is changed or left out of a block.
    """

    def make():
        def one(page):
            blocks = list(page_blocks((page or b"").decode()))
            sizes, longest = [(0, 0.0), *(block[2:4] for block in blocks), (0, 0.0)], defaultdict(int)
            for _, _, n, density, _, section in blocks:
                if density < 0.5:
                    longest[section] = max(longest[section], n)
            kept = [text for i, (text, place, n, density, paragraph, section) in enumerate(blocks)
                    if is_text(tree, (place, n, density, *sizes[i], *sizes[i + 2], paragraph, longest[section]))]
            return ("\n".join(kept),)
        return one

    return per_text(make, StructType([StructField("text", StringType())]), page)["text"]
