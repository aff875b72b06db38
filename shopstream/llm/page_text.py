"""Main text of web pages by tag-path ratios.

Blocks of text that share their path of tags are of one kind: an article's
paragraphs are long and full of punctuation, menu entries are neither.  Each
path's mean text length and punctuation are smoothed along the page and
fused into one score; blocks above the threshold show where the article is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.sources.tables import read_table

#: A comment, an element without readable text, or a single tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<mute>script|style|template|noscript|iframe|svg|object|title|textarea|select)\b.*?(?:</(?P=mute)\s*>|\Z)"
    # Quotes count only behind "="; every part can match in one way only, also where the page ends inside a tag.
    r"""|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<given>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…、。，]")

#: Tags that stand in a line of text and don't begin a new block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that end when the next of their kind begins.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Tags and names (of class, id or role) that mark what isn't the article.
ASIDE_TAGS = set("nav footer aside form button dialog menu".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Names among these of text by others, which may be longer than the article.
OTHERS_NAMES = set(
    "ad ads advert advertisement adverts comment comments disqus promo related replies reply sponsor sponsored".split()
)
#: Tags that hold the article by name.
ARTICLE_TAGS = {"article", "main"}
#: Neighbours on both sides that smooth a block's score, and how fast their part falls.
SMOOTH_BLOCKS, SMOOTH_SPREAD = 2, 1.0


@dataclass
class Block:
    """A run of text without a block boundary inside."""

    elements: tuple[int, ...]
    path: str
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def _set_aside(name: str, inside: list[tuple[str, int, bool]]) -> bool:
    if name == "header":
        return not any(tag in ARTICLE_TAGS for tag, _, _ in inside)
    return name in ASIDE_TAGS and name != "form"


def _aside_names(name: str, given: str) -> set[str]:
    """Names that speak against an element, unless it turns out to hold the article."""
    if name == "form":
        return {name}
    if name in ARTICLE_TAGS or name in ("html", "body") or not given:
        return set()
    return ASIDE_NAMES & {word for found in _NAMED.findall(given) for word in _WORD.findall("".join(found).lower())}


def _without_asides(blocks: list[Block], tags: dict[int, str], asides: dict[int, bool]) -> list[Block]:
    """Leave out the blocks in ``asides``, except in those that hold the article.

    Wrappers of whole pages have names such as "has-sidebar" too.  An element
    holds the article if ``main`` is in it, or more of the text with high
    scores than in any other and outside of all.  For text by others
    (``asides`` tells) length says nothing, but a main heading does.
    """
    around = [[e for e in b.elements if e in asides] for b in blocks]
    if not any(around):
        return blocks
    holding: set[int] = set()
    for block, outer in zip(blocks, around):
        for e in outer:
            inner = {tags[n] for n in block.elements if n > e}
            if "main" in inner or (asides[e] and "h1" in inner):
                holding.add(e)
    around = [[e for e in outer if e not in holding] for outer in around]
    own = [(b, outer) for b, outer in zip(blocks, around) if not any(asides[e] for e in outer)]
    own = own or [(b, outer) for b, outer in zip(blocks, around) if any(tags[e] in ARTICLE_TAGS for e in b.elements)]
    if own and any(outer for _, outer in own):
        scores = block_scores([b for b, _ in own])
        amounts: dict[tuple[int, ...], int] = {(): 0}
        for (block, outer), score in zip(own, scores):
            if score >= min(scores.std(), scores.max()):
                amounts[tuple(outer)] = amounts.get(tuple(outer), 0) + len(block.text)
        holding.update(max(amounts, key=lambda outer: amounts[outer]))
    return [b for b, outer in zip(blocks, around) if holding.issuperset(outer)]


def text_blocks(html: str) -> tuple[list[Block], dict[int, str]]:
    """The page's blocks of text outside menus, adverts and the like, and the tag of each element by number."""
    open_tags: list[tuple[str, int, bool]] = []  # tag, element number, set aside
    tags: dict[int, str] = {}
    asides: dict[int, bool] = {}  # element number, whether its text is by others
    blocks: list[Block] = []
    links, fresh, last = 0, True, 0

    def add(text: str) -> None:
        nonlocal fresh
        if not text or (open_tags and open_tags[-1][2]):
            return
        if fresh:
            blocks.append(Block(tuple(n for _, n, _ in open_tags), "/".join(t for t, _, _ in open_tags)))
            fresh = False
        blocks[-1].parts.append(text)
        blocks[-1].linked += len(text) if links else 0

    for found in _MARKUP.finditer(html):
        add(html[last : found.start()])
        last = found.end()
        name = (found["name"] or "").lower()
        if name == "br":
            add(" ")
        elif name in INLINE:
            links = max(0, links + (-1 if found["end"] else 1)) if name == "a" else links
        elif name:
            fresh, links = True, 0
            if found["end"]:
                at = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
                if at is not None:
                    del open_tags[at:]
            elif name not in VOID:
                if open_tags and open_tags[-1][0] in SELF_CLOSING.get(name, ()):
                    open_tags.pop()
                aside = bool(open_tags and open_tags[-1][2]) or _set_aside(name, open_tags)
                if not aside and (names := _aside_names(name, found["given"])):
                    asides[len(tags)] = bool(names & OTHERS_NAMES)
                tags[len(tags)] = name
                open_tags.append((name, len(tags) - 1, aside))
    add(html[last:])
    return _without_asides([b for b in blocks if b.text], tags, asides), tags


def block_scores(blocks: list[Block]) -> np.ndarray:
    """Each block's score: mean length times punctuation of its path, both smoothed along the page."""
    sizes = np.array([[len(b.text) - min(b.linked, len(b.text)), len(_PUNCTUATION.findall(b.text))] for b in blocks], dtype=float)
    _, path = np.unique([b.path for b in blocks], return_inverse=True)
    means = np.stack([np.bincount(path, column) for column in sizes.T]) / np.bincount(path)
    reach = np.arange(-SMOOTH_BLOCKS, SMOOTH_BLOCKS + 1)
    weights = np.exp(-0.5 * (reach / SMOOTH_SPREAD) ** 2)
    padded = np.pad(means[:, path], ((0, 0), (SMOOTH_BLOCKS, SMOOTH_BLOCKS)), mode="edge")
    length, marks = (np.convolve(row, weights / weights.sum(), "valid") for row in padded)
    return length * (1 + marks)


def main_text(html: str | None) -> str:
    """The article of a page: one line for each block, white space within it as single spaces.

    Blocks whose score reaches the scores' standard deviation are certain;
    they name the element that holds the article, and all blocks in it that
    aren't mere links belong to the text, short ones too.  A page without
    text gives an empty string.
    """
    blocks, tags = text_blocks(html or "")
    if not blocks:
        return ""
    scores = block_scores(blocks)
    sure = [b for b, score in zip(blocks, scores) if score >= min(scores.std(), scores.max())]
    weight: dict[int, int] = {}
    for block in sure:
        for element in block.elements:
            if tags[element] in ARTICLE_TAGS:
                weight[element] = weight.get(element, 0) + len(block.text)
    if weight:
        home = {max(weight, key=lambda e: (weight[e], -e))}
    else:
        home = set(sure[0].elements[:-1]).intersection(*(b.elements for b in sure))
    chosen = {id(b) for b in sure}
    return "\n".join(
        b.text for b in blocks if home <= set(b.elements) and (weight or id(b) in chosen or 2 * b.linked < len(b.text))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to the other columns of ``pages``.

    Null html gives empty text.  An earlier ``text`` column is replaced.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn("text", extract(F.coalesce("html", F.lit("")))).drop("html")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
