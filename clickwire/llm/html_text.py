"""Main text of web pages: the contiguous region whose words and tags score highest."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwire.config import ship_package
from clickwire.llm.common import utf8

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+(?:>|\Z)|[^>]*(?:>|\Z))"""
    r"|<[!?][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.I | re.S)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that are never part of an article, by tag and by class, id or role.
NOISE_TAGS = frozenset("nav footer aside form menu head title button dialog".split())
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead "
    "menu navbar navigation newsletter notice notices popup promo promotion promoted related share sharing sidebar social "
    "sponsor sponsored subscribe widget".split())
# Words that only say where or how such an element lies, so "site-footer" is noise and "with-sidebar" is not.
LAYOUT_NAMES = frozenset(
    "area bar block body bottom box button buttons container content form group header inner item left links list main nav outer page "
    "panel right section site slot text thread top unit wrap wrapper".split())
# Wrappers of a whole page that lie in each other and have names of noise, as far as they are looked through.
WRAPPERS = 8
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# No tag outweighs more words than this: articles may hold lists, tables and divisions too.
MOST_WORDS = 3.0


def _names_noise(name: str) -> bool:
    parts = set(re.split(r"[^a-z]+", name)) - {""}
    return not NOISE_NAMES.isdisjoint(parts) and parts <= NOISE_NAMES | LAYOUT_NAMES


def _is_noise(tag: str, rest: str) -> bool:
    return tag in NOISE_TAGS or "=" in rest and tag not in ("html", "body", "main", "article") and any(
        _names_noise(name) for value in ATTRIBUTE.findall(rest) for name in value.strip("\"'").lower().split())


def tokens(page: str) -> list[tuple[str, str, int]]:
    """``(tag, text, noise)`` in page order: tags as ``p`` or ``/p`` with no text, texts with no tag.

    ``noise`` is not 0 for what lies in an element that is no part of an article. A wrapper around
    the page itself is none, whatever its name: that is an element with over half of the page's
    words and its main heading, or with nine tenths of its words.
    """
    spared = set()
    for _ in range(WRAPPERS):
        found = list(_marked(page, spared))
        held, headed, total = Counter(), set(), 0
        for tag, text, noise in found:
            if text:
                words = len(text.split())
                total += words
                if noise:
                    held[noise] += words
            elif tag == "h1":
                headed.add(noise)
        element, words = max(held.items(), key=lambda e: e[1], default=(0, 0))
        if element < 0 or 10 * words <= (5 if element in headed else 9) * total:
            break
        spared.add(element)
    return found


def _marked(page: str, spared: set[int]) -> Iterator[tuple[str, str, int]]:
    """The tokens of a page, each with the number of the noise element that it lies in.

    The number is where the element begins, below 0 if its tag alone makes it noise for certain.
    It ends with its own end tag, where the page's first article begins, or with the article around
    it. Later articles may be comments, and a header is noise unless an article holds it.
    """
    noise, number, depth, inner, around, begun = "", 0, 0, 0, 0, set()
    for found in TOKEN.finditer(page):
        if found["text"]:
            yield "", found["text"], number if noise else 0
        elif found["tag"]:
            tag, end = found["tag"].lower(), found["end"]
            first = not end and tag in ("article", "main") and tag not in begun
            if tag in ("article", "main"):
                begun.add(tag)
                step = -1 if end else 1
                inner, around = inner + step, max(0, around + step)
                if first or inner < 0:
                    noise = ""
            if noise:
                depth += (tag == noise) * (-1 if end else 1)
                if not depth:
                    noise = ""
                yield end + tag, "", number
                continue
            at = found.start() + 1
            if not (end or first or tag in VOID or at in spared) and (_is_noise(tag, found["rest"]) or tag == "header" and not around):
                noise, depth, inner = tag, 1, 0
                number = -at if tag in NOISE_TAGS and tag != "form" or tag == "header" else at
            yield end + tag, "", number if noise else 0


def fit_tag_weights(pages: DataFrame, page: str = "html", max_pages: int = 2000) -> dict[str, float]:
    """What each tag takes from a region's score, learnt from at most ``max_pages`` distinct labelled pages.

    A page that marks one ``article`` labels itself: tags are counted inside and outside of it.
    A tag's weight is the logarithm of how much likelier it is inside, between a small loss and
    that of a few words.
    """
    ship_package(pages.sparkSession)
    labelled = pages.select(F.col(page).alias("page"), F.xxhash64(page).alias("hash")).where(
        F.regexp_count("page", F.lit("(?i)<article\\b")) == 1)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside = Counter(), Counter()
        for frame in frames:
            for text in frame["page"]:
                within = False
                for tag, _, _ in tokens(text):
                    within = within and tag != "/article"
                    if tag:
                        (inside if within else outside)[tag] += 1
                    within = within or tag == "article"
        yield pd.DataFrame([(t, inside[t], outside[t]) for t in inside | outside], columns=["tag", "inside", "outside"])

    hashes = labelled.select("hash").distinct().orderBy("hash").limit(max_pages)
    picked = labelled.join(F.broadcast(hashes), "hash").dropDuplicates(["hash"])
    found = picked.select("page").mapInPandas(count, "tag string, inside long, outside long").groupBy("tag").agg(
        F.sum("inside").alias("i"), F.sum("outside").alias("o")).where("i + o >= 5").collect()
    return {r["tag"]: max(-MOST_WORDS, min(-0.1, math.log((r["i"] + 0.5) / (r["o"] + 0.5)))) for r in found}


def _scores(found: list[tuple[str, str, int]], weights: dict[str, float]) -> Iterator[float]:
    """What each token adds to a region. Noise, inline tags and the words of links add nothing."""
    link = False
    for tag, text, noise in found:
        name = tag.lstrip("/")
        if name == "a" or name in BLOCKS:
            link = tag == "a"
        yield 0.0 if noise or link else weights.get(tag, -1.0) if name in BLOCKS else float(len(text.split()))


def _articles(found: list[tuple[str, str, int]]) -> list[tuple[int, int]]:
    """Where the outermost articles that are no noise begin and end; those without an end tag are left out."""
    spans, depth, start = [], 0, 0
    for i, (tag, _, noise) in enumerate(found):
        if tag == "article" and not noise:
            depth, start = depth + 1, start if depth else i
        elif tag == "/article" and not noise and depth:
            depth -= 1
            if not depth:
                spans.append((start, i + 1))
    return spans


def _whole(found: list[tuple[str, str, int]], span: tuple[int, int], scores: list[float]) -> tuple[int, int]:
    """The region with all of the blocks and articles that it reaches into.

    Where the page has one article and that holds most of the region, it is the article alone.
    A page without a region may still have an article of links.
    """
    start, end = span
    articles = _articles(found)
    if start == end:
        return articles[0] if articles else span
    edge = lambda i: found[i][0].lstrip("/") in BLOCKS and not found[i][2]
    while start and not edge(start - 1):
        start -= 1
    while end < len(found) and not edge(end):
        end += 1
    met = [(a, b) for a, b in articles if a < end and b > start]
    if len(articles) == 1 and met:
        words = lambda a, b: sum(s for s in scores[a:b] if s > 0)
        a, b = met[0]
        if 2 * words(max(a, start), min(b, end)) > words(start, end):
            return a, b
    return min([start, *(a for a, _ in met)]), max([end, *(b for _, b in met)])


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text of the best region: its blocks in order, one a line, with single spaces inside.

    Words score one, tags of blocks what ``weights`` says, and one pass finds the contiguous run
    of tokens with the highest sum. Blocks and articles that it cuts are taken whole. Noise inside
    the run scores nothing and is left out.
    """
    found = tokens(page)
    scores = list(_scores(found, weights))
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        total += score
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, span = total, (start, i + 1)
    blocks = [[]]
    for tag, text, noise in found[slice(*_whole(found, span, scores))]:
        if tag.lstrip("/") in BLOCKS:
            blocks.append([])
        elif tag.lstrip("/") == "br":
            blocks[-1].append(" ")
        elif text and not noise:
            blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_text(page: Column, weights: dict[str, float]) -> Column:
    """The main text of pages. A missing or empty page, or one without words, gives an empty text."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.decode(), weights) for p in utf8(pages)], pa.string())

    return extracted(page)
