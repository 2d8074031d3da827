"""Main text of web pages by the best-scoring stretch of words and tags.

A page is a row of words and tags.  Each has a score: words count for the article, tags
against it, each by the element that it stands in.  One linear scan finds the contiguous
stretch with the highest sum.  The scores are log-odds learned from pages whose markup names
the article (``<article>`` or ``<main>``), and fall back to fixed ones where no page does.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.texts import map_texts

# Pages that the scores are learned from, at most.
TRAINING_PAGES = 5_000

# As in browsers, a quote only opens a value behind an equals sign.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)",
                   re.DOTALL | re.IGNORECASE)
# Elements that end a block of text.
BLOCKS = frozenset("address article aside blockquote body button caption dd details dialog div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol "
                   "option p pre section select summary table tbody td tfoot th thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words of class, id or role, that never hold article text.
ASIDE = frozenset("head title nav header footer aside button select option menu dialog iframe object".split())
ASIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|notif\w*|"
                         r"popup|modal|menu|nav|navbar|navigation|breadcrumbs?|sidebar|footer|header|masthead|related|"
                         r"share|social|comments?|disqus|replies|newsletter|subscribe|signup|login)(?:[\s_-]|$)",
                         re.IGNORECASE)
# Names that tell what a page has beside its article, not what the element is.
LAYOUT_NAMES = re.compile(r"\b(?:has|no|with|without)[_-][\w-]*", re.IGNORECASE)
# Elements of these names can be longer than the article, and hold articles of others.
OTHERS_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|popup|modal|related|"
                          r"comments?|disqus|replies)(?:[\s_-]|$)", re.IGNORECASE)
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+))?")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# An article element with fewer words than this share of the longest one is a teaser for another page.
TEASER = 0.25
CLOSED_BY = {"p": BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]),
             "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]),
             "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}

# Scores of a word and of a tag, by the kind of element, where no page teaches better.
DEFAULT_SCORES = {"word:article": 1.0, "word:plain": 0.2, "word:aside": -0.5,
                  "tag:article": -0.1, "tag:plain": -0.5, "tag:aside": -1.0}
SPACES = re.compile(r"\s+")


def blocks(html: str) -> list[tuple[str, str, int, bool, bool]]:
    """``text, kind, tags, labelled, own`` for each block of a page, in page order.

    ``kind`` is ``aside`` inside menus, adverts and the like, ``article`` inside paragraphs
    and headings, else ``plain``; ``tags`` counts the tags before the block; ``labelled``
    tells whether an article element holds it, ``own`` whether it stands in the article's own
    element: a labelled one or, on pages without, the innermost around most running text.
    """
    found: list[tuple[str, int, int, bool, bool, bool]] = []  # text, element, tags, aside, labelled, running text
    open_: list[tuple[str, bool, bool, bool, int]] = []  # name, aside, labelled, running text, element
    above = [0]  # the element around each element; the first is the page
    named: dict[int, str] = {}  # elements that may be asides by their names
    articles: list[int] = []
    outer: list[int] = []  # article elements that no other article element holds
    holders: list[int] = []  # elements that can hold an article's title, paragraphs and asides
    pieces: list[str] = []
    tags = 0

    def close_block() -> None:
        nonlocal tags
        text = SPACES.sub(" ", unescape("".join(pieces))).strip()
        pieces.clear()
        if text:
            _, aside, labelled, prose, element = open_[-1] if open_ else ("", False, False, False, 0)
            found.append((text, element, tags, aside, labelled, prose))
            tags = 0

    at = 0
    for token in TOKEN.finditer(html):
        pieces.append(html[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            close_block()
        elif name == "br":
            pieces.append(" ")
        tags += 1
        if token[2]:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == name:
                    del open_[k:]
                    break
        elif name not in VOID:
            while open_ and name in CLOSED_BY.get(open_[-1][0], ()):
                open_.pop()
            _, aside, labelled, prose, element = open_[-1] if open_ else ("", False, False, False, 0)
            above.append(element)
            element = len(above) - 1
            traits = {m[1].lower(): (m[2] or "").strip("\"'") for m in ATTRIBUTE.finditer(token[4])} if token[4] else {}
            if name in ("article", "main"):
                if name == "article" and all(o[0] != "article" for o in open_):
                    outer.append(element)
                if not labelled and not aside:
                    articles.append(element)
            elif name not in ("html", "body"):
                names = " ".join(filter(None, map(traits.get, ("class", "id", "role"))))
                if name == "form":
                    named[element] = names
                elif ASIDE_NAMES.search(names) and ASIDE_NAMES.search(names := LAYOUT_NAMES.sub(" ", names)):
                    named[element] = names
            if not prose and name not in ("html", "body", "p", "h1", "h2", "h3", "blockquote", "pre"):
                holders.append(element)
            open_.append((name, aside or name in ASIDE and not (name == "header" and labelled)
                          or "hidden" in traits or bool(NOT_SHOWN.search(traits.get("style", ""))), labelled or name in ("article", "main"),
                          prose or name in ("p", "h1", "h2", "h3", "blockquote", "pre", "article", "main"), element))
    pieces.append(html[at:])
    close_block()
    words = [(element, text.count(" ") + 1) for text, element, _, aside, _, prose in found if prose and not aside]
    length = _sums(above, words) if named or len(outer) > 1 else []
    longest = max((length[e] for e in outer), default=0) if length else 0
    teasers = {e for e in outer if length[e] < TEASER * longest} if length else set()
    asides = _named_asides(above, named, articles, length, teasers) if named or teasers else [False] * len(above)
    own = [False] * len(above)
    if not any(labelled for *_, labelled, _ in found):
        running = _sums(above, [(element, count) for element, count in words if not asides[element]])
        most = [element for element in holders if 2 * running[element] > running[0]]
        for element in range(most[-1] if most else len(above), len(above)):
            own[element] = element == most[-1] or own[above[element]]
    return [(text, "aside" if aside or asides[element] else "article" if prose else "plain", tags, labelled,
             labelled or own[element]) for text, element, tags, aside, labelled, prose in found]


def _sums(above: list[int], counts: list[tuple[int, int]]) -> list[int]:
    """Sum of the counts in each element, those of the elements inside it included."""
    total = [0] * len(above)
    for element, count in counts:
        total[element] += count
    for element in range(len(above) - 1, 0, -1):
        total[above[element]] += total[element]
    return total


def _named_asides(above: list[int], named: dict[int, str], articles: list[int],
                  text: list[int], teasers: set[int]) -> list[bool]:
    """Which elements are teasers, or asides by their own name or that of an element around them.

    An element around the page's articles or most of its running text is no aside.
    """
    inside = _sums(above, [(element, 1) for element in articles])
    asides = [False] * len(above)
    for element in range(1, len(above)):
        asides[element] = asides[above[element]] or element in teasers
        if element in named:
            signs = (inside[element] == len(articles) > 0) + (2 * text[element] > text[0])
            asides[element] |= signs < (2 if OTHERS_NAMES.search(named[element]) else 1)
    return asides


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum; the first of equals."""
    best, total, start, found = 0.0, 0.0, 0, (0, 0)
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, found = total, (start, k + 1)
    return found


def main_text(html: str, scores: dict[str, float] = DEFAULT_SCORES) -> str:
    """Blocks of the best stretch, without those inside menus, adverts and the like.

    Asides in the article's own element score nothing, so they never part its text.
    """
    parts = blocks(html)
    first, last = best_stretch([0.0 if own and kind == "aside" else
                                scores[f"word:{kind}"] * (text.count(" ") + 1) + scores[f"tag:{kind}"] * tags
                                for text, kind, tags, _, own in parts])
    return "\n".join(text for text, kind, *_ in parts[first:last] if kind != "aside")


def learn_scores(pages: DataFrame, most: int = TRAINING_PAGES) -> dict[str, float]:
    """Log-odds that a word or tag of each kind belongs to the article.

    Counted over pages that name their article, ``most`` of them at most, chosen by a hash
    of the page id.  Words of articles keep a positive score and asides a negative one.
    """
    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        totals: dict[tuple[str, bool], int] = {}
        for html in part.column("text").to_pylist():
            parts = blocks(html)
            if any(labelled for *_, labelled, _ in parts):
                for text, kind, tags, labelled, _ in parts:
                    for what, n in (("word", text.count(" ") + 1), ("tag", tags)):
                        key = f"{what}:{kind}", labelled
                        totals[key] = totals.get(key, 0) + n
        return pa.RecordBatch.from_pylist([{"kind": k, "inside": i, "n": n} for (k, i), n in totals.items()],
                                          schema=pa.schema([("kind", pa.string()), ("inside", pa.bool_()),
                                                            ("n", pa.int64())]))

    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(most)
    sample = pages.select("page_id", F.col("html").alias("text")).join(F.broadcast(chosen), "page_id", "left_semi")
    counted = (map_texts(sample, count, "kind string, inside boolean, n long")
               .groupBy("kind").agg(F.sum(F.when(F.col("inside"), F.col("n"))).alias("inside"),
                                    F.sum(F.when(~F.col("inside"), F.col("n"))).alias("outside")).collect())
    scores = dict(DEFAULT_SCORES)
    for row in counted:
        odds = float(np.log((row["inside"] or 0) + 1.0) - np.log((row["outside"] or 0) + 1.0))
        what, kind = row["kind"].split(":")
        if what == "word":
            limits = {"article": (0.5, 3.0), "plain": (-1.0, 1.0), "aside": (-1.0, -0.25)}[kind]
        else:
            limits = {"article": (-0.2, 0.0), "plain": (-1.0, -0.2), "aside": (-2.0, -0.5)}[kind]
        scores[row["kind"]] = min(max(odds, limits[0]), limits[1])
    return scores


def page_texts(pages: DataFrame, scores: dict[str, float] = DEFAULT_SCORES) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by newlines.  NULL, empty and text-free pages give an empty text.
    Repeated rows and NULL ids are kept; other columns are ignored.
    """
    def extract(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html, scores) for html in part.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
             pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                          F.col("html").alias("text"))
    return map_texts(source, extract, "page_id long, url string, text string, n_chars long", "page_id", "url")
