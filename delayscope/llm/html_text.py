"""Main text of web pages by two passes over their text blocks.

A page is cut into blocks at block-level tags. The first pass decides what it
can from a block's surroundings (navigation, adverts, comments, ... or an
article), its share of linked text, its length and its share of stop words.
The second pass gives each undecided block the label of its nearest decided
neighbours. Parsing is tolerant: unclosed and stray tags don't lose text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.config import ship_package

TAG = re.compile(
    r"""<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/><]*)((?:[^>"'<]|"[^"<]*"|'[^'<]*')*+|[^>]*+)>|<[!?/][^>]*>""",
    re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is never page text.
SILENT = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg",
          "select", "button", "object", "canvas"}
#: Elements that end the text block before them and begin another.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that surround others, kept on a stack while they are open.
CONTAINERS = set("""article aside blockquote details dialog div dl fieldset footer form header main
    menu nav ol section table ul""".split())

#: Surroundings that are never the article, even if an article element is inside.
ASIDE = {"nav", "aside", "footer", "menu", "dialog"}
#: Words in the class, id or role of such surroundings; readers' comments are often articles too.
COMMENT_WORDS = set("comment comments replies disqus respond".split())
#: Words of surroundings in which an article element may begin. Then the text itself must tell.
BESIDE_WORDS = set("sidebar complementary navigation contentinfo related recommended".split())
#: Surroundings that aren't the article unless an article element begins inside.
FRAME = {"header", "form"}
FRAME_WORDS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login
    search share sharing social menu nav navbar breadcrumb breadcrumbs pagination pager masthead header
    footer copyright toolbar widget""".split())
#: Words that make a name say how an element looks or what stands beside it, not what it holds.
LOOK_WORDS = set("has with without no is not show hide layout grid col cols template theme".split())
#: With one of these, "header" names the head of the article.
ARTICLE_WORDS = set("article post entry story content".split())

#: Frequent function words of English, German, French, Spanish, Italian and Portuguese.
STOP_WORDS = frozenset("""
    a an and are as at be by for from has have he in is it not of on or she that the they this to
    was we were which with you
    aber als auch auf aus bei das dem den der des die ein eine einen er es für ich im ist mit nicht
    noch sich sie sind und von war wie wird zu zum
    au aux avec ce cette dans de du elle en est et il la le les mais ne nous ou par pas plus pour
    que qui se son sur un une
    al como con del el esta la las lo los más no para pero por se sin su sus una y
    che di e gli i il sono della nel per più
    ao com da do dos em mas na não o os uma
    """.split())

MAX_LINKED = 0.5  # share of linked characters above which a block is a list of links
SHORT = 70        # characters under which a block's words say little
MIN_STOPS = 0.25  # share of stop words that running text has


@dataclass
class Block:
    text: str
    linked: int
    where: str  # "main", "aside" or "" when the surroundings don't tell


def _named(attributes: str) -> str:
    """What the names of an element say it holds: "comment", "beside", "frame" or ""."""
    said = set()
    for value in (x for m in ATTRIBUTE.findall(attributes) for x in m):
        for name in value.lower().split():
            words = set(re.split(r"[-_]+", name))
            if words & LOOK_WORDS:
                continue
            if words & ARTICLE_WORDS:
                words -= {"header"}
            said |= {kind for kind, known in (("comment", COMMENT_WORDS), ("beside", BESIDE_WORDS),
                                              ("frame", FRAME_WORDS)) if words & known}
    return next((kind for kind in ("comment", "beside", "frame") if kind in said), "")


def _surroundings(tag: str, attributes: str, outer: tuple[str, int]) -> tuple[str, int]:
    """Where an element's content belongs, and how firmly that is known."""
    where, firm = outer
    if where == "aside" and firm == 3:
        return outer
    named = _named(attributes)
    if tag in ASIDE or named == "comment":
        return "aside", 3
    if tag in ("article", "main"):
        return ("", 0) if named == "beside" or firm == 2 else ("main", 1)
    if named == "beside":
        return "aside", 2
    if (tag in FRAME and where != "main") or named == "frame":
        return "aside", max(firm, 1) if where == "aside" else 1
    return outer


def blocks(html: str) -> Iterator[Block]:
    """The text blocks of a page in order, character references decoded."""
    parts: list[str] = []
    linked = at = links = 0
    stack: list[tuple[str, tuple[str, int]]] = []
    depth: Counter[str] = Counter()
    now = ("", 0)

    def block() -> Iterator[Block]:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            yield Block(text, linked, now[0])

    while True:
        tag = TAG.search(html, at)
        said = unescape(html[at:tag.start() if tag else len(html)])
        if said:
            parts.append(said)
            linked += len(said.strip()) if links else 0
        if not tag:
            yield from block()
            return
        at = tag.end()
        name = (tag[2] or "").lower()
        closing = tag[1] == "/"
        if name == "a":
            links = 0 if closing else 1
        elif name == "br":
            parts.append(" ")
        elif name in SILENT and not closing and not tag[3].endswith("/"):
            end = re.compile(f"</{name}[^>]*>", re.I).search(html, at)
            if end or name in ("script", "style"):
                at = end.end() if end else len(html)
        elif name in BLOCKS:
            yield from block()
            linked = links = 0
            if name not in CONTAINERS:
                continue
            if not closing:
                stack.append((name, now))
                depth[name] += 1
                now = _surroundings(name, tag[3], now)
            elif depth[name]:
                opened = ""
                while opened != name:
                    opened, now = stack.pop()
                    depth[opened] -= 1


def _decide(block: Block) -> bool | None:
    """First pass: text of the page, not of it, or undecided."""
    if block.where == "aside" or block.linked > MAX_LINKED * len(block.text):
        return False
    if block.where == "main":
        return True
    if len(block.text) < SHORT:
        return None
    words = re.findall(r"\w+", block.text.lower())
    return True if sum(w in STOP_WORDS for w in words) >= MIN_STOPS * max(1, len(words)) else None


def _inherit(labels: list[bool | None]) -> list[bool]:
    """Second pass: undecided blocks follow the nearest decided one, of two as near the later.

    With no block decided as text, all undecided ones are text.
    """
    if True not in labels:
        return [label is None for label in labels]
    ahead: list[tuple[int, bool | None]] = []
    last: tuple[int, bool | None] = (len(labels) * 2, None)
    for at in range(len(labels) - 1, -1, -1):
        last = (at, labels[at]) if labels[at] is not None else last
        ahead.append(last)
    ahead.reverse()
    out, last = [], (-len(labels) * 2, None)
    for at, label in enumerate(labels):
        last = (at, label) if label is not None else last
        nearest = ahead[at] if ahead[at][0] - at <= at - last[0] else last
        out.append(bool(nearest[1]))
    return out


def main_text(html: str) -> str:
    """The blocks of the page's main text, joined by one blank.

    An article element says that its blocks are text, and that undecided ones
    outside are none unless running text outside is nearer than the article.
    """
    found = list(blocks(html))
    kept = [_decide(b) for b in found]
    inside = [b.where == "main" and bool(k) for b, k in zip(found, kept, strict=True)]
    if any(inside):
        outside = [False if i else k for i, k in zip(inside, kept, strict=True)]
        kept = [i or k for i, k in zip(inside, _inherit(outside) if True in outside else outside, strict=True)]
    else:
        kept = _inherit(kept)
    return " ".join(b.text for b, keep in zip(found, kept, strict=True) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1),
                                          pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page and its length in code points.

    ``pages`` has (page_id, url, html). A null or empty page, or one without an
    article, has the empty text. Each row is handled by itself: repeated rows,
    null ids and other columns don't matter.
    """
    ship_package(pages.sparkSession)
    wanted = pages.select("page_id", "url", "html")
    kinds = ", ".join(f"{name} {wanted.schema[name].dataType.simpleString()}"
                      for name in ("page_id", "url"))
    return (wanted.mapInArrow(_extract, f"{kinds}, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
