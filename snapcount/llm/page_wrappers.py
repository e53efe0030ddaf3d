"""Main text of web pages, by wrappers inferred from each site's own pages.

Pages of one host come from few templates. Their token streams are
aligned one after another into a wrapper, a regular expression without
alternatives: parts that recur become repeated groups, and text that
differs becomes a text slot. The text that varies between a site's pages,
without groups of links, shows where a page's article is: in the innermost
element around it. All of that element belongs to the article, bylines and
lists of links too, but for side matter. Names of tags and classes are
hints: they rule out side matter, and article elements are preferred where
they hold most of the varying text.
"""

from __future__ import annotations

import html
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcount.llm.common import small_side, stored
from snapcount.llm.url_trust import address
from snapcount.session import ship_package

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[!?][^>]*>
    |(?P<text>[^<]+|<)""",
    re.S | re.I | re.X,
)
LABEL = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that belong to the text around them.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base col embed hr img input link meta param source track".split())
# Elements whose end tag is often left out: a new one ends the last.
SELF_ENDING = set("p li dt dd tr td th option".split())
MAIN = set("article main".split())
PAGE = set("html body main".split())
SIDE = set("nav header footer aside form button menu dialog head title".split())
# Words in classes and ids that name side matter.
SIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|breadcrumbs?|sidebar|side|footer|header|masthead|cookies?|consent|"
    r"notice|alert|popup|modal|comments?|replies|discussion|respond|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|widget)"
    r"(?:$|[^a-z])"
)
# Distinct pages with the same text in one slot that make it template text. Article
# elements need more, since a few near copies of one article share a headline.
TEMPLATE_PAGES = 3
TEMPLATE_ARTICLES = 10

Block = tuple[str, str, int, tuple[int, ...]]


@dataclass
class Slot:
    """One part of a wrapper: text under ``paths``, read in this order."""

    paths: tuple[str, ...]
    marks: list[int] | None  # fingerprints of its texts if all pages have the same, else None
    pages: list[int]  # fingerprints of up to TEMPLATE_ARTICLES distinct pages
    chars: int
    linked: int  # characters within links
    repeated: bool = False


def fingerprint(*texts: str) -> int:
    return int.from_bytes(blake2b("\0".join(texts).encode("utf-8", "replace"), digest_size=7).digest(), "big")


def blocks(page: str) -> list[Block]:
    """The page's text blocks: path of elements around each, text, characters within links, and the elements' numbers.

    Path steps are tags with their classes, ids and roles (numbers left
    out). Character references are decoded and white space is one space.
    """
    found: list[Block] = []
    stack: list[tuple[str, str, int]] = []
    n_elements = 0
    text: list[str] = []
    in_link, linked = False, 0

    def close_block() -> None:
        nonlocal in_link, linked
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            found.append(("/".join(step for _, step, _ in stack), words, min(linked, len(words)), tuple(n for _, _, n in stack)))
        # A link whose end tag is missing ends with its block.
        in_link, linked = False, 0

    for token in TOKEN.finditer(page):
        if token["text"]:
            text.append(token["text"])
            linked += in_link * len(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not token["end"]
        elif tag and tag not in INLINE:
            close_block()
            open_tags = [t for t, _, _ in stack]
            if token["end"]:
                if tag in open_tags:
                    del stack[len(stack) - 1 - open_tags[::-1].index(tag) :]
            elif tag not in EMPTY and not token["attributes"].endswith("/"):
                if tag in SELF_ENDING and open_tags and open_tags[-1] == tag:
                    stack.pop()
                names = " ".join(next(filter(None, m.groups()[1:]), "") for m in LABEL.finditer(token["attributes"]))
                label = " ".join(re.sub(r"[\d/]+", "", names.lower()).split())
                stack.append((tag, f"{tag}.{label}" if label else tag, n_elements))
                n_elements += 1
    close_block()
    return found


def folded(page: list[Block]) -> list[Slot]:
    """A page as a wrapper of its own, with adjacent repeats of up to four slots as groups."""
    # Copies of an article count as one page, whatever adverts stand around them.
    pages = [fingerprint(*(text for path, text, *_ in page if not side_matter(path)))]
    slots: list[Slot] = []

    def group(n: int, paths: tuple[str, ...]) -> None:
        """Put one repeated group in the place of the last ``n`` slots."""
        parts = slots[-n:]
        marks = [m for s in parts for m in s.marks or ()]
        slots[-n:] = [Slot(paths, marks, pages, sum(s.chars for s in parts), sum(s.linked for s in parts), repeated=True)]

    for path, text, linked, _ in page:
        slots.append(Slot((path,), [fingerprint(path, text)], pages, len(text), linked))
        for width in range(1, 5):
            if len(slots) < 2 * width and not (width == 1 and len(slots) > 1):
                break
            paths = tuple(p for s in slots[-width:] for p in s.paths)
            if len(slots) > width and slots[-width - 1].paths == paths and (slots[-width - 1].repeated or width == 1):
                group(width + 1, paths)
                break
            if width > 1 and tuple(p for s in slots[-2 * width : -width] for p in s.paths) == paths:
                group(2 * width, paths)
                break
    return slots


def align(wrapper: list[Slot], page: list[Slot]) -> list[Slot]:
    """The smallest wrapper, by aligned parts, that both wrappers' pages fit."""
    merged: list[Slot] = []
    a, b = [s.paths for s in wrapper], [s.paths for s in page]
    if a == b:
        steps = [("equal", 0, len(a), 0, len(b))]
    else:
        steps = SequenceMatcher(None, a, b, autojunk=False).get_opcodes()
    for kind, a0, a1, b0, b1 in steps:
        if kind == "equal":
            for x, y in zip(wrapper[a0:a1], page[b0:b1], strict=True):
                same = x.marks if x.marks == y.marks else None
                pages = x.pages if len(x.pages) == TEMPLATE_ARTICLES else sorted({*x.pages, *y.pages})[:TEMPLATE_ARTICLES]
                merged.append(Slot(x.paths, same, pages, x.chars + y.chars, x.linked + y.linked, x.repeated or y.repeated))
        else:
            merged += wrapper[a0:a1] + page[b0:b1]
    return merged


@lru_cache(maxsize=100_000)
def side_matter(path: str) -> bool:
    """Whether a path leads through a menu, advert or other side matter.

    A header inside the article is the article's own.
    """
    inside = False
    for step in path.split("/"):
        tag, _, label = step.partition(".")
        inside |= tag in MAIN
        if tag in SIDE and not (inside and tag == "header"):
            return True
        if label and tag not in MAIN and tag != "body" and SIDE_WORDS.search(label):
            return True
    return False


@lru_cache(maxsize=100_000)
def in_main(path: str) -> bool:
    return any(step.partition(".")[0] in MAIN or "role main" in step for step in path.split("/"))


def article_slots(wrapper: list[Slot]) -> tuple[dict[str, float], set[int]]:
    """Characters of varying text under each path that can hold an article, and marks of template text."""
    varying: dict[str, float] = defaultdict(float)
    fixed: set[int] = set()
    for slot in wrapper:
        if slot.marks and len(slot.pages) >= (TEMPLATE_ARTICLES if in_main(slot.paths[0]) else TEMPLATE_PAGES):
            fixed.update(slot.marks)
        elif not (slot.repeated and 2 * slot.linked > slot.chars):
            for path in slot.paths:
                if not side_matter(path):
                    varying[path] += slot.chars / len(slot.paths)
    return dict(varying), fixed


def article_text(page: list[Block], varying: dict[str, float], fixed: set[int]) -> str:
    """The page's article, by what :func:`article_slots` tells of its site."""
    kept = [block for block in page if block[0] in varying and fingerprint(*block[:2]) not in fixed]
    paths = {path for path, *_ in kept}
    main = {path for path in paths if in_main(path)}
    if 2 * sum(varying[p] for p in main) >= sum(varying[p] for p in paths):
        kept = [block for block in kept if block[0] in main]
    if not kept:
        return ""
    around = commonprefix([elements for *_, elements in kept])
    tags = [step.partition(".")[0] for step in kept[0][0].split("/")[: len(around)]]
    if "article" in tags:
        around = around[: len(tags) - tags[::-1].index("article")]
    elif not tags or tags[-1] in PAGE:
        return " ".join(text for _, text, *_ in kept)
    return " ".join(text for path, text, _, elements in page if elements[: len(around)] == around and not side_matter(path))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host from all its pages (``host, html``): ``host, wrapper`` as JSON.

    Every task aligns its own pages first, so a host with a third of all
    pages reaches the second step as one wrapper per task.
    """

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list[Slot]] = {}
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                slots = folded(blocks(page.as_py() or ""))
                wrappers[host] = align(wrappers[host], slots) if host in wrappers else slots
            if len(wrappers) > 5000:
                yield table(wrappers)
                wrappers = {}
        yield table(wrappers)

    def table(wrappers: dict[str, list[Slot]]) -> pa.RecordBatch:
        texts = [json.dumps([asdict(s) for s in w]) for w in wrappers.values()]
        return pa.RecordBatch.from_arrays([pa.array(wrappers, pa.string()), pa.array(texts, pa.string())], names=["host", "wrapper"])

    def merge(key: tuple, group: pa.Table) -> pa.Table:
        whole: list[Slot] | None = None
        for text in sorted(group["wrapper"].to_pylist()):
            slots = [Slot(**{**s, "paths": tuple(s["paths"])}) for s in json.loads(text)]
            whole = slots if whole is None else align(whole, slots)
        return pa.table({"host": [key[0].as_py()], "wrapper": [json.dumps([asdict(s) for s in whole or []])]})

    found = pages.select("host", "html").mapInArrow(partition, "host string, wrapper string")
    return found.groupBy("host").applyInArrow(merge, "host string, wrapper string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: ``page_id, url, text, n_chars``.

    ``pages`` has ``page_id, url, html``; other columns are ignored. Menus,
    headers, footers, sidebars, notices, adverts, forms, comments and text
    that a site repeats outside its articles are left out. Pages without a
    host are one site. Null and empty html, and pages without an article,
    give empty text. Repeated pages are each returned.
    """
    ship_package(pages.sparkSession)
    id_type = pages.schema["page_id"].dataType.simpleString()
    pages = pages.select("page_id", "url", "html", address(F.col("url"))[0].alias("host"))
    wrappers = stored(infer_wrappers(pages), "page-wrappers")

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[dict[str, float], set[int]]] = {}
        for batch in batches:
            texts = []
            for page, wrapper in zip(batch.column(2), batch.column(3).to_pylist(), strict=True):
                if wrapper not in known:
                    if len(known) > 1000:
                        known.clear()
                    slots = [Slot(**s) for s in json.loads(wrapper or "[]")]
                    known[wrapper] = article_slots(slots)
                texts.append(article_text(blocks(page.as_py() or ""), *known[wrapper]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return (
        pages.join(small_side(wrappers), "host", "left").select("page_id", "url", "html", "wrapper")
        .mapInArrow(partition, f"page_id {id_type}, url string, text string, n_chars long")
    )
