"""Main text of web pages, with a style tree for each site.

The pages of a host are merged into one tree: a node is a place in the page, named by the tags,
classes and ids on the way to it. Over the pages that have a node, its importance is the entropy
of its layout and of its text, each as a share of the most it could be. What is the same on every
page is furniture and scores near 0; what differs scores near 1, as does a node of one page.

Elements and classes that name their purpose settle most of a page at once: an ``article`` or
``main`` holds the text, and menus, adverts, forms and the like do not. What holds the page's
article is never removed for its name, such as a ``body`` of class ``has-sidebar`` or a form around
the whole page. Importance decides on all branches that no name settles, on every page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellfeed.llm.common import append_columns, stored

#: The name of a tag, and the rest of it with quoted values, which may hold ``>``.
TAG = re.compile(r"</?([a-z][^\s/<>]*)", re.I)
REST = re.compile(r"""[^"'>]*+(?:(?:"[^"]*+"|'[^']*+')[^"'>]*+)*+>""")
#: Elements whose content is not text of the page: left open, the first kind ends with the page, and the second has text after all.
UNREAD = frozenset("script style noscript template title textarea select iframe object svg".split())
CONTROLS = frozenset({"button", "label"})
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without content, and those that a next one of the kind ends.
VOID, ENDS_ITSELF = frozenset({"hr"}), frozenset({"p", "li", "dt", "dd", "tr", "td", "th"})
#: Elements, and words in classes and ids, of what is not the text of a page, unless it holds the article.
FURNITURE = frozenset("aside dialog fieldset footer form head menu nav".split())
FURNITURE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
footer masthead menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsor sponsored
subscribe widget""".split())
#: The same, but only outside of an article.
HEADER = frozenset({"header"})
#: Elements that are around any page, whatever their names, and those that may be.
WHOLE_PAGE, WRAPPERS = frozenset({"html", "body"}), frozenset({"form", "fieldset"})


@dataclass
class Block:
    """A block of text: its place in the style tree and whether it is main text by name (``None``: not said)."""

    place: int
    text: str
    main: bool | None


@dataclass
class Element:
    """An open element: its place in the style tree, the element around it, and whether it, or a
    header around no article, is furniture by name. ``inside`` says that an article or ``main`` is around it. ``depth`` counts furniture from the root to it;
    ``set_apart`` says that some of it is an element such as ``nav``, which is no wrapper."""

    tag: str
    place: int
    around: Element | None
    inside: bool = False
    furniture: bool = False
    header: bool = False
    depth: int = 0
    set_apart: bool = False
    has_text: bool = False
    holds_article: bool = False
    main: bool | None = None

    def path(self) -> Iterator[Element]:
        """The element and all around it."""
        element: Element | None = self
        while element:
            yield element
            element = element.around


def least_deep(elements: list[Element]) -> list[Element]:
    """Those of ``elements`` that lie in the least furniture."""
    least = min((e.depth for e in elements), default=0)
    return [e for e in elements if e.depth == least]


def settle(elements: list[Element], texts: list[tuple[Element, str]]) -> None:
    """Say for each element whether its text is main text by name.

    The page's articles are those with text inside the least furniture, so that teasers in a list
    of related pages are none if the page has an article of its own; likewise for ``main``. If a
    page has neither and all its text is inside furniture, wrappers named like it count as none.
    """
    for element, _ in texts:
        for e in element.path():
            if e.has_text:
                break
            e.has_text = True
    kept = []
    for tag in ("article", "main"):
        found = [e for e in elements if e.tag == tag and e.has_text]
        kept += least_deep(found)
    if not kept and all(e.depth for e, _ in texts):
        kept = least_deep([e for e, _ in texts if not e.set_apart])
    for element in kept:
        for e in element.path():
            if e.holds_article:
                break
            e.holds_article = True
    for e in elements:
        e.main = e.around.main if e.around else None
        if e.main is not False:
            if not e.holds_article and (e.furniture or (e.main is None and e.header)):
                e.main = False
            elif e.tag in ("article", "main"):
                e.main = True


def page_parts(page: str) -> Iterator[tuple[str, str, str]]:
    """The texts of a page as ``("", "", text)`` and its tags as ``(name, attributes, "")``, a closing one
    with ``/`` before its name. Every character is looked at a few times at most, whatever is left open."""
    at, quoted, unclosed = 0, True, set()
    while at < len(page):
        start = page.find("<", at)
        if start != at:
            yield "", "", page[at:start] if start >= 0 else page[at:]
            if start < 0:
                return
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        named = TAG.match(page, start)
        if not named and page[start + 1:start + 2] not in ("!", "?", "/"):
            yield "", "", "<"
            at = start + 1
            continue
        after = named.end() if named else start + 1
        rest = REST.match(page, after) if quoted else None
        # A quote that never ends: from here on, tags end at the next ``>``.
        quoted = bool(rest)
        end = rest.end() if rest else page.find(">", after) + 1
        if not end:
            return
        at = end
        if not named:
            continue
        tag, closing = named[1].lower(), page[start + 1] == "/"
        if not closing and (tag in UNREAD or tag in CONTROLS):
            close = None if tag in unclosed else re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            if close:
                at = close.end()
            elif tag in UNREAD:
                return
            else:
                unclosed.add(tag)
            continue
        yield ("/" if closing else "") + tag, page[after:end - 1], ""


def page_blocks(page: str) -> list[Block]:
    """The blocks of text of a page, in order, without those that are furniture by name."""
    open_tags, counts = [Element("", 0, None)], Counter()
    elements, found = [*open_tags], []
    words: list[str] = []

    def end_block() -> None:
        if words:
            text = " ".join(html.unescape("".join(words)).split())
            if text:
                found.append((open_tags[-1], text))
            words.clear()

    def close(k: int) -> None:
        counts.subtract(e.tag for e in open_tags[k:])
        del open_tags[k:]

    for name, attributes, text in page_parts(page):
        if not name:
            words.append(text)
            continue
        closing, tag = name[0] == "/", name.lstrip("/")
        if tag not in BLOCKS:
            if tag == "br":
                words.append(" ")
            continue
        end_block()
        if closing:
            if counts[tag]:
                close(next(k for k in range(len(open_tags) - 1, 0, -1) if open_tags[k].tag == tag))
            continue
        if tag in ENDS_ITSELF and open_tags[-1].tag == tag:
            close(len(open_tags) - 1)
        if tag == "body" and counts["head"]:
            close([e.tag for e in open_tags].index("head"))
        if tag in VOID:
            continue
        around = open_tags[-1]
        names = " ".join(x for m in NAMES.findall(attributes) for x in m).lower()
        said = set(re.findall("[a-z]+", names))
        # Beside the article a word of a name is enough (``site-footer``); inside it only the whole name counts.
        purposes = set(names.split()) if around.inside else said
        furniture = tag not in WHOLE_PAGE and (tag in FURNITURE or bool(purposes & FURNITURE_WORDS))
        header = tag not in WHOLE_PAGE and (tag in HEADER or bool(purposes & HEADER))
        open_tags.append(Element(tag, digest(f"{around.place}/{tag}.{'.'.join(sorted(said))}"), around, around.inside or tag in ("article", "main"), furniture,
                                 header, around.depth + furniture, around.set_apart or tag in FURNITURE - WRAPPERS))
        counts[tag] += 1
        elements.append(open_tags[-1])
    end_block()
    settle(elements, found)
    return [Block(e.place, text, e.main) for e, text in found if e.main is not False]


def host_of(url: str | None) -> str:
    """The host of a URL in lower case; empty if it has none."""
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def digest(text: str) -> int:
    """A signed 64-bit hash."""
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def low_importance(pages: DataFrame, url_column: str, html_column: str, least: float, layout_share: float = 0.1) -> DataFrame:
    """``host`` and ``places``, the hashed places of its style tree with importance under ``least``."""
    def nodes(batches):
        for batch in batches:
            rows = []
            for url, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                places: dict[int, list[str]] = {}
                for block in page_blocks(page or ""):
                    if block.main is None:
                        places.setdefault(block.place, []).append(block.text)
                rows += [(host_of(url), place, len(texts), digest("\n".join(texts))) for place, texts in places.items()]
            host, place, layout, text = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(host, pa.string()), pa.array(place, pa.int64()), pa.array(layout, pa.int64()), pa.array(text, pa.int64())],
                                             names=["host", "place", "layout", "text"])

    seen = pages.select(url_column, html_column).mapInArrow(nodes, "host string, place long, layout long, text long")
    counts = stored(seen.groupBy("host", "place", "layout", "text").agg(F.count(F.lit(1)).alias("n")), "style-nodes")

    def entropy(column: str) -> DataFrame:
        kinds = counts.groupBy("host", "place", column).agg(F.sum("n").alias("n"))
        spread = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
        return kinds.groupBy("host", "place").agg(F.when(F.sum("n") > 1, spread / F.log(F.sum("n"))).otherwise(1.0).alias(f"{column}_entropy"))

    importance = layout_share * F.col("layout_entropy") + (1 - layout_share) * F.col("text_entropy")
    low = entropy("layout").join(entropy("text"), ["host", "place"]).where(importance < least)
    return stored(low.groupBy("host").agg(F.collect_list("place").alias("places")), "low-importance")


def main_text(page: str, low_places: set[int]) -> str:
    """The blocks of the page's article, and the others that are not of low importance, in lines."""
    return "\n".join(b.text for b in page_blocks(page) if b.main or b.place not in low_places)


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", least: float = 0.3) -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page: one line for each block, with
    character references decoded and white space made single.

    A null, empty or textless page gives an empty text. Pages whose URL has no host form one site.
    Repeated pages count as pages. An input column ``text`` is replaced.
    """
    def hosts(table: pa.Table) -> dict:
        return {"_host": pa.array([host_of(u) for u in table.column(url_column).to_pylist()], pa.string())}

    low = low_importance(pages, url_column, html_column, least).withColumnRenamed("host", "_host").withColumnRenamed("places", "_places")
    sited = append_columns(pages, lambda: hosts, [T.StructField("_host", T.StringType())]).join(low, "_host", "left")

    def extract(table: pa.Table) -> dict:
        texts = [main_text(page or "", set(places or ())) for page, places in zip(table.column(html_column).to_pylist(), table.column("_places").to_pylist())]
        return {"text": pa.array(texts, pa.string())}

    return append_columns(sited, lambda: extract, [T.StructField("text", T.StringType())]).drop("_host", "_places")
