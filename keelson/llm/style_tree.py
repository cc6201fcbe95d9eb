"""Main text of web pages with the help of a style tree per site.

The pages of a host are merged into one tree of style nodes: elements with the
same path of tags and classes.  A node's importance is the entropy of what it
holds over the host's pages, compared with the entropy of the whole pages:
a notice or menu that every page repeats carries almost none, an article's
paragraphs carry nearly all.  Elements whose tag, role or class names a purpose
that is never main text (navigation, adverts, forms, reader comments) have no
importance from the start.  Branches of low importance are removed from every
page, and the blocks of text that remain are joined.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import materialize

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on with the text around them; all others begin and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
#: Elements and names in role, class and id that never hold main text.
ASIDE_TAGS = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo related search share sharing "
    "sidebar social sponsor sponsored subscribe widget widgets".split()
)
MAIN_NAMES = frozenset(["article", "main"])
#: Importance under which a branch goes, and the pages (as a number and a share of the host's) that must have it.
LOW, FEWEST_PAGES, LEAST_SHARE = 0.2, 5, 0.1


class PageReader(HTMLParser):
    """Reads one page: the text blocks outside removed branches, and what each style node holds."""

    def __init__(self, removed: frozenset[int] = frozenset(), collect: bool = False):
        super().__init__(convert_charrefs=True)
        self.removed, self.collect = removed, collect
        # Of every open element: tag, style path, whether it is removed, whether it is main text.
        self.open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
        self.blocks: list[tuple[str, bool]] = []
        self.text: list[str] = []
        self.nodes: dict[int, list] = {}

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append((text, self.open[-1][3]))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and self.open[-1][0] == tag:
            self.open.pop()
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        _, parent, gone, main = self.open[-1]
        path = xxhash.xxh3_64_intdigest(f"{parent} {tag} {names}") >> 1
        words = set(re.split(r"[^a-z]+", names)) if names else ()
        aside = tag in ASIDE_TAGS or (tag == "header" and not main) or not ASIDE_NAMES.isdisjoint(words)
        main = main or tag in MAIN_NAMES or not MAIN_NAMES.isdisjoint(words)
        self.open.append((tag, path, gone or (aside and tag not in ("html", "body")) or path in self.removed, main))
        if self.collect and tag not in INLINE:
            self.nodes.setdefault(parent, [[], []])[1].append(tag)
            self.nodes.setdefault(path, [[], []])

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if self.collect and not data.isspace():
            digest = xxhash.xxh3_64_intdigest(data)
            for path in {element[1] for element in self.open}:
                if path in self.nodes:
                    self.nodes[path][0].append(digest)
        if not self.open[-1][2]:
            self.text.append(data)

    def read(self, html: str | None) -> PageReader:
        self.feed(html or "")
        self.close()
        self._end_block()
        return self

    def main_text(self) -> str:
        """The blocks of the article if the page marks one, else all that are left, one per line."""
        marked = [text for text, main in self.blocks if main]
        return "\n".join(marked or [text for text, _ in self.blocks])


def host_of(url: Column) -> Column:
    """The host of an address in lower case; '' where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def _style_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each style node of a host held which content and which child elements."""
    for batch in batches:
        seen = Counter()
        for host, html in zip(batch["host"], batch["html"]):
            for path, (content, children) in PageReader(collect=True).read(html).nodes.items():
                held = xxhash.xxh3_64_intdigest(repr(content)) >> 1, xxhash.xxh3_64_intdigest(repr(children)) >> 1
                seen[host, path, *held] += 1
        yield pd.DataFrame([(*node, n) for node, n in seen.items()], columns=["host", "path", "content", "children", "n"])


def importance(pages: DataFrame) -> DataFrame:
    """The site style trees of all hosts: host, path, pages and importance (0 to 1) of every style node.

    ``pages`` has host and html.  The path 0 stands for the whole page.
    """
    nodes = pages.select("host", "html").mapInPandas(_style_nodes, "host string, path long, content long, children long, n long")
    counted = nodes.groupBy("host", "path", "content", "children").agg(F.sum("n").alias("n"))

    def entropy(value: str) -> DataFrame:
        per_value = counted.groupBy("host", "path", value).agg(F.sum("n").alias("n"))
        total = F.sum("n")
        bits = F.log2(total) - F.sum(F.col("n") * F.log2("n")) / total
        return per_value.groupBy("host", "path").agg(total.alias("pages"), bits.alias(value))

    counted = materialize(counted, "style-nodes")
    tree = entropy("content").join(entropy("children").drop("pages"), ["host", "path"])
    whole = tree.filter("path = 0").select("host", F.col("content").alias("most"), F.col("pages").alias("host_pages"))
    value = F.greatest("content", "children") / F.greatest("most", F.lit(1e-9))
    # Where all pages of a host are alike, nothing tells its branches apart.
    value = F.when(F.col("most") < 1e-6, 1.0).otherwise(F.least(value, F.lit(1.0)))
    return tree.join(whole, "host").select("host", "path", "pages", "host_pages", value.alias("importance"))


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html).

    Returns page_id, url and text: character references decoded, white space in
    a block turned into one space, blocks joined by a line feed in page order.
    A null or empty page has the text ''; repeated rows stay; pages without a
    host share one tree.
    """
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    common = (F.col("pages") >= FEWEST_PAGES) & (F.col("pages") >= LEAST_SHARE * F.col("host_pages"))
    # At most 1 / LEAST_SHARE branches per element of a page can be that common, so the lists are short.
    removed = importance(hosted).filter(common & (F.col("importance") < LOW) & (F.col("path") != 0))
    removed = materialize(removed.groupBy("host").agg(F.collect_set("path").alias("removed")), "removed-branches")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            branches = [frozenset(() if paths is None else paths.tolist()) for paths in batch["removed"]]
            text = [PageReader(gone).read(html).main_text() for html, gone in zip(batch["html"], branches)]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": text})

    joined = hosted.join(removed, "host", "left").select(F.col("page_id").cast("long"), "url", "html", "removed")
    return joined.mapInPandas(run, "page_id long, url string, text string")
