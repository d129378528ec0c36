"""Main text of web pages, without the site's template.

A site repeats its template on page after page.  Every container element of a
page is hashed with all that it holds, the hashes are counted per host and per
section of it (the first folder of the path), and containers that recur on many
pages of either are cut out.  Headings and paragraphs are no containers: a
sentence may well be quoted on many pages.

An article published under many addresses recurs as well, but is no template.
So pages with the same main part (the longest article, else the main element,
else all text) count as one, and what holds a page's main part is never cut.

Navigation, adverts, forms, notices and comments differ from page to page, so
recurrence alone does not find them.  Their tags, roles and class names do.
What is left of the article (or of the main element, or of the whole body) is
the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.store import stored
from panelspark.session import ship_package
from panelspark.sources.panel import read_table

# A container is part of the template when it is on so many pages of its host or section, and on this share of them.
MIN_PAGES = 5
MIN_SHARE = 0.2

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 pre li dt dd td th caption figcaption summary".split())
CONTAINERS = set(
    "address article aside blockquote body details dialog div dl fieldset figure footer form header html main menu nav ol section table tbody tfoot thead tr ul".split()
)
BLOCKS = PARAGRAPHS | CONTAINERS | {"hr"}
LEVELS = {"main": 1, "article": 2}
# Starting one of these ends an open element of the same group, up to the next container of another kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}

NOT_TEXT = set("head script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split())
ROLES = set("navigation banner contentinfo complementary search form dialog alertdialog menu menubar toolbar".split())
NAMES = set(
    """ad ads adslot advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice pagination popup promo promoted related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
WORD = re.compile(r"[a-z]+")


class PageText(HTMLParser):
    """Collects the text blocks of one page and the hashes of its containers."""

    def __init__(self, template: frozenset[str] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.template = template
        self.open: list[list] = []  # tag, hash of the content, number of blocks before it, why it is left out
        self.tags: Counter[str] = Counter()
        self.left_out = 0
        self.line: list[str] = []
        self.blocks: list[tuple[int, str]] = []
        self.containers: list[tuple[str, int, int]] = []  # hash, first block, end
        self.parts: list[tuple[int, int, int]] = []  # level, first block, end

    def end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text:
            self.blocks.append((2 if self.tags["article"] else 1 if self.tags["main"] else 0, text))

    def is_boilerplate(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """0 for text, 1 if only a name or a form speaks against the element, 2 if its kind does."""
        given = {k: (v or "").lower() for k, v in attrs}
        names = set(WORD.findall(f"{given.get('class', '')} {given.get('id', '')}"))
        page_header = (tag == "header" or "header" in names) and not self.tags["article"] and not self.tags["main"]
        if (tag in NOT_TEXT and tag != "form") or "hidden" in given or given.get("role") in ROLES or (tag == "article" and "comment" in names):
            return 2
        named = not NAMES.isdisjoint(names) and tag not in ("html", "body", "article", "main")
        return int(tag == "form" or named or (page_header and tag not in ("html", "body")))

    def keep_around_article(self) -> None:
        """The first article or main element is text whatever the elements around it are called, unless one is left out for its kind.

        Later ones may be teasers and comments, which keep to these names.
        """
        if not self.tags["article"] and all(element[3] < 2 for element in self.open) and not any(level for level, _ in self.blocks):
            for element in self.open:
                element[3] = 0
            self.left_out = 0

    def close_top(self) -> None:
        tag, content, before, left_out = self.open[-1]
        if tag in BLOCKS:
            self.end_block()
        self.open.pop()
        self.tags[tag] -= 1
        self.left_out -= left_out > 0
        digest = content.hexdigest()
        if self.open:
            self.open[-1][1].update(f"<{tag} {digest}>".encode())
        if tag in CONTAINERS and tag not in ("html", "body"):
            self.containers.append((digest, before, len(self.blocks)))
        if tag in LEVELS:
            self.parts.append((LEVELS[tag], before, len(self.blocks)))

    def close_until(self, tags: set[str], stops: set[str]) -> None:
        """Closes the innermost open element of `tags`, if none of `stops` is in between."""
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in tags:
                while len(self.open) > depth:
                    self.close_top()
                return
            if self.open[depth][0] in stops:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and self.tags["p"]:
            self.close_until({"p"}, CONTAINERS)
        if tag in SIBLINGS:
            self.close_until(SIBLINGS[tag], CONTAINERS - SIBLINGS[tag])
        if tag == "body" and self.tags["head"]:
            self.close_until({"head"}, set())
        if tag in BLOCKS:
            self.end_block()
        if tag == "br":
            self.line.append(" ")
        if tag in VOID:
            return
        left_out = self.is_boilerplate(tag, attrs)
        if tag in LEVELS and not left_out:
            self.keep_around_article()
        self.open.append([tag, blake2b(tag.encode(), digest_size=12), len(self.blocks), left_out])
        self.tags[tag] += 1
        self.left_out += left_out > 0

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag]:
            self.close_until({tag}, set())

    def handle_data(self, data: str) -> None:
        if self.open:
            self.open[-1][1].update(" ".join(data.split()).encode("utf-8", "replace"))
        if not self.left_out:
            self.line.append(data)

    def finish(self, html: str | None) -> PageText:
        self.feed(html or "")
        self.close()
        while self.open:
            self.close_top()
        self.end_block()
        return self

    def main_part(self) -> tuple[int, int, int]:
        """Level, first block and end of the longest article, else main element, else of all text."""
        best = max((level for level, _ in self.blocks), default=0)
        size = [0, *accumulate(len(text) for _, text in self.blocks)]
        return max((p for p in self.parts if p[0] == best), key=lambda p: size[p[2]] - size[p[1]], default=(best, 0, len(self.blocks)))

    def content(self) -> int:
        """Hash of the main part's text."""
        _, first, end = self.main_part()
        text = "\n".join(text for _, text in self.blocks[first:end])
        return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), signed=True)

    def text(self) -> str:
        best, first, end = self.main_part()
        cut = bytearray(len(self.blocks))
        for digest, start, stop in self.containers:
            if digest in self.template and not start <= first <= end <= stop:
                cut[start:stop] = b"\1" * (stop - start)
        if all(cut[first:end]):
            cut[first:end] = bytes(end - first)
        return "\n\n".join(text for (level, text), out in zip(self.blocks[first:end], cut[first:end], strict=True) if level == best and not out)


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def section_of(url: Column) -> Column:
    """Host and first folder of the path; NULL for pages outside of folders."""
    folder = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/+([^/?#]+)/", 1)
    return F.when(folder != "", F.concat_ws("/", host_of(url), folder))


def site_templates(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """(site, template): hashes of the containers that recur on many pages of a host or section.

    Pages with the same main part count a container once.  A site's list is
    bounded by the containers that go with an average main part, divided by
    `min_share`.
    """

    def containers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for host, section, html in zip(batch["host"], batch["section"], batch["html"], strict=True):
                page = PageText().finish(html)
                content = page.content()
                sites = [host] if section is None else [host, section]
                found.update((site, container, content) for site in sites for container in ["", *(c for c, _, _ in page.containers)])
            yield pd.DataFrame(list(found), columns=["site", "container", "content"])

    counts = stored(
        pages.mapInPandas(containers, "site string, container string, content long")
        .distinct()
        .groupBy("site", "container")
        .agg(F.count("*").alias("pages"))
        .where((F.col("pages") >= min_pages) | (F.col("container") == "")),
        "containers",
    )
    sites = counts.where("container = ''").select("site", F.col("pages").alias("all"))
    recurring = counts.where("container <> ''").join(sites, "site").where(F.col("pages") >= F.col("all") * min_share)
    return recurring.where(F.col("pages") >= min_pages).groupBy("site").agg(F.collect_list("container").alias("template"))


def main_text(
    pages: DataFrame, url: str = "url", html: str = "html", min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """`pages` with its html column replaced by `text`, the main text of each page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line.  A NULL or empty page gives
    an empty text; pages without a host share one template.  Other columns stay
    as they are, but one called `text` is replaced.
    """
    ship_package(pages.sparkSession)
    sites = {"host": host_of(F.col(url)), "section": section_of(F.col(url))}
    templates = stored(site_templates(pages.select(*(c.alias(n) for n, c in sites.items()), F.col(html).alias("html")), min_pages, min_share), "templates")

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for columns in batches:
            known = lambda lists: frozenset(c for t in lists if t is not None for c in t)
            yield pd.Series([PageText(known(lists)).finish(h).text() for h, *lists in zip(*columns, strict=True)], dtype=object)

    kept = [c for c in pages.columns if c not in (html, "text")]
    joined = pages
    for name, site in sites.items():
        known = templates.withColumnsRenamed({"site": f"_{name}", "template": f"_{name}_template"})
        joined = joined.withColumn(f"_{name}", site).join(known, f"_{name}", "left")
    return joined.select(*kept, extract(F.col(html), F.col("_host_template"), F.col("_section_template")).alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page: page_id, url, text, n_chars."""
    texts = main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
