"""Main text of web pages: page structure first, then what a site repeats from page to page."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.texts import per_text
from portolan.session import materialize

MAIN = {"article", "main"}
SIDE_TAGS = set(
    "nav header footer aside script style template noscript iframe svg button select textarea dialog menu title".split()
)
SIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header menu modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsored".split()
)
"""Words in a class, id or role that mark a branch as no part of the article, unless it encloses the article."""
REPLIES = {"comment", "comments"}
BLOCKS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
TEXT_BLOCKS = set("blockquote dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split())
"""Blocks that are part of the text around them, such as a heading, and no branch of their own."""
VOID = set("area base br col embed hr img input link meta source track wbr".split())
SPACED = {"br", "td", "th"}

MIN_PAGES = 5
LEAST_IMPORTANCE = 0.3
DAMPING = 0.9
"""How fast the weight of a branch's content gives way to that of its presentation with each further presentation."""


class _Branch:
    """An open element."""

    def __init__(self, tag: str, label: str, side: bool, replies: bool) -> None:
        self.tag, self.label, self.side, self.replies = tag, label, side, replies
        self.words = 0
        self.headed = False

    def aside(self, words: int) -> bool:
        """Whether this is a side branch of a page with so many words.

        A branch with over half of the words encloses the article, whatever its name.
        Replies can outgrow the article, so they must also hold the heading or main part.
        """
        return self.side and not (2 * self.words > words and (self.headed or not self.replies))


class _Blocks(HTMLParser):
    """Collects for each block: whether it is in the main part, its branch, the section around it, its inline tags,
    and its pieces of text with the named branches around them."""

    def __init__(self) -> None:
        super().__init__()
        self.open: list[_Branch] = []
        self.text: list[tuple[str, list[_Branch]]] = []
        self.inline: list[str] = []
        self.found: list[tuple[bool, str, str, str, list[tuple[str, list[_Branch]]]]] = []
        self.words = 0

    def end_block(self) -> None:
        if self.text:
            main = any(branch.tag in MAIN for branch in self.open)
            named = [branch for branch in self.open if branch.label]
            path = "/".join(branch.label for branch in named)
            while named and named[-1].tag in TEXT_BLOCKS:
                named.pop()
            self.found.append((main, path, "/".join(branch.label for branch in named), " ".join(self.inline), self.text))
        self.text, self.inline = [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SPACED:
            self.text.append((" ", []))
        if tag in BLOCKS:
            self.end_block()
            if any(branch.tag == "p" for branch in self.open):
                self.close_tag("p")
        else:
            self.inline.append(tag)
        if tag in VOID:
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        words = set(re.split(r"[^a-z]+", names))
        in_main = any(branch.tag in MAIN for branch in self.open)
        if tag == "h1" or tag == "main" or tag == "article" and not in_main:
            for branch in self.open:
                branch.headed = True
        side = tag == "form" or not SIDE_NAMES.isdisjoint(words - {"header"} if in_main else words)
        label = f"{tag}.{names}" if tag in BLOCKS else ""
        self.open.append(_Branch(tag, label, side and tag not in MAIN | {"html", "body"}, not REPLIES.isdisjoint(words)))

    def close_tag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.close_tag(tag)

    def handle_data(self, data: str) -> None:
        in_main = False
        for branch in self.open:
            if branch.tag in SIDE_TAGS and not (branch.tag == "header" and in_main):
                return
            in_main = in_main or branch.tag in MAIN
        named = [branch for branch in self.open if branch.side]
        words = len(data.split())
        self.words += words
        for branch in named:
            branch.words += words
        self.text.append((data, named))


def page_blocks(html: str) -> list[tuple[bool, str, str, str, str]]:
    """The blocks of a page outside of menus, adverts and the like, in page order.

    Each has whether it lies in an ``article`` or ``main``, its branch, the section around
    it, its inline tags and its text.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    found = []
    for main, branch, section, inline, pieces in parser.found:
        kept = (data for data, named in pieces if not any(b.aside(parser.words) for b in named))
        if text := " ".join("".join(kept).split()):
            found.append((main, branch, section, inline, text))
    return found


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _styles(html: str) -> tuple:
    """A hash of the page, and for each branch its presentation (the inline tags of its blocks) and contents."""
    looks: dict[str, list[str]] = {}
    contents = {}
    for _, branch, _, inline, text in page_blocks(html):
        looks.setdefault(branch, []).append(inline)
        contents[branch, _hash(f"{branch}\n{text}")] = None
    rows = [{"branch": _hash(branch), "look": True, "value": _hash("\n".join(tags))} for branch, tags in looks.items()]
    rows += [{"branch": _hash(branch), "look": False, "value": content} for branch, content in contents]
    return _hash(repr(rows)), rows


def site_habits(pages: DataFrame) -> DataFrame:
    """What the pages of a ``host`` repeat: ``low`` branches and ``common`` contents, as hashes.

    The pages of a host are merged into one tree of styles; copies of a page count once.
    Importance is an entropy over the pages that have the branch, from 0 (always the
    same) to 1 (never).  A branch's importance joins that of its presentation with that
    of its content.  A single content is common if it is on so many of the pages that it
    says as little.  Branches on fewer than ``MIN_PAGES`` pages count as important.
    """
    styles = per_text(_styles, "page long, rows array<struct<branch:long,look:boolean,value:long>>")("html")
    distinct = pages.select("host", styles.alias("s")).select("host", "s.*").dropDuplicates(["host", "page"])
    counts = materialize(distinct.select("host", F.inline("rows")).groupBy("host", "branch", "look", "value").count())
    repeats, look = F.col("count") * F.log2("count"), F.col("look")
    branches = counts.groupBy("host", "branch").agg(
        F.sum(F.when(look, F.col("count"))).alias("pages"),
        F.count(F.when(look, 1)).alias("looks"),
        F.sum(F.when(look, repeats)).alias("same_look"),
        F.sum(F.when(~look, F.col("count"))).alias("contents"),
        F.sum(F.when(~look, repeats)).alias("same_content"),
    ).filter(F.col("pages") >= MIN_PAGES)
    most = F.log2("pages")
    presentation = 1 - F.col("same_look") / (F.col("pages") * most)
    content = 1 - F.col("same_content") / (F.col("contents") * most)
    weight = F.pow(F.lit(DAMPING), "looks")
    low = branches.filter((1 - weight) * presentation + weight * content < LEAST_IMPORTANCE)
    common = (
        counts.filter(~look & (F.col("count") > MIN_PAGES ** (1 - LEAST_IMPORTANCE)))
        .join(branches.select("host", "branch", "pages"), ["host", "branch"])
        .filter(1 - F.log2("count") / most < LEAST_IMPORTANCE)
    )
    none = F.lit(None).cast("long")
    both = low.select("host", "branch", none.alias("value")).union(common.select("host", none, "value"))
    return both.groupBy("host").agg(F.collect_set("branch").alias("low"), F.collect_set("value").alias("common"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``main_text``: the blocks of the article, joined by blank lines; empty if there are none.

    ``pages`` has ``url`` and ``html``; null html is empty, and pages without a host are
    one site.  A section in which a page has nothing but what its site repeats is left
    out; a heading or line that many articles share stays with the text around it.  Of the
    rest, blocks in an ``article`` or
    ``main`` are the text if they hold at least half of it; otherwise those tags mark
    something else, such as teasers, and all blocks stay.
    """
    host = F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1), F.lit(""))
    hosted = pages.withColumn("page_host", host)
    habits = materialize(site_habits(hosted.select(F.col("page_host").alias("host"), "html")))

    def blocks(html: str) -> tuple:
        names = ("main", "branch", "section", "content", "text")
        return ([
            dict(zip(names, (main, _hash(branch), _hash(section), _hash(f"{branch}\n{text}"), text)))
            for main, branch, section, _, text in page_blocks(html)
        ],)

    schema = "blocks array<struct<main:boolean,branch:long,section:long,content:long,text:string>>"
    found = per_text(blocks, schema)("html").alias("found")
    joined = hosted.select("*", found).join(habits.withColumnRenamed("host", "page_host"), "page_host", "left")
    low, common = (F.coalesce(name, F.array().cast("array<long>")) for name in ("low", "common"))

    new = F.filter("found.blocks", lambda b: ~F.array_contains(common, b["content"]))
    sections = F.array_distinct(F.transform(new, lambda b: b["section"]))

    def own(b):
        return F.array_contains("sections", b["section"]) & (b["main"] | ~F.array_contains(low, b["branch"]))

    def text(kept):
        return F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n")

    texts = joined.withColumn("sections", sections).withColumn("kept", F.filter("found.blocks", own)).withColumn("main_text", text(F.col("kept")))
    marked = text(F.filter("kept", lambda b: b["main"]))
    best = F.when(2 * F.length(marked) >= F.length("main_text"), marked).otherwise(F.col("main_text"))
    return texts.withColumn("main_text", best).drop("page_host", "found", "low", "common", "sections", "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )
