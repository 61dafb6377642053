"""Main text of web pages, with the help of a style tree for each site.

Pages of one host come from the same templates. Their DOMs are merged into one tree, in which a
node stands for an element's path of tags, classes and ids. A node is important when what it
contains, or how its children are laid out, differs from page to page: the entropy of either, over
the entropy it would have if every page were different, is near one for articles and near zero for
notices and slogans. The text directly in an element is a leaf of its own, so a constant line
beside an article does not touch the article. What nodes of low importance show on several pages is
removed, along with elements that by their tag or name are never part of an article. Inside a page's
article or main element only the latter go, so common headings stay.

Each page is parsed once. Its blocks are kept in a table, and the merged trees are joined to them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import landed, saved, sized
from tidepool.llm.url_filter import host_and_path

#: Elements whose text is never part of an article.
SKIPPED_TAGS = frozenset(
    "aside button canvas datalist dialog footer form head iframe input menu nav noscript object option script "
    "select style svg template textarea title".split()
)
#: Boxes by the last word of a class, id or role, such as ``left-sidebar``.
BOXES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer "
    "menu modal nav navbar navigation newsletter notice popup promo promoted related replies reply respond share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Boxes by the first word, such as ``cookie-bar``.
BOX_PARTS = frozenset("ad ads advert breadcrumb comment comments cookie cookies newsletter related share social widget".split())
#: Names that begin so are layouts around an article.
LAYOUTS = frozenset("has is no with without".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math q s samp small span strike "
    "strong sub sup time tt u var wbr mi mn mo mrow ms msup msub mfrac mtext".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are no box whatever their name.
NEVER_BOXES = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
#: Elements that a new one of the same kind closes, and the elements that keep them apart.
CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
ENCLOSING = frozenset("article aside blockquote body div footer form header main nav ol section table ul dl".split())
#: A node is part of the template below this importance.
MIN_IMPORTANCE = 0.2
#: Pages that all differ, which each node is taken to have been seen on besides the real ones: few equal pages prove little.
ASSUMED_PAGES = 1.0

MODULUS, RADIX = (1 << 61) - 1, 1_000_003


def digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=7).digest())


class Node(NamedTuple):
    """A block-level element: its parent's number, its path as a hash, and how it may be skipped."""

    parent: int
    path: int
    box: bool
    article: bool  # in the page's article or main element


class Open(NamedTuple):
    tag: str
    node: int
    skipped: bool


class Page(HTMLParser):
    """Nodes and blocks of a page. Elements skipped by tag leave nothing; boxes are nodes like others.

    Every tag is handled in constant time, apart from the elements that it closes.
    """

    def __init__(self, paths: dict[tuple[int, str], int]) -> None:
        super().__init__(convert_charrefs=True)
        self.paths = paths  # hashes of paths by the parent's hash and the element; pages share them
        self.nodes = [Node(-1, 0, False, False)]
        self.open = [Open("", 0, False)]
        self.places: dict[str, list[int]] = {}  # of open elements by tag, and of enclosing ones by ""
        self.blocks: list[tuple[int, str]] = []
        self.main: list[int] = []
        self.articles: list[int] = []
        self.text: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1].node, text))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inline = tag in INLINE_TAGS
        if not inline:
            self.end_block()
        if tag in VOID_TAGS:
            return
        if tag in CLOSED_BY_NEXT:
            self.close_element(CLOSED_BY_NEXT[tag].split(), True)
        elif tag in ENCLOSING:
            self.close_element(["p"], True)
        above = self.open[-1]
        around = self.nodes[above.node]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        box = bool(names) and tag not in NEVER_BOXES and is_box(names, around.article)
        skipped = above.skipped or tag in SKIPPED_TAGS or (tag == "header" and not around.article) or (inline and box)
        node = above.node
        if not inline and not skipped:
            style = " ".join([tag, *re.sub(r"\d+", "0", names.lower()).split()])
            path = self.paths.get((around.path, style))
            if path is None:
                path = self.paths[around.path, style] = digest(f"{around.path} {style}")
            node = len(self.nodes)
            self.nodes.append(Node(above.node, path, box, around.article or tag in ("article", "main")))
            if tag == "main":
                self.main.append(node)
            elif tag == "article":
                self.articles.append(node)
        for key in (tag, "") if tag in ENCLOSING else (tag,):
            self.places.setdefault(key, []).append(len(self.open))
        self.open.append(Open(tag, node, skipped))

    def close_element(self, tags: list[str], within: bool) -> None:
        """Close the innermost open element among ``tags``; ``within``: unless an enclosing one lies between."""
        place = max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)
        if not place or (within and self.places.get("") and self.places[""][-1] > place):
            return
        closed = self.open[place:]
        if any(tag not in INLINE_TAGS for tag, *_ in closed):
            self.end_block()
        for tag, *_ in closed:
            self.places[tag].pop()
            if tag in ENCLOSING:
                self.places[""].pop()
        del self.open[place:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        self.close_element([tag], tag in INLINE_TAGS)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.text.append(data)

    def without_boxes(self) -> list[tuple[int, str]]:
        """The blocks that stand in no box.

        Elements around the page's main element are no boxes, nor are those around its first article when every
        article stands in one.
        """
        boxed = [False] * len(self.nodes)

        def mark() -> None:
            for i, node in enumerate(self.nodes):
                boxed[i] = i not in holders and (node.box or (node.parent >= 0 and boxed[node.parent]))

        holders: set[int] = set()
        mark()
        chosen = self.main + (self.articles[:1] if self.articles and all(boxed[i] for i in self.articles) else [])
        for node in chosen:
            while node >= 0 and node not in holders:
                holders.add(node)
                node = self.nodes[node].parent
        if holders:
            mark()
        return [(node, text) for node, text in self.blocks if not boxed[node]]


def is_box(names: str, in_article: bool) -> bool:
    """Whether one of an element's names says that it is no part of an article."""
    for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().split():
        words = [w for w in re.split(r"[-_]+", name.rstrip("-_0123456789")) if w]
        if not words or words[0] in LAYOUTS or "with" in words:
            continue
        if words[-1] in BOXES or (len(words) > 1 and words[0] in BOX_PARTS) or (words[-1] == "header" and not in_article):
            return True
    return False


def read_page(html: str | None, paths: dict[tuple[int, str], int]) -> tuple[Page, list[tuple[int, str]]]:
    page = Page(paths)
    page.feed(html or "")
    page.close()
    page.end_block()
    return page, page.without_boxes()


def page_text(html: str | None) -> str:
    """The text of a page without elements skipped by tag or name."""
    return " ".join(text for _, text in read_page(html, {})[1])


class Shown(NamedTuple):
    """What a node of a page shows: hashes of its path, its texts and its layout, and a stretch of the page's blocks."""

    node: int
    content: int
    layout: int
    first: int
    end: int


def shown_by_nodes(page: Page, blocks: list[tuple[int, str]]) -> tuple[int, list[Shown]]:
    """The hash of all blocks, and what every node shows that neither stands in the article nor holds it.

    A node's blocks stand next to each other, so their hash follows from that of the blocks so far. The text directly in
    an element is a leaf. Nodes with the same path show the same thing: all that they contain together.
    """
    prefix, children = [0], [0] * len(page.nodes)
    first, end, leaves = {}, {}, []
    for i, (node, text) in enumerate(blocks):
        prefix.append((prefix[-1] * RADIX + digest(text)) % MODULUS)
        first.setdefault(node, i)
        end[node] = i + 1
        leaves.append((node, i))
    near_article = [node.article for node in page.nodes]
    for n in range(len(page.nodes) - 1, 0, -1):  # children come after their parent
        parent = page.nodes[n].parent
        near_article[parent] |= near_article[n]
        if n in first:
            first[parent] = min(first[n], first.get(parent, first[n]))
            end[parent] = max(end[n], end.get(parent, 0))
            children[parent] = (children[parent] * RADIX + page.nodes[n].path) % MODULUS
    hashed = lambda a, b: (prefix[b] - prefix[a] * pow(RADIX, b - a, MODULUS)) % MODULUS
    found = [(page.nodes[n].path, children[n], a, end[n]) for n, a in sorted(first.items()) if n and not near_article[n]]
    found += [(page.nodes[n].path ^ 1, 0, i, i + 1) for n, i in leaves if not page.nodes[n].article]
    contents: dict[int, int] = {}
    layouts: dict[int, int] = {}
    for path, layout, a, b in found:
        contents[path] = (contents.get(path, 0) * RADIX + hashed(a, b)) % MODULUS
        layouts[path] = (layouts.get(path, 0) * RADIX + layout) % MODULUS
    return prefix[-1], [Shown(path, contents[path], layouts[path], a, b) for path, _, a, b in found]


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with their ``blocks`` and ``nodes`` in place of the html; ``page`` is the hash of all that a page shows."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths: dict[tuple[int, str], int] = {}
        shown = pa.struct([(name, pa.int64()) for name in Shown._fields])
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                texts, nodes, whole = [], [], []
                for html in part["html"]:
                    page, blocks = read_page(html.as_py(), paths)
                    texts.append([text for _, text in blocks])
                    content, by_node = shown_by_nodes(page, blocks)
                    whole.append(content)
                    nodes.append([node._asdict() for node in by_node])
                if len(paths) > 1_000_000:
                    paths.clear()
                columns = [pa.array(texts, pa.list_(pa.string())), pa.array(whole, pa.int64()), pa.array(nodes, pa.list_(shown))]
                yield pa.record_batch([part["page_id"], part["url"], part["host"], *columns], ["page_id", "url", "host", "blocks", "page", "nodes"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(
        parse, f"page_id {id_type}, url string, host string, blocks array<string>, page long, "
        "nodes array<struct<node:long,content:long,layout:long,first:long,end:long>>"
    )


def importance(shown: DataFrame, by: str) -> DataFrame:
    """(host, node, ``by_<by>``): the entropy of a column over the pages of a node, as a share of the greatest possible one.

    ``ASSUMED_PAGES`` more pages, all different, are added to the real ones.
    """
    counted = shown.groupBy("host", "node", by).agg(F.count("*").alias("n"))
    sums = counted.groupBy("host", "node").agg(F.sum("n").alias("n_pages"), F.sum(F.col("n") * F.log("n")).alias("n_log_n"))
    most = F.log(F.col("n_pages") + ASSUMED_PAGES)
    return sums.select("host", "node", ((most - F.col("n_log_n") / (F.col("n_pages") + ASSUMED_PAGES)) / most).alias(f"by_{by}"))


def template_contents(parsed: DataFrame, min_importance: float) -> DataFrame:
    """(host, node, content): what several pages show in a node of low importance.

    Pages of a host that show the same count as one, so copies of an article make no template.
    """
    shown = parsed.select("host", "page", F.inline("nodes")).groupBy("host", "page", "node").agg(
        F.min("content").alias("content"), F.min("layout").alias("layout")
    )
    low = importance(shown, "content").where(F.col("by_content") < min_importance)
    low = low.join(importance(shown, "layout").where(F.col("by_layout") < min_importance), ["host", "node"])
    repeated = shown.groupBy("host", "node", "content").agg(F.count("*").alias("n")).where("n > 1")
    return repeated.join(low, ["host", "node"]).select("host", "node", "content")


def extract_articles(pages: DataFrame, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for every row of ``pages``.

    Blocks keep their order and are joined by one space; white space inside a block becomes one
    space. Null and empty pages have an empty text. Pages without a host share one tree. Repeated
    rows are extracted alike; other columns are not read.
    """
    known = pages.select("page_id", "url", F.coalesce(host_and_path(F.col("url"))[0], F.lit("")).alias("host"), "html")
    # The row numbers are fixed by writing them.
    parsed = saved(parsed_pages(known).withColumn("row", F.monotonically_increasing_id()), "parsed-pages")
    templates = saved(template_contents(parsed, min_importance), "template-contents")
    gone = (
        parsed.select("row", "host", F.inline("nodes")).join(sized(templates, 500_000), ["host", "node", "content"])
        .groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("gone"))
    )
    taken = F.flatten(F.transform("gone", lambda g: F.sequence(g["first"], g["end"] - 1)))
    left = F.array_except(F.sequence(F.lit(0).cast("long"), F.size("blocks") - F.lit(1).cast("long")), taken)
    kept = F.when(F.col("gone").isNull(), F.col("blocks")).otherwise(F.transform(left, lambda i: F.get("blocks", i.cast("int"))))
    text = F.array_join(kept, " ")
    # Texts are shuffled only when more pages than can be broadcast have something to remove.
    gone = sized(saved(gone, "template-blocks"), 500_000)
    found = parsed.select("row", "page_id", "url", "blocks").join(gone, "row", "left").select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every landed page."""
    return extract_articles(landed(spark, data_dir, "pages"))
