"""Main text of web pages by wrapper induction: pages of one host share a template."""

from __future__ import annotations

import bisect
import functools
import html as entities
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialkit.session import ensure_checkpoint_dir

#: Sample pages are sent to all tasks up to this size, else joined.
BROADCAST_BYTES = 32 << 20
#: Sample pages of each host.
SAMPLES = 6
#: Opening tags, with the class, of the elements that make up a page's layout.
_LAYOUT = r"""(?i)<((?:article|center|div|dl|form|header|main|ol|section|table|ul)\b(?:\s+class\s*=\s*["'][^"']*)?)"""
#: Stands for a block in counts of all pages with another article than the sample.
VOTERS = -1

#: Elements that never hold main text.
BOILERPLATE_TAGS = frozenset("head title script style noscript template nav footer aside button select textarea iframe object svg dialog menu".split())
#: Whole class names, ids and roles that mark boilerplate.  Names that articles use too, such as
#: header, notice or comment, are not among them: what is constant on a host shows without them.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs contentinfo footer menu menubar nav navbar navigation "
    "newsletter popup sidebar sponsored toolbar".split()
)
#: Whole class names and ids of containers that hold readers' comments.
COMMENT_NAMES = frozenset("comments comments-area comment-list commentlist disqus_thread".split())
#: Elements that don't part the text around them into blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset(("script", "style", "textarea", "title"))
#: Open elements that a new one of the same set ends.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: The value of an attribute, and an attribute.  Quotes only count where a value begins.
_VALUE = r"""(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s"'>][^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>=]++(?:\s*+=\s*+{_VALUE}?+)?+"
#: Comments, declarations and tags.  One that is never closed runs up to the page's end.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[\s/=]++|{_ATTRIBUTE})*+)(?:>|\Z)", re.DOTALL
)
_NAMED_VALUE = re.compile(rf"([^\s/>=]++)\s*+=\s*+({_VALUE})")


def _names(attributes: str) -> set[str]:
    """Class names, ids and roles of a tag, in lower case."""
    values = [value.strip("\"'") for name, value in _NAMED_VALUE.findall(attributes) if name.lower() in ("class", "id", "role")]
    return set(" ".join(values).lower().split())


class Node:
    """A block element, or a block of text when `text` is set.

    `skip` marks boilerplate, `doubtful` what only looks like it by its name, and `comments` what
    holds readers' comments by its name.
    """

    __slots__ = ("label", "tag", "children", "text", "skip", "doubtful", "comments")

    def __init__(self, label: str, text: str | None = None, skip: bool = False, doubtful: bool = False, comments: bool = False):
        self.label, self.tag, self.children, self.text = label, label.split(".", 1)[0], [], text
        self.skip, self.doubtful, self.comments = skip, doubtful, comments


def in_order(root: Node, into=lambda node: True) -> list[Node]:
    """`root` and all below it in page order, without what is below nodes that `into` refuses."""
    found, todo = [], [root]
    while todo:
        found.append(node := todo.pop())
        if into(node):
            todo.extend(reversed(node.children))
    return found


def parse(html: str) -> Node:
    """The tree of a page's blocks.  Inline markup vanishes, and unclosed elements end with their parent."""
    root = Node("")
    stack = [root]
    opened: Counter[str] = Counter()
    text: list[str] = []
    # Inline elements that are nodes: their depth, their tag and how many of that tag are open inside.
    inline: list[list] = []

    def flush() -> None:
        if text:
            block = " ".join(entities.unescape("".join(text)).split())
            text.clear()
            if block:
                stack[-1].children.append(Node("#text", block))

    def close(depth: int) -> None:
        """Ends the element at that depth of the stack and all inside it."""
        opened.subtract(n.tag for n in stack[depth:])
        del stack[depth:]

    at = 0
    while True:
        m = _MARKUP.search(html, at)
        if not m:
            text.append(html[at:])
            break
        text.append(html[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in _RAW and not m[1]:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        names = _names(m[3]) if m[3] and not m[1] else set()
        while inline and inline[-1][0] >= len(stack):
            inline.pop()
        if tag in INLINE and (m[1] or tag in _VOID or not names & BOILERPLATE_NAMES):
            if tag == "br":
                text.append(" ")
            elif inline and inline[-1][1] == tag:
                inline[-1][2] += -1 if m[1] else 1
                if inline[-1][2] < 0:
                    flush()
                    close(inline.pop()[0])
            continue
        flush()
        if m[1]:
            if opened[tag] > 0:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag == tag))
            continue
        if (tag in _ENDS_P and stack[-1].tag == "p") or stack[-1].tag in _ENDED_BY.get(tag, ()):
            close(len(stack) - 1)
        doubtful = tag == "form" or (tag == "header" and not (opened["article"] or opened["main"]))
        doubtful = doubtful or (tag not in ("html", "body") and bool(names & BOILERPLATE_NAMES))
        comments = tag not in ("html", "body") and bool(names & COMMENT_NAMES)
        node = Node(".".join([tag, *sorted(names)]), None, tag in BOILERPLATE_TAGS, doubtful or comments, comments)
        stack[-1].children.append(node)
        if tag not in _VOID:
            if tag in INLINE:
                inline.append([len(stack), tag, 0])
            stack.append(node)
            opened[tag] += 1
    flush()
    return root


class Common:
    """A page's tree cut down to the blocks whose texts another page has too.

    Equal trees have equal numbers, given by `numbers` for both pages.
    """

    __slots__ = ("node", "number", "label", "children", "size")

    def __init__(self, node: Node, children: list[Common], numbers: dict[tuple, int]):
        self.node, self.label, self.children = node, node.label, children
        key = (node.text,) if node.text is not None else (node.label, *[c.number for c in children])
        self.number = numbers.setdefault(key, len(numbers))
        self.size = 1 + sum(c.size for c in children)

    def blocks(self) -> list[Node]:
        return [c.node for c in in_order(self) if c.node.text is not None]


def _common(root: Node, texts: set[str], numbers: dict[tuple, int]) -> Common | None:
    kept: dict[int, Common] = {}
    for node in reversed(in_order(root)):
        children = [kept.pop(id(c)) for c in node.children if id(c) in kept]
        if children or (node.text is not None and node.text in texts):
            kept[id(node)] = Common(node, children, numbers)
    return kept.get(id(root))


def _steps(run):
    """Runs a generator that yields further ones for their results, however deep they nest."""
    calls, result = [run], None
    while calls:
        try:
            calls.append(calls[-1].send(result))
            result = None
        except StopIteration as end:
            calls.pop()
            result = end.value
    return result


def _anchors(x: list[Common], y: list[Common]) -> list[tuple[int, int]]:
    """The longest row of equal nodes, each the only one of its kind on either side, that both sides have in order."""
    seen = [Counter(c.number for c in side) for side in (x, y)]
    place = {c.number: j for j, c in enumerate(y) if seen[1][c.number] == 1}
    lows: list[int] = []
    ends: list[tuple] = []
    for i, c in enumerate(x):
        if seen[0][c.number] == 1 and (j := place.get(c.number)) is not None:
            at = bisect.bisect_left(lows, j)
            lows[at : at + 1], ends[at : at + 1] = [j], [(i, j, ends[at - 1] if at else None)]
    found, last = [], ends[-1] if ends else None
    while last:
        found.append(last[:2])
        last = last[2]
    return found[::-1]


def _best_rows(x: list[Common], y: list[Common], value: dict[tuple[int, int], int]) -> tuple[int, list[tuple[int, int]]]:
    """The pairs of nodes, in order on both sides, with the largest total value."""
    kinds = sorted({c.number for c in y})
    columns = np.searchsorted(kinds, [c.number for c in y])
    values = {c.number: np.array([value.get((c.number, k), 0) for k in kinds])[columns] for c in x}
    above, up, left = np.zeros(len(y) + 1, np.int64), [], []
    for c in x:
        row = np.maximum.accumulate(np.append(0, np.maximum(above[1:], above[:-1] + values[c.number])))
        up.append(np.packbits(row == above))
        left.append(np.packbits(np.append(False, row[1:] == row[:-1])))
        above = row
    pairs, i, j = [], len(x), len(y)
    while i and j:
        bit = 128 >> (j & 7)
        if up[i - 1][j >> 3] & bit:
            i -= 1
        elif left[i - 1][j >> 3] & bit:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return int(above[-1]), pairs[::-1]


def align(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Pairs of equal text blocks that simple tree matching aligns: the largest order-preserving mapping.

    Two elements match if their labels are equal and something equal is inside both; their children
    are then aligned by dynamic programming.  Only blocks that both pages have take part, and
    children that are equal and occur once are aligned first, so tables only cover the gaps.
    """
    shared = {n.text for n in in_order(a)} & {n.text for n in in_order(b)} - {None}
    numbers: dict[tuple, int] = {}
    x, y = _common(a, shared, numbers), _common(b, shared, numbers)
    if x is None or y is None:
        return []
    known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def match(x: Common, y: Common):
        """Size of the largest mapping; `known` keeps the children that it pairs."""
        if x.number == y.number:
            return x.size
        if x.label != y.label or x.node.text is not None:
            return 0
        if (x.number, y.number) not in known:
            total, pairs, i, j = 0, [], 0, 0
            for p, q in [*_anchors(x.children, y.children), (len(x.children), len(y.children))]:
                left, right = x.children[i:p], y.children[j:q]
                if left and right:
                    value = {}
                    for c in {c.number: c for c in left}.values():
                        for d in {d.number: d for d in right}.values():
                            if c.label == d.label and (size := (yield match(c, d))):
                                value[c.number, d.number] = size
                    if value:
                        size, found = _best_rows(left, right, value)
                        total += size
                        pairs += [(i + k, j + m) for k, m in found]
                if p < len(x.children):
                    total += x.children[p].size
                    pairs.append((p, q))
                i, j = p + 1, q + 1
            known[x.number, y.number] = (total + 1 if total else 0), pairs
        return known[x.number, y.number][0]

    aligned: list[tuple[Node, Node]] = []
    todo = [(x, y)] if _steps(match(x, y)) else []
    while todo:
        x, y = todo.pop()
        if x.number == y.number:
            aligned += zip(x.blocks(), y.blocks(), strict=True)
        else:
            todo += [(x.children[i], y.children[j]) for i, j in known[x.number, y.number][1]]
    return aligned


def _pruned(root: Node) -> Node:
    """The tree without what its markup already shows to be boilerplate.

    An element that only looks like boilerplate stays if it holds the page's main element, all its
    articles, or more than half the text of the article around it.  A page without articles is one.
    Readers' comments stay only if the page's articles, or all its text, are among them.
    """
    size: dict[int, int] = {}
    held: dict[int, frozenset[str]] = {}  # which of article and main a node holds or is
    surely: dict[int, frozenset[str]] = {}  # the same, outside doubtful elements
    nothing: frozenset[str] = frozenset()
    for node in reversed(in_order(root, lambda n: not n.skip)):
        own = frozenset((node.tag,)) if node.tag in ("article", "main") else nothing
        children = [] if node.skip else node.children
        size[id(node)] = 0 if node.skip else len(node.text or "") + sum(size[id(c)] for c in children)
        held[id(node)] = nothing if node.skip else own.union(*(held[id(c)] for c in children))
        surely[id(node)] = nothing if node.skip or node.doubtful else own.union(*(surely[id(c)] for c in children))
    kind = next((tag for tag in ("main", "article") if tag in held[id(root)]), None)

    def stays(node: Node, area: Node | None) -> bool:
        if area is None and kind:
            return kind not in surely[id(root)] and kind in held[id(node)]
        if node.comments:
            return area is None and size[id(node)] == size[id(root)]
        return 2 * size[id(node)] > size[id(area or root)]

    result = Node(root.label, root.text)
    todo: list[tuple[Node, Node, Node | None]] = [(root, result, None)]
    while todo:
        node, out, area = todo.pop()
        joins = False
        if area is None and node.tag in ("article", "main"):
            area = node
        for child in node.children:
            if child.skip or (child.doubtful and not stays(child, area)):
                joins = child.tag in INLINE and bool(out.children) and out.children[-1].text is not None
            elif joins and child.text is not None:
                out.children[-1].text += " " + child.text
            else:
                joins = False
                out.children.append(Node(child.label, child.text))
                todo.append((child, out.children[-1], area))
    return result


def _articles(tree: Node) -> list[Node]:
    outside = lambda node: node.tag not in ("article", "main")
    return [node for node in in_order(tree, outside) if not outside(node)]


def _blocks(tree: Node) -> list[Node]:
    return [node for node in in_order(tree) if node.text is not None]


class Page:
    """A page's tree without boilerplate, its text blocks, and the texts of all and of its article."""

    def __init__(self, html: str):
        self.tree = _pruned(parse(html))
        self.blocks = _blocks(self.tree)
        self.texts = {b.text for b in self.blocks}
        self.article = {b.text for b in _article_blocks(self.tree)}


_sample_page = functools.lru_cache(maxsize=512)(Page)


def _article_blocks(tree: Node) -> list[Node]:
    return [b for part in _articles(tree) or [tree] for b in _blocks(part)]


def are_copies(a: Page, b: Page) -> bool:
    """Whether two pages have the same article: more than half of its blocks and of its text are equal."""
    both = a.article & b.article
    length = lambda texts: sum(map(len, texts))
    return 2 * len(both) > max(len(a.article), len(b.article)) and 2 * length(both) > max(length(a.article), length(b.article))


def constant_blocks(page: Page, sample: str) -> list[int] | None:
    """Numbers of the sample page's blocks that align with an equal one of this page; None for a copy of its article."""
    model = _sample_page(sample)
    if model.texts.isdisjoint(page.texts):
        return []
    if are_copies(model, page):
        return None
    number = {id(b): i for i, b in enumerate(model.blocks)}
    return [number[id(x)] for x, _ in align(model.tree, page.tree)]


def main_text(html: str | None, templates: Iterable[tuple[str, Iterable[int]]] = ()) -> str:
    """Blocks of the page's article in page order, one a line.

    Leaves out boilerplate by markup, and blocks that equal one of the host's `templates`: sample
    pages, each with the numbers of its constant text blocks.  A page without an article or main
    element counts as a whole.  A page whose blocks would all go is a copy of others, not a
    template, and keeps them.
    """
    if not html:
        return ""
    tree = _pruned(parse(html))
    dropped = set()
    for sample, constant in templates:
        model = _sample_page(sample)
        nodes = {id(model.blocks[i]) for i in constant}
        dropped |= {id(y) for x, y in align(model.tree, tree) if id(x) in nodes}
    found = _article_blocks(tree)
    return "\n".join(b.text for b in [b for b in found if id(b) not in dropped] or found)


def host_of(url: Column) -> Column:
    """Host of a URL in lower case without port; empty for a null or relative URL."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))


def sample_pages(pages: DataFrame, least: int) -> DataFrame:
    """Up to SAMPLES pages of each host with `least` pages or more, as `host` and `samples`.

    Every layout gives one page, the most common layouts first, and then further ones in turn.
    `pages` has the columns `host`, `layout`, `key` and `html`.
    """
    turns = [F.min(F.when(F.pmod("key", F.lit(SAMPLES)) == i, F.col("key"))) for i in range(SAMPLES)]
    layouts = pages.groupBy("host", "layout").agg(F.count("*").alias("pages"), F.array_compact(F.array(*turns)).alias("keys"))
    hosts = layouts.groupBy("host").agg(F.sum("pages").alias("host_pages")).filter(F.col("host_pages") >= least).select("host")
    order = Window.partitionBy("host").orderBy("turn", F.desc("pages"), "key")
    chosen = layouts.select("host", "pages", F.posexplode("keys").alias("turn", "key")).withColumn("rank", F.row_number().over(order))
    chosen = chosen.filter(F.col("rank") <= SAMPLES).join(hosts, "host").select("host", "key")
    found = pages.join(F.broadcast(chosen), ["host", "key"]).groupBy("host", "key").agg(F.min(F.struct("layout", "html")).alias("page"))
    return found.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("key", "page.layout", "page.html"))).alias("samples"))


def extract_pages(pages: DataFrame, least: int = 5, share: float = 0.5) -> DataFrame:
    """Main text of every page.  Null and empty pages have an empty text.

    Pages of each host's common layouts serve as samples.  All pages of the host are aligned with
    them by tree matching; a text block that is the same on `least` pages or more, and on more than
    `share` of all pages or of those with the sample's layout, is template.  A sample and all copies
    of its article count as one page, so a text that a host repeats is no template.  What varies is
    content, unless its markup says otherwise.
    Counts are added up in each task first, so a host may hold any share of the pages.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    sized = pages.select("page_id", "url", "html", host_of(pages["url"]).alias("host"))
    layout = F.xxhash64(F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("html"), F.lit(_LAYOUT), F.lit(1)))))
    keyed = sized.filter("html != '' and host != ''").select("host", "html", layout.alias("layout"), F.xxhash64("html").alias("key"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equal: Counter[tuple[str, int, int]] = Counter()
        alike: Counter[tuple[str, int, int]] = Counter()
        for batch in batches:
            for host, html, layout, samples in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page = Page(html)
                for sample in samples:
                    found = constant_blocks(page, sample["html"])
                    if found is not None:
                        names = [(host, sample["key"], block) for block in [VOTERS, *found]]
                        equal.update(names)
                        if layout == sample["layout"]:
                            alike.update(names)
        columns = [[name[i] for name in equal] for i in range(3)] + [list(equal.values()), [alike[name] for name in equal]]
        kinds = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "key", "block", "equal", "alike"])

    samples = sample_pages(keyed, least).checkpoint()
    # The samples go to all tasks if they are small, so that the pages of a large host stay spread out.
    size = F.aggregate("samples", F.lit(0).cast("long"), lambda n, s: n + F.octet_length(s["html"]))
    small = (samples.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES
    to_all = F.broadcast if small else lambda side: side
    aligned = keyed.join(to_all(samples), "host").select("host", "html", "layout", "samples")
    counted = aligned.mapInArrow(count, "host string, key long, block int, equal long, alike long")
    shared = counted.groupBy("host", "key", "block").agg(F.sum("equal").alias("equal"), F.sum("alike").alias("alike")).checkpoint()
    voters = shared.filter(F.col("block") == VOTERS).select("host", "key", F.col("equal").alias("voters"), F.col("alike").alias("alike_voters"))
    # The sample itself is one page more on each side.
    constant = lambda n, of: (F.col(n) + 1 >= least) & (F.col(n) + 1 > share * (F.col(of) + 1))
    blocks = shared.filter(F.col("block") != VOTERS).join(voters, ["host", "key"]).filter(constant("equal", "voters") | constant("alike", "alike_voters"))
    blocks = blocks.groupBy("host", "key").agg(F.sort_array(F.collect_list("block")).alias("template"))
    templates = (
        samples.select("host", F.explode("samples").alias("sample")).select("host", "sample.key", F.col("sample.html").alias("sample"))
        .join(blocks, ["host", "key"])
        .groupBy("host")
        .agg(F.collect_list(F.struct("sample", "template")).alias("templates"))
    )

    @F.arrow_udf("string")
    def text(html: pa.Array, templates: pa.Array) -> pa.Array:
        rows = zip(html.to_pylist(), templates.to_pylist(), strict=True)
        return pa.array([main_text(h, [(t["sample"], t["template"]) for t in found or ()]) for h, found in rows], pa.string())

    extracted = sized.join(to_all(templates), "host", "left").select("page_id", "url", text("html", "templates").alias("text"))
    return extracted.withColumn("n_chars", F.char_length("text").cast("long"))
