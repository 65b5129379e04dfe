"""Main text of web pages by wrapper induction.

Pages of one host share a template. The commonest form of a host's pages is its
pattern, and the element tree of every page is aligned with it by simple tree
matching. Each different text at an aligned element counts once: texts of the
template then weigh little, and the deepest element that holds most of the rest
is the content slot. Texts that most pages of the host have at the same element
are template. Pattern, slot and template are the host's wrapper, which is
applied to every page of the host; the page's own tags confirm or narrow the
slot. A page that does not fit its wrapper is read by its tags alone.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import table_path, work_path

#: Share of a host's texts that its content slot holds.
SLOT_SHARE = 0.8
#: Template texts are on at least this share of a host's pages, and on at least so many pages.
TEMPLATE_SHARE = 0.8
TEMPLATE_PAGES = 3
#: Levels of nested elements that are told apart.
DEPTH = 256

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?|["']""")
_NOT_LETTERS = re.compile(r"[^a-z]+")
_IN_ARTICLE = re.compile(r"/(?:article|main)(?=[./]|$)")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style title textarea noscript iframe".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split()
)
#: Elements that are never part of an article.
APART = frozenset(
    "head script style title noscript iframe textarea template nav footer aside form button select input dialog svg canvas object menu".split()
)
#: Whole names in class, id or role that tell the same.
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "footer comment comments disqus replies cookie cookies consent notice notices alert popup modal overlay newsletter subscribe signup "
    "share sharing social related recommended widget toolbar pagination pager form search login "
    "ad-container ad-banner ad-slot ad-wrapper adsbygoogle ad-unit google-ad cookie-notice cookie-banner cookie-bar cookie-consent cookie-popup "
    "consent-banner site-footer page-footer main-footer footer-widgets site-nav site-navigation main-nav main-navigation main-menu nav-menu "
    "nav-links post-navigation posts-navigation top-nav top-bar site-banner left-sidebar right-sidebar sidebar-left sidebar-right widget-area "
    "comments-area comment-list comment-form comment-body comment-respond disqus_thread related-posts related-articles related-content "
    "recommended-posts share-buttons social-share social-links social-icons sharedaddy newsletter-signup newsletter-form subscribe-form "
    "search-form login-form contentinfo complementary dialog".split()
)
#: Names of other people's texts, which may be articles too.
REPLY_NAMES = frozenset("comment comments disqus replies comments-area comment-list comment-body disqus_thread".split())
HEADER_NAMES = frozenset("header site-header page-header main-header masthead".split())
#: Elements of running text, which never are a slot and never are template inside one.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure figcaption table thead tbody tr".split())


class Node:
    """An element: its tag, the names in its class, id and role, and its children in order (elements and texts)."""

    __slots__ = ("tag", "names", "hidden", "children", "place", "aligned")

    def __init__(self, tag: str, names: tuple[str, ...] = (), hidden: bool = False):
        self.tag, self.names, self.hidden, self.children = tag, names, hidden, []
        #: Number among the parts of its parent's form, and name of the pattern's element that it is aligned with.
        self.place, self.aligned = -1, ""

    @property
    def label(self) -> str:
        """Tag and names, without numbers in them; those of the page as a whole tell its kind, not its place."""
        if not self.names or self.tag in ("html", "body"):
            return self.tag
        return ".".join([self.tag, *(_NOT_LETTERS.sub("-", n).strip("-") for n in self.names)])

    @property
    def step(self) -> str:
        """Its part of a path."""
        return self.aligned or self.label

    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]


def _node(tag: str, attributes: str) -> Node:
    names, hidden = [], False
    for m in _ATTRIBUTE.finditer(attributes) if attributes else ():
        name, value = (m[1] or "").lower(), (m[2] or m[3] or m[4] or "").lower()
        if name in ("class", "id", "role"):
            names += value.split()
        elif name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", ""):
            hidden = True
    return Node(tag, tuple(names), hidden)


def parse(page: str) -> Node:
    """Element tree of a page; missing and misplaced end tags are tolerated."""
    root = Node("root")
    stack, at, buried = [root], 0, 0
    while m := _TAG.search(page, at):
        if m.start() > at:
            stack[-1].children.append(page[at : m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if m[1] or m[4]:
            if buried:
                buried -= 1
                continue
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if tag in INLINE and stack[depth].tag not in INLINE:
                    break
            continue
        closes = {"li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "dt": ("dt", "dd"), "dd": ("dt", "dd")}.get(tag, ())
        if tag not in INLINE:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "p" or stack[depth].tag in closes:
                    del stack[depth:]
                    buried = 0
                    break
                if stack[depth].tag not in INLINE:
                    break
        node = _node(tag, m[3] or m[6])
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not (m[3] or "").endswith("/"):
            # What is nested deeper than this lies side by side.
            if len(stack) < DEPTH:
                stack.append(node)
            else:
                buried += 1
    stack[-1].children.append(page[at:])
    return root


def form(node: Node) -> list:
    """Label of an element, followed by the forms of those below it.

    Running text counts once for each kind of its elements, and so do like siblings in a row.
    """
    parts: list[list] = []
    kinds = set()
    for child in node.elements() if node.tag not in APART else ():
        if child.tag in INLINE or child.tag in VOID or child.tag in RAW:
            continue
        if child.tag in PARAGRAPHS:
            if child.tag not in kinds:
                kinds.add(child.tag)
                parts.append([child.tag])
            continue
        below = form(child)
        if not parts or parts[-1] != below:
            parts.append(below)
        child.place = len(parts) - 1
    return [node.label, *parts]


def match(a: list, b: list, known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]]) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two forms: the weight of their best alignment, and the pairs of parts right below them in it.

    Only elements of the same tag are aligned, in order, and only if those
    around them are. A pair weighs 1, and 2 if it has the same names too.
    ``known`` keeps the results for parts of both.
    """
    if a[0].split(".", 1)[0] != b[0].split(".", 1)[0]:
        return 0, []
    if (key := (id(a), id(b))) in known:
        return known[key]
    first, end_a, end_b = 1, len(a), len(b)
    pairs = []
    # Equal parts at both ends always belong to a best alignment.
    while first < min(end_a, end_b) and a[first] == b[first]:
        pairs.append((first, first))
        first += 1
    while min(end_a, end_b) > first and a[end_a - 1] == b[end_b - 1]:
        end_a, end_b = end_a - 1, end_b - 1
        pairs.append((end_a, end_b))
    best = [[0] * (end_b - first + 1)]
    for i in range(first, end_a):
        above, row = best[-1], [0]
        for j in range(first, end_b):
            row.append(max(above[j - first + 1], row[-1], above[j - first] + match(a[i], b[j], known)[0]))
        best.append(row)
    i, j = end_a - first, end_b - first
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((first + i, first + j))
    weight = 1 + (a[0] == b[0]) + sum(match(a[i], b[j], known)[0] for i, j in pairs)
    known[key] = weight, sorted(pairs)
    return known[key]


@lru_cache(maxsize=1024)
def alignment(page: str, pattern: str) -> list:
    """For each part of a page's form the element of the pattern that it is aligned with (empty if none), and the same for what is below it."""
    known: dict = {}

    def below(a: list, b: list | None) -> list:
        partner = dict(match(a, b, known)[1]) if b else {}
        return [
            (f"{b[partner[i]][0]}.{partner[i]}", below(part, b[partner[i]])) if i in partner else ("", below(part, None))
            for i, part in enumerate(a[1:], 1)
        ]

    return below(json.loads(page), json.loads(pattern))


def _align(root: Node, pattern: str) -> None:
    """Name the elements of a page after those of the pattern that they are aligned with."""
    todo = [(root, alignment(json.dumps(form(root)), pattern))]
    while todo:
        node, parts = todo.pop()
        for child in node.elements():
            if child.place >= 0:
                child.aligned, below = parts[child.place]
                todo.append((child, below))


def _apart(node: Node, in_article: bool) -> bool:
    """Whether an element's tag says that it belongs to the page around an article."""
    return node.hidden or node.tag in APART or node.tag == "header" and not in_article


def _named_apart(node: Node, in_article: bool) -> bool:
    """Whether an element's names say so."""
    if not node.names or node.tag in ("html", "body", "main"):
        return False
    return not APART_NAMES.isdisjoint(node.names) or not in_article and not HEADER_NAMES.isdisjoint(node.names)


def _holding_article(root: Node) -> set[int]:
    """The elements around the page's article and itself, by ``id``: the longest one, if possible outside parts that are named apart."""
    best, held = (False, 0), set()
    todo = [(root, (), True)]
    while todo:
        node, above, free = todo.pop()
        above = (*above, id(node))
        free = free and not _named_apart(node, False)
        if node.tag in ("article", "main"):
            size = (free, sum(len(text) for _, text in blocks(node, in_article=True)))
            if size > best:
                best, held = size, set(above)
            continue
        todo += [(c, above, free) for c in node.elements() if not _apart(c, False) and REPLY_NAMES.isdisjoint(c.names)]
    return held


def blocks(
    node: Node, path: str = "", in_article: bool = False, *, slot: str = "", held: set[int] | frozenset = frozenset(),
    named: list[tuple[str, Node]] | None = None, seen: Counter | None = None,
) -> Iterator[tuple[str, str]]:
    """Path and text of each block of an element in page order, without the parts that are apart from an article.

    Elements around ``slot`` or in ``held`` are not left out for their names.
    Those that are left out for their names are added to ``named`` with their
    paths, and the paths of all others counted in ``seen``.
    """
    text: list[str] = []

    def flush() -> Iterator[tuple[str, str]]:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            yield path, joined

    todo: list = [iter(node.children)]
    while todo:
        child = next(todo[-1], None)
        if child is None:
            todo.pop()
        elif isinstance(child, str):
            text.append(child)
        elif _apart(child, in_article):
            continue
        elif _named_apart(child, in_article) and id(child) not in held and not f"{slot}/".startswith(f"{path}/{child.step}/"):
            if named is not None:
                named.append((f"{path}/{child.step}", child))
        elif child.tag == "br":
            text.append(" ")
        elif child.tag in INLINE and all(c.tag in INLINE for c in child.elements()):
            todo.append(iter(child.children))
        else:
            yield from flush()
            here = f"{path}/{child.step}"
            if seen is not None:
                seen[here] += 1
            yield from blocks(child, here, in_article or child.tag in ("article", "main"), slot=slot, held=held, named=named, seen=seen)
    yield from flush()


def _size(found: list[tuple[str, str]]) -> int:
    return sum(len(text) for _, text in found)


def page_blocks(
    page: str, slot: str = "", seen: Counter | None = None, *, pattern: str = "", named: list[tuple[str, Node]] | None = None
) -> list[tuple[str, str]]:
    """Blocks of a page, aligned with ``pattern`` if given. Names that would leave out nearly all of its text are not believed."""
    root, named = parse(page), [] if named is None else named
    if pattern:
        _align(root, pattern)
    held = _holding_article(root)
    found = list(blocks(root, slot=slot, held=held, named=named, seen=seen))
    if sum(_size(list(blocks(n))) for _, n in named) > 4 * _size(found):
        named.clear()
        if seen is not None:
            seen.clear()
        everything = {id(root)}
        todo = [root]
        while todo:
            below = todo.pop().elements()
            todo += below
            everything.update(map(id, below))
        found = list(blocks(root, held=everything, seen=seen))
    return found


def _node_key(path: str, text: str) -> int:
    """Hash of a text at its path."""
    return int.from_bytes(hashlib.blake2b(f"{path}\n{text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


@lru_cache(maxsize=256)
def _read_wrapper(wrapper: str | None) -> tuple[str, str, frozenset]:
    known = json.loads(wrapper) if wrapper else {}
    return known.get("pattern", ""), known.get("slot", ""), frozenset(known.get("template", []))


def main_text(page: str | None, wrapper: str | None = None) -> str:
    """Article of a page, one line per block; empty if there is none."""
    pattern, slot, template = _read_wrapper(wrapper)
    found = page_blocks(page or "", slot, pattern=pattern)
    tagged = [b for b in found if _IN_ARTICLE.search(b[0])]
    content = [b for b in found if f"{b[0]}/".startswith(f"{slot}/")]
    within = [b for b in content if _IN_ARTICLE.search(b[0])]
    if 2 * _size(content) < _size(tagged):
        content = tagged
    elif 2 * _size(within) > _size(content):
        content = within
    return "\n".join(text for path, text in content or found if not template or _node_key(path, text) not in template)


def _host(url: Column) -> Column:
    """Host of an address in lower case; empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different text of a page at its path; a row without text for each path that the page has more than once, and one for the page.

    Texts that are left out for a name count as ``named`` where a title stands among them.
    """
    for batch in batches:
        for host, page, pattern in zip(*[batch.column(c).to_pylist() for c in ("host", "html", "pattern")]):
            seen: Counter[str] = Counter()
            named: list[tuple[str, Node]] = []
            texts = dict.fromkeys(page_blocks(page, seen=seen, pattern=pattern, named=named))
            rows = [(path, _node_key(path, text), len(text), False) for path, text in texts]
            for path, part in named:
                left_out = dict.fromkeys(blocks(part, path))
                if any(_tag(p) == "h1" for p, _ in left_out):
                    rows += [(p, _node_key(p, text), len(text), True) for p, text in left_out]
            rows += [(path, None, 0, False) for path, n in seen.items() if n > 1 and _tag(path) not in PARAGRAPHS] + [("", None, 0, False)]
            paths, keys, chars, apart = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array([host] * len(rows), pa.string()), pa.array(paths, pa.string()), pa.array(keys, pa.int64()), pa.array(chars, pa.int64()), pa.array(apart)],
                ["host", "path", "node", "chars", "named"],
            )


def _forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forms = pa.array([json.dumps(form(parse(p.as_py()))) for p in batch.column("html")], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("host"), forms], ["host", "form"])


def _tag(path: str) -> str:
    return path.rsplit("/", 1)[-1].split(".", 1)[0]


def induce(pages: DataFrame) -> DataFrame:
    """Wrapper of each ``host`` of ``pages`` as JSON.

    ``pattern`` is the commonest form of its pages, ``slot`` the path of the
    content element and ``template`` hashes of texts to leave out. A slot may
    lie in an element whose name speaks against it: if most of the host's
    different titles stand in such elements, only texts there are compared.
    """
    spark = pages.sparkSession
    full = pages.filter("html <> ''").select("host", "html")
    forms = full.mapInArrow(_forms, "host string, form string").groupBy("host", "form").count()
    patterns = _written(spark, forms.groupBy("host").agg(F.max_by("form", F.struct("count", "form")).alias("pattern")), "patterns")
    nodes = full.join(patterns, "host").mapInArrow(_nodes, "host string, path string, node bigint, chars bigint, named boolean")
    nodes = _written(spark, nodes.groupBy("host", "path", "node", "named").agg(F.count("*").alias("n"), F.max("chars").alias("chars")), "page-nodes")
    is_title = F.col("path").rlike(r"/h1(?=[./]|$)")
    titles = nodes.filter(F.col("node").isNotNull() & is_title).groupBy("host").agg((F.sum(F.when(F.col("named"), 1).otherwise(-2)) > 0).alias("misnamed"))
    titles = _written(spark, titles, "page-titles")
    nodes = nodes.join(titles, "host", "left").filter(F.col("node").isNull() | (F.col("named") == F.coalesce("misnamed", F.lit(False))))
    n_pages = nodes.filter("node is null and path = ''").select("host", F.col("n").alias("pages"))
    # Sums by path first: there are far fewer paths than texts.
    sums = nodes.filter("node is not null").groupBy("host", "path").agg(F.sum("chars").alias("chars"), F.sum(is_title.cast("long")).alias("titles"))
    steps = F.split("path", "/")
    around = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    elements = sums.select("host", F.explode(around).alias("path"), "chars", "titles", F.lit(0).cast("long").alias("repeated"))
    repeats = nodes.filter("node is null and path <> ''").select("host", "path", F.lit(0).alias("chars"), F.lit(0).alias("titles"), F.col("n").alias("repeated"))
    elements = elements.union(repeats).groupBy("host", "path").agg(*[F.sum(c).alias(c) for c in ("chars", "titles", "repeated")])
    whole = elements.filter("path = ''").select("host", F.col("chars").alias("all_chars"), F.col("titles").alias("all_titles"))
    tag = F.regexp_extract("path", r"([^/.]*)[^/]*$", 1)
    fits = (
        (F.col("chars") > SLOT_SHARE * F.col("all_chars")) & (2 * F.col("titles") >= F.col("all_titles")) & (10 * F.col("repeated") <= F.col("pages"))
        & ~tag.isin(*PARAGRAPHS, *INLINE) & ~F.col("path").rlike(r"/article(?:\.[^/]*)?/")
    )
    slots = elements.join(whole, "host").join(n_pages, "host").filter(fits).groupBy("host", "pages").agg(F.max_by("path", F.length("path")).alias("slot"))
    # Written, so that the planner knows its size and does not move all texts of a large host to one task.
    slots = _written(spark, slots, "slots")

    inside = F.startswith(F.concat("path", F.lit("/")), F.concat("slot", F.lit("/")))
    constant = (F.col("n") >= TEMPLATE_PAGES) & (F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    size = F.when(inside, F.col("n") * F.col("chars")).otherwise(0)
    texts = nodes.filter("node is not null").join(slots, "host").groupBy("host", "slot").agg(
        F.collect_list(F.when(constant & ~inside, F.col("node"))).alias("outside"),
        F.collect_list(F.when(constant & inside & ~tag.isin(*PARAGRAPHS), F.col("node"))).alias("inside"),
        F.sum(size).alias("size"), F.sum(F.when(constant, size).otherwise(0)).alias("constant"),
    )
    # Where most of the slot is the same on all pages, they are copies of one article and tell nothing about its template.
    template = F.when(2 * F.col("constant") < F.col("size"), F.concat("outside", "inside")).otherwise(F.col("outside"))
    return texts.join(patterns, "host").select("host", F.to_json(F.struct("pattern", "slot", F.array_sort(template).alias("template"))).alias("wrapper"))


def extract(pages: DataFrame) -> DataFrame:
    """Add the main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``. Returns one row per row:
    ``page_id``, ``url``, ``text`` (empty for null and empty pages) and
    ``n_chars``. Pages without an address count as one host. Repeated rows and
    an empty table are fine; other columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host"))
    # The small table is written first, so that the planner knows its size and joins without moving the pages.
    wrappers = _written(spark, induce(rows), "wrappers")

    @F.arrow_udf("string")
    def text_of(html_of: pa.Array, wrapper: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), w.as_py()) for p, w in zip(html_of, wrapper)], pa.string())

    fitted = rows.join(wrappers, "host", "left").select("page_id", "url", text_of("html", "wrapper").alias("text"))
    return fitted.withColumn("n_chars", F.length("text").cast("bigint"))


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract(spark.read.schema("page_id bigint, url string, html string").parquet(table_path(tables_dir, "pages")))
