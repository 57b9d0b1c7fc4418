"""Main text of web pages by site style trees.

Pages of one host share templates.  Merging their element trees by tag, class
and id shows which branches carry content and which repeat.  A branch's importance
combines two entropies over the host's different pages (1 where every page
differs, 0 where all agree): that of its text and that of its layout, the elements
directly below it.  This follows Yi, Liu and Li, "Eliminating noisy information in
web pages for data mining", 2003.  Low-importance branches are cut from each page.
Menus, footers and controls are cut on every page.

Names such as "ad" only make a branch doubtful.  Inside an article a doubtful branch is
cut if the style tree finds it unimportant and stays if the tree finds it important.
Where a host has too few pages to tell, the class or role decides, but never an id,
because ids are often made from headings.  Readers' comments differ from page to page
like an article does, so their class or role alone decides.  Forms are cut unless
they hold most of the page's text.  Outside of articles all doubtful branches are
cut but those around the main text.

The main text is what is left of the page's ``article`` or ``main`` elements, unless
more is left outside them than in the largest: then the text outside belongs to it,
and several short articles beside a longer text are teasers and do not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlogkit.session import ship_package, stage
from adlogkit.sources.tables import read_table

#: Branches below this content importance are cut ...
MIN_IMPORTANCE = 0.3
#: ... on hosts with at least this many different pages.
MIN_PAGES = 5

#: Share of the layout in the importance of a branch with elements below it.
LAYOUT_SHARE = 0.1

#: Elements that never hold main text.
CUT_TAGS = frozenset(
    "head title nav footer aside button select option textarea menu dialog"
    " noscript template iframe object svg canvas audio video map".split()
)
#: Elements that mostly hold something else, but can be around a whole page.
FORM_TAGS = frozenset("form fieldset label".split())
#: Words in class, id or role that often name a part other than the article.
CUT_WORDS = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner"
    " cookie cookies consent gdpr notice alert popup modal overlay sidebar menu nav navbar navigation"
    " breadcrumb breadcrumbs footer masthead comment comments discussion disqus replies share sharing"
    " social related recommended newsletter subscribe subscription signup login search pagination".split()
)
#: Those of readers' comments, which differ from page to page.
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
BLOCK_TAGS = frozenset(
    "html body address article aside blockquote dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead tr ul caption".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag ends when they are still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: ... but only inside these.
SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "option": {"select"}}

_PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|([^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")


class _Element:
    __slots__ = ("cut", "doubts", "inside", "path", "tag")

    def __init__(self, tag: str, path: int, cut: bool, inside: int, doubts: tuple[_Doubt, ...]) -> None:
        self.tag, self.path, self.cut, self.inside, self.doubts = tag, path, cut, inside, doubts


class _Doubt:
    """An element whose tag or name speaks against it; ``named`` if its class or role does."""

    __slots__ = ("comments", "form", "inside", "named", "path")

    def __init__(self, path: int, inside: bool, named: bool, comments: bool, form: bool) -> None:
        self.path, self.inside, self.named, self.comments, self.form = path, inside, named, comments, form


def blocks(
    html: str, unimportant: frozenset[int] = frozenset(), layouts: dict[int, list[int]] | None = None
) -> list[tuple[int, int, str, tuple[_Doubt, ...]]]:
    """(branch, number of its article or 0, text, doubtful elements around it) of every block that is not cut, in page order.

    The branches directly below each branch are added to ``layouts``.
    """
    root = _Element("", 0, False, 0, ())
    stack, out, held, articles = [root], [], [], 0

    def end_block() -> None:
        if held:
            text = " ".join("".join(held).split())
            held.clear()
            if text and not stack[-1].cut:
                out.append((stack[-1].path, stack[-1].inside, text, stack[-1].doubts))

    def close_to(depth: int) -> None:
        if any(e.tag in BLOCK_TAGS or e.cut or e.doubts != stack[depth - 1].doubts for e in stack[depth:]):
            end_block()
        del stack[depth:]

    for m in _PIECES.finditer(html):
        text = m[5]
        if text:
            if not stack[-1].cut:
                held.append(unescape(text))
            continue
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth:
                close_to(depth)
            continue
        if tag in BLOCK_TAGS:
            end_block()
            # A block ends an open paragraph and what is open inside it.
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == "p"), 0)
            if depth and not any(e.tag in BLOCK_TAGS for e in stack[depth + 1 :]):
                close_to(depth)
        if tag in CLOSES:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in SCOPES[tag]:
                    break
                if stack[k].tag in CLOSES[tag]:
                    close_to(k)
                    break
        if tag in VOID_TAGS:
            if tag == "br":
                held.append(" ")
            continue
        above = stack[-1]
        names = [(x[0].lower(), (x[1] or x[2] or x[3]).lower()) for x in _NAMES.findall(m[4])] if m[4] else []
        named = " ".join(sorted(x for _, x in names))
        inside = above.inside
        if not inside and tag in ("article", "main"):
            articles += 1
            inside = articles
        path = above.path
        if tag in BLOCK_TAGS or named:
            path = xxhash.xxh64_intdigest(f"{above.path} {tag} {re.sub('[0-9]+', '0', named)}") >> 1
        cut = above.cut or tag in CUT_TAGS or (tag == "header" and not inside) or path in unimportant
        doubts = above.doubts
        against = {kind for kind, name in names if not CUT_WORDS.isdisjoint(_WORDS.findall(name))}
        # Inside an article, an id or a label amid a sentence says nothing.
        tells = against - {"id"} or ((against or tag in FORM_TAGS) and (tag in BLOCK_TAGS or not inside))
        if not cut and tells and tag not in ("html", "body", "article", "main"):
            if path == above.path:
                path = xxhash.xxh64_intdigest(f"{above.path} {tag}") >> 1
            by_class = {w for kind, name in names if kind != "id" for w in _WORDS.findall(name)}
            doubts = (*doubts, _Doubt(path, inside > 0, bool(against - {"id"}), not COMMENT_WORDS.isdisjoint(by_class), tag in FORM_TAGS))
            cut = path in unimportant
        if layouts is not None and path != above.path:
            layouts.setdefault(above.path, []).append(path)
        if (cut and not above.cut) or doubts != above.doubts:
            end_block()
        stack.append(_Element(tag, path, cut, inside, doubts))
    end_block()
    return out


def certain(found: list[tuple[int, int, str, tuple[_Doubt, ...]]], important: frozenset[int] = frozenset()) -> list[tuple[int, int, str]]:
    """(branch, number of its article or 0, text) of the blocks whose doubtful elements stay."""
    total = sum(len(text) for _, _, text, _ in found)
    within: dict[_Doubt, int] = {}
    for _, _, text, doubts in found:
        for d in doubts:
            within[d] = within.get(d, 0) + len(text)
    articles = [doubts for _, inner, _, doubts in found if inner]

    def stays(d: _Doubt) -> bool:
        if d.inside and d.form:
            return 2 * within[d] > total
        if d.inside:
            return not d.comments and (d.path in important or not d.named)
        # Around the main text: most of the page, and no article lies elsewhere.
        return 2 * within[d] > total and all(d in doubts for doubts in articles)

    kept = {d for d in within if stays(d)}
    return [(branch, inner, text) for branch, inner, text, doubts in found if kept.issuperset(doubts)]


def main_text(html: str, unimportant: frozenset[int] = frozenset(), important: frozenset[int] = frozenset()) -> str:
    """The page's main blocks, joined by an empty line."""
    found = certain(blocks(html, unimportant), important)
    amount: dict[int, int] = {}
    for _, article, text in found:
        amount[article] = amount.get(article, 0) + len(text)
    outside = amount.pop(0, 0)
    largest = max(amount.values(), default=0)
    teasers = len(amount) > 1 and outside > max(4 * largest, sum(amount.values()))
    return "\n\n".join(text for _, article, text in found if (not teasers if article else outside > largest))


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, branch, hash of its text, hash of its layout or 0, hash of the page's text, is doubtful) for every branch of a page."""
    for batch in batches:
        hosts, rows = [], []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            texts: dict[int, xxhash.xxh64] = {}
            page, doubtful = xxhash.xxh64(), set()
            layouts: dict[int, list[int]] = {}
            found = blocks(html, layouts=layouts)
            for branch, _, text, doubts in found:
                around = {d.path for d in doubts}
                doubtful |= around
                for b in around | {branch}:
                    texts.setdefault(b, xxhash.xxh64()).update(text + "\n")
            for _, _, text in certain(found):
                page.update(text + "\n")
            hosts.extend([host] * len(texts))
            below = {b: xxhash.xxh64_intdigest(np.array(layouts[b], np.uint64).tobytes()) if b in layouts else 0 for b in texts}
            rows.extend((b, t.intdigest(), below[b], page.intdigest(), b in doubtful) for b, t in texts.items())
        table = np.array(rows, np.uint64).reshape(-1, 5).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), *(pa.array(np.ascontiguousarray(table[:, k])) for k in range(5))],
            ["host", "branch", "content", "layout", "page", "doubtful"],
        )


def host_of(url: Column) -> Column:
    """The host named by an address in small letters; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def unimportant_branches(pages: DataFrame, min_importance: float = MIN_IMPORTANCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """[host, branches, important]: the low-importance branches of each host's style tree, and the doubtful ones that are not.

    ``pages`` has ``host`` and ``html``.  Copies of a page count once, so a host
    full of copies gives no reason to cut their text.
    """
    seen = (
        pages.where("host is not null and html is not null").select("host", "html")
        .mapInArrow(_branches, "host string, branch long, content long, layout long, page long, doubtful long").distinct()
    )
    kinds = [F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in ("content", "layout")]
    each = seen.select("host", "branch", "doubtful", F.inline(F.array(*kinds)))
    per_value = each.groupBy("host", "branch", "kind", "value").agg(F.count(F.lit(1)).alias("n"), F.max("doubtful").alias("doubtful"))

    def entropy(kind: str) -> Column:
        n = F.when(F.col("kind") == kind, F.col("n"))
        return (F.log(F.sum(n)) - F.sum(n * F.log(n)) / F.sum(n)) / F.log(F.sum(n))

    has_layout = F.max((F.col("kind") == "layout") & (F.col("value") != 0))
    combined = (1 - LAYOUT_SHARE) * entropy("content") + LAYOUT_SHARE * entropy("layout")
    low = F.col("importance") < min_importance
    judged = per_value.groupBy("host", "branch").agg(
        F.sum(F.when(F.col("kind") == "content", F.col("n"))).alias("pages"),
        F.when(has_layout, combined).otherwise(entropy("content")).alias("importance"),
        F.max("doubtful").alias("doubtful"),
    ).where((F.col("pages") >= min_pages) & (low | (F.col("doubtful") == 1)))
    return judged.groupBy("host").agg(
        F.collect_list(F.when(low, F.col("branch"))).alias("branches"), F.collect_list(F.when(~low, F.col("branch"))).alias("important")
    )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            main_text(html or "", frozenset(cut or ()), frozenset(important or ()))
            for html, cut, important in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)), strict=True)
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    min_importance: float = MIN_IMPORTANCE, min_pages: int = MIN_PAGES,
) -> DataFrame:
    """[page_id, url, text] for every row, from the whole page.

    White space in a block becomes one blank and blocks are joined by an empty
    line.  A null or empty page has the text "".  A page without a host is
    extracted by its own elements alone.  Repeated rows repeat their result.
    """
    ship_package(pages.sparkSession)
    p = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host_of(F.col(url_col)).alias("host"))
    cut = stage(unimportant_branches(p, min_importance, min_pages), "site-branches")
    kinds = {f.name: f.dataType.simpleString() for f in p.schema}
    return p.join(cut, "host", "left").select("page_id", "url", "html", "branches", "important").mapInArrow(
        _extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """[page_id, url, text, n_chars]: the main text of every page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages", "page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
