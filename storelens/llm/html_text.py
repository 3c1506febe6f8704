"""Main text of web pages, with wrappers inferred per host.

Pages of one host come from the same few templates.  A page's tags and texts
form a token stream; runs of like groups fold into one repeated group, which
leaves the page's skeleton.  The distinct skeletons of a host are aligned one
after another into union-free regular expressions, the host's wrappers: what
differs becomes an optional group, a repeated group or a text slot.  Skeletons
that have too little in common get wrappers of their own.

A paragraph that nearly all pages of a wrapper, or of the host, show in the same
place belongs to the template, also inside repeated groups.  Where the article stands
follows from the sizes of texts once menus, forms, adverts and the like are set
aside.  Both are counted over all pages.  Every page is then read: all text of
the article, less the template's own.

Only distinct skeletons are grouped by host; pages themselves meet nothing but
their host's short list of articles and template texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storelens.llm.common import read_table, slices, stored

TEMPLATE_PAGES = 4   # different pages that must share a text before it counts as the template's
TEMPLATE_SHARE = 0.9 # share of the pages of a wrapper or host that show a text of the template
ALIKE = 0.75         # share of its items that a skeleton has in common with its wrapper
MAIN_SHARE = 0.8     # share of the text by which the article is located
SENT_ROWS = 500_000  # rows of a short table that may be sent to every executor
GROUP = 12           # longest group of tokens that is looked for as a repetition

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.S)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("script style noscript template textarea title svg iframe object".split())
BLOCKS = frozenset("address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr html li main nav ol option p pre section table tbody td tfoot th thead tr ul".split())
CONTAINERS = frozenset("article body div html main section table tbody td tr".split())
# Elements and words in class, id or role that mark what isn't the article.
ASIDE = frozenset("nav footer aside form button select dialog menu".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
                        "contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice pagination "
                        "popup promo recommended related replies share sharing sidebar social sponsor sponsored subscribe "
                        "toolbar widget".split())
# Such a word names an element if it comes last in a class or id, or before these alone.
PARTS = frozenset("area articles bar block bottom box buttons container form inner items label left links list outer panel posts right "
                  "section signup slot top unit wrap wrapper".split())
STATES = frozenset("has no with without".split())   # a class that begins so only says what the page has
# These never stand beside the article, and what encloses the second kind holds the article itself.
PAGE_TAGS, ARTICLE_SIGNS = frozenset("html body main article".split()), frozenset("main h1".split())
SITE_TAGS = frozenset("header nav footer".split())  # may hold a heading of the site
# What an opening tag closes when it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}


def describe(tag: str, attributes: str) -> tuple[str, bool]:
    """A tag with its class and id, and whether it marks something beside the article."""
    if not attributes:
        return tag, tag in ASIDE
    named = [(k.lower(), a or b or c) for k, a, b, c in NAMED.findall(attributes)]
    names = [re.findall(r"[a-z]+", name) for _, value in named for name in value.lower().split()]
    label = tag + "".join("." + "-".join(sorted(re.sub(r"\d+", "", v).split())) for k, v in named if k != "role")
    return label, tag not in PAGE_TAGS and (tag in ASIDE or any(map(names_aside, names)))


def names_aside(words: list[str]) -> bool:
    """Whether the words of a class or id name something beside the article:
    ``site-footer`` and ``comment-list`` do, ``social-history`` and ``no-sidebar`` don't."""
    if not words or words[0] in STATES:
        return False
    while len(words) > 1 and words[-1] in PARTS:
        words = words[:-1]
    return words[-1] in ASIDE_WORDS


def read_page(html: str) -> tuple[list[tuple[str, str, bool]], list[tuple[str, str]]]:
    """Blocks (container path, text, beside the article?) and tokens (tag or ``#``, text)."""
    blocks, tokens, stack, words = [], [], [], []   # stack: tag, label, marks, path
    marks: list[str] = []       # tags of the elements that seem to stand beside the article
    around: set[int] = set()    # those of them that turn out to hold it
    lines: list[tuple[str, tuple[int, ...]]] = []   # of the block that is being read, with the marks around each
    at, size, lowered = 0, len(html), None

    def end_line() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            lines.append((text, stack[-1][2] if stack else ()))

    def flush() -> None:
        end_line()
        path = next((s[3] for s in reversed(stack) if s[0] in CONTAINERS), "") if lines else ""
        for inside in dict.fromkeys(m for _, m in lines):
            text = "\n".join(line for line, m in lines if m == inside)
            blocks.append((path, text, inside))
            tokens.append(("#", text))
        lines.clear()

    def close(depth: int) -> None:
        while len(stack) > depth:
            tokens.append(("/" + stack.pop()[1], ""))

    while at < size:
        found = MARKUP.search(html, at)
        words.append(unescape(html[at:found.start() if found else size]))
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            end_line()
        elif tag in BLOCKS:
            flush()
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
        elif tag in UNREAD:
            lowered = lowered or html.lower()
            end = lowered.find("</" + tag, at)
            at = size if end < 0 else end
        elif tag not in VOID:
            ends = CLOSES.get(tag, {"p"} if tag in BLOCKS else ())
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ends:
                    close(i)
                    break
                if stack[i][0] in CONTAINERS or stack[i][0] in ("ul", "ol", "dl"):
                    break
            label, aside = describe(tag, found[3])
            inside = stack[-1] if stack else ("", "", (), "")
            article = any(s[0] in ("article", "main") for s in stack)
            if tag in ARTICLE_SIGNS:
                around.update(m for m in inside[2] if marks[m] not in SITE_TAGS)
            own = inside[2]
            if aside or tag == "header" and not article:
                own += (len(marks),)
                marks.append(tag)
            stack.append((tag, label, own, inside[3] + "/" + label))
            tokens.append((label, ""))
    flush()
    close(0)
    # A form with most of the text is a form around the page.
    forms = {m: sum(len(text) for _, text, own in blocks if m in own) for m, tag in enumerate(marks) if tag == "form"}
    total = sum(len(text) for _, text, _ in blocks)
    around.update(m for m, size in forms.items() if 2 * size > total)
    return [(path, text, not around.issuperset(own)) for path, text, own in blocks], tokens


Item = tuple[str, int, bool]   # shape, text hash (0: no text or a slot), optional


def fold(tokens: list[tuple[str, str]]) -> list[Item]:
    """Tokens with every run of like groups as one repeated group, innermost first."""
    items = [(key, xxh64_intdigest(text) >> 1 if text else 0, False) for key, text in tokens]
    for length in range(1, GROUP + 1):
        shapes, out, i = [x[0] for x in items], [], 0
        while i < len(items):
            unit, j = shapes[i:i + length], i + length
            while len(unit) == length and shapes[j:j + length] == unit:
                j += length
            if j > i + length:
                out.append(("(" + " ".join(unit) + ")+", 0, False))
                i = j
            else:
                out.append(items[i])
                i += 1
        items = out
    return items


def align(wrapper: list[Item], page: list[Item]) -> list[Item]:
    """Generalise ``wrapper`` so that it also matches ``page``."""
    out: list[Item] = []
    matched = SequenceMatcher(None, [x[0] for x in wrapper], [x[0] for x in page], autojunk=False)
    for kind, a, b, c, d in matched.get_opcodes():
        mine, other = wrapper[a:b], page[c:d]
        if kind == "equal":
            out += [(x[0], x[1] if x[1] == y[1] else 0, x[2]) for x, y in zip(mine, other)]
            continue
        shapes = [" ".join(x[0] for x in side) for side in (mine, other)]
        if shapes[0] == f"({shapes[1]})+" or shapes[1] == f"({shapes[0]})+":
            out.append((max(shapes, key=len), 0, False))   # one group against its repetition
        else:
            out += [(x[0], x[1], True) for x in (*mine, *other)]
    return out


def infer_wrappers(skeletons: list[list[str]]) -> tuple[list[list[Item]], list[int]]:
    """Wrappers that match all ``skeletons``, and the number of each one's wrapper."""
    wrappers: list[list[Item]] = []
    chosen = []
    for shapes in skeletons:
        best, place = 0.0, len(wrappers)
        for i, wrapper in enumerate(wrappers):
            matched = SequenceMatcher(None, [x[0] for x in wrapper], shapes, autojunk=False).get_matching_blocks()
            fixed = sum(not x[2] for x in wrapper)
            met = sum(not x[2] for m in matched for x in wrapper[m.a:m.a + m.size])
            like = min(sum(m.size for m in matched) / len(shapes), met / max(fixed, 1))
            if like >= ALIKE and like > best:
                best, place = like, i
        items = [(shape, 0, False) for shape in shapes]
        if place == len(wrappers):
            wrappers.append(items)
        else:
            wrappers[place] = align(wrappers[place], items)
        chosen.append(place)
    return wrappers, chosen


@lru_cache(4096)
def plain(path: str) -> tuple[str, str]:
    """A container path without classes and ids, and its part up to the outermost article or main element."""
    tags = [label.split(".")[0] for label in path.split("/")]
    end = next((i + 1 for i, tag in enumerate(tags) if tag in ("article", "main")), 0)
    return "/".join(tags), "/".join(tags[:end])


def text_sizes(blocks: list[tuple[str, str, bool]]) -> dict[str, int]:
    """Size of the text in each article or main element; under "" what is outside."""
    sizes: dict[str, int] = {}
    for path, text, aside in blocks:
        if not aside:
            article = plain(path)[1]
            sizes[article] = sizes.get(article, 0) + len(text)
    return sizes


def layout_of(sizes: dict[str, int]) -> str:
    """Pages with the same article and main elements have their article in the same place."""
    return " ".join(sorted(filter(None, sizes)))


def text_key(path: str, text: str) -> int:
    """Hash of a text and its place."""
    return xxh64_intdigest(f"{plain(path)[0]} {text}") >> 1


def extract(html: str, articles: dict[str, str], fixed: frozenset[int]) -> str:
    """Main text of a page; ``articles`` (by layout) and ``fixed`` are its host's.

    A layout without an article of its own is read as a whole."""
    blocks = [b for b in read_page(html)[0] if not b[2]]
    article = articles.get(layout_of(text_sizes(blocks)), "")
    return "\n".join(text for path, text, _ in blocks if (not article or plain(path)[1] == article)
                     and not (fixed and text_key(path, text) in fixed))


_PAGES = "host string, skeleton string, page long, texts array<long>, layout string, articles array<string>, sizes array<long>"


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Skeleton, text hashes and text sizes of each page; ``page`` is equal for equal texts."""
    for whole in batches:
        for batch in slices(whole, 128):
            rows = []
            for html in pc.fill_null(batch.column("html"), "").to_pylist():
                blocks, tokens = read_page(html)
                sizes = text_sizes(blocks)
                texts = sorted({text_key(path, text) for path, text, aside in blocks if not aside})
                rows.append(("\n".join(x[0] for x in fold(tokens)), xxh64_intdigest(repr(texts)) >> 1, texts, layout_of(sizes),
                             list(sizes), list(sizes.values())))
            kinds = (pa.string(), pa.int64(), pa.list_(pa.int64()), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("host"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                             names=["host", "skeleton", "page", "texts", "layout", "articles", "sizes"])


def _wrappers(skeletons: pd.DataFrame) -> pd.DataFrame:
    """Number of the wrapper of each skeleton of one host, common skeletons first."""
    rows = skeletons.sort_values(["pages", "skeleton"], ascending=[False, True])
    return rows[["host", "key", "pages"]].assign(wrapper=infer_wrappers([s.split("\n") for s in rows.skeleton])[1])


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def short_side(df: DataFrame) -> DataFrame:
    """A stored table of short rows, marked for broadcast if it is small enough;
    otherwise joins shuffle, and adaptive execution splits a host with many pages."""
    return F.broadcast(df) if df.count() <= SENT_ROWS else df


def template_texts(read: DataFrame) -> DataFrame:
    """Texts that belong to a host's templates: ``host, text``.

    Pages with equal texts count once, so copies of a page never make its text
    a template."""
    different = stored(read.where("skeleton <> ''").groupBy("host", "page")
                       .agg(F.min("skeleton").alias("skeleton"), F.first("texts").alias("texts"))
                       .select("host", "skeleton", F.xxhash64("skeleton").alias("key"), "texts"), "page-texts")
    skeletons = different.groupBy("host", "key", "skeleton").agg(F.count(F.lit(1)).alias("pages"))
    wrappers = stored(skeletons.groupBy("host").applyInPandas(_wrappers, "host string, key long, pages long, wrapper long"), "page-wrappers")
    shown = (different.select("host", "key", F.explode("texts").alias("text")).groupBy("host", "key", "text")
             .agg(F.count(F.lit(1)).alias("n")).join(short_side(wrappers.drop("pages")), ["host", "key"]))
    # Wrapper -1 stands for all pages of the host.
    each = F.explode(F.array(F.col("wrapper"), F.lit(-1).cast("long"))).alias("wrapper")
    totals = stored(wrappers.select("host", "pages", each).groupBy("host", "wrapper").agg(F.sum("pages").alias("pages"))
                    .where(F.col("pages") >= TEMPLATE_PAGES), "wrapper-pages")
    return (shown.select("host", "text", "n", each).groupBy("host", "wrapper", "text").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= TEMPLATE_PAGES).join(short_side(totals), ["host", "wrapper"])
            .where(F.col("n") >= TEMPLATE_SHARE * F.col("pages")).select("host", "text").distinct())


def article_places(read: DataFrame) -> DataFrame:
    """The element that holds most of the text in each layout: ``host, layout, article``."""
    sizes = (read.select("host", "layout", F.explode(F.arrays_zip("articles", "sizes")).alias("at"))
             .groupBy("host", "layout", F.col("at.articles").alias("article")).agg(F.sum("at.sizes").alias("size")))
    return (sizes.groupBy("host", "layout").agg(F.sum("size").alias("total"), F.max(F.struct("size", "article")).alias("most"))
            .where((F.col("most.size") >= MAIN_SHARE * F.col("total")) & (F.col("most.article") != ""))
            .select("host", "layout", F.col("most.article").alias("article")))


def host_templates(pages: DataFrame) -> DataFrame:
    """What reading a host's pages takes, from all of them: ``host, articles, fixed``."""
    read = stored(pages.select(host_of(F.col("url")).alias("host"), F.col("html").cast("string").alias("html"))
                  .mapInArrow(_read_pages, _PAGES), "page-skeletons")
    articles = article_places(read).groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("layout", "article"))).alias("articles"))
    fixed = template_texts(read).groupBy("host").agg(F.collect_list("text").alias("fixed"))
    return articles.join(fixed, "host", "full")


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    Character references are decoded, white space inside a block is one blank,
    and blocks follow each other by line breaks, as do the lines that ``<br>``
    parts.  A null or empty page has an
    empty text.  Pages without a readable host share their templates; repeated
    rows are each read.
    """
    templates = short_side(stored(host_templates(pages), "page-templates"))

    @F.arrow_udf("string")
    def read(html: pa.Array, articles: pa.Array, fixed: pa.Array) -> pa.Array:
        out: list[str] = []
        for start in range(0, len(html), 128):
            part = (c[start:start + 128].to_pylist() for c in (html, articles, fixed))
            out += [extract(h or "", dict(a or ()), frozenset(f or ())) for h, a, f in zip(*part)]
        return pa.array(out, pa.string())

    placed = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host_of(F.col("url")).alias("host"))
    return (placed.join(templates, "host", "left").select("page_id", "url", read("html", "articles", "fixed").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def html_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, base_dir, "pages"))
