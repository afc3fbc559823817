"""Main text of web pages, by deducing each host's templates.

Pages of one host are filled from templates. A template's tokens (tag paths, and
texts at a path) occur equally often on the same pages, so tokens that share one
occurrence vector form a class, and large classes are the template. What remains
are the slots. Those outside the page's furniture hold the main text, and content
elements choose among them.

A host may have several templates, so classes are judged among the pages of one
layout as well as over the host. Pages with equal content count once: copies of
an article are no template.

Occurrence vectors are compared by a hash that Spark sums up by host and token,
so a host may hold any share of the pages. Pages are parsed twice, for their
tokens and for their texts, so that no text is written in between.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsync.llm.staging import staged
from twinsync.llm.token_ids import slices

TAG = re.compile(r"<!--.*?(?:-->|$)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=[\s/]|$)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp noscript iframe".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
FURNITURE = frozenset("head script style textarea title noscript iframe nav header footer aside form menu button select option dialog template svg canvas object audio video".split())
#: Words in a class, id or role that name furniture.
FURNITURE_WORDS = frozenset("ad ads adv advert adverts advertisement sponsor sponsored promo promoted banner nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget widgets related recommended cookie cookies consent notice notices alert popup modal overlay newsletter subscribe signup login form search share sharing social comment comments respond replies disqus pagination pager complementary contentinfo".split())
CONTENT = frozenset(("article", "main"))
CLOSES = {"p": ("p",), "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p")}
#: Where the search for an element to close ends.
SCOPES = frozenset("article main section div table ul ol dl body blockquote nav aside header footer form".split())
#: Elements that lay out a page.
LAYOUT = frozenset("html body div section nav header footer aside form".split())
SPACES = re.compile(r"\s+")


def is_furniture(tag: str, attributes: str) -> bool:
    if tag in FURNITURE:
        return True
    if not attributes:
        return False
    found = {name.lower(): value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(attributes)}
    if "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", ""):
        return True
    return tag not in ("html", "body") and any(w in FURNITURE_WORDS for k in ("class", "id", "role") for w in re.split(r"[^a-z]+", found.get(k, "")))


def blocks(html: str) -> Iterator[tuple[str, str, bool, bool]]:
    """Blocks of text in page order: tag path, text, whether in furniture, and whether in a content element."""
    stack: list[tuple[str, bool]] = []
    text: list[str] = []
    at = 0

    def state() -> tuple[str, bool, bool]:
        return "/".join(t for t, _ in stack), any(f for _, f in stack), any(t in CONTENT for t, _ in stack)

    def flush() -> Iterator[tuple[str, str, bool, bool]]:
        joined = SPACES.sub(" ", unescape("".join(text))).strip()
        text.clear()
        if joined:
            path, furniture, content = state()
            yield path, joined, furniture, content

    while found := TAG.search(html, at):
        text.append(html[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        hidden = not found[1] and is_furniture(tag, found[3])
        if tag in INLINE and not hidden:
            if found[1] and any(t == tag for t, _ in stack):
                yield from flush()
                while stack.pop()[0] != tag:
                    pass
            continue
        yield from flush()
        if found[1]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] in CLOSES.get(tag, ("p",) if tag in SCOPES or re.fullmatch("h[1-6]", tag) else ()):
                    del stack[depth:]
                elif stack[depth][0] in SCOPES:
                    break
            stack.append((tag, hidden))
    text.append(html[at:])
    yield from flush()


def key(*parts: str) -> int:
    return int.from_bytes(blake2b("\t".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def layout_path(path: str) -> str:
    """The part of a tag path that belongs to the page's layout: up to its first content or text element."""
    tags = path.split("/")
    return "/".join(tags[: next((k + (t in CONTENT) for k, t in enumerate(tags) if t not in LAYOUT), len(tags))])


def host_of(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def parsed(pages: DataFrame, row_of: Callable[[int, list[tuple[str, int, str, bool]]], tuple], schema: str, kinds: list[pa.DataType]) -> DataFrame:
    """`row_of` for every page, from the key of its layout and its blocks outside the furniture: path, key, text, and whether in a content element.

    `schema` starts with the columns page_id, url and host, which are passed on.
    """
    names = [column.split()[0] for column in schema.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["size"].to_numpy(zero_copy_only=False)):
                part = batch.slice(a, b - a)
                rows = []
                for html in part["html"].to_pylist():
                    found = list(blocks(html or ""))
                    layout = key(*sorted({layout_path(path) for path in {path for path, *_ in found}}))
                    rows.append(row_of(layout, [(path, key(path, text), text, content) for path, text, furniture, content in found if not furniture]))
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], part["host"], *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names=names)

    return pages.mapInArrow(parse, schema)


def page_tokens(pages: DataFrame) -> DataFrame:
    """Keys of the layout and the content, and how often each token occurs, for every page."""

    def row_of(layout: int, found: list[tuple[str, int, str, bool]]) -> tuple:
        keys, paths = [k for _, k, _, _ in found], {path: key(path) for path, *_ in found}
        seen = Counter([0, *keys, *(paths[path] for path, *_ in found)])  # every page has the token 0 once
        return layout, key(*map(str, keys)), list(seen), list(seen.values())

    schema = "page_id long, url string, host string, layout long, content long, tokens array<long>, times array<int>"
    return parsed(pages, row_of, schema, [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())])


def page_blocks(pages: DataFrame) -> DataFrame:
    """The layout of every page, and its texts with their keys and whether content elements hold them."""

    def row_of(layout: int, found: list[tuple[str, int, str, bool]]) -> tuple:
        return layout, [text for _, _, text, _ in found], [k for _, k, _, _ in found], [content for *_, content in found]

    schema = "page_id long, url string, host string, layout long, texts array<string>, keys array<long>, marked array<boolean>"
    return parsed(pages, row_of, schema, [pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.bool_())])


def page_templates(tokens: DataFrame, least_pages: int = 3, least_share: float = 0.3, least_class: int = 2) -> DataFrame:
    """host, layout and `template`, the keys of the fixed texts, from the `tokens` of all pages.

    A class is valid if it has `least_class` tokens on at least `least_pages`
    pages with different content, and on `least_share` of the pages of the
    layout or of the host. The share bounds a template by the size of a page.
    """
    different = tokens.select("host", "layout", "content", F.arrays_zip("tokens", "times").alias("seen")).dropDuplicates(["host", "content"])
    seen = different.select("host", "layout", "content", F.explode("seen").alias("seen")).select("host", "layout", "content", "seen.*")
    by_layout = staged(seen.groupBy("host", "layout", F.col("tokens").alias("token")).agg(F.bit_xor(F.xxhash64("content", "times")).alias("vector"), F.count("*").alias("pages")), "tokens")
    by_host = by_layout.groupBy("host", "token").agg(F.bit_xor("vector").alias("vector"), F.sum("pages").alias("pages"))

    def valid(vectors: DataFrame, group: list[str], name: str) -> DataFrame:
        sizes = vectors.where("token = 0").select(*group, F.col("pages").alias("all_pages"))
        common = vectors.where(F.col("pages") >= least_pages).join(sizes, group).where(F.col("pages") >= least_share * F.col("all_pages"))
        classes = common.groupBy(*group, "vector", "pages").agg(F.collect_list("token").alias("tokens")).where(F.size("tokens") >= least_class)
        return classes.groupBy(*group).agg(F.flatten(F.collect_list("tokens")).alias(name))

    none = F.array().cast("array<long>")
    known = by_layout.where("token = 0").select("host", "layout").join(valid(by_layout, ["host", "layout"], "own"), ["host", "layout"], "left").join(valid(by_host, ["host"], "common"), "host", "left")
    return known.select("host", "layout", F.array_union(F.coalesce("own", none), F.coalesce("common", none)).alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of `pages` (page_id, url, html).

    A null or empty page has an empty text. Pages without a readable host form
    one host. Content elements (article, main) that hold at least half of the
    text in the slots are the main text; else all slots are, as with pages that
    mark only teasers.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host_of("url").alias("host"), F.coalesce(F.length("html"), F.lit(0)).alias("size"))
    # Templates are written first, so that Spark knows their size when it plans the join: texts stay in place while it is small.
    templates = staged(page_templates(staged(page_tokens(rows), "page-tokens")).where("size(template) > 0"), "templates")
    known = page_blocks(rows).join(templates, ["host", "layout"], "left")
    blocks_of = F.arrays_zip("texts", "keys", "marked")
    slots = known.select("page_id", "url", F.when(F.col("template").isNull(), blocks_of).otherwise(F.filter(blocks_of, lambda b: ~F.array_contains(F.col("template"), b["keys"]))).alias("slots"))
    texts = slots.select("page_id", "url", F.array_join("slots.texts", "\n").alias("all"), F.array_join(F.filter("slots", lambda b: b["marked"])["texts"], "\n").alias("marked"))
    text = F.when(2 * F.length("marked") >= F.length("all"), F.col("marked")).otherwise(F.col("all"))
    return texts.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
