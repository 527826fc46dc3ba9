"""Extract the main text of web pages by removing boilerplate that repeats across a site.

The first pass hashes every element subtree, and Spark counts the hashes per host. The second pass removes the
recurring subtrees. The text of menus and adverts often varies between pages, so named subtrees outside the article
are also counted by shape: their tags and names without the text. ``tillworth.llm.articles`` then handles cases that
frequency counts cannot, such as reader comments and hosts with few pages.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworth.llm.articles import extract_article_blocks
from tillworth.llm.frames import salted_join, join_dimension, pack, store, unpack
from tillworth.llm.html_outline import Block, Outline
from tillworth.llm.shards import apply_per_shard

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)
_PAGE_HASHES_SCHEMA = "content binary, core binary, subtrees array<struct<hash: bigint, in_story: boolean>>"


@dataclass(frozen=True)
class TemplateThreshold:
    """The minimum number and fraction of a host's distinct pages on which a template subtree must appear."""

    pages: int
    share: float

    def is_reached(self, page_count: Column, total_pages: Column) -> Column:
        """Return whether ``page_count`` meets both the minimum count and the minimum fraction of ``total_pages``."""
        return (page_count >= self.pages) & (page_count >= self.share * total_pages)


LAYOUT_THRESHOLD = TemplateThreshold(pages=3, share=0.5)
# Authors reuse text, so a subtree of a main or article element is boilerplate only if it is on nearly every page.
ARTICLE_THRESHOLD = TemplateThreshold(pages=10, share=0.95)


def extract_host(url: Column | str = "url") -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1))


def learn_templates(
    pages: DataFrame,
    layout_threshold: TemplateThreshold = LAYOUT_THRESHOLD,
    article_threshold: TemplateThreshold = ARTICLE_THRESHOLD,
) -> DataFrame:
    """Return one row per ``host`` with its ``template`` subtrees (null if none) and its page count as ``n_rows``.

    Pages are deduplicated before subtrees are counted. Duplicates are pages with the same text, and revisions: pages
    with the same URL path and longest block. A subtree outside the article is flagged ``is_firm`` (high confidence)
    if it appears on at least ``article_threshold.pages`` pages. Pages without a host contribute no subtrees. The
    fraction thresholds bound a template's size to a multiple of the mean page size.
    """
    path = F.regexp_replace("url", rf"{_HOST_PATTERN}|(?s:[?#].*)", "")
    page_hashes = apply_per_shard(_hash_pages, _PAGE_HASHES_SCHEMA, "html")
    hashed_pages = pages.select(
        extract_host().alias("host"), path.alias("path"), page_hashes.alias("page")
    )
    distinct_content = hashed_pages.groupBy("host", "page.content").agg(
        F.expr(
            "min(struct(xxhash64(path, page.core) AS revised, page.subtrees)) AS page"
        ),
        F.count("*").alias("n"),
    )
    distinct_pages = store(
        distinct_content.groupBy("host", "page.revised").agg(
            F.min("page.subtrees").alias("subtrees"), F.sum("n").alias("n")
        )
    )
    hosts = store(
        distinct_pages.groupBy("host").agg(
            F.count("*").alias("n_different"), F.sum("n").alias("n_rows")
        )
    )
    subtrees = distinct_pages.filter("host <> ''").select("host", F.inline("subtrees"))
    counts = subtrees.groupBy("host", "hash", "in_story").count()
    candidates = salted_join(
        counts.filter(
            F.col("count") >= min(layout_threshold.pages, article_threshold.pages)
        ),
        hosts,
        "host",
        "hash",
    )
    count_cols = (F.col("count"), F.col("n_different"))
    in_article = F.col("in_story")
    recurring = candidates.filter(
        F.when(in_article, article_threshold.is_reached(*count_cols)).otherwise(
            layout_threshold.is_reached(*count_cols)
        )
    )
    is_firm = (~in_article & (F.col("count") >= article_threshold.pages)).alias(
        "is_firm"
    )
    templates = recurring.groupBy("host").agg(
        F.collect_list(F.struct("hash", "in_story", is_firm)).alias("template")
    )
    return store(hosts.drop("n_different").join(templates, "host", "left"))


def with_main_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Add each page's main ``text``, extracted using its ``url`` and full ``html``, with one line per block in page order.

    Character references are decoded (as U+FFFD if outside the Unicode range) and whitespace is collapsed.
    ``templates`` may come from an earlier crawl; by default they are learned from these pages. Null HTML gives empty
    text. Pages without a URL are cleaned using their markup alone. Duplicate rows are preserved. An existing ``text``
    column is replaced, and all other columns pass through. Empty input gives empty output.
    """
    templates = learn_templates(pages) if templates is None else templates
    joined = join_dimension(
        pack(pages, host=extract_host()), templates, "host", "row.url, row.html", "left"
    )
    extracted = joined.withColumn(
        "text", apply_per_shard(_extract_main_texts, "string", "row.html", "template")
    )
    return unpack(extracted, text=F.col("text"))


def extract_main_text(
    outline: Outline, template: Mapping[tuple[int, bool], bool] | None = None
) -> str:
    """Return a page's article text without the subtrees in ``template``, which maps each to its ``is_firm`` flag.

    Low-confidence subtrees are kept if removing them would drop over two thirds of the text, since they are then more
    likely to be an article published in several versions.
    """
    text = _extract_text_excluding(outline, template or ())
    if not template or all(template.values()):
        return text
    fallback_text = _extract_text_excluding(
        outline, {subtree for subtree, is_firm in template.items() if is_firm}
    )
    return fallback_text if 3 * len(text) < len(fallback_text) else text


def filter_blocks(
    outline: Outline, excluded: Collection[tuple[int, bool]]
) -> list[Block]:
    """Return the blocks outside the excluded subtrees, each identified by its hash or shape and its ``in_story`` flag."""
    depth_deltas = [0] * (len(outline.blocks) + 1)
    for subtree in outline.subtrees if excluded else ():
        if (subtree.hash, subtree.in_story) in excluded or (
            subtree.shape,
            False,
        ) in excluded:
            depth_deltas[subtree.first] += 1
            depth_deltas[subtree.end] -= 1
    return [
        block
        for block, depth in zip(
            outline.blocks, accumulate(depth_deltas[:-1]), strict=True
        )
        if not depth
    ]


def _extract_text_excluding(
    outline: Outline, excluded: Collection[tuple[int, bool]]
) -> str:
    return "\n".join(
        block.text
        for block in extract_article_blocks(
            filter_blocks(outline, excluded), outline.parts
        )
    )


def _parse_outline(html: bytes) -> Outline:
    return Outline(html.decode(errors="replace"))


def _hash_pages(pages: Sequence[bytes]) -> list[tuple]:
    return [_hash_page(_parse_outline(html)) for html in pages]


def _hash_page(outline: Outline) -> tuple:
    """Return digests of the article (extracted without a template) and its longest block, plus the subtrees to count."""
    article = extract_article_blocks(outline.blocks, outline.parts)
    lines = [block.text.encode() for block in article]
    selected = set(article)
    prefix_counts = [0, *accumulate(block in selected for block in outline.blocks)]
    layout_shapes = (
        subtree.shape
        for subtree in outline.subtrees
        if subtree.shape and prefix_counts[subtree.first] == prefix_counts[subtree.end]
    )
    subtree_keys = {
        (subtree.hash, subtree.in_story) for subtree in outline.subtrees
    } | {(shape, False) for shape in layout_shapes}
    longest = max(lines, key=len, default=b"")
    return (
        xxhash.xxh3_128_digest(b"\n".join(lines)),
        xxhash.xxh3_64_digest(longest),
        sorted(subtree_keys),
    )


def _extract_main_texts(
    pages: Sequence[bytes], templates: Sequence[list[dict] | None]
) -> list[str]:
    return [
        extract_main_text(
            _parse_outline(html),
            {
                (entry["hash"], entry["in_story"]): entry["is_firm"]
                for entry in template or ()
            },
        )
        for html, template in zip(pages, templates, strict=True)
    ]
