"""Main text extraction by site template removal.

Each block of a page is hashed together with its descendants. Spark counts the pages per host that
contain each subtree, and recurring subtrees are removed from that host's pages as boilerplate.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    col,
    collect_set,
    concat_ws,
    count,
    inline,
    lower,
    md5,
    regexp_extract,
    struct,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from meterhouse.llm.arrays import text_slices
from meterhouse.llm.columns import text_or_empty
from meterhouse.llm.html_outline import PROSE_TAGS
from meterhouse.llm.main_text import Page
from meterhouse.llm.tables import scratch_table, skew_safe_join, working_tables
from meterhouse.operators.ranking import first_per_key


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds on how many of a host's distinct articles must share a template subtree."""

    # Minimum page count. Sufficient for subtrees outside the article, regardless of host size.
    min_pages: int = 3
    # Layout blocks inside the article must also reach either this fraction or this count of pages.
    layout_share: float = 0.05
    layout_pages: int = field(default=10, kw_only=True)
    # Articles quote each other, so prose and blocks covering most of a page need a high threshold.
    prose_share: float = 0.8


DEFAULT_TEMPLATE_THRESHOLDS = TemplateThresholds()

_WHOLE_PAGE = -1
_SUBTREES_SCHEMA = "array<struct<subtree:long,is_prose:boolean,in_article:boolean>>"


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = DEFAULT_TEMPLATE_THRESHOLDS
) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text` and removed template count `n_templates`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Null, empty and boilerplate-only pages produce an empty string. A
    page whose URL is null or has no host cannot be compared with others, so it is cleaned using
    only its markup. Duplicate rows are preserved, other columns are ignored, and empty input
    produces an empty result.
    """
    html = text_or_empty("html").alias("html")
    rows = pages.select("page_id", "url", _page_key(), html)
    templates = find_templates(pages, thresholds)
    joined = skew_safe_join(
        rows, templates, ["page_key"], struct("page_id", "url"), "left"
    )
    strip_udf = arrow_udf(_strip_boilerplate, "struct<text:string,n_templates:long>")
    return joined.select(
        "page_id", "url", strip_udf("html", "templates").alias("main")
    ).select("page_id", "url", "main.*")


def find_templates(
    pages: DataFrame, thresholds: TemplateThresholds = DEFAULT_TEMPLATE_THRESHOLDS
) -> DataFrame:
    """Return `page_key` and `templates` (subtree hashes) for each page containing a template.

    Duplicate articles count as one page. Each array is bounded by the page's block count, so a
    host can have any number of templates.
    """
    parsed_pages = (
        pages.select(
            _host().alias("host"), _page_key(), text_or_empty("html").alias("html")
        )
        .filter("host != ''")
        .mapInArrow(
            _list_subtrees,
            f"host string, page_key binary, article long, subtrees {_SUBTREES_SCHEMA}",
        )
    )
    with working_tables(pages.sparkSession, "subtree-counts") as store:
        parsed_pages = store(
            first_per_key(parsed_pages, ["page_key"], [col("article")])
        )
        counts = (
            first_per_key(
                parsed_pages.drop("page_key"),
                ["host", "article"],
                [xxhash64("subtrees")],
            )
            .select("host", inline("subtrees"))
            .groupBy("host", "subtree")
            .agg(count("*").alias("n"), bool_and("is_prose").alias("is_prose"))
        )
        counts = store(counts.filter(col("n") >= thresholds.min_pages))
        is_page = col("subtree") == _WHOLE_PAGE
        host_sizes = store(counts.filter(is_page).selectExpr("host", "n AS n_pages"))
        page_share = col("n") / col("n_pages")
        is_common = when(
            col("is_prose"), page_share >= thresholds.prose_share
        ).otherwise(
            (page_share >= thresholds.layout_share)
            | (col("n") >= thresholds.layout_pages)
        )
        recurring = skew_safe_join(
            counts.filter(~is_page), host_sizes, ["host"], col("subtree")
        )
        recurring = store(
            recurring.select("host", "subtree", is_common.alias("is_common"))
        )
        blocks = parsed_pages.select("host", "page_key", inline("subtrees")).drop(
            "is_prose"
        )
        templates = (
            skew_safe_join(blocks, recurring, ["host", "subtree"], col("page_key"))
            .filter("is_common OR NOT in_article")
            .groupBy("page_key")
            .agg(collect_set("subtree").alias("templates"))
        )
        return scratch_table(templates, "site-templates")


def _page_key() -> Column:
    """Build a join key by hashing the page's host and HTML."""
    return unhex(md5(concat_ws(" ", _host(), text_or_empty("html")))).alias("page_key")


def _host() -> Column:
    authority_pattern = (
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    )
    return lower(regexp_extract(text_or_empty("url"), authority_pattern, 1))


def _list_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each page's article hash and distinct subtrees, prepending a `_WHOLE_PAGE` sentinel."""

    def parse_page(html: str) -> tuple[int, list[tuple[int, bool, bool]]]:
        page = Page(html)
        blocks = page.subtrees()
        article_hash = xxh64_intdigest(page.main_text().encode()) >> 1
        large_blocks = {block for block in blocks if page.share_of(block) > 0.5}
        in_article = {block.subtree for block in page.article_blocks() | large_blocks}
        prose_flags = {
            block.subtree: block.tag in PROSE_TAGS or block in large_blocks
            for block in blocks
        }
        subtrees = [
            (subtree, is_prose, subtree in in_article)
            for subtree, is_prose in prose_flags.items()
        ]
        return article_hash, [(_WHOLE_PAGE, False, False), *subtrees]

    subtrees_type = pa.list_(
        pa.struct({"subtree": "int64", "is_prose": "bool", "in_article": "bool"})
    )
    for batch in batches:
        for rows in (batch[chunk] for chunk in text_slices(batch["html"])):
            article_hashes, subtrees = zip(*map(parse_page, rows["html"].tolist()))
            columns = [
                rows["host"],
                rows["page_key"],
                pa.array(article_hashes),
                pa.array(subtrees, subtrees_type),
            ]
            yield pa.record_batch(columns, ["host", "page_key", "article", "subtrees"])


def _strip_boilerplate(pages: pa.Array, templates: pa.Array) -> pa.Array:
    def strip_page(html: pa.Scalar, hashes: pa.Scalar) -> tuple[str, int]:
        page = Page(html.as_py())
        template_hashes = (
            set(hashes.values.to_numpy().tolist()) if hashes.is_valid else set()
        )
        n_removed = sum(
            element.subtree in template_hashes for element in page.subtrees()
        )
        return page.main_text(template_hashes), n_removed

    result_type = pa.struct({"text": pa.string(), "n_templates": pa.int64()})
    results = (
        map(strip_page, pages[chunk], templates[chunk]) for chunk in text_slices(pages)
    )
    return pa.concat_arrays([pa.array(chunk, result_type) for chunk in results])
