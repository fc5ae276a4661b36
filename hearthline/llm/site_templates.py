"""Extract the main text of web pages by removing each site's template (boilerplate).

Every DOM subtree is hashed, the distinct pages containing each hash are counted per host, and
recurring subtrees are removed. This misses boilerplate that varies between pages, such as reader
comments, and does not work on hosts with few pages. Remaining blocks that the markup identifies as
non-article content are therefore removed as well.

Copied or quoted articles must not be classified as templates. Duplicate pages are counted once, and
article prose is removed only if it appears on nearly every page of the host.

Null HTML is treated as empty and produces empty text. A page whose URL is null or has no host has
no template. Duplicate rows each get a result, and empty input produces empty output.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from hearthline.llm.batches import chunked_udf, sanitize_text
from hearthline.llm.page_outline import OUTLINE_TYPE, outline
from hearthline.llm.rows import join_lookup
from hearthline.operators.rows import evaluate_once
from hearthline.operators.skew import lookup_join
from hearthline.scratch import materialize, materialize_result

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
# Templates on at least this fraction of a host's pages are few enough to attach to all its pages.
# Rarer templates are joined by hash. This value affects only the physical plan, never the output.
COMMON_TEMPLATE_SHARE = 0.01


class TemplateThreshold(NamedTuple):
    """Minimum count and fraction of a host's distinct pages on which a template must appear."""

    pages: int
    share: float

    def holds(self, pages: Column, host_pages: Column) -> Column:
        return (pages >= self.pages) & (pages >= self.share * host_pages)


AROUND_ARTICLE_THRESHOLD = TemplateThreshold(pages=3, share=0.0)
WITHIN_ARTICLE_THRESHOLD = TemplateThreshold(pages=5, share=0.9)


def find_site_templates(
    pages: DataFrame,
    around_article: TemplateThreshold = AROUND_ARTICLE_THRESHOLD,
    within_article: TemplateThreshold = WITHIN_ARTICLE_THRESHOLD,
) -> DataFrame:
    """Find and materialise the site templates of pages with ``url`` and ``html`` columns.

    Returns one row per template: the ``host``, the subtree ``hash`` and the ``share`` of the host's
    pages that contain it. By default, a subtree outside the article only needs to appear on three
    pages, regardless of the host's size.
    """
    return materialize_result(
        pages.sparkSession,
        lambda: _find_recurring_subtrees(
            _subtree_hashes(pages), around_article, within_article
        ),
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, use_markup: bool = True
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``text`` and count of removed ``template_blocks``.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html``. Other columns are ignored.
        templates: Output of :func:`find_site_templates`. Computed from ``pages`` by default.
        use_markup: Whether to also remove blocks that the markup identifies as non-article content.
    """
    hashes = _subtree_hashes(pages)
    if templates is None:
        hashes = materialize(hashes)
        templates = materialize_result(
            pages.sparkSession,
            lambda: _find_recurring_subtrees(
                hashes, AROUND_ARTICLE_THRESHOLD, WITHIN_ARTICLE_THRESHOLD
            ),
        )
    joined = _outlines_with_templates(pages, hashes, templates)

    def get_block_indices(subtrees: Column) -> Column:
        ranges = transform(
            subtrees, lambda subtree: sequence(subtree.first, subtree.last)
        )
        return array_distinct(flatten(ranges))

    def build_text_excluding(indices_col: str) -> Column:
        excluded_indices = (
            concat(indices_col, "marked") if use_markup else col(indices_col)
        )
        retained_indices = array_except(
            transform("blocks", lambda _, index: index), excluded_indices
        )
        return array_join(
            transform(retained_indices, lambda index: get("blocks", index)), "\n"
        )

    matched_hashes = array_intersect("templates", "subtrees.hash")
    template_subtrees = F.filter(
        "subtrees", lambda subtree: array_contains("shared", subtree.hash)
    )
    cleaned = (
        joined.withColumn("shared", matched_hashes)
        .transform(evaluate_once, "shared")
        .withColumn("recurring", get_block_indices(template_subtrees))
        .withColumn(
            "surrounding",
            get_block_indices(
                F.filter(template_subtrees, lambda subtree: ~subtree.is_prose)
            ),
        )
        .withColumns(
            {
                "text": build_text_excluding("recurring"),
                "article": build_text_excluding("surrounding"),
            }
        )
    )
    # If most of a declared article recurs, the pages are near-duplicates of one article, so keep
    # its prose instead of treating it as a template.
    is_near_duplicate = col("declares_article") & (
        2 * length("text") < length("article")
    )
    text = when(is_near_duplicate, col("article")).otherwise(col("text"))
    removed_count = when(is_near_duplicate, size("surrounding")).otherwise(
        size("recurring")
    )
    return cleaned.select(
        "page_id", "url", text.alias("text"), removed_count.alias("template_blocks")
    )


def _subtree_hashes(pages: DataFrame) -> DataFrame:
    """Return the page and subtree hashes, without the text, of each page that has a host."""
    entries = transform("subtrees", lambda subtree: subtree.dropFields("first", "last"))
    outlines = _parse_outlines(pages.where(_extract_host() != ""))
    return outlines.select(
        "host", "source_hash", "content_hash", entries.alias("subtrees")
    )


def _find_recurring_subtrees(
    hashes: DataFrame,
    around_article: TemplateThreshold,
    within_article: TemplateThreshold,
) -> DataFrame:
    # Append a null sentinel to each page so the same aggregation also counts pages per host.
    entries = array_append("subtrees", lit(None))
    subtrees = hashes.select("host", "content_hash", inline(entries))
    counts = subtrees.groupBy("host", "hash", "is_prose").agg(
        count_distinct("content_hash").alias("pages")
    )
    min_pages = min(around_article.pages, within_article.pages)
    candidates = materialize(counts.where(col("pages") >= min_pages))
    host_counts = candidates.where(isnull("hash")).select(
        "host", col("pages").alias("host_pages")
    )
    pages = col("pages")
    host_pages = col("host_pages")
    is_template = when(
        col("is_prose"), within_article.holds(pages, host_pages)
    ).otherwise(around_article.holds(pages, host_pages))
    templates = lookup_join(
        candidates.where(isnotnull("hash")), host_counts, ["host"]
    ).where(is_template)
    return templates.select("host", "hash", (pages / host_pages).alias("share"))


def _outlines_with_templates(
    pages: DataFrame, hashes: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return page outlines with a ``templates`` array, a superset of the page's template hashes.

    The array size does not grow with the host's page count. The number of common templates is at
    most the mean number of subtrees per page divided by ``COMMON_TEMPLATE_SHARE``, and rare
    templates are attached only to the pages that contain them.
    """
    is_common = col("share") >= COMMON_TEMPLATE_SHARE
    common_templates = (
        templates.where(is_common)
        .groupBy("host")
        .agg(collect_list("hash").alias("common"))
    )
    subtrees = hashes.select(
        "host", "source_hash", explode("subtrees.hash").alias("hash")
    )
    matches = lookup_join(
        subtrees, templates.where(~is_common), ["host", "hash"], "semi"
    )
    rare_templates = matches.groupBy("source_hash").agg(
        collect_set("hash").alias("rare")
    )

    hosts = pages.select(_extract_host().alias("host"))
    source_hashes = pages.select(_source_hash().alias("source_hash"))
    joined = _parse_outlines(pages, "page_id", "url")
    joined = join_lookup(
        joined, materialize(rare_templates), ["source_hash"], probe=source_hashes
    )
    joined = join_lookup(joined, materialize(common_templates), ["host"], probe=hosts)
    return joined.withColumn(
        "templates", flatten(array_compact(array("common", "rare")))
    )


def _source_hash() -> Column:
    return xxhash64(_extract_host(), sanitize_text("html"))


def _extract_host() -> Column:
    return lower(regexp_extract(sanitize_text("url"), HOST_PATTERN, 1))


def _parse_outlines(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    def parse_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [outline(html) for html in html_batch.to_pylist()], OUTLINE_TYPE
        )

    outlines = chunked_udf(parse_batch, OUTLINE_TYPE)(sanitize_text("html"))
    join_keys = _extract_host().alias("host"), _source_hash().alias("source_hash")
    parsed = pages.select(*passthrough_cols, *join_keys, outlines.alias("outline"))
    return parsed.select(*passthrough_cols, "host", "source_hash", "outline.*")
