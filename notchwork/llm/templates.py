"""Extract the main text of web pages by removing site template boilerplate.

Menus, notices and footers that cannot be identified by tag or class can still be detected because they
repeat across the pages of a host. Each page is parsed once, its element subtrees are hashed, Spark counts
the hashes per host, and frequently repeated subtrees are removed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from notchwork.llm.columns import attach, indices, unused_column_name, text_or_empty
from notchwork.llm.html_blocks import parse_page
from notchwork.llm.scratch import store
from notchwork.llm.urls import extract_host
from notchwork.operators.joins import lookup_join

_SUBTREE_TYPE = pa.struct(
    {
        "hash": pa.int64(),
        "first": pa.int32(),
        "last": pa.int32(),
        "in_article": pa.bool_(),
    }
)
_PAGE_TYPE = pa.struct(
    {"blocks": pa.list_(pa.string()), "subtrees": pa.list_(_SUBTREE_TYPE)}
)


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count (``pages``) and fraction (``share``) of a host's pages a template subtree must appear on."""

    pages: int
    share: float


def extract_main_text(
    pages: DataFrame,
    default_threshold: TemplateThreshold = TemplateThreshold(3, 0.5),
    article_threshold: TemplateThreshold = TemplateThreshold(5, 0.8),
) -> DataFrame:
    """Replace ``html`` with ``text`` and ``n_template_blocks``, the number of template blocks removed.

    Requires a ``url`` column. The text excludes the site template and any boilerplate identified by the
    markup itself. Blocks are in page order, one per line, with character references decoded and whitespace
    collapsed. Subtrees inside a marked article must meet the stricter ``article_threshold``; all others use
    ``default_threshold``. Pages with identical text are counted once, so duplicates do not cause an article
    to be classified as template. Null or empty HTML yields empty text, and a page without a host has no template.
    """

    @F.arrow_udf(from_arrow_type(_PAGE_TYPE))
    def parse_html(htmls: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([parse_page(html.as_py())], _PAGE_TYPE) for html in htmls]
        )

    page_col_name = unused_column_name(pages)
    page = F.col(page_col_name)
    host = extract_host(text_or_empty("url"))
    parsed_df = store(
        pages.withColumn(page_col_name, parse_html(text_or_empty("html"))).drop("html")
    )
    templates_df = _find_templates(
        parsed_df.select(host.alias("host"), f"{page_col_name}.*"),
        default_threshold,
        article_threshold,
    )

    # This column is reused: it holds the template's subtree keys, then its block indices, and finally their count.
    template_col = F.col("n_template_blocks")
    subtrees = page["subtrees"]
    template_indices = _find_template_blocks(
        template_col,
        F.transform(subtrees, _subtree_key),
        subtrees["first"],
        subtrees["last"],
    )
    content_blocks = F.transform(
        F.array_except(indices(F.size(page["blocks"])), template_col),
        lambda i: page["blocks"][i],
    )
    return (
        attach(parsed_df, host, store(templates_df.toDF("key", "n_template_blocks")))
        .withColumn("n_template_blocks", template_indices)
        .withColumns(
            {
                "text": F.concat_ws("\n", content_blocks),
                "n_template_blocks": F.size(template_col).cast("long"),
            }
        )
        .drop(page_col_name)
    )


def _find_templates(
    parsed_df: DataFrame,
    default_threshold: TemplateThreshold,
    article_threshold: TemplateThreshold,
) -> DataFrame:
    """Return each host's template subtree keys, at most its average subtrees per page divided by ``share``."""
    distinct_pages = (
        parsed_df.where(F.col("host") != "")
        .groupBy("host", F.xxhash64("blocks"))
        .agg(
            F.min(F.array_distinct(F.transform("subtrees", _subtree_key))).alias(
                "subtrees"
            )
        )
    )
    distinct_pages = store(distinct_pages.select("host", "subtrees"))
    page_counts = distinct_pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    subtree_counts = (
        distinct_pages.select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )

    def meets_threshold(threshold: TemplateThreshold) -> Column:
        return (F.col("count") >= threshold.pages) & (
            F.col("count") / F.col("n_pages") >= threshold.share
        )

    return (
        lookup_join(
            subtree_counts.where(
                F.col("count") >= min(default_threshold.pages, article_threshold.pages)
            ),
            page_counts,
            "host",
        )
        .where(
            F.when(
                F.col("subtree") % 2 != 0, meets_threshold(article_threshold)
            ).otherwise(meets_threshold(default_threshold))
        )
        .groupBy("host")
        .agg(F.collect_list("subtree").alias("subtrees"))
    )


def _find_template_blocks(
    template_keys: Column,
    subtree_keys: Column,
    first_blocks: Column,
    last_blocks: Column,
) -> Column:
    """Return the indices of a page's blocks that are inside a template subtree, avoiding an all-pairs comparison."""

    def find_covered_blocks(
        template: pa.Array, keys: pa.Array, first: pa.Array, last: pa.Array
    ) -> np.ndarray:
        is_template = pc.is_in(keys, template)
        starts = first.filter(is_template).to_numpy()
        ends = last.filter(is_template).to_numpy() + 1
        end_counts = np.bincount(ends)
        return np.flatnonzero(
            np.cumsum(np.bincount(starts, minlength=len(end_counts)) - end_counts)
        )

    @F.arrow_udf("array<int>")
    def find_blocks_udf(
        templates: pa.Array, keys: pa.Array, first: pa.Array, last: pa.Array
    ) -> pa.Array:
        pages = (
            [column.values for column in page]
            for page in zip(templates, keys, first, last, strict=True)
        )
        return pa.array(
            [[] if page[0] is None else find_covered_blocks(*page) for page in pages],
            pa.list_(pa.int32()),
        )

    return find_blocks_udf(template_keys, subtree_keys, first_blocks, last_blocks)


def _subtree_key(subtree: Column) -> Column:
    """Pack the subtree's hash and ``in_article`` flag (low bit) into a long, which Spark deduplicates in linear time."""
    return F.shiftleft(subtree["hash"], 1) + subtree["in_article"].cast("long")
