"""Two-pass main-text extraction that uses per-host voting to find the article's DOM path in the site template.

Scoring a page in isolation picks the wrong container when the article is short and the comments are long. Most other
pages on the same host yield the right one, so the second pass extracts every page using its host's top paths.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    lower,
    regexp_extract,
    row_number,
    struct,
)

from tabwright.llm.batches import rebatch_by_bytes
from tabwright.llm.corpus import column, identified, sanitize_text
from tabwright.llm.html_page import Page
from tabwright.operators.joins import join_lookup

MIN_VOTES = 3
PATHS_PER_HOST = 8
_BLOCK_BYTES = 4 * 2**20
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Return (page_id, url, text) per row, with one article block per line and whitespace collapsed.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed. Each page uses its
    host's highest-ranked matching path, falling back to its own best container if none matches or the URL has no
    host. Null or boilerplate-only HTML yields empty text.
    """
    normalized_pages = identified(pages, id_column).select(
        column(id_column).cast("long").alias("page_id"),
        column(url_column).cast("string").alias("url"),
        regexp_extract(lower(sanitize_text(url_column)), _HOST_PATTERN, 1).alias(
            "host"
        ),
        sanitize_text(html_column).alias("html"),
    )

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, _BLOCK_BYTES, "html"):
            html_and_paths = zip(block["html"].to_pylist(), block["paths"].to_pylist())
            texts = pa.array(
                [Page(html).main_text(paths or ()) for html, paths in html_and_paths],
                pa.string(),
            )
            yield block.select(["page_id", "url"]).append_column("text", texts)

    with_paths = join_lookup(
        normalized_pages,
        select_top_paths(normalized_pages, min_votes),
        ["host"],
        ["page_id"],
    )
    return with_paths.drop("host").mapInArrow(
        extract_texts, "page_id long, url string, text string"
    )


def select_top_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, paths_per_host: int = PATHS_PER_HOST
) -> DataFrame:
    """Return each host's top paths with at least ``min_votes``, ordered by descending votes and then by path.

    Each (host, html) row is one vote. Votes are aggregated map-side, so shuffle size scales with paths, not pages.
    """

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = pa.array(
                [Page(html.as_py()).best_path() for html in batch["html"]], pa.string()
            )
            yield pa.record_batch({"host": batch["host"], "path": paths}).drop_null()

    votes = (
        pages.filter(col("host") != "")
        .select("host", "html")
        .mapInArrow(emit_votes, "host string, path string")
    )
    vote_counts = (
        votes.groupBy("host", "path").count().filter(col("count") >= min_votes)
    )
    rank = row_number().over(Window.partitionBy("host").orderBy(desc("count"), "path"))
    top_paths = vote_counts.withColumn("place", rank).filter(
        col("place") <= paths_per_host
    )
    return top_paths.groupBy("host").agg(
        array_sort(collect_list(struct("place", "path")))["path"].alias("paths")
    )
