"""Main-text extraction by majority vote across the pages of a host.

Scoring a page in isolation is unreliable: next to a short article, any long block looks like the main content. Pages
on the same host share templates, so each page votes for the path of its best container and against its other
candidates. The votes are aggregated by host, and each page's text is extracted from the best winning path it contains.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgraph.llm.batches import split_batches
from newsgraph.llm.corpus import sanitize_text
from newsgraph.llm.html_page import Page
from newsgraph.llm.urls import url_host
from newsgraph.operators.materialise import materialise_as_table
from newsgraph.operators.skew import join_lookup


def _page_key() -> Column:
    return F.xxhash64("url", "html").alias("page")


def _emit_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per page and path. ``won`` flags the page's best path and is null for paths without text."""
    for batch in split_batches(batches, "html"):
        row_indices, paths, votes = [], [], []
        for row_index, page in enumerate(map(Page, batch["html"].to_pylist())):
            best_path = page.best_path()
            row_indices += [row_index] * len(page.scores)
            paths += page.scores
            votes += [
                path == best_path if score > 0 else None
                for path, score in page.scores.items()
            ]
        page_rows = batch.drop_columns("html").take(row_indices)
        yield page_rows.append_column("path", pa.array(paths)).append_column(
            "won", pa.array(votes, pa.bool_())
        )


def _select_consensus_paths(pages: DataFrame, min_votes: int) -> DataFrame:
    """For each ``page`` containing a winning path of its host, return the one with the top vote share as ``agreed``."""
    pages_with_host = pages.select(
        _page_key(), url_host("url").alias("host"), sanitize_text("html").alias("html")
    )
    schema = "page bigint, host string, path string, won boolean"
    votes = materialise_as_table(
        pages_with_host.filter("host != ''").mapInArrow(_emit_path_votes, schema)
    )
    winning_paths = (
        votes.groupBy("host", "path")
        .agg(
            F.count_if("won").alias("votes"),
            F.avg(F.col("won").cast("int")).alias("share"),
        )
        .filter((F.col("votes") >= min_votes) & (F.col("share") > 0.5))
    )
    top_path = F.max(F.struct("share", "votes", "path"))["path"].alias("agreed")
    return (
        join_lookup(votes, winning_paths, ["host", "path"])
        .groupBy("page")
        .agg(top_path)
    )


def extract_main_text(pages: DataFrame, min_votes: int = 3) -> DataFrame:
    """Extract the article from each page (``url``, ``html``), adding ``text``, ``content_path`` and ``by_consensus``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed; the
    article's own title is kept. Character references are decoded, whitespace within a block is collapsed, and each
    block is output on its own line. ``<br>`` also ends a block. A path wins if it is the best path for at least
    ``min_votes`` pages of a host and for a majority of the host's pages that have text at that path.

    Pages with no winning path or no host fall back to their own scores. Null HTML or a page without an article gives
    empty text, and long pages are never truncated. Duplicate rows each vote and are preserved, and empty input gives
    empty output. Existing columns with the same names as the outputs are overwritten.
    """
    output_columns = ["text", "content_path", "by_consensus"]

    @F.arrow_udf("text string, content_path string, by_consensus boolean")
    def extract(html_batch: pa.Array, consensus_paths: pa.Array) -> pa.Array:
        rows = []
        for html, consensus_path in zip(
            html_batch, consensus_paths.to_pylist(), strict=True
        ):
            page = Page(html.as_py())
            path = consensus_path if consensus_path in page.scores else page.best_path()
            rows.append((page.text(path), path, path == consensus_path))
        return pa.array(
            rows,
            pa.struct(
                zip(output_columns, [pa.string(), pa.string(), pa.bool_()], strict=True)
            ),
        )

    keyed_pages = pages.select(F.struct("*").alias("row"), _page_key())
    joined = join_lookup(
        keyed_pages, _select_consensus_paths(pages, min_votes), ["page"], "left"
    )
    passthrough = F.col("row").dropFields(*output_columns).alias("row")
    return joined.select(
        passthrough, extract(sanitize_text("row.html"), "agreed").alias("main")
    ).select("row.*", "main.*")
