"""Main-text extraction from HTML using per-host consensus.

In isolation, a long notice or comment thread can be mistaken for a page's short article. Pages on
the same host share templates, so each page votes for the path of its best container, generalized to
tags and leading class names. Text is then extracted from the page's top-voted path on that host.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.columns import (
    ColumnOrName,
    prevent_inlining,
    unique_column_name,
)
from civiclake.llm.page_outline import PageOutline
from civiclake.llm.texts import map_text_chunks, utf8
from civiclake.operators.joins import lookup_join
from civiclake.sources.scratch import materialize

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_PATH_VOTE_SCHEMA = (
    "struct<choice: string, is_part: boolean, candidates: array<string>>"
)
_MIN_VOTES = 2


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(""))


def find_consensus_paths(
    pages: DataFrame,
    *,
    min_votes: int = _MIN_VOTES,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the ``paths`` with at least ``min_votes`` votes per ``host``, most votes first.

    Votes are partially aggregated before the shuffle. Ties are broken by descending path, which
    ranks a container ahead of its ancestors. Pages with no host or no text do not vote.
    """
    vote_counts = _count_path_votes(
        _extract_path_votes(pages, url_column, html_column), min_votes
    )
    ranked_paths = F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False)
    return vote_counts.groupBy("host").agg(ranked_paths["path"].alias("paths"))


def with_main_text(
    pages: DataFrame,
    paths: DataFrame | None = None,
    output: str = "text",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add an ``output`` column with each page's main text, stripped of boilerplate.

    ``paths`` is a result of :func:`find_consensus_paths`; by default, votes come from ``pages``. A
    page with a null URL or none of its host's paths falls back to its own best container. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. Null, empty and boilerplate-only pages produce an empty string. All rows are kept,
    including duplicates.

    A host may have any number of templates, since a page joins only to the votes for its own paths.
    Pages are not shuffled when the consensus overrides few of them; otherwise they shuffle once.
    """
    page_votes = materialize(_extract_path_votes(pages, url_column, html_column))
    if paths is None:
        ranked_paths = _count_path_votes(page_votes, _MIN_VOTES).withColumnRenamed(
            "votes", "priority"
        )
    else:
        exploded_paths = paths.select(
            "host", F.posexplode("paths").alias("place", "path")
        )
        ranked_paths = exploded_paths.select(
            "host", "path", (-F.col("place")).alias("priority")
        )
    join_key = unique_column_name("page", pages)
    override_col = unique_column_name("winner", pages)

    def extract(htmls: pa.Array, override_paths: pa.Array) -> pa.Array:
        texts = (
            _outline(html.as_py()).main_text([path.as_py()] if path.is_valid else ())
            for html, path in zip(htmls, override_paths)
        )
        return pa.array(texts, pa.string(), size=len(htmls))

    with_overrides = lookup_join(
        pages.withColumn(join_key, _page_key(url_column, html_column)),
        _find_path_overrides(page_votes, ranked_paths).toDF(join_key, override_col),
        [join_key],
        spread_by=[url_column, html_column],
        how="left",
    )
    text = F.arrow_udf(extract, "string")(utf8(html_column), override_col)
    return with_overrides.withColumn(output, text).drop(join_key, override_col)


def _extract_path_votes(
    pages: DataFrame, url_column: str, html_column: str
) -> DataFrame:
    """Extract the best path (``choice``) and all ``candidates`` for each page with a host."""

    def compute_votes(htmls: list[bytes]) -> list[tuple]:
        return [
            (
                outline.best_path(),
                outline.best_is_one_of_several_parts(),
                outline.paths(),
            )
            for outline in map(_outline, htmls)
        ]

    page_votes = pages.where(extract_host(url_column).isNotNull()).select(
        extract_host(url_column).alias("host"),
        _page_key(url_column, html_column).alias("page"),
        prevent_inlining(
            map_text_chunks(html_column, compute_votes, _PATH_VOTE_SCHEMA)
        ).alias("ballot"),
    )
    # A unique row ID distributes even duplicate pages across the buckets of a salted join.
    row_id = F.monotonically_increasing_id().alias("serial")
    return page_votes.select("host", "page", "ballot.*", row_id)


def _count_path_votes(page_votes: DataFrame, min_votes: int) -> DataFrame:
    best_paths = page_votes.select("host", F.col("choice").alias("path")).dropna()
    vote_counts = best_paths.groupBy("host", "path").agg(F.count("*").alias("votes"))
    return vote_counts.where(F.col("votes") >= min_votes)


def _find_path_overrides(page_votes: DataFrame, ranked_paths: DataFrame) -> DataFrame:
    """Return the top-priority ``path`` per ``page``, unless it matches the default extraction."""
    candidates = page_votes.withColumn("path", F.explode("candidates")).drop(
        "candidates"
    )
    ranked_candidates = lookup_join(
        candidates, ranked_paths, ["host", "path"], spread_by=["serial"]
    )
    top_path = F.max(F.struct("priority", "path"))["path"].alias("path")
    selected_paths = ranked_candidates.groupBy("page", "choice", "is_part").agg(
        top_path
    )
    needs_override = (F.col("path") != F.col("choice")) | F.col("is_part")
    return selected_paths.where(needs_override).select("page", "path")


def _page_key(url_column: str, html_column: str) -> Column:
    """Hash the host and HTML, the only page inputs that affect the extracted text."""
    host = F.concat(extract_host(url_column), F.lit("/")).cast("binary")
    return F.unhex(F.sha2(F.concat(host, utf8(html_column)), 256))


def _outline(html: bytes) -> PageOutline:
    return PageOutline(html.decode(errors="replace"))
