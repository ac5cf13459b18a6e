"""Main text extraction from web pages using per-host majority voting.

Scoring a page in isolation is unreliable, because its comments may be longer than its article. Pages on a host share
templates, so each page votes for the DOM path of its best container. Votes are aggregated per host, and a second pass
extracts the text at the winning path. Only pages whose best path differs need an override, so there is no limit on
the number of pages or templates per host.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.llm.corpus import map_texts, sanitize_text
from aerosift.llm.page_layout import PageLayout
from aerosift.operators.joins import lookup_join, with_join_hint
from aerosift.storage.scratch import Workspace, materialize

MIN_VOTES = 2

_PAGE_KEY_TYPE = "struct<page_id: bigint, content_hash: bigint>"


def vote_on_paths(pages: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return each ``host`` and winning ``path``, with its ``votes`` and the number of host ``pages`` containing it.

    A path wins if it scores best on at least ``min_votes`` pages and on a majority of the pages that contain it.
    """
    with Workspace(pages.sparkSession) as work:
        return materialize(
            _select_winning_paths(work.store(_compute_page_votes(pages)), min_votes)
        )


def extract_main_text(
    pages: DataFrame, winning_paths: DataFrame | None = None
) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url``, ``text`` and its DOM ``path``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed. Character references are
    decoded, whitespace within a block is collapsed to one space, and blocks are joined with newlines. Null or empty
    HTML produces empty text. A page with no host, or with none of its host's winning paths, falls back to its own best
    container. If several winning paths match, the one with the highest smoothed vote share is used, with ties broken
    by code point order. Duplicate rows each vote and each produce a result. Pages are parsed in full regardless of
    length, other columns are ignored, and empty input produces an empty result. Pass ``winning_paths`` to reuse the
    result of an earlier :func:`vote_on_paths` call.
    """
    id_columns = F.col("page_id").cast("bigint"), F.col("url").cast("string")
    rows = pages.select(*id_columns, _page_key(), sanitize_text("html"))
    with Workspace(pages.sparkSession) as work:
        page_votes = work.store(_compute_page_votes(pages))
        winning_paths = (
            _select_winning_paths(page_votes, MIN_VOTES)
            if winning_paths is None
            else winning_paths
        )
        joined = lookup_join(
            rows, _find_path_overrides(page_votes, winning_paths, work), ["page"]
        )
    return map_texts(
        joined.drop("page"),
        _extract_batch,
        "page_id bigint, url string, text string, path string",
    )


def _page_key() -> Column:
    """Build a join key that works even when page ids are null or duplicated."""
    content_hash = F.xxhash64("url", "html").alias("content_hash")
    return F.struct(
        F.col("page_id").cast("bigint").alias("page_id"), content_hash
    ).alias("page")


def _host() -> Column:
    hostname = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(hostname), F.lit("")).alias("host")


def _hash_host_path(path: Column) -> Column:
    """Hash the host and DOM path into a 64-bit key."""
    return F.xxhash64("host", path)


def _compute_page_votes(pages: DataFrame) -> DataFrame:
    """Return the ``best`` path and all path hashes (``candidates``) for each ``page`` with a ``host`` and prose."""
    rows = pages.select(_page_key(), _host(), sanitize_text("html")).filter(
        "host IS NOT NULL"
    )
    scored = map_texts(
        rows,
        _score,
        f"page {_PAGE_KEY_TYPE}, host string, best string, paths array<string>",
    )
    return (
        scored.filter("best IS NOT NULL")
        .withColumn("candidates", F.transform("paths", _hash_host_path))
        .drop("paths")
    )


def _explode_candidates(page_votes: DataFrame) -> DataFrame:
    return page_votes.select(
        "page", "host", "best", F.explode("candidates").alias("candidate")
    )


def _select_winning_paths(page_votes: DataFrame, min_votes: int) -> DataFrame:
    votes = page_votes.groupBy("host", F.col("best").alias("path")).agg(
        F.count("*").alias("votes")
    )
    page_counts = (
        _explode_candidates(page_votes)
        .groupBy("candidate")
        .agg(F.count("*").alias("pages"))
    )
    stats = votes.filter(F.col("votes") >= min_votes).join(
        page_counts, _hash_host_path(F.col("path")) == F.col("candidate")
    )
    return stats.filter("2 * votes > pages").drop("candidate")


def _find_path_overrides(
    page_votes: DataFrame, winning_paths: DataFrame, work: Workspace
) -> DataFrame:
    """Return each ``page`` whose host-level ``winning_path`` differs from its own best path."""
    uncertainty = (1 - F.col("votes") / (F.col("pages") + 1)).alias("doubt")
    ranked = with_join_hint(
        work.store(
            winning_paths.select(
                _hash_host_path(F.col("path")).alias("candidate"), uncertainty, "path"
            )
        )
    )
    matches = _explode_candidates(page_votes).join(ranked, "candidate")
    selected = matches.groupBy("page", "best").agg(
        F.min(F.struct("doubt", "path"))["path"].alias("winning_path")
    )
    return selected.filter("winning_path != best").drop("best")


def _score(batch: pa.RecordBatch) -> dict[str, list]:
    scored: dict[str, list] = {"best": [], "paths": []}
    for page in map(PageLayout, batch["text"].to_pylist()):
        best = page.best_container()
        scored["best"].append(page.paths[best] if page.scores[best] else None)
        scored["paths"].append(list(set(page.paths.values())))
    return scored


def _extract_batch(batch: pa.RecordBatch) -> dict[str, list]:
    extracted: dict[str, list] = {"text": [], "path": []}
    for winning_path, page in zip(
        batch["winning_path"].to_pylist(), map(PageLayout, batch["text"].to_pylist())
    ):
        container = page.best_container(winning_path)
        extracted["text"].append(page.text_of(container))
        extracted["path"].append(page.paths[container])
    return extracted
