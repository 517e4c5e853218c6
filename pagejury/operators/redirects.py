"""Resolve redirects to their final content pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury.operators.skew import skew_join
from pagejury.scratch import pin


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """Return the resolution status, final page and hop count of each redirect.

    ``pages`` must have the columns ``page_id, title, redirect_title``.

    Uses pointer jumping: each iteration advances every unresolved redirect to its target's
    current target, so a chain of n pages takes log2(n) iterations. A terminating chain has a page
    at every distance from its end, so if an iteration resolves nothing, only cycles remain.
    """
    pointers = pin(_get_first_hops(pin(pages)))
    finished = pointers.filter("resolution IS NOT NULL")
    pending = pointers.filter("resolution IS NULL")
    pending_count = pending.count()
    previous_count = None
    while pending_count not in (0, previous_count):
        pointers = pin(_advance_redirects(pending, finished.unionByName(pending)))
        finished = finished.unionByName(pointers.filter("resolution IS NOT NULL"))
        pending = pointers.filter("resolution IS NULL")
        pending_count, previous_count = pending.count(), pending_count

    return finished.unionByName(pending).selectExpr(
        "page_id",
        "coalesce(resolution, 'loop') AS resolution",
        "if(resolution = 'resolved', reached, NULL) AS final_page_id",
        "CAST(if(resolution = 'resolved', hops, NULL) AS INT) AS hops",
    )


def _get_first_hops(pages: DataFrame) -> DataFrame:
    """Return each redirect's direct target, using the lowest page id for duplicate titles."""
    destinations = pages.groupBy("title").agg(
        F.min("page_id").alias("reached"),
        F.min_by(F.isnull("redirect_title"), "page_id").alias("holds_text"),
    )
    redirects = pages.filter("redirect_title IS NOT NULL").selectExpr(
        "page_id", "redirect_title AS title"
    )
    hops = skew_join(
        redirects, destinations, ["title"], spread_by="page_id", how="left"
    )
    return hops.selectExpr(
        "page_id",
        "reached",
        "1L AS hops",
        "CASE WHEN reached IS NULL THEN 'broken' WHEN holds_text THEN 'resolved' END AS resolution",
    )


def _advance_redirects(pending: DataFrame, pointers: DataFrame) -> DataFrame:
    next_hops = pointers.selectExpr(
        "page_id AS reached", "struct(reached, hops, resolution) AS next"
    )
    return skew_join(pending, next_hops, ["reached"], spread_by="page_id").selectExpr(
        "page_id", "next.reached", "hops + next.hops AS hops", "next.resolution"
    )
