"""Case-insensitive prefix search on verdict titles."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury.operators.ranking import get_top_n_per_group
from pagejury.operators.skew import skew_join
from pagejury.operators.verdicts import filter_by_dimension
from pagejury.scratch import pin


def search_titles(
    verdicts: DataFrame, term: str, dimension: str | None = None, literal: bool = False
) -> DataFrame:
    """Return the verdicts whose title starts with ``term``. An empty term matches nothing.

    Unless ``literal`` is set, ``_`` matches one character, ``%`` matches zero or more, and
    a backslash escapes the next character.
    """
    if not term:
        return verdicts.limit(0)
    if literal:
        pattern = _escape_like_pattern(term)
    else:
        pattern = re.sub(
            r"\\(.?)",
            lambda match: _escape_like_pattern(match[1] or "\\"),
            term,
            flags=re.DOTALL,
        )
    is_match = F.like(F.lower("title"), F.lower(F.lit(f"{pattern}%")))
    return filter_by_dimension(verdicts, dimension).filter(is_match)


def search_titles_batch(
    verdicts: DataFrame, terms: DataFrame, dimension: str | None = None
) -> DataFrame:
    """Match each distinct ``term``, as a literal prefix, against the verdict titles.

    Titles are exploded into one prefix per distinct term length, which allows an equi-join.
    """
    search_terms = pin(
        terms.filter("term <> ''").selectExpr("term", "lower(term) AS start").distinct()
    )
    term_lengths = search_terms.agg(F.collect_set(F.length("start"))).scalar()
    prefixes = (
        filter_by_dimension(verdicts, dimension)
        .select(
            "id",
            "title",
            "canceled",
            F.lower("title").alias("typed"),
            term_lengths.alias("sizes"),
        )
        .withColumn("size", F.explode(F.expr("filter(sizes, n -> n <= length(typed))")))
        .select(F.left("typed", "size").alias("start"), "id", "title", "canceled")
    )
    matches = skew_join(prefixes, search_terms, ["start"], spread_by="id")
    return matches.select("term", "id", "title", "canceled")


def suggestions(
    title_views: DataFrame, max_prefix_length: int = 4, top_n: int = 10
) -> DataFrame:
    """Return the most viewed titles for each prefix of up to ``max_prefix_length`` characters."""
    titles = pin(title_views.filter("title <> ''").select("title", "view_count"))
    prefixes = (
        titles.withColumn("typed", F.lower("title"))
        .withColumn("size", F.explode(F.lit(list(range(1, max_prefix_length + 1)))))
        .filter("size <= length(typed)")
        .select(F.left("typed", "size").alias("typed_text"), "title", "view_count")
    )
    order_by = [F.desc("view_count"), "title"]
    return get_top_n_per_group(
        prefixes, ["typed_text"], order_by, top_n, "suggestion_rank", "match_count"
    )


def _escape_like_pattern(text: str) -> str:
    """Spark's LIKE accepts a backslash only before its three special characters."""
    return re.sub(r"[\\%_]", r"\\\g<0>", text)
