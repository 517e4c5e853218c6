"""Select the most viewed articles as targets and track changes in their rankings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagejury.operators.categories import articles, links_of_type
from pagejury.operators.ordering import with_row_number
from pagejury.operators.ranking import get_top_n_per_group
from pagejury.scratch import pin

DEFAULT_CATEGORY = "Living_people"
DEFAULT_TOP_N = 10_000
PERSON_ENTITY_TYPE = 1


@dataclass(frozen=True)
class Selection:
    """Criteria for selecting target articles, and the entity type to tag them with."""

    category: str = DEFAULT_CATEGORY
    top_n: int = DEFAULT_TOP_N
    entity_type: int = PERSON_ENTITY_TYPE


def get_popularity_order() -> list[Column]:
    """Return the sort order: view count descending, with ties broken by the lower page id."""
    return [F.desc("view_count"), F.asc("page_id")]


def attach_views(members: DataFrame, view_totals: DataFrame) -> DataFrame:
    """Join members to their total views. Members without a total are dropped; zeros are kept."""
    return members.join(view_totals, "page_id")


def top_targets(
    page_views: DataFrame, n: int = DEFAULT_TOP_N, entity_type: int = PERSON_ENTITY_TYPE
) -> DataFrame:
    """Return the ``n`` most viewed pages. Each task keeps its top ``n``, avoiding a global sort."""
    return (
        page_views.orderBy(*get_popularity_order())
        .limit(n)
        .withColumn("entity_type", F.lit(entity_type))
    )


def get_top_n_per_category(
    categorylinks: DataFrame,
    linktarget: DataFrame,
    pages: DataFrame,
    view_totals: DataFrame,
    n: int,
) -> DataFrame:
    """Return each category's ``n`` most viewed articles and its count of members with view data."""
    article_views = view_totals.join(articles(pages), "page_id", "left_semi")
    members = pin(attach_views(links_of_type(categorylinks), article_views))
    top_members = get_top_n_per_group(
        members, ["lt_id"], get_popularity_order(), n, "view_rank", "member_count"
    )
    # Filter out unknown categories last, once large categories have been reduced to n rows.
    matched = top_members.join(linktarget, "lt_id", "left_semi")
    return matched.select("lt_id", "view_rank", "page_id", "view_count", "member_count")


def compute_monthly_churn(monthly_views: DataFrame, n: int) -> DataFrame:
    """Label the pages that ``entered``, ``stayed`` in or ``left`` the top ``n`` each month."""
    ranked = get_top_n_per_group(
        monthly_views, ["ds"], get_popularity_order(), n, "place"
    )
    # Emit each rank twice: for its own month and as the next month's previous rank.
    stacked = ranked.selectExpr(
        "page_id",
        "stack(2, ds, place, NULL, add_months(ds, 1), NULL, place) "
        "AS (ds, view_rank, previous_rank)",
    )
    pages = stacked.groupBy("ds", "page_id").agg(
        F.max("view_rank").alias("view_rank"),
        F.max("previous_rank").alias("previous_rank"),
    )
    # This window stays small: each month has at most 2 * n rows at this point.
    has_ranking = F.count("view_rank").over(Window.partitionBy("ds")) > 0
    movement = (
        F.when(F.col("view_rank").isNull(), "left")
        .when(F.col("previous_rank").isNull(), "entered")
        .otherwise("stayed")
    )
    return pages.withColumn("movement", F.when(has_ranking, movement)).filter(
        "movement IS NOT NULL"
    )


def compute_view_trends(targets: DataFrame, monthly_views: DataFrame) -> DataFrame:
    """Compute zero-filled monthly views, growth, three-month mean and running total per target."""
    calendar = monthly_views.selectExpr(
        "sequence(min(ds), max(ds), INTERVAL 1 MONTH)"
    ).scalar()
    target_ids = targets.select("page_id")
    date_spine = target_ids.withColumn("months", calendar).select(
        "page_id",
        F.explode("months").alias("ds"),
        F.lit(0).cast("long").alias("view_count"),
    )
    series = (
        date_spine.unionByName(monthly_views.join(target_ids, "page_id", "left_semi"))
        .repartition("page_id")
        .groupBy("page_id", "ds")
        .agg(F.sum("view_count").alias("view_count"))
    )
    page_window = Window.partitionBy("page_id").orderBy("ds")
    previous_views = F.lag("view_count").over(page_window)
    return series.withColumns(
        {
            "growth": F.try_divide(
                F.col("view_count") - previous_views, previous_views
            ),
            "moving_mean": F.avg("view_count").over(page_window.rowsBetween(-2, 0)),
            "running_total": F.sum("view_count").over(page_window),
        }
    )


def compute_project_rank_shift(
    lines: DataFrame, members: DataFrame, project: str, n: int
) -> DataFrame:
    """Rank members by views overall and within ``project``, keeping those in either top ``n``."""
    views = F.zeroifnull("view_count")
    view_totals = lines.groupBy("page_id").agg(
        F.sum(views).alias("all_views"),
        F.sum(F.when(F.col("project") == project, views)).alias("home_views"),
    )
    views_by_scope = (
        view_totals.join(members, "page_id", "left_semi")
        .selectExpr(
            "page_id",
            "stack(2, 'all', all_views, 'home', home_views) AS (scope, views)",
        )
        .filter("views IS NOT NULL")
        .withColumn("falling", -F.col("views"))
    )
    ranked = with_row_number(views_by_scope, ["scope"], ["falling", "page_id"], "rank")
    pages = ranked.groupBy("page_id").agg(
        *(
            F.max(F.when(F.col("scope") == scope, F.col(metric))).alias(
                f"{scope}_{metric}"
            )
            for metric in ("views", "rank")
            for scope in ("all", "home")
        )
    )
    in_all = F.col("all_rank") <= n
    in_home = F.col("home_rank") <= n
    listed_in = (
        F.when(in_all & in_home, "both")
        .when(in_all, "all_only")
        .when(in_home, "home_only")
    )
    return pages.withColumn("listed_in", listed_in).filter("listed_in IS NOT NULL")


def merge_redirect_views(view_totals: DataFrame, redirects: DataFrame) -> DataFrame:
    """Add each resolved redirect's views to its final page and drop all redirect rows."""
    is_redirect = F.col("resolution").isNotNull()
    views = F.col("view_count")
    attributed_views = view_totals.join(redirects, "page_id", "left").select(
        F.when(is_redirect, F.col("final_page_id"))
        .otherwise(F.col("page_id"))
        .alias("page_id"),
        F.when(is_redirect, 0).otherwise(views).alias("own_views"),
        F.when(is_redirect, views).otherwise(0).alias("redirect_views"),
        views,
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("own_views", "redirect_views", "view_count")
    ]
    return attributed_views.filter("page_id IS NOT NULL").groupBy("page_id").agg(*sums)
