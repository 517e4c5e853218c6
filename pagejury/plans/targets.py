"""Queries for category membership and target selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagejury import schemas
from pagejury.jobs import pageviews
from pagejury.operators import categories, targets
from pagejury.operators.redirects import resolve_redirects
from pagejury.operators.targets import (
    DEFAULT_CATEGORY,
    DEFAULT_TOP_N,
    PERSON_ENTITY_TYPE,
    Selection,
)
from pagejury.operators.views import total_views
from pagejury.plans.inputs import Inputs
from pagejury.plans.traffic import DEFAULT_PROJECT
from pagejury.scratch import pin
from pagejury.sources.warehouse import Warehouse


def top_targets(
    spark: SparkSession,
    data_dir: str,
    category: str = DEFAULT_CATEGORY,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Select a category's most viewed articles in one pass, without writing any tables."""
    return (
        Inputs(spark, data_dir)
        .most_viewed(Selection(category, top_n))
        .drop("page_title")
    )


def rebuild_category_targets(
    spark: SparkSession,
    data_dir: str,
    category: str = DEFAULT_CATEGORY,
    top_n: int = 1000,
    entity_type: int = PERSON_ENTITY_TYPE,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite the total views table, then rebuild the target table from the stored tables."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    warehouse.table(schemas.TOTAL_VIEWS).replace(inputs.total_views())
    return pageviews.rebuild_targets(
        warehouse, inputs, Selection(category, top_n, entity_type)
    )


def category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that are direct members of each category."""
    return categories.category_members(*Inputs(spark, data_dir).category_tables())


def top_pages_per_category(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most viewed articles in each category."""
    inputs = Inputs(spark, data_dir)
    return targets.get_top_n_per_category(
        *inputs.category_tables(), inputs.total_views(), top_n
    )


def monthly_target_churn(
    spark: SparkSession,
    data_dir: str,
    category: str = DEFAULT_CATEGORY,
    top_n: int = 1000,
) -> DataFrame:
    """Report which pages would enter, stay in or leave a target list rebuilt each month."""
    inputs = Inputs(spark, data_dir)
    members_df = inputs.members(category).select("page_id")
    return targets.compute_monthly_churn(
        inputs.monthly_views().join(members_df, "page_id"), top_n
    )


def target_view_trends(
    spark: SparkSession,
    data_dir: str,
    category: str = DEFAULT_CATEGORY,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each target's monthly views with growth rate, moving average and running total."""
    inputs = Inputs(spark, data_dir)
    monthly_df = pin(inputs.monthly_views())
    candidates_df = targets.attach_views(
        inputs.members(category), total_views(monthly_df)
    )
    return targets.compute_view_trends(
        pin(targets.top_targets(candidates_df.drop("page_title"), top_n)), monthly_df
    )


def cross_project_rank_shift(
    spark: SparkSession,
    data_dir: str,
    project: str = DEFAULT_PROJECT,
    category: str = DEFAULT_CATEGORY,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Measure how page ID collisions across wikis distort the target ranking by views."""
    inputs = Inputs(spark, data_dir)
    members_df = inputs.members(category)
    return targets.compute_project_rank_shift(
        inputs.clean_lines(), members_df, project, top_n
    )


def category_tree_depths(
    spark: SparkSession, data_dir: str, root: str = "Contents"
) -> DataFrame:
    """Traverse the category tree from ``root`` and return each category's depth and parent."""
    edges_df = categories.subcategory_edges(*Inputs(spark, data_dir).category_tables())
    return categories.descendants(edges_df, root)


def deep_category_targets(
    spark: SparkSession,
    data_dir: str,
    root: str = "Performers",
    top_n: int = DEFAULT_TOP_N,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite the table of targets selected from a category and all its subcategories."""
    inputs = Inputs(spark, data_dir)
    members_df = categories.recursive_members(*inputs.category_tables(), root)
    targets_df = targets.top_targets(
        targets.attach_views(members_df, inputs.total_views()), top_n
    )
    return Warehouse.at(spark, out_dir).table(schemas.DEEP_TARGETS).replace(targets_df)


def targets_with_redirect_views(
    spark: SparkSession,
    data_dir: str,
    category: str = DEFAULT_CATEGORY,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Select targets after attributing views of redirects (e.g. former names) to their articles."""
    inputs = Inputs(spark, data_dir)
    redirects_df = resolve_redirects(inputs.dump_pages("title", "redirect_title"))
    merged_views_df = targets.merge_redirect_views(inputs.total_views(), redirects_df)
    candidates_df = targets.attach_views(
        inputs.members(category).select("page_id"), merged_views_df
    )
    return targets.top_targets(candidates_df, top_n).drop("entity_type")
