"""Resolve category membership for articles."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury.functions.text import decode_title, display_title
from pagejury.operators.skew import skew_join
from pagejury.scratch import pin, create_scratch_folder

ARTICLE_NAMESPACE = 0
CATEGORY_NAMESPACE = 14

# Maximum number of ids for one category to push down as a filter on the categorylinks scan.
_MAX_PUSHED_IDS = 100


def articles(pages: DataFrame, namespace: int = ARTICLE_NAMESPACE) -> DataFrame:
    """Return ``page_id`` and ``page_title`` for the pages in ``namespace``."""
    return pages.filter(F.col("page_namespace") == namespace).select(
        "page_id", "page_title"
    )


def links_of_type(categorylinks: DataFrame, link_type: str = "page") -> DataFrame:
    """Return ``page_id`` and ``lt_id`` for the category links of the given type."""
    links = categorylinks.filter(F.col("cl_type") == link_type)
    return links.selectExpr("cl_from AS page_id", "cl_target_id AS lt_id")


def linked_pages(
    categorylinks: DataFrame, linktarget: DataFrame, category: str
) -> DataFrame:
    """Return the ``page_id`` of every page linking to ``category``, one row per link."""
    links = links_of_type(categorylinks)
    # Compare bytes rather than decoded text to allow predicate pushdown.
    matching_targets = linktarget.filter(
        F.col("lt_title") == F.lit(category.encode())
    ).select("lt_id")
    target_ids = [row.lt_id for row in matching_targets.take(_MAX_PUSHED_IDS + 1)]
    if len(target_ids) <= _MAX_PUSHED_IDS:
        return links.filter(F.col("lt_id").isin(target_ids)).select("page_id")
    return skew_join(links, matching_targets, ["lt_id"], spread_by="page_id").select(
        "page_id"
    )


def direct_members(
    categorylinks: DataFrame, linktarget: DataFrame, pages: DataFrame, category: str
) -> DataFrame:
    """Return the articles directly in ``category``, without duplicates."""
    linked_ids = linked_pages(categorylinks, linktarget, category)
    return articles(pages).join(linked_ids, "page_id", "left_semi")


def category_members(
    categorylinks: DataFrame, linktarget: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the articles directly in each category, with readable article and category titles."""
    category_names = linktarget.select(
        "lt_id", decode_title(F.col("lt_title")).alias("category")
    )
    named_links = skew_join(
        links_of_type(categorylinks), category_names, ["lt_id"], spread_by="page_id"
    )
    return named_links.join(articles(pages), "page_id").select(
        "lt_id", "page_id", "category", display_title().alias("display_title")
    )


def subcategory_edges(
    categorylinks: DataFrame, linktarget: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the category graph as an edge list of ``parent`` and ``category`` titles."""
    parents = _link_target_titles(linktarget).withColumnRenamed("category", "parent")
    links = skew_join(
        links_of_type(categorylinks, "subcat"), parents, ["lt_id"], spread_by="page_id"
    )
    children = articles(pages, CATEGORY_NAMESPACE).withColumnRenamed(
        "page_title", "category"
    )
    return links.join(children, "page_id").select("parent", "category")


def descendants(edges: DataFrame, root: str) -> DataFrame:
    """Return ``root`` and its descendant categories, each with its minimum ``depth``.

    If several parents reach a category at that depth, ``parent`` is the one that sorts first.
    The breadth-first search materializes each level once and skips visited categories, so it
    terminates on cycles and the query plan does not grow with depth.
    """
    spark = edges.sparkSession
    edges = pin(edges.filter(F.col("category") != root))
    folder = create_scratch_folder(spark, "levels")
    reader = spark.read.schema("category string, parent string, depth int")
    frontier_edges = edges.filter(F.col("parent") == root)
    for depth in count(1):
        children = frontier_edges.groupBy("category").agg(
            F.min("parent").alias("parent")
        )
        level_path = f"{folder}/depth={depth}"
        children.join(reader.parquet(folder), "category", "left_anti").write.parquet(
            level_path
        )
        frontier = reader.parquet(level_path).selectExpr("category AS parent")
        if frontier.isEmpty():
            break
        frontier_edges = skew_join(edges, frontier, ["parent"], spread_by="category")

    root_df = spark.range(1).select(
        F.lit(root).alias("category"), F.lit(0).alias("depth")
    )
    return root_df.unionByName(reader.parquet(folder), allowMissingColumns=True)


def recursive_members(
    categorylinks: DataFrame, linktarget: DataFrame, pages: DataFrame, root: str
) -> DataFrame:
    """Return the articles in ``root`` or its descendants, each with its minimum ``depth``."""
    tree = descendants(subcategory_edges(categorylinks, linktarget, pages), root)
    depths = (
        _link_target_titles(linktarget).join(tree, "category").select("lt_id", "depth")
    )
    links = skew_join(
        links_of_type(categorylinks), pin(depths), ["lt_id"], spread_by="page_id"
    )
    min_depths = links.groupBy("page_id").agg(F.min("depth").alias("depth"))
    return min_depths.join(articles(pages), "page_id", "left_semi")


def _link_target_titles(linktarget: DataFrame) -> DataFrame:
    """Cast titles to strings with their bytes unchanged, so malformed titles match no page."""
    return linktarget.selectExpr("lt_id", "CAST(lt_title AS STRING) AS category")
