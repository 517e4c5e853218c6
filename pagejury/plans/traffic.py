"""Queries for loading and analysing pageviews."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagejury import schemas
from pagejury.jobs import pageviews
from pagejury.operators import traffic, views
from pagejury.operators.forecast import forecast_views
from pagejury.operators.targets import DEFAULT_CATEGORY
from pagejury.plans.inputs import Inputs
from pagejury.scratch import create_scratch_folder
from pagejury.sources.warehouse import CATALOG_PREFIX, Warehouse

DEFAULT_PROJECT = "en.wiki"


def project_total_views(
    spark: SparkSession,
    data_dir: str,
    project: str = DEFAULT_PROJECT,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild one wiki's view totals, excluding other wikis' pages with colliding IDs."""
    totals_df = views.compute_total_views_with_months(
        Inputs(spark, data_dir).clean_lines(project)
    )
    return Warehouse.at(spark, out_dir).table(schemas.PROJECT_VIEWS).replace(totals_df)


def pageview_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded views, dropped views and data quality issues per file and project."""
    inputs = Inputs(spark, data_dir)
    return views.build_load_audit(
        inputs.read(schemas.PAGEVIEW_LINES), inputs.read(schemas.WIKI_PAGE)
    )


def backfill_late_pageviews(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2025-03-05",
    out_dir: str | None = None,
) -> DataFrame:
    """Load rows that arrived before ``cutoff``, backfill late rows and report affected totals."""
    warehouse = Warehouse.at(spark, out_dir)
    lines_df = Inputs(spark, data_dir).dated_lines()
    is_on_time = F.col("arrived_at") < F.lit(cutoff).cast("timestamp_ntz")
    if not warehouse.log(schemas.VIEW_LOADS).ids():
        pageviews.load_months(warehouse, lines_df.filter(is_on_time))
        pageviews.rebuild_totals(warehouse)
    return pageviews.backfill(warehouse, 1, lines_df.filter(~is_on_time))


def rebuild_catalog_tables(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the wiki tables and monthly views into the catalog, then rebuild the derived tables.

    If ``database`` is omitted, create a temporary one for the lifetime of this application.
    """
    if database is None:
        database = f"wiki_{uuid.uuid4().hex}"
        location = create_scratch_folder(spark, "catalog")
        spark.sql(f"CREATE DATABASE {database} LOCATION {{place}}", place=location)
    inputs = Inputs(spark, data_dir)
    catalog = Warehouse(spark, f"{CATALOG_PREFIX}{database}")
    for spec in (schemas.WIKI_PAGE, schemas.CATEGORYLINKS, schemas.LINKTARGET):
        catalog.table(spec).replace(inputs.read(spec))
    catalog.table(schemas.MONTHLY_VIEWS).replace_partitions(inputs.monthly_views())
    return pageviews.rebuild_in_catalog(spark, database)


def daily_view_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each page's peak traffic day to identify news-driven spikes."""
    return traffic.find_peak_days(
        traffic.compute_daily_views(Inputs(spark, data_dir).clean_lines())
    )


def approx_pages_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pages viewed by month and project, with totals across them."""
    return traffic.estimate_distinct_pages(Inputs(spark, data_dir).clean_lines())


def approx_view_thresholds(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Estimate percentiles of monthly views in a category to help size the target list."""
    inputs = Inputs(spark, data_dir)
    monthly_df = inputs.monthly_views().join(inputs.members(category), "page_id")
    return traffic.compute_view_percentiles(monthly_df)


def approx_heavy_pages(
    spark: SparkSession, data_dir: str, share_divisor: int = 500
) -> DataFrame:
    """Find pages with at least 1/``share_divisor`` of monthly views, a sign of runaway clients."""
    heavy_hitters_df = traffic.find_heavy_hitters(
        Inputs(spark, data_dir).monthly_views(), share_divisor
    )
    return heavy_hitters_df.withColumnRenamed("view_count", "estimated_views")


def forecast_page_views(
    spark: SparkSession, data_dir: str, hold_out: bool = True
) -> DataFrame:
    """Forecast views per page for the latest month if ``hold_out``, otherwise the next month."""
    return forecast_views(Inputs(spark, data_dir).monthly_views(), hold_out)
