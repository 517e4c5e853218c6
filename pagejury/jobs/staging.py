"""Stage downloaded files in storage for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagejury import schemas
from pagejury.operators.staging import (
    PAGEVIEW_FOLDER,
    with_pageview_dest_key,
    plan_staging,
)
from pagejury.sources import storage
from pagejury.sources.files import copy_files, list_files
from pagejury.sources.warehouse import Warehouse

PAGEVIEW_DOWNLOADS = "pageview"


def staging_plan(
    spark: SparkSession, download_dir: str, staged: DataFrame
) -> DataFrame:
    """Plan staging for the dumps in ``download_dir`` and the page views in its subdirectory."""
    pageview_files = list_files(spark, f"{download_dir}/{PAGEVIEW_DOWNLOADS}")
    return plan_staging(list_files(spark, download_dir), pageview_files, staged)


def stage_files(
    warehouse: Warehouse, download_dir: str, store_dir: str, dry_run: bool = False
) -> DataFrame:
    """Write the staging plan and, unless ``dry_run`` is set, copy the files marked for loading."""
    spark = warehouse.spark
    staged = with_pageview_dest_key(list_files(spark, f"{store_dir}/{PAGEVIEW_FOLDER}"))
    plan = warehouse.table(schemas.STAGING_PLAN).replace(
        staging_plan(spark, download_dir, staged)
    )
    if not dry_run:
        destination = F.concat(
            F.lit(f"{storage.qualified(spark, store_dir)}/"), "dest_key"
        )
        # Dumps from different dates share a destination key; the latest sorts last by name.
        by_destination = plan.filter("action = 'load'").groupBy(
            destination.alias("destination")
        )
        copy_files(by_destination.agg(F.max("path").alias("source")))
    return plan
