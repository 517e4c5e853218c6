"""Plan which downloaded files to stage and assign their destination keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury.functions.filenames import base_name, canonical_key

PAGEVIEW_FOLDER = "pageviews"


def with_pageview_dest_key(manifest: DataFrame) -> DataFrame:
    """Add the ``dest_key`` of each page-view file in the manifest."""
    file_name = base_name(F.col("path"))
    return manifest.withColumn(
        "dest_key", F.concat(F.lit(f"{PAGEVIEW_FOLDER}/"), file_name)
    )


def get_pending_files(manifest: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return the manifest entries whose ``dest_key`` is not in storage yet."""
    return manifest.join(stored_files, "dest_key", "left_anti")


def plan_staging(
    dump_files: DataFrame, pageview_files: DataFrame, stored_files: DataFrame
) -> DataFrame:
    """Assign each file a ``dest_key`` and an ``action``: ``load``, ``keep`` or ``skip``.

    Monthly page-view files are immutable, so they are loaded once. A dump file always overwrites
    the previous version, which has the same key.
    """
    pageviews = with_pageview_dest_key(pageview_files)
    pending = get_pending_files(pageviews, stored_files).withColumn(
        "action", F.lit("load")
    )
    existing = pageviews.join(stored_files, "dest_key", "left_semi").withColumn(
        "action", F.lit("keep")
    )
    dumps = dump_files.withColumn("dest_key", canonical_key(F.col("path"))).withColumn(
        "action", F.when(F.isnull("dest_key"), "skip").otherwise("load")
    )
    files = pending.unionByName(existing).unionByName(dumps)
    return files.select(
        "path",
        base_name(F.col("path")).alias("file_name"),
        "dest_key",
        "action",
        F.col("length").alias("size_bytes"),
    )
