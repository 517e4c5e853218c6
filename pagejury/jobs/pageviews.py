"""Load page views and select target pages.

Batch loads, backfills and the stream share one table of view counts per source file, from which
monthly totals are aggregated. This lets each job see what the others have already counted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pagejury import schemas
from pagejury.operators import views
from pagejury.operators.categories import direct_members
from pagejury.operators.targets import Selection, attach_views, top_targets
from pagejury.schemas import TableSpec
from pagejury.scratch import cached, pin, short_lived_scratch
from pagejury.sources import storage
from pagejury.sources.warehouse import CATALOG_PREFIX, Warehouse

_APPLIED_MARKER = "_APPLIED"


def load_months(
    warehouse: Warehouse, lines: DataFrame, project: str | None = None
) -> DataFrame:
    """Aggregate dated lines by month and overwrite only those months' partitions."""
    with cached(views.file_views(views.clean_pageviews(lines, project))) as file_views:
        return _replace_months(warehouse, file_views)


def add_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Merge dated lines from complete files into their months. Reloads replace a file's counts."""
    with short_lived_scratch():
        incoming = pin(views.file_views(views.clean_pageviews(lines)))
        existing = views.filter_to_matching_months(
            warehouse.table(schemas.FILE_VIEWS).read_or_empty(), incoming
        )
        join_keys = ["ds", "file_name"]
        unchanged = existing.join(
            incoming.select(join_keys).distinct(), join_keys, "left_anti"
        )
        return _replace_months(warehouse, pin(unchanged).unionByName(incoming))


def rebuild_totals(warehouse: Warehouse) -> DataFrame:
    """Recompute the total views table from all stored months."""
    monthly_views = warehouse.read(schemas.MONTHLY_VIEWS)
    return warehouse.table(schemas.TOTAL_VIEWS).replace(
        views.total_views(monthly_views)
    )


def read_members(wiki: Warehouse, category: str) -> DataFrame:
    """Read a category's articles from the wiki's page, link and link-target tables."""
    tables = (schemas.CATEGORYLINKS, schemas.LINKTARGET, schemas.WIKI_PAGE)
    return direct_members(*map(wiki.read, tables), category)


def rebuild_targets(
    warehouse: Warehouse,
    wiki: Warehouse,
    selection: Selection = Selection(),
    table: TableSpec = schemas.TARGETS,
) -> DataFrame:
    """Overwrite the targets table with a category's top members, ranked by stored total views."""
    members = read_members(wiki, selection.category)
    members_with_views = attach_views(members, warehouse.read(schemas.TOTAL_VIEWS))
    targets = top_targets(members_with_views, selection.top_n, selection.entity_type)
    return warehouse.table(table).replace(targets)


def refresh_targets(
    warehouse: Warehouse,
    wiki: Warehouse,
    lines: DataFrame,
    selection: Selection = Selection(),
    project: str | None = None,
) -> DataFrame:
    """Run the daily job: update monthly views, totals and targets from dated page-view lines."""
    load_months(warehouse, lines, project)
    rebuild_totals(warehouse)
    return rebuild_targets(warehouse, wiki, selection)


def rebuild_in_catalog(
    spark: SparkSession,
    database: str,
    names: Mapping[str, str] | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Rebuild the totals table and then the targets table in a catalog database.

    ``names`` overrides the table names defined in ``schemas``. Returns all totals, with
    ``entity_type`` populated for the targets.
    """
    catalog = Warehouse(spark, f"{CATALOG_PREFIX}{database}", names=names or {})
    totals = rebuild_totals(catalog)
    targets = rebuild_targets(catalog, catalog, selection)
    return totals.join(targets.drop("view_count"), "page_id", "left")


def backfill(warehouse: Warehouse, load_id: int, lines: DataFrame) -> DataFrame:
    """Add dated lines to the stored monthly and total views, exactly once per ``load_id``.

    Incrementing a table is unsafe to retry after a failure, but overwriting it is idempotent. The
    new contents of the affected months are therefore logged first, along with a report of how each
    page's total changes. Returns that report.
    """
    loads = warehouse.log(schemas.VIEW_LOADS)
    reports = warehouse.log(schemas.BACKFILL_REPORTS)

    def apply_pending_loads() -> None:
        for pending_id in sorted(set(loads.ids()) - set(loads.ids(_APPLIED_MARKER))):
            file_views = loads.read([pending_id])
            totals = warehouse.table(schemas.TOTAL_VIEWS).read_or_empty()
            reports.write(pending_id, views.compute_backfill_impact(totals, file_views))
            _replace_months(warehouse, file_views)
            rebuild_totals(warehouse)
            storage.touch(
                warehouse.spark, f"{loads.folder(pending_id)}/{_APPLIED_MARKER}"
            )

    apply_pending_loads()
    if load_id not in loads.ids():
        existing = warehouse.table(schemas.FILE_VIEWS).read_or_empty()
        late_views = views.file_views(views.clean_pageviews(lines))
        loads.write(load_id, views.merge_late_views(existing, late_views))
        apply_pending_loads()
    return reports.read([load_id]).drop("batch")


def _replace_months(warehouse: Warehouse, file_views: DataFrame) -> DataFrame:
    """Overwrite per-file and monthly partitions. The input must cover all files of its months."""
    warehouse.table(schemas.FILE_VIEWS).replace_partitions(file_views)
    return warehouse.table(schemas.MONTHLY_VIEWS).replace_partitions(
        views.monthly_views(file_views)
    )
