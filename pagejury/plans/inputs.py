"""Access to the raw tables and the derived DataFrames shared across queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from pagejury import schemas
from pagejury.jobs.pageviews import read_members
from pagejury.operators import dump, enrichment, ledger, replies, views
from pagejury.operators.dump_index import parse_index
from pagejury.operators.news import collect_news
from pagejury.operators.skew import repartition_if_small
from pagejury.operators.targets import (
    DEFAULT_CATEGORY,
    Selection,
    attach_views,
    top_targets,
)
from pagejury.operators.verdicts import with_subject_views
from pagejury.scratch import pin
from pagejury.sources.warehouse import Warehouse


class Inputs(Warehouse):
    """A warehouse that holds the raw tables."""

    def dated_lines(self) -> DataFrame:
        return views.dated_lines(self.read(schemas.PAGEVIEW_LINES))

    def clean_lines(self, project: str | None = None) -> DataFrame:
        return views.clean_pageviews(self.dated_lines(), project)

    def monthly_views(self) -> DataFrame:
        return views.monthly_views(self.clean_lines())

    def total_views(self) -> DataFrame:
        return views.total_views(self.clean_lines())

    def category_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return links, link targets and pages, in the order the category operators expect."""
        specs = (schemas.CATEGORYLINKS, schemas.LINKTARGET, schemas.WIKI_PAGE)
        return tuple(map(self.read, specs))

    def members(self, category: str = DEFAULT_CATEGORY) -> DataFrame:
        return read_members(self, category)

    def most_viewed(self, selection: Selection = Selection()) -> DataFrame:
        """Return the top articles for ``selection``, with their titles and total views."""
        members_with_views = attach_views(
            self.members(selection.category), self.total_views()
        )
        return top_targets(members_with_views, selection.top_n, selection.entity_type)

    def targets(self) -> DataFrame:
        """Return the default targets, materialized once for reuse across joins."""
        return pin(self.most_viewed())

    def store_targets(self, warehouse: Warehouse) -> None:
        """Overwrite the targets table in ``warehouse`` for downstream jobs to read."""
        warehouse.table(schemas.TARGETS).replace(self.most_viewed())

    def summary_service(self) -> enrichment.SummaryService:
        return enrichment.recorded_summary_service(self.read(schemas.PAGE_SUMMARIES))

    def target_bodies(self) -> DataFrame:
        return pin(enrichment.enrich(self.targets(), self.summary_service()))

    def news_contexts(self) -> DataFrame:
        contexts = enrichment.build_context(self.target_bodies())
        return collect_news(contexts, self.read(schemas.NEWS_ENTRIES))

    def dump_records(self) -> DataFrame:
        """Read the raw dump records for a full parse, repartitioning small inputs."""
        return repartition_if_small(self.read(schemas.DUMP_PAGES), "record_no")

    def parsed_dump(self) -> DataFrame:
        return dump.parse_pages(self.dump_records())

    def dump_pages(self, *columns: Column | str) -> DataFrame:
        return dump.current_pages(self.parsed_dump(), *columns)

    def dump_index(self) -> DataFrame:
        return parse_index(self.read(schemas.DUMP_INDEX_LINES))

    def valid_replies(self) -> DataFrame:
        return replies.valid_replies(self.read(schemas.MODEL_REPLIES))

    def verdicts(self) -> DataFrame:
        return self.read(schemas.VERDICTS)

    def viewed_verdicts(self) -> DataFrame:
        return with_subject_views(
            self.verdicts(), self.read(schemas.WIKI_PAGE), self.total_views()
        )

    def movements(self) -> DataFrame:
        return ledger.flatten_transfers(self.read(schemas.LEDGER_LOG))
