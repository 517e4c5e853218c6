"""Enrich pages with the body text used for inference."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury.functions.text import display_title
from pagejury.operators.categories import articles
from pagejury.operators.dump import current_pages, select_pages
from pagejury.schemas import PAGE_SUMMARIES
from pagejury.scratch import pin
from pagejury.sources.web import Fetcher

# A summary service maps a DataFrame of distinct ``page_title`` values to responses with the
# columns ``page_title, outcome, summary``. It may omit unknown titles.
SummaryService = Callable[[DataFrame], DataFrame]

DEFAULT_PAGE_TYPE = "person"


def recorded_summary_service(responses: DataFrame) -> SummaryService:
    """Create a service that looks up titles in a table of recorded responses."""
    return lambda titles: responses.join(titles, "page_title", "left_semi")


def live_summary_service(
    fetcher_factory: Callable[[], Fetcher], concurrency: int = 4
) -> SummaryService:
    """Create a service that fetches each title's summary, using ``concurrency`` parallel tasks.

    Responses are materialized before use, so a table they overwrite stays intact during the fetch.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch = fetcher_factory()

        def fetch_summary(title: str) -> dict[str, str | None]:
            try:
                summary = fetch(title)
            except Exception as error:
                return {"page_title": title, "outcome": "error", "summary": repr(error)}
            outcome = "missing" if summary is None else "ok"
            return {"page_title": title, "outcome": outcome, "summary": summary}

        schema = pa.schema(
            dict.fromkeys(["page_title", "outcome", "summary"], pa.string())
        )
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(fetch_summary, batch[0].to_pylist())), schema
            )

    def service(titles: DataFrame) -> DataFrame:
        partitioned = titles.repartition(concurrency, "page_title")
        return pin(partitioned.mapInArrow(fetch_partition, PAGE_SUMMARIES.ddl))

    return service


def drop_null_bodies(pages: DataFrame) -> DataFrame:
    """Drop rows with a null ``page_body``. Empty strings are kept."""
    return pages.filter("page_body IS NOT NULL")


def summary_bodies(responses: DataFrame) -> DataFrame:
    """Return ``page_title`` and ``page_body`` from a summary service's successful responses."""
    succeeded = responses.filter("outcome = 'ok'")
    return drop_null_bodies(succeeded.selectExpr("page_title", "summary AS page_body"))


def titled_targets(pages: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``page_id`` and ``page_title`` for the targets that are articles."""
    return articles(pages).join(targets, "page_id", "left_semi")


def enrich(targets: DataFrame, service: SummaryService) -> DataFrame:
    """Join summaries to targets by title as ``page_body``, dropping targets without a summary."""
    bodies = summary_bodies(service(targets.select("page_title")))
    return targets.join(bodies, "page_title").select(
        "page_id", "page_title", F.lit("summary").alias("body_source"), "page_body"
    )


def fall_back_to_dump(
    targets: DataFrame, enriched: DataFrame, records: DataFrame
) -> DataFrame:
    """Add the targets missing from ``enriched``, using their dump text or else a null body."""
    enriched = pin(enriched)
    missing = targets.select("page_id", "page_title").join(
        enriched, "page_id", "left_anti"
    )
    dump_bodies = current_pages(
        select_pages(records, missing), F.col("body").alias("page_body")
    )
    body_source = F.when(F.isnull("page_body"), "none").otherwise("dump")
    fallback = missing.join(dump_bodies, "page_id", "left").withColumn(
        "body_source", body_source
    )
    return enriched.unionByName(fallback)


def inference_inputs(
    pages: DataFrame, targets: DataFrame, bodies: DataFrame
) -> DataFrame:
    """Return the id, current title and stored body of each target article with a non-null body."""
    target_bodies = (
        drop_null_bodies(bodies)
        .select("page_id", "page_body")
        .join(targets, "page_id", "left_semi")
    )
    return titled_targets(pages, targets).join(target_bodies, "page_id")


def build_context(bodies: DataFrame, page_type: str = DEFAULT_PAGE_TYPE) -> DataFrame:
    """Build inference contexts with empty ``recent_news``. The ``page_id`` column is optional."""
    page_id = (
        F.col("page_id") if "page_id" in bodies.columns else F.lit(None).cast("long")
    )
    return bodies.select(
        page_id.alias("page_id"),
        "page_title",
        display_title().alias("title"),
        F.lit(page_type).alias("page_type"),
        F.array().cast("array<string>").alias("recent_news"),
        "page_body",
    )
