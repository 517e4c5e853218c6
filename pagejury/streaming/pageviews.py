"""Streaming job that updates monthly sums, totals and targets as page-view files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagejury.jobs.pageviews import add_files, rebuild_targets, rebuild_totals
from pagejury.operators.targets import Selection
from pagejury.sources.warehouse import Warehouse
from pagejury.streaming.runner import start


def stream_pageviews(
    warehouse: Warehouse,
    wiki_warehouse: Warehouse,
    lines: DataFrame,
    selection: Selection = Selection(),
    interval: str | None = None,
) -> StreamingQuery:
    """Add each micro-batch of files to the affected months, then rebuild totals and targets.

    Late-arriving files are always accepted, and additional files for a month add to its sums.
    Files already loaded by a batch job are not double-counted.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        add_files(warehouse, batch_df)
        rebuild_totals(warehouse)
        rebuild_targets(warehouse, wiki_warehouse, selection)

    return start(warehouse, "pageviews", lines, load_batch, interval)
