"""Shared checkpoint, trigger and lifecycle handling for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagejury.scratch import short_lived_scratch
from pagejury.sources.warehouse import Warehouse


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to ``batch_handler``.

    The handler must be idempotent, since a batch can be replayed. With an ``interval`` such as
    ``"10 minutes"`` the query keeps running. Without one it processes all available data and
    stops, which suits a daily schedule.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            batch_handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
