"""Streaming jobs that update the verdict store and monitor the health of model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagejury import schemas
from pagejury.jobs.judging import Judge
from pagejury.jobs.replies import store_replies
from pagejury.jobs.verdict_store import VerdictStore
from pagejury.operators.replies import check_replies, split_failures, to_verdict
from pagejury.operators.runs import compute_hourly_health
from pagejury.scratch import cached
from pagejury.sources.commits import KeyedTable
from pagejury.sources.warehouse import Warehouse
from pagejury.streaming.runner import start


def stream_verdicts(
    warehouse: Warehouse,
    contexts_df: DataFrame,
    judge: Judge,
    store: VerdictStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Judge incoming contexts and commit each micro-batch's verdicts and failures.

    A replayed batch reuses its stored replies instead of calling the model again. If two pages
    share a title, the greater ``page_title`` takes precedence regardless of arrival order.
    """

    def judge_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, failed_df = split_failures(
            judge.ask(warehouse, batch_df, f"stream batch {batch_id}")
        )
        warehouse.log(schemas.FAILED_CALLS).write(batch_id, failed_df)
        store.upsert(to_verdict(valid_df).drop("page_id"))

    return start(warehouse, "contexts", contexts_df, judge_batch, interval)


def stream_replies(
    warehouse: Warehouse,
    replies: DataFrame,
    store: VerdictStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming raw replies, tolerating late and duplicate records.

    The store tracks each verdict's reply timestamp, so the query itself is stateless.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        store_replies(warehouse, batch_df, store)

    return start(warehouse, "replies", replies, upsert_batch, interval)


def get_reply_health_table(warehouse: Warehouse) -> KeyedTable:
    """Return reply, failure and flag counts per model and hour, as of the last micro-batch."""
    return warehouse.keyed(schemas.REPLY_HEALTH, ["model", "hour_start"])


def stream_reply_health(
    warehouse: Warehouse, replies: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the hourly metrics changed by each micro-batch into the reply health table.

    There is no watermark, since a reply may be duplicated or logged weeks later.
    """

    def upsert_hourly_metrics(metrics_df: DataFrame, _: int) -> None:
        with cached(metrics_df):
            get_reply_health_table(warehouse).commit(metrics_df)

    health_df = compute_hourly_health(check_replies(replies))
    return start(
        warehouse,
        "reply_health",
        health_df,
        upsert_hourly_metrics,
        interval,
        output_mode="update",
    )
