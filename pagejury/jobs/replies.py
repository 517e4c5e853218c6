"""Ingest a log of raw model replies that may contain late-arriving and duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury import schemas
from pagejury.jobs.verdict_store import ServingDatabase, VerdictStore
from pagejury.operators.replies import (
    check_replies,
    get_latest_replies,
    deduplicate_replies,
    split_failures,
    to_verdict,
    valid_replies,
)
from pagejury.operators.upsert import upsert
from pagejury.operators.verdicts import get_pending_changes
from pagejury.scratch import pin, short_lived_scratch
from pagejury.sources.warehouse import Warehouse


@short_lived_scratch()
def validate_replies(
    warehouse: Warehouse, replies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append new, deduplicated replies to the valid or failed table and return both tables."""
    valid, failed = _quarantine_failed_replies(warehouse, replies)
    deduplicated = deduplicate_replies(valid, *schemas.VALID_REPLIES.columns[1:])
    return (
        warehouse.table(schemas.VALID_REPLIES).append_new(deduplicated, ["reply_id"]),
        failed,
    )


@short_lived_scratch()
def store_replies(
    warehouse: Warehouse, replies: DataFrame, store: VerdictStore
) -> None:
    """Upsert the latest valid reply for each store key and quarantine failed replies."""
    valid, _ = _quarantine_failed_replies(warehouse, replies)
    store.upsert(to_verdict(valid))


@short_lived_scratch()
def record_runs(warehouse: Warehouse, wiki: Warehouse, replies: DataFrame) -> DataFrame:
    """Register the replies' runs and upsert one result per run and known page.

    Results are partitioned by run, and only the runs present in ``replies`` are rewritten.
    """
    run_name = F.format_string("run %d (%s)", "instance_id", F.min("model"))
    runs = pin(replies.groupBy("instance_id").agg(run_name.alias("instance_name")))
    warehouse.table(schemas.RUNS).append_new(runs, ["instance_id"])

    table = warehouse.table(schemas.RUN_RESULTS)
    table.ensure()
    key_cols = ["instance_id", "page_id"]
    value_cols = [name for name in table.spec.columns if name not in ("id", *key_cols)]
    results = get_latest_replies(
        to_verdict(valid_replies(replies)), key_cols, *value_cols
    )
    updates = pin(results.join(wiki.read(schemas.WIKI_PAGE), "page_id", "left_semi"))
    existing = table.read().join(runs, "instance_id", "left_semi")
    return table.replace_partitions(
        upsert(existing, updates, order_by=key_cols, keys=key_cols)
    )


def publish_verdicts(
    warehouse: Warehouse,
    verdicts: DataFrame,
    serving_store: VerdictStore | ServingDatabase,
) -> DataFrame:
    """Upsert only new or changed ``verdicts`` into ``serving_store`` and return those changes."""
    table = warehouse.table(schemas.VERDICT_CHANGES)
    changes = table.replace(get_pending_changes(serving_store.read(), verdicts))
    if not changes.isEmpty():
        serving_store.upsert(changes)
    return changes


def _quarantine_failed_replies(
    warehouse: Warehouse, replies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse the log once and store failures. Return valid replies and the full failures table."""
    parsed = check_replies(replies).drop("logprobs")
    raw_if_failed = F.when(F.isnull("is_toxic"), F.col("content"))
    valid, failed = split_failures(pin(parsed.withColumn("content", raw_if_failed)))
    deduplicated = deduplicate_replies(failed, *schemas.FAILED_REPLIES.columns[1:])
    return valid, warehouse.table(schemas.FAILED_REPLIES).append_new(
        deduplicated, ["reply_id"]
    )
