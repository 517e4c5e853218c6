"""Run model inference on pages, caching replies to avoid paying for duplicate calls."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury import schemas
from pagejury.functions.prompts import Prompt
from pagejury.jobs.verdict_store import VerdictStore, now
from pagejury.operators.enrichment import build_context, inference_inputs
from pagejury.operators.inference import (
    Model,
    build_requests,
    caller,
    repartition_requests,
)
from pagejury.operators.ranking import get_latest_per_key
from pagejury.operators.replies import VALID, check_replies, split_failures, to_verdict
from pagejury.scratch import pin
from pagejury.sources.warehouse import Warehouse

_REQUEST_KEY = ["page_title", "dimension", "request_hash"]


@dataclass(frozen=True)
class Judge:
    """A model and the prompts for each dimension it judges.

    Each worker commits its replies every ``calls_per_commit`` calls, so it loses at most that many
    if interrupted. A request with a valid stored reply is never resent; changing the text, prompt
    or model creates a new request.
    """

    model: Model
    prompts: Mapping[str, Prompt]
    calls_per_commit: int = 1000

    def ask(
        self, warehouse: Warehouse, contexts: DataFrame, run_id: str | None = None
    ) -> DataFrame:
        """Send uncached requests and return a checked reply per context and dimension from the log.

        Failed requests are retried in each new run. Passing an earlier ``run_id`` resumes that run
        without repeating any of its calls.
        """
        model = F.lit(self.model.name)
        run_id = run_id or uuid.uuid4().hex
        request_hash = F.xxhash64(
            model, F.lit(self.model.max_tokens), "page_id", "messages"
        )
        requests = build_requests(contexts, self.prompts).withColumns(
            {
                "model": model,
                "request_hash": request_hash,
                "run": F.lit(run_id),
                "replied_at": now(),
            }
        )
        reply_log = warehouse.log(schemas.RAW_REPLIES)
        batch_ids = reply_log.ids()
        cached_df = reply_log.read(batch_ids)
        if batch_ids:
            # All replies in a run share its original start timestamp, even after a resume.
            if (
                start_row := cached_df.filter(F.col("run") == run_id)
                .selectExpr("string(replied_at)")
                .first()
            ):
                requests = requests.withColumn(
                    "replied_at", F.lit(start_row[0]).cast("timestamp_ntz")
                )
            cached_df = pin(
                self._reusable(
                    cached_df.join(requests, _REQUEST_KEY, "left_semi"), run_id
                )
            )
            requests = requests.join(cached_df, _REQUEST_KEY, "left_anti")
        pending_df = repartition_requests(requests, self.model)
        caller_factory = partial(caller, self.model)
        batch_id = max(batch_ids, default=-1) + 1
        new_df = reply_log.write_in_chunks(
            batch_id, pending_df, caller_factory, self.calls_per_commit
        )
        return check_replies(new_df.unionByName(cached_df), self.model.flag_index)

    def _reusable(self, stored_df: DataFrame, run_id: str) -> DataFrame:
        checked_df = check_replies(stored_df, self.model.flag_index)
        reusable_df = checked_df.filter(
            (F.col("status") == VALID) | (F.col("run") == run_id)
        )
        return get_latest_per_key(
            reusable_df.select(stored_df.columns), _REQUEST_KEY, ["batch"]
        )


def judge_contexts(
    warehouse: Warehouse, contexts: DataFrame, judge: Judge, run_id: str | None = None
) -> DataFrame:
    """Judge the contexts, overwrite the failed calls table and return all checked replies."""
    checked_df = judge.ask(warehouse, contexts, run_id)
    warehouse.table(schemas.FAILED_CALLS).replace(split_failures(checked_df)[1])
    return checked_df


def build_target_contexts(warehouse: Warehouse, wiki: Warehouse) -> DataFrame:
    """Build a context for every stored target that has stored text."""
    targets = warehouse.read(schemas.TARGETS)
    bodies = warehouse.read(schemas.BODIES)
    return build_context(
        inference_inputs(wiki.read(schemas.WIKI_PAGE), targets, bodies)
    )


def judge_targets(
    warehouse: Warehouse,
    wiki: Warehouse,
    judge: Judge,
    store: VerdictStore,
    run_id: str | None = None,
) -> DataFrame:
    """Judge the stored targets using their text, upsert valid replies and return all replies."""
    checked_df = judge_contexts(
        warehouse, build_target_contexts(warehouse, wiki), judge, run_id
    )
    store.upsert(to_verdict(split_failures(checked_df)[0]))
    return checked_df


def rejudge_targets(
    warehouse: Warehouse,
    wiki: Warehouse,
    judge: Judge,
    store: VerdictStore,
    run_id: str,
) -> DataFrame:
    """Run ``judge_targets`` and report the action taken and resulting verdict for each target.

    ``action`` is ``new``, ``changed`` or ``retried`` if the model was called, otherwise ``reused``.
    """
    checked_df = judge_targets(warehouse, wiki, judge, store, run_id)
    prior_replies = (
        warehouse.log(schemas.RAW_REPLIES).read().filter(F.col("run") != run_id)
    )
    request_hashes = F.collect_set("request_hash").alias("asked")
    prior_requests = prior_replies.groupBy("page_id", "dimension").agg(request_hashes)
    action = (
        F.when(F.col("run") != run_id, "reused")
        .when(F.isnull("asked"), "new")
        .when(F.array_contains("asked", F.col("request_hash")), "retried")
        .otherwise("changed")
    )
    with_history_df = checked_df.join(prior_requests, ["page_id", "dimension"], "left")
    actions_df = pin(
        with_history_df.select("page_id", *store.keys, action.alias("action"), "status")
    )
    calls_saved = (
        F.lit(actions_df.filter("action = 'reused'").count())
        .cast("long")
        .alias("calls_saved")
    )
    verdict_columns = "canceled", "revocable", "confidence", "rationale", "penance"
    report_df = actions_df.join(store.read(), list(store.keys), "left")
    return report_df.select(
        "page_id", "action", "status", *verdict_columns, calls_saved
    )


def preview_answers(
    warehouse: Warehouse, contexts: DataFrame, judge: Judge
) -> DataFrame:
    """Return the valid, unmasked answers for the contexts without updating the verdict store."""
    valid_df, _ = split_failures(judge_contexts(warehouse, contexts, judge))
    return to_verdict(valid_df, mask_remedy=False).selectExpr(
        "page_id",
        "title AS page_title",
        "page_type",
        "dimension",
        "canceled AS result",
        "revocable",
        "confidence",
        "rationale",
        "penance",
    )
