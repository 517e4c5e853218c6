"""Queries that build model requests and ingest the replies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagejury import schemas
from pagejury.functions.hashing import DEFAULT_SEED
from pagejury.functions.prompts import DIMENSIONS, Prompt, minimal_prompts
from pagejury.functions.replies import ANSWER_TYPES
from pagejury.jobs import replies
from pagejury.jobs.verdict_store import BY_TITLE, BY_TITLE_AND_DIMENSION, VerdictStore
from pagejury.operators import coverage
from pagejury.operators.enrichment import build_context
from pagejury.operators.inference import MAX_TOKENS, build_requests
from pagejury.operators.ranking import shuffle_rows
from pagejury.operators.replies import get_latest_replies, to_verdict
from pagejury.operators.verdicts import VALUE_COLUMNS
from pagejury.plans.inputs import Inputs
from pagejury.sources.warehouse import Warehouse


def build_model_requests(
    spark: SparkSession,
    data_dir: str,
    prompts: Mapping[str, Prompt] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a randomly ordered queue of chat requests, one per target and dimension."""
    contexts = build_context(Inputs(spark, data_dir).target_bodies())
    requests = build_requests(contexts, prompts or minimal_prompts()).select(
        "page_id", "dimension", "messages", F.lit(MAX_TOKENS).alias("max_tokens")
    )
    return shuffle_rows(
        requests, "page_id", seed, "queue_position", within=["dimension"]
    )


def pending_judgements(
    spark: SparkSession, data_dir: str, model: str = "brindle-70b"
) -> DataFrame:
    """Return the (page, dimension) pairs left pending by a model's interrupted or failed runs."""
    inputs = Inputs(spark, data_dir)
    reply_log = inputs.read(schemas.MODEL_REPLIES)
    return coverage.pending_judgements(
        inputs.target_bodies(), reply_log, model, DIMENSIONS
    )


def validate_model_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw replies and store the valid and failed records separately."""
    reply_log = Inputs(spark, data_dir).read(schemas.MODEL_REPLIES)
    valid, failed = replies.validate_replies(Warehouse.at(spark, out_dir), reply_log)
    valid_answers = valid.selectExpr(
        "reply_id", "'valid' AS status", *ANSWER_TYPES, "confidence"
    )
    failure_reasons = failed.selectExpr("reply_id", "reason AS status")
    return valid_answers.unionByName(failure_reasons, allowMissingColumns=True)


def store_model_replies(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = BY_TITLE,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest valid reply per key (title by default) and return the stored verdicts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    store = VerdictStore(warehouse, inputs.read(schemas.VERDICTS), keys)
    replies.store_replies(warehouse, inputs.read(schemas.MODEL_REPLIES), store)
    return store.read_with_changes()


def store_verdicts_by_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert verdicts by title and dimension, so one dimension does not overwrite another."""
    return store_model_replies(spark, data_dir, BY_TITLE_AND_DIMENSION, out_dir)


def record_run_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the results of all model runs, with one verdict per run and page."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    return replies.record_runs(warehouse, inputs, inputs.read(schemas.MODEL_REPLIES))


def publish_verdict_changes(
    spark: SparkSession,
    data_dir: str,
    serving_table: str = "serving_verdicts",
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert only new or changed verdicts from the latest replies into the serving table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    updates = get_latest_replies(
        to_verdict(inputs.valid_replies()), BY_TITLE, *VALUE_COLUMNS
    )
    serving_store = VerdictStore(
        warehouse, inputs.read(schemas.VERDICTS), name=serving_table
    )
    return replies.publish_verdicts(warehouse, updates, serving_store)
