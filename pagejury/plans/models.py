"""Queries for model run health, inter-model agreement and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagejury import schemas
from pagejury.operators import labels, runs, votes
from pagejury.operators.replies import (
    check_replies,
    locate_flag_token,
    deduplicate_replies,
)
from pagejury.plans.inputs import Inputs
from pagejury.sources.warehouse import Warehouse


def run_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful calls, failures by type and token usage for each run."""
    return runs.compute_run_health(
        check_replies(Inputs(spark, data_dir).read(schemas.MODEL_REPLIES))
    )


def run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's verdict drift between consecutive runs."""
    return runs.compute_run_drift(Inputs(spark, data_dir).valid_replies())


def verdict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each subject's flagged and unflagged periods, which upserts do not retain."""
    return runs.compute_flag_periods(Inputs(spark, data_dir).valid_replies())


def locate_flag_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag token's index and confidence, and check whether it is the seventh token."""
    flag_tokens_df = locate_flag_token(Inputs(spark, data_dir).valid_replies())
    return deduplicate_replies(
        flag_tokens_df,
        "model",
        "flag_index",
        "flag_confidence",
        "confidence",
        "misplaced",
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chance-corrected agreement (Cohen's kappa) for each pair of models."""
    return votes.compute_pairwise_agreement(
        votes.ballots(Inputs(spark, data_dir).valid_replies())
    )


def model_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority vote and the dissenting models for each subject."""
    return votes.compute_consensus(
        votes.ballots(Inputs(spark, data_dir).valid_replies())
    )


def reliability_weighted_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each subject's accuracy-weighted flag probability and write per-model accuracy."""
    votes_df = votes.ballots(Inputs(spark, data_dir).valid_replies())
    weighted_df, accuracy_df = votes.weigh_by_reliability(votes_df)
    Warehouse.at(spark, out_dir).table(schemas.MODEL_ACCURACY).replace(accuracy_df)
    return weighted_df


def exemplar_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each model's verdict tiers against the manual labels."""
    inputs = Inputs(spark, data_dir)
    exemplars_df = inputs.read(schemas.EXEMPLARS)
    return labels.exemplar_agreement(inputs.read(schemas.MODEL_REPLIES), exemplars_df)


def confidence_against_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy against the manual labels by model and confidence bin."""
    inputs = Inputs(spark, data_dir)
    return labels.accuracy_by_confidence(
        inputs.valid_replies(), inputs.read(schemas.EXEMPLARS)
    )


def learn_calibrated_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each reply's flag and raw confidence into a probability using the manual labels."""
    inputs = Inputs(spark, data_dir)
    return labels.calibrated_flags(
        inputs.valid_replies(), inputs.read(schemas.EXEMPLARS)
    )
