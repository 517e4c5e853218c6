"""Compare and aggregate verdicts across models.

An item is a (page, dimension) pair, and a vote is a model's latest valid reply for an item. Each
item has at most one vote per model, so its vote array stays small regardless of the request count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagejury.operators.replies import get_latest_replies
from pagejury.scratch import pin

ITEM_KEYS = ["page_id", "dimension"]


def ballots(valid_replies: DataFrame) -> DataFrame:
    """Collect each item's ``votes`` into an array of (model, flag, confidence), sorted by model."""
    votes = get_latest_replies(
        valid_replies, [*ITEM_KEYS, "model"], "is_toxic", "confidence"
    )
    vote = F.struct("model", "is_toxic", "confidence")
    return votes.groupBy(*ITEM_KEYS).agg(
        F.sort_array(F.collect_list(vote)).alias("votes")
    )


def compute_consensus(items: DataFrame) -> DataFrame:
    """Compute the majority vote (null on a tie) and dissenting models for each ``ballots`` row."""
    vote_counts = items.selectExpr(
        "*",
        "size(votes) AS vote_count",
        "size(filter(votes, vote -> vote.is_toxic)) AS flagged_votes",
    )
    majority = F.nullifzero(2 * F.col("flagged_votes") - F.col("vote_count")) > 0
    return vote_counts.withColumn("canceled", majority).selectExpr(
        *ITEM_KEYS,
        "vote_count",
        "flagged_votes",
        "canceled",
        "aggregate(votes, 0D, (total, vote) -> total + "
        "if(vote.is_toxic, vote.confidence, 1 - vote.confidence)) / vote_count AS flag_score",
        "filter(votes, vote -> vote.is_toxic <> canceled).model AS dissenters",
    )


def compute_pairwise_agreement(items: DataFrame) -> DataFrame:
    """Compute Cohen's kappa per model pair and dimension, over the pages both models judged.

    Pairs are generated from distinct voting patterns rather than from individual items.
    """
    pairs = (
        _count_vote_patterns(items, "dimension")
        .selectExpr("*", "posexplode(arrays_zip(models, flags)) AS (place, a)")
        .selectExpr(
            "*",
            "explode(slice(arrays_zip(models, flags), place + 2, size(models))) AS b",
        )
        .selectExpr("*", "a.models AS model_a", "b.models AS model_b")
    )
    counts = pairs.groupBy("dimension", "model_a", "model_b").agg(
        F.expr("sum(item_count) AS shared_pages"),
        F.expr("sum(if(a.flags = b.flags, item_count, 0)) AS agreed"),
        F.expr("sum(if(a.flags, item_count, 0)) AS flagged_a"),
        F.expr("sum(if(b.flags, item_count, 0)) AS flagged_b"),
    )
    n, agreed, flagged_a, flagged_b = (
        F.col(name).cast("decimal(18,0)")
        for name in ("shared_pages", "agreed", "flagged_a", "flagged_b")
    )
    chance_agreement = flagged_a * flagged_b + (n - flagged_a) * (n - flagged_b)
    numerator = n * agreed - chance_agreement
    denominator = n * n - chance_agreement
    return counts.withColumn(
        "kappa", F.try_divide(numerator.cast("double"), denominator.cast("double"))
    )


def weigh_by_reliability(
    items: DataFrame, iterations: int = 10, initial_accuracy: float = 0.7
) -> tuple[DataFrame, DataFrame]:
    """Estimate each item's ``flag_probability`` and each model's ``accuracy`` without labels.

    Expectation-maximisation alternates between the two estimates. Items with identical votes have
    identical probabilities, so each iteration scans only the distinct voting patterns and collects
    just one row per model to the driver.
    """
    items = pin(items)
    patterns = pin(_count_vote_patterns(items))
    weights = F.array_repeat(F.lit(_log_odds(initial_accuracy)), F.size("models"))
    for _ in range(iterations - 1):
        weights = _compute_vote_weights(_estimate_accuracies(patterns, weights))

    scores = items.selectExpr(
        *ITEM_KEYS, "votes.model AS models", "votes.is_toxic AS flags"
    ).select(
        *ITEM_KEYS,
        F.size("models").alias("vote_count"),
        _compute_flag_probability(weights).alias("flag_probability"),
    )
    return scores, _estimate_accuracies(patterns, weights)


def _count_vote_patterns(items: DataFrame, *group_keys: str) -> DataFrame:
    """Count items per distinct combination of ``models`` and ``flags``."""
    patterns = items.selectExpr(
        *group_keys, "votes.model AS models", "votes.is_toxic AS flags"
    )
    return patterns.groupBy(*patterns.columns).agg(F.count("*").alias("item_count"))


def _compute_flag_probability(weights: Column) -> Column:
    signed_weights = F.zip_with(
        "flags", weights, lambda flag, w: F.when(flag, w).otherwise(-w)
    )
    return 1 / (
        1 + F.exp(-F.aggregate(signed_weights, F.lit(0.0), lambda acc, w: acc + w))
    )


def _estimate_accuracies(patterns: DataFrame, weights: Column) -> DataFrame:
    """Estimate each model's expected accuracy, with Laplace (add-one) smoothing."""
    scored_patterns = patterns.withColumn("p", _compute_flag_probability(weights))
    votes = scored_patterns.selectExpr(
        "item_count", "p", "inline(arrays_zip(models, flags))"
    )
    return votes.groupBy(F.col("models").alias("model")).agg(
        F.expr("sum(item_count) AS vote_count"),
        F.expr(
            "(1 + sum(item_count * if(flags, p, 1 - p))) / (2 + sum(item_count)) AS accuracy"
        ),
    )


def _compute_vote_weights(accuracies: DataFrame) -> Column:
    rows = accuracies.collect()
    model_names = F.lit([row.model for row in rows]).cast("array<string>")
    log_odds = F.lit([_log_odds(row.accuracy) for row in rows]).cast("array<double>")
    return F.transform(
        "models", lambda model: F.map_from_arrays(model_names, log_odds)[model]
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
