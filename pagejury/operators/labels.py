"""Model evaluation against hand-labelled exemplars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagejury.functions.hashing import data_split
from pagejury.functions.verdicts import verdict_status
from pagejury.operators.replies import (
    get_latest_replies,
    deduplicate_replies,
    to_verdict,
    valid_replies,
)
from pagejury.operators.skew import skew_join
from pagejury.scratch import pin

# Maps each hand label to its expected verdict tier.
TIER_OF_LABEL = {"canceled": "flagged", "undetermined": "warning", "safe": "clear"}

CONFIDENCE_BINS = 10

# Smoothing strength: the number of labelled replies at which a group's observed rate has the same
# weight as its parent group's rate.
_PRIOR_REPLIES = 20


def hand_flags(exemplars: DataFrame) -> DataFrame:
    """Return ``hand_flag`` for titles whose labels are all ``canceled`` or all ``safe``."""
    label = F.col("label")
    flag = F.when(F.every(label == "canceled"), True).when(
        F.every(label == "safe"), False
    )
    return (
        exemplars.groupBy("title")
        .agg(flag.alias("hand_flag"))
        .filter("hand_flag IS NOT NULL")
    )


def exemplar_agreement(replies: DataFrame, exemplars: DataFrame) -> DataFrame:
    """Count exemplars by model, hand label and the tier of the model's latest verdict.

    Exemplars that a model has not judged are reported as ``missing``. Their count is derived by
    subtraction to avoid a cross join of models and exemplars.
    """
    distinct_exemplars = exemplars.distinct()
    verdicts = to_verdict(valid_replies(replies)).withColumn("status", verdict_status())
    judged_counts = (
        get_latest_replies(verdicts, ["title", "model"], "status")
        .join(distinct_exemplars, "title")
        .groupBy("model", "label", "status")
        .agg(F.count("*").alias("judged"))
    )
    label_counts = (
        distinct_exemplars.groupBy("label")
        .agg(F.count("*").alias("labelled"))
        .agg(F.collect_list(F.struct("label", "labelled")))
    )
    expected_counts = (
        replies.select("model")
        .distinct()
        .withColumn("sizes", label_counts.scalar())
        .select("model", F.inline("sizes"), F.lit("missing").alias("status"))
    )
    total_judged = F.zeroifnull(
        F.sum("judged").over(Window.partitionBy("model", "label"))
    )
    label_to_tier = F.map_from_arrays(
        F.lit(list(TIER_OF_LABEL)), F.lit(list(TIER_OF_LABEL.values()))
    )
    counts = judged_counts.unionByName(
        expected_counts, allowMissingColumns=True
    ).select(
        "model",
        "label",
        "status",
        F.coalesce("judged", F.col("labelled") - total_judged).alias("exemplar_count"),
        F.equal_null("status", F.try_element_at(label_to_tier, "label")).alias(
            "agrees"
        ),
    )
    return counts.filter("exemplar_count > 0")


def accuracy_by_confidence(
    validated_replies: DataFrame, exemplars: DataFrame
) -> DataFrame:
    """Compute reply accuracy against the hand flags, per model and confidence bin."""
    # Pre-aggregate by title so that a subject with many replies is not a hot key in the join.
    title_totals = (
        deduplicate_replies(
            validated_replies, "title", "model", "is_toxic", "confidence"
        )
        .groupBy("title", "model", "is_toxic", _confidence_bin())
        .agg(F.count("*").alias("replies"), F.sum("confidence").alias("confidence"))
    )
    reply_count = F.sum("replies")
    correct_count = F.expr("sum(if(is_toxic = hand_flag, replies, 0))")
    return (
        title_totals.join(hand_flags(exemplars), "title")
        .groupBy("model", "confidence_bin")
        .agg(
            reply_count.alias("reply_count"),
            correct_count.alias("correct_count"),
            (correct_count / reply_count).alias("accuracy"),
            (F.sum("confidence") / reply_count).alias("mean_confidence"),
        )
    )


def calibrated_flags(validated_replies: DataFrame, exemplars: DataFrame) -> DataFrame:
    """Estimate the probability that a human would flag a subject, given each model reply.

    The estimate is the hand-flag rate among training replies with the same flag, model and
    confidence bin. The rate at each grouping level is shrunk towards that of its parent level to
    smooth sparse groups. The probability is 0.5 unless the training data contains both classes.
    """
    feature_cols = ["is_toxic", "model", "confidence_bin"]
    replies = pin(
        deduplicate_replies(
            validated_replies.select("*", _confidence_bin()), "title", *feature_cols
        )
    )
    labelled = skew_join(
        replies, hand_flags(exemplars), ["title"], spread_by="reply_id", how="left"
    )
    labelled = labelled.withColumn(
        "data_split", data_split("title", F.col("hand_flag"))
    )
    group_counts = labelled.groupBy(*feature_cols).agg(
        F.expr("count_if(data_split = 'train') AS seen"),
        F.expr("count_if(data_split = 'train' AND hand_flag) AS flagged"),
    )
    # There are at most twenty groups per model.
    group_counts = pin(group_counts)
    train_count, flagged_count = group_counts.agg(
        F.sum("seen"), F.sum("flagged")
    ).first()
    rate = F.lit(0.5)
    if flagged_count not in (0, train_count):
        rate = F.lit(flagged_count / train_count)
        for depth in range(len(feature_cols)):
            window = Window.partitionBy(*feature_cols[: depth + 1])
            positive_count = F.sum("flagged").over(window)
            group_size = F.sum("seen").over(window)
            rate = (positive_count + _PRIOR_REPLIES * rate) / (
                group_size + _PRIOR_REPLIES
            )
    rates = group_counts.select(*feature_cols, rate.alias("flag_probability"))
    scored = skew_join(labelled, rates, feature_cols, spread_by="reply_id")
    return scored.select(
        "reply_id", "title", "data_split", "hand_flag", "flag_probability"
    )


def _confidence_bin() -> Column:
    bin_index = F.least(
        F.floor(F.col("confidence") * CONFIDENCE_BINS), F.lit(CONFIDENCE_BINS - 1)
    )
    return bin_index.cast("int").alias("confidence_bin")
