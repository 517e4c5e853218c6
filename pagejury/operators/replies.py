"""Validate raw model replies and convert them to verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury.functions import replies as answer
from pagejury.functions.text import display_title
from pagejury.operators.parsing import with_pushdown_barrier
from pagejury.operators.ranking import get_latest_per_key

VALID = "valid"
STATUSES = (VALID, "call_failed", "bad_json", "bad_fields", "no_confidence")
REPLY_ORDER = ("replied_at", "reply_id")


def check_replies(
    replies: DataFrame, flag_index: int = answer.FLAG_TOKEN_INDEX
) -> DataFrame:
    """Add each reply's validation ``status``, subject ``title`` and parsed fields.

    The parsed fields are the four answer keys and ``confidence``; they are null for invalid
    replies. This row-wise transform also supports streaming and does not deduplicate.
    """
    status = (
        F.when(F.isnotnull("error"), "call_failed")
        .when(F.isnull("_answer") & answer.has_nested_value("content"), "bad_fields")
        .when(F.isnull("_answer"), "bad_json")
        .when(~answer.has_answer_types("_answer"), "bad_fields")
        .when(F.isnull("confidence"), "no_confidence")
        .otherwise(VALID)
    )
    confidence = answer.token_confidence("logprobs", flag_index)
    df = replies.withColumns({"title": display_title(), "confidence": confidence})
    df = with_pushdown_barrier(df, "_answer", answer.parse_object("content"))
    df = with_pushdown_barrier(df, "status", status)
    parsed_fields = {
        **answer.answer_values("_answer"),
        "confidence": F.col("confidence"),
    }
    is_valid = F.col("status") == VALID
    masked_fields = {
        name: F.when(is_valid, value) for name, value in parsed_fields.items()
    }
    return df.withColumns(masked_fields).drop("_answer")


def split_failures(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split replies into valid and failed, renaming the failures' ``status`` to ``reason``."""
    is_valid = F.col("status") == VALID
    return checked_df.filter(is_valid), checked_df.filter(~is_valid).withColumnRenamed(
        "status", "reason"
    )


def valid_replies(replies: DataFrame) -> DataFrame:
    """Parse raw replies and return the valid ones, without deduplicating."""
    return split_failures(check_replies(replies))[0]


def deduplicate_replies(replies: DataFrame, *columns: str) -> DataFrame:
    """Select ``reply_id`` and the given columns, dropping duplicate deliveries."""
    return replies.select("reply_id", *columns).distinct()


def get_latest_replies(
    replies: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return the keys and the given columns of the latest reply per key."""
    projected = replies.select(*keys, *REPLY_ORDER, *columns)
    return get_latest_per_key(projected, keys, REPLY_ORDER).drop(*REPLY_ORDER)


def to_verdict(valid_df: DataFrame, mask_remedy: bool = True) -> DataFrame:
    """Convert valid replies to verdicts. ``mask_remedy`` nulls ``penance`` unless ``revocable``."""
    verdicts = valid_df.withColumnRenamed("is_toxic", "canceled")
    if not mask_remedy:
        return verdicts
    return verdicts.withColumn("penance", F.when(F.col("revocable"), F.col("penance")))


def locate_flag_token(valid_df: DataFrame) -> DataFrame:
    """Add the flag token's actual index, its confidence, and whether the index is unexpected."""
    index = F.col("flag_index")
    return (
        valid_df.withColumn("flag_index", answer.flag_token_index("logprobs"))
        .withColumn("flag_confidence", answer.token_confidence("logprobs", index))
        .withColumn("misplaced", ~index.eqNullSafe(answer.FLAG_TOKEN_INDEX))
    )
