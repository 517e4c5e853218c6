"""Coverage reports showing where subjects drop out between target selection and verdict."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury.functions.text import display_title, normalize_title
from pagejury.operators.dump import current_pages, select_pages
from pagejury.operators.enrichment import summary_bodies
from pagejury.operators.replies import (
    REPLY_ORDER,
    VALID,
    check_replies,
    deduplicate_replies,
)
from pagejury.operators.skew import skew_join
from pagejury.operators.verdicts import get_subject_pages


def target_coverage(
    targets: DataFrame,
    *,
    summaries: DataFrame,
    records: DataFrame,
    news: DataFrame,
    replies: DataFrame,
    verdicts: DataFrame,
) -> DataFrame:
    """Report which inputs and results exist for each target. Targets must have a ``page_title``.

    Each source is filtered to the targets before parsing, then all are combined in one aggregation.
    """
    target_ids = targets.select("page_id")
    titles = targets.select("page_id", "page_title", display_title().alias("title"))
    target_replies = check_replies(
        skew_join(replies, target_ids, ["page_id"], spread_by="reply_id")
    )
    target_news = skew_join(
        news.select("page_id", "id"), target_ids, ["page_id"], spread_by="id"
    ).distinct()
    sources = [
        targets.select("page_id", "view_count"),
        summary_bodies(summaries)
        .join(titles, "page_title")
        .select("page_id", "page_title"),
        current_pages(
            select_pages(records, target_ids), F.isnotnull("body").alias("has_body")
        ),
        target_news,
        deduplicate_replies(target_replies, "page_id", "status"),
        verdicts.join(titles, "title").select("page_id", "title"),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            sources,
        )
        .groupBy("page_id")
        .agg(
            F.max("view_count").alias("view_count"),
            (F.count("page_title") > 0).alias("has_summary"),
            (F.count_if("has_body") > 0).alias("has_dump_text"),
            F.count("id").alias("news_count"),
            F.count("reply_id").alias("reply_count"),
            F.count_if(F.col("status") == VALID).alias("valid_reply_count"),
            (F.count("title") > 0).alias("has_verdict"),
        )
    )


def pending_judgements(
    bodies: DataFrame, replies: DataFrame, model: str, dimensions: Sequence[str]
) -> DataFrame:
    """Return page/dimension pairs that lack a valid reply from ``model``, with attempt counts."""
    pages = bodies.select("page_id", display_title().alias("title"))
    model_replies = replies.filter(F.col("model") == model)
    model_replies = skew_join(
        model_replies, pages.select("page_id"), ["page_id"], spread_by="reply_id"
    )
    attempts = (
        deduplicate_replies(
            check_replies(model_replies), "page_id", "dimension", "replied_at", "status"
        )
        .groupBy("page_id", "dimension")
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("status", F.struct(*REPLY_ORDER)).alias("last_status"),
            F.bool_or(F.col("status") == VALID).alias("is_done"),
        )
    )
    return (
        pages.withColumn("dimension", F.explode(F.lit(list(dimensions))))
        .join(attempts, ["page_id", "dimension"], "left")
        .filter("is_done IS NOT TRUE")
        .withColumn("failed_attempts", F.zeroifnull("attempts"))
        .select("page_id", "dimension", "title", "failed_attempts", "last_status")
    )


def stale_verdicts(
    verdicts: DataFrame, pages: DataFrame, members: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the verdicts whose subject is not a current target.

    ``reason`` is ``outranked``, ``not_member`` or ``no_page``. For ``no_page``, the title may be
    misspelled, so ``suggested_page_id`` points to an article with the same normalized title.
    """
    subjects = get_subject_pages(pages)
    subject_status = (
        subjects.join(
            members.selectExpr("page_id", "true AS is_member"), "page_id", "left"
        )
        .join(targets.selectExpr("page_id", "true AS is_target"), "page_id", "left")
        .groupBy("title")
        .agg(
            F.max("is_target").alias("is_target"),
            F.when(F.max("is_member"), "outranked")
            .otherwise("not_member")
            .alias("reason"),
        )
    )
    title_lookup = subjects.groupBy(normalize_title("title").alias("loose")).agg(
        F.min("page_id").alias("look_alike")
    )
    return (
        verdicts.join(subject_status, "title", "left")
        .filter("is_target IS NULL")
        .withColumn("loose", normalize_title("title"))
        .join(title_lookup, "loose", "left")
        .selectExpr(
            "id",
            "title",
            "coalesce(reason, 'no_page') AS reason",
            "if(reason IS NULL, look_alike, NULL) AS suggested_page_id",
        )
    )
