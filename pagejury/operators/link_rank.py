"""PageRank over the article link graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury.functions.wikitext import link_targets
from pagejury.operators.categories import ARTICLE_NAMESPACE
from pagejury.operators.dump import current_pages
from pagejury.operators.skew import skew_join
from pagejury.scratch import pin

DAMPING = 0.85
ITERATIONS = 20

# Steps that are checkpointed together reuse one shuffle of the links.
_CHECKPOINT_INTERVAL = 5


def extract_article_links(parsed_dump: DataFrame) -> DataFrame:
    """Return each article's ``page_id``, ``title`` and linked titles, excluding redirects."""
    is_article = (F.col("page_namespace") == ARTICLE_NAMESPACE) & F.isnull(
        "redirect_title"
    )
    links = F.when(is_article, link_targets("body"))
    pages = current_pages(
        parsed_dump, "title", is_article.alias("is_article"), links.alias("links")
    )
    return pages.filter("is_article").drop("is_article")


def link_rank(
    articles: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute ``in_links``, ``out_links`` and ``link_rank`` from ``extract_article_links`` output.

    Each iteration propagates rank along the links and redistributes the remainder uniformly
    (teleportation). Both operations are linear, so it is enough to propagate one unit of rank per
    article, at one shuffle per step, and weight step k by the teleport weight from k iterations
    before the last. This avoids a global aggregation between steps.
    """
    articles = pin(articles)
    links = pin(_links(articles))
    initial_flows = articles.selectExpr("page_id", "0 AS step", "1D AS flow")
    flows = _propagate_rank(links, initial_flows, iterations, damping)
    flow_totals = dict(flows.groupBy("step").sum("flow").collect())
    weights = _compute_teleport_weights(
        [flow_totals.get(step, 0.0) for step in range(iterations + 1)]
    )[::-1]

    contributions = flows.select(
        "page_id", (F.col("flow") * F.get(F.lit(weights), "step")).alias("rank")
    )
    endpoints = links.selectExpr(
        "stack(2, source, 0, 1, target, 1, 0) AS (page_id, ins, outs)"
    )
    return (
        contributions.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("page_id")
        .agg(
            F.zeroifnull(F.sum("ins")).alias("in_links"),
            F.zeroifnull(F.sum("outs")).alias("out_links"),
            F.sum("rank").alias("link_rank"),
        )
    )


def _links(articles: DataFrame) -> DataFrame:
    linked_titles = articles.selectExpr("page_id AS source", "explode(links) AS title")
    title_lookup = articles.selectExpr("title", "page_id AS target")
    links = skew_join(linked_titles, title_lookup, ["title"], spread_by="source")
    return links.filter("source <> target").select("source", "target")


def _propagate_rank(
    links: DataFrame, initial_flows: DataFrame, num_steps: int, damping: float
) -> DataFrame:
    """Return the rank ``flow`` reaching each article at each ``step`` from 0 to ``num_steps``."""
    # Each adjacency list is bounded by the number of links that fit in the article's text.
    links_by_source = links.groupBy(F.col("source").alias("page_id"))
    adjacency = pin(links_by_source.agg(F.collect_list("target").alias("targets")))
    all_flows = initial_flows
    pending_flows = []
    current_flows = initial_flows
    for step in range(1, num_steps + 1):
        current_flows = (
            adjacency.join(current_flows, "page_id")
            .selectExpr("explode(targets) AS page_id", "flow / size(targets) AS share")
            .groupBy("page_id")
            .agg(F.expr(f"{damping} * sum(share) AS flow"))
        )
        pending_flows.append(current_flows.withColumn("step", F.lit(step)))
        if len(pending_flows) == _CHECKPOINT_INTERVAL or step == num_steps:
            checkpointed = pin(reduce(DataFrame.union, pending_flows))
            all_flows = all_flows.unionByName(checkpointed)
            pending_flows = []
            current_flows = checkpointed.filter(f"step = {step}")
    return all_flows


def _compute_teleport_weights(flow_totals: list[float]) -> list[float]:
    """Compute the rank added per article initially and in each iteration so that ranks sum to 1."""
    article_count = flow_totals[0] or 1.0
    weights: list[float] = []
    for _ in flow_totals:
        propagated_rank = sum(
            weight * total for weight, total in zip(reversed(weights), flow_totals[1:])
        )
        weights.append((1 - propagated_rank) / article_count)
    return weights
