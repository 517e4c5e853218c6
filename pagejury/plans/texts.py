"""Queries for the wiki dump, page summaries and news entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagejury import schemas
from pagejury.functions.prompts import render_context
from pagejury.functions.text import body_length
from pagejury.jobs import texts
from pagejury.operators import dump, link_rank, redirects
from pagejury.operators.categories import articles, linked_pages
from pagejury.operators.dump_index import seek_ranges
from pagejury.operators.enrichment import SummaryService
from pagejury.operators.learning import member_scores
from pagejury.operators.targets import DEFAULT_CATEGORY
from pagejury.plans.inputs import Inputs
from pagejury.scratch import pin
from pagejury.sources.warehouse import Warehouse


def load_dump_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the full dump and write each page's current text to the warehouse."""
    return texts.load_dump(
        Warehouse.at(spark, out_dir), Inputs(spark, data_dir).dump_records()
    )


def dump_text_to_markdown(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each dump page's current wikitext to Markdown and store both versions."""
    parsed_df = (
        Inputs(spark, data_dir).parsed_dump().select("record_no", "page_id", "body")
    )
    pages_df = dump.drop_superseded(pin(parsed_df))
    return texts.convert_to_markdown(Warehouse.at(spark, out_dir), pages_df)


def dump_seek_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump byte ranges that contain the targets, to avoid a full scan."""
    inputs = Inputs(spark, data_dir)
    return seek_ranges(inputs.dump_index(), inputs.targets())


def reconcile_dump_with_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dump, index and page table mismatches that could join text to the wrong subject."""
    inputs = Inputs(spark, data_dir)
    pages_df = inputs.read(schemas.WIKI_PAGE)
    return dump.reconcile_dump(
        inputs.dump_pages("title"), inputs.dump_index(), pages_df
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final page, or mark it as broken or circular."""
    pages_df = Inputs(spark, data_dir).dump_pages("title", "redirect_title")
    return redirects.resolve_redirects(pages_df)


def article_link_rank(
    spark: SparkSession, data_dir: str, iterations: int = link_rank.ITERATIONS
) -> DataFrame:
    """Compute article PageRank, a measure of prominence unaffected by traffic spikes."""
    links_df = link_rank.extract_article_links(Inputs(spark, data_dir).parsed_dump())
    return link_rank.link_rank(links_df, iterations)


def enrich_target_bodies(
    spark: SparkSession,
    data_dir: str,
    service: SummaryService | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Store each target's summary from ``service``, which defaults to the recorded summaries."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    inputs.store_targets(warehouse)
    bodies_df = texts.enrich_targets(
        warehouse, inputs, service or inputs.summary_service()
    )
    return bodies_df.drop("body_source").withColumn(
        "body_length", body_length("page_body")
    )


def bodies_with_dump_fallback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each target's summary, falling back to its dump text where available."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    inputs.store_targets(warehouse)
    dump_df = inputs.read(schemas.DUMP_PAGES)
    return texts.enrich_targets(warehouse, inputs, inputs.summary_service(), dump_df)


def build_news_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each target's prompt context from its title, summary and news headlines."""
    contexts_df = Inputs(spark, data_dir).news_contexts()
    return contexts_df.select(
        "page_id",
        F.col("title").alias("page_title"),
        "page_type",
        "recent_news",
        "page_body",
        render_context("title", "page_body", "recent_news").alias("context"),
    )


def load_news_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the news feed, enforcing not-null, primary key and foreign key constraints."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    entries_df = texts.load_news(warehouse, inputs, inputs.read(schemas.NEWS_ENTRIES))
    return entries_df.select("id", "load_status", *schemas.NEWS.columns[1:])


def learn_missing_category_members(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Score each article's text for category membership to find missing category links."""
    inputs = Inputs(spark, data_dir)
    links_df, link_targets_df, pages_df = inputs.category_tables()
    non_redirect_body = F.when(F.isnull("redirect_title"), F.col("body")).alias("body")
    bodies_df = (
        inputs.dump_pages(non_redirect_body)
        .filter("body IS NOT NULL")
        .join(articles(pages_df), "page_id")
    )
    return member_scores(bodies_df, linked_pages(links_df, link_targets_df, category))
