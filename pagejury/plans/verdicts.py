"""Queries for verdict reporting, search and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagejury import schemas
from pagejury.functions.hashing import DEFAULT_SEED
from pagejury.functions.verdicts import render_verdict
from pagejury.operators import search, verdicts
from pagejury.operators.enrichment import summary_bodies
from pagejury.operators.learning import flag_scores
from pagejury.operators.themes import build_theme_report
from pagejury.plans.inputs import Inputs
from pagejury.sources.json_lines import export_json, read_json
from pagejury.sources.warehouse import Warehouse


def verdict_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts of flagged and revocably flagged verdicts, and the mean confidence."""
    return verdicts.compute_statistics(Inputs(spark, data_dir).verdicts())


def verdict_statistics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute verdict statistics per article category."""
    inputs = Inputs(spark, data_dir)
    return verdicts.compute_statistics_by_category(
        inputs.verdicts(), *inputs.category_tables()
    )


def flag_rate_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flag rate by dimension and view count bucket."""
    return verdicts.compute_flag_rate_by_popularity(
        Inputs(spark, data_dir).viewed_verdicts()
    )


def unflagged_with_remedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unflagged verdicts that still suggest a remedy."""
    return verdicts.filter_unflagged_with_remedy(Inputs(spark, data_dir).verdicts())


def verdict_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display tier and card text for each verdict."""
    return verdicts.build_cards(Inputs(spark, data_dir).verdicts())


def render_verdict_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each verdict as a human-readable log entry."""
    return (
        Inputs(spark, data_dir)
        .verdicts()
        .select("id", render_verdict().alias("log_text"))
    )


def search_verdicts(
    spark: SparkSession,
    data_dir: str,
    term: str = "m_R",
    dimension: str | None = None,
    literal: bool = False,
) -> DataFrame:
    """Search verdicts by title prefix and return their public fields as columns and as JSON."""
    matches_df = search.search_titles(
        Inputs(spark, data_dir).verdicts(), term, dimension, literal
    )
    return verdicts.with_json(verdicts.select_public_columns(matches_df), "result_json")


def title_suggestions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the autocomplete table with the most viewed subjects per title prefix."""
    suggestions_df = search.suggestions(Inputs(spark, data_dir).viewed_verdicts())
    return (
        Warehouse.at(spark, out_dir).table(schemas.SUGGESTIONS).replace(suggestions_df)
    )


def random_flagged_verdict(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    dimension: str | None = None,
) -> DataFrame:
    """Sample one flagged verdict from ``dimension``, or one per dimension if omitted."""
    return verdicts.sample_flagged(Inputs(spark, data_dir).verdicts(), seed, dimension)


def verdict_review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample verdicts for manual labelling, stratified equally by dimension and tier."""
    inputs = Inputs(spark, data_dir)
    exemplars_df = inputs.read(schemas.EXEMPLARS)
    return verdicts.sample_for_labelling(
        inputs.verdicts(), exemplars_df, per_stratum, seed
    )


def export_verdicts_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the public columns of all verdicts as JSON Lines and read the export back."""
    export_dir = Warehouse.at(spark, out_dir).path(
        f"{schemas.PUBLIC_VERDICTS.name}.json"
    )
    export_json(
        verdicts.select_public_columns(Inputs(spark, data_dir).verdicts()), export_dir
    )
    return read_json(spark, export_dir, schemas.PUBLIC_VERDICTS)


def learn_flag_from_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each summary with a lightweight model to prioritise inputs for the expensive one."""
    inputs = Inputs(spark, data_dir)
    return flag_scores(
        summary_bodies(inputs.read(schemas.PAGE_SUMMARIES)), inputs.verdicts()
    )


def rationale_themes(
    spark: SparkSession, data_dir: str, num_themes: int = 8
) -> DataFrame:
    """Report the themes in the rationales of flagged verdicts, per dimension."""
    return build_theme_report(Inputs(spark, data_dir).verdicts(), num_themes)
