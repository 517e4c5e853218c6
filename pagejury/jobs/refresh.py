"""End-to-end pipeline from page-view files to stored verdicts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagejury import schemas
from pagejury.jobs import pageviews
from pagejury.jobs.judging import Judge, judge_targets
from pagejury.jobs.texts import enrich_targets
from pagejury.jobs.verdict_store import VerdictStore
from pagejury.operators.enrichment import SummaryService
from pagejury.operators.targets import Selection
from pagejury.operators.verdicts import compute_statistics
from pagejury.sources import storage
from pagejury.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def full_refresh(
    warehouse: Warehouse,
    wiki: Warehouse,
    run_name: str,
    *,
    lines: DataFrame,
    summaries: SummaryService,
    judge: Judge,
    store: VerdictStore,
    selection: Selection = Selection(),
) -> DataFrame:
    """Run all stages on dated page-view lines; return the store's statistics before and after.

    Each stage reads the previous stage's persisted output. Rerunning with the same ``run_name``
    resumes after the last completed stage.
    """
    run = Warehouse(warehouse.spark, warehouse.path(f"refreshes/{run_name}"))
    reports = {
        state: run.table(schemas.STORE_STATISTICS.named(state))
        for state in ("before", "after")
    }

    def write_statistics(state: str) -> None:
        reports[state].replace(
            compute_statistics(store.read()).withColumn("store_state", F.lit(state))
        )

    stages = {
        "statistics_before": lambda: write_statistics("before"),
        "monthly_views": lambda: pageviews.load_months(warehouse, lines),
        "total_views": lambda: pageviews.rebuild_totals(warehouse),
        "targets": lambda: pageviews.rebuild_targets(warehouse, wiki, selection),
        "bodies": lambda: enrich_targets(warehouse, wiki, summaries),
        "verdicts": lambda: judge_targets(
            warehouse, wiki, judge, store, f"refresh {run_name}"
        ),
        "statistics_after": lambda: write_statistics("after"),
    }
    for stage_name, run_stage in stages.items():
        marker_path = run.path(f"{stage_name}.done")
        if storage.exists(run.spark, marker_path):
            logger.info(
                "Stage %s of refresh %s has finished before", stage_name, run_name
            )
            continue
        logger.info("Running stage %s of refresh %s", stage_name, run_name)
        run_stage()
        storage.touch(run.spark, marker_path)
    return reports["before"].read().unionByName(reports["after"].read())
